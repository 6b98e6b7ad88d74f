"""A built-in chat template, and an audit that parses its output back into conversations."""

import hashlib
import re
from collections.abc import Iterable
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.template_compiler import ChatTemplate, unescape
from vitrine.llm.workers import Batches, map_batches

# Special tokens emitted by TEMPLATE.
CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
)

TEMPLATE = """\
{{ bos }}
{%- for message in messages %}
  {%- if message.role == "user" -%}
    [INST]{{ message.text }}[/INST]
  {%- elif message.role == "assistant" -%}
    [ANSWER]
    {%- generation %}{{ message.text }}{{ eos if learn_to_stop else "" }}{% endgeneration %}
    {%- if not learn_to_stop %}{{ eos }}{% endif %}
  {%- else -%}
    [ROLE]{{ message.role }}[SAYS]{{ message.text }}[/ROLE]
  {%- endif %}
{%- endfor %}
{%- if generation_prompt %}[ANSWER]{% endif -%}
"""

_TURN_PATTERN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]"
    r"|\[ANSWER](?P<assistant>.*?)</s>"
    r"|\[ROLE](?P<role>.*?)\[SAYS](?P<said>.*?)\[/ROLE]",
    re.DOTALL,
)
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_AUDITS_PER_BATCH = 4096


def instruction_template(
    learn_to_stop: bool = False, generation_prompt: bool = False
) -> ChatTemplate:
    """Return the compiled template. Its loss mask covers the assistant's messages.

    Args:
        learn_to_stop: Include each response's EOS token in the loss mask.
        generation_prompt: Append an ``[ANSWER]`` token to prompt the model for a response.
    """
    constants = {
        "bos": "<s>",
        "eos": "</s>",
        "learn_to_stop": learn_to_stop,
        "generation_prompt": generation_prompt,
    }
    return ChatTemplate(TEMPLATE, CONTROL_TOKENS, constants)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    return [
        (
            turn.lastgroup if turn["role"] is None else unescape(turn["role"]),
            unescape(turn[turn.lastgroup]),
        )
        for turn in _TURN_PATTERN.finditer(formatted)
    ]


def audit(formatted: DataFrame) -> DataFrame:
    """Checksum ``format_conversations`` output in this format, for comparison with its input.

    Hashing is order-sensitive, so the parts of a split conversation are streamed in order through
    a single task. Single-part conversations are not shuffled.

    Returns:
        Per ``conv_id``: ``n_turns``; ``turns_sha256``, over each role and text followed by a
        newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss mask; and
        ``formatted_chars``.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_batches(batches: Batches) -> Batches:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        audits = (
            _audit_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(audits, _AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    multipart = formatted.where("n_parts > 1").repartition("conv_id")
    ordered = formatted.where("n_parts = 1").union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    return map_batches(ordered, audit_batches, schema)


def _audit_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
