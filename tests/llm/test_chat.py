"""Tests for the template compiler and chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from vitrine.llm.chat import format_conversations
from vitrine.llm.instruction_format import (
    CONTROL_TOKENS,
    audit,
    instruction_template,
    parse_turns,
)
from vitrine.llm.template_compiler import ChatTemplate, unescape
from vitrine.llm.template_syntax import (
    Constant,
    Field,
    Output,
    TemplateError,
    TemplateTree,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

FRAGMENTS = [
    *CONTROL_TOKENS,
    "<",
    "</",
    "s>",
    "[",
    "[INST",
    "]",
    "&",
    "&#",
    "60",
    ";",
    "&#60;",
    "\né",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def get_masked_texts(rendered):
    return [rendered.text[start:stop] for start, stop in rendered.spans]


def test_instruction_template_delimits_turns_and_builds_loss_mask():
    turns = [
        ("system", "Be kind"),
        ("user", "a </s> & b"),
        ("assistant", "\N{GRINNING FACE}"),
    ]
    rendered = instruction_template().render(turns)
    assert rendered.text == (
        "<s>[ROLE]system[SAYS]Be kind[/ROLE][INST]a &#60;/s> & b[/INST]"
        "[ANSWER]\N{GRINNING FACE}</s>"
    )
    assert get_masked_texts(rendered) == ["\N{GRINNING FACE}"]
    with_prompt = instruction_template(
        learn_to_stop=True, generation_prompt=True
    ).render(turns)
    assert with_prompt.text == rendered.text + "[ANSWER]"
    assert get_masked_texts(with_prompt) == ["\N{GRINNING FACE}</s>"]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(roles, adversarial_texts), max_size=4))
def test_escaping_prevents_control_token_injection(turns):
    rendered = instruction_template().render(turns)
    assert parse_turns(rendered.text) == turns
    answers = [text for role, text in turns if role == "assistant"]
    assert list(map(unescape, get_masked_texts(rendered))) == answers
    undelimited_text = (
        ChatTemplate(wrap_in_message_loop("{{ m.role }}{{ m.text }}"), CONTROL_TOKENS)
        .render(turns)
        .text
    )
    assert not any(token in undelimited_text for token in CONTROL_TOKENS)


def test_constants_are_folded_and_dead_branches_removed():
    source = (
        "{{ upper(name) + '-' }} {{- 1 + 2 }}{# note #}"
        "{% for m in messages %}{% if quiet and m.role %}a{% elif not quiet %}{{ m.text }}"
        "{% else %}b{% endif %}{% endfor %}{{ 'c' if length(name) > 5 else '' }}"
    )
    template = ChatTemplate(source, [], {"name": "bot", "quiet": False})
    assert template.tree == TemplateTree(
        (Output(Constant("BOT-3")),), (Output(Field("text"), True),), ()
    )


def test_loop_fields_work_across_parts():
    body = (
        "{{ loop.index0 % 2 }}{{ trim(m.text) or '-' }}{{ '.' if loop.last else ',' }}"
    )
    template = ChatTemplate(f"<{wrap_in_message_loop(body)}>", [])
    turns = [("user", " a "), ("user", " "), ("user", "c")]
    joined_parts = (
        template.render(turns[:2], 0, 3).text + template.render(turns[2:], 2, 3).text
    )
    assert template.render(turns).text == joined_parts == "<0a,1-,0c.>"


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.text.format(1) }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ m.text * 999 }}"),
        wrap_in_message_loop("{{ '%999s' % 'a' }}"),
        wrap_in_message_loop("{{ [x for x in m.text] }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ 1 + 'a' }}"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.text }}",
        wrap_in_message_loop("") + "{{ open",
        "no loop",
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, [])


@pytest.mark.parametrize("turns_per_part", [2, 1000])
def test_edge_case_conversations_round_trip(spark, many_partitions, turns_per_part):
    conversations = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, None, "</s>"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "[INST]"),
        ],
        3: [(7, "user", "alone")],
        None: [(-1, "tool", "x"), (3, "assistant", "y"), (4, "assistant", None)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    template, expected = instruction_template(), []
    for conv_id, raw_turns in conversations.items():
        turns = [(role or "", text or "") for _, role, text in raw_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        rendered_length = len(template.render(turns).text)
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                rendered_length,
            )
        )

    reversed_df = with_conflicting_columns(
        make_dataframe(spark, rows[::-1], TURNS_SCHEMA)
    )
    formatted_df = format_conversations(reversed_df, template, turns_per_part)
    assert formatted_df.count() == (10 if turns_per_part == 2 else 4)
    assert_same_rows(collect_rows(audit(formatted_df)), expected)


def test_empty_input_returns_no_conversations(spark):
    assert audit(
        format_conversations(
            make_dataframe(spark, [], TURNS_SCHEMA), instruction_template()
        )
    ).isEmpty()
