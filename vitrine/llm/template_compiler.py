"""Chat template compiler: folds constants, then compiles each AST node to a Python closure.

The AST is traversed once, before any task starts. Rendering a turn only calls the closures.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from vitrine.llm.template_syntax import (
    Block,
    Branch,
    Call,
    Conditional,
    Constant,
    Expression,
    Field,
    Generation,
    Output,
    Statement,
    TemplateError,
    TemplateTree,
    Value,
    parse,
)

_ESCAPE_SEQUENCE = re.compile(r"&#([0-9]+);")


class Turn(NamedTuple):
    """The context available to a template while rendering one turn."""

    role: str
    text: str
    index0: int
    length: int
    first: bool
    last: bool


class RenderBuffer:
    """Accumulates rendered text and its loss mask ``spans``, as code point offsets."""

    def __init__(self) -> None:
        self._pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text."""
        self._pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        """The text written so far."""
        return "".join(self._pieces)


_RenderStep = Callable[[Turn | None, RenderBuffer], None]


class ChatTemplate:
    """A compiled chat template. See ``template_syntax`` for the template language.

    All message content is escaped to prevent control string injection. The first character of a
    control string is replaced with ``&#<code point>;``, as is any ``&`` that would be read as the
    start of such a sequence. A partial control string at the end of a message is also escaped.

    Args:
        controls: Control strings that only the template itself may emit.
        constants: Values that the template refers to by name.

    Attributes:
        tree: The AST after constant folding.

    Raises:
        TemplateError: The template is malformed, or a control string could not be escaped.
    """

    def __init__(
        self,
        source: str,
        controls: Sequence[str],
        constants: Mapping[str, Value] | None = None,
    ) -> None:
        self._unsafe = _compile_escape_pattern(controls)
        parsed = parse(source, constants or {})
        self.tree = TemplateTree(
            fold_constants(parsed.opening),
            fold_constants(parsed.each_turn),
            fold_constants(parsed.closing),
        )
        self._opening = self._compile_block(self.tree.opening)
        self._each_turn = self._compile_block(self.tree.each_turn)
        self._closing = self._compile_block(self.tree.closing)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start: int = 0,
        length: int | None = None,
    ) -> RenderBuffer:
        """Render (role, text) pairs as a full conversation or a slice of one.

        For a slice, ``start`` is its first turn index and ``length`` is the conversation's total
        turn count. Concatenating the rendered slices equals rendering the full conversation.
        """
        length = len(turns) if length is None else length
        buffer = RenderBuffer()
        if start == 0:
            self._opening(None, buffer)
        for index, (role, text) in enumerate(turns, start):
            turn = Turn(role, text, index, length, index == 0, index == length - 1)
            self._each_turn(turn, buffer)
        if start + len(turns) == length:
            self._closing(None, buffer)
        return buffer

    def _compile_block(self, block: Block) -> _RenderStep:
        steps = tuple(map(self._compile_statement, block))

        def render_block(turn: Turn | None, out: RenderBuffer) -> None:
            for step in steps:
                step(turn, out)

        return steps[0] if len(steps) == 1 else render_block

    def _compile_statement(self, statement: Statement) -> _RenderStep:
        match statement:
            case Output(Constant(text), untrusted=False):
                return lambda turn, out: out.write(text)
            case Output(expression, untrusted=False):
                value_fn = _compile_expression(expression)
                return lambda turn, out: out.write(str(value_fn(turn)))
            case Output(expression):
                value_fn, pattern = _compile_expression(expression), self._unsafe
                return lambda turn, out: out.write(
                    pattern.sub(_escape_character, str(value_fn(turn)))
                )
            case Branch(test, then, otherwise):
                test_fn = _compile_expression(test)
                then_fn = self._compile_block(then)
                else_fn = self._compile_block(otherwise)
                return lambda turn, out: (then_fn if test_fn(turn) else else_fn)(
                    turn, out
                )
            case Generation(body):
                return _with_loss_mask(self._compile_block(body))


def unescape(text: str) -> str:
    """Reverse template escaping to recover the original message text."""
    return _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1])), text)


def fold_constants(block: Iterable[Statement]) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals."""
    folded = []
    for statement in (
        folded_node for node in block for folded_node in _fold_statement(node)
    ):
        match folded[-1:], statement:
            case _, Output(Constant("")):
                continue
            case [Output(Constant(prev_text), False)], Output(Constant(text), False):
                folded[-1] = Output(Constant(prev_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: Statement) -> Iterator[Statement]:
    match statement:
        case Output(value, untrusted):
            yield Output(_as_text(_fold_expression(value)), untrusted)
        case Generation(body):
            yield Generation(fold_constants(body))
        case Branch(test, then, otherwise):
            test = _fold_expression(test)
            if isinstance(test, Constant):
                yield from fold_constants(then if test.value else otherwise)
            else:
                yield Branch(test, fold_constants(then), fold_constants(otherwise))


def _as_text(value: Expression) -> Expression:
    return Constant(str(value.value)) if isinstance(value, Constant) else value


def _fold_expression(expression: Expression) -> Expression:
    match expression:
        case Call(function, arguments):
            arguments = tuple(map(_fold_expression, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"cannot compute a constant: {error}") from error
        case Conditional(test, then, otherwise):
            test = _fold_expression(test)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise)
            return Conditional(
                test, _fold_expression(then), _fold_expression(otherwise)
            )
    return expression


def _compile_expression(expression: Expression) -> Callable[[Turn | None], Value]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return attrgetter(name)
        case Call(function, arguments):
            operands = tuple(map(_compile_expression, arguments))
            return lambda turn: function(*[operand(turn) for operand in operands])
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda turn: then_fn(turn) if test_fn(turn) else else_fn(turn)


def _with_loss_mask(body: _RenderStep) -> _RenderStep:
    def render_with_span(turn: Turn | None, out: RenderBuffer) -> None:
        start, n_prev_spans = out.length, len(out.spans)
        body(turn, out)
        out.spans[n_prev_spans:] = [(start, out.length)]

    return render_with_span


def _escape_character(character: re.Match) -> str:
    return f"&#{ord(character[0])};"


def _compile_escape_pattern(controls: Sequence[str]) -> re.Pattern:
    alternatives = ["&(?=#[0-9]+;)"]
    for control in controls:
        if re.search(r"[&;]|\A#?[0-9]*\Z", control):
            raise TemplateError(
                f"the control string {control!r} could be part of an escape"
            )
        partial_patterns = (
            re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
        )
        lookahead = "|".join([re.escape(control[1:]), *partial_patterns])
        alternatives.append(f"{re.escape(control[0])}(?={lookahead})")
    return re.compile("|".join(alternatives))
