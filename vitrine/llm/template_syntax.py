"""Syntax definition and parser for the chat template language.

A template is text with tags. A dash inside a tag, as in ``{%- ... -%}``, strips the whitespace on
that side::

    {{ expression }}
    {% for message in messages %} ... {% endfor %}      exactly once, at the top level
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}            text included in the training loss
    {# comment #}

Expressions use Python syntax but are never passed to ``eval``. They support strings, integers,
caller-supplied constants, the current turn's ``FIELDS``, the ``FUNCTIONS``, comparisons, ``+``,
``-``, ``%``, ``and``, ``or``, ``not`` and ``a if test else b``. The AST can represent nothing
else, so templates cannot access interpreter objects or use string multiplication.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from vitrine.errors import JobError

Value = str | int | bool

FIELDS = {"message": ("role", "text"), "loop": ("index0", "length", "first", "last")}
FUNCTIONS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


class TemplateError(JobError):
    """Raised when a chat template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    """A value that is the same for every turn."""

    value: Value


@dataclass(frozen=True)
class Field:
    """An attribute of the current turn."""

    name: str


@dataclass(frozen=True)
class Call:
    """A function or operator applied to its arguments."""

    function: Callable[..., Value]
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression. Also represents short-circuiting ``and`` and ``or``."""

    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Output:
    """An output statement, marked ``untrusted`` if its expression references a message field."""

    value: Expression
    untrusted: bool = False


@dataclass(frozen=True)
class Branch:
    """An if/else statement that renders one of two blocks."""

    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    """A block whose output is included in the training loss."""

    body: Block


Expression = Constant | Field | Call | Conditional
Statement = Output | Branch | Generation
Block = tuple[Statement, ...]


@dataclass(frozen=True)
class TemplateTree:
    """The AST root, holding the blocks before, inside and after the message loop."""

    opening: Block
    each_turn: Block
    closing: Block


def parse(source: str, constants: Mapping[str, Value]) -> TemplateTree:
    """Parse a template into an AST, replacing names from ``constants`` with their values.

    Raises:
        TemplateError: The template is malformed or uses unsupported syntax.
    """
    return _Parser(source, constants).template()


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, Value]) -> None:
        self._tokens = _tokens(source)
        self._constants = {"true": True, "false": False, **constants}
        self._variables: dict[str, str] = {}

    def template(self) -> TemplateTree:
        opening, _, header = self._block("for")
        loop_match = re.fullmatch(r"(\w+)\s+in\s+messages", header)
        if not loop_match:
            raise TemplateError(
                f"expected 'for NAME in messages', found 'for {header}'"
            )
        self._variables = {loop_match[1]: "message", "loop": "loop"}
        loop_body = self._block("endfor")[0]
        self._variables = {}
        return TemplateTree(opening, loop_body, self._block("the end")[0])

    def _block(self, *end_tags: str) -> tuple[Block, str, str]:
        """Parse up to one of ``end_tags`` and return the statements, that tag and its content."""
        block = []
        for kind, content in self._tokens:
            if kind in end_tags:
                return tuple(block), kind, content
            if kind == "plain text":
                block.append(Output(Constant(content)))
            elif kind == "an output":
                value = self._expression(content)
                block.append(Output(value, _reads_message(value)))
            elif kind == "if":
                block.append(self._branch(content))
            elif kind == "generation":
                block.append(Generation(self._block("endgeneration")[0]))
            else:
                break
        raise TemplateError(f"expected {' or '.join(end_tags)}, found {kind}")

    def _branch(self, test: str) -> Branch:
        then, end_tag, content = self._block("elif", "else", "endif")
        if end_tag == "elif":
            otherwise = (self._branch(content),)
        else:
            otherwise = self._block("endif")[0] if end_tag == "else" else ()
        return Branch(self._expression(test), then, otherwise)

    def _expression(self, source: str) -> Expression:
        try:
            return self._convert(ast.parse(f"({source})", mode="eval").body)
        except (SyntaxError, RecursionError) as error:
            raise TemplateError(f"cannot read the expression {source!r}") from error

    def _convert(self, node: ast.expr) -> Expression:
        convert = self._convert
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if isinstance(self._constants.get(name), Value):
                return Constant(self._constants[name])
            case ast.Attribute(ast.Name(variable), name) if variable in self._variables:
                if name in FIELDS[self._variables[variable]]:
                    return Field(name)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return Call(FUNCTIONS[name], (convert(argument),))
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Call(_OPERATORS[type(op)], (convert(operand),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                if type(op) in _OPERATORS:
                    return Call(_OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
            case ast.BoolOp(op, [first, *rest]):
                left = convert(first)
                right = convert(ast.BoolOp(op, rest) if rest[1:] else rest[0])
                return Conditional(
                    left, *((right, left) if type(op) is ast.And else (left, right))
                )
        raise TemplateError(f"{ast.unparse(node)!r} is unknown or not allowed here")


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens for text and tags. A statement tag's kind is its keyword."""
    segments = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(
        segments[::2], segments[1::2], segments[2::2], strict=False
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "plain text", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an output", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "the end", ""


def _reads_message(expression: Expression) -> bool:
    match expression:
        case Field(name):
            return name in FIELDS["message"]
        case Call(_, arguments):
            return any(map(_reads_message, arguments))
        case Conditional(test, then, otherwise):
            return any(map(_reads_message, (test, then, otherwise)))
    return False
