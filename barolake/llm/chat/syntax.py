"""Parser and AST for the subset of Jinja used by chat templates.

Supported statements are ``{{ value }}``, ``if``, ``for``, ``set`` and ``generation``, which marks
the text a model is trained to generate. A ``-`` inside a tag delimiter strips the whitespace on
that side. Statement tags also strip their indentation and the following newline.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or rejects a conversation."""


class Constant(NamedTuple):
    value: object


class Variable(NamedTuple):
    name: str


class Operation(NamedTuple):
    name: str
    operands: tuple[Expression, ...]


class Output(NamedTuple):
    value: Expression


class Assignment(NamedTuple):
    name: str
    value: Expression


class Branch(NamedTuple):
    condition: Expression
    body: Body
    otherwise: Body


class Loop(NamedTuple):
    name: str
    items: Expression
    body: Body


class Generation(NamedTuple):
    body: Body


Expression = Constant | Variable | Operation
Statement = Output | Assignment | Branch | Loop | Generation
Body = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_OPEN_PATTERN = re.compile(r"\{([{%#])(-?)")
_TAG_BODY_PATTERNS = {
    "{": re.compile(rf"""((?:{_STRING_PATTERN}|[^'"])*?)(-?)\}}\}}""", re.DOTALL),
    "%": re.compile(rf"""((?:{_STRING_PATTERN}|[^'"])*?)(-?)%\}}\n?""", re.DOTALL),
    "#": re.compile(r"(.*?)(-?)#\}\n?", re.DOTALL),
}
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|\w+|[=!<>]=|//|\S", re.DOTALL | re.ASCII
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "\\": "\\", "'": "'", '"': '"'}
_LITERALS = {"true": True, "false": False, "none": None}
_KEYWORDS = ("and", "or", "not", "in", "is", "if", "else")
# Operators from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%", "//"),
)
_COMPARISON_LEVEL = 2


def parse(source: str) -> Body:
    """Parse template source into an AST."""
    return _parse_body(_scan_template(source), until=("",))[0]


def _scan_template(source: str) -> Iterator[Output | _TagParser]:
    """Yield ``Output`` nodes for text and expressions, and a parser for each statement tag."""
    position = 0
    while open_match := _TAG_OPEN_PATTERN.search(source, position):
        tag_type = open_match[1]
        text = source[position : open_match.start()]
        indentation = source[
            source.rfind("\n", 0, open_match.start()) + 1 : open_match.start()
        ]
        if open_match[2]:
            text = text.rstrip()
        elif tag_type != "{" and not indentation.strip(" \t"):
            text = text.rstrip(" \t")
        yield Output(Constant(text))
        line = source.count("\n", 0, open_match.start()) + 1
        if not (
            body_match := _TAG_BODY_PATTERNS[tag_type].match(source, open_match.end())
        ):
            raise TemplateError(f"line {line}: a tag is not closed")
        if tag_type == "{":
            yield Output(_TagParser(body_match[1], line).last_expression())
        elif tag_type == "%":
            yield _TagParser(body_match[1], line)
        position = (
            len(source) - len(source[body_match.end() :].lstrip())
            if body_match[2]
            else body_match.end()
        )
    yield Output(Constant(source[position:]))


def _parse_body(
    segments: Iterator[Output | _TagParser], until: tuple[str, ...]
) -> tuple[Body, str, _TagParser | None]:
    """Parse up to a keyword in ``until`` ("" for EOF) and return the body, keyword and its tag."""
    body: list[Statement] = []
    for segment in segments:
        if isinstance(segment, Output):
            body.append(segment)
        elif keyword := segment.accept(*until):
            if keyword != "elif":
                segment.expect_end()
            return tuple(body), keyword, segment
        else:
            body.append(_parse_statement(segment, segments))
    if "" not in until:
        raise TemplateError(f"the template ends before {until[-1]}")
    return tuple(body), "", None


def _parse_statement(
    tag: _TagParser, segments: Iterator[Output | _TagParser]
) -> Statement:
    keyword = tag.expect("if", "for", "set", "generation")
    if keyword == "if":
        return _parse_branch(tag, segments)
    if keyword == "generation":
        tag.expect_end()
        return Generation(_parse_body(segments, until=("endgeneration",))[0])
    name = tag.name()
    tag.expect("=" if keyword == "set" else "in")
    if keyword == "set":
        return Assignment(name, tag.last_expression())
    return Loop(
        name, tag.last_expression(), _parse_body(segments, until=("endfor",))[0]
    )


def _parse_branch(tag: _TagParser, segments: Iterator[Output | _TagParser]) -> Branch:
    condition = tag.last_expression()
    body, keyword, closing_tag = _parse_body(segments, until=("elif", "else", "endif"))
    if keyword == "elif":
        return Branch(condition, body, (_parse_branch(closing_tag, segments),))
    return Branch(
        condition,
        body,
        _parse_body(segments, until=("endif",))[0] if keyword == "else" else (),
    )


class _TagParser:
    """Recursive descent parser for the tokens of a single tag."""

    def __init__(self, source: str, line: int) -> None:
        self._tokens = deque(_TOKEN_PATTERN.findall(source))
        self._line = line

    def accept(self, *choices: str) -> str | None:
        for choice in filter(None, choices):
            choice_tokens = choice.split()
            if list(self._tokens)[: len(choice_tokens)] == choice_tokens:
                for _ in choice_tokens:
                    self._tokens.popleft()
                return choice
        return None

    def expect(self, *choices: str) -> str:
        if choice := self.accept(*choices):
            return choice
        raise self._error(" or ".join(map(repr, choices)))

    def expect_end(self) -> None:
        if self._tokens:
            raise self._error("the end of the tag")

    def name(self) -> str:
        if (
            not (self._tokens and self._tokens[0].isidentifier())
            or self._tokens[0] in _KEYWORDS
        ):
            raise self._error("a name")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.expect_end()
        return value

    def _error(self, expected: str) -> TemplateError:
        found = repr(self._tokens[0]) if self._tokens else "nothing"
        return TemplateError(f"line {self._line}: expected {expected}, found {found}")

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        condition = self._binary(0)
        else_value = self._expression() if self.accept("else") else Constant(None)
        return Operation("if", (condition, value, else_value))

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Operation("not", (self._binary(level),))
        value = self._binary(level + 1)
        while symbol := self.accept(*_PRECEDENCE_LEVELS[level]):
            value = Operation(symbol, (value, self._binary(level + 1)))
        return value

    def _suffixed(self, value: Expression) -> Expression:
        while symbol := self.accept(".", "[", "|", "is not", "is"):
            if symbol == "[":
                value = self._subscript(value)
            elif symbol.startswith("is"):
                value = Operation(f"is {self.name()}", (value,))
                value = Operation("not", (value,)) if symbol == "is not" else value
            else:
                name, open_paren = self.name(), self.accept("(")
                if open_paren or symbol == "|":
                    value = Operation(
                        name, (value, *(self._items(")") if open_paren else ()))
                    )
                else:
                    value = Operation("[]", (value, Constant(name)))
        return value

    def _subscript(self, value: Expression) -> Expression:
        start = Constant(None)
        if not self.accept(":"):
            start = self._expression()
            if self.expect("]", ":") == "]":
                return Operation("[]", (value, start))
        return Operation("[:]", (value, start, *self._items("]")))

    def _atom(self) -> Expression:
        if self.accept("-"):
            return Operation("-", (Constant(0), self._suffixed(self._atom())))
        if self.accept("["):
            return Operation("[,]", self._items("]"))
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self._tokens and re.fullmatch(_STRING_PATTERN, self._tokens[0], re.DOTALL):
            escaped = self._tokens.popleft()[1:-1]
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[0]), escaped)
            )
        name = self.name()
        if self.accept("("):
            return Operation(name, self._items(")"))
        if name.lower() in _LITERALS:
            return Constant(_LITERALS[name.lower()])
        return Variable(name)

    def _items(self, closing_token: str) -> tuple[Expression, ...]:
        items: list[Expression] = []
        while not self.accept(closing_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)
