"""A small, sandboxed template language for chats, compiled to Python closures.

Text stands for itself, ``{{ expression }}`` for a value, and ``{% ... %}`` for a statement::

    {% for name in list %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}     what the model is trained to write

``-`` inside a tag's edge removes the white space beyond it.  Expressions have names, text and
whole numbers in quotes or digits, ``true false none``, ``row.field`` and ``row["field"]``,
``==  !=  <  >  in  not in  not  and  or  +  ~`` (``~`` joins as text), brackets, and filters:
``value | trim``.  In a loop, ``loop.first``, ``loop.last`` and ``loop.index0`` tell the place.

A template reads the fields it is given and nothing else: fields are looked up in rows by
name, never as attributes of Python objects, and only the given filters can be called.
Whatever does not depend on the input is worked out once, when the template is compiled.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

Expression = Callable[[dict], Any]
Statement = Callable[[dict, "Output"], None]

_TAG = re.compile(r"(\{\{-?.*?-?\}\}|\{%-?.*?-?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(\d+)|("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\w+)|(==|!=|[<>+~|.,()\[\]=]))""", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template's text is not valid."""


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


_BINARY = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">": operator.gt,
    "+": operator.add,
    "~": lambda a, b: as_text(a) + as_text(b),
    "in": lambda a, b: a in b,
    "not in": lambda a, b: a not in b,
}


def _field(row: Any, key: Any) -> Any:
    """A row's field or a list's item; what is not there is none."""
    if isinstance(row, dict):
        return row.get(key)
    if isinstance(row, (list, str)) and isinstance(key, int):
        return row[key] if -len(row) <= key < len(row) else None
    return None


@dataclass
class Output:
    """What a template has written so far, and where the model's own words are."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# --- the syntax tree -----------------------------------------------------------


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """A function without side effects over expressions: operators, fields and filters."""

    function: Callable
    args: tuple


@dataclass(frozen=True)
class Either:
    """``and`` (goes on while true) or ``or`` (goes on while false)."""

    goes_on: bool
    left: Any
    right: Any


@dataclass(frozen=True)
class Write:
    value: Any


@dataclass(frozen=True)
class Assign:
    name: str
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


class _Expression:
    """Parses one expression by descent, weakest operators first."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.source, self.filters, self.at = source, filters, 0
        self.tokens: list[tuple[str, Any]] = []
        end = 0
        while source[end:].strip():
            match = _TOKEN.match(source, end)
            if not match:
                raise TemplateError(f"cannot read {source[end:].strip()!r}")
            number, quoted, word, sign = match.groups()
            if number:
                self.tokens.append(("const", int(number)))
            elif quoted:
                self.tokens.append(("const", re.sub(
                    r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1], flags=re.DOTALL)))
            else:
                self.tokens.append(("word", word) if word else ("sign", sign))
            end = match.end()

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of the words or signs."""
        if self.at < len(self.tokens):
            kind, value = self.tokens[self.at]
            if kind != "const" and value in wanted:
                self.at += 1
                return value
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source.strip()!r}")

    def word(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "word":
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError(f"a name is missing in {self.source.strip()!r}")

    def whole(self) -> Any:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"cannot read {self.tokens[self.at][1]!r} in {self.source.strip()!r}")
        return node

    def either(self) -> Any:
        node = self.both()
        while self.take("or"):
            node = Either(False, node, self.both())
        return node

    def both(self) -> Any:
        node = self.negated()
        while self.take("and"):
            node = Either(True, node, self.negated())
        return node

    def negated(self) -> Any:
        return Call(operator.not_, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        node = self.joined()
        while sign := self.take("==", "!=", "<", ">", "in", "not"):
            if sign == "not":
                self.need("in")
                sign = "not in"
            node = Call(_BINARY[sign], (node, self.joined()))
        return node

    def joined(self) -> Any:
        node = self.filtered()
        while sign := self.take("+", "~"):
            node = Call(_BINARY[sign], (node, self.filtered()))
        return node

    def filtered(self) -> Any:
        node = self.value()
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                node = Call(_field, (node, Const(self.word())))
            elif sign == "[":
                node = Call(_field, (node, self.either()))
                self.need("]")
            else:
                name = self.word()
                if name not in self.filters:
                    raise TemplateError(f"there is no filter {name!r}")
                node = Call(self.filters[name], (node,))
        return node

    def value(self) -> Any:
        if self.take("("):
            node = self.either()
            self.need(")")
            return node
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "const":
            self.at += 1
            return Const(self.tokens[self.at - 1][1])
        name = self.word()
        return Const(_CONSTANTS[name]) if name in _CONSTANTS else Name(name)


class _Template:
    """Parses a template's text into statements."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.at = filters, 0
        self.pieces = _TAG.split(source)
        for i in range(1, len(self.pieces), 2):
            tag = self.pieces[i]
            if tag[2] == "-":
                self.pieces[i - 1] = self.pieces[i - 1].rstrip()
            if tag[-3] == "-":
                self.pieces[i + 1] = self.pieces[i + 1].lstrip()

    def expression(self, source: str) -> Any:
        return _Expression(source, self.filters).whole()

    def until(self, *ends: str) -> tuple[tuple, str, str]:
        """The statements up to a tag that starts with one of ``ends``, that word, and the rest of the tag."""
        body: list = []
        while self.at < len(self.pieces):
            piece, is_tag = self.pieces[self.at], self.at % 2
            self.at += 1
            if not is_tag:
                body.append(Write(Const(piece)))
            elif piece[1] == "{":
                body.append(Write(self.expression(piece[2:-2].strip("-"))))
            else:
                word, _, rest = piece[2:-2].strip("-").strip().partition(" ")
                if word in ends:
                    return tuple(body), word, rest
                body.append(self.statement(word, rest))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(body), "", ""

    def statement(self, word: str, rest: str) -> Any:
        if word == "for":
            name, _, items = rest.partition(" in ")
            return For(name.strip(), self.expression(items), self.until("endfor")[0])
        if word == "if":
            then, end, more = self.until("elif", "else", "endif")
            otherwise: tuple = ()
            if end == "elif":
                otherwise = (self.statement("if", more),)
            elif end == "else":
                otherwise = self.until("endif")[0]
            return If(self.expression(rest), then, otherwise)
        if word == "set":
            name, _, value = rest.partition("=")
            return Assign(name.strip(), self.expression(value))
        if word == "generation":
            return Generation(self.until("endgeneration")[0])
        raise TemplateError(f"there is no statement {word!r}")


# --- folding constants ------------------------------------------------------------


def fold(node: Any) -> Any:
    """The node with everything worked out that does not depend on the input."""
    if isinstance(node, Call):
        args = tuple(map(fold, node.args))
        if all(isinstance(arg, Const) for arg in args):
            with suppress(TypeError):  # what cannot be worked out fails only if it is reached
                return Const(node.function(*(arg.value for arg in args)))
        return Call(node.function, args)
    if isinstance(node, Either):
        left, right = fold(node.left), fold(node.right)
        if isinstance(left, Const):
            return right if bool(left.value) == node.goes_on else left
        return Either(node.goes_on, left, right)
    return node


def fold_all(body: tuple) -> tuple:
    """Statements with constants folded, tests that are known decided, and neighbouring texts joined."""
    folded: list = []
    for node in body:
        if isinstance(node, Write):
            node = Write(fold(node.value))
        elif isinstance(node, Assign):
            node = Assign(node.name, fold(node.value))
        elif isinstance(node, For):
            node = For(node.name, fold(node.items), fold_all(node.body))
        elif isinstance(node, Generation):
            node = Generation(fold_all(node.body))
        elif isinstance(node, If):
            test, then, otherwise = fold(node.test), fold_all(node.then), fold_all(node.otherwise)
            if isinstance(test, Const):
                folded.extend(then if test.value else otherwise)
                continue
            node = If(test, then, otherwise)
        folded.append(node)
    joined: list = []
    for node in folded:
        if isinstance(node, Write) and isinstance(node.value, Const):
            text = as_text(node.value.value)
            if joined and isinstance(joined[-1], Write) and isinstance(joined[-1].value, Const):
                text = joined.pop().value.value + text
            node = Write(Const(text))
            if not text:
                continue
        joined.append(node)
    return tuple(joined)


# --- closures ---------------------------------------------------------------------


def _value(node: Any) -> Expression:
    if isinstance(node, Const):
        constant = node.value
        return lambda names: constant
    if isinstance(node, Name):
        name = node.name
        return lambda names: names.get(name)
    if isinstance(node, Either):
        goes_on, left, right = node.goes_on, _value(node.left), _value(node.right)

        def either(names: dict) -> Any:
            value = left(names)
            return right(names) if bool(value) == goes_on else value

        return either
    function, args = node.function, [_value(arg) for arg in node.args]
    if len(args) == 1:
        only = args[0]
        return lambda names: function(only(names))
    first, second = args
    return lambda names: function(first(names), second(names))


def _run(node: Any) -> Statement:
    if isinstance(node, Write):
        if isinstance(node.value, Const):
            text = node.value.value
            return lambda names, out: out.write(text)
        value = _value(node.value)
        return lambda names, out: out.write(as_text(value(names)))
    if isinstance(node, Assign):
        name, assigned = node.name, _value(node.value)
        return lambda names, out: names.__setitem__(name, assigned(names))
    if isinstance(node, If):
        test, then, otherwise = _value(node.test), _run_all(node.then), _run_all(node.otherwise)
        return lambda names, out: then(names, out) if test(names) else otherwise(names, out)
    if isinstance(node, For):
        return _loop(node.name, _value(node.items), _run_all(node.body))
    body = _run_all(node.body)

    def generation(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))

    return generation


def _loop(name: str, items: Expression, body: Statement) -> Statement:
    def loop(names: dict, out: Output) -> None:
        rows = items(names) or []
        for i, row in enumerate(rows):
            inner = {**names, name: row, "loop": {"index0": i, "first": i == 0, "last": i == len(rows) - 1}}
            body(inner, out)

    return loop


def _run_all(body: tuple) -> Statement:
    steps = [_run(node) for node in body]
    if len(steps) == 1:
        return steps[0]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def compile_template(
    source: str, filters: Mapping[str, Callable[[Any], Any]] | None = None
) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that takes a template's names and returns its text and the spans the model is trained on.

    Spans are pairs of first character and end.  Names set within a loop end with its turn.
    """
    known = {"trim": lambda value: as_text(value).strip(), "length": lambda value: len(value or ()), **(filters or {})}
    body = _run_all(fold_all(_Template(source, known).until()[0]))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(names, out)
        return "".join(out.parts), out.spans

    return render
