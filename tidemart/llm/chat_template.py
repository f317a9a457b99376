"""Chat templates compiled to Python closures.

A template is text with ``{{ expression }}`` and these tags:

    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}     text the model learns to write
    {# a comment #}                              a minus sign beside a brace strips white space there

Expressions know names, texts, numbers, true, false, none, ``a.b`` and ``a[b]``
on mappings and lists, ``+``, ``==``, ``!=``, ``<``, ``<=``, ``>``, ``>=``,
``in``, ``and``, ``or``, ``not`` and filters, ``value | name``. Nothing else
can be reached: no calls, no attributes of Python objects.

Inside a loop, ``loop`` has ``index``, ``index0``, ``first`` and ``last``. Loops
draw their items one by one, so a conversation of any length can be rendered
as it streams in.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

Env = dict[str, Any]
#: A piece of output and whether it is inside a generation block.
Piece = tuple[str, bool]

_TOKEN = re.compile(r"\{%-?.*?-?%\}|\{\{-?.*?-?\}\}|\{#.*?#\}", re.DOTALL)
_FOR = re.compile(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", re.DOTALL)
_SET = re.compile(r"set\s+([A-Za-z_]\w*)\s*=(?!=)\s*(.+)", re.DOTALL)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
            ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
_NAMED = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template is malformed or asks for something it may not use."""


class Constant(NamedTuple):
    value: Any


class Text(NamedTuple):
    text: str


class Output(NamedTuple):
    value: Callable[[Env], Any]


class Loop(NamedTuple):
    name: str
    items: Callable[[Env], Iterable]
    body: list


class Branches(NamedTuple):
    arms: list[tuple[Callable[[Env], Any] | Constant, list]]


class Assign(NamedTuple):
    name: str
    value: Callable[[Env], Any]


class Generation(NamedTuple):
    body: list


def _lookup(value: Any, key: Any) -> Any:
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, Sequence) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    raise TemplateError(f"cannot look up {key!r} in a {type(value).__name__}")


def _apply(function: Callable, *parts: Callable | Constant) -> Callable | Constant:
    """The function of the parts' values, computed now if all of them are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    calls = [_closure(p) for p in parts]
    if len(calls) == 1:
        only = calls[0]
        return lambda env: function(only(env))
    left, right = calls
    return lambda env: function(left(env), right(env))


def _closure(part: Callable | Constant) -> Callable[[Env], Any]:
    if isinstance(part, Constant):
        value = part.value
        return lambda env: value
    return part


def _boolean(op: ast.boolop, left: Callable | Constant, right: Callable | Constant) -> Callable | Constant:
    """``and`` and ``or``, which leave the right side alone where the left one decides."""
    stops = operator.not_ if isinstance(op, ast.And) else bool
    if isinstance(left, Constant):
        return left if stops(left.value) else right
    after = _closure(right)

    def decide(env: Env) -> Any:
        value = left(env)
        return value if stops(value) else after(env)
    return decide


def _expression(node: ast.expr, filters: Mapping[str, Callable]) -> Callable | Constant:
    """A closure for an expression, or its value if it is constant."""
    def part(n: ast.expr) -> Callable | Constant:
        return _expression(n, filters)

    match node:
        case ast.Constant(value=str() | int() | float() | None as value):
            return Constant(value)
        case ast.Name(id=name) if name in _NAMED:
            return Constant(_NAMED[name])
        case ast.Name(id=name):
            return lambda env: env.get(name)
        case ast.Attribute(value=value, attr=name):
            return _apply(_lookup, part(value), Constant(name))
        case ast.Subscript(value=value, slice=key):
            return _apply(_lookup, part(value), part(key))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(operator.add, part(left), part(right))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return _apply(filters[name], part(left))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return _apply(operator.not_, part(value))
        case ast.UnaryOp(op=ast.USub(), operand=value):
            return _apply(operator.neg, part(value))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _apply(_COMPARE[type(op)], part(left), part(right))
        case ast.BoolOp(op=op, values=[*before, last]):
            whole = part(last)
            for n in reversed(before):
                whole = _boolean(op, part(n), whole)
            return whole
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """(kind, content) of texts, outputs and tags, white space stripped where asked."""
    found = [*_TOKEN.finditer(source)]
    for before, token in zip([None, *found], [*found, None], strict=True):
        text = source[before.end() if before else 0:token.start() if token else len(source)]
        if before and before[0][-3] == "-":
            text = text.lstrip()
        if token and token[0][2] == "-":
            text = text.rstrip()
        yield "text", text
        if token and token[0][1] != "#":
            yield {"{": "output", "%": "tag"}[token[0][1]], token[0][2:-2].strip("-").strip()


class _Parser:
    """Builds the syntax tree of a template, with constants folded."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self._tokens, self._filters = _tokens(source), filters

    def _value(self, source: str) -> Callable | Constant:
        try:
            tree = ast.parse(source.strip(), mode="eval").body
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source}") from error
        return _expression(tree, self._filters)

    def body(self, *ends: str) -> tuple[list, str]:
        """Nodes up to one of the closing tags, and that tag."""
        nodes: list = []
        for kind, content in self._tokens:
            word = content.split(None, 1)[0] if kind == "tag" and content else ""
            if word and word in ends:
                return nodes, content
            for node in [Text(content)] if kind == "text" else self._output(content) if kind == "output" else self._tag(word, content):
                if isinstance(node, Text) and nodes and isinstance(nodes[-1], Text):
                    nodes[-1] = Text(nodes[-1].text + node.text)
                elif node != Text(""):
                    nodes.append(node)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def _output(self, content: str) -> list:
        value = self._value(content)
        return [Text(_written(value.value))] if isinstance(value, Constant) else [Output(value)]

    def _tag(self, word: str, content: str) -> list:
        if word == "generation":
            return [Generation(self.body("endgeneration")[0])]
        if found := _FOR.fullmatch(content):
            return [Loop(found[1], _closure(self._value(found[2])), self.body("endfor")[0])]
        if found := _SET.fullmatch(content):
            return [Assign(found[1], _closure(self._value(found[2])))]
        if word == "if":
            return self._branches(content)
        raise TemplateError(f"unknown tag: {content}")

    def _branches(self, content: str) -> list:
        arms: list = []
        while True:
            word, _, test = content.partition(" ")
            condition = Constant(True) if word == "else" else self._value(test)
            body, content = self.body("endif") if word == "else" else self.body("elif", "else", "endif")
            if not isinstance(condition, Constant) or condition.value:
                arms.append((condition, body))
            if content == "endif":
                break
        # A first arm that always holds is all there is to it.
        return arms[0][1] if arms and isinstance(arms[0][0], Constant) else [Branches(arms)] if arms else []


def _written(value: Any) -> str:
    return "" if value is None else str(value)


def _items(items: Iterable | None) -> Iterator[tuple[Any, dict]]:
    """Each item with its ``loop`` values; one item is read ahead to know the last."""
    source, index = iter(items or ()), 0
    waiting = [item for _, item in zip(range(1), source)]
    while waiting:
        item, waiting = waiting[0], [item for _, item in zip(range(1), source)]
        yield item, {"index": index + 1, "index0": index, "first": index == 0, "last": not waiting}
        index += 1


def _renderer(nodes: list, learned: bool) -> Callable[[Env], Iterator[Piece]]:
    """One closure for a list of nodes; ``learned`` tells whether they are inside a generation block."""
    steps = [_step(n, learned) for n in nodes]

    def render(env: Env) -> Iterator[Piece]:
        for step in steps:
            yield from step(env)
    return render


def _step(node: Any, learned: bool) -> Callable[[Env], Iterable[Piece]]:
    match node:
        case Text(text):
            pieces = [(text, learned)]
            return lambda env: pieces
        case Output(value):
            return lambda env: [(_written(value(env)), learned)]
        case Generation(body):
            return _renderer(body, True)
        case Assign(name, value):
            def assign(env: Env) -> list:
                env[name] = value(env)
                return []
            return assign
        case Branches(arms):
            closed = [(_closure(test), _renderer(body, learned)) for test, body in arms]
            return lambda env: next((body(env) for test, body in closed if test(env)), ())
        case Loop(name, items, body):
            inner = _renderer(body, learned)

            def loop(env: Env) -> Iterator[Piece]:
                for item, place in _items(items(env)):
                    yield from inner({**env, name: item, "loop": place})
            return loop
    raise TypeError(node)


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[[Env], Iterator[Piece]]:
    """A function from variables to the pieces of the rendered text, in order.

    Raises ``TemplateError`` for anything outside the language. Null values
    and unknown names render as nothing.
    """
    nodes, _ = _Parser(source, filters or {}).body()
    return _renderer(nodes, False)
