"""A small template language for chat transcripts, compiled to Python functions.

A template is text with tags::

    {{ message.role }}                          the value of an expression
    {% for message in messages %} .. {% endfor %}
    {% if loop.first %} .. {% elif .. %} .. {% else %} .. {% endif %}
    {% generation %} .. {% endgeneration %}     text that the model learns to write

``-`` inside a tag (``{%-``, ``-%}``) drops the white space beside it. Expressions have names,
fields (``message.role``), texts, whole numbers, ``true``, ``false``, ``none``, ``==``, ``!=``,
``+``, ``not``, ``and``, ``or``, parentheses and filters (``message.text | escape``). In a loop,
``loop.first``, ``loop.last`` and ``loop.index`` (from 1) are set.

Templates are data from others, so they can reach nothing but the values given to them: fields
are keys of dictionaries, never attributes of Python objects, and there are no calls but filters.
What does not depend on the values is worked out when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_TAG = re.compile(r"(\s*\{%-|\{%|\s*\{\{-|\{\{)(.*?)(-%\}\s*|%\}|-\}\}\s*|\}\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+.|()]))""")
_CONSTANTS = {"true": True, "false": False, "none": None}
_BINARY = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b}

#: Rendered text and whether the model learns it; ``None`` between the turns of an outermost loop.
Piece = tuple[str, bool] | None


class TemplateError(ValueError):
    """The template is not well formed or names something that does not exist."""


class _Expression:
    """Parser of one expression; gives nodes such as ``("const", 1)`` or ``("field", node, "role")``."""

    def __init__(self, source: str, filters: Iterable[str]):
        self.source, self.filters, self.tokens, at = source, set(filters), [], 0
        while source[at:].strip():
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastgroup, match.group(match.lastgroup)))
            at = match.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = fold(("or", node, self.both()))
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = fold(("and", node, self.negated()))
        return node

    def negated(self) -> tuple:
        return fold(("not", self.negated())) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        node = self.summed()
        while sign := self.take("==", "!="):
            node = fold((sign, node, self.summed()))
        return node

    def summed(self) -> tuple:
        node = self.filtered()
        while self.take("+"):
            node = fold(("+", node, self.filtered()))
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0) if self.tokens else (None, None)
            if kind != "name" or (sign == "|" and name not in self.filters):
                raise TemplateError(f"no such {'filter' if sign == '|' else 'field'}: {name!r}")
            node = ("filter" if sign == "|" else "field", node, name)
        return node

    def value(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return node
        kind, token = self.tokens.pop(0) if self.tokens else (None, None)
        if kind == "text":
            return "const", token[1:-1]
        if kind == "number":
            return "const", int(token)
        if kind == "name":
            return ("const", _CONSTANTS[token]) if token in _CONSTANTS else ("name", token)
        raise TemplateError(f"a value is missing in {self.source!r}")


def fold(node: tuple) -> tuple:
    """The node, or the constant that it always gives."""
    kind, first = node[0], node[1]
    if kind in ("and", "or") and first[0] == "const":
        return node[2] if bool(first[1]) == (kind == "and") else first
    if all(child[0] == "const" for child in node[1:]):
        if kind == "not":
            return "const", not first[1]
        if kind in _BINARY:
            try:
                return "const", _BINARY[kind](first[1], node[2][1])
            except TypeError as e:
                raise TemplateError(str(e)) from e
    return node


def parse(source: str, filters: Iterable[str] = ()) -> list[tuple]:
    """The syntax tree: a list of ``text``, ``show``, ``for``, ``if`` and ``generation`` nodes."""
    parts, at = [], 0
    for tag in _TAG.finditer(source):
        opening, body, closing = tag.groups()
        if ("%" in opening) != ("%" in closing):
            raise TemplateError(f"tag {tag.group()!r} is not closed")
        parts += [("text", source[at:tag.start()]), ("tag" if "%" in opening else "show", body.strip())]
        at = tag.end()
    parts.append(("text", source[at:]))
    expression = lambda text: _Expression(text, filters).whole()

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while parts:
            kind, body = parts.pop(0)
            if kind == "show":
                node = expression(body)
                kind, body = ("text", _shown(node[1])) if node[0] == "const" else ("show", node)
            if kind != "tag":
                if kind == "text" and nodes and nodes[-1][0] == "text":
                    nodes[-1] = ("text", nodes[-1][1] + body)
                elif body:
                    nodes.append((kind, body))
                continue
            word, _, rest = body.partition(" ")
            if word in ends:
                return nodes, body
            if word == "for":
                match = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.DOTALL)
                if not match:
                    raise TemplateError(f"cannot read {body!r}")
                nodes.append(("for", match[1], expression(match[2]), block("endfor")[0]))
            elif word == "if":
                nodes += branches(rest)
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def branches(condition: str) -> list[tuple]:
        test = expression(condition)
        then, end = block("elif", "else", "endif")
        other: list[tuple] = []
        if end.startswith("elif"):
            other = branches(end[4:])
        elif end == "else":
            other = block("endif")[0]
        if test[0] == "const":
            return then if test[1] else other
        return [("if", test, then, other)]

    return block()[0]


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def _evaluator(node: tuple, filters: dict[str, Callable], names: frozenset[str]) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":
        if node[1] not in names:
            raise TemplateError(f"no such name: {node[1]!r}")
        return lambda scope, name=node[1]: scope[name]
    inner = _evaluator(node[1], filters, names)
    if kind == "field":
        def field(scope: dict, name=node[2]) -> object:
            owner = inner(scope)
            if not isinstance(owner, dict):
                raise TemplateError(f"{name!r} is no field of a {type(owner).__name__}")
            return owner.get(name)
        return field
    if kind == "filter":
        return lambda scope, function=filters[node[2]]: function(inner(scope))
    if kind == "not":
        return lambda scope: not inner(scope)
    other = _evaluator(node[2], filters, names)
    if kind == "and":
        return lambda scope: inner(scope) and other(scope)
    if kind == "or":
        return lambda scope: inner(scope) or other(scope)
    return lambda scope, function=_BINARY[kind]: function(inner(scope), other(scope))


def _renderer(nodes: list[tuple], filters: dict[str, Callable], names: frozenset[str], learned: bool = False,
              outermost: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """One generator function for a list of nodes; it yields pieces as soon as they are known."""
    steps: list[Callable[[dict], Iterable[Piece]]] = []
    for node in nodes:
        if node[0] == "text":
            steps.append(lambda scope, piece=((node[1], learned),): piece)
        elif node[0] == "show":
            steps.append(lambda scope, value=_evaluator(node[1], filters, names): ((_shown(value(scope)), learned),))
        elif node[0] == "generation":
            steps.append(_renderer(node[1], filters, names, True))
        elif node[0] == "if":
            test, then, other = _evaluator(node[1], filters, names), *(_renderer(n, filters, names, learned) for n in node[2:])
            steps.append(lambda scope, test=test, then=then, other=other: (then if test(scope) else other)(scope))
        else:
            items, body = _evaluator(node[2], filters, names), _renderer(node[3], filters, names | {node[1], "loop"}, learned)
            steps.append(_loop(node[1], items, body, outermost))

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def _loop(name: str, items: Callable, body: Callable, outermost: bool) -> Callable[[dict], Iterator[Piece]]:
    def run(scope: dict) -> Iterator[Piece]:
        waiting, index, end = iter(items(scope) or ()), 0, object()
        item = next(waiting, end)
        while item is not end:
            following, index = next(waiting, end), index + 1
            loop = {"index": index, "first": index == 1, "last": following is end}
            yield from body(scope | {name: item, "loop": loop})
            if outermost:
                yield None
            item = following

    return run


def compile_template(source: str, filters: dict[str, Callable] | None = None,
                     names: Iterable[str] = ("messages",)) -> Callable[[dict], Iterator[Piece]]:
    """A function from values of ``names`` to pieces of ``(text, learned)``.

    Lists are read one item at a time, so a transcript need not be in memory. After each round of
    a loop that is in no other tag comes a ``None``, where the output may be cut.
    """
    filters = filters or {}
    return _renderer(parse(source, filters), filters, frozenset(names), outermost=True)
