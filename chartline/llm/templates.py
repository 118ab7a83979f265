"""A compiler for chat templates: source text to a syntax tree to Python closures.

The language has text, ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %}`` with ``elif``
and ``else``, and ``{% generation %}``, which marks what a model is trained to write.
Expressions know names, fields (``message.role``), strings, ``==``, ``!=``, ``+``, ``and``,
``or``, ``not``, parentheses and the filters given to the compiler. Inside a loop, ``loop.first``
and ``loop.last`` are set. Nothing else is reachable: fields are dictionary entries, and there
are no calls, so a template cannot touch Python objects.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

Part = tuple[str, bool]
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")


class TemplateError(ValueError):
    """The template is not of this language."""


def _tokens(source: str) -> list[str]:
    found, at = [], 0
    while source[at:].strip():
        match = _TOKEN.match(source, at)
        if not match:
            raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
        found.append(match[0].strip())
        at = match.end()
    return found


class _Expression:
    """Recursive descent over the tokens of one expression; a tree of tuples results."""

    def __init__(self, source: str) -> None:
        self.rest = _tokens(source)
        self.tree = self.either()
        if self.rest:
            raise TemplateError(f"unexpected {self.rest[0]!r} in {source!r}")

    def take(self, *wanted: str) -> str | None:
        return self.rest.pop(0) if self.rest and self.rest[0] in wanted else None

    def chain(self, below: Callable, *signs: str) -> tuple:
        tree = below()
        while sign := self.take(*signs):
            tree = (sign, tree, below())
        return tree

    def either(self) -> tuple:
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.chain(lambda: self.chain(self.value, "+"), "==", "!=")

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
        elif not self.rest or not re.match(r"[\w\"']", self.rest[0]):
            raise TemplateError("an expression is missing")
        else:
            token = self.rest.pop(0)
            tree = ("text", token[1:-1]) if token[0] in "\"'" else ("name", token)
        while sign := self.take(".", "|"):
            if not self.rest:
                raise TemplateError(f"a name is missing after {sign!r}")
            tree = ("field" if sign == "." else "filter", tree, self.rest.pop(0))
        return tree


def parse(source: str) -> list[tuple]:
    """The template's syntax tree."""
    parts = [p for p in _TAG.split(source) if p]

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("show", _Expression(part[2:-2]).tree))
            elif not part.startswith("{%"):
                nodes.append(("show", ("text", part)))
            else:
                words = part[2:-2].strip()
                name = words.split(None, 1)[0] if words else ""
                if name in ends:
                    return nodes, words
                nodes.append(statement(name, words))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def statement(name: str, words: str) -> tuple:
        if name == "generation":
            return ("generation", block("endgeneration")[0])
        if name == "for" and (loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", words, re.S)):
            return ("for", loop[1], _Expression(loop[2]).tree, block("endfor")[0])
        if name in ("if", "elif"):
            test = _Expression(words[len(name) :]).tree
            then, end = block("elif", "else", "endif")
            other = [statement("elif", end)] if end.startswith("elif") else block("endif")[0] if end == "else" else []
            return ("if", test, then, other)
        raise TemplateError(f"unknown statement: {words!r}")

    return block()[0]


def fold(node: tuple, filters: dict[str, Callable[[str], str]]) -> tuple:
    """An expression with everything computed that depends on no name."""
    if node[0] in ("text", "name"):
        return node
    inner = tuple(fold(x, filters) if isinstance(x, tuple) else x for x in node[1:])
    node = (node[0], *inner)
    if node[0] == "field" or not all(x[0] == "text" for x in inner if isinstance(x, tuple)):
        return node
    value = _closure(node, filters)({})
    return ("text", value)


def _closure(node: tuple, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "text":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, key=node[1]: names.get(key, "")
    first = _closure(node[1], filters)
    if kind == "field":
        return lambda names, key=node[2]: value.get(key, "") if isinstance(value := first(names), dict) else ""
    if kind == "filter":
        if node[2] not in filters:
            raise TemplateError(f"unknown filter: {node[2]!r}")
        return lambda names, change=filters[node[2]]: change(str(first(names)))
    if kind == "not":
        return lambda names: not first(names)
    second = _closure(node[2], filters)
    return {
        "==": lambda names: first(names) == second(names),
        "!=": lambda names: first(names) != second(names),
        "+": lambda names: str(first(names)) + str(second(names)),
        "and": lambda names: first(names) and second(names),
        "or": lambda names: first(names) or second(names),
    }[kind]


def _marked_last(values: Iterable) -> Iterator[tuple[object, bool, bool]]:
    """Each value, and whether it is the first and the last; reads one value ahead."""
    source, first = iter(values), True
    for value in source:
        break
    else:
        return
    for following in source:
        yield value, first, False
        value, first = following, False
    yield value, first, True


Render = Callable[[dict, bool], Iterator[Part]]


def _block(nodes: list[tuple], filters: dict[str, Callable[[str], str]]) -> Render:
    steps: list[Render] = []
    held = ""
    for node in [*nodes, ("end",)]:
        tree = fold(node[1], filters) if node[0] == "show" else None
        if tree and tree[0] == "text":
            held += str(tree[1])
            continue
        if held:
            steps.append(lambda names, trained, text=held: iter([(text, trained)]))
            held = ""
        if node[0] == "show":
            steps.append(lambda names, trained, value=_closure(tree, filters): iter([(str(value(names)), trained)]))
        elif node[0] == "generation":
            steps.append(lambda names, trained, inner=_block(node[1], filters): inner(names, True))
        elif node[0] == "if":
            steps.append(_choice(fold(node[1], filters), _block(node[2], filters), _block(node[3], filters), filters))
        elif node[0] == "for":
            steps.append(_loop(node[1], _closure(fold(node[2], filters), filters), _block(node[3], filters)))

    def render(names: dict, trained: bool) -> Iterator[Part]:
        for step in steps:
            yield from step(names, trained)

    return render


def _choice(test: tuple, then: Render, other: Render, filters: dict) -> Render:
    if test[0] == "text":
        return then if test[1] else other
    holds = _closure(test, filters)
    return lambda names, trained: (then if holds(names) else other)(names, trained)


def _loop(name: str, values: Callable[[dict], object], inner: Render) -> Render:
    def render(names: dict, trained: bool) -> Iterator[Part]:
        for value, first, last in _marked_last(values(names)):
            yield from inner(names | {name: value, "loop": {"first": first, "last": last}}, trained)

    return render


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], Iterator[Part]]:
    """A function from names to the parts of the rendered text, each with its training mark.

    Parts come one by one, so a conversation may be an iterator of any length.
    """
    render = _block(parse(source), filters)
    return lambda names: render(names, False)
