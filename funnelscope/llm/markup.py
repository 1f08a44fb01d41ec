"""A forgiving reader of HTML: enough structure to tell blocks and containers apart."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"  # only after = does a quote open a value
    r"|<[!?/][^>]*>",
    re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# An opening tag ends these, up to the named container.
ENDS = {"li": ("li", {"ul", "ol"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr td th", {"table"}),
        "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"}), "option": ("option", {"select"})}


@dataclass
class Element:
    """A tag with its class, id and role words, and its elements and texts in order.

    ``within`` tells that it lies in an article or main element.
    """

    name: str
    words: tuple[str, ...] = ()
    parts: list[Element | str] = field(default_factory=list)
    within: bool = False

    @property
    def kind(self) -> str:
        return ".".join((self.name, *self.words))

    def elements(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def read_html(html: str) -> Element:
    """The page as a tree; unclosed, misplaced and cut tags are tolerated."""
    root = Element("page")
    stack, at = [root], 0

    def leave(names: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                del stack[i:]
                return
            if stack[i].name in within:
                return

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].parts.append(unescape(html[at: token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["end"]:
            leave({name}, set())
            continue
        if name in ENDS:
            names, within = ENDS[name]
            leave(set(names.split()), within)
        elif name not in INLINE:
            leave({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote", "body"})
        found = " ".join("".join(g) for g in _NAMED.findall(token["rest"])).lower().split()
        element = Element(name, tuple(found), within=stack[-1].within or stack[-1].name in ("article", "main"))
        stack[-1].parts.append(element)
        if name not in EMPTY and not token["rest"].endswith("/"):
            stack.append(element)
    if at < len(html):
        stack[-1].parts.append(unescape(html[at:]))
    return root


def blocks(element: Element, skip) -> list[str]:
    """The element's text blocks in page order, white space made single; ``skip`` leaves elements out."""
    out, open_ = [], []

    def close() -> None:
        if text := " ".join("".join(open_).split()):
            out.append(text)
        open_.clear()

    todo = [iter(element.parts)]
    inline = [True]
    while todo:
        part = next(todo[-1], None)
        if part is None:
            todo.pop()
            if not inline.pop():
                close()
        elif isinstance(part, str):
            open_.append(part)
        elif not skip(part):
            if part.name in ("br", "img", "wbr"):
                open_.append(" " if part.name == "br" else "")
                continue
            if part.name not in INLINE:
                close()
            inline.append(part.name in INLINE)
            todo.append(iter(part.parts))
    close()
    return out
