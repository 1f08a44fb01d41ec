"""Main text of web pages through wrappers inferred for each host.

A few pages of a host are aligned into one union-free expression: siblings of one
kind become a repeated group, parts that some pages lack become optional, and
texts that differ become slots.  The innermost container that holds nearly all
slot text outside menus, notices and the like is where the host puts its articles;
every page of the host is then read there.  Where a page has text of its own outside
that container, a wider one is read.  A page that does not fit its host's wrapper
gets one of its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.markup import INLINE, Element, blocks, read_html
from funnelscope.llm.storage import settled
from funnelscope.llm.url_filter import host_of

SAMPLE = 8  # pages that a host's wrapper is inferred from
FEW_HOSTS = 20_000  # wrappers of so many hosts (a few hundred bytes each) are broadcast
# Elements that never hold the main text, by tag and by words of class, id or role.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsored",
    "subscribe", "toolbar", "widget"}
DEEPEST = 100  # containers further down are not told apart
WHOLE_TAGS = {"page", "html", "body", "main", "article"}  # never beside the main text, whatever their class
MODIFIERS = {"has", "no", "with", "without"}  # what follows tells of the layout, as in has-sidebar
TEXT_TAGS = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td", "tr", "tbody", "table", "ul", "ol"}


def beside(element: Element) -> bool:
    """Whether an element is a menu, notice, advert, form, comment section or the like."""
    if element.name in WHOLE_TAGS or (element.name == "header" and element.within):
        return False  # an article's own header holds its headline
    named = (takewhile(lambda part: part not in MODIFIERS, w.replace("_", "-").split("-")) for w in element.words)
    return element.name in ASIDE_TAGS or any(ASIDE_WORDS.intersection(parts) for parts in named)


@dataclass
class Group:
    """One item of the expression; ``slot`` counts characters that differ between pages."""

    kind: str
    name: str
    repeated: bool = False
    optional: bool = False
    fixed: str = ""
    slot: float = 0.0
    items: list[Group] = field(default_factory=list)


def expression(element: Element, depth: int = 0) -> Group:
    """The expression of a single page: neighbours of one kind are one repeated group."""
    if depth == DEEPEST:
        return Group(element.kind, element.name, fixed=" ".join(blocks(element, beside)))
    group = Group(element.kind, element.name, fixed=" ".join(" ".join(p for p in element.parts if isinstance(p, str)).split()))
    for child in element.elements():
        if beside(child):
            continue
        item = expression(child, depth + 1)
        if group.items and group.items[-1].kind == item.kind:
            group.items[-1] = align(group.items[-1], item)
            group.items[-1].repeated = True
        else:
            group.items.append(item)
    return group


def align(a: Group, b: Group) -> Group:
    """The expression that fits whatever fits ``a`` or ``b``, two groups of one kind."""
    same = a.fixed == b.fixed and not a.slot and not b.slot
    out = Group(a.kind, a.name, a.repeated or b.repeated, a.optional or b.optional, a.fixed if same else "",
                0.0 if same else a.slot + b.slot + len(a.fixed) + len(b.fixed))
    matcher = SequenceMatcher(None, [i.kind for i in a.items], [i.kind for i in b.items], autojunk=False)
    for what, a0, a1, b0, b1 in matcher.get_opcodes():
        if what == "equal":
            out.items.extend(align(x, y) for x, y in zip(a.items[a0:a1], b.items[b0:b1]))
        else:
            for item in a.items[a0:a1] + b.items[b0:b1]:
                item.optional = True
                out.items.append(item)
    return out


def _text(group: Group) -> float:
    return group.slot + len(group.fixed) + sum(_text(i) for i in group.items)


def main_path(group: Group) -> list[str]:
    """Kinds of elements from the page down to the container of its main text."""
    path = []
    while group.name not in ("article", "main") and group.items:
        best = max(group.items, key=lambda i: (i.name in ("article", "main"), _text(i)))
        holds = _text(best) >= 0.8 * _text(group) and not best.repeated and best.name not in TEXT_TAGS
        if not holds and best.name not in ("article", "main"):
            break
        path.append(best.kind)
        group = best
    return path


def _inside(here: list[Element], kind: str) -> list[Element]:
    return [c for e in here for c in e.elements() if c.kind == kind and not beside(c)]


def _outside(here: list[Element], inner: list[Element]) -> set[str]:
    """Blocks of ``here`` that are not in ``inner``."""
    known = {id(e) for e in inner}
    return {b for e in here for b in blocks(e, lambda x: id(x) in known or beside(x))}


def infer(pages: list[str]) -> tuple[list[str], list[str]]:
    """Where pages of one host keep their main text, and the blocks outside it that all of them share."""
    trees = [read_html(html) for html in dict.fromkeys(pages)]
    whole = None
    for tree in trees:
        page = expression(tree)
        whole = page if whole is None else align(whole, page)
    path, shared = main_path(whole) if whole else [], None
    for tree in trees if len(trees) > 1 else ():
        inner = [tree]
        for kind in path:
            inner = _inside(inner, kind)
        if inner:
            shared = _outside([tree], inner) if shared is None else shared & _outside([tree], inner)
    return path, sorted(shared or ())


def main_text(html: str, path: list[str] | None, template: list[str] = ()) -> str:
    """The blocks of the element at ``path``, two line breaks apart.

    Unless the path leads to an article or main element, it is followed only as
    far as nothing but ``template`` blocks stays outside.
    """
    page = read_html(html)
    for where, known in ((path, set(template)), (None, set())):
        here, where = [page], main_path(expression(page)) if where is None else where
        marked = bool(where) and where[-1].split(".")[0] in ("article", "main")
        for kind in where:
            inner = _inside(here, kind)
            if inner and not marked and not _outside(here, inner) <= known:
                break
            here = inner
        if here:
            return "\n\n".join(b for e in here for b in blocks(e, beside))
    return ""


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row.

    A null or empty page has an empty text.  Pages without a host share one
    wrapper.  Repeated rows are read alike; other columns are ignored; an empty
    table gives an empty result.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    part = F.pmod(F.xxhash64("page_id"), F.lit(SAMPLE))
    sample = rows.where("html is not null").groupBy("host", part.alias("part")).agg(
        F.min_by("html", F.xxhash64("page_id", F.lit(1))).alias("html"))

    def of_host(key: tuple, few: pa.Table) -> pa.Table:
        return pa.table({"host": [key[0].as_py()], "wrapper": [json.dumps(infer(few["html"].to_pylist()))]})

    wrappers = settled(sample.groupBy("host").applyInArrow(of_host, "host string, wrapper string"))
    few = wrappers.count() <= FEW_HOSTS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(html or "", *(json.loads(wrapper) if wrapper else (None,)))
                     for html, wrapper in zip(b.column("html").to_pylist(), b.column("wrapper").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (rows.join(F.broadcast(wrappers) if few else wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(read, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
