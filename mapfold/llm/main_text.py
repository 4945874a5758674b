"""Main text of web pages by composite text density.

A page is read into a tree of its elements. Each element gets a density: its
characters for each tag, with link text counting against it. Prose has many
characters for few tags; menus and link lists have few for many, most of them
in links. The element whose children's densities have the largest sum holds the
main text, and every part of it as dense as the sparsest element on the way
from there to the body belongs to it.
"""

from __future__ import annotations

import html as markup
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*\Z",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
SPACE = re.compile(r"\s+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
#: Elements that never hold main text.
DROPPED = RAW | frozenset("head nav footer aside form button select option svg canvas object audio video dialog menu".split())
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: A new one of these ends an open one that stands directly above it.
ENDED_BY_NEXT = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"]),
}
#: Words in a class, id or role that say an element is no main text.
ASIDE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertisements sponsor sponsored promo promotion banner menu nav navbar navigation"
    " breadcrumb breadcrumbs header masthead footer sidebar aside notice notices cookie cookies consent gdpr popup modal newsletter"
    " subscribe subscription comment comments respond replies disqus share sharing social related recommended widget pagination"
    " pager toolbar contentinfo complementary search login signup".split()
)
#: With one of these, such a word speaks of what stands beside the element, as in ``has-sidebar``.
BESIDE_WORDS = frozenset(["with", "without", "has", "no"])
WORD = re.compile(r"[a-z]+")


class _Element:
    __slots__ = ("chars", "density", "dropped", "inner", "links", "link_chars", "name", "parent", "parts", "tags")

    def __init__(self, name: str, parent: _Element | None, dropped: bool) -> None:
        self.name, self.parent, self.dropped = name, parent, dropped
        self.parts: list[str | _Element] = []
        self.chars = self.tags = self.link_chars = self.links = 0
        self.density = self.inner = 0.0


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        words = WORD.findall("".join(values).lower())
        if key.lower() == "hidden" or (BESIDE_WORDS.isdisjoint(words) and not ASIDE_WORDS.isdisjoint(words)):
            return True
    return False


def _read(page: str) -> tuple[_Element, list[_Element]]:
    """The page's tree and its elements in page order; open elements end with the page."""
    root = _Element("body", None, False)
    order, node, at, articles = [root], root, 0, 0
    while True:
        m = TOKEN.search(page, at)
        if m is None:
            node.parts.append(page[at:])
            return root, order
        if m.start() > at:
            node.parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            up: _Element | None = node
            while up is not None and up.name != name:
                up = None if name in INLINE and up.name not in INLINE else up.parent
            if up is not None and up.parent is not None:
                articles -= _articles_between(node, up)
                node = up.parent
            continue
        if name in ("html", "body"):
            continue
        if name not in INLINE:
            # a block ends an open paragraph and what stands within its line
            up = node
            while up.name in INLINE and up.parent is not None:
                up = up.parent
            if up.name == "p" and up.parent is not None or up.name in ENDED_BY_NEXT.get(name, ()):
                node = up.parent
                if name == "tr" and node.name == "tr":
                    node = node.parent
        if name in VOID:
            node.parts.append(" " if name == "br" else "")
            node.tags += 1
            continue
        new = _Element(name, node, node.dropped or _is_aside(name, m[3], articles > 0))
        node.parts.append(new)
        order.append(new)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif not m[3].endswith("/") or name not in ("svg", "path"):
            node = new
            articles += name in ("article", "main")


def _articles_between(node: _Element, up: _Element) -> int:
    n = 0
    while node is not up:
        n += node.name in ("article", "main")
        node = node.parent
    return n + (up.name in ("article", "main"))


def _measure(order: list[_Element]) -> None:
    """Set each element's density and the sum of its children's, from the leaves up."""
    for e in reversed(order):
        if e.dropped:
            continue
        e.chars += sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        if e.name == "a":
            e.link_chars, e.links = e.chars, e.links + 1
        if (up := e.parent) is not None:
            up.chars += e.chars
            up.tags += e.tags + 1
            up.link_chars += e.link_chars
            up.links += e.links
    body = order[0]
    lean = body.link_chars / max(1, body.chars)
    for e in order:
        if e.dropped or not e.chars:
            continue
        plain = max(1, e.chars - e.link_chars)
        base = math.log(e.chars / plain * e.link_chars + lean * e.chars + math.e)
        ratio = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.links)
        e.density = e.chars / max(1, e.tags) * max(0.0, math.log(max(1.0, ratio)) / math.log(max(base, 1.0 + 1e-9)))
        if e.parent is not None:
            e.parent.inner += e.density


def _blocks(top: _Element, least: float) -> Iterator[str]:
    """Texts of the blocks below ``top``, in page order; link lists sparser than ``least`` are left out."""
    line: list[str] = []
    todo: list[str | _Element | None] = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None:
            yield "".join(line)
            line.clear()
        elif not part.dropped and not (part.density < least and part.link_chars * 2 > part.chars and part.name not in INLINE):
            block = part.name not in INLINE
            if block:
                yield "".join(line)
                line.clear()
                todo.append(None)
            todo.extend(reversed(part.parts))
    yield "".join(line)


def main_text(page: str) -> str:
    """The main text of one HTML page: its blocks joined by line feeds, without markup."""
    root, order = _read(page)
    _measure(order)
    best = max((e for e in order if not e.dropped), key=lambda e: e.inner, default=root)
    while best.parent is not None and best.name in INLINE | {"p"}:
        best = best.parent
    for e in order:
        # the largest sum may lie in one part of an article; the article is then the text
        if e.name in ("article", "main") and not e.dropped and _holds(e, best):
            best = e
            break
    least, e = best.density, best
    while e is not None and e.parent is not None:
        least, e = min(least, e.density), e.parent
    texts = (SPACE.sub(" ", markup.unescape(b)).strip() for b in _blocks(best, least))
    return "\n".join(t for t in texts if t)


def _holds(outer: _Element, inner: _Element | None) -> bool:
    while inner is not None and inner is not outer:
        inner = inner.parent
    return inner is outer


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col, url_col, text, n_chars``, one row for each input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. A NULL or empty page, or one without main
    text, has an empty text. Other columns of ``pages`` are not read.
    """
    pages = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("__html"))
    schema = StructType([*pages.drop("__html").schema]).add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(h.as_py() or "") for h in batch[2]), pa.string(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], texts], names=schema.names)

    return pages.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
