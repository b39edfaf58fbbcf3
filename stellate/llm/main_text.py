"""The main text of web pages, by wrappers inferred for each host.

A wrapper is a template of a host's pages, learned from pages alone: a union-free
regular expression over tags and text slots. Two pages are aligned element by
element. Where both have an element they share it; where one lacks it, it
becomes optional; a kind that comes back makes a repeated group; text that
differs becomes a slot. Further pages are aligned with the result in turn.

Text that a host repeats at one place of its pages is part of the template:
menus, notices, adverts. The wrapper holds it as constants of that place. It is
then laid over every page of the host; text that equals a constant is dropped,
and what fills the slots is the main text. Elements that say themselves that they
frame a page, by tag, role or class, are dropped as well. If a part is marked as
the main one, only that is kept. Articles may share a sentence, so inside a main
part text is a constant only at places that hold hardly anything else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.common import staged, with_columns
from stellate.llm.url_filter import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(?=[a-zA-Z/])[^>]*\Z", re.S
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|itemprop)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=\s|/|$)""", re.I)
WORDS = re.compile(r"[a-z]+|[0-9]+")
# What has a meaning in a written wrapper is replaced in tags.
ODD = re.compile(r"[()!=?+*#@]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp noembed noframes template".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr td th".split())
# Elements nested deeper stand side by side; a frame still holds all that it has.
DEEPEST = 120
# An opening tag ends an open element of these without an end tag.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "thead": {"tr"}, "tbody": {"thead", "tbody", "tr"}, "tfoot": {"tbody", "tr"},
}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
# What frames a page, by element, role, and words of class and id.
FRAME_TAGS = set("head nav header footer aside form script style noscript template iframe button select textarea svg canvas object dialog menu title".split())
FRAME_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
FRAME_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_NAMES = set("article main".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Element:
    """An element of a page or a wrapper. In a wrapper ``count`` is one of 1,
    ``?``, ``+`` and ``*``; text is None where it differs between pages, and
    ``constants`` are digests of text blocks that the host repeats there."""

    tag: str
    frame: bool = False
    main: bool = False
    children: list[Element] = field(default_factory=list)
    text: str | None = None
    count: str = "1"
    constants: frozenset[str] = frozenset()


def _marks(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element frames the page, and whether it is the main part."""
    frame, main = tag in FRAME_TAGS, tag in MAIN_NAMES
    if attributes and not frame:
        for name, *values in ATTRIBUTE.findall(attributes):
            value, name = "".join(values).lower(), name.lower()
            if name == "hidden" or (name == "role" and value in FRAME_ROLES):
                frame = True
            elif name == "role" or name == "itemprop":
                main |= value in ("main", "article", "articlebody")
            elif tag not in ("html", "body", "main"):
                # Articles carry many classes; only a whole one counts there.
                frame |= not FRAME_NAMES.isdisjoint(value.split() if tag == "article" else WORDS.findall(value))
    return frame, main and not frame


def parse(html: str) -> Element:
    """The page's elements. Missing and stray end tags are allowed."""
    root = Element("#page")
    open_ = [root]
    opened: Counter[str] = Counter()
    at = 0
    size = len(html)

    def text(s: str) -> None:
        if s and len(open_) > DEEPEST and open_[-1].frame:
            open_[DEEPEST - 1].children.append(Element(open_[-1].tag, True, children=[Element("#text", text=s)]))
        elif s:
            open_[:DEEPEST][-1].children.append(Element("#text", text=s))

    def close(i: int) -> None:
        opened.subtract(e.tag for e in open_[i:])
        del open_[i:]

    while at < size:
        m = TOKEN.search(html, at)
        if not m:
            text(html[at:])
            break
        text(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = ODD.sub("_", m[2].lower())
        if m[1]:
            for i in range(len(open_) - 1, 0, -1) if opened[tag] else ():
                if open_[i].tag == tag:
                    close(i)
                    break
                # An inline end tag doesn't end the block around it.
                if tag in INLINE and open_[i].tag not in INLINE:
                    break
            continue
        if tag not in INLINE:
            for i in range(len(open_) - 1, max(0, len(open_) - DEEPEST), -1):
                name = open_[i].tag
                if name == "p" or name in ENDS.get(tag, ()):
                    close(i)
                elif name in SCOPES.get(tag, ()) or (name not in INLINE and tag not in ENDS):
                    break
        element = Element(tag, *_marks(tag, m[3]))
        if len(open_) >= DEEPEST:
            element.frame |= open_[-1].frame
        open_[:DEEPEST][-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
        elif tag not in VOID:
            open_.append(element)
            opened[tag] += 1
    return root


def _kind(e: Element) -> tuple:
    return e.tag, e.frame, e.main


def _folded(children: list[Element]) -> list[Element]:
    """Each kind once: what comes back belongs to a repeated group."""
    out: dict[tuple, Element] = {}
    for c in children:
        known = out.get(_kind(c))
        out[_kind(c)] = _aligned(known, c) if known else c
        if known:
            out[_kind(c)].count = "*" if {known.count, c.count} & {"?", "*"} else "+"
    return list(out.values())


def _aligned(a: Element, b: Element) -> Element:
    """The wrapper of what ``a`` and ``b`` match."""
    if a.tag == "#text":
        return Element("#text", text=a.text if a.text == b.text else None, count=_either(a.count, b.count))
    x, y = a.children, b.children
    # The longest common order of kinds; what only one side has is optional.
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if _kind(x[i]) == _kind(y[j]) else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and _kind(x[i]) == _kind(y[j]):
            out.append(_aligned(x[i], y[j]))
            i, j = i + 1, j + 1
        elif j == len(y) or (i < len(x) and best[i + 1][j] >= best[i][j + 1]):
            out.append(_optional(x[i]))
            i += 1
        else:
            out.append(_optional(y[j]))
            j += 1
    return Element(a.tag, a.frame, a.main, _folded(out), count=_either(a.count, b.count))


def _either(a: str, b: str) -> str:
    many, none = bool({a, b} & {"+", "*"}), bool({a, b} & {"?", "*"})
    return "*" if many and none else "+" if many else "?" if none else "1"


def _optional(e: Element) -> Element:
    return Element(e.tag, e.frame, e.main, e.children, e.text, _either(e.count, "?"))


def template(page: Element) -> Element:
    """A page as a wrapper of itself, without blank text."""
    children = [template(c) for c in page.children if not (c.text and c.text.isspace())]
    return Element(page.tag, page.frame, page.main, _folded(children), page.text)


def infer_wrapper(pages: list[str]) -> Element:
    """The wrapper that all ``pages`` match."""
    wrapper = Element("#page")
    for i, html in enumerate(pages):
        one = template(parse(html))
        wrapper = _aligned(wrapper, one) if i else one
    return wrapper


def written(e: Element) -> str:
    """A wrapper as an expression: ``!`` marks a frame, ``=`` a main part, ``#``
    a text slot and ``@`` a constant; brackets hold what is inside."""
    mark = "!" if e.frame else "=" if e.main else ""
    inside = "" if e.tag == "#text" or e.frame else " ".join(written(c) for c in e.children)
    name = "".join(["#" if e.tag == "#text" else e.tag, *(f"@{c}" for c in sorted(e.constants))])
    return f"{mark}{name}{'(' + inside + ')' if inside else ''}{'' if e.count == '1' else e.count}"


def read_wrapper(text: str) -> Element:
    """The wrapper that :func:`written` wrote."""
    root = Element("")
    stack = [root]
    for mark, name, opens, ends, count in re.findall(r"([!=]?)([^\s()!=?+*]+)(\()?|(\))|([?+*])", text):
        if name:
            name, *constants = name.split("@")
            e = Element("#text" if name == "#" else name, mark == "!", mark == "=", constants=frozenset(constants))
            stack[-1].children.append(e)
            if opens:
                stack.append(e)
        elif ends:
            stack.pop()
        elif count:
            stack[-1].children[-1].count = count
    return root.children[0] if root.children else Element("#page")


def _has_main(e: Element) -> bool:
    return not e.frame and (e.main or any(map(_has_main, e.children)))


def _digest(*parts: str) -> str:
    return blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).hexdigest()


def _place(above: str, e: Element) -> str:
    """A digest of the kinds from the page down to ``e``."""
    return _digest(above, e.tag, "=" if e.main else "")


@dataclass
class Block:
    """A text block of a page outside its frames."""

    place: str
    text: str
    # Whether it lies in a main part, and whether it is a constant of the wrapper.
    inside: bool
    constant: bool
    # Whether it is a heading, the depth of its element, and the least depth
    # that the page came back to since the block before.
    heading: bool
    depth: int
    least: int


def _blocks(page: Element, wrapper: Element | None, places: bool = False) -> Iterator[Block]:
    line: list[str] = []
    least = 0

    def flush(home: tuple[str, Element | None], inside: bool, tag: str, depth: int) -> Iterator[Block]:
        nonlocal least
        block = " ".join(unescape("".join(line)).split())
        line.clear()
        if block:
            place, w = home
            yield Block(place, block, inside, bool(w and w.constants) and _digest(block) in w.constants, tag in HEADINGS, depth, least)
            least = depth

    def walk(e: Element, w: Element | None, home: tuple[str, Element | None], inside: bool, tag: str, depth: int) -> Iterator[Block]:
        nonlocal least
        slots = {_kind(s): s for s in w.children} if w else {}
        for c in e.children:
            if c.tag == "#text":
                line.append(c.text)
                continue
            if c.frame:
                continue
            known = slots.get(_kind(c))
            # A main part begins a block of its own, whatever its tag.
            block = c.tag not in INLINE or (c.main and not inside)
            if block:
                yield from flush(home, inside, tag, depth)
            elif c.tag in ("br", "td", "th"):
                line.append(" ")
            at = (_place(home[0], c) if places else "", known) if block else home
            name, level = (c.tag, depth + 1) if block else (tag, depth)
            yield from walk(c, known, at, inside or c.main, name, level)
            if block:
                yield from flush(at, inside or c.main, name, level)
                least = min(least, depth)

    top = ("", wrapper)
    yield from walk(page, wrapper, top, False, "", 0)
    yield from flush(top, False, "", 0)


def main_blocks(page: Element, wrapper: Element | None) -> Iterator[str]:
    """The text blocks of a page that aren't constants of the wrapper; if it has
    marked main parts, only those in them.

    A heading that a host repeats, such as "Summary", goes with what it heads:
    it stays if other text than constants follows in the element around it."""
    marked = _has_main(page)
    headings: list[Block] = []
    for block in _blocks(page, wrapper):
        headings = [h for h in headings if block.least >= h.depth - 1]
        if marked and not block.inside:
            continue
        if block.constant and block.heading:
            headings.append(block)
            continue
        if not block.constant:
            yield from (h.text for h in headings)
            yield block.text
        headings = []


def repeatable(page: Element) -> tuple[str, list[str]]:
    """A digest of the page's text, and what may belong to its template: its
    places, as ``place:``, and their blocks, as ``place:digest``. Places in main
    parts begin with ``=``."""
    blocks = list(_blocks(page, None, places=True))
    found = {("=" if b.inside else "") + b.place + end for b in blocks for end in (":", ":" + _digest(b.text))}
    return _digest(*(b.text for b in blocks)), sorted(found)


def with_constants(wrapper: Element, found: Iterable[str]) -> Element:
    """``wrapper`` with the constants given as ``place:digest``."""
    constants: dict[str, set[str]] = {}
    for f in found:
        place, _, digest = f.partition(":")
        constants.setdefault(place.lstrip("="), set()).add(digest)

    def put(e: Element, home: str) -> None:
        for c in e.children:
            if c.tag == "#text" or c.frame:
                continue
            at = home
            if c.tag not in INLINE or c.main:
                at = _place(home, c)
                c.constants = frozenset(constants.get(at, ()))
            put(c, at)

    wrapper.constants = frozenset(constants.get("", ()))
    put(wrapper, "")
    return wrapper


def repeated_texts(seen: DataFrame, least_pages: int, least_share: float, least_constant: float) -> DataFrame:
    """The constants of each host, (host, constants), from ``seen`` (host, page,
    texts), which holds what :func:`repeatable` gives for each page.

    Pages with the same text count once, so that copies of an article don't
    make it a constant. In main parts, at least ``least_constant`` of a place's
    blocks must be repeated ones."""
    texts = seen.where(F.size("texts") > 0).dropDuplicates(["host", "page"]).select("host", F.explode("texts").alias("text"))
    counts = texts.groupBy("host", "text").agg(F.count("*").alias("pages")).withColumn("place", F.substring_index("text", ":", 1))
    whole, repeated = F.col("text").endswith(":"), F.col("pages") >= least_pages
    places = counts.groupBy("host", "place").agg(
        F.max(F.when(whole, F.col("pages"))).alias("all_pages"),
        F.sum(F.when(~whole, F.col("pages"))).alias("blocks"),
        F.sum(F.when(~whole & repeated, F.col("pages"))).alias("repeated"),
    ).where("repeated > 0")
    settled = ~F.col("place").startswith("=") | (F.col("repeated") >= least_constant * F.col("blocks"))
    return (
        counts.where(~whole & repeated)
        .join(places, ["host", "place"])
        .where((F.col("pages") >= least_share * F.col("all_pages")) & settled)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("text")).alias("constants"))
    )


def host_wrappers(layouts: DataFrame, group: int = 64) -> DataFrame:
    """One wrapper for each host, (host, wrapper), from those of its pages.

    At most about ``group`` different ones are aligned in a task; what comes out
    is aligned in turn until each host has one."""

    def align(f: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(read_wrapper, sorted(f["wrapper"]))
        for other in others:
            first = _aligned(first, other)
        return pd.DataFrame({"host": [f["host"].iat[0]], "wrapper": [written(first)]})

    level = staged(layouts.distinct(), "layouts")
    while True:
        counts = level.groupBy("host").agg(F.count("*").alias("n"))
        if (counts.agg(F.max("n")).first()[0] or 0) <= 1:
            return level
        part = F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / group))
        groups = level.join(counts, "host").select("host", "wrapper", part.alias("part")).groupBy("host", "part")
        level = staged(groups.applyInPandas(align, "host string, wrapper string"), "layouts")


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", least_pages: int = 3, least_share: float = 0.1, least_constant: float = 0.9) -> DataFrame:
    """``pages`` without html, with ``text``, the main text, and ``wrapper``,
    the template of the page's host.

    A wrapper is inferred from all pages of a host and laid over each of them. A
    text block is a constant of the wrapper if at least ``least_pages`` pages of
    the host with different texts have it at one place, and at least
    ``least_share`` of those that have the place; in marked main parts, only if
    ``least_constant`` of the blocks there are repeated ones. Blocks of the text are joined by
    an empty line; character references are decoded and white space in a block
    is one space. A page without main text has the empty string.

    Pages are whole and any length; null is empty. Pages without a host share a
    wrapper. Equal rows each get their result, an empty table gives an empty
    result, and columns with the new names are replaced.
    """
    source = pages.select(F.struct(*[c for c in pages.columns if c != html]).alias("row"), host_of(F.col(url)).alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    @F.pandas_udf("wrapper string, page string, texts array<string>")
    def seen_in(htmls: pd.Series) -> pd.DataFrame:
        parsed = map(parse, htmls)
        return pd.DataFrame([(written(template(p)), *repeatable(p)) for p in parsed], columns=["wrapper", "page", "texts"])

    seen = staged(source.select("host", seen_in("html").alias("seen")).select("host", "seen.*"), "pages-seen")
    constants = repeated_texts(seen, least_pages, least_share, least_constant)

    @F.pandas_udf("string")
    def completed(templates: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([written(with_constants(read_wrapper(t), () if f is None else f)) for t, f in zip(templates, found)], dtype=object)

    inferred = host_wrappers(seen.select("host", "wrapper")).join(constants, "host", "left")
    wrappers = staged(inferred.select("host", completed("wrapper", "constants").alias("wrapper")), "wrappers")

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        known: dict[str, Element] = {}
        out = []
        for h, t in zip(htmls, templates):
            if t not in known:
                known[t] = read_wrapper(t)
            out.append("\n\n".join(main_blocks(parse(h), known[t])))
        return pd.Series(out, dtype=object)

    # Small tables of wrappers are sent to the pages; the size decides.
    found = source.join(wrappers, "host").withColumn("text", text_of("html", "wrapper"))
    return with_columns("row", found, {"text": F.col("text"), "wrapper": F.col("wrapper")})
