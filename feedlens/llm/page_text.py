"""The main text of web pages, by comparing each page with the one nearest to it by address.

Pages are ordered by host and path, and each is paired with the nearest page on the same host that
tells another story: copies of one story, fetched twice, would take each other for template. Both
are cut into lines, one for each block element, and the lines outside their articles are aligned
by longest common subsequence: what both have in the same order belongs to the site's template
and goes. A template also has lines that differ from page to page, so those that the markup names
as menu, footer, advert and the like go as well. Lines that the markup names as article stay:
a neighbour may quote them. About all other lines the comparison decides, also beside an article:
a page may tell its story in plain blocks and use article elements for teasers.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose whole content is never article text.
SKIPPED = frozenset("head nav header footer aside form button select textarea dialog menu iframe svg canvas object template noscript".split())
#: Elements whose content is not markup.
_RAW = re.compile(r"(?is)<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\2\s*>|\Z)|<[!?][^>]*>")
_TAG = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<(/?)([A-Za-z][A-Za-z0-9:-]*)([^>]*)>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Classes, ids and roles that name a part of the page outside the article. Only whole names count:
#: "has-sidebar" or "comments-open" tell something about an element that may hold the article.
_OUTSIDE = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice popup promo related replies responses
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    ad-banner ad-container ad-slot ad-wrapper comment-list comments-area comments-section cookie-banner cookie-notice disqus_thread
    main-menu main-nav nav-menu newsletter-signup related-articles related-posts related-stories share-buttons site-footer site-header
    site-nav social-links social-share widget-area""".split()
)
#: Words that put an element outside also in a name of several words, if the others only tell what kind of part it is.
_OUTSIDE_WORDS = frozenset("ad ads advert adverts comment comments cookie disqus nav newsletter related share sharing sidebar social sponsor sponsored".split())
_PART_WORDS = frozenset("area bar block box container group list module panel reader readers section site slot thread unit user widget wrap wrapper zone".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these is closed by the next of its kind.
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

ARTICLE, PLAIN, OUTSIDE = "article", "plain", "outside"
#: While a page is read: text of an element that its names put outside, and of an article in such an element.
_NAMED, _INNER = "named", "inner"
#: A line's text and what the markup says about its place.
Line = tuple[str, str]
#: Share of the text outside named parts from which two pages tell the same story.
SAME = 0.9
#: Bits of the alignment table that are held at once.
_TABLE_BITS = 1 << 28


def _without_raw(found: re.Match) -> str:
    """What stands for content that isn't markup: character data as it is, nothing for a comment, which may be inside a word."""
    if found[1] is not None:
        return html.escape(found[1])
    return " " if found[2] else ""


@lru_cache(1 << 14)
def _outside(name: str) -> bool:
    """Whether a class, id or role names a part of the page outside the article."""
    words = set(re.split("[-_]+", name))
    return name in _OUTSIDE or bool(words & _OUTSIDE_WORDS) and words <= _OUTSIDE_WORDS | _PART_WORDS


def page_lines(page: str) -> list[Line]:
    """The text of each block element with its place, in page order.

    Scripts, styles, comments and the head are no text. Character references are decoded and
    white space inside a block becomes one space. Elements may be left open or closed in the
    wrong order; an end tag closes the nearest open one. An article in an element whose names put it
    outside is the page's article if there is no other; else it is a comment or a teaser.
    """
    page = _RAW.sub(_without_raw, page)
    lines: list[Line] = []
    text: list[str] = []
    stack: list[tuple[str, str]] = []
    place, at = PLAIN, 0

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, place))
        text.clear()

    for m in _TAG.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        closing, name, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        name = name.lower()
        if name not in _INLINE:
            flush()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in _VOID and not rest.endswith("/"):
            if name in _CLOSES_ITSELF and stack and stack[-1][0] == name:
                stack.pop()
            stack.append((name, _place(name, rest, stack[-1][1] if stack else PLAIN)))
        place = stack[-1][1] if stack else PLAIN
    text.append(page[at:])
    flush()
    inner = OUTSIDE if any(place == ARTICLE for _, place in lines) else ARTICLE
    final = {_NAMED: OUTSIDE, _INNER: inner}
    return [(line, final.get(place, place)) for line, place in lines]


def _place(name: str, attributes: str, above: str) -> str:
    """Where an element's text belongs; an article's own header holds its title."""
    inside = above in (ARTICLE, _INNER)
    if above == OUTSIDE or name in SKIPPED and not (name == "header" and inside):
        return OUTSIDE
    if name in ("article", "main"):
        return _INNER if above in (_NAMED, _INNER) else ARTICLE
    if above == _NAMED or name in ("html", "body") or name == "header" and inside:
        return above
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
    return _NAMED if any(map(_outside, names.lower().split())) else above


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of both lists.

    A row of the alignment table is one integer with a bit for each line of ``b``: 0 where the
    common length grows. Tables beyond ``_TABLE_BITS`` are split in half and solved in parts.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    edges = [*range(start), *range(len(a) - end, len(a))]
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return edges
    if len(a) > 1 and len(a) * len(b) > _TABLE_BITS:
        half = len(a) // 2
        before = _lengths(_rows(a[:half], b)[-1], len(b))
        after = _lengths(_rows(a[half:][::-1], b[::-1])[-1], len(b))[::-1]
        cut = max(range(len(b) + 1), key=lambda j: before[j] + after[j])
        inner = common_lines(a[:half], b[:cut]) + [half + i for i in common_lines(a[half:], b[cut:])]
        return sorted(edges + [start + i for i in inner])
    rows = _rows(a, b, keep=True)
    i, j, inner = len(a), len(b), []
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            inner.append(start + i)
        else:
            i -= 1
    return sorted(edges + inner)


def _rows(a: list[str], b: list[str], keep: bool = False) -> list[int]:
    """The table's rows, or only the last one."""
    full = (1 << len(b)) - 1
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    rows = [full]
    for line in a:
        row = rows[-1]
        both = row & places.get(line, 0)
        rows.append((row + both | row - both) & full)
        if not keep:
            del rows[0]
    return rows


def _lengths(row: int, n: int) -> list[int]:
    """Common length with each prefix of ``b``, from a row."""
    return list(accumulate((bit == "0" for bit in reversed(f"{row:0{n}b}")), initial=0))


def same_story(a: Counter[str], b: Counter[str]) -> bool:
    """Whether two bodies are copies that differ in little, such as a date or a counter."""
    size = lambda lines: sum(len(line) * n for line, n in lines.items())
    return size(a & b) >= SAME * max(size(a), size(b))


def body(lines: list[Line]) -> Counter[str]:
    """The lines that the markup doesn't put outside the article."""
    return Counter(text for text, place in lines if place != OUTSIDE)


def main_text(lines: list[Line], nearest: list[Line] | None) -> str:
    """The article of a page, given the lines of the nearest page on its host with another story.

    Without such a page nothing tells the template from the article, and unnamed lines all stay.
    """
    shared: set[int] = set()
    if nearest and any(place == PLAIN for _, place in lines):
        rest = [k for k, (_, place) in enumerate(lines) if place != ARTICLE]
        shared = {rest[i] for i in common_lines([lines[k][0] for k in rest], [text for text, place in nearest if place != ARTICLE])}
    return " ".join(text for k, (text, place) in enumerate(lines) if place == ARTICLE or place == PLAIN and k not in shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url`` and ``text`` (the article; empty if there is none) for every page.

    Sorting by host and path over ranges of rows keeps a large host in many tasks; the first
    story of a range is compared with its successor. Rows without a host are compared with none.
    """
    address = F.lower(F.coalesce("url", F.lit("")))
    placed = pages.select(
        "page_id",
        "url",
        "html",
        F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1).alias("__host"),
        F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1).alias("__path"),
    )
    order = ["__host", "__path", "page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None  # the host of the pages below
        last = other = None  # the page before the current one, and the nearest before it with another story; each with its body
        waiting: list[tuple] = []  # pages with unnamed lines from the first story of the host in this range
        id_type = None

        def settle(nearest: list[Line] | None) -> list[tuple]:
            done = [(page_id, url, main_text(lines, nearest)) for page_id, url, lines in waiting]
            waiting.clear()
            return done

        for batch in batches:
            out, id_type = [], batch.schema.field("page_id").type
            for page_id, url, source, host in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "__host"))):
                lines = page_lines(source or "")
                if host != at or host == "":
                    out += settle(None)
                    at, last, other = host, None, None
                page = lines, body(lines)
                if last and not same_story(page[1], last[1]):
                    out += settle(lines)
                    other = last
                last = page
                if other or all(place != PLAIN for _, place in lines):
                    out.append((page_id, url, main_text(lines, other and other[0])))
                else:
                    waiting.append((page_id, url, lines))
            yield result(out, id_type)
        if waiting:
            yield result(settle(None), id_type)

    def result(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, urls, texts = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(ids, id_type), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
