"""Main text of web pages by the distribution of text over the page's lines.

Markup is stripped into one line per block element.  Menus, adverts and the like
count as one empty line between texts, unless they hold most of the text.  The text
lengths are summed over a sliding window of lines: the first surge of the sum
starts the main text, the dive to nothing after the last surge ends it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices
from lexiflow.session import read_table

WINDOW = 3
SURGE_CHARS = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|math|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
_ASIDES = frozenset("nav footer aside form head menu dialog button select".split())
#: Words in class, id or role that mark a part of the page as something other than main text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
#: Words that only say what kind of box a part is, as in "share-buttons" or "comment-body".
_BOX_WORDS = frozenset(
    "area bar block body bottom box button buttons card center column container content entry footer form frame global group head header "
    "holder icon icons inner item items label left link links list main module outer page panel post posts primary right row secondary section "
    "site slot small space strip tag text title top unit wrap wrapper zone".split()
)
#: Elements whose end tag may be left out: those whose start ends them, and the elements within which that holds.
_P_ENDERS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul li dt dd tr td th tbody thead tfoot".split()
)
_ROW_GROUPS = frozenset("tbody thead tfoot".split())
_ENDED_BY = {
    "p": (_P_ENDERS, frozenset("table td th caption button".split())),
    "li": (frozenset(["li"]), frozenset("ul ol menu table td th".split())),
    "dt": (frozenset(["dt", "dd"]), frozenset("dl table td th".split())),
    "dd": (frozenset(["dt", "dd"]), frozenset("dl table td th".split())),
    "td": (frozenset(["td", "th", "tr"]) | _ROW_GROUPS, frozenset(["table"])),
    "th": (frozenset(["td", "th", "tr"]) | _ROW_GROUPS, frozenset(["table"])),
    "tr": (frozenset(["tr"]) | _ROW_GROUPS, frozenset(["table"])),
    **{name: (_ROW_GROUPS, frozenset(["table"])) for name in _ROW_GROUPS},
    "option": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "head": (frozenset(["body"]), frozenset()),
}
_ENDERS = {ender: [name for name, (enders, _) in _ENDED_BY.items() if ender in enders] for ender in frozenset().union(*(e for e, _ in _ENDED_BY.values()))}
#: End tags within a table cell do not end elements around the table, save for those of the table itself.
_CELLS = frozenset("td th caption".split())
_AROUND_CELLS = frozenset("td th caption tr tbody thead tfoot table body html".split())


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDES or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        found = _LABELS.findall(attributes) if name == "article" else []
    else:
        found = _LABELS.findall(attributes)
    marks = _ASIDE_WORDS if in_article else _ASIDE_WORDS | _HEADER_WORDS
    labels = [frozenset(re.findall("[a-z]+", label)) for several in found for label in "".join(several).lower().split()]
    return any(words & marks and words <= marks | _BOX_WORDS for words in labels)


def _tags(page: str) -> Iterator[re.Match]:
    """Tags and comments; after the last ``>`` only a comment can start, so no search runs to the end again and again."""
    last, start = page.rfind(">"), page.find("<")
    while start >= 0:
        if start > last:
            start = page.find("<!--", start)
            if start < 0:
                return
        tag = _MARKUP.match(page, start)
        if tag:
            yield tag
        start = page.find("<", tag.end() if tag else start + 1)


def _element_ends(names: list[str], closing: list[bool]) -> list[int]:
    """For each start tag, the number of the first tag after its element; end tags left out are where HTML implies them."""
    ends = [len(names)] * len(names)
    opened: list[int] = []
    counts: Counter[str] = Counter()

    def end(depth: int, following: int) -> None:
        for number in opened[depth:]:
            ends[number] = following
            counts[names[number]] -= 1
        del opened[depth:]

    for number, name in enumerate(names):
        if closing[number]:
            if not counts[name]:
                continue
            for depth in range(len(opened) - 1, -1, -1):
                other = names[opened[depth]]
                if other == name:
                    end(depth + 1, number)
                    end(depth, number + 1)
                    break
                if other in _CELLS and name not in _AROUND_CELLS:
                    break
        elif name:
            ended = [other for other in _ENDERS.get(name, ()) if counts[other]]
            for other in ended:
                for depth in range(len(opened) - 1, -1, -1):
                    if names[opened[depth]] == other:
                        end(depth, number)
                        break
                    if names[opened[depth]] in _ENDED_BY[other][1]:
                        break
            if name not in _VOID:
                opened.append(number)
                counts[name] += 1
    return ends


def _text_before(page: str, tags: list[re.Match], names: list[str], closing: list[bool]) -> list[int]:
    """Characters of text outside links before each tag and, last, in the whole page."""
    total, place, in_link, before = 0, 0, False, []
    for tag, name, closes in zip(tags, names, closing):
        if not in_link and tag.start() > place:
            total += len(page[place : tag.start()].strip())
        before.append(total)
        place = tag.end()
        if name == "a":
            in_link = not closes
    return [*before, total + (0 if in_link else len(page[place:].strip()))]


def page_lines(page: str) -> tuple[list[str], np.ndarray]:
    """Text of each block of a page, and the length with which it counts.

    Text outside an article or main element counts nothing if the page has such
    an element; otherwise text within links does not count.  Parts that are
    not main text give one empty line between texts.  An element with most of the text of the
    longest main element, of the longest article or, without these, of the page
    is never such a part, whatever it is called.
    """
    tags = list(_tags(page))
    names, closing = [(tag["name"] or "").lower() for tag in tags], [bool(tag["close"]) for tag in tags]
    ends, before = _element_ends(names, closing), _text_before(page, tags, names, closing)
    longest: dict[str, tuple[int, int, int]] = {}
    for number, name in enumerate(names):
        if name in ("main", "article") and not closing[number]:
            longest[name] = max(longest.get(name, (-1, 0, 0)), (before[ends[number]] - before[number], number, ends[number]))
    cores = list(longest.values()) or [(before[-1], 0, len(tags))]

    def holds_most(start: int, end: int) -> bool:
        return any(2 * (before[min(end, last)] - before[max(start, first)]) > size for size, first, last in cores if first < end and start < last)

    lines: list[str] = []
    weights: list[tuple[int, int]] = []
    parts: list[str] = []
    linked = articles = in_link = 0
    seen_article = False

    def end_line() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            lines.append(text)
            weights.append((len(text) if articles else 0, len(text) if 2 * linked <= len(text) else 0))
        parts.clear()
        linked = 0

    place = following = 0
    for number, (tag, name) in enumerate(zip(tags, names)):
        if number < following:
            continue
        if tag.start() > place:
            parts.append(page[place : tag.start()])
            linked += in_link and tag.start() - place
        place = tag.end()
        if name in _BLOCKS:
            end_line()
        elif name == "br":
            parts.append(" ")
        if closing[number]:
            articles -= name in ("article", "main") and articles > 0
            in_link = in_link and name != "a"
        elif name and name not in _VOID and _is_aside(name, tag["attributes"], articles > 0) and not holds_most(number, ends[number]):
            end_line()
            if lines and lines[-1]:
                lines.append("")
                weights.append((0, 0))
            following = ends[number]
            # an end tag belongs to its element, a tag that implies the end does not
            ended = following > number + 1 and closing[following - 1] and names[following - 1] == name
            place = tags[following - 1].end() if ended else tags[following].start() if following < len(tags) else len(page)
        elif name in ("article", "main"):
            articles += 1
            seen_article = True
        elif name == "a":
            in_link = 1
    parts.append(page[place:])
    end_line()
    return lines, np.array([inside if seen_article else open_text for inside, open_text in weights], dtype=np.int64)


def main_text(page: str | None, window: int = WINDOW, surge_chars: int = SURGE_CHARS) -> str:
    """Main text of one page, one line per block; empty if there is none.

    Sums of at least ``surge_chars`` characters over ``window`` lines are a
    surge; text between two surges is kept however short, links included.  Pages with less text
    than that surge at their largest sum, and in a marked article any text does.
    """
    if not page:
        return ""
    lines, lengths = page_lines(page)
    if not lengths.any():
        return ""
    marked = re.search(r"<(?:article|main)\b", page, re.IGNORECASE)
    sums = np.convolve(np.concatenate([lengths, np.zeros(window - 1, np.int64)]), np.ones(window, np.int64), "valid")
    surge = 1 if marked else min(surge_chars, int(sums.max()))
    flowing = np.concatenate([[0], (sums > 0).astype(np.int8), [0]])
    runs = zip(np.flatnonzero(np.diff(flowing) == 1), np.flatnonzero(np.diff(flowing) == -1))
    surging = [(start, dive) for start, dive in runs if sums[start:dive].max() >= surge]
    counted = np.flatnonzero(lengths[surging[0][0] : surging[-1][1]]) + surging[0][0]
    return "\n".join(lines[i] for i in (counted if marked else range(counted[0], counted[-1] + 1)) if lines[i])


def extract_main_text(pages: DataFrame, window: int = WINDOW, surge_chars: int = SURGE_CHARS) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every row of ``pages``.

    Reads the column ``html``; a null or empty page gives an empty text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            texts = [main_text(page.as_py(), window, surge_chars) for page in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return columns.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
