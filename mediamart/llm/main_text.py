"""Main text of web pages: page structure, and differences between neighbouring pages of a host.

A page is cut into lines, one for each block of text. Each page is then paired
with the pages next to it when its host's URLs are sorted by path, since those
most likely come from the same template. The lines of a pair are aligned by
their longest common subsequence; what they share is the template's text and
goes, and what only the page itself has stays, such as a headline above its
article. Two kinds of text are not up to the comparison: what the page marks as
navigation, notice, advert, form or comment goes although it differs from page
to page, and an article stays whole although its neighbour quotes or copies it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from mediamart.llm.common import map_texts, table
from mediamart.sources.sinks import store

#: Elements whose content is never text of the page.
SILENT = frozenset("head script style noscript template iframe object svg canvas audio video map select textarea".split())
#: Elements that hold menus, headers, footers, sidebars and forms.
FURNITURE = frozenset("nav header footer aside form button dialog menu".split())
#: Words of a class, id or role that mark an element as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related reply replies "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold the page's own text.
ARTICLE = frozenset(("article", "main"))
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text; all others begin a new line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that a following block ends when their own end is missing.
_LOOSE = frozenset("p li dt dd tr td th option b i em strong span a font u small".split())

_START = re.compile(r"<(?:(!--|!\[CDATA\[)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_END = {"!--": "-->", "![CDATA[": "]]>"}
#: The rest of a tag, whose quoted values may hold ">".
_ATTRIBUTES = re.compile(r"[^>\"']*+(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*+)*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: What markup says about a line.
OPEN, INSIDE, OUTSIDE = 0, 1, 2


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE:
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    for name in " ".join(part for found in _NAMES.findall(attributes) for part in found).lower().split():
        parts = re.split(r"[^a-z]+", name)
        # "has-sidebar" describes the element's surroundings.
        if parts[0] not in ("has", "with", "no") and not FURNITURE_NAMES.isdisjoint(parts):
            return True
    return False


class _Markup:
    """Finds where the markup of one page ends, in time that grows with the page however broken it is."""

    def __init__(self, html: str) -> None:
        self.html, self.missing, self.quotes_close = html, set(), True

    def after(self, mark: str, at: int) -> int:
        """The position after the next `mark`, or -1; a mark that is missing once is not sought again."""
        found = -1 if mark in self.missing else self.html.find(mark, at)
        if found < 0:
            self.missing.add(mark)
            return -1
        return found + len(mark)

    def after_tag(self, at: int) -> int:
        """The position after the tag whose attributes begin at `at`, or -1.

        Once a quote stays open to the end of the page, quotes no longer count.
        """
        if self.quotes_close and ">" not in self.missing:
            if found := _ATTRIBUTES.match(self.html, at):
                return found.end()
            self.quotes_close = False
        return self.after(">", at)


def lines_of(html: str) -> list[tuple[str, int]]:
    """The lines of a page, character references decoded and white space made single, with `OPEN`, `INSIDE` or `OUTSIDE`.

    What looks like markup but never ends is text, except for a comment, which then holds the rest of the page.
    """
    lines: list[tuple[str, int]] = []
    words: list[str] = []
    open_elements: list[tuple[str, int]] = []
    depth_of: Counter[str] = Counter()
    markup = _Markup(html)
    state, at, end = OPEN, 0, len(html)

    def finish() -> None:
        if line := " ".join(unescape("".join(words)).split()):
            lines.append((line, state))
        words.clear()

    def closes(tag: str) -> bool:
        """Whether an end tag closes an element; an inline or loose one closes nothing that encloses a block."""
        if tag not in _LOOSE:
            return depth_of[tag] > 0
        return tag in takewhile(_LOOSE.__contains__, (name for name, _ in reversed(open_elements)))

    while at < end:
        found = _START.search(html, at)
        words.append(html[at : found.start() if found else end])
        if not found:
            break
        tag = (found[3] or "").lower()
        at = markup.after_tag(found.end()) if tag else markup.after(_END.get(found[1], ">"), found.end())
        if at < 0 and found[1] == "![CDATA[":
            at = markup.after(">", found.end())
        if at < 0:
            if found[1] == "!--":
                break
            words.append(found[0])
            at = found.end()
            continue
        if not tag:
            continue
        if tag not in _INLINE:
            finish()
        attributes = html[found.end() : at - 1]
        if found[2]:
            if closes(tag):
                name = before = None
                while name != tag:
                    name, before = open_elements.pop()
                    depth_of[name] -= 1
                if before != state:
                    finish()
                state = before
        elif tag in SILENT:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = closing.end() if closing else end
        elif tag not in _VOID and not attributes.endswith("/"):
            inner = state
            if state == OPEN and tag in ARTICLE:
                inner = INSIDE
            elif state != OUTSIDE and _is_furniture(tag, attributes):
                inner = OUTSIDE
            if inner != state:
                finish()
            if tag not in _LOOSE or inner != state:
                open_elements.append((tag, state))
                depth_of[tag] += 1
            state = inner
    finish()
    return lines


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in `a` of a longest common subsequence with `b`.

    Walks `a` and keeps, for every length, the chain of matches that ends
    earliest in `b`; only lines that occur in both texts cost anything. Equal
    lines at both ends always belong to such a sequence and are set aside first.
    """
    least = min(len(a), len(b))
    head = next((i for i in range(least) if a[i] != b[i]), least)
    tail = next((i for i in range(least - head) if a[-1 - i] != b[-1 - i]), least - head)
    if head or tail:
        inner = shared_lines(a[head : len(a) - tail], b[head : len(b) - tail])
        return [*range(head), *(head + i for i in inner), *range(len(a) - tail, len(a))]
    places: dict[int, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            length = bisect_left(ends, j)
            chain = (i, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[length], chains[length] = j, chain
    shared, chain = [], chains[-1] if chains else None
    while chain:
        shared.append(chain[0])
        chain = chain[1]
    return shared[::-1]


def _outline(html: bytes) -> tuple[list[int], list[int]]:
    """Hashes of a page's lines, and what markup says about each."""
    lines = lines_of(html.decode("utf-8", "replace"))
    hashes = [int.from_bytes(xxhash.xxh64_digest(line.encode()), "big", signed=True) for line, _ in lines]
    return hashes, [mark for _, mark in lines]


def _remaining(html: bytes, shared: list[int] | None) -> str:
    """The article's lines and the unmarked lines that are not `shared`.

    A page that was compared with none (`shared` is None) goes by its article, if it has one.
    """
    lines = lines_of(html.decode("utf-8", "replace"))
    if shared is None and any(mark == INSIDE for _, mark in lines):
        return " ".join(line for line, mark in lines if mark == INSIDE)
    template = set(shared or ())
    return " ".join(line for at, (line, mark) in enumerate(lines) if mark == INSIDE or (mark == OPEN and at not in template))


def _shared_with(page: dict, other: dict) -> Iterator[dict]:
    """The open lines of `page` that `other` has too, perhaps none; nothing for a page without open lines."""
    shared = shared_lines(page["hashes"], other["hashes"])
    if OPEN in page["marks"]:
        shared = [i for i in shared if page["marks"][i] == OPEN]
        yield {c: page[c] for c in ("host", "outline")} | {"shared": shared, "near": page["folder"] == other["folder"]}


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page with the one before it where both have the same host and `stretch`.

    The first and the last page are passed on with the number of the gap
    beside them in place of their stretch, for a comparison across the gap.
    """
    previous = schema = None
    for batch in batches:
        schema = batch.schema.append(pa.field("shared", pa.list_(pa.int32()))).append(pa.field("near", pa.bool_()))
        rows = []
        for page in batch.to_pylist():
            if previous is None:
                rows.append(page | {"stretch": page["stretch"] - 1})
            elif all(page[c] == previous[c] for c in ("stretch", "host")):
                rows += [*_shared_with(previous, page), *_shared_with(page, previous)]
            previous = page
        yield pa.RecordBatch.from_pylist(rows, schema)
    if previous is not None:
        yield pa.RecordBatch.from_pylist([previous], schema)


def _shared_with_neighbours(placed: DataFrame) -> DataFrame:
    """`host`, `outline` and the positions of the lines that a page shares with its neighbours by path.

    Neighbours in the page's own folder count; where it has none there, those in the next folders do.

    Pages of a host with the same lines count as one, at the first of their
    paths, so copies never stand between a page and its neighbour. Pages are sorted over all tasks, so a host of any size is split into even
    stretches. Two pages a stretch, its first and its last, are compared in a
    second step. Every stretch but the last holds pages, as Spark takes the
    bounds between stretches from the pages themselves.
    """
    first = [F.min(F.struct("folder", "path")).alias("place"), F.first("hashes").alias("hashes"), F.first("marks").alias("marks")]
    order = ["host", "place", "outline"]
    pages = placed.groupBy("host", "outline").agg(*first)
    pages = pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("folder", F.col("place.folder")).drop("place")
    pages = pages.withColumn("stretch", F.spark_partition_id())
    columns = [StructField(field.name, field.dataType) for field in pages.schema]
    schema = StructType([*columns, StructField("shared", ArrayType(IntegerType())), StructField("near", BooleanType())])
    compared = store(pages.mapInArrow(_compare_in_order, schema), "page-neighbours")
    ends = compared.where("shared is null").drop("shared", "near").repartition("stretch").sortWithinPartitions("stretch")
    found = compared.unionByName(ends.mapInArrow(_compare_in_order, schema)).where("shared is not null")
    near, every = (F.flatten(F.collect_list(lines)) for lines in (F.when(F.col("near"), F.col("shared")), F.col("shared")))
    return found.groupBy("host", "outline").agg(F.when(F.bool_or("near"), near).otherwise(every).alias("shared"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and the main `text` of every row of `pages` (`page_id`, `url`, `html`).

    Pages without a URL, and pages alone on their host, have no neighbour and go
    by their markup only. Exact copies say nothing about the template: each is
    compared with the nearest pages that differ from it. Null and
    empty pages have an empty text. Repeated rows are returned each; an empty
    table gives an empty result.
    """
    keyed = pages.select("page_id", "url", F.xxhash64("url", "html").alias("page_key"), "html")
    outlines = store(
        map_texts(keyed, "html", {"hashes": "array<bigint>", "marks": "array<int>"}, lambda: _outline), "page-outlines"
    )
    path = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    placed = outlines.where("url is not null").select(
        "page_id",
        "page_key",
        "hashes",
        "marks",
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(path, r"^(.*/)[^/]+/?$", 1).alias("folder"),
        path.alias("path"),
        F.xxhash64("hashes", "marks").alias("outline"),
    )
    shared = _shared_with_neighbours(placed).join(placed.select("page_id", "page_key", "host", "outline").distinct(), ["host", "outline"])
    shared = shared.select(F.col("page_id").alias("other_id"), F.col("page_key").alias("other_key"), "shared")
    found = keyed.join(
        shared, F.col("page_id").eqNullSafe(F.col("other_id")) & (F.col("page_key") == F.col("other_key")), "left"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _remaining(html.as_py() or b"", lines.as_py())
                for html, lines in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    columns = found.select("page_id", "url", F.col("html").cast("binary"), "shared")
    return columns.mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page, with its length in characters."""
    return extract_main_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
