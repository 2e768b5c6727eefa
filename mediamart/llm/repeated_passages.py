"""Remove passages that repeat across documents, found by doubling the window length.

A window of 20 words can only repeat if the 10-word windows inside it do, and
those only if their 5-word windows do. So short windows are compared first, and
only those that repeat are extended to twice their length, until the full
length is reached or nothing is left.

Not every short window is needed. Each full window is represented by the
5-word window with the smallest hash inside it, which is the same wherever the
full window occurs; about one position in eight represents any. Texts that are
equal as a whole are compared as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mediamart.llm.common import table, text_key
from mediamart.sources.sinks import store

#: Words whose hash a task remembers before it starts afresh.
_REMEMBERED = 1_000_000
_A, _B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0x9E3779B97F4A7C15)
_LAST = (1 << 63) - 1


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """Hashes of a text's words, in order."""
        if len(self) > _REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows made of a left and a right part."""
    mixed = left * _A + (right ^ (right >> np.uint64(29))) * _B
    return mixed ^ (mixed >> np.uint64(31))


class Windows:
    """Hashes of a text's windows of a quarter, a half and the whole length, and which quarters represent a whole."""

    def __init__(self, words: np.ndarray, window: int) -> None:
        self.quarter = window // 4
        short = words
        for size in range(1, self.quarter):
            short = joined(short[:-1], words[size:])
        self.short = short
        self.half = joined(short[: -self.quarter], short[self.quarter :])
        self.full = joined(self.half[: -2 * self.quarter], self.half[2 * self.quarter :])
        self.inside = window - self.quarter + 1
        self.least = _sliding(short, self.inside, np.minimum)

    def representatives(self) -> np.ndarray:
        """Positions of the short windows that are the smallest inside some full window."""
        edge = np.zeros(self.inside - 1, np.uint64)
        highest = _sliding(np.concatenate([edge, self.least, edge]), self.inside, np.maximum)
        return np.flatnonzero(highest == self.short)

    def extended(self, at: np.ndarray, right: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Starts of the full windows represented at `at` whose half windows around it repeat.

        `right` and `left` tell whether the half window that begins with the
        representative, and the one that ends with it, repeat.
        """
        offset = np.arange(self.inside)
        starts = at[:, None] - offset
        inside = (starts >= 0) & (starts < len(self.full))
        repeats = (right[:, None] | (offset > 2 * self.quarter)) & (left[:, None] | (offset < self.quarter))
        own = self.least[np.where(inside, starts, 0)] == self.short[at][:, None]
        return np.unique(starts[inside & repeats & own])


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of `size` values, by runs of doubled length."""
    run, length = values, 1
    while 2 * length <= size:
        run, length = pick(run[:-length], run[length:]), 2 * length
    rest = size - length
    return pick(run[:-rest], run[rest:]) if rest else run


def _repeated(df: DataFrame, window: str, place: Column) -> DataFrame:
    """The rows of `df` whose `window` hash occurs at more than one place."""
    places = df.groupBy(window).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    return df.join(places.where("low != high").select(window), window, "left_semi")


def _short_windows(docs: DataFrame, window: int) -> DataFrame:
    """Representative short windows of every text, with the hashes of the half windows around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (text.as_py() or b"").split()
                if len(words) < window:
                    continue
                own = Windows(hashes.of(words), window)
                at = own.representatives()
                right, left = own.half[np.minimum(at, len(own.half) - 1)], own.half[np.maximum(at - own.quarter, 0)]
                parts.append((own.short[at], right, left, np.full(len(at), key), at))
            if parts:
                columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.view(np.int64)) for c in columns[:4]] + [pa.array(columns[4].astype(np.int32))],
                    ["short", "right", "left", "text_key", "at"],
                )

    return docs.select("text_key", F.col("text").cast("binary")).mapInArrow(
        run, "short long, right long, left long, text_key long, at int"
    )


def _full_windows(texts: DataFrame, window: int) -> DataFrame:
    """Full windows around the repeated half windows: hash, number of the text, start, and whether it repeats in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            parts = []
            for number, found, text in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                own = Windows(hashes.of(text.as_py().split()), window)
                at, side = np.divmod(np.asarray(found.as_py(), np.int64), 2)
                places, index = np.unique(at, return_inverse=True)
                sides = np.zeros((2, len(places)), bool)
                sides[side, index] = True
                starts = own.extended(places, sides[0], sides[1])
                full = own.full[starts]
                again = np.ones(len(full), bool)
                again[np.unique(full, return_index=True)[1]] = False
                parts.append((full.view(np.int64), np.full(len(full), number, np.int64), starts.astype(np.int32), again))
            if parts:
                columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["full", "number", "at", "again"])

    return texts.select("number", "found", F.col("text").cast("binary")).mapInArrow(
        run, "full long, number long, at int, again boolean"
    )


def _without(window: int):
    """Function that drops the covered words of one text, given the starts of its repeated windows."""

    def work(text: bytes, starts: list[int] | None, copy: bool) -> tuple[str, int, int]:
        words = text.split()
        if copy and len(words) >= window:
            return "", len(words), len(words)
        if not starts:
            return b" ".join(words).decode("utf-8", "replace"), len(words), 0
        steps = np.zeros(len(words) + 1, np.int64)
        at = np.asarray(starts)
        steps[at] += 1
        steps[at + window] -= 1
        kept = [word for word, covered in zip(words, np.cumsum(steps[:-1]).tolist(), strict=True) if not covered]
        return b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)

    return work


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every row of `docs` (`doc_id`, `text`) without the words of passages that occur earlier.

    A word goes when a window of `window` words (a multiple of 4) covers it whose
    word sequence also starts earlier: in a document with a smaller id, or in the
    same text. Returns `doc_id`, the remaining `text` (words joined by one space),
    `n_words` and `n_removed`. Windows are compared by 64-bit hashes, on the
    texts as given.

    Null texts have no words. Ids are integers or texts, which are compared byte by byte; null ids count as the largest. Repeated rows get
    the same result each; of different texts with one id, the order follows a
    hash of the text. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", text_key().alias("text_key"))
    if docs.schema["doc_id"].dataType == StringType():
        rank = F.coalesce(F.concat(F.lit("0"), "doc_id"), F.lit("1"))
    else:
        rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    # Numbers the distinct texts in the order of their first ids.
    texts = docs.groupBy("text_key").agg(F.min(rank).alias("first_id"))
    texts = texts.repartitionByRange("first_id", "text_key").sortWithinPartitions("first_id", "text_key")
    texts = store(texts.withColumn("number", F.monotonically_increasing_id()), "text-order")

    place = F.xxhash64("text_key", "at")
    short = _repeated(_short_windows(docs, window), "short", place)
    sides = F.array(*(F.struct(F.col(c).alias("half"), F.lit(i).alias("side")) for i, c in enumerate(("right", "left"))))
    half = short.select("text_key", "at", F.explode(sides).alias("it")).select("text_key", "at", "it.half", "it.side")
    half = _repeated(half, "half", place)
    found = half.groupBy("text_key").agg(F.collect_set(F.col("at") * 2 + F.col("side")).alias("found"))
    found = store(found, "repeated-halves")

    first = docs.withColumn("rank", rank).join(found.join(texts, "text_key"), "text_key").where("rank = first_id")
    full = store(_full_windows(first, window), "full-windows")
    earliest = full.groupBy("full").agg(F.min("number").alias("earliest"))
    later = full.join(earliest, "full").where("again OR number > earliest")
    starts = later.groupBy("number").agg(F.collect_set("at").alias("starts"))
    marked = store(texts.join(starts, "number", "left").drop("number"), "repeated-windows")

    work = _without(window)
    whole = docs.join(marked, "text_key").select("doc_id", (rank > F.col("first_id")).alias("copy"), "starts", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, copies, starts, texts = (batch.column(i) for i in range(4))
            rows = [
                work(text.as_py() or b"", at.as_py(), copy.as_py()) for copy, at, text in zip(copies, starts, texts, strict=True)
            ]
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, text string, n_words long, n_removed long"
    )


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages of 20 words or more that occur earlier."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
