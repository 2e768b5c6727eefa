"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

A fingerprint bit is set when more than half of the document's word shingles
have it set in their XXH64 hash. Documents link when their fingerprints differ
in at most `radius` bits, and linked documents form groups.

Equal fingerprints are one point, so a third of the corpus being one text costs
nothing. Points are dealt into shards by the bits they share: with the 64 bits
cut into `radius` + 2 blocks, two linked points agree on at least two whole
blocks, so every link meets inside a shard of some pair of blocks. Each shard
is indexed by a BK-tree, whose children hang on edges numbered by the Hamming
distance to their parent; a search follows only the edges that can lead to a
point within the radius. Shards that are too large for one tree are dealt again
by the bits that are still free. A shard reports no more links than it has
points: enough to connect what is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.llm.common import map_texts, table, text_key
from mediamart.operators.graph import connected_components
from mediamart.sources.sinks import store

_ALL = (1 << 64) - 1
#: Hashes whose bits are counted at once.
_SPAN = 1 << 15


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text; fewer words than a shingle count as one shingle, none give zero."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SPAN):
        part = hashes[start : start + _SPAN].astype("<u8", copy=False).view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`doc_id`, `text_key` and the signed 64-bit `fingerprint` of every row of `docs`."""

    def start():
        return lambda text: (int(np.uint64(fingerprint(text, shingle)).astype(np.int64)),)

    return map_texts(docs.select("doc_id", text_key().alias("text_key"), "text"), "text", {"fingerprint": "bigint"}, start)


def block_masks(free: int, radius: int) -> list[int]:
    """Masks of every pair of blocks when the bits of `free` are cut into `radius` + 2 blocks."""
    bits = [b for b in range(64) if free >> b & 1]
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, radius + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


class BKTree:
    """A metric tree over fingerprints: `children[i]` maps a Hamming distance to one child of node `i`."""

    def __init__(self) -> None:
        self.points: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, point: int) -> int:
        """Hang a new point below the node at the end of its own path of distances; returns its number."""
        self.points.append(point)
        self.children.append({})
        number = len(self.points) - 1
        node = 0
        while number:
            distance = (self.points[node] ^ point).bit_count()
            child = self.children[node].setdefault(distance, number)
            if child == number:
                break
            node = child
        return number

    def near(self, point: int, radius: int) -> Iterator[int]:
        """Numbers of the points within `radius` bits."""
        waiting = [0] if self.points else []
        while waiting:
            node = waiting.pop()
            distance = (self.points[node] ^ point).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    waiting.append(child)


def shard_links(points: list[int], radius: int) -> list[tuple[int, int]]:
    """For each point linked inside the shard, itself and the smallest point it is connected to there."""
    tree, parent = BKTree(), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for point in points:
        found = list(tree.near(point, radius))
        number = tree.add(point)
        parent.append(number)
        for other in found:
            a, b = root(other), root(number)
            parent[max(a, b)] = min(a, b)
    return [(points[i], points[root(i)]) for i in range(len(points)) if root(i) != i]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(points: DataFrame, radius: int = 2, tree_points: int = 512) -> DataFrame:
    """Links `a`, `b` that connect the distinct fingerprints (column `fingerprint`) within `radius` bits.

    Shards with more than `tree_points` points are dealt again by their free
    bits, until every tree is small or no more than `radius` + 2 bits are free.
    """
    spark = points.sparkSession
    masks = {0: block_masks(_ALL, radius)}
    waiting, ready = points.select("fingerprint", F.lit(0).cast("long").alias("mask")), None
    while True:
        steps = [(_signed(m), _signed(m | more)) for m, inner in masks.items() for more in inner]
        finer = spark.createDataFrame(steps, "mask long, finer long")
        dealt = waiting.join(F.broadcast(finer), "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("shard")
        )
        sizes = dealt.groupBy("mask", "shard").agg(F.count("*").alias("n")).where("n > 1")
        dealt = store(dealt.join(sizes, ["mask", "shard"]), "simhash-shards")
        masks = {m | more: block_masks(_ALL & ~(m | more), radius) for m, inner in masks.items() for more in inner}
        last = any(len(inner) == 0 or 0 in inner for inner in masks.values())
        small = dealt if last else dealt.where(F.col("n") <= tree_points)
        ready = small if ready is None else ready.unionByName(small)
        waiting = dealt.where(F.col("n") > tree_points).select("fingerprint", "mask")
        if last or waiting.isEmpty():
            break

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []

        def report() -> Iterator[pa.RecordBatch]:
            found = shard_links([p % (1 << 64) for p in members], radius) if len(members) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_signed(pair[i]) for pair in found], pa.int64()) for i in range(2)], ["a", "b"]
                )

        for batch in batches:
            for mask, key, point in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (mask, key) != shard:
                    yield from report()
                    shard, members = (mask, key), []
                members.append(point)
        yield from report()

    return (
        ready.select("mask", "shard", "fingerprint")
        .repartition("mask", "shard")
        .sortWithinPartitions("mask", "shard", "fingerprint")
        .mapInArrow(search, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row of `docs` (`doc_id`, `text`) with its `fingerprint` and group.

    `component_id` is the smallest id in the row's group, the row itself
    included; `first_row` holds the id and text key of the document that stands
    for the group. Null and empty texts have fingerprint zero and link like any
    other. Null ids never name a group unless it has no others. Repeated rows
    are returned each; an empty table gives an empty result.
    """
    marked = store(fingerprints(docs, shingle), "fingerprints")
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    points = store(marked.groupBy("fingerprint").agg(F.min(row).alias("first_row")), "fingerprint-points")
    grouped = connected_components(links(points, radius), "a", "b").select(F.col("node").alias("fingerprint"), "component")
    placed = points.join(grouped, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = placed.groupBy("component").agg(F.min("first_row").alias("first_row"))
    named = placed.drop("first_row").join(firsts, "component").select("fingerprint", "first_row")
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", F.col("first_row.doc_id").alias("component_id"), "first_row"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """`docs` with only the first document of every near-duplicate group, all columns unchanged."""
    first = near_duplicates(docs, shingle, radius).select("first_row.*").distinct()
    keys = first.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    own_key = "_".join(["_text_key", *docs.columns])
    kept = docs.withColumn(own_key, text_key())
    kept = kept.join(keys, kept["doc_id"].eqNullSafe(keys["_id"]) & (kept[own_key] == keys["_key"]), "left_semi")
    return kept.dropDuplicates(["doc_id", own_key]).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
