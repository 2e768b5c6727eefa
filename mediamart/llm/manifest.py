"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Rows are leaves. Those of one part of the dataset (a source, say) are ordered
and hashed in runs of 16, the hashes again in runs of 16, until one is left, the
part's subroot; the subroots are hashed the same way into the root. Whoever
knows the root can check a single row with the hashes beside its way up.

The tree is built with SQL functions only. Nodes are dealt to aligned blocks of
256. A block keeps a level as one string of hexadecimal digests, so a node's
parent is the hash of a substring of fixed width, and the substrings on both
sides of a node are its siblings. The blocks' own hashes are the nodes of the
next round, which has 256 times fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediamart.sources.sinks import store

#: Nodes hashed into one.
RUN = 16
#: Nodes of one block, which covers two levels.
BLOCK = RUN * RUN
#: Characters of a digest.
_DIGEST = 64


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: `-` for a null, else the value's length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the path of its proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof's path as one string, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Adds each node's `position` in its tree and the tree's `size`; `order` decides, then the digest.

    Nodes are sorted by range and counted range by range, so a tree that holds
    most of them is spread over many tasks.
    """
    ties = nodes.withColumn("tie", F.monotonically_increasing_id())
    ranged = ties.repartitionByRange("tree", "order", "node", "tie").withColumn("range", F.spark_partition_id())
    ranged = store(ranged, "manifest-ranges")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
    counts = counts.select(
        "tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"), F.sum("n").over(whole).alias("size")
    )
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy("order", "node", "tie")) - 1
    placed = ranged.withColumn("inside", inside).join(counts, ["tree", "range"])
    return placed.withColumn("position", F.col("begin") + F.col("inside")).drop("tie", "range", "begin", "inside")


def _parents(level: Column) -> Column:
    """The next level's digests from one level's, both as one string."""
    width = RUN * _DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * width + 1, F.lit(width)), 256)), "")


def _beside(level: Column, place: Column) -> Column:
    """The digests left and right of a node in its run."""
    begin = F.floor(place / RUN).cast("int") * RUN * _DIGEST
    left = (place % RUN) * _DIGEST
    return F.struct(
        F.substr(level, begin + 1, left).alias("left"),
        F.substr(level, begin + left + _DIGEST + 1, F.lit((RUN - 1) * _DIGEST) - left).alias("right"),
    )


def _climb(nodes: DataFrame, joined: bool = False) -> DataFrame:
    """`row`, `tree`, `position`, `path`, `subroot` and `root` of nodes with `tree`, `position`, `size`, `node` and `row`.

    Once every tree has come down to one node, these are joined in a last tree;
    `joined` tells that `nodes` are in it already.
    """
    member = F.struct((F.col("position") % BLOCK).cast("int").alias("place"), "node", "row")
    blocks = (
        nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(member), lambda a, b: a["place"] - b["place"]).alias("members"))
        .withColumn("lower", F.array_join("members.node", ""))
        .withColumn("upper", F.when(F.col("size") > 1, _parents(F.col("lower"))))
        .withColumn("top", F.when(F.col("size") > RUN, F.sha2("upper", 256)).otherwise(F.coalesce("upper", "lower")))
    )
    blocks = store(blocks, "manifest-blocks")
    tops = blocks.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")
    )
    if (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK:
        above = _climb(tops.withColumn("row", F.lit(None).cast("string")), joined)
    elif joined:
        no_path = F.array().cast("array<struct<left:string,right:string>>")
        above = tops.select("tree", "position", no_path.alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    else:
        subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", F.struct("tree", "node").alias("row"))
        above = _climb(_numbered(subroots), joined=True)
        above = above.select("row.tree", F.lit(0).alias("position"), "path", F.col("row.node").alias("subroot"), "root")
    above = above.select("tree", F.col("position").alias("block"), F.col("path").alias("above"), "subroot", "root")

    def path(place: Column) -> Column:
        lower = _beside(F.col("lower"), place)
        upper = _beside(F.col("upper"), F.floor(place / RUN).cast("int"))
        whole = F.concat(F.array(lower, upper), F.col("above"))
        return F.when(F.col("size") > RUN, whole).when(F.col("size") > 1, F.concat(F.array(lower), F.col("above"))).otherwise(F.col("above"))

    proved = F.transform("members", lambda m: F.struct(m["row"].alias("row"), m["place"].alias("place"), path(m["place"]).alias("path")))
    return (
        blocks.join(above, ["tree", "block"])
        .select("tree", "block", "subroot", "root", F.explode(proved).alias("member"))
        .select("tree", (F.col("block") * BLOCK + F.col("member.place")).alias("position"), "member.row", "member.path", "subroot", "root")
    )


def prove(leaves: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row of `leaves` with its part's `subroot`, the `root` of all, and the `path` that proves it.

    `leaf` names the column of digests (see `leaf_digest`), `part` the column
    whose values have a subtree each (null first, then by their text's bytes), and
    `order` the column that orders a part's rows (null first; ties by digest). The
    path lists, from the leaf up, the digests `left` and `right` of the node; a
    lone node's are empty. Repeated rows are leaves of their own. Input columns
    named `subroot`, `root` or `path` are replaced. An empty table gives an empty
    result.
    """
    leaves = leaves.drop("subroot", "root", "path")
    key = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("-"))
    nodes = leaves.select(key.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    return _climb(_numbered(store(nodes, "manifest-leaves"))).select("row.*", "subroot", "root", "path")
