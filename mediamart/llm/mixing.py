"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a row of equally spaced slots. Slot i carries the i-th van der
Corput point, and the source whose stretch of the cumulative weights holds that
point fills the slot; any run of slots then holds the sources in nearly the
right proportion. A source's slots are ranked, and its documents, shuffled and
laid end to end, are cut into as many blocks of equal token count as it has
slots. A source that is used more than once simply starts again, until its
blocks are full. A document is taken each time its first word falls into a
block, and comes at the place of that block's slot in the mix. Documents are
taken whole: the one at which a source reaches its target is taken if that
brings the source nearer to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.llm.common import table

#: The schedule has 2 ** SLOT_BITS slots at any corpus size; more would only make the blocks finer.
SLOT_BITS = 16
#: Words in one bucket of a source's shuffled documents, which are laid end to end bucket by bucket.
BUCKET_WORDS = 2_000_000


def words_in(text: Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """`source`, `source_size` and `target` words for a mix of `share` times all words.

    Sources in code-point order, null last, take the weights in turn. A target
    stops at `most` times its source's size and the excess is shared again by
    weight: sources are filled in the order in which they reach their limit,
    and the rest split what is left.
    """
    order = [F.isnull("source"), "source"]
    everything = Window.orderBy(*order)
    turn = F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), *order)
    so_far = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(so_far), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(so_far), F.lit(0))
    level = ranked.withColumn("limit", limit).withColumn("level", left / weight_left)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    common = F.max(F.when(~full, F.col("level"))).over(whole)
    return level.select(
        "source", "source_size", F.when(full, F.col("limit")).otherwise(common * F.col("weight")).alias("target")
    )


def schedule(targets: DataFrame, bits: int = SLOT_BITS) -> DataFrame:
    """The slots of each source: `source`, its `rank` among the source's slots, and the `slot`.

    The van der Corput points of 2 ** bits slots are the multiples of 2 ** -bits,
    and reversing the bits of a multiple gives its slot, so a source's slots
    follow from its stretch of the cumulative weights. Every source with a
    target gets at least one.
    """
    count = 1 << bits
    order = Window.orderBy(F.isnull("source"), "source")
    total = F.sum("target").over(Window.partitionBy())
    end = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / total * count
    begin = end - F.col("target") / total * count
    stretch = targets.where("target > 0").select("source", F.round(begin).alias("k0"), F.round(end).alias("k1"))
    first = F.least("k0", F.lit(count - 1)).cast("long")
    points = stretch.select(
        "source", F.explode(F.sequence(first, F.greatest(first, F.col("k1").cast("long") - 1))).alias("point")
    )
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    ranked = points.withColumn("slot", slot)
    return ranked.select(
        "source", (F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1).alias("rank"), "slot"
    )


def lay_out(docs: DataFrame, seed: int = 11, bucket_words: int = BUCKET_WORDS, **law) -> DataFrame:
    """Every row of `docs` with what the mix takes of it.

    `docs` has `text` and `source`; null is a source of its own. Adds `mix_size`
    (words of the text), `mix_source_size`, `mix_target`, `mix_taken` (words taken,
    repeats counted), `mix_places` (where each pass over the source puts the text in
    the mix: the slot, and as its fraction the place inside the slot; null if not
    taken) and `mix_slot` (the first pass's slot). `law` is passed on to `source_targets`. The order of
    documents follows a seeded hash of all columns, so reruns agree. Input columns
    that begin with `mix_` are dropped. An empty table gives an empty result.
    """
    return _laid_out(docs, seed, bucket_words, **law)[0]


def _laid_out(docs: DataFrame, seed: int = 11, bucket_words: int = BUCKET_WORDS, **law) -> tuple[DataFrame, int]:
    """The result of `lay_out`, and the number of buckets that hold the documents."""
    docs = docs.select(*(c for c in docs.columns if not c.startswith("mix_")))
    sized = docs.withColumns({"mix_size": words_in(F.col("text")), "mix_order": F.xxhash64(F.lit(seed), *docs.columns)})
    sizes = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    targets = source_targets(sizes, **law)
    passes = F.ceil(F.try_divide("target", "source_size"))
    total = targets.agg(F.sum("source_size").alias("words"), F.max(passes).alias("passes")).first()
    buckets = int((total["words"] or 0) // bucket_words + 1)
    slots = schedule(targets)
    used = slots.groupBy(F.col("source").alias("slot_source")).agg(F.count("*").alias("mix_blocks"))
    plan = targets.join(used, F.col("source").eqNullSafe(F.col("slot_source")), "left").select(
        F.col("source").alias("mix_source"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.coalesce("mix_blocks", F.lit(0)).alias("mix_blocks"),
    )

    sized = sized.withColumn("mix_bucket", F.pmod("mix_order", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    loads = sized.groupBy("source", "mix_bucket").agg(F.sum("mix_size").alias("load"))
    loads = loads.withColumn("mix_begin", F.coalesce(F.sum("load").over(before), F.lit(0)))
    loads = loads.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        F.col("mix_bucket").alias("mix_load_bucket"), "mix_begin", *plan.columns
    )

    inside = Window.partitionBy("source", "mix_bucket").orderBy("mix_order").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("mix_offset", F.coalesce(F.sum("mix_size").over(inside), F.lit(0))).join(
        loads, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_bucket") == F.col("mix_load_bucket"))
    )
    # The schedule has 2 ** SLOT_BITS rows, and one more for each source too small for a slot of its own.
    slots = F.broadcast(slots.toDF("mix_slot_source", "mix_slot_rank", "mix_found"))
    target, places = F.round("mix_target").cast("long"), []
    for turn in range(int(total["passes"] or 1)):
        begin = F.col("mix_begin") + F.col("mix_offset") + turn * F.col("mix_source_size")
        block = F.when(F.col("mix_size") > 0, F.try_divide(begin, target) * F.col("mix_blocks"))
        place = f"mix_place_{turn}"
        # A pass beyond the source's last block finds no slot.
        laid = laid.join(
            slots, F.col("source").eqNullSafe(F.col("mix_slot_source")) & (F.floor(block) == F.col("mix_slot_rank")), "left"
        )
        nearer = 2 * (target - begin) >= F.col("mix_size")
        laid = laid.withColumn(place, F.when(nearer, F.col("mix_found") + (block - F.floor(block))))
        laid = laid.drop("mix_slot_source", "mix_slot_rank", "mix_found")
        places.append(F.col(place))
    placed = laid.select(
        *docs.columns,
        "mix_size",
        "mix_source_size",
        "mix_target",
        (F.col("mix_size") * reduce(Column.__add__, (place.isNotNull().cast("long") for place in places))).alias("mix_taken"),
        F.array(*places).alias("mix_places"),
        F.floor(places[0]).alias("mix_slot"),
    )
    return placed, buckets


def mixed_documents(docs: DataFrame, **law) -> DataFrame:
    """The mix itself, with the columns of `docs`: one row for each time a document is taken, in the schedule's order.

    Documents without words are never taken.
    """
    laid, buckets = _laid_out(docs, **law)
    taken = laid.withColumn("mix_place", F.explode("mix_places")).where("mix_place is not null")
    # Slots hold equally many words, so equal stretches of the schedule make even partitions.
    stretch = F.floor(F.col("mix_place") / (1 << SLOT_BITS) * buckets).cast("int")
    mixed = taken.repartitionById(buckets, stretch).sortWithinPartitions("mix_place")
    return mixed.select(*(c for c in docs.columns if not c.startswith("mix_")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return lay_out(table(spark, root, "documents")).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
        "source",
        F.col("mix_slot").alias("first_slot"),
    )
