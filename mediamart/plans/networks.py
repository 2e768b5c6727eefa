"""The networks that many plays come from, each as narrow as possible.

A network is worth reporting when it holds a given share of all plays that no
narrower reported network explains. Only prefixes with that share of plays can
qualify. For every length there are at most as many of them as shares make a
whole, so the choice among them is a small step however many addresses there are.
"""

from __future__ import annotations

from ipaddress import IPv4Address, IPv6Address

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.functions.addresses import address_bits
from mediamart.operators.feeds import latest_event_copies
from mediamart.sources.sinks import store
from mediamart.sources.tables import read_table

#: Bits between two lengths at which all prefixes are counted.
_STEP = 8


def busy_prefixes(addresses: DataFrame, least: int) -> DataFrame:
    """`width` (32 or 128), `prefix` and `plays` of every prefix with at least `least` plays.

    `addresses` has `bits` and `plays`. All prefixes of whole bytes are counted first. A prefix
    between two of them is the sum of the longer ones in it, and matters only
    where the shorter one around it is busy.
    """
    width = F.length("bits").alias("width")
    lengths = F.sequence(F.lit(0), F.length("bits"), F.lit(_STEP))
    cut = addresses.select(width, "bits", "plays", F.explode(lengths).alias("n"))
    counted = cut.groupBy("width", F.expr("left(bits, n)").alias("prefix")).agg(F.sum("plays").alias("plays"))
    counted = store(counted, "network-bytes")
    around = counted.where(F.col("plays") >= least).select("width", F.col("prefix").alias("around"))
    inner = counted.where("prefix != ''").withColumn("around", F.expr(f"left(prefix, length(prefix) - {_STEP})"))
    inner = inner.join(around, ["width", "around"], "left_semi")
    longer = F.explode(F.sequence(F.length("prefix") - _STEP + 1, F.length("prefix"))).alias("n")
    between = inner.select("width", "prefix", "plays", longer).groupBy("width", F.expr("left(prefix, n)").alias("prefix"))
    return between.agg(F.sum("plays").alias("plays")).unionByName(counted.where("prefix = ''")).where(F.col("plays") >= least)


def narrowest(busy: dict[tuple[int, str], int], least: int) -> dict[tuple[int, str], int]:
    """The prefixes to report with their own plays, from the plays of all busy prefixes by (width, prefix)."""
    explained: dict[tuple[int, str], int] = {}
    own = {}
    for width, prefix in sorted(busy, key=lambda key: -len(key[1])):
        plays, known = busy[width, prefix], explained.get((width, prefix), 0)
        if plays - known >= least:
            own[width, prefix], known = plays - known, plays
        if prefix:
            parent = (width, prefix[:-1])
            explained[parent] = explained.get(parent, 0) + known
    return own


def _first_address(width: int, prefix: str) -> str:
    number = int(prefix.ljust(width, "0"), 2)
    return str(IPv4Address(number) if width == 32 else IPv6Address(number))


def address_ranges(events: DataFrame, one_in: int = 200) -> DataFrame:
    """Networks with at least one in `one_in` plays of their own, from events that count once each.

    Events without a valid address are left out. Besides its own plays a network has all
    `plays` and `viewers` in it, those of narrower reported networks included.
    """
    located = events.select(address_bits("ip").alias("bits"), "visitor_key").where("bits is not null")
    located = store(located.groupBy("bits", "visitor_key").agg(F.count(F.lit(1)).alias("plays")), "located-plays")
    total = located.agg(F.sum("plays")).first()[0] or 0
    least = max(1, -(-total // one_in))
    addresses = located.groupBy("bits").agg(F.sum("plays").alias("plays"))
    # At most `one_in` prefixes of each length.
    busy = {(row["width"], row["prefix"]): row["plays"] for row in busy_prefixes(addresses, least).collect()}
    rows = [
        (width, prefix, _first_address(width, prefix), len(prefix), busy[width, prefix], own)
        for (width, prefix), own in narrowest(busy, least).items()
    ]
    found = events.sparkSession.createDataFrame(
        rows, "width int, prefix string, first_address string, prefix_length int, plays long, own_plays long"
    )
    lengths = F.array(*map(F.lit, sorted({row[3] for row in rows}))).cast("array<int>")
    inside = located.select(F.length("bits").alias("width"), "bits", "visitor_key", F.explode(lengths).alias("n"))
    inside = inside.select("width", F.expr("left(bits, n)").alias("prefix"), "visitor_key", "n").where("n <= width")
    viewers = (
        inside.join(found.select("width", "prefix"), ["width", "prefix"])
        .groupBy("width", "prefix")
        .agg(F.count_distinct("visitor_key").alias("viewers"))
    )
    return found.join(viewers, ["width", "prefix"]).select("first_address", "prefix_length", "plays", "own_plays", "viewers")


def busy_address_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Networks that hold at least half a percent of all plays beyond what narrower ones explain."""
    return address_ranges(latest_event_copies(read_table(spark, root, "play_events")))
