"""Quality rules judged twice: for each document, and for the host that publishes it.

Every document is measured and held against a few rules. Failures are then
summed by host, and each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, so a host with three
documents is not condemned for one bad page. Hosts whose shrunk rate is too
high lose all their documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.llm.common import map_texts, table
from mediamart.sources.sinks import store

SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\x0b\x0c\r"

MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
}


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The `MEASURES` of one text: words, their code points, symbols, repeated lines, words in repeated 3-word windows."""
    words = text.split()
    solid = np.frombuffer(text.translate(None, _BLANKS), np.uint8)
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    return (
        len(words),
        int(np.count_nonzero((solid & 0xC0) != 0x80)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines,
        _words_in_repeats(words),
    )


def _words_in_repeats(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, at, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = counts[at] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def judge(
    docs: DataFrame,
    host: str,
    max_host_rate: float = 0.5,
    max_symbol_share: float = 0.1,
    max_line_repeats: int = 20,
) -> DataFrame:
    """Measures and verdicts of every row of `docs`, which has `doc_id`, `text` and the column `host`.

    `base_failed`: fewer than 50 words, or over half the words in repeated
    windows. `failed` adds texts full of symbols or repeated lines; its rate
    by host is what condemns a host. `kept` is false for base failures and for
    all documents of condemned hosts. Documents without a host are judged on
    their own. Null and empty texts have no words and so fail. Repeated rows
    count and are returned each; an empty table gives an empty result.
    """
    measured = map_texts(docs.select("doc_id", F.col(host).alias("host"), "text"), "text", MEASURES, lambda: measure)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = (
        base
        | (F.col("n_symbols") > max_symbol_share * F.col("word_chars"))
        | (F.col("n_dup_lines") > max_line_repeats)
    )
    judged = store(measured.withColumns({"base_failed": base, "failed": failed}), "host-rules")
    verdicts = host_verdicts(judged, max_host_rate)
    return judged.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    )


def host_verdicts(judged: DataFrame, max_host_rate: float) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether it is too high.

    The prior's mean and strength follow from the mean and variance of the
    hosts' own rates (method of moments). With fewer than two hosts, or hosts
    that all agree, the prior weighs as much as ten documents.
    """
    hosts = (
        judged.where("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures"))
        .withColumn("rate", F.col("host_failures") / F.col("host_docs"))
    )
    spread = hosts.agg(F.avg("rate").alias("mean"), F.var_samp("rate").alias("variance")).first()
    mean, variance = spread["mean"] or 0.0, spread["variance"] or 0.0
    strength = max(1.0, mean * (1 - mean) / variance - 1) if variance > 0 else 10.0
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.select(
        "host", "host_docs", "host_failures", shrunk.alias("host_rate"), (shrunk > max_host_rate).alias("host_failed")
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdicts of every document, with its source as the host."""
    return judge(table(spark, root, "documents"), "source").select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
