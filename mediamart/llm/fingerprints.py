"""Document fingerprints from locally consistent parsing.

A text is cut into phrases of a few symbols, the phrases are named by hashes,
and the sequence of names is cut again, until one name is left. Where to cut is
decided by deterministic coin tossing: every symbol gets a small label from the
lowest bit in which it differs from the symbol before, the labels are reduced
the same way until few are left, and phrases begin at the lowest of neighbouring
labels. A cut depends on a handful of symbols around it and on nothing else, so
equal passages get the same names inside, wherever they stand.

A fingerprint holds the last name, which identifies the whole text, and for
each of the lower levels a fixed number of bins with the smallest name that
fell into each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

#: Bins kept of the phrases of each level, from the first level up. Short texts fill few bins of the upper ones.
BINS = (8, 16, 32, 32, 16)
#: Code points parsed at once; a longer text is parsed on its own.
_STRETCH = 1 << 18
#: Hexadecimal digits of the name of the whole text, and of one bin.
_ROOT, _BIN = 16, 2

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[1]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[2]
    return values ^ (values >> np.uint64(31))


def _without_runs(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of one symbol as a single symbol that tells its length."""
    first = np.ones(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=first[1:])
    first[starts] = True
    at = np.flatnonzero(first)
    if len(at) == len(symbols):
        return symbols, starts
    length = np.diff(at, append=len(symbols)).astype(np.uint64)
    named = symbols[at]
    runs = length > 1
    named[runs] = _mixed(named[runs] * _MULTIPLIERS[0] + length[runs])
    return named, np.searchsorted(at, starts)


def _labels(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Labels below 6, different for neighbours, each decided by the four symbols before and the symbol itself."""
    for _ in range(4):
        differing = np.ones_like(symbols)
        np.bitwise_xor(symbols[1:], symbols[:-1], out=differing[1:])
        differing[starts] = 1
        lowest = differing & (~differing + symbols.dtype.type(1))
        place = np.bitwise_count(lowest - symbols.dtype.type(1))
        symbols = (place << 1) | ((symbols & lowest) > 0)
    return symbols


def next_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several texts that lie end to end, and where each text begins among them."""
    symbols, starts = _without_runs(symbols, starts)
    labels = _labels(symbols, starts)
    begins = np.zeros(len(symbols), bool)
    begins[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    begins[starts[1:] - 1] = False
    begins[starts] = True
    at = np.flatnonzero(begins)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(at, append=len(symbols)))
    names = np.add.reduceat(_mixed(symbols + (place.astype(np.uint64) + np.uint64(1)) * _MULTIPLIERS[0]), at)
    return _mixed(names), np.searchsorted(at, starts)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of every text, in hexadecimal digits; empty texts have one of their own."""
    codes = [np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) for text in texts]
    root = np.zeros(len(texts), np.uint64)
    bins = np.full((len(texts), sum(BINS)), _EMPTY)
    rows = np.array([row for row, code in enumerate(codes) if len(code)], np.int64)
    if len(rows):
        symbols = np.concatenate([codes[row] for row in rows]).astype(np.uint64)
        starts = np.cumsum([0] + [len(codes[row]) for row in rows[:-1]])
    level = 0
    while len(rows):
        symbols, starts = next_level(symbols, starts)
        length = np.diff(starts, append=len(symbols))
        if level < len(BINS):
            count, before = BINS[level], sum(BINS[:level])
            cell = np.repeat(rows * bins.shape[1] + before, length) + (symbols % np.uint64(count)).astype(np.int64)
            np.minimum.at(bins.reshape(-1), cell, symbols // np.uint64(count))
        level += 1
        done = length == 1
        root[rows[done]] = symbols[starts[done]]
        symbols = symbols[np.repeat(~done, length)]
        rows, length = rows[~done], length[~done]
        starts = np.cumsum(length) - length
    # Bin values are small where many names compete, so the digits come from a hash; 00 marks an empty bin.
    digits = np.where(bins == _EMPTY, 0, _mixed(bins) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return [f"{name:0{_ROOT}x}{row.tobytes().hex()}" for name, row in zip(root.tolist(), digits, strict=True)]


def _in_stretches(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > _STRETCH:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: `columns` maps each text column to the name of its fingerprint.

    Whole texts are read; null reads as empty, and empty texts share one
    fingerprint. Equal texts have equal fingerprints, so repeated rows do too.
    Other columns stay as they are; one that has the name of a fingerprint is
    replaced. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, StringType()) for c in columns.values()])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for column in batch.columns[len(kept) :]:
                texts = (value or "" for value in column.to_pylist())
                made.append(pa.array([p for part in _in_stretches(texts) for p in fingerprints(part)], pa.string()))
            made = [array.cast(field.type) for array, field in zip(made, list(types)[len(kept) :], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], schema=types)

    return docs.select(*kept, *columns).mapInArrow(run, schema)


def compare(a: list[str], b: list[str]) -> np.ndarray:
    """Likeness of fingerprints, pair by pair, from 0 to 1.

    Equal fingerprints are alike by 1. Otherwise it is the share of bins with the
    same smallest name among those that either text fills, estimating the share
    of common phrases. Each distinct phrase counts once: a text that repeats a few
    words has few, and is little like a copy that gains other words.
    """
    left, right = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1) for side in (a, b))
    same = (left == right).all(1)
    left, right = left[:, _ROOT // 2 :], right[:, _ROOT // 2 :]
    filled = ((left > 0) | (right > 0)).sum(1)
    common = ((left == right) & (left > 0)).sum(1)
    return np.where(same, 1.0, common / np.maximum(filled, 1))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null where either is null."""

    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        result = pd.Series(np.nan, left.index)
        known = left.notna() & right.notna()
        if known.any():
            result[known] = compare(left[known].tolist(), right[known].tolist())
        return result

    return run(a, b)
