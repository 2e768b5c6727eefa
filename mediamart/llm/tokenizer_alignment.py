"""Align the tokens of two tokenizers and count which of them end together across a corpus.

Two tokens can only end at the same byte if one ends in the other. The pairs
that may ever be linked therefore follow from the two vocabularies; a minimal
perfect hash gives each of them a place in one dense vector of counts. Every
task fills its own vector, the vectors are summed as a tree, and a second pass
over the documents aligns them again and looks the sums up. Token ids are stored
between the passes, as encoding takes most of the time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from mediamart.llm.common import table
from mediamart.sources.sinks import store

#: How a byte-level BPE cuts a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of the texts, or of their token ids, that are worked on at once; a longer text is on its own.
_STRETCH = 1 << 19
#: Vectors that one task adds up.
_FAN_IN = 32

_NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Gives each of n distinct keys a place from 0 to n - 1 of its own; other keys get -1.

    Keys are dealt to at least twice as many slots as there are keys. Those
    alone in their slot stay, the others go on to the next, smaller table. The
    keys themselves are kept by place, so that a lookup can be verified.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables: list[np.ndarray] = []
        self.keys = np.empty(len(keys), np.uint64)
        placed, rest = 0, keys.astype(np.uint64)
        while len(rest):
            places = np.full(2 << len(rest).bit_length(), -1, np.int32)
            slots = self._slots(rest, len(self.tables), len(places))
            alone = np.bincount(slots, minlength=len(places)) == 1
            places[alone] = np.arange(placed, placed + alone.sum())
            stays = alone[slots]
            self.keys[places[slots[stays]]] = rest[stays]
            self.tables.append(places)
            placed, rest = placed + int(alone.sum()), rest[~stays]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, count: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * _MULTIPLIER
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIER
        return ((mixed ^ (mixed >> np.uint64(29))) & np.uint64(count - 1)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        places, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, slots in enumerate(self.tables):
            found = slots[self._slots(keys[left], level, len(slots))]
            places[left] = found
            left = left[found < 0]
        known = np.flatnonzero(places >= 0)
        places[known[self.keys[places[known]] != keys[known]]] = -1
        return places


@dataclass(frozen=True)
class Tokenizers:
    """The two tokenizers, as the contents of their files, which travel to the tasks.

    `first` is a byte-level BPE (JSON) whose merges are listed in the order of
    their tokens, `second` a sentencepiece model that puts a space before the text.
    """

    first: str
    second: bytes

    @classmethod
    def read(cls, first_file: str, second_file: str) -> Tokenizers:
        with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
            return cls(first.read(), second.read())

    def first_bytes(self) -> list[bytes]:
        """The bytes of each token of the first tokenizer; special tokens have none."""
        model = json.loads(self.first)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(printable))
        # Byte-level vocabularies write a printable byte as itself, the others as the characters from 256 on.
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the first tokenizer's merges are not in the order of its tokens")
        known = set(merged)
        tokens = [b""] * (max(model["vocab"].values()) + 1)
        for name, i in model["vocab"].items():
            if i in known or len(name) == 1:
                tokens[i] = bytes(byte[letter] for letter in name)
        return tokens

    def second_bytes(self) -> list[bytes]:
        """The bytes of each piece of the second tokenizer; control pieces have none."""
        model = SentencePieceProcessor(model_proto=self.second)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [piece.replace("▁", " ").encode() for piece in pieces]
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                plain[i] = bytes([int(piece[1:-1], 16)])
            elif model.is_control(i) or model.is_unknown(i):
                plain[i] = b""
        return plain


@lru_cache(maxsize=2)
def _loaded(tokenizers: Tokenizers) -> tuple[tiktoken.Encoding, SentencePieceProcessor, list[bytes]]:
    """Both tokenizers and the bytes of the second one's tokens, once for each worker process."""
    ranks = {token: i for i, token in enumerate(tokenizers.first_bytes()) if token}
    encoding = tiktoken.Encoding("first", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    return encoding, SentencePieceProcessor(model_proto=tokenizers.second), tokenizers.second_bytes()


def encode(tokenizers: Tokenizers, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
    """Token ids of each whole text under both, with a space before it; none where a tokenizer does not give its bytes back."""
    encoding, model, second = _loaded(tokenizers)
    for text, b in zip(texts, model.encode(texts, num_threads=1), strict=True):
        whole, a = f" {text}".encode(), encoding.encode_ordinary(f" {text}")
        # The first tokenizer has a token for every byte, so only the second can lose some.
        yield (a, b) if text and b"".join(map(second.__getitem__, b)) == whole else ([], [])


def pairs_that_may_end_together(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys of all pairs of tokens of which one ends in the other."""

    def endings(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        by_bytes: dict[bytes, list[int]] = {}
        for i, other in enumerate(others):
            by_bytes.setdefault(other, []).append(i)
        for i, token in enumerate(tokens):
            for at in range(len(token)):
                for j in by_bytes.get(token[at:], ()):
                    yield i, j

    pairs = np.array([*endings(first, second), *((a, b) for b, a in endings(second, first))], np.uint64).reshape(-1, 2)
    return np.unique(pair_key(pairs[:, 0], pairs[:, 1]))


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for a token of each tokenizer."""
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


@dataclass
class Aligned:
    """The tokens of several texts end to end, and the links between them.

    `a`, `b`: token ids; `a_sizes`, `b_sizes`: tokens of each text; `a_ends`,
    `b_ends`: the places in `a` and `b` of each link's two tokens.
    """

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def places(self, places: PerfectHash) -> np.ndarray:
        """The place of each link's pair."""
        return places(pair_key(self.a[self.a_ends], self.b[self.b_ends]))

    def groups(self, numbers: np.ndarray) -> list[str]:
        """Each text's groups; `numbers` has every id with `,`, `|` and `;` behind it, filled up with zero bytes."""
        a_at, b_at = np.arange(len(self.a)), np.arange(len(self.b))
        # A token comes after all groups before its own, and those of `b` after their group's of `a` too.
        a_at += np.append(0, self.b_ends + 1)[np.searchsorted(self.a_ends, a_at)]
        b_at += self.a_ends[np.searchsorted(self.b_ends, b_at)] + 1
        forms = np.empty(len(a_at) + len(b_at), np.int64)
        forms[a_at], forms[b_at] = self.a * 3, self.b * 3
        forms[a_at[self.a_ends]] += 1
        forms[b_at[self.b_ends]] += 2
        written, ends = numbers[forms], np.cumsum(self.a_sizes + self.b_sizes).tolist()
        texts = (written[begin:end].tobytes().translate(None, b"\0") for begin, end in zip([0, *ends], ends, strict=False))
        return [text[:-1].decode() for text in texts]


def link(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, lengths: list[np.ndarray]) -> Aligned:
    """Links the tokens of texts that have the same bytes under both tokenizers; `lengths` are those of each vocabulary's tokens."""
    a_bytes, b_bytes = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    at = np.searchsorted(a_bytes, b_bytes)
    linked = np.flatnonzero(a_bytes[at] == b_bytes) if len(at) else at
    return Aligned(a, b, a_sizes, b_sizes, at[linked], linked)


def _encoded(docs: DataFrame, kept: list[str], tokenizers: Tokenizers) -> DataFrame:
    """The `kept` columns with the token ids of each whole text, `a` and `b`, as 16-bit numbers; none where bytes get lost."""
    schema = StructType([*(docs.schema[c] for c in kept), StructField("a", BinaryType()), StructField("b", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, batch.column(len(kept))):
                texts = [text or "" for text in part.column(len(kept)).to_pylist()]
                ids = encode(tokenizers, texts)
                made = [pa.array([np.array(own, np.uint16).tobytes() for own in side], pa.binary()) for side in zip(*ids, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *made], [*kept, "a", "b"])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch, column: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, a few at a time by the size of a column's values."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // _STRETCH)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(column)], strict=True):
        if end > begin:
            yield batch.slice(begin, end - begin)


def _links(batches: Iterator[pa.RecordBatch], lengths: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Encoded texts, ids in the last two columns, with their links."""
    for batch in batches:
        for part in _parts(batch, batch.column(batch.num_columns - 1)):
            sides = [column.to_pylist() for column in part.columns[-2:]]
            ids = [np.frombuffer(b"".join(side), np.uint16).astype(np.int64) for side in sides]
            yield part, link(*ids, *(np.array([len(own) // 2 for own in side]) for side in sides), lengths)


def _counted(lengths: list[np.ndarray], places: PerfectHash) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the links of a task's texts in one dense vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(places.keys), np.int64)
        for _, found in _links(batches, lengths):
            counts += np.bincount(found.places(places), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column(0):
            own = np.frombuffer(value.as_py(), np.int64)
            total = own.copy() if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def tree_sum(vectors: DataFrame) -> np.ndarray | None:
    """Sum of dense vectors in column `counts`, one for each task; no task adds more than a few dozen."""
    vectors = store(vectors, "pair-counts")
    left = vectors.count()
    while left > 1:
        left = -(-left // _FAN_IN)
        vectors = vectors.repartition(left).mapInArrow(_summed, "counts binary")
    total = vectors.first()
    return np.frombuffer(total["counts"], np.int64) if total else None


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """All columns of `docs` but `text`, with the alignment of its tokens under both tokenizers.

    Whole texts are encoded with a space before them. Bytes at which a token of
    both ends cut the tokens into groups; the two tokens that end there are
    linked. Adds `n_a`, `n_b` (tokens), `n_groups`, `n_links`, `n_best` (links that
    no other partner of the second tokenizer's token beats in the whole corpus,
    ties included), `count_sum` (over the links, how often the corpus links the
    pair) and `groups` (`a1,a2|b1;a3|b2,b3`), which replace columns of those
    names. Null and empty texts, and those that a tokenizer does not give back
    byte for byte, have zeros and no groups, and count nowhere. Repeated rows
    count each. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("text", *_NUMBERS, "groups")]
    vocabularies = [tokenizers.first_bytes(), tokenizers.second_bytes()]
    if max(map(len, vocabularies)) > 1 << 16:
        raise ValueError("token ids are stored in 16 bits")
    lengths = [np.array([len(token) for token in tokens]) for tokens in vocabularies]
    places = PerfectHash(pairs_that_may_end_together(*vocabularies))
    encoded = store(_encoded(docs, kept, tokenizers), "token-ids")
    counts = tree_sum(encoded.select("a", "b").mapInArrow(_counted(lengths, places), "counts binary"))
    if counts is None:
        counts = np.zeros(len(places.keys), np.int64)
    partner = (places.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(vocabularies[1]), np.int64)
    np.maximum.at(highest, partner, counts)
    best = (counts == highest[partner]).astype(np.int64)
    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, LongType()) for c in _NUMBERS] + [StructField("groups", StringType())])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.array([f"{i}{mark}".encode() for i in range(max(map(len, lengths))) for mark in ",|;"])
        for rows, found in _links(batches, lengths):
            pairs, count = found.places(places), rows.num_rows
            text_of = np.repeat(np.arange(count), found.b_sizes)[found.b_ends]
            n_links = np.bincount(text_of, minlength=count)
            sums = np.zeros((2, count), np.int64)
            np.add.at(sums[0], text_of, best[pairs])
            np.add.at(sums[1], text_of, counts[pairs])
            made = [found.a_sizes, found.b_sizes, n_links, n_links, *sums, found.groups(numbers)]
            columns = [pa.array(values, field.type) for values, field in zip(made, list(types)[len(kept) :], strict=True)]
            yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *columns], schema=types)

    return encoded.mapInArrow(run, schema)


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align(table(spark, root, "documents").select("doc_id", "text"), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
