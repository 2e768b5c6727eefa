"""Manifest, fingerprints and tokenizer alignment against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from mediamart.llm import fingerprints, manifest, tokenizer_alignment
from tests.llm.test_corpus_operators import _texts

ODD_SPACE = ["a b c", "a  b", "  a", "a ", "a \n b ", "\ta", "x▁y z", "<|endoftext|> <s> hi", "日本 語　と é ", "\x1c a b\x85 c", " ", "\n", "a\x00b"]


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        levels.append(nodes)
    return levels


def _path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    path = []
    for nodes in levels[:-1]:
        begin = at // 16 * 16
        path.append(("".join(nodes[begin:at]), "".join(nodes[at + 1 : begin + 16])))
        at //= 16
    return path


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 1, None: 4, "c": 16, "é": 257}, dict.fromkeys(map(str, range(270)), 1)])
def test_proofs_equal_the_plain_tree(spark, sizes):
    rows = [(i, part, _digest(str(i))) for part, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "id long, part string, leaf string").withColumn("root", F.lit("replaced"))
    parts = sorted(sizes, key=lambda part: (part is not None, (part or "").encode()))
    trees = {part: _levels([_digest(str(i)) for i in range(sizes[part])]) for part in parts}
    top = _levels([trees[part][-1][0] for part in parts])
    got = manifest.prove(leaves, "part", "id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["subroot"] == trees[row["part"]][-1][0] and row["root"] == row["folded"] == top[-1][0]
        assert [tuple(step) for step in row["path"]] == _path(trees[row["part"]], row["id"]) + _path(top, parts.index(row["part"]))


def test_manifest_of_repeated_null_and_no_rows(spark):
    rows = [(None, None, "x"), (None, None, "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", "z")]
    leaves = spark.createDataFrame(rows, "id long, part string, text string")
    leaves = leaves.withColumn("leaf", manifest.leaf_digest(F.col("id"), F.col("text")))
    rows = manifest.prove(leaves, "part", "id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 5 and len({r["root"] for r in rows} | {r["folded"] for r in rows}) == 1
    assert {r["leaf"] for r in rows if r["text"] == "x"} == {_digest("-", "1:x")}
    assert manifest.prove(leaves.where("false"), "part", "id").isEmpty()


def test_equal_passages_have_equal_names_inside():
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=4000))
    before = ["", "x", "".join(rng.choices("abcdefgh ", k=777)), "z" * 50]
    kept = []
    for start in before:
        symbols = np.frombuffer(f"{start}{passage}".encode("utf-32-le"), np.uint32).astype(np.uint64)
        for _ in range(3):
            symbols, _ = fingerprints.next_level(symbols, np.array([0]))
        kept.append(symbols)
    for other in kept[1:]:
        shared = min(len(kept[0]), len(other)) - 5
        assert shared > 50 and (kept[0][-shared:] == other[-shared:]).all()


def test_fingerprints_do_not_depend_on_the_texts_beside(spark):
    texts = [*_texts(), "a", "ab", "aaaa", "aaaab", "日本 &"]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.add_fingerprints(docs, {"text": "fingerprint"}).collect()}
    assert got == {i: fingerprints.fingerprints([text or ""])[0] for i, text in enumerate(texts)}
    assert len(set(got.values())) == len({text or "" for text in texts})
    assert fingerprints.add_fingerprints(docs.where("false"), {"text": "fingerprint"}).count() == 0


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(5)
    a, b = ("".join(rng.choices("abcdefghijkl ", k=3000)) for _ in range(2))
    texts = [a, a, b, a[:1500] + b[:1500], a[:2700] + b[:300], None]
    docs = spark.createDataFrame([(a, text) for text in texts], "one string, other string")
    prints = fingerprints.add_fingerprints(docs, {"one": "x", "other": "y"})
    same, again, other, half, most, none = (r[0] for r in prints.select(fingerprints.likeness("x", "y")).collect())
    assert same == again == 1 and other < 0.15 and none < 0.05
    assert half == pytest.approx(1 / 3, abs=0.12) and most == pytest.approx(0.82, abs=0.12)
    assert docs.select(fingerprints.likeness(F.lit(None).cast("string"), F.lit("00"))).first()[0] is None


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(6).integers(0, 1 << 48, 5000, np.uint64))
    places = tokenizer_alignment.PerfectHash(keys)
    assert sorted(places(keys)) == list(range(len(keys))) and (places(keys + np.uint64(1 << 50)) == -1).all()
    assert len(tokenizer_alignment.PerfectHash(keys[:0])(keys)) == len(keys)


def _aligned(texts: dict[int, str | None], folder: str) -> dict[int, tuple]:
    """The alignment of whole texts, token by token, with the libraries that the vocabulary files are made for."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokenizers = _tokenizers(folder)
    lengths = [[len(token) for token in tokens] for tokens in (tokenizers.first_bytes(), tokenizers.second_bytes())]
    links, result = {}, {}
    for i, text in texts.items():
        sides = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        pieces = "".join(second.id_to_piece(t) if not second.is_byte(t) else "?" for t in sides[1]).replace("▁", " ")
        if text and ("▁" in text or "?" not in pieces and pieces != f" {text}"):
            sides = [[], []]
        sums = [list(accumulate(length[t] for t in side)) for length, side in zip(lengths, sides, strict=True)]
        ends = [{end: n for n, end in enumerate(own, 1)} for own in sums]
        common = sorted(ends[0].keys() & ends[1].keys())
        at = [[0, *(own[end] for end in common)] for own in ends]
        groups = [[side[at[k][n] : at[k][n + 1]] for k, side in enumerate(sides)] for n in range(len(common))]
        links[i] = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        result[i] = len(sides[0]), len(sides[1]), len(common), written
    counts = Counter(pair for own in links.values() for pair in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        i: (n_a, n_b, n, n, sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i]), written)
        for i, (n_a, n_b, n, written) in result.items()
    }


def _tokenizers(folder: str) -> tokenizer_alignment.Tokenizers:
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return tokenizer_alignment.Tokenizers.read(*files)


def test_alignment_equals_the_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = dict(enumerate([*_texts(), *ODD_SPACE, "don't  stop 12 34 \n\n  five", "I’m 🙂🙃 ok", "🙂"]))
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], "doc_id long, text string, groups string").repartition(40)
    got = tokenizer_alignment.align(docs, _tokenizers(folder))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _aligned(texts, folder)
    assert tokenizer_alignment.align(docs.where("false"), _tokenizers(folder)).count() == 0
