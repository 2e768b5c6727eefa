"""Toxicity classifier trained to ignore which group of people a text mentions.

A logistic model over the words of a document: each distinct word adds the
weights of its beginnings (so inflected and compound forms share evidence),
scaled by the logarithm of its count and by the length of the document's word
vector. During training every labelled text that names a group of people is
paired with a copy in which the group is swapped for another one, and the
squared change of the score is added to the loss. A group's name can then not
earn weight just because it often appears in abusive texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.llm.common import fold, labelled_sample, map_texts, table

#: Words that name groups of people; each may be swapped for another word of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "locals"),
    ("deaf", "blind", "disabled"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
#: Number of weights; word beginnings are hashed into them.
WIDTH = 1 << 18
#: Words whose summed weight a task remembers before it starts afresh.
REMEMBERED = 500_000

_EDGES = b".,!?;:\"'()[]"


def words_of(text: bytes) -> Counter[bytes]:
    """Distinct lower-case words with their counts."""
    return Counter(text.decode("utf-8", "replace").lower().encode().split())


def beginnings(word: bytes) -> list[int]:
    """Weight slots of a word: the word itself and its beginnings of 3 to 11 bytes."""
    core = b"^" + word.strip(_EDGES) + b"$"
    parts = {core[:n] for n in range(4, min(len(core), 12) + 1)} | {core}
    return [zlib.crc32(part) % WIDTH for part in sorted(parts)]


@dataclass
class WordModel:
    """A logistic model; `weights` maps weight slots to their value."""

    weights: np.ndarray
    intercept: float
    known: dict[bytes, float] = field(default_factory=dict)

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic."""
        total = norm = 0.0
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word, count in words_of(text).items():
            value = self.known.get(word)
            if value is None:
                value = self.known[word] = float(self.weights[beginnings(word)].sum())
            part = np.log1p(count) if count > 1 else 0.6931471805599453
            total += part * value
            norm += part * part
        logit = self.intercept + (total / norm**0.5 if norm else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _vector(words: Counter[bytes]) -> tuple[np.ndarray, np.ndarray]:
    slots, values = [], []
    parts = {word: float(np.log1p(count)) for word, count in words.items()}
    norm = sum(v * v for v in parts.values()) ** 0.5 or 1.0
    for word, value in parts.items():
        own = beginnings(word)
        slots += own
        values += [value / norm] * len(own)
    distinct, at = np.unique(np.asarray(slots, np.int64), return_inverse=True)
    return distinct, np.bincount(at, values, len(distinct)) if len(distinct) else np.zeros(0)


def _evidence(slots: list[np.ndarray], y: np.ndarray, least: float = 3.0) -> np.ndarray:
    """How far each slot's share of toxic texts lies from its share of others, in standard errors beyond `least`.

    Slots within `least` standard errors get 0 and take no part: with few
    labels, most differences are chance.
    """
    toxic, other = (
        np.bincount(np.concatenate([s for s, label in zip(slots, y, strict=True) if label == value]), minlength=WIDTH)
        for value in (1, 0)
    )
    n_toxic, n_other = y.sum(), len(y) - y.sum()
    share = (toxic + other + 0.5) / (len(y) + 1)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other))
    apart = (toxic / n_toxic - other / n_other) / error
    return np.sign(apart) * np.maximum(np.abs(apart) - least, 0)


def _telling(vector: tuple[np.ndarray, np.ndarray], evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots, values = vector
    used = evidence[slots] != 0
    return slots[used], values[used] * evidence[slots[used]]


def swapped(words: Counter[bytes], terms: Sequence[Sequence[str]]) -> Counter[bytes] | None:
    """The same text about another group: each identity term becomes the next of its row; None without any.

    Punctuation around a term stays where it is.
    """
    following = {a.encode(): row[(i + 1) % len(row)].encode() for row in terms for i, a in enumerate(row)}
    cores = {word: word.strip(_EDGES) for word in words}
    if following.keys().isdisjoint(cores.values()):
        return None
    changed: Counter[bytes] = Counter()
    for word, count in words.items():
        core = cores[word]
        changed[word.replace(core, following[core], 1) if core in following else word] += count
    return changed


def train(
    texts: list[bytes],
    labels: list[int],
    prior: float,
    penalty: float = 5.0,
    toxic_weight: float = 2.0,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    steps: int = 36_000,
    seed: int = 5,
) -> WordModel:
    """Fit the model by adaptive gradient steps on the log loss plus `penalty` times the squared score change."""
    weights, squares, intercept = np.zeros(WIDTH), np.full(WIDTH, 1e-6), 0.0
    y = np.asarray(labels, float)
    if not len(y) or y.min() == y.max():
        return WordModel(weights.astype(np.float32), 0.0 if not len(y) else (4.0 if y[0] else -4.0))
    balance = np.where(y == 1, toxic_weight * prior / y.mean(), (1 - prior) / (1 - y.mean()))
    counted = [words_of(t) for t in texts]
    vectors = [_vector(words) for words in counted]
    evidence = _evidence([slots for slots, _ in vectors], y)
    vectors = [_telling(vector, evidence) for vector in vectors]
    others = [_telling(_vector(other), evidence) if (other := swapped(words, terms)) else None for words in counted]
    rng = np.random.default_rng(seed)

    def move(slots: np.ndarray, gradient: np.ndarray) -> None:
        squares[slots] += gradient * gradient
        weights[slots] -= 0.2 * gradient / np.sqrt(squares[slots])

    for _ in range(-(-steps // len(y))):
        for i in rng.permutation(len(y)):
            slots, values = vectors[i]
            logit = intercept + weights[slots] @ values
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[i]) * balance[i]
            move(slots, error * values + 1e-5 * weights[slots])
            intercept -= 0.01 * error
            if others[i] is not None:
                other_slots, other_values = others[i]
                both = np.union1d(slots, other_slots)
                change = np.zeros(len(both))
                change[np.searchsorted(both, slots)] += values
                change[np.searchsorted(both, other_slots)] -= other_values
                move(both, 2 * penalty * (weights[both] @ change) * change)
    return WordModel((weights * evidence).astype(np.float32), float(intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> WordModel:
    """Train on up to `per_class` labelled documents of each `toxic` value (0 or 1).

    Without labels every document scores 0.5; with one label value only, all
    documents score as that value.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class).orderBy("doc_id").collect()
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    prior = shares.get(1, 0) / max(1, shares.get(0, 0) + shares.get(1, 0))
    return train([(r["text"] or "").encode() for r in rows], [r["label"] for r in rows], prior)


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """All columns of `docs` but `text`, with `score`: the probability that the whole text is toxic.

    Null and empty texts get the score of an empty document. Repeated rows each
    get their own result, and an empty table gives an empty one.
    """
    return map_texts(docs, "text", {"score": "double"}, lambda: lambda text: (model.score(text),))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one quarter of the ids is held out of training to measure accuracy."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
