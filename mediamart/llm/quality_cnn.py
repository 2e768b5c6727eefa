"""Quality classifier: a small convolutional network over the bytes of a document.

Each learned filter reads `width` consecutive bytes. A document is cut into
overlapping chunks that cover all of it; a filter's response is max-pooled
inside each chunk, the pooled responses of all chunks are combined into their
mean and their maximum, and a logistic layer turns those into one probability.
The mean keeps long documents comparable with short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.llm.common import fold, keep_texts, labelled_sample, map_texts, table

#: Half a chunk: chunks are two neighbouring blocks, so each overlaps the next by one block.
BLOCK = 192
#: Bytes handled at once, which bounds the memory of one very long text.
SPAN = BLOCK * 2048


@dataclass
class ByteConvNet:
    """`filters[k, b]` is what byte `b` at offset `k` of a window adds to each filter's response."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float

    def pooled(self, text: bytes) -> np.ndarray:
        """The positive part of each filter's largest response in every chunk of `text`."""
        width, _, count = self.filters.shape
        codes = np.frombuffer(text.ljust(width, b"\0"), np.uint8)
        blocks = []
        for start in range(0, len(codes) - width + 1, SPAN):
            part = codes[start : start + SPAN + width - 1]
            n = len(part) - width + 1
            response = self.filters[0].take(part[:n], axis=0)
            for k in range(1, width):
                response += self.filters[k].take(part[k : k + n], axis=0)
            whole = n - n % BLOCK
            if whole:
                blocks.append(response[:whole].reshape(-1, BLOCK, count).max(1))
            if whole < n:
                blocks.append(response[whole:].max(0, keepdims=True))
        top = np.concatenate(blocks)
        chunks = np.maximum(top[:-1], top[1:]) if len(top) > 1 else top
        return np.maximum(chunks + self.bias, 0)

    def score(self, text: bytes) -> float:
        """Probability that the document carries label 1."""
        chunks = self.pooled(text)
        features = np.concatenate([chunks.mean(0), chunks.max(0)])
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights + self.intercept, -30, 30))))


def train(
    texts: list[bytes],
    labels: list[int],
    prior: float,
    filters: int = 8,
    width: int = 5,
    chunks: int = 8,
    steps: int = 750,
    short_share: float = 0.3,
    seed: int = 7,
) -> ByteConvNet:
    """Fit the network by gradient steps (Adam) on the log loss, reweighted to the share `prior` of label 1.

    Each step reads up to `chunks` chunks of 32 sampled documents, drawn anew
    from its whole length, so the cost is bounded however long the texts are.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    if not len(y) or y.min() == y.max():
        intercept = 0.0 if not len(y) else (4.0 if y[0] else -4.0)
        return ByteConvNet(np.zeros((width, 256, 1), np.float32), np.zeros(1, np.float32), np.zeros(2, np.float32), intercept)
    balance = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean())).astype(np.float32)
    length = 2 * BLOCK + width - 1
    codes = [np.frombuffer(t.ljust(width, b"\0"), np.uint8) for t in texts]
    params = {
        "filters": rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32),
        "bias": np.zeros(filters, np.float32),
        "weights": rng.normal(0, 0.3, 2 * filters).astype(np.float32),
        "intercept": np.zeros(1, np.float32),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step, batch = 0, 32
    while step < steps:
        order = rng.permutation(len(y))
        rate = 0.02 * (1 - step / steps) + 0.001
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            pieces, owner = [], []
            for i, row in enumerate(rows):
                text = codes[row]
                starts = np.arange(0, max(1, len(text) - BLOCK), BLOCK)
                if rng.random() < short_share:
                    # A passage of random length stands in for the short documents.
                    size = int(rng.integers(width + 15, length))
                    start = int(rng.integers(0, max(1, len(text) - size)))
                    starts, pieces = [], [*pieces, text[start : start + size]]
                    owner.append(i)
                elif len(starts) > chunks:
                    starts = rng.choice(starts, chunks, replace=False)
                for start in starts:
                    pieces.append(text[start : start + length])
                    owner.append(i)
            owner_of = np.asarray(owner)
            lengths = np.array([len(p) - width + 1 for p in pieces])
            flat = np.concatenate(pieces)
            begins = np.concatenate([[0], np.cumsum(lengths + width - 1)[:-1]])
            valid = len(flat) - width + 1
            response = params["filters"][0][flat[:valid]]
            for k in range(1, width):
                response += params["filters"][k][flat[k : k + valid]]
            top = np.empty((len(pieces), filters), np.int64)
            for i, (b, n) in enumerate(zip(begins, lengths)):
                top[i] = b + response[b : b + n].argmax(0)
            pooled = np.maximum(response[top, np.arange(filters)] + params["bias"], 0)
            counts = np.bincount(owner_of, minlength=len(rows)).astype(np.float32)
            mean = np.zeros((len(rows), filters), np.float32)
            np.add.at(mean, owner_of, pooled)
            mean /= counts[:, None]
            edges = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
            highest = np.maximum.reduceat(pooled, edges, axis=0)
            features = np.hstack([mean, highest])
            logit = features @ params["weights"] + params["intercept"]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) * balance[rows] / len(rows)
            to_features = error[:, None] * params["weights"]
            to_pooled = (to_features[:, :filters] / counts[:, None])[owner_of]
            to_pooled += to_features[:, filters:][owner_of] * (pooled == highest[owner_of])
            to_pooled *= pooled > 0
            grads = {
                "weights": features.T @ error + 1e-4 * params["weights"],
                "intercept": error.sum(keepdims=True),
                "bias": to_pooled.sum(0),
                "filters": np.zeros_like(params["filters"]),
            }
            for k in range(width):
                np.add.at(grads["filters"][k], (flat[top + k], np.arange(filters)), to_pooled)
            step += 1
            for name, grad in grads.items():
                m, v = moments[name]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                params[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteConvNet(params["filters"], params["bias"], params["weights"], float(params["intercept"][0]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ByteConvNet:
    """Train on up to `per_class` labelled documents of each quality value.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `quality` (0 or 1).
    Without labels every document scores 0.5; with one label value only, all
    documents score as that value.
    """
    rows = labelled_sample(docs, labels, "quality", per_class).orderBy("doc_id").collect()
    shares = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    prior = shares.get(1, 0) / max(1, shares.get(0, 0) + shares.get(1, 0))
    return train([(r["text"] or "").encode() for r in rows], [r["label"] for r in rows], prior)


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """All columns of `docs` but `text`, with `score`: the probability of good quality, from the whole text.

    Null and empty texts get the score of an empty document. Repeated rows each
    get their own result, and an empty table gives an empty one.
    """
    return map_texts(docs, "text", {"score": "double"}, lambda: lambda text: (model.score(text),))


def good_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` whose quality score reaches `threshold`, all columns unchanged.

    The classifier is trained on the texts of `labelled`.
    """
    model = fit_quality(labelled, labels)
    return keep_texts(docs, "text", lambda: lambda text: model.score(text) >= threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one third of the ids is held out of training to measure accuracy."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
