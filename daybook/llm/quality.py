"""Quality scores by regularised quadratic discriminant analysis.

A document is described by a few transformed statistics.  Each class is a
normal distribution over them, whose covariance is shrunk towards that of
both classes together; the score compares the two log densities, taken as
Mahalanobis distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import HASH_CHARS, SPACED, word_hashes
from daybook.llm.labels import in_fold, labelled_texts
from daybook.llm.pieces import text_blocks

SAMPLE_ROWS = 20_000
SHRINKAGE = 0.1

SCORES_SCHEMA = "doc_id long, score double, predicted int"

#: Kinds of bytes that are counted, beside line breaks and bytes in all.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"#$%&*@^~=+", b"|<>{}[]()/\\_", b"\n",
)
_IS_KIND = np.array([[b in kind for b in range(256)] for kind in KINDS])


def statistics(texts: list[str]) -> np.ndarray:
    """One row per text: its size, word length, distinct words, and log frequencies of the kinds of bytes."""
    data = [t.encode() for t in texts]
    hashes, bounds = word_hashes(data, SPACED)
    out = np.zeros((len(texts), 3 + len(KINDS)))
    for n, (text, a, b) in enumerate(zip(data, bounds[:-1].tolist(), bounds[1:].tolist())):
        words = b - a
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        distinct = len(np.unique(hashes[a:b]))
        out[n, :3] = np.log1p(words), np.log((len(text) + 1) / (words + 1)), np.log((distinct + 1) / (words + 1))
        out[n, 3:] = np.log((_IS_KIND @ counts + 0.5) / (words + 1))
    return out


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and constants of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        away = np.einsum("cij,cnj->cni", self.factors, x[None] - self.means[:, None])
        density = self.constants[:, None] - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp((density[0] - density[1]).clip(-30, 30)))


def fit(moments: list[tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE) -> Discriminant:
    """Build the classes from their (rows, sums, sums of products).

    A class without rows takes the other's distribution, which leaves the
    label's frequency as the score.
    """
    size = len(moments[0][1])
    rows = sum(m[0] for m in moments)
    pooled_mean = sum(m[1] for m in moments) / max(rows, 1)
    within = sum(m[2] - np.outer(m[1], m[1]) / max(m[0], 1) for m in moments) / max(rows, 1) + 1e-3 * np.eye(size)
    means, factors, constants = [], [], []
    for n, sums, products in moments:
        mean = sums / n if n else pooled_mean
        own = products / n - np.outer(mean, mean) if n else within
        # few rows say little about a covariance, so they are shrunk further
        share = max(shrinkage, size / (size + n))
        lower = np.linalg.cholesky((1 - share) * own + share * within)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((n + 0.5) / (rows + 1)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def train(sample: DataFrame) -> Discriminant:
    """Learn from a frame of (text, label); tasks send their sums only."""
    size = 3 + len(KINDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size, 1 + size))
        for labels, texts in text_blocks((b.select(["label", "text"]) for b in batches), HASH_CHARS):
            x = np.column_stack([np.ones(len(texts)), statistics(texts)])
            for label in (0, 1):
                own = x[np.array(labels) == label]
                sums[label] += own.T @ own
        if sums.any():
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    parts = sample.mapInArrow(run, "sums binary").toArrow()["sums"].to_pylist()
    sums = sum((np.frombuffer(p).reshape(2, 1 + size, 1 + size) for p in parts), np.zeros((2, 1 + size, 1 + size)))
    return fit([(s[0, 0], s[0, 1:], s[1:, 1:]) for s in sums])


def score(documents: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score, predicted) of every text; ``predicted`` is 1 from a score of 0.5.

    Null counts as the empty text, whose statistics are scored like any other.
    Repeated rows give repeated results; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_blocks(batches, HASH_CHARS):
            scores = model.score(statistics(texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "score": scores, "predicted": (scores >= 0.5).astype(np.int32),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORES_SCHEMA)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Scores of the ``documents`` table under ``source``, with the fold that was not learned from."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    held_out = in_fold(3, 1)
    model = train(labelled_texts(documents, spark.read.parquet(f"{source}/labels.parquet"), "quality", held_out, SAMPLE_ROWS))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
