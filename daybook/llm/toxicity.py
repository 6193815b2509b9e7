"""Toxicity scores by a factorization machine over hashed terms.

Terms are a document's distinct words and beginnings of words, so that an
inflected or newly compounded insult is known by its stem.  Beside a weight
for each term the machine learns a short vector, and the products of these
vectors weigh pairs of terms that say more together than alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import HASH_CHARS, LETTERS, letter_bytes, word_part_hashes
from daybook.llm.labels import in_fold, labelled_texts
from daybook.llm.pieces import text_blocks

#: Whole words, and words cut to their first bytes.
TERM_SIZES = [None, 4, 5, 6]
HASH_BITS = 22

#: Labelled documents learned from, and terms kept of them.
SAMPLE_ROWS = 8000
MAX_TERMS = 2048
#: Least chi-square of a term's link with the label.
MIN_CHI2 = 25.0
#: Terms, those nearest to being in half of the documents first, whose pairs are tried too.
PAIR_TERMS = 1024

SCORES_SCHEMA = "doc_id long, score double, predicted int"


def document_terms(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each text, without case."""
    parts, bounds = word_part_hashes(list(map(letter_bytes, texts)), LETTERS, TERM_SIZES)
    terms = np.stack([((p + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS) for n, p in enumerate(parts)], axis=1).astype(np.int32)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(terms[a:b])


def _places(terms: np.ndarray) -> np.ndarray:
    """The place of every hashed term among ``terms``, or -1."""
    place = np.full(1 << HASH_BITS, -1, np.int16)
    place[terms] = np.arange(len(terms))
    return place


@dataclass
class FactorizationMachine:
    """Weights of the kept terms; ``place`` maps a hashed term to its row or to -1."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def places(self) -> np.ndarray:
        return _places(self.terms)

    def score(self, rows: np.ndarray) -> float:
        """Probability of the label for a document with the terms at ``rows``."""
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        z = self.bias + float(self.weights[rows].sum()) + pairs
        return 1 / (1 + np.exp(-min(max(z, -30.0), 30.0)))


def _presence(documents: list[np.ndarray], place: np.ndarray, terms: int) -> np.ndarray:
    """One row per document with 1 for each term it has, given by its place or -1."""
    x = np.zeros((len(documents), terms), np.float32)
    for row, document in zip(x, documents):
        at = place[document]
        row[at[at >= 0]] = 1
    return x


def _chi2(having: np.ndarray, positive_having: np.ndarray, positive: int, n: int) -> np.ndarray:
    """How strongly having something is linked with the label, from counts of documents."""
    spread = having * (n - having) * positive * (n - positive)
    return np.divide(n * (n * positive_having - having * positive) ** 2, spread, out=np.zeros_like(spread), where=spread > 0)


def term_links(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each hashed term the chi-square of its link with the label.

    A term counts with its best pair where having both terms says far more
    than having either, so words that mean nothing alone are found too.
    """
    positive, n = int(labels.sum()), len(labels)
    flat = np.concatenate([np.zeros(0, np.int32), *documents])
    having = np.bincount(flat, minlength=1 << HASH_BITS).astype(float)
    owners = np.repeat(labels, [len(d) for d in documents])
    links = _chi2(having, np.bincount(flat, weights=owners, minlength=1 << HASH_BITS), positive, n)
    tried = np.argsort(-having * (n - having), kind="stable")[:PAIR_TERMS]
    x = _presence(documents, _places(tried), len(tried))
    pairs = _chi2((x.T @ x).astype(float), (x.T @ (x * labels.astype(np.float32)[:, None])).astype(float), positive, n)
    alone = np.maximum(links[tried], links[tried][:, None])
    links[tried] = np.maximum(links[tried], np.where(pairs >= MIN_CHI2 + 2 * alone, pairs, 0).max(axis=1))
    return links


def _adam_step(moments: list, gradient: np.ndarray, step: int) -> np.ndarray:
    """The change that Adam makes for a gradient; ``moments`` are its running mean and square."""
    moments[:] = 0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2
    return 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)


def fit(documents: list[np.ndarray], labels: np.ndarray, factors: int = 8, steps: int = 300, decay: float = 1e-3) -> FactorizationMachine:
    """Learn from the term sets of labelled documents by full-batch Adam on the log loss."""
    positive, n = int(labels.sum()), len(labels)
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    links = term_links(documents, labels)
    terms = np.argsort(-links, kind="stable")[:MAX_TERMS]
    terms = np.sort(terms[links[terms] >= MIN_CHI2])
    m = len(terms)
    model = FactorizationMachine(bias, terms, np.zeros(m, np.float32), np.zeros((m, factors), np.float32))
    if not m:
        return model
    x = _presence(documents, model.places(), m)
    theta = np.concatenate([np.zeros((m, 1)), np.random.default_rng(1).normal(0, 0.01, (m, factors))], axis=1).astype(np.float32)
    y = labels.astype(np.float32)
    moments, bias_moments = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        w, v = theta[:, :1], theta[:, 1:]
        sums = x @ v
        z = bias + (x @ w)[:, 0] + 0.5 * ((sums**2).sum(axis=1) - x @ (v**2).sum(axis=1))
        error = (1 / (1 + np.exp(-z.clip(-30, 30))) - y) / n
        by_term = x.T @ np.concatenate([error[:, None], error[:, None] * sums], axis=1)
        gradient = np.concatenate([by_term[:, :1], by_term[:, 1:] - by_term[:, :1] * v], axis=1) + decay / m * theta
        theta -= _adam_step(moments, gradient, step)
        bias -= float(_adam_step(bias_moments, error.sum(), step))
    model.bias, model.weights, model.factors = bias, theta[:, 0], theta[:, 1:]
    return model


def train(sample: DataFrame) -> FactorizationMachine:
    """Learn from a bounded frame of (text, label); only hashed terms reach this process."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in text_blocks((b.select(["label", "text"]) for b in batches), HASH_CHARS):
            yield pa.RecordBatch.from_pydict({
                "label": pa.array(labels, pa.int32()),
                "terms": pa.array([t.tobytes() for t in document_terms(texts)], pa.binary()),
            })

    rows = sample.mapInArrow(run, "label int, terms binary").toArrow()
    return fit([np.frombuffer(t, np.int32) for t in rows["terms"].to_pylist()], np.array(rows["label"].to_pylist(), float))


def score(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score, predicted) of every text; ``predicted`` is 1 from a score of 0.5.

    Null and empty texts have no terms and get the score of documents
    without any kept term.  Repeated rows give repeated results; other columns are
    not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        place = model.places()
        for doc_ids, texts in text_blocks(batches, HASH_CHARS):
            rows = (place[terms] for terms in document_terms(texts))
            scores = np.array([model.score(r[r >= 0]) for r in rows])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "score": scores, "predicted": (scores >= 0.5).astype(np.int32),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORES_SCHEMA)


def remove_toxic(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``documents`` without those predicted toxic; a null ``doc_id`` is never removed."""
    toxic = score(documents, model).where("predicted = 1").select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*documents.columns)


def train_on_tables(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn ``labels.toxic`` from four of five folds of the labelled documents."""
    return train(labelled_texts(documents, labels, "toxic", in_fold(5, 0), SAMPLE_ROWS))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Scores of the ``documents`` table under ``source``, with the fold that was not learned from."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    model = train_on_tables(documents, spark.read.parquet(f"{source}/labels.parquet"))
    return score(documents, model).select("doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted")
