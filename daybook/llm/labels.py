"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether the crc32 of a ``doc_id``'s decimal digits leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out fold.

    Documents are taken in the order of a hash of their id, so every run draws
    the same ones.  A document labelled more than once counts with its highest
    label.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # at most ``rows`` pairs of numbers
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
