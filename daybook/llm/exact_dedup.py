"""Exact deduplication by sorting contents.

Sampled splitters cut the normalised texts into ranges, each range is sorted
on disk where memory ends, and equal texts come to lie side by side.  There
each text is compared in full with its neighbour.  A group of copies may span
several ranges; its parts are joined by digest afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import run_folder

#: Characters at the front of a text that take part in the splitters, which the submitting process holds.
SPLITTER_CHARS = 32

_RUNS_SCHEMA = "doc_id long, keep_id long, group_size long, text_sha256 string, range int"


def _runs(keep: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare neighbours in a sorted range and describe each run of equal texts.

    Only the ids of the current run and one batch are held.  The first and the
    last run may go on in a neighbouring range, so they carry the range's number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[pa.Array] = []
        closed: list[tuple] = []
        last, number = None, part

        def close(number: int | None) -> None:
            ids = pa.chunked_array(held, pa.int64())
            closed.append((ids.chunks, keep(ids).as_py(), len(ids), hashlib.sha256(last.encode()).hexdigest(), number))
            held.clear()

        def rows() -> pa.RecordBatch:
            ids, keeps, sizes, digests, numbers = zip(*closed)
            at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            each = [pa.array(keeps, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(numbers, pa.int32())]
            closed.clear()
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([c for chunks in ids for c in chunks]), *(x.take(at) for x in each)],
                names=["doc_id", "keep_id", "group_size", "text_sha256", "range"],
            )

        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            if not len(texts):
                continue
            changes = (np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1).tolist()
            start = 0
            for stop in [*changes, len(texts)]:
                if held and (start or texts[0].as_py() != last):
                    close(number)
                    number = None
                held.append(ids.slice(start, stop - start))
                last = texts[start].as_py()
                start = stop
            if closed:
                yield rows()
        if held:
            close(part)
            yield rows()

    return run


def exact_groups(
    documents: DataFrame, folder: str, normalise: Callable[[Column], Column] | None = None, keep_largest: bool = False
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after ``normalise`` (no change by
    default); null counts as empty.  Of equal texts the row with the smallest
    ``doc_id`` stays, or the largest with ``keep_largest``.  Rows that repeat
    that ``doc_id`` stay too.  Other columns are not read.  ``folder`` takes
    intermediate results and must be shared by all executors.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    order = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    (
        documents.select(F.col("doc_id").cast("long"), (normalise(text) if normalise else text).alias("text"))
        # copies of one text may be a third of all rows: their ids cut them into several ranges
        .repartitionByRange(*order, "doc_id")
        .sortWithinPartitions(*order, "text", "doc_id")
        .mapInArrow(_runs(pc.max if keep_largest else pc.min), _RUNS_SCHEMA)
        .write.parquet(f"{folder}/runs")
    )
    runs = spark.read.schema(_RUNS_SCHEMA).parquet(f"{folder}/runs")
    best = F.max if keep_largest else F.min
    spanning = (
        runs.where(F.col("range").isNotNull())
        .groupBy("range", "text_sha256").agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
        .groupBy("text_sha256").agg(best("keep_id").alias("whole_keep"), F.sum("group_size").alias("whole_size"))
        .withColumn("spans", F.lit(True))
    )
    # two rows per range at most, so this side is small whatever the number of documents
    joined = runs.join(F.broadcast(spanning), "text_sha256", "left")
    spans = F.col("spans") & F.col("range").isNotNull()
    keep_id = F.when(spans, F.col("whole_keep")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"), F.when(spans, F.col("whole_size")).otherwise(F.col("group_size")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of identical texts in the ``documents`` table under ``source``; the latest document stays."""
    return exact_groups(spark.read.parquet(f"{source}/documents.parquet"), run_folder(spark, "exact-dedup"), keep_largest=True)
