"""Streams that keep one small row of state for each record of a feed.

A feed delivers a record several times: exact copies, newer versions, and
older versions that arrive after newer ones.  A job keeps the newest version
of each record, and what else it needs of it, as a streaming aggregation in
Spark's state store.  Since that state is a maximum or a minimum, it doesn't
depend on the order of arrival or on any clock, and nothing has to be dropped
by a watermark.

A micro-batch writes the records it touched to a folder of its own, which is
written whole again if the batch is repeated after a stop.  Readers take the
latest row of each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.versions import latest_version
from daybook.session import path_exists


def run_states(states: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming aggregation; each micro-batch's changed rows go to ``out``/batch=<number>."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = states.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_states(spark: SparkSession, out: str, schema: str, key: str = "rental_id") -> DataFrame:
    """The latest row of each record that the batches under ``out`` wrote; ``schema`` is that of their rows."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return latest_version(spark.read.schema(f"{schema}, batch long").parquet(out), key, "batch").drop("batch")


def compact_states(spark: SparkSession, out: str, schema: str, into: str, key: str = "rental_id") -> None:
    """Write the latest row of each record to the new folder ``into``.

    A stopped stream can go on there with its old checkpoint, since its next
    batches have higher numbers.  Nothing under ``out`` is changed.
    """
    last = spark.read.schema("batch long").parquet(out).agg(F.max("batch")).first()[0]
    read_states(spark, out, schema, key).write.parquet(f"{into}/batch={last or 0}")
