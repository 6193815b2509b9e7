"""Keeping the stored daily report current as rental and payment rows arrive.

New rows arrive as new Parquet files of the rental and payment feeds.  One
Structured Streaming query reads both feeds (its checkpoint records which
files were processed, so a stopped run resumes exactly where it stopped) and
handles each micro-batch in ``foreachBatch``:

1. the batch's rows are added to a history, in a folder for each batch; a
   replayed batch overwrites only what it wrote before, so no row is stored
   twice;
2. the affected days are those of every delivered version of each rental that
   the batch touches (new versions, and rentals of new payments);
3. the report is recomputed for the affected days only, from the rentals that
   fall on those days in any version, with all their versions and payments;
4. those rows replace the stored rows of the same days; days left without
   rentals disappear; ``rental_difference`` is recomputed over the merged
   report (one row per day), which corrects the day after each changed day;
5. the merged report's ``rental_day`` key is checked and it is committed as
   the next snapshot of the stored report.

Every step is deterministic given the history up to the batch, so replaying
a batch after a failure rewrites the same rows.  Rentals and payments are
looked up within the touched range of rental ids, which Parquet's statistics
narrow to few files, since ids grow over time.  Where a batch affects every
day there is, the whole history is read without lookups.  Dimension tables are read
whole at each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.functions import day_of
from daybook.plans.refresh import read_report, report_table
from daybook.plans.report import REPORT_KEY, REPORT_SCHEMA, conform, daily_report
from daybook.plans.store import validated_replace
from daybook.session import path_exists, run_folder
from daybook.sources import SCHEMAS, FrameSources, read_sources
from daybook.streaming.feeds import feed_bytes, feed_stream

#: Least bytes of each feed's files in one micro-batch of the whole-folder run.
BATCH_BYTES = 256 * 1024 * 1024

_RENTAL_COLS = [f.name for f in SCHEMAS["rental"].fields]
_PAYMENT_COLS = [f.name for f in SCHEMAS["payment"].fields]

__all__ = ["IncrementalReport", "daily_report_incremental", "read_report", "report_differences", "report_drift",
           "run_incremental_report"]


def _on_days(column: str, days: list) -> Column:
    """Whether ``column`` is one of ``days``; a NULL day matches a NULL and never makes the answer NULL."""
    known = F.coalesce(F.col(column).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in days else known


def _tagged_feeds(spark: SparkSession, feed: str, max_files: int | None, max_bytes: int | None) -> DataFrame:
    rentals = feed_stream(spark, feed, "rental", max_files, max_bytes).select(
        F.lit("rental").alias("feed"), *[F.col(c).alias(f"r_{c}") for c in _RENTAL_COLS]
    )
    payments = feed_stream(spark, feed, "payment", max_files, max_bytes).select(
        F.lit("payment").alias("feed"), *[F.col(c).alias(f"p_{c}") for c in _PAYMENT_COLS]
    )
    return rentals.unionByName(payments, allowMissingColumns=True)


class IncrementalReport:
    """The stored report under ``root`` plus the history of delivered rows it was built from."""

    def __init__(self, spark: SparkSession, root: str, dims: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dims = dims

    def _history(self, table: str) -> DataFrame:
        """Every stored row of a feed; rentals have their ``rental_day`` too."""
        path = f"{self.root}/history/{table}"
        schema = T.StructType([*SCHEMAS[table].fields, *([T.StructField("rental_day", T.DateType())] if table == "rental" else [])])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _stored_days(self, batch_id: int | None = None) -> set:
        """The days of all stored rentals, or of those that one batch delivered."""
        path = f"{self.root}/history/rental"
        if not path_exists(self.spark, path):
            return set()
        rows = self.spark.read.schema("rental_day date, batch_id long").parquet(path)
        if batch_id is not None:
            rows = rows.filter(F.col("batch_id") == batch_id)
        return {r[0] for r in rows.select("rental_day").distinct().collect()}

    def _rows_of(self, table: str, ids: DataFrame) -> DataFrame:
        """The stored rows of the rentals in ``ids`` (rental_id)."""
        low, high = ids.agg(F.min("rental_id"), F.max("rental_id")).first()
        return self._history(table).filter(F.col("rental_id").between(low, high)).join(ids, "rental_id", "left_semi")

    def _store_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the history; returns the rentals it touches."""
        rentals, payments = (
            batch.filter(F.col("feed") == feed).select(*[F.col(f"{feed[0]}_{c}").alias(c) for c in columns])
            for feed, columns in (("rental", _RENTAL_COLS), ("payment", _PAYMENT_COLS))
        )
        # a file holds a range of days; a folder for each day would cost more than the rows in it
        (
            rentals.withColumn("rental_day", day_of("rental_date")).repartitionByRange("rental_day")
            .write.mode("overwrite").parquet(f"{self.root}/history/rental/batch_id={batch_id}")
        )
        # a payment without a rental id can never join a rental: it is not kept
        payments = payments.filter(F.col("rental_id").isNotNull())
        payments.write.mode("overwrite").parquet(f"{self.root}/history/payment/batch_id={batch_id}")
        return rentals.select("rental_id").unionByName(payments.select("rental_id")).distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of tagged feed rows into the stored report."""
        spark = self.spark
        batch = batch.persist()
        touched = self._store_batch(batch, batch_id)
        # bounded by the calendar span
        every_day, own_days = self._stored_days(), self._stored_days(batch_id)
        if own_days == every_day:
            day_list = list(every_day)
        else:
            day_list = [r[0] for r in self._rows_of("rental", touched).select("rental_day").distinct().collect()]
        batch.unpersist()
        if not day_list:
            return
        on_days = None
        if len(day_list) == len(every_day):  # the whole history is affected: nothing to look up
            versions, pays = self._history("rental").drop("rental_day"), self._history("payment")
        else:
            # a batch's files are cut by rental day, so this reads little beyond the affected days
            on_days = self._history("rental").filter(_on_days("rental_day", day_list)).select("rental_id").distinct().persist()
            versions = self._rows_of("rental", on_days).drop("rental_day")
            pays = self._rows_of("payment", on_days)
        dims = read_sources(spark, self.dims)
        frames = {name: dims.table(name) for name in SCHEMAS if name not in ("rental", "payment")}
        frames.update(rental=versions, payment=pays)
        fresh = daily_report(spark, FrameSources(frames)).filter(_on_days(REPORT_KEY, day_list))
        table = report_table(spark, self.root)
        if table.exists():
            kept = read_report(spark, self.root).filter(~_on_days(REPORT_KEY, day_list))
            merged = kept.unionByName(fresh)
        else:
            merged = fresh
        # one row per day: the lag runs over the whole (small) report
        prev = F.lag("total_rentals").over(Window.orderBy(REPORT_KEY))
        merged = merged.withColumn("rental_difference", F.coalesce(F.col("total_rentals") - prev, F.lit(0)))
        validated_replace(table, conform(merged, REPORT_SCHEMA), REPORT_KEY)
        if on_days is not None:
            on_days.unpersist()


def run_incremental_report(spark: SparkSession, feed: str, dims: str, root: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True,
                           max_bytes: int | None = None) -> StreamingQuery:
    """Start the incremental report over the rental and payment files under ``feed``.

    A micro-batch takes at most ``max_files`` files or ``max_bytes`` bytes of
    each feed.  Every batch refreshes all of its affected days, so many small
    batches cost more than a few large ones; the stored report is the same.
    """
    job = IncrementalReport(spark, root, dims)
    w = (
        _tagged_feeds(spark, feed, max_files, max_bytes).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(job.apply)
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def daily_report_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Run the incremental report over a folder's tables in batches of ``BATCH_BYTES`` of each feed; read it back.

    The number of batches follows the size of the feeds, not the number of files they were cut into.  Larger feeds
    come in larger batches, about half a feed each: a batch may touch every day, and then costs a whole report.
    """
    base = run_folder(spark, "daily_report_incremental")
    size = max(BATCH_BYTES, *(-(-feed_bytes(spark, source, table) // 2) for table in ("rental", "payment")))
    run_incremental_report(spark, source, source, base, f"{base}/checkpoint", max_bytes=size).awaitTermination()
    return read_report(spark, base)


def report_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days whose stored report row differs from the rebuilt one, with the names of the differing columns.

    A day present on one side only is listed with ``presence`` 'stored_only'
    or 'rebuilt_only' and no column names; NULLs compare equal to NULLs.
    """
    cols = [f.name for f in REPORT_SCHEMA.fields if f.name != REPORT_KEY]
    s = stored.select(REPORT_KEY, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    r = rebuilt.select(REPORT_KEY, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_in_r"))
    j = s.join(r, REPORT_KEY, "full")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    presence = (
        F.when(F.col("_in_s").isNull(), F.lit("rebuilt_only"))
        .when(F.col("_in_r").isNull(), F.lit("stored_only"))
        .otherwise(F.lit("both"))
    )
    both = F.col("_in_s").isNotNull() & F.col("_in_r").isNotNull()
    changed = F.when(both, changed).otherwise(F.array().cast("array<string>"))
    out = j.select(REPORT_KEY, presence.alias("presence"), changed.alias("changed_columns"))
    return out.filter((F.col("presence") != "both") | (F.size("changed_columns") > 0))


def report_drift(spark: SparkSession, source: str) -> DataFrame:
    """Maintain the report incrementally over a folder's feeds and list where it differs from a full rebuild.

    An empty result means the incremental path and the full rebuild agree.
    """
    stored = daily_report_incremental(spark, source)
    return report_differences(stored, daily_report(spark, source))
