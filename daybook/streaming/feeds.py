"""Structured Streaming jobs over the rental and payment feeds.

Every job reads its feed as a file stream (new Parquet files of the feed are
new input), keeps its progress and operator state in a checkpoint folder and
writes through an idempotent sink, so it can be stopped at any point and
restarted without losing or double-counting rows.  Sinks:

* append-only results use Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* results over current versions are written as the records that each
  micro-batch touched (``batch=<id>`` folders rewritten whole on a replay),
  and readers take the latest row of each;
* small complete results are written as a snapshot per batch.

``run_*`` functions start a query and return it; the ``stream_*`` query
functions run the whole available feed once (``availableNow``) into a fresh
folder under the session's shared checkpoint folder and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions import day_of, elapsed_micros
from daybook.plans.feeds import current_versions, merge_versions
from daybook.plans.store import SnapshotTable
from daybook.session import run_folder
from daybook.sources import SCHEMAS
from daybook.streaming.state import read_states, run_states


def feed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """A table under ``folder`` as a stream, with the declared schema.

    The table is one file ``<table>.parquet``, a folder of part files of that
    name, or numbered arrival files ``<table>-<n>.parquet``.  ``max_files`` or
    ``max_bytes`` bounds what one micro-batch takes of it.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(_feed_files(folder, table))


def _feed_files(folder: str, table: str) -> str:
    return f"{folder}/{{{table}.parquet,{table}-*.parquet}}"


def feed_bytes(spark: SparkSession, folder: str, table: str) -> int:
    """Bytes of the files that ``feed_stream`` would read; their contents are not read."""
    files = spark.read.format("binaryFile").load(_feed_files(folder, table))
    return files.agg(F.sum("length")).first()[0] or 0


def _start(df: DataFrame, checkpoint: str, *, mode: str, batch_fn=None, path: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").option("path", path).start()


# ---- exact re-delivery removal ------------------------------------------------


def run_rental_dedup(spark: SparkSession, feed: str, out: str, checkpoint: str,
                     max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each distinct feed row once to the clean table at ``out``.

    Rows equal in ``rental_id`` and ``last_update`` are copies, so the
    de-duplication state is keyed by those two columns only.
    """
    rows = feed_stream(spark, feed, "rental", max_files).dropDuplicates(["rental_id", "last_update"])
    return _start(rows, checkpoint, mode="append", path=out, available_now=available_now)


def stream_rental_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Run the de-duplication stream over the whole feed; return the clean table."""
    base = run_folder(spark, "stream_rental_dedup")
    run_rental_dedup(spark, source, f"{base}/clean", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/clean").select(*[f.name for f in SCHEMAS["rental"].fields])


# ---- payments per day -------------------------------------------------------


def run_daily_payments(spark: SparkSession, feed: str, out: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Distinct payments and their total per payment day, kept complete at ``out``."""
    daily = (
        feed_stream(spark, feed, "payment", max_files)
        .dropDuplicates(["payment_id"])
        .groupBy(day_of("payment_date").alias("pay_day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount_total"))
    )
    table = SnapshotTable(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.put(batch_id + 1, batch)

    return _start(daily, checkpoint, mode="complete", batch_fn=publish, available_now=available_now)


def read_daily_payments(spark: SparkSession, out: str) -> DataFrame:
    return SnapshotTable(spark, out).read().select(
        "pay_day", F.col("payments").cast("bigint"), "amount_total"
    )


def stream_daily_payments(spark: SparkSession, source: str) -> DataFrame:
    base = run_folder(spark, "stream_daily_payments")
    run_daily_payments(spark, source, f"{base}/daily", f"{base}/checkpoint").awaitTermination()
    return read_daily_payments(spark, f"{base}/daily")


# ---- rentals per day over current versions ------------------------------------

DAILY_STATES = "rental_id long, version struct<last_update: timestamp_ntz, rental_day: date, is_returned: boolean>"


def run_daily_rentals(spark: SparkSession, feed: str, out: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the day of every rental and whether it is returned, by its newest version, under ``out``."""
    version = F.struct("last_update", day_of("rental_date").alias("rental_day"), F.col("return_date").isNotNull().alias("is_returned"))
    states = feed_stream(spark, feed, "rental", max_files).groupBy("rental_id").agg(F.max(version).alias("version"))
    return run_states(states, out, checkpoint, available_now)


def read_daily_rentals(spark: SparkSession, out: str) -> DataFrame:
    """Per rental day, current rentals and returned ones, by the rows seen so far."""
    return read_states(spark, out, DAILY_STATES).groupBy("version.rental_day").agg(
        F.count("*").alias("rentals"), F.count_if("version.is_returned").alias("returned")
    )


def stream_daily_rentals(spark: SparkSession, source: str) -> DataFrame:
    base = run_folder(spark, "stream_daily_rentals")
    run_daily_rentals(spark, source, f"{base}/states", f"{base}/checkpoint").awaitTermination()
    return read_daily_rentals(spark, f"{base}/states")


# ---- open rentals per store ---------------------------------------------------

STORE_STATES = "rental_id long, version struct<last_update: timestamp_ntz, inventory_id: long, is_open: boolean>"


def run_open_rentals_by_store(spark: SparkSession, feed: str, out: str, checkpoint: str, max_files: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the copy of every rental and whether it is still out, by its newest version, under ``out``."""
    version = F.struct("last_update", "inventory_id", F.col("return_date").isNull().alias("is_open"))
    states = feed_stream(spark, feed, "rental", max_files).groupBy("rental_id").agg(F.max(version).alias("version"))
    return run_states(states, out, checkpoint, available_now)


def read_open_rentals_by_store(spark: SparkSession, out: str, inventory: DataFrame) -> DataFrame:
    """Per store of the rented copy, current and open rentals by the rows seen so far; unknown copies count nowhere."""
    per_copy = read_states(spark, out, STORE_STATES).groupBy("version.inventory_id").agg(
        F.count("*").alias("rentals"), F.count_if("version.is_open").alias("open_rentals")
    )
    return per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id").agg(
        F.sum("rentals").alias("rentals"), F.sum("open_rentals").alias("open_rentals")
    )


def stream_open_rentals_by_store(spark: SparkSession, source: str) -> DataFrame:
    from daybook.sources import load_table

    base = run_folder(spark, "stream_open_rentals_by_store")
    inventory = load_table(spark, source, "inventory")
    run_open_rentals_by_store(spark, source, f"{base}/states", f"{base}/checkpoint").awaitTermination()
    return read_open_rentals_by_store(spark, f"{base}/states", inventory)


# ---- current-state merge ------------------------------------------------------

def run_rental_feed_merge(spark: SparkSession, feed: str, out: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge the rental feed into the current-state table at ``out``; a batch repeated after a stop changes nothing."""
    return _start(feed_stream(spark, feed, "rental", max_files), checkpoint, mode="append", available_now=available_now,
                  batch_fn=lambda batch, batch_id: merge_versions(batch, out, batch_id))


def read_current_state(spark: SparkSession, out: str) -> DataFrame:
    """The current-state table: the newest version of every rental."""
    return current_versions(spark, out)


def rental_feed_stream_merge(spark: SparkSession, source: str) -> DataFrame:
    base = run_folder(spark, "rental_feed_stream_merge")
    run_rental_feed_merge(spark, source, f"{base}/state", f"{base}/checkpoint").awaitTermination()
    return read_current_state(spark, f"{base}/state")


# ---- windowed counts with a watermark -----------------------------------------


def event_instant(ts: str) -> F.Column:
    """A zone-less timestamp read as UTC, as an instant (exact, independent of the session zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(elapsed_micros(epoch, F.col(ts)))


def run_windowed_rentals(spark: SparkSession, feed: str, out: str, checkpoint: str,
                         delay: str = "2 days", max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """One-day tumbling windows of rental time with a watermark of ``delay``.

    Each rental counts once (its first delivery within the watermark); rows
    whose rental time is older than the watermark when they arrive are
    dropped, and a window is emitted once the watermark passes its end.
    """
    rows = (
        feed_stream(spark, feed, "rental", max_files)
        .withColumn("event_time", event_instant("rental_date"))
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["rental_id"])
    )
    counts = rows.groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("rentals"))
    days = counts.select(
        F.date_from_unix_date((F.unix_micros(F.col("window.start")) / 86_400_000_000).cast("int"))
        .alias("window_day"),
        F.col("rentals").cast("bigint"),
    )
    return _start(days, checkpoint, mode="append", path=out, available_now=available_now)


def stream_windowed_rentals_watermark(spark: SparkSession, source: str) -> DataFrame:
    base = run_folder(spark, "stream_windowed_rentals_watermark")
    run_windowed_rentals(spark, source, f"{base}/windows", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/windows")


# ---- SQL statements of the final states ---------------------------------------

STREAM_DAILY_RENTALS_SQL = """WITH cur AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)
SELECT CAST(rental_date AS DATE) AS rental_day, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(return_date) AS BIGINT) AS returned
FROM cur GROUP BY 1"""

STREAM_DAILY_PAYMENTS_SQL = """SELECT CAST(payment_date AS DATE) AS pay_day, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1"""

STREAM_RENTAL_DEDUP_SQL = "SELECT DISTINCT * FROM rental"

STREAM_OPEN_RENTALS_BY_STORE_SQL = """WITH cur AS (
  SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)
SELECT i.store_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(CASE WHEN c.return_date IS NULL THEN 1 END) AS BIGINT) AS open_rentals
FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id GROUP BY 1"""

RENTAL_FEED_STREAM_MERGE_SQL = """SELECT * FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1"""
