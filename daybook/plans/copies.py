"""Copies on the shelf and off it: films out of stock, and copies rented twice at once."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import hours_between, month_of
from daybook.operators.intervals import intervals_at_level, merged_intervals
from daybook.plans.model import data_of
from daybook.plans.stages_sql import CURRENT_RENTALS


def film_stockouts(spark: SparkSession, source, span_start: str = "2024-01-01", span_end: str = "2026-01-01") -> DataFrame:
    """Per store and film, how often and how long all its copies were out at once within the span.

    A copy is out from its rental until its return, or until the end of the
    span while open; overlapping rentals count once.  A sweep over starts and
    returns counts the copies out at each moment.
    """
    d = data_of(spark, source)
    low, high = (F.lit(x).cast("timestamp_ntz") for x in (span_start, span_end))
    copies = d.table("inventory").select("inventory_id", "store_id", "film_id")
    owned = copies.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    out = merged_intervals(d.current_rentals.select(
        "inventory_id", F.greatest("rental_date", low).alias("start"), F.least(F.coalesce("return_date", high), high).alias("end")
    ), ["inventory_id"], "start", "end")
    out = out.join(copies, "inventory_id").join(owned, ["store_id", "film_id"])
    empty = intervals_at_level(out, ["store_id", "film_id"], "start", "end", F.col("copies")).groupBy("store_id", "film_id").agg(
        F.count("*").alias("stockouts"), F.sum(hours_between("start", "end")).alias("stockout_hours")
    )
    return owned.join(empty, ["store_id", "film_id"], "left").select(
        "store_id", "film_id", "copies", F.coalesce("stockouts", F.lit(0)).cast("bigint").alias("stockouts"),
        F.coalesce("stockout_hours", F.lit(0.0)).alias("stockout_hours"),
    )


# states the shelf at every moment by itself: how many copies are out just after it
FILM_STOCKOUTS_SQL = f"""WITH {CURRENT_RENTALS},
iv AS (
  SELECT i.store_id, i.film_id, c.inventory_id, greatest(c.rental_date, TIMESTAMP '2024-01-01') AS s,
         least(coalesce(c.return_date, TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS e
  FROM cur c JOIN inventory i USING (inventory_id)
),
owned AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
moments AS (
  SELECT store_id, film_id, t, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS next_t
  FROM (SELECT store_id, film_id, s AS t FROM iv WHERE e > s UNION SELECT store_id, film_id, e FROM iv WHERE e > s)
),
shelf AS (
  SELECT m.store_id, m.film_id, m.t, m.next_t, count(DISTINCT iv.inventory_id) AS out_copies
  FROM moments m LEFT JOIN iv ON iv.store_id = m.store_id AND iv.film_id = m.film_id AND iv.s <= m.t AND iv.e > m.t
  GROUP BY ALL
),
marked AS (
  SELECT s.*, out_copies = copies AS gone,
         coalesce(lag(out_copies = copies) OVER (PARTITION BY store_id, film_id ORDER BY t), false) AS gone_before
  FROM shelf s JOIN owned USING (store_id, film_id)
)
SELECT o.store_id, o.film_id, o.copies, CAST(coalesce(sum(CASE WHEN gone AND NOT gone_before THEN 1 END), 0) AS BIGINT) AS stockouts,
       coalesce(sum(CASE WHEN gone THEN (epoch_us(next_t) - epoch_us(t)) / 3600000000.0 END), 0.0) AS stockout_hours
FROM owned o LEFT JOIN marked m ON m.store_id = o.store_id AND m.film_id = o.film_id GROUP BY ALL"""


_BLOCKED_SCHEMA = "rental_id long, inventory_id long, rental_date timestamp_ntz, blocked_by long, last_blocker long"


def _blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocked rentals among rows sorted by copy, month, start and rental id.

    Rentals still out are kept twice: by return date, to drop those returned,
    and by start, to find the one that started last.  Once returned before a
    rental starts, a copy is back for every later one too.
    """
    group, returns, starts = None, [], []
    for batch in batches:
        found = []
        for copy, month, start, rental, end, own in zip(*(c.to_pylist() for c in batch.columns)):
            if (copy, month) != group:
                group, returns, starts = (copy, month), [], []
            while returns and returns[0] <= start:
                heappop(returns)
            while starts and starts[-1][0] <= start:
                starts.pop()
            if own and returns:
                found.append((rental, copy, start, len(returns), starts[-1][1]))
            if end > start:
                heappush(returns, end)
                starts.append((end, rental))
        columns = list(zip(*found)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.timestamp("us"))
        yield pa.RecordBatch.from_arrays(arrays, ["rental_id", "inventory_id", "rental_date", "blocked_by", "last_blocker"])


def double_booked_copies(spark: SparkSession, source) -> DataFrame:
    """Rentals that began while their copy was still out on another rental.

    ``blocked_by`` counts the earlier rentals not yet returned, and
    ``last_blocker`` is the one of them that started last.  Every copy and
    month is handled by itself, together with the rentals still out when the
    month begins, so a copy with very many rentals spreads over several
    tasks; nothing is paired.
    """
    def micros(c):
        return F.unix_micros(F.to_utc_timestamp(c, "UTC"))

    month = lambda c: F.floor(F.months_between(month_of(c), F.lit("2000-01-01"))).cast("int")
    rentals = data_of(spark, source).current_rentals.filter("inventory_id is not null and rental_date is not null")
    last = rentals.agg(F.max(month("rental_date"))).first()[0] or 0  # no later month has rentals to block
    until = F.least(F.coalesce(month("return_date"), F.lit(last)), F.lit(last))
    rows = rentals.select(
        "inventory_id", F.explode(F.sequence(month("rental_date"), F.greatest(month("rental_date"), until))).alias("month"),
        micros("rental_date").alias("start"), "rental_id",
        F.coalesce(micros("return_date"), F.lit((1 << 63) - 1)).alias("end"), month("rental_date").alias("own"),
    ).withColumn("own", F.col("own") == F.col("month"))
    return rows.repartition("inventory_id", "month").sortWithinPartitions("inventory_id", "month", "start", "rental_id").mapInArrow(_blocked, _BLOCKED_SCHEMA)


DOUBLE_BOOKED_COPIES_SQL = f"""WITH {CURRENT_RENTALS}
SELECT a.rental_id, a.inventory_id, a.rental_date, count(*) AS blocked_by,
       arg_max(b.rental_id, (b.rental_date, b.rental_id)) AS last_blocker
FROM cur a JOIN cur b ON b.inventory_id = a.inventory_id AND (b.rental_date, b.rental_id) < (a.rental_date, a.rental_id)
  AND (b.return_date IS NULL OR b.return_date > a.rental_date)
GROUP BY ALL"""
