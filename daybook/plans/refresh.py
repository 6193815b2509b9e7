"""Publishing the daily report: validated full refresh and read-back.

The stored report lives under ``<root>/reporting/daily_report`` (the
``reporting`` folder is the report's namespace and is created on first use).
A refresh rebuilds the whole report, checks its ``rental_day`` key, and only
then commits it as the new snapshot; a failed check leaves the stored report
unchanged and readable.  Running the refresh again on unchanged inputs gives
identical stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.model import data_of
from daybook.plans.report import REPORT_KEY, REPORT_SCHEMA, conform, daily_report
from daybook.plans.store import SnapshotTable, validated_replace
from daybook.session import run_folder
from daybook.sources import SCHEMAS, FrameSources

NAMESPACE = "reporting"
REPORT_TABLE = "daily_report"


def report_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/{NAMESPACE}/{REPORT_TABLE}")


def refresh_report(spark: SparkSession, source, root: str) -> DataFrame:
    """Rebuild the report from ``source``, store it under ``root`` and return the stored rows."""
    table = report_table(spark, root)
    version = validated_replace(table, daily_report(spark, source), REPORT_KEY)
    return conform(table.read(version), REPORT_SCHEMA)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored report row, with the report's column names and types."""
    return conform(report_table(spark, root).read(), REPORT_SCHEMA)


def daily_report_refresh(spark: SparkSession, source) -> DataFrame:
    """Refresh into a fresh store under the session's shared checkpoint folder and read it back."""
    return refresh_report(spark, source, run_folder(spark, "daily_report_refresh"))


def changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per day and report column whose value differs between two stored reports, with both values as text.

    NULLs are equal.  A day that one report lacks has a single row, for the
    column ``rental_day``.
    """
    cols = [c for c in REPORT_SCHEMA.fieldNames() if c != REPORT_KEY]
    both = old.alias("o").join(new.alias("n"), F.col(f"o.{REPORT_KEY}") == F.col(f"n.{REPORT_KEY}"), "full")

    def change(c: str):
        before, after = F.col(f"o.{c}"), F.col(f"n.{c}")
        entry = F.struct(
            F.lit(c).alias("column_name"), before.cast("string").alias("old_value"), after.cast("string").alias("new_value")
        )
        return F.when(~before.eqNullSafe(after), entry)

    on_both = F.col(f"o.{REPORT_KEY}").isNotNull() & F.col(f"n.{REPORT_KEY}").isNotNull()
    changes = F.when(on_both, F.array(*map(change, cols))).otherwise(F.array(change(REPORT_KEY)))
    return (
        both.select(F.coalesce(f"o.{REPORT_KEY}", f"n.{REPORT_KEY}").alias(REPORT_KEY), F.explode(changes).alias("change"))
        .filter(F.col("change").isNotNull()).select(REPORT_KEY, "change.*")
    )


def daily_report_diff(spark: SparkSession, source, earlier: str = "2025-12-01 00:00:00") -> DataFrame:
    """What late rows changed in the stored report: a refresh as of ``earlier`` against one over all rows.

    The earlier refresh sees the rental versions delivered and the payments
    made before that time.  Both snapshots stay readable.
    """
    d = data_of(spark, source)
    frames = {name: d.table(name) for name in SCHEMAS}
    at = F.lit(earlier).cast("timestamp_ntz")
    known = frames | {
        "rental": frames["rental"].filter(F.col("last_update") < at),
        "payment": frames["payment"].filter(F.col("payment_date") < at),
    }
    root = run_folder(spark, "daily_report_diff")
    return changed_values(refresh_report(spark, FrameSources(known), root), refresh_report(spark, source, root))
