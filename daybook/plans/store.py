"""A stored table that is replaced in full, atomically for its readers.

Each replacement writes a complete new snapshot folder; only after that write
succeeded is the snapshot's number appended to the table's manifest (a small
Parquet dataset of committed versions).  Readers read the highest committed
snapshot, so a failed or half-written run is never visible and the previous
contents stay readable.  Snapshots are never rewritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.session import ensure_checkpoint_dir, path_exists

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("rows", T.LongType(), False),
])


class KeyViolation(ValueError):
    """A table's key is NULL or repeated; nothing was stored."""


class SnapshotTable:
    """A table at folder ``path`` holding numbered snapshots and a manifest of committed ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest_path = f"{self.path}/_manifest"

    def snapshot_path(self, version: int) -> str:
        return f"{self.path}/snapshot-{version:010d}"

    def manifest(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)

    def current_version(self) -> int | None:
        m = self.manifest()
        if m is None:
            return None
        row = m.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The latest committed snapshot, or the committed snapshot ``version``."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        return self.spark.read.parquet(self.snapshot_path(v))

    def replace(self, df: DataFrame, rows: int) -> int:
        """Write ``df`` as the next snapshot and commit it; returns the new version.

        Numbers of snapshots that an interrupted run left uncommitted are passed over.
        """
        version = (self.current_version() or 0) + 1
        while path_exists(self.spark, self.snapshot_path(version)):
            version += 1
        df.write.mode("errorifexists").parquet(self.snapshot_path(version))
        entry = self.spark.createDataFrame(
            [(version, dt.datetime.now(), rows)], schema=_MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version

    def put(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as snapshot ``version`` (rewritten whole if it exists) and commit it.

        Used by streaming sinks whose micro-batch id is the version: a replayed
        batch rewrites its own snapshot with the same rows.
        """
        df.write.mode("overwrite").parquet(self.snapshot_path(version))
        entry = self.spark.createDataFrame([(version, dt.datetime.now(), -1)], schema=_MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)


def validated_replace(table: SnapshotTable, df: DataFrame, key: str) -> int:
    """Replace ``table`` with ``df`` only if ``key`` is never NULL and never repeated.

    ``df`` is checkpointed first (to the session's shared checkpoint folder),
    so the key check and the write read the same materialised rows and the
    query behind them runs once.  On a violation ``KeyViolation`` is raised
    and the table is left exactly as it was.
    """
    ensure_checkpoint_dir(table.spark)
    staged = df.checkpoint(eager=True)
    stats = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).first()
    if stats["null_keys"] or stats["keys"] != stats["rows"]:
        raise KeyViolation(
            f"{key}: {stats['null_keys']} NULL, {stats['rows'] - stats['keys'] - stats['null_keys']} repeated"
        )
    return table.replace(staged, stats["rows"])
