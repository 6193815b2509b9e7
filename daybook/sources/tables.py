"""Checked loading of the source tables.

``load_table`` reads a table's Parquet data, verifies that every declared
column is present with its declared type (a mismatch raises
``SchemaMismatch`` before any job runs) and returns exactly the declared
columns.  Reading is lazy: filters and column pruning of later plans still
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybook.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # A list column's element nullability is a writer detail, not a contract.
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return found.elementType == declared.elementType
    return False


def check_schema(name: str, df: DataFrame, declared: T.StructType) -> None:
    found = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        got = found.get(f.name.lower())
        if got is None:
            problems.append(f"{f.name}: missing")
        elif not _compatible(got, f.dataType):
            problems.append(f"{f.name}: {got.simpleString()} instead of {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` and check it against its declared schema."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(base, name))
    check_schema(name, df, declared)
    return df.select(*[f.name for f in declared.fields])


@dataclass
class Sources:
    """The ten source tables of one dataset, loaded lazily and checked once each."""

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


@dataclass
class FrameSources:
    """Source tables given as ready DataFrames (tests, callers with their own readers)."""

    frames: dict[str, DataFrame]

    def table(self, name: str) -> DataFrame:
        df = self.frames[name]
        check_schema(name, df, SCHEMAS[name])
        return df.select(*[f.name for f in SCHEMAS[name].fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def read_sources(spark: SparkSession, base: str) -> Sources:
    """Lazily bind the ten tables stored as ``<base>/<name>.parquet``."""
    return Sources(spark, base)
