"""Source loading: declared schemas are enforced before any job runs."""

import pytest

from daybook.plans import integrity
from daybook.sources import SCHEMAS, SchemaMismatch, load_table


def test_declared_columns_only(spark, sf001):
    df = load_table(spark, sf001, "rental")
    assert df.columns == [f.name for f in SCHEMAS["rental"].fields]
    assert [f.dataType for f in df.schema] == [f.dataType for f in SCHEMAS["rental"].fields]


def test_wrong_type_is_rejected(spark, tmp_path):
    # a made-up payment table whose amount is stored as a double instead of a decimal
    spark.createDataFrame(
        [(1, 1, 1, 1, 2.99, None)],
        "payment_id long, customer_id long, staff_id long, rental_id long, amount double, payment_date timestamp_ntz",
    ).write.parquet(str(tmp_path / "payment.parquet"))
    with pytest.raises(SchemaMismatch, match="amount"):
        load_table(spark, str(tmp_path), "payment")


def test_missing_column_fails_the_integrity_check(spark, sf001, tmp_path):
    import shutil
    from pathlib import Path

    for f in Path(sf001).glob("*.parquet"):
        if f.stem != "staff":
            shutil.copytree(f, tmp_path / f.name) if f.is_dir() else shutil.copyfile(f, tmp_path / f.name)
    spark.read.parquet(f"{sf001}/staff.parquet").drop("last_name").write.parquet(str(tmp_path / "staff.parquet"))
    with pytest.raises(SchemaMismatch, match="last_name"):
        integrity.source_integrity_report(spark, str(tmp_path))
