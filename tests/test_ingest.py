"""Tests for landing zone ingestion, warehouse tables and daily CSV batches."""

import logging
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tests.awkward import to_parquet_bytes
from tests.compare import assert_rows_equal
from tripstrata.plans.bronze.batches import land_daily_batches
from tripstrata.plans.silver.ingest import (
    MONTH_PARTITION_COLUMNS,
    SILVER_TABLE,
    enrich_trips,
    ingest_parquet,
)
from tripstrata.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from tripstrata.sources.datasets import load


def write_landing_file(landing_dir, name: str, pickup_times: list, **columns) -> None:
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        to_parquet_bytes({PICKUP: pickup_times, DROPOFF: pickup_times, **columns})
    )


@pytest.mark.parametrize(
    "raw_time",
    [
        "'2024-03-10 02:30:00'",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00'",
        "TIMESTAMP '2024-03-10 02:30:00Z'",
    ],
)
def test_raw_timestamps_of_any_type_are_read_as_utc(spark, raw_time):
    trips_df = enrich_trips(
        spark.sql(f"SELECT {raw_time} {PICKUP.upper()}, {raw_time} {DROPOFF}")
    )
    timestamp = datetime(2024, 3, 10, 2, 30)
    assert_rows_equal(
        trips_df.drop(PICKUP, DROPOFF),
        [(timestamp, timestamp, timestamp.date(), 3, 2024)],
    )


def test_ingest_reads_recursively_and_overwrites_data_and_schema(
    spark, warehouse, tmp_path, capsys
):
    write_landing_file(
        tmp_path / "old", "a.parquet", [datetime(2020, 1, 1)], obsolete=[1]
    )
    write_landing_file(tmp_path / "new", "a.parquet", [datetime(2024, 1, 1)])
    write_landing_file(
        tmp_path / "new", "deep/er/b.parquet", [datetime(2024, 2, 1), None]
    )
    ingest_parquet(str(tmp_path / "old"), warehouse)
    ingest_parquet(str(tmp_path / "new"), warehouse, MONTH_PARTITION_COLUMNS)
    silver_df = spark.table(f"{warehouse.namespace}.{SILVER_TABLE}")
    assert "obsolete" not in silver_df.columns
    assert_rows_equal(silver_df.select("pickup_month"), [(1,), (2,), (None,)])
    assert "|-- trip_date: date" in capsys.readouterr().out


def test_ingest_merges_schemas_and_logs_row_count(warehouse, tmp_path, caplog):
    new_year = datetime(2024, 1, 1)
    write_landing_file(tmp_path / "in", "a.parquet", [new_year], passenger_count=[1])
    write_landing_file(
        tmp_path / "in",
        "b.parquet",
        [new_year] * 2,
        passenger_count=[2] * 2,
        tip=[9.5] * 2,
    )
    with caplog.at_level(logging.INFO, "tripstrata"):
        silver_df = ingest_parquet(str(tmp_path / "in"), warehouse, deduplicate=True)
    assert_rows_equal(silver_df.select("passenger_count", "tip"), [(1, None), (2, 9.5)])
    assert "holds 2 rows" in caplog.text

    write_landing_file(
        tmp_path / "in",
        "été [2]/c.parquet",
        ["2024-03-10 02:30:00"],
        Passenger_Count=[0.5],
    )
    assert_rows_equal(
        ingest_parquet(str(tmp_path / "in"), warehouse).select(
            "pickup_time", "passenger_count"
        ),
        [(new_year, 1.0), *[(new_year, 2.0)] * 2, (datetime(2024, 3, 10, 2, 30), 0.5)],
    )


def test_catalog_table_reflects_row_level_changes(spark, warehouse, monkeypatch):
    df = spark.range(6).withColumn("half", expr("IF(id < 3, 'a,{b}', 'c')"))
    warehouse.replace("numbers", df, ["half"])
    warehouse.table("numbers").delete("id = 5")
    warehouse.table("numbers").append(df.where("id = 0"))
    catalog_df = spark.table(f"{warehouse.namespace}.numbers")
    assert sorted(row.id for row in catalog_df.collect()) == [0, 0, 1, 2, 3, 4]
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    warehouse.read("numbers")
    assert [statement.split()[0] for statement in statements] == ["DESCRIBE"]


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    warehouse.replace("other", spark.range(1))
    spark.range(3).write.saveAsTable(f"{warehouse.namespace}.numbers")
    with pytest.raises(ValueError, match="taken"):
        warehouse.replace("numbers", spark.range(1))
    assert spark.table(f"{warehouse.namespace}.numbers").count() == 3


def test_land_daily_batches_writes_headers_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    trips_df = load(spark, awkward_dir, "raw_trips")
    batch_names = land_daily_batches(trips_df, str(tmp_path))
    files = sorted(tmp_path.rglob("*.csv"))
    assert "trips_20240310_023000" in batch_names
    assert sorted(child.name for child in tmp_path.iterdir()) == batch_names
    assert {file.read_text().splitlines()[0] for file in files} == {
        ",".join(TRIP_COLUMNS)
    }
    assert land_daily_batches(trips_df, str(tmp_path)) == []
    assert sorted(tmp_path.rglob("*.csv")) == files
