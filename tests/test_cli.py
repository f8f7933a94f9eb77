"""Tests for the CLI and its settings. All credentials and documents are synthetic."""

import json
import uuid
from pathlib import Path

import pytest

from tests.compare import run_sql
from tripstrata import cli
from tripstrata.jobs import JOBS
from tripstrata.settings import Settings, SettingsError
from tripstrata.sources import scratch
from tripstrata.sources.datasets import dataset_path
from tripstrata.streaming.sql import STREAM_TRIP_DEDUP

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"
SECRET_ENV_VARS = [
    "OBJECT_STORE_ACCESS_KEY",
    "OBJECT_STORE_SECRET_KEY",
    "DATABASE_PASSWORD",
]


@pytest.fixture
def settings_file(tmp_path) -> Path:
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        warehouse = "{tmp_path}/warehouse"
        namespace = "test_{uuid.uuid4().hex}"
        [database]
        url = "jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    """)
    return path


@pytest.fixture
def command(spark, settings_file, monkeypatch, configure, capsys):
    """Provide a CLI runner that uses the shared SparkSession and returns the captured output."""

    def get_shared_session(_name, conf):
        for key, value in conf.items():
            configure(key, value)
        return spark

    def run_cli(*args, status: int = 0) -> str:
        assert cli.main(["--settings", str(settings_file), *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    monkeypatch.setattr(cli, "create_session", get_shared_session)
    return run_cli


def test_example_settings_read_secrets_from_environment(monkeypatch):
    for name in SECRET_ENV_VARS:
        monkeypatch.setenv(name, f"made-up {name}")
    monkeypatch.delenv("DATABASE_USER", raising=False)
    with pytest.raises(SettingsError, match="DATABASE_USER"):
        Settings.from_file(EXAMPLE_SETTINGS_PATH)
    monkeypatch.setenv("DATABASE_USER", "loader")
    settings = Settings.from_file(EXAMPLE_SETTINGS_PATH)
    conf = settings.spark_conf()
    assert conf["spark.hadoop.fs.s3a.secret.key"] == "made-up OBJECT_STORE_SECRET_KEY"
    assert conf["spark.tripstrata.database.user"] == "loader"
    assert conf["spark.hadoop.fs.s3a.endpoint.region"] == "us-east-1"
    assert conf["spark.hadoop.fs.s3a.connection.timeout"] == "30000"
    assert "made-up" not in repr(settings)


def test_cluster_session_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)


def test_catalog_plugin_stores_tables(command, settings_file, tiny_dir):
    catalog_section = f"""
        [catalog]
        name = "plugged"
        implementation = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
        options = {{ url = "jdbc:derby:memory:{uuid.uuid4().hex};create=true" }}
    """
    settings_file.write_text(settings_file.read_text() + catalog_section)
    for subcommand in ("ingest", "ingest", "append"):
        command(subcommand, dataset_path(tiny_dir, "raw_trips"))
    assert command("show", "silver_trips").endswith("4800 rows\n")
    # The JDBC catalog, Spark's only bundled catalog plugin, does not support row-level operations.
    assert "not support deletes" in command(
        "delete", "silver_trips", "file_id > 0", status=1
    )
    assert "its own tools" in command("compact", "silver_trips", status=1)


def test_table_lifecycle(command, tiny_dir):
    landing_path = dataset_path(tiny_dir, "raw_trips")
    command("ingest", landing_path, "--by-month")
    command("correct", dataset_path(tiny_dir, "trip_changes"))
    command("backfill", landing_path, 2024, 2)
    command("append", landing_path)
    command(
        "update",
        "silver_trips",
        "tip_amount >= 0",
        "tip_amount=IF(payment_type=1, 1, 0)",
    )
    command("compact", "silver_trips")
    command("delete", "silver_trips", "true")
    command("rollback", "silver_trips", 1)
    assert len(command("history", "silver_trips").splitlines()) == 8
    assert command("show", "silver_trips", "--version", 7).endswith("\n0 rows\n")
    assert command("show", "silver_trips").endswith("\n2400 rows\n")
    assert command("retired", "silver_trips").count(".parquet\n") > 0


def test_fetch_and_refresh(command, tiny_dir, tmp_path):
    url = Path(dataset_path(tiny_dir, "raw_trips")).as_uri()
    (tmp_path / "urls.txt").write_text(f"{url}\n\n{url}.absent\n")
    args = (tmp_path / "urls.txt", tmp_path / "bronze", "--allow-files")
    assert f"{url}.absent" in command("fetch", *args)
    assert "|skipped|" in command("fetch", *args, "--new-only")
    command("refresh", *args, "--publish")
    assert command("reconcile", tmp_path / "bronze").endswith("\n0 days behind\n")
    assert command("show", "silver_trips").endswith("\n2400 rows\n")


def test_clean_and_ingest_with_deduplication(command, tiny_dir):
    trips_path, zones_path = (
        dataset_path(tiny_dir, name) for name in ("raw_trips", "taxi_zones")
    )
    assert "|repeats_removed|" in command("clean", trips_path, zones_path)
    command("ingest", trips_path, "--deduplicate")
    n_distinct = len(run_sql(STREAM_TRIP_DEDUP, tiny_dir))
    assert command("show", "silver_trips").endswith(f"\n{n_distinct} rows\n")


def test_streams_process_raw_metricbeat_json(command, tmp_path):
    event = {
        "@metadata": {"beat": "metricbeat", "version": "8"},
        "container": {"name": "db", "image": {"name": "postgres:15"}},
        "event": {"dataset": "docker.cpu"},
        "docker": {"cpu": {"total": {"pct": 0.95}}},
    }
    timestamps = [f"2024-03-10T03:30:{second}+01:00" for second in (10, 20, 20, 30)]
    lines = [json.dumps(event | {"@timestamp": timestamp}) for timestamp in timestamps]
    (tmp_path / "events").mkdir()
    (tmp_path / "events/1.json").write_text("\n".join([*lines, "", "{cut off"]))
    for name in ("route-events", "cpu-alerts"):
        command(
            "stream",
            name,
            tmp_path / "events",
            tmp_path / name,
            "--file-format",
            "json",
        )
    indexed_output = command("show", "indexed_events")
    assert (
        indexed_output.count("[postgres_logs]")
        == indexed_output.count("|metricbeat-8")
        == 4
    )
    assert "{cut off" in indexed_output and indexed_output.endswith("\n5 rows\n")
    assert "|2024-03-10 02:30:10|2024-03-10 02:30:30|" in command("show", "cpu_alerts")


def test_job_with_parameters(spark, command, tiny_dir, tmp_path):
    command(
        "run", "top_routes_by_month", tiny_dir, "top=2", "--output", tmp_path / "out"
    )
    assert {
        row.route_rank for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {1, 2}
    assert "top_routes_by_month" in command("jobs")


def test_job_guide_describes_every_job():
    guide = (EXAMPLE_SETTINGS_PATH.parent / "JOBS.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert f"**`{name}`**" in guide and job.__doc__.splitlines()[0] in guide


def test_invalid_usage_reports_descriptive_errors(command, tiny_dir, tmp_path):
    assert "cannot read" in command("ingest", tmp_path / "absent", status=1)
    command("ingest", tmp_path / "absent", "--skip-unreadable")
    assert "no table" in command("mart", status=1)
    assert "it has ['top']" in command(
        "run", "top_routes_by_month", tiny_dir, "k=2", status=1
    )
    landing_path = dataset_path(tiny_dir, "raw_trips")
    command("ingest", landing_path)
    assert "`totl`" in command("delete", "silver_trips", "totl < 0", status=1)
    assert "not partitioned by month" in command(
        "backfill", landing_path, 2024, 2, status=1
    )
