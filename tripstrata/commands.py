"""CLI command implementations."""

import inspect
import logging
from datetime import UTC, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.jobs import JOBS
from tripstrata.plans.bronze.fetch import (
    FETCH_LOG,
    fetch_new_objects,
    fetch_urls,
    extract_manifest_urls,
)
from tripstrata.plans.catalog.crawl import ASSET_COLUMNS, crawl_stores
from tripstrata.plans.gold import daily
from tripstrata.plans.gold.clean import clean_and_publish
from tripstrata.plans.gold.refresh import refresh_all_layers
from tripstrata.plans.quality.layers import reconcile_layers
from tripstrata.plans.silver.changes import row_changes
from tripstrata.plans.silver.csv_ingest import ingest_csv
from tripstrata.plans.silver.ingest import (
    MONTH_PARTITION_COLUMNS,
    SILVER_TABLE,
    enrich_trips,
    ingest_parquet,
)
from tripstrata.plans.silver.layout import backfill_month
from tripstrata.schemas import DATASETS, TRIP_FIELDS
from tripstrata.settings import Settings, SettingsError
from tripstrata.sources import compaction
from tripstrata.sources.agents import parse_agent_lines
from tripstrata.sources.database import Database
from tripstrata.sources.landing import (
    DELIVERY_BYTES,
    UnreadableSource,
    read_lines,
    read_raw,
    stream_raw,
)
from tripstrata.sources.objects import get_object_folder
from tripstrata.sources.remote import LiveHosts
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import Table
from tripstrata.sources.versions import NotStored
from tripstrata.sources.warehouse import (
    AnyTable,
    open_versioned_warehouse,
    open_warehouse,
)
from tripstrata.streaming import alerts, correlation, sessions, telemetry, trips
from tripstrata.streaming.delivery import run_available, run_every
from tripstrata.streaming.serving import serve_continuously

log = logging.getLogger(__name__)

# Streaming jobs by name, each paired with its source dataset.
STREAMS = {
    "ingest": ("raw_trips", trips.ingest_trips),
    "distinct-trips": ("raw_trips", trips.ingest_distinct_trips),
    "daily-stats": ("raw_trips", trips.maintain_daily_stats),
    "zone-demand": ("raw_trips", trips.maintain_demand_windows),
    "corrections": ("trip_changes", trips.apply_changes),
    "route-events": ("beat_events", telemetry.tag_and_route),
    "cpu-alerts": ("beat_events", alerts.maintain_cpu_alerts),
    "sessions": ("beat_events", sessions.maintain_sessions),
    "errors-near-checks": ("beat_events", correlation.match_errors_to_checks),
    "metric-sampling": ("scrape_samples", telemetry.keep_sampled),
}

FileFormat = Literal["parquet", "csv"]
JobName = Literal[tuple(JOBS)]
StreamName = Literal[tuple(STREAMS)]


class UsageError(Exception):
    """Raised when command arguments are invalid or incompatible."""


class Commands:
    """Each public method is a command; its keyword-only parameters are the command's options."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings

    def fetch(
        self,
        url_lists: str,
        bronze: str,
        *,
        new_only: bool = False,
        allow_files: bool = False,
    ) -> None:
        """Download the URLs in the text files under URL_LISTS into the folder BRONZE.

        With --new-only, skip requests for existing objects and record results in the fetch log.
        """
        urls = self._urls(url_lists)
        folder = get_object_folder(self._spark, bronze)
        if new_only:
            dated_urls = urls.selectExpr(
                f"DATE '{datetime.now(UTC).date()}' AS run_date", "url"
            )
            fetch_log = open_warehouse(self._spark, self._settings).table(FETCH_LOG)
            results = fetch_new_objects(
                dated_urls, _create_hosts(allow_files), folder, fetch_log
            )
        else:
            results = fetch_urls(urls, _create_hosts(allow_files), folder)
        results.groupBy("status").count().orderBy("status").show()
        results.where("status IN ('failed', 'conflict')").drop("sha256").show(
            truncate=False
        )

    def ingest(
        self,
        landing: str,
        *,
        file_format: FileFormat = "parquet",
        by_month: bool = False,
        deduplicate: bool = False,
        skip_unreadable: bool = False,
    ) -> None:
        """Overwrite the silver table with the trips from all files under LANDING."""
        warehouse = open_warehouse(self._spark, self._settings)
        partition_by = MONTH_PARTITION_COLUMNS if by_month else ()
        if deduplicate and file_format == "csv":
            raise UsageError("CSV files are deduplicated by 'stream distinct-trips'")
        try:
            if file_format == "csv":
                ingest_csv(read_lines(self._spark, landing), warehouse, partition_by)
            else:
                ingest_parquet(landing, warehouse, partition_by, deduplicate)
        except UnreadableSource as error:
            if not skip_unreadable:
                raise
            log.warning("%s; silver stays as it is", error)

    def mart(self, *, keyed: bool = False, table: str = "") -> None:
        """Publish daily aggregates of the silver table to the serving database."""
        database = self._database()
        daily_stats = daily.daily_stats(
            open_warehouse(self._spark, self._settings).read(SILVER_TABLE)
        )
        if keyed:
            daily.first_days(
                daily.publish_keyed(daily_stats, database, table or daily.KEYED_GOLD)
            ).show()
        else:
            daily.publish_daily_stats(daily_stats, database, table or daily.GOLD)

    def clean(self, landing: str, zones: str) -> None:
        """Validate LANDING with the ZONES lookup, deduplicate into silver and publish daily stats."""
        warehouse = open_warehouse(self._spark, self._settings)
        raw_trips, lookup = (
            read_raw(self._spark, location) for location in (landing, zones)
        )
        daily.first_days(
            clean_and_publish(raw_trips, lookup, warehouse, self._database())
        ).show()

    def crawl(self, landing: str) -> None:
        """Catalog the columns of all assets in LANDING, the warehouse and the database."""
        warehouse = open_warehouse(self._spark, self._settings)
        asset_columns = crawl_stores(
            landing, warehouse, self._database(), warehouse.table(ASSET_COLUMNS)
        )
        asset_columns.groupBy("service", "asset_name", "n_rows").count().show(
            1000, truncate=False
        )

    def reconcile(self, landing: str, *, table: str = daily.GOLD) -> None:
        """Compare daily counts in LANDING, silver and the serving table; show out-of-date days."""
        silver = open_warehouse(self._spark, self._settings).read(SILVER_TABLE)
        gold = self._database().read(table)
        daily_counts = reconcile_layers(read_raw(self._spark, landing), silver, gold)
        with materialize(daily_counts.where("status != 'current'")) as mismatches:
            daily.first_days(mismatches.rows).show()
            print(mismatches.row_count, "days behind")

    def refresh(
        self,
        url_lists: str,
        bronze: str,
        *,
        publish: bool = False,
        allow_files: bool = False,
    ) -> None:
        """Fetch the listed files into BRONZE, then rebuild silver and gold from them."""
        warehouse = open_warehouse(self._spark, self._settings)
        folder = get_object_folder(self._spark, bronze)
        gold = refresh_all_layers(
            self._urls(url_lists), _create_hosts(allow_files), folder, warehouse
        )
        if publish:
            daily.publish_daily_stats(gold, self._database())
        else:
            daily.first_days(gold).show()

    def stream(
        self,
        name: StreamName,
        landing: str,
        checkpoint: str,
        *,
        file_format: Literal["parquet", "json", "csv"] = "parquet",
        every: str = "",
        delivery_mb: int = DELIVERY_BYTES >> 20,
        publish: bool = False,
    ) -> None:
        """Process the new files under LANDING once, or with --every '1 minute' until stopped.

        With --publish, daily-stats also keeps the keyed serving table up to date.
        """
        if publish and name != "daily-stats":
            raise UsageError("only daily-stats can publish")
        dataset, job = STREAMS[name]
        warehouse_factory = (
            open_warehouse if name == "corrections" else open_versioned_warehouse
        )
        stream = self._stream_of(dataset, landing, file_format, delivery_mb)
        job_kwargs = {"database": self._database()} if publish else {}
        _run_stream(
            job(stream, warehouse_factory(self._spark, self._settings), **job_kwargs),
            checkpoint,
            every,
        )

    def serve(
        self,
        landing: str,
        changes: str,
        checkpoint: str,
        *,
        every: str = "",
        delivery_mb: int = DELIVERY_BYTES >> 20,
    ) -> None:
        """Stream the trips under LANDING and the corrections under CHANGES to the serving table."""
        writer = serve_continuously(
            self._stream_of("raw_trips", landing, "parquet", delivery_mb),
            self._stream_of("trip_changes", changes, "parquet", delivery_mb),
            open_warehouse(self._spark, self._settings),
            self._database(),
        )
        _run_stream(writer, checkpoint, every)

    def append(self, landing: str) -> None:
        """Append the trips from the Parquet files under LANDING to the silver table."""
        silver = open_warehouse(self._spark, self._settings).overlay(SILVER_TABLE)
        silver.append(enrich_trips(read_raw(self._spark, landing)))

    def correct(self, changes: str) -> None:
        """Merge the corrections under CHANGES into silver, skipping any already superseded."""
        silver = open_warehouse(self._spark, self._settings).overlay(SILVER_TABLE)
        silver.record(row_changes(read_raw(self._spark, changes)))
        silver.fold()

    def backfill(self, landing: str, year: int, month: int) -> None:
        """Rebuild one month of a silver table that is partitioned by month, without repeats."""
        backfill_month(
            self._folded(SILVER_TABLE), read_raw(self._spark, landing), year, month
        )

    def update(self, table: str, where: str, *assignments: str) -> None:
        """Apply ASSIGNMENTS, each COLUMN=EXPRESSION, to the rows that match a SQL predicate."""
        if not assignments:
            raise UsageError("nothing to assign")
        self._folded(table).update(where, _parse_key_value_pairs(assignments))

    def delete(self, table: str, where: str) -> None:
        """Delete the rows that match a SQL predicate."""
        self._folded(table).delete(where)

    def compact(
        self, table: str, *, target_mb: int = compaction.TARGET_FILE_BYTES >> 20
    ) -> None:
        """Merge pending corrections into a table and compact its small files."""
        self._folded(table)
        compaction.compact(self._versioned(table), target_mb << 20)

    def rollback(self, table: str, version: int) -> None:
        """Restore a table to an earlier version, discarding later corrections."""
        open_versioned_warehouse(self._spark, self._settings).overlay(table).rollback(
            version
        )

    def history(self, table: str) -> None:
        """List a table's versions."""
        for version in self._versioned(table).history():
            print(version.number, version.committed_at, version.operation, sep="\t")

    def retired(self, table: str) -> None:
        """List files referenced only by earlier table versions so they can be expired."""
        for file in self._versioned(table).retired_files():
            print(file)

    def show(self, table: str, *, version: int = 0, rows: int = 20) -> None:
        """Print a preview and the row count of a table at the latest or a given version."""
        if version:
            df = self._versioned(table).read(version)
        else:
            df = open_warehouse(self._spark, self._settings).read(table)
        df.show(rows, truncate=False)
        print(df.count(), "rows")

    def run(
        self, job: JobName, data_dir: str, *parameters: str, output: str = ""
    ) -> None:
        """Run a job on the datasets in DATA_DIR, with PARAMETERS as NAME=VALUE."""
        result = JOBS[job](
            self._spark,
            data_dir,
            **_parse_job_arguments(job, _parse_key_value_pairs(parameters)),
        )
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=40)

    def _database(self) -> Database:
        if not self._settings.database:
            raise SettingsError("the settings have no [database] section")
        return Database(self._spark, self._settings.database)

    def _urls(self, url_lists: str) -> DataFrame:
        manifests = read_raw(self._spark, url_lists, "text")
        return extract_manifest_urls(
            manifests.selectExpr("_metadata.file_path manifest_id", "value url_list")
        )

    def _stream_of(
        self, dataset: str, landing: str, file_format: str, batch_size_mb: int
    ) -> DataFrame:
        read_stream = partial(
            stream_raw, self._spark, landing, delivery_bytes=batch_size_mb << 20
        )
        match dataset, file_format:
            case "beat_events", "json":
                return parse_agent_lines(read_stream({"value": "string"}, "text"))
            case "beat_events", "csv":
                raise UsageError("events are nested and cannot be read from CSV")
            case "raw_trips", "csv":
                return read_stream(TRIP_FIELDS, file_format)
        return read_stream(DATASETS[dataset], file_format)

    def _folded(self, name: str) -> AnyTable:
        """Return the base table after merging pending corrections, so later writes see them."""
        overlay = open_warehouse(self._spark, self._settings).overlay(name)
        overlay.fold()
        return overlay.stored

    def _versioned(self, name: str) -> Table:
        table = open_versioned_warehouse(self._spark, self._settings).table(name)
        if not table.exists():
            raise NotStored(f"no table at {table.location}")
        return table


def _run_stream(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str
) -> None:
    if trigger_interval:
        run_every(writer, checkpoint, trigger_interval)
    else:
        run_available(writer, checkpoint)


def _create_hosts(allow_files: bool) -> LiveHosts:
    return LiveHosts(schemes=("http", "https", "file")) if allow_files else LiveHosts()


def _parse_key_value_pairs(entries: tuple[str, ...]) -> dict[str, str]:
    if malformed := [entry for entry in entries if "=" not in entry]:
        raise UsageError(f"expected NAME=VALUE, not {malformed[0]!r}")
    return {
        name.strip(): value
        for name, value in (entry.split("=", 1) for entry in entries)
    }


def _parse_job_arguments(job: str, raw_args: dict[str, str]) -> dict:
    """Parse a job's optional arguments, casting each to the type of its default value."""
    optional_params = list(inspect.signature(JOBS[job]).parameters.values())[2:]
    types = {parameter.name: type(parameter.default) for parameter in optional_params}
    if unknown := sorted(raw_args.keys() - types.keys()):
        raise UsageError(f"{job} has no parameter {unknown[0]}; it has {sorted(types)}")
    try:
        return {
            name: value.split(",") if types[name] is tuple else types[name](value)
            for name, value in raw_args.items()
        }
    except ValueError as error:
        raise UsageError(str(error)) from error
