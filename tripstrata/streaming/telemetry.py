"""Streaming telemetry ingestion: route events to indices and downsample metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.plans.metrics.samples import (
    SCRAPE_SECONDS,
    assign_periods,
    sample_metrics,
)
from tripstrata.plans.telemetry.routing import tag_events, with_index_name
from tripstrata.schemas import SERIES_KEYS
from tripstrata.sources.merge import fold
from tripstrata.sources.versions import Mark
from tripstrata.sources.warehouse import Warehouse
from tripstrata.streaming.delivery import each_batch, replay, tee
from tripstrata.streaming.memory import DAY_PARTITION_COLUMNS, with_day

IMAGE_NAME_COLUMN = "container.image.name"
INDEXED_EVENTS_TABLE = "indexed_events"
DEBUG_EVENTS_TABLE = "debug_events"
METRIC_SAMPLES_TABLE = "metric_samples"


def tag_and_route(
    events: DataFrame,
    warehouse: Warehouse,
    image_pattern: str = "postgres",
    tag: str = "postgres_logs",
) -> DataStreamWriter:
    """Tag database container events, then write all events to indices and a JSON debug table."""
    indexed_table = warehouse.table(
        INDEXED_EVENTS_TABLE, ["index_name", *DAY_PARTITION_COLUMNS]
    )
    debug_table = warehouse.table(DEBUG_EVENTS_TABLE, DAY_PARTITION_COLUMNS)

    def write_debug_events(batch_df: DataFrame, mark: Mark) -> None:
        json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        event_json = to_json(struct("*"), json_options)
        debug_table.append(
            batch_df.select(event_json.alias("event"), *DAY_PARTITION_COLUMNS), mark
        )

    routed_df = with_index_name(
        tag_events(events, IMAGE_NAME_COLUMN, image_pattern, tag)
    )
    return tee(with_day(routed_df), [indexed_table.append, write_debug_events])


def keep_sampled(
    scraped: DataFrame, warehouse: Warehouse, period_seconds: int = SCRAPE_SECONDS
) -> DataStreamWriter:
    """Upsert the latest sample per series and period, by event time rather than arrival order."""
    samples_table = warehouse.table(METRIC_SAMPLES_TABLE, DAY_PARTITION_COLUMNS)
    period_keys = ["period_start", "day"]

    def downsample(df: DataFrame) -> DataFrame:
        return with_day(sample_metrics(df, period_seconds=None), "period_start")

    def upsert_batch(batch_df: DataFrame, mark: Mark) -> None:
        # Downsample the batch together with the stored rows so that it is shuffled only once.
        incoming_df = with_day(assign_periods(batch_df, period_seconds), "period_start")
        fold(samples_table, incoming_df, [*SERIES_KEYS, *period_keys], downsample, mark)

    return each_batch(scraped, upsert_batch)


def stream_telemetry_tag_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and route the event stream, and return all indexed events."""
    indexed_table = replay(spark, data_dir, "beat_events", tag_and_route).table(
        INDEXED_EVENTS_TABLE
    )
    image_name = col(IMAGE_NAME_COLUMN).alias("image_name")
    return indexed_table.read().select(
        "event_id", "event_ts", "index_name", image_name, "tags"
    )


def stream_metric_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stream to one value per series and scrape period, and return the result."""
    samples_table = replay(spark, data_dir, "scrape_samples", keep_sampled).table(
        METRIC_SAMPLES_TABLE
    )
    return samples_table.read().select(
        *SERIES_KEYS, "period_start", "sample_ts", "sample_value"
    )
