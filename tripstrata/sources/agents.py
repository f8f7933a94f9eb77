"""Parse newline-delimited JSON from monitoring agents into the `beat_events` schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, lit, trim, xxhash64

from tripstrata.functions.times import as_timestamp_ntz
from tripstrata.schemas import DATASETS

EVENT_FIELDS = DATASETS["beat_events"]
ENVELOPE_SCHEMA = f"""
    `@timestamp` timestamp, `@metadata` {EVENT_FIELDS["metadata"]}, container {EVENT_FIELDS["container"]},
    tags {EVENT_FIELDS["tags"]}, host struct<name: string>, event struct<dataset: string>
"""


def parse_agent_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a batch or streaming text file source into events, skipping only blank lines.

    `received_at` is the file modification time, which is also the fallback for a missing event time.
    `event_id` is a hash of the line, so duplicates share an ID. The payload is the JSON field named
    by the dataset, such as `docker.cpu`, falling back to the whole line.
    """
    received_at = col("_metadata.file_modification_time")
    event_ts = coalesce("envelope.@timestamp", received_at)
    dataset_payload = expr("get_json_object(value, '$.' || envelope.event.dataset)")
    return (
        lines_df.where(trim("value") != "")
        .withColumn(
            "envelope", from_json("value", ENVELOPE_SCHEMA, {"timeZone": "UTC"})
        )
        .select(
            xxhash64("value").alias("event_id"),
            as_timestamp_ntz(event_ts, "timestamp").alias("event_ts"),
            as_timestamp_ntz(received_at, "timestamp").alias("received_at"),
            col("envelope.@metadata").alias("metadata"),
            coalesce("envelope.host.name", lit("unknown")).alias("host_name"),
            "envelope.container",
            "envelope.tags",
            "envelope.event.dataset",
            coalesce(dataset_payload, "value").alias("payload"),
        )
    )
