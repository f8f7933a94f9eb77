"""Input dataset schemas, as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEYS = ("pulocationid", "dolocationid")
CONTAINER_KEYS = ("host_name", "container_name")
SERIES_KEYS = ("job", "endpoint", "metric", "label_set")

# Trip record columns, in the order the fleets send them. Distances are in miles.
TRIP_FIELDS = {
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}
TRIP_COLUMNS = tuple(TRIP_FIELDS)

DATASETS = {
    # Records from landed Parquet files. A trip that was sent twice has two record IDs.
    "raw_trips": {
        "record_id": "bigint",
        "file_id": "bigint",
        "landed_at": "timestamp_ntz",
        **TRIP_FIELDS,
    },
    # Lines from landed CSV files; line 1 is the header.
    "trip_csv_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    # CDC events (insert, update, delete) with the full new row. Duplicates share a change ID.
    "trip_changes": {
        "change_id": "bigint",
        "record_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **TRIP_FIELDS,
    },
    # Object listing of the bronze bucket; the etag is a content hash.
    "landed_files": {
        "file_id": "bigint",
        "object_key": "string",
        "landed_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "etag": "string",
    },
    "taxi_zones": {"location_id": "bigint", "borough": "string", "zone_name": "string"},
    # Manifests of files to download, one URL per line.
    "url_manifests": {
        "manifest_id": "bigint",
        "issued_at": "timestamp_ntz",
        "url_list": "string",
    },
    # Recorded HTTP responses.
    "remote_objects": {"url": "string", "http_status": "int", "body_bytes": "binary"},
    # Monitoring agent events with a JSON payload. Duplicates share an event ID.
    "beat_events": {
        "event_id": "bigint",
        "event_ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "metadata": "struct<beat: string, version: string>",
        "host_name": "string",
        "container": "struct<id: string, name: string, image: struct<name: string>>",
        "tags": "array<string>",
        "dataset": "string",
        "payload": "string",
    },
    # Scraped metric samples. Metrics ending in _total or _bucket are counters; the rest are gauges.
    "scrape_samples": {
        "ts": "timestamp_ntz",
        "job": "string",
        "endpoint": "string",
        "metric": "string",
        "label_set": "string",
        "sample_value": "double",
    },
    # Snapshots of data asset metadata, captured by catalog crawls.
    "catalog_crawls": {
        "asset_id": "bigint",
        "crawled_at": "timestamp_ntz",
        "service": "string",
        "asset_name": "string",
        "owner_team": "string",
        "description": "string",
        "tags": "array<string>",
        "schema_fields": "array<struct<name: string, data_type: string>>",
        "is_deleted": "boolean",
    },
    # Observed lineage edges: a job read one asset and wrote another.
    "lineage_edges": {
        "from_asset_id": "bigint",
        "to_asset_id": "bigint",
        "job_name": "string",
        "observed_at": "timestamp_ntz",
    },
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert `fields` to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
