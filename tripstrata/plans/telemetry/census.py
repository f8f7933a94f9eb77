"""Field profiling for schemaless payloads, to detect schema drift and malformed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    schema_of_variant,
    sha2,
    when,
)

from tripstrata.functions.documents import json_root, with_json_fields
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

# Maps Spark variant type name prefixes to JSON types. All other variant types are numbers.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
FIELD_STATS_COLUMNS = ("dataset", "layout", "n_events", "first_seen", "last_seen")
MAX_LEVELS_PER_PASS = 8


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Count events per dataset, leaf (non-object) field path and JSON type.

    A payload that is not a single JSON object is counted under the empty path with type 'invalid'.
    Payloads with the same schema have the same fields, so only one per schema is flattened.
    """
    payloads = events.dropna(subset="payload").select(
        "event_id", "event_ts", "dataset", "payload"
    )
    schema_stats = (
        with_json_fields(payloads.distinct(), "payload", document=json_root())
        .groupBy("dataset", schema_of_variant("document").alias("layout"))
        .agg(
            count("*").alias("n_events"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            any_value("document").alias("member"),
        )
    )
    json_type = when(col("layout").startswith("OBJECT"), "object").otherwise("invalid")
    root_nodes = schema_stats.withColumns(
        {
            "json_type": json_type,
            "layout": sha2("layout", 256),
            "field_path": lit(None).cast("string"),
        }
    )
    return (
        _flatten_objects(root_nodes)
        # Deduplicate, since keys containing dots can give different fields the same path.
        .distinct()
        .groupBy("dataset", "field_path", "json_type")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def telemetry_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's payload fields and types, with first and last seen timestamps."""
    return profile_payload_fields(load(spark, data_dir, "beat_events"))


def _flatten_objects(nodes: DataFrame, levels: int = 2) -> DataFrame:
    """Recursively flatten nested objects, doubling `levels` each pass up to a fixed limit."""
    is_object = col("json_type") == "object"
    for _ in range(levels):
        nodes = _flatten_one_level(nodes)
    flattened = materialize(nodes, objects=count_if(is_object))
    leaves = flattened.rows.where(~is_object).select(
        *FIELD_STATS_COLUMNS, "field_path", "json_type"
    )
    if not flattened.metrics["objects"]:
        return leaves
    return leaves.union(
        _flatten_objects(
            flattened.rows.where(is_object), min(2 * levels, MAX_LEVELS_PER_PASS)
        )
    )


def _flatten_one_level(nodes: DataFrame) -> DataFrame:
    """Explode each object into one row per field, dropping empty objects."""
    is_object = col("json_type") == "object"
    children = nodes.sparkSession.tvf.variant_explode_outer(col("object").outer())
    variant_type = schema_of_variant("value")
    child_json_type = coalesce(
        *(
            when(variant_type.startswith(prefix), name)
            for prefix, name in JSON_TYPES.items()
        ),
        lit("number"),
    )
    return (
        nodes.withColumn("object", when(is_object, col("member")))
        .lateralJoin(children)
        .where(~is_object | col("key").isNotNull())
        .select(
            *FIELD_STATS_COLUMNS,
            concat_ws(".", "field_path", "key").alias("field_path"),
            when(is_object, child_json_type)
            .otherwise(col("json_type"))
            .alias("json_type"),
            col("value").alias("member"),
        )
    )
