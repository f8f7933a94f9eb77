"""CSV to silver. Each file is parsed using its own header, and malformed lines are quarantined."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat,
    count_if,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
)

from tripstrata.functions.evaluation import with_pushdown_barrier
from tripstrata.functions.parsing import (
    csv_field_count,
    csv_fields,
    has_unclosed_quote,
    parse,
)
from tripstrata.functions.text import ascii_lower
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.parallel import ensure_min_partitions
from tripstrata.plans.silver.ingest import SILVER_TABLE, enrich_trips
from tripstrata.schemas import TRIP_FIELDS
from tripstrata.sources.datasets import load
from tripstrata.sources.warehouse import AnyWarehouse, Warehouse

log = logging.getLogger(__name__)

QUARANTINED_LINES = "quarantined_lines"
BLANK = r"\A\s*+\z"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
OUTCOMES = ("loaded", "skipped", "quarantined")


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        load(spark, data_dir, "trip_csv_lines"), "file_id", "line_no"
    )


def classify_lines(
    lines: DataFrame, fields: Mapping[str, str] = TRIP_FIELDS
) -> DataFrame:
    """Label each line after the header with an `outcome`, plus a `reason` if it is 'quarantined'.

    Blank lines and repeated headers are 'skipped'. Column positions for `fields` are resolved
    once per file, so a file's lines can be parsed in parallel by any number of tasks. Fields are
    only counted here; `cast_records` splits the 'loaded' lines.
    """
    line_text = col("line_text")
    header = btrim(line_text, lit(BYTE_ORDER_MARK))
    column_names = transform(csv_fields(header), lambda name: ascii_lower(trim(name)))
    positions = (
        array_position("_names", name).cast("int").alias(name) for name in fields
    )
    headers = (
        lines.where((col("line_no") == 1) & ~has_unclosed_quote(line_text))
        .select("file_id", header.alias("_header"), column_names.alias("_names"))
        .withColumns({"_width": size("_names"), "_positions": struct(*positions)})
        .drop("_names")
    )
    is_repeated_header = line_text.isin(
        col("_header"), concat(lit(BYTE_ORDER_MARK), "_header")
    )
    reason = (
        when(col("_skipped"), None)
        .when(col("_header").isNull(), "no_header")
        .when(has_unclosed_quote(line_text), "unclosed_quote")
        .when(csv_field_count(line_text) != col("_width"), "field_count")
    )
    outcome = when(col("_skipped"), "skipped").when(col("reason").isNull(), "loaded")
    data_lines = lines.where(col("line_no") != 1)
    return (
        join_lookup(data_lines, headers, ["file_id"], "left")
        .select(
            "*",
            with_pushdown_barrier(_skipped=line_text.rlike(BLANK) | is_repeated_header),
        )
        .select("*", with_pushdown_barrier(reason=reason))
        .withColumn("outcome", outcome.otherwise("quarantined"))
    )


def cast_records(
    classified_lines: DataFrame, fields: Mapping[str, str] = TRIP_FIELDS
) -> DataFrame:
    """Parse the 'loaded' lines into typed `fields`; missing, empty or invalid values become null."""
    valid_lines = classified_lines.where(col("outcome") == "loaded")
    raw_records = valid_lines.select(
        "*", with_pushdown_barrier(_fields=csv_fields(col("line_text")))
    ).selectExpr(
        "file_id",
        "line_no",
        *(f"trim(get(_fields, _positions.{name} - 1)) AS {name}" for name in fields),
    )
    typed_columns = {
        name: parse(col(name), data_type) for name, data_type in fields.items()
    }
    return raw_records.select(
        "file_id", "line_no", with_pushdown_barrier(**typed_columns)
    )


def parse_csv_records(
    lines: DataFrame, fields: Mapping[str, str] = TRIP_FIELDS
) -> DataFrame:
    return cast_records(classify_lines(lines, fields), fields)


def ingest_csv(
    lines: DataFrame, warehouse: AnyWarehouse, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite silver with the parsed records and the quarantine table with malformed lines."""
    classified_lines = classify_lines(lines)
    outcome_counts = Observation()
    observed_lines = classified_lines.select(
        "file_id", "line_no", "line_text", "reason", "outcome"
    ).observe(
        outcome_counts,
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
    warehouse.table(QUARANTINED_LINES).replace(
        observed_lines.dropna(subset="reason").drop("outcome")
    )
    silver = warehouse.replace(
        SILVER_TABLE, enrich_trips(cast_records(classified_lines)), partition_by
    )
    log.info(
        "lines: %(loaded)d loaded, %(skipped)d skipped, %(quarantined)d set aside",
        outcome_counts.get,
    )
    return silver


def ingest_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into the typed silver table and return it."""
    return ingest_csv(
        load_csv_lines(spark, data_dir), Warehouse.for_run(spark, "ingest_csv")
    )
