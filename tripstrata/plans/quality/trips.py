"""Trip-level quality checks: totals, key violations, refund matching and fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log2, struct, when, xxhash64

from tripstrata.functions.times import date_of
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.keys import find_key_violations
from tripstrata.operators.ordered import with_quantile_slices, with_rank
from tripstrata.operators.quantiles import MEDIAN, exact_quantiles
from tripstrata.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

NATURAL_KEY = (PICKUP, DROPOFF, *ROUTE_KEYS)


def with_computed_total(trips: DataFrame) -> DataFrame:
    """Add `computed_total`: the sum of fare, tip and tolls, or null if any of them is null."""
    return trips.withColumn(
        "computed_total", expr("fare_amount + tip_amount + tolls_amount")
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds one-to-one to the charges they reverse; unmatched refunds get a null charge.

    A charge matches if it has the same natural key and the opposite total. Among duplicates, the
    n-th refund by `record_id` is paired with the n-th charge.
    """
    transactions = trips.where(col("total_amount") != 0).select(
        "record_id",
        struct(*NATURAL_KEY, F.abs("total_amount").alias("amount")).alias("trip"),
        (col("total_amount") < 0).alias("is_refund"),
    )
    # Refunds are rare, so the semi join filters out nearly all charges before the sort.
    refund_hashes = (
        transactions.where("is_refund")
        .select(xxhash64("trip").alias("digest"))
        .distinct()
    )
    hashed = transactions.withColumn("digest", xxhash64("trip"))
    candidates = materialize(
        join_lookup(hashed, refund_hashes, ["digest"], "left_semi")
    ).rows
    ranked = with_rank(
        with_quantile_slices(candidates, col("record_id"), "id_range"),
        ["trip", "is_refund"],
        col("id_range"),
        ["record_id"],
        "turn",
    )
    is_refund = col("is_refund")
    record_id = col("record_id")
    pairs = ranked.groupBy("trip", "turn").agg(
        F.max(when(is_refund, record_id)).alias("refund_record_id"),
        F.max(when(~is_refund, record_id)).alias("charge_record_id"),
    )
    return pairs.dropna(subset="refund_record_id").select(
        "refund_record_id",
        date_of(f"trip.{PICKUP}").alias("trip_date"),
        (-col("trip.amount")).alias("refund_amount"),
        "charge_record_id",
    )


def find_fare_outliers(
    trips: DataFrame, factor: float = 3, min_trips: int = 5
) -> DataFrame:
    """Return trips whose total exceeds `factor` times the exact median for their route.

    Only positive totals count, and routes with fewer than `min_trips` of them are ignored.
    """
    total = col("total_amount")
    charges = (
        trips.where(total > 0)
        .dropna(subset=ROUTE_KEYS)
        .select("record_id", *ROUTE_KEYS, total)
    )
    price_bucket = floor(4 * log2(total))
    medians = exact_quantiles(
        charges,
        ROUTE_KEYS,
        "total_amount",
        price_bucket,
        {"route_median": MEDIAN},
        "route_trips",
    )
    return (
        join_lookup(charges, medians.where(col("route_trips") >= min_trips), ROUTE_KEYS)
        .where(total > factor * col("route_median"))
        .select(*charges.columns, "route_trips", "route_median")
    )


def trip_total_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Check whether each trip's total matches the sum of its components within `tolerance`."""
    is_within_tolerance = (
        F.abs(col("total_amount") - col("computed_total")) <= tolerance
    )
    trips = with_computed_total(load(spark, data_dir, "raw_trips"))
    return trips.select(
        "record_id",
        "total_amount",
        "computed_total",
        is_within_tolerance.alias("agrees"),
    )


def trip_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys (pickup and drop-off times and zones) with nulls or duplicates."""
    first_record_id = F.min("record_id").alias("first_record_id")
    return find_key_violations(
        load(spark, data_dir, "raw_trips"), NATURAL_KEY, first_record_id
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every refund with the charge it reverses, if any."""
    return match_refunds(load(spark, data_dir, "raw_trips"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips costing over three times their route's median, which distort daily metrics."""
    return find_fare_outliers(load(spark, data_dir, "raw_trips"))
