"""Per-second counter rates and latency quantiles from histogram buckets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from tripstrata.functions.evaluation import with_pushdown_barrier
from tripstrata.functions.parsing import parse_double
from tripstrata.functions.text import get_label_value
from tripstrata.operators.counters import compute_counter_increases
from tripstrata.plans.metrics.samples import clean_samples
from tripstrata.schemas import SERIES_KEYS
from tripstrata.sources.datasets import load

INFINITY = float("inf")


def compute_counter_rates(raw_samples: DataFrame) -> DataFrame:
    """Compute `increase`, `per_second` and `restarts` per series and five-minute window."""
    return compute_counter_increases(
        clean_samples(raw_samples), SERIES_KEYS, ["ts"], ["sample_value"]
    ).selectExpr(
        *SERIES_KEYS,
        "window_start",
        "sample_value.increase",
        "sample_value.increase / seconds AS per_second",
        "sample_value.restarts",
    )


def histogram_quantile(
    buckets: DataFrame, keys: list[str], quantile: float, alias: str
) -> DataFrame:
    """Interpolate a quantile from cumulative buckets with upper bound `le` and `count` columns.

    Counts are first made monotonic, since buckets are not scraped atomically. A quantile in the
    +Inf bucket is reported as the highest finite bound. Empty histograms are excluded.
    """
    bucket_window = Window.partitionBy(*keys).orderBy("le")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bound, count = col("le"), col("count")
    lower_bound = col("lower_bound")
    lower_count = col("lower_count")
    rank = quantile * col("requests")
    estimate = lower_bound + (bound - lower_bound) * (rank - lower_count) / (
        count - lower_count
    )
    return (
        buckets.withColumn("count", F.max(count).over(bucket_window))
        .withColumns(
            {
                "requests": F.max(when(bound == INFINITY, count)).over(full_window),
                "lower_bound": lag(bound, 1, 0.0).over(bucket_window),
                "lower_count": lag(count, 1, 0.0).over(bucket_window),
            }
        )
        .where((col("requests") > 0) & (lower_count < rank) & (rank <= count))
        .select(
            *keys,
            "requests",
            when(bound == INFINITY, lower_bound).otherwise(estimate).alias(alias),
        )
    )


def build_handler_histograms(raw_samples: DataFrame) -> DataFrame:
    """Sum bucket counter increases across targets by `handler`, window and upper bound `le`."""
    handler, bound = (
        get_label_value(col("label_set"), name) for name in ("handler", "le")
    )
    parsed_bound = when(col("le") == "+Inf", INFINITY).otherwise(
        parse_double(col("le"))
    )
    return (
        compute_counter_rates(raw_samples)
        .select("*", with_pushdown_barrier(handler=handler, le=bound))
        .withColumn("le", parsed_bound)
        .dropna(subset=["handler", "le"])
        .groupBy("handler", "window_start", "le")
        .agg(F.sum("increase").alias("count"))
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates of all `_total` counters in five-minute windows, handling resets."""
    raw_samples = load(spark, data_dir, "scrape_samples")
    return compute_counter_rates(raw_samples.where(col("metric").endswith("_total")))


def request_latency_quantiles(
    spark: SparkSession, data_dir: str, metric: str = "http_request_seconds_bucket"
) -> DataFrame:
    """Compute p95 request latency per handler and window across all targets."""
    raw_samples = load(spark, data_dir, "scrape_samples")
    buckets = build_handler_histograms(raw_samples.where(col("metric") == metric))
    return histogram_quantile(buckets, ["handler", "window_start"], 0.95, "p95_seconds")
