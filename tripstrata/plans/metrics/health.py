"""Scrape target availability and gauge anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from tripstrata.functions.times import timestamp_ntz_literal, seconds_between
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.ordered import with_quantile_slices
from tripstrata.operators.quantiles import MEDIAN, exact_quantiles
from tripstrata.operators.runs import Runs
from tripstrata.plans.metrics.samples import (
    SCRAPE_SECONDS,
    clean_samples,
    filter_finite_samples,
)
from tripstrata.schemas import SERIES_KEYS
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

TARGET_KEYS = ("job", "endpoint")


def fit_baselines(history: DataFrame, min_samples: int = 5) -> DataFrame:
    """Compute each series' exact median (`baseline`) and median absolute deviation (`spread`).

    Series with fewer than `min_samples` samples or with zero spread are excluded.
    """

    def compute_median(
        df: DataFrame, keys: list[str], value_col: str, alias: str
    ) -> DataFrame:
        sliced = with_quantile_slices(df, col(value_col), "band")
        return exact_quantiles(
            sliced, keys, value_col, col("band"), {alias: MEDIAN}, "n_samples"
        )

    history = materialize(history).rows
    baselines = compute_median(history, [*SERIES_KEYS], "sample_value", "baseline")
    baselines = baselines.where(col("n_samples") >= min_samples)
    abs_deviation = F.abs(col("sample_value") - col("baseline"))
    deviations = join_lookup(history, baselines, SERIES_KEYS).withColumn(
        "distance", abs_deviation
    )
    spreads = compute_median(
        deviations, [*SERIES_KEYS, "baseline"], "distance", "spread"
    )
    return spreads.where(col("spread") > 0).drop("n_samples")


def detect_anomalies(
    samples: DataFrame, baselines: DataFrame, max_spreads: float
) -> DataFrame:
    """Return samples more than `max_spreads` median absolute deviations from their baseline.

    The `score` column holds the signed deviation divided by `spread`.
    """
    deviation = col("sample_value") - col("baseline")
    return (
        join_lookup(samples, baselines, SERIES_KEYS)
        .where(F.abs(deviation) > max_spreads * col("spread"))
        .withColumn("score", deviation / col("spread"))
    )


def compute_availability(
    raw_samples: DataFrame, max_gap_seconds: float = 1.5 * SCRAPE_SECONDS
) -> DataFrame:
    """Compute each target's availability, outages and scrape gaps from its `up` metric.

    An outage is a run of consecutive failed scrapes; a gap indicates missed scrapes.
    """

    def get_gap_seconds(previous: Column, current: Column) -> Column:
        return seconds_between(previous["ts"], current["ts"])

    scrapes = (
        filter_finite_samples(raw_samples.where(col("metric") == "up"))
        .groupBy(*TARGET_KEYS, "ts")
        .agg(bool_or(col("sample_value") == 1).alias("good"))
    )
    status_runs = Runs(
        TARGET_KEYS,
        ["ts"],
        continues=lambda previous, current: previous["good"] == current["good"],
        sums={
            "n_gaps": lambda *pair: (get_gap_seconds(*pair) > max_gap_seconds).cast(
                "int"
            )
        },
        maxima={"longest_gap": get_gap_seconds},
    )
    is_up = col("first.good")
    run_length = col("length")
    return (
        status_runs.find(scrapes)
        .groupBy(*TARGET_KEYS)
        .agg(
            F.sum(run_length).alias("n_scrapes"),
            (F.sum(when(is_up, run_length).otherwise(0)) / F.sum(run_length)).alias(
                "availability"
            ),
            count_if(~is_up).alias("n_outages"),
            F.max(when(is_up, 0).otherwise(run_length)).alias("longest_outage_scrapes"),
            F.sum("n_gaps").alias("n_gaps"),
            F.max("longest_gap").alias("longest_gap_seconds"),
        )
    )


def gauge_anomalies(
    spark: SparkSession,
    data_dir: str,
    history_until: str = "2024-03-15",
    max_spreads: float = 6.0,
) -> DataFrame:
    """Fit robust baselines on gauge samples before `history_until` and return later outliers."""
    is_counter = col("metric").endswith("_total") | col("metric").endswith("_bucket")
    samples = clean_samples(load(spark, data_dir, "scrape_samples").where(~is_counter))
    is_history = col("ts") < timestamp_ntz_literal(history_until)
    baselines = fit_baselines(samples.where(is_history))
    return detect_anomalies(samples.where(~is_history), baselines, max_spreads)


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scrape success rate, outages and scrape gaps for each target."""
    return compute_availability(load(spark, data_dir, "scrape_samples"))
