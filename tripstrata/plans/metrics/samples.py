"""Clean scraped metric samples and resample them at regular intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnan, struct, when

from tripstrata.functions.parsing import is_finite
from tripstrata.functions.times import MICROS_PER_SECOND, seconds, window_start
from tripstrata.schemas import SERIES_KEYS
from tripstrata.sources.datasets import load

SCRAPE_SECONDS = 15


def filter_finite_samples(raw_samples: DataFrame) -> DataFrame:
    return raw_samples.where(is_finite(col("sample_value")))


def clean_samples(raw_samples: DataFrame) -> DataFrame:
    """Drop non-finite samples and deduplicate by series and timestamp, keeping the maximum."""
    max_value = F.max("sample_value").alias("sample_value")
    return filter_finite_samples(raw_samples).groupBy(*SERIES_KEYS, "ts").agg(max_value)


def get_latest_samples(samples: DataFrame, *keys: str) -> DataFrame:
    """Return the latest sample per series and `keys`, breaking ties by the largest value."""
    latest = F.max(struct("sample_ts", "sample_value")).alias("latest")
    return (
        samples.groupBy(*SERIES_KEYS, *keys)
        .agg(latest)
        .select(*SERIES_KEYS, *keys, "latest.*")
    )


def assign_periods(raw_samples: DataFrame, period_seconds: int) -> DataFrame:
    """Return the finite samples, each with the `period_start` of its tumbling window."""
    samples = filter_finite_samples(raw_samples).withColumnRenamed("ts", "sample_ts")
    period = window_start("sample_ts", period_seconds)
    return samples.select(
        *SERIES_KEYS, period.alias("period_start"), "sample_ts", "sample_value"
    )


def sample_metrics(
    df: DataFrame, period_seconds: int | None = SCRAPE_SECONDS
) -> DataFrame:
    """Return the latest finite sample per series and period, omitting empty periods.

    If `period_seconds` is None, `df` is treated as the output of `assign_periods` and each row
    keeps its existing `period_start`.
    """
    samples = df if period_seconds is None else assign_periods(df, period_seconds)
    return get_latest_samples(samples, "period_start")


def evaluate_on_grid(
    raw_samples: DataFrame, step_seconds: int = 60, lookback_steps: int = 5
) -> DataFrame:
    """Return each series' latest sample at every grid timestamp, if under `lookback_steps` old.

    A non-finite value acts as a staleness marker and stops earlier samples from being
    forward-filled.
    """
    value = col("sample_value")
    # Spark sorts NaN above all other doubles, so a staleness marker wins timestamp ties.
    value_or_nan = when(is_finite(value), value).otherwise(float("nan"))
    shifted_ts = col("ts") + seconds(step_seconds - 1 / MICROS_PER_SECOND)
    samples = raw_samples.select(
        *SERIES_KEYS,
        window_start(shifted_ts, step_seconds).alias("grid_ts"),
        col("ts").alias("sample_ts"),
        value_or_nan.alias("sample_value"),
    )
    grid_times = (
        col("grid_ts") + seconds(step * step_seconds) for step in range(lookback_steps)
    )
    candidates = get_latest_samples(samples, "grid_ts").withColumn(
        "grid_ts", explode(array(*grid_times))
    )
    return get_latest_samples(candidates, "grid_ts").where(~isnan(value))


def metric_range_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a one-minute grid for charts, forward-filling up to five minutes."""
    return evaluate_on_grid(load(spark, data_dir, "scrape_samples"))
