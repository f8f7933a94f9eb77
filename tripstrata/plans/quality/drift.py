"""Month-over-month distribution drift detection for trips.

Catches issues that pass every row-level check, such as a fleet changing its units or no longer
populating a column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, ln, log1p, signum

from tripstrata.functions.times import month_start
from tripstrata.schemas import PICKUP, ROUTE_KEYS
from tripstrata.sources.datasets import load

CATEGORICAL_COLUMNS = ("passenger_count", "payment_type", *ROUTE_KEYS)
CONTINUOUS_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
# Lower bound on a bin's share, to avoid log(0) for empty bins.
MIN_SHARE = 1e-4


def amount_bin(amount: Column) -> Column:
    """Return a signed log-scale bin index; bins widen by about 20% each, away from zero."""
    return signum(amount) * ceil(5 * log1p(F.abs(amount)))


def compute_monthly_psi(
    df: DataFrame, time_column: str, bins: Mapping[str, Column]
) -> DataFrame:
    """Compute each binned column's population stability index against the previous calendar month.

    Nulls form a separate bin. A month is omitted if the previous month has no rows.
    """
    histograms = (
        df.dropna(subset=time_column)
        .select(
            month_start(time_column).alias("month"),
            *(bin_expr.cast("bigint").alias(name) for name, bin_expr in bins.items()),
        )
        .unpivot("month", list(bins), "column_name", "bin")
        .groupBy("month", "column_name", "bin")
        .count()
    )
    histogram_keys = ["month_start", "column_name"]
    histogram_window = Window.partitionBy(*histogram_keys)
    current_share, previous_share = (
        greatest(col(count_column) / col(total_column), lit(MIN_SHARE))
        for count_column, total_column in (
            ("now", "n_rows"),
            ("before", "n_rows_before"),
        )
    )
    stacked_counts = expr("stack(2, month, count, 0L, add_months(month, 1), 0L, count)")
    return (
        histograms.select(
            "column_name", "bin", stacked_counts.alias("month_start", "now", "before")
        )
        .groupBy(*histogram_keys, "bin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("n_rows", F.sum("now").over(histogram_window))
        .withColumn("n_rows_before", F.sum("before").over(histogram_window))
        .where("n_rows > 0 AND n_rows_before > 0")
        .groupBy(*histogram_keys, "n_rows", "n_rows_before")
        .agg(
            F.sum(
                (current_share - previous_share) * ln(current_share / previous_share)
            ).alias("stability_index")
        )
    )


def trip_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month PSI per trip column; above 0.25 usually means significant drift."""
    bins = {name: col(name) for name in CATEGORICAL_COLUMNS}
    bins |= {name: amount_bin(col(name)) for name in CONTINUOUS_COLUMNS}
    return compute_monthly_psi(load(spark, data_dir, "raw_trips"), PICKUP, bins)
