"""Revenue reports by calendar period and payment type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    sequence,
    when,
    zeroifnull,
)

from tripstrata.functions.measures import (
    merge_partial_measures,
    partial_measures,
    total_revenue,
    total_trips,
)
from tripstrata.functions.times import month_start
from tripstrata.operators.periods import PERIOD_KEYS, with_periods
from tripstrata.plans.silver.ingest import load_trips

CARD, CASH = 1, 2
DAYS_PER_WEEK = 7


def roll_up_calendar(trips: DataFrame) -> DataFrame:
    """Roll up the gold measures by day, month and year, with a grand total.

    Trips are aggregated once by day, and coarser grains are merged from those partial aggregates.
    Trips with a null date count only toward the grand total.
    """
    daily_partials = trips.groupBy("trip_date").agg(*partial_measures())
    periods = with_periods(daily_partials, "trip_date", ["day", "month", "year", "all"])
    return (
        periods.groupBy(*PERIOD_KEYS).agg(*merge_partial_measures()).drop("n_amounts")
    )


def compute_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue with its 7-day moving average, 7-day lag and month-to-date total.

    The result covers every day of each month with trips. Each daily total is exploded to the dates
    whose windows include it, which avoids a global sort and treats missing days as zero revenue.
    """
    day = col("day")
    dated_trips = trips.dropna(subset="trip_date")
    daily = dated_trips.groupBy(col("trip_date").alias("day")).agg(
        total_trips(), total_revenue()
    )
    report_dates = sequence(
        month_start(day), greatest(last_day(day), date_add(day, DAYS_PER_WEEK))
    )
    lag = datediff("trip_date", day)
    same_month = month_start("trip_date") == month_start(day)

    def sum_revenue(condition: Column) -> Column:
        return zeroifnull(_sum_where("total_revenue", condition))

    return (
        daily.withColumn("trip_date", explode(report_dates))
        .groupBy("trip_date")
        .agg(
            bool_or(same_month).alias("listed"),
            zeroifnull(_sum_where("total_trips", lag == 0)).alias("total_trips"),
            sum_revenue(lag == 0).alias("total_revenue"),
            (sum_revenue(lag.between(0, DAYS_PER_WEEK - 1)) / DAYS_PER_WEEK).alias(
                "avg_revenue_7d"
            ),
            sum_revenue(lag == DAYS_PER_WEEK).alias("revenue_week_before"),
            sum_revenue(same_month & (lag >= 0)).alias("month_to_date"),
        )
        .where("listed")
        .drop("listed")
    )


def compute_payment_breakdown(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue by payment type (card, cash, other) and the card tip rate."""
    is_card, is_cash = (col("payment_type").eqNullSafe(code) for code in (CARD, CASH))
    filters = {"card": is_card, "cash": is_cash, "other": ~is_card & ~is_cash}
    has_tip_data = is_card & col("tip_amount").isNotNull() & (col("fare_amount") > 0)
    tip_rate = _sum_where("tip_amount", has_tip_data) / _sum_where(
        "fare_amount", has_tip_data
    )
    return trips.groupBy("trip_date").agg(
        *(
            count_if(condition).alias(f"{method}_trips")
            for method, condition in filters.items()
        ),
        *(
            zeroifnull(_sum_where("total_amount", condition)).alias(f"{method}_revenue")
            for method, condition in filters.items()
        ),
        tip_rate.alias("card_tip_rate"),
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily, monthly, yearly and overall gold measures in one table."""
    return roll_up_calendar(load_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with its 7-day average, 7-day lag and month-to-date total."""
    return compute_revenue_trend(load_trips(spark, data_dir))


def payment_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily payment type breakdown and card tip rate."""
    return compute_payment_breakdown(load_trips(spark, data_dir))


def _sum_where(value_col: str, condition: Column) -> Column:
    return F.sum(when(condition, col(value_col)))
