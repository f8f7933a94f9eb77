"""Gold-layer measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, try_divide


def total_trips() -> Column:
    return count("*").alias("total_trips")


def total_revenue() -> Column:
    return F.sum("total_amount").alias("total_revenue")


def gold_measures() -> list[Column]:
    """Return aggregates for trip count, average fare, maximum fare and total revenue.

    Fares use `total_amount`, not `fare_amount`. Trips with a null total are counted but excluded
    from the average, so the average may differ from revenue divided by trip count.
    """
    return [
        total_trips(),
        avg("total_amount").alias("avg_fare"),
        F.max("total_amount").alias("max_fare"),
        total_revenue(),
    ]


def partial_measures() -> list[Column]:
    """Return the gold measures plus `n_amounts`, so they can be merged without rereading trips."""
    return [*gold_measures(), count("total_amount").alias("n_amounts")]


def merge_partial_measures() -> list[Column]:
    """Return aggregates that merge a group's partial measures into one set of partial measures."""
    return [
        coalesce(F.sum("total_trips"), lit(0)).alias("total_trips"),
        try_divide(F.sum("total_revenue"), F.sum("n_amounts")).alias("avg_fare"),
        F.max("max_fare").alias("max_fare"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("n_amounts").alias("n_amounts"),
    ]
