"""Demand by zone and route. Zone names are joined after aggregation to keep the joins small."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, hour, row_number, weekday

from tripstrata.functions.measures import gold_measures, total_revenue, total_trips
from tripstrata.functions.times import month_start
from tripstrata.operators.pagerank import pagerank
from tripstrata.plans.silver.ingest import load_trips
from tripstrata.plans.silver.zones import zone_lookup
from tripstrata.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from tripstrata.sources.datasets import load


def compute_zone_daily_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the gold measures per day and pickup zone. Null keys form their own groups."""
    stats = trips.groupBy("trip_date", "pulocationid").agg(*gold_measures())
    keys = stats.columns[:2]
    measures = stats.columns[2:]
    share = col("total_trips") / F.sum("total_trips").over(
        Window.partitionBy("trip_date")
    )
    zone_names = zone_lookup(
        zones, "pulocationid", borough="borough", zone_name="zone_name"
    )
    enriched = stats.join(zone_names, "pulocationid", "left")
    return enriched.select(
        *keys, "borough", "zone_name", *measures, share.alias("trip_share")
    )


def compute_hour_of_week_demand(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs by each event's zone, weekday (1 is Monday) and hour."""
    stops = trips.selectExpr(
        f"stack(2, true, pulocationid, {PICKUP}, false, dolocationid, {DROPOFF})"
        " AS (is_pickup, location_id, stopped_at)"
    )
    is_pickup = col("is_pickup")
    return (
        stops.dropna()
        .groupBy(
            "location_id",
            (weekday("stopped_at") + 1).alias("weekday"),
            hour("stopped_at").alias("hour_of_day"),
        )
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def get_top_routes(trips: DataFrame, zones: DataFrame, top: int) -> DataFrame:
    """Return the `top` routes per month by trip count, breaking ties by ascending zone IDs."""
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("total_trips"), *ROUTE_KEYS
    )
    routes = (
        trips.dropna(subset=[PICKUP, *ROUTE_KEYS])
        .groupBy(month_start(PICKUP).alias("month_start"), *ROUTE_KEYS)
        .agg(total_trips(), total_revenue())
        .withColumn("route_rank", row_number().over(rank_window))
        .where(col("route_rank") <= top)
        .join(
            zone_lookup(zones, "pulocationid", pickup_zone="zone_name"),
            "pulocationid",
            "left",
        )
        .join(
            zone_lookup(zones, "dolocationid", dropoff_zone="zone_name"),
            "dolocationid",
            "left",
        )
    )
    name_cols = ("pickup_zone", "dropoff_zone")
    measures = ("total_trips", "total_revenue")
    return routes.select(
        "month_start", "route_rank", *ROUTE_KEYS, *name_cols, *measures
    )


def compute_zone_pagerank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the PageRank of each zone, using trip counts as edge weights."""
    edges = trips.groupBy(*ROUTE_KEYS).count().toDF("src", "dst", "weight")
    return pagerank(zones.selectExpr("location_id AS node"), edges).toDF(
        "location_id", "score"
    )


def zone_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gold measures per day and pickup zone, with zone name and share of daily trips."""
    return compute_zone_daily_stats(
        load_trips(spark, data_dir), load(spark, data_dir, "taxi_zones")
    )


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickups, drop-offs and net taxi inflow per zone and hour of the week."""
    return compute_hour_of_week_demand(load(spark, data_dir, "raw_trips"))


def top_routes_by_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report the busiest routes of each month, with zone names and revenue."""
    return get_top_routes(
        load_trips(spark, data_dir), load(spark, data_dir, "taxi_zones"), top
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's PageRank: its share of visits in a random walk over the observed trips."""
    return compute_zone_pagerank(
        load(spark, data_dir, "raw_trips"), load(spark, data_dir, "taxi_zones")
    )
