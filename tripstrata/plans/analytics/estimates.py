"""Fast approximate analytics using sketches and samples, each with a documented error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tripstrata.functions.measures import total_trips
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.ordered import with_rank
from tripstrata.operators.parallel import with_merge_group
from tripstrata.operators.periods import PERIOD_KEYS, with_periods
from tripstrata.plans.silver.ingest import load_trips
from tripstrata.schemas import PICKUP, ROUTE_KEYS
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize
from tripstrata.sources.warehouse import Warehouse

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
KLL_K = 2000
HLL_LG_CONFIG_K = 14
COARSE_LOT_BITS, FINE_LOT_BITS = 8, 20


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate daily and monthly `total_amount` quantiles with KLL sketches (~0.1% rank error)."""
    daily_sketches = (
        with_merge_group(trips.dropna(subset=[PICKUP, "total_amount"]))
        .groupBy("trip_date", "bundle")
        .agg(
            total_trips(), kll_sketch_agg_double("total_amount", KLL_K).alias("totals")
        )
    )
    ranks = lit(list(FARE_QUANTILES.values()))
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("totals", KLL_K), ranks
    )
    return (
        with_periods(daily_sketches, "trip_date", ["day", "month"])
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum("total_trips").alias("n_amounts"),
            *(
                estimates[position].alias(name)
                for position, name in enumerate(FARE_QUANTILES)
            ),
        )
    )


def build_route_sketches(trips: DataFrame) -> DataFrame:
    """Build a daily count of trips with a route and a HyperLogLog route sketch (~1% error)."""
    sketch = hll_sketch_agg(xxhash64(*ROUTE_KEYS), HLL_LG_CONFIG_K).alias("routes")
    return (
        trips.dropna(subset=[PICKUP, *ROUTE_KEYS])
        .groupBy("trip_date")
        .agg(total_trips(), sketch)
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, per month and overall by merging the daily sketches."""
    return (
        with_periods(daily_sketches, "trip_date", ["day", "month", "all"])
        .groupBy(*PERIOD_KEYS)
        .agg(
            zeroifnull(F.sum("total_trips")).alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic random sample of exactly ceil(n / `one_in`) rows per stratum.

    Each row's unique ID is hashed and the rows with the smallest hashes are selected. Row counts
    per hash bucket identify the buckets that can contain sampled rows, so only those are sorted.
    Adds the columns `draw_no`, `stratum_rows` and `sample_weight`.
    """
    row_hash = xxhash64(id_col, lit(seed))
    coarse_bucket = shiftrightunsigned(row_hash, 64 - COARSE_LOT_BITS).alias("range")
    bucketed = df.withColumn("_cell", struct(stratum_col, coarse_bucket))
    stratum_window = Window.partitionBy(f"_cell.{stratum_col}")
    rows_before = F.sum("count").over(stratum_window.orderBy("_cell.range")) - col(
        "count"
    )
    sample_size = expr(f"(stratum_rows + {one_in - 1}) DIV {one_in}")
    candidate_buckets = (
        bucketed.groupBy("_cell")
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(stratum_window),
                "_before": rows_before,
            }
        )
        .where(col("_before") < sample_size)
        .select("_cell", "stratum_rows")
    )
    candidates = materialize(
        join_lookup(bucketed, candidate_buckets, ["_cell"]).drop("_cell")
    ).rows
    fine_bucket = shiftrightunsigned(row_hash, 64 - FINE_LOT_BITS)
    return (
        with_rank(candidates, [stratum_col], fine_bucket, [row_hash, id_col], "draw_no")
        .where(col("draw_no") <= sample_size)
        .withColumn("sample_weight", col("stratum_rows") / sample_size)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trip totals per day and month."""
    return estimate_fare_quantiles(load_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and use them to estimate distinct routes per period."""
    sketch_table = Warehouse.for_run(spark, "routes").table("daily_route_summaries")
    sketch_table.replace(build_route_sketches(load_trips(spark, data_dir)))
    return estimate_distinct_routes(sketch_table.read())


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Return a deterministic, weighted trip sample (1% by default), stratified by pickup zone."""
    trips = load(spark, data_dir, "raw_trips").select(
        "pulocationid", "record_id", "total_amount"
    )
    return stratified_sample(trips, "pulocationid", "record_id", one_in).select(
        "pulocationid",
        "draw_no",
        "record_id",
        "total_amount",
        "stratum_rows",
        "sample_weight",
    )
