"""Silver table versioning: time travel and concurrent commits."""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.functions.measures import total_revenue, total_trips
from tripstrata.plans.silver import edits
from tripstrata.plans.silver.changes import merge_changes
from tripstrata.plans.silver.ingest import enrich_trips, load_trips
from tripstrata.schemas import TRIP_COLUMNS
from tripstrata.sources.datasets import load
from tripstrata.sources.table import Table

log = logging.getLogger(__name__)


def compute_daily_stats_by_version(silver: Table) -> DataFrame:
    """Compute daily trip counts and revenue for every version of the table."""
    snapshots = (
        silver.read(version.number).select(
            lit(version.number).alias("version_no"), "trip_date", "total_amount"
        )
        for version in silver.history()
    )
    trips = reduce(DataFrame.union, snapshots)
    return trips.groupBy("version_no", "trip_date").agg(total_trips(), total_revenue())


def maintain_concurrently(
    silver: Table, new_trips: DataFrame, changes: DataFrame
) -> None:
    """Run the append, the merge of corrections and both cleanup jobs on silver concurrently.

    Each is a single atomic commit. The table serializes writers that rewrite files; on a commit
    conflict, a writer recomputes only what the concurrent commit affected.
    Corrections take precedence over new rows, so the append leaves corrected records to the merge.
    The cleanup jobs run again at the end to cover rows committed after their first pass.
    """
    uncorrected_trips = new_trips.join(
        changes.select("record_id").distinct(), "record_id", "left_anti"
    )
    load_jobs = [
        lambda: silver.append(enrich_trips(uncorrected_trips)),
        lambda: merge_changes(silver, changes),
    ]
    cleanup_jobs = [
        lambda: edits.clear_reversed_dropoffs(silver),
        lambda: edits.delete_refunds(silver),
    ]
    inherit_job_group = inheritable_thread_target(silver.spark)
    for writers in (load_jobs + cleanup_jobs, cleanup_jobs):
        with ThreadPoolExecutor(len(writers)) as pool:
            for future in [
                pool.submit(inherit_job_group(writer)) for writer in writers
            ]:
                future.result()
    log.info("commit order: %s", [version.operation for version in silver.history()])


def silver_time_travel(
    spark: SparkSession, data_dir: str, second_load_from: str = edits.SECOND_LOAD_FROM
) -> DataFrame:
    """Load, append, delete refunds and roll back the delete; return daily stats per version."""
    first_load, second_load = edits.split_loads(
        load_trips(spark, data_dir), second_load_from
    )
    silver = edits.create_silver_table(first_load, "time_travel")
    append_version = silver.append(second_load)
    edits.delete_refunds(silver)
    silver.rollback(append_version.number)
    return compute_daily_stats_by_version(silver)


def silver_concurrent_commits(
    spark: SparkSession, data_dir: str, second_load_from: str = edits.SECOND_LOAD_FROM
) -> DataFrame:
    """Run four concurrent writers on silver and return the corrected, cleaned table."""
    first_load, second_load = edits.split_loads(
        load(spark, data_dir, "raw_trips"), second_load_from
    )
    silver = edits.create_silver_table(enrich_trips(first_load), "concurrent")
    maintain_concurrently(silver, second_load, load(spark, data_dir, "trip_changes"))
    return silver.read().select("record_id", *TRIP_COLUMNS, "trip_date")
