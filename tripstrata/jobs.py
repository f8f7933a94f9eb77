"""CLI registry of the jobs that run on a data directory, grouped by subject."""

from tripstrata.plans.analytics.estimates import (
    approx_distinct_routes,
    approx_fare_quantiles,
    stratified_trip_sample,
)
from tripstrata.plans.analytics.revenue import (
    calendar_rollup,
    daily_revenue_trend,
    payment_tip_stats,
)
from tripstrata.plans.analytics.travel import (
    borough_travel_times,
    peak_concurrent_trips,
)
from tripstrata.plans.analytics.zones import (
    hour_of_week_demand,
    top_routes_by_month,
    zone_daily_stats,
    zone_flow_rank,
)
from tripstrata.plans.bronze.audit import bronze_file_audit
from tripstrata.plans.bronze.batches import land_csv_batches
from tripstrata.plans.bronze.fetch import (
    daily_fetch_new_objects,
    manifest_fetch_to_bronze,
    manifest_urls,
)
from tripstrata.plans.catalog.assets import (
    catalog_current_assets,
    catalog_schema_changes,
)
from tripstrata.plans.catalog.governance import catalog_governance_coverage
from tripstrata.plans.catalog.inventory import asset_inventory
from tripstrata.plans.catalog.search import catalog_keyword_search
from tripstrata.plans.gold.clean import clean_ingest_to_mart
from tripstrata.plans.gold.daily import (
    daily_trip_stats,
    mart_publish_keyed,
    mixed_format_daily_stats,
)
from tripstrata.plans.gold.incremental import (
    mart_incremental_upsert,
    mart_restate_corrections,
)
from tripstrata.plans.gold.refresh import fetch_to_mart_end_to_end
from tripstrata.plans.lineage.assets import (
    lineage_breaking_changes,
    lineage_domains,
    lineage_downstream_impact,
    lineage_refresh_order,
    lineage_tag_propagation,
)
from tripstrata.plans.metrics.cardinality import metric_label_cardinality
from tripstrata.plans.metrics.health import gauge_anomalies, target_availability
from tripstrata.plans.metrics.rates import counter_rates, request_latency_quantiles
from tripstrata.plans.metrics.retention import metric_downsample_retention
from tripstrata.plans.metrics.samples import metric_range_grid
from tripstrata.plans.models.trips import (
    fare_model,
    trip_anomaly_scores,
    trip_duration_model,
)
from tripstrata.plans.models.zones import zone_demand_forecast, zone_profile_clusters
from tripstrata.plans.quality.drift import trip_distribution_drift
from tripstrata.plans.quality.layers import late_trip_arrivals
from tripstrata.plans.quality.profile import trip_column_profile
from tripstrata.plans.quality.trips import (
    refund_matching,
    route_fare_outliers,
    trip_key_violations,
    trip_total_check,
)
from tripstrata.plans.silver.changes import (
    silver_merge_changes,
    silver_record_history,
    silver_version_diff,
)
from tripstrata.plans.silver.cleaning import (
    silver_deduplicate,
    silver_validate_quarantine,
)
from tripstrata.plans.silver.csv_ingest import ingest_csv_to_silver
from tripstrata.plans.silver.drifting_ingest import ingest_drifting_files
from tripstrata.plans.silver.edits import (
    silver_append_new_rows,
    silver_delete_refunds,
    silver_update_bad_dropoffs,
)
from tripstrata.plans.silver.history import (
    silver_concurrent_commits,
    silver_time_travel,
)
from tripstrata.plans.silver.ingest import ingest_raw_to_silver
from tripstrata.plans.silver.layout import (
    silver_add_column,
    silver_backfill_month,
    silver_compact_files,
    silver_partition_by_month,
)
from tripstrata.plans.telemetry.agents import telemetry_delivery_health
from tripstrata.plans.telemetry.census import telemetry_field_census
from tripstrata.plans.telemetry.containers import (
    container_health_episodes,
    container_io_totals,
    container_memory_outlook,
    container_resource_rollup,
    error_logs_with_cpu,
    host_container_counts,
)
from tripstrata.plans.telemetry.databases import (
    database_load_stats,
    database_writer_stats,
    statement_digest,
)
from tripstrata.plans.telemetry.logs import (
    approx_frequent_log_messages,
    etl_run_outcomes,
    log_template_mining,
    log_volume_by_level,
)
from tripstrata.plans.telemetry.routing import telemetry_select_range
from tripstrata.plans.telemetry.sizing import etl_run_resource_usage
from tripstrata.streaming.alerts import stream_cpu_alerts
from tripstrata.streaming.correlation import stream_errors_near_unhealthy
from tripstrata.streaming.serving import stream_trips_to_serving
from tripstrata.streaming.sessions import stream_container_sessions
from tripstrata.streaming.telemetry import (
    stream_metric_sampling,
    stream_telemetry_tag_route,
)
from tripstrata.streaming.trips import (
    stream_apply_changes,
    stream_daily_trip_stats,
    stream_ingest_landed_trips,
    stream_trip_dedup,
    stream_zone_demand_windows,
)

JOBS_BY_SUBJECT = {
    "bronze": (
        bronze_file_audit,
        land_csv_batches,
        manifest_urls,
        manifest_fetch_to_bronze,
        daily_fetch_new_objects,
    ),
    "silver": (
        silver_record_history,
        silver_merge_changes,
        silver_version_diff,
        silver_deduplicate,
        silver_validate_quarantine,
        ingest_csv_to_silver,
        ingest_drifting_files,
        silver_append_new_rows,
        silver_update_bad_dropoffs,
        silver_delete_refunds,
        silver_time_travel,
        silver_concurrent_commits,
        ingest_raw_to_silver,
        silver_partition_by_month,
        silver_backfill_month,
        silver_compact_files,
        silver_add_column,
    ),
    "gold": (
        daily_trip_stats,
        mart_publish_keyed,
        mixed_format_daily_stats,
        clean_ingest_to_mart,
        mart_incremental_upsert,
        mart_restate_corrections,
        fetch_to_mart_end_to_end,
    ),
    "quality": (
        trip_distribution_drift,
        late_trip_arrivals,
        trip_column_profile,
        trip_total_check,
        trip_key_violations,
        refund_matching,
        route_fare_outliers,
    ),
    "analytics": (
        approx_fare_quantiles,
        approx_distinct_routes,
        stratified_trip_sample,
        calendar_rollup,
        daily_revenue_trend,
        payment_tip_stats,
        peak_concurrent_trips,
        borough_travel_times,
        zone_daily_stats,
        hour_of_week_demand,
        top_routes_by_month,
        zone_flow_rank,
    ),
    "telemetry": (
        telemetry_delivery_health,
        telemetry_field_census,
        container_resource_rollup,
        container_memory_outlook,
        container_io_totals,
        host_container_counts,
        container_health_episodes,
        error_logs_with_cpu,
        database_load_stats,
        database_writer_stats,
        statement_digest,
        log_volume_by_level,
        etl_run_outcomes,
        etl_run_resource_usage,
        approx_frequent_log_messages,
        log_template_mining,
        telemetry_select_range,
    ),
    "metrics": (
        metric_label_cardinality,
        gauge_anomalies,
        target_availability,
        counter_rates,
        request_latency_quantiles,
        metric_downsample_retention,
        metric_range_grid,
    ),
    "catalog": (
        catalog_current_assets,
        catalog_schema_changes,
        catalog_governance_coverage,
        asset_inventory,
        catalog_keyword_search,
    ),
    "lineage": (
        lineage_downstream_impact,
        lineage_refresh_order,
        lineage_domains,
        lineage_tag_propagation,
        lineage_breaking_changes,
    ),
    "models": (
        fare_model,
        trip_duration_model,
        trip_anomaly_scores,
        zone_demand_forecast,
        zone_profile_clusters,
    ),
    "streaming": (
        stream_cpu_alerts,
        stream_errors_near_unhealthy,
        stream_container_sessions,
        stream_telemetry_tag_route,
        stream_metric_sampling,
        stream_ingest_landed_trips,
        stream_trip_dedup,
        stream_daily_trip_stats,
        stream_zone_demand_windows,
        stream_apply_changes,
        stream_trips_to_serving,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
