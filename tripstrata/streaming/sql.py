"""DuckDB reference queries that compute each streaming job's final output from the full input."""

from tripstrata.plans.gold.sql import GOLD_MEASURES
from tripstrata.plans.metrics.sql import SAMPLES, SERIES_KEYS_SQL
from tripstrata.plans.silver.sql import CORRECTED_TRIPS, TRIP_COLUMNS_SQL, TRIP_DATE
from tripstrata.plans.telemetry.sql import (
    CONTAINER_WINDOW_SPEC,
    CPU_READINGS,
    ERROR_LOGS,
    EVENTS,
    HEALTH_CHECKS,
    INDEX_NAME,
)
from tripstrata.schemas import PICKUP

STREAM_TRIP_DEDUP = f"SELECT DISTINCT {TRIP_COLUMNS_SQL}, {TRIP_DATE} FROM raw_trips"

STREAM_APPLY_CHANGES = f"""
SELECT record_id, {TRIP_COLUMNS_SQL}, {TRIP_DATE}, last_change_id FROM ({CORRECTED_TRIPS})
"""

STREAM_TRIPS_TO_SERVING = f"""
SELECT * REPLACE (total_trips::INT AS total_trips)
FROM (SELECT {TRIP_DATE}, {GOLD_MEASURES} FROM ({CORRECTED_TRIPS}) GROUP BY ALL)
WHERE trip_date IS NOT NULL
"""

STREAM_ZONE_DEMAND_WINDOWS = f"""
SELECT pulocationid, time_bucket(INTERVAL 15 MINUTE, {PICKUP}) - to_minutes(back) AS window_start,
       count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM raw_trips)
WHERE {PICKUP} IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL
"""

STREAM_TELEMETRY_TAG_ROUTE = f"""
SELECT event_id, event_ts, {INDEX_NAME}, container.image.name AS image_name,
       IF(contains(image_name, 'postgres'), list_append(coalesce(tags, []), 'postgres_logs'), tags)
           AS tags
FROM beat_events
"""

STREAM_METRIC_SAMPLING = f"""
SELECT {SERIES_KEYS_SQL}, time_bucket(INTERVAL 15 SECOND, ts) AS period_start, max(ts) AS sample_ts,
       arg_max(sample_value, ts) AS sample_value
FROM {SAMPLES} GROUP BY ALL
"""

STREAM_CPU_ALERTS = f"""
WITH linked AS (
    SELECT *, cpu_pct > 0.9 AND lag(cpu_pct) OVER ({CONTAINER_WINDOW_SPEC}) > 0.9
              AND event_ts <= lag(event_ts) OVER ({CONTAINER_WINDOW_SPEC}) + INTERVAL 30 SECOND AS continues
    FROM {CPU_READINGS}
)
SELECT host_name, container_name, first(event_id ORDER BY event_ts, event_id) AS first_event_id,
       min(event_ts) AS started_at, list(event_ts ORDER BY event_ts)[3] AS fired_at,
       max(event_ts) AS last_high_at, count(*) AS n_readings, max(cpu_pct) AS peak_cpu
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER ({CONTAINER_WINDOW_SPEC}) AS spell FROM linked)
GROUP BY host_name, container_name, spell HAVING n_readings >= 3
"""

STREAM_CONTAINER_SESSIONS = f"""
WITH reports AS (
    SELECT *, event_ts > lag(event_ts) OVER ({CONTAINER_WINDOW_SPEC}) + INTERVAL 30 SECOND AS after_gap
    FROM {EVENTS} WHERE dataset = 'docker.container' AND container_name IS NOT NULL
)
SELECT host_name, container_name, min(event_ts) AS started_at, max(event_ts) AS last_seen_at,
       count(*) AS n_reports
FROM (SELECT *, count(*) FILTER (after_gap) OVER ({CONTAINER_WINDOW_SPEC}) AS session_no FROM reports)
GROUP BY host_name, container_name, session_no
"""

STREAM_ERRORS_NEAR_UNHEALTHY = f"""
SELECT c.event_id AS check_event_id, e.event_id AS error_event_id, host_name, container_name,
       c.event_ts AS check_ts, e.event_ts AS error_ts
FROM {HEALTH_CHECKS} c JOIN {ERROR_LOGS} e USING (host_name, container_name)
WHERE status = 'unhealthy' AND e.event_ts BETWEEN c.event_ts - INTERVAL 30 SECOND AND c.event_ts
"""
