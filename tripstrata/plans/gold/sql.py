"""DuckDB reference queries for the gold jobs."""

from tripstrata.plans.silver.sql import (
    CORRECTED_TRIPS,
    CSV_RECORDS,
    SILVER_VALIDATE_QUARANTINE,
    TRIP_COLUMNS_SQL,
    TRIP_DATE,
)

GOLD_MEASURES = """
    count(*) AS total_trips, avg(total_amount) AS avg_fare, max(total_amount) AS max_fare,
    sum(total_amount) AS total_revenue
"""

DAILY_TRIP_STATS = f"SELECT {TRIP_DATE}, {GOLD_MEASURES} FROM raw_trips GROUP BY ALL"

MART_INCREMENTAL_UPSERT = f"""
SELECT {TRIP_DATE}, {GOLD_MEASURES},
       count(DISTINCT date_trunc('month', landed_at))::INT AS n_loads,
       max(landed_at) AS last_landed_at
FROM raw_trips GROUP BY ALL
"""

MART_RESTATE_CORRECTIONS = f"""
SELECT coalesce(b.trip_date, a.trip_date) AS trip_date, coalesce(b.total_trips, 0) AS total_trips,
       b.avg_fare, b.max_fare, b.total_revenue,
       coalesce(a.total_trips, 0) AS old_trips, a.total_revenue AS old_revenue
FROM ({DAILY_TRIP_STATS}) a
FULL JOIN (SELECT {TRIP_DATE}, {GOLD_MEASURES} FROM ({CORRECTED_TRIPS}) GROUP BY ALL) b
    ON a.trip_date IS NOT DISTINCT FROM b.trip_date
"""

MIXED_FORMAT_DAILY_STATS = f"""
SELECT {TRIP_DATE}, {GOLD_MEASURES}, sum(copies - 1)::BIGINT AS repeats_removed
FROM (SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies
      FROM (SELECT {TRIP_COLUMNS_SQL} FROM raw_trips UNION ALL SELECT {TRIP_COLUMNS_SQL} FROM ({CSV_RECORDS}))
      GROUP BY ALL)
GROUP BY ALL
"""

CLEAN_INGEST_TO_MART = f"""
SELECT {TRIP_DATE}, count(*) AS bronze_rows, count(reason) AS quarantined_rows,
       count(*) FILTER (reason IS NULL AND NOT kept) AS repeats_removed,
       count(*) FILTER (kept) AS total_trips, avg(total_amount) FILTER (kept) AS avg_fare,
       max(total_amount) FILTER (kept) AS max_fare, sum(total_amount) FILTER (kept) AS total_revenue
FROM (SELECT *, reason IS NULL AND row_number() OVER copies = 1 AS kept
      FROM raw_trips JOIN ({SILVER_VALIDATE_QUARANTINE}) USING (record_id)
      WINDOW copies AS (PARTITION BY {TRIP_COLUMNS_SQL}, destination ORDER BY landed_at, record_id))
GROUP BY ALL
"""
