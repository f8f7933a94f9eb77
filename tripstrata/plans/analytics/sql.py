"""DuckDB reference queries for the exact analytics reports."""

from tripstrata.plans.gold.sql import DAILY_TRIP_STATS, GOLD_MEASURES
from tripstrata.plans.silver.sql import TRIP_DATE
from tripstrata.schemas import DROPOFF, PICKUP

CALENDAR_ROLLUP = f"""
SELECT grain, date_trunc(grain, {PICKUP})::DATE AS period_start, {GOLD_MEASURES}
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM raw_trips)
WHERE {PICKUP} IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'all', NULL, {GOLD_MEASURES} FROM raw_trips
"""

ZONE_DAILY_STATS = f"""
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY trip_date) AS trip_share
FROM (SELECT {TRIP_DATE}, pulocationid, borough, zone_name, {GOLD_MEASURES}
      FROM raw_trips LEFT JOIN taxi_zones ON location_id = pulocationid GROUP BY ALL)
"""

HOUR_OF_WEEK_DEMAND = f"""
SELECT location_id, isodow(stopped_at)::INT AS weekday, hour(stopped_at)::INT AS hour_of_day,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       dropoffs - pickups AS net_inflow
FROM (SELECT pulocationid AS location_id, {PICKUP} AS stopped_at, true AS is_pickup FROM raw_trips
      UNION ALL SELECT dolocationid, {DROPOFF}, false FROM raw_trips)
WHERE location_id IS NOT NULL AND stopped_at IS NOT NULL
GROUP BY location_id, weekday, hour_of_day
"""

TOP_ROUTES_BY_MONTH = f"""
SELECT month_start,
       row_number() OVER (PARTITION BY month_start
                          ORDER BY total_trips DESC, pulocationid, dolocationid)::INT AS route_rank,
       pulocationid, dolocationid, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone,
       total_trips, total_revenue
FROM (SELECT date_trunc('month', {PICKUP})::DATE AS month_start, pulocationid, dolocationid,
             {GOLD_MEASURES}
      FROM raw_trips GROUP BY ALL)
LEFT JOIN taxi_zones a ON a.location_id = pulocationid
LEFT JOIN taxi_zones b ON b.location_id = dolocationid
WHERE month_start IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
QUALIFY route_rank <= 10
"""

PAYMENT_TIP_STATS = f"""
SELECT {TRIP_DATE},
       count(*) FILTER (kind = 'card') AS card_trips,
       count(*) FILTER (kind = 'cash') AS cash_trips,
       count(*) FILTER (kind = 'other') AS other_trips,
       coalesce(sum(total_amount) FILTER (kind = 'card'), 0) AS card_revenue,
       coalesce(sum(total_amount) FILTER (kind = 'cash'), 0) AS cash_revenue,
       coalesce(sum(total_amount) FILTER (kind = 'other'), 0) AS other_revenue,
       sum(tip_amount) FILTER (tipped) / sum(fare_amount) FILTER (tipped) AS card_tip_rate
FROM (SELECT *, CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END AS kind,
             kind = 'card' AND tip_amount IS NOT NULL AND fare_amount > 0 AS tipped
      FROM raw_trips)
GROUP BY ALL
"""

DAILY_REVENUE_TREND = f"""
WITH days AS ({DAILY_TRIP_STATS}), calendar AS (
    SELECT DISTINCT unnest(generate_series(
        date_trunc('month', trip_date), last_day(trip_date), INTERVAL 1 DAY))::DATE AS listed
    FROM days
)
SELECT listed AS trip_date,
       coalesce(sum(d.total_trips) FILTER (d.trip_date = listed), 0)::BIGINT AS total_trips,
       coalesce(sum(d.total_revenue) FILTER (d.trip_date = listed), 0) AS total_revenue,
       coalesce(sum(d.total_revenue) FILTER (d.trip_date > listed - 7), 0) / 7 AS avg_revenue_7d,
       coalesce(sum(d.total_revenue) FILTER (d.trip_date = listed - 7), 0) AS revenue_week_before,
       coalesce(sum(d.total_revenue) FILTER (d.trip_date >= date_trunc('month', listed)), 0)
           AS month_to_date
FROM calendar LEFT JOIN days d ON d.trip_date BETWEEN listed - 31 AND listed
GROUP BY listed
"""

BOROUGH_TRAVEL_TIMES = f"""
SELECT coalesce(a.borough, 'Unknown') AS pickup_borough,
       coalesce(b.borough, 'Unknown') AS dropoff_borough,
       hour({PICKUP})::INT AS hour_of_day, count(*) AS total_trips,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM (SELECT *, (epoch_us({DROPOFF}) - epoch_us({PICKUP})) / 1e6 AS duration FROM raw_trips)
LEFT JOIN taxi_zones a ON a.location_id = pulocationid
LEFT JOIN taxi_zones b ON b.location_id = dolocationid
WHERE duration > 0 GROUP BY ALL
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH levels AS (
    SELECT *, sum(step) OVER (ORDER BY instant) AS under_way
    FROM (SELECT unnest([{PICKUP}, {DROPOFF}]) AS instant, unnest([1, -1]) AS step
          FROM raw_trips WHERE {DROPOFF} > {PICKUP})
)
SELECT instant::DATE AS trip_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
"""
