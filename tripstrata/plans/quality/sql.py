"""DuckDB reference queries for the data quality checks."""

from tripstrata.plans.quality.drift import CONTINUOUS_COLUMNS, CATEGORICAL_COLUMNS
from tripstrata.plans.silver.sql import TRIP_DATE
from tripstrata.schemas import DROPOFF, PICKUP, TRIP_COLUMNS

_KEY = f"{PICKUP}, {DROPOFF}, pulocationid, dolocationid"

TRIP_TOTAL_CHECK = """
SELECT record_id, total_amount, fare_amount + tip_amount + tolls_amount AS computed_total,
       abs(total_amount - computed_total) <= 0.005 AS agrees
FROM raw_trips
"""

TRIP_KEY_VIOLATIONS = f"""
SELECT {_KEY},
       IF({PICKUP} IS NULL OR {DROPOFF} IS NULL OR pulocationid IS NULL OR dolocationid IS NULL,
          'null_key', 'repeated_key') AS violation,
       count(*) AS n_rows, min(record_id) AS first_record_id
FROM raw_trips GROUP BY ALL HAVING violation = 'null_key' OR n_rows > 1
"""

_AS_NUMBER = {name: f"{name}::DOUBLE" for name in TRIP_COLUMNS} | {
    name: f"epoch_us({name}) / 1e6" for name in (PICKUP, DROPOFF)
}

TRIP_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct, min({numeric_expr}) AS min_value,
           max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value
    FROM raw_trips
    """ for name, numeric_expr in _AS_NUMBER.items())

REFUND_MATCHING = f"""
WITH queued AS (
    SELECT *, dense_rank() OVER (ORDER BY {_KEY}) AS trip,
           row_number() OVER (PARTITION BY {_KEY}, total_amount ORDER BY record_id) AS turn
    FROM raw_trips
)
SELECT refund.record_id AS refund_record_id, refund.{TRIP_DATE},
       refund.total_amount AS refund_amount, charge.record_id AS charge_record_id
FROM queued refund
LEFT JOIN queued charge ON charge.trip = refund.trip AND charge.turn = refund.turn
                       AND charge.total_amount = -refund.total_amount
WHERE refund.total_amount < 0
"""

ROUTE_FARE_OUTLIERS = """
WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS route_median
    FROM raw_trips WHERE total_amount > 0 GROUP BY ALL
)
SELECT record_id, pulocationid, dolocationid, total_amount, route_trips, route_median
FROM raw_trips JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND total_amount > 3 * route_median
"""

LATE_TRIP_ARRIVALS = f"""
SELECT trip_date, count(*) AS total_trips, count(*) FILTER (late) AS late_trips,
       coalesce(sum(total_amount) FILTER (late), 0) AS late_revenue,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (last_landed_at::DATE - trip_date)::INT AS max_lag_days
FROM (SELECT *, {TRIP_DATE}, landed_at::DATE - trip_date >= 2 AS late FROM raw_trips)
WHERE trip_date IS NOT NULL GROUP BY trip_date
"""

_BINS = " UNION ALL ".join(
    f"SELECT {PICKUP} AS pickup, '{name}' AS column_name, ({bin_expr})::BIGINT AS bin FROM raw_trips"
    for name, bin_expr in (
        *((name, name) for name in CATEGORICAL_COLUMNS),
        *(
            (name, f"sign({name}) * ceil(5 * ln(1 + abs({name})))")
            for name in CONTINUOUS_COLUMNS
        ),
    )
)

TRIP_DISTRIBUTION_DRIFT = f"""
WITH shares AS (
    SELECT *, sum(n) OVER (PARTITION BY month_start, column_name)::BIGINT AS total,
           n / total AS share
    FROM (SELECT date_trunc('month', pickup)::DATE AS month_start, column_name,
                 coalesce(bin::VARCHAR, 'none') AS bin, count(*) AS n
          FROM ({_BINS}) WHERE pickup IS NOT NULL GROUP BY ALL)
)
SELECT month_start, column_name, max(b.total) AS n_rows, max(a.total) AS n_rows_before,
       sum((greatest(b.share, 1e-4) - greatest(a.share, 1e-4))
           * ln(greatest(b.share, 1e-4) / greatest(a.share, 1e-4))) AS stability_index
FROM (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM shares) a
FULL JOIN shares b USING (month_start, column_name, bin)
GROUP BY ALL HAVING n_rows > 0 AND n_rows_before > 0
"""
