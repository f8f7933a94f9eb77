"""DuckDB SQL queries that define the expected output of the silver jobs."""

from tripstrata.schemas import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_FIELDS

TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)
TRIP_DATE = f"{PICKUP}::DATE AS trip_date"
PICKUP_MONTH = f"month({PICKUP})::INT AS pickup_month"
PICKUP_YEAR = f"year({PICKUP})::INT AS pickup_year"
TIME_COLUMNS = f"""
    {PICKUP} AS pickup_time, {DROPOFF} AS dropoff_time, {TRIP_DATE}, {PICKUP_MONTH}, {PICKUP_YEAR}
"""

INGEST_RAW_TO_SILVER = f"SELECT *, {TIME_COLUMNS} FROM raw_trips"

_IS_NUMERIC = r"regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
_CSV_VALUES = ", ".join(
    f"max(as_{data_type}) FILTER (name = '{name}') AS {name}"
    for name, data_type in (TRIP_FIELDS | {"service_fee": "double"}).items()
)

CSV_RECORDS = rf"""
WITH split AS (
    SELECT *, list_transform(
               regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,"])*)', 1),
               lambda field: trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')
           ) AS fields
    FROM trip_csv_lines WHERE regexp_full_match(line_text, '[^"]*("[^"]*"[^"]*)*')
), cells AS (
    SELECT line.file_id, line.line_no, lower(unnest(header.fields)) AS name,
           unnest(line.fields) AS text, generate_subscripts(line.fields, 1) AS position
    FROM split line JOIN split header ON header.file_id = line.file_id AND header.line_no = 1
    WHERE trim(line.line_text) <> '' AND line.line_text <> header.line_text
      AND len(line.fields) = len(header.fields)
), typed AS (
    SELECT *,
           CASE WHEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                THEN try_cast(text AS TIMESTAMP) END AS as_timestamp_ntz,
           CASE WHEN {_IS_NUMERIC} AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS as_double,
           CASE WHEN as_double = floor(as_double) THEN try_cast(text AS BIGINT) END AS as_bigint
    FROM cells QUALIFY position = min(position) OVER (PARTITION BY file_id, line_no, name)
)
SELECT file_id, line_no, {_CSV_VALUES} FROM typed GROUP BY file_id, line_no
"""

INGEST_CSV_TO_SILVER = (
    f"SELECT file_id, line_no, {TRIP_COLUMNS_SQL}, {TIME_COLUMNS} FROM ({CSV_RECORDS})"
)

SILVER_PARTITION_BY_MONTH = f"""
SELECT {PICKUP_YEAR}, {PICKUP_MONTH}, count(*) AS total_trips, min({PICKUP}::DATE) AS first_date,
       max({PICKUP}::DATE) AS last_date, sum(total_amount) AS total_revenue
FROM raw_trips GROUP BY ALL
"""

SILVER_APPEND_NEW_ROWS = f"""
SELECT record_id, IF(landed_at < '2024-03-01', 1, 2) AS load_no, {TRIP_COLUMNS_SQL}, {TRIP_DATE} FROM raw_trips
"""

_CLEAR_REVERSED_DROPOFFS = (
    f"* REPLACE (IF({DROPOFF} < {PICKUP}, NULL, {DROPOFF}) AS {DROPOFF})"
)
_NO_REFUND = "(total_amount >= 0 OR total_amount IS NULL)"

SILVER_UPDATE_BAD_DROPOFFS = f"""
SELECT record_id, {TRIP_COLUMNS_SQL}, {DROPOFF} AS dropoff_time, {TRIP_DATE}
FROM (SELECT {_CLEAR_REVERSED_DROPOFFS} FROM raw_trips)
"""

SILVER_DELETE_REFUNDS = f"SELECT record_id, {TRIP_COLUMNS_SQL}, {TRIP_DATE} FROM raw_trips WHERE {_NO_REFUND}"

_DEDUP_ROW_NUMBER = (
    f"row_number() OVER (PARTITION BY {TRIP_COLUMNS_SQL} ORDER BY landed_at, record_id)"
)

SILVER_DEDUPLICATE = f"""
SELECT *, count(*) OVER (PARTITION BY {TRIP_COLUMNS_SQL}) AS n_copies FROM raw_trips QUALIFY {_DEDUP_ROW_NUMBER} = 1
"""

SILVER_BACKFILL_MONTH = f"""
SELECT record_id, {TRIP_COLUMNS_SQL}, {PICKUP_YEAR}, {PICKUP_MONTH} FROM raw_trips
QUALIFY {_DEDUP_ROW_NUMBER} = 1 OR (pickup_year = 2024 AND pickup_month = 2) IS NOT TRUE
"""

CORRECTED_TRIPS = f"""
SELECT record_id, {TRIP_COLUMNS_SQL}, NULL::BIGINT AS last_change_id
FROM raw_trips WHERE record_id NOT IN (SELECT record_id FROM trip_changes)
UNION ALL
SELECT record_id, {TRIP_COLUMNS_SQL}, change_id FROM trip_changes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
"""

SILVER_MERGE_CHANGES = f"""
SELECT record_id, {TRIP_COLUMNS_SQL}, {TRIP_DATE}, {PICKUP_MONTH}, {PICKUP_YEAR} FROM ({CORRECTED_TRIPS})
"""

SILVER_RECORD_HISTORY = f"""
SELECT record_id, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY record_id ORDER BY changed_at NULLS FIRST, change_id)
           AS valid_to,
       {TRIP_COLUMNS_SQL}
FROM (FROM raw_trips UNION BY NAME FROM trip_changes)
QUALIFY change_type IS DISTINCT FROM 'delete'
"""

SILVER_CONCURRENT_COMMITS = f"""
SELECT record_id, {TRIP_COLUMNS_SQL}, {TRIP_DATE}
FROM (SELECT {_CLEAR_REVERSED_DROPOFFS} FROM ({CORRECTED_TRIPS})) WHERE {_NO_REFUND}
"""

_CHANGED_COLUMNS = ", ".join(
    f"IF(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in TRIP_COLUMNS
)

SILVER_VERSION_DIFF = f"""
SELECT record_id,
       CASE WHEN a.record_id IS NULL THEN 'added'
            WHEN b.record_id IS NULL THEN 'removed' ELSE 'changed' END AS diff_type,
       CASE WHEN diff_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
       a.total_amount AS old_total, b.total_amount AS new_total
FROM raw_trips a FULL JOIN ({CORRECTED_TRIPS}) b USING (record_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

SILVER_TIME_TRAVEL = f"""
SELECT version_no, {TRIP_DATE}, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM (SELECT 1 AS version_no, * FROM raw_trips WHERE landed_at < '2024-03-01'
      UNION ALL SELECT 2, * FROM raw_trips
      UNION ALL SELECT 3, * FROM raw_trips WHERE {_NO_REFUND}
      UNION ALL SELECT 4, * FROM raw_trips)
GROUP BY ALL
"""

SILVER_ADD_COLUMN = f"""
SELECT {TRIP_DATE}, count(*) AS total_trips, count(service_fee) AS trips_with_fee,
       sum(service_fee) AS total_fees, sum(total_amount) AS total_revenue
FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM ({CSV_RECORDS}))
GROUP BY ALL
"""

SILVER_VALIDATE_QUARANTINE = f"""
SELECT record_id, IF(reason IS NULL, 'silver', 'quarantine') AS destination, reason
FROM (SELECT record_id,
             CASE WHEN {PICKUP} IS NULL OR {DROPOFF} IS NULL THEN 'missing_time'
                  WHEN {DROPOFF} < {PICKUP} THEN 'reversed_times'
                  WHEN {PICKUP} > landed_at THEN 'future_pickup'
                  WHEN total_amount IS NULL THEN 'missing_total'
                  WHEN total_amount < 0 THEN 'negative_total'
                  WHEN (pulocationid IN (SELECT location_id FROM taxi_zones)
                        AND dolocationid IN (SELECT location_id FROM taxi_zones)) IS NOT TRUE
                  THEN 'unknown_zone' END AS reason
      FROM raw_trips)
"""
