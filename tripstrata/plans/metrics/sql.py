"""DuckDB reference queries for the metrics jobs."""

SERIES_KEYS_SQL = "job, endpoint, metric, label_set"
SAMPLES = f"""
(SELECT {SERIES_KEYS_SQL}, ts, max(sample_value) AS sample_value
 FROM scrape_samples WHERE isfinite(sample_value) GROUP BY ALL)
"""
_COUNTER_DELTAS = f"""
(SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
        sample_value < lag(sample_value) OVER series AS restarted,
        IF(restarted, sample_value, sample_value - lag(sample_value) OVER series) AS step,
        (epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 1e6 AS elapsed
 FROM {SAMPLES} WINDOW series AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY ts)
 QUALIFY elapsed IS NOT NULL)
"""

COUNTER_RATES = f"""
SELECT {SERIES_KEYS_SQL}, window_start, sum(step) AS increase, sum(step) / sum(elapsed) AS per_second,
       count(*) FILTER (restarted) AS restarts
FROM {_COUNTER_DELTAS} WHERE ends_with(metric, '_total') GROUP BY ALL
"""

METRIC_DOWNSAMPLE_RETENTION = f"""
SELECT {SERIES_KEYS_SQL}, time_bucket(INTERVAL 5 MINUTE, s.ts) AS ts, '5m' AS resolution,
       count(*) AS n_samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
       avg(sample_value) AS avg_value, arg_max(sample_value, s.ts) AS last_value
FROM {SAMPLES} s WHERE s.ts < '2024-03-15' GROUP BY ALL
UNION ALL
SELECT {SERIES_KEYS_SQL}, ts, 'raw', 1, sample_value, sample_value, sample_value, sample_value
FROM {SAMPLES} WHERE ts >= '2024-03-15'
"""

METRIC_RANGE_GRID = f"""
WITH offers AS (
    SELECT *, date_trunc('minute', sample_ts) + to_minutes(unnest(range(6))) AS grid_ts
    FROM (SELECT {SERIES_KEYS_SQL}, ts AS sample_ts, max(sample_value) AS sample_value,
                 bool_and(isfinite(sample_value)) AS fresh
          FROM scrape_samples GROUP BY ALL)
)
SELECT {SERIES_KEYS_SQL}, grid_ts, sample_ts, sample_value FROM offers
WHERE sample_ts <= grid_ts AND sample_ts > grid_ts - INTERVAL 5 MINUTE
QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY {SERIES_KEYS_SQL}, grid_ts) AND fresh
"""

TARGET_AVAILABILITY = """
WITH scrapes AS (
    SELECT *, count(*) FILTER (good) OVER target AS good_so_far,
           (epoch_us(ts) - epoch_us(lag(ts) OVER target)) / 1e6 AS gap
    FROM (SELECT job, endpoint, ts, bool_or(sample_value = 1) AS good FROM scrape_samples
          WHERE metric = 'up' AND isfinite(sample_value) GROUP BY ALL)
    WINDOW target AS (PARTITION BY job, endpoint ORDER BY ts)
)
SELECT job, endpoint, count(*) AS n_scrapes, avg(good::INT) AS availability,
       count(DISTINCT good_so_far) FILTER (NOT good) AS n_outages,
       max(outage) AS longest_outage_scrapes, count(*) FILTER (gap > 22.5) AS n_gaps,
       max(gap) AS longest_gap_seconds
FROM (SELECT *, count(*) FILTER (NOT good) OVER (PARTITION BY job, endpoint, good_so_far) AS outage
      FROM scrapes)
GROUP BY ALL
"""

REQUEST_LATENCY_QUANTILES = f"""
WITH sums AS (
    SELECT regexp_extract_all(label_set, '(?:^|,)handler="([^"]*)"', 1)[1] AS handler, window_start,
           try_cast(regexp_extract(label_set, '(?:^|,)le="([^"]*)"', 1) AS DOUBLE) AS le,
           sum(step) AS total
    FROM {_COUNTER_DELTAS} WHERE metric = 'http_request_seconds_bucket' GROUP BY ALL
), raised AS (
    SELECT *, max(total) OVER (PARTITION BY handler, window_start ORDER BY le) AS n
    FROM sums WHERE handler IS NOT NULL AND le IS NOT NULL
), linked AS (
    SELECT *, max(n) FILTER (isinf(le)) OVER (PARTITION BY handler, window_start) AS requests,
           lag(le, 1, 0) OVER ascending AS le_below, lag(n, 1, 0) OVER ascending AS n_below
    FROM raised WINDOW ascending AS (PARTITION BY handler, window_start ORDER BY le)
)
SELECT handler, window_start, requests,
       le_below + IF(isinf(le), 0, (le - le_below) * (0.95 * requests - n_below) / (n - n_below))
           AS p95_seconds
FROM linked WHERE requests > 0 AND n >= 0.95 * requests
QUALIFY le = min(le) OVER (PARTITION BY handler, window_start)
"""

GAUGE_ANOMALIES = f"""
WITH history AS (
    SELECT {SERIES_KEYS_SQL}, list(sample_value) AS past, (count(*) + 1) // 2 AS middle
    FROM {SAMPLES} WHERE ts < '2024-03-15' GROUP BY ALL HAVING count(*) >= 5
), baselines AS (
    SELECT {SERIES_KEYS_SQL}, baseline,
           list_sort(list_transform(past, lambda x: abs(x - baseline)))[middle] AS spread
    FROM (SELECT *, list_sort(past)[middle] AS baseline FROM history)
)
SELECT *, (sample_value - baseline) / spread AS score
FROM {SAMPLES} JOIN baselines USING ({SERIES_KEYS_SQL})
WHERE ts >= '2024-03-15' AND NOT regexp_matches(metric, '_(total|bucket)$')
  AND spread > 0 AND abs(sample_value - baseline) > 6 * spread
"""

METRIC_LABEL_CARDINALITY = f"""
WITH labelled AS (
    SELECT *, format('__job="{{}}",__endpoint="{{}}",{{}}', job, endpoint, label_set) AS pairs,
           unnest(regexp_extract_all(pairs, '([^=,]+)="([^"]*)"', 1)) AS label_name,
           unnest(regexp_extract_all(pairs, '([^=,]+)="([^"]*)"', 2)) AS label_value
    FROM scrape_samples
)
SELECT metric, label_name, count(DISTINCT label_value) AS n_values,
       count(DISTINCT ({SERIES_KEYS_SQL})) AS n_series, count(*) AS n_rows
FROM labelled GROUP BY ALL
"""
