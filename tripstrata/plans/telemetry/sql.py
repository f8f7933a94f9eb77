"""DuckDB SQL reference queries for the telemetry reports."""

EVENTS = """
(SELECT *, container.name AS container_name, IF(json_valid(payload), payload, NULL) AS doc
 FROM (SELECT DISTINCT ON (event_id) * FROM beat_events))
"""
INDEX_NAME = """
coalesce(metadata.beat, 'unknown') || '-' || coalesce(metadata.version, 'unknown') AS index_name
"""
CONTAINER_WINDOW_SPEC = (
    "PARTITION BY host_name, container_name ORDER BY event_ts, event_id"
)
_WINDOW = "time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start"


def _json_value_sql(path: str, sql_type: str, *json_types: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN {list(json_types)}
               THEN try_cast(json_extract_string(doc, '$.{path}') AS {sql_type}) END"""


def _json_text_sql(path: str) -> str:
    return _json_value_sql(path, "VARCHAR", "VARCHAR")


def _json_integer_sql(path: str) -> str:
    return _json_value_sql(path, "BIGINT", "BIGINT", "UBIGINT")


def _json_number_sql(path: str) -> str:
    return _json_value_sql(path, "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")


def _counter_increase_sql(column: str) -> str:
    return f"IF({column} < lag({column}) OVER series, {column}, {column} - lag({column}) OVER series)"


CPU_READINGS = f"""
(SELECT event_id, host_name, container_name, event_ts, {_json_number_sql("total.pct")} AS cpu_pct
 FROM {EVENTS} WHERE dataset = 'docker.cpu' AND container_name IS NOT NULL AND cpu_pct IS NOT NULL)
"""
HEALTH_CHECKS = f"""
(SELECT event_id, host_name, container_name, event_ts, {_json_text_sql("status")} AS status FROM {EVENTS}
 WHERE dataset = 'docker.healthcheck' AND container_name IS NOT NULL AND status IS NOT NULL)
"""
ERROR_LOGS = f"""
(SELECT event_id, host_name, container_name, event_ts FROM {EVENTS}
 WHERE dataset = 'container.log' AND container_name IS NOT NULL
   AND lower({_json_text_sql("level")}) = 'error')
"""

TELEMETRY_SELECT_RANGE = f"""
SELECT event_id, event_ts, {INDEX_NAME}, host_name, dataset, payload FROM beat_events
WHERE starts_with(index_name, 'metricbeat-')
  AND event_ts >= '2024-03-14 23:00:00' AND event_ts < '2024-03-15 00:00:00'
"""

CONTAINER_RESOURCE_ROLLUP = f"""
SELECT host_name, container_name, {_WINDOW},
       count(cpu) AS cpu_readings, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
       count(memory) AS memory_readings, avg(memory) AS avg_memory_bytes,
       max(memory) AS max_memory_bytes
FROM (SELECT *, IF(dataset = 'docker.cpu', {_json_number_sql("total.pct")}, NULL) AS cpu,
             IF(dataset = 'docker.memory', {_json_number_sql("usage.total")}, NULL) AS memory
      FROM {EVENTS})
WHERE container_name IS NOT NULL AND coalesce(cpu, memory) IS NOT NULL GROUP BY ALL
"""

_IO_READINGS = "UNION ALL".join(
    f"""
    SELECT *, '{path}' AS counter_name, {_json_integer_sql(path)} AS bytes
    FROM {EVENTS} WHERE dataset = '{dataset}'
    """
    for dataset, paths in {
        "docker.network": ("inbound.bytes", "outbound.bytes"),
        "docker.diskio": ("read.bytes", "write.bytes"),
    }.items()
    for path in paths
)

CONTAINER_IO_TOTALS = f"""
SELECT host_name, container_name, counter_name, date_trunc('hour', event_ts) AS hour_start,
       sum(increase)::BIGINT AS bytes_moved, count(*) FILTER (restarted) AS restarts
FROM (SELECT *, {_counter_increase_sql("bytes")} AS increase, bytes < lag(bytes) OVER series AS restarted
      FROM ({_IO_READINGS}) WHERE bytes IS NOT NULL AND container_name IS NOT NULL
      WINDOW series AS (PARTITION BY host_name, container_name, counter_name
                        ORDER BY event_ts, event_id))
WHERE increase IS NOT NULL GROUP BY ALL
"""

CONTAINER_HEALTH_EPISODES = f"""
SELECT host_name, container_name,
       first(event_id ORDER BY event_ts, event_id) AS first_event_id, min(event_ts) AS started_at,
       max(event_ts) AS last_failed_at, count(*) AS failed_checks,
       last(next_ts ORDER BY event_ts, event_id) AS ended_at
FROM (SELECT *, lead(event_ts) OVER ({CONTAINER_WINDOW_SPEC}) AS next_ts,
             count(*) FILTER (status <> 'unhealthy') OVER ({CONTAINER_WINDOW_SPEC}) AS episode
      FROM {HEALTH_CHECKS})
WHERE status = 'unhealthy' GROUP BY host_name, container_name, episode
"""

DATABASE_LOAD_STATS = f"""
WITH readings AS (
    SELECT *, {_json_text_sql("name")} AS database_name,
           {_json_integer_sql("transactions.commit")} AS c, {_json_integer_sql("transactions.rollback")} AS r,
           {_json_integer_sql("blocks.hit")} AS h, {_json_integer_sql("blocks.read")} AS d
    FROM {EVENTS} WHERE dataset = 'postgresql.database'
), steps AS (
    SELECT host_name, database_name, {_WINDOW}, {_counter_increase_sql("c")} AS more_c,
           {_counter_increase_sql("r")} AS more_r, {_counter_increase_sql("h")} AS more_h, {_counter_increase_sql("d")} AS more_d
    FROM readings WHERE database_name IS NOT NULL AND list_count([c, r, h, d]) = 4
    WINDOW series AS (PARTITION BY host_name, database_name ORDER BY event_ts, event_id)
)
SELECT host_name, database_name, window_start,
       sum(more_c)::BIGINT AS commits, sum(more_r)::BIGINT AS rollbacks,
       sum(more_h)::BIGINT AS blocks_hit, sum(more_d)::BIGINT AS blocks_read,
       blocks_hit / nullif(blocks_hit + blocks_read, 0) AS hit_ratio
FROM steps WHERE more_c IS NOT NULL GROUP BY host_name, database_name, window_start
"""

DATABASE_WRITER_STATS = f"""
WITH steps AS (
    SELECT host_name, {_WINDOW}, {_counter_increase_sql("c")} AS more_c, {_counter_increase_sql("b")} AS more_b,
           c < lag(c) OVER series OR b < lag(b) OVER series AS restarted,
           epoch_us(event_ts) - epoch_us(lag(event_ts) OVER series) AS micros
    FROM (SELECT *, {_json_integer_sql("checkpoints.scheduled")} AS c, {_json_integer_sql("buffers.allocated")} AS b
          FROM {EVENTS} WHERE dataset = 'postgresql.bgwriter')
    WHERE c IS NOT NULL AND b IS NOT NULL
    WINDOW series AS (PARTITION BY host_name ORDER BY event_ts, event_id)
)
SELECT host_name, window_start, sum(more_c)::BIGINT AS checkpoints,
       sum(more_b)::BIGINT AS buffers_allocated,
       buffers_allocated / nullif(sum(micros) / 1e6, 0) AS buffers_per_second,
       count(*) FILTER (restarted) AS restarts
FROM steps WHERE more_c IS NOT NULL GROUP BY host_name, window_start
"""

HOST_CONTAINER_COUNTS = f"""
WITH readings AS (
    SELECT *, running < lag(running) OVER series AS is_drop
    FROM (SELECT *, {_json_integer_sql("containers.running")} AS running,
                 {_json_integer_sql("containers.stopped")} AS stopped
          FROM {EVENTS} WHERE dataset = 'docker.info')
    WHERE running IS NOT NULL AND stopped IS NOT NULL
    WINDOW series AS (PARTITION BY host_name ORDER BY event_ts, event_id)
)
SELECT host_name, {_WINDOW}, count(*) AS n_readings, min(running) AS min_running,
       avg(running) AS avg_running, max(stopped) AS max_stopped,
       last(running ORDER BY event_ts, event_id) AS last_running,
       last(stopped ORDER BY event_ts, event_id) AS last_stopped,
       count(*) FILTER (is_drop) AS n_drops
FROM readings GROUP BY ALL
"""

STATEMENT_DIGEST = rf"""
WITH sightings AS (
    SELECT host_name, {_json_number_sql("elapsed_ms")} AS elapsed_ms,
           regexp_replace(lower({_json_text_sql("query")}), $$'([^']|'')*'$$, '?', 'g') AS unquoted,
           regexp_replace(unquoted, '\b[0-9]+(\.[0-9]+)?', '?', 'g') AS unnumbered,
           trim(regexp_replace(unnumbered, '[[:space:]]+', ' ', 'g'), ' ') AS spaced,
           regexp_replace(spaced, '\?( *, *\?)+', '?', 'g') AS shape
    FROM {EVENTS} WHERE dataset = 'postgresql.activity' AND {_json_text_sql("state")} = 'active'
)
SELECT shape, count(*) AS sightings, count(DISTINCT host_name) AS n_hosts,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM sightings WHERE shape IS NOT NULL GROUP BY shape
"""

ETL_RUN_OUTCOMES = f"""
WITH runs AS (
    SELECT run_id, first(job ORDER BY event_ts, event_id) AS job_name,
           count(*) FILTER (phase = 'start') AS attempts,
           min(event_ts) FILTER (phase = 'start') AS started_at, max(event_ts) AS last_ts,
           last(phase ORDER BY event_ts, event_id) AS last_phase
    FROM (SELECT *, {_json_text_sql("run.id")} AS run_id, {_json_text_sql("run.job")} AS job,
                 {_json_text_sql("run.phase")} AS phase
          FROM {EVENTS} WHERE dataset = 'container.log')
    WHERE run_id IS NOT NULL AND phase IN ('start', 'finish', 'fail') GROUP BY run_id
)
SELECT run_id, job_name, attempts, started_at, IF(last_phase = 'start', NULL, last_ts) AS ended_at,
       CASE last_phase WHEN 'finish' THEN 'succeeded' WHEN 'fail' THEN 'failed' ELSE 'open' END
           AS outcome,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM runs
"""

ETL_RUN_RESOURCE_USAGE = f"""
WITH first_starts AS (
    SELECT {_json_text_sql("run.id")} AS run_id, host_name, container_name FROM {EVENTS}
    WHERE dataset = 'container.log' AND {_json_text_sql("run.phase")} = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_ts, event_id) = 1
), ended AS (
    SELECT run_id, job_name, outcome, host_name, container_name, started_at, ended_at
    FROM ({ETL_RUN_OUTCOMES}) JOIN first_starts USING (run_id)
    WHERE ended_at IS NOT NULL AND container_name IS NOT NULL
), readings AS (
    SELECT *, IF(dataset = 'docker.cpu', {_json_number_sql("total.pct")}, NULL) AS cpu,
           IF(dataset = 'docker.memory', {_json_number_sql("usage.total")}, NULL) AS memory
    FROM {EVENTS}
)
SELECT *, (SELECT count(*) - 1 FROM ended other
           WHERE (other.host_name, other.container_name) = (run.host_name, run.container_name)
             AND other.started_at <= run.ended_at AND run.started_at <= other.ended_at
          ) AS overlapping_runs
FROM (SELECT e.*, count(cpu) AS cpu_readings, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
             count(memory) AS memory_readings, max(memory) AS max_memory_bytes
      FROM ended e LEFT JOIN readings r
          ON r.host_name = e.host_name AND r.container_name = e.container_name
         AND r.event_ts BETWEEN e.started_at AND e.ended_at
      GROUP BY ALL) run
"""

TELEMETRY_FIELD_CENSUS = f"""
WITH RECURSIVE members AS (
    SELECT event_id, event_ts, dataset, []::VARCHAR[] AS path,
           IF(json_type(doc) = 'OBJECT', doc::JSON, NULL) AS member
    FROM {EVENTS} WHERE payload IS NOT NULL
    UNION ALL
    SELECT event_id, event_ts, dataset, list_append(path, entry.key),
           coalesce(entry.value, 'null'::JSON)
    FROM (SELECT *, unnest(map_entries(member::MAP(VARCHAR, JSON))) AS entry
          FROM members WHERE json_type(member) = 'OBJECT')
)
SELECT dataset, coalesce(array_to_string(path, '.'), '') AS field_path,
       CASE coalesce(json_type(member), 'invalid')
           WHEN 'invalid' THEN 'invalid' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT event_id) AS n_events, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM members WHERE json_type(member) IS DISTINCT FROM 'OBJECT' GROUP BY ALL
"""

ERROR_LOGS_WITH_CPU = f"""
SELECT e.*, r.event_ts AS cpu_ts, r.cpu_pct
FROM {ERROR_LOGS} e
LEFT JOIN {CPU_READINGS} r
    ON r.host_name = e.host_name AND r.container_name = e.container_name
   AND r.event_ts BETWEEN e.event_ts - INTERVAL 60 SECOND AND e.event_ts
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY r.event_ts DESC, r.event_id DESC) = 1
"""

LOG_VOLUME_BY_LEVEL = f"""
SELECT host_name, container_name, date_trunc('minute', event_ts) AS window_start,
       coalesce(lower({_json_text_sql("level")}), 'unknown') AS level, count(*) AS n_logs,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS n_bytes
FROM {EVENTS} WHERE dataset = 'container.log' GROUP BY ALL
"""

CONTAINER_MEMORY_OUTLOOK = f"""
WITH windows AS (
    SELECT host_name, container_name, window_start, count(*) AS n_readings,
           last(used ORDER BY event_ts, event_id) AS used_bytes,
           last(allowed ORDER BY event_ts, event_id) AS limit_bytes,
           max(used / allowed) AS peak_share,
           nullif(regr_slope(used, epoch(event_ts - window_start)), 'NaN') AS bytes_per_second
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start,
                 {_json_number_sql("usage.total")} AS used, {_json_number_sql("limit")} AS allowed
          FROM {EVENTS} WHERE dataset = 'docker.memory' AND container_name IS NOT NULL)
    WHERE used IS NOT NULL AND allowed > 0 GROUP BY ALL
)
SELECT *, IF(bytes_per_second >= 1, greatest(limit_bytes - used_bytes, 0) / bytes_per_second, NULL)
          AS seconds_to_limit
FROM windows
"""

TELEMETRY_DELIVERY_HEALTH = f"""
SELECT host_name, {INDEX_NAME}, count(*) FILTER (is_first) AS n_events,
       count(*) FILTER (NOT is_first) AS n_redelivered,
       count(*) FILTER (is_first AND delay > 60) AS n_late,
       count(*) FILTER (is_first AND delay < 0) AS n_from_fast_clock,
       avg(delay) FILTER (is_first) AS avg_lag_seconds, max(delay) AS max_lag_seconds,
       max(received_at) AS last_received_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) = 1 AS is_first,
             epoch(received_at - event_ts) AS delay
      FROM beat_events)
GROUP BY ALL
"""
