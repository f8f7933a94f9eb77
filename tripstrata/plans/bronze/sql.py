"""DuckDB reference queries for the bronze jobs."""

MANIFEST_URLS = """
SELECT manifest_id, line_no::INT AS line_no, trim(line, ' ' || chr(9) || chr(13)) AS url
FROM (SELECT manifest_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT manifest_id, string_split(url_list, chr(10)) AS lines FROM url_manifests))
WHERE url <> ''
"""

MANIFEST_FETCH_TO_BRONZE = f"""
WITH answers AS (
    SELECT url, http_status, coalesce(body_bytes, ''::BLOB) AS body,
           string_split(split_part(url, '?', 1), '/')[-1] AS name,
           coalesce(http_status BETWEEN 200 AND 299, false) AND name NOT IN ('', '.', '..') AS works
    FROM (SELECT DISTINCT url FROM ({MANIFEST_URLS})) LEFT JOIN remote_objects USING (url)
), judged AS (
    SELECT *, CASE WHEN NOT works THEN 'failed'
                   WHEN url = min(url) OVER (PARTITION BY name, works) THEN 'landed'
                   ELSE 'duplicate' END AS status
    FROM answers
)
SELECT url, 'trips/' || name AS object_key, http_status, status,
       CASE WHEN status = 'landed' THEN octet_length(body) END AS n_bytes,
       CASE WHEN status = 'landed' THEN sha256(body) END AS sha256
FROM judged
"""

DAILY_FETCH_NEW_OBJECTS = f"""
WITH runs AS (
    SELECT DISTINCT issued_at::DATE AS run_date, url
    FROM ({MANIFEST_URLS}) JOIN url_manifests USING (manifest_id)
), answers AS (
    SELECT *, coalesce(body_bytes, ''::BLOB) AS body, http_status BETWEEN 200 AND 299 AS works,
           string_split(split_part(url, '?', 1), '/')[-1] AS name
    FROM runs LEFT JOIN remote_objects USING (url)
), judged AS (
    SELECT *, CASE WHEN name IN ('', '.', '..') THEN 'invalid'
                   WHEN bool_or(works) OVER earlier THEN 'skipped'
                   WHEN works THEN 'landed' ELSE 'failed' END AS status
    FROM answers WINDOW earlier AS (PARTITION BY name ORDER BY run_date, url
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_date, url, 'trips/' || name AS object_key, status,
       CASE WHEN status IN ('landed', 'failed') THEN http_status END AS http_status,
       CASE WHEN status = 'landed' THEN octet_length(body) END AS n_bytes,
       CASE WHEN status = 'landed' THEN sha256(body) END AS sha256
FROM judged
"""

LAND_CSV_BATCHES = """
SELECT 'trips_' || strftime(max(landed_at) OVER (PARTITION BY landed_at::DATE), '%Y%m%d_%H%M%S')
           AS batch_name,
       * EXCLUDE (record_id, file_id, landed_at)
         REPLACE (date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
                  date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
FROM raw_trips
"""

BRONZE_FILE_AUDIT = """
WITH rows_read AS (
    SELECT file_id, count(*) FILTER (is_record) AS n
    FROM (SELECT file_id, true AS is_record FROM raw_trips
          UNION ALL SELECT file_id, line_no > 1 FROM trip_csv_lines)
    GROUP BY file_id
), listed AS (
    SELECT *, first_value(file_id) OVER (PARTITION BY etag ORDER BY landed_at, file_id) AS original,
           IF(etag IS NULL, NULL, nullif(original, file_id)) AS duplicate_of
    FROM landed_files
)
SELECT file_id, object_key, size_bytes, coalesce(n, 0) AS n_rows, duplicate_of,
       CASE WHEN listed.file_id IS NULL THEN 'unlisted'
            WHEN duplicate_of IS NOT NULL THEN 'duplicate'
            WHEN n_rows = 0 THEN 'no_rows' ELSE 'ok' END AS status
FROM listed FULL JOIN rows_read USING (file_id)
"""
