"""DuckDB reference queries for the catalog jobs."""

_CRAWLS = "(SELECT DISTINCT ON (asset_id, crawled_at) * FROM catalog_crawls)"

CURRENT_ASSETS = f"""
(SELECT *, count(*) OVER asset AS n_crawls, min(crawled_at) OVER asset AS first_seen
 FROM {_CRAWLS} WINDOW asset AS (PARTITION BY asset_id)
 QUALIFY crawled_at = max(crawled_at) OVER asset AND NOT is_deleted)
"""

CATALOG_CURRENT_ASSETS = f"""
SELECT asset_id, service, asset_name, owner_team, len(schema_fields)::INT AS n_fields, n_crawls,
       first_seen, crawled_at AS last_seen
FROM {CURRENT_ASSETS}
"""

CATALOG_SCHEMA_CHANGES = f"""
WITH crawls AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY crawled_at) AS crawl_no
    FROM {_CRAWLS} WHERE NOT is_deleted AND schema_fields IS NOT NULL
), fields AS (
    SELECT asset_id, crawl_no, lower(field.name) AS field_name,
           first(field.data_type ORDER BY position) AS data_type
    FROM (SELECT *, unnest(schema_fields) AS field,
                 generate_subscripts(schema_fields, 1) AS position
          FROM crawls)
    WHERE field.name IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT asset_id, crawl_no, field_name,
           CASE WHEN a.asset_id IS NULL THEN 'added' WHEN b.asset_id IS NULL THEN 'dropped'
                WHEN a.data_type IS DISTINCT FROM b.data_type THEN 'retyped' END AS change_type,
           a.data_type AS old_type, b.data_type AS new_type
    FROM (SELECT * REPLACE (crawl_no + 1 AS crawl_no) FROM fields) a
    FULL JOIN fields b USING (asset_id, crawl_no, field_name)
)
SELECT asset_id, crawled_at, field_name, change_type, old_type, new_type
FROM compared JOIN crawls USING (asset_id, crawl_no)
WHERE crawl_no > 1 AND change_type IS NOT NULL
"""

CATALOG_KEYWORD_SEARCH = rf"""
WITH texts AS (
    SELECT asset_id, asset_name,
           unnest(list_concat([asset_name, description],
                              list_transform(schema_fields, lambda field: field.name))) AS text
    FROM {CURRENT_ASSETS}
), matches AS (
    SELECT asset_id, asset_name, count(DISTINCT word)::INT AS terms_matched, count(*) AS hits
    FROM (SELECT *, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word FROM texts)
    WHERE word IN ('daily', 'trip', 'revenue') GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY terms_matched DESC, hits DESC, asset_id) AS search_rank
FROM matches
"""

CATALOG_GOVERNANCE_COVERAGE = f"""
SELECT service, count(*) AS n_assets, count(owner_team) AS n_owned,
       count(*) FILTER (trim(description, ' ') <> '') AS n_described,
       count(*) FILTER (list_count(tags) > 0) AS n_tagged, count(schema_fields) AS n_with_schema,
       count(*) FILTER (is_sensitive) AS n_sensitive,
       count(*) FILTER (is_sensitive AND owner_team IS NULL) AS n_sensitive_unowned
FROM (SELECT *, list_contains(tags, 'sensitive') AS is_sensitive FROM {CURRENT_ASSETS})
GROUP BY service
"""
