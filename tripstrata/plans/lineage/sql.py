"""DuckDB reference queries for the lineage jobs."""

from tripstrata.plans.catalog.sql import CATALOG_SCHEMA_CHANGES, CURRENT_ASSETS

_GRAPH = """
edges AS (
    SELECT DISTINCT from_asset_id AS src, to_asset_id AS dst FROM lineage_edges WHERE src <> dst
), named AS (
    SELECT DISTINCT unnest([from_asset_id, to_asset_id]) AS asset_id FROM lineage_edges
)
"""
_PATHS = """
paths(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.hops + 1
    FROM paths p JOIN edges e ON e.src = p.dst
    ANTI JOIN recurring.paths known ON known.src = p.src AND known.dst = e.dst
)
"""

LINEAGE_DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_GRAPH}, {_PATHS}
SELECT src AS asset_id, dst AS downstream_asset_id, hops FROM paths WHERE src <> dst
"""

LINEAGE_REFRESH_ORDER = f"""
WITH RECURSIVE {_GRAPH}, {_PATHS}, behind_cycles AS (
    SELECT DISTINCT dst FROM paths WHERE src IN (SELECT src FROM paths WHERE src = dst)
), walks(asset_id, length) AS (
    SELECT asset_id, 0 FROM named WHERE asset_id NOT IN (FROM behind_cycles)
    UNION
    SELECT dst, length + 1 FROM walks JOIN edges ON src = asset_id
    WHERE dst NOT IN (FROM behind_cycles)
)
SELECT asset_id, (SELECT count(*) FROM edges WHERE dst = asset_id) AS n_inputs,
       asset_id IN (FROM behind_cycles) AS blocked, wave
FROM named LEFT JOIN (SELECT asset_id, max(length) AS wave FROM walks GROUP BY ALL) USING (asset_id)
"""

LINEAGE_DOMAINS = f"""
WITH RECURSIVE {_GRAPH}, labels(asset_id, domain_id) USING KEY (asset_id) AS (
    SELECT asset_id, asset_id FROM (FROM named UNION SELECT asset_id FROM catalog_crawls)
    UNION ALL
    SELECT link.dst, min(changed.domain_id)
    FROM labels changed
    JOIN (FROM edges UNION SELECT dst, src FROM edges) link ON link.src = changed.asset_id
    JOIN recurring.labels known ON known.asset_id = link.dst
    WHERE changed.domain_id < known.domain_id GROUP BY link.dst
)
SELECT *, count(*) OVER (PARTITION BY domain_id) AS domain_size FROM labels
"""

LINEAGE_TAG_PROPAGATION = f"""
WITH RECURSIVE {_GRAPH}, {_PATHS}, sources AS (
    SELECT asset_id FROM {CURRENT_ASSETS} WHERE list_contains(tags, 'sensitive')
)
SELECT dst AS asset_id, src AS source_asset_id, hops
FROM (SELECT * FROM paths WHERE src IN (FROM sources)
      UNION ALL SELECT asset_id, asset_id, 0 FROM sources)
QUALIFY row_number() OVER (PARTITION BY dst ORDER BY hops, src) = 1
"""

LINEAGE_BREAKING_CHANGES = f"""
WITH {_GRAPH}
SELECT reader.asset_id, asset_name, owner_team, src AS input_asset_id,
       count(*) FILTER (change_type = 'dropped') AS n_dropped,
       count(*) FILTER (change_type = 'retyped') AS n_retyped,
       max(change.crawled_at) AS last_changed_at
FROM edges JOIN ({CATALOG_SCHEMA_CHANGES}) change ON change.asset_id = src
JOIN {CURRENT_ASSETS} reader ON reader.asset_id = dst
WHERE change_type <> 'added' GROUP BY ALL
"""
