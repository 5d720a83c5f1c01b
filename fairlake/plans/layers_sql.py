"""DuckDB reference queries for the layer jobs."""

from fairlake.plans.shared_sql import (
    ATTRIBUTE_COLUMNS,
    CENSUS_LAYER_CTES,
    LAYER_CTES,
    REPAIRED_INCOME,
)

PAIRED_DELIVERY = (
    "SELECT * FROM census_features FULL JOIN census_targets USING (row_id)"
)

BRONZE_LAYER = f"WITH raw AS ({PAIRED_DELIVERY}), {LAYER_CTES} SELECT * FROM bronze"

SILVER_LAYER = f"WITH {CENSUS_LAYER_CTES} SELECT * FROM silver"

GOLD_LAYER = f"WITH {CENSUS_LAYER_CTES} SELECT * FROM gold"

BUILD_LAYERS = f"""
WITH raw AS ({PAIRED_DELIVERY}), {LAYER_CTES},
flags AS (
    SELECT 'bronze' AS layer, variant, income = '>50K' AS high, sex = 'Female' AS woman,
        greatest(UNPACK(COLUMNS(*) IS NOT DISTINCT FROM NULL)) AS incomplete FROM bronze
    UNION ALL
    SELECT 'silver', variant, income = 1, sex = 'Female',
        greatest(UNPACK(COLUMNS(*) IS NOT DISTINCT FROM NULL)) FROM silver
    UNION ALL
    SELECT 'gold', variant, income = 1, sex = 0,
        greatest(UNPACK(COLUMNS(*) IS NOT DISTINCT FROM NULL)) FROM gold
),
stored AS (
    SELECT layer, unnest(['full', 'biased']) AS variant
    FROM unnest(['bronze', 'silver', 'gold']) layers(layer)
)
SELECT layer, variant, count(incomplete) AS row_count, count(*) FILTER (high) AS high_rows,
    count(*) FILTER (high AND woman) AS high_women, count(*) FILTER (incomplete) AS incomplete_rows
FROM stored LEFT JOIN flags USING (layer, variant)
GROUP BY ALL"""

REPAIR_LABELS_IN_PLACE = rf"""
SELECT row_id, income AS income_before, {REPAIRED_INCOME} AS income,
    regexp_matches(census.income,
        '\.(\r\n|[\n\r\x{{85}}\x{{2028}}\x{{2029}}])?$|^[ \t\n\v\f\r]|[ \t\n\v\f\r]$') AS was_dirty
FROM census"""

MERGE_REVISIONS = f"""
SELECT row_id, {ATTRIBUTE_COLUMNS}, income, area_id, revision_id
FROM (SELECT * FROM census UNION ALL BY NAME SELECT * FROM census_revisions)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1"""

REFRESH_GOLD_CHANGES = f"""
WITH earlier AS ({GOLD_LAYER}),
later AS (WITH raw AS ({MERGE_REVISIONS}), {LAYER_CTES} SELECT * FROM gold),
changes AS (
    SELECT 'insert' AS change_kind, * FROM later ANTI JOIN earlier USING (variant, row_id)
    UNION ALL
    SELECT 'delete', * FROM earlier ANTI JOIN later USING (variant, row_id)
    UNION ALL
    SELECT 'update', * FROM (FROM later EXCEPT FROM earlier)
    SEMI JOIN earlier USING (variant, row_id)
)
SELECT variant, row_id, * EXCLUDE (variant, row_id) FROM changes"""
