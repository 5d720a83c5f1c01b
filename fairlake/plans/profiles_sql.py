"""DuckDB reference queries for the profiling jobs that return exact results."""

from fairlake.plans.shared_sql import (
    ATTRIBUTE_COLUMNS,
    CENSUS_LAYER_CTES,
    IS_HIGH_INCOME,
    REPAIRED_INCOME,
)

POSITIVE_RATE_BY_GROUP = f"""
SELECT sex, 100 * count(*) FILTER ({IS_HIGH_INCOME}) / count(*) AS pct_gt50k
FROM census GROUP BY sex"""

EXPLORATORY_REVIEW = f"""
SELECT 'sex' AS report, sex, NULL::VARCHAR AS category, count(*) AS total, NULL::BIGINT AS place,
    NULL::DOUBLE AS pct_gt50k
FROM census GROUP BY sex
UNION ALL
SELECT 'sex_income', sex, {REPAIRED_INCOME}, count(*), NULL, NULL FROM census GROUP BY 2, 3
UNION ALL
SELECT 'sex_education', sex, education, count(*),
    row_number() OVER (PARTITION BY sex ORDER BY count(*) DESC, education NULLS FIRST), NULL
FROM census GROUP BY sex, education
UNION ALL
SELECT 'high_share', sex, NULL, count(*), NULL, 100 * count(*) FILTER ({IS_HIGH_INCOME}) / count(*)
FROM census GROUP BY sex"""

PREVIEW_ROWS = "SELECT * FROM census ORDER BY row_id LIMIT 5"

CATEGORY_DOMAINS = f"""
WITH {CENSUS_LAYER_CTES}
SELECT 'bronze' AS layer, column_name, category, count(*) AS record_count
FROM census UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    workclass, education, marital_status, occupation, relationship, race, sex, native_country))
GROUP BY ALL
UNION ALL
SELECT 'silver', column_name, category, count(*)
FROM silver UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    workclass, marital_status, occupation, relationship, race, sex, native_country))
WHERE variant = 'full'
GROUP BY ALL"""

MISSING_VALUE_PROFILE = f"""
WITH as_text AS (SELECT COLUMNS(*)::VARCHAR, sex AS own_sex FROM census)
SELECT own_sex AS sex, column_name, count(*) AS record_count,
    count(*) FILTER (answer IS NULL) AS null_count,
    count(*) FILTER (answer = '?') AS question_count,
    count(*) FILTER (trim(answer, ' ') = '') AS blank_count,
    (null_count + question_count + blank_count) / record_count AS missing_share
FROM as_text UNPIVOT INCLUDE NULLS (answer FOR column_name IN ({ATTRIBUTE_COLUMNS}, income))
GROUP BY own_sex, column_name"""
