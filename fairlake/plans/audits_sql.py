"""DuckDB reference queries for the audit jobs."""

from fairlake.plans.shared_sql import CENSUS_LAYER_CTES, REPAIRED_INCOME

LABEL_REPAIR_AUDIT = f"""
SELECT *, (sum(record_count) OVER (PARTITION BY repaired_income))::BIGINT AS repaired_count,
    coalesce(repaired_income = '>50K', false)::BIGINT AS label,
    coalesce(repaired_income IN ('>50K', '<=50K'), false) AS recognised
FROM (
    SELECT income AS raw_income, count(*) AS record_count, {REPAIRED_INCOME} AS repaired_income
    FROM census GROUP BY income
)"""

CLEANING_RULE_AUDIT = """
WITH counts AS (
    SELECT sex, count(*) AS record_count,
        count(*) FILTER (workclass = 'Never-worked') AS unemployed,
        count(*) FILTER ((workclass = '?' AND occupation = '?')
            OR (workclass IS NULL AND occupation IS NULL)) AS work_not_informed,
        count(*) FILTER (coalesce(native_country, '?') = '?') AS country_not_informed,
        count(*) FILTER (native_country = 'South' AND race = 'Asian-Pac-Islander') AS south_korea
    FROM census GROUP BY sex
)
SELECT rule_name, sex, matched_count, record_count, matched_count / record_count AS matched_share
FROM counts UNPIVOT (matched_count FOR rule_name IN (
    unemployed, work_not_informed, country_not_informed, south_korea))"""

UNMAPPED_CATEGORIES = f"""
WITH {CENSUS_LAYER_CTES},
found AS (
    FROM silver UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        workclass, marital_status, occupation, relationship, race, native_country))
    WHERE variant = 'full'
)
SELECT column_name, category, count(*) AS record_count, min(row_id) AS first_row_id
FROM found ANTI JOIN category_codes USING (column_name, category)
GROUP BY ALL"""

COPY_RECONCILIATION = f"""
WITH {CENSUS_LAYER_CTES}, biased AS (SELECT * FROM bronze WHERE variant = 'biased')
SELECT row_id, sex, income,
    CASE WHEN sex = 'Female' AND income = '>50K' THEN 'removed_cohort'
         ELSE 'removed_unknown' END AS finding
FROM repaired ANTI JOIN biased USING (row_id)
UNION ALL
SELECT row_id, sex, income, 'left_in' FROM biased WHERE income = '>50K' AND sex <> 'Male'"""
