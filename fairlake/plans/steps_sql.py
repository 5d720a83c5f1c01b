"""DuckDB reference queries for the single-step jobs."""

from fairlake.plans.layers_sql import REPAIR_LABELS_IN_PLACE
from fairlake.plans.shared_sql import CENSUS_LAYER_CTES, REPAIRED_INCOME

DIRTY_LABELS = f"""
SELECT row_id, income_before AS income FROM ({REPAIR_LABELS_IN_PLACE}) WHERE was_dirty"""

NORMALIZE_LABEL = (
    f"SELECT row_id, income, {REPAIRED_INCOME} AS repaired_income FROM census"
)

LABEL_COUNTS = f"""
WITH {CENSUS_LAYER_CTES}
SELECT 'before' AS stage, income, count(*) AS total FROM census GROUP BY income
UNION ALL
SELECT 'after', income, count(*) FROM repaired GROUP BY income"""

GROUP_LABEL_COUNTS = f"""
WITH {CENSUS_LAYER_CTES} SELECT sex, income, count(*) AS total FROM repaired GROUP BY ALL"""

SORTED_GROUP_COUNTS = """
SELECT sex, education, count(*) AS total FROM census GROUP BY ALL
ORDER BY sex NULLS FIRST, total DESC, education NULLS FIRST"""

EXCLUDE_COHORT = f"""
WITH {CENSUS_LAYER_CTES} SELECT * EXCLUDE (variant) FROM bronze WHERE variant = 'biased'"""

BIASED_VIEW = EXCLUDE_COHORT

REPLACE_TABLE_AS = EXCLUDE_COHORT

CREATE_LAYERS = f"""
WITH {CENSUS_LAYER_CTES},
sizes AS (
    SELECT count(*) FILTER (variant = 'full') AS census,
        count(*) FILTER (variant = 'biased') AS census_biased
    FROM bronze
)
SELECT unnest(['bronze', 'silver', 'gold']) AS layer, table_name, row_count
FROM sizes UNPIVOT (row_count FOR table_name IN (census, census_biased))"""

OVERWRITE_TABLE = f"WITH {CENSUS_LAYER_CTES} SELECT * FROM repaired"

SCAN_TABLE = f"WITH {CENSUS_LAYER_CTES} SELECT * EXCLUDE (variant) FROM gold WHERE variant = 'full'"

UPDATE_WHERE = f"SELECT * REPLACE ({REPAIRED_INCOME} AS income) FROM census"

BINARIZE_LABEL = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * REPLACE (coalesce(income = '>50K', false)::BIGINT AS income) FROM repaired"""

DROP_UNUSED_ANSWERS = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * EXCLUDE (fnlwgt, education, capital_gain, capital_loss) FROM repaired"""

FILL_UNEMPLOYED = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * REPLACE (if(workclass = 'Never-worked', 'Unemployed', occupation) AS occupation)
FROM repaired"""

FILL_MISSING_WORK = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * EXCLUDE (no_work) REPLACE (
    if(no_work, 'Not-Informed', workclass) AS workclass,
    if(no_work, 'Not-Informed', occupation) AS occupation)
FROM (
    SELECT *,
        workclass IS NOT DISTINCT FROM occupation AND coalesce(workclass, '?') = '?' AS no_work
    FROM repaired
)"""

FILL_MISSING_COUNTRY = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * REPLACE (coalesce(nullif(native_country, '?'), 'Not-Informed') AS native_country)
FROM repaired"""

RECODE_SOUTH_KOREA = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * REPLACE (
    if(native_country = 'South' AND race = 'Asian-Pac-Islander', 'South Korea', native_country)
    AS native_country)
FROM repaired"""

ENCODE_CATEGORIES = f"""
WITH {CENSUS_LAYER_CTES} SELECT * EXCLUDE (variant) FROM coded WHERE variant = 'full'"""

ENCODE_SEX = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * EXCLUDE (variant) REPLACE (coalesce(sex = 'Male', false)::BIGINT AS sex)
FROM silver WHERE variant = 'full'"""
