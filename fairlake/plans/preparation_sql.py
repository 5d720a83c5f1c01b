"""DuckDB reference queries for the preparation jobs that do not use random sampling."""

from fairlake.plans.shared_sql import CENSUS_LAYER_CTES, FEATURE_COLUMNS, LABELLED_CTES

SELECT_COHORT = f"""
WITH {CENSUS_LAYER_CTES}
SELECT * EXCLUDE (variant) FROM gold WHERE variant = 'full' AND sex = 0 AND income = 1"""

ASSEMBLE_FEATURES = f"""
WITH {CENSUS_LAYER_CTES}
SELECT row_id, [{FEATURE_COLUMNS}]::DOUBLE[] AS features, income AS label
FROM complete WHERE variant = 'full'"""

_FEATURE_SELECTOR = "COLUMNS(* EXCLUDE (variant, row_id, income))"

STANDARDIZE = f"""
WITH {CENSUS_LAYER_CTES}
SELECT row_id,
    ({_FEATURE_SELECTOR} - avg({_FEATURE_SELECTOR}) OVER ())
        / coalesce(nullif(stddev_pop({_FEATURE_SELECTOR}) OVER (), 0), 1),
    income AS label
FROM gold WHERE variant = 'full'"""

STRATIFIED_FOLDS = f"""
WITH {LABELLED_CTES}
SELECT row_id, label, ntile(5) OVER (PARTITION BY label ORDER BY row_id) - 1 AS fold
FROM labelled"""

CLASS_WEIGHTS = f"""
WITH {CENSUS_LAYER_CTES}
SELECT variant, row_id, income AS label,
    count(*) OVER own / (count(DISTINCT income) OVER own * count(*) OVER same_label) AS weight
FROM silver WINDOW own AS (PARTITION BY variant), same_label AS (PARTITION BY variant, income)"""

GROUP_LABEL_WEIGHTS = f"""
WITH {LABELLED_CTES}
SELECT row_id, sex, label,
    count(*) OVER () / (count(DISTINCT (sex, label)) OVER () * count(*) OVER cell) AS weight
FROM people WINDOW cell AS (PARTITION BY sex, label)"""

FOLD_STATISTICS = f"""
WITH {CENSUS_LAYER_CTES},
folded AS (
    SELECT *, ntile(5) OVER (PARTITION BY income ORDER BY row_id) - 1 AS own_fold
    FROM complete WHERE variant = 'full'
)
SELECT fold, feature_name, count(*) AS train_rows, avg(answer) AS mean,
    stddev_pop(answer) AS deviation,
    count(*) / nullif(count(DISTINCT income) * count(*) FILTER (income = 0), 0) AS weight_low,
    count(*) / nullif(count(DISTINCT income) * count(*) FILTER (income = 1), 0) AS weight_high
FROM (SELECT *, unnest(range(5)) AS fold FROM folded)
UNPIVOT (answer FOR feature_name IN ({FEATURE_COLUMNS}))
WHERE fold <> own_fold
GROUP BY fold, feature_name"""
