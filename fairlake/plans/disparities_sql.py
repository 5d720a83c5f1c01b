"""DuckDB reference queries for the disparity jobs that do not fit a model."""

from fairlake.plans.shared_sql import CENSUS_LAYER_CTES, FEATURE_COLUMNS, LABELLED_CTES

_KNOWN_SEX_CTES = f"{LABELLED_CTES}, known AS (SELECT * FROM labelled WHERE sex IN ('Female', 'Male'))"

_AGGREGATES_BY_SEX = """
    count(*) FILTER (sex = 'Female') AS women, count(*) FILTER (sex = 'Male') AS men,
    avg(label) FILTER (sex = 'Female') AS women_rate,
    avg(label) FILTER (sex = 'Male') AS men_rate"""

REPRESENTATION_CUBE = f"""
WITH {LABELLED_CTES}
SELECT ['sex+race+education', 'sex+race', 'sex+education', 'sex', 'race+education', 'race',
        'education', 'all'][grouping(sex, race, education) + 1] AS grouped_by,
    sex, race, education, count(*) AS record_count, sum(label)::BIGINT AS high_count,
    count(*) / (SELECT count(*) FROM census) AS record_share, avg(label) AS high_rate
FROM labelled GROUP BY CUBE (sex, race, education) HAVING count(*) > 0"""

UNDERREPRESENTED_CELLS = f"""
WITH {_KNOWN_SEX_CTES},
cells AS (
    SELECT occupation, education, label, count(*) AS cell_count,
        count(*) FILTER (sex = 'Female') AS "Female", count(*) FILTER (sex = 'Male') AS "Male"
    FROM known GROUP BY ALL
),
overall AS (SELECT sex, count(*) AS own, sum(count(*)) OVER () AS everyone FROM known GROUP BY sex)
SELECT occupation, education, label, sex, cell_count, sex_count,
    sex_count / cell_count AS cell_share, own / everyone AS overall_share
FROM (FROM cells UNPIVOT (sex_count FOR sex IN ("Female", "Male"))) JOIN overall USING (sex)
WHERE cell_count >= 10 AND 2 * sex_count * everyone < own::HUGEINT * cell_count"""

INCOME_GAP_BY_ATTRIBUTE = f"""
WITH {_KNOWN_SEX_CTES}
SELECT column_name, category, {_AGGREGATES_BY_SEX}, men_rate - women_rate AS gap
FROM known UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    workclass, education, marital_status, occupation, relationship, race, native_country))
GROUP BY column_name, category"""

AREA_INCOME_GAP = f"""
WITH {_KNOWN_SEX_CTES},
areas AS (SELECT area_id, {_AGGREGATES_BY_SEX} FROM known GROUP BY area_id),
levels AS (SELECT area_id, {_AGGREGATES_BY_SEX} FROM known GROUP BY area_id, education_num),
adjusted AS (
    SELECT area_id, weighted_avg(women_rate, women + men) AS women_adjusted,
        weighted_avg(men_rate, women + men) AS men_adjusted
    FROM levels WHERE women > 0 AND men > 0 GROUP BY area_id
)
SELECT areas.*, women_adjusted, men_adjusted
FROM areas LEFT JOIN adjusted ON areas.area_id IS NOT DISTINCT FROM adjusted.area_id"""

COPY_DISTRIBUTION_SHIFT = f"""
WITH {CENSUS_LAYER_CTES},
counts AS (
    SELECT column_name, category, count(*) FILTER (variant = 'full') AS full_count,
        count(*) FILTER (variant = 'biased') AS biased_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN ({FEATURE_COLUMNS}, income))
    GROUP BY ALL
),
shares AS (
    SELECT *, full_count / sum(full_count) OVER own AS full_share,
        biased_count / nullif(sum(biased_count) OVER own, 0) AS biased_share
    FROM counts WINDOW own AS (PARTITION BY column_name)
)
SELECT *, sum(abs(full_share - biased_share)) OVER (PARTITION BY column_name) / 2 AS column_distance
FROM shares"""

PROXY_ASSOCIATION = f"""
WITH {CENSUS_LAYER_CTES},
targeted AS (
    SELECT 'sex' AS target, sex AS outcome, * FROM gold
    UNION ALL SELECT 'income', income, * FROM gold
),
cells AS (
    SELECT variant, target, feature_name, category, outcome, count(*) AS observed
    FROM targeted UNPIVOT INCLUDE NULLS (category FOR feature_name IN ({FEATURE_COLUMNS}))
    WHERE feature_name <> target GROUP BY ALL
),
margins AS (
    SELECT *,
        sum(observed) OVER (PARTITION BY variant, target, feature_name, category) AS in_category,
        sum(observed) OVER (PARTITION BY variant, target, feature_name, outcome) AS in_outcome
    FROM cells
)
SELECT variant, target, feature_name, count(DISTINCT [category]) AS levels,
    CASE WHEN levels > 1 AND count(DISTINCT outcome) > 1 THEN sum(observed)
        * greatest(fsum(observed / in_category * observed / in_outcome) - 1, 0) END AS chi_square,
    sqrt(chi_square / sum(observed)) AS cramers_v
FROM margins GROUP BY variant, target, feature_name"""
