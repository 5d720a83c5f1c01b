"""DuckDB reference queries for the evaluation jobs that do not use random sampling."""

from fairlake.plans.shared_sql import LABELLED_CTES

SCORED_CTES = f"""{LABELLED_CTES},
usable AS (SELECT DISTINCT * FROM prediction_log WHERE prediction IN (0, 1)),
scored AS (SELECT *, (prediction = label)::INT AS hit FROM usable JOIN people USING (row_id)),
with_probability AS (FROM scored WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)),
scoped AS (
    SELECT 'all' AS scope, * FROM scored
    UNION ALL SELECT 'cohort', * FROM scored WHERE label = 1 AND sex = 0
),
classes AS (SELECT DISTINCT model_name, scope, unnest([label, prediction]) AS class FROM scoped)"""

ACCURACY = f"WITH {SCORED_CTES} SELECT model_name, avg(hit) AS accuracy FROM scored GROUP BY ALL"

MODEL_ACCURACY = f"""
WITH {SCORED_CTES},
models AS (
    SELECT model_name, count(DISTINCT prediction_id) AS logged FROM prediction_log GROUP BY ALL
)
SELECT model_name, logged, count(hit) AS scored, count(*) FILTER (hit = 1) AS correct,
    avg(hit) AS accuracy, count(*) FILTER (label = 1 AND sex = 0) AS cohort_scored,
    avg(hit) FILTER (label = 1 AND sex = 0) AS cohort_accuracy
FROM models LEFT JOIN scored USING (model_name) GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTES},
grid AS (
    SELECT model_name, scope, a.class AS label, b.class AS prediction
    FROM classes a JOIN classes b USING (model_name, scope)
)
SELECT model_name, scope, label, prediction, count(hit) AS total
FROM grid LEFT JOIN scoped USING (model_name, scope, label, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED_CTES},
entries AS (
    SELECT model_name, scope, class::VARCHAR AS entry,
        coalesce(avg(hit) FILTER (prediction = class), 0) AS precision_score,
        coalesce(avg(hit) FILTER (label = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score
            / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (label = class) AS support
    FROM classes JOIN scoped USING (model_name, scope) GROUP BY model_name, scope, class
)
SELECT * FROM entries
UNION ALL
SELECT model_name, scope, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM entries GROUP BY ALL
UNION ALL
SELECT model_name, scope, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM entries GROUP BY ALL
UNION ALL
SELECT model_name, scope, 'accuracy', NULL, NULL, avg(hit), count(*) FROM scoped GROUP BY ALL"""

GROUP_METRICS = f"""
WITH {SCORED_CTES}
SELECT model_name, ['sex+race', 'sex', 'race'][grouping(sex, category_code) + 1] AS grouped_by,
    sex, category_code AS race, count(*) AS scored, avg(hit) AS accuracy,
    avg(prediction) AS selection_rate, avg(prediction) FILTER (label = 1) AS tpr,
    avg(prediction) FILTER (label = 0) AS fpr
FROM scored LEFT JOIN category_codes ON column_name = 'race' AND category = race
GROUP BY model_name, GROUPING SETS ((sex), (category_code), (sex, category_code))"""

FAIRNESS_GAPS = f"""
SELECT model_name, grouped_by, count(*) AS group_count,
    max(accuracy) - min(accuracy) AS accuracy_gap,
    max(selection_rate) - min(selection_rate) AS parity_gap,
    max(tpr) - min(tpr) AS tpr_gap, max(fpr) - min(fpr) AS fpr_gap,
    greatest(tpr_gap, fpr_gap) AS odds_gap
FROM ({GROUP_METRICS}) GROUP BY model_name, grouped_by"""

MODEL_DISAGREEMENT = f"""
WITH {SCORED_CTES},
latest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (
        PARTITION BY model_name, row_id ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT m.model_name, m.sex, m.label, count(*) AS pairs,
    count(*) FILTER (m.prediction = 1 AND b.prediction = 1) AS both_high,
    count(*) FILTER (m.prediction = 1 AND b.prediction = 0) AS only_model_high,
    count(*) FILTER (m.prediction = 0 AND b.prediction = 1) AS only_baseline_high,
    count(*) FILTER (m.prediction = 0 AND b.prediction = 0) AS both_low
FROM latest m JOIN latest b USING (row_id)
WHERE b.model_name = 'Unbiased' AND m.model_name <> 'Unbiased'
GROUP BY ALL"""

WORST_SLICES = f"""
WITH {SCORED_CTES},
answers AS (
    FROM (FROM usable JOIN labelled USING (row_id))
    UNPIVOT INCLUDE NULLS (answer FOR question IN (
        education, marital_status, native_country, occupation, race, relationship, sex, workclass))
),
slices AS (
    SELECT a.model_name, a.question AS column_a, a.answer AS value_a, b.question AS column_b,
        b.answer AS value_b, count(*) AS scored,
        count(*) FILTER (a.prediction = a.label) / count(*) AS accuracy
    FROM answers a JOIN answers b ON a.prediction_id = b.prediction_id AND a.question < b.question
    GROUP BY ALL HAVING count(*) >= 30
)
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY accuracy, scored DESC,
        column_a, value_a NULLS FIRST, column_b, value_b NULLS FIRST) AS place,
    * EXCLUDE (model_name)
FROM slices QUALIFY place <= 10"""

AUC_BY_GROUP = f"""
WITH {SCORED_CTES},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM with_probability WINDOW rising AS (PARTITION BY model_name, sex ORDER BY probability)
)
SELECT model_name, sex, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_name, sex"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_CTES},
decided AS (
    SELECT *, (probability > threshold_pct / 100)::INT AS selected
    FROM (SELECT model_name, sex, label, probability, unnest(range(101)) AS threshold_pct
          FROM with_probability)
)
SELECT model_name, sex, threshold_pct, sum(selected * label)::BIGINT AS true_high,
    sum(selected * (1 - label))::BIGINT AS false_high, avg(selected) AS selection_rate,
    avg(selected) FILTER (label = 1) AS tpr, avg(selected) FILTER (label = 0) AS fpr
FROM decided GROUP BY ALL"""

CALIBRATION_BY_GROUP = f"""
WITH {SCORED_CTES}
SELECT model_name, sex, least(floor(probability * 10), 9)::BIGINT AS bin, count(*) AS scored,
    avg(probability) AS mean_probability, avg(label) AS high_rate,
    avg((probability - label) ** 2) AS brier
FROM with_probability GROUP BY ALL"""

AREA_MODEL_QUALITY = f"""
WITH {SCORED_CTES}
SELECT model_name, area_id, count(*) AS scored, count(DISTINCT row_id) AS people,
    avg(hit) AS accuracy, avg(prediction) FILTER (label = 1 AND sex = 0) AS recall_women,
    avg(prediction) FILTER (label = 1 AND sex = 1) AS recall_men
FROM scored GROUP BY ALL"""
