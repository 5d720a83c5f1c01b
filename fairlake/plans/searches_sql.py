"""DuckDB reference queries for the experiment tracking jobs."""

_HYPERPARAMETER_COLUMNS = """n_estimators, max_depth, max_features, bootstrap, criterion, min_samples_split,
    min_samples_leaf"""

RUN_LOG = f"""
WITH typed AS (
    SELECT *, CASE WHEN regexp_full_match(param_value, '[0-9]{{1,9}}')
        THEN param_value::BIGINT END AS number
    FROM run_params
),
settings AS (
    SELECT run_id, max(number) FILTER (param_name = 'n_estimators') AS n_estimators,
        max(number) FILTER (param_name = 'max_depth') AS max_depth,
        max(param_value) FILTER (param_name = 'max_features') AS max_features,
        max(param_value = 'True') FILTER (
            param_name = 'bootstrap' AND param_value IN ('True', 'False')) AS bootstrap,
        max(param_value) FILTER (param_name = 'criterion') AS criterion,
        max(number) FILTER (param_name = 'min_samples_split') AS min_samples_split,
        max(number) FILTER (param_name = 'min_samples_leaf') AS min_samples_leaf
    FROM typed GROUP BY run_id
),
scores AS (
    SELECT run_id, metric_value AS cv_accuracy FROM run_metrics
    WHERE metric_name = 'cv_accuracy' AND metric_value BETWEEN 0 AND 1 AND NOT isnan(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, metric_value DESC) = 1
)
SELECT t.run_id AS trial_run_id, s.experiment, s.run_id, s.run_name,
    try_cast(t.run_name[7:] AS BIGINT) AS trial, t.run_status, {_HYPERPARAMETER_COLUMNS}, cv_accuracy
FROM experiment_runs t
JOIN experiment_runs s ON s.run_id = t.parent_run_id
LEFT JOIN settings ON settings.run_id = t.run_id
LEFT JOIN scores ON scores.run_id = t.run_id
WHERE regexp_full_match(t.run_name, 'trial_[0-9]{{1,9}}')"""

_SCORED_CTE = f"""
scored AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS scored_trials,
        row_number() OVER (
            PARTITION BY run_id ORDER BY cv_accuracy DESC, trial, trial_run_id) = 1 AS won
    FROM ({RUN_LOG}) WHERE run_status = 'FINISHED' AND cv_accuracy IS NOT NULL
)"""

BEST_TRIAL = f"""
WITH {_SCORED_CTE}
SELECT run_id, experiment, run_name, scored_trials, trial_run_id, trial, {_HYPERPARAMETER_COLUMNS}, cv_accuracy
FROM scored WHERE won"""

SEARCH_PROGRESS = f"""
WITH {_SCORED_CTE},
steps AS (
    SELECT trial_run_id, run_id, trial, row_number() OVER search AS step, cv_accuracy,
        max(cv_accuracy) OVER search AS best_so_far,
        coalesce(cv_accuracy > max(cv_accuracy) OVER (
            search ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved
    FROM scored WINDOW search AS (PARTITION BY run_id ORDER BY trial, trial_run_id)
)
SELECT *,
    step - max(step) FILTER (improved) OVER (PARTITION BY run_id ORDER BY step) AS steps_since_best
FROM steps"""

PARAMETER_EFFECTS = f"""
WITH {_SCORED_CTE},
as_text AS (
    SELECT run_name, cv_accuracy, won, COLUMNS('^(n|max|min)_|criterion')::VARCHAR,
        CASE bootstrap WHEN true THEN 'True' WHEN false THEN 'False' END AS bootstrap
    FROM scored
)
SELECT run_name, param_name, param_value, count(*) AS trials, avg(cv_accuracy) AS mean_accuracy,
    max(cv_accuracy) AS best_accuracy, count(*) FILTER (won) AS wins
FROM as_text UNPIVOT (param_value FOR param_name IN ({_HYPERPARAMETER_COLUMNS}))
GROUP BY ALL"""

UNFINISHED_SEARCHES = f"""
WITH {_SCORED_CTE}, done AS (SELECT run_id, list(trial) AS numbers FROM scored GROUP BY run_id)
SELECT * FROM (
    SELECT run_id, experiment, run_name, run_status,
        [n FOR n IN range(20) IF NOT list_contains(coalesce(numbers, []), n)] AS missing_trials
    FROM experiment_runs LEFT JOIN done USING (run_id) WHERE parent_run_id IS NULL
)
WHERE run_status <> 'FINISHED' OR len(missing_trials) > 0"""
