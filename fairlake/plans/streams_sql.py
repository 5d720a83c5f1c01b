"""DuckDB reference queries for the streaming tables after all input has been processed."""

from fairlake.plans.evaluation_sql import SCORED_CTES
from fairlake.plans.layers_sql import GOLD_LAYER, MERGE_REVISIONS
from fairlake.plans.shared_sql import ATTRIBUTE_COLUMNS, IS_HIGH_INCOME, REPAIRED_INCOME

STREAM_GOLD_RECORDS = GOLD_LAYER

STREAM_MERGE_REVISIONS = MERGE_REVISIONS

STREAM_ATTACH_LABELS = f"""
SELECT row_id, {ATTRIBUTE_COLUMNS}, {REPAIRED_INCOME} AS income,
    f.row_id IS NOT NULL AS has_features, t.row_id IS NOT NULL AS has_target
FROM census_features f FULL JOIN census_targets t USING (row_id)"""

STREAM_POSITIVE_RATE = f"""
SELECT sex, race, count(*) AS record_count, count(*) FILTER ({IS_HIGH_INCOME}) AS high_count,
    100 * high_count / record_count AS pct_gt50k,
    record_count / (SELECT count(*) FROM census) AS record_share
FROM census GROUP BY sex, race"""

STREAM_FAIRNESS_MONITOR = f"""
WITH {SCORED_CTES}
SELECT make_timestamp(epoch_us(scored_at))::DATE AS scored_day, model_name, sex, count(*) AS scored,
    avg(hit) AS accuracy, avg(prediction) AS selection_rate,
    avg(prediction) FILTER (label = 1) AS tpr
FROM scored GROUP BY ALL"""
