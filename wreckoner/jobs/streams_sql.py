"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from wreckoner.jobs.shared_sql import (
    CSV_LINE_CTES,
    CURRENT_VERSION_CTES,
    HAS_VALID_SEVERITY,
    LATEST_TREE_CTE,
    PREDICTION_CTES,
    TRIAL_CTES,
    feature_list_sql,
    complete,
    feature_ctes,
    scores,
    tree_traversal_ctes,
)
from wreckoner.plans.feature_sets import STANDARD_FEATURES

_MESSAGE_FEATURE_CTES = feature_ctes("(SELECT DISTINCT * FROM accident_feed)")

STREAM_INGEST_CSV = f"""
WITH {CSV_LINE_CTES}
SELECT file_name, count(*) AS n_lines, count(*) - count(c.raw_line) AS n_skipped,
       count(c.raw_line) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       max(start_time) FILTER (reason IS NULL) AS latest_start
FROM accident_csv LEFT JOIN checked_lines c USING (file_name, line_no)
GROUP BY file_name
"""

STREAM_PREPARE_FEATURES = f"""
WITH {_MESSAGE_FEATURE_CTES}
SELECT message_id, id, CASE WHEN {HAS_VALID_SEVERITY} THEN label END AS label,
       {feature_list_sql(STANDARD_FEATURES)} AS features
FROM featured WHERE {complete(STANDARD_FEATURES)}
"""

STREAM_SCORE_ACCIDENTS = f"""
WITH RECURSIVE {_MESSAGE_FEATURE_CTES}, {LATEST_TREE_CTE}, {tree_traversal_ctes("message_id")}
SELECT message_id, id, severity, model_id, node_no, prediction::INT + 1 AS predicted_severity
FROM featured JOIN inputs USING (message_id) LEFT JOIN reached USING (message_id, model_id)
"""

STREAM_SEVERITY_HISTOGRAM = f"""
WITH {CURRENT_VERSION_CTES}
SELECT state, severity, count(*) AS n_reports, count(message_id) AS n_from_feed
FROM current_versions WHERE state IS NOT NULL AND severity IS NOT NULL
GROUP BY state, severity
"""

STREAM_DAILY_SCORES = f"""
WITH {PREDICTION_CTES}
SELECT trial_id, scored_at::DATE AS scored_day, count(*) AS n_rows, {scores()}
FROM tested GROUP BY trial_id, scored_day
"""

STREAM_GRID_LEADERS = f"""
WITH {TRIAL_CTES},
progress AS (
    SELECT run_id, count(*) AS n_trials,
           count(*) FILTER (testing_f1 IS NULL OR isnan(testing_f1)) AS n_failed,
           max(finished_at) AS last_finished
    FROM trials GROUP BY run_id
),
leaders AS (
    SELECT run_id, trial_id AS best_trial_id, classifier AS best_classifier,
           feature_set AS best_feature_set, testing_f1 AS best_f1
    FROM scored
    QUALIFY row_number()
        OVER (PARTITION BY run_id ORDER BY testing_f1 DESC, grid_index, trial_id) = 1
)
SELECT * FROM progress LEFT JOIN leaders USING (run_id)
"""
