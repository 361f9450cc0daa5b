"""DuckDB reference queries for the jobs that report on tuning logs and saved predictions."""

from wreckoner.jobs.shared_sql import (
    PREDICTION_CTES,
    TRIAL_CTES,
    repeat_per_label,
    scores,
)

BEST_OF_GRID = f"""
WITH {TRIAL_CTES}
SELECT run_id, classifier, feature_set, trial_id, grid_index, max_depth, min_instances,
       boosting_rounds, learning_rate, hidden_layers, training_f1, testing_f1, training_accuracy,
       testing_accuracy, n_scored, n_tied
FROM winners
"""

EXPORT_GRID_RESULTS = f"""
WITH {TRIAL_CTES}
SELECT grid_index, trial_id, run_id, classifier, feature_set, max_depth, min_instances,
       boosting_rounds, if(isnan(learning_rate), NULL, learning_rate) AS learning_rate,
       hidden_layers::VARCHAR AS hidden_layers,
       if(isnan(training_f1), NULL, training_f1) AS training_f1, testing_f1,
       if(isnan(training_accuracy), NULL, training_accuracy) AS training_accuracy,
       if(isnan(testing_accuracy), NULL, testing_accuracy) AS testing_accuracy,
       (place = 1)::INT AS best_model
FROM scored
"""

EXPERIMENT_COMPARISON = f"""
WITH {TRIAL_CTES}
SELECT w.run_id, w.classifier, w.feature_set,
       CASE WHEN w.feature_set = 'all' THEN 'classifiers'
            WHEN starts_with(w.feature_set, 'no_') THEN 'omit_group'
            WHEN starts_with(w.feature_set, 'location_') THEN 'location'
            ELSE 'other' END AS experiment,
       w.testing_f1, w.testing_accuracy,
       rank() OVER (PARTITION BY w.run_id, experiment ORDER BY w.testing_f1 DESC)::INT AS f1_rank,
       a.testing_f1 - w.testing_f1 AS f1_drop
FROM winners w
LEFT JOIN winners a ON a.run_id = w.run_id AND a.classifier = w.classifier AND a.feature_set = 'all'
"""

HYPERPARAMETER_STABILITY = f"""
WITH {TRIAL_CTES}
SELECT w.classifier, w.feature_set, w.grid_index, count(*) AS n_wins,
       count(*) / sum(count(*)) OVER (PARTITION BY w.classifier, w.feature_set) AS win_share,
       count(*) FILTER (a.grid_index = w.grid_index) AS n_same_as_all, avg(w.testing_f1) AS mean_f1
FROM winners w
LEFT JOIN winners a ON a.run_id = w.run_id AND a.classifier = w.classifier AND a.feature_set = 'all'
GROUP BY w.classifier, w.feature_set, w.grid_index
"""

UNFINISHED_GRID_POINTS = f"""
WITH {TRIAL_CTES},
points(classifier, grid_index, max_depth, min_instances, boosting_rounds, learning_rate, layers)
AS (
    SELECT 'tree', i, 6 + i // 6, 1 + i % 6, NULL, NULL, NULL FROM range(24) r(i)
    UNION ALL SELECT 'forest', i, 2 + i // 6, 1 + i % 6, NULL, NULL, NULL FROM range(48) r(i)
    UNION ALL SELECT 'boosted', i, 6 + i // 9, NULL, 40 + 20 * (i // 3 % 3), (1 + i % 3) / 10, NULL
              FROM range(36) r(i)
    UNION ALL SELECT 'perceptron', i, NULL, NULL, NULL, NULL,
                     if(i < 3, [10 + 10 * i], [10 * (i // 3), 10 + 10 * (i % 3)])
              FROM range(12) r(i)
)
SELECT run_id, classifier, feature_set, grid_index::INT AS grid_index,
       p.max_depth::INT AS max_depth,
       p.min_instances::INT AS min_instances, p.boosting_rounds::INT AS boosting_rounds,
       p.learning_rate, layers::INT[] AS hidden_layers, count(trial_id) AS n_failed
FROM (SELECT DISTINCT run_id, classifier, feature_set FROM trials)
JOIN points p USING (classifier)
ANTI JOIN scored USING (run_id, classifier, feature_set, grid_index)
LEFT JOIN trials USING (run_id, classifier, feature_set, grid_index)
GROUP BY ALL
"""

PREDICTION_SCORES = f"""
WITH {PREDICTION_CTES}
SELECT trial_id, split, count(*) AS n_rows, {scores()},
       greatest({repeat_per_label("count(*) FILTER (label = {0})")}) / count(*) AS baseline_accuracy,
       2 * baseline_accuracy ** 2 / (1 + baseline_accuracy) AS baseline_f1
FROM judged GROUP BY trial_id, split
"""

CONFUSION_MATRIX = f"""
WITH {PREDICTION_CTES},
cells AS (
    SELECT trial_id, split, (cell // 4)::INT AS label, (cell % 4)::INT AS prediction
    FROM (SELECT *, unnest(range(16)) AS cell FROM (SELECT DISTINCT trial_id, split FROM judged))
)
SELECT trial_id, split, label, prediction, count(accident_id) AS n_rows,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY trial_id, split, label), 0) AS share_of_label
FROM cells LEFT JOIN judged USING (trial_id, split, label, prediction)
GROUP BY trial_id, split, label, prediction
"""

CLASS_SCORES = f"""
WITH {PREDICTION_CTES}
SELECT trial_id, wanted::INT AS label, count(*) FILTER (t.label = wanted) AS n_actual,
       count(*) FILTER (prediction = wanted) AS n_predicted,
       count(*) FILTER (t.label = wanted AND prediction = wanted) AS n_correct,
       n_correct / greatest(n_predicted, 1) AS label_precision,
       n_correct / greatest(n_actual, 1) AS label_recall,
       2 * n_correct / greatest(n_actual + n_predicted, 1) AS label_f1
FROM (SELECT *, unnest(range(4)) AS wanted FROM tested) t
GROUP BY trial_id, wanted
"""

SCORES_BY_REGION = f"""
WITH {PREDICTION_CTES}, {TRIAL_CTES}
SELECT classifier, state, source, count(*) AS n_rows,
       count(*) FILTER (prediction < label) AS n_too_low,
       count(*) FILTER (prediction > label) AS n_too_high, {scores()}
FROM tested JOIN trials USING (trial_id) JOIN accidents ON id = accident_id
GROUP BY classifier, state, source
"""

CLASSIFIER_AGREEMENT = f"""
WITH {PREDICTION_CTES}, {TRIAL_CTES},
answers AS (SELECT *, label = prediction AS is_right FROM tested JOIN trials USING (trial_id))
SELECT a.trial_id AS trial_a, b.trial_id AS trial_b, run_id, count(*) AS n_shared,
       count(*) FILTER (a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b_right
FROM answers a JOIN answers b USING (run_id, accident_id)
WHERE a.trial_id < b.trial_id
GROUP BY ALL
"""
