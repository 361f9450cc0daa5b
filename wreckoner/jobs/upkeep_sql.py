"""DuckDB reference queries for the maintenance jobs that have exact results."""

from wreckoner.jobs.shared_sql import (
    CURRENT_VERSION_CTES,
    REPORT_SELECT_LIST,
    feature_ctes,
)
from wreckoner.plans.feature_sets import (
    ENCODED_COLUMNS,
    CONTINUOUS_FEATURES,
    ORDERED_FEATURES,
)

_DRIFT_EXPRESSIONS = {
    "label": "if(label BETWEEN 0 AND 3, label, NULL)",
    **{name: f"nullif({name}::DOUBLE, 'NaN'::DOUBLE)" for name in ORDERED_FEATURES},
    **{
        encoded_col: f"if({source_col} IS NULL, NULL, coalesce({encoded_col}, -1))"
        for encoded_col, source_col in ENCODED_COLUMNS.items()
    },
}

FEED_FEATURE_DRIFT = f"""
WITH {CURRENT_VERSION_CTES},
sides AS (
    SELECT false AS in_feed, {REPORT_SELECT_LIST} FROM accidents UNION ALL SELECT true, {REPORT_SELECT_LIST} FROM latest
),
{feature_ctes("sides")},
cells AS (
    SELECT in_feed, unnest({list(_DRIFT_EXPRESSIONS)}) AS feature,
           unnest([{", ".join(_DRIFT_EXPRESSIONS.values())}]::DOUBLE[]) AS value
    FROM featured
),
ordered AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM cells
    WHERE NOT in_feed AND value IS NOT NULL AND feature IN {CONTINUOUS_FEATURES} GROUP BY feature
),
deciles AS (
    SELECT feature, list(sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM ordered, range(1, 10) AS tenths(k) GROUP BY feature
),
bins AS (
    SELECT feature, count(*) FILTER (NOT in_feed) AS a, count(*) FILTER (in_feed) AS b
    FROM cells LEFT JOIN deciles USING (feature) WHERE value IS NOT NULL
    GROUP BY feature, coalesce(len(list_filter(cuts, lambda cut: cut < value)), value)
),
totals AS (
    SELECT feature, count(value) FILTER (NOT in_feed) AS n_accidents,
           count(value) FILTER (in_feed) AS n_feed,
           count(*) FILTER (NOT in_feed AND value IS NULL) AS n_missing_accidents,
           count(*) FILTER (in_feed AND value IS NULL) AS n_missing_feed
    FROM (SELECT unnest({list(_DRIFT_EXPRESSIONS)}) AS feature) LEFT JOIN cells USING (feature)
    GROUP BY feature
),
shares AS (
    SELECT feature, greatest(a / n_accidents, 0.0001) AS p, greatest(b / n_feed, 0.0001) AS q
    FROM bins JOIN totals USING (feature) WHERE n_accidents > 0 AND n_feed > 0
),
indexes AS (SELECT feature, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature)
SELECT *, psi > 0.2 AS drifted FROM totals LEFT JOIN indexes USING (feature)
"""
