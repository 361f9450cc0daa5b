"""What the exact profiling jobs return, in DuckDB SQL."""

from wreckoner.jobs.shared_sql import (
    HAS_VALID_SEVERITY,
    USABLE_CTES,
    feature_ctes,
    repeat_per_label,
)
from wreckoner.plans.feature_sets import ORDERED_FEATURES
from wreckoner.schema import REPORT_COLUMNS, ROAD_FLAGS

SEVERITY_HISTOGRAM = """
SELECT severity, count(*) AS n_reports, count(*) / (SELECT count(*) FROM accidents) AS share
FROM accidents GROUP BY severity
"""

EXTREME_SEVERITY_ACCIDENTS = (
    "SELECT * FROM accidents WHERE severity <> 2 AND severity <> 3"
)

MISSING_VALUE_PROFILE = " UNION ALL ".join(f"""
SELECT source, '{name}' AS column_name, count(*) AS n_reports,
       count(*) FILTER ({name} IS NULL) AS n_null,
       count(*) FILTER ({f"isnan({name})" if kind == "double" else "false"}) AS n_nan,
       count(*) FILTER (replace({name}::VARCHAR, ' ', '') = '') AS n_blank,
       (n_null + n_nan + n_blank) / n_reports AS missing_share
FROM accidents GROUP BY source
""" for name, kind in REPORT_COLUMNS.items())

REGIONAL_SEVERITY_BIAS = """
WITH common AS (SELECT source, state, severity - 2 AS is_3 FROM accidents WHERE severity IN (2, 3))
SELECT source, state, n_reports, share_3, p AS source_share_3, share_3 / nullif(p, 0) AS lift,
       (share_3 - p) / nullif(sqrt(p * (1 - p) / n_reports), 0) AS z_score
FROM (SELECT source, state, count(*) AS n_reports, avg(is_3) AS share_3 FROM common GROUP BY ALL)
JOIN (SELECT source, avg(is_3) AS p FROM common GROUP BY ALL) USING (source)
"""

SEVERITY_MAP = f"""
SELECT floor(2 * start_lat)::INT AS lat_cell, floor(2 * start_lng)::INT AS lng_cell,
       count(*) AS n_reports,
       [{repeat_per_label("count(*) FILTER (severity = {0} + 1)")}] AS severity_counts,
       list_position(severity_counts, list_max(severity_counts)) AS commonest_severity,
       list_max(severity_counts) / n_reports AS purity
FROM accidents WHERE {HAS_VALID_SEVERITY} GROUP BY lat_cell, lng_cell
"""

DURATION_DISTANCE_PROFILE = f"""
WITH {feature_ctes("accidents")}
SELECT source, severity, count(*) AS n_reports,
       avg((duration IN (30, 45))::INT) AS default_duration_share,
       avg((duration <= 0)::INT) AS bad_duration_share,
       avg((distance_mi <= 0.01)::INT) AS no_distance_share,
       median(duration) AS median_duration, median(distance_mi) AS median_distance,
       avg(duration) AS mean_duration
FROM featured GROUP BY source, severity
"""

SEVERITY_BY_CONDITION = f"""
WITH rated AS (SELECT *, (severity >= 3)::INT AS severe FROM accidents WHERE {HAS_VALID_SEVERITY})
SELECT factor, value, count(*) AS n_reports, avg(severity) AS mean_severity,
       avg(severe) AS severe_share, avg(severe) / (SELECT nullif(avg(severe), 0) FROM rated) AS lift
FROM (SELECT severity, severe,
             unnest({[*ROAD_FLAGS, "weather_condition", "sunrise_sunset"]}) AS factor,
             unnest([{", ".join(f"{flag}::VARCHAR" for flag in ROAD_FLAGS)},
                     lower(trim(coalesce(weather_condition, ''), ' ')),
                     lower(trim(coalesce(sunrise_sunset, ''), ' '))]) AS value
      FROM rated)
GROUP BY factor, value
"""


def _gini(counts: str) -> str:
    return f"(1 - list_sum(list_transform({counts}, lambda n: (n / list_sum({counts})) ** 2)))"


BEST_SPLIT_PER_FEATURE = f"""
WITH {USABLE_CTES},
sides AS (
    SELECT feature, (value + lead(value) OVER rising) / 2 AS threshold,
           count(*) OVER (PARTITION BY feature) AS n_values,
           [{repeat_per_label("sum(count(*) FILTER (label = {0})) OVER rising")}] AS on_left,
           [{repeat_per_label("sum(count(*) FILTER (label = {0})) OVER higher")}] AS on_right
    FROM cells GROUP BY feature, value
    WINDOW rising AS (PARTITION BY feature ORDER BY value),
           higher AS (PARTITION BY feature ORDER BY value
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
cuts AS (
    SELECT feature, threshold, list_sum(on_left)::BIGINT AS n_left,
           list_sum(on_right)::BIGINT AS n_right,
           [{repeat_per_label("on_left[{0} + 1] + on_right[{0} + 1]")}] AS on_both,
           {_gini("on_both")}
             - (n_left * {_gini("on_left")} + n_right * {_gini("on_right")}) / (n_left + n_right)
               AS gain
    FROM sides WHERE threshold IS NOT NULL
),
tied AS (SELECT * FROM cuts QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-13),
best AS (SELECT * FROM tied QUALIFY threshold = min(threshold) OVER (PARTITION BY feature))
SELECT feature, coalesce(n_values, 0) AS n_values, threshold, gain, n_left, n_right
FROM (SELECT unnest({list(ORDERED_FEATURES)}) AS feature)
LEFT JOIN (SELECT DISTINCT feature, n_values FROM sides) USING (feature)
LEFT JOIN best USING (feature)
"""
