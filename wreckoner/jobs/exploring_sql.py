"""DuckDB reference queries for the exploration jobs with exact results."""

from wreckoner.jobs.shared_sql import USABLE_CTES

STANDARDIZED_FEATURES = f"""
WITH {USABLE_CTES},
moments AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation,
           min(value) < max(value) AS varies
    FROM cells GROUP BY feature
)
SELECT id, list(if(varies, (value - mean) / deviation, 0) ORDER BY place) AS scaled
FROM cells JOIN moments USING (feature) GROUP BY id
"""

FEATURE_CORRELATIONS = f"""
WITH {USABLE_CTES}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place
GROUP BY a.feature, b.feature
"""
