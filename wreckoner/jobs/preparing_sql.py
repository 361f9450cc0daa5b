"""DuckDB reference queries for the preparation jobs with exact results."""

from wreckoner.jobs.shared_sql import (
    CODES_CTE,
    IS_CLEANED,
    HAS_VALID_SEVERITY,
    USABLE_CTES,
    feature_list_sql,
    complete,
    feature_ctes,
    repeat_per_label,
)
from wreckoner.plans.feature_sets import (
    FEATURE_SETS,
    FEATURES_WITH_STATE,
    STANDARD_FEATURES,
)

CATEGORY_CODES = f"WITH {CODES_CTE} SELECT * FROM codes"

PREPARE_ACCIDENTS = f"""
WITH {feature_ctes("accidents")}
SELECT id, label, {", ".join(FEATURES_WITH_STATE)} FROM featured WHERE {IS_CLEANED}
"""

LOST_RECORD_REPORT = f"""
WITH {feature_ctes("accidents")}
SELECT count(*) AS n_reports, count(*) FILTER (cleaned) AS n_cleaned,
       count(*) FILTER (cleaned AND NOT whole) AS n_lost,
       n_lost / nullif(n_cleaned, 0) AS lost_share,
       count(*) FILTER (cleaned AND whole AND NOT rated) AS n_unrated,
       n_cleaned - n_lost - n_unrated AS n_usable
FROM (SELECT {IS_CLEANED} AS cleaned, {complete(STANDARD_FEATURES)} AS whole, {HAS_VALID_SEVERITY} AS rated
      FROM featured)
"""

FEATURE_SET_COVERAGE = f"WITH {feature_ctes('accidents')}" + " UNION ALL ".join(f"""
SELECT '{name}' AS feature_set, {len(features)} AS n_features, count(*) FILTER (whole) AS n_usable,
       count(*) FILTER (NOT whole) AS n_lost,
       [{repeat_per_label("count(*) FILTER (whole AND label = {0})")}] AS label_counts
FROM (SELECT label, {complete(features)} AS whole FROM featured WHERE {IS_CLEANED} AND {HAS_VALID_SEVERITY})
""" for name, features in FEATURE_SETS.items())

CLASSIFIER_VECTORS = f"""
WITH {USABLE_CTES}
SELECT id, label, {feature_list_sql(STANDARD_FEATURES)} AS features FROM usable
"""


def _tokens(column: str) -> str:
    """Return a SQL expression that lowercases ``column`` and splits it on whitespace.

    DuckDB lowercases one character at a time, so dotted I and final sigma need explicit handling.
    """
    dotted_i_replaced = f"replace({column}, chr(304), 'i' || chr(775))"
    final_sigma_args = r"'(\pL)\x{3A3}(\PL|$)', '\1' || chr(962) || '\2'"
    lowercased = f"lower(regexp_replace({dotted_i_replaced}, {final_sigma_args}, 'g'))"
    trimmed = rf"regexp_replace({lowercased}, '[ \t\n\v\f\r]+$', '')"
    return rf"""CASE WHEN coalesce({column}, '') = '' THEN [''] WHEN {trimmed} = '' THEN []
                     ELSE string_split_regex({trimmed}, '[ \t\n\v\f\r]') END"""


TOKENIZE_TEXT = f"""
SELECT id, {_tokens("description")} AS description_tokens,
       {_tokens("weather_condition")} AS weather_tokens
FROM accidents
"""
