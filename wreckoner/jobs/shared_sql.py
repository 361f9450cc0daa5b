"""DuckDB CTEs and expressions shared by the reference queries."""

from wreckoner.plans.feature_sets import (
    CLUSTER_FEATURES,
    FEATURES_WITH_STATE,
    STANDARD_FEATURES,
    ZERO_FILLED_FEATURES,
    Features,
)
from wreckoner.schema import LABELS, REPORT_COLUMNS

REPORT_SELECT_LIST = ", ".join(REPORT_COLUMNS)

CODES_CTE = """
codes AS (
    SELECT column_name, value, count(*) AS n_reports,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT
               AS code
    FROM (SELECT 'sunrise_sunset' AS column_name, sunrise_sunset AS value FROM accidents
          UNION ALL SELECT 'source', source FROM accidents
          UNION ALL SELECT 'state', state FROM accidents)
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)"""


def complete(features: Features) -> str:
    """Return a SQL predicate that is true when no feature is null or NaN."""
    return " AND ".join(
        f"coalesce(NOT isnan({name}::DOUBLE), false)" for name in features
    )


def feature_list_sql(features: Features) -> str:
    """Return a SQL list expression of the features cast to doubles."""
    return "[" + ", ".join(f"{name}::DOUBLE" for name in features) + "]"


def repeat_per_label(template: str, separator: str = ", ") -> str:
    """Substitute each label for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(label) for label in LABELS)


def scores(weight: str = "1") -> str:
    """Return SQL aggregates for accuracy and weighted F1 over ``label`` and ``prediction``."""

    def weighted_count(condition: str) -> str:
        return f"sum(CASE WHEN {condition} THEN {weight} ELSE 0 END)::DOUBLE"

    actual = weighted_count("label = {0}")
    predicted = weighted_count("prediction = {0}")
    true_positives = weighted_count("label = {0} AND prediction = {0}")
    f1 = repeat_per_label(
        f"{actual} * 2 * {true_positives} / greatest({actual} + {predicted}, 1)", " + "
    )
    total = weighted_count("true")
    return f"{weighted_count('label = prediction')} / {total} AS accuracy, ({f1}) / {total} AS f1"


def feature_ctes(table: str) -> str:
    """Return the CTEs ``codes`` and ``featured``, which add the label and features to ``table``."""
    zero_fill_exprs = ", ".join(
        f"if(NOT isnan({name}), {name}, 0) AS {name}" for name in ZERO_FILLED_FEATURES
    )
    return f"""{CODES_CTE},
featured AS (
    SELECT r.* REPLACE ({zero_fill_exprs}), severity - 1 AS label,
           (floor(epoch(end_time)) - floor(epoch(start_time))) / 60 AS duration,
           states.code AS state_id, daytimes.code AS daytime_id, sources.code AS source_id
    FROM {table} r
    LEFT JOIN codes states ON states.column_name = 'state' AND states.value = r.state
    LEFT JOIN codes sources ON sources.column_name = 'source' AND sources.value = r.source
    LEFT JOIN codes daytimes
        ON daytimes.column_name = 'sunrise_sunset' AND daytimes.value = r.sunrise_sunset
)"""


IS_CLEANED = "sunrise_sunset IS NOT NULL AND source IS NOT NULL"
HAS_VALID_SEVERITY = "severity BETWEEN 1 AND 4"

USABLE_CTES = f"""{feature_ctes("accidents")},
usable AS (SELECT * FROM featured WHERE {HAS_VALID_SEVERITY} AND {complete(STANDARD_FEATURES)}),
cells AS (
    SELECT id, label, unnest({list(CLUSTER_FEATURES)}) AS feature,
           unnest(range({len(CLUSTER_FEATURES)})) AS place,
           unnest({feature_list_sql(CLUSTER_FEATURES)}) AS value
    FROM usable
)"""


def tree_traversal_ctes(row_id: str) -> str:
    """Return CTEs that traverse every tree of the ``chosen`` models for each ``featured`` row.

    The final CTE, ``reached``, holds the resulting leaf for each row and tree.
    """
    return f"""
inputs AS (
    SELECT {row_id}, model_id,
           list_transform(feature_names, lambda name:
               {feature_list_sql(FEATURES_WITH_STATE)}[list_position({list(FEATURES_WITH_STATE)}, name)]
           ) AS x
    FROM featured, chosen
),
walk AS (
    SELECT {row_id}, x, n.*
    FROM inputs JOIN tree_nodes n ON n.model_id = inputs.model_id AND n.node_no = 0
    WHERE len(list_filter(x, lambda v: v IS NULL OR isnan(v))) = 0
    UNION ALL
    SELECT w.{row_id}, w.x, n.*
    FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree_no = w.tree_no
     AND n.node_no = if(
        if(w.split.num_categories = -1,
           w.x[w.split.feature_index + 1] <= w.split.left_categories_or_threshold[1],
           list_contains(w.split.left_categories_or_threshold, w.x[w.split.feature_index + 1])),
        w.left_child, w.right_child)
),
reached AS (SELECT * FROM walk WHERE left_child = -1)"""


def latest_model_cte(condition: str) -> str:
    """Return the ``chosen`` CTE, which selects the latest saved model matching ``condition``."""
    order_by = "ORDER BY saved_at DESC, model_id DESC"
    return (
        f"chosen AS (SELECT * FROM saved_models WHERE {condition} {order_by} LIMIT 1)"
    )


LATEST_TREE_CTE = latest_model_cte("classifier = 'tree' AND feature_set = 'all'")

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'


def cast_csv_field(field_expr: str, spark_type: str) -> str:
    """Return SQL that casts a CSV field to the equivalent of ``spark_type``, or null if invalid."""
    if spark_type == "string":
        return f"nullif({field_expr}, '')"
    pattern, sql_type = {
        "int": (r"[+-]?[0-9]+", "INT"),
        "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"),
        "boolean": ("[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]", "BOOLEAN"),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?",
            "TIMESTAMP",
        ),
    }[spark_type]
    cast_expr = f"try_cast({field_expr} AS {sql_type})"
    range_checks = {
        "double": f"isfinite({cast_expr})",
        "timestamp_ntz": f"year({cast_expr}) > 0",
    }
    is_in_range = range_checks.get(spark_type, "true")
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') AND {is_in_range} THEN {cast_expr} END"


_INDEXED_COLUMNS = list(enumerate(REPORT_COLUMNS.items(), 1))
_TYPED_COLUMNS = ", ".join(
    f"{cast_csv_field(f'fields[{index}]', spark_type)} AS {name}"
    for index, (name, spark_type) in _INDEXED_COLUMNS
)
_CAST_FAILURE_CHECKS = ", ".join(
    f"fields[{index}] <> '' AND {name} IS NULL" for index, (name, _) in _INDEXED_COLUMNS
)

CSV_LINE_CTES = f"""
data_lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({CSV_FIELD_PATTERN})*') THEN
        list_transform(regexp_extract_all(raw_line || ',', '{CSV_FIELD_PATTERN}', 1), lambda f:
            if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM accident_csv
    WHERE replace(raw_line, ' ', '') <> '' AND NOT starts_with(raw_line, 'ID,Source,')
),
typed_lines AS (SELECT *, {_TYPED_COLUMNS} FROM data_lines),
checked_lines AS (
    SELECT *, list_position([{_CAST_FAILURE_CHECKS}], true) AS bad_no,
           CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 46 THEN 'field_count'
                WHEN id IS NULL THEN 'missing_id' WHEN bad_no > 0 THEN 'bad_value' END AS reason
    FROM typed_lines
)"""

CURRENT_VERSION_CTES = f"""
latest AS (
    SELECT * FROM accident_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1
),
current_versions AS (
    SELECT {REPORT_SELECT_LIST}, if(id IN (SELECT id FROM accidents), 'updated', 'inserted') AS action,
           message_id
    FROM latest
    UNION ALL
    SELECT {REPORT_SELECT_LIST}, 'kept', NULL FROM accidents WHERE id NOT IN (SELECT id FROM latest)
)"""

PREDICTION_CTES = """
judged AS (
    SELECT DISTINCT * FROM trial_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL
),
tested AS (SELECT * FROM judged WHERE split = 'test')"""

TRIAL_CTES = """
trials AS (SELECT DISTINCT * FROM grid_trials),
scored AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, classifier, feature_set
                                 ORDER BY testing_f1 DESC, grid_index, trial_id) AS place,
           count(*) OVER (PARTITION BY run_id, classifier, feature_set) AS n_scored,
           count(*) OVER (PARTITION BY run_id, classifier, feature_set, testing_f1) AS n_tied
    FROM trials WHERE NOT isnan(testing_f1)
),
winners AS (SELECT * FROM scored WHERE place = 1)"""
