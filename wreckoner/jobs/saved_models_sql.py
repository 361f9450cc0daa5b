"""DuckDB reference queries for the saved-model jobs, using recursive CTEs to traverse trees."""

from wreckoner.jobs.shared_sql import (
    IS_CLEANED,
    HAS_VALID_SEVERITY,
    LATEST_TREE_CTE,
    feature_ctes,
    latest_model_cte,
    repeat_per_label,
    scores,
    tree_traversal_ctes,
)


def _json_field(sql_type: str, *paths: str) -> str:
    value = f"coalesce({', '.join(f'''json_extract(document, '$.{path}')''' for path in paths)})"
    json_types = "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT'"
    return f"if(json_type({value}) IN ({json_types}), try_cast({value} ->> '$' AS {sql_type}), NULL)"


def _model_param(sql_type: str, key: str) -> str:
    return _json_field(sql_type, f"paramMap.{key}", f"defaultParamMap.{key}")


SAVED_MODEL_CATALOG = f"""
SELECT model_id, document IS NOT NULL AS readable, {_json_field("VARCHAR", "uid")} AS uid,
       {_json_field("INT", "numFeatures")} AS num_features,
       {_json_field("INT", "numClasses")} AS num_classes,
       {_model_param("INT", "maxDepth")} AS max_depth,
       {_model_param("INT", "minInstancesPerNode")} AS min_instances,
       {_model_param("INT", "maxBins")} AS max_bins, {_model_param("VARCHAR", "impurity")} AS impurity,
       {_model_param("BIGINT", "seed")} AS seed, {_model_param("INT", "numTrees")} AS num_trees
FROM (SELECT model_id, CASE WHEN try(json_type(metadata)) = 'OBJECT' THEN metadata END AS document
      FROM saved_models)
"""

# Each node with its split condition and its path from the root, both as branch directions
# (0 = left, 2 = right) and as a list of ancestors.
_NODE_PATH_CTES = """
named AS (
    SELECT n.*, left_child = -1 AS is_leaf, split.num_categories = -1 AS by_threshold,
           split.left_categories_or_threshold AS compared,
           CASE WHEN NOT is_leaf THEN feature_names[split.feature_index + 1] END AS feature,
           CASE WHEN NOT is_leaf THEN if(by_threshold, '<=', 'in') END AS op,
           CASE WHEN is_leaf THEN prediction::VARCHAR || ': (' || impurity_stats::VARCHAR || ')'
                WHEN by_threshold THEN compared[1]::VARCHAR
                ELSE '{' || array_to_string(compared, ',') || '}' END AS wording
    FROM tree_nodes n JOIN saved_models USING (model_id)
),
placed AS (
    SELECT *, NULL::INT AS parent_no, 'root' AS side, 0 AS depth, '' AS turns,
           []::INT[] AS ancestors
    FROM named WHERE node_no = 0
    UNION ALL
    SELECT n.*, p.node_no, if(n.node_no = p.left_child, 'left', 'right'), p.depth + 1,
           p.turns || if(n.node_no = p.left_child, '0', '2'), list_append(p.ancestors, p.node_no)
    FROM (SELECT *, unnest([left_child, right_child]) AS child FROM placed) p
    JOIN named n ON n.model_id = p.model_id AND n.tree_no = p.tree_no AND n.node_no = p.child
)"""

LEAF_CLASS_COUNTS = """
SELECT model_id, tree_no,
       (row_number() OVER (PARTITION BY model_id, tree_no ORDER BY l.node_no) - 1)::INT AS leaf_no,
       l.node_no, l.prediction::INT AS prediction, l.impurity_stats::BIGINT[] AS label_counts,
       list_max(l.impurity_stats) / l.raw_count AS purity,
       l.raw_count / r.raw_count AS share_of_tree
FROM tree_nodes l JOIN tree_nodes r USING (model_id, tree_no)
WHERE l.left_child = -1 AND r.node_no = 0
"""

TREE_NODE_EDGES = f"""
WITH RECURSIVE {_NODE_PATH_CTES}
SELECT model_id, tree_no, node_no, parent_no, side, depth, is_leaf, feature, op,
       CASE WHEN op = '<=' THEN compared[1] END AS threshold,
       CASE WHEN op = 'in' THEN list_sort(compared::INT[]) END AS left_categories
FROM placed
"""

TREE_SHAPE_SUMMARY = f"""
WITH RECURSIVE {_NODE_PATH_CTES}
SELECT model_id, tree_no, count(*)::INT AS n_nodes, count(*) FILTER (is_leaf)::INT AS n_leaves,
       max(depth) AS max_depth, (2 ** max(depth))::BIGINT AS max_breadth,
       max(level_size)::INT AS widest_level, count(DISTINCT feature)::INT AS n_features_used
FROM (SELECT *, count(*) OVER (PARTITION BY model_id, tree_no, depth) AS level_size FROM placed)
GROUP BY model_id, tree_no
"""

TREE_DEPTH_CURVE = f"""
WITH RECURSIVE {_NODE_PATH_CTES},
cuts AS (
    SELECT model_id, tree_no, unnest(range(max(depth) + 1))::INT AS cut_depth
    FROM placed GROUP BY model_id, tree_no
)
SELECT model_id, tree_no, cut_depth, count(DISTINCT node_no)::INT AS n_leaves, {scores("n")}
FROM cuts
JOIN (SELECT *, unnest(impurity_stats) AS n, unnest(range(4)) AS label FROM placed)
USING (model_id, tree_no)
WHERE depth = cut_depth OR is_leaf AND depth < cut_depth
GROUP BY model_id, tree_no, cut_depth
"""

FEATURE_IMPORTANCES = f"""
WITH RECURSIVE {_NODE_PATH_CTES},
splits AS (
    SELECT *, sum(gain * raw_count) OVER (PARTITION BY model_id, tree_no) AS tree_gain
    FROM named WHERE NOT is_leaf
),
gaining AS (
    SELECT model_id, count(DISTINCT tree_no) AS n_trees FROM splits WHERE tree_gain > 0 GROUP BY ALL
)
SELECT model_id, feature, count(node_no) AS n_splits,
       coalesce(sum(gain * raw_count / tree_gain / n_trees) FILTER (tree_gain > 0), 0) AS importance
FROM (SELECT model_id, unnest(feature_names) AS feature FROM saved_models)
LEFT JOIN splits USING (model_id, feature) LEFT JOIN gaining USING (model_id)
GROUP BY model_id, feature
"""

LEAF_FEATURE_RANGES = f"""
WITH RECURSIVE {_NODE_PATH_CTES},
tests AS (
    SELECT l.model_id, l.tree_no, l.node_no, l.prediction, a.feature, a.by_threshold, a.compared,
           l.turns[a.depth + 1] = '0' AS goes_left,
           list_filter(range(a.split.num_categories),
                       lambda code: list_contains(a.compared, code) = goes_left) AS passing
    FROM (SELECT *, unnest(ancestors) AS ancestor FROM placed WHERE is_leaf) l
    JOIN placed a ON a.model_id = l.model_id AND a.tree_no = l.tree_no AND a.node_no = l.ancestor
)
SELECT model_id, tree_no, node_no, feature, count(*)::INT AS n_tests,
       max(compared[1]) FILTER (by_threshold AND NOT goes_left) AS above,
       min(compared[1]) FILTER (by_threshold AND goes_left) AS up_to,
       list_sort(list_reduce(list(passing) FILTER (NOT by_threshold),
                             lambda a, b: list_intersect(a, b)))::INT[] AS categories,
       prediction::INT AS prediction
FROM tests GROUP BY model_id, tree_no, node_no, feature, prediction
"""

TREE_RULE_LISTING = f"""
WITH RECURSIVE {_NODE_PATH_CTES},
lines AS (
    SELECT model_id, tree_no, depth, turns AS place,
           if(is_leaf, 'Predict: ' || wording, printf('If (%s %s %s)', feature, op, wording))
               AS line
    FROM placed
    UNION ALL
    SELECT model_id, tree_no, depth, turns || '1',
           'Else (' || concat_ws(' ', feature, if(by_threshold, '>', 'not in'), wording) || ')'
    FROM placed WHERE NOT is_leaf
)
SELECT model_id, tree_no,
       row_number() OVER (PARTITION BY model_id, tree_no ORDER BY place)::INT AS line_no,
       repeat(' ', depth) || line AS rule_text
FROM lines
"""

TREE_DOCUMENTS = f"""
WITH RECURSIVE {_NODE_PATH_CTES},
pieces AS (
    SELECT model_id, tree_no, turns AS place,
           concat(if(side = 'right', ',', ''), '{{"name":',
                  to_json(concat_ws(' ', feature, op, wording)), ',"type":"', side,
                  '","is_prediction":', is_leaf, ',"children":[') AS piece
    FROM placed
    UNION ALL
    SELECT model_id, tree_no, turns || '3',
           concat('],', '"op":"' || op || '",', '"value":"', wording, '","na":',
                  to_json(if(is_leaf, wording, feature || ' ')), '}}')
    FROM placed
)
SELECT model_id, tree_no, string_agg(piece, '' ORDER BY place) AS document
FROM pieces GROUP BY model_id, tree_no
"""

# Parse each listing line by line, keeping a stack of If nodes whose Else branch is still pending.
PARSE_TREE_LISTINGS = r"""
WITH RECURSIVE
texts AS (
    SELECT listing_id, line_no, trim(raw_line, ' ' || chr(9) || chr(13)) AS line,
           count(*) FILTER (contains(raw_line, 'Tree'))
               OVER (PARTITION BY listing_id ORDER BY line_no) AS section
    FROM tree_listings
),
nodes AS (
    SELECT listing_id, line, starts_with(line, 'If') AS is_inner,
           (dense_rank() OVER (PARTITION BY listing_id ORDER BY section) - 1)::INT AS tree_no,
           (row_number() OVER (PARTITION BY listing_id, section ORDER BY line_no) - 1)::INT
               AS node_no
    FROM texts WHERE starts_with(line, 'If') OR starts_with(line, 'Predict')
),
placed AS (
    SELECT *, NULL::INT AS parent_no, 'root' AS side, 0 AS depth, []::INT[][] AS waiting
    FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT n.*, if(p.is_inner, p.node_no, p.waiting[1][1]), if(p.is_inner, 'left', 'right'),
           if(p.is_inner, p.depth, p.waiting[1][2]) + 1,
           if(p.is_inner, list_prepend([p.node_no, p.depth], p.waiting), p.waiting[2:])
    FROM placed p
    JOIN nodes n
      ON n.listing_id = p.listing_id AND n.tree_no = p.tree_no AND n.node_no = p.node_no + 1
)
SELECT listing_id, tree_no, node_no, parent_no, side, depth,
       nullif(regexp_extract(line, 'feature (\d+)', 1), '')::INT AS feature_index,
       nullif(regexp_extract(line, '<= (.*)\)', 1), '')::DOUBLE AS threshold,
       string_split(nullif(regexp_extract(line, '\{(.*)\}', 1), ''), ',')::DOUBLE[]::INT[]
           AS left_categories,
       nullif(regexp_extract(line, 'Predict: ([^:]*)', 1), '')::DOUBLE::INT AS prediction,
       nullif(regexp_extract(line, '\[.*\]'), '')::DOUBLE[]::BIGINT[] AS label_counts
FROM placed
"""

SCORE_WITH_SAVED_TREE = f"""
WITH RECURSIVE {feature_ctes("accidents")}, {LATEST_TREE_CTE}, {tree_traversal_ctes("id")}
SELECT id, model_id, node_no, prediction::INT + 1 AS predicted_severity,
       list_transform(impurity_stats, lambda n: n / list_sum(impurity_stats)) AS probability
FROM inputs LEFT JOIN reached USING (id, model_id)
"""

SCORE_WITH_SAVED_FOREST = f"""
WITH RECURSIVE {feature_ctes("accidents")}, {latest_model_cte("classifier = 'forest'")}, {tree_traversal_ctes("id")},
pooled AS (
    SELECT id, model_id, list(prediction + 1) AS votes,
           [{repeat_per_label("avg(impurity_stats[{0} + 1] / raw_count)")}] AS probability
    FROM reached GROUP BY id, model_id
),
decided AS (
    SELECT *, list_position([list_max(probability) - p <= 1e-12 FOR p IN probability],
                            true) AS predicted_severity
    FROM pooled
)
SELECT id, model_id, predicted_severity, probability,
       len(list_filter(votes, lambda vote: vote = predicted_severity))::INT AS n_agreeing
FROM decided
"""

BACKTEST_SAVED_TREES = f"""
WITH RECURSIVE {feature_ctes("accidents")},
chosen AS (
    SELECT * FROM saved_models WHERE classifier = 'tree'
    QUALIFY row_number() OVER (PARTITION BY feature_set ORDER BY saved_at DESC, model_id DESC) = 1
),
{tree_traversal_ctes("id")},
today AS (
    SELECT model_id, count(*) AS n_rows, {scores()} FROM reached JOIN featured USING (id)
    WHERE {HAS_VALID_SEVERITY} AND {IS_CLEANED} GROUP BY model_id
),
in_training AS (
    SELECT model_id, sum(impurity_stats[prediction::INT + 1]) FILTER (left_child = -1)
                     / sum(raw_count) FILTER (node_no = 0) AS training_accuracy
    FROM tree_nodes GROUP BY model_id
)
SELECT feature_set, model_id, coalesce(n_rows, 0) AS n_rows, accuracy, f1, training_accuracy
FROM chosen LEFT JOIN today USING (model_id) JOIN in_training USING (model_id)
"""

EXPLAIN_FOREST_PREDICTIONS = f"""
WITH RECURSIVE {feature_ctes("accidents")}, {latest_model_cte("classifier = 'forest'")}, {tree_traversal_ctes("id")},
visited AS (
    SELECT w.id, w.model_id, tree_no, node_no, left_child, split.feature_index AS place,
           predicted_severity, impurity_stats[predicted_severity] / raw_count AS share,
           lead(share) OVER (PARTITION BY w.id, tree_no ORDER BY node_no) - share AS credit
    FROM walk w JOIN ({SCORE_WITH_SAVED_FOREST}) USING (id)
),
ends AS (
    SELECT id, model_id, predicted_severity, count(*) FILTER (node_no = 0) AS n_trees,
           avg(share) FILTER (node_no = 0) AS base_share,
           avg(share) FILTER (left_child = -1) AS final_share
    FROM visited GROUP BY ALL
),
credits AS (SELECT id, place, sum(credit) AS credit FROM visited GROUP BY ALL),
listed AS (
    SELECT id, list(if(abs(credit / n_trees) >= 1e-9, credit / n_trees, 0) ORDER BY place)
               AS contributions
    FROM (SELECT id, n_trees, unnest(range(len(feature_names))) AS place FROM ends, chosen)
    LEFT JOIN credits USING (id, place) GROUP BY id
)
SELECT id, model_id, predicted_severity, base_share, final_share, contributions,
       feature_names[list_position(
           list_transform(contributions, lambda c: list_max(contributions) - c <= 1e-12), true
       )] AS top_feature
FROM ends JOIN listed USING (id) JOIN chosen USING (model_id)
"""
