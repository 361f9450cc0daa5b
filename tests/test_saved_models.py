"""Tests for saved-model jobs and model selection, using a hand-checked synthetic tree."""

import json
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql
from wreckoner.jobs import saved_models, streams
from wreckoner.operators.trees import scoring

TREE = (1, 0.00025, [0, 61, 7, 2], (0, [2, 0], [1, 0, 0, 0], [0, 0, 20_000_000, 0]))


@pytest.fixture
def folder(tmp_path):
    reports = [
        made_up.make_report("at the threshold", distance_mi=0.00025),
        made_up.make_report("listed source"),
        made_up.make_report("other source", source="B"),
        made_up.make_report("gap off the path", temperature_f=made_up.NAN),
    ]
    feature_names = ["source_id", "distance_mi", "temperature_f"]
    return made_up.write_tables(
        tmp_path,
        accidents=reports,
        accident_feed=[
            made_up.make_message(1, "R"),
            made_up.make_message(2, "R", source="unseen"),
        ],
        saved_models=[made_up.model(1, feature_names=feature_names)],
        tree_nodes=made_up.make_tree_nodes(TREE),
    )


def test_rules_are_indented_and_avoid_scientific_notation(spark, folder):
    lines = sorted(saved_models.tree_rule_listing(spark, folder).collect())
    assert [line.line_no for line in lines] == [1, 2, 3, 4, 5, 6, 7]
    assert [line.rule_text for line in lines] == [
        "If (distance_mi <= 0.00025)",
        " Predict: 1.0: ([0.0, 61.0, 7.0, 2.0])",
        "Else (distance_mi > 0.00025)",
        " If (source_id in {2.0,0.0})",
        "  Predict: 0.0: ([1.0, 0.0, 0.0, 0.0])",
        " Else (source_id not in {2.0,0.0})",
        "  Predict: 2.0: ([0.0, 0.0, 20000000.0, 0.0])",
    ]


def test_tree_document_is_written_as_nested_json(spark, folder):
    def leaf_node(node_type, text):
        return {
            "name": text,
            "type": node_type,
            "is_prediction": True,
            "children": [],
        } | dict.fromkeys(("value", "na"), text)

    def internal_node(node_type, feature, op, value, *children):
        base = {
            "name": f"{feature} {op} {value}",
            "type": node_type,
            "is_prediction": False,
        }
        return base | {
            "children": list(children),
            "op": op,
            "value": value,
            "na": f"{feature} ",
        }

    source_split = internal_node(
        "right",
        *("source_id", "in", "{2.0,0.0}"),
        leaf_node("left", "0.0: ([1.0, 0.0, 0.0, 0.0])"),
        leaf_node("right", "2.0: ([0.0, 0.0, 20000000.0, 0.0])"),
    )
    left_leaf = leaf_node("left", "1.0: ([0.0, 61.0, 7.0, 2.0])")
    expected = internal_node(
        "root", "distance_mi", "<=", "0.00025", left_leaf, source_split
    )
    actual = saved_models.tree_documents(spark, folder, f"{folder}/out").first()
    assert actual.document == json.dumps(expected, separators=(",", ":"))
    written = "".join(
        part.read_text() for part in Path(folder).glob("out/tree_documents/part-*")
    )
    assert json.loads(written) == {"model_id": 1, "tree_no": 0, "document": expected}


def test_reports_are_routed_to_expected_leaves(spark, folder):
    scored = saved_models.score_with_saved_tree(spark, folder).collect()
    assert {row.id: (row.node_no, row.predicted_severity) for row in scored} == {
        "at the threshold": (1, 2),
        "listed source": (3, 1),
        "other source": (4, 3),
        "gap off the path": (None, None),
    }


@pytest.mark.parametrize(
    "job", [saved_models.backtest_saved_trees, streams.stream_score_accidents]
)
def test_results_match_sql_when_tree_exceeds_broadcast_limit(
    spark, folder, monkeypatch, job
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_ENTRIES", 0)
    assert_matches_sql(job(spark, folder), job, folder)


@pytest.mark.parametrize(
    "job",
    [
        saved_models.score_with_saved_tree,
        saved_models.score_with_saved_forest,
        saved_models.backtest_saved_trees,
        streams.stream_score_accidents,
    ],
)
def test_result_is_empty_without_matching_model(spark, tmp_path, job):
    input_dir = made_up.write_tables(
        tmp_path,
        accidents=[made_up.make_report("R")],
        accident_feed=[made_up.make_message(1, "R")],
        saved_models=[made_up.model(1, classifier="other")],
        tree_nodes=made_up.make_tree_nodes(TREE),
    )
    assert job(spark, input_dir).collect() == []
