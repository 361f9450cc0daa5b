"""Tests for query plan properties that affect performance on large tables."""

import re

import pytest

from wreckoner.jobs import all_jobs
from wreckoner.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, most_shuffles",
    [
        ("classifier_vectors", 0),
        ("train_test_split", 0),
        ("tokenize_text", 0),
        ("saved_model_catalog", 0),
        ("missing_value_profile", 1),
        ("approx_frequent_words", 1),
        ("leaf_class_counts", 1),
        ("tree_node_edges", 1),
        ("tree_shape_summary", 1),
        ("tree_depth_curve", 1),
        ("tree_rule_listing", 1),
        ("parse_tree_listings", 1),
        ("prediction_scores", 2),
    ],
)
def test_jobs_limit_shuffles_and_stay_in_the_jvm(
    spark, tiny_dir, plan_of, name, most_shuffles
):
    plan = plan_of(all_jobs()[name](spark, tiny_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(all_jobs()["regional_severity_bias"](spark, tiny_dir))
    assert "PushedFilters: [In(severity, [2,3])]" in plan
    assert "ReadSchema: struct<source:string,severity:int,state:string>" in plan


def test_features_are_built_without_reading_free_text(spark, tiny_dir, plan_of):
    assert "description" not in plan_of(
        all_jobs()["classifier_vectors"](spark, tiny_dir)
    )
