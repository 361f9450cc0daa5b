"""Test that every job with an exact result matches its reference SQL query."""

import pytest
from tests.comparing import EXACT_JOBS, assert_matches_sql
from wreckoner.operators import codes
from wreckoner.operators.trees import scoring

parametrize_exact_jobs = pytest.mark.parametrize("name", EXACT_JOBS)


def check(spark, job_name, input_dir):
    assert_matches_sql(
        EXACT_JOBS[job_name](spark, input_dir), EXACT_JOBS[job_name], input_dir
    )


@parametrize_exact_jobs
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    check(spark, name, data_dir)


@parametrize_exact_jobs
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, odd_dir, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["prepare_accidents", "unknown_feed_categories", "stream_prepare_features"]
)
def test_matches_sql_with_category_mapping_too_large_to_inline(
    spark, odd_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(codes, "MAX_INLINE_VALUES", 3)
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["score_with_saved_tree", "score_with_saved_forest", "explain_forest_predictions"],
)
def test_matches_sql_with_model_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_ENTRIES", 0)
    check(spark, name, odd_dir)
