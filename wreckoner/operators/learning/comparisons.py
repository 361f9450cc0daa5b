"""Compare the best grid search results across classifiers or feature sets."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wreckoner.functions.scores import baseline_f1
from wreckoner.functions.splits import TRAIN_VALIDATION_TEST
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tuning import (
    TEST_METRIC_COLUMNS,
    GridSearchResult,
    run_grid_searches,
    run_grid_search_with_validation,
)
from wreckoner.plans.feature_sets import FeatureSets, get_group_features
from wreckoner.plans.grids import Grid
from wreckoner.plans.studies import Ablation
from wreckoner.runtime import run_in_parallel


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_best_results(
    results: Mapping[str, GridSearchResult], name_col: str
) -> DataFrame:
    """Return the best row of each grid search, with the search name in ``name_col``."""
    return union_tables(
        result.winner.select(lit(name).alias(name_col), "*")
        for name, result in results.items()
    )


def run_ablation(examples: Examples, ablation: Ablation) -> DataFrame:
    """Run an ablation and return the best result for each ``feature_set``."""
    return select_best_results(
        run_grid_searches(examples, ablation.feature_sets, ablation.grid), "feature_set"
    )


def hold_out_states(
    examples: Examples, feature_sets: FeatureSets, grid: Grid
) -> DataFrame:
    """Return each feature set's best result with individual reports or whole states ``held_out``.

    The examples must include ``state``. Models are selected on the validation reports or states,
    so test data does not leak into model selection.
    """
    split_columns = {"reports": "id", "states": "state"}

    def evaluate_holdout(case: tuple[str, str]) -> DataFrame:
        held_out, name = case
        split_examples = replace(
            examples, shares=TRAIN_VALIDATION_TEST, split_by=split_columns[held_out]
        )
        results_df = run_grid_search_with_validation(
            split_examples, feature_sets[name], grid
        )
        return results_df.filter(col("best_model") == 1).select(
            lit(held_out).alias("held_out"),
            lit(name).alias("feature_set"),
            *grid.axes,
            *TEST_METRIC_COLUMNS,
            baseline_f1("confusion").alias("baseline_f1"),
        )

    cases = product(split_columns, feature_sets)
    return union_tables(
        run_in_parallel(
            examples.spark, evaluate_holdout, cases, at_most=len(split_columns)
        )
    )


def eliminate_groups(examples: Examples, groups: FeatureSets, grid: Grid) -> DataFrame:
    """Run backward elimination, repeatedly dropping the group whose removal maximizes test F1."""
    remaining, step_dfs = list(groups), []
    while len(remaining) > 1:
        retained = {
            omitted: [name for name in remaining if name != omitted]
            for omitted in remaining
        }
        feature_sets = {
            omitted: get_group_features(names, groups)
            for omitted, names in retained.items()
        }
        results = run_grid_searches(examples, feature_sets, grid)
        dropped = max(
            remaining, key=lambda name: results[name].winner.first().testing_f1 or 0
        )
        step_dfs += [
            result.winner.select(
                lit(len(groups) - len(remaining) + 1).alias("round_no"),
                lit(omitted).alias("omitted_group"),
                lit(retained[omitted]).alias("kept_groups"),
                *TEST_METRIC_COLUMNS,
                lit(omitted == dropped).alias("dropped"),
            )
            for omitted, result in results.items()
        ]
        remaining = retained[dropped]
    return union_tables(step_dfs)
