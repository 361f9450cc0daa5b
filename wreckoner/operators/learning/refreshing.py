"""Tune a candidate tree on the current reports and promote it if it outperforms the saved tree.

Output folder layout::

    merged                     the reports with the feed applied
    codes                      category codes of the stored reports, extended for unseen values
    candidate                  the tuned tree as an MLlib model, with its nodes and registry entry
    predictions, decision      both trees' predictions; their test metrics and the promotion result
    promoted/<model_id>        the nodes, codes and registry entry of every tree promoted here
    saved_models, tree_nodes   the input models plus all promoted models

If the input is unchanged, completed tables are reused and the candidate keeps its id, so a
repeated or resumed run promotes it at most once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from wreckoner.functions import scores
from wreckoner.functions.splits import TRAIN_TEST
from wreckoner.operators import feed
from wreckoner.operators.codes import (
    build_category_encoder,
    count_categories,
    rank_categories,
    add_unseen_categories,
)
from wreckoner.operators.learning.comparisons import union_tables
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.learning.tuning import run_grid_search
from wreckoner.operators.preparation import clean_reports, with_features
from wreckoner.operators.trees.catalog import get_latest_model
from wreckoner.operators.trees.scoring import Scorer, load_scorer
from wreckoner.plans.feature_sets import STANDARD_FEATURES
from wreckoner.plans.grids import Grid
from wreckoner.sources.model_files import build_registry_entry, save_model
from wreckoner.sources.run_folders import RunFolder
from wreckoner.sources.storage import exists, list_dir, write_table


def refresh_tree(
    reports: DataFrame,
    messages: DataFrame,
    models: DataFrame,
    nodes: DataFrame,
    grid: Grid,
    output_path: str,
) -> DataFrame:
    """Return old and new tree predictions for each usable current report, with a ``promoted`` flag.

    The new tree is promoted if its test F1 is strictly higher, or if there is no saved tree.
    """
    output = RunFolder.open(output_path, repr(grid), reports, messages, models, nodes)
    merged_df = output.table("merged", lambda: feed.merge(reports, messages))
    category_counts = add_unseen_categories(
        count_categories(reports), count_categories(merged_df)
    )
    codes = output.table("codes", lambda: rank_categories(category_counts))
    encoder = build_category_encoder(codes.drop("code"))
    cleaned_df = clean_reports(with_features(merged_df, encoder))
    examples = Examples(cleaned_df, merged_df.count(), encoder.n_levels(), TRAIN_TEST)

    entry = output.table(
        "candidate/entry", lambda: _tune_and_save(examples, grid, models, output)
    )
    new_nodes = output.spark.read.parquet(f"{output_path}/candidate/nodes")
    scorers = {
        "old": load_scorer(get_latest_model(models, "tree", "all"), nodes),
        "new": load_scorer(entry, new_nodes),
    }
    predictions = output.table(
        "predictions", lambda: _predict_old_and_new(examples, scorers)
    )
    is_promoted = (
        output.table("decision", lambda: _evaluate_promotion(predictions, scorers))
        .first()
        .promoted
    )
    if is_promoted:
        # Write the registry entry last, since its presence marks the promotion as complete.
        for name, table in {"nodes": new_nodes, "codes": codes, "entry": entry}.items():
            output.table(
                f"promoted/{scorers['new'].model.model_id}/{name}", lambda df=table: df
            )
    output.table("tree_nodes", lambda: _append_promoted_tables(nodes, "nodes", output))
    output.table(
        "saved_models", lambda: _append_promoted_tables(models, "entry", output)
    )
    return predictions.withColumn("promoted", lit(is_promoted))


def _tune_and_save(
    examples: Examples, grid: Grid, models: DataFrame, output: RunFolder
) -> DataFrame:
    """Run the grid search, save the best model and return its registry entry.

    The entry has an unused model id and sorts after all existing entries.
    """
    spark = output.spark
    path = f"{output.path}/candidate"
    registry_df = _append_promoted_tables(models, "entry", output)
    max_id, last_saved_at = registry_df.agg(
        F.max("model_id"), F.max("saved_at").cast("string")
    ).first()
    model_id = (
        max([max_id or 0, *map(int, list_dir(spark, f"{output.path}/promoted"))]) + 1
    )
    with examples.cached() as cached_examples:
        best_model = run_grid_search(
            cached_examples, STANDARD_FEATURES, grid
        ).fit_winner(cached_examples)
    write_table(
        save_model(spark, best_model, f"{path}/model", model_id), f"{path}/nodes"
    )
    entry = build_registry_entry(
        spark, f"{path}/model", model_id, "all", STANDARD_FEATURES
    )
    return entry.withColumn(
        "saved_at", greatest("saved_at", lit(last_saved_at).cast("timestamp_ntz"))
    )


def _predict_old_and_new(
    examples: Examples, scorers: dict[str, Scorer | None]
) -> DataFrame:
    df = examples.usable(STANDARD_FEATURES)
    for version, scorer in scorers.items():
        if scorer is None:
            df = df.withColumn(f"{version}_prediction", lit(None).cast("int"))
        else:
            df = scorer.predict(df, "id", f"{version}_prediction")
    return df.select("id", "split", "label", "old_prediction", "new_prediction")


def _evaluate_promotion(
    predictions: DataFrame, scorers: dict[str, Scorer | None]
) -> DataFrame:
    """Return one row with each tree's id, test F1 and test accuracy, plus the ``promoted`` flag."""
    matrices = (
        scores.confusion(prediction=f"{version}_prediction").alias(version)
        for version in scorers
    )
    decision_df = predictions.filter(col("split") == "test").agg(*matrices)
    for version, scorer in scorers.items():
        decision_df = decision_df.withColumns(
            {
                f"{version}_model_id": lit(scorer and scorer.model.model_id).cast(
                    "bigint"
                ),
                f"{version}_f1": scores.weighted_f1(version),
                f"{version}_accuracy": scores.accuracy(version),
            }
        )
    is_promoted = expr("old_model_id IS NULL OR (new_f1 > old_f1) IS TRUE")
    return decision_df.drop(*scorers).withColumn("promoted", is_promoted)


def _append_promoted_tables(
    df: DataFrame, table_name: str, output: RunFolder
) -> DataFrame:
    """Union ``df`` with the ``table_name`` table of each promoted tree not already in it."""
    promoted_dir = f"{output.path}/promoted"
    paths = [
        f"{promoted_dir}/{model_id}/{table_name}"
        for model_id in list_dir(output.spark, promoted_dir)
        if exists(output.spark, f"{promoted_dir}/{model_id}/entry/_SUCCESS")
    ]
    if not paths:
        return df
    promoted_df = output.spark.read.parquet(*paths)
    return union_tables(
        [df, promoted_df.join(df.select("model_id").distinct(), "model_id", "anti")]
    )
