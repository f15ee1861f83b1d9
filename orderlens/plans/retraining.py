"""Retrain the risk model on updated data and promote the candidate only if it improves recall."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit

from orderlens.functions.orders import LABEL
from orderlens.models.tuning import tune_logistic
from orderlens.operators import evaluation
from orderlens.operators.features import FeatureLayout, featured_orders, with_label
from orderlens.operators.oversampling import TrainingSets
from orderlens.operators.ranking import top_n_per_group, with_row_ids
from orderlens.operators.sampling import N_FOLDS, with_folds
from orderlens.plans.scoring import OrderScorer
from orderlens.session import materialize
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table

HOLDOUT_SINCE = "2025-09-01"
# The status of an order whose outcome is not known yet.
OPEN_STATUS = "Open"
_ROWS_PER_TASK = 150_000
_PARTITIONS_PER_SALT = 16


def retrain_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_since: str = HOLDOUT_SINCE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Tune a candidate on the cleaned orders merged with the change feed, and evaluate it against the current model.

    New orders dated on or after ``holdout_since`` are held out from all fitting and returned with both models'
    probabilities and recalls. The current model is the active one in ``output_dir``, trained first if none exists.
    The candidate is always saved, and is promoted in the last step if its recall is strictly higher.
    """
    output = OutputFolder(spark, output_dir, "retraining")
    cleaned_orders = read_table(spark, data_dir, "cleaned_orders")
    if not OrderScorer.is_saved(output):
        OrderScorer.train(cleaned_orders, output)
    scorer = OrderScorer.load(output)
    layout = scorer.model.risk_features.layout
    train_df, holdout_df = _split_train_holdout(
        scorer, cleaned_orders, read_table(spark, data_dir, "order_feed"), holdout_since
    )

    tuning_result = tune_logistic(
        TrainingSets.of(
            _repartition_for_training(with_folds(train_df, n_folds), layout),
            layout,
            n_folds,
        )
    )
    models = {
        "current": scorer.model,
        "candidate": replace(scorer.model, classifier=tuning_result.model),
    }
    output.save("candidate_model", models["candidate"])
    probability_columns = (
        model.classifier.probability(layout).alias(name)
        for name, model in models.items()
    )
    scores = holdout_df.select("order_id", LABEL, *probability_columns)

    thresholds = evaluation.threshold_counts(
        scores.unpivot(LABEL, list(models), "model_name", "score")
    )
    reports = {
        "model_metrics": evaluation.compare_models(thresholds).drop("is_best"),
        "best_params": tuning_result.best(spark),
    }
    recalls = dict.fromkeys(models, 0.0)
    for row in output.publish_all(reports)["model_metrics"].collect():
        recalls[row.model_name] = row.tp / (row.tp + row.fn or 1)
    if is_promoted := recalls["candidate"] > recalls["current"]:
        models["candidate"].put_in_use(output)
    comparison_columns = {
        f"{name}_recall": lit(recall) for name, recall in recalls.items()
    }
    comparison_columns["is_promoted"] = lit(is_promoted)
    return scores.withColumnsRenamed(
        {name: f"{name}_probability" for name in models}
    ).withColumns(comparison_columns)


def _repartition_for_training(train_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Repartition to a multiple of the core count and sort so that rows in a block share most one-hot indicators.

    The cost of fitting a block is quadratic in the columns it uses. Salting splits up skewed category combinations.
    """
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    categorical_columns = list(layout.vocabulary.values)
    n_partitions = (
        max(math.ceil(train_df.count() / _ROWS_PER_TASK / n_cores), 1) * n_cores
    )
    salt = col("row_id") % math.ceil(n_partitions / _PARTITIONS_PER_SALT)
    repartitioned_df = train_df.repartition(
        n_partitions, "fold_no", *categorical_columns[1:], salt
    )
    return repartitioned_df.sortWithinPartitions(
        "fold_no", *reversed(categorical_columns), "row_id"
    )


def _split_train_holdout(
    scorer: OrderScorer, cleaned_orders: DataFrame, feed: DataFrame, holdout_since: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized training set, with content-based row IDs, and the holdout set, both with label and features."""
    risk_features = scorer.model.risk_features
    columns = [
        "order_id",
        LABEL,
        *risk_features.layout.numbers,
        *risk_features.layout.vocabulary.values,
    ]
    latest_events = top_n_per_group(
        feed.filter("order_id IS NOT NULL"),
        ["order_id"],
        [desc("sent_at"), desc("event_id")],
    )
    closed_orders = with_label(
        scorer.prepare(
            materialize(latest_events.filter(col("order_status") != OPEN_STATUS))
        )
    )
    # Both joins build a hash table from a narrow table with one row per order, which avoids sorting the wide rows.
    known_ids = (
        cleaned_orders.select("order_id", lit(True).alias("is_known"))
        .distinct()
        .hint("shuffle_hash")
    )
    is_held_out = isnull("is_known") & (
        col("order_date") >= lit(holdout_since).cast("timestamp_ntz")
    )
    valid_updates = (
        closed_orders.filter("is_scored")
        .join(known_ids, "order_id", "left")
        .select(*columns, is_held_out.alias("is_held_out"))
    )
    valid_updates = materialize(valid_updates)

    updated_ids = valid_updates.select("order_id").hint("shuffle_hash")
    unchanged_orders = (
        featured_orders(cleaned_orders, risk_features.threshold)
        .select(*columns)
        .join(updated_ids, "order_id", "left_anti")
    )
    train_df = unchanged_orders.union(
        valid_updates.filter("NOT is_held_out").select(*columns)
    )
    return with_row_ids(train_df), valid_updates.filter("is_held_out")
