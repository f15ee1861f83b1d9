"""Training job: tune two classifiers for returned or cancelled orders on recall and evaluate them on a holdout set."""

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.functions.orders import LABEL
from orderlens.models import tuning
from orderlens.models.forest import MAX_TRAINING_ROWS, Forest
from orderlens.models.logistic import LogisticModel, fit_logistic
from orderlens.operators import evaluation
from orderlens.operators.features import (
    FeatureLayout,
    RiskFeatures,
    featured_orders,
    with_label,
)
from orderlens.operators.oversampling import ALL_ROWS, TrainingSets
from orderlens.operators.profile import label_balance
from orderlens.operators.sampling import N_FOLDS, TEST, TRAIN, with_split
from orderlens.session import (
    run_concurrently,
    materialize,
    create_local_df,
    repartition_if_needed,
)
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.schemas import PREPARED_ORDER_SCHEMA
from orderlens.sources.tables import read_with_row_ids, read_table, table_path

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
TOP_FEATURES = 10

Classifier = LogisticModel | Forest

logger = logging.getLogger(__name__)


class Holdout(NamedTuple):
    """A train/test split: all featurized orders with their ``split_name``, and the training-only ``sets`` to fit on."""

    orders: DataFrame
    features: RiskFeatures
    sets: TrainingSets

    @classmethod
    def of(
        cls, cleaned_df: DataFrame, n_folds: int = 0, seed: int = DEFAULT_SEED
    ) -> "Holdout":
        """Hold out the test rows before any scaling or resampling, and split the rest into ``n_folds`` folds."""
        features, split_df = run_concurrently(
            cleaned_df.sparkSession,
            lambda: RiskFeatures.fit(cleaned_df),
            lambda: with_split(
                with_label(cleaned_df), n_folds=max(n_folds, 1), seed=seed
            ),
        )
        orders_df = featured_orders(split_df, features.threshold)
        train_df = repartition_if_needed(
            orders_df.filter(col("split_name") == TRAIN), cleaned_df
        )
        training_sets = TrainingSets.of(train_df, features.layout, n_folds)
        return cls(orders_df.drop("n_class_test", "fold_no"), features, training_sets)

    def scores(self, model: Classifier) -> DataFrame:
        """Return the probability and predicted class for every order."""
        scored_df = model.score(
            repartition_if_needed(self.orders), self.features.layout
        )
        scored_df = scored_df.select("row_id", LABEL, "split_name", "probability")
        return scored_df.withColumn(
            "predicted", evaluation.predicted_class("probability")
        )

    def test_thresholds(self, models: Mapping[str, Classifier]) -> DataFrame:
        """Score the test set with each model and materialize the resulting ``threshold_counts``."""
        test_df = self.orders.filter(col("split_name") == TEST)
        score_dfs = (
            model.score(test_df, self.features.layout).select(
                lit(name), "probability", LABEL
            )
            for name, model in models.items()
        )
        scores_df = reduce(lambda left, right: left.union(right), score_dfs).toDF(
            "model_name", "score", LABEL
        )
        return materialize(evaluation.threshold_counts(scores_df))


def prepare_full_training_set(
    cleaned_df: DataFrame,
) -> tuple[RiskFeatures, TrainingSets]:
    """Return the fitted features and a single training set of all cleaned orders, with no test split."""
    features = RiskFeatures.fit(cleaned_df)
    return features, TrainingSets.of(
        featured_orders(repartition_if_needed(cleaned_df), features.threshold),
        features.layout,
    )


def run_training(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    save: bool = True,
    seed: int = DEFAULT_SEED,
    logistic_grid: tuning.Grid = tuning.LOGISTIC_GRID,
    forest_grid: tuning.Grid = tuning.FOREST_GRID,
    neighbor_slack: float = 0.0,
    n_folds: int = N_FOLDS,
    max_training_rows: int | None = tuning.MAX_TUNING_ROWS,
) -> dict[str, DataFrame]:
    """Tune, refit and evaluate both classifiers on the cleaned orders at ``input_path``; return the tables by name.

    Rerunning into the same directory overwrites every output. A ``neighbor_slack`` above 0 makes oversampling use
    approximate neighbor search. The forest trains on a stratified sample of ``max_training_rows`` training rows, or on
    all of them if ``None``. Logistic regression always trains on all of them, and evaluation is never sampled.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    holdout = Holdout.of(
        read_with_row_ids(spark, input_path, PREPARED_ORDER_SCHEMA), n_folds, seed
    )
    n_train = int(holdout.sets.class_sizes[ALL_ROWS].sum())
    logger.info(
        "Tuning on %d training rows with %d features.", n_train, holdout.sets.width
    )
    logistic, forest = run_concurrently(
        spark,
        lambda: tuning.tune_logistic(holdout.sets, logistic_grid, seed, neighbor_slack),
        lambda: tuning.tune_forest(
            holdout.sets, forest_grid, seed, neighbor_slack, max_training_rows
        ),
    )
    thresholds_df, importances_df = run_concurrently(
        spark,
        lambda: holdout.test_thresholds(
            {LOGISTIC: logistic.model, FOREST: forest.model}
        ),
        lambda: _ranked_importances(spark, forest.model, holdout.features.layout),
    )
    test_metrics_df = evaluation.compare_models(thresholds_df)
    tables = {
        "featured_orders": holdout.orders.drop("split_name"),
        "class_balance": label_balance(holdout.orders),
        "model_metrics": _model_metrics(
            test_metrics_df, {LOGISTIC: logistic, FOREST: forest}, n_train
        ),
        "logistic_best_params": logistic.best(spark),
        "forest_best_params": forest.best(spark),
        "feature_importance": importances_df,
        "confusion_matrix": evaluation.confusion_cells(test_metrics_df),
        "roc_curve": evaluation.roc_points(thresholds_df),
        "precision_recall_curve": evaluation.precision_recall_points(thresholds_df),
    }
    if not save:
        return tables
    out = OutputFolder(spark, output_dir, "training")
    save_models(out, holdout.features, logistic.model, forest.model)
    return out.publish_all(tables)


def save_models(out: OutputFolder, features: RiskFeatures, *models: Classifier) -> None:
    """Save fitted classifiers together with the features they expect."""
    out.save("risk_features", features)
    for model in models:
        if isinstance(model, LogisticModel):
            out.save("logistic_model", model)
        else:
            model.save(out.spark, out.path("forest"))


def score_with_saved(
    out: OutputFolder, model_name: str, cleaned_df: DataFrame
) -> DataFrame:
    """Add a ``probability`` column to cleaned orders using a model saved by ``save_models``."""
    if model_name == LOGISTIC:
        model = out.load("logistic_model", LogisticModel)
    elif model_name == FOREST:
        model = Forest.load(out.spark, out.path("forest"))
    else:
        raise ValueError(
            f"The models are {LOGISTIC!r} and {FOREST!r}, not {model_name!r}."
        )
    features = out.load("risk_features", RiskFeatures)
    return model.score(featured_orders(cleaned_df, features.threshold), features.layout)


def train_fraud_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training job on the cleaned orders and return each model's parameters and test metrics."""
    return run_training(spark, table_path(data_dir, "cleaned_orders"), output_dir)[
        "model_metrics"
    ]


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in log odds per standard deviation of each feature, fitted on all orders without resampling."""
    features, training_sets = prepare_full_training_set(
        read_table(spark, data_dir, "cleaned_orders")
    )
    training_sets.require_both_classes()
    [model] = fit_logistic(training_sets, training_sets.real_rows())
    stddevs = (training_sets.moments[ALL_ROWS].variance ** 0.5).tolist()
    rows = [
        *zip(
            features.layout.names, model.means, stddevs, model.coefficients, strict=True
        )
    ]
    rows.append(("(intercept)", None, None, model.intercept))
    schema = "feature string, feature_mean double, feature_std double, coefficient double, objective double"
    return create_local_df(spark, [(*row, model.objective) for row in rows], schema)


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with an untuned logistic regression fitted on the training split only."""
    holdout = Holdout.of(read_table(spark, data_dir, "cleaned_orders"))
    return holdout.scores(tuning.untuned_logistic(holdout.sets))


def forest_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score every order with an untuned forest fitted on at most ``max_training_rows`` rows of the training split."""
    holdout = Holdout.of(read_table(spark, data_dir, "cleaned_orders"))
    return holdout.scores(tuning.untuned_forest(holdout.sets, max_training_rows))


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank features by their share of the untuned forest's impurity decrease."""
    holdout = Holdout.of(read_table(spark, data_dir, "cleaned_orders"))
    ranked_df = _ranked_importances(
        spark,
        tuning.untuned_forest(holdout.sets, max_training_rows),
        holdout.features.layout,
    )
    return OutputFolder(spark, output_dir, "importance").publish(
        "feature_importance", ranked_df
    )


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cross-validated recall of 12 logistic candidates; refit and save the best with its parameters."""
    holdout = Holdout.of(read_table(spark, data_dir, "cleaned_orders"), N_FOLDS)
    out = OutputFolder(spark, output_dir, "tuning")
    return _publish_best_model(
        out,
        "logistic_best_params",
        tuning.tune_logistic(holdout.sets),
        holdout.features,
    )


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int | None = tuning.MAX_TUNING_ROWS,
) -> DataFrame:
    """Return the cross-validated recall of 24 forest candidates; refit and save the best with its parameters."""
    holdout = Holdout.of(read_table(spark, data_dir, "cleaned_orders"), N_FOLDS)
    tuned = tuning.tune_forest(holdout.sets, max_training_rows=max_training_rows)
    return _publish_best_model(
        OutputFolder(spark, output_dir, "tuning"),
        "forest_best_params",
        tuned,
        holdout.features,
    )


def _publish_best_model(
    out: OutputFolder, table_name: str, tuned: tuning.Tuned, features: RiskFeatures
) -> DataFrame:
    save_models(out, features, tuned.model)
    out.publish(table_name, tuned.best(out.spark))
    return tuned.results(out.spark)


def _ranked_importances(
    spark: SparkSession, forest: Forest, layout: FeatureLayout
) -> DataFrame:
    ranked = sorted(
        zip(layout.names, forest.importances().tolist(), strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )
    rows = [
        (name, importance, rank, rank <= TOP_FEATURES)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, importance double, importance_rank int, is_top_ten boolean",
    )


def _model_metrics(
    test_metrics_df: DataFrame, tuning_results: Mapping[str, tuning.Tuned], n_train: int
) -> DataFrame:
    rows = [
        (
            name,
            ", ".join(f"{key}={value}" for key, value in result.best_params.items()),
            result.best_cv_recall,
            n_train,
        )
        for name, result in tuning_results.items()
    ]
    schema = (
        "model_name string, best_params string, best_cv_recall double, n_train bigint"
    )
    best_params_df = broadcast(
        create_local_df(test_metrics_df.sparkSession, rows, schema)
    )
    return best_params_df.join(
        test_metrics_df.withColumnRenamed("n_rows", "n_test"), "model_name"
    )
