"""Prepare labeled orders for training: holdout split, cross-validation folds and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.functions.orders import LABEL
from orderlens.models.tuning import LOGISTIC_GRID
from orderlens.operators.features import with_label
from orderlens.operators.neighbors import APPROXIMATE_SLACK
from orderlens.operators.oversampling import K_NEIGHBORS, Smote, TrainingSets
from orderlens.operators.sampling import with_folds, with_split
from orderlens.plans.training import prepare_full_training_set
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create a random 80/20 train/test split that preserves the class proportions of the full table."""
    return with_split(_read_labels(spark, data_dir), seed=seed).drop("fold_no")


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign rows to five folds of equal size and equal class proportions."""
    return with_folds(_read_labels(spark, data_dir), seed=seed)


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact nearest neighbors within the minority class on standardized features, up to the tuning grid's max k."""
    return _ranked_neighbors(
        _build_full_training_set(spark, data_dir),
        max(LOGISTIC_GRID["k_neighbors"]),
        slack=0.0,
    )


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per minority order, pruning cells that offer little improvement."""
    return _ranked_neighbors(
        _build_full_training_set(spark, data_dir), K_NEIGHBORS, APPROXIMATE_SLACK
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a training set balanced with SMOTE. Return the synthetic rows with their lineage."""
    training_sets = _build_full_training_set(spark, data_dir)
    synthetic_df = Smote().synthetic_rows(training_sets).drop("set_no", "k_neighbors")
    balanced_df = training_sets.matrix.drop("fold_no").unionByName(
        synthetic_df, allowMissingColumns=True
    )
    output = OutputFolder(spark, output_dir, "oversampling")
    output.save("feature_layout", training_sets.layout)
    return (
        output.publish("balanced_training_set", balanced_df)
        .filter("synthetic_no IS NOT NULL")
        .select(*synthetic_df.columns)
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_table(spark, data_dir, "cleaned_orders")).select(
        "row_id", LABEL
    )


def _build_full_training_set(spark: SparkSession, data_dir: str) -> TrainingSets:
    return prepare_full_training_set(read_table(spark, data_dir, "cleaned_orders"))[1]


def _ranked_neighbors(training_sets: TrainingSets, k: int, slack: float) -> DataFrame:
    neighbors_df = training_sets.minority_neighbors(k, standardize=True, slack=slack)
    return neighbors_df.selectExpr(
        "row_id", "posexplode(neighbors) AS (position, neighbor)"
    ).selectExpr(
        "row_id",
        "position + 1 AS neighbor_rank",
        "neighbor.id AS neighbor_row_id",
        "neighbor.distance AS squared_distance",
    )
