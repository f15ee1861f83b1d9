"""Evaluation metrics for the deployed models, computed from logged scores and the labels available so far."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import evaluation
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, treating scores above 0.5 as positive predictions."""
    return evaluation.confusion_cells(
        evaluation.confusion_counts(read_table(spark, data_dir, "risk_scores"))
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish precision, recall, F1 and ROC-AUC for each model, flagging the one with the highest recall."""
    metrics = evaluation.compare_models(_load_threshold_counts(spark, data_dir)).drop(
        *evaluation.CONFUSION_CELLS
    )
    return OutputFolder(spark, output_dir, "evaluation").publish(
        "model_metrics", metrics
    )


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC-AUC: the probability that it scores a positive order above a negative one."""
    return evaluation.exact_auc(_load_threshold_counts(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.002, without sorting the scores."""
    return evaluation.estimated_auc(read_table(spark, data_dir, "risk_scores"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's true and false positive rates at every threshold."""
    return evaluation.roc_points(_load_threshold_counts(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall at every threshold."""
    return evaluation.precision_recall_points(_load_threshold_counts(spark, data_dir))


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_counts(read_table(spark, data_dir, "risk_scores"))
