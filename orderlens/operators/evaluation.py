"""Classifier metrics computed from a DataFrame of ``model_name``, ``score`` and ``is_fraud``.

Accuracy is intentionally omitted: the classes are imbalanced, so a model that never predicts a positive would score
well. Rows without a score or a valid label are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from orderlens.functions.columns import alias_columns, literal_array, double, stack
from orderlens.functions.numbers import number, proportion
from orderlens.functions.orders import LABEL
from orderlens.operators.ranking import running_totals
from orderlens.session import materialize

DECISION_THRESHOLD = 0.5
# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

_CLASS_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}
# Summarizing each class's scores with this many quantiles keeps the approximate AUC within 0.0007 of the exact value.
_SKETCH_POINTS, _SKETCH_ACCURACY = 2_000, 10_000


def predicted_class(score_col: str) -> Column:
    """Return 1 if the score is strictly above the decision threshold, 0 if not, and null if it is missing."""
    return (number(score_col) > DECISION_THRESHOLD).cast("int")


def has_score_and_label() -> Column:
    """Return whether a row has both a score and a valid binary label."""
    return number("score").isNotNull() & col(LABEL).isin(0, 1)


def confusion_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    label = col(LABEL)
    prediction = predicted_class("score")
    return {
        name: count_if((label == actual) & (prediction == predicted))
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }


def with_class_metrics(counts: DataFrame, digits: int | None = None) -> DataFrame:
    """Add positive-class precision, recall and F1 to confusion matrix counts. Undefined metrics default to 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    metrics = {
        "precision_score": proportion(tp, tp + fp, digits),
        "recall_score": proportion(tp, tp + fn, digits),
        "f1_score": proportion(2 * tp, 2 * tp + fp + fn, digits),
    }
    return counts.withColumns(
        {name: zeroifnull(metric) for name, metric in metrics.items()}
    )


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return (
        scores.filter(has_score_and_label())
        .groupBy("model_name")
        .agg(*alias_columns(confusion_aggregates()))
    )


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Unpivot confusion matrix counts into four rows per model, one per (actual, predicted) pair."""
    cells = [(*classes, col(name)) for name, classes in CONFUSION_CELLS.items()]
    return counts.select("model_name", stack(cells, "actual, predicted, n_rows"))


def threshold_counts(scores: DataFrame) -> DataFrame:
    """Compute class counts per model and distinct score, the input for all curves and exact metrics.

    ``positives`` and ``negatives`` count rows with exactly that score, ``tp`` and ``fp`` count rows at or above it, and
    ``point_no`` ranks the scores in descending order. Ties are aggregated before the shuffle, and a model's rows do not
    have to fit in a single task.
    """
    counts = (
        scores.filter(has_score_and_label())
        .groupBy("model_name", "score")
        .agg(*alias_columns(_CLASS_COUNTS))
    )
    increments = {"point_no": lit(1), "tp": "positives", "fp": "negatives"}
    return running_totals(counts, ["model_name"], [desc("score")], increments)


def roc_points(thresholds: DataFrame) -> DataFrame:
    """Compute true and false positive rates at every threshold. A rate is null if its class has no rows."""
    rates = {"tpr": proportion("tp", "tp_total"), "fpr": proportion("fp", "fp_total")}
    return _with_origin_point(thresholds).select(
        "model_name", "point_no", "threshold", "tp", "fp", *alias_columns(rates)
    )


def precision_recall_points(thresholds: DataFrame) -> DataFrame:
    """Compute precision and recall at every threshold. Precision is 1 when there are no predicted positives."""
    n_flagged = col("tp") + col("fp")
    metrics = {
        "n_flagged": n_flagged,
        "precision_score": coalesce(proportion("tp", n_flagged), lit(1.0)),
        "recall_score": zeroifnull(proportion("tp", "tp_total")),
    }
    return _with_origin_point(thresholds).select(
        "model_name", "point_no", "threshold", *alias_columns(metrics)
    )


def exact_auc(thresholds: DataFrame) -> DataFrame:
    """Compute ROC-AUC per model: the fraction of correctly ranked positive-negative pairs, with ties counting half."""
    aggregates = {
        "n_positive": "sum(positives)",
        "n_negative": "sum(negatives)",
        "n_distinct_scores": "count(*)",
        "roc_auc": _auc(),
    }
    return thresholds.groupBy("model_name").agg(*alias_columns(aggregates))


def estimated_auc(scores: DataFrame) -> DataFrame:
    """Approximate ROC-AUC in a single scan, shuffling only one quantile sketch per model and class.

    The sketch bounds rank error, so the error doesn't grow when scores are tied or concentrated in a narrow range.
    """
    probabilities = [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)]
    quantiles = percentile_approx(
        "score", literal_array(probabilities, "array<double>"), _SKETCH_ACCURACY
    )
    by_class = scores.filter(has_score_and_label()).groupBy("model_name", LABEL)
    points = by_class.agg(
        count("*").alias("n_rows"), explode(quantiles).alias("score")
    ).repartition("model_name")

    class_sizes = {
        "n_positive": f"max(n_rows * {LABEL})",
        "n_negative": f"max(n_rows * (1 - {LABEL}))",
    }
    counts = points.groupBy("model_name", "score").agg(
        *alias_columns(_CLASS_COUNTS | class_sizes)
    )
    score_desc_window = Window.partitionBy("model_name").orderBy(desc("score"))
    thresholds = counts.withColumn("tp", F.sum("positives").over(score_desc_window))
    aggregates = {
        "n_positive": "max(n_positive)",
        "n_negative": "max(n_negative)",
        "approx_auc": _auc(),
    }
    return thresholds.groupBy("model_name").agg(*alias_columns(aggregates))


def compare_models(thresholds: DataFrame, digits: int = 3) -> DataFrame:
    """Return confusion matrix counts and metrics per model. Mark the best model by recall, breaking ties by name."""
    prediction = predicted_class("score")
    counts = {
        name: F.sum(
            when(
                prediction == predicted, col("positives" if actual else "negatives")
            ).otherwise(0)
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    aggregates = {
        "n_rows": "sum(positives + negatives)",
        **counts,
        "_auc": _auc(digits),
    }
    metrics = materialize(
        with_class_metrics(
            thresholds.groupBy("model_name").agg(*alias_columns(aggregates)), digits
        )
    )
    best_model = metrics.selectExpr(
        "min(struct(-recall_score, model_name)).model_name"
    ).scalar()
    return metrics.withColumns(
        {"roc_auc": col("_auc"), "is_best": col("model_name") == best_model}
    ).drop("_auc")


def _auc(digits: int | None = None) -> Column:
    """Build the AUC aggregate from doubled pair counts. Uses decimals, as bigint overflows at a few billion rows."""
    doubled_u_statistic = expr(
        "sum(CAST(negatives AS DECIMAL(18)) * CAST(2 * tp - positives AS DECIMAL(18)))"
    )
    return proportion(
        doubled_u_statistic.cast("double"),
        expr("2D * sum(positives) * sum(negatives)"),
        digits,
    )


def _with_origin_point(thresholds: DataFrame) -> DataFrame:
    """Prepend point 0, which has no predicted positives, to each model's thresholds."""
    zero = lit(0).cast("bigint")
    origin = when(col("point_no") == 1, zero), double(None), zero, zero
    point = [col(name) for name in ("point_no", "score", "tp", "fp")]
    stacked = stack([origin, point], "point_no, threshold, tp, fp")
    return thresholds.select("model_name", "tp_total", "fp_total", stacked).filter(
        "point_no IS NOT NULL"
    )
