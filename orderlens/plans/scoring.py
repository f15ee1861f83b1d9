"""Score unprocessed orders with a saved model. All fitted values come from training, none from the new orders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when

from orderlens.functions.columns import alias_columns
from orderlens.functions.numbers import number
from orderlens.functions.orders import AMOUNT_COLUMNS
from orderlens.models.logistic import LogisticModel
from orderlens.models.tuning import untuned_logistic
from orderlens.operators import features
from orderlens.operators.evaluation import predicted_class
from orderlens.operators.features import RiskFeatures
from orderlens.operators.joins import prefilter_by_keys
from orderlens.operators.outliers import winsorize
from orderlens.plans.training import prepare_full_training_set
from orderlens.session import run_concurrently
from orderlens.sources import files
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import read_table

SCORE_COLUMNS = ("is_scored", "probability", "predicted")

# Orders that training would have quarantined are not scored, since they are outside the training distribution.
_IS_SCORABLE = """coalesce(order_date IS NOT NULL AND quantity >= 0 AND unit_price >= 0 AND total_price >= 0
                           AND items_in_cart > 0 AND items_in_cart >= quantity, false)"""


@dataclass(frozen=True)
class RiskModel:
    """The linear classifier and the part of its preprocessing state that is bounded in size."""

    caps: dict[str, list[float]]
    risk_features: RiskFeatures
    classifier: LogisticModel

    def put_in_use(self, output: OutputFolder) -> None:
        """Save as the next version. The latest complete file is active, so an interrupted write affects no earlier model."""
        output.save(
            f"risk_models/{max(_list_model_versions(output), default=0) + 1}", self
        )


@dataclass(frozen=True)
class OrderScorer:
    """A risk model and per-customer order counts, which stay in a DataFrame because they grow with the customer base."""

    model: RiskModel
    customer_counts: DataFrame

    @staticmethod
    def train(cleaned_orders: DataFrame, output: OutputFolder) -> None:
        """Fit on all cleaned orders and save. The model file is written last, so it also marks the counts as complete."""
        ranges = {name: array(F.min(name), F.max(name)) for name in AMOUNT_COLUMNS}
        caps, (risk_features, training_sets), _ = run_concurrently(
            output.spark,
            lambda: cleaned_orders.agg(*alias_columns(ranges)).first().asDict(),
            lambda: prepare_full_training_set(cleaned_orders),
            lambda: output.publish(
                "customer_order_counts", features.customer_order_counts(cleaned_orders)
            ),
        )
        RiskModel(caps, risk_features, untuned_logistic(training_sets)).put_in_use(
            output
        )

    @staticmethod
    def is_saved(output: OutputFolder) -> bool:
        return output.has_saved(_get_current_model_name(output))

    @classmethod
    def load(cls, output: OutputFolder) -> "OrderScorer":
        return cls(
            output.load(_get_current_model_name(output), RiskModel),
            output.read("customer_order_counts"),
        )

    def narrowed_to(self, batch: DataFrame) -> "OrderScorer":
        """Return a scorer prefiltered to a small batch's customers, to avoid shuffling all other customers' counts."""
        return replace(
            self,
            customer_counts=prefilter_by_keys(
                self.customer_counts, batch.select("customer_id")
            ),
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        """Add the model's features and ``is_scored``. Each order's features are independent of the other input rows."""
        typed_orders = orders.withColumns(
            {name: number(name) for name in AMOUNT_COLUMNS}
        )
        flagged_orders = features.with_checkout_features(
            typed_orders.withColumn("is_scored", expr(_IS_SCORABLE))
        )
        capped_orders = winsorize(
            features.with_customer_frequency(flagged_orders, self.customer_counts),
            self.model.caps,
        )
        return features.with_risk_features(
            capped_orders, self.model.risk_features.threshold
        )

    def score(self, orders: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Score the orders and return ``passthrough_columns`` plus ``SCORE_COLUMNS``."""
        probability = when(
            col("is_scored"),
            self.model.classifier.probability(self.model.risk_features.layout),
        )
        scored_orders = self.prepare(orders).withColumn("probability", probability)
        return scored_orders.withColumn(
            "predicted", predicted_class("probability")
        ).select(*passthrough_columns, *SCORE_COLUMNS)


def score_new_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the cleaned orders, save and reload the model, and publish one score per feed event."""
    output = OutputFolder(spark, output_dir, "scoring")
    OrderScorer.train(read_table(spark, data_dir, "cleaned_orders"), output)
    scores = OrderScorer.load(output).score(
        read_table(spark, data_dir, "order_feed"), ["event_id", "order_id"]
    )
    # Deduplicate after scoring: duplicates get the same score, and narrow rows are cheaper to shuffle than full events.
    return output.publish("order_scores", scores.distinct())


def _list_model_versions(output: OutputFolder) -> list[int]:
    model_paths = files.glob_paths(output.spark, output.path("risk_models/[0-9]*.json"))
    return sorted(
        (int(path.rpartition("/")[2].removesuffix(".json")) for path in model_paths),
        reverse=True,
    )


def _get_current_model_name(output: OutputFolder) -> str:
    """Return the name of the latest fully written model, falling back to version 1 if there is none."""
    return next(
        filter(
            output.has_saved,
            (f"risk_models/{version}" for version in _list_model_versions(output)),
        ),
        "risk_models/1",
    )
