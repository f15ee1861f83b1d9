"""Mix corpus sources to target weights by systematic sampling, using only Spark SQL.

Expected copy counts are cumulatively summed within each source and shifted by one random offset. A document is sampled
once for every integer its interval crosses, so its copy count is the expected value rounded up or down. Because
documents are ordered by size, each source deviates from its target by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    rint,
    struct,
    when,
)

from orderlens.functions.columns import literal_array
from orderlens.functions.draws import DEFAULT_SEED, seeded_hash
from orderlens.llm.runs import Runs
from orderlens.operators.joins import join_small_lookup
from orderlens.operators.ranking import with_row_number
from orderlens.session import materialize

# Store expected copy counts as fixed-point integers so that their sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 2**24
_WORD = r"[^\x20\x09-\x0D]+"
_SOURCE_WEIGHTS_SCHEMA = "array<struct<origin: struct<source: string>, weight: double>>"


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that assigns each document a copy count. Sizes are word counts, split on ASCII whitespace."""

    docs: DataFrame
    sources: DataFrame
    outline: DataFrame
    runs: Runs
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = DEFAULT_SEED,
    ) -> "Mixture":
        """Allocate ``budget`` times the corpus word count across the ``source`` values by weight.

        ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence assigned round-robin
        to sources in code point order. Null is a separate source and sorts last. Targets are capped at ``max_epochs``
        times the source size; the excess is redistributed by weight to the other sources, up to their own caps.

        Text that is null or has no words is never sampled. Duplicate rows are treated as separate documents. The result
        is deterministic for the given rows and seed, regardless of row order or partitioning.
        """
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
            raise ValueError(
                "Give weights and a budget that are not negative, and at least one epoch."
            )
        doc_sizes_df = materialize(_measure(docs).drop("row"))
        source_sizes_df = doc_sizes_df.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        numbered_df = with_row_number(
            source_sizes_df, [], [asc_nulls_last("origin.source")], "number"
        )
        sources_df = _with_targets(
            materialize(_with_weights(numbered_df, weights)), budget, max_epochs
        )
        sampling_df = materialize(
            _with_sampling_columns(doc_sizes_df, sources_df, seed)
        )
        return cls(
            docs, sources_df, sampling_df, Runs.fit(sampling_df, ["expected"]), seed
        )

    def targets(self) -> DataFrame:
        """Return ``source``, ``weight``, ``source_size`` and ``target`` for each source."""
        return self.sources.select("origin.source", "weight", "source_size", "target")

    def counts(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` without a text rescan."""
        return self._draw(self.outline).select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated according to its copy count."""
        sampled_df = self._draw(
            _with_sampling_columns(_measure(self.docs), self.sources, self.seed)
        )
        return sampled_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    def _draw(self, df: DataFrame) -> DataFrame:
        start = (
            col("expected_before")
            + pmod(seeded_hash(self.seed, "offset", "origin"), _FIXED_POINT_SCALE)
        ) % _FIXED_POINT_SCALE
        return self.runs.accumulate(df).withColumn(
            "copies", floor((start + col("expected")) / _FIXED_POINT_SCALE).cast("int")
        )


def _measure(docs: DataFrame) -> DataFrame:
    """Count each document's words and wrap its source in a struct to use as a null-safe join key."""
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
    source_key = struct(col("source").cast("string").alias("source"))
    return docs.select(
        struct("*").alias("row"),
        "doc_id",
        source_key.alias("origin"),
        word_count.alias("size"),
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            {"origin": {"source": source}, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        lookup_df = sources_df.sparkSession.range(1, numPartitions=1).select(
            inline(literal_array(weight_rows, _SOURCE_WEIGHTS_SCHEMA))
        )
        return sources_df.join(broadcast(lookup_df), "origin", "left").fillna(
            {"weight": 0.0}
        )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return sources_df.withColumn(
        "weight", get(literal_array(list(weights), "array<double>"), weight_idx)
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts by water-filling: redistribute the excess of capped sources to uncapped ones."""
    weight = col("weight")
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        agg_exprs = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources_df.agg(*agg_exprs).first()
        next_words_per_weight = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_sampling_columns(
    df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    expected_copies = when(
        col("size") > 0, rint(col("target") / col("source_size") * _FIXED_POINT_SCALE)
    ).otherwise(0)
    sort_key = array("number", "size", seeded_hash(seed, "order", "doc_id"))
    return join_small_lookup(df, sources_df, "origin").withColumns(
        {"expected": expected_copies.cast("bigint"), "key": sort_key}
    )
