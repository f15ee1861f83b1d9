"""Perplexity scoring with a language model trained on the corpus itself.

The most frequent tokens each get a dedicated slot in a maximum-entropy model. Other tokens share slots by suffix and
split each slot's probability by count, so probabilities sum to 1 over the vocabulary. Training runs one epoch split
into a few rounds: each task takes gradient steps on its own partition, and the updates are averaged through a shuffle.

The full vocabulary stays in a DataFrame. Only a bounded number of frequent tokens is broadcast; the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
)

from orderlens.functions.draws import DEFAULT_SEED, seeded_hash
from orderlens.llm import maxent
from orderlens.llm.arrays import to_list_array, to_struct_array
from orderlens.llm.text import NON_SPACE, Words, text_blocks, make_text_udf
from orderlens.session import materialize, repartition_if_needed

# A token is a word hash with its lowest byte replaced by a hash of the word's two-byte suffix.
_N_ENDINGS = 256
_END_OF_TEXT = 0
_TOKENS_PER_COUNT = 2**22
_ROWS_PER_CHUNK, _MAX_SUMMANDS = 1024, 512


class Vocabulary(NamedTuple):
    """The frequent tokens with their counts and slots, plus the total smoothed count of each slot."""

    tokens: pd.Index
    counts: np.ndarray
    slots: np.ndarray
    ending_slots: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index among the frequent tokens (-1 if absent) and its slot."""
        indices = self.tokens.get_indexer(tokens)
        slots = self.ending_slots[tokens & (_N_ENDINGS - 1)]
        is_frequent = indices >= 0
        slots[is_frequent] = self.slots[indices[is_frequent]]
        return indices, slots


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Text is split on ASCII whitespace, ASCII-lowercased and terminated by an end-of-text token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 32,
        table_bits: int = 13,
        n_rounds: int = 4,
        learning_rate: float = 0.25,
        max_frequent: int = 2**19,
    ) -> "LanguageModel":
        """Train on the ``text`` column. Null text is treated as empty, and duplicate rows are all counted.

        The model has ``n_classes**2`` slots and ``2**table_bits`` weight rows per feature and softmax. The learning
        rate decays each round. At most ``max_frequent`` tokens are collected and broadcast. Counts are exact, but
        the weights depend on the input partitioning. For empty input, all suffix buckets are equally likely.
        """
        if n_classes**2 < _N_ENDINGS:
            raise ValueError(
                f"{n_classes} classes leave no slot for each of the {_N_ENDINGS} endings."
            )
        texts_df = repartition_if_needed(docs.select("text"))
        partial_counts_df = texts_df.mapInArrow(_count_tokens, "token bigint, n bigint")
        counts_df = materialize(
            partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
        )
        vocabulary, n_tokens, n_distinct = _summarize_counts(
            counts_df, n_classes, max_frequent
        )

        # Coalesce each round's shard so that, across all rounds, weights are exchanged about once per input partition.
        n_partitions = texts_df.rdd.getNumPartitions()
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        weights = np.zeros((maxent.N_TABLES << table_bits, n_classes), np.float32)
        for round_idx in range(n_rounds):
            shard_df = texts_df.where(
                pmod(seeded_hash(DEFAULT_SEED, "round", "text"), n_rounds) == round_idx
            )
            coalesced_df = shard_df.coalesce(max(n_cores, n_partitions // n_rounds))
            weights += _mean_weight_update(
                coalesced_df,
                vocabulary,
                weights,
                learning_rate * (1 - round_idx / n_rounds),
            )
        return cls(counts_df, n_tokens, n_distinct, vocabulary, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities for each row.

        ``score`` comes from the model and determines ``perplexity``. ``unigram_score`` comes from a baseline that gives
        each token the probability (count + 1) / (training tokens + distinct tokens + 1). Null or empty text has only
        the end-of-text token. Duplicate rows are scored separately.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.vocabulary), self.weights)
        )

        def score_slots(texts: list[bytes]) -> pa.Array:
            vocabulary = Vocabulary(*broadcast_model.value[0])
            weights = broadcast_model.value[1]
            tokens, offsets = _tokenize(texts)
            vocab_indices, slots = vocabulary.look_up(tokens)
            log_probs = maxent.log_probabilities(
                weights, maxent.unigram_biases(vocabulary.masses), slots, offsets
            )
            log_shares = log_probs / math.log(10) - np.log10(
                np.maximum(vocabulary.masses, 1)
            ).take(slots)
            rare_positions = np.flatnonzero(vocab_indices < 0)
            counts = np.zeros(len(tokens))
            counts[vocab_indices >= 0] = vocabulary.counts[
                vocab_indices[vocab_indices >= 0]
            ]
            return to_struct_array(
                n_tokens=np.diff(offsets),
                log_shares=np.add.reduceat(log_shares, offsets[:-1]),
                log_counts=np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                rare=to_list_array(
                    np.searchsorted(offsets, rare_positions, side="right") - 1,
                    tokens[rare_positions],
                    len(texts),
                ),
            )

        score_udf = make_text_udf(
            score_slots,
            "n_tokens bigint, log_shares double, log_counts double, rare array<bigint>",
        )
        scored_df = repartition_if_needed(docs.select("doc_id", "text")).select(
            "doc_id", score_udf("text").alias("part")
        )
        # Materialize the nondeterministic row IDs before using them as a join key.
        scored_df = materialize(
            scored_df.select(
                "doc_id", "part.*", monotonically_increasing_id().alias("row")
            )
        )
        rare_tokens_df = scored_df.select("row", explode("rare").alias("token")).join(
            self.counts, "token"
        )
        rare_stats_df = rare_tokens_df.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
        )

        n_tokens = col("n_tokens")
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        score = log_counts + col("log_shares")
        return (
            scored_df.withColumn("n_frequent", n_tokens - size("rare"))
            .join(rare_stats_df, "row", "left")
            .select(
                "doc_id",
                n_tokens,
                (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
                (
                    log_counts
                    - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
                ).alias("unigram_score"),
                score.alias("score"),
                F.pow(10.0, -score / n_tokens).alias("perplexity"),
            )
        )


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all tokens and the offsets that delimit each text."""
    words = Words.split(texts, NON_SPACE)
    data = np.frombuffer(words.data, np.uint8)
    ends = words.ends
    suffix_hashes = data[ends - 1] + data[ends - 2] * np.uint8(37) * (
        ends - words.starts > 1
    )
    tokens = (words.hashes() >> 8 << 8 | suffix_hashes).view(np.int64)
    return np.insert(tokens, words.bounds[1:], _END_OF_TEXT), words.bounds + np.arange(
        len(words.bounds)
    )


def _token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _tokenize(block) for batch in batches for block in text_blocks(batch["text"])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(blocks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(blocks), return_counts=True)), ["token", "n"]
        )

    pending = []
    for tokens, _ in _token_blocks(batches):
        pending.append(tokens)
        if sum(map(len, pending)) >= _TOKENS_PER_COUNT:
            yield aggregate_counts(pending)
            pending = []
    if pending:
        yield aggregate_counts(pending)


def _summarize_counts(
    counts_df: DataFrame, n_classes: int, max_frequent: int
) -> tuple[Vocabulary, int, int]:
    """Compute the vocabulary and the total and distinct token counts using a frequency histogram."""
    frequency_bin = floor(8 * log2("n")).alias("band")
    suffix_bucket = pmod("token", lit(_N_ENDINGS)).alias("ending")
    histogram = counts_df.groupBy(frequency_bin, suffix_bucket).agg(
        count("*").alias("n_distinct"), F.sum("n").alias("n_tokens")
    )
    histogram = histogram.toArrow().to_pandas()
    cumulative_distinct = histogram.groupby("band").n_distinct.sum()[::-1].cumsum()
    top_tokens = counts_df.where(
        frequency_bin.isin(
            cumulative_distinct.index[cumulative_distinct <= max_frequent].tolist()
        )
    ).toArrow()
    top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
    tokens = top_tokens["token"].to_numpy()
    frequencies = top_tokens["n"].to_numpy()

    # Apply add-one smoothing, reserving one extra count per suffix bucket for unseen tokens.
    slot_counts = np.zeros(n_classes**2)
    slots = tokens % _N_ENDINGS
    slot_counts[:_N_ENDINGS] = 1 + np.bincount(
        histogram.ending, histogram.n_tokens + histogram.n_distinct, _N_ENDINGS
    )
    dedicated_indices = np.arange(min(len(slot_counts) - _N_ENDINGS, len(tokens)))
    np.subtract.at(
        slot_counts, slots[dedicated_indices], frequencies[dedicated_indices] + 1
    )
    slots[dedicated_indices], slot_counts[_N_ENDINGS + dedicated_indices] = (
        _N_ENDINGS + dedicated_indices,
        frequencies[dedicated_indices] + 1,
    )

    # Group slots of similar frequency into classes.
    order = np.argsort(-slot_counts, kind="stable")
    ranks = np.argsort(order)
    counts_by_class = slot_counts[order].reshape(n_classes, n_classes)
    vocabulary = Vocabulary(
        pd.Index(tokens), frequencies, ranks[slots], ranks[:_N_ENDINGS], counts_by_class
    )
    return vocabulary, int(histogram.n_tokens.sum()), int(histogram.n_distinct.sum())


def _mean_weight_update(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train a copy of the weights per task and return each row's delta, averaged over the tasks that updated it."""
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(
        (tuple(vocabulary), weights)
    )
    chunk_shape = min(_ROWS_PER_CHUNK, len(weights)), weights.shape[1]

    def pack_chunk(
        chunk_id: int, task_id: int, mean: np.ndarray, n_tasks: np.ndarray
    ) -> pa.RecordBatch:
        packed = {
            "mean": [mean.astype(np.float16).tobytes()],
            "n_tasks": [n_tasks.astype(np.int32).tobytes()],
        }
        return pa.record_batch({"chunk": [chunk_id], "task": [task_id], **packed})

    def unpack_chunks(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(
            len(column), chunk_shape[0], -1
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = Vocabulary(*broadcast_model.value[0])
        initial_weights = broadcast_model.value[1]
        biases = maxent.unigram_biases(local_vocabulary.masses)
        local_weights = initial_weights.copy()
        for tokens, offsets in _token_blocks(batches):
            maxent.log_probabilities(
                local_weights,
                biases,
                local_vocabulary.look_up(tokens)[1],
                offsets,
                learning_rate,
            )
        for chunk_id, delta in enumerate(
            (local_weights - initial_weights).reshape(-1, *chunk_shape)
        ):
            if delta.any():
                yield pack_chunk(
                    chunk_id, TaskContext.get().partitionId(), delta, delta.any(axis=1)
                )

    def average_updates(partials: pa.Table) -> pa.Table:
        partials = partials.sort_by("task")
        means = unpack_chunks(partials["mean"], np.float16)
        n_tasks = unpack_chunks(partials["n_tasks"], np.int32)
        total_tasks = n_tasks.sum(axis=0)
        mean = sum(
            partial_mean * n for partial_mean, n in zip(means, n_tasks, strict=True)
        ) / np.maximum(total_tasks, 1)
        return pa.table(
            pack_chunk(
                partials["chunk"][0].as_py(),
                partials["task"][0].as_py() // _MAX_SUMMANDS,
                mean,
                total_tasks,
            )
        )

    schema = "chunk bigint, task bigint, mean binary, n_tasks binary"
    updates_df = texts_df.mapInArrow(train_partition, schema)
    for _ in range(
        math.ceil(math.log(texts_df.rdd.getNumPartitions() + 1, _MAX_SUMMANDS))
    ):
        task_groups_df = updates_df.withColumn(
            "team", expr(f"task DIV {_MAX_SUMMANDS}")
        )
        updates_df = task_groups_df.groupBy("chunk", "team").applyInArrow(
            average_updates, schema
        )
    updates = updates_df.toArrow()
    delta = np.zeros_like(weights).reshape(-1, *chunk_shape)
    broadcast_model.unpersist()
    if len(updates):
        delta[updates["chunk"].to_numpy()] = unpack_chunks(updates["mean"], np.float16)
    return delta.reshape(weights.shape)
