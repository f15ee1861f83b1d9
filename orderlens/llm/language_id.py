"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-gram counts are pre-aggregated per partition, so only counts are shuffled. The fitted log-probability matrix is
broadcast; its size depends on the number of languages, not on the corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_position, col, struct

from orderlens.functions.columns import string_array
from orderlens.llm.arrays import lengths_to_offsets, slice_by_size, to_struct_array
from orderlens.llm.text import text_blocks, make_text_udf
from orderlens.session import repartition_if_needed

UNDETERMINED = "und"
MAX_MATRIX_CELLS = 2**25

_CHUNK_CHARS = 2**16
_LETTER = regex.compile(r"\p{L}")
# Map non-letter ASCII characters to zero. All-zero n-grams hash to bucket 0, which has zero weight.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 0 for byte in range(256)
)
# Odd multipliers that mix an n-gram's characters, and then its length, into a 32-bit hash.
_CHARACTER_FACTOR = 0x9E3779B1
_ORDER_FACTOR = 0x85EBCA6B


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier; ``log_probabilities`` has one row per hash bucket and one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_order: int = 4, bits: int = 17, smoothing: float = 0.1
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, hashing n-grams of order 1 to ``max_order`` into ``2**bits`` buckets.

        Rows with a null ``lang`` are skipped, null text is treated as empty, and duplicate rows are all counted.
        Raises ``ValueError`` if the matrix would exceed ``MAX_MATRIX_CELLS`` (256 languages at the default size).
        """
        labeled_df = docs.select("lang", "text").filter("lang IS NOT NULL")
        max_languages = MAX_MATRIX_CELLS >> bits
        doc_counts = dict(
            sorted(labeled_df.groupBy("lang").count().take(max_languages + 1))
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"There are more than {max_languages} languages; use fewer than {bits} bits."
            )
        languages = list(doc_counts)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(languages), 2**bits), np.int64)
            for batch in batches:
                labels = batch["label"].to_numpy()
                for label in np.unique(labels):
                    for block in text_blocks(batch["text"].filter(labels == label)):
                        for _, _, buckets in _ngram_rows(
                            _normalize_texts(block), max_order, bits
                        ):
                            np.add.at(totals[label], buckets.ravel(), 1)
            cells = np.flatnonzero(totals)
            yield pa.record_batch({"cell": cells, "n": totals.ravel()[cells]})

        indexed_df = labeled_df.select(
            (array_position(string_array(languages), col("lang")) - 1).alias("label"),
            "text",
        )
        cell_counts = (
            repartition_if_needed(indexed_df)
            .mapInArrow(count_ngrams, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.full((len(languages), 2**bits), smoothing)
        counts.ravel()[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()

        log_probabilities = np.zeros((2**bits, len(languages)), np.float32)
        log_probabilities[1:] = np.log(
            counts[:, 1:] / counts[:, 1:].sum(axis=1, keepdims=True)
        ).T
        return cls(
            languages, np.log(list(doc_counts.values())), log_probabilities, max_order
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each row.

        Predictions use only the text. Ties go to the language that sorts first. Text that is null or has no letters
        gets ``und`` with a score of 0, as does every text if the model has no languages.
        """
        prediction = self._guesser(docs.sparkSession)("text").alias("guess")
        return (
            repartition_if_needed(docs.select("doc_id", "text"))
            .select("doc_id", prediction)
            .select("doc_id", "guess.*")
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        allowed_languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows classified as one of ``allowed_languages`` (default: any) with at least ``min_score``."""
        prediction = self._guesser(docs.sparkSession)("text").alias("guess")
        is_allowed = array_contains(
            string_array(
                self.languages if allowed_languages is None else allowed_languages
            ),
            col("guess.lang_pred"),
        )
        predictions_df = repartition_if_needed(docs).select(
            struct("*").alias("row"), prediction
        )
        return predictions_df.filter(
            is_allowed & (col("guess.score") >= min_score)
        ).select("row.*")

    def _guesser(self, spark: SparkSession) -> Callable[[str], Column]:
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)
        language_codes = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors
        max_order = self.max_order

        def predict_block(block: list[bytes]) -> pa.Array | list:
            if not len(log_priors):
                return [(UNDETERMINED, 0.0)] * len(block)
            texts = _normalize_texts(block)
            # Every n-gram order covers the same characters, so divide by max_order to avoid overcounting evidence.
            scores = (
                log_priors
                + _log_likelihoods(texts, broadcast_log_probs.value, max_order)
                / max_order
            )
            confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.array([_LETTER.search(text) is not None for text in texts])
            predicted_labels = np.where(
                has_letter, scores.argmax(axis=1), len(log_priors)
            )
            return to_struct_array(
                lang_pred=language_codes.take(predicted_labels),
                score=confidence * has_letter,
            )

        return make_text_udf(predict_block, "lang_pred string, score double")


def _normalize_texts(block: list[bytes]) -> list[str]:
    return [
        text.translate(_LETTERS_ONLY).decode(errors="replace").lower() for text in block
    ]


def _log_likelihoods(
    texts: list[str], log_probs: np.ndarray, max_order: int
) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts by the log-probability matrix."""
    totals = np.zeros((len(texts), log_probs.shape[1]))
    for text_indices, starts, buckets in _ngram_rows(
        texts, max_order, len(log_probs).bit_length() - 1
    ):
        char_scores = log_probs.take(buckets[0], axis=0)
        for order_buckets in buckets[1:]:
            char_scores += log_probs.take(order_buckets, axis=0)
        np.add.at(
            totals, text_indices, np.add.reduceat(char_scores, starts, dtype=np.float64)
        )
    return totals


def _ngram_rows(
    texts: list[str], max_order: int, bits: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield batches of sparse rows as (text indices, row start offsets, hash buckets per n-gram order).

    Long texts span several rows. Each is prefixed with its preceding context, so no n-gram is lost or counted twice.
    """
    overlap = max_order - 1
    text_indices = []
    chunks = []
    for text_idx, text in enumerate(texts):
        padded = "\0" * overlap + text + "\0"
        for start in range(0, len(text) + 1, _CHUNK_CHARS):
            text_indices.append(text_idx)
            chunks.append(padded[start : start + overlap + _CHUNK_CHARS])
    lengths = [len(chunk) for chunk in chunks]
    for batch_slice in slice_by_size(lengths, _CHUNK_CHARS):
        code_points = np.frombuffer(
            "".join(chunks[batch_slice]).encode("utf-32-le"), np.uint32
        )
        starts = lengths_to_offsets(lengths[batch_slice])[:-1]
        rolling_hash = np.zeros_like(code_points)
        buckets = np.empty((max_order, len(code_points)), np.intp)
        for order in range(max_order):
            rolling_hash = (np.roll(rolling_hash, 1) + code_points) * np.uint32(
                _CHARACTER_FACTOR
            )
            buckets[order] = rolling_hash * np.uint32(
                pow(_ORDER_FACTOR, order, 2**32)
            ) >> (32 - bits)
        buckets[:, (starts[:, None] + np.arange(overlap)).ravel()] = 0
        yield text_indices[batch_slice], starts, buckets
