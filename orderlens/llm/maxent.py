"""A hashed maximum-entropy model with a class-factored softmax (Mikolov et al., 2011), run locally within a task.

The output space has ``n_classes**2`` slots, with P(slot) = P(class) * P(slot | class). The logits of each softmax are
the sum of a fixed bias and one weight row per feature, selected by feature hashing.
"""

import numpy as np

# Context lags for each feature: a bigram, a trigram, and two skip-bigrams with gaps of one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Use one table per feature and softmax so that rare trigrams don't collide with bigram weights.
N_TABLES = 2 * len(FEATURES)

_BATCH_TOKENS = 256
_CONTEXT_FACTOR = np.uint32(0x85EBCA6B)
_ROW_FACTOR = np.uint32(0x9E3779B1)


def unigram_biases(slot_counts: np.ndarray) -> np.ndarray:
    """Return biases that, with zero weights, make probabilities proportional to ``slot_counts`` (one row per class).

    The first output row is for the class softmax; the remaining rows are for the within-class softmaxes.
    """
    counts = np.vstack([slot_counts.sum(axis=1), slot_counts])
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log(probs, out=np.full(counts.shape, -np.inf), where=probs > 0).astype(
        np.float32
    )


def log_probabilities(
    weights: np.ndarray,
    biases: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
    learning_rate: float = 0.0,
) -> np.ndarray:
    """Return each slot's natural log probability given the preceding slots in its text, delimited by ``offsets``.

    With a nonzero learning rate, ``weights`` is updated in place after every mini-batch. A row used several times in a
    batch receives only one of its gradients, which keeps frequent features from overshooting.
    """
    n_classes = weights.shape[1]
    classes, within_class_indices = np.divmod(slots, n_classes)
    contexts = _context_hashes(slots, offsets)
    log_probs = np.zeros(len(slots))
    ones = np.ones(n_classes, np.float32)
    row_dtype = f"V{weights.strides[0]}"
    for level, (softmax_ids, targets) in enumerate(
        [(np.zeros_like(classes), classes), (classes + 1, within_class_indices)]
    ):
        rows = _rows(contexts, softmax_ids, level, len(weights) // N_TABLES)
        target_indices = np.arange(len(slots)) % _BATCH_TOKENS * n_classes + targets
        probs = np.empty(len(slots), np.float32)
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            active_weights = weights.take(rows[:, batch], axis=0)
            scores = biases.take(softmax_ids[batch], axis=0)
            for feature_weights in active_weights:
                scores += feature_weights
            normalizers = np.exp(scores, out=scores) @ ones
            probs[batch] = scores.take(target_indices[batch]) / normalizers
            if learning_rate:
                scores *= (-learning_rate / normalizers)[:, None]
                scores.ravel()[target_indices[batch]] += learning_rate
                active_weights += scores
                weights.view(row_dtype).put(
                    rows[:, batch], active_weights.view(row_dtype)
                )
        log_probs += np.log(probs, dtype=np.float64)
    return log_probs


def _context_hashes(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each token's context for every feature, zero-padding before the start of each text."""
    positions = np.arange(len(slots)) - np.repeat(offsets[:-1], np.diff(offsets))
    slot_ids = slots.astype(np.uint32) + 1
    contexts = np.zeros((len(FEATURES), len(slots)), np.uint32)
    for context, lags in zip(contexts, FEATURES, strict=True):
        for lag in lags:
            context += np.roll(slot_ids, lag) * (positions >= lag)
            context *= _CONTEXT_FACTOR
    return contexts


def _rows(
    contexts: np.ndarray, softmax_ids: np.ndarray, level: int, rows_per_table: int
) -> np.ndarray:
    table_indices = level * len(FEATURES) + np.arange(len(FEATURES))[:, None]
    hashes = (contexts + softmax_ids.astype(np.uint32)) * _ROW_FACTOR
    return table_indices * rows_per_table + (
        hashes >> (33 - rows_per_table.bit_length())
    )
