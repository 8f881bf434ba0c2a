"""Exchange clustering: reassign each word to the class that maximizes the class bigram likelihood.

Based on Kneser and Ney, "Improved Clustering Techniques for Class-Based Statistical Language Modelling"
(1993). The most frequent (core) words, whose moves affect each other, are reassigned sequentially using
their bigram counts. All other units are then reassigned in parallel on the executors. All counts are
computed over the full corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordmill.llm.counting import collect_counts, count_cells
from recordmill.llm.lexicon import LOOKUP_BYTES, Lexicon, tokenize

# The end token has its own class. Non-core units stay in UNASSIGNED_CLASS until they are reassigned.
END_CLASS = 0
UNASSIGNED_CLASS = 1

_MAX_SWEEPS = 20
_UNITS_PER_BLOCK = 256


def cluster_words(
    texts_df: DataFrame, lexicon: Lexicon, num_classes: int, core_words: int
) -> np.ndarray:
    """Return the class id of every unit in the lexicon."""
    core_size = min(core_words + 1, len(lexicon.tokens))

    def bigram_indices(batch: pa.RecordBatch) -> np.ndarray:
        units = np.minimum(lexicon.units(tokenize(batch["text"])[0]), core_size)
        return np.roll(units, 1) * (core_size + 1) + units

    bigrams = collect_counts(
        texts_df, bigram_indices, (core_size + 1, core_size + 1), LOOKUP_BYTES
    )
    round_robin_classes = (
        UNASSIGNED_CLASS + 1 + np.arange(core_size - 1) % (num_classes - 2)
    )
    initial_classes = np.concatenate(
        [[END_CLASS], round_robin_classes, [UNASSIGNED_CLASS]]
    )
    core_classes, transitions = run_exchange_clustering(
        bigrams, initial_classes, num_classes, movable=range(1, core_size)
    )
    classes = core_classes[np.minimum(np.arange(lexicon.num_units), core_size)]

    assignments = _run_distributed_exchange(
        texts_df, lexicon, classes, core_size, transitions
    ).toArrow()
    classes[assignments["unit"].to_numpy()] = assignments["word_class"].to_numpy()
    return classes


def run_exchange_clustering(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int, movable: range
) -> tuple[np.ndarray, np.ndarray]:
    """Move each movable word to its best class until convergence. Return the classes and their bigram counts."""
    classes = classes.copy()
    transitions = np.zeros((num_classes, num_classes))
    for word, counts in enumerate(bigrams):
        transitions[classes[word]] += np.bincount(classes, counts, num_classes)
    for _ in range(_MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in movable:
            old_class = classes[word]
            self_count = bigrams[word, word]
            next_counts, prev_counts = (
                np.bincount(classes, weights, num_classes)
                for weights in (bigrams[word], bigrams[:, word])
            )
            next_counts[old_class] -= self_count
            prev_counts[old_class] -= self_count
            frequency = next_counts.sum() + self_count
            class_counts = transitions.sum(axis=1)
            class_counts[old_class] -= frequency
            _update_transitions(
                transitions, old_class, -next_counts, -prev_counts, -self_count
            )

            gains = _bigram_gains(
                transitions, next_counts, prev_counts, self_count
            ) - 2 * (_xlogx(class_counts + frequency) - _xlogx(class_counts))
            gains[END_CLASS] = -np.inf
            classes[word] = (
                gains.argmax()
                if gains.max() > gains[old_class] + 1e-6 * frequency
                else old_class
            )
            _update_transitions(
                transitions, classes[word], next_counts, prev_counts, self_count
            )
        if (classes == previous_classes).all():
            break
    return classes, transitions


def _bigram_gains(
    transitions: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: int,
) -> np.ndarray:
    """Return, for each class, the increase in the sum of n log n over all class bigrams if the word is added to it."""
    baseline = _xlogx(transitions)
    diagonal = transitions.diagonal()
    row_gains = _xlogx(transitions + next_counts) - baseline
    column_gains = _xlogx(transitions + prev_counts[:, None]) - baseline
    off_diagonal = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
    )
    return (
        off_diagonal
        + _xlogx(diagonal + next_counts + prev_counts + self_count)
        - _xlogx(diagonal)
    )


def _update_transitions(
    transitions: np.ndarray,
    word_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: int,
) -> None:
    transitions[word_class] += next_counts
    transitions[:, word_class] += prev_counts
    transitions[word_class, word_class] += self_count


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _run_distributed_exchange(
    texts_df: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    core_size: int,
    transitions: np.ndarray,
) -> DataFrame:
    """Return (unit, word_class) for non-core units, based on the classes of their left and right neighbors.

    Each unit is rare relative to its class, so gains use a first-order approximation in which moves are independent.
    """
    num_classes, classes = len(transitions), classes.astype(np.int16)
    num_features = 2 * num_classes
    class_counts = transitions.sum(axis=1) + 1
    expected_counts = np.outer(class_counts, class_counts) / class_counts.sum()
    smoothed_pmi = np.log(0.9 * transitions / expected_counts + 0.1)
    gain_per_neighbor = np.vstack([smoothed_pmi, smoothed_pmi.T])[:, UNASSIGNED_CLASS:]

    def neighbor_indices(batch: pa.RecordBatch) -> np.ndarray:
        units = lexicon.units(tokenize(batch["text"])[0])
        non_core_idx = np.flatnonzero(units >= core_size)
        prev_classes = classes[units[non_core_idx - 1]]
        next_classes = classes[units[non_core_idx + 1]]
        return np.concatenate(
            [
                units[non_core_idx] * num_features + prev_classes,
                units[non_core_idx] * num_features + num_classes + next_classes,
            ]
        )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, indices, counts in zip(*batch.columns):
                neighbor_counts = np.zeros((_UNITS_PER_BLOCK, num_features))
                neighbor_counts.flat[indices.values.to_numpy()] = (
                    counts.values.to_numpy()
                )
                observed_rows = np.flatnonzero(neighbor_counts.any(axis=1))
                best_classes = UNASSIGNED_CLASS + (
                    neighbor_counts[observed_rows] @ gain_per_neighbor
                ).argmax(axis=1)
                yield pa.record_batch(
                    {
                        "unit": block.as_py() * _UNITS_PER_BLOCK + observed_rows,
                        "word_class": best_classes,
                    }
                )

    blocks_df = count_cells(
        texts_df, neighbor_indices, _UNITS_PER_BLOCK * num_features, LOOKUP_BYTES
    )
    return blocks_df.mapInArrow(assign_classes, "unit bigint, word_class bigint")
