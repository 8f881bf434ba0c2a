"""A byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over the bytes of each chunk
and max-pooled, a hidden layer maps the pooled values to chunk features, and the features are averaged
across chunks to predict one probability per text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from recordmill.llm.arrays import enumerate_runs, lengths_to_offsets, sum_runs
from recordmill.llm.texts import utf8_bytes

CHUNK_BYTES = 256
CHUNK_STRIDE = 224
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks, returning one row of bytes per chunk and each text's row offset.

    The last chunk of a text is aligned to the end of that text.
    """
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_idx, chunk_idx = enumerate_runs(chunk_counts)
    starts = offsets[text_idx] + np.minimum(
        chunk_idx * CHUNK_STRIDE, last_starts[text_idx]
    )
    chunks = sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING_BYTE
    return chunks, lengths_to_offsets(chunk_counts)


def predict_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    chunks, offsets = chunk_texts(texts)
    starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
    pooled = np.vstack(
        [
            _convolve(network, chunks[start : start + _CHUNKS_PER_BATCH]).max(axis=0)
            for start in starts
        ]
    )
    features = (
        sum_runs(_hidden_activations(network, pooled.astype(np.float64)), offsets)
        / np.diff(offsets)[:, None]
    )
    return _sigmoid(features @ network.output + network.output_bias)


def compute_gradients(
    network: Network, chunks: np.ndarray, labels: np.ndarray
) -> Network:
    """Return the gradients of the mean cross-entropy loss. Each labelled text must have the same number of chunks."""
    chunks_per_text = len(chunks) // len(labels)
    feature_maps = _convolve(network, chunks)
    max_idx = feature_maps.argmax(axis=0)
    pooled = feature_maps.max(axis=0)
    hidden = _hidden_activations(network, pooled)
    features = hidden.reshape(len(labels), chunks_per_text, -1).mean(axis=1)

    d_logit = (
        _sigmoid(features @ network.output + network.output_bias) - labels
    ) / len(labels)
    d_hidden = np.outer(
        np.repeat(d_logit / chunks_per_text, chunks_per_text), network.output
    ) * (1 - hidden**2)
    d_pooled = d_hidden @ network.hidden.T
    d_filters = np.zeros(network.filters.shape)
    for tap in range(FILTER_WIDTH):
        np.add.at(
            d_filters[tap],
            (np.take_along_axis(chunks, max_idx + tap, axis=1), np.arange(FILTERS)),
            d_pooled,
        )
    d_output = features.T @ d_logit
    d_output_bias = d_logit.sum(keepdims=True)
    return Network(
        d_filters, pooled.T @ d_hidden, d_hidden.sum(axis=0), d_output, d_output_bias
    )


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Network:
    """Train the network with Adam, sampling a mini-batch of texts and random chunks of each at every step.

    With no training data, the returned network predicts 0.5 for every text.
    """
    rng = np.random.default_rng(seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    initial_weights = (
        rng.normal(0, 0.1, (FILTER_WIDTH, 256, FILTERS)),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([prior / (1 - prior)]),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    if not len(labels):
        return network
    chunks, offsets = chunk_texts(texts)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        text_idx = np.repeat(batch_idx, _CHUNKS_PER_TEXT)
        grads = compute_gradients(
            network,
            chunks[rng.integers(offsets[text_idx], offsets[text_idx + 1])],
            labels[batch_idx],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-5)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return feature maps with shape (position, chunk, filter). Bytes are one-hot, so each filter tap is a lookup."""
    columns = chunks.T.astype(np.intp, order="C")
    num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
    feature_maps = network.filters[0].take(columns[:num_positions], axis=0)
    for tap in range(1, FILTER_WIDTH):
        feature_maps += network.filters[tap].take(
            columns[tap : tap + num_positions], axis=0
        )
    return feature_maps


def _hidden_activations(network: Network, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
