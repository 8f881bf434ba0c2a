"""Locality-sensitive hashing (LSH) for edit distance, with exact edit distance for verification.

The embedding is from Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (2016). A random walk emits the current symbol,
then advances or stays based on a random bit determined by the step and the symbol. Two walks that an
edit has misaligned tend to realign, so a small edit distance becomes a small Hamming distance, which
bit sampling turns into key collisions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

SAMPLINGS_PER_WALK = 16

# A walk advances every other step on average, and each 64-bit key packs eight sampled symbols.
_STEPS_PER_SYMBOL = 2
_SYMBOLS_PER_KEY = 8


def embed_windows(windows: np.ndarray, walks: range) -> np.ndarray:
    """Return the CGK embeddings of byte windows, with shape (step, walk, window).

    A walk that reaches the end of its window repeats the last byte.
    """
    num_windows, window_size = windows.shape
    steps = _STEPS_PER_SYMBOL * window_size
    random_bytes = (
        np.frombuffer(np.random.default_rng([walk, 0]).bytes(32 * steps), np.uint8)
        for walk in walks
    )
    advance_bits = np.hstack(
        [np.unpackbits(packed).reshape(steps, 256) for packed in random_bytes]
    )
    walk_offsets = 256 * np.arange(len(walks))[:, None]
    symbols = windows.ravel()
    position = np.tile(window_size * np.arange(num_windows), (len(walks), 1))
    last_position = position + window_size - 1
    embedding = np.empty((steps, len(walks), num_windows), np.uint8)
    for step in range(steps):
        embedding[step] = symbols.take(position)
        position += advance_bits[step].take(walk_offsets + embedding[step])
        np.minimum(position, last_position, out=position)
    return embedding


def lsh_keys(windows: np.ndarray, walks: range) -> np.ndarray:
    """Return bit-sampling LSH keys with shape (repetition, window), one repetition per walk and sampling."""
    embedding = embed_windows(windows, walks)
    keys = []
    for walk_idx, walk in enumerate(walks):
        rng = np.random.default_rng([walk, 1])
        sampled = embedding[
            rng.integers(len(embedding), size=(SAMPLINGS_PER_WALK, _SYMBOLS_PER_KEY)),
            walk_idx,
        ]
        packed = np.ascontiguousarray(sampled.transpose(0, 2, 1)).view(np.int64)[
            :, :, 0
        ]
        # Salt each repetition so that the keys of all repetitions can share one lookup table.
        keys.append(packed ^ rng.integers(1 << 63, size=(SAMPLINGS_PER_WALK, 1)))
    return np.vstack(keys)


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, end) of the first best match for `pattern` in `text`.

    Return None if no substring is within `max_edits`.
    """
    distances_by_end = _myers_edit_distances(pattern, text, anchored=False)
    distance = min(distances_by_end)
    if distance > max_edits:
        return None
    end = distances_by_end.index(distance)
    distances_by_len = _myers_edit_distances(
        pattern[::-1], text[:end][::-1][: len(pattern) + distance], anchored=True
    )
    return distance, end - distances_by_len.index(distance), end


def _myers_edit_distances(
    pattern: Sequence[int], text: Sequence[int], anchored: bool
) -> list[int]:
    """Return the minimum edit distance from `pattern` to a substring ending at each position of `text`.

    With `anchored`, the substring must be a prefix of `text`. Uses the bit-parallel algorithm of
    Myers (1999), which encodes a column of the dynamic programming table as integer bit vectors.
    """
    match_masks = defaultdict(int)
    for index, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # vp/vn and hp/hn mark positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp, vn, distances = full_mask, 0, [len(pattern)]
    for symbol in text:
        xv = match_masks[symbol] | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = (vn | ~(d0 | vp)) & full_mask, vp & d0
        distances.append(distances[-1] + (hp >> last_bit) - (hn >> last_bit))
        hp = hp << 1 | anchored
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return distances
