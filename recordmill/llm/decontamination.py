"""Benchmark decontamination by edit distance: CGK embeddings, bit-sampling LSH and exact verification.

Benchmark items are grouped by size, and a sliding window of each size runs over every document. A
window and an item form a candidate pair when their keys collide in any LSH repetition, and the number
of repetitions is calibrated to reach the target recall. Candidates are verified by exact edit distance.

Embedding every window would cost thousands of steps per character, so a q-gram filter runs first.
Since k edits destroy at most k * q of a window's q-grams, windows with too few benchmark q-grams cannot
match any item and are skipped with no loss of recall. The search does not shuffle documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, struct, xxhash64

from recordmill.functions.expressions import total
from recordmill.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_windows,
    enumerate_runs,
)
from recordmill.llm.cgk import find_closest_passage, lsh_keys
from recordmill.llm.corpus import row_identity
from recordmill.llm.texts import normalize_texts, apply_text_udf, pieces, sanitize_text
from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import broadcast_if_small
from recordmill.scratch import materialize

# Unicode categories used for comparison: letters, marks and numbers.
_COMPARED_CATEGORIES = "LMN"
# Window sizes grow by 25%, so a window covers at least 80% of its item.
_WINDOW_SIZES = sorted({round(1.25**power) for power in range(29)})
_GRAM_SIZES = (12, 8, 6, 4, 3, 2, 1)
_WALKS_PER_BATCH = 16
_MAX_WALKS = 2048
_WINDOWS_PER_BATCH = 2048
_SEARCHED_BYTES = 64 << 20
_CALIBRATION_TRIALS = 400
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings. A passage matches an item if it is within `edit_rate` edits per item character.

    Exact copies are always found, and copies at the edit limit are found with about `target_recall`.
    Items shorter than `min_characters` are ignored because they can occur by chance.
    """

    edit_rate: float = 0.05
    target_recall: float = 0.95
    min_characters: int = 24

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.25
            and 0 <= self.target_recall < 1
            and self.min_characters >= 1
        ):
            raise ValueError(
                "The edit rate must be 0 to 0.25, the recall below 1, and the least size positive"
            )

    def edits(self, item: np.ndarray) -> int:
        return int(self.edit_rate * len(item))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return (doc_id, item_id, distance, start, end) for each `benchmark` item found in each row of `docs`.

    Text is case-folded, and each run of punctuation and whitespace collapses to one space. Each item
    is reported with the closest passage found, as code point offsets into the original text. An edited
    copy that overlaps another match may be missed. To bound memory, the benchmark (item_id, text) is
    processed one block of about `block_bytes` at a time, with one scan of the documents per block.

    Null or empty texts and items never match. Duplicate documents are each reported, but duplicate
    benchmark rows are deduplicated. Items with identical text are all reported, and null ids are
    preserved. Other columns are ignored, and either table may be empty.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(total(octet_length("text") + 16)).first()[0] // block_bytes + 1
    )

    def find_block_leaks(block: int) -> DataFrame:
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        index = _BenchmarkIndex.build(
            table.sort_by([("item_id", "ascending"), ("text", "ascending")]), tolerance
        )
        matches_df = docs.select(
            "doc_id",
            apply_text_udf(
                index.search, _MATCHES_SCHEMA, "text", _SEARCHED_BYTES
            ).alias("matches"),
        )
        return materialize(matches_df.select("doc_id", inline("matches")))

    return union_by_name(map(find_block_leaks, range(num_blocks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks`. Other rows, including duplicates, are returned unchanged."""
    keyed_df = docs.select(
        row_identity().alias("doc_id"), "text", struct("*").alias("row")
    )
    contaminated_keys = broadcast_if_small(
        find_leaks(keyed_df, benchmark, tolerance).select("doc_id").distinct()
    )
    return keyed_df.join(contaminated_keys, "doc_id", "left_anti").select("row.*")


@dataclass(frozen=True)
class _SizeClass:
    """Benchmark `windows` of one size, with each one's item and offset, and the `walks` needed for the target recall."""

    windows: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    max_edits: int
    walks: int

    @property
    def size(self) -> int:
        return self.windows.shape[1]

    @property
    def gram_size(self) -> int:
        return next(
            size
            for size in _GRAM_SIZES
            if 6 * self._surviving(size, self.max_edits) >= self.size
        )

    @property
    def attempts(self) -> list[tuple[int, range]]:
        """The (edits, walks) search passes, in order.

        The first pass finds all exact copies with a single walk, so later passes can skip the windows around them.
        """
        return [
            (0, range(1)),
            *((self.max_edits, walks) for walks in _walk_batches(self.walks)),
        ]

    def _surviving(self, gram_size: int, edits: int) -> int:
        return self.size - gram_size + 1 - edits * gram_size

    def possible_starts(self, gram_hits: np.ndarray, edits: int) -> np.ndarray:
        """Return the start of each window with enough benchmark q-grams, given their sorted positions `gram_hits`."""
        last_hits = gram_hits[self._surviving(self.gram_size, edits) - 1 :]
        first_hits = gram_hits[: len(last_hits)]
        min_starts = np.maximum(
            last_hits - (self.size + edits - self.gram_size),
            np.append(0, first_hits + 1)[:-1],
        )
        run_idx, offset = enumerate_runs(np.maximum(first_hits - min_starts + 1, 0))
        return min_starts[run_idx] + offset

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray, walks: range
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, item index, offset in item) for each text window that shares a key with a benchmark window."""
        for batch_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = starts[batch_offset : batch_offset + _WINDOWS_PER_BATCH]
            all_keys = lsh_keys(
                np.vstack(
                    [sliding_window_view(symbols, self.size)[batch], self.windows]
                ),
                walks,
            )
            probe_keys = all_keys[:, : len(batch)].ravel()
            index_keys = all_keys[:, len(batch) :].ravel()
            order = np.argsort(index_keys)
            index_keys = index_keys[order]
            window_ids = order % len(self.windows)
            low = np.searchsorted(index_keys, probe_keys)
            hits = np.flatnonzero(index_keys.take(low, mode="clip") == probe_keys)
            hit_idx, offset = enumerate_runs(
                np.searchsorted(index_keys, probe_keys[hits], side="right") - low[hits]
            )
            pairs = zip(
                batch[hits[hit_idx] % len(batch)].tolist(),
                window_ids[low[hits[hit_idx]] + offset].tolist(),
            )
            yield from (
                (start, int(self.items[idx]), int(self.offsets[idx]))
                for start, idx in sorted(set(pairs))
            )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark block: its normalized `items`, and their windows grouped by size."""

    item_ids: list[int | None]
    items: list[np.ndarray]
    classes: list[_SizeClass]
    tolerance: MatchTolerance

    @classmethod
    def build(cls, table: pa.Table, tolerance: MatchTolerance) -> _BenchmarkIndex:
        codes, bounds, _ = normalize_texts(
            table["text"].to_pylist(), _COMPARED_CATEGORIES
        )
        items = [codes[start + 1 : stop - 1] for start, stop in zip(bounds, bounds[1:])]
        by_size = defaultdict(list)
        for item_idx, item in enumerate(items):
            if len(item) >= tolerance.min_characters:
                # Split items longer than the largest window. By the pigeonhole principle, at least one
                # part has no more than its share of the edits.
                num_parts = -(-len(item) // _WINDOW_SIZES[-1])
                size = max(
                    size for size in _WINDOW_SIZES if size <= len(item) // num_parts
                )
                edits = tolerance.edits(item) // num_parts
                by_size[size] += [
                    (item_idx, part * (len(item) // num_parts), edits)
                    for part in range(num_parts)
                ]
        classes = []
        for size, members in sorted(by_size.items()):
            windows = np.array(
                [items[item_idx][offset:][:size] for item_idx, offset, _ in members]
            ).astype(np.uint8)
            item_indices, offsets, edits = np.array(members).T
            num_walks = walks_for_recall(windows, edits, tolerance.target_recall)
            classes.append(
                _SizeClass(windows, item_indices, offsets, int(edits.max()), num_walks)
            )
        return cls(table["item_id"].to_pylist(), items, classes, tolerance)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text.

        The few texts that pass the q-gram filter are gathered first, so their windows can be embedded together.
        """
        candidate_rows = np.concatenate(
            [piece.start + self._suspects(texts[piece]) for piece in pieces(texts)]
        )
        candidate_texts = texts.take(candidate_rows)
        best_matches = [{} for _ in range(len(texts))]
        for piece in pieces(candidate_texts):
            codes, bounds, source_offsets = normalize_texts(
                candidate_texts[piece].to_pylist(), _COMPARED_CATEGORIES
            )
            for row, item_idx, distance, start, end in sorted(
                self._passages(codes, bounds), reverse=True
            ):
                span = max(source_offsets[start], 0), source_offsets[end - 1] + 1
                best_matches[candidate_rows[piece][row]][item_idx] = (
                    self.item_ids[item_idx],
                    distance,
                    *span,
                )
        match_type = pa.struct(
            {
                "item_id": pa.int64(),
                "distance": pa.int32(),
                "start": pa.int64(),
                "end": pa.int64(),
            }
        )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(match_type)
        )

    def _suspects(self, texts: pa.Array) -> np.ndarray:
        codes, bounds, _ = normalize_texts(texts.to_pylist(), _COMPARED_CATEGORIES)
        by_class = zip(self.classes, self._known_grams(codes.astype(np.uint8)))
        starts = (
            size_class.possible_starts(gram_hits, size_class.max_edits)
            for size_class, gram_hits in by_class
        )
        return np.unique(
            np.searchsorted(bounds, np.concatenate([[], *starts]), side="right") - 1
        )

    def _passages(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, distance, start, end) for each verified candidate.

        Matched spans are excluded from later search passes.
        """
        # Keys use only the low byte of each code point, which can add candidates but never lose them.
        symbols = np.concatenate(
            [codes.astype(np.uint8), np.zeros(_WINDOW_SIZES[-1], np.uint8)]
        )
        checked = set()
        for size_class, gram_hits in zip(
            self.classes, self._known_grams(symbols[: len(codes)])
        ):
            for edits, walks in size_class.attempts:
                starts = size_class.possible_starts(gram_hits, edits)
                unmatched = np.ones(len(gram_hits), bool)
                for start, item_idx, offset in size_class.candidates(
                    symbols, starts, walks
                ):
                    row = np.searchsorted(bounds, start, side="right") - 1
                    item = self.items[item_idx]
                    region = (start - offset) // len(item)
                    if (row, item_idx, region) in checked:
                        continue
                    checked.add((row, item_idx, region))
                    low, high = np.clip(
                        [(region - 1) * len(item), (region + 3) * len(item)],
                        *bounds[row : row + 2],
                    )
                    if match := find_closest_passage(
                        item.tolist(),
                        codes[low:high].tolist(),
                        self.tolerance.edits(item),
                    ):
                        distance, begin, end = match
                        unmatched[
                            slice(*np.searchsorted(gram_hits, [low + begin, low + end]))
                        ] = False
                        yield row, item_idx, distance, low + begin, low + end
                gram_hits = gram_hits[unmatched]

    def _known_grams(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return, for each size class, the positions where one of its q-grams may start.

        Uses a hash table with one bit per class in each slot, so false positives are possible.
        """
        hash_bits = min(
            (
                16 * sum(size_class.windows.size for size_class in self.classes)
            ).bit_length(),
            24,
        )
        table = np.zeros(1 << hash_bits, np.uint32)
        gram_hits = []
        for bit, size_class in enumerate(self.classes):
            table[
                _gram_hashes(
                    size_class.windows.ravel(), size_class.gram_size, hash_bits
                )
            ] |= (1 << bit)
        masks = {
            size: table[_gram_hashes(symbols, size, hash_bits)]
            for size in {c.gram_size for c in self.classes}
        }
        hits_by_gram_size = {size: np.flatnonzero(mask) for size, mask in masks.items()}
        for bit, size_class in enumerate(self.classes):
            positions = hits_by_gram_size[size_class.gram_size]
            gram_hits.append(
                positions[masks[size_class.gram_size][positions] & (1 << bit) != 0]
            )
        return gram_hits


def walks_for_recall(
    windows: np.ndarray, edits: Sequence[int], target_recall: float
) -> int:
    """Return the number of walks needed for `target_recall` of randomly edited copies to collide with their originals."""
    rng = np.random.default_rng(0)
    sample_idx = rng.integers(len(windows), size=_CALIBRATION_TRIALS)
    originals = windows[sample_idx]
    copies = np.array(
        [_apply_random_edits(windows[row], edits[row], rng) for row in sample_idx]
    )
    for walks in _walk_batches(_MAX_WALKS):
        missed = (lsh_keys(originals, walks) != lsh_keys(copies, walks)).all(axis=0)
        originals = originals[missed]
        copies = copies[missed]
        if len(copies) <= (1 - target_recall) * _CALIBRATION_TRIALS:
            return walks.stop
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {target_recall}; allow fewer edits"
    )


def _apply_random_edits(
    window: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a same-length copy of `window` after `num_edits` random edits, padded with simulated trailing text."""
    text = [*window.tolist(), *rng.choice(window, num_edits).tolist()]
    for _ in range(num_edits):
        position, (removed, inserted) = (
            rng.integers(len(window)),
            ((1, 1), (1, 0), (0, 1))[rng.integers(3)],
        )
        text[position : position + removed] = rng.choice(window, inserted).tolist()
    return np.array(text[: len(window)], np.uint8)


def _walk_batches(num_walks: int) -> list[range]:
    return [
        range(start, start + _WALKS_PER_BATCH)
        for start in range(0, num_walks, _WALKS_PER_BATCH)
    ]


def _gram_hashes(symbols: np.ndarray, gram_size: int, hash_bits: int) -> np.ndarray:
    words = sliding_uint64_windows(symbols)
    num_grams = max(len(symbols) - gram_size + 1, 0)
    hashes = (
        words[:num_grams] & np.uint64((1 << 8 * min(gram_size, 8)) - 1)
    ) * GOLDEN_RATIO_64
    if gram_size > 8:
        hashes = (
            hashes + words[gram_size - 8 : gram_size - 8 + num_grams]
        ) * GOLDEN_RATIO_64
    return (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
