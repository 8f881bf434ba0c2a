"""Exact counts over a fixed range of integer cell indices, such as (language, n-gram) or (word, neighboring class)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from recordmill.llm.arrays import list_array
from recordmill.llm.texts import PIECE_BYTES, pieces

BLOCK_CELLS = 1 << 15

CellExtractor = Callable[[pa.RecordBatch], np.ndarray]

_TASKS_PER_MERGE = 256
# Adding sparse vectors takes several times their memory, so a task flushes its partial counts at this many cells.
_MAX_PENDING_CELLS = 1 << 18
_BLOCK_SCHEMA = "block bigint, cells array<int>, counts array<bigint>"


def count_cells(
    df: DataFrame,
    extract_cells: CellExtractor,
    block_cells: int = BLOCK_CELLS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Count the occurrences of each cell index returned by `extract_cells`. `df` must have a non-null `text` column.

    The result has one row per block of `block_cells` cells, with indices relative to the block.
    Counts are pre-aggregated before the shuffle and merged in two stages, so a cell that occurs in
    every text does not cause skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = counts = np.zeros(0, np.int64)
            for piece in pieces(batch["text"], piece_bytes):
                cells, counts = _add_sparse_vectors(
                    cells,
                    counts,
                    *np.unique(extract_cells(batch[piece]), return_counts=True),
                )
                if len(cells) >= _MAX_PENDING_CELLS or piece.stop == len(batch):
                    blocks, block_starts = np.unique(
                        cells // block_cells, return_index=True
                    )
                    yield _to_record_batch(
                        blocks,
                        np.append(block_starts, len(cells)),
                        cells % block_cells,
                        counts,
                    )
                    cells = counts = np.zeros(0, np.int64)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(block_cells, np.int64)
        for batch in batches:
            block = batch["block"].to_numpy()[:1]
            np.add.at(
                sums,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        cells = np.flatnonzero(sums)
        yield _to_record_batch(block, np.array([0, len(cells)]), cells, sums[cells])

    partial_df = df.mapInArrow(count_partition, _BLOCK_SCHEMA).withColumn(
        "tasks", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    return (
        partial_df.groupBy("block", "tasks")
        .applyInArrow(merge, _BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge, _BLOCK_SCHEMA)
    )


def collect_counts(
    df: DataFrame,
    extract_cells: CellExtractor,
    shape: tuple[int, ...],
    piece_bytes: int = PIECE_BYTES,
) -> np.ndarray:
    """Collect `count_cells` to the driver as a dense array, for models whose `shape` does not grow with the corpus."""
    counts = np.zeros(shape, np.int64)
    for batch in (
        count_cells(df, extract_cells, piece_bytes=piece_bytes).toArrow().to_batches()
    ):
        block_offsets = np.repeat(
            batch["block"].to_numpy() * BLOCK_CELLS,
            batch["cells"].value_lengths().to_numpy(),
        )
        counts.flat[block_offsets + batch["cells"].flatten().to_numpy()] = (
            batch["counts"].flatten().to_numpy()
        )
    return counts


def _add_sparse_vectors(
    cells: np.ndarray,
    counts: np.ndarray,
    other_cells: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Add two sparse vectors with sorted cell indices."""
    cells = np.concatenate([cells, other_cells])
    counts = np.concatenate([counts, other_counts])
    order = np.argsort(cells, kind="stable")
    run_starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _to_record_batch(
    blocks: np.ndarray, offsets: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    list_columns = {
        "cells": list_array(cells.astype(np.int32), offsets),
        "counts": list_array(counts, offsets),
    }
    return pa.record_batch({"block": blocks, **list_columns})
