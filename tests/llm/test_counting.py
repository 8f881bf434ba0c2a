"""Test that counts stay exact when tasks emit partial aggregates in chunks."""

import numpy as np

from recordmill.llm.counting import collect_counts
from tests.llm.support import frame


def test_counts_are_exact_when_distinct_cells_exceed_task_buffer(spark):
    range_sizes = [5, 300_000, 7, 400_000, 300_000, 0, 3]

    def get_cell_indices(batch):
        return np.concatenate(
            [np.arange(int(size)) for size in batch["text"].to_pylist()]
        )

    texts_df = frame(spark, enumerate(map(str, range_sizes))).select("text").coalesce(1)
    counts = collect_counts(texts_df, get_cell_indices, (400_000,), piece_bytes=4)
    assert (
        counts == np.bincount(np.concatenate([np.arange(size) for size in range_sizes]))
    ).all()
