"""Helpers for passing text to Arrow UDFs and converting it to byte and code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from recordmill.functions.expressions import ColumnOrName, as_column
from recordmill.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
PIECE_BYTES = 1 << 20


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text)), lit(""))


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def pieces(texts: pa.Array, chunk_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts to bound memory use. Each exceeds `chunk_bytes` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if stop > start
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName,
    chunk_bytes: int = PIECE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of whole, non-null texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in pieces(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic, or Catalyst would re-evaluate it for every filter on its result.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's byte offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_texts(
    texts: Sequence[str], categories: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold texts and collapse each run of characters outside the Unicode `categories` to one space.

    Each text also begins and ends with one space. Returns the concatenated code points of all texts,
    each text's offset into that array, and each code point's position in its original text.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    starts = lengths_to_offsets(np.array([len(text) + 2 for text in texts]))
    lookup_table = np.full(max(code_points.max(initial=0), 127) + 1, SPACE, np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).casefold()[0])
    code_points = lookup_table.take(code_points)
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[starts[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, starts)
    return (
        code_points[positions],
        offsets,
        positions - np.repeat(starts[:-1] + 1, np.diff(offsets)),
    )
