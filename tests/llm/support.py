"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordmill.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tests.support import sample_data_dir

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    size score node label row identity weight count block rank group draw blob rules fingerprint vector shard copies
    target component_id kept n_tokens findings _salt _block
""".split()

# These settings make a few thousand rows produce the same query plans as a large corpus.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: 0,
    ROWS_PER_SALT_SETTING: 100,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
}

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COLUMN_TYPES = {"doc_id": pa.int64(), "item_id": pa.int64(), "quality": pa.int32()}


def frame(
    spark: SparkSession, rows: Iterable[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Create a DataFrame with the given columns, plus extra ones whose names conflict with the operators' columns."""
    schema = pa.schema(
        (name, _COLUMN_TYPES.get(name, pa.string())) for name in columns.split()
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def sample(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(scale)}/{table}.parquet").to_pylist()


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def perturb_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def build_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def meets_jaccard_threshold(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_components(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> list[int]:
    """Return the minimum ID in the connected component of each index, checking all pairs of indices."""
    component_ids = list(ids)
    for i, j in combinations(range(len(ids)), 2):
        if component_ids[i] != component_ids[j] and is_linked(i, j):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids
