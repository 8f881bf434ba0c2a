"""Test sharding and bin packing against an item-by-item best-fit-decreasing reference implementation."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id

from recordmill.llm import queries
from recordmill.llm.bin_packing import best_fit_decreasing, pack_into_bins
from recordmill.llm.sharding import assign_shards, shard_documents, write_shards
from recordmill.operators.joins import ROWS_PER_SALT_SETTING
from tests.llm.support import LARGE_DATA_SETTINGS, frame, sample
from tests.support import sample_data_dir, settings, to_sorted_tuples


def reference_bin_packing(sizes, capacity):
    """Return the bin assigned to each item, in descending size order, and the total load of each bin."""
    assignments, loads = [], []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        assignments.append(
            max(candidate_bins, key=loads.__getitem__, default=len(loads))
        )
        loads += [] if candidate_bins else [0]
        loads[assignments[-1]] += size
    return assignments, loads


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


@pytest.mark.parametrize("seed", range(10))
def test_histogram_packing_matches_item_by_item_packing(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.7)) for _ in range(1000)]
    packing = best_fit_decreasing(size_histogram(sizes), 100)
    runs = zip(
        packing.bins, packing.first_ranks, [*packing.first_ranks[1:], len(sizes)]
    )
    assert [
        bin_id for bin_id, start, stop in runs for _ in range(start, stop)
    ] == reference_bin_packing(sizes, 100)[0]


@pytest.mark.parametrize(
    ("sizes", "bins", "loads"),
    [
        ([1000, 5, 5, 4, 4, 3, 3], 3, [1000, 12, 12]),
        ([7] * 10, 4, [21, 21, 21, 7]),
        ([9, 1], 5, [9, 1]),
        ([], 2, []),
    ],
)
def test_finds_minimum_capacity_for_bin_count(sizes, bins, loads):
    packing = pack_into_bins(size_histogram(sizes), bins)
    assert packing.num_bins == len(loads)
    assert reference_bin_packing(sizes, packing.capacity)[1] == pytest.approx(
        loads, abs=1
    )


def test_sample_data_is_split_into_forty_balanced_shards(spark):
    manifest = queries.shard_manifest(spark, sample_data_dir("sf0.01")).toPandas()
    manifest["text"] = manifest["doc_id"].map(
        {doc["doc_id"]: doc["text"].encode() for doc in sample("documents")}
    )
    assert len(manifest) == manifest["doc_id"].nunique() == len(sample("documents"))
    assert (manifest["size"] == manifest["text"].map(len) + 16).all()
    assert (manifest["text_crc32"] == manifest["text"].map(zlib.crc32)).all()
    assert manifest.groupby("text")["shard"].nunique().max() == 1
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert all(
        sorted(shard["slot"]) == list(range(len(shard)))
        for _, shard in manifest.groupby("shard")
    )


def test_fixed_capacity_with_skewed_group_matches_reference(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            str(rng.randrange(150)) if doc_id % 3 else None,
            "x" * rng.randrange(99),
        )
        for doc_id in range(600)
    ]
    group_sizes = Counter()
    for _, source, text in rows:
        group_sizes[source] += len(text) + 16
    with settings(spark, {ROWS_PER_SALT_SETTING: 20}):
        manifest_df = assign_shards(
            frame(spark, rows, "doc_id source text"), capacity=1000, group=col("source")
        )
    assert to_sorted_tuples(manifest_df.groupBy("shard").sum("size")) == list(
        enumerate(reference_bin_packing(group_sizes.values(), 1000)[1])
    )


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs_df = frame(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "é" * 10**6),
            (4, "a"),
            (4, "a"),
            (4, "b"),
            (None, "a"),
            (None, None),
        ],
    )
    write_shards(shard_documents(docs_df, shards=9), str(tmp_path / "shards"))
    shard_dirs = list((tmp_path / "shards").glob("shard=*"))
    assert len(shard_dirs) == 4
    for slots in (
        pq.read_table(shard_dir, columns=["slot"])["slot"].to_pylist()
        for shard_dir in shard_dirs
    ):
        assert slots == list(range(len(slots)))
    preserved_columns = docs_df.drop("shard").columns
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *preserved_columns
    ) == to_sorted_tuples(docs_df, *preserved_columns)


def test_rows_with_duplicate_ids_preserve_their_column_values(spark):
    # The last two texts have the same length and the same CRC-32.
    rows = [(1, "a", "x"), (1, "b", "x"), (1, None, "x"), (2, "a", None), (2, "a", "")]
    rows += [(None, "a", "plumless"), (None, "a", "buckeroo")]
    docs_df = frame(spark, rows, "doc_id source text").withColumn(
        "a.map", create_map(lit("from"), "source")
    )
    sharded = shard_documents(docs_df, shards=2).toArrow()
    assert to_sorted_tuples(sharded, "doc_id", "source", "text") == to_sorted_tuples(
        docs_df, "doc_id", "source", "text"
    )
    assignment_columns = ["doc_id", "shard", "slot"]
    assert to_sorted_tuples(sharded, *assignment_columns) == to_sorted_tuples(
        assign_shards(docs_df, shards=2), *assignment_columns
    )


def test_exact_duplicate_rows_are_spread_across_tasks(spark, events):
    ids_df = spark.range(4000, numPartitions=16)
    docs_df = ids_df.selectExpr(
        "if(id % 10 = 0, id, NULL) AS doc_id",
        "if(id % 10 = 0, string(id), 'again') AS text",
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        sharded = (
            shard_documents(docs_df, shards=2, part_bytes=2000)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert events.largest_task_input() < 1000
    assert max(Counter(sharded["task"].to_pylist()).values()) < 1000
    assert to_sorted_tuples(sharded, "doc_id", "text") == to_sorted_tuples(docs_df)
    assert to_sorted_tuples(sharded, "shard", "slot") == [
        (0, slot) for slot in range(3600)
    ] + [(1, slot) for slot in range(400)]


def test_handles_empty_input_and_rejects_conflicting_options(spark):
    assert assign_shards(frame(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(frame(spark, []), shards=3, capacity=5)
