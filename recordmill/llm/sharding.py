"""Sharding by best-fit-decreasing bin packing, keeping each group of documents in a single shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from recordmill.llm.bin_packing import Packing, best_fit_decreasing, pack_into_bins
from recordmill.operators.joins import lookup_join, salted_join
from recordmill.operators.ranking import number_rows, number_within_groups
from recordmill.scratch import materialize

# Framing overhead in bytes for each document in a shard: its id and its length.
RECORD_OVERHEAD = 16

# JSON serialization truncates timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def record_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Build the shard manifest (doc_id, size, text_crc32, shard, slot), with one row per row of `docs`.

    Pass `capacity` to pack into as few shards of that size as the heuristic can, or `shards` to
    minimize the capacity for a fixed shard count. Rows with the same `group` (by default, the
    same text) share a shard; a group that exceeds the capacity gets its own. `size` defaults to
    `record_bytes`. `slot` is a row's 0-based position in its shard, in deterministic pseudo-random order.

    Groups are aggregated and ranked in Spark. Only their size histogram is collected to the driver
    (at most sqrt(2B) + 1 rows for B bytes), and the result is the same as packing them sequentially.

    Null text is treated as empty, a null or negative size as 0, and null groups as a single group.
    Duplicate rows and rows with null ids each get a slot. Ties in group size are broken by digest. If
    there are fewer groups than shards, the trailing shards are empty. Other columns are ignored.
    """
    return _build_manifest(
        docs.select(*_record_columns(size), _group_digest(group)), capacity, shards
    )


def shard_documents(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """Add `shard` and `slot` as in `assign_shards`, and repartition by slot ranges of about `part_bytes`.

    Every row is returned exactly once and unchanged, even with null or duplicate ids. Rows with the
    same id and text get adjacent slots. Existing `shard` or `slot` columns are replaced.
    """
    docs = docs.drop("shard", "slot")
    metadata_json = to_json(struct("*").dropFields("text"), _TIMESTAMP_FORMAT_OPTIONS)
    key_cols = [*_record_columns(), xxhash64(metadata_json, "text").alias("row_hash")]
    manifest_df = _build_manifest(
        docs.select(*key_cols, _group_digest()), capacity, shards
    )
    payload_df = docs.select(
        struct(*key_cols).alias("identity"), struct("*").alias("row")
    )
    # Document sizes vary widely between shards, so a fixed row count per range would skew partition sizes in bytes.
    part_sizes_df = manifest_df.groupBy("shard").agg(
        ceil(part_bytes / avg("size")).alias("slots_per_part")
    )
    assignments_df = lookup_join(manifest_df, part_sizes_df, ["shard"]).selectExpr(
        "struct(doc_id, size, text_crc32, row_hash) AS identity",
        "shard",
        "slot",
        "slot DIV slots_per_part AS part",
    )
    # Duplicate rows have consecutive slots, so shuffle one copy per slot range and explode it in the write tasks.
    slot_ranges_df = assignments_df.groupBy("identity", "shard", "part").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    partitioned_df = slot_ranges_df.join(
        payload_df.dropDuplicates(["identity"]), "identity"
    ).repartition("shard", "part")
    exploded_df = partitioned_df.withColumn("slot", explode(sequence("first", "last")))
    return exploded_df.select("row.*", "shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` to a new directory `path` as sorted Parquet files partitioned by shard."""
    sharded_df.write.partitionBy("shard").parquet(path)


def _record_columns(size: Column | None = None) -> list[Column]:
    size = greatest(record_bytes() if size is None else size.cast("bigint"), lit(0))
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    return [col("doc_id"), size.alias("size"), checksum.alias("text_crc32")]


def _group_digest(group: Column | None = None) -> Column:
    key = (
        coalesce("text", lit(""))
        if group is None
        else to_json(array(group), _TIMESTAMP_FORMAT_OPTIONS)
    )
    return unhex(sha2(key, 256)).alias("group")


def _build_manifest(
    records_df: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Replace the `group` column of `records_df` with the assigned `shard` and `slot`."""
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    columns = records_df.drop("group").columns
    # Use a unique row id as the salt, so that even exact duplicates are spread across tasks.
    rows_df = materialize(records_df.withColumn("copy", monotonically_increasing_id()))
    group_totals_df = rows_df.groupBy("group").agg(
        F.sum("size").alias("group_size"), count("*").alias("members")
    )
    ranked_groups_df = number_rows(
        group_totals_df, [desc("group_size"), "group"], "rank", start=0
    )

    size_counts = ranked_groups_df.groupBy("group_size").count().toArrow()
    histogram = sorted(
        zip(size_counts["group_size"].to_pylist(), size_counts["count"].to_pylist()),
        reverse=True,
    )
    packing = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_bins(histogram, shards)
    )

    assigned_df = salted_join(
        rows_df, ranked_groups_df, "group", "members", "copy"
    ).withColumn("shard", _lookup_bin_by_rank(packing))
    manifest_df = materialize(assigned_df.select(*columns, "shard", "copy"))
    numbered_df = number_within_groups(
        manifest_df,
        "shard",
        [xxhash64("doc_id", "text_crc32"), *columns, "copy"],
        "slot",
    )
    return numbered_df.select(*columns, "shard", (col("slot") - 1).alias("slot"))


def _lookup_bin_by_rank(packing: Packing) -> Column:
    first_ranks = np.array(packing.first_ranks, np.int64)
    bins = np.array(packing.bins, np.int32)

    def lookup_bins(ranks: pa.Array) -> pa.Array:
        return pa.array(
            bins[np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1]
        )

    return arrow_udf(lookup_bins, "int")("rank")
