"""Top-k, deduplication and row numbering that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from recordmill.functions.expressions import ColumnOrName, total
from recordmill.operators.joins import broadcast_if_small, salted_join
from recordmill.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 1 << 33


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str | None = None
) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `rank_col` if given. The limit precedes the single-partition window."""
    top = df.orderBy(*order_by).limit(k)
    return (
        top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
        if rank_col
        else top
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `rank_col`.

    Each input partition is limited to `k` rows per group before the shuffle on `keys`, which mitigates
    skew. Spark does this itself up to `windowGroupLimitThreshold`; larger limits use an extra pass.
    """

    def keep_top_k(input_df: DataFrame, *partition_by: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_k(
            df.withColumn("_slice", spark_partition_id()), *keys, "_slice"
        ).drop("_slice")
    return keep_top_k(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Unlike `dropDuplicates`, this is deterministic."""
    return top_per_group(df, keys, order_by, 1, "_copy").drop("_copy")


def find_duplicate_keys(
    df: DataFrame, key: str, observation: Observation | None = None
) -> DataFrame:
    """Return the non-null values of `key` that occur more than once, materialized and with a join hint.

    In the same pass, `observation` records the total row count as `rows_before` and the number of
    rows with a unique, non-null key as `rows_after`.
    """
    counts = df.groupBy(key).count()
    has_key = col(key).isNotNull()
    if observation:
        num_unique = count_if(has_key & (col("count") == 1))
        counts = counts.observe(
            observation,
            total("count").alias("rows_before"),
            num_unique.alias("rows_after"),
        )
    return broadcast_if_small(counts.filter(has_key & (col("count") > 1)).select(key))


def drop_rows_with_duplicate_keys(
    df: DataFrame, key: str, observation: Observation | None = None
) -> DataFrame:
    """Drop all rows whose key occurs more than once, for ids where none of the duplicates can be trusted."""
    return df.join(find_duplicate_keys(df, key, observation), key, "left_anti")


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers by `order_by`, which must have no ties between distinct rows.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of
    the preceding partitions. The offset table has at most one row per shuffle partition.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    indexed = materialize(
        ordered.withColumns({"_range": spark_partition_id(), output_col: local_index})
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count") + start
    offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    numbered = indexed.join(broadcast(offsets), "_range").withColumn(
        output_col, col(output_col) + col("_offset")
    )
    return numbered.drop("_range", "_offset")


def number_within_groups(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Assign row numbers from 1 within each non-null key, scaling to groups of any size."""
    numbered = number_rows(df, [key, *order_by], output_col)
    key_ranges = materialize(
        numbered.groupBy(key).agg(
            F.min(output_col).alias("_first"), count("*").alias("_size")
        )
    )
    joined = salted_join(numbered, key_ranges, key, "_size", output_col)
    return joined.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first", "_size"
    )


def sample_with_replacement(
    df: DataFrame, key: str, id_col: str, num_draws: int, seed: int
) -> DataFrame:
    """Draw exactly `num_draws` independent, uniform samples from each non-null key's rows, numbered in `draw_no`.

    Rows are numbered by (key, id_col), and a seeded hash of each draw selects a row number in the
    key's range, so the sample depends on the data and the seed but not on input partitioning or order.
    """
    numbered = number_rows(df.filter(col(key).isNotNull()), [key, id_col], "_number")
    key_ranges = numbered.groupBy(key).agg(
        F.min("_number").alias("_first"), count("*").alias("_size")
    )
    row_number = col("_first") + pmod(
        xxhash64(lit(seed).cast("bigint"), key, "draw_no"), col("_size")
    )
    draws = key_ranges.withColumn(
        "draw_no", explode(sequence(lit(1), lit(num_draws), lit(1)))
    )
    return (
        draws.select("draw_no", row_number.alias("_number"))
        .join(numbered.hint("merge"), "_number")
        .drop("_number")
    )
