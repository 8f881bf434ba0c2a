"""Order-dependent columns (previous value, running total, as-of match) for series of any length.

A window partitioned by key sends all rows of a key to one task. To avoid that skew, each series
is split into blocks: each block is aggregated, a prefix scan over those aggregates gives every
block its starting state, and the blocks are then scanned independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from recordmill.operators.frames import range_partition, union_by_name
from recordmill.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    earliest: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add columns that aggregate the rows strictly before each row with the same key.

    `earliest` and `latest` columns hold the first and last non-null value of their expression and
    `sums` its total; all are null if no such value exists. `order_by` sorts ascending, nulls first.
    Among rows with non-null values it must have no ties and, if it is a single column, no nulls.

    `block` must be non-decreasing along `order_by`. Pass one when the data bounds the block size
    (e.g. one day of crawls); otherwise blocks come from range partitioning, which requires a checkpoint.
    """
    earliest, latest, sums = earliest or {}, latest or {}, sums or {}
    if block is None:
        df = materialize(
            range_partition(df, *keys, *order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_block", block)
    df = df.withColumns({**earliest, **latest, **sums, "_is_row": lit(True)})

    def aggregate_preceding(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: first(name, ignorenulls=True).over(window) for name in earliest}
            | {name: last(name, ignorenulls=True).over(window) for name in latest}
            | {name: F.sum(name).over(window) for name in sums}
        )

    def build_sort_key(name: str) -> Column:
        # Avoid wrapping a single order column in a struct, so Spark can still use hash aggregation.
        return when(
            col(name).isNotNull(),
            col(order_by[0]) if len(order_by) == 1 else struct(*order_by),
        )

    block_aggregates = df.groupBy(*keys, "_block").agg(
        *(min_by(name, build_sort_key(name)).alias(name) for name in earliest),
        *(max_by(name, build_sort_key(name)).alias(name) for name in latest),
        *(F.sum(name).alias(name) for name in sums),
    )
    # Prepend the aggregates of all preceding blocks to each block as a seed row, which avoids a join.
    seed_rows = aggregate_preceding(block_aggregates, keys, ["_block"]).withColumn(
        "_is_row", lit(False)
    )
    scanned = aggregate_preceding(
        union_by_name([df, seed_rows]), [*keys, "_block"], ["_is_row", *order_by]
    )
    return scanned.filter("_is_row").drop("_block", "_is_row")


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before its `time_col`.

    Unmatched probe rows get nulls in the event columns. `events` must be unique by key and time.
    Both sides are unioned and sorted, so no candidate pairs are generated.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    valid_events = events.filter(col(time_col).isNotNull())
    unioned = union_by_name(
        [
            probes.withColumn("_is_probe", lit(True)),
            valid_events.select(
                *keys,
                time_col,
                struct(*value_cols).alias("_event"),
                lit(False).alias("_is_probe"),
            ),
        ]
    )
    matched = with_preceding_aggregates(
        unioned,
        keys,
        [time_col, "_is_probe"],
        latest={"_event": col("_event")},
        block=block,
    )
    return matched.filter("_is_probe").select(*probes.columns, "_event.*")
