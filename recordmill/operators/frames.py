"""DataFrame helpers for expensive projections, unions across different schemas, and balanced repartitioning."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, spark_partition_id, struct

from recordmill.scratch import runs_in_one_process

# The JVM does not JIT-compile methods over 8000 bytes; the code generated for this many parsed columns fits.
_COLUMNS_PER_STEP = 6


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, for expensive expressions that are numerous or used in downstream filters.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    and collapses projections into one generated method. A single-row generator prevents the inlining
    and gets its own method, while filters on other columns are still pushed down to the scan.
    """
    names, result = list(columns), rows
    for start in range(0, len(names), _COLUMNS_PER_STEP):
        batch = (
            columns[name].alias(f"_new_{name}")
            for name in names[start : start + _COLUMNS_PER_STEP]
        )
        result = result.select("*", inline(array(struct(*batch))))
    ordered = dict.fromkeys([*rows.columns, *names])
    return result.selectExpr(
        *(
            f"`_new_{name}` AS `{name}`" if name in columns else f"`{name}`"
            for name in ordered
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to use every core ahead of a step whose cost is large relative to its input size.

    Adaptive query execution (AQE) sizes partitions by bytes, and would coalesce such work into a few tasks.
    """
    spark = rows.sparkSession
    # A cluster may still be acquiring executors, so its current core count is only a lower bound.
    min_partitions = (
        1
        if runs_in_one_process(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, min_partitions), *keys
    )


def range_partition(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition on `order_by`, breaking ties by input partition id so that a hot key can span partitions."""
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
