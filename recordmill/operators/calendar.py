"""Time series helpers for filling missing periods, detecting gaps and expanding ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence, weekday

from recordmill.functions.expressions import ColumnOrName
from recordmill.operators.frames import union_by_name
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.scratch import materialize

_EXPANSION_CHUNK = 4096


def week_ending(date: ColumnOrName) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return date_add(date, 6 - weekday(date))


def fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step: Column,
    *,
    common_span: bool = False,
) -> DataFrame:
    """Add a row with null values for every missing period between each key's first and last period.

    `df` must have one row per key and non-null period (a date or an integer). With `common_span`,
    every key is filled over the period range of the whole table.
    """
    df = materialize(df)
    periods = sequence(F.min(period_col), F.max(period_col), step)
    if common_span:
        spans_df = (
            df.select(*keys).distinct().withColumn(period_col, df.agg(periods).scalar())
        )
    else:
        spans_df = df.groupBy(*keys).agg(periods.alias(period_col))
    calendar_df = spans_df.withColumn(period_col, explode(period_col))
    agg_exprs = [
        F.max(name).alias(name)
        for name in df.columns
        if name not in (*keys, period_col)
    ]
    return union_by_name([df, calendar_df]).groupBy(*keys, period_col).agg(*agg_exprs)


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: Column, block: Column
) -> DataFrame:
    """Return each key's pairs of consecutive times (`gap_start`, `gap_end`) that are more than `threshold` apart."""
    times_df = df.select(*keys, time_col)
    lagged_df = with_preceding_aggregates(
        times_df, keys, [time_col], latest={"gap_start": col(time_col)}, block=block
    )
    return lagged_df.filter(
        col(time_col) - col("gap_start") > threshold
    ).withColumnRenamed(time_col, "gap_end")


def expand_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, or none if `last` < `first`.

    The range is generated in chunks to avoid building a huge array for a very long range.
    """
    ranges_df = df.withColumns({"_first": first, "_last": last}).filter(
        col("_first") <= col("_last")
    )
    chunks_df = ranges_df.withColumn(
        "_first", explode(sequence("_first", "_last", lit(_EXPANSION_CHUNK)))
    )
    chunk_end = least(col("_first") + (_EXPANSION_CHUNK - 1), col("_last"))
    return chunks_df.withColumn(
        output_col, explode(sequence("_first", chunk_end))
    ).drop("_first", "_last")
