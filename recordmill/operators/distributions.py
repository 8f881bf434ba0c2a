"""Exact column statistics: profiles, frequency tables, quantiles, histograms and crosstabs.

All of them start from value counts, so partial aggregation reduces even a heavily skewed
value to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from recordmill.functions.expressions import total
from recordmill.operators.frames import union_by_name
from recordmill.operators.ranking import number_within_groups
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.scratch import materialize, materialize_with_metrics

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, value, num_rows) for every value of every column, including null, in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("num_rows"))


def ranked_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `frequencies` ranked within each column by descending count, then by value with nulls last."""
    order_by = [desc("num_rows"), asc_nulls_last("value")]
    return number_within_groups(
        frequencies(df, columns), "column_name", order_by, "frequency_rank"
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, null fraction, exact distinct count and maximum string length."""
    null_count = total(when(col("value").isNull(), col("num_rows")))
    counts = union_by_name([frequencies(df, df.columns), _names(df, df.columns)])
    return counts.groupBy("column_name").agg(
        null_count.alias("num_nulls"),
        try_divide(null_count, F.sum("num_rows")).alias("null_share"),
        count("value").alias("num_distinct"),
        F.max(length("value")).alias("max_length"),
    )


def describe_numbers(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and linearly interpolated quantiles.

    Spark's exact `percentile` collects all distinct values in one task. To avoid that, a distributed
    cumulative count gives the sorted positions of each distinct value, and each quantile is
    interpolated from the values on either side of its position.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    counts = materialize(
        frequencies(numeric_df, columns).filter(col("value").isNotNull())
    )
    value, freq = col("value"), col("num_rows")
    totals = counts.groupBy("column_name").agg(
        F.sum(freq).alias("size"), (F.sum(value * freq) / F.sum(freq)).alias("mean")
    )
    cumulative = with_preceding_aggregates(
        counts, ["column_name"], ["value"], sums={"below": freq}
    ).fillna(0, ["below"])

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, value))

    def quantile(q: float) -> Column:
        position = (col("size") - 1) * q
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    # `totals` has one row per column, so it is safe to broadcast.
    with_totals = union_by_name(
        [cumulative.join(broadcast(totals), "column_name"), _names(df, columns)]
    )
    return with_totals.groupBy("column_name").agg(
        total(freq).alias("num_values"),
        F.max("mean").alias("mean_value"),
        sqrt(
            try_divide(F.sum(freq * (value - col("mean")) ** 2), F.sum(freq) - 1)
        ).alias("stddev_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return counts and cumulative shares for `bins` equal-width bins from min to max, including empty bins.

    The maximum falls in the last bin, and integers are binned without rounding error.
    If all values are equal they fall in bin 0; if there are no non-null values the result is empty.
    """
    value = col(column)
    counts, bounds = materialize_with_metrics(
        df.filter(value.isNotNull()).groupBy(column).count(),
        low=F.min(value),
        high=F.max(value),
    )
    low = bounds["low"] or 0
    span = (bounds["high"] or 0) - (bounds["low"] or 0)
    scaled = (value - low) * lit(bins).cast("bigint")
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    bin_no = (
        call_function("div", scaled, lit(span or 1))
        if is_integral
        else floor(scaled / (span or 1))
    )
    all_bins = df.sparkSession.range(
        0, 0 if bounds["low"] is None else bins, numPartitions=1
    )
    binned = union_by_name(
        [counts.select(least(bin_no, lit(bins - 1)).alias("id"), "count"), all_bins]
    )
    # This aggregates to one row per bin, so the unpartitioned windows below process only `bins` rows.
    bin_counts = binned.groupBy(col("id").cast("int").alias("bin_no")).agg(
        total("count").alias("num_values")
    )
    running_window = Window.orderBy("bin_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bin_counts.select(
        "bin_no",
        (col("bin_no") * float(span) / bins + low).alias("lower_edge"),
        "num_values",
        (
            F.sum("num_values").over(running_window)
            / F.sum("num_values").over(full_window)
        ).alias("cumulative_share"),
    )


def crosstab_with_margins(
    df: DataFrame, row_dim: str, col_dim: str, margin: str = "All"
) -> DataFrame:
    """Count every combination of `row_dim` and `col_dim` values, including empty cells and marginal totals.

    Both columns must be non-null. `row_dim` may have any cardinality; `col_dim` must have low
    cardinality, such as a code list, because its values are attached to every `row_dim` value.
    """
    cells = materialize(df.groupBy(row_dim, col_dim).agg(count("*").alias("num_rows")))
    labels = cells.agg(collect_set(col_dim)).scalar()
    empty_cells = (
        cells.select(row_dim)
        .distinct()
        .withColumn(col_dim, labels)
        .withColumn(col_dim, explode(col_dim))
    )
    with_totals = union_by_name([cells, empty_cells])
    for name in (row_dim, col_dim):
        with_totals = with_totals.withColumn(name, explode(array(name, lit(margin))))
    grand_total = df.sparkSession.sql("SELECT 1").select(
        lit(margin).alias(row_dim), lit(margin).alias(col_dim)
    )
    return (
        union_by_name([with_totals, grand_total])
        .groupBy(row_dim, col_dim)
        .agg(total("num_rows").alias("num_rows"))
    )


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one placeholder row per column name, so that columns with no values still appear in a summary."""
    return df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
