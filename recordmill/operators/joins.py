"""Join helpers: size-aware broadcasts, salted joins and range lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from recordmill.functions.expressions import ColumnOrName, any_of, as_column
from recordmill.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.recordmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_SALT_SETTING = "spark.recordmill.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000

LabelledRange = tuple[int, int, str]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint only if it is within the broadcast limit.

    Measuring first avoids a shuffle of the large side, which adaptive query execution (AQE) would
    start before the size is known. Above the limit the join falls back to a sort-merge join,
    whose skewed partitions AQE splits.
    """
    materialized, is_small = _checkpoint_and_check_size(df)
    return broadcast(materialized) if is_small else materialized.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df`, which may be heavily skewed on `keys`, to a lookup table of any size.

    The lookup table is materialized, and broadcast if it is within the broadcast limit. Otherwise an
    extra pass over `df` finds the hot keys. Their rows are salted by input partition id, and the
    matching lookup rows are replicated for each salt value.
    """
    keys, (materialized, is_small) = list(keys), _checkpoint_and_check_size(lookup_df)
    if is_small:
        return df.join(broadcast(materialized), keys, how)
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / _rows_per_salt(df)).alias("_ways")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter("_ways > 1")
            .orderBy(desc("_ways"), *keys)
            .limit(_MAX_SALTED_KEYS)
        )
    )
    num_salts = coalesce("_ways", lit(1))
    # Null join keys never match, so their rows can take any salt.
    has_null_key = any_of(col(key).isNull() for key in keys)
    salt = when(has_null_key, spark_partition_id()).otherwise(
        spark_partition_id() % num_salts
    )
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_ways")
    replicated = (
        materialized.join(hot_keys, keys, "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_ways")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _rows_per_salt(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return a checkpoint of `df` and whether its estimated size is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        (_size(col(f"`{field.name}`"), field.dataType) for field in df.schema), lit(16)
    )
    materialized, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return materialized, (metrics["size"] or 0) <= limit


def _size(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, as a plain integer for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(data_type, StructType):
        return sum(
            (_size(value[field.name], field.dataType) for field in data_type), 16
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        element_bytes = _size(get(value, 0), element_type)
        if isinstance(element_bytes, int):
            array_bytes = array_size(value).cast("bigint") * element_bytes
        else:
            array_bytes = aggregate(
                value,
                lit(0).cast("bigint"),
                lambda acc, x: acc + _size(x, element_type),
            )
        return coalesce(array_bytes, lit(0)) + 16
    if isinstance(data_type, MapType | VariantType):
        raise TypeError(f"Cannot bound the size of a {data_type.simpleString()} column")
    return 8


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    count_col: str,
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, which has one row per `key` with that key's row count in `count_col`.

    The rows of a hot key are salted by a hash of `salt_by`, with the number of salts proportional to the
    row count, and only that key's row of `groups` is replicated. `groups` is read twice, so pass a
    checkpoint or a stored table.
    """
    num_salts = greatest(ceil(col(count_col) / _rows_per_salt(df)), lit(1))
    hot_keys = (
        groups.filter(num_salts > 1)
        .orderBy(desc(count_col), key)
        .limit(_MAX_SALTED_KEYS)
        .select(key, num_salts.alias("_ways"))
    )
    salt = pmod(xxhash64(salt_by), coalesce("_ways", lit(1)))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_ways", "_salt")


def label_by_range(value: ColumnOrName, ranges: Sequence[LabelledRange]) -> Column:
    """Return the label of the first (low, high, label) range that contains the value. Bounds are inclusive.

    For a short list this expression replaces a range join, which Spark would run as a nested loop join.
    """
    value = as_column(value)
    matches = (when(value.between(low, high), label) for low, high, label in ranges)
    return coalesce(*matches, lit(None).cast("string"))
