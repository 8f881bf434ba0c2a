"""Pearson correlation between time series over their common periods.

A series table has one row per `key` and `period` with a non-null `value`. Missing periods are
never imputed, and the correlation is undefined if either series is constant over the common periods.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance for treating values as equal, which absorbs floating-point error from averaging.
_ZERO_VARIANCE_TOLERANCE = 1e-13
SERIES_PER_TILE = 64


def correlate_with_targets(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (target, key, common_periods, correlation) for every series and target, excluding self-pairs.

    The cost is linear in `series`: each row joins to at most one row per target, and the
    moments are partially aggregated before the shuffle.
    """
    pairs = series.join(
        targets.withColumnsRenamed({"key": "target", "value": "target_value"}), "period"
    )

    def has_variance(name: str) -> Column:
        return F.max(name) - F.min(name) > F.abs(F.max(name)) * _ZERO_VARIANCE_TOLERANCE

    pearson = try_divide(
        covar_pop("value", "target_value"),
        stddev_pop("value") * stddev_pop("target_value"),
    )
    correlation = when(
        has_variance("value") & has_variance("target_value"),
        greatest(least(pearson, lit(1.0)), lit(-1.0)),
    )
    return (
        pairs.where(col("key") != col("target"))
        .groupBy("target", "key")
        .agg(count("*").alias("common_periods"), correlation.alias("correlation"))
    )


def correlation_matrix(
    series: DataFrame, num_series: int, min_common: int
) -> DataFrame:
    """Return (key_a, key_b, common_periods, correlation) with key_a < key_b, for about `num_series` series.

    The matrix is split into tiles, each computed independently from two small hash buckets of series.
    Each input row is replicated once per tile in its row of the matrix, which avoids a self-join.
    """
    num_buckets = max(1, -(-num_series // SERIES_PER_TILE))
    tiled = series.withColumn("tile", pmod(xxhash64("key"), lit(num_buckets)))
    tiled = tiled.withColumn("partner", explode(sequence(lit(0), lit(num_buckets - 1))))
    tiled = tiled.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )
    key_type = series.schema["key"].dataType.simpleString()
    schema = (
        f"key_a {key_type}, key_b {key_type}, common_periods bigint, correlation double"
    )
    return tiled.groupBy("low", "high").applyInPandas(
        lambda pdf: _correlate_tile(pdf, max(min_common, 1)), schema
    )


def _correlate_tile(pdf: pd.DataFrame, min_common: int) -> pd.DataFrame:
    """Correlate all pairs of series in a diagonal tile, or only the cross-bucket pairs in an off-diagonal tile."""
    wide = (
        pdf.pivot(index=["key", "tile"], columns="period", values="value")
        .dropna(thresh=min_common)
        .sort_index()
    )
    keys, buckets = (
        wide.index.get_level_values(level).to_numpy() for level in ("key", "tile")
    )
    values = wide.to_numpy()
    on_diagonal = pdf["low"].iat[0] == pdf["high"].iat[0]
    results = []
    for i, current in enumerate(values):
        other_idx = (
            i + 1 + np.flatnonzero(on_diagonal | (buckets[i + 1 :] != buckets[i]))
        )
        others = values[other_idx][:, ~np.isnan(current)]
        counts = (~np.isnan(others)).sum(axis=1)
        eligible = counts >= min_common
        if eligible.any():
            b = others[eligible]
            a = np.where(np.isnan(b), np.nan, current[~np.isnan(current)])
            correlations = np.clip(
                (_standardize_rows(a) * _standardize_rows(b)).sum(axis=1), -1, 1
            )
            results += [
                (keys[i], *pair)
                for pair in zip(
                    keys[other_idx[eligible]], counts[eligible], correlations
                )
            ]
    return pd.DataFrame(
        results, columns=["key_a", "key_b", "common_periods", "correlation"]
    )


def _standardize_rows(values: np.ndarray) -> np.ndarray:
    """Center each row and scale it to unit norm. Missing values become 0, and constant rows become NaN."""
    centered = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    row_max = np.nanmax(values, axis=1, keepdims=True)
    row_min = np.nanmin(values, axis=1, keepdims=True)
    has_variance = row_max - row_min > np.abs(row_max) * _ZERO_VARIANCE_TOLERANCE
    return centered / np.where(
        has_variance, np.linalg.norm(centered, axis=1, keepdims=True), np.nan
    )
