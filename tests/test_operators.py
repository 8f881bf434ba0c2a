"""Test the generic operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    floor,
    least,
    lit,
    repeat,
    struct,
)

from recordmill.errors import DataQualityError
from recordmill.operators import calendar, correlation, distributions, quality, ranking
from recordmill.operators.components import connected_components
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from recordmill.operators.sequences import asof_join, with_preceding_aggregates
from tests.support import settings, to_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still exercise cross-partition logic."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("block_size", [None, 1, 7, 1000])
def test_preceding_aggregates_span_block_boundaries(spark, block_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), ts, rng.choice([None, None, ts % 11]))
        for ts in range(-50, 150)
    ]
    value_col = col("value")
    result_df = with_preceding_aggregates(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        earliest={"first": value_col},
        latest={"last": value_col},
        sums={"sum": value_col},
        block=None if block_size is None else floor(col("at") / block_size),
    )
    expected = []
    for key, ts, _ in rows:
        preceding = [v for k, t, v in rows if k == key and t < ts and v is not None]
        expected.append(
            (ts, preceding[0], preceding[-1], sum(preceding))
            if preceding
            else (ts, None, None, None)
        )
    assert to_sorted_tuples(result_df, "at", "first", "last", "sum") == expected


def test_asof_join_allows_exact_matches_and_keeps_unmatched_left_rows(spark):
    right_df = spark.createDataFrame(
        [("a", 2, 1), ("a", 5, None), ("a", None, 9), ("b", 1, 3)],
        "key string, at int, v int",
    )
    left_rows = [("a", None), ("a", 1), *[("a", 2)] * 40, ("a", 4), ("a", 6), ("c", 9)]
    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key string, at int"), right_df, ["key"], "at"
    )
    assert to_sorted_tuples(joined_df) == [
        (*row, 1 if row[1] in (2, 4) else None) for row in left_rows
    ]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).withColumn("key", least(col("id") % 5, lit(2)))
    assert to_sorted_tuples(
        ranking.number_rows(df, [desc("id")], "n", 0), "n", "id"
    ) == [(n, 499 - n) for n in range(500)]
    counts_by_key = Counter()
    for _, key, row_number in to_sorted_tuples(
        ranking.number_within_groups(df, "key", ["id"], "n"), "id", "key", "n"
    ):
        counts_by_key[key] += 1
        assert row_number == counts_by_key[key]


@pytest.mark.parametrize("count", [2, 1200])
def test_top_per_group(spark, count):
    top_df = ranking.top_per_group(
        spark.range(5000).withColumn("key", col("id") % 2),
        ["key"],
        ["id"],
        count,
        "rank",
    )
    assert to_sorted_tuples(top_df, "id", "rank") == [
        (n, n // 2 + 1) for n in range(2 * count)
    ]


def test_drops_all_rows_with_duplicate_non_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "key string")
    assert to_sorted_tuples(ranking.drop_rows_with_duplicate_keys(df, "key")) == [
        (None,),
        (None,),
        ("b",),
    ]


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(
        [("big", n) for n in range(4)] + [("one", 9), (None, 8)], "key string, id int"
    )

    def draw_sample(input_df, seed):
        return to_sorted_tuples(
            ranking.sample_with_replacement(input_df, "key", "id", 4000, seed),
            "key",
            "draw_no",
            "id",
        )

    sample = draw_sample(df, 1)
    assert [row[:2] for row in sample] == [
        (key, n) for key in ("big", "one") for n in range(1, 4001)
    ]
    big_group_ids = [row[2] for row in sample[:4000]]
    assert all(
        190 < count < 310
        for count in Counter(zip(big_group_ids, big_group_ids[1:])).values()
    )
    assert set(big_group_ids) == {0, 1, 2, 3} and {row[2] for row in sample[4000:]} == {
        9
    }
    assert (
        sample
        == draw_sample(df.orderBy(desc("id")).repartition(3), 1)
        != draw_sample(df, 2)
    )


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"spread": rng.normal(size=301), "tied": rng.integers(0, 4, 301)}
    )
    quantiles = {"q0": 0.0, "q33": 1 / 3, "q999": 0.999, "q100": 1.0}
    df = spark.createDataFrame(pdf).withColumn("empty", lit(None).cast("int"))
    stats_by_column = {
        row[0]: row[1:]
        for row in to_sorted_tuples(
            distributions.describe_numbers(df, df.columns, quantiles)
        )
    }
    for name, column in pdf.items():
        expected = [
            301,
            column.mean(),
            column.std(),
            column.min(),
            column.max(),
            *column.quantile([*quantiles.values()]),
        ]
        assert stats_by_column[name] == pytest.approx(expected)
    assert stats_by_column["empty"] == (0, *[None] * 8)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 1, 2, 6], [(0, 0.0, 2, 0.5), (1, 2.0, 1, 0.75), (2, 4.0, 1, 1.0)]),
        ([5, 5], [(0, 5.0, 2, 1.0), (1, 5.0, 0, 1.0), (2, 5.0, 0, 1.0)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    assert (
        to_sorted_tuples(
            distributions.histogram(spark.createDataFrame(zip(values), "n int"), "n", 3)
        )
        == expected
    )


def test_crosstab_zero_fills_cells_and_always_includes_grand_total(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "y")], "down string, across string"
    )
    cells = {
        (row_label, col_label): count
        for row_label, col_label, count in to_sorted_tuples(
            distributions.crosstab_with_margins(df, *df.columns)
        )
    }
    grid = [
        [cells[row_label, col_label] for col_label in ("x", "y", "All")]
        for row_label in ("a", "b", "All")
    ]
    assert grid == [[2, 0, 2], [0, 1, 1], [2, 1, 3]]
    assert to_sorted_tuples(
        distributions.crosstab_with_margins(df.limit(0), *df.columns)
    ) == [("All", "All", 0)]


def test_fill_periods_per_key_or_over_common_span(spark):
    totals_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 3, 6), (None, 2, 7)], "key string, year int, n int"
    )
    expected_per_key = [(None, 2, 7), ("a", 1, 5), ("a", 2, None), ("a", 3, 6)]
    assert (
        to_sorted_tuples(calendar.fill_periods(totals_df, ["key"], "year", lit(1)))
        == expected_per_key
    )
    common_span_df = calendar.fill_periods(
        totals_df, ["key"], "year", lit(1), common_span=True
    )
    assert set(to_sorted_tuples(common_span_df)) == {
        *expected_per_key,
        (None, 1, None),
        (None, 3, None),
    }


def test_weeks_end_on_sunday(spark):
    days_df = spark.createDataFrame(
        [(date(2024, 1, day),) for day in (1, 7, 8)], "day date"
    )
    assert to_sorted_tuples(days_df.select(calendar.week_ending("day"))) == [
        (date(2024, 1, day),) for day in (7, 7, 14)
    ]


def test_expand_range_handles_long_and_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(-3, 9000), (5, 4), (None, 1)], "low bigint, high bigint"
    )
    assert to_sorted_tuples(
        calendar.expand_range(ranges_df, col("low"), col("high"), "n"), "n"
    ) == [*zip(range(-3, 9001))]


def test_correlations_use_overlapping_periods_only(spark):
    rng = np.random.default_rng(3)
    wide_pdf = pd.DataFrame(
        1e6 + rng.normal(size=(30, 12)), columns=[f"s{n:02d}" for n in range(12)]
    )
    wide_pdf = wide_pdf.assign(flat=0.1).mask(rng.random((30, 13)) < 0.3)
    series_df = spark.createDataFrame(
        wide_pdf.stack().rename_axis(["period", "key"]).reset_index(name="value")
    )
    overlap_counts = wide_pdf.notna().T.astype(int) @ wide_pdf.notna().astype(int)
    expected = wide_pdf.corr()

    def assert_matches_pandas(rows):
        for a, b, count, value in rows:
            assert count == overlap_counts.at[a, b]
            assert (
                value is None
                if "flat" in (a, b)
                else value == pytest.approx(expected.at[a, b], abs=1e-8)
            )

    matrix = to_sorted_tuples(
        correlation.correlation_matrix(
            series_df, 3 * correlation.SERIES_PER_TILE, min_common=15
        )
    )
    assert [row[:2] for row in matrix] == sorted(
        (a, b)
        for a in wide_pdf
        for b in wide_pdf
        if a < b and overlap_counts.at[a, b] >= 15
    )
    assert_matches_pandas(matrix)
    target_correlations = to_sorted_tuples(
        correlation.correlate_with_targets(series_df, series_df.where("key = 's03'"))
    )
    assert len(target_correlations) == 12
    assert_matches_pandas(target_correlations)


def test_connected_components_converge_on_chain_and_star_graphs(spark):
    nodes = list(range(400))
    random.Random(4).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_primary_and_foreign_key_checks(spark):
    df = spark.createDataFrame(zip(["a", "a", "b", "c", None, None]), "key string")
    assert to_sorted_tuples(quality.check_primary_key("pk", df, ["key"])) == [
        ("pk", 1, 2, 2, False)
    ]
    parent_df = spark.createDataFrame(zip(["b", "b", "z", None]), "key string")
    assert to_sorted_tuples(
        quality.check_foreign_key("fk", df, ["key"], parent_df)
    ) == [("fk", 2, 3, 2, False)]
    with pytest.raises(DataQualityError, match="Orphans: c"):
        quality.require_no_violations(df.where("key = 'c'"), "Orphans")


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000_000, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_broadcast_depends_on_measured_size_of_nested_values(
    spark, events, limit, join
):
    lookup_df = spark.range(10).withColumn(
        "texts", array_repeat(struct(repeat(col("id").cast("string"), 1000)), 10)
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert (
            len(spark.range(100).join(broadcast_if_small(lookup_df), "id").collect())
            == 10
        )
    assert join in events.plans()


def test_with_columns_once_evaluates_all_expressions_against_input_columns(spark):
    columns = {"id": col("id") + 100} | {f"c{n}": col("id") + n for n in range(8)}
    assert to_sorted_tuples(with_columns_once(spark.range(1), **columns)) == [
        (100, *range(8))
    ]
