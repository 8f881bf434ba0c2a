"""Test water-filling allocation against hand-computed targets, and the sampling that meets those targets."""

from collections import Counter

import pytest

from recordmill.llm import expected_sql, queries
from recordmill.llm.mixing import (
    cycling_weights,
    mix_documents,
    plan_mix,
    source_targets,
)
from tests.llm.support import LARGE_DATA_SETTINGS, frame
from tests.support import (
    assert_same_rows,
    run_sql,
    sample_data_dir,
    settings,
    to_sorted_tuples,
)

COLUMNS = "doc_id source text"


def test_sample_targets_match_sql_and_are_met_within_half_a_document(spark):
    data_dir = sample_data_dir("sf0.01")
    mix = queries.source_mix(spark, data_dir).toArrow()
    assert_same_rows(
        mix.drop(["taken", "source", "copies"]),
        run_sql(expected_sql.SOURCE_TARGETS, data_dir),
    )
    for _, source_rows in mix.to_pandas().groupby("source"):
        assert (
            abs(source_rows["taken"].sum() - source_rows["target"].max())
            <= source_rows["size"].max() / 2
        )
        assert source_rows["copies"].max() <= min(2, source_rows["copies"].min() + 1)


@pytest.mark.parametrize(
    ("budget_ratio", "targets"),
    [
        (0.05, [20, 20, 10, 0, 0]),
        (1, [20, 380, 600, 0, 0]),
        (5, [20, 380, 1400, 0, 0]),
        (0, [0] * 5),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, budget_ratio, targets
):
    rows = [
        ("a", 10, 2.0),
        ("b", 190, 2.0),
        ("c", 700, 1.0),
        ("d", 100, 0.0),
        ("e", 0, 9.0),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    assert to_sorted_tuples(
        source_targets(sources_df, budget_ratio, 2), "source", "target"
    ) == list(zip("abcde", targets))


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        source_targets(
            spark.sql("SELECT 'a' AS source, 1L AS source_size, -1D AS weight"), 1, 2
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = frame(
        spark, [(1, source, "") for source in (None, "é", "a", "Z", "a")], COLUMNS
    )
    assert to_sorted_tuples(cycling_weights(docs_df, (3, 1, 2))) == [
        (None, 3),
        ("Z", 3),
        ("a", 1),
        ("é", 2),
    ]


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = frame(
        spark,
        [
            (doc_id, "hot" if doc_id % 10 else None, "two words")
            for doc_id in range(400)
        ],
        COLUMNS,
    )
    weights_df = spark.createDataFrame(
        [("hot", 5.0), (None, 1.0)], "source string, weight double"
    )

    def sample_documents(df, seed):
        mixed_df = mix_documents(
            df, weights_df, budget_ratio=0.9, max_epochs=2, seed=seed
        )
        assert mixed_df.columns == docs_df.columns
        return to_sorted_tuples(mixed_df, "source", "doc_id")

    baseline = sample_documents(docs_df, 0)
    assert Counter(source for source, _ in baseline) == {"hot": 300, None: 60}
    assert (
        sample_documents(docs_df.repartition(7), 0)
        == baseline
        != sample_documents(docs_df, 1)
    )


def test_skewed_source_is_spread_across_tasks_without_broadcast(spark, events):
    # All 4096 block summaries of a source are shuffled to one task, so the source needs far more rows than that.
    ids_df = spark.range(40_000, numPartitions=48)
    docs_df = ids_df.selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'rare', NULL) AS source", "'two words' AS text"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        mixed_df = mix_documents(
            docs_df, cycling_weights(docs_df, (1, 9)), budget_ratio=1.5, max_epochs=2
        )
        assert Counter(to_sorted_tuples(mixed_df, "source")) == {
            ("rare",): 6000,
            (None,): 54_000,
        }
    assert events.largest_task_input() < 10_000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "w " * 10**6),
        (2, "a", None),
        (3, "b", ""),
        (4, "c", "z"),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1)], "source string, weight int"
    )
    plan_df = plan_mix(
        frame(spark, rows, COLUMNS), weights_df, budget_ratio=9, max_epochs=3
    )
    assert to_sorted_tuples(plan_df, "doc_id", "size", "copies") == [
        (None, 10**6, 3),
        *[(1, 2, 3)] * 2,
        (2, 0, 3),
        (3, 0, 0),
        (4, 1, 0),
    ]


def test_handles_empty_input(spark):
    docs_df = frame(spark, [], COLUMNS)
    assert mix_documents(
        docs_df, cycling_weights(docs_df, [1]), budget_ratio=1, max_epochs=1
    ).isEmpty()
