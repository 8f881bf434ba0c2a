"""Test that each stage of the corpus pipeline is applied to the output of the previous stage."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    frame,
    brute_force_components,
    random_text,
    meets_jaccard_threshold,
    sample,
    build_shingles,
    split_words,
)
from tests.support import assert_same_rows, sample_data_dir


def test_each_stage_transforms_previous_stage_output(spark):
    result_df = corpus_pipeline.run(spark, sample_data_dir("sf0.001"))
    output_dir = Path(urlparse(result_df.inputFiles()[0]).path).parents[1]
    stage_tables = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES
    ]
    docs_by_id = {doc["doc_id"]: doc for doc in sample("documents", "sf0.001")}
    for table in [*stage_tables[:-1], stage_tables[-1].drop(["shard", "slot"])]:
        assert all(row == docs_by_id[row["doc_id"]] for row in table.to_pylist())
    high_quality_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        sorted(table["doc_id"].to_pylist()) for table in stage_tables
    )

    assert all(
        (label["doc_id"] in high_quality_ids) == label["quality"]
        for label in sample("labels", "sf0.001")
    )
    shingle_sets = [
        build_shingles(docs_by_id[doc_id]["text"], 5) for doc_id in high_quality_ids
    ]
    assert deduplicated_ids == sorted(
        set(
            brute_force_components(
                high_quality_ids,
                lambda i, j: meets_jaccard_threshold(shingle_sets[i], shingle_sets[j]),
            )
        )
    )
    items = [item["text"] for item in sample("benchmark", "sf0.001")]
    assert decontaminated_ids == [
        doc_id
        for doc_id in deduplicated_ids
        if not any(item in docs_by_id[doc_id]["text"] for item in items)
    ]
    assert (
        len(docs_by_id)
        > len(high_quality_ids)
        > len(deduplicated_ids)
        > len(decontaminated_ids)
    )

    words_before, words_after = (
        sum(len(split_words(docs_by_id[doc_id]["text"])) for doc_id in ids)
        for ids in (decontaminated_ids, mixed_ids)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert (
        set(mixed_ids) <= set(decontaminated_ids)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert sharded_ids == mixed_ids and set(
        stage_tables[-1]["shard"].to_pylist()
    ) == set(range(40))


def test_edge_case_rows_and_conflicting_columns_pass_through_unchanged(spark, tmp_path):
    rng = random.Random(1)
    item = random_text(rng, 20)
    long_text = random_text(rng, 100_000)
    expected_rows = [
        (None, "a", "no id"),
        (1, "a", None),
        (2, "a", ""),
        (3, None, long_text),
        (4, "a", "two words"),
    ]
    docs_df = frame(
        spark,
        [*expected_rows, expected_rows[-1], (5, "a", "TWO  words"), (6, "b", item)],
        "doc_id source text",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, [(None, 0), (1, None)], "doc_id quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    frame(spark, [(None, item), (1, None)], "item_id text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.select("shard", "slot").distinct().count() == result_df.count()
    expected_df = frame(spark, expected_rows, "doc_id source text").drop("shard")
    assert_same_rows(result_df.drop("shard", "slot").distinct(), expected_df)


def test_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_data_dir('sf0.001')}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
