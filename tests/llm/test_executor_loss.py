"""Test that results relying on row numbering or iteration are unchanged after all shuffle output is lost."""

import pytest

from recordmill.llm import queries
from tests.support import sample_data_dir


@pytest.mark.parametrize(
    "query", [queries.text_duplicates, queries.shard_manifest, queries.source_mix]
)
def test_result_is_reproducible_after_executor_loss(spark, query):
    result_df = query(spark, sample_data_dir("sf0.001"))
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert expected and sorted(result_df.collect()) == expected
