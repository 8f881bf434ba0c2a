"""Check that jobs using sampled range boundaries or iteration return the same results after losing all shuffle output."""

import pytest

from recordmill.jobs import JOBS
from tests.support import sample_data_dir, settings


@pytest.mark.parametrize("name", ["bond_activity_quantiles", "water_connected_bodies"])
def test_recomputed_result_is_unchanged_after_executor_loss(spark, name):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = JOBS[name](spark, sample_data_dir("sf0.001"))
        original_rows = result_df.collect()
        spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
        assert original_rows and result_df.collect() == original_rows
