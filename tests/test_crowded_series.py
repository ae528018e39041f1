"""Tests that dense time series scale by adding tasks while task size stays bounded."""

from pyspark.sql.functions import spark_partition_id

from airloom.operators import placement, windows
from airloom.plans.guideline_labels import co_rolling_mean
from tests.costs import make_hourly_readings
from tests.support import assert_same_rows


def test_dense_days_are_partitioned_by_row_count(spark, monkeypatch):
    readings_df = make_hourly_readings(spark, hours=3000)
    expected = co_rolling_mean(readings_df).toArrow()
    monkeypatch.setattr(windows, "MAX_SLAB_ROWS", 10)
    monkeypatch.setattr(placement, "USUAL_TASK_ROWS", 2000)
    actual = (
        co_rolling_mean(readings_df).withColumn("task", spark_partition_id()).toArrow()
    )
    assert actual["task"].to_pandas().value_counts().max() < 3000
    assert_same_rows(actual.drop_columns("task"), expected)
