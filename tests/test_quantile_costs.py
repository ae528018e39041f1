"""Tests that exact quantiles keep shuffle volume low regardless of group and file counts."""

from pyspark.sql.functions import col, floor, lit

from airloom.operators.quantiles import Distribution
from airloom.plans.relative_labels import station_quantiles
from tests.costs import HOURS, STATIONS, measure_cost, make_hourly_readings

GROUPS, VALUES = 8000, 9


def make_cross_partition_groups(spark):
    """Build groups containing the values 0 to 8, with each value in a different partition."""
    return spark.range(0, GROUPS * VALUES, numPartitions=VALUES).select(
        (col("id") % GROUPS).alias("group"),
        floor(col("id") / GROUPS).cast("double").alias("value"),
        lit(1).alias("weight"),
    )


def test_skew_detection_shuffles_fewer_rows_than_groups(spark):
    distribution = Distribution(
        make_cross_partition_groups(spark), ["group"], values_per_task=20_000
    )
    planning_cost = measure_cost(spark, lambda: distribution.quantiles([0.5]).columns)
    assert 0 < planning_cost.shuffled_rows < GROUPS / 10


def test_ranking_encodes_measure_names_as_integers(spark):
    df = make_hourly_readings(spark).withColumn("temp", col("temp") + 10)
    quantiles_df = station_quantiles(df, ["temp", "no"])
    (plan,) = measure_cost(spark, lambda: quantiles_df).plans
    assert "struct<stationid:string,measure:int,value:double,weight:bigint>" in plan
    actual = quantiles_df.groupBy("measure", "n", "q20", "q80").count().collect()
    assert sorted(actual) == [
        ("no", HOURS, 0, 2, STATIONS),
        ("temp", HOURS, 10, 12, STATIONS),
    ]
