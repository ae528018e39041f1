"""Scalability tests for broadcast size checks, salting, pruning and shared scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from airloom import schema
from airloom.operators.joins import BROADCAST_SETTING, Lookup
from airloom.plans import queries
from airloom.plans.geocoding import lookup_resolved
from airloom.plans.guideline_labels import co_rolling_mean
from airloom.reports.queries import worst_stations_by_prefecture
from airloom.sources.scratch import CHECKPOINT_SETTING, materialize, get_shared_folder
from tests.support import assert_same_rows, timestamp_at, make_df, readings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def measure_max_partition_share(df):
    """Return the fraction of rows in the largest partition when all columns are computed."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def capture_executed_plans(spark, build_df):
    """Return the physical plans run while building and computing a DataFrame, including eager queries."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_execution_id = list_executions().last().executionId()
    build_df().write.format("noop").mode("overwrite").save()
    plans = []
    executions_newest_first = list_executions().reverseIterator()
    while (
        execution := executions_newest_first.next()
    ).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())
    return plans


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure
):
    configure({BROADCAST_SETTING: "100000"})
    keys_df = spark.range(100)
    assert Lookup(keys_df.withColumn("text", lit("x")), ["id"]).is_small
    # Repeated text compresses to almost nothing on disk but is large in memory.
    assert not Lookup(
        keys_df.withColumn("text", repeat(lit("x"), 5000)), ["id"]
    ).is_small


@pytest.mark.parametrize("hot_key", [7, None])
def test_large_lookup_join_balances_duplicate_hot_key_rows(spark, configure, hot_key):
    configure(NO_BROADCASTS | FIXED_PARTITIONS)
    join_key = when(col("id") % 2 == 0, col("id")).otherwise(lit(hot_key)).alias("id")
    facts_df = spark.range(0, 40_000, numPartitions=16).select(join_key)
    lookup_df = spark.range(30_000).withColumn("twice", col("id") * 2)
    joined_df = Lookup(lookup_df, ["id"]).attach(facts_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "id", "left"))
    assert measure_max_partition_share(joined_df) < 0.15


@pytest.mark.parametrize(
    "key", [{"obsdate": timestamp_at(3)}, {"obsdate": None}, {"stationid": None}]
)
def test_rolling_mean_balances_duplicate_readings_across_partitions(
    spark, configure, key
):
    configure(FIXED_PARTITIONS)
    unique_rows = [
        {"obsdate": timestamp_at(hour), "co": 1} for hour in range(100, 4100)
    ]
    df = readings(spark, unique_rows + [{**key, "co": 2}] * 4000).repartition(8)
    means_df = co_rolling_mean(df)
    counts = means_df.groupBy("co", "co_roll8h").count().collect()
    assert sorted(counts) == [(1, 1, 4000), (2, 2, 4000)]
    assert measure_max_partition_share(means_df) < 0.15


def test_salted_join_treats_signed_zero_coordinates_as_equal(spark):
    coordinates_df = make_df(spark, schema.GEOCACHE, [{"lat": -0.0, "lon": 0.0}] * 2000)
    cache_df = make_df(spark, schema.GEOCACHE, [{"lat": 0.0, "lon": -0.0}])
    assert (
        lookup_resolved(coordinates_df.select("lat", "lon"), cache_df)
        .where("cached")
        .count()
        == 2000
    )


def test_scans_prune_columns_and_push_down_filters(spark, small_dir, capsys):
    plan = get_query_plan(queries.trailing_daily_labels(spark, small_dir), capsys)
    assert (
        "struct<stationid:string,obsdate:timestamp_ntz,no2:double,pm25:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(stationid), IsNotNull(obsdate)]" in plan


def test_rankings_apply_partial_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(worst_stations_by_prefecture(spark, small_dir), capsys)
    assert "row_number(), 3, Partial" in plan


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
