"""Helpers and synthetic station data for measuring the cost of Spark queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from airloom import schema
from airloom.functions.clock import from_epoch_hour

STATIONS, HOURS = 20, 1000
ROW_COUNT = STATIONS * HOURS
# 2021-12-10 00:00 in hours since the Unix epoch.
_FIRST_HOUR = 455_304


@dataclass
class QueryCost:
    """Physical plans of the executed queries and the total number of rows they shuffled."""

    plans: list[str]
    shuffled_rows: int


def measure_cost(spark: SparkSession, workload: Callable[[], object]) -> QueryCost:
    """Run ``workload`` and return its cost, forcing evaluation if it returns a DataFrame."""
    jvm_context = spark._jsc.sc()

    def list_executions():
        jvm_context.listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()
    if isinstance(result := workload(), DataFrame):
        result.write.format("noop").mode("overwrite").save()
    plans = []
    stage_ids = set()
    newest_first = list_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())
        stage_ids.update(map(int, execution.stages().mkString(" ").split()))
    tracker = spark.sparkContext.statusTracker()
    stage_attempts = (
        jvm_context.statusStore().lastStageAttempt(s)
        for s in stage_ids
        if tracker.getStageInfo(s)
    )
    return QueryCost(
        plans, sum(stage.shuffleWriteRecords() for stage in stage_attempts)
    )


def make_hourly_readings(spark: SparkSession, hours: int = HOURS) -> DataFrame:
    """Generate synthetic hourly readings around the start of 2022."""
    row_id = col("id")
    return spark.range(0, STATIONS * hours, numPartitions=2).select(
        floor(row_id / hours).cast("string").alias("stationid"),
        from_epoch_hour((row_id % hours + _FIRST_HOUR).cast("int")).alias("obsdate"),
        *((row_id % 3).cast("double").alias(name) for name in schema.MEASURES),
    )
