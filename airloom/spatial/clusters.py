"""Cluster colocated stations into sites, and PM2.5 exceedances into regional events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date

from airloom.functions.numeric import exceeds
from airloom.guidelines import DAILY_LIMITS
from airloom.operators.components import cluster_by_proximity
from airloom.operators.joins import Lookup
from airloom.plans.readings import daily_means
from airloom.plans.stations import get_station_positions
from airloom.sources.scratch import materialize

SITE_DISTANCE_M = 1_000.0
EVENT_DISTANCE_M = 25_000.0


def colocated_station_groups(
    stations: DataFrame, max_distance_m: float = SITE_DISTANCE_M
) -> DataFrame:
    """Group stations into sites: connected components of stations within ``max_distance_m``.

    Each site is identified by its lowest station id. Stations without coordinates are excluded.
    """
    members = materialize(
        cluster_by_proximity(get_station_positions(stations), max_distance_m)
    )
    sites = members.groupBy("cluster").agg(
        F.min("stationid").alias("site_id"), count("*").alias("site_size")
    )
    return (
        Lookup(sites, ["cluster"])
        .attach(members)
        .select("stationid", "site_id", "site_size")
    )


def regional_pm25_events(
    readings: DataFrame, stations: DataFrame, max_distance_m: float = EVENT_DISTANCE_M
) -> DataFrame:
    """Assign each station-day that exceeds the PM2.5 guideline to a regional event.

    Exceedances within ``max_distance_m`` on the same or consecutive days belong to one event,
    identified by its start date and the lowest station id on that date.
    """
    exceedances = (
        daily_means(readings, "pm25")
        .filter(exceeds("pm25", DAILY_LIMITS["pm25"]))
        .join(get_station_positions(stations), "stationid")
        .withColumn("day", unix_date("date"))
    )
    members = materialize(cluster_by_proximity(exceedances, max_distance_m, step="day"))
    events = members.groupBy("cluster").agg(
        F.min("date").alias("event_start"),
        F.min(struct("date", "stationid"))["stationid"].alias("event_stationid"),
        F.max("date").alias("event_end"),
        count("*").alias("event_size"),
    )
    enriched_df = Lookup(events, ["cluster"]).attach(members)
    return enriched_df.select(
        "stationid", "date", col("pm25").alias("pm25_daily_mean"), *events.columns[1:]
    )
