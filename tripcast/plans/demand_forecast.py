"""Forecast hourly trip demand per pickup zone from its weekly pattern."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.session import checkpoint_root

HOURS_PER_WEEK = 168


def forecast_zone_demand(current: DataFrame, start: datetime = datetime(2023, 12, 1),
                         half_life_weeks: float = 8.0, prior_trips: float = 2.0) -> DataFrame:
    """Forecast and actual trips per zone and hour of the week from ``start``.

    A zone's demand in an hour of the week is the mean over past weeks, newer
    weeks counting more (half as much every ``half_life_weeks``).  Few trips say
    little about a single hour, so the mean is drawn toward the zone's total
    spread by the hours of all zones, with the weight of ``prior_trips`` trips: a
    busy zone follows its own pattern, a quiet one the shared one.

    Trips from ``start`` on are only counted, never learned from.  Every zone
    with an earlier trip has all 168 hours.  Trips without a pickup time or zone
    are left out.
    """
    time = "tpep_pickup_datetime"
    days = F.datediff(F.to_date(time), F.lit(start.date())).cast("bigint")
    first = start.hour * 3600 + start.minute * 60 + start.second
    seconds = days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time) - first
    hours = F.floor(seconds / 3600)
    checkpoint_root(current.sparkSession)
    hourly = (current.where(F.col(time).isNotNull() & F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_location_id", F.floor(hours / HOURS_PER_WEEK).alias("_week"),
                       F.pmod(hours, F.lit(HOURS_PER_WEEK)).cast("int").alias("_hour"))
              .agg(F.count(F.lit(1)).alias("trips"))).checkpoint()

    past = hourly.where("_week < 0")
    weeks = [r[0] for r in past.select("_week").distinct().collect()]  # one per calendar week
    newest = max(weeks, default=0)
    total_weight = sum(0.5 ** ((newest - w) / half_life_weeks) for w in weeks)
    weight = F.pow(F.lit(0.5), (F.lit(newest) - F.col("_week")) / half_life_weeks)
    learned = past.groupBy("pickup_location_id", "_hour").agg(F.sum(weight * F.col("trips")).alias("_own"))
    everything = learned.agg(F.sum("_own")).first()[0] or 1.0

    grid = past.select("pickup_location_id").distinct().withColumn(
        "_hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
    of_zone = F.sum("_own").over(Window.partitionBy("pickup_location_id"))
    of_hour = F.sum("_own").over(Window.partitionBy("_hour"))
    # Weighted trips that this hour would have if the zone followed the shared pattern.
    cells = grid.join(learned, ["pickup_location_id", "_hour"], "left").fillna(0.0, ["_own"]).withColumn(
        "_shared", of_zone * of_hour / everything)
    mean = F.col("_shared") / (total_weight or 1.0)
    predicted = mean * (prior_trips + F.col("_own")) / (prior_trips + F.col("_shared"))
    actual = hourly.where("_week = 0").select("pickup_location_id", "_hour", "trips")
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    return cells.join(actual, ["pickup_location_id", "_hour"], "left").select(
        "pickup_location_id", (begin + F.make_dt_interval(hours=F.col("_hour"))).alias("hour_start"),
        F.coalesce("trips", F.lit(0)).alias("trips"), predicted.alias("predicted_trips"))
