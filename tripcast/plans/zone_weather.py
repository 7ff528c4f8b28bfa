"""Trips next to the weather of the city their pickup zone belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.operators.joins import lookup_join
from tripcast.operators.weather import (classify_payloads, json_number, payload_record_columns,
                                        select_where)
from tripcast.plans.weather_reports import daily_weather_from_payloads
from tripcast.schemas import WEATHER_FIELDS

OBSERVED_FIELDS = ["description_temps", "temperature", "vitesse_vent_m_per_sec",
                   "precipitations_1h_mm_per_h"]


def _with_city(trips: DataFrame, zone_cities: DataFrame) -> DataFrame:
    """Add the city of the pickup zone; null where the zone is unknown or has none."""
    lookup = zone_cities.select(F.col("zone_id").alias("_zone_id"), "city_id")
    return lookup_join(trips, lookup, F.col("pickup_location_id") == F.col("_zone_id")).drop("_zone_id")


def zone_hourly_weather_demand(current: DataFrame, zone_cities: DataFrame,
                               payloads: DataFrame) -> DataFrame:
    """Trips per pickup zone, date and hour, with that day's first weather poll of the zone's city.

    Trips are counted before anything is joined, so a busy zone is folded
    map-side.  Missing pickups form groups, and groups without weather stay.
    """
    demand = current.groupBy(
        "pickup_location_id", F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips"))
    fields = ["description_temps", "temperature", "precipitations_1h_mm_per_h"]
    weather = daily_weather_from_payloads(payloads).select(
        "city_id", F.col("obs_date").alias("pickup_date"), *fields)
    return _with_city(demand, zone_cities).join(weather, ["city_id", "pickup_date"], "left").select(
        "pickup_location_id", "pickup_date", "pickup_hour", "trips", "city_id", *fields)


def city_observations(payloads: DataFrame) -> DataFrame:
    """Valid polls by city and local wall-clock time; of polls at one time, the largest poll_id."""
    v = F.col("_v")
    seconds = (json_number(v, "$.dt") + json_number(v, "$.timezone")).try_cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = classify_payloads(payloads).withColumn(
        "observed_at", epoch + F.make_dt_interval(secs=seconds))
    fields = dict(zip(WEATHER_FIELDS, payload_record_columns(v)))
    polls = select_where(timed, F.col("reject_reason").isNull() & F.col("observed_at").isNotNull(),
                         ["city_id", "observed_at", "poll_id", *[fields[f] for f in OBSERVED_FIELDS]])
    best = F.max(F.struct("poll_id", *OBSERVED_FIELDS)).alias("_b")
    return polls.groupBy("city_id", "observed_at").agg(best).select("city_id", "observed_at", "_b.*")


def _hour_number(time: str) -> Column:
    """Hours since 1970 of a wall-clock time, whatever the session zone."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date"))
    return days * 24 + F.hour(time)


def trips_with_observed_weather(current: DataFrame, zone_cities: DataFrame,
                                payloads: DataFrame) -> DataFrame:
    """Every trip with the last weather observed in its city at or before pickup.

    An as-of join in hourly steps.  The observations of a city's hour (at most
    one per second) are kept as a sorted list, together with the last one from
    any earlier hour.  A trip joins its own hour and takes the latest entry not
    after its pickup.  So a city with nearly all trips is spread over its hours,
    and no trip meets more observations than one hour has.
    """
    trips = _with_city(current.select("trip_id", "tpep_pickup_datetime", "pickup_location_id"),
                       zone_cities).withColumn("_hour", _hour_number("tpep_pickup_datetime"))
    entry = ["observed_at", "poll_id", *OBSERVED_FIELDS]
    seen = city_observations(payloads).groupBy("city_id", _hour_number("observed_at").alias("_hour")).agg(
        F.sort_array(F.collect_list(F.struct(*entry))).alias("_seen"))
    hours = trips.select("city_id", "_hour").dropna().distinct().join(seen, ["city_id", "_hour"], "full")
    # One row per city and hour at most, so the running value is over a short list.
    earlier = Window.partitionBy("city_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn(
        "_before", F.last(F.element_at("_seen", -1), ignorenulls=True).over(earlier))
    within = F.filter("_seen", lambda s: s["observed_at"] <= F.col("tpep_pickup_datetime"))
    last = F.coalesce(F.try_element_at(within, F.lit(-1)), F.col("_before"))
    return trips.join(hours, ["city_id", "_hour"], "left").withColumn("_last", last).select(
        "trip_id", "tpep_pickup_datetime", "pickup_location_id", "city_id", "_last.poll_id",
        "_last.observed_at", *[f"_last.{f}" for f in OBSERVED_FIELDS])
