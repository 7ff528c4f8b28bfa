"""As-of weather, weather history, demand forecast and incremental refresh on small rows."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.plans import jobs
from tripcast.plans.demand_forecast import forecast_zone_demand
from tripcast.sources import read_table
from tripcast.sources.trips import TripSchemaError, read_raw_trips


def test_forecast_beats_repeating_last_week(spark):
    rng = np.random.default_rng(3)
    start = datetime(2023, 12, 1)
    rows = []
    # Made-up demand with a weekly pattern: a busy zone, a quiet one, and clock errors.
    for zone, level in ((1, 4.0), (2, 0.2)):
        rates = level * rng.gamma(1.0, 1.0, 168)
        for hour in range(-168 * 8, 168):
            at = start + timedelta(hours=hour, minutes=5)
            rows += [(at, zone)] * int(rng.poisson(rates[hour % 168]))
    rows += [(datetime(2008, 1, 1), 1), (datetime(2041, 1, 1), 9), (None, 1), (start, None)]
    schema = "tpep_pickup_datetime timestamp_ntz, pickup_location_id bigint"
    trips = spark.createDataFrame(rows, schema)
    got = forecast_zone_demand(trips, start).toPandas()
    assert len(got) == 2 * 168 and (got.predicted_trips >= 0).all()
    assert got.trips.sum() == sum(1 for t, z in rows if z and t and start <= t < start + timedelta(days=7))
    count = {}
    for t, z in rows:
        if t and z:
            key = (z, t.replace(minute=0))
            count[key] = count.get(key, 0) + 1
    naive = [count.get((r.pickup_location_id, r.hour_start - timedelta(days=7)), 0) for r in got.itertuples()]
    assert ((got.predicted_trips - got.trips) ** 2).sum() < ((np.array(naive) - got.trips) ** 2).sum()
    before = forecast_zone_demand(trips.where(F.col("tpep_pickup_datetime") < F.lit("2023-12-01")), start)
    key = ["pickup_location_id", "hour_start"]
    same = before.toPandas().sort_values(key).predicted_trips.to_numpy()
    assert np.allclose(same, got.sort_values(key).predicted_trips.to_numpy())


def test_forecast_without_earlier_trips_is_empty(spark):
    schema = "tpep_pickup_datetime timestamp_ntz, pickup_location_id bigint"
    assert forecast_zone_demand(spark.createDataFrame([], schema)).count() == 0


def test_a_column_missing_from_any_file_is_named(spark, scratch):
    for k, columns in enumerate((["trip_id", "tip_amount"], ["trip_id"], ["trip_id", "tip_amount"])):
        spark.range(1).select(*[F.lit(1).cast("bigint" if c == "trip_id" else "double").alias(c)
                                for c in columns]).write.parquet(f"{scratch}/trips/part={k}")
    with pytest.raises(TripSchemaError, match="tip_amount.*part=1"):
        read_raw_trips(spark, f"{scratch}/trips", ["trip_id", "tip_amount"])
    assert read_raw_trips(spark, f"{scratch}/trips", ["trip_id"]).count() == 3


def test_hourly_demand_counts_every_trip(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.run_zone_hourly_weather_demand(spark, tables)
    trips = read_table(spark, tables, "taxi_trips").select("trip_id").distinct().count()
    assert got.agg(F.sum("trips")).first()[0] == trips
    assert jobs.run_trips_with_observed_weather(spark, tables).count() == trips
