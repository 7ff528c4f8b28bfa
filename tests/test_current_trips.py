"""The latest-file rule that every current-trip report and the fact rely on."""

import datetime as dt

from pyspark.sql import functions as F

from tripcast.operators.trips import build_trip_fact, current_trips
from tripcast.schemas import RAW_TRIP_COLUMNS
from tripcast.sources import read_table


def test_one_row_per_trip_from_its_latest_month(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "taxi_trips")
    cur = current_trips(raw)
    assert cur.columns == RAW_TRIP_COLUMNS[:1] + ["source_month"] + \
        [c for c in RAW_TRIP_COLUMNS if c not in ("trip_id", "source_month")]
    n_ids = raw.filter(F.col("trip_id").isNotNull()).select("trip_id").distinct().count()
    assert cur.count() == n_ids == cur.select("trip_id").distinct().count()
    latest = raw.groupBy("trip_id").agg(F.max("source_month").alias("m"))
    assert cur.join(latest, "trip_id").filter(F.col("m") != F.col("source_month")).count() == 0
    # the kept row is one of the raw rows (null-safe match on every column)
    full = cur.join(raw, [cur[c].eqNullSafe(raw[c]) for c in RAW_TRIP_COLUMNS], "left_semi")
    assert full.count() == n_ids


def test_choice_among_differing_rows_is_repeatable(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "taxi_trips")
    zones = read_table(spark, f"{data_dir}/odd", "taxi_zones")
    a = build_trip_fact(raw, zones)
    b = build_trip_fact(raw.repartition(7), zones)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_corrections_replace_and_copies_collapse(spark):
    t = dt.datetime(2023, 1, 5, 10)
    base = dict.fromkeys(RAW_TRIP_COLUMNS)
    rows = []
    for trip_id, month, fare in [(1, "2023-01", 10.0), (1, "2023-01", 10.0), (1, "2023-02", 12.0),
                                 (2, "2023-01", 5.0), (2, "2023-01", 5.0), (None, "2023-03", 1.0)]:
        r = dict(base, trip_id=trip_id, source_month=month, fare_amount=fare,
                 tpep_pickup_datetime=t)
        rows.append(tuple(r[c] for c in RAW_TRIP_COLUMNS))
    from tripcast.schemas import RAW_TRIPS
    raw = spark.createDataFrame(rows, RAW_TRIPS)
    got = {r.trip_id: (r.source_month, r.fare_amount)
           for r in current_trips(raw, ["fare_amount"]).collect()}
    assert got == {1: ("2023-02", 12.0), 2: ("2023-01", 5.0)}
