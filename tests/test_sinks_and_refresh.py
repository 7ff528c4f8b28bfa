"""Lake landings, fact merges, the whole refresh and the duration model."""

import glob

from pyspark.sql import functions as F
from tripcast.plans import jobs
from tripcast.schemas import RAW_TRIPS
from tripcast.sinks.lake import (create_table_if_absent, land_monthly_trips, read_landed_trips,
                                 write_json_lines)
from tripcast.sources import read_table
from tripcast.sources.trips import TripSchemaError, read_raw_trips


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_a_month_again_replaces_only_that_month(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "taxi_trips")
    path = scratch + "/lake"
    land_monthly_trips(raw, path)
    land_monthly_trips(raw.filter(F.col("source_month") == "2023-06"), path)
    assert _same(read_landed_trips(spark, path, RAW_TRIPS), raw)
    smaller = raw.filter((F.col("source_month") == "2023-06") & (F.col("trip_id") % 2 == 0))
    land_monthly_trips(smaller, path)
    back = read_landed_trips(spark, path, RAW_TRIPS)
    assert _same(back.filter(F.col("source_month") != "2023-06"),
                 raw.filter(F.col("source_month") != "2023-06"))
    assert _same(back.filter(F.col("source_month") == "2023-06"), smaller)


def test_create_if_absent_keeps_existing_rows(spark, scratch):
    path = scratch + "/t"
    spark.range(3).write.parquet(path)
    create_table_if_absent(spark, path, spark.range(0).schema)
    assert spark.read.parquet(path).count() == 3


def test_json_lines_keep_nulls_under_run_stamp(spark, scratch):
    df = spark.createDataFrame([("é", None)], "a string, b double")
    folder = write_json_lines(df, scratch + "/out", "20250416_142643")
    assert folder.endswith("/20250416_142643")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(folder + "/*.json"))
    assert text.strip() == '{"a":"é","b":null}'


def test_read_raw_trips_rejects_bad_schema(spark, scratch):
    spark.createDataFrame([(1, "x")], "trip_id bigint, source_month string") \
        .write.parquet(scratch + "/missing")
    try:
        read_raw_trips(spark, scratch + "/missing")
        raise AssertionError("expected a schema error")
    except TripSchemaError as e:
        assert "tpep_pickup_datetime" in str(e)
    spark.createDataFrame([("1",)], "trip_id string").write.parquet(scratch + "/typed")
    try:
        read_raw_trips(spark, scratch + "/typed", ["trip_id"])
        raise AssertionError("expected a schema error")
    except TripSchemaError as e:
        assert "trip_id" in str(e) and "string" in str(e)


def test_duration_model_beats_a_constant_guess(spark, data_dir):
    from tripcast.plans.duration_model import error_summary, fit_and_score
    cur = jobs._current(spark, f"{data_dir}/sf0.01",
                        ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_location_id",
                         "payment_type", "trip_distance"])
    scored = fit_and_score(cur, max_iter=10, max_depth=4)
    s = error_summary(scored.filter(F.col("trip_duration").between(1, 6 * 3600))).first()
    assert s.n > 1000 and s.mae < 0.8 * s.baseline_mae


def test_snapshot_files_and_source_tables(spark, scratch):
    import os
    from tripcast.sinks.lake import register_view
    from tripcast.sources import read_source_table
    from tripcast.sources.weather import read_snapshot_files
    os.makedirs(scratch + "/snaps", exist_ok=True)
    # a made-up snapshot file in the older pretty-printed layout
    with open(scratch + "/snaps/weather_data_20310203_040506.json", "w", encoding="utf-8") as f:
        f.write('{\n    "Description_Temps": "brume",\n    "Temperature": 21.5,\n'
                '    "Precipitations_1h_mm_per_h)": 2\n}\n')
    got = read_snapshot_files(spark, scratch + "/snaps").collect()
    assert len(got) == 1 and got[0].file_name == "weather_data_20310203_040506.json"
    assert got[0].description_temps == "brume" and got[0].precipitations_1h_mm_per_h == 2.0
    register_view(spark.range(3), "some_model")
    assert read_source_table(spark, "some_model").count() == 3


def test_backfill_landing_with_clustered_files(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/sf0.001", "taxi_trips")
    per_file = 2000
    land_monthly_trips(raw, scratch + "/lake", rows_per_file=per_file)
    assert _same(read_landed_trips(spark, scratch + "/lake", RAW_TRIPS), raw)
    needed = sum(-(-r["count"] // per_file) for r in raw.groupBy("source_month").count().collect())
    files = glob.glob(scratch + "/lake/source_month=*/*.parquet")
    assert len(files) <= 2 * needed


def test_validation_splits_rows_in_one_table(spark, data_dir):
    import os
    from tripcast.plans.jobs import run_validate_raw_trips
    tables = f"{data_dir}/odd"
    got = run_validate_raw_trips(spark, tables)
    raw = read_table(spark, tables, "taxi_trips")
    assert got.count() == raw.count()
    assert got.filter("valid").filter(F.size("reasons") > 0).count() == 0
    assert got.filter(~F.col("valid")).filter(F.size("reasons") == 0).count() == 0
    path = got.inputFiles()[0].split("/valid=")[0].removeprefix("file:")
    assert sorted(d for d in os.listdir(path) if d.startswith("valid=")) == \
        ["valid=false", "valid=true"]
