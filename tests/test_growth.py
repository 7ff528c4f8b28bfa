"""Writes whose memory and shuffles follow the input in proportion at most."""

from unittest import mock

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tripcast.plans.duration_model import fit_and_score, is_held_out, rounded_distances
from tripcast.plans.jobs import run_land_monthly_trips, run_validate_raw_trips
from tripcast.sources import read_table


def test_trips_are_written_by_partition_without_a_sort(spark, data_dir, scratch):
    spark.sql(f"CREATE TABLE by_month (id BIGINT, month STRING) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/t'")
    insert, write, plans = "EXPLAIN INSERT INTO by_month SELECT id, string(id) FROM range(9)", DataFrameWriter.parquet, []

    def planned(self, *args, **kwargs):
        plans.append(spark.sql(insert).first()[0])
        write(self, *args, **kwargs)

    try:
        assert "Sort" in spark.sql(insert).first()[0]
        with mock.patch.object(DataFrameWriter, "parquet", planned):
            for job in (run_validate_raw_trips, run_land_monthly_trips):
                assert job(spark, f"{data_dir}/sf0.001").count() == read_table(spark, f"{data_dir}/sf0.001", "taxi_trips").count()
        assert len(plans) == 3 and not any("Sort" in p for p in plans)
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE by_month")


def test_the_duration_model_trains_on_one_row_for_equal_trips(spark):
    trips = spark.range(600).selectExpr(
        "id AS trip_id", "id % 3 AS pickup_location_id", "1L AS payment_type", "double(1 + id % 2) AS trip_distance",
        "TIMESTAMP_NTZ '2023-05-01 08:00:00' AS tpep_pickup_datetime",
        "TIMESTAMP_NTZ '2023-05-01 08:10:00' + make_dt_interval(0, 0, int(id % 6), int(id % 5)) AS tpep_dropoff_datetime")
    fit, seen = GBTRegressor.fit, []

    def counted(self, rows):
        seen.append(rows.agg(F.count("*"), F.sum("weight")).first())
        return fit(self, rows)

    with mock.patch.object(GBTRegressor, "fit", counted):
        scored = fit_and_score(trips, max_iter=1, max_depth=4)
    assert tuple(seen[0]) == (6, 600 - scored.count())
    learned = trips.where(~is_held_out()).groupBy((F.col("trip_id") % 6).alias("k")).agg(
        F.avg(600 + F.col("trip_id") % 6 * 60 + F.col("trip_id") % 5).alias("mean"))
    off = scored.join(learned, F.col("trip_id") % 6 == F.col("k")).agg(F.max(F.abs(F.col("predicted_duration") - F.col("mean"))))
    assert off.first()[0] < 1e-6


def test_many_distances_are_rounded_to_as_many_as_a_tree_tells_apart(spark):
    trips = spark.range(5000).selectExpr("id", "id / 100 AS exact", "id / 100 AS trip_distance")
    rounded = rounded_distances(trips, 500)
    distances, off = rounded.agg(F.countDistinct("trip_distance"), F.max(F.abs(F.col("trip_distance") - F.col("exact")))).first()
    assert 400 <= distances <= 500 and off < 0.2
    assert rounded_distances(trips, 500, max_distances=5000).where("trip_distance != exact").isEmpty()
