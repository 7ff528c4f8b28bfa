"""Approximate queries stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from tripcast.plans import jobs
from tripcast.plans.reports import trip_duration_quantiles
from tripcast.functions.trips import pickup_hour, trip_duration


def test_distinct_locations_within_five_percent(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_dir}/{scale}"
        est = jobs.run_approx_distinct_locations(spark, tables).first()
        exact = jobs.run_count_distinct_locations(spark, tables).first()
        assert abs(est.est_distinct_zones - exact.distinct_zones) <= 0.05 * exact.distinct_zones
        assert abs(est.est_distinct_pickup_locations - exact.distinct_pickup_locations) \
            <= 0.05 * exact.distinct_pickup_locations


def test_distinct_customers_within_two_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    est = {r.source_month: r.est_customers
           for r in jobs.run_approx_distinct_customers_by_month(spark, tables).collect()}
    cur = jobs._current(spark, tables, [])
    exact = {r.source_month: r.n for r in cur.select("trip_id", "source_month")
             .join(jobs._customers(spark, tables), "trip_id", "left")
             .groupBy("source_month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.02 * n


def test_duration_quantiles_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    cur = jobs._current(spark, tables, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    got = {r.pickup_hour: r for r in trip_duration_quantiles(cur).collect()}
    rows = cur.filter(F.col("tpep_pickup_datetime").isNotNull()
                      & F.col("tpep_dropoff_datetime").isNotNull()) \
        .select(pickup_hour().alias("h"), trip_duration().alias("d")).collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.h, []).append(r.d)
    assert got.keys() == by_hour.keys()
    for h, ds in by_hour.items():
        n = len(ds)
        assert got[h].n == n
        for q, v in ((0.5, got[h].p50), (0.9, got[h].p90), (0.99, got[h].p99)):
            assert sum(d <= v for d in ds) >= (q - 0.01) * n
            assert sum(d < v for d in ds) <= (q + 0.01) * n
