"""Invariants of the current-trip reports on the odd tables (nulls, copies, differing re-sends)."""

import pytest
from pyspark.sql import functions as F

from tripcast.plans import jobs

ODD = "odd"


@pytest.fixture(scope="module")
def current_count(spark, data_dir):
    raw = jobs._trips(spark, f"{data_dir}/{ODD}", ["trip_id"])
    return raw.filter(F.col("trip_id").isNotNull()).select("trip_id").distinct().count()


def _total(df, column="trips"):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize("name", ["payment_label_counts", "distance_category_counts",
                                  "daily_zone_trips", "monthly_revenue_by_borough",
                                  "od_zone_matrix", "payment_mix_by_month",
                                  "tip_ratio_by_payment_and_distance", "customer_trip_coverage"])
def test_counts_cover_every_current_trip(spark, data_dir, current_count, name):
    df = getattr(jobs, "run_" + name)(spark, f"{data_dir}/{ODD}")
    assert _total(df) == current_count


def test_payment_labels_are_the_five_strings(spark, data_dir):
    labels = {r.payment_label for r in jobs.run_payment_label_counts(spark, f"{data_dir}/{ODD}").collect()}
    assert labels <= {"Credit Card", "Cash", "No Charge", "Disputed", "Unknown"}


def test_monthly_shares_sum_to_one(spark, data_dir):
    df = jobs.run_payment_mix_by_month(spark, f"{data_dir}/{ODD}")
    for r in df.groupBy("source_month").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_hourly_demand_leaves_out_null_pickups_only(spark, data_dir, current_count):
    tables = f"{data_dir}/{ODD}"
    cur = jobs._current(spark, tables, ["tpep_pickup_datetime"])
    with_pickup = cur.filter(F.col("tpep_pickup_datetime").isNotNull()).count()
    assert _total(jobs.run_hourly_demand_by_weekday(spark, tables)) == with_pickup
    quant = jobs.run_trip_duration_quantiles(spark, tables)
    assert _total(quant, "n") <= with_pickup


def test_fact_has_one_row_per_trip(spark, data_dir, current_count):
    fact = jobs.run_stg_taxi(spark, f"{data_dir}/{ODD}")
    assert fact.count() == fact.select("trip_id").distinct().count() == current_count


def test_top_zones_ranks_are_consistent(spark, data_dir):
    rows = jobs.run_top_pickup_zones(spark, f"{data_dir}/{ODD}").collect()
    for r in rows:
        assert r.rank == 1 + sum(1 for o in rows if o.trips > r.trips)
    assert max(r.rank for r in rows) <= 10


def test_customer_totals_count_every_joined_row(spark, data_dir):
    tables = f"{data_dir}/{ODD}"
    fact = jobs._fact(spark, tables)
    customers = jobs._customers(spark, tables)
    joined = fact.join(customers.select("trip_id"), "trip_id", "left").count()
    totals = jobs.run_customer_totals(spark, tables)
    assert _total(totals, "number_of_trips") == joined
    assert totals.select("customer_id").distinct().count() == totals.count()
    high = jobs.run_high_value_customers(spark, tables)
    assert high.exceptAll(totals).count() == 0


def test_reject_summary_matches_the_rejects(spark, data_dir):
    tables = f"{data_dir}/{ODD}"
    summary = jobs.run_weather_reject_summary(spark, tables)
    rejects = jobs.run_reject_weather_payloads(spark, tables)
    assert _total(summary, "rejected") == rejects.count()
    for r in summary.groupBy("city_id").agg(F.sum("share").alias("s")).collect():
        assert 0 < r.s <= 1.0 + 1e-12
    payloads = jobs._payloads(spark, tables).count()
    records = jobs.run_extract_weather_records(spark, tables).count()
    assert records + rejects.count() == payloads
