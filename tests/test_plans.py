"""Physical plans: native expressions, broadcasts, pruning, and no single-task numbering."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from tripcast.operators.trips import enrich_trips
from tripcast.operators.weather import payload_records
from tripcast.plans import jobs
from tripcast.sources import read_table


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_enrichment_and_flattening_run_no_python(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (enrich_trips(read_table(spark, tables, "taxi_trips")),
               payload_records(read_table(spark, tables, "weather_payloads"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_zones_keep_ties(spark, k):
    from tripcast.plans.reports import top_pickup_zones
    rows = [(i, z) for i, z in enumerate([1] * 5 + [2] * 5 + [3] * 3 + [4] * 3 + [5])]
    cur = spark.createDataFrame(rows, "trip_id bigint, pickup_location_id bigint")
    zones = spark.createDataFrame([(1, "a"), (2, "b")], "zone_id bigint, zone_name string") \
        .withColumn("borough", F.lit(None).cast("string"))
    got = sorted((r.rank, r.pickup_location_id, r.zone_name, r.trips)
                 for r in top_pickup_zones(cur, zones, k).collect())
    full = [(1, 1, "a", 5), (1, 2, "b", 5), (3, 3, None, 3), (3, 4, None, 3), (5, 5, None, 1)]
    assert got == [r for r in full if r[0] <= k]


def test_lookup_join_without_broadcast_gives_same_rows(spark, data_dir):
    from tripcast.operators.joins import lookup_join
    tables = f"{data_dir}/odd"
    trips = read_table(spark, tables, "taxi_trips").select("trip_id", "pickup_location_id")
    zones = read_table(spark, tables, "taxi_zones").select(F.col("zone_id"), "zone_name")
    cond = trips["pickup_location_id"] == zones["zone_id"]
    small = lookup_join(trips, zones, cond).collect()
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        large = lookup_join(trips, zones, cond, max_rows=0)
        assert "BroadcastHashJoin" not in _plan(large)
        rows = large.collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted(map(tuple, small), key=repr) == sorted(map(tuple, rows), key=repr)
    assert len(rows) == trips.count()


def test_customer_join_reuses_the_fact_partitioning(spark, data_dir):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = _plan(jobs.run_customer_totals(spark, f"{data_dir}/sf0.01"), "simple")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    initial = plan.split("== Initial Plan ==")[-1] if "Initial Plan" in plan else plan
    # one shuffle for the fact, its own de-duplication, and two for the customers: fold, then join
    assert initial.count("Exchange hashpartitioning(trip_id") == 3
    assert "SortMergeJoin" in initial
