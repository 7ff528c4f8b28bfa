"""Trip reports and checks over raw trips, current trips and customer data.

"Current trips" are one row per trip id, the row of its latest monthly file
(``operators.trips.current_trips``).  All groupings below are partial
aggregates, so a hot pickup zone or a fleet account folds map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.trips import (distance_category, month_index, month_label, month_start,
                                      payment_label, pickup_dayofweek, pickup_hour, tip_ratio,
                                      trip_duration)
from tripcast.operators.joins import lookup_join
from tripcast.operators.quality import check_table_contract
from tripcast.operators.trips import attach_zone_name
from tripcast.schemas import FACT_MAX_LENGTHS


def _sum_or_null(c: str):
    return F.sum(F.col(c))


def daily_zone_trips(current: DataFrame) -> DataFrame:
    """Trips and fare and tip sums per pickup date and pickup zone (wall-clock date)."""
    return (current.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
            .groupBy("pickup_date", "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 _sum_or_null("fare_amount").alias("total_fare"),
                 _sum_or_null("tip_amount").alias("total_tip")))


def monthly_revenue_by_borough(current: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month and pickup borough (null borough one group).

    Trips are first counted per (month, zone) so that only the small
    aggregate meets the zone lookup.
    """
    per_zone = (current.withColumn("pickup_month", month_label("tpep_pickup_datetime"))
                .groupBy("pickup_month", "pickup_location_id")
                .agg(F.count(F.lit(1)).alias("_trips"), F.sum("total_amount").alias("_rev"),
                     F.count("total_amount").alias("_rev_n")))
    lookup = zones.select(F.col("zone_id"), F.col("borough"))
    named = lookup_join(per_zone, lookup, per_zone["pickup_location_id"] == lookup["zone_id"])
    return (named.groupBy("pickup_month", "borough")
            .agg(F.sum("_trips").cast("bigint").alias("trips"),
                 F.when(F.sum("_rev_n") > 0, F.sum("_rev")).alias("revenue")))


def hourly_demand_by_weekday(current: DataFrame) -> DataFrame:
    """Trips and mean duration per (weekday, pickup hour); null pickups left out."""
    return (current.filter(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(pickup_dayofweek().alias("pickup_dayofweek"),
                     pickup_hour().alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(trip_duration().cast("double")).alias("avg_trip_duration")))


def od_zone_matrix(current: DataFrame) -> DataFrame:
    """Trips, mean distance (NaN excluded) and mean total per pickup and drop-off zone pair."""
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    return (current.groupBy("pickup_location_id", "dropoff_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(distance).alias("avg_distance"),
                 F.avg("total_amount").alias("avg_total")))


def top_pickup_zones(current: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones, ties at the cut kept; rank = 1 + zones with more trips.

    Trips are counted per zone, the k-th largest count is found with a
    distributed top-k, and only zones at or above it are ranked, so the window
    sees no more rows than the result holds.
    """
    counts = (current.filter(F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips")))
    cut = counts.orderBy(F.desc("trips")).limit(k).agg(F.min("trips")).scalar()
    kept = counts.filter(F.col("trips") >= cut)
    ranked = kept.withColumn("rank", F.rank().over(Window.orderBy(F.desc("trips"))).cast("int"))
    named = attach_zone_name(ranked, zones)
    return named.select("rank", "pickup_location_id", "zone_name", "trips")


def payment_mix_by_month(current: DataFrame) -> DataFrame:
    """Trips and share of the month's trips per (source_month, payment label)."""
    counts = (current.groupBy("source_month", payment_label().alias("payment_label"))
              .agg(F.count(F.lit(1)).alias("trips")))
    month_total = F.sum("trips").over(Window.partitionBy("source_month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def tip_ratio_by_payment_and_distance(current: DataFrame) -> DataFrame:
    """Trips, trips with a tip ratio and the mean ratio per (payment label, distance band)."""
    ratio = tip_ratio()
    return (current.groupBy(payment_label().alias("payment_label"),
                            distance_category().alias("distance_category"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(ratio).alias("rated_trips"),
                 F.avg(ratio).alias("avg_tip_ratio")))


def payment_label_counts(current: DataFrame) -> DataFrame:
    """Current trips per payment label."""
    return current.groupBy(payment_label().alias("payment_label")) \
        .agg(F.count(F.lit(1)).alias("trips"))


def distance_category_counts(current: DataFrame) -> DataFrame:
    """Current trips per distance band, the null band included."""
    return current.groupBy(distance_category().alias("distance_category")) \
        .agg(F.count(F.lit(1)).alias("trips"))


# Fare anomaly rules, in the order they are listed.
ANOMALY_RULES = ["non_positive_fare", "negative_total", "non_positive_duration", "bad_distance"]


def fare_anomalies(current: DataFrame) -> DataFrame:
    """Current trips breaking at least one plausibility rule, naming the rules broken.

    A null input breaks no rule.
    """
    d = F.col("trip_distance")
    checks = [
        F.when(F.col("fare_amount") <= 0, F.lit("non_positive_fare")),
        F.when(F.col("total_amount") < 0, F.lit("negative_total")),
        F.when(trip_duration() <= 0, F.lit("non_positive_duration")),
        F.when((d < 0) | (d > 1000) | F.isnan(d), F.lit("bad_distance")),
    ]
    flagged = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (current.select("trip_id", "source_month", flagged.alias("anomalies"))
            .filter(F.size("anomalies") > 0))


def late_trip_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup month differs from the file's month, and by how many months."""
    pm = month_label("tpep_pickup_datetime")
    late = month_index("source_month") - (F.year("tpep_pickup_datetime") * 12
                                          + F.month("tpep_pickup_datetime"))
    return (raw.filter(F.col("tpep_pickup_datetime").isNotNull())
            .select("trip_id", "source_month", pm.alias("pickup_month"),
                    late.cast("int").alias("months_late"))
            .filter(F.col("pickup_month") != F.col("source_month")))


# Row rules of the raw trip validation, in order.
VALIDATION_RULES = ["null_trip_id", "null_time", "negative_duration", "pickup_out_of_range",
                    "null_location"]


def validate_raw_trips(raw: DataFrame) -> DataFrame:
    """Raw rows with ``valid`` and the list of rules each breaks, in rule order.

    The pickup must fall from the first day of the month before the file's
    month up to, not including, the first day of the month after it.  Zero or
    negative amounts are refunds, not errors.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    start = month_start("source_month")
    lower = F.add_months(start, -1).cast("timestamp_ntz")
    upper = F.add_months(start, 1).cast("timestamp_ntz")
    checks = [
        F.when(F.col("trip_id").isNull(), F.lit("null_trip_id")),
        F.when(pickup.isNull() | dropoff.isNull(), F.lit("null_time")),
        F.when(dropoff < pickup, F.lit("negative_duration")),
        F.when((pickup < lower) | (pickup >= upper), F.lit("pickup_out_of_range")),
        F.when(F.col("pickup_location_id").isNull(), F.lit("null_location")),
    ]
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (raw.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def unmatched_zone_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip rows per (role, location) whose location is null or not in the zone lookup.

    Rows are counted per location and role first; only that aggregate, one
    row per distinct location, is checked against the lookup.
    """
    roles = raw.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
    )).alias("r")).select("r.role", "r.location_id")
    counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trip_rows"))
    ids = zones.select(F.col("zone_id").alias("location_id"))
    matched = lookup_join(counts, ids.withColumn("_m", F.lit(True)), "location_id", "left")
    return matched.filter(F.col("_m").isNull()).select("role", "location_id", "trip_rows")


def customer_data_orphans(customers: DataFrame, raw: DataFrame) -> DataFrame:
    """Customer rows whose trip id is null or carried by no raw trip, unchanged.

    Rows with a null trip id are orphans by definition and bypass the join, so
    a mass of them is never hashed into one shuffle partition.
    """
    cols = ["trip_id", "customer_id", "passenger_count", "total_spent"]
    trip_ids = raw.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    keyed = customers.filter(F.col("trip_id").isNotNull()) \
        .join(trip_ids, "trip_id", "left_anti").select(*cols)
    return keyed.unionByName(customers.filter(F.col("trip_id").isNull()).select(*cols))


def customer_monthly_spend(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined trips and spend per (customer, monthly file), non-null customers only."""
    c = customers.filter(F.col("customer_id").isNotNull()) \
        .select("trip_id", "customer_id", "total_spent")
    joined = current.select("trip_id", "source_month").join(c, "trip_id")
    return joined.groupBy("customer_id", "source_month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_spent").alias("spend"))


def customer_trip_coverage(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Per monthly file: current trips, those with any customer row, and the share."""
    has = customers.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct() \
        .withColumn("_has", F.lit(1))
    joined = current.select("trip_id", "source_month").join(has, "trip_id", "left")
    return (joined.groupBy("source_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("_has").alias("with_customer"))
            .withColumn("share", F.col("with_customer") / F.col("trips")))


def approx_distinct_customers_by_month(current: DataFrame, customers: DataFrame,
                                       lg_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimate of distinct customers per monthly file.

    At lg_k 16 the relative standard error is about 0.4%.  Months whose
    current trips have no customer give 0.
    """
    c = customers.select("trip_id", "customer_id")
    joined = current.select("trip_id", "source_month").join(c, "trip_id", "left")
    est = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)), F.lit(0))
    return joined.groupBy("source_month").agg(est.cast("double").alias("est_customers"))


def trip_duration_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 trip duration per pickup hour.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, with rank error at most n / accuracy.
    """
    d = trip_duration()
    rows = current.filter(F.col("tpep_pickup_datetime").isNotNull()
                          & F.col("tpep_dropoff_datetime").isNotNull())
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(pickup_hour().alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pickup_hour", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def fact_contract(candidates: DataFrame) -> DataFrame:
    """Key and declared-length rules over candidate fact rows (before de-duplication)."""
    return check_table_contract(candidates, "trip_id", FACT_MAX_LENGTHS)


def fact_candidates(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Every raw row enriched with labels and zone-named, before any de-duplication."""
    labelled = raw.select("trip_id", "pickup_location_id",
                          distance_category().alias("distance_category"),
                          payment_label().alias("payment_type"))
    return attach_zone_name(labelled, zones)


def trip_corrections(raw: DataFrame) -> DataFrame:
    """Trip ids delivered in more than one monthly file, with how their total changed.

    One row per non-null trip_id seen in at least two distinct source months:
    the first and latest month, the number of months, the mean total_amount of
    the rows of the first and of the latest month, and the change between them.
    Rows are first reduced per (trip, month), then per trip: two partial
    aggregates, so a trip id repeated across many rows folds map-side.
    """
    per_month = (raw.filter(F.col("trip_id").isNotNull())
                 .groupBy("trip_id", "source_month")
                 .agg(F.avg("total_amount").alias("_total")))
    per_trip = per_month.groupBy("trip_id").agg(
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("latest_month"),
        F.count(F.lit(1)).alias("months"),
        F.min_by("_total", "source_month").alias("first_total"),
        F.max_by("_total", "source_month").alias("latest_total"))
    return (per_trip.filter(F.col("months") >= 2)
            .withColumn("total_change", F.col("latest_total") - F.col("first_total")))


def zone_lookup_contract(zones: DataFrame) -> DataFrame:
    """Rules of the zone lookup that feeds zone names into the fact; one row per rule.

    zone_id_not_null and zone_id_unique as declared keys; zone_name_max_255 for
    the fact's declared length; zone_name_null and zone_name_untrimmed (leading
    or trailing white space) for names the fact would carry as they are.
    """
    extra = {
        "zone_name_null": F.col("zone_name").isNull(),
        "zone_name_untrimmed": F.coalesce(F.col("zone_name").rlike(r"^\s|\s$"), F.lit(False)),
    }
    return check_table_contract(zones, "zone_id", {"zone_name": 255}, extra_rules=extra)


def reconcile_trip_load(raw: DataFrame) -> DataFrame:
    """What became of every delivered trip row, per monthly file.

    A row is ``repeated`` (a copy of an equal row), ``superseded`` (its trip came
    again in a later file), ``competing`` (another differing row of the trip in
    the same file was kept) or ``loaded``; the four add up to ``delivered``.
    Copies are folded first, so the window holds one row per file of a trip.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = distinct.groupBy("trip_id", "source_month").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_copies").alias("_delivered"))
    latest = F.max("source_month").over(Window.partitionBy("trip_id")) == F.col("source_month")
    return per_file.withColumn("_latest", latest).groupBy("source_month").agg(
        F.sum("_delivered").alias("delivered"),
        F.sum(F.col("_delivered") - F.col("_rows")).alias("repeated"),
        F.sum(F.when(F.col("_latest"), 0).otherwise(F.col("_rows"))).alias("superseded"),
        F.sum(F.when(F.col("_latest"), F.col("_rows") - 1).otherwise(0)).alias("competing"),
        F.count_if("_latest").alias("loaded"))
