"""Reports on what changes over time: customers, trips under way, and the deliveries themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.trips import tip_ratio
from tripcast.operators.ids import range_count
from tripcast.operators.trips import FACT_INPUT_COLUMNS
from tripcast.plans import mart_state, marts
from tripcast.session import checkpoint_root


def high_value_customer_changes(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose membership in the high-value customers changes with a monthly file.

    A trip sent again counts with its new amounts from that month on.  So each
    delivered trip adds its row to the month's sums and takes back the one before it.
    Added up over the months, these sums are what the mart would hold after each file,
    without building it twelve times over.
    """
    versions = raw.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "source_month").agg(
        F.max(F.struct(*FACT_INPUT_COLUMNS)).alias("_row")).select(
        "trip_id", "source_month", tip_ratio(F.col("_row.tip_amount"), F.col("_row.fare_amount")).alias("tip_percentage"))
    order = Window.partitionBy("trip_id").orderBy("source_month")
    before = versions.withColumn("_has", F.lag(F.lit(True)).over(order)).withColumn(
        "tip_percentage", F.lag("tip_percentage").over(order)).where("_has").drop("_has")
    signed = versions.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))

    odd, tipped = F.col("odd_tip"), F.col("tipped")
    infinite = F.abs(odd) == float("inf")
    monthly = mart_state.customer_sums(signed, customers, by=("source_month",)).groupBy("source_month", "customer_id").agg(
        *[F.sum(c).alias(c) for c in ("trips", "paid", "spent", "tipped", "tips")],
        F.sum(F.when(F.isnan(odd), tipped)).alias("_nan"), F.sum(F.when(infinite & (odd > 0), tipped)).alias("_plus"),
        F.sum(F.when(infinite & (odd < 0), tipped)).alias("_minus"),
        F.sum(F.when(~infinite & ~F.isnan(odd), odd * tipped)).alias("_huge"))
    # A customer has at most one row for each monthly file.
    months = Window.partitionBy("customer_id").orderBy("source_month")

    def so_far(c: str) -> Column:
        return F.coalesce(F.sum(c).over(months), F.lit(0))

    mean = (F.when((so_far("_nan") > 0) | ((so_far("_plus") > 0) & (so_far("_minus") > 0)), float("nan"))
            .when(so_far("_plus") > 0, float("inf")).when(so_far("_minus") > 0, float("-inf"))
            .otherwise((so_far("tips").cast("double") + so_far("_huge")) / F.nullif(so_far("tipped"), F.lit(0))))
    spent = customers.schema["total_spent"].dataType
    total = f"decimal({min(38, spent.precision + 10)},{spent.scale})" if isinstance(spent, T.DecimalType) else "double"
    totals = monthly.select(
        "source_month", "customer_id", so_far("trips").cast("bigint").alias("number_of_trips"),
        F.when(so_far("paid") > 0, so_far("spent")).cast(total).alias("total_spent"), mean.alias("avg_tip_percentage"))
    member = F.coalesce(marts.is_high_value(), F.lit(False))
    was = F.coalesce(F.lag("_member").over(months), F.lit(False))
    return totals.withColumn("_member", member).withColumn("_was", was).where("_member != _was").select(
        "source_month", "customer_id", F.when(F.col("_member"), "entered").otherwise("left").alias("change"),
        "number_of_trips", "total_spent", "avg_tip_percentage")


_HOUR = 3_600_000_000


def _wall_clock_micros(ts: str) -> Column:
    """Microseconds since 1970 as the wall clock shows them, in no time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (days * 24 + F.hour(ts)) * _HOUR + F.minute(ts).cast("bigint") * 60_000_000 + (
        F.date_part(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("bigint")


def trips_under_way(current: DataFrame) -> DataFrame:
    """Per clock hour with a pickup: pickups, and the peak and mean number of trips under way.

    A trip is under way from its pickup until just before its drop-off.  Each trip is
    two changes of the number under way.  Changes are added up within each hour on
    its own; only one number for each hour is carried on to the next.
    """
    trips = current.select(_wall_clock_micros("tpep_pickup_datetime").alias("_from"),
                           _wall_clock_micros("tpep_dropoff_datetime").alias("_to")).where("_to > _from")
    changes = trips.select(F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("by")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("by")))).alias("_c")).groupBy("_c.at").agg(
        F.sum("_c.by").alias("by"), F.count_if(F.col("_c.by") > 0).alias("pickups"))
    hour = F.floor(F.col("at") / F.lit(_HOUR)).cast("bigint")
    changes = changes.withColumn("hour", hour)
    within = Window.partitionBy("hour").orderBy("at")
    starts = F.col("at") == F.col("hour") * _HOUR
    hours = changes.withColumn("_sum", F.sum("by").over(within)).groupBy("hour").agg(
        F.sum("pickups").alias("pickups"), F.sum("by").alias("_net"), F.max("_sum").alias("_top"),
        F.bool_or(starts).alias("_at_start"),
        F.sum((F.col("by") * ((F.col("hour") + 1) * _HOUR - F.col("at"))).cast("decimal(38,0)")).alias("_time"))
    # One row for each hour of the calendar that has a change.
    before = F.coalesce(F.sum("_net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The number from before the hour lasts into it unless it changes right at its start.
    top = F.when(F.col("_at_start"), F.col("_top")).otherwise(F.greatest("_top", F.lit(0)))
    start = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)) + F.make_dt_interval(
        hours=F.col("hour").cast("int"))
    return hours.withColumn("_before", before).where("pickups > 0").select(
        start.alias("hour_start"), F.col("pickups").cast("bigint").alias("pickups"),
        (F.col("_before") + top).cast("bigint").alias("peak_trips"),
        (F.col("_before") + F.col("_time").cast("double") / _HOUR).alias("avg_trips"))


def monthly_trip_drift(raw: DataFrame) -> DataFrame:
    """Per monthly file and numeric column: share of nulls, and how far its values have moved.

    ``drift`` is the largest difference between the shares of values up to any point, in
    this month and in the one before: 0 for equal distributions, 1 for separate ones.

    Rows are counted by value first.  The counts are then added up in value order by
    ranges, so no month or column has to fit one task.
    """
    numbers = [f.name for f in raw.schema.fields if f.name != "trip_id" and isinstance(f.dataType, T.NumericType)]
    values = raw.select("source_month", *[F.col(c).cast("double").alias(c) for c in numbers]).unpivot(
        "source_month", numbers, "column_name", "value").groupBy("source_month", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    checkpoint_root(raw.sparkSession)
    values = values.checkpoint()
    key = ["source_month", "column_name"]
    # A row per month and column.
    totals = values.groupBy(*key).agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_nulls"), F.sum("n").alias("_all"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("_now"))
    order = Window.partitionBy("column_name").orderBy("source_month")
    totals = totals.withColumn("_before", F.lag("_now").over(order)).withColumn("_next", F.lead("source_month").over(order))
    known = values.where(F.col("value").isNotNull())
    both = known.select(*key, "value", F.col("n").alias("now"), F.lit(0).alias("before")).unionByName(
        known.join(totals.select(*key, "_next"), key).where(F.col("_next").isNotNull()).select(
            F.col("_next").alias("source_month"), "column_name", "value", F.lit(0).alias("now"), F.col("n").alias("before")))
    points = both.groupBy(*key, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    ranges = range_count(raw.sparkSession, 2 * values.count())
    # Cutting the ranges twice would give two different cuts, so they are kept.
    placed = points.repartitionByRange(ranges, *key, "value").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*key, "_part").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        *key, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_start") for c in ("now", "before")])
    inside = Window.partitionBy("_part", *key).orderBy("value")
    sums = placed.select(*key, "_part", *[F.sum(c).over(inside).alias(c) for c in ("now", "before")])
    moved = sums.join(starts, [*key, "_part"]).join(totals.select(*key, "_now", F.col("_before").alias("_then")), key).groupBy(
        *key).agg(F.max(F.abs((F.col("_now_start") + F.col("now")) / F.col("_now")
                              - (F.col("_before_start") + F.col("before")) / F.col("_then"))).alias("drift"))
    return totals.join(moved, key, "left").select(*key, (F.col("_nulls") / F.col("_all")).alias("null_share"), "drift")
