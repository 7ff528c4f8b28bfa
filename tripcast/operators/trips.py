"""Trip operators: current rows, enrichment, zone names and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trips import (distance_category, payment_label, pickup_dayofweek,
                                      pickup_hour, tip_ratio, trip_duration)
from tripcast.operators.joins import lookup_join
from tripcast.schemas import FACT_COLUMNS, RAW_TRIP_COLUMNS

# Raw columns the trip fact is derived from.
FACT_INPUT_COLUMNS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "payment_type",
    "fare_amount", "tip_amount", "pickup_location_id",
]


def current_trips(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null trip_id: its row of the latest source_month.

    Corrections arrive as re-sends in a later monthly file, so the latest file
    wins.  Exact copies collapse into one row.  If differing rows remain in
    that month, the largest by the carried columns is kept, which makes the
    choice repeatable for the same columns.

    This is one ``max`` over a struct per trip_id: a partial aggregate, so even
    a trip id repeated across a third of the input is folded map-side before
    the shuffle.  Only ``columns`` (default: all raw columns) travel through
    the shuffle.  Output: trip_id, source_month, then ``columns``.
    """
    columns = [c for c in (RAW_TRIP_COLUMNS if columns is None else columns)
               if c not in ("trip_id", "source_month")]
    best = F.max(F.struct(F.col("source_month"), *[F.col(c) for c in columns])).alias("_best")
    return (raw.filter(F.col("trip_id").isNotNull())
            .groupBy("trip_id").agg(best)
            .select("trip_id", "_best.source_month", *[f"_best.{c}" for c in columns]))


def enrichment_columns() -> dict:
    """The derived trip columns, as expressions over raw trip columns."""
    return {
        "payment_type": payment_label(F.col("payment_type")),
        "trip_duration": trip_duration(),
        "distance_category": distance_category(),
        "tip_percentage": tip_ratio(),
        "pickup_hour": pickup_hour(),
        "pickup_dayofweek": pickup_dayofweek(),
    }


def enrich_trips(raw: DataFrame) -> DataFrame:
    """Add duration, distance band, tip ratio, hour and weekday; label the payment code.

    No row is dropped.  The raw columns keep their order except payment_type,
    which becomes its label and moves after them with the derived columns.
    One projection, so it stays inside whole-stage code generation.
    """
    derived = enrichment_columns()
    passthrough = [c for c in raw.columns if c not in derived]
    return raw.select(*passthrough, *[expr.alias(name) for name, expr in derived.items()])


def attach_zone_name(trips: DataFrame, zones: DataFrame,
                     location_column: str = "pickup_location_id") -> DataFrame:
    """Add ``zone_name`` of the zone whose id equals ``location_column``.

    A left join against the size-checked lookup: unmatched or null locations
    get a null name, names are taken exactly as stored, and because zone ids
    are unique no trip is repeated.
    """
    lookup = zones.select(F.col("zone_id").alias("_zone_id"), F.col("zone_name"))
    joined = lookup_join(trips, lookup, F.col(location_column) == F.col("_zone_id"), "left")
    return joined.drop("_zone_id")


def build_trip_fact(raw: DataFrame, zones: DataFrame, with_month: bool = False) -> DataFrame:
    """The trip fact: one enriched, zone-named row per non-null trip_id.

    ``with_month`` adds the monthly file each row came in, for later merges.
    """
    current = current_trips(raw, FACT_INPUT_COLUMNS)
    enriched = current.select(
        "trip_id",
        trip_duration().alias("trip_duration"),
        distance_category().alias("distance_category"),
        payment_label().alias("payment_type"),
        tip_ratio().alias("tip_percentage"),
        pickup_hour().alias("pickup_hour"),
        pickup_dayofweek().alias("pickup_dayofweek"),
        "pickup_location_id",
        "source_month",
    )
    return attach_zone_name(enriched, zones).select(*FACT_COLUMNS, *["source_month"] * with_month)


def stg_taxi(fact: DataFrame) -> DataFrame:
    """Staging view of the trip fact: its nine columns, unchanged."""
    return fact.select(*FACT_COLUMNS)


def dedupe_exact_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows over every column; rows differing anywhere all stay.

    Spark groups null with null and NaN with NaN here, as row equality asks.
    """
    return raw.dropDuplicates()
