"""Trip column expressions.

Trip timestamps are wall-clock ``timestamp_ntz`` values.  Every expression here
reads the wall clock as stored, so results never move with the session time
zone or its daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes and their labels; any other code, null included, is 'Unknown'.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Disputed"}
UNKNOWN_PAYMENT = "Unknown"

# Distance bands: upper bounds (inclusive) and labels, then the open top band.
# The labels say km although the meter records miles; downstream reports rely on them.
DISTANCE_BANDS = [(2.0, "0-2 km"), (5.0, "2-5 km")]
TOP_DISTANCE_BAND = ">5 km"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration(pickup: Column | str = "tpep_pickup_datetime",
                  dropoff: Column | str = "tpep_dropoff_datetime") -> Column:
    """Drop-off minus pickup in seconds, each truncated to the second first.

    Negative when the drop-off precedes the pickup; null if either is null.
    """
    return (_seconds_of(_col(dropoff)) - _seconds_of(_col(pickup))).cast("bigint")


def _seconds_of(ts: Column) -> Column:
    # Days since the epoch and the whole second of the day, both read from the
    # wall clock itself, so no time zone takes part.  second() drops the fraction.
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    second_of_day = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("bigint")
    return days * 86400 + second_of_day


def distance_category(distance: Column | str = "trip_distance") -> Column:
    """Distance band: null stays null, NaN and anything above 5 fall in the top band."""
    d = _col(distance)
    expr = F.when(d.isNull(), F.lit(None).cast("string"))
    for bound, label in DISTANCE_BANDS:
        expr = expr.when(d <= bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_DISTANCE_BAND))


def payment_label(code: Column | str = "payment_type") -> Column:
    """Label of a payment code; unknown codes and nulls give 'Unknown'."""
    c = _col(code)
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = F.when(c == value, F.lit(label)) if expr is None else expr.when(c == value, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_PAYMENT))


def tip_ratio(tip: Column | str = "tip_amount", fare: Column | str = "fare_amount") -> Column:
    """Tip over fare as a ratio (not a percent); null for a zero or null fare."""
    return F.try_divide(_col(tip).cast("double"), _col(fare).cast("double"))


def pickup_hour(ts: Column | str = "tpep_pickup_datetime") -> Column:
    """Hour of the wall clock, 0-23."""
    return F.hour(_col(ts)).cast("int")


def pickup_dayofweek(ts: Column | str = "tpep_pickup_datetime") -> Column:
    """Weekday of the wall clock, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts)).cast("int")


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' of a wall-clock timestamp."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def month_index(label: Column | str) -> Column:
    """year * 12 + month of a 'yyyy-MM' label; null when it does not parse."""
    label = _col(label)
    ok = label.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(ok, F.substring(label, 1, 4).cast("int") * 12
                  + F.substring(label, 6, 2).cast("int"))


def month_start(label: Column | str) -> Column:
    """First day of a 'yyyy-MM' label as a date; null when it does not parse."""
    label = _col(label)
    ok = label.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(ok, F.make_date(F.substring(label, 1, 4).cast("int"),
                                  F.substring(label, 6, 2).cast("int"), F.lit(1)))
