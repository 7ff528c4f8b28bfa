"""Property checks of the column rules against plain Python on generated inputs."""

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripcast.functions import trips as tf
from tripcast.functions import weather as wf

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
moments = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2050, 1, 1))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), finite, st.just(float("nan"))), min_size=1, max_size=40))
def test_distance_band_and_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(tf.distance_category("x"), wf.round_half_even_2("x")).collect()
    for v, (band, rounded) in zip(values, rows):
        if v is None:
            assert band is None and rounded is None
            continue
        want = "0-2 km" if v <= 2 else "2-5 km" if v <= 5 else ">5 km"
        assert band == want
        if not math.isnan(v):
            assert rounded == float(np.round(v, 2)) + 0.0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=30))
def test_duration_hour_weekday(spark, pairs):
    df = spark.createDataFrame(pairs, "p timestamp_ntz, d timestamp_ntz")
    rows = df.select(tf.trip_duration("p", "d"), tf.pickup_hour("p"),
                     tf.pickup_dayofweek("p"), tf.month_label("p")).collect()
    for (p, d), (dur, hour, dow, month) in zip(pairs, rows):
        want = (d.replace(microsecond=0) - p.replace(microsecond=0)).total_seconds()
        assert dur == int(want)
        assert hour == p.hour and dow == (p.isoweekday() % 7) + 1
        assert month == f"{p.year:04d}-{p.month:02d}"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-10**10, max_value=10**10), min_size=1, max_size=30))
def test_epoch_text(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    rows = df.select(wf.utc_datetime_of_epoch("s"), wf.utc_date_of_epoch("s")).collect()
    for s, (text, day) in zip(seconds, rows):
        want = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
        assert text == want.strftime("%Y-%m-%d %H:%M:%S")
        assert day == want.date()
