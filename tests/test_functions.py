"""Edge cases of the column expressions and weather parsing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tripcast.functions import trips as tf
from tripcast.functions import weather as wf
from tripcast.operators.weather import (classify_lines, classify_payloads, line_records,
                                        payload_records, snapshot_records)


def _one_col(spark, values, type_name, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_trip_duration_truncates_to_seconds_and_may_be_negative(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
            (dt.datetime(2024, 1, 1, 0, 10, 0), dt.datetime(2024, 1, 1, 0, 9, 0)),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 200000)),
            (None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    got = [r[0] for r in df.select(tf.trip_duration("p", "d")).collect()]
    assert got == [1, -60, 1, None]


def test_trip_duration_ignores_session_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10))],
                                   "p timestamp_ntz, d timestamp_ntz")
        row = df.select(tf.trip_duration("p", "d"), tf.pickup_hour("p"), tf.month_label("d")).first()
        assert tuple(row) == (4800, 1, "2023-03")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_distance_category_bands(spark):
    got = _one_col(spark, [-1.0, 2.0, 2.01, 5.0, 5.01, float("nan"), None], "double",
                   tf.distance_category)
    assert got == ["0-2 km", "0-2 km", "2-5 km", "2-5 km", ">5 km", ">5 km", None]


def test_payment_label(spark):
    got = _one_col(spark, [1, 4, 0, 5, None, 2, 3], "bigint", tf.payment_label)
    assert got == ["Credit Card", "Disputed", "Unknown", "Unknown", "Unknown", "Cash", "No Charge"]


def test_tip_ratio(spark):
    df = spark.createDataFrame([(2.0, 10.0), (2.0, 0.0), (2.0, -10.0), (None, 5.0), (1.0, -0.0)],
                               "t double, f double")
    got = [r[0] for r in df.select(tf.tip_ratio("t", "f")).collect()]
    assert got == [0.2, None, -0.2, None, None]


def test_weekday_sunday_is_one(spark):
    got = _one_col(spark, [dt.datetime(2024, 1, 7, 12), dt.datetime(2024, 1, 13, 12)],
                   "timestamp_ntz", tf.pickup_dayofweek)
    assert got == [1, 7]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_to_utc_text_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1700000000,), (1678588200,), (-1,)], "s bigint")
        got = [tuple(r) for r in df.select(wf.utc_datetime_of_epoch("s"),
                                           wf.time_of_day(wf.utc_datetime_of_epoch("s")),
                                           wf.utc_date_of_epoch("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == ("2023-11-14 22:13:20", "22:13:20", dt.date(2023, 11, 14))
    assert got[1][:2] == ("2023-03-12 02:30:00", "02:30:00")
    assert got[2] == ("1969-12-31 23:59:59", "23:59:59", dt.date(1969, 12, 31))


def test_normalize_time(spark):
    got = _one_col(spark, ["22:13:20", "6:14:52", "25:00:00", "bad", None, "", "23:59:60", "00:00:00"],
                   "string", wf.normalize_time)
    assert got == ["22:13:20", None, None, None, None, None, None, "00:00:00"]


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    values = [0.125, 0.575, 1.015, 2.675, 8.345, -0.001, -7.745, 12.5]
    got = _one_col(spark, values, "double", wf.round_half_even_2)
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]
    assert got[:5] == [0.12, 0.57, 1.01, 2.68, 8.35]


def _payload(**over):
    body = {"weather": [{"description": "couvert"}, {"description": "ignored"}],
            "main": {"temp": 7.745, "feels_like": 3.16, "humidity": 52, "pressure": 1006,
                     "sea_level": 1006, "grnd_level": 1005},
            "wind": {"speed": 10.29, "deg": 270, "gust": 14.92},
            "rain": {"1h": 0.5}, "clouds": {"all": 100}, "dt": 1700000000,
            "sys": {"sunrise": 1700000000, "sunset": 1700040000}}
    for k, v in over.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_payload_reject_reasons(spark):
    # Made-up API replies for the test, one per failure kind.
    rows = [
        (1, 500, "<html>oops</html>"),
        (2, 200, None),
        (3, 200, "   "),
        (4, 200, '{"main": {"temp": 1'),
        (5, 200, "[1, 2]"),
        (6, 200, "{}"),
        (7, 200, _payload(weather=[])),
        (8, 200, _payload(wind=...)),
        (9, 200, _payload(main={"temp": None, "feels_like": 1, "humidity": 1, "pressure": 1})),
        (10, 200, _payload()),
        (11, 200, _payload(rain=..., wind={"speed": 1, "deg": 2})),
        (12, 404, None),
    ]
    df = spark.createDataFrame(rows, "poll_id bigint, status_code int, body string")
    got = {r.poll_id: r.reject_reason for r in classify_payloads(df).collect()}
    assert got == {1: "http_status", 2: "empty_body", 3: "empty_body", 4: "malformed_json",
                   5: "malformed_json", 6: "missing_field", 7: "missing_field",
                   8: "missing_field", 9: "missing_field", 10: None, 11: None,
                   12: "http_status"}


def test_payload_flattening_defaults(spark):
    rows = [(1, 200, _payload()),
            (2, 200, _payload(rain=..., wind={"speed": 1, "deg": 2})),
            (3, 200, _payload(wind={"speed": 1, "deg": 2, "gust": None},
                              main={"temp": 1.015, "feels_like": -0.001, "humidity": 1,
                                    "pressure": 2})),
            (4, 200, _payload().replace("couvert", "\\u00e9clairci"))]
    df = spark.createDataFrame(rows, "poll_id bigint, status_code int, body string")
    got = {r.poll_id: r for r in payload_records(df).collect()}
    assert got[1].description_temps == "couvert"
    assert got[1].temperature == 7.74 and got[1].rafales_vent_m_per_sec == 14.92
    assert got[1].precipitations_1h_mm_per_h == 0.5 and got[1].niveau_mer_hpa == 1006.0
    assert got[1].heure_lever_soleil == "22:13:20"
    assert got[2].precipitations_1h_mm_per_h == 0.0 and got[2].rafales_vent_m_per_sec == 0.0
    assert got[3].rafales_vent_m_per_sec == 0.0 and got[3].niveau_mer_hpa is None
    assert got[3].temperature == 1.01 and str(got[3].temperature_ressentie_c) == "0.0"
    assert got[4].description_temps == "éclairci"


def test_line_status_and_fields(spark):
    # Made-up landed lines for the test, including deliberately broken ones.
    good = {"description_temps": "couvert", "temperature": 7, "humidite_wm": 52.5,
            "heure_lever_soleil": "6:14:52", "heure_coucher_soleil": "23:35:38", "extra": [1]}
    lines = [
        ("a", json.dumps(good)),
        ("b", ""),
        ("c", "   "),
        ("d", '{"des'),
        ("e", json.dumps({**good, "humidite_wm": "54"})),
        ("f", json.dumps({**good, "description_temps": None, "temperature": None})),
        ("g", json.dumps({**good, "description_temps": 12})),
        ("h", "[1]"),
        ("i", json.dumps({"Temperature": 3.0})),
    ]
    df = spark.createDataFrame(lines, "file_name string, line string") \
        .withColumn("landed_at", F.current_timestamp())
    c = classify_lines(df)
    status = {r.file_name: r.line_status for r in c.collect()}
    assert status == {"a": "ok", "b": "blank", "c": "blank", "d": "bad", "e": "bad", "f": "ok",
                      "g": "bad", "h": "bad", "i": "ok"}
    recs = {r.file_name: r for r in line_records(c, ["file_name"]).collect()}
    assert recs["a"].temperature == 7.0 and recs["a"].humidite_wm == 52.5
    assert recs["a"].heure_lever_soleil is None and recs["a"].heure_coucher_soleil == "23:35:38"
    assert recs["f"].description_temps is None
    assert recs["i"].temperature is None


def test_snapshot_keys_are_case_sensitive(spark):
    # Made-up snapshot files for the test.
    body = ('{\n "Description_Temps": "couvert",\n "Temperature": 7.75,\n'
            ' "Precipitations_1h_mm_per_h)": 0.4,\n "Heure_Lever_Soleil": "22:13:20"\n}')
    other = '{"description_temps": "x", "Precipitations_1h_mm_per_h": 3, "Temperature": null}'
    df = spark.createDataFrame([("s1", body), ("s2", other), ("s3", "not json")],
                               "file_name string, body string")
    got = {r.file_name: r for r in snapshot_records(df).collect()}
    assert got["s1"].description_temps == "couvert" and got["s1"].temperature == 7.75
    assert got["s1"].precipitations_1h_mm_per_h == 0.4 and got["s1"].humidite_wm is None
    assert got["s2"].description_temps is None and got["s2"].precipitations_1h_mm_per_h is None
    assert got["s3"].temperature is None


def test_only_whole_json_objects_parse(spark):
    from tripcast.operators.weather import parse_json_object
    # Made-up lines: one good object, then text the parser would stop before.
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}',
             '{"a": 1}]', '{"a": 1}}', '{"a": 1}<html>', '[1]', '1', '']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_json_object(F.col("t")).isNotNull()).collect()]
    assert got == [True, True] + [False] * 9


def test_times_end_where_the_text_ends_and_null_epochs_stay_null(spark):
    from tripcast.functions.weather import normalize_time, utc_datetime_of_epoch, utc_time_of_epoch
    row = spark.range(1).select(normalize_time(F.lit("22:13:20\n")), utc_time_of_epoch(F.lit(None)),
                                utc_datetime_of_epoch(F.lit(None))).first()
    assert list(row) == [None, None, None]
