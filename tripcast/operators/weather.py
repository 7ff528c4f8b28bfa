"""Weather parsing: API payloads, landed JSON Lines and older snapshots.

JSON text is parsed once into Spark's VARIANT type with ``try_parse_json``; the
fields are then read by path.  VARIANT keeps each value's JSON type, so a line
that writes a number as a string can be told apart from one that writes a
number, which a plain ``from_json`` cast would let through or blank out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.weather import (normalize_time, round_half_even_2,
                                        utc_date_of_epoch, utc_time_of_epoch)
from tripcast.schemas import (SNAPSHOT_KEYS, WEATHER_FIELDS, WEATHER_RECORD,
                              WEATHER_TEXT_FIELDS)

# Payload paths that must hold a non-null value for a record to be built.
REQUIRED_PAYLOAD_PATHS = [
    ("$.weather[0].description", "string"),
    ("$.main.temp", "double"),
    ("$.main.feels_like", "double"),
    ("$.main.humidity", "double"),
    ("$.main.pressure", "double"),
    ("$.wind.speed", "double"),
    ("$.wind.deg", "double"),
    ("$.clouds['all']", "double"),
    ("$.sys.sunrise", "bigint"),
    ("$.sys.sunset", "bigint"),
]

# Reject reasons in the order they are tested; a payload gets the first that applies.
REJECT_REASONS = ["http_status", "empty_body", "malformed_json", "missing_field"]

_BLANK = r"^\s*$"
_OBJECT_START = r"^\s*\{"


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def select_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """``df.filter(condition).select(columns)`` that keeps the JSON parse single.

    A plain filter above the parse would be pushed below it with the parse
    expression substituted into the condition, so every field test would parse
    the text again.  Selecting through a zero-or-one element array generator
    keeps the condition above the parsed column.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    rows = F.filter(F.array(F.struct(*cols)), lambda _: condition)
    return df.select(F.inline(rows))


def parse_json_object(text: Column) -> Column:
    """VARIANT of a text holding one JSON object and nothing after it; null for anything else.

    The parser stops behind the first value.  Only a single whole value parses
    both as an array's element and as an object's field, so both are tried.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(text.rlike(_OBJECT_START) & in_object.isNotNull(),
                  F.try_variant_get(in_array, "$[0]", "variant"))


# ---------------------------------------------------------------------------
# API payloads


def classify_payloads(payloads: DataFrame, body: str = "body",
                      status: str = "status_code") -> DataFrame:
    """Add ``_v`` (the parsed body) and ``reject_reason`` (null when valid)."""
    b = F.col(body)
    v = parse_json_object(b)
    missing = None
    for path, type_name in REQUIRED_PAYLOAD_PATHS:
        cond = _get(F.col("_v"), path, type_name).isNull()
        missing = cond if missing is None else (missing | cond)
    reason = (F.when(F.col(status).isNull() | (F.col(status) != 200), F.lit("http_status"))
              .when(b.isNull() | b.rlike(_BLANK), F.lit("empty_body"))
              .when(F.col("_v").isNull(), F.lit("malformed_json"))
              .when(missing, F.lit("missing_field")))
    return payloads.withColumn("_v", v).withColumn("reject_reason", reason)


def payload_record_columns(v: Column) -> list[Column]:
    """The 14 record fields of a parsed payload, in record order."""
    return [
        _get(v, "$.weather[0].description", "string").alias("description_temps"),
        round_half_even_2(_get(v, "$.main.temp", "double")).alias("temperature"),
        round_half_even_2(_get(v, "$.main.feels_like", "double")).alias("temperature_ressentie_c"),
        _get(v, "$.main.humidity", "double").alias("humidite_wm"),
        _get(v, "$.main.pressure", "double").alias("pression_atmospherique_hpa"),
        _get(v, "$.main.sea_level", "double").alias("niveau_mer_hpa"),
        _get(v, "$.main.grnd_level", "double").alias("pression_sol_hpa"),
        _get(v, "$.wind.speed", "double").alias("vitesse_vent_m_per_sec"),
        _get(v, "$.wind.deg", "double").alias("direction_vent_deg"),
        F.coalesce(_get(v, "$.wind.gust", "double"), F.lit(0.0)).alias("rafales_vent_m_per_sec"),
        F.coalesce(_get(v, "$.rain['1h']", "double"), F.lit(0.0)).alias("precipitations_1h_mm_per_h"),
        _get(v, "$.clouds['all']", "double").alias("couverture_nuageuse_perc"),
        utc_time_of_epoch(_get(v, "$.sys.sunrise", "bigint")).alias("heure_lever_soleil"),
        utc_time_of_epoch(_get(v, "$.sys.sunset", "bigint")).alias("heure_coucher_soleil"),
    ]


def payload_records(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid payloads flattened to ``keep`` columns (default poll_id) plus the 14 fields."""
    keep = ["poll_id"] if keep is None else keep
    c = classify_payloads(payloads)
    return select_where(c, F.col("reject_reason").isNull(),
                        [*keep, *payload_record_columns(F.col("_v"))])


def payload_rejects(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Invalid payloads with ``keep`` columns (default poll_id, status_code) and the reason."""
    keep = ["poll_id", "status_code"] if keep is None else keep
    c = classify_payloads(payloads)
    return select_where(c, F.col("reject_reason").isNotNull(),
                        [*keep, F.col("reject_reason").alias("reason")])


def json_number(v: Column, path: str) -> Column:
    """The JSON number at a path as a double; null when it is absent or not a number."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, _get(v, path, "double"))


def payload_observation_date(v: Column) -> Column:
    """UTC date of the body's ``dt``; null when dt is absent or not a number."""
    return utc_date_of_epoch(json_number(v, "$.dt"))


# ---------------------------------------------------------------------------
# Landed JSON Lines


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$['{key}']", "variant"))


def line_status(line: Column, v: Column) -> Column:
    """'blank', 'bad' or 'ok' for one landed line.

    A line loads when it is a JSON object whose present fields have the record
    types: text for the description and the two times, numbers for the other
    eleven.  Nulls and unknown keys are allowed.
    """
    ok = v.isNotNull()
    for name in WEATHER_FIELDS:
        k = _kind(v, name)
        if name in WEATHER_TEXT_FIELDS:
            good = k.isNull() | k.isin("STRING", "VOID")
        else:
            good = k.isNull() | k.isin("BIGINT", "DOUBLE", "FLOAT", "VOID") | k.startswith("DECIMAL")
        ok = ok & good
    return (F.when(line.isNull() | line.rlike(_BLANK), F.lit("blank"))
            .when(ok, F.lit("ok"))
            .otherwise(F.lit("bad")))


def line_record_columns(v: Column) -> list[Column]:
    """The 14 fields of a parsed line by exact key; bad times become null."""
    cols = []
    for field in WEATHER_RECORD.fields:
        raw = F.try_variant_get(v, f"$['{field.name}']", field.dataType.simpleString())
        if field.name in ("heure_lever_soleil", "heure_coucher_soleil"):
            raw = normalize_time(raw)
        cols.append(raw.alias(field.name))
    return cols


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``line_status`` ('blank', 'bad', 'ok') and the 14 record fields in one projection.

    The JSON text is parsed once; the fields of lines that are not 'ok' are
    not meaningful and are dropped by ``line_records``.  Persist the result
    when several outputs read it, so the parse runs once.
    """
    text = F.col(line)
    parsed = lines.withColumn("_v", parse_json_object(text))
    v = F.col("_v")
    return parsed.select(*lines.columns, line_status(text, v).alias("line_status"),
                         *line_record_columns(v))


def line_records(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Loadable lines of a classified frame as ``keep`` columns plus the 14 fields."""
    return select_where(classified, F.col("line_status") == "ok", [*keep, *WEATHER_FIELDS])


def quarantined_lines(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that are neither blank nor loadable, unchanged with their origin."""
    keep = keep or ["file_name", "landed_at", "line"]
    return select_where(classified, F.col("line_status") == "bad", keep)


# ---------------------------------------------------------------------------
# Older snapshots


def snapshot_records(snapshots: DataFrame, body: str = "body",
                     keep: list[str] | None = None) -> DataFrame:
    """Read pretty-printed snapshot objects by their exact mixed-case keys.

    Keys map in order onto the lower-case record names; a missing key or null
    gives null, other keys are ignored, numbers become doubles.
    """
    keep = ["file_name"] if keep is None else keep
    v = F.try_parse_json(F.col(body))
    cols = []
    for key, field in zip(SNAPSHOT_KEYS, WEATHER_RECORD.fields):
        escaped = key.replace("'", "\\'")
        cols.append(F.try_variant_get(v, f"$['{escaped}']", field.dataType.simpleString())
                    .alias(field.name))
    return snapshots.select(*keep, *cols)
