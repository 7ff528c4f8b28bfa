"""Declared schemas shared by the jobs.

Column names, French ones included, are the contract between the stages, so
they are kept exactly as the weather table and the trip fact declare them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns as delivered in the monthly files, in file order.
RAW_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecode_id", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pickup_location_id", T.LongType()),
    T.StructField("dropoff_location_id", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("source_month", T.StringType()),
])
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIPS.fields]

# The raw columns the trip jobs read; a file lacking one of them is rejected.
USED_TRIP_COLUMNS = [
    "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
    "payment_type", "fare_amount", "tip_amount", "pickup_location_id", "source_month",
]

# The trip fact, one row per trip id, with declared string lengths.
FACT_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("trip_duration", T.LongType()),
    T.StructField("distance_category", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip_percentage", T.DoubleType()),
    T.StructField("pickup_hour", T.IntegerType()),
    T.StructField("pickup_dayofweek", T.IntegerType()),
    T.StructField("pickup_location_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
])
FACT_COLUMNS = [f.name for f in FACT_TRIPS.fields]
FACT_MAX_LENGTHS = {"distance_category": 50, "payment_type": 50, "zone_name": 255}

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

CUSTOMER_DATA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("total_spent", T.DecimalType(12, 2)),
])

# The flat 14-field weather record, in order.  The three text fields are the
# description and the sunrise and sunset times; the other eleven are numbers.
WEATHER_TEXT_FIELDS = ["description_temps", "heure_lever_soleil", "heure_coucher_soleil"]
WEATHER_RECORD = T.StructType([
    T.StructField("description_temps", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("temperature_ressentie_c", T.DoubleType()),
    T.StructField("humidite_wm", T.DoubleType()),
    T.StructField("pression_atmospherique_hpa", T.DoubleType()),
    T.StructField("niveau_mer_hpa", T.DoubleType()),
    T.StructField("pression_sol_hpa", T.DoubleType()),
    T.StructField("vitesse_vent_m_per_sec", T.DoubleType()),
    T.StructField("direction_vent_deg", T.DoubleType()),
    T.StructField("rafales_vent_m_per_sec", T.DoubleType()),
    T.StructField("precipitations_1h_mm_per_h", T.DoubleType()),
    T.StructField("couverture_nuageuse_perc", T.DoubleType()),
    T.StructField("heure_lever_soleil", T.StringType()),
    T.StructField("heure_coucher_soleil", T.StringType()),
])
WEATHER_FIELDS = [f.name for f in WEATHER_RECORD.fields]
WEATHER_DESCRIPTION_MAX_LENGTH = 100

# The loaded weather table: a surrogate id first, the load stamp last.
DIM_WEATHER = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(WEATHER_RECORD.fields)
    + [T.StructField("date_insertion", T.TimestampType())]
)
DIM_WEATHER_COLUMNS = [f.name for f in DIM_WEATHER.fields]

# Landed weather lines: one row per JSON Lines line of a landed file.
WEATHER_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_SNAPSHOTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Keys of the older pretty-printed snapshots, in record order.  The rain key
# carries a stray closing parenthesis in the files as they were written.
SNAPSHOT_KEYS = [
    "Description_Temps", "Temperature", "Temperature_Ressentie_C", "Humidite_WM",
    "Pression_Atmospherique_hPa", "Niveau_Mer_hPa", "Pression_Sol_hPa",
    "Vitesse_Vent_m_per_sec", "Direction_Vent_DEG", "Rafales_Vent_m_per_sec",
    "Precipitations_1h_mm_per_h)", "Couverture_Nuageuse_perc", "Heure_Lever_Soleil",
    "Heure_Coucher_Soleil",
]
