"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

A tables folder holds one ``<name>.parquet`` per input table (taxi_trips,
taxi_zones, customer_data, weather_payloads, weather_lines, weather_snapshots,
dim_weather).  Jobs that write do so under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators import quality
from tripcast.operators.ids import assign_dense_ids
from tripcast.operators.trips import (FACT_INPUT_COLUMNS, attach_zone_name, build_trip_fact,
                                      current_trips, dedupe_exact_rows, enrich_trips, stg_taxi)
from tripcast.operators.weather import (classify_payloads, payload_record_columns,
                                        payload_rejects, quarantined_lines, snapshot_records)
from tripcast.plans import marts, reports, trends, weather_reports, zone_weather
from tripcast.plans.demand_forecast import forecast_zone_demand
from tripcast.plans.fact_merge import create_fact_if_absent, merge_month, read_fact, write_fact
from tripcast.plans.refresh import refresh_marts
from tripcast.schemas import (FACT_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIPS, WEATHER_FIELDS,
                              WEATHER_RECORD)
from tripcast.session import new_work_dir
from tripcast.sinks.jdbc import write_jdbc_table
from tripcast.sinks.lake import (land_monthly_trips, materialize_table, read_landed_trips,
                                 register_view, unsorted_partitions, write_json_lines)
from tripcast.sources import read_table, table_files_pattern, table_path
from tripcast.sources.jdbc import read_jdbc_table
from tripcast.sources.trips import read_all_trip_columns, read_raw_trips
from tripcast.streaming.jobs import embedded_jdbc_url
from tripcast.streaming.weather import LINE_ORDER, landed_line_table_stream, largest_id


def _trips(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_raw_trips(spark, table_path(tables_dir, "taxi_trips"), columns or RAW_TRIP_COLUMNS)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def _current(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    raw = _trips(spark, tables_dir, ["trip_id", "source_month", *columns])
    return current_trips(raw, columns)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _trips(spark, tables_dir, ["trip_id", "source_month", *FACT_INPUT_COLUMNS])
    return build_trip_fact(raw, _zones(spark, tables_dir))


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_weather")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_data")


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_payloads")


# --------------------------------------------------------------------------- trips


def run_read_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with the used columns checked and typed."""
    return read_raw_trips(spark, table_path(tables_dir, "taxi_trips"))


def run_enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its derived columns and payment label."""
    return enrich_trips(_trips(spark, tables_dir))


def run_preview_enriched_trips(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` enriched rows by (trip_id, source_month), nulls last.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each task keeps
    its n best rows and only those are merged.
    """
    e = enrich_trips(_trips(spark, tables_dir))
    return (e.orderBy(F.col("trip_id").asc_nulls_last(), F.col("source_month").asc_nulls_last())
            .limit(n)
            .select("trip_id", "source_month", "trip_duration", "distance_category",
                    "payment_type", "tip_percentage", "pickup_hour", "pickup_dayofweek"))


def run_trips_with_zones(spark: SparkSession, tables_dir: str,
                         zones: DataFrame | None = None) -> DataFrame:
    """Each raw row with its pickup zone name; ``zones`` may come from a database."""
    raw = _trips(spark, tables_dir, ["trip_id", "source_month", "pickup_location_id"])
    z = zones if zones is not None else _zones(spark, tables_dir)
    return attach_zone_name(raw, z).select("trip_id", "source_month", "pickup_location_id",
                                           "zone_name")


def run_dedupe_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows over all 21 columns."""
    return dedupe_exact_rows(_trips(spark, tables_dir))


def run_late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in a monthly file other than their pickup month."""
    return reports.late_trip_rows(_trips(spark, tables_dir,
                                         ["trip_id", "source_month", "tpep_pickup_datetime"]))


def run_validate_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate raw rows, write clean and quarantined rows, and return both read back.

    One pass over the raw rows writes a table partitioned by ``valid``: its
    ``valid=true`` partition is the clean trip table (raw columns) and its
    ``valid=false`` partition the quarantine (raw columns plus reasons).
    """
    checked = reports.validate_raw_trips(_trips(spark, tables_dir))
    path = new_work_dir(spark, "validate") + "/validated_trips"
    with unsorted_partitions(spark):
        checked.select(*RAW_TRIP_COLUMNS, "reasons", "valid").write.partitionBy("valid").parquet(path)
    stored = T.StructType(list(RAW_TRIPS.fields) + [
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("valid", T.BooleanType())])
    return spark.read.schema(stored).parquet(path) \
        .select("trip_id", "source_month", "valid", "reasons")


def run_land_monthly_trips(spark: SparkSession, tables_dir: str,
                           again: str = "2023-06") -> DataFrame:
    """Land every month once, land month ``again`` a second time, and read the table back."""
    raw = read_all_trip_columns(spark, _trips_path(tables_dir))
    path = new_work_dir(spark, "landed") + "/taxi_trips"
    land_monthly_trips(raw, path, rows_per_file=5_000_000)
    land_monthly_trips(raw.filter(F.col("source_month") == again), path)
    return read_landed_trips(spark, path, RAW_TRIPS)


def _trips_path(tables_dir: str) -> str:
    return table_path(tables_dir, "taxi_trips")


def run_load_trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact table if absent, write the fact, and read it back.

    The table is stored in trip-id ranges so that later monthly merges rewrite
    only the ranges they touch.
    """
    path = new_work_dir(spark, "fact") + "/fact_taxi_trips"
    create_fact_if_absent(spark, path)
    write_fact(_fact(spark, tables_dir), path)
    return read_fact(spark, path)


def run_stg_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over the fact, registered as ``stg_taxi``."""
    return register_view(stg_taxi(_fact(spark, tables_dir)), "stg_taxi")


def run_check_trip_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids held by more than one raw row."""
    return quality.check_unique(_trips(spark, tables_dir, ["trip_id"]), "trip_id")


def run_check_fact_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact column, the number of fact rows holding a null there."""
    return quality.null_counts(_fact(spark, tables_dir), FACT_COLUMNS)


def run_check_fact_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and length rules over candidate fact rows."""
    raw = _trips(spark, tables_dir, ["trip_id", "trip_distance", "payment_type",
                                     "pickup_location_id"])
    return reports.fact_contract(reports.fact_candidates(raw, _zones(spark, tables_dir)))


def run_unmatched_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows per role and location whose zone id is null or not in the lookup."""
    raw = _trips(spark, tables_dir, ["pickup_location_id", "dropoff_location_id"])
    return reports.unmatched_zone_trips(raw, _zones(spark, tables_dir))


def run_customer_data_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows whose trip id no raw trip carries."""
    return reports.customer_data_orphans(_customers(spark, tables_dir),
                                         _trips(spark, tables_dir, ["trip_id"]))


def run_daily_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips, fares and tips per pickup date and pickup zone."""
    cur = _current(spark, tables_dir, ["tpep_pickup_datetime", "pickup_location_id",
                                       "fare_amount", "tip_amount"])
    return reports.daily_zone_trips(cur)


def run_monthly_revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips and revenue per pickup month and pickup borough."""
    cur = _current(spark, tables_dir, ["tpep_pickup_datetime", "pickup_location_id",
                                       "total_amount"])
    return reports.monthly_revenue_by_borough(cur, _zones(spark, tables_dir))


def run_hourly_demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips and mean duration per weekday and pickup hour."""
    cur = _current(spark, tables_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return reports.hourly_demand_by_weekday(cur)


def run_od_zone_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips, mean distance and mean total per pickup and drop-off zone pair."""
    cur = _current(spark, tables_dir, ["pickup_location_id", "dropoff_location_id",
                                       "trip_distance", "total_amount"])
    return reports.od_zone_matrix(cur)


def run_top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones by current trips, ties at the cut kept."""
    cur = _current(spark, tables_dir, ["pickup_location_id"])
    return reports.top_pickup_zones(cur, _zones(spark, tables_dir), k)


def run_payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current trips per payment label in each monthly file."""
    return reports.payment_mix_by_month(_current(spark, tables_dir, ["payment_type"]))


def run_tip_ratio_by_payment_and_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip ratio per payment label and distance band."""
    cur = _current(spark, tables_dir, ["payment_type", "trip_distance", "tip_amount",
                                       "fare_amount"])
    return reports.tip_ratio_by_payment_and_distance(cur)


def run_fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips with an implausible fare, total, duration or distance."""
    cur = _current(spark, tables_dir, ["fare_amount", "total_amount", "tpep_pickup_datetime",
                                       "tpep_dropoff_datetime", "trip_distance"])
    return reports.fare_anomalies(cur)


def run_payment_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips per payment label."""
    return reports.payment_label_counts(_current(spark, tables_dir, ["payment_type"]))


def run_distance_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips per distance band."""
    return reports.distance_category_counts(_current(spark, tables_dir, ["trip_distance"]))


def run_customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined trips and spend per customer and monthly file."""
    return reports.customer_monthly_spend(_current(spark, tables_dir, []),
                                          _customers(spark, tables_dir))


def run_customer_trip_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current trips per monthly file that have customer data."""
    return reports.customer_trip_coverage(_current(spark, tables_dir, []),
                                          _customers(spark, tables_dir))


def run_approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct customers per monthly file."""
    return reports.approx_distinct_customers_by_month(_current(spark, tables_dir, []),
                                                      _customers(spark, tables_dir))


def run_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 duration per pickup hour."""
    cur = _current(spark, tables_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return reports.trip_duration_quantiles(cur)


def run_approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct zone names and pickup locations."""
    cur = _current(spark, tables_dir, ["pickup_location_id"])
    return marts.approx_distinct_locations(attach_zone_name(cur, _zones(spark, tables_dir)))


# --------------------------------------------------------------------------- marts


def _stored_mart(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    """Write a mart as a table and read it back."""
    path = f"{new_work_dir(spark, 'mart')}/{name}"
    materialize_table(mart, path)
    return spark.read.parquet(path)


def run_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the one-row trip summary over the fact, and return what was stored."""
    return _stored_mart(spark, marts.trip_metrics(_fact(spark, tables_dir)), "trip_metrics")


def run_count_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct zone names and pickup locations over the fact."""
    return marts.count_distinct_locations(_fact(spark, tables_dir))


def run_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, spend and mean tip ratio per customer."""
    return marts.customer_totals(_fact(spark, tables_dir), _customers(spark, tables_dir))


def run_high_value_customers(spark: SparkSession, tables_dir: str,
                             min_trips: int = marts.MIN_TRIPS, min_spent: float = marts.MIN_SPENT,
                             min_avg_tip: float = marts.MIN_AVG_TIP) -> DataFrame:
    """Customers above the trip, spend and tip-ratio thresholds."""
    totals = marts.customer_totals(_fact(spark, tables_dir), _customers(spark, tables_dir))
    return _stored_mart(spark, marts.high_value_customers(totals, min_trips, min_spent, min_avg_tip),
                        "high_value_customers")


def run_trip_weather_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact trip paired with every weather row of its sunrise hour."""
    raw = _trips(spark, tables_dir, ["trip_id", "tpep_pickup_datetime"])
    hours = raw.filter(F.col("trip_id").isNotNull()).select(
        F.hour("tpep_pickup_datetime").cast("int").alias("pickup_hour"))
    return marts.trip_weather_join(_fact(spark, tables_dir), _weather(spark, tables_dir), hours)


def run_trip_summary_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pair counts and means per pickup hour and description (double join)."""
    summary = marts.trip_summary_per_hour(_fact(spark, tables_dir), _weather(spark, tables_dir))
    return _stored_mart(spark, summary, "trip_summary_per_hour")


def run_trip_summary_per_hour_single_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts and means per pickup hour and description (single join)."""
    return marts.trip_summary_per_hour(_fact(spark, tables_dir), _weather(spark, tables_dir),
                                       rejoin=False)


def run_rain_vs_dry_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, trips and mean tip ratio per pickup hour for rainy and dry weather."""
    return marts.rain_vs_dry_trip_stats(_fact(spark, tables_dir), _weather(spark, tables_dir))


# --------------------------------------------------------------------------- weather


def run_stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over the weather table, registered as ``stg_weather``."""
    return register_view(weather_reports.stg_weather(_weather(spark, tables_dir)), "stg_weather")


def run_check_weather_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, description length and time-format rules of the weather table."""
    return weather_reports.weather_contract(_weather(spark, tables_dir))


def run_dim_weather_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows loaded more than once under different ids."""
    return weather_reports.dim_weather_replays(_weather(spark, tables_dir))


def run_read_weather_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older pretty-printed snapshots as 14-field records."""
    return snapshot_records(read_table(spark, tables_dir, "weather_snapshots"))


def run_reject_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads with their first failing reason, written and read back."""
    path = new_work_dir(spark, "rejects") + "/weather_rejects"
    payload_rejects(_payloads(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_extract_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten valid payloads, land them as JSON Lines and rejects as Parquet; read back.

    The payloads are parsed and classified once and kept for the two writes,
    so valid plus rejected rows come from one pass over the input.
    """
    classified = classify_payloads(_payloads(spark, tables_dir)).select(
        "poll_id", "status_code", "reject_reason", *payload_record_columns(F.col("_v")))
    classified = classified.persist()
    try:
        work = new_work_dir(spark, "extract")
        records = classified.filter(F.col("reject_reason").isNull()) \
            .select("poll_id", *WEATHER_FIELDS)
        folder = write_json_lines(records, work + "/weather_records")
        classified.filter(F.col("reject_reason").isNotNull()) \
            .select("poll_id", "status_code", F.col("reject_reason").alias("reason")) \
            .write.parquet(work + "/weather_rejects")
    finally:
        classified.unpersist()
    schema = T.StructType([T.StructField("poll_id", T.LongType())] + list(WEATHER_RECORD.fields))
    return spark.read.schema(schema).json(folder)


def run_weather_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads per city and reason, with the city's share."""
    return weather_reports.weather_reject_summary(_payloads(spark, tables_dir))


def run_daily_weather_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather record per city and UTC day: the day's first valid poll."""
    return weather_reports.daily_weather_from_payloads(_payloads(spark, tables_dir))


def run_city_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily polls and min, max and mean temperature per city."""
    return weather_reports.city_daily_temperature(_payloads(spark, tables_dir))


def run_weather_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid polls per city and weather description."""
    return weather_reports.weather_description_counts(_payloads(spark, tables_dir))


# --------------------------------------------------------------------------- tables and ids


def run_read_zones_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None,
                        table: str = "zones", num_partitions: int = 4) -> DataFrame:
    """Write the zone lookup to a database table, then read it back in parallel id ranges.

    Without ``url`` an in-memory database private to this process is used.
    """
    url = url or embedded_jdbc_url()
    write_jdbc_table(_zones(spark, tables_dir), url, table)
    return read_jdbc_table(spark, url, table, partition_column="zone_id",
                           num_partitions=num_partitions) \
        .select("zone_id", "borough", "zone_name", "service_zone")


def run_upsert_trip_fact(spark: SparkSession, tables_dir: str, month: str = "2023-07") -> DataFrame:
    """Build the fact from months before ``month``, merge ``month`` into it, read it back."""
    raw = _trips(spark, tables_dir, ["trip_id", "source_month", *FACT_INPUT_COLUMNS])
    zones = _zones(spark, tables_dir)
    path = new_work_dir(spark, "fact-merge") + "/fact_taxi_trips"
    write_fact(build_trip_fact(raw.filter(F.col("source_month") < month), zones, with_month=True), path)
    merge_month(spark, path, raw.filter(F.col("source_month") == month), zones)
    return read_fact(spark, path)


def run_assign_dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number every landed line after the largest loaded weather id, in arrival order."""
    lines = read_table(spark, tables_dir, "weather_lines").select("file_name", "landed_at", "line")
    offset = largest_id(_weather(spark, tables_dir))
    return assign_dense_ids(lines, LINE_ORDER, offset)


def run_refresh_marts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One daily refresh over the tables; returns rows per written relation."""
    lines = landed_line_table_stream(spark, table_files_pattern(tables_dir, "weather_lines"))
    return refresh_marts(spark, read_all_trip_columns(spark, _trips_path(tables_dir)),
                         _zones(spark, tables_dir), _customers(spark, tables_dir), lines,
                         _weather(spark, tables_dir), work_dir or new_work_dir(spark, "refresh"))


def run_trip_duration_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out trips with actual and predicted duration from a boosted-tree model."""
    from tripcast.plans.duration_model import fit_and_score
    cur = _current(spark, tables_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime",
                                       "pickup_location_id", "payment_type", "trip_distance"])
    return fit_and_score(cur)


def run_zone_demand_forecast(spark: SparkSession, tables_dir: str,
                             start: datetime = datetime(2023, 12, 1)) -> DataFrame:
    """Forecast and actual hourly trips per pickup zone for the week from ``start``."""
    return forecast_zone_demand(
        _current(spark, tables_dir, ["tpep_pickup_datetime", "pickup_location_id"]), start)


# --------------------------------------------------------------------------- changes over time


def run_high_value_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who enter or leave the high-value customers with each monthly file."""
    return trends.high_value_customer_changes(
        _trips(spark, tables_dir, ["trip_id", "source_month", *FACT_INPUT_COLUMNS]), _customers(spark, tables_dir))


def run_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour, pickups and the peak and mean number of trips under way at once."""
    return trends.trips_under_way(_current(spark, tables_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime"]))


def run_monthly_trip_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric column of a monthly file has moved from the month before."""
    return trends.monthly_trip_drift(_trips(spark, tables_dir))


# --------------------------------------------------------------------------- trips and weather


def run_zone_hourly_weather_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone, date and hour, with that day's weather in the zone's city."""
    return zone_weather.zone_hourly_weather_demand(
        _current(spark, tables_dir, ["tpep_pickup_datetime", "pickup_location_id"]),
        read_table(spark, tables_dir, "zone_cities"), _payloads(spark, tables_dir))


def run_trips_with_observed_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current trip with the weather last observed in its city before pickup."""
    return zone_weather.trips_with_observed_weather(
        _current(spark, tables_dir, ["tpep_pickup_datetime", "pickup_location_id"]),
        read_table(spark, tables_dir, "zone_cities"), _payloads(spark, tables_dir))


def run_weather_history_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the home city's weather history and the quarantined lines; return the history."""
    lines = read_table(spark, tables_dir, "weather_lines").select("file_name", "landed_at", "line")
    work = new_work_dir(spark, "weather-history")
    dated = weather_reports.dated_lines(lines).persist()
    try:
        weather_reports.weather_history(dated).write.parquet(work + "/weather_history")
        quarantined_lines(dated).write.parquet(work + "/quarantine")
    finally:
        dated.unpersist()
    return spark.read.parquet(work + "/weather_history")


# --------------------------------------------------------------------------- feed health


def run_reconcile_trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every delivered trip row, and fail unless the written fact holds the loaded ones."""
    path = new_work_dir(spark, "reconcile") + "/account"
    reports.reconcile_trip_load(_trips(spark, tables_dir)).write.parquet(path)
    account = spark.read.parquet(path)
    expected = account.agg(F.sum("loaded")).first()[0] or 0
    written = run_load_trip_fact(spark, tables_dir).count()
    if written != expected:
        raise ValueError(f"the trip fact has {written} rows, but {expected} trips were delivered")
    return account


def run_trip_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips re-sent in a later monthly file, with the change of their total."""
    return reports.trip_corrections(_trips(spark, tables_dir,
                                           ["trip_id", "source_month", "total_amount"]))


def run_late_weather_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather files landed more than a day after their run stamp."""
    return weather_reports.late_weather_files(read_table(spark, tables_dir, "weather_lines"))


def run_weather_line_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather lines landed again in later files."""
    return weather_reports.weather_line_replays(read_table(spark, tables_dir, "weather_lines"))


def run_check_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, length, null and white-space rules of the zone lookup."""
    return reports.zone_lookup_contract(_zones(spark, tables_dir))
