"""Raw trip files."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.schemas import RAW_TRIPS, USED_TRIP_COLUMNS
from tripcast.sources.footers import file_columns


class TripSchemaError(ValueError):
    """A trip file lacks a used column or holds it with another type."""


def validate_trip_schema(schema: T.StructType, columns: list[str] | None = None) -> None:
    """Fail, naming the column, when a used column is missing or mistyped."""
    expected = {f.name: f.dataType for f in RAW_TRIPS.fields}
    found = {f.name: f.dataType for f in schema.fields}
    for name in columns or USED_TRIP_COLUMNS:
        if name not in found:
            raise TripSchemaError(f"trip column {name!r} is missing")
        if found[name] != expected[name]:
            raise TripSchemaError(
                f"trip column {name!r} has type {found[name].simpleString()}, "
                f"expected {expected[name].simpleString()}")


def read_raw_trips(spark: SparkSession, paths: str | list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """Read raw trip Parquet files (a path, a glob or a list), checking the used columns.

    Parquet footers carry the types; timestamps written without a zone read as
    ``timestamp_ntz``, so they never shift with the session time zone.  The
    check runs on the footers alone, before any row is read, and on every file:
    Spark takes the schema from one of them and would fill a column that another
    file lacks with nulls.  The result
    holds the used columns (or ``columns``) in declared order; extra file
    columns are ignored and cost nothing because the scan prunes them.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    wanted = columns or USED_TRIP_COLUMNS
    validate_trip_schema(df.schema, wanted)
    files = df.inputFiles()
    if len(files) > 1:
        _validate_files(spark, files, wanted)
    return df.select(*wanted)


def _validate_files(spark: SparkSession, files: list[str], columns: list[str]) -> None:
    """Fail, naming column and file, unless every file has the columns itself or in its path."""
    expected = {f.name: f.dataType.simpleString() for f in RAW_TRIPS.fields}
    def problem(name: str) -> Column:
        found = F.try_element_at("columns", F.lit(name))
        wrong = F.when(found.isNull(), f"trip column {name!r} is missing").when(
            found != expected[name], F.concat(F.lit(f"trip column {name!r} has type "), found,
                                              F.lit(f", expected {expected[name]}")))
        return F.when(~F.contains("path", F.lit(f"/{name}=")), wrong)

    checked = file_columns(spark, files).select(
        "path", F.col("columns").isNull().alias("unread"), F.coalesce(*map(problem, columns)).alias("problem")).where(
        "unread OR problem IS NOT NULL").persist()
    try:
        bad = checked.where("NOT unread").orderBy("path").first()
        if bad is not None:
            raise TripSchemaError(f"{bad.problem} in {bad.path}")
        # Files that only Spark can open are checked by its own reader.
        with ThreadPool(16) as pool:
            pool.map(lambda r: _validate_file(spark, r.path, columns), checked.where("unread").collect())
    finally:
        checked.unpersist()


def _validate_file(spark: SparkSession, path: str, columns: list[str]) -> None:
    try:
        validate_trip_schema(spark.read.parquet(path).schema, [c for c in columns if f"/{c}=" not in path])
    except TripSchemaError as e:
        raise TripSchemaError(f"{e} in {path}") from None


def read_all_trip_columns(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw trip files with all 21 delivered columns, checked and in order."""
    from tripcast.schemas import RAW_TRIP_COLUMNS
    return read_raw_trips(spark, paths, RAW_TRIP_COLUMNS)
