"""Lake writers: partitioned landings, JSON Lines and materialised tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = 4) -> Iterator[None]:
    """Write by partition without sorting each task's rows first.

    A task keeps a file open for each of up to ``open_files`` partitions, and sorts
    only the rows left once it meets more.  So its memory doesn't grow with its rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(open_files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def land_monthly_trips(trips: DataFrame, path: str, month_column: str = "source_month",
                       rows_per_file: int | None = None) -> None:
    """Land trip rows partitioned by the monthly file they came in.

    Dynamic partition overwrite replaces exactly the months present in
    ``trips``; other months on disk are untouched, so landing a month again
    gives the same table as landing it once.  Rows are written as they are,
    repeats and nulls included.  The month column labels the file, not each
    row's pickup month.

    A delivery normally holds one month, so each task writes one file.  When
    a backfill lands many months at once, every task would open a file per
    month it holds; ``rows_per_file`` then clusters rows by month and place
    first (one shuffle), so a month gets about as many files as its rows need.
    """
    if rows_per_file:
        months = trips.groupBy(month_column).count().agg(
            F.sum(F.ceil(F.col("count") / rows_per_file))).first()[0]
        every = [F.xxhash64(*[F.col(c) for c in trips.columns])]
        trips = trips.repartitionByRange(max(1, months or 1), F.col(month_column), *every)
    with unsorted_partitions(trips.sparkSession):
        (trips.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(month_column)
         .parquet(path))


def read_landed_trips(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned landing back with the declared column order and types."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def run_stamp(now: datetime | None = None) -> str:
    """A ``yyyyMMdd_HHmmss`` UTC run stamp."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def write_json_lines(records: DataFrame, path: str, stamp: str | None = None) -> str:
    """Write records as UTF-8 JSON Lines under a run-stamp folder, nulls kept.

    Each run lands in its own ``<path>/<stamp>`` folder, so runs never mix and
    a stream can pick up each folder as it appears.  Returns the folder.
    """
    folder = path.rstrip("/") + "/" + (stamp or run_stamp())
    (records.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("encoding", "UTF-8")
     .json(folder))
    return folder


def materialize_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rebuild a model's result as a stored table, replacing the previous one."""
    df.write.mode("overwrite").format(fmt).save(path)


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Create an empty typed table at ``path`` unless one exists.

    Writing an empty frame in ``ignore`` mode does nothing when the target
    exists, which is the same test-then-create a catalog lookup would make.
    Spark writes no file for a partitioned table without rows, which would leave
    it without column types.  So one file without rows goes into the partition
    for null keys, which no other write replaces unless it has such keys.
    """
    keys = partition_by or []
    folder = "/".join([path.rstrip("/"), *[f"{k}=__HIVE_DEFAULT_PARTITION__" for k in keys]])
    spark.createDataFrame([], schema).drop(*keys).write.mode("ignore").format(fmt).save(folder)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name so other models can select from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
