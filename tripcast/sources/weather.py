"""Weather inputs kept as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.weather import snapshot_records


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read pretty-printed snapshot files, one JSON object per file, into 14-field records.

    Each file is read whole, so an object spread over many lines stays one
    record; the file name comes from the file itself.
    """
    files = spark.read.option("recursiveFileLookup", "true") \
        .text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"),
                           F.col("value").alias("body"))
    return snapshot_records(files)


def read_json_lines_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read landed JSON Lines records with a fixed schema, searching run-stamp folders."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
