"""Parquet footers, read by tasks."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    uri = unquote(uri)
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def file_columns(spark: SparkSession, files: list[str]) -> DataFrame:
    """Per file, its ``columns`` as a map from name to Spark type; null if tasks cannot open it.

    Only footers are read, many files by each task.  Python workers open local, HDFS,
    S3 and Google storage; other file systems are known to Spark's own readers alone.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for uri in batch["path"]:
                try:
                    store, path = _open(uri)
                    schema = pq.read_metadata(path, filesystem=store).schema
                except (OSError, ValueError, ImportError):
                    found.append(None)
                    continue
                old_times = {schema.column(k).path for k in range(len(schema))
                             if schema.column(k).physical_type == "INT96"}  # these are always instants
                found.append({f.name: "timestamp" if f.name in old_times else _spark_type(f.type)
                              for f in schema.to_arrow_schema()})
            yield batch.assign(columns=found)

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    return spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks).mapInPandas(
        read, "path string, columns map<string,string>")


def _spark_type(kind) -> str:
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except Exception:  # a type Spark has no name for matches no declared column
        return str(kind)
