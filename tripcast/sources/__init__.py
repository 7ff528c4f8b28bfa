"""Readers.  Paths and URLs are always arguments; nothing here names a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return tables_dir.rstrip("/") + f"/{name}.parquet"


def table_files_pattern(tables_dir: str, name: str) -> str:
    """A pattern that only table ``name`` fits, for streams.

    A stream reads a folder or a pattern, but no single file.  A table may be either one
    file or a folder of part files, and the pattern finds both.
    """
    return table_path(tables_dir, "{" + name + "}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_source_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by its logical name, as models select from each other."""
    return spark.table(name)
