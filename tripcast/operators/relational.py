"""Small relational building blocks used by models and their tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, values: list, column: str = "id",
                 type_name: str = "int") -> DataFrame:
    """A one-column frame of constants; ``None`` gives a null of ``type_name``."""
    return spark.createDataFrame([(v,) for v in values], f"{column} {type_name}")


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates; types widen as SQL UNION ALL does."""
    return a.union(b)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value``; null never passes."""
    return df.filter(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is not null."""
    return df.filter(F.col(column).isNotNull())


def select_columns(df: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Project the listed columns, unchanged, as a staging model does."""
    return df.select(*columns)
