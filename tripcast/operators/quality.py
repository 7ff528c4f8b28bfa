"""Data-quality checks.  Each returns its violations; an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.weather import is_valid_hms


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their count ``n``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for each column that is null in at least one row.

    One aggregation pass computes every count; the single result row is then
    unpivoted into one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_rows")
    return long.filter(F.col("null_rows") > 0)


def _rules_frame(row_rules: dict[str, Column], df: DataFrame) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in row_rules.items()])
    return counts.unpivot([], list(row_rules), "rule", "violations")


def _key_rule(df: DataFrame, key: str, rule: str) -> DataFrame:
    dupes = check_unique(df.select(key), key)
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def check_table_contract(df: DataFrame, key: str, max_lengths: dict[str, int],
                         extra_rules: dict[str, Column] | None = None) -> DataFrame:
    """Check a declared primary key and string lengths; one row per rule, always all.

    Rules: ``<key>_not_null`` (rows with a null key), ``<key>_unique`` (key
    values held by more than one row), ``<col>_max_<n>`` (rows whose value is
    longer than n characters; nulls pass) and any ``extra_rules``, given as
    conditions that mark a violating row.  Lengths count characters, not bytes.
    """
    rules = {f"{key}_not_null": F.col(key).isNull()}
    rules.update({f"{c}_max_{n}": F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
                  for c, n in max_lengths.items()})
    rules.update(extra_rules or {})
    row_part = _rules_frame(rules, df)
    key_part = _key_rule(df, key, f"{key}_unique")
    return row_part.unionByName(key_part).select("rule", "violations")


def time_rule(column: str) -> Column:
    """A violation when a non-null value is not a valid 'HH:mm:ss' time."""
    return F.col(column).isNotNull() & ~is_valid_hms(F.col(column))
