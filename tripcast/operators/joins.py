"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast; a zone lookup has a few hundred.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = 64 << 20) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of flat values.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    size = F.lit(8 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact-sized frame to a lookup, broadcasting the lookup only when it is small.

    Beyond the bound the join is left to the planner (a shuffle join, which
    adaptive execution may still turn into a broadcast at run time).
    """
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return facts.join(side, on, how)


def estimated_join_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        rows_per_task: int = 1_000_000) -> tuple[int, int]:
    """Exact size of an inner equi-join, and into how many parts its largest key should be cut.

    The size is the sum over keys of left rows times right rows.  A key is cut into
    parts of about ``rows_per_task`` output rows, but never more than it has left rows.

    Both sides are reduced to one row per key first (partial aggregates), so
    only two small histograms meet.
    """
    lh = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rh = right.groupBy(F.col(right_key).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    pairs = F.col("_l") * F.col("_r")
    total, parts = lh.join(rh, "_k").agg(
        F.sum(pairs), F.max(F.least("_l", F.ceil(pairs / rows_per_task)))).first()
    return int(total or 0), int(parts or 1)


def fanout_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                max_rows: int = DEFAULT_BROADCAST_ROWS,
                salt_source: str | None = None, rows_per_task: int = 1_000_000,
                size_from: DataFrame | None = None) -> DataFrame:
    """Inner equi-join on a low-cardinality key where each key matches many rows.

    With few distinct keys a shuffle join would send each key to one task.  A
    small right side is broadcast, so the join itself moves nothing; but every
    left row then yields many rows, and a left side that adaptive execution
    packed into a few partitions would emit the whole fan-out from a few
    tasks.  So the output size is computed first from two key histograms, and
    the left side is spread over enough partitions for about ``rows_per_task``
    output rows each.  A large right side is replicated over as many salts as the
    largest key needs, while each left row takes one salt from a hash of
    ``salt_source``, so every key is split across as many tasks.  All plans return
    the same rows.

    ``size_from`` may name a cheaper frame whose ``left_key`` counts bound the
    left side's (for example the raw rows a de-duplicated side comes from), so
    sizing does not recompute an expensive left side.
    """
    key = F.col(salt_source) if salt_source else F.col(left_key)
    total, salt_buckets = estimated_join_rows(left if size_from is None else size_from, right,
                                              left_key, right_key, rows_per_task)
    parts = max(left.sparkSession.sparkContext.defaultParallelism, -(-total // rows_per_task))
    if fits_broadcast(right, max_rows):
        if total > rows_per_task:
            left = left.repartition(parts, key)
        return left.join(F.broadcast(right), left[left_key] == right[right_key], "inner")
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(salt_buckets))).repartition(
        parts, left_key, "_salt")
    salted_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt_buckets - 1).cast("bigint"))))
    joined = salted_left.join(
        salted_right,
        (salted_left[left_key] == salted_right[right_key])
        & (salted_left["_salt"] == salted_right["_salt"]),
        "inner")
    return joined.drop(salted_left["_salt"]).drop(salted_right["_salt"])
