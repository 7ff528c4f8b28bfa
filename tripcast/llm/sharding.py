"""Byte-limited shards by extendible hashing, planned over sizes and then written."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.llm.storage import saved


def _bits(hashed: Column) -> Column:
    """64 binary digits of a hash."""
    return F.lpad(F.bin(hashed), 64, "0")


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores after it until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def extendible_shards(rows: DataFrame, key: str, size: str, limit: int, place: str | None = None) -> DataFrame:
    """Give every row a shard of at most ``limit`` bytes, named by hash-prefix bits.

    The directory starts with about as many equal prefixes as the total size
    needs.  Buckets over the limit are split on one more bit, again and again,
    and only their rows are looked at again.  A row larger than the limit ends
    in a shard of its own.  To find a key, take the one shard that is a prefix
    of the key hash's bits.

    Rows with one key share all their bits.  Where a single key is over the
    limit, its rows are split by the hash of their place in the input, or of
    the column ``place``, which must then differ from row to row; such
    shards have a ``+`` after the key's bits, and a lookup reads all that begin
    with that prefix.  Null keys hash like any key, null sizes count as 0, and
    no rows give no shards.

    Returns the rows with ``shard``, ``shard_bytes`` and ``shard_rows``.
    ``rows`` is stored once and should hold only the columns to carry.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total / limit))))
    open_rows = saved(rows.select(
        *rows.columns, F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"),
        _bits(F.xxhash64(key)).alias("_bits"),
        _bits(F.xxhash64(place or F.monotonically_increasing_id())).alias("_own")), "shard-rows")
    done = None
    while True:
        prefixed = open_rows.withColumn("shard", F.substring("_bits", 1, depth))
        buckets = saved(prefixed.groupBy("shard").agg(
            F.sum("_size").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"),
            (F.min("_bits") == F.max("_bits")).alias("_one_key")), "shard-directory")
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)
        placed = prefixed.join(buckets.where(fits), "shard").select(
            *rows.columns, "shard", "shard_bytes", "shard_rows")
        done = placed if done is None else done.unionByName(placed)
        if buckets.where(~fits).isEmpty():
            return done
        split = F.when(F.col("_one_key"), F.concat("shard", F.lit("+"), "_own")).otherwise(
            F.col("_bits"))
        open_rows = saved(prefixed.join(buckets.where(~fits), "shard").select(
            *rows.columns, "_size", split.alias("_bits"), "_own"), "shard-rows")
        depth += 1


def write_shards(docs: DataFrame, path: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write whole documents as shards of at most ``limit`` bytes of text; returns what was written.

    ``docs`` must be read from Parquet files: a row's file and number tell rows
    with one key apart.  The shards are planned over the texts' lengths alone.
    Every document then finds its shard in the directory, which has a row per
    shard: Spark broadcasts it while it is below its size limit for that, and
    joins on the first bits of the key beyond.  Each shard is one Parquet file
    in a folder ``shard=<bits>`` below ``path``.

    If the documents have a column ``shard`` already, it is kept, and the
    shard's name goes to ``shard_``.  A null text has no bytes, repeated rows
    are all kept, and no documents give no shards.
    """
    name = free_name(docs.columns, "shard")
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    sizes = docs.select(F.col(key).alias("_key"), F.octet_length(text).cast("bigint").alias("_bytes"), place.alias("_place"))
    plan = extendible_shards(sizes, "_key", "_bytes", limit, "_place").select("shard").distinct()
    directory = saved(plan.select(F.col("shard").alias("_shard"), F.split_part("shard", F.lit("+"), F.lit(1)).alias("_prefix"),
                                  F.when(F.contains("shard", F.lit("+")), F.split_part(
                                      "shard", F.lit("+"), F.lit(2))).otherwise("").alias("_rest")),
                      "shard-names")
    # All shards have this many bits of the key, so it is what rows and shards can be joined by.
    depth, shards = directory.agg(F.min(F.length("_prefix")), F.count(F.lit(1))).first()
    depth = depth or 0
    placed = docs.select(*docs.columns, _bits(F.xxhash64(key)).alias("_bits"),
                         _bits(F.xxhash64(place)).alias("_own")).join(
        directory, (F.substring("_bits", 1, depth) == F.substring("_prefix", 1, depth))
        & F.col("_bits").startswith(F.col("_prefix")) & F.col("_own").startswith(F.col("_rest")))
    # A task writes about four shards, however many there are.
    (placed.select(*docs.columns, F.col("_shard").alias(name)).repartition(shards // 4 + 1, name)
     .write.partitionBy(name).option("compression", "zstd").parquet(path))
    return read_shards(docs.sparkSession, path, docs.schema)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The documents of written shards, with ``shard`` (``shard_`` if they have such a column)."""
    name = free_name(schema.names, "shard")
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(name, T.StringType())])).parquet(path)
    return stored.withColumn(name, F.coalesce(name, F.lit("")))  # a single shard has no bits
