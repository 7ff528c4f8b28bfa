"""Stream raw weather API payloads into flat records, rejects set aside.

The same expressions as the batch extraction run on each micro-batch, so the
stream and the batch give the same rows.  Each batch overwrites its own
``load_batch`` partition in both outputs, which makes a replayed batch
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.operators.weather import classify_payloads, payload_record_columns
from tripcast.schemas import WEATHER_FIELDS, WEATHER_PAYLOADS, WEATHER_RECORD
from tripcast.sinks.lake import create_table_if_absent

_BATCH = T.StructField("load_batch", T.LongType())
RECORD_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType())]
                             + list(WEATHER_RECORD.fields) + [_BATCH])
REJECT_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType()),
                              T.StructField("status_code", T.IntegerType()),
                              T.StructField("reason", T.StringType()), _BATCH])


def payload_table_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream payload rows kept as Parquet files of (poll_id, fetched_at, city_id, status_code, body)."""
    reader = spark.readStream.schema(WEATHER_PAYLOADS).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(path))


class PayloadSink:
    """``foreachBatch`` handler writing records and rejects of each batch."""

    def __init__(self, spark: SparkSession, records_path: str, rejects_path: str):
        self.records_path = records_path
        self.rejects_path = rejects_path
        create_table_if_absent(spark, records_path, RECORD_SCHEMA, partition_by=["load_batch"])
        create_table_if_absent(spark, rejects_path, REJECT_SCHEMA, partition_by=["load_batch"])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Parse and classify each payload once; both outputs read the kept result.
        classified = classify_payloads(batch_df).select(
            "poll_id", "status_code", "reject_reason",
            *payload_record_columns(F.col("_v"))).persist()
        try:
            records = classified.filter(F.col("reject_reason").isNull()) \
                .select("poll_id", *WEATHER_FIELDS)
            rejects = classified.filter(F.col("reject_reason").isNotNull()) \
                .select("poll_id", "status_code", F.col("reject_reason").alias("reason"))
            _overwrite_batch(records, self.records_path, batch_id)
            _overwrite_batch(rejects, self.rejects_path, batch_id)
        finally:
            classified.unpersist()


def flattened_records(spark: SparkSession, records_path: str) -> DataFrame:
    """Records a payload stream has written: poll_id and the 14 fields."""
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path).drop("load_batch")


def rejected_payloads(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(rejects_path).drop("load_batch")
