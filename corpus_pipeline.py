"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before kept, and its result is written and read
again before the next.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.decontamination import find_leaks
from tripcast.llm.jaccard import similar_documents
from tripcast.llm.jobs import MIN_QUALITY, quality_scores
from tripcast.llm.packing import pack, token_pieces
from tripcast.llm.storage import saved
from tripcast.sources import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    scored = quality_scores(spark, docs, sf_dir, score="_quality")
    return scored.where(F.col("_quality") >= MIN_QUALITY).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a stored number, so ids may be null or repeated; a
    null id counts as the largest.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = similar_documents(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "class_id")
    first = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")).select("_first._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, vocabulary))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
