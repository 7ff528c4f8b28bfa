"""Corpus jobs over a folder of tables: documents, pages, labels and benchmark.

Every job is ``(spark, tables_dir)`` and works on whole tables.  Tokenizer
files are looked up in ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.archives import read_archives, write_archives
from tripcast.llm.decontamination import find_leaks
from tripcast.llm.fingerprints import fingerprint_edits
from tripcast.llm.hard_negatives import mine_hard_negatives
from tripcast.llm.jaccard import similar_documents
from tripcast.llm.lexical_search import search
from tripcast.llm.licenses import scan_licenses
from tripcast.llm.packing import pack, token_pieces
from tripcast.llm.quality import score_quality, train_quality_model
from tripcast.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tripcast.llm.sharding import write_shards
from tripcast.llm.storage import saved, share_package
from tripcast.llm.token_store import read_token_shards, write_token_shards
from tripcast.llm.url_filter import Rule, judge_urls
from tripcast.session import new_work_dir
from tripcast.sources import read_table

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
MIN_QUALITY = 0.3
SHARD_BYTES = 16 << 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, tables_dir, name)


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page url, by rules and by what is linked to what."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def run_token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards, and describe what they read back as."""
    manifest = write_token_shards(
        _table(spark, tables_dir, "documents"), new_work_dir(spark, "tokens"),
        _vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return read_token_shards(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, docs: DataFrame, tables_dir: str,
                   score: str = "score") -> DataFrame:
    """``docs`` with the ``score`` of a model trained on the labels that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~held_out())
    model = train_quality_model(_table(spark, tables_dir, "documents"), labels)
    return score_quality(docs, model, score=score)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_scores(spark, docs, tables_dir).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in packages, repeated payloads once, and list the records read back."""
    packages = write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return read_archives(packages).select(
        F.col("page_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, with the text and how well it matches."""
    return find_leaks(_table(spark, tables_dir, "documents"),
                      _table(spark, tables_dir, "benchmark")).drop("text_key")


def run_packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"),
                          _vocabulary("word_bpe_49k.json", tokenizer_dir))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards of at most 16 MiB of text, and list what they read back as."""
    shards = write_shards(_table(spark, tables_dir, "documents"),
                          new_work_dir(spark, "shards") + "/documents", SHARD_BYTES)
    stored = saved(shards.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
                                 "shard"), "shard-contents")
    totals = stored.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"))
    return stored.join(totals, "shard").select(
        "doc_id", "bytes", "shard", "shard_bytes", "shard_rows")


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, compared with each other."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-matching documents for every benchmark item."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one in fifty embeddings; one in seven labels is moved to the next, as a wrong label is."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), anchor=F.col("vec_id") % 50 == 0)


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of those spans, and all spans."""
    found = scan_secrets(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(PATTERN_KINDS))
    return found.select("doc_id", *[count(k) for k in PATTERN_KINDS],
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
