"""Token ids in binary shard files, each document compressed by itself.

A short document compresses badly alone, so all share one zstandard dictionary
trained on serialized ids.  A shard file holds

* a header: ``MAGIC`` and the SHA-256 of the dictionary it needs,
* one zstandard frame per document, ids as little-endian uint32,
* an index: five arrays with a value per document (id, whether it has an id,
  frame offset, frame bytes, number of ids),
* a footer: number of documents, index offset, ``MAGIC``.

``read_document`` fetches one document with three range reads.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import one_task_each, open_file, published, saved
from tripcast.llm.tokens import END_OF_TEXT, shared_encoder

MAGIC = b"TOKSHRD1"
_HEADER = len(MAGIC) + 32
_FOOTER = struct.Struct("<QQ8s")
_INDEX = (("id", "<i8"), ("has_id", "u1"), ("offset", "<i8"), ("bytes", "<i8"), ("ids", "<i8"))

MANIFEST = "shard int, path string, documents bigint, ids bigint"


def train_dictionary(docs: DataFrame, vocabulary: str, text: str = "text",
                     sample_documents: int = 1000, dictionary_bytes: int = 64 << 10) -> bytes:
    """A zstandard dictionary trained on the ids of up to ``sample_documents`` documents.

    The documents with the smallest text hashes are taken, and of each at most
    4,096 ids: the dictionary serves short documents.  It affects only how
    small the files get.  With too few samples to train on, their ids
    themselves are the dictionary.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.length("text") > 0)
    # Only hashes are sorted; the texts themselves stay where they are.
    last = (texts.select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(sample_documents)
            .agg(F.max("h")).first()[0])
    sample = texts.where(F.xxhash64("text") <= F.lit(last)).dropDuplicates(["text"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            ids = encoder.encode(batch["text"].tolist())
            yield pd.DataFrame({"ids": [i[:4 * 4096] for i in ids]})

    samples = [bytes(r.ids) for r in sample.mapInPandas(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:dictionary_bytes] or END_OF_TEXT * 2


def write_token_shards(docs: DataFrame, folder: str, vocabulary: str, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Encode every text, append id 0, and write shard files in ascending id order.

    Returns the manifest: a row per shard file with its numbers of documents
    and ids.  Null texts are written as empty ones, rows without an id come
    first, repeated rows are all kept, and no rows give no file.
    The rows are cut into ranges of the document id and of their place in the
    input, so one id that repeats often fills several files.
    """
    dictionary = train_dictionary(docs, vocabulary, text)
    key = hashlib.sha256(dictionary).digest()
    with published(f"{folder}/{key.hex()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        first = next(batches, None)
        while first is not None and first.empty:
            first = next(batches, None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}.tokens"
        index, at = [], _HEADER
        with published(path) as out:
            out.write(MAGIC + key)
            while first is not None:
                for start in range(0, len(first), 256):
                    part = first.iloc[start:start + 256]
                    for i, ids in zip(part["id"], encoder.encode(part["text"].tolist())):
                        frame = compressor.compress(ids + END_OF_TEXT)
                        out.write(frame)
                        known = not pd.isna(i)
                        index.append((int(i) if known else 0, known, at, len(frame),
                                      len(ids) // 4 + 1))
                        at += len(frame)
                first = next(batches, None)
            columns = list(zip(*index))
            for values, (_, kind) in zip(columns, _INDEX):
                out.write(np.array(values, dtype=kind).tobytes())
            out.write(_footer(len(index), at))
        yield pd.DataFrame({"shard": [shard], "path": [path], "documents": [len(index)],
                            "ids": [sum(columns[4])]})

    ordered = (docs.select(F.col(doc_id).cast("string").alias("id"),
                           F.col(doc_id).alias("_order"), F.col(text).alias("text"))
               .withColumn("_place", F.monotonically_increasing_id())
               .repartitionByRange("_order", "_place").sortWithinPartitions("_order", "_place")
               .select("id", "text"))
    return saved(ordered.mapInPandas(write, MANIFEST), "token-shards")


def _footer(documents: int, index_at: int) -> bytes:
    return _FOOTER.pack(documents, index_at, MAGIC)


def _read_index(f) -> tuple[bytes, dict[str, np.ndarray]]:
    """Dictionary hash and index arrays of an open shard file."""
    size = f.size()
    f.seek(size - _FOOTER.size)
    count, at, magic = _FOOTER.unpack(f.read(_FOOTER.size))
    f.seek(0)
    head = f.read(_HEADER)
    if magic != MAGIC or head[:len(MAGIC)] != MAGIC:
        raise ValueError("not a complete token shard")
    f.seek(at)
    index = {name: np.frombuffer(f.read(count * np.dtype(kind).itemsize), dtype=kind)
             for name, kind in _INDEX}
    return head[len(MAGIC):], index


def _decompressor(path: str, key: bytes) -> zstandard.ZstdDecompressor:
    with open_file(f"{path.rsplit('/', 1)[0]}/{key.hex()}.dictionary") as f:
        dictionary = f.read()
    if hashlib.sha256(dictionary).digest() != key:
        raise ValueError("the dictionary does not have the hash that the shard names")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def read_document(path: str, doc_id: int) -> np.ndarray | None:
    """Ids of the first document with this id in a shard file; null if it has none."""
    with open_file(path) as f:
        key, index = _read_index(f)
        found = np.flatnonzero((index["id"] == doc_id) & (index["has_id"] == 1))
        if not len(found):
            return None
        f.seek(int(index["offset"][found[0]]))
        frame = f.read(int(index["bytes"][found[0]]))
    return np.frombuffer(_decompressor(path, key).decompress(frame), dtype="<u4")


def read_token_shards(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every document of the shard files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian uint32.
    """
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    # One row per shard file, so the running sum is short.
    shards = one_task_each(manifest.select("path", F.coalesce(before, F.lit(0)).alias("start")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with open_file(path) as f:
                    key, index = _read_index(f)
                    reader = _decompressor(path, key)
                    starts = start + np.cumsum(index["ids"]) - index["ids"]
                    f.seek(_HEADER)
                    for a in range(0, len(starts), 256):
                        part = slice(a, a + 256)
                        ids = [reader.decompress(f.read(int(n))) for n in index["bytes"][part]]
                        doc_ids = pd.array(index["id"][part].astype("int64"), dtype="Int64")
                        doc_ids[index["has_id"][part] == 0] = pd.NA
                        yield pd.DataFrame({"doc_id": doc_ids, "start": starts[part],
                                            "n_tokens": index["ids"][part], "ids": ids})

    return shards.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
