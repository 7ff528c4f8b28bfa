"""Ranked search for words in documents, through bit-sliced Bloom signatures.

Each document has a signature: a few bits for each of its terms, and more for terms
that it repeats.  The signatures of a block of documents are stored by bit, so one
row ("slice") holds the same bit of every document.  The slices of a term, combined
with AND, mark all documents that have the term and a few that do not.  Adding the
terms' weights over the marks gives an upper bound of every score in the block.
Only documents whose bound reaches the best scores so far are read and scored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import saved

# ASCII letters and digits are term characters, as is everything outside ASCII; A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
# A term gets bits of its own for having at least so many occurrences; the last
# value of each pair is the most occurrences if the next level's bits are not set.
_LEVELS = ((1, 1), (2, 3), (4, 7), (8, None))
_BITS_PER_ENTRY = 12
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)

INDEX = ("ids array<bigint>, lengths array<bigint>, texts array<binary>, width int, slices binary, "
         "documents bigint, terms bigint, found array<bigint>")


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order: letters and digits, lower-cased within ASCII only."""
    return text.translate(_TERM_BYTES).split() if text else []


def saturation(tf, m):
    """Share of a term's weight that ``tf`` occurrences give, in millionths."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _entries(hashes: np.ndarray, level: int) -> np.ndarray:
    return (hashes ^ _MIXERS[level]) * _MIXERS[0]


def _slots(entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each entry in signatures of ``width`` bits, a power of two."""
    return ((entries >> np.uint64(40)) & np.uint64(width - 1)).astype(np.int64), \
        ((entries >> np.uint64(12)) & np.uint64(width - 1)).astype(np.int64)


class _TermHashes(dict):
    """Hashes of terms, kept for the terms seen lately."""

    def __missing__(self, term: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[term] = value = xxhash.xxh3_64_intdigest(term)
        return value


def _signature_entries(counts: Counter, known: _TermHashes) -> np.ndarray:
    hashes = np.fromiter(map(known.__getitem__, counts), dtype=np.uint64, count=len(counts))
    tf = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    return np.concatenate([_entries(hashes[tf >= least], k) for k, (least, _) in enumerate(_LEVELS)])


def _slices(entries: list[np.ndarray], width: int) -> bytes:
    """The signatures of a block, one row of bits for each place in a signature."""
    bits = np.zeros((width, len(entries)), dtype=bool)
    for k, own in enumerate(entries):
        for slot in _slots(own, width):
            bits[slot, k] = True
    return np.packbits(bits, axis=1).tobytes()


def index_documents(docs: DataFrame, terms: list[bytes], doc_id: str = "doc_id", text: str = "text",
                    block_bits: int = 1 << 25, block_bytes: int = 16 << 20) -> DataFrame:
    """Blocks of documents with their bit-sliced signatures, and counts for each task.

    A block holds documents with signatures of the same width, their texts beside
    them, within the given sizes.  The last row of each task has no block; it
    counts documents with terms, all their terms, and in how many documents each of ``terms`` is.
    """
    places = {t: k for k, t in enumerate(terms)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, documents, total = _TermHashes(), 0, 0
        found = np.zeros(len(places), dtype=np.int64)

        def block(rows: list, width: int) -> pd.DataFrame:
            ids, lengths, texts, entries = zip(*rows)
            return pd.DataFrame([(list(ids), list(lengths), list(texts), width, _slices(entries, width),
                                  None, None, None)], columns=columns)

        for batch in batches:
            open_blocks: dict[int, list] = {}
            sizes: Counter = Counter()
            for i, raw in zip(batch["doc_id"], batch["text"]):
                words = terms_of(raw)
                if not words:
                    continue
                counts = Counter(words)
                documents, total = documents + 1, total + len(words)
                found[[places[t] for t in counts if t in places]] += 1
                entries = _signature_entries(counts, known)
                width = 1 << max(8, int(_BITS_PER_ENTRY * len(entries)).bit_length())
                rows = open_blocks.setdefault(width, [])
                rows.append((None if pd.isna(i) else int(i), len(words), raw, entries))
                sizes[width] += len(raw)
                if (len(rows) + 1) * width > block_bits or sizes[width] > block_bytes:
                    yield block(open_blocks.pop(width), width)
                    del sizes[width]
            for width, rows in open_blocks.items():
                yield block(rows, width)
        yield pd.DataFrame([(None, None, None, None, None, documents, total, found.tolist())], columns=columns)

    columns = [c.split()[0] for c in INDEX.split(", ")]
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                       F.col(text).cast("binary").alias("text")).mapInPandas(run, INDEX)


@dataclass
class Queries:
    """A set of queries ready for scoring: terms, their weights, and each query's terms."""

    terms: list[bytes]
    weights: np.ndarray
    queries: list[Counter]
    documents: int
    total_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document of each length is held back, in hundredths of the mean."""
        return 25 + 75 * lengths * self.documents // self.total_terms

    def bounds(self, width: int, slices: bytes, lengths: np.ndarray) -> np.ndarray:
        """For each query and document of a block, a score that the exact one does not exceed."""
        n = len(lengths)
        rows = np.frombuffer(slices, dtype=np.uint8).reshape(width, -1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.terms), dtype=np.uint64, count=len(self.terms))
        m, below = self.damping(lengths), np.zeros(n, dtype=np.int64)
        out = np.zeros((len(self.queries), n), dtype=np.int64)
        for level, (_, most) in enumerate(_LEVELS):
            one, two = _slots(_entries(hashes, level), width)
            marks = rows[one] & rows[two]
            some = marks.any(axis=1)
            marks = np.unpackbits(marks, axis=1, count=n)
            upto = np.full(n, 1_000_000) if most is None else saturation(most, m)
            for k, query in enumerate(self.queries):
                used = [t for t in query if some[t]]
                if used:
                    weights = self.weights[used] * np.array([query[t] for t in used])
                    sums = weights.astype(np.float64) @ marks[used]  # integers far below 2**53
                    out[k] += sums.astype(np.int64) * (upto - below)
            below = upto
        return out

    def score(self, query: Counter, counts: dict[int, int], m: int) -> int:
        """Exact score of a document with these occurrences of the terms."""
        return sum(int(self.weights[t]) * times * saturation(counts[t], m)
                   for t, times in query.items() if t in counts)


def _best_of_blocks(blocks: Iterator[pd.DataFrame], wanted: Queries, k: int) -> list[tuple[int, int, int | None]]:
    """The ``k`` best documents of each query as (query, score, id), in the blocks of one task."""
    places = {t: n for n, t in enumerate(wanted.terms)}
    best: list[list] = [[] for _ in wanted.queries]  # heaps whose first entry is the worst kept
    for frame in blocks:
        for row in frame.itertuples(index=False):
            lengths = np.asarray(row.lengths, dtype=np.int64)
            bounds, m = wanted.bounds(int(row.width), row.slices, lengths), wanted.damping(lengths)
            read: dict[int, dict[int, int]] = {}
            for q, query in enumerate(wanted.queries):
                heap = best[q]
                least = heap[0][0] if len(heap) == k else 1
                open_to = np.flatnonzero(bounds[q] >= max(1, least))
                for d in open_to[np.argsort(-bounds[q][open_to], kind="stable")]:
                    if len(heap) == k and bounds[q][d] < heap[0][0]:
                        break
                    if d not in read:
                        counts = Counter(terms_of(row.texts[d]))
                        read[d] = {places[t]: c for t, c in counts.items() if t in places}
                    score = wanted.score(query, read[d], int(m[d]))
                    i = row.ids[d]
                    i = None if i is None or pd.isna(i) else int(i)
                    entry = (score, i is not None, 0 if i is None else -i)  # small ids first, null last
                    if score > 0 and len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif score > 0 and entry > heap[0]:
                        heapq.heapreplace(heap, entry)
    return [(q, score, -i if has_id else None) for q, heap in enumerate(best) for score, has_id, i in heap]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", query_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank, doc_id and score.

    The score adds up, over the query's terms, a weight that falls with the number of
    documents that have the term, times a share that rises with its occurrences and
    falls with the document's length.  Only scores above 0 count; equal ones are
    ranked by id, null ids last.

    Every document row counts for itself, also if it repeats another.  Null and
    empty texts have no terms and are never found.  Queries that repeat both id
    and text count once; a query without known terms has no rows, as has any
    query over an empty table.  Other columns are not read, whatever their names.

    Queries are taken in blocks of about ``query_bytes`` of text, each with its own
    pass over the documents, so any number of them can be asked.
    """
    asked = queries.select(F.col(query_id).alias("_query"), F.col(query_text).cast("binary").alias("_text")).where(
        F.octet_length("_text") > 0).distinct()
    size = asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts = int(size // query_bytes) + 1
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("_query", "_text"), F.lit(parts)) == part).collect()
        one = _search_block(docs, [(r[0], bytes(r[1])) for r in rows], asked.schema["_query"].dataType.simpleString(),
                            k, doc_id, text)
        found = one if found is None else found.unionByName(one)
    return found.withColumnRenamed("_query", query_id)


def _search_block(docs: DataFrame, queries: list[tuple], id_type: str, k: int, doc_id: str, text: str) -> DataFrame:
    counted = [Counter(terms_of(t)) for _, t in queries]
    terms = sorted(set().union(*counted))
    places = {t: n for n, t in enumerate(terms)}
    index = saved(index_documents(docs, terms, doc_id, text), "signatures")
    tasks = index.where("documents is not null")
    documents, total = tasks.agg(F.sum("documents"), F.sum("terms")).first()
    held = np.zeros(len(terms), dtype=np.int64)
    # One row for each term of this block of queries.
    for place, count in tasks.select(F.posexplode("found")).groupBy("pos").agg(F.sum("col")).collect():
        held[place] = count
    documents = documents or 0
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    wanted = Queries(terms, weights, [Counter({places[t]: n for t, n in c.items()}) for c in counted],
                     documents, total or 1)

    def run(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame(_best_of_blocks(blocks, wanted, k), columns=["_place", "score", "doc_id"])
        yield found.astype({"doc_id": "Int64"})

    best = index.where("slices is not null").select("ids", "lengths", "texts", "width", "slices").mapInPandas(
        run, "_place int, score bigint, doc_id bigint")
    order = Window.partitionBy("_place").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, q) for n, (q, _) in enumerate(queries)],
                                              f"_place int, _query {id_type}")
    return ranked.join(F.broadcast(names), "_place").select("_query", "rank", "doc_id", "score")
