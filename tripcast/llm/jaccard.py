"""Join documents whose sets of word shingles are alike.

The steps, each over all documents:

1. Sketch: a text's shingles give a MinHash sketch, and rows of its values give
   band keys.  Documents with equal shingle sets form a *class* and go on as one.
2. Candidates: classes that share a band key are compared hash by hash.  After
   every few hashes the posterior chance that the similarity reaches the
   threshold is worked out, and pairs below the tolerance are dropped.
3. Verification: classes that the remaining pairs connect are compared exactly
   by their whole shingle sets, which gives each class its number of links.

Groups are compared in blocks.  A block pair is the unit of work and yields a
count per class and a spanning set of links, so neither a task nor a result
grows with the square of a group.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.storage import saved

_WORD = re.compile(r"\w+")


class _WordHashes(dict):
    """64-bit hashes of words, kept until there are a million."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, words: int, known: _WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words, in lower case.

    A text with fewer words is one shingle; one without any word stands for
    itself, so that such texts are alike only if equal.
    """
    text = text or ""
    found = _WORD.findall(text.lower())
    if not found:
        return np.array([xxhash.xxh3_64_intdigest(text, 1)], dtype=np.uint64)
    hashes = np.fromiter(map(known.__getitem__, found), dtype=np.uint64, count=len(found))
    width = min(words, len(hashes))
    out = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = (out * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[k:k + len(out)] + np.uint64(k))
        out ^= out >> np.uint64(29)
    return np.unique(out * np.uint64(0xBF58476D1CE4E5B9))


def least_matches(threshold: float, tolerance: float, hashes: int, step: int) -> list[int]:
    """Matches needed after every ``step`` hashes for a pair to stay.

    With every similarity equally likely beforehand, the posterior after m of n
    matches is a Beta distribution, and its upper tail is a binomial sum.
    """
    needed = []
    for n in range(step, hashes + 1, step):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of links that connect what all links connect, without cycles."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            kept.append(k)
    return kept


def in_block_pairs(members: DataFrame, group: str, spread: str, block_rows: int,
                   compare: Callable[[pd.DataFrame, bool], list[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Compare the rows of each group with each other, in blocks of about ``block_rows``.

    A group is cut into blocks by a hash of ``spread``; every two blocks meet
    once.  ``compare`` gets the rows of two blocks (``_side`` 0 and 1) or of one
    (all 0), and whether they are two.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(spread, F.lit(7)), F.col("_blocks")).cast("int")
    rows = (members.join(sizes, group).withColumn("_blocks", blocks).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select(*members.columns, F.least("_own", "_other").alias("_low"),
                    F.greatest("_own", "_other").alias("_high"),
                    (F.col("_own") > F.col("_other")).cast("int").alias("_side")))
    keys = [group, "_low", "_high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if batch.empty:
                continue
            new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0]
            out = [f for a, b in zip(new, new[1:]) for f in part(batch.iloc[a:b])]
            rest = batch.iloc[new[-1]:]  # its other rows may follow
            if out:
                yield pd.concat(out, ignore_index=True)
        if rest is not None:
            yield from part(rest)

    def part(rows: pd.DataFrame) -> list[pd.DataFrame]:
        two = rows["_low"].iat[0] != rows["_high"].iat[0]
        return compare(rows, two) if len(rows) > 1 else []

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _pairs(side: np.ndarray, two: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows, between the two sides or within one."""
    if not two:
        return np.triu_indices(len(side), 1)
    a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    return np.repeat(a, len(b)), np.tile(b, len(a))


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values every two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1  # values in one set only add nothing between sets
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [first, first + columns])
        has = np.zeros((len(sets), min(columns, int(shared.sum()) - first)), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        counts += has @ has.T
    return counts


def sketch_documents(docs: DataFrame, doc_id: str, text: str, words: int, hashes: int,
                     band_rows: int) -> DataFrame:
    """Per document: id, key of its shingle set, sketch (a byte per hash) and band keys."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    bands = hashes // band_rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            keys, sketches, band_keys = [], [], []
            for text in batch["text"]:
                shingles = shingle_hashes(text, words, known)
                least = np.empty(hashes, dtype=np.uint64)
                for k, factor in enumerate(factors):
                    least[k] = (shingles * factor).min()
                # The high bits alone are small for every minimum, so mix before use.
                mixed = (least ^ (least >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sketches.append((mixed >> np.uint64(56)).astype(np.uint8).tobytes())
                rows = mixed[:bands * band_rows].reshape(bands, band_rows)
                band_keys.append([xxhash.xxh3_64_intdigest(r.tobytes(), b) - (1 << 63)
                                  for b, r in enumerate(rows)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_key": keys, "sketch": sketches,
                                "bands": band_keys})

    slim = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInPandas(run, "doc_id bigint, set_key binary, sketch binary, bands array<bigint>")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      threshold: float = 0.8, words: int = 5, hashes: int = 128,
                      band_rows: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """Per document: its class id and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``.  ``links`` counts the other
    documents a document is linked to, exact copies included.  ``class_id`` is the
    smallest document id among all that links connect; ``set_id`` is the smallest
    id with the same shingle set.

    Pairs of exactly the threshold's similarity go unseen with a chance of about
    5 in 100,000, which falls quickly with higher similarity; no wrong pair is
    linked.  Null and empty texts are copies of each other.  Rows that repeat an
    id are documents of their own with a common id; null ids make no class id
    unless no row of the class has one.
    """
    sketched = saved(sketch_documents(docs, doc_id, text, words, hashes, band_rows), "sketches")
    classes = saved(sketched.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("sketch", "bands"), F.xxhash64("set_key")).alias("_s"))
        .select("set_key", "set_id", "copies", "_s.sketch", "_s.bands",
                F.xxhash64("set_key").alias("node")), "shingle-sets")

    step = 16
    needed = least_matches(threshold, tolerance, hashes, step)

    def prune(rows: pd.DataFrame, two: bool) -> list[pd.DataFrame]:
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), -1)
        a, b = _pairs(rows["_side"].to_numpy(), two)
        matches = np.zeros(len(a), dtype=np.int16)
        for k, least in enumerate(needed):
            part = slice(k * step, (k + 1) * step)
            matches += (sketches[a, part] == sketches[b, part]).sum(axis=1, dtype=np.int16)
            stay = matches >= least
            a, b, matches = a[stay], b[stay], matches[stay]
        if not len(a):
            return []
        kept, nodes = _spanning(a, b), rows["node"].to_numpy()
        return [pd.DataFrame({"a": nodes[a[kept]], "b": nodes[b[kept]]})]

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = saved(banded.join(shared, "band").join(classes.select("node", "sketch"), "node"),
                    "shared-bands")
    candidates = saved(in_block_pairs(members, "band", "node", 512, prune, "a bigint, b bigint")
                       .distinct(), "candidates")
    groups = connected_components(candidates)

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            sets = [shingle_hashes(t, words, known).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"set_key": [xxhash.xxh3_128_digest(s) for s in sets],
                                "shingles": sets})

    def verify(rows: pd.DataFrame, two: bool) -> list[pd.DataFrame]:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        a, b = _pairs(rows["_side"].to_numpy(), two)
        both = common_counts(sets)[a, b]
        linked = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9
        a, b = a[linked], b[linked]
        if not len(a):
            return []
        nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        some, kept = np.flatnonzero(links), _spanning(a, b)
        return [pd.DataFrame({"a": nodes[some], "b": nodes[some], "links": links[some].astype("int64")}),
                pd.DataFrame({"a": nodes[a[kept]], "b": nodes[b[kept]], "links": 0})]

    # Read the texts of the classes that have candidates again, one for each class.
    chosen = saved(groups.join(classes.select("node", "set_key", "set_id", "copies"), "node"),
                   "candidate-sets")
    ids = chosen.select("set_id").distinct()
    texts = docs.select(F.col(doc_id).cast("bigint").alias("_id"), F.col(text).alias("text"))
    sets = (texts.join(ids, texts["_id"].eqNullSafe(ids["set_id"]), "left_semi")
            .mapInPandas(shingle, "set_key binary, shingles binary").dropDuplicates(["set_key"])
            .join(chosen.select("set_key", "group", "node", "copies"), "set_key").drop("set_key"))
    verified = saved(in_block_pairs(saved(sets, "shingles"), "group", "node", 256, verify,
                                    "a bigint, b bigint, links bigint"), "verified-links")

    links = verified.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("_links"))
    joined = connected_components(verified.where("a != b").select("a", "b"))
    grouped = classes.select("node", "set_key", "set_id", "copies").join(joined, "node", "left").join(
        links, "node", "left").withColumn("group", F.coalesce("group", "node"))
    grouped = saved(grouped, "groups")
    first = grouped.groupBy("group").agg(F.min("set_id").alias("class_id"))
    result = grouped.join(first, "group").select(
        "set_key", "class_id", "set_id",
        (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("links"))
    return sketched.select("doc_id", "set_key").join(result, "set_key").select(
        "doc_id", "class_id", "links", "set_id")
