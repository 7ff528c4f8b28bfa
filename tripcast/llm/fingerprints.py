"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Two primes below 2**31, so that products fit 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)


@lru_cache(maxsize=4)
def _powers(which: int, inverse: bool, size: int) -> np.ndarray:
    """The first ``size`` powers of a base, or of its inverse, modulo its prime."""
    p = np.uint64(PRIMES[which])
    base = pow(BASES[which], -1, PRIMES[which]) if inverse else BASES[which]
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), int(p))) % p])
    return powers


def _modulo(values: np.ndarray, which: int) -> np.ndarray:
    """Remainders of values below 2**63; the first prime, 2**31 - 1, needs no division."""
    p = np.uint64(PRIMES[which])
    if which:
        return values % p
    values = (values & p) + (values >> np.uint64(31))
    values = (values & p) + (values >> np.uint64(31))
    return np.where(values >= p, values - p, values)


def _size_class(n: int) -> int:
    return 1 << max(12, int(n).bit_length())


class PrefixHashes:
    """Hashes of every prefix of a text, by code point, modulo two primes.

    The hash of a span is the difference of two prefixes, shifted to position
    0, so spans of any texts can be compared in constant time.  Two different
    spans are taken as equal with a chance of about their length over 2**62.
    """

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.prefixes: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.codes)

    def prefix(self, which: int) -> np.ndarray:
        """Hash of the first 0, 1, 2, ... code points."""
        if which not in self.prefixes:
            n = len(self)
            terms = _modulo((self.codes.astype(np.uint64) + np.uint64(1))
                            * _powers(which, False, _size_class(n))[:n], which)
            # Up to 2**33 terms below 2**31 fit the running sum.
            self.prefixes[which] = np.concatenate([np.zeros(1, np.uint64), _modulo(np.cumsum(terms), which)])
        return self.prefixes[which]

    def spans(self, width: int, which: int = 0) -> np.ndarray:
        """Hashes of all spans of ``width`` code points, by start."""
        p, prefix, n = np.uint64(PRIMES[which]), self.prefix(which), len(self) - width + 1
        return _modulo(_modulo(prefix[width:] + p - prefix[:n], which)
                       * _powers(which, True, _size_class(len(self)))[:n], which)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Hash of one span."""
        out = []
        for which, prime in enumerate(PRIMES):
            prefix = self.prefix(which)
            shift = int(_powers(which, True, _size_class(len(self)))[start])
            out.append((int(prefix[end]) - int(prefix[start])) * shift % prime)
        return out[0], out[1]

    def common_extension(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """How many code points agree from two positions on, by binary search."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.span(start, start + middle) == other.span(other_start, other_start + middle)
            low, high = (middle, high) if same else (low, middle - 1)
        return low


@lru_cache(maxsize=64)
def _steps(n: int) -> np.ndarray:
    """Prefix lengths up to ``n``, each about 1.4 times the one before."""
    return np.unique((2 ** (np.arange(2 * n.bit_length() + 1) / 2)).astype(np.int64))


def fingerprint(hashes: PrefixHashes, width: int = 12, keep: int = 64) -> str:
    """Length and hash of the whole text, hashes of growing prefixes, and a sketch of its spans.

    The sketch holds the ``keep`` smallest mixed hashes among all spans of
    ``width`` code points; a shorter text is one span.  Equal texts have equal
    fingerprints; those of an empty text have no prefixes and no sketch.
    """
    n = len(hashes)
    whole = "%x-%08x%08x" % (n, *hashes.span(0, n))
    if not n:
        return whole + "::"
    spans = hashes.spans(min(width, n))
    mixed = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    if len(mixed) > 4 * keep:  # a first cut that nearly always keeps enough distinct values
        few = np.unique(np.partition(mixed, 4 * keep)[:4 * keep])
        mixed = few if len(few) >= keep else mixed
    steps = _steps(1 << n.bit_length())
    prefixes = hashes.prefix(0)[steps[steps <= n]]
    packed = (base64.b64encode(v.astype("<u4").tobytes()).decode()
              for v in (prefixes, np.unique(mixed)[:keep]))
    return ":".join([whole, *packed])


def likeness(a: str, b: str, keep: int = 64) -> float:
    """Share of two texts that agrees, from 0 to 1, as far as their fingerprints tell.

    The larger of two estimates: the spans they have in common, and their
    longest common prefix, found by binary search over the stored prefixes.
    1 for equal fingerprints, and 0 if exactly one text is empty.
    """
    if a == b:
        return 1.0
    (x_whole, *x), (y_whole, *y) = a.split(":"), b.split(":")
    (x_steps, x), (y_steps, y) = ([np.frombuffer(base64.b64decode(v), dtype="<u4") for v in part]
                                  for part in (x, y))
    if not len(x) or not len(y):
        return 0.0
    union = np.union1d(x, y)[:keep]
    jaccard = (np.isin(union, x) & np.isin(union, y)).mean()
    low, high = 0, min(len(x_steps), len(y_steps))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if x_steps[middle - 1] == y_steps[middle - 1] else (low, middle - 1)
    lengths = [int(w.split("-")[0], 16) for w in (x_whole, y_whole)]
    shared = int(_steps(1 << max(lengths).bit_length())[low - 1]) if low else 0
    return float(max(2 * jaccard / (1 + jaccard), 2 * shared / sum(lengths)))


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   part_chars: int = 16 << 20) -> DataFrame:
    """Documents dealt into ranges of descending id, each range followed by the next one's first.

    Returns part, doc_id, text and ``ahead``, true for the row that a range only
    looks ahead to.  The last range looks ahead to the very first document.
    Text is shuffled once; ranges hold about ``part_chars`` characters.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(chars // part_chars) + 1
    cuts = rows.agg(F.percentile_approx(
        "doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    cuts = np.array(sorted(set(cuts)) if parts > 1 else [], dtype=np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        low = np.iinfo(np.int64).min  # ids that are null come last
        return pd.Series(-np.searchsorted(cuts, ids.fillna(low).astype("int64"), side="right"))

    ids = rows.select("doc_id").withColumn("part", part_of("doc_id"))
    firsts = ids.groupBy("part").agg(F.max("doc_id").alias("first"))  # a row per range
    order = Window.orderBy("part")
    looks = firsts.select(
        F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("part"),
        F.col("first").alias("doc_id"))
    ahead = rows.join(F.broadcast(looks), rows["doc_id"].eqNullSafe(looks["doc_id"])).select(
        "part", rows["doc_id"], "text", F.lit(True).alias("ahead"))
    return rows.select(part_of("doc_id").alias("part"), "doc_id", "text",
                       F.lit(False).alias("ahead")).unionByName(ahead)


RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double, "
          "edit_starts_at bigint")


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last third overwritten by the next one's start.

    "Next" is in descending id order, after the last comes the first.  The
    result compares both fingerprints, and the text's with the next text's;
    ``edit_starts_at`` is where text and edited text first differ, found by
    binary search over the prefix hashes.

    A null text counts as empty.  Rows that repeat an id follow each other in
    any order; they are streamed, so they need no more memory, but one task
    does their work.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # (part, id, text, hashes, fingerprint) waiting for its next document
        for batch in batches:
            out = []
            for part, i, text, ahead in batch.itertuples(index=False):
                hashes = PrefixHashes(text)
                mark = fingerprint(hashes)
                if last is not None and last[0] == part:
                    _, own_id, own, own_hashes, own_mark = last
                    third = len(own) // 3
                    edited = own[:len(own) - third] + text[:third]
                    edited_hashes = PrefixHashes(edited)
                    edited_mark = fingerprint(edited_hashes)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                own_mark, edited_mark, likeness(own_mark, edited_mark),
                                likeness(own_mark, mark),
                                own_hashes.common_extension(edited_hashes)))
                last = None if ahead else (part, i, text, hashes, mark)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))

    dealt = with_next_text(docs, doc_id, text).repartition("part").sortWithinPartitions(
        "part", "ahead", F.desc("doc_id"))
    return dealt.mapInPandas(run, RESULT)
