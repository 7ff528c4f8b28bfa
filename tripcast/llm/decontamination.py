"""Find benchmark texts in documents, reworded ones too, by latent semantic retrieval.

Documents are cut into passages.  A randomised singular value decomposition of
all passages' TF-IDF rows gives a latent space in which passages are compared
with every benchmark text by cosine, long ones by parts.  Texts too short to
show in a passage are looked up by their rarest words.  What comes close is
aligned word by word.

Words that no benchmark text has cannot add to a similarity, so documents are
stored as codes of the benchmark's vocabulary, and all later passes read those.
The benchmark itself, its vocabulary and the latent space fit in memory; the
documents never need to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import saved

_WORD = re.compile(r"\w+")

LEAKS = ("doc_id bigint, text_key bigint, item_id bigint, cosine double, overlap double, "
         "answer_overlap double, first_word bigint")


@dataclass
class Item:
    """A benchmark text as word codes; ``answer`` is its last sentence or line."""

    item_id: int | None
    codes: np.ndarray
    answer: np.ndarray


def _items(benchmark: DataFrame, item_id: str, text: str) -> tuple[dict[str, int], list[Item]]:
    """Vocabulary and items of the benchmark; texts without words are left out."""
    rows = benchmark.select(F.col(item_id).alias("i"), F.col(text).alias("t")).where(
        "t IS NOT NULL").distinct().collect()
    vocabulary: dict[str, int] = {}
    code = lambda t: np.array([vocabulary.setdefault(w, len(vocabulary))
                               for w in _WORD.findall(t.lower())], dtype=np.int32)
    items = []
    for r in sorted(rows, key=lambda r: (r.i is None, r.i, r.t)):
        sentences = [s for s in re.split(r"[.?!\n]+", r.t) if _WORD.search(s)]
        if sentences:
            items.append(Item(r.i, code(r.t), code(sentences[-1])))
    return vocabulary, items


def encode_words(docs: DataFrame, vocabulary: dict[str, int], doc_id: str, text: str) -> DataFrame:
    """Stored table with each document's words as int32 codes; -1 for other words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = dict(vocabulary)
        for batch in batches:
            codes = [np.fromiter(map(known.get, _WORD.findall(t.lower()), repeat(-1)), dtype="<i4")
                     .tobytes() for t in batch["text"]]
            yield batch.drop(columns="text").assign(codes=codes)

    slim = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                       F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return saved(slim.where("text IS NOT NULL").mapInPandas(
        run, "doc_id bigint, text_key bigint, codes binary"), "word-codes")


def _passages(codes: pd.Series, width: int, used: np.ndarray, most: int = 200_000
              ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Used words of consecutive documents, some ``most`` at a time, with their passages.

    Yields the first and last document, the word codes, each word's passage
    number (from 0, ascending) and each document's number of passages.
    """
    first, words, lengths = 0, [], []
    for k, own in enumerate(codes):
        own = np.frombuffer(own, dtype="<i4")
        words.append(own)
        lengths.append(len(own))
        if sum(lengths) >= most or k == len(codes) - 1:
            sizes = np.array(lengths)
            counts = -(-sizes // width)
            starts = np.repeat(np.cumsum(counts) - counts, sizes)
            position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            every = np.concatenate(words)
            known = (every >= 0) & used[every]
            yield first, k + 1, every[known], (starts + position // width)[known], counts
            first, words, lengths = k + 1, [], []


def _sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of rows with equal keys; ``keys`` must ascend."""
    out = np.zeros((size, rows.shape[1]), dtype=np.float32)
    if len(keys):
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        out[keys[at]] = np.add.reduceat(rows, at, axis=0)
    return out


def passage_frequencies(encoded: DataFrame, words: int, width: int) -> tuple[np.ndarray, int]:
    """In how many passages each word occurs, and the number of passages."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total, used = np.zeros(words + 1, dtype=np.int64), 0, np.ones(words, dtype=bool)
        for batch in batches:
            for _, _, codes, passage, sizes in _passages(batch["codes"], width, used):
                pairs = np.unique(passage * words + codes)
                counts[:words] += np.bincount(pairs % words, minlength=words)
                total += int(sizes.sum())
        counts[words] = total
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"code": some, "n": counts[some]})

    rows = encoded.select("codes").mapInPandas(run, "code bigint, n bigint").groupBy("code").agg(
        F.sum("n").alias("n")).collect()
    counts = np.zeros(words + 1, dtype=np.int64)
    for r in rows:
        counts[r.code] = r.n
    return counts[:words], int(counts[words])


def gram_product(encoded: DataFrame, weights: np.ndarray, basis: np.ndarray, width: int) -> np.ndarray:
    """A'A times ``basis`` for the TF-IDF matrix A of all passages.

    Each task adds up its passages' share; the shares are summed by blocks of
    words, so what reaches the driver is one matrix of the size of ``basis``.
    """
    words, rank = basis.shape
    weighted = (basis * weights[:, None]).astype(np.float32)
    used = weights > 0
    rows_per_block = 1024

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((words, rank))
        for batch in batches:
            for _, _, codes, passage, sizes in _passages(batch["codes"], width, used):
                projected = _sum_by(passage, weighted[codes], int(sizes.sum()))
                order = np.argsort(codes, kind="stable")
                total += _sum_by(codes[order], projected[passage[order]], words)
        total *= weights[:, None]
        starts = range(0, words, rows_per_block)
        yield pd.DataFrame({"block": list(starts),
                            "share": [total[s:s + rows_per_block].tobytes() for s in starts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, share in zip(batch["block"], batch["share"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(share)
        yield pd.DataFrame({"block": list(sums), "share": [s.tobytes() for s in sums.values()]})

    schema = "block bigint, share binary"
    blocks = encoded.select("codes").mapInPandas(run, schema).repartition("block").mapInPandas(
        add, schema).collect()
    out = np.zeros((words, rank))
    for r in blocks:
        part = np.frombuffer(r.share).reshape(-1, rank)
        out[r.block:r.block + len(part)] = part
    return out


def word_weights(items: list[Item], counts: np.ndarray, total: int, common: float,
                 least_words: int = 5) -> np.ndarray:
    """Inverse document frequencies, and 0 for words in over ``common`` of all passages.

    Such words say which language a passage is in, not what it says.  A
    benchmark text that would be left with fewer than ``least_words`` words keeps
    that many of its rarest.
    """
    used = counts <= common * total
    for item in items:
        own = np.unique(item.codes)
        if used[own].sum() < least_words:
            used[own[np.argsort(counts[own], kind="stable")[:least_words]]] = True
    return np.where(used, np.log((2 + total) / (1 + counts)), 0.0)


def latent_space(encoded: DataFrame, weights: np.ndarray, rank: int, width: int) -> np.ndarray:
    """The passages' leading right singular vectors, each divided by its singular value.

    Randomised: a random basis is multiplied by A'A once to find the range and
    once more, orthogonalised, to find the vectors in it.  The division keeps
    the few directions that all texts of a language share from ruling the cosine.
    """
    start = np.random.default_rng(5).standard_normal((len(weights), min(rank, len(weights))))
    basis, _ = np.linalg.qr(gram_product(encoded, weights, start, width))
    values, vectors = np.linalg.eigh(basis.T @ gram_product(encoded, weights, basis, width))
    kept = values > 1e-9 * values.max()
    return basis @ vectors[:, kept] / np.sqrt(values[kept])


def rare_words(item: Item, counts: np.ndarray, least: float) -> np.ndarray:
    """The rarest words of a text of which any ``least`` of its words must include one."""
    own, times = np.unique(item.codes, return_counts=True)
    order = np.argsort(counts[own], kind="stable")
    spare = (1 - least) * len(item.codes) + 1e-9
    return own[order][:np.searchsorted(np.cumsum(times[order]), spare, side="right") + 1]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a word of ``b`` at a time over bits of ``a``."""
    places: dict[int, int] = {}
    for k, code in enumerate(a.tolist()):
        places[code] = places.get(code, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for code in b.tolist():
        hit = free & places.get(code, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", rank: int = 128,
               stride: int = 25, common: float = 0.02, min_cosine: float = 0.4,
               verbatim: float = 0.8, reworded: float = 0.6, min_answer: float = 0.8) -> DataFrame:
    """Benchmark texts that documents hold: a row per document and benchmark text.

    A passage of two strides that comes within ``min_cosine`` of a benchmark
    text is aligned with it, together with as many words around it as the text
    has.  A benchmark text of over three strides is searched by parts of about two.
    One so short that ``verbatim`` of it in a passage of other words would fall
    below ``min_cosine`` is also aligned wherever one of its rarest words stands,
    with as many words on either side as it has.  It is a leak if the longest common subsequence covers ``verbatim`` of
    the benchmark text, or at least ``reworded`` of it and ``min_answer`` of its
    last sentence, where the answer stands.

    ``text_key`` (``xxhash64`` of the text) tells rows with one id apart.  Null
    and empty texts hold nothing, and an empty benchmark finds nothing.
    """
    vocabulary, items = _items(benchmark, item_id, item_text)
    if not items:
        return docs.sparkSession.createDataFrame([], LEAKS)
    encoded = encode_words(docs, vocabulary, doc_id, text)
    counts, total = passage_frequencies(encoded, len(vocabulary), 2 * stride)
    weights = word_weights(items, counts, total, common)
    used = weights > 0
    vectors = latent_space(encoded, weights, rank, 2 * stride)
    weighted = (vectors * weights[:, None]).astype(np.float32)

    parts = [(k, part) for k, item in enumerate(items) for part in np.array_split(
        item.codes, max(1, round(len(item.codes) / (2 * stride))) if len(item.codes) > 3 * stride else 1)]
    owners = np.array([k for k, _ in parts])
    queries = np.stack([weighted[part].sum(axis=0) for _, part in parts])
    queries = (queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)).T
    lengths = np.array([len(i.codes) for i in items])
    longest, none = int(lengths.max()), len(vocabulary)  # ``none`` fills up shorter rows
    item_words = np.full((len(items), longest), none)
    for row, item in zip(item_words, items):
        row[:len(item.codes)] = item.codes
    least = min(verbatim, reworded)
    by_word: dict[int, list[int]] = {}  # short benchmark texts by their rarest words
    for k in np.flatnonzero(lengths < 2 * stride * (min_cosine / verbatim) ** 2).tolist():
        one_sentence = len(items[k].answer) == lengths[k]
        for code in rare_words(items[k], counts, min(verbatim, max(reworded, min_answer)) if one_sentence
                               else least).tolist():
            by_word.setdefault(code, []).append(k)
    rare = np.zeros(none + 1, dtype=bool)  # the last place is for other words, -1
    rare[list(by_word)] = True

    def near_passages(codes: pd.Series) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Document, first word, benchmark texts and cosines of each passage close to any."""
        for first, _, words, chunk, sizes in _passages(codes, stride, used):
            sums = _sum_by(chunk, weighted[words], int(sizes.sum()))
            ends = np.cumsum(sizes)
            follows = np.ones(len(sums), dtype=bool)
            follows[ends[sizes > 0] - 1] = False  # a document's last part stands alone
            sums[:-1] += np.where(follows[:-1, None], sums[1:], 0)
            norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", sums, sums)), 1e-9)
            for at in range(0, len(sums), 8192):
                near = sums[at:at + 8192] @ queries
                passages, found = np.nonzero(near >= min_cosine * norms[at:at + 8192, None])
                if not len(passages):
                    continue
                cosines = near[passages, found] / norms[at + passages]
                cuts = np.flatnonzero(np.diff(passages, prepend=-1))
                own = at + passages[cuts]
                rows = np.searchsorted(ends, own, side="right")
                starts = (own - (ends - sizes)[rows]) * stride
                for row, start, a, b in zip(rows.tolist(), starts.tolist(), cuts.tolist(),
                                            [*cuts[1:].tolist(), len(found)]):
                    yield first + row, start, owners[found[a:b]], cosines[a:b]

    def short_leaks(own: np.ndarray) -> Iterator[tuple[int, float, float, float, int]]:
        """Short benchmark texts in a document: text, cosine, overlap, answer's overlap, first word."""
        for at in np.flatnonzero(rare[own]).tolist():
            for k in by_word[int(own[at])]:
                item, n = items[k], len(items[k].codes)
                begin = max(0, at - n)
                around = own[begin:at + n + 1]
                overlap = common_subsequence(item.codes, around) / n
                if overlap < least:
                    continue
                answer = common_subsequence(item.answer, around) / len(item.answer)
                if overlap >= verbatim or answer >= min_answer:
                    latent = weighted[around[around >= 0]].sum(axis=0)
                    cosine = latent @ queries[:, np.searchsorted(owners, k)] / max(np.linalg.norm(latent), 1e-9)
                    yield k, float(cosine), overlap, answer, begin

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here = np.zeros(none + 2, dtype=bool)  # the last place is for other words, -1
        for batch in batches:
            documents, out = batch["codes"].tolist(), []
            for row, start, found, cosines in near_passages(batch["codes"]):
                own = np.frombuffer(documents[row], dtype="<i4")
                around = own[max(0, start - longest):start + 2 * stride + longest]
                here[around] = True
                present = here[item_words[found]].sum(axis=1)
                here[around] = False
                # A common subsequence has no more words than are there at all.
                for k in np.flatnonzero(present >= least * lengths[found] - 1e-9).tolist():
                    item = items[found[k]]
                    n = len(item.codes)
                    begin = max(0, start - n)
                    around = own[begin:start + 2 * stride + n]
                    overlap = common_subsequence(item.codes, around) / n
                    if overlap < least:
                        continue
                    answer = common_subsequence(item.answer, around) / len(item.answer)
                    if overlap >= verbatim or answer >= min_answer:
                        out.append((batch["doc_id"].iat[row], batch["text_key"].iat[row],
                                    item.item_id, float(cosines[k]), overlap, answer, begin))
            for row, codes in enumerate(documents if by_word else []):
                for k, *match in short_leaks(np.frombuffer(codes, dtype="<i4")):
                    out.append((batch["doc_id"].iat[row], batch["text_key"].iat[row], items[k].item_id, *match))
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in LEAKS.split(", ")])
            yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

    best = F.max_by(F.struct("cosine", "overlap", "answer_overlap", "first_word"),
                    F.struct("overlap", "cosine", -F.col("first_word"))).alias("b")
    return encoded.mapInPandas(search, LEAKS).groupBy("doc_id", "text_key", "item_id").agg(
        best).select("doc_id", "text_key", "item_id", "b.*")
