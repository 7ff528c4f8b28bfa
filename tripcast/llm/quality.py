"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one per feature and one per chosen pair of
features.  Training boosts shallow trees on one feature at a time, in turn, and
adds each tree to its feature's table; scoring only looks bins up and adds.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_words", "mean_word", "upper", "digits", "symbols", "lines", "distinct_words",
            "top_word", "repeated_neighbours", "distinct_lines", "symbol_kinds"]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: 0 other letters, 1 upper case, 2 digit, 3 space, 4 symbol."""
    table = np.full(0x110000, 4, dtype=np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LM":
            table[code] = 1 if kind == "Lu" else 0
        elif kind[0] == "N":
            table[code] = 2
        elif kind[0] == "Z" or code in (9, 10, 13):
            table[code] = 3
    return table


def text_features(text: str | None) -> list[float]:
    """Features of one whole text, independent of language; a null text counts as empty."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _classes()[codes]
    other, upper, digits, _, symbols = np.bincount(kinds, minlength=5)[:5]
    used = max(1, other + upper + digits + symbols)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    n = len(words)
    return [float(np.log1p(n)), used / n, upper / max(1, other + upper), digits / used,
            symbols / used, len(lines) / n, len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(lines)) / max(1, len(lines)),
            len(np.unique(codes[kinds == 4])) / (1 + symbols)]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; the sum of the looked-up values is a log-odds score."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    coarse_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], side="right")]
        coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.coarse_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of gradient and curvature sums."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    gain = left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) \
        - all_g ** 2 / (all_h + ridge)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin for a tree that cuts a feature up to ``depth`` times."""
    gain, at = _best_cut(g, h, ridge)
    if not depth or gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + ridge))
    return np.concatenate([_tree(g[:at], h[:at], ridge, depth - 1),
                           _tree(g[at:], h[at:], ridge, depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the tree that cuts one feature, then the other on each side."""
    best = (-1.0, np.zeros_like(g))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for at in range(1, len(a)):
            gain, value = 0.0, np.empty_like(a)
            for side in (slice(0, at), slice(at, None)):
                sg, sh = a[side].sum(0), b[side].sum(0)
                _, cut = _best_cut(sg, sh, ridge)
                for part in (slice(0, cut), slice(cut, None)):
                    pg, ph = sg[part].sum(), sh[part].sum()
                    value[side, part] = pg / (ph + ridge)
                    gain += pg ** 2 / (ph + ridge)
            if gain > best[0]:
                best = (gain, value.T if turned else value)
    return best


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 30,
                       pairs: int = 6, rate: float = 0.15, bins: int = 48, coarse_bins: int = 8,
                       ridge: float = 5.0) -> AdditiveModel:
    """Boost the features' tables in turn, then tables for the strongest pairs.

    With a single label, or no rows, the model is a constant: the labels' mean,
    kept off 0 and 1.
    """
    mean = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    intercept = float(np.log(mean / (1 - mean)))
    if len(np.unique(y)) < 2:
        return AdditiveModel(intercept, [], [], [], [], [])
    features = range(x.shape[1])
    edges = [_edges(x[:, k], bins) for k in features]
    binned = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k in features:
            g, h = slopes()
            step = rate * _tree(np.bincount(binned[k], g, len(tables[k])),
                                np.bincount(binned[k], h, len(tables[k])), ridge)
            tables[k] += step
            total += step[binned[k]]

    coarse_edges = [_edges(x[:, k], coarse_bins) for k in features]
    coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(coarse_edges)]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        shape = len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        sums = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))
        return _pair_tree(*sums, ridge)

    chosen = sorted(combinations(features, 2), key=lambda ab: -pair_tree(*ab)[0])[:pairs]
    pair_tables = [np.zeros((len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1)) for a, b in chosen]
    for _ in range(pair_rounds):
        for (a, b), table in zip(chosen, pair_tables):
            step = rate * pair_tree(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(intercept, edges, tables, chosen, coarse_edges, pair_tables)


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", label: str = "quality",
                        max_rows: int = 40_000) -> AdditiveModel:
    """Fit on the texts of up to ``max_rows`` labelled documents, chosen by a hash of their ids.

    Tasks compute the features; only those and the labels go to the driver.
    Rows without an id, a label or a text are left out.
    """
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .where("_id IS NOT NULL AND _label IS NOT NULL")
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where(
        "_text IS NOT NULL").join(F.broadcast(chosen), "_id").select("_text", "_label")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [text_features(t) for t in batch["_text"]],
                                "y": batch["_label"]})

    rows = texts.mapInPandas(features, "x array<double>, y int").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort((rows["y"].to_numpy(), *x.T))  # tasks end in any order
    return fit_additive_model(x[order], rows["y"].to_numpy(dtype=float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text",
                  score: str = "score") -> DataFrame:
    """Add the chance that a text is of good quality; null and empty texts get one too."""
    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(model.predict(x))

    return docs.withColumn(score, predict(F.col(text)))
