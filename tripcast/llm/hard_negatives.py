"""Hard negatives for contrastive training: near misses of each anchor's positives.

Scores are inner products of integer vectors.  Every vector is stored with its
angles to a few reference directions.  By the triangle inequality on angles, they
limit the angle between any two vectors, and so, times the norms, their score.
Vectors are kept in tiles of similar ones; a tile is scored exactly only for the
anchors whose wanted range of scores its limits overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import saved

_NONE = np.iinfo(np.int64).min
_LARGEST_EXACT = float(1 << 53)


def usable(vector: str, label: str) -> Column:
    """True for rows with a label and a vector of finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad


def reference_directions(vectors: np.ndarray, count: int = 16, rounds: int = 5) -> np.ndarray:
    """Unit directions in the middle of groups of similar vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = (vectors / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    middles = units[np.linspace(0, len(units) - 1, min(count, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ middles.T, axis=1)
        sums = np.stack([units[nearest == k].sum(axis=0) if (nearest == k).any() else middles[k]
                         for k in range(len(middles))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        middles = np.where(length > 1e-9, sums / np.where(length > 1e-9, length, 1), middles)
    return middles


def angles_to(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each reference; a zero vector is at a right angle to all."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors @ references.T) / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_limits(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector of a tile.

    ``low`` and ``high`` limit the tile's angles to the references, ``shortest`` and
    ``longest`` its norms.  Limits are widened by more than all rounding errors.
    """
    slack = 1e-6
    nearest = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1) - slack
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + slack
    top, bottom = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    most = norms * np.where(top > 0, longest, shortest) * top
    least = norms * np.where(bottom < 0, longest, shortest) * bottom
    margin = 1 + 1e-9 * norms * longest
    return least - margin, most + margin


def _scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; floating point is exact while every sum stays below 2**53."""
    if largest < _LARGEST_EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class _Best:
    """The first ``k`` rows of each of ``n`` lists, by falling score and then by rising id."""

    def __init__(self, n: int, k: int):
        self.k, self.found = k, pd.DataFrame({"list": [], "score": [], "id": [], "row": []}, dtype=np.int64)
        self.least = np.full(n, _NONE)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Offer a score for each list and row; ``_NONE`` stands for no offer."""
        k = min(self.k, scores.shape[1])
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        a, r = np.nonzero((scores >= np.maximum(cut, self.least[lists])[:, None]) & (scores != _NONE))
        if not len(a):
            return
        new = pd.DataFrame({"list": lists[a], "score": scores[a, r], "id": ids[r], "row": rows[r]})
        both = pd.concat([self.found, new]).sort_values(["list", "score", "id", "row"],
                                                        ascending=[True, False, True, True])
        self.found = both[both.groupby("list").cumcount() < self.k]
        sizes = self.found.groupby("list")["score"].agg(["size", "min"])
        full = sizes[sizes["size"] == self.k]
        self.least[full.index.to_numpy()] = full["min"].to_numpy()


class _Tiles:
    """The vectors of a block in tiles of similar ones, with the limits of each tile."""

    def __init__(self, rows: pd.DataFrame, tile: int):
        angles = _matrix(rows["angles"], np.float64)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(rows)), nearest], nearest, rows["label"]))
        self.rows = rows.iloc[order]
        self.vectors, self.angles = _matrix(self.rows["vector"], np.int64), angles[order]
        self.labels, self.norms = self.rows["label"].to_numpy(), self.rows["norm"].to_numpy()
        self.ids, self.keys = self.rows["vec_id"].to_numpy(), self.rows["row"].to_numpy()
        self.starts = range(0, len(rows), tile)
        self.tile = tile

    def __iter__(self) -> Iterator[tuple[slice, tuple]]:
        for start in self.starts:
            part = slice(start, start + self.tile)
            angles, norms = self.angles[part], self.norms[part]
            yield part, (angles.min(axis=0), angles.max(axis=0), norms.min(), norms.max())


def _matrix(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, tile: int) -> pd.DataFrame:
    vectors, angles = _matrix(anchors["vector"], np.int64), _matrix(anchors["angles"], np.float64)
    norms, labels, keys = (anchors[c].to_numpy() for c in ("norm", "label", "row"))
    best, tiles = _Best(len(anchors), k), _Tiles(rows, tile)
    for part, limits in tiles:
        _, most = score_limits(angles, norms, *limits)
        some = np.flatnonzero((most >= best.least) & np.isin(labels, tiles.labels[part]))
        if len(some):
            scores = _scores(vectors[some], tiles.vectors[part], norms.max() * limits[-1])
            scores[(labels[some][:, None] != tiles.labels[part]) | (keys[some][:, None] == tiles.keys[part])] = _NONE
            best.add(some, scores, tiles.ids[part], tiles.keys[part])
    f = best.found
    return pd.DataFrame({"anchor": keys[f["list"]], "positive": f["row"], "positive_id": f["id"], "score": f["score"]})


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, tile: int, window: tuple[int, int]) -> pd.DataFrame:
    vectors, angles = _matrix(anchors["vector"], np.int64), _matrix(anchors["angles"], np.float64)
    norms, labels, keys = (anchors[c].to_numpy() for c in ("norm", "label", "row"))
    # One list for each anchor and positive; the window of negative scores, in whole numbers.
    owner = np.repeat(np.arange(len(anchors)), anchors["positives"].str.len())
    pairs = [p for own in anchors["positives"] for p in own]
    wanted = np.array([p["score"] for p in pairs], dtype=np.int64)
    low, high = -(-wanted * window[0] // 100), wanted * window[1] // 100
    best, tiles = _Best(len(pairs), k), _Tiles(rows, tile)
    for part, limits in tiles:
        least, most = score_limits(angles, norms, *limits)
        own = tiles.labels[part]
        strangers = (own.min() != labels) | (own.max() != labels)
        some = np.flatnonzero((low <= high) & strangers[owner] & (least[owner] <= high)
                              & (most[owner] >= np.maximum(low, best.least)))
        if len(some):
            used, place = np.unique(owner[some], return_inverse=True)
            scores = _scores(vectors[used], tiles.vectors[part], norms.max() * limits[-1])
            scores[labels[used][:, None] == own] = _NONE
            for few in np.array_split(np.arange(len(some)), -(-len(some) // 1024)):
                offered = scores[place[few]]
                lists = some[few]
                offered[(offered < low[lists][:, None]) | (offered > high[lists][:, None])] = _NONE
                best.add(lists, offered, tiles.ids[part], tiles.keys[part])
    f = best.found
    return pd.DataFrame({"anchor": keys[owner[f["list"]]], "positive": [pairs[n]["positive"] for n in f["list"]],
                         "negative": f["row"], "negative_id": f["id"], "score": f["score"]})


_VECTOR = "row bigint, vec_id bigint, label bigint, vector binary, norm double, angles binary"


def _prepared(vectors: DataFrame, references: int, sample_rows: int) -> DataFrame:
    """Integer vectors, filled up to one length, with their norms and angles."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    # A bounded sample shapes the reference directions; it affects speed only, no result.
    sample = [r[0] + [0] * (size - len(r[0])) for r in
              vectors.orderBy(F.xxhash64("row")).select("vector").limit(sample_rows).collect()]
    middles = reference_directions(np.array(sample, dtype=np.float64).reshape(-1, size), references)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = np.zeros((len(batch), size), dtype=np.int64)
            for k, v in enumerate(batch["vector"]):
                whole[k, :len(v)] = v
            norms, angles = angles_to(whole.astype(np.float64), middles)
            yield batch.drop(columns="vector").assign(
                vector=[v.tobytes() for v in whole], norm=norms, angles=[a.tobytes() for a in angles])

    return saved(vectors.mapInPandas(run, _VECTOR), "vectors")


def mine_hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256, vec_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label", references: int = 16,
                        sample_rows: int = 4096, block_rows: int = 1 << 15, tile_rows: int = 512) -> DataFrame:
    """For the rows that ``anchor`` selects, positives and the hardest negatives near each.

    Components become ``floor(scale * x)``; a score is the integer inner product with
    the anchor.  Positives are the anchor's ``positives`` best other rows of its label.
    For each, the ``negatives`` best rows of other labels are returned whose score is
    within ``window``, in hundredths of the positive's.  Equal scores are ranked by id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows without a label, without a vector or with a component that is null or not
    finite take no part; a shorter vector counts as filled up with zeros.  Repeated
    rows are rows of their own.  Rows with a null id are found like others, after
    equal scores with an id.  An empty table has no result.  Other columns are not read.

    Anchors and rows meet in blocks of ``block_rows``, so each task holds one of
    either, however many there are or share a label.
    """
    rows = saved(embeddings.where(usable(vector, label)).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(vec_id), F.lit((1 << 63) - 1)).cast(
            "bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor")), "integer-vectors")
    chosen = rows.where("is_anchor").select("row")
    vectors = _prepared(rows.drop("is_anchor"), references, sample_rows)
    anchors = vectors.join(chosen, "row", "left_semi")

    def meet(anchors: DataFrame, run, schema: str) -> DataFrame:
        """Apply ``run`` to every block of anchors with every block of rows."""
        tall, wide = (max(1, -(-df.count() // block_rows)) for df in (anchors, vectors))
        wide = max(wide, min(vectors.sparkSession.sparkContext.defaultParallelism, vectors.count() // 2048))
        left = anchors.toDF(*anchors.columns).withColumn("_a", F.pmod(F.xxhash64("row"), F.lit(tall))).withColumn(
            "_r", F.explode(numbers(wide)))
        right = vectors.withColumn("_r", F.pmod(F.xxhash64("row"), F.lit(wide))).withColumn(
            "_a", F.explode(numbers(tall)))

        def block(a: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
            return run(a, r) if len(a) and len(r) else pd.DataFrame(
                {c.split()[0]: [] for c in schema.split(", ")})

        return left.groupBy("_a", "_r").cogroup(right.groupBy("_a", "_r")).applyInPandas(block, schema)

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))

    def best(found: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), f"{other}_id", other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = saved(best(meet(anchors, lambda a, r: _positives(a, r, positives, tile_rows),
                           "anchor bigint, positive bigint, positive_id bigint, score bigint"),
                      ["anchor"], "positive", positives), "positives")
    asking = anchors.join(near.groupBy(F.col("anchor").alias("row")).agg(
        F.collect_list(F.struct("positive", "score")).alias("positives")), "row")
    hard = best(meet(asking, lambda a, r: _negatives(a, r, negatives, tile_rows, window),
                     "anchor bigint, positive bigint, negative bigint, negative_id bigint, score bigint"),
                ["anchor", "positive"], "negative", negatives)

    def own(c: str) -> Column:
        return F.when(F.col(c) != (1 << 63) - 1, F.col(c)).alias(c)

    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return hard.withColumnRenamed("score", "negative_score").join(
        near.select("anchor", "positive", "positive_id", F.col("score").alias("positive_score")),
        ["anchor", "positive"]).join(ids, "anchor").select(
        own("anchor_id"), own("positive_id"), "rank", own("negative_id"), "positive_score", "negative_score")
