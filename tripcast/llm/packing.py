"""Pack token pieces into fixed-size sequences by a plan over lengths.

Best-fit packing looks only at lengths, and there are at most ``capacity`` of
them.  So the plan is made over the histogram: it says for the k-th piece of
each length which sequence and offset it gets.  Pieces then find their slots by
their rank within their length; no piece passes through the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.storage import saved
from tripcast.llm.tokens import END_OF_TEXT, shared_encoder

PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, "
          "task int, place bigint")
SLOTS = "length bigint, first_rank bigint, pieces bigint, sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every text, append id 0, and cut documents longer than ``capacity``.

    Returns a stored table with a row per piece: its ids as little-endian
    uint32, and its place among the pieces of its length in its task.
    A null text counts as empty and so is one piece of one id; repeated rows
    are all kept.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen, task = shared_encoder(vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for a in range(0, len(batch), 256):
                part, rows = batch.iloc[a:a + 256], []
                for i, ids in zip(part["id"], encoder.encode(part["text"].tolist())):
                    ids += END_OF_TEXT
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start:4 * (start + capacity)]
                        n = len(own) // 4
                        rows.append((i if pd.isna(i) else int(i), piece, start, n, own, task,
                                     seen[n]))
                        seen[n] += 1
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids",
                                                  "task", "place"])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    slim = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"))
    return saved(slim.mapInPandas(cut, PIECES), "token-pieces")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Longer pieces go first, each into the sequence with the least room that
    still takes it.  Sequences with the same room are handled together, so a
    returned slot (length, first rank, pieces, first sequence, offset) places
    many pieces: the n-th of them goes to the n-th sequence, at that offset.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    slots, sequences = [], 0

    def add(space: int, first: int, n: int) -> None:
        if space and n:
            if not room[space]:
                insort(rooms, space)
            room[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                n = -(-left // (capacity // length))
                add(capacity, sequences, n)
                sequences += n
                continue
            space = rooms[k]
            first, n = room[space].pop()
            if not room[space]:
                rooms.pop(k)
            # A sequence just used has the least room, so it is filled before the next one.
            each = space // length
            full = min(n, left // each)
            last = left - full * each if full < n else 0
            for sequence, times, depth in ((first, full, each), (first + full, 1, last)):
                if times and depth:
                    slots += [(length, rank + k * times, times, sequence, capacity - space + k * length)
                              for k in range(depth)]
                    add(space - depth * length, sequence, times)
                    rank, left = rank + times * depth, left - times * depth
            used = full + (last > 0)
            add(space, first + used, n - used)
    return slots


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece its sequence and its offset in it.

    ``pieces`` has the columns length, task and place of ``token_pieces`` and
    any others, which are kept.  Only the histogram (at most ``capacity``
    rows) goes to the driver, and only the plan comes back.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r.length: r.n for r in
              per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(counts, capacity), SLOTS)
    by_length = plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first_rank", "pieces", "sequence_id", "offset"))).alias("_slots"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    first_ranks = per_task.select(
        "task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    rank = F.col("_first") + F.col("place")
    slot = F.filter("_slots", lambda s: (s.first_rank <= rank)
                    & (rank < s.first_rank + s["pieces"]))[0]
    return (pieces.join(first_ranks, ["task", "length"])
            .join(F.broadcast(by_length), "length")  # at most ``capacity`` rows
            .withColumn("_slot", slot)
            .withColumn("sequence_id", F.col("_slot.sequence_id") + rank - F.col("_slot.first_rank"))
            .withColumn("offset", F.col("_slot.offset"))
            .select(*[c for c in pieces.columns if c not in ("task", "place")],
                    "sequence_id", "offset"))
