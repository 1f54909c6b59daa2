"""Pack texts into fixed-length training sequences with little empty room.

How texts are packed depends only on how many pieces there are of each length,
so the plan is made from that histogram (at most one row per length up to the
capacity) and holds for any number of texts:

* Pieces above a third of the capacity go at most two to a sequence: the
  longest is matched with the longest that still fits beside it.
* Shorter pieces, longest first, go where they leave the least room.

Whole runs of equal pieces are placed at once.  Each piece then finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table, running_start
from marquee.llm.tokens import vocabulary_file, with_token_ids
from marquee.session import cut_lineage, ship_package


@dataclass(frozen=True)
class Placement:
    """``count`` pieces of one length, from rank ``rank`` on: ``each`` per sequence, from ``offset`` on."""
    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.capacity = capacity
        self.ranks = dict.fromkeys(self.left, 0)
        self.placed: list[Placement] = []
        self.sequences = 0
        self.rooms: list[tuple[int, int, int]] = []  # room left, first sequence, sequences

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.placed.append(Placement(length, self.ranks[length], count, sequence, each, offset))
        self.ranks[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def match_large(self) -> None:
        large = sorted(x for x in self.left if 3 * x > self.capacity)
        while large:
            a = large[-1]
            k = bisect_left(large, self.capacity - a + 1) - 1
            if k < 0 or large[k] == a and self.left[a] == 1:
                k -= 1
            if k < 0:
                n = self.left[a]
                first = self.open(n)
                self.put(a, n, first, 1, 0)
                room = self.capacity - a
            else:
                b = large[k]
                n = self.left[a] // 2 if a == b else min(self.left[a], self.left[b])
                first = self.open(n)
                self.put(a, n, first, 1, 0)
                self.put(b, n, first, 1, a)
                room = self.capacity - a - b
            insort(self.rooms, (room, first, n))
            large = [x for x in large if self.left[x]]

    def fill_gaps(self) -> None:
        for length in sorted((x for x in self.left if self.left[x]), reverse=True):
            while self.left[length]:
                k = bisect_left(self.rooms, (length, -1, -1))
                if k < len(self.rooms):
                    room, first, n = self.rooms.pop(k)
                else:
                    room, n = self.capacity, -(-self.left[length] // (self.capacity // length))
                    first = self.open(n)
                each = min(room // length, self.left[length])
                used = min(n, self.left[length] // each)
                self.put(length, used * each, first, each, self.capacity - room)
                insort(self.rooms, (room - each * length, first, used))
                if used < n:
                    insort(self.rooms, (room, first + used, n - used))


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go; ``counts`` has lengths from 1 to ``capacity``."""
    plan = _Plan(counts, capacity)
    plan.match_large()
    plan.fill_gaps()
    return plan.placed


def pack(pieces: DataFrame, capacity: int, order: str, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``order`` is a bigint hash column that ranks pieces of equal length; pieces
    with equal hashes must be interchangeable.  ``pieces`` is read more than
    once.  An empty table gives an empty result."""
    ship_package(pieces.sparkSession)
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    by_length: dict[int, list[Placement]] = {}
    for p in plan_packing(counts, capacity):
        by_length.setdefault(p.length, []).append(p)
    table = {x: np.array([(p.rank, p.sequence, p.each, p.offset) for p in places], np.int64)
             for x, places in by_length.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, ranks in parts:
            out = np.zeros((len(lengths), 2), np.int64)
            for x, rows in lengths.groupby(lengths).indices.items():
                rank = ranks.to_numpy()[rows]
                at = table[x][np.searchsorted(table[x][:, 0], rank, "right") - 1]
                nth = rank - at[:, 0]
                out[rows, 0] = at[:, 1] + nth // at[:, 2]
                out[rows, 1] = at[:, 3] + nth % at[:, 2] * x
            yield pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = running_start(pieces.withColumn("_one", F.lit(1)), [length], order, "_one", "_rank")
    return (ranked.withColumn("_place", place(F.col(length).cast("long"), F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut each text's ids at the capacity and pack the pieces.

    ``docs`` needs ``doc_id`` and ``text``.  A text is its ids and ``end_id``;
    NULL and empty texts are the end id alone.  Only texts over the capacity are
    cut.  Returned: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Repeated rows are packed as often as they occur."""
    end = F.lit(end_id.to_bytes(4, "little"))
    ids = with_token_ids(docs.select("doc_id", "text"), vocabulary).withColumn("ids", F.concat("ids", end))
    size = (F.octet_length("ids") / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), size - 1, F.lit(capacity).cast("long"))
    pieces = (ids.select("doc_id", "ids", size.alias("_size"), F.posexplode(starts).alias("piece", "start"))
              .withColumn("length", F.least(F.col("_size") - F.col("start"), F.lit(capacity)))
              .withColumn("ids_crc32", F.crc32(F.substring(
                  F.col("ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))))
              .select("doc_id", "piece", "start", "length", "ids_crc32"))
    pieces = cut_lineage(pieces.withColumn("_order", F.xxhash64("doc_id", "piece", "ids_crc32")))
    return pack(pieces, capacity, "_order").drop("_order")


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary or vocabulary_file())
