"""Nearest vectors by several shifted space-filling curves.

A Hilbert curve through a few random projections puts vectors that are close in
space mostly close in order.  Each curve has its own projections and shift, so
neighbours that one tears apart are close on another.  Along every curve Spark
sorts the vectors by range and cuts them into blocks; a query is compared with
its own block and those beside it, and the best of all curves are ranked by exact
cosine.  How much is found depends on the share of a curve that is compared, so
that share stays the same however large the table is.

Equal vectors are searched once, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import read_table
from marquee.session import cut_lineage, ship_package


@dataclass(frozen=True)
class Curves:
    """More curves or fewer parts find more of the true neighbours for more work.

    On each curve a query meets at least ``1 / parts`` of the vectors to either
    side, and never less than a block of ``block`` vectors.  With the defaults
    recall is above 0.9 on up to a million random vectors of 64 dimensions, the
    hardest case; vectors with structure need less."""
    curves: int = 12
    parts: int = 32
    block: int = 2048
    projections: int = 10
    bits: int = 6


#: Blocks stop growing here, so that one fits a task; queries then meet more of them.
LARGEST_BLOCK = 32768
#: Scores held at once.
SCORES = 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative cell numbers under ``2**bits``."""
    axes = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    step = top
    while step > 1:
        below = step - 1
        for i, axis in enumerate(axes):
            swap = np.where(axis & step, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(axis & step, below, swap)
            if i:
                axis ^= swap
        step >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn, step = np.zeros_like(axes[0]), top
    while step > 1:
        turn ^= np.where(axes[-1] & step, step - 1, 0)
        step >>= 1
    axes ^= turn
    key = np.zeros_like(turn)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | axis >> bit & 1
    return key


def levelled(vectors: np.ndarray) -> np.ndarray:
    """Each vector over a power of two that brings its largest component near 1.

    This changes no digit of a cosine, but keeps the squares of huge and tiny components in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def curve_keys(vectors: np.ndarray, curve: int, setup: Curves) -> np.ndarray:
    """Key of each vector's direction on one curve."""
    size = vectors.shape[1]
    rng = np.random.default_rng([curve, size])
    axes = np.linalg.qr(rng.normal(size=(size, min(size, setup.projections))))[0]
    vectors = levelled(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = 3 / np.sqrt(size)
    places = (unit @ axes + spread) / (2 * spread) * 0.8 + rng.uniform(0, 0.2, axes.shape[1])
    cells = 1 << setup.bits
    return hilbert_keys(np.clip(places * cells, 0, cells - 1), setup.bits)


def best_pairs(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest scores of each row; of equal ones, the first columns."""
    k = min(k, score.shape[1])
    row, column = np.nonzero(score >= np.partition(score, -k, axis=1)[:, -k, None])
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: str, k: int = 5, setup: Curves = Curves(),
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``is_query`` is an SQL condition on ``vec_id``.  Vectors that are NULL, all
    zero or hold a NULL or non-finite number take no part, nor do NULL ids;
    vectors of different lengths are never compared.  Equal scores are ranked by
    id.  A query with fewer candidates gets all of them."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v"))
            .where(F.col("vec_id").isNotNull() & _usable(F.col("v"))))
    groups = rows.groupBy("v").agg(F.min("vec_id").alias("id"), F.max(F.expr(is_query)).alias("asked"))
    groups = cut_lineage(groups)
    beside = -(-groups.count() // setup.parts)
    block = max(setup.block, min(beside, LARGEST_BLOCK))
    reach = max(1, -(-beside // block))

    def place(parts):
        for part in parts:
            for size, same in part.groupby(part["v"].map(len)):
                data = np.stack(same["v"]).astype(float)
                for curve in range(setup.curves):
                    yield same.assign(space=size * 1000 + curve, key=curve_keys(data, curve, setup))

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = groups.mapInPandas(place, "v array<double>, id long, asked boolean, space int, key long")
    line = cut_lineage(keyed.repartitionByRange(width, "space", "key").sortWithinPartitions("space", "key", "id")
                       .withColumn("_at", F.monotonically_increasing_id()))
    part, inside = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = line.groupBy(part.alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    line = (line.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select("id", "v", "asked", F.floor((F.col("_start") + inside) / block).alias("block")))
    queries = line.where("asked").select(
        F.col("id").alias("q"), F.col("v").alias("qv"),
        F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)).alias("near"))

    def compare(asked: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"q": [], "id": [], "score": []})]
        for size, q in asked.groupby(asked["qv"].map(len)):
            x = items[items["v"].map(len) == size].drop_duplicates("id").sort_values("id")
            if x.empty:
                continue
            b = levelled(np.stack(x["v"]))
            lengths, step = np.linalg.norm(b, axis=1), max(1, SCORES // len(b))
            for at in range(0, len(q), step):
                some = q.iloc[at:at + step]
                a = levelled(np.stack(some["qv"]))
                score = a @ b.T / np.linalg.norm(a, axis=1)[:, None] / lengths
                row, column = best_pairs(score, k + 1)
                found.append(pd.DataFrame({"q": some["q"].to_numpy()[row], "id": x["id"].to_numpy()[column],
                                           "score": score[row, column]}))
        return pd.concat(found).astype({"q": "int64", "id": "int64", "score": float})

    close = (queries.groupBy("near").cogroup(line.select("id", "v", "block").groupBy("block"))
             .applyInPandas(compare, "q long, id long, score double")
             .groupBy("q", "id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    close = close.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")

    # Back from distinct vectors to rows: of equal ones, the smallest ids can be among the k nearest.
    members = rows.join(groups.select("v", "id"), "v").select("id", "vec_id")
    by_id = Window.partitionBy("id").orderBy("vec_id")
    first = members.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1).drop("_n")
    asked = members.where(F.expr(is_query)).select(F.col("id").alias("q"), F.col("vec_id").alias("query_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (close.join(first, "id").join(asked, "q").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 50 = 0")
