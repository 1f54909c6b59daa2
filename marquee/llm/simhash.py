"""Near duplicates by SimHash fingerprints that differ in few bits.

A 64-bit fingerprint is cut into two halves.  If two fingerprints differ in at
most two bits, one half differs in at most one.  So each half is indexed 32
times, each time with another bit left out: fingerprints that agree on such a
variant are compared in full.

A variant shared by more than two fingerprints isn't compared pair by pair.
Its members are indexed again under every fingerprint one bit away (and
themselves).  Two fingerprints within two bits always have such a neighbour in
common, and all that share one are within two bits of each other, so linking
each to the smallest is enough, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import hashed_rows, join_hot, read_table
from marquee.llm.components import components
from marquee.session import cut_lineage, ship_package

SEED = 42
#: Two segments with one left-out bit find up to this many differing bits.
MOST_BITS = 2


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word runs, each hashed with XXH64; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    runs = max(len(words) - shingle + 1, 1)
    starts = (ends - sizes)[:runs].tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, runs)
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``fingerprint`` (bigint, the same 64 bits signed)."""
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in (text, "fingerprint")]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(names)).cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*names, "fingerprint"])

    return docs.select(*(f"`{c}`" for c in names), f"`{text}`").mapInArrow(run, schema)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within two bits of each other."""
    bits = [F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)]
    halves = [0xFFFFFFFF, -(1 << 32)]
    # The left-out bit's number marks the variant: it goes where the other half was.
    variants = []
    for k in range(64):
        half, other = halves[k // 32], F.lit(k).cast("long")
        kept = F.col("fingerprint").bitwiseAND(F.lit(half).cast("long")).bitwiseAND(F.bitwise_not(bits[k]))
        variants.append(kept.bitwiseOR(other if k >= 32 else F.shiftleft(other, 32)))
    indexed = prints.select("fingerprint", F.explode(F.array(*variants)).alias("variant"))
    # Few variants are shared, so only this index is large; it is dealt out once.
    shared = cut_lineage(indexed.withColumn("n", F.count("*").over(Window.partitionBy("variant"))).where("n > 1"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    pairs = (shared.where("n = 2").groupBy("variant").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
             .where(near).select("a", "b"))

    crowded = shared.where("n > 2").select("fingerprint").distinct()
    around = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(b) for b in bits))
    centred = cut_lineage(crowded).select(F.col("fingerprint").alias("a"), F.explode(around).alias("centre"))
    hubs = centred.groupBy("centre").agg(F.count("*").alias("n"), F.min("a").alias("b")).where("n > 1").drop("n")
    return pairs.union(centred.join(hubs, "centre").where("a <> b").select("a", "b")).distinct()


def _groups(prints: DataFrame, order: Column) -> DataFrame:
    """``fingerprint``, its number of rows ``n``, and ``first``, the least ``order`` in its group."""
    least = cut_lineage(prints.groupBy("fingerprint").agg(F.min(order).alias("_first"), F.count("*").alias("n")))
    nodes = components(close_fingerprints(least.select("fingerprint")))
    grouped = least.join(nodes, least["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "n", "_first", F.coalesce("root", "fingerprint").alias("root"))
    named = grouped.groupBy("root").agg(F.min("_first").alias("first"))
    return cut_lineage(grouped.join(named, "root").select("fingerprint", "n", "first"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most two bits apart.  NULL and empty texts have fingerprint 0 and link like
    any other.  Rows without a ``doc_id`` take part but never name a component
    unless all its ids are NULL."""
    prints = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), shingle))
    named = join_hot(prints, _groups(prints, F.col("doc_id")), ["fingerprint"], "n", ["doc_id"])
    return named.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("first").alias("component_id"))


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest ``doc_id``, NULL last.

    Rows of different groups all stay, also where their ids are equal or NULL."""
    rows = hashed_rows(docs)
    prints = cut_lineage(with_fingerprints(rows.select("row.doc_id", "row.text", "row_hash"), shingle))
    first = _groups(prints, F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).select("first.row_hash").distinct()
    return rows.join(first, "row_hash", "left_semi").dropDuplicates(["row_hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
