"""Helpers shared by the text jobs: tables, words and distributed running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A key with more than one in so many rows is dealt to several tasks.
HOT = 1000
PARTS = 64


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def blanks_only(text: Column) -> Column:
    """The text with all white space turned into blanks; empty for NULL."""
    body = F.coalesce(text, F.lit(""))
    for gap in "\t\n\v\f\r":
        body = F.replace(body, F.lit(gap), F.lit(" "))
    return body


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL.

    Words are separated by blanks and the control characters tab to carriage
    return.  Splitting at one plain character is faster than at a pattern."""
    return F.array_remove(F.split(blanks_only(text), " "), "")


def running_start(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  ties: tuple[str, ...] = (), buckets: int = 4096) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` that come before.

    ``order`` is a bigint column of evenly spread hashes; ``ties`` order equal
    hashes.  A key is cut into ``buckets`` ranges of the hash whose sums are
    added up first, so a key with most of the rows is still spread over many
    tasks.  ``df`` is read twice and must give the same rows both times.  Keys
    may not be NULL."""
    bits = buckets.bit_length() - 1
    cut = df.withColumn("_range", F.shiftrightunsigned(F.col(order), 64 - bits))
    sums = cut.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    # Otherwise the join would keep this table's distribution, all ranges of a key in one task.  The hint
    # keeps Spark from sending rows to every task where it takes a large table for a small one.
    starts = starts.repartition(*keys, "_range").hint("shuffle_merge")
    inside = (Window.partitionBy(*keys, "_range").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(starts, [*keys, "_range"])
            .withColumn(out, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_range", "_base"))


def hashed_rows(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``row``, and ``row_hash`` of all its columns."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct(*columns).alias("row"), F.xxhash64(*columns).alias("row_hash"))


def join_hot(many: DataFrame, few: DataFrame, keys: list[str], count: str, spread: list[str]) -> DataFrame:
    """Inner join for keys that may hold a large part of ``many``.

    ``few`` has each key once, with its number of rows in ``many`` as ``count``; it
    is read more than once.  Rows of a key with over one in ``HOT`` of all are
    dealt to ``PARTS`` joins by a hash of ``spread``.  Fewer than ``HOT`` keys can
    be that frequent, so their list is small enough to send to every task."""
    total = few.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT > total
    hot = F.broadcast(few.where(is_hot).select(*keys, F.lit(PARTS).alias("_parts")))
    dealt = (many.join(hot, keys, "left")
             .withColumn("_part", F.pmod(F.xxhash64(*spread), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts"))
    copied = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.when(is_hot, PARTS - 1).otherwise(0))))
    return dealt.join(copied.drop(count), [*keys, "_part"]).drop("_part")
