"""Exact token totals for every context limit from one histogram of text lengths.

Texts are counted by encoded length.  Sums over that histogram then answer, for
any context limit: how many texts fit, how many tokens there are, and how many
remain when longer texts are cut at the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import read_table
from marquee.llm.tokens import vocabulary_file, with_token_ids
from marquee.session import cut_lineage

#: Lengths summed together before totals are carried over, so that no task sees the whole histogram.
RANGE = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length, taken as a context limit.

    ``n_docs`` texts have exactly that length, ``n_longer`` are longer.
    ``share_within`` is the share of texts that fit: the length of the first row
    with a share of at least q is the q-quantile.  ``total_tokens`` counts all
    tokens of texts that fit plus longer ones in full, ``kept_tokens`` counts
    them with longer texts cut at the limit.  NULL lengths count as 0; an empty
    table gives no rows."""
    counts = (lengths.groupBy(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("n_tokens"))
              .agg(F.count("*").alias("n_docs"))
              .withColumn("tokens", F.col("n_docs") * F.col("n_tokens"))
              .withColumn("_range", F.floor(F.col("n_tokens") / RANGE)))
    counts = cut_lineage(counts)  # read twice below
    later = lambda w: w.rowsBetween(1, Window.unboundedFollowing)
    beyond = later(Window.orderBy("_range"))
    ranges = (counts.groupBy("_range").agg(F.sum("n_docs").alias("_docs"), F.sum("tokens").alias("_tokens"))
              .select("_range",
                      F.coalesce(F.sum("_docs").over(beyond), F.lit(0)).alias("_docs_after"),
                      F.coalesce(F.sum("_tokens").over(beyond), F.lit(0)).alias("_tokens_after"),
                      F.sum("_docs").over(Window.partitionBy()).alias("_all_docs"),
                      F.sum("_tokens").over(Window.partitionBy()).alias("total_tokens")))
    within = later(Window.partitionBy("_range").orderBy("n_tokens"))
    df = (counts.join(ranges, "_range")
          .withColumn("n_longer", F.col("_docs_after") + F.coalesce(F.sum("n_docs").over(within), F.lit(0)))
          .withColumn("_longer_tokens", F.col("_tokens_after") + F.coalesce(F.sum("tokens").over(within), F.lit(0))))
    return df.select(
        "n_tokens", "n_docs", "n_longer",
        ((F.col("_all_docs") - F.col("n_longer")) / F.col("_all_docs")).alias("share_within"),
        "total_tokens",
        (F.col("total_tokens") - F.col("_longer_tokens") + F.col("n_longer") * F.col("n_tokens")).alias("kept_tokens"))


def document_lengths(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = read_table(spark, root, "documents").select("text")
    ids = with_token_ids(docs, vocabulary or vocabulary_file())
    return length_histogram(ids.select((F.octet_length("ids") / 4).cast("long").alias("n_tokens")))
