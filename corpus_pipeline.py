"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, written as Parquet and read again:
low-quality documents go, lines that earlier documents have go, one document of
each group of near duplicates stays, sources are mixed to their target weights,
and the mix is packed into fixed-length sequences.

NULL, empty and blank texts have no words and go with the first stage.  Of repeated
rows one stays, NULL ids come last where the earliest document counts, and an
empty table gives an empty result.  Columns besides those of documents are carried along up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import lines, mixing, packing, quality, simhash, tokens
from marquee.llm.common import read_table
from marquee.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.score_quality(docs).where("kept").select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those with no line left go."""
    left = lines.drop_recurring_lines(docs).where("n_dropped = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix packed into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokens.vocabulary_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, 'corpus')}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
