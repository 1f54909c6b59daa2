"""Word vectors learned from a collection's own texts by latent semantic analysis
(Deerwester et al. 1990).

Texts become rows of word counts, in which rare words weigh more.  A truncated
singular value decomposition over all rows gives each word a short vector, close to those of
words that appear in the same texts.  So texts about one subject are near each other
even if they share no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import TOKEN_PATTERN
from marquee.session import cut_lineage, ship_package

#: Words that get a vector: those in most texts.  It bounds the size of the model.
VOCABULARY = 1 << 16


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def learn_word_vectors(texts: DataFrame, text_col: str, dim: int = 64, vocabulary: int = VOCABULARY) -> DataFrame:
    """``word, vector`` for the ``vocabulary`` words that most texts have (ties: first in order).

    All texts are learned from; a text without words adds nothing, and without any
    word the result is empty.  There are fewer than ``dim`` numbers in a vector if
    the texts don't differ in that many ways.  The same texts give the same vectors up to rounding."""
    spark = texts.sparkSession
    rows = cut_lineage(texts.select(_words(text_col).alias("words")).where(F.size("words") > 0))
    spread = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    words = [r.word for r in spread.orderBy(F.desc("count"), "word").limit(vocabulary).collect()]
    if not words:
        return spark.createDataFrame([], "word string, vector array<double>")
    counts = CountVectorizerModel.from_vocabulary(words, "words", "counts").transform(rows)
    rarity = IDF(inputCol="counts", outputCol="weights").fit(counts)
    weighted = Normalizer(inputCol="weights", outputCol="row").transform(rarity.transform(counts)).select("row")
    weighted = MLUtils.convertVectorColumnsFromML(weighted, "row").cache()
    try:
        found = RowMatrix(weighted, numCols=len(words)).computeSVD(min(dim, len(words)))
    finally:
        weighted.unpersist()
    axes = found.V.toArray()
    # Each axis may come out mirrored; its largest number is made positive.
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    vectors = axes * rarity.idf.toArray()[:, None]
    return spark.createDataFrame(pd.DataFrame({"word": words, "vector": vectors.tolist()}), "word string, vector array<double>")


def with_learned_embedding(df: DataFrame, text_col: str, out_col: str, word_vectors: DataFrame) -> DataFrame:
    """``df`` with the sum of the text's word vectors as ``out_col``, scaled to unit length; NULL if no word has one.

    ``word_vectors`` is what :func:`learn_word_vectors` returned.  Its size is bounded, so every task gets a copy."""
    spark = df.sparkSession
    ship_package(spark)
    known = word_vectors.toPandas()
    model = spark.sparkContext.broadcast((
        {word: i for i, word in enumerate(known["word"])}, np.stack(known["vector"]) if len(known) else np.zeros((0, 1))))

    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers, vectors = model.value
        for texts in batches:
            found = []
            for words in texts:
                total = vectors[[numbers[word] for word in words if word in numbers]].sum(axis=0)
                length = np.linalg.norm(total)
                found.append((total / length).tolist() if length > 1e-12 else None)
            yield pd.Series(found, dtype=object)

    return df.withColumn(out_col, F.pandas_udf(embed, "array<double>")(_words(text_col)))
