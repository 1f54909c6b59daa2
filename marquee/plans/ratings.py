"""Jobs preparing ratings for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import features as fops
from marquee.operators import ratings as ops
from marquee.plans.features import USER_FEATURES_SQL
from marquee.session import cut_lineage, new_work_dir
from marquee.sources.tables import read_table


def ratings_clean(spark: SparkSession, root: str) -> DataFrame:
    return ops.ratings_clean(read_table(spark, root, "ratings"))


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Clean ratings tagged with their side ('train' or 'test') of the split."""
    return ops.with_split_side(ops.ratings_clean(read_table(spark, root, "ratings")), seed)


def dataset_counts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    ratings = read_table(spark, root, "ratings")
    uf = fops.user_features(read_table(spark, root, "raw_events"), ratings)
    return ops.dataset_counts(ratings, uf, seed)


def dataset_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and import ratings and the catalog into typed tables under ``out``
    (``ratings``, ``movies``, and the rejected rows of each with a reason).
    Returns the imported ratings table as written."""
    out = out or new_work_dir(spark, "import")
    good_r, bad_r = ops.import_ratings(read_table(spark, root, "ratings"))
    good_m, bad_m = ops.import_movies(read_table(spark, root, "movies"))
    good_r.write.parquet(f"{out}/ratings")
    bad_r.write.parquet(f"{out}/ratings_rejected")
    good_m.write.parquet(f"{out}/movies")
    bad_m.write.parquet(f"{out}/movies_rejected")
    return spark.read.parquet(f"{out}/ratings")


def import_files(spark: SparkSession, ratings_path: str, movies_path: str, out: str | None = None) -> DataFrame:
    """Import ratings and the catalog from the CSV files they are delivered in.

    Typed tables go to ``out`` (``ratings``, ``movies``), malformed lines of both files with their
    text to ``rejected_lines``, and catalog rows whose movie_id is missing or repeated to
    ``movies_rejected``.  Returns one row per line of the ratings file, good or not."""
    out = out or new_work_dir(spark, "file_import")
    ops.rating_lines(spark.read.text(ratings_path)).write.parquet(f"{out}/rating_lines")
    lines = spark.read.parquet(f"{out}/rating_lines")
    catalog = cut_lineage(ops.catalog_file(spark, movies_path))
    good, bad = ops.import_movies(catalog.where("rejected_line is null"))
    lines.where("rejected_line is null").drop("rejected_line").write.parquet(f"{out}/ratings")
    good.write.parquet(f"{out}/movies")
    bad.write.parquet(f"{out}/movies_rejected")
    rejected = (table.where("rejected_line is not null").select(F.lit(name).alias("file"), "rejected_line")
                for name, table in (("ratings", lines), ("movies", catalog)))
    next(rejected).unionByName(next(rejected)).write.parquet(f"{out}/rejected_lines")
    return lines


RATINGS_CLEAN_SQL = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

_BUCKET = ("(TRY_CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || "
           "CAST(movie_id AS VARCHAR)), 1, 8) AS BIGINT) % 100)")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, CASE WHEN {_BUCKET} < 80 THEN 'train' ELSE 'test' END AS side
FROM ({RATINGS_CLEAN_SQL})
"""

DATASET_COUNTS_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL})
SELECT 'ratings' AS name, (SELECT count(*) FROM ratings) AS rows
UNION ALL SELECT 'ratings_clean', (SELECT count(*) FROM s)
UNION ALL SELECT 'train', (SELECT count(*) FROM s WHERE side = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM s WHERE side = 'test')
UNION ALL SELECT 'user_features', (SELECT count(*) FROM ({USER_FEATURES_SQL}))
"""

DATASET_IMPORT_SQL = """
SELECT user_id, movie_id, rating, "timestamp" FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND "timestamp" IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
"""
