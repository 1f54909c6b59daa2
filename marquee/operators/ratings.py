"""Preparing ratings for training: cleaning, a reproducible split, import with
validation, and dataset sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.genres import genre_list


def ratings_clean(ratings: DataFrame) -> DataFrame:
    """Typed (user, movie, rating) rows with all three present.  No range check and
    no de-duplication: repeats and re-ratings stay."""
    return (ratings.select(F.col("user_id").cast("long").alias("user_id"),
                           F.col("movie_id").cast("long").alias("movie_id"),
                           F.col("rating").cast("float").alias("rating"))
            .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                   & F.col("rating").isNotNull()))


def split_bucket(user_id, movie_id, seed: int = 42) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<user>:<movie>').

    A pure function of the pair, so repeated rows of a pair land on one side and
    the split does not depend on partitioning or task retries."""
    text = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(100))


def with_split_side(clean: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    bucket = split_bucket(F.col("user_id"), F.col("movie_id"), seed)
    return clean.withColumn("side", F.when(bucket < train_percent, "train").otherwise("test"))


def train_test_split(clean: DataFrame, seed: int = 42, train_percent: int = 80):
    """(train, test) sides of the seeded hash split."""
    tagged = with_split_side(clean, seed, train_percent)
    return (tagged.where(F.col("side") == "train").drop("side"),
            tagged.where(F.col("side") == "test").drop("side"))


def dataset_counts(ratings: DataFrame, user_features: DataFrame, seed: int = 42) -> DataFrame:
    """Row counts of the training inputs as (name, rows).  The ratings counts come
    from one scan with conditional counts."""
    ok = (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
          & F.col("rating").isNotNull())
    train = split_bucket(F.col("user_id"), F.col("movie_id"), seed) < 80
    c = ratings.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(ok).alias("ratings_clean"),
        F.count_if(ok & train).alias("train"),
        F.count_if(ok & ~train).alias("test"))
    rating_rows = c.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(n).alias("rows"))
        for n in ("ratings", "ratings_clean", "train", "test")])).alias("r")).select("r.*")
    uf = user_features.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("user_features").alias("name"), "rows")
    return rating_rows.unionByName(uf)


RATINGS_IMPORT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()), T.StructField("timestamp", T.TimestampType()),
])
MOVIES_IMPORT_COLUMNS = ("movie_id", "title", "genres", "year")


def require_columns(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check that ``df`` has each field of ``schema`` with a castable type and
    return it cast to that schema."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")
    out = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        numeric_target = isinstance(f.dataType, (T.NumericType,))
        if numeric_target and not isinstance(src, (T.NumericType, T.StringType)):
            raise TypeError(f"{what}: column {f.name} has type {src.simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
        if isinstance(f.dataType, T.TimestampType) and not isinstance(
                src, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType)):
            raise TypeError(f"{what}: column {f.name} has type {src.simpleString()}, "
                            "expected timestamp")
        out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def rating_reject_reason() -> Column:
    return (F.when(F.col("user_id").isNull(), "null_user_id")
            .when(F.col("movie_id").isNull(), "null_movie_id")
            .when(F.col("rating").isNull(), "null_rating")
            .when(F.col("timestamp").isNull(), "null_timestamp")
            .when(F.isnan("rating") | (F.col("rating") < 0.5) | (F.col("rating") > 5.0),
                  "rating_out_of_range"))


def import_ratings(ratings: DataFrame):
    """(accepted ratings, rejected rows with a reason).  Accepted rows have all four
    fields and a rating in [0.5, 5.0]; repeats and re-ratings are kept."""
    typed = require_columns(ratings, RATINGS_IMPORT_SCHEMA, "ratings")
    tagged = typed.withColumn("reason", rating_reject_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def import_movies(movies: DataFrame):
    """(accepted catalog rows, rejected rows with a reason).

    Titles are trimmed and genres become a trimmed list.  A movie_id that occurs
    more than once rejects every row carrying it; the duplicate check is a keyed
    count joined back, so it stays one row per id on the shuffle side."""
    missing = [c for c in MOVIES_IMPORT_COLUMNS if c not in movies.columns]
    if missing:
        raise ValueError(f"movies: missing required columns {missing}")
    typed = movies.select(F.col("movie_id").try_cast("long").alias("movie_id"),
                          F.col("title").cast("string").alias("title"),
                          F.col("genres").cast("string").alias("genres"),
                          F.col("year").try_cast("int").alias("year"))
    counts = typed.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    tagged = typed.join(counts, "movie_id", "left").withColumn(
        "reason",
        F.when(F.col("movie_id").isNull(), "null_movie_id")
        .when(F.col("_n") > 1, "duplicate_movie_id"))
    good = tagged.where(F.col("reason").isNull()).select(
        "movie_id", F.trim("title").alias("title"), genre_list("genres").alias("genres"), "year")
    bad = tagged.where(F.col("reason").isNotNull()).drop("_n")
    return good, bad


RATING_LINE = "user_id,movie_id,rating,timestamp"
MOVIE_FILE_SCHEMA = "movie_id long, title string, genres string, year int"
#: How times are written in rating files: with an offset, so they mean the same everywhere.
FILE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Empty fields are NULL, quoted ones keep every character.
FILE_CSV = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings from the text lines of rating files (column ``value``), one row per data line.

    A line with another number of fields, an empty field, a field of another type or a rating outside
    0.5 to 5 has NULL in all four columns and its text, unchanged, in ``rejected_line``."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "timestampFormat": FILE_TIME}
    schema = f"{RATINGS_IMPORT_SCHEMA.simpleString()[7:-1].replace(':', ' ')}, broken string"
    read = lines.where(F.col("value") != RATING_LINE).select("value", F.from_csv("value", schema, options).alias("r"))
    read = read.select("value", "r.*")
    good = F.col("broken").isNull() & rating_reject_reason().isNull()
    return read.select(*(F.when(good, F.col(f.name)).alias(f.name) for f in RATINGS_IMPORT_SCHEMA), F.when(~good, F.col("value")).alias("rejected_line"))


def catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The rows of catalog files with a header, titles over several lines included; ``rejected_line`` holds the text of malformed ones."""
    options = {**FILE_CSV, "emptyValue": "", "header": True, "multiLine": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "rejected_line"}
    return spark.read.options(**options).schema(f"{MOVIE_FILE_SCHEMA}, rejected_line string").csv(path)
