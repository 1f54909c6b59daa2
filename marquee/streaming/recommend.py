"""Recommendations renewed as soon as a user's rating events arrive.

The movie factors stay as trained.  A user's own vector is the solution of a small
least-squares problem over all of the user's ratings, stored and sent, so it needs no training and
also exists for users the model has never seen.  Each micro-batch works on the users it
mentions and reads and rewrites only the parts of the tables that can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.events import quarantine_reason
from marquee.operators.recommend import RatingModel, numbered_ids
from marquee.operators.unseen import top_unseen
from marquee.session import cut_lineage, ship_package
from marquee.sources.events import parse_messages
from marquee.sources.keyed import merge_keyed, read_keyed, read_matching, versions
from marquee.streaming.ingest import DEFAULT_TRIGGER, event_stream

VECTORS = pa.schema({"user_id": pa.int64(), "features": pa.list_(pa.float64())})


def _solve(reg: float):
    """Solve the least-squares problem of each user.  A user's rows follow each other, perhaps over several batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, square, right, count = None, 0, 0, 0
        solved = []

        def finish() -> None:
            if user is not None:
                solved.append({"user_id": user, "features": np.linalg.solve(square + reg * count * np.eye(len(right)), right)})

        for batch in batches:
            if not batch.num_rows:
                continue
            users, times, total = (batch.column(name).to_numpy() for name in ("user_id", "times", "total"))
            factors = batch.column("features").flatten().to_numpy().reshape(len(users), -1).astype("float64")
            ends = [*(np.flatnonzero(np.diff(users)) + 1), len(users)]
            for start, end in zip([0, *ends], ends):
                if users[start] != user:
                    finish()
                    user, square, right, count = users[start], 0, 0, 0
                some, weights = factors[start:end], times[start:end]
                square = square + (some * weights[:, None]).T @ some
                right = right + total[start:end] @ some
                count += weights.sum()
            yield pa.RecordBatch.from_pylist(solved, VECTORS)
            solved.clear()
        finish()
        yield pa.RecordBatch.from_pylist(solved, VECTORS)
    return run


def user_vectors(ratings: DataFrame, movie_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """``user_id, features``: the vector whose products with the movies' factors come closest to the user's ratings.

    ``ratings`` has a row per ``user_id, movie`` with how many ``times`` the user rated the
    movie and the ``total`` of these ratings.  The penalty is ``reg`` times the number of ratings, as
    in training.  Movies without factors don't count; users without others get no row.

    A task reads its users' ratings one after the other and keeps only the sums of one user."""
    ship_package(ratings.sparkSession)
    known = ratings.where("user_id is not null").join(movie_factors.select(F.col("id").alias("movie"), "features"), "movie").select(
        F.col("user_id").cast("long"), "features", F.col("times").cast("double"), F.col("total").cast("double"))
    return known.repartition("user_id").sortWithinPartitions("user_id").mapInArrow(_solve(reg), "user_id long, features array<double>")


def sent_ratings(messages: DataFrame) -> DataFrame:
    """``user_id, movie_id, event_time, rating`` of the rating messages that pass all checks."""
    return parse_messages(messages).where((F.col("event_type") == "rating") & quarantine_reason().isNull()).select(
        "user_id", "movie_id", "event_time", F.col("metadata")["rating"].cast("double").alias("rating"))


def renew_recommendations(model: RatingModel, out: str, k: int = 10):
    """``foreachBatch`` body that takes in sent ratings and renews the lists of their users.

    Of several ratings of a pair the latest counts, on a tie the highest.  So neither the order of
    arrival nor a batch that runs again after a failure changes the result."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, pair = batch.sparkSession, ["user_id", "movie_id"]
        batch = cut_lineage(batch)
        users = batch.select("user_id").distinct()
        latest = F.max(F.struct("event_time", "rating")).alias("last")
        if versions(spark, f"{out}/sent"):
            batch = batch.unionByName(read_matching(batch.select(*pair), f"{out}/sent"))
        merge_keyed(batch.groupBy(*pair).agg(latest).select(*pair, "last.*"), f"{out}/sent", pair,
                    "The current rating of each pair, from events", split=["user_id"])
        sent = read_matching(users, f"{out}/sent").select(*pair, F.lit(1).cast("long").alias("times"), F.col("rating").alias("total"))
        theirs = read_matching(users, f"{out}/ratings").unionByName(sent).groupBy(*pair).agg(
            F.sum("times").alias("times"), F.sum("total").alias("total"))
        theirs = cut_lineage(theirs.join(model.movies, "movie_id").select("user_id", "movie", "times", "total"))
        numbers = numbered_ids(theirs, "user_id", "user")
        vectors = user_vectors(theirs, model.als.itemFactors).join(numbers, "user_id").select(F.col("user").alias("id"), "features")
        best = top_unseen(cut_lineage(vectors), model.als.itemFactors, theirs.join(numbers, "user_id").select("user", "movie"), k)
        row = F.struct("rank", F.col("movie_id").cast("long").alias("movie_id"), "score")
        lists = best.join(model.movies, "movie").groupBy("user").agg(F.array_sort(F.collect_list(row)).alias("movies"))
        # A user who has rated everything gets an empty list in place of the old one.
        lists = numbers.join(lists, "user", "left").select("user_id", F.coalesce("movies", F.array()).alias("movies"))
        merge_keyed(lists, f"{out}/recommendations", ["user_id"], "Movies to show each user who sent ratings, best first")
    return run


def stream_recommendations(spark: SparkSession, source: str, model: RatingModel, out: str, fmt: str = "parquet",
                           options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table ``out/recommendations`` up to date from the event topic.

    ``out/ratings`` must hold the stored ratings (see :func:`store_ratings`)."""
    ratings = sent_ratings(event_stream(spark, source, fmt, options))
    return (ratings.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
            .foreachBatch(renew_recommendations(model, out)).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def store_ratings(clean: DataFrame, out: str) -> DataFrame:
    """Store number and total of each pair's ratings where a few users' rows are found without reading the others."""
    sums = clean.groupBy("user_id", "movie_id").agg(F.count("*").alias("times"), F.sum(F.col("rating").cast("double")).alias("total"))
    return merge_keyed(sums, f"{out}/ratings", ["user_id", "movie_id"], "Number and total of each pair's stored ratings", split=["user_id"])


def current_recommendations(spark: SparkSession, out: str) -> DataFrame:
    """``user_id, rank, movie_id, score`` as of the last finished micro-batch."""
    if not versions(spark, f"{out}/recommendations"):
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, score double")
    return read_keyed(spark, f"{out}/recommendations").select("user_id", F.inline("movies"))
