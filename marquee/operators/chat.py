"""Chat requests as tables: intents, retrieval queries, context text and prompts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import message_genres, message_intent, query_expand


def chat_intents(requests: DataFrame) -> DataFrame:
    """Per chat request: intent, mentioned genres and the retrieval query."""
    chats = requests.where(F.col("endpoint") == "chat")
    with_intent = chats.select("request_id", "query_text",
                               message_intent("query_text").alias("intent"),
                               message_genres("query_text").alias("genres"))
    return with_intent.select("request_id", "intent", "genres",
                              query_expand("query_text", "intent", "genres").alias("search_query"))


# The reply used when no text generator is supplied.
DEFAULT_RESPONSE = "Here are some titles picked for you. Open any of them to see more."

# The chat prompt: the message, the assembled context and a closing request.
PROMPT_TEMPLATE = ("A member of a film service wrote: %s\n\nWhat is known about them and the catalog:\n%s\n\n"
                   "Answer in two or three sentences and name only films listed above.")

CONTEXT_HITS = 5


def chat_hits(intents: DataFrame, index: DataFrame, limit: int = CONTEXT_HITS) -> DataFrame:
    """The first ``limit`` index hits for each request's retrieval query."""
    from marquee.operators.retrieval import search_texts_once

    q = (intents.where(F.col("search_query").isNotNull() & (F.col("search_query") != ""))
         .select("request_id", F.col("search_query").alias("query_text"),
                 F.lit(limit).alias("limit")))
    return search_texts_once(q, index, max_limit=limit)


def context_assemble(users: DataFrame, hits: DataFrame, movie_ctx: DataFrame) -> DataFrame:
    """Render user context and hits as the text block given to the language model.

    ``users``: (request_id, user_id, genres, avg_rating); ``hits``: (request_id,
    rank, movie_id); ``movie_ctx``: (movie_id, title, genres).  Lines: the user
    id, preferred genres if any, the average rating to one decimal if present
    and non-zero, then an empty line, 'Recommended movies:' and one numbered line
    per hit.  Each request has at most a handful of hits, so collecting them per
    request is bounded."""
    mc = movie_ctx.select("movie_id", F.col("title").alias("_t"), F.col("genres").alias("_g"))
    hit_lines = (hits.join(mc, "movie_id", "left")
                 .select("request_id", "rank",
                         F.format_string("%d. %s (Genres: %s)", F.col("rank"),
                                         F.coalesce("_t", F.lit("Unknown")),
                                         F.array_join(F.coalesce("_g", F.array().cast("array<string>")),
                                                      ", ")).alias("line"))
                 .groupBy("request_id")
                 .agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_h"))
                 .select("request_id", F.transform("_h", lambda x: x["line"]).alias("hit_lines")))
    u = users.join(hit_lines, "request_id", "left")
    genre_line = F.when(F.size("genres") > 0,
                        F.concat(F.lit("Preferred genres: "), F.array_join("genres", ", ")))
    avg_line = F.when(F.col("avg_rating").isNotNull() & (F.col("avg_rating") != 0),
                      F.concat(F.lit("Average rating given: "),
                               F.regexp_replace(F.format_number("avg_rating", 1), ",", "")))
    head = F.array(F.concat(F.lit("User ID: "), F.col("user_id").cast("string")), genre_line, avg_line)
    tail = F.when(F.coalesce(F.size("hit_lines"), F.lit(0)) > 0,
                  F.concat(F.array(F.lit(""), F.lit("Recommended movies:")), F.col("hit_lines"))) \
        .otherwise(F.array().cast("array<string>"))
    return u.select("request_id", F.array_join(F.concat(head, tail), "\n").alias("context"))


def prompt_build(messages: DataFrame, contexts: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Fill a prompt template with each message and its context.

    The first ``%s`` of ``template`` takes the message and the second one the
    context; ``%1$s`` and ``%2$s`` name them in any order.  A percent sign is ``%%``."""
    m = messages.join(contexts, "request_id", "left")
    return m.select("request_id", "user_id", F.col("query_text").alias("message"), "context",
                    F.format_string(template, F.coalesce("query_text", F.lit("")),
                                    F.coalesce("context", F.lit(""))).alias("prompt"))


def generate_responses(prompts: DataFrame, generator=None) -> DataFrame:
    """Add a ``response`` column.  Without a generator every reply is the default
    text; a generator is a function ``list[str] -> list[str]`` applied to Arrow
    batches of prompts inside the tasks."""
    if generator is None:
        return prompts.withColumn("response", F.lit(DEFAULT_RESPONSE))
    from marquee.session import ship_package

    ship_package(prompts.sparkSession)

    @F.pandas_udf("string")
    def generate(prompt: pd.Series) -> pd.Series:
        return pd.Series(list(generator(prompt.fillna("").tolist())))

    return prompts.withColumn("response", generate("prompt"))
