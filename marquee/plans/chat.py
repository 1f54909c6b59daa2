"""Chat jobs over the logged chat requests: context text, prompts and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import chat as ops
from marquee.operators import lookups
from marquee.plans.lookups import CHAT_INTENTS_SQL, USER_CONTEXT_SQL
from marquee.plans.retrieval import MOVIE_INDEX_BUILD_SQL, stored_index
from marquee.plans.sqlparts import hashed_counts, unit
from marquee.session import cut_lineage
from marquee.sources.tables import read_table


def _tables(spark, root):
    return {n: read_table(spark, root, n) for n in ("api_requests", "raw_events", "ratings", "movies")}


def _parts(spark: SparkSession, root: str):
    """User context, intents, hits and movie context for the chat requests with a
    user.  User context and hits feed several outputs, so each is computed once
    and kept as a checkpoint in the session's checkpoint folder."""
    t = _tables(spark, root)
    users = cut_lineage(lookups.user_context(t["api_requests"], t["raw_events"], t["ratings"],
                                             t["movies"]))
    intents = ops.chat_intents(t["api_requests"]).join(
        users.select("request_id"), "request_id", "left_semi")
    index = stored_index(spark, root)
    hits = cut_lineage(ops.chat_hits(intents, index))
    movie_ctx = index.select("movie_id", "title", "genres")
    return t, users, intents, hits, movie_ctx


def context_assemble(spark: SparkSession, root: str) -> DataFrame:
    """Context text per chat request with a user: user context and first five
    hits of the request's retrieval query."""
    _, users, _, hits, movie_ctx = _parts(spark, root)
    return ops.context_assemble(users, hits, movie_ctx)


def prompt_build(spark: SparkSession, root: str, template: str = ops.PROMPT_TEMPLATE) -> DataFrame:
    """The language-model prompt per chat request with a user."""
    t, users, _, hits, movie_ctx = _parts(spark, root)
    contexts = ops.context_assemble(users, hits, movie_ctx)
    messages = (t["api_requests"].where(F.col("endpoint") == "chat")
                .join(users.select("request_id"), "request_id", "left_semi")
                .select("request_id", "user_id", "query_text"))
    return ops.prompt_build(messages, contexts, template)


def chat_batch(spark: SparkSession, root: str, generator=None, template: str = ops.PROMPT_TEMPLATE) -> DataFrame:
    """Answer every chat request with a user: intent, mentioned genres, the five
    hits with titles, the prompt and the generated (or default) response."""
    t, users, intents, hits, movie_ctx = _parts(spark, root)
    contexts = ops.context_assemble(users, hits, movie_ctx)
    reqs = (t["api_requests"].where(F.col("endpoint") == "chat")
            .join(users.select("request_id"), "request_id", "left_semi")
            .select("request_id", "user_id", "conversation_id", "query_text"))
    prompts = ops.prompt_build(reqs.select("request_id", "user_id", "query_text"), contexts, template)
    hit_list = (hits.join(movie_ctx, "movie_id", "left")
                .groupBy("request_id")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id", "title", "score")))
                     .alias("hits")))
    answered = ops.generate_responses(prompts, generator)
    return (reqs.select("request_id", "conversation_id")
            .join(answered, "request_id")
            .join(intents.select("request_id", "intent", "genres"), "request_id", "left")
            .join(hit_list, "request_id", "left")
            .select("request_id", "user_id", "conversation_id", "message", "intent", "genres",
                    F.coalesce("hits", F.array().cast(
                        "array<struct<rank:int,movie_id:bigint,title:string,score:double>>"))
                    .alias("hits"),
                    "prompt", "response"))


CONTEXT_ASSEMBLE_SQL = f"""
WITH uc AS ({USER_CONTEXT_SQL}),
ci AS ({CHAT_INTENTS_SQL}),
idx AS ({MOVIE_INDEX_BUILD_SQL}),
q AS (SELECT request_id, {hashed_counts('search_query')} AS counts FROM ci
      WHERE request_id IN (SELECT request_id FROM uc) AND search_query IS NOT NULL AND search_query <> ''),
qv AS (SELECT request_id, {unit('counts')} AS vec FROM q),
s AS (SELECT qv.request_id, idx.movie_id, idx.title, idx.genres,
             list_dot_product(qv.vec, idx.embedding) AS score FROM qv, idx),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 12) DESC, movie_id) AS rk
      FROM s),
h AS (SELECT request_id,
             list(CAST(rk AS VARCHAR) || '. ' || title || ' (Genres: ' || array_to_string(genres, ', ') || ')'
                  ORDER BY rk) AS lines
      FROM r WHERE rk <= 5 GROUP BY request_id)
SELECT uc.request_id,
       array_to_string(
         list_filter(['User ID: ' || CAST(uc.user_id AS VARCHAR),
                      CASE WHEN len(uc.genres) > 0 THEN 'Preferred genres: ' || array_to_string(uc.genres, ', ') END,
                      CASE WHEN uc.avg_rating <> 0 THEN 'Average rating given: ' || printf('%.1f', uc.avg_rating) END],
                     lambda x: x IS NOT NULL)
         || CASE WHEN h.lines IS NOT NULL THEN ['', 'Recommended movies:'] || h.lines ELSE []::VARCHAR[] END,
         chr(10)) AS context
FROM uc LEFT JOIN h ON uc.request_id = h.request_id
"""
