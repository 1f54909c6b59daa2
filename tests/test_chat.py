"""Chat jobs: context text against reference SQL, prompts and replies by rule."""

import os

import pytest

from marquee.operators import chat as ops
from marquee.operators.chat import DEFAULT_RESPONSE, PROMPT_TEMPLATE, chat_hits
from marquee.plans import chat
from tests.frames import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_context_assemble_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(chat.context_assemble(spark, root), duck(root), chat.CONTEXT_ASSEMBLE_SQL,
                       f"context_assemble@{folder}")


def test_context_format_by_hand(spark):
    from marquee.operators.chat import context_assemble

    users = spark.createDataFrame(
        [(1, 1, [], 0.0), (2, 2, ["Drama", "Comedy"], 4.25), (3, 0, [], 3.35)],
        "request_id long, user_id long, genres array<string>, avg_rating double")
    hits = spark.createDataFrame([(2, 2, 11), (2, 1, 10), (3, 1, 12)],
                                 "request_id long, rank int, movie_id long")
    ctx = spark.createDataFrame([(10, "Up", ["Comedy", "Drama"]), (11, "Heat", [])],
                                "movie_id long, title string, genres array<string>")
    got = {r.request_id: r.context for r in context_assemble(users, hits, ctx).collect()}
    assert got[1] == "User ID: 1"
    assert got[2] == ("User ID: 2\nPreferred genres: Drama, Comedy\nAverage rating given: 4.2\n\n"
                      "Recommended movies:\n1. Up (Genres: Comedy, Drama)\n2. Heat (Genres: )")
    assert got[3] == "User ID: 0\nAverage rating given: 3.4\n\nRecommended movies:\n1. Unknown (Genres: )"


def test_prompt_and_batch(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prompts = chat.prompt_build(spark, root)
    contexts = {r.request_id: r.context for r in chat.context_assemble(spark, root).collect()}
    rows = prompts.collect()
    assert len(rows) == len(contexts) > 0
    for r in rows:
        assert r.prompt == PROMPT_TEMPLATE % (r.message or "", contexts[r.request_id])
    batch = chat.chat_batch(spark, root).collect()
    assert len(batch) == len(rows)
    assert all(b.response == DEFAULT_RESPONSE and len(b.hits) <= 5 for b in batch)
    echoed = chat.chat_batch(spark, root, generator=lambda ps: [p[:8] for p in ps]).collect()
    assert all(b.response == "A member" for b in echoed)


def test_prompt_template_can_be_chosen(spark):
    # Made-up chat messages.
    messages = spark.createDataFrame([(1, 5, "100% fun?"), (2, 6, None)], "request_id long, user_id long, query_text string")
    contexts = spark.createDataFrame([(1, "User ID: 5")], "request_id long, context string")
    got = ops.prompt_build(messages, contexts, "%2$s | 50%% | %1$s").orderBy("request_id").collect()
    assert [r.prompt for r in got] == ["User ID: 5 | 50% | 100% fun?", " | 50% | "]
