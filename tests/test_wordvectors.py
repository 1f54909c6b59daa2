"""Word vectors learned from texts.  The catalog is made up for the test."""

import numpy as np
import pytest

from marquee.operators.wordvectors import learn_word_vectors, with_learned_embedding

SUBJECTS = [["rocket", "orbit", "astronaut", "planet", "comet"], ["chef", "kitchen", "recipe", "restaurant", "oven"],
            ["detective", "murder", "clue", "alibi", "suspect"]]


@pytest.fixture(scope="module")
def texts(spark):
    rng = np.random.default_rng(5)
    rows = [(" ".join(["the", *rng.choice(SUBJECTS[i % 3], 3, replace=False)]),) for i in range(150)]
    return spark.createDataFrame([*rows, (None,), ("",), ("...",)], "text string")


def test_texts_on_one_subject_are_near_without_shared_words(spark, texts):
    vectors = learn_word_vectors(texts, "text", 4)
    assert vectors.count() == 16
    asked = spark.createDataFrame([("Rocket orbit",), ("comet, planet",), ("chef oven",), ("zebra",), (None,)], "text string")
    found = {r.text: r.v for r in with_learned_embedding(asked, "text", "v", vectors).collect()}
    assert found["zebra"] is None and found[None] is None
    rocket, comet, chef = (np.array(found[text]) for text in ("Rocket orbit", "comet, planet", "chef oven"))
    assert rocket @ rocket == pytest.approx(1)
    assert rocket @ comet > 0.9 and abs(rocket @ chef) < 0.2


def test_the_same_texts_give_the_same_vectors(spark, texts):
    one, two = ({r.word: r.vector for r in learn_word_vectors(t, "text", 3).collect()} for t in (texts, texts.repartition(5)))
    assert one.keys() == two.keys()
    assert all(one[word] == pytest.approx(two[word], abs=1e-6) for word in one)


def test_texts_without_words_give_an_empty_model(spark, texts):
    vectors = learn_word_vectors(texts.where("text is null or text = ''"), "text")
    assert vectors.count() == 0
    assert [r.v for r in with_learned_embedding(texts.limit(2), "text", "v", vectors).collect()] == [None, None]
