"""Spelling variants against a comparison of all pairs of words.  All words are made up for the test."""

import random
from collections import Counter

import pytest

from marquee.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_letter_apart(w, x)] for w in n}
    best = {w: min(found, key=lambda x: (-n[x], x)) for w, found in near.items() if found}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abcéÜ", 7), ("a", 60)])
def test_groups_equal_brute_force(spark, letters, longest):
    rng = random.Random(longest)
    stock = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, longest))) for _ in range(60)]
    words = [w for w in stock for _ in range(rng.choice([1, 3, 4, 7, 20, 50]))] + ["x" * 3000] * 3 + ["x" * 2999] * 7 + [None]
    found = spelling.spelling_forms(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()} == expected(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ-time中2X", "q"), (2, None, "q"), (None, "", "q"), (None, "Old", "q")],
                                 "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.words_in(docs).collect()] == [
        (1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "time"), (1, "x"), (None, "old")]
    assert spelling.spelling_forms(spelling.words_in(docs.limit(0))).count() == 0
