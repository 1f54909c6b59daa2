"""Spelling variants: words that differ by one letter, grouped under the commoner form.

The words form a trie, kept as a table with one row for each node and the
letters that lead on from it.  A word that differs from another by one letter
follows the other's path up to a node where the two part, and from there, one
letter changed or left out, the rest of it.  Up to that node nothing has to be
searched: every word's own path is known.  From there, the words still under
way are joined with the trie letter by letter, and most end after one or two.

Near the root everything branches, so a path is only left in its second half.
For pairs that part earlier, the same is done with all words spelt backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import join_hot, read_table
from marquee.session import cut_lineage

#: What words are made of: Latin letters with and without accents.
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words still under way after so many letters are looked up whole.
LEVELS = 4


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters in ``text``, with A to Z in lower case; none for NULL."""
    run = F.col("run")
    plain = F.octet_length(run) == F.char_length(run)
    return (docs.select("doc_id", F.explode(F.split("text", NO_LETTERS)).alias("run")).where("run <> ''")
            .select("doc_id", F.when(plain, F.lower(run)).otherwise(F.translate(run, CAPITALS, SMALL)).alias("word")))


def _node(path: Column) -> Column:
    return F.xxhash64("backwards", path)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct ``word`` values that differ by one inserted, deleted or replaced letter.

    Each pair is returned once, with the count ``n`` of either as ``a_n`` and ``b_n``."""
    path = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    size, at = F.char_length("word"), F.col("at")
    half = F.when(F.col("backwards"), F.ceil(size / 2)).otherwise(F.floor(size / 2)).cast("int")
    both = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    places = both.select("*", F.explode(F.sequence(half, size)).alias("at")).withColumn("node", _node(F.left(path, at)))
    letter, after = F.substring(path, at + 1, F.lit(1)), F.substring(path, at + 2, F.lit(1))
    pairs = places.groupBy("node", after.alias("after")).agg(F.collect_set(letter).alias("letters"), F.count("*").alias("words"))
    # For each node the letters that lead on, and the same by the letter that follows them.
    trie = cut_lineage(pairs.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("letters"))).alias("letters"),
        F.map_from_entries(F.collect_list(F.struct("after", "letters"))).alias("before"), F.sum("words").alias("words")))

    # Where others part from a word: take a later letter of theirs instead of its next one, or leave that out.
    parting = join_hot(places, trie.where(F.size("letters") > 1), ["node"], "words", ["word"]).where(letter != "")
    others = F.filter(F.coalesce(F.try_element_at("before", after), F.array()), lambda c: c > letter)
    left_out = F.array_contains("letters", after) & (letter != after)
    starts = F.concat(others, F.when(left_out, F.array(F.lit(""))).otherwise(F.array()))
    states = parting.select("word", "n", "backwards", "at", F.explode(starts).alias("instead")).select(
        "word", "n", "backwards", F.concat(F.left(path, at), F.col("instead")).alias("done"), F.substring(path, at + 2, size).alias("rest"))

    ended, level = [], 0
    while True:
        states = cut_lineage(states)
        ended.append(states.where("rest = ''"))
        states = states.where("rest <> ''")
        if states.isEmpty():
            break
        level += 1
        taken = F.left("rest", F.lit(1)) if level < LEVELS else F.col("rest")
        states = states.select("word", "n", "backwards", F.concat("done", taken).alias("done"),
                               F.substring(F.col("rest"), F.char_length(taken) + 1, F.char_length("rest")).alias("rest"))
        # At the end of a word the next letter is empty, as it is in the trie.
        onward = states.withColumn("node", _node(F.col("done"))).join(trie.select("node", "letters"), "node")
        states = onward.where(F.array_contains("letters", F.left("rest", F.lit(1)))).drop("node", "letters")
    found = ended[0]
    for more in ended[1:]:
        found = found.union(more)
    other = F.when(F.col("backwards"), F.reverse("done")).otherwise(F.col("done"))
    pairs = found.select(F.col("word").alias("a"), F.col("n").alias("a_n"), other.alias("b")).distinct()
    return pairs.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that ``word, form`` lead to."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        # Each round doubles the steps taken, so chains end after a few.
        joined = cut_lineage(links.join(onward, "root", "left"))
        links = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            return links


def spelling_forms(words: DataFrame, shortest: int = 5, rarest: int = 3, commoner: int = 2) -> DataFrame:
    """The usual form of each distinct ``word`` in ``words``, which has one row for each occurrence.

    Words take part that have ``shortest`` letters and occur ``rarest`` times.
    ``n`` is how often, ``n_near`` how many others differ by one letter.
    ``form`` is the most frequent of these (ties: the smallest) if it occurs at
    least ``commoner`` times as often as the word, with its count ``form_n``, and
    ``root`` the last form that following them leads to, the word itself if it has
    none.  NULL words are left out; an empty table gives an empty one."""
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = cut_lineage(counted.where(F.col("n") >= rarest))
    pairs = near_words(counted)
    sides = pairs.select(F.explode(F.array(*(
        F.struct(F.col(word).alias("word"), F.struct((-F.col(f"{other}_n")).alias("n"), F.col(other).alias("word")).alias("near"))
        for word, other in ("ab", "ba")))).alias("side")).select("side.*")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.n") >= commoner * F.col("n")
    named = cut_lineage(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    return (named.join(_roots(named.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The usual form of every word of the documents."""
    return spelling_forms(words_in(read_table(spark, root, "documents")))
