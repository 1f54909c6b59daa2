"""Drop lines that recur across documents, such as notices, menus and pasted passages.

Lines are sorted into a tree of fixed depth: by number of words, then by leading
words, then by the words of one half.  Lines that meet at the end and differ in a
single word there share a template, in which that word varies.

* Words that hold digits always vary, so a notice with another date or amount is
  the same.  Lines with no letters outside such words, such as rows of figures,
  are the same only if they are equal.
* One more word may vary, for example a name, if lines of several documents
  differ only there (``TemplateTree``).  Leading words never vary.

A template found in several documents stays in the first and goes from the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import join_hot, read_table
from marquee.session import cut_lineage

VARIABLE = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
FORM = ["words", "h1", "h2"]
#: Up to so many lines are sent to every task; more are joined by shuffling.
SENT = 100_000


@dataclass(frozen=True)
class TemplateTree:
    """``min_words``: shorter lines are too common by chance and stay.  ``leading``: words at the start that never
    vary.  ``min_varying_words``: shorter lines have no varying word but those with digits.  ``min_documents``: a
    word may vary if the lines that differ only there were first seen in at least so many documents."""
    min_words: int = 3
    leading: int = 1
    min_varying_words: int = 6
    min_documents: int = 3


def _plain_lines(text: Column) -> Column:
    """The lines of a text with single blanks as the only white space."""
    for gap in "\t\v\f\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.split(F.when(text.contains("  "), F.regexp_replace(text, " {2,}+", " ")).otherwise(text), "\n")


def _form(line: Column) -> Column:
    """The words of a plain line, those with digits as ``*``."""
    line = F.trim(line)
    constant = F.regexp_replace(line, VARIABLE, "*")
    return F.when(line.rlike("[0-9]"), F.when(constant.rlike(r"\p{L}"), constant).otherwise(line)).otherwise(line)


def _words_up_to(form: str, count: Column) -> Column:
    """The first ``count`` words; the last ones if it is negative."""
    return F.call_function("substring_index", F.col(form), F.lit(" "), count.cast("int"))


def _placed_lines(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Each line's place in the tree: number of words, hashes of all words and of either half with the leading words."""
    # The outer form spares Spark a test for empty lists, which would split every text again.
    lines = rows.select("id", "hash", F.posexplode_outer(_plain_lines(F.col("text"))).alias("at", "line"))
    # Filters stop at a generator, so the form is worked out once.
    lines = lines.select("id", "hash", "at", F.explode(F.array(_form(F.col("line")))).alias("form"))
    lines = lines.withColumn("words", F.octet_length("form") - F.octet_length(F.replace("form", F.lit(" "), F.lit(""))) + 1)
    half = F.floor(F.col("words") / 2)
    long = F.col("words") >= tree.min_varying_words
    return lines.where(F.col("words") >= tree.min_words).select(
        "id", "hash", "at", "words", F.xxhash64("form").alias("h1"), F.xxhash64("form", F.lit(1)).alias("h2"),
        F.when(long, F.xxhash64(_words_up_to("form", half))).alias("left"),
        F.when(long, F.xxhash64(_words_up_to("form", F.lit(tree.leading)), _words_up_to("form", half - F.col("words"))))
        .alias("right"))


def _with_one_varying_word(rows: DataFrame, forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """For forms that share a template with one varying word: the first document with any of its lines."""
    branch = ["words", "side", "half"]
    halves = forms.where("left is not null").select(*FORM, "first", "first_at", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("left").alias("half")),
        F.struct(F.lit(1).alias("side"), F.col("right").alias("half")))))
    # Lines that differ in one word agree in the other half; all others are done with here.
    crowded = cut_lineage(halves.groupBy(*branch).agg(F.count("*").alias("n")).where(F.col("n") >= tree.min_documents))
    near = cut_lineage(join_hot(halves, crowded, branch, "n", ["h1"])
                       .groupBy(F.col("first").alias("id"))
                       .agg(F.collect_list(F.struct(*FORM, "side", "first", "first_at")).alias("near")))
    if (near.agg(F.sum(F.size("near"))).first()[0] or 0) <= SENT:
        near = F.broadcast(near)
    # Only the documents that were the first with such a line are split again.
    texts = (rows.select("id", "text").join(near, "id").select(_plain_lines(F.col("text")).alias("lines"), "near")
             .select("lines", F.inline_outer("near"))
             .select(*FORM, "side", "first", F.explode(F.array(_form(F.get("lines", F.col("first_at"))))).alias("form"))
             .where(F.xxhash64("form") == F.col("h1")).dropDuplicates([*FORM, "side"]))
    # A line's hash is made of its words' hashes, so that any one of them can be taken out again.
    hashes = F.transform(F.split("form", " "), lambda word, i: F.xxhash64(word, i))
    texts = texts.select(*FORM, "side", "first", hashes.alias("hashes"))
    texts = texts.withColumn("all", F.aggregate("hashes", F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h)))
    half = F.floor(F.col("words") / 2).cast("int")
    places = F.when(F.col("side") == 0, F.sequence(half, F.col("words") - 1)).when(
        half > tree.leading, F.sequence(F.lit(tree.leading), half - 1))
    leaf = ["words", "place", "rest"]
    open_lines = cut_lineage(
        texts.withColumn("place", F.explode(places))
        .select(*FORM, "first", "place", F.col("all").bitwiseXOR(F.get("hashes", F.col("place"))).alias("rest")))
    leaves = cut_lineage(
        open_lines.groupBy(*leaf).agg(F.count_distinct("first").alias("documents"), F.count("*").alias("n"),
                                      F.min("first").alias("earliest"))
        .where(F.col("documents") >= tree.min_documents).drop("documents"))
    return join_hot(open_lines, leaves, leaf, "n", ["h1"]).groupBy(*FORM).agg(F.min("earliest").alias("earliest"))


def drop_recurring_lines(docs: DataFrame, text: str = "text", tree: TemplateTree = TemplateTree()) -> DataFrame:
    """Take lines out of ``text`` whose template an earlier document has.

    Added: ``n_lines`` and ``n_dropped``.  ``doc_id`` gives the order of
    documents; NULL comes last, and rows with equal ids are one document.  Lines
    repeated within one document stay.  NULL texts stay NULL, a text whose lines
    all go becomes empty, other columns are kept."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), order.alias("id"),
                       F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    lines = cut_lineage(_placed_lines(rows, tree))
    forms = cut_lineage(lines.groupBy(*FORM).agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), F.min_by("at", "id").alias("first_at"),
        F.min("left").alias("left"), F.min("right").alias("right")))
    varying = _with_one_varying_word(rows, forms, tree)
    recurring = cut_lineage(
        forms.join(varying, FORM, "left").select(*FORM, "n", "last", F.least("first", "earliest").alias("first"))
        .where("first < last").drop("last"))
    later = (join_hot(lines.select("id", "hash", "at", *FORM), recurring, FORM, "n", ["id", "at"]).where("id > first")
             .groupBy("id", "hash").agg(F.collect_set("at").alias("drop")))
    # Texts are matched by id and hash; only line numbers travel.
    found = rows.drop("text").join(later, ["id", "hash"], "left").withColumn("lines", F.split(F.col("row")[text], "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    shorter = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    count = lambda c: F.when(F.col(c).isNull(), 0).otherwise(F.size(c))
    return found.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")),
        F.when(F.col("drop").isNull(), F.col("row")[text]).otherwise(shorter).alias(text),
        count("lines").alias("n_lines"), count("drop").alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that earlier documents have."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
