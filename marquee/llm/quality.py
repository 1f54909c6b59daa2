"""Quality rules: does a text's mix of characters and common words look like a language?

Two histograms of a text are compared with language references by
Jensen-Shannon distance (base 2, so between 0 and 1): the shares of its
character classes, and the shares of each language's most common words.  A
text whose characters are far from prose, or whose words are far from every
language, is rejected.  Texts labelled with a language that has no reference,
and texts mostly in letters without case, aren't judged by their words.  Short texts have unreliable histograms, so each
comparison applies from a minimum length on.  A few counting rules come first.

Everything is a column expression over one row: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import blanks_only, read_table, words_of

#: Typical shares of letters (but capitals), capitals, digits, white space, sentence marks and the rest in prose.
PROSE_CHARACTERS = {"lower": 0.80, "upper": 0.02, "digit": 0.005, "space": 0.15, "mark": 0.02, "other": 0.005}
#: The same for languages written without blanks between words.
UNSPACED_CHARACTERS = {"lower": 0.915, "upper": 0.005, "digit": 0.01, "space": 0.01, "mark": 0.055, "other": 0.005}

#: Approximate shares of the most common words in running text, by language.
COMMON_WORDS = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.028, "to": 0.026, "a": 0.022, "in": 0.02, "is": 0.011, "that": 0.011},
    "de": {"der": 0.035, "die": 0.034, "und": 0.028, "in": 0.019, "den": 0.014, "von": 0.011, "zu": 0.011, "das": 0.01},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.024, "les": 0.02, "des": 0.018, "en": 0.014, "un": 0.012},
    "es": {"de": 0.06, "la": 0.038, "que": 0.03, "el": 0.028, "en": 0.026, "y": 0.026, "a": 0.02, "los": 0.016},
}

#: The same for languages that are looked at only when a text is far from those above.  The shares of a language must
#: add up to 0.16 or more: with less, a text without any of its words would count as near.
MORE_COMMON_WORDS = {
    "it": {"di": 0.035, "e": 0.027, "che": 0.02, "la": 0.02, "il": 0.019, "in": 0.016, "a": 0.015, "un": 0.012, "per": 0.011},
    "nl": {"de": 0.053, "van": 0.03, "het": 0.026, "een": 0.024, "en": 0.024, "in": 0.021, "is": 0.012, "dat": 0.011},
    "pl": {"w": 0.031, "i": 0.026, "na": 0.017, "z": 0.017, "się": 0.016, "nie": 0.014, "do": 0.012, "to": 0.01,
           "że": 0.01, "jest": 0.009, "o": 0.007},
    "pt": {"de": 0.045, "a": 0.034, "o": 0.03, "que": 0.027, "e": 0.027, "do": 0.019, "da": 0.018, "em": 0.013},
    "ru": {"и": 0.036, "в": 0.032, "не": 0.017, "на": 0.016, "что": 0.012, "с": 0.012, "он": 0.008, "как": 0.008,
           "а": 0.008, "это": 0.007, "по": 0.007, "к": 0.006},
    "sv": {"och": 0.031, "i": 0.027, "att": 0.022, "det": 0.016, "som": 0.016, "en": 0.016, "på": 0.014, "av": 0.013,
           "är": 0.013},
}

#: Words in a run that counts as repeated.
RUN = 8

ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance",
         "word_distance", "base_failed", "kept")


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.18
    min_characters: int = 400
    max_word_distance: float = 0.28
    min_words_for_language: int = 100


def js_distance(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance of two distributions over the same classes; ``shares`` add up to 1."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    total = F.lit(0.0)
    for p, q in zip(shares, reference, strict=True):
        total = total + part(p, F.lit(q)) + part(F.lit(q), p)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _joined(hashes: str, step: int) -> Column:
    """Hash each element together with the one ``step`` places on."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + step, n), lambda x, y: F.xxhash64(x, y))


def _with_counts(df: DataFrame, body: Column) -> DataFrame:
    """Word, line and repetition counts."""
    df = df.withColumn("_words", words_of(body))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_lines": lines,
        "_pairs": _joined("_words", 1)})
    df = df.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_fours": _joined("_pairs", 2)})
    # Runs of eight words: words are hashed in pairs, pairs in fours, fours in eights.
    df = df.withColumn("_runs", _joined("_fours", 4))
    placed = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    same = lambda x, j: F.coalesce(F.get(F.col("_placed"), j)["h"] == x["h"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
    df = df.withColumn("_again", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.transform("_again", lambda at, i: F.least(
        F.coalesce(F.get(F.col("_again"), i + 1) - at, F.lit(RUN)), F.lit(RUN)))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))


def _with_character_distance(df: DataFrame, body: Column) -> DataFrame:
    """Small letters and blanks are most of a text; the rest is short and quick to sort into classes."""
    df = df.withColumns({"_chars": F.length(body), "_rest": F.translate(body, "abcdefghijklmnopqrstuvwxyz ", "")})
    count = lambda others: F.length(F.regexp_replace("_rest", others, ""))
    df = df.withColumns({
        "n_symbols": count(r"[^#*$%&|<>]+").cast("long"), "_accented": count(r"[^\p{Ll}]+"),
        # Letters without case and the signs that belong to them, as in Arabic, Hindi or Chinese.
        "_caseless": count(r"[^\p{Lo}\p{Lm}\p{M}]+"),
        "_upper": count(r"[^\p{Lu}]+"), "_digit": count(r"[^0-9]+"), "_mark": count(r"[^.,;:!?'\"()\-،؛؟۔।。、，！？；：「」『』（）・]+"),
        "_gap": count(r"[^\t-\r]+"), "_space": F.col("_chars") - F.col("word_chars")})
    df = df.withColumn("_lower", F.col("_chars") - F.length("_rest") - F.col("_space") + F.col("_gap") + F.col("_accented") + F.col("_caseless"))
    df = df.withColumn("_other", F.col("_chars") - sum(
        (F.col(f"_{name}") for name in ("upper", "digit", "mark", "space")), F.col("_lower")))
    size = F.greatest(F.col("_chars"), F.lit(1))
    shares = F.array(*(F.col(f"_{name}") / size for name in PROSE_CHARACTERS))
    df = df.withColumn("_shares", shares)
    return df.withColumn("character_distance", F.least(*(
        js_distance([F.col("_shares")[i] for i in range(len(reference))], list(reference.values()))
        for reference in (PROSE_CHARACTERS, UNSPACED_CHARACTERS))))


def _with_nearest(df: DataFrame, out: str, languages: dict[str, dict[str, float]], where: Column) -> DataFrame:
    """Distance to the nearest of some languages; NULL, and no work, for other rows than ``where``."""
    listed = sorted({w for words in languages.values() for w in words})
    seen = f"{out}_seen"
    df = df.withColumn(seen, F.when(where, F.array(*(
        (F.octet_length("_blanks") - F.octet_length(F.replace("_blanks", F.lit(f" {w} "), F.lit(""))))
        / (len(w.encode()) + 2) / F.greatest(F.col("n_words"), F.lit(1)) for w in listed))))
    distances = []
    for words in languages.values():
        shares = [F.col(seen)[listed.index(w)] for w in words]
        rest = F.greatest(1 - sum(shares[1:], shares[0]), F.lit(0.0))
        distances.append(js_distance([*shares, rest], [*words.values(), 1 - sum(words.values())]))
    return df.withColumn(out, F.when(F.col(seen).isNotNull(), F.least(*distances)))


def _with_word_distance(df: DataFrame, body: Column, near: float) -> DataFrame:
    """Distance to the nearest language; a common word right after itself counts once.

    Further languages are looked at only for texts that aren't ``near`` one of the first."""
    df = df.withColumn("_blanks", F.concat(F.lit(" "), blanks_only(body), F.lit(" ")))
    df = _with_nearest(df, "_first", COMMON_WORDS, F.lit(True))
    df = _with_nearest(df, "_further", MORE_COMMON_WORDS, F.col("_first") > near)
    return df.withColumn("word_distance", F.least("_first", "_further"))


def score_quality(docs: DataFrame, text: str = "text", limits: QualityLimits = QualityLimits(),
                  lang: str = "lang") -> DataFrame:
    """Add the counts, both distances and the verdict ``kept`` to each row.

    Added: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    character_distance, word_distance, base_failed, kept``; input columns with
    these names are replaced.  ``lang`` names the column of language codes, if
    there is one; texts without a code are compared with all languages.  NULL
    and empty texts have no words and are rejected.  Rows are judged one by one, so repeated rows get equal verdicts
    and an empty table gives an empty result."""
    df = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    body = F.coalesce(F.col("_row")[text], F.lit(""))
    df = _with_word_distance(_with_character_distance(_with_counts(df, body), body), body,
                             limits.max_word_distance)
    df = df.withColumn("base_failed", (F.col("n_words") < limits.min_words)
                       | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    odd_characters = (F.col("_chars") >= limits.min_characters) & (
        F.col("character_distance") > limits.max_character_distance)
    odd_words = (F.col("n_words") >= limits.min_words_for_language) & (
        F.col("word_distance") > limits.max_word_distance) & (2 * F.col("_caseless") < F.col("_chars"))
    if lang in docs.columns:
        code = F.lower(F.regexp_extract(F.col("_row")[lang], "^[A-Za-z]*", 0))
        odd_words = odd_words & F.coalesce(code.isin("", *COMMON_WORDS, *MORE_COMMON_WORDS), F.lit(True))
    df = df.withColumn("kept", ~F.col("base_failed") & ~odd_characters & ~odd_words)
    # A filter on the result would be pushed below each step and repeat its work; it stops at the generator.
    df = df.select("_row", F.inline(F.array(F.struct(*ADDED))))
    return df.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c not in ADDED), *ADDED)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return score_quality(read_table(spark, root, "documents").select("doc_id", "text", "lang")).drop("text", "lang")
