"""Mix sources to target weights with an evenly interleaved schedule.

The mix has 2**m equally long slots.  Slot i has the van der Corput point of i
(its binary digits mirrored), which falls into the share of one source; points
of any stretch of slots are evenly spread, so every stretch of the mix has the
sources in nearly their target shares.  A slot on the border of shares is divided
between their sources, however small.  A source's n-th slot takes the n-th block
of its shuffled words, starting over when all are used, until its target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import hashed_rows, read_table, running_start, words_of
from marquee.session import cut_lineage

#: A slot holds at most this many words.
SLOT_WORDS = 256
#: No source is used more often than this.
MOST_PASSES = 3
#: Slots made by one row when the schedule is spread out.
SPREAD = 65536

SOURCE = ["_none", "_source"]


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source; ``sizes`` has one row per source with ``_none, _source, source_size``.

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, ...  They share all
    words by weight, but a target stops at three times its source's size and the
    others share the excess.  That is the smaller of ``level * weight`` and the
    limit, for the one level at which the targets add up."""
    everything = Window.partitionBy()
    df = (sizes.withColumn("_weight", F.pmod(F.row_number().over(Window.orderBy(*SOURCE)) - 1, F.lit(3)) + 1)
          .withColumn("_limit", MOST_PASSES * F.col("source_size")))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), *SOURCE)
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("_total", F.sum("source_size").over(everything)).withColumn(
        "_full", F.col("_limit") * weights < (F.col("_total") - before) * F.col("_weight"))
    used = F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0)).over(everything)
    free = F.sum(F.when(F.col("_full"), 0).otherwise(F.col("_weight"))).over(everything)
    return df.withColumn("target", F.when(F.col("_full"), F.col("_limit").cast("double"))
                         .otherwise((F.col("_total") - used) * F.col("_weight") / free)).drop("_full", "_limit", "_weight")


def _mirrored(i: Column, bits: int) -> Column:
    """The lowest ``bits`` binary digits of ``i`` in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(i), bits, "0")), 2, 10).cast("long") if bits else F.lit(0).cast("long")


def schedule(targets: DataFrame, bits: int) -> DataFrame:
    """The 2**bits slots: ``slot``, source and ``turn``, the slot's number within its source.

    A slot that several sources share has a row for each."""
    upto = F.sum("target").over(Window.orderBy(*SOURCE).rowsBetween(Window.unboundedPreceding, 0))
    place = lambda words: F.least(words / F.col("_total"), F.lit(1.0)) * (1 << bits)
    slots = (targets.withColumn("_upto", upto)
             .select(*SOURCE, F.floor(place(F.col("_upto") - F.col("target")) + 1e-6).alias("_from"),
                     F.ceil(place(F.col("_upto")) - 1e-6).alias("_to"))
             .where("_from < _to")
             .select(*SOURCE, "_to", F.explode(F.sequence("_from", F.col("_to") - 1, F.lit(SPREAD).cast("long"))).alias("_at")))
    slots = (slots.repartition(*SOURCE, "_at")
             .select(*SOURCE, F.explode(F.sequence("_at", F.least(F.col("_at") + SPREAD, F.col("_to")) - 1)).alias("_point"))
             .select(*SOURCE, _mirrored(F.col("_point"), bits).alias("slot"))
             .withColumn("_one", F.lit(1)).withColumn("_spread", F.shiftleft("slot", 64 - bits) if bits else F.lit(0).cast("long")))
    return running_start(slots, SOURCE, "_spread", "_one", "turn").drop("_one", "_spread")


def mix(docs: DataFrame) -> DataFrame:
    """How much of each text the mix takes.

    ``docs`` needs ``doc_id, text, source``.  Returned per row: ``doc_id, size``
    (words), ``source_size``, ``target`` (words wanted from its source), ``taken``
    (words taken, repeats counted), ``places`` (the slot in which each
    pass over the text begins, for passes that take some of it) and ``row_hash`` (of all columns).  NULL
    sources are a source of their own; NULL and empty texts have size 0 and are
    not taken; repeated rows count as often as they occur."""
    rows = cut_lineage(docs.select(
        "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("size"),
        F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"),
        F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)).alias("row_hash")))
    sizes = rows.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes))
    total = (targets.agg(F.max("_total")).first() or [0])[0] or 0
    bits = max(0, (-(-total // SLOT_WORDS) - 1).bit_length())
    slot_words = max(total / (1 << bits), 1e-9)

    placed = running_start(rows, SOURCE, "row_hash", "size", "_start").join(
        targets.drop("_total"), SOURCE)
    placed = cut_lineage(placed)
    # The source's words run on for as many passes as its target needs; a text meets the slots its words fall into.
    passes = F.least(F.ceil(F.col("target") / F.col("source_size")).cast("int") + 1, F.lit(MOST_PASSES))
    spans = (placed.where("size > 0")
             .withColumn("_pass", F.explode(F.sequence(F.lit(0), passes - 1)))
             .withColumn("_first", F.col("_pass") * F.col("source_size") + F.col("_start"))
             .withColumn("_end", F.col("_first") + F.col("size"))
             .withColumn("turn", F.explode(F.sequence(
                 F.floor(F.col("_first") / slot_words), F.floor((F.col("_end") - 1) / slot_words)))))
    edge = lambda turn: F.round(turn * slot_words).cast("long")
    # Both sides grow with the corpus, so neither may be sent to every task.
    taken = (spans.join(schedule(targets, bits).hint("shuffle_merge"), [*SOURCE, "turn"])
             .withColumn("_words", F.least("_end", edge(F.col("turn") + 1), F.round("target").cast("long")) - F.greatest("_first", edge(F.col("turn"))))
             .where("_words > 0").groupBy(*SOURCE, "_start").agg(F.sum("_words").alias("_taken"), F.array_compact(F.array(*(
                 F.min(F.when(F.col("_pass") == n, F.col("slot"))) for n in range(MOST_PASSES)))).alias("places")))
    return (placed.join(taken, [*SOURCE, "_start"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
                    "row_hash", "places"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The texts of the mix in its order, each as often as it is taken, rounded to whole texts."""
    share = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    uses = (mix(docs).select("row_hash", F.explode(F.slice("places", F.lit(1), share)).alias("_place")))
    placed = hashed_rows(docs).dropDuplicates(["row_hash"]).join(uses, "row_hash")
    return placed.repartitionByRange("_place").sortWithinPartitions("_place", "row_hash").select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document the mix of all sources takes."""
    return mix(read_table(spark, root, "documents").select("doc_id", "text", "source")).drop("row_hash", "places")
