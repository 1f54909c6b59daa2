"""Repair of conversations: the cheapest edits that make user and assistant take turns.

Rows that are blank or repeated must go, and what is left must read as an
optional system turn followed by pairs of a user and an assistant turn.  Each
row can be kept, given another role or deleted, and empty turns can be added.

The cheapest repair is found as a lightest derivation.  "The first i rows are
dealt with and the last turn is a user's" is derived from a statement about fewer rows
and one about what becomes of row i.  Statements wait in an agenda and are
taken cheapest first, so each is final when taken, and the search ends with the first
that covers the whole conversation.  Long conversations are worked through in
blocks, keeping the best repair for each possible last turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import blanks_only, read_table
from marquee.session import cut_lineage, ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What keeping a row that breaks off adds to the cost.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: Who may follow whom, by the first letters of their roles; the conversation may end before it begins or after an assistant.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ENDS = ("", "a")
#: Rows searched at once.
BLOCK = 256
ROWS_AT_ONCE = 4096


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, role, text, fault, illegal`` of each row.

    ``place`` counts a conversation's rows from 1 by turn (NULL first), then role and
    text.  ``fault`` is ``blank`` (no word), ``duplicate`` (role and text of an
    earlier row), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``) or NULL.
    ``illegal`` tells that the role can't follow the one before.  NULL roles and texts count as one blank."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    body, initial = F.rtrim(blanks_only(F.col("text"))), F.left("role", F.lit(1))
    fault = (F.when(body == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.lag(initial).over(order), initial)
    return filled.withColumn("copy", copy).select(
        "conv_id", "turn", F.row_number().over(order).cast("long").alias("place"), "role", "text", fault.alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def fates(role: str, fault: str | None) -> Iterator[tuple[int, str, str]]:
    """Cost, edit and new role of all that can become of a row."""
    yield COSTS[DELETE], DELETE, ""
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        yield COSTS[KEEP] + extra, KEEP, role
        for new in ROLES:
            yield COSTS[REROLE] + extra, REROLE, new


def lightest_repairs(rows: list[tuple[str, str | None]], starts: dict[str, tuple[int, str]], ends_here: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of the lightest repair of ``rows`` for each possible last role.

    ``rows`` are first letters of roles with faults; ``starts`` gives cost and edits
    so far for each role that may come before.  Where the conversation ends with these
    rows, only the one lightest complete repair is returned."""
    agenda: list[tuple] = [(cost, edits, "said", 0, last, "") for last, (cost, edits) in starts.items()]
    agenda += [(cost, "", "fate", i, new, edit) for i, row in enumerate(rows) for cost, edit, new in fates(*row)]
    agenda += [(COSTS[INSERT], "", "fate", -1, new, INSERT) for new in ROLES]
    agenda.sort()
    final, said, known, found = set(), defaultdict(list), defaultdict(list), {}
    while agenda:
        cost, edits, kind, at, role, edit = statement = heappop(agenda)
        if statement[2:] in final:
            continue
        final.add(statement[2:])
        if kind == "said":
            if at == len(rows) and (role in ENDS or not ends_here):
                found[role] = cost, edits
                if ends_here:
                    break
            said[at].append(statement)
            # An added turn at the end of a block is left to the next one.
            added = known[-1] if at < len(rows) or ends_here else []
            pairs = [(statement, fate) for fate in known[at] + added]
        else:
            known[at].append(statement)
            places = range(len(rows) + ends_here) if at < 0 else [at]
            pairs = [(before, statement) for place in places for before in said[place]]
        for before, fate in pairs:
            new = fate[4] if fate[5] != DELETE else before[4]
            if fate[5] == DELETE or (before[4], new) in FOLLOWS:
                heappush(agenda, (before[0] + fate[0], before[1] + fate[5], "said", before[3] + (fate[5] != INSERT), new, ""))
    return found


def lightest_repair(rows: Iterator[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the lightest repair of a whole conversation, read once; ties go to the first edits in the alphabet."""
    starts, chains = {"": (0, "0")}, {"": ()}
    block = list(islice(rows, BLOCK))
    while True:
        following = list(islice(rows, BLOCK))
        found = lightest_repairs(block, starts, not following)
        # Edits so far are only compared from here on, so their rank stands for them.
        names = {edits[0]: role for role, (_, edits) in starts.items()}
        chains = {role: (chains[names[edits[0]]], edits[1:]) for role, (_, edits) in found.items()}
        if not following:
            break
        ranked = sorted(found, key=lambda role: found[role][1])
        starts = {role: (found[role][0], str(rank)) for rank, role in enumerate(ranked)}
        block = following
    (role, (cost, _)), = found.items()
    parts, chain = [], chains[role]
    while chain:
        chain, edits = chain
        parts.append(edits)
    return cost, "".join(reversed(parts))


def _by_conversation(rows: DataFrame, schema: str, repair: Callable[[object, Iterator[tuple]], Iterator[tuple]], *, dealt: bool = False) -> DataFrame:
    """Run ``repair`` on each conversation's rows, in order of ``place`` and without holding them all."""
    ship_package(rows.sparkSession)
    kind = rows.schema["conv_id"].dataType.simpleString()
    placed = rows if dealt else rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    types = placed.sparkSession.createDataFrame([], f"conv_id {kind}, {schema}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(types)
        read = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        made = ((conv_id, *out) for conv_id, group in groupby(read, itemgetter(0)) for out in repair(conv_id, group))
        while part := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return placed.mapInArrow(run, types)


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``audit`` of the lightest repair, from the result of :func:`number_turns`.

    ``audit`` has one letter for each edit in order: K for a row kept, R for a new role, D for
    a row deleted, I for a turn added."""
    def plan(_: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        yield lightest_repair((initial, fault) for _, _, initial, fault in rows)

    rows = numbered.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    return _by_conversation(rows, "cost long, audit string", plan)


def apply_repairs(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, with rows of a conversation together and in order."""
    def apply(_: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        edits, last, place = iter(next(rows)[4]), "", 0
        for edit in edits:
            role, text = next(rows)[2:4] if edit != INSERT else ("", "")
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if last == "u" else "u"]
            last, place = role[:1], place + 1
            yield place, role, text

    rows = numbered.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit"))
    first = plans.select("conv_id", F.lit(0).cast("long"), F.lit(""), F.lit(""), "audit")
    return _by_conversation(rows.union(first), "place long, role string, text string", apply)


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for the result of :func:`apply_repairs` as it comes."""
    def digest(_: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        total = sha256()
        for _, place, role, text in rows:
            total.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        yield total.hexdigest(),

    return _by_conversation(repaired, "repaired_sha256 string", digest, dealt=True)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and lightest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``illegal`` roles that can't follow the one before.  Rows without a
    ``conv_id`` form one conversation; an empty table gives an empty one."""
    numbered = cut_lineage(number_turns(turns))
    plans = cut_lineage(plan_repairs(numbered))
    count = {fault: F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")}
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = numbered.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *count.values(),
                                             F.count_if("illegal").alias("illegal"))
    hashed = digests(apply_repairs(numbered, plans))
    same = [F.col("f.conv_id").eqNullSafe(F.col(f"{other}.conv_id")) for other in "ph"]
    return faults.alias("f").join(plans.alias("p"), same[0]).join(hashed.alias("h"), same[1], "left").select(
        "f.*", "cost", "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def conversation_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Faults and lightest repair of every conversation."""
    return repair_report(read_table(spark, root, "conversations"))
