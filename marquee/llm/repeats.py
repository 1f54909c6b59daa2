"""Remove passages that an earlier document already has, to the byte.

All passages of at least ``SHORTEST`` bytes that occur in several documents are
found with suffix arrays.  One suffix array of a large corpus fits nowhere, so
suffixes are dealt out by content: each window of ``SHORTEST`` bytes is keyed by
the smallest hash among the ``SEED`` byte strings inside it.  Equal windows have
equal keys, and neighbouring windows mostly share theirs, so a text falls into
short stretches with one key each.

1. Each chunk of documents reports its keys once; keys found in one document
   only are dropped, which is most of the corpus.
2. The stretches of the other keys meet by key, each once per chunk.  Their
   suffix array is scanned for groups of equal passages with all occurrences.
3. The findings return to the chunks, which cut their documents.

Only the text's own chunk ever holds the text; hot passages travel once per
chunk, however many copies it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table
from marquee.session import cut_lineage, ship_package

SHORTEST = 50
SEED = 24
#: Bytes of text in a chunk, on average.
CHUNK = 4 << 20
#: Longest common prefix that is told apart: a stretch of windows that share a seed is no longer.
LONGEST = 2 * SHORTEST - SEED
#: Stands for a NULL id.
NO_ID = (1 << 63) - 1
_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(50).integers(0, 1 << 63, 256, np.int64).astype(np.uint64)
_BLOCK = 1 << 15


def _window_keys(data: np.ndarray) -> np.ndarray:
    """The key of each window of ``SHORTEST`` bytes."""
    sums, size, done, seed = _BYTES[data], 1, 0, None
    while size <= SEED:
        if SEED & size:
            part = sums[done:]
            seed = part if seed is None else seed[:len(part)] * np.uint64(pow(_ODD, size, 1 << 64)) + part
            done += size
        sums = sums[:-size] * np.uint64(pow(_ODD, size, 1 << 64)) + sums[size:]
        size *= 2
    least = seed[:len(data) - SEED + 1] * np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(32)
    width, size = SHORTEST - SEED + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:len(least) - (width - size)], least[width - size:])


class Stretches:
    """The runs of window starts with one key in some texts: ``first, last, text, key``."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        long = np.flatnonzero(sizes >= SHORTEST)
        places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at in range(0, len(self.data) - SHORTEST + 1, _BLOCK):
            found = _window_keys(self.data[at:at + _BLOCK + SHORTEST - 1])
            new = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            places.append(new + at)
            keys.append(found[new])
        place, key = np.concatenate(places), np.concatenate(keys)
        # A text's first window starts a stretch, and its last one ends one.
        borders = np.unique(np.concatenate([place, self.starts[long], self.ends[long] - SHORTEST + 1]))
        self.first, self.last = borders, np.append(borders[1:], len(self.data)) - 1
        self.key = key[np.searchsorted(place, borders, "right") - 1] if len(place) else np.zeros(len(borders), np.uint64)
        self.text = np.searchsorted(self.ends, borders, "right")
        inside = self.text < len(texts)
        inside[inside] = self.last[inside] + SHORTEST <= self.ends[self.text[inside]]
        self._keep(inside)

    def _keep(self, rows: np.ndarray) -> None:
        self.first, self.last, self.text, self.key = (x[rows] for x in (self.first, self.last, self.text, self.key))

    def only(self, shared: np.ndarray, parts: int) -> None:
        self._keep(np.isin(_short(self.key, parts), shared))


def _short(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part number and 32 more bits of each key; rare mix-ups only cost work."""
    return (keys % np.uint64(parts)) << np.uint64(32) | (keys // np.uint64(parts)) & np.uint64(0xFFFFFFFF)


def _distinct(found: Stretches, order: np.ndarray, groups: int) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Per group: distinct stretches, the first document with each, and the stretches' rows and numbers."""
    group = (found.key >> np.uint64(20)) % np.uint64(groups)
    rows = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[rows], prepend=groups + 1))
    raw = found.data.tobytes()
    for at in np.split(rows, cuts[1:]) if len(rows) else []:
        numbers: dict[bytes, int] = {}
        which = np.fromiter((numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(
            found.first[at].tolist(), (found.last[at] + SHORTEST).tolist())), np.int64, len(at))
        earliest = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, order[found.text[at]])
        yield int(group[at[0]]), list(numbers), earliest, np.stack([at, which])


def maximal_repeats(stretches: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of equal passages of at least ``SHORTEST`` bytes, as ``length, stretches, offsets``.

    The suffixes that start at the stretches' windows are sorted and their
    common prefixes scanned with a stack, which closes one interval per repeated
    passage.  An interval is left out if the same byte precedes all its
    occurrences: the passage one byte longer is found as well."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    windows = sizes - SHORTEST + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    data = np.frombuffer(b"".join(stretches) + bytes(LONGEST), np.uint8)
    place = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
    room = np.minimum(sizes[owner] - offset, LONGEST)
    # A suffix that ends comes before all that go on from there: zeros follow it, and shorter ones go first.
    by_room = np.argsort(room, kind="stable")
    place, owner, offset, room = place[by_room], owner[by_room], offset[by_room], room[by_room]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, LONGEST)[place] * (np.arange(LONGEST) < room[:, None])
    order = np.argsort(prefixes.view(f"V{LONGEST}").ravel(), kind="stable")
    prefixes, owner, offset, room = prefixes[order], owner[order], offset[order], room[order]
    differ = prefixes[1:] != prefixes[:-1]
    common = np.where(differ.any(1), differ.argmax(1), LONGEST)
    common = np.minimum(common, np.minimum(room[1:], room[:-1]))
    before = np.where(offset > 0, data[np.maximum(place[order] - 1, 0)].astype(np.int64), -1 - np.arange(len(offset)))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])

    repeated = np.flatnonzero(common >= SHORTEST)
    stack: list[tuple[int, int]] = []
    previous = -2
    for i, shared in zip([*repeated.tolist(), len(common) + 1], [*common[repeated].tolist(), 0]):
        closing = 0 if i != previous + 1 else shared
        left, end = i, previous + 1
        while stack and stack[-1][0] > closing:
            length, left = stack.pop()
            if length == LONGEST or changes[end] != changes[left]:
                yield length, owner[left:end + 1], offset[left:end + 1]
        if closing == 0:
            left = i
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, left))
        previous = i


def _earlier(stretches: list[bytes], first: np.ndarray) -> np.ndarray:
    """Passages that each stretch's first document shares with an earlier one: rows of stretch, start, end."""
    found, waiting = [np.zeros((0, 3), np.int64)], 0
    for length, owner, offset in maximal_repeats(stretches):
        documents = first[owner]
        later = documents > documents.min()
        if later.any():
            found.append(np.stack([owner[later], offset[later], offset[later] + length], 1))
            waiting += len(found[-1])
            if waiting > 500_000 + 4 * len(found[0]):
                # Nested groups of a hot passage overlap almost entirely.
                found, waiting = [_joined(np.concatenate(found))], 0
    return _joined(np.concatenate(found))


def _joined(cuts: np.ndarray) -> np.ndarray:
    """Overlapping and touching cuts of a stretch as one, in order."""
    if not len(cuts):
        return cuts
    span = int(cuts[:, 2].max()) + 2
    start, end = cuts[:, 0] * span + cuts[:, 1], cuts[:, 0] * span + cuts[:, 2]
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    last = end[np.append(new[1:], len(end)) - 1]
    return np.stack([start[new] // span, start[new] % span, last - start[new] // span * span], 1)


def remove_repeats(docs: DataFrame, keep: bool = True) -> DataFrame:
    """Cut every passage that also occurs in a document with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``.  Returned: ``doc_id, n_bytes,
    n_removed, n_spans`` (separate cuts), ``kept_sha256`` and, if ``keep``, ``kept``
    (the bytes that remain).  A byte goes if any ``SHORTEST`` bytes around it start in an
    earlier document as well.  NULL texts are empty; NULL ids come last; rows with
    equal ids don't count as earlier than each other."""
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK + 1
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = (docs.select(order.alias("order"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
             .withColumn("chunk", F.pmod(F.xxhash64("order", "text"), F.lit(chunks)).cast("long"))
             .repartition(int(min(chunks, 100_000)), "chunk").persist(StorageLevel.MEMORY_AND_DISK))
    parts, groups = chunks // 8 + 1, 4 * chunks

    def keys(chunk: pd.DataFrame) -> pd.DataFrame:
        found = Stretches(chunk["text"].tolist())
        pairs = np.stack([_short(found.key, parts), chunk["order"].to_numpy()[found.text].astype(np.uint64)], 1)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        new = np.diff(pairs[:, 0], prepend=~pairs[:1, 0]) != 0
        first, upto = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(pairs)) - 1
        several = pairs[first, 1] != pairs[upto, 1] if len(pairs) else np.zeros(0, bool)
        every = pairs[first, 0]
        cuts = np.flatnonzero(np.diff(every >> np.uint64(32), prepend=np.uint64(parts + 1)))
        rows = zip(np.split(every, cuts[1:]), np.split(several, cuts[1:])) if len(every) else []
        return pd.DataFrame([(int(k[0] >> np.uint64(32)), int(chunk["chunk"].iloc[0]), k.astype(np.uint32).tobytes(),
                              np.packbits(s).tobytes()) for k, s in rows], columns=["part", "chunk", "keys", "several"])

    def shared(part: pd.DataFrame) -> pd.DataFrame:
        lists = [np.frombuffer(k, np.uint32) for k in part["keys"]]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)).astype(bool) for s, k in zip(part["several"], lists)]
        every = np.sort(np.concatenate(lists))
        common = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *(k[s] for k, s in zip(lists, several))]))
        return pd.DataFrame({"chunk": part["chunk"], "part": part["part"], "first": [
            k[np.isin(k, common, assume_unique=True)].tobytes() for k in lists], "cuts": b""})

    def known(notes: pd.DataFrame) -> np.ndarray:
        lists = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(p << 32) for k, p in zip(notes["first"], notes["part"])]
        return np.concatenate(lists) if lists else np.zeros(0, np.uint64)

    def send(chunk: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(chunk):
            found = Stretches(chunk["text"].tolist())
            found.only(known(notes), parts)
            for group, each, first, _ in _distinct(found, chunk["order"].to_numpy(), groups):
                rows.append((group, int(chunk["chunk"].iloc[0]), b"".join(each),
                             np.fromiter(map(len, each), np.uint32, len(each)).tobytes(), first.tobytes()))
        return pd.DataFrame(rows, columns=["group", "chunk", "data", "sizes", "first"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        numbers: dict[bytes, int] = {}
        which, firsts = [], [np.frombuffer(f, np.int64) for f in group["first"]]
        for data, sizes in zip(group["data"], group["sizes"]):
            ends = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist()
            which.append(np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip([0, *ends], ends)], np.int64))
        first = np.full(len(numbers), np.iinfo(np.int64).max)
        for w, f in zip(which, firsts):
            np.minimum.at(first, w, f)
        cuts = _earlier(list(numbers), first)
        out = []
        for w, f in zip(which, firsts):
            # Only the chunk with a stretch's first document needs the cuts inside it.
            own = np.full(len(numbers), -1)
            mine = f == first[w]
            own[w[mine]] = np.flatnonzero(mine)
            rows = cuts[own[cuts[:, 0]] >= 0]
            out.append((first[w].tobytes(), np.column_stack([own[rows[:, 0]], rows[:, 1:]]).astype(np.int32).tobytes()))
        return pd.DataFrame({"chunk": group["chunk"], "part": -1 - group["group"],
                             "first": [o[0] for o in out], "cuts": [o[1] for o in out]})

    def cut(chunk: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        found = Stretches(chunk["text"].tolist())
        order = chunk["order"].to_numpy()
        found.only(known(notes[notes["part"] >= 0]), parts)
        edges = np.zeros(len(found.data) + 1, np.int32)
        answers = {-1 - p: (np.frombuffer(f, np.int64), np.frombuffer(c, np.int32).reshape(-1, 3))
                   for p, f, c in zip(notes["part"], notes["first"], notes["cuts"]) if p < 0}
        for group, _, _, (at, which) in _distinct(found, order, groups):
            first, cuts = answers[group]
            later = order[found.text[at]] > first[which]
            np.add.at(edges, found.first[at[later]], 1)
            np.add.at(edges, found.last[at[later]] + SHORTEST, -1)
            at, which = at[~later], which[~later]
            cuts = cuts[np.argsort(cuts[:, 0], kind="stable")]
            low, high = np.searchsorted(cuts[:, 0], which), np.searchsorted(cuts[:, 0], which, "right")
            n = high - low
            rows = cuts[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            np.add.at(edges, np.repeat(found.first[at], n) + rows[:, 1], 1)
            np.add.at(edges, np.repeat(found.first[at], n) + rows[:, 2], -1)
        gone = np.cumsum(edges[:-1]) > 0
        out = []
        for a, b in zip(found.starts.tolist(), found.ends.tolist()):
            lost = gone[a:b]
            rest = found.data[a:b][~lost].tobytes()
            out.append((b - a, b - a - len(rest), int(np.count_nonzero(np.diff(lost.astype(np.int8), prepend=0) == 1)),
                        hashlib.sha256(rest).hexdigest(), rest if keep else None))
        done = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        done.insert(0, "doc_id", pd.Series(order, dtype="Int64").mask(order == NO_ID))
        return done

    note = "chunk long, part long, first binary, cuts binary"
    try:
        common = cut_lineage(texts.groupBy("chunk").applyInPandas(keys, "part long, chunk long, keys binary, several binary")
                             .groupBy("part").applyInPandas(shared, note))
        answers = (texts.groupBy("chunk").cogroup(common.groupBy("chunk"))
                   .applyInPandas(send, "group long, chunk long, data binary, sizes binary, first binary")
                   .groupBy("group").applyInPandas(compare, note))
        done = texts.groupBy("chunk").cogroup(common.union(answers).groupBy("chunk")).applyInPandas(
            cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        return cut_lineage(done if keep else done.drop("kept"))
    finally:
        texts.unpersist()


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to earlier ones, and a digest of what it keeps."""
    return remove_repeats(read_table(spark, root, "documents"), keep=False)
