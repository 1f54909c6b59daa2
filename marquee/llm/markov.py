"""Score texts with a hidden Markov language model.

Latent states emit the most frequent words directly and all others through one
shared class, inside which a word has its smoothed share of the corpus.  Every
text therefore gets a true probability, known words or not.  Baum-Welch adds up
expected counts over all partitions; a scaled forward pass gives the exact
likelihood of a whole text.

Words are compared by 64-bit hash.  Counts of the ``HEAD`` most frequent words
are sent to every task; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table
from marquee.llm.language import fold
from marquee.session import new_work_dir, ship_package

#: Words whose counts are sent to every task (16 bytes each).
HEAD = 200_000
#: Words that states emit directly; the next number stands for all others.
DIRECT = 8191
STATES = 8
#: Training cuts texts into runs of this many tokens.
SEGMENT = 64
#: Texts of the sample on which the states are first told apart, with one passage of each.
SAMPLE = 1500
#: Training on all texts ends when a round raises their log-likelihood by less than this part of it.
LEAST_GAIN = 0.001
END = b"\n"


@dataclass
class Hmm:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # by symbol, then state
    log: float = 0.0  # log10 likelihood of the runs that expected counts come from

    @classmethod
    def first(cls, counts: np.ndarray) -> Hmm:
        rng = np.random.default_rng(7)
        emit = (counts + 1.0)[:, None] * rng.uniform(0.5, 1.5, (len(counts), STATES))
        move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def expected(self, runs: np.ndarray) -> Hmm:
        """Expected starts, moves and emissions over ``runs``, one per row, padded with -1 at the end."""
        runs = runs[np.argsort(-(runs >= 0).sum(1), kind="stable")].T
        live = (runs >= 0).sum(1)
        forward, scales = [], []
        for t, n in enumerate(live[live > 0]):
            a = (forward[-1][:n] @ self.move if t else self.start) * self.emit[runs[t, :n]]
            scale = a.sum(1, keepdims=True)
            forward.append(a / scale)
            scales.append(scale)
        out = Hmm(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(self.emit))
        shares = [forward[-1]] if forward else []
        back = np.ones((len(forward[-1]), STATES)) if forward else None
        for t in range(len(forward) - 1, 0, -1):
            n = live[t]
            ahead = back * self.emit[runs[t, :n]] / scales[t]
            out.move += forward[t - 1][:n].T @ ahead
            before = np.ones((live[t - 1], STATES))
            before[:n] = ahead @ self.move.T
            back = before
            shares.append(forward[t - 1] * back)
        out.move *= self.move
        out.log = float(sum(np.log10(scale).sum() for scale in scales))
        if forward:
            out.start += shares[-1].sum(0)
            symbols = np.concatenate([runs[t, :live[t]] for t in range(len(forward) - 1, -1, -1)])
            every = np.concatenate(shares)
            for k in range(STATES):
                out.emit[:, k] = np.bincount(symbols, every[:, k], len(self.emit))
        return out

    def updated(self, counts: np.ndarray) -> Hmm:
        """The model that these expected counts give; each state keeps a little of the overall word shares."""
        share = (counts + 1.0) / (counts + 1.0).sum()
        emit = self.emit + 20 * share[:, None]
        move, start = self.move + 1e-3, self.start + 1e-3
        return Hmm(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 likelihood of each text by the scaled forward pass."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]) if texts else np.zeros(0, np.int64)
        firsts = np.cumsum(sizes) - sizes
        total, state = np.zeros(len(texts)), None
        live = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes.max(initial=0)), "right")
        for t, n in enumerate(live):
            a = (state[:n] @ self.move if t else self.start) * self.emit[flat[firsts[:n] + t]]
            scale = a.sum(1)
            state = a / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.zeros(len(texts))
        out[order] = total
        return out


def segments(texts: list[np.ndarray]) -> np.ndarray:
    rows = [t[i:i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)]
    out = np.full((len(rows), SEGMENT), -1, np.int64)
    for row, part in zip(out, rows):
        row[:len(part)] = part
    return out


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token hashes, which of them each token is, and where each text ends."""
    joined = pa.array([t.lower() + b" " for t in texts], pa.large_binary()).cast(pa.large_string())
    split = pc.ascii_split_whitespace(joined)
    words = split.flatten().dictionary_encode()
    blank = words.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in blank] + [xxhash.xxh64_intdigest(END)], np.uint64).view(np.int64)
    which, real = words.indices.to_numpy(), np.array([w != "" for w in blank] + [True])
    keep = real[which]
    ends = np.concatenate([[0], np.cumsum(keep)])[split.offsets.to_numpy()[1:]]
    return hashes, np.insert(which[keep], ends, len(blank)), ends + np.arange(1, len(texts) + 1)


def _texts(batches: Iterator[pa.RecordBatch], column: int, rows: int = 512) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` (hash) and ``n`` over all rows of the one text column, ends included."""
    def run(batches):
        for _, found in _texts(batches, 0, 4096):
            hashes, which, _ = _hashed(found)
            n = np.bincount(which, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[n > 0]), pa.array(n[n > 0])], ["token", "n"])

    return texts.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _symbols(raw: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).astype(np.int64) for x in raw.to_pylist()]


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) after learning from those where ``learn`` is true.

    Returned: ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies alone)
    and ``score`` (this model), both log10.  A text's end counts as a token, so
    NULL and empty texts have one.  Rows whose ``learn`` is
    false or NULL are only scored. Repeated rows are scored alike; with nothing
    to learn from, all words are equally unknown."""
    spark = docs.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "markov")
    token_counts(docs.where(learn).select("text")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words are counted by size first, so only those above the bar travel.
    size = F.floor(8 * F.log2("n"))
    sizes, bar, words = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect(), 0, 0
    for r in sizes:
        words += r.words
        if words > HEAD:
            bar = r.size + 1
            break
    head = counts.where(size >= bar).toPandas().sort_values(["n", "token"], ascending=[False, True])
    direct = head["n"].to_numpy()[:DIRECT].astype(float)
    others, kinds = total - direct.sum(), distinct - len(direct)
    shared = spark.sparkContext.broadcast((head["token"].to_numpy(np.int64), head["n"].to_numpy(np.int64)))

    def encode(batches):
        tokens, n = shared.value
        known, logs = pa.array(tokens), np.log10(np.append(n, 0) + 0.5)
        for part, found in _texts(batches, 2):
            hashes, which, ends = _hashed(found)
            rank = pc.fill_null(pc.index_in(pa.array(hashes), known), len(tokens)).to_numpy()
            ranks = rank[which]
            rare = np.where(ranks == len(tokens), 0.0, logs[ranks])
            cut = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[np.concatenate([[0], ends])])
            parts = np.split(np.minimum(ranks, DIRECT).astype(np.uint16), ends[:-1])
            tails = np.split(hashes[which], ends[:-1])
            out = np.split(ranks == len(tokens), ends[:-1])
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array([x.tobytes() for x in parts], pa.binary()),
                pa.array([t[o] for t, o in zip(tails, out)], pa.list_(pa.int64())),
                pa.array(np.rint(cut(ranks < len(tokens))).astype(np.int64)), pa.array(cut(rare)),
                pa.array(cut(np.where(ranks >= DIRECT, rare, 0.0))),
            ], ["doc_id", "learn", "symbols", "tail", "known", "head_log", "shared_log"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", F.col(learn).alias("learn"), "text")
     .mapInArrow(encode, f"doc_id {id_type}, learn boolean, symbols binary, tail array<long>, known long, "
                         "head_log double, shared_log double")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/encoded"))
    encoded = spark.read.parquet(f"{work}/encoded")
    model = _fit(encoded.where("learn").select("symbols"), np.append(np.pad(direct, (0, DIRECT - len(direct))), others))

    def forward(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                texts = _symbols(part.column(1))
                unlisted = np.array([np.count_nonzero(t == DIRECT) for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.array([len(t) for t in texts], np.int64)), pa.array(unlisted),
                    pa.array(model.log10(texts))], ["row", "n_tokens", "unlisted", "path"])

    paths = encoded.select("row", "symbols").mapInArrow(
        forward, "row long, n_tokens long, unlisted long, path double")
    tail = (encoded.select("row", F.explode("tail").alias("token")).join(counts, "token", "left")
            .groupBy("row").agg(F.count("n").alias("_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_log")))
    more = F.coalesce("_log", F.lit(0.0))
    return (encoded.drop("symbols", "tail").join(paths, "row").join(tail, "row", "left")
            .select("doc_id", "learn", "n_tokens",
                    (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("head_log") + more - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
                    (F.col("path") + F.col("shared_log") + more
                     - F.col("unlisted") * float(np.log10(others + 0.5 * (kinds + 1)))).alias("score")))


def _fit(texts: DataFrame, counts: np.ndarray) -> Hmm:
    """Tell the states apart on a bounded sample, then train on all texts until their likelihood stops rising."""
    size = 16 * SEGMENT
    at = 2 * F.pmod(F.xxhash64("symbols"), F.greatest(F.octet_length("symbols") / 2 - size, F.lit(0)).cast("long") + 1)
    sample = (texts.orderBy(F.xxhash64("symbols")).limit(SAMPLE)
              .select(F.substring(F.col("symbols"), (at + 1).cast("int"), F.lit(2 * size)).alias("s")))
    runs = segments([np.frombuffer(r[0], np.uint16).astype(np.int64) for r in sample.collect()])
    model = Hmm.first(counts)
    for _ in range(20 if len(runs) else 0):
        model = model.expected(runs).updated(counts)

    def collect(now: Hmm):
        def run(batches):
            total = None
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = now.expected(segments(_symbols(batch.column(0).slice(at, 512))))
                    rows = np.concatenate([part.emit, part.move, part.start[None], np.full((1, STATES), part.log)])
                    total = rows if total is None else total + rows
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())],
                                                 ["at", *(f"s{k}" for k in range(STATES))])
        return run

    reached = -np.inf
    while True:
        sums = (texts.mapInArrow(collect(model), "at long, " + ", ".join(f"s{k} double" for k in range(STATES)))
                .groupBy("at").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES))).orderBy("at").toPandas())
        if sums.empty:
            break
        rows = sums.drop(columns="at").to_numpy()
        model = Hmm(rows[-2], rows[-2 - STATES:-2], rows[:-2 - STATES]).updated(counts)
        if not rows[-1, 0] - reached > -LEAST_GAIN * rows[-1, 0]:
            break
        reached = rows[-1, 0]
    return model


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from four of five folds; fold 1 is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", (fold(5) != 1).alias("learn"))
    scored = score_texts(docs.withColumn("learn", F.coalesce("learn", F.lit(False))), "learn")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *scored.columns[2:])
