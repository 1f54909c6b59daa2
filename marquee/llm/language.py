"""Language of a text by a small convolutional network over its bytes.

Filters two, three and four bytes wide slide over a fixed-length window; the
strongest answer of each filter feeds a softmax over the languages.  A text is
read in windows from start to end and their probabilities are averaged by
length.  The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import read_table
from marquee.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNKNOWN = "und"
#: Tasks that choose the training texts of a language.
SLOTS = 64


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class ByteNetwork:
    labels: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, labels: list[str], seed: int = 1) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        total = FILTERS * len(WIDTHS)
        return cls(labels, small(256, EMBEDDING), [small(w, EMBEDDING, FILTERS) for w in WIDTHS],
                   np.zeros(total, np.float32), small(total, len(labels)), np.zeros(len(labels), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter in each window, and where it was."""
        longest, places_n = max(WIDTHS), WINDOW - max(WIDTHS) + 1
        # Shorter filters end in zeros, so one matrix product serves all widths.
        kernel = np.concatenate([np.concatenate([f, np.zeros((longest - len(f), *f.shape[1:]), f.dtype)])
                                 for f in self.filters], 2).reshape(longest * EMBEDDING, -1)
        seen = np.take(self.embedding, windows, axis=0).reshape(len(windows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(seen, longest * EMBEDDING, 1)[:, ::EMBEDDING]
        answers = (runs.reshape(-1, longest * EMBEDDING) @ kernel).reshape(len(windows), places_n, -1)
        where = np.split(answers.argmax(1), len(WIDTHS), 1) if places else []
        return np.maximum(answers.max(1) + self.bias, 0), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = [self._softmax(self.pooled(windows[i:i + 16])[0]) for i in range(0, len(windows), 16)]
        return np.concatenate(out) if out else np.zeros((0, len(self.labels)), np.float32)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.offset
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Cross-entropy gradients, in the order of :meth:`parameters`."""
        pooled, where = self.pooled(windows, places=True)
        error = self._softmax(pooled)
        error[np.arange(len(targets)), targets] -= 1
        error /= len(targets)
        back = (error @ self.weights.T) * (pooled > 0)
        d_embedding, d_filters = np.zeros_like(self.embedding), []
        rows = np.arange(len(windows))[:, None]
        for i, filters in enumerate(self.filters):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            grad = np.zeros_like(filters)
            for k in range(len(filters)):
                seen = windows[rows, where[i] + k]
                grad[k] = np.einsum("nfe,nf->ef", self.embedding[seen], part)
                np.add.at(d_embedding, seen, part[:, :, None] * filters[k].T[None])
            d_filters.append(grad)
        return [d_embedding, *d_filters, back.sum(0), pooled.T @ error, error.sum(0)]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.weights, self.offset]


def train(windows: np.ndarray, targets: np.ndarray, labels: list[str], epochs: int = 8, batch: int = 64,
          rate: float = 0.01) -> ByteNetwork:
    """Fit a network with Adam; equal input gives an equal network."""
    network, rng = ByteNetwork.start(labels), np.random.default_rng(2)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            step += 1
            rows = order[at:at + batch]
            for p, g, (m, v) in zip(network.parameters(), network.gradients(windows[rows], targets[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return network


def windows_of(text: bytes) -> bytes:
    return text.lower() + b"\0" * (-len(text) % WINDOW)


def fit_languages(labelled: DataFrame, per_language: int = 600, samples: int = 4) -> ByteNetwork:
    """Train on ``samples`` windows of up to ``per_language`` texts of each ``lang``, chosen by hash.

    ``labelled`` has ``text`` and ``lang``; rows where either is NULL are left
    out, and copies of a text count once.  Without any labelled text the network
    knows only ``und``."""
    at = lambda k: F.pmod(F.xxhash64("text", F.lit(k)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    parts = F.array(*(F.substring(F.col("text"), (at(k) + 1).cast("int"), F.lit(WINDOW)) for k in range(samples)))
    known = labelled.where("lang is not null and text is not null").withColumn("_order", F.xxhash64("text"))
    # A common language is first narrowed down in many slots, so no task meets all of its texts.
    first = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy("_order"))
    chosen = (known.select("lang", "_order").distinct().withColumn("_slot", F.pmod("_order", F.lit(SLOTS)))
              .withColumn("_n", first("_slot")).where(F.col("_n") <= per_language)
              .withColumn("_n", first()).where(F.col("_n") <= per_language).drop("_slot"))
    picked = (known.select("lang", "_order", parts.alias("parts")).join(F.broadcast(chosen), ["lang", "_order"])
              .dropDuplicates(["lang", "_order"]).orderBy("lang", "_n").select("lang", "parts").collect())
    labels = sorted({r["lang"] for r in picked}) or [UNKNOWN]
    texts = [(p.encode()[:WINDOW], labels.index(r["lang"])) for r in picked for p in r["parts"] if has_letter(p)]
    windows = np.frombuffer(b"".join(windows_of(t) for t, _ in texts), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([y for _, y in texts], np.int64), labels)


def predict_languages(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, its probability.

    NULL texts and texts without a letter are ``und`` with score 0.  Of equally
    likely languages the first in code-point order is taken.  Equal texts get equal
    answers."""
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def judge(content: str | None) -> tuple[str, float]:
        if not content or not has_letter(content):
            return UNKNOWN, 0.0
        raw = content.encode()
        total = np.zeros(len(network.labels))
        for at in range(0, len(raw), 4096 * WINDOW):
            part = raw[at:at + 4096 * WINDOW]
            windows = np.frombuffer(windows_of(part), np.uint8).reshape(-1, WINDOW)
            sizes = np.full(len(windows), WINDOW)
            sizes[-1] = len(part) - WINDOW * (len(windows) - 1)
            total += sizes @ network.probabilities(windows)
        best = int(total.argmax())
        return network.labels[best], min(1.0, float(total[best] / len(raw)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*names, "lang_pred", "score"])

    return docs.select(*(f"`{c}`" for c in names), f"`{text}`").mapInArrow(run, schema)


def fold(of: int, doc_id: str = "doc_id") -> Column:
    """A text's fold: the CRC-32 of its id, written out, modulo ``of``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds; fold 2 is held out."""
    docs = read_table(spark, root, "documents")
    network = fit_languages(docs.where(fold(4) != 2))
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
