"""Byte-level BPE: texts to token ids and back.

A published vocabulary of this kind first splits a text by a pattern (see
:data:`PATTERN`) and then merges the bytes of each piece by rank.  Pieces are
found here without running the pattern.  Every character has a class, and every
class is a small function from "the piece so far" to "the piece now".  Such functions can
be joined in any grouping, so a few passes of table lookups over the whole
array of characters tell what piece each one belongs to.  Equal
pieces are merged once and looked up after that.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import read_table
from marquee.session import ship_package

#: The split that the pieces follow: common English endings, letters, digits, marks (each with one blank before), white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

#: Text is split and decoded in stretches of about so many bytes.
STRETCH = 1 << 20
#: Pieces a worker remembers; rarer ones beyond it are merged each time they occur.
REMEMBERED_PIECES = 300_000

OTHER, LETTER, DIGIT, SPACE = range(4)
# Symbols: a character's class, told apart further by what follows it.
MARK, LETTERS, DIGITS, GAP, LAST_BLANK, LAST_SPACE, SHORT, LONG = range(8)
# Pieces a character can belong to.
NONE, WORD, NUMBER, MARKS, GAPS, BLANK, TWO_LEFT, ONE_LEFT = range(8)


def step(piece: int, symbol: int) -> tuple[int, bool]:
    """The piece that ``symbol`` belongs to if the character before it is in ``piece``, and whether it starts there."""
    if symbol == LETTERS:
        if piece in (TWO_LEFT, ONE_LEFT):
            return (ONE_LEFT if piece == TWO_LEFT else NONE), False
        return WORD, piece not in (WORD, BLANK)
    if symbol == DIGITS:
        return NUMBER, piece not in (NUMBER, BLANK)
    if symbol == GAP:
        return GAPS, piece != GAPS
    if symbol == LAST_BLANK:
        return BLANK, True
    if symbol == LAST_SPACE:
        return NONE, True
    if piece in (MARKS, BLANK) or symbol == MARK:
        return MARKS, piece not in (MARKS, BLANK)
    return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True


def _joined_steps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that steps can be joined to: their table, the number of two joined, and which ignore their input.

    Functions 0 to 7 are the symbols' own, 8 to 15 those of symbols that begin a text."""
    own = [tuple(step(piece, symbol)[0] for piece in range(8)) for symbol in range(8)]
    found = own + [(f[NONE],) * 8 for f in own]
    number = {}
    for i, f in enumerate(found):
        number.setdefault(f, i)
    at = 0
    while at < len(found):
        for f, g in [(found[at], h) for h in found[:at + 1]] + [(h, found[at]) for h in found[:at]]:
            both = tuple(g[piece] for piece in f)
            if both not in number:
                number[both] = len(found)
                found.append(both)
        at += 1
    joined = np.array([[number[tuple(g[piece] for piece in f)] for g in found] for f in found], np.uint8)
    return np.array(found, np.uint8), joined, np.array([len(set(f)) == 1 for f in found])


STEPS, JOINED, SETTLED = _joined_steps()
STARTS = np.array([[step(piece, symbol)[1] for symbol in range(8)] for piece in range(8)])


def character_classes() -> tuple[np.ndarray, np.ndarray]:
    """First code point and class of each run of equal characters.

    The classes are asked of the tokenizer library's own pattern engine, so they
    follow the same edition of Unicode."""
    import tiktoken

    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    text = points.tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")):
        single = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        matched = bytes(single.encode_ordinary(text)).decode()
        table[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = kind
    first = np.flatnonzero(np.diff(table, prepend=255))
    return first, table[first]


class ByteEncoder:
    """Encodes and decodes UTF-8 texts with the ranks of a vocabulary file."""

    def __init__(self, ranks: bytes, classes: tuple[np.ndarray, np.ndarray]):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.kinds = np.repeat(classes[1], np.diff(classes[0], append=0x110000))
        self.known: dict[bytes, bytes] = {}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def piece_starts(self, data: bytes, texts: np.ndarray) -> np.ndarray:
        """Where pieces start in ``data``, which holds whole texts that start at ``texts``, none of them empty."""
        points = np.frombuffer(data if data.isascii() else data.decode().encode("utf-32-le"), np.uint8 if data.isascii() else "<u4")
        at = np.arange(len(points)) if data.isascii() else np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        if not data.isascii():
            at = np.concatenate([[0], at[:-1]])
        first = np.searchsorted(at, texts)
        kinds = self.kinds[points]
        symbols = np.array([MARK, LETTERS, DIGITS, GAP], np.uint8)[kinds]

        last = np.zeros(len(points), bool)
        last[first[1:] - 1] = last[-1] = True
        before_text = (kinds == SPACE) & ~last
        before_text[:-1] &= kinds[1:] != SPACE
        symbols[before_text] = np.where(points[before_text] == ord(" "), LAST_BLANK, LAST_SPACE)

        quotes = np.flatnonzero((points == ord("'")) & ~last)
        one = points[quotes + 1]
        symbols[quotes[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
        further = ~last[quotes + 1]
        quotes, one = quotes[further], one[further]
        two = points[quotes + 2]
        symbols[quotes[np.any([(one == ord(a)) & (two == ord(b)) for a, b in LONG_ENDINGS], axis=0)]] = LONG

        joined = symbols.copy()
        joined[first] += 8
        reach = 1
        while not SETTLED[joined].all():
            joined[reach:] = JOINED[joined[:-reach], joined[reach:]]
            reach *= 2
        before = np.concatenate([[NONE], STEPS[joined, NONE][:-1]])
        starts = STARTS[before, symbols]
        starts[first] = True
        return at[starts]

    def long_text_starts(self, data: bytes) -> np.ndarray:
        """Piece starts of one text of any length, found stretch by stretch.

        A piece never depends on what lies before its start, so each stretch
        begins with the last sure piece of the one before."""
        found, begin, size = [], 0, STRETCH
        while True:
            end = begin + size
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            starts = self.piece_starts(data[begin:end], np.zeros(1, np.int64)) + begin
            if end >= len(data):
                return np.concatenate([*found, starts])
            sure = starts[starts < end - 16]
            if len(sure) > 1:
                found.append(sure[:-1])
                begin, size = int(sure[-1]), STRETCH
            else:
                size *= 2

    def merge(self, piece: bytes) -> bytes:
        """Ids of one piece: the neighbours of lowest rank are joined, leftmost first, until none can be."""
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return array("I", [ranks[piece]]).tobytes()
        end, start = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, at, stop = heappop(pairs)
            middle = end[at]
            if not at < middle < stop or end[middle] != stop:
                continue
            end[at], end[middle], start[stop] = stop, -1, at
            if stop < size and (both := piece[at:end[stop]]) in ranks:
                heappush(pairs, (ranks[both], at, end[stop]))
            if at > 0 and (both := piece[start[at]:stop]) in ranks:
                heappush(pairs, (ranks[both], start[at], stop))
        ids, at = array("I"), 0
        while at < size:
            ids.append(ranks[piece[at:end[at]]])
            at = end[at]
        return ids.tobytes()

    def encode(self, texts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids and the places where its tokens end, both as unsigned 32-bit numbers."""
        bounds = np.cumsum([0, *map(len, texts)])
        data = b"".join(texts)
        full = np.unique(bounds[:-1][np.diff(bounds) > 0])
        if not data:
            starts = np.zeros(0, np.int64)
        elif len(full) == 1:
            starts = self.long_text_starts(data)
        else:
            starts = self.piece_starts(data, full)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        ids = [self.known.get(piece) or self.merge(piece) for piece in distinct]
        if len(self.known) < REMEMBERED_PIECES:
            self.known.update(zip(distinct, ids))
        which = pieces.indices.to_numpy()
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)[_runs((np.cumsum(counts) - counts)[which], counts[which])]
        ends = np.cumsum(self.sizes[flat])
        cuts = np.searchsorted(ends, bounds, side="right")
        for start, a, b in zip(bounds, cuts, cuts[1:]):
            yield flat[a:b].tobytes(), (ends[a:b] - start).astype(np.uint32).tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The bytes of a text from its ids and the places where they end."""
        flat, ends = np.frombuffer(ids, np.uint32), np.frombuffer(ends, np.uint32).astype(np.int64)
        text = np.empty(ends[-1] if len(ends) else 0, np.uint8)
        for at in range(0, len(flat), STRETCH // 4):
            part, stop = flat[at:at + STRETCH // 4], ends[at:at + STRETCH // 4]
            begin = stop[0] - self.sizes[part[0]]
            text[begin:stop[-1]] = self.letters[_runs(self.firsts[part], np.diff(stop, prepend=begin))]
        return text.tobytes()


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``first[0], first[0] + 1, ...`` for ``size[0]`` numbers, then the same for the next."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def _stretches(sizes: list[int]) -> Iterator[slice]:
    """Neighbouring rows of together about ``STRETCH`` bytes; longer rows are alone."""
    at = total = 0
    for i, size in enumerate(sizes):
        if i > at and total + size > STRETCH:
            yield slice(at, i)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield slice(at, len(sizes))


def _whole_characters(text: bytes | None) -> bytes:
    try:
        (text or b"").decode()
        return text or b""
    except UnicodeDecodeError:
        return text.decode(errors="replace").encode()


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` and ``ends``, both little-endian unsigned 32-bit numbers.

    ``ends`` holds the byte of the text after each token, so a passage can be cut
    out by tokens.  Special tokens are ordinary text.  NULL and empty texts have
    no ids; bytes that aren't UTF-8 count as replacement characters.  Columns of
    ``docs`` named ``ids`` or ``ends`` are replaced, all others and repeated rows kept."""
    ship_package(docs.sparkSession)
    ranks, classes = Path(vocabulary).read_bytes(), character_classes()
    names = [c for c in docs.columns if c not in (text, "ids", "ends")]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField("ids", T.BinaryType()), T.StructField("ends", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks, classes)
        for batch in batches:
            texts = [_whole_characters(t) for t in batch.column(len(names)).cast(pa.binary()).to_pylist()]
            for part in _stretches([*map(len, texts)]):
                ids, ends = zip(*encoder.encode(texts[part]))
                kept = batch.slice(part.start, part.stop - part.start).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], [*names, "ids", "ends"])

    return docs.select(*(f"`{c}`" for c in names), f"`{text}`").mapInArrow(run, schema)


def decode_texts(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes of each text, to the result of :func:`encode_texts`."""
    ship_package(tokens.sparkSession)
    ranks = Path(vocabulary).read_bytes()
    names = [c for c in tokens.columns if c != "decoded"]
    schema = T.StructType([*(tokens.schema[c] for c in names), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks, (np.zeros(1, np.int64), np.zeros(1, np.uint8)))
        for batch in batches:
            both = zip(batch.column("ids"), batch.column("ends"))
            decoded = [encoder.decode(ids.as_py() or b"", ends.as_py() or b"") for ids, ends in both]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    return tokens.select(*(f"`{c}`" for c in names)).mapInArrow(run, schema)


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    vocabulary = vocabulary_file()
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return decode_texts(encoded, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
