"""Token ids of whole texts, computed batch by batch with a published vocabulary.

The vocabulary must ignore case, treat white space as a word boundary and drop
it, and part letters from marks, as the published one with word-end markers
does.  Then the ids of a text are the ids of
its words in order, so each distinct word is encoded once and looked up after
that, which is many times faster than encoding every text.  Only texts that hold
one of the vocabulary's own markers, such as an end-of-text marker, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.session import ship_package

#: Words a worker remembers; rarer ones beyond it are encoded each time they occur.
REMEMBERED_WORDS = 600_000
ROWS_AT_ONCE = 1024
#: A sentence mark after a letter always starts a new unit, so it can be looked up apart from the word.
MARK_AFTER_LETTER = re.compile(rb"(?<=[a-z])(?=[.,;:!?|])")

_KNOWN: dict[int, dict[str, bytes]] = {}


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary; the folder defaults to the environment variable TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        # Spark already runs a task on each core; more threads would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known = _KNOWN.setdefault(hash(vocabulary), {})
        self.markers = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def ids_of(self, words: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        encoded = self.tokenizer.encode_batch([words[i] for i in new], add_special_tokens=False)
        for i, e in zip(new, encoded):
            ids[i] = array("I", e.ids).tobytes()
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update((words[i], ids[i]) for i in new)
        return ids

    def encode(self, texts: list[bytes]) -> pa.Array:
        """The ids of each text, as a binary array."""
        lower = [text.lower() for text in texts]
        whole = [any(marker in text for marker in self.markers) for text in lower]
        marked = pa.array([b"" if w else MARK_AFTER_LETTER.sub(b" ", text) for text, w in zip(lower, whole)],
                          pa.large_binary())
        split = pc.ascii_split_whitespace(marked.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = self.ids_of(words.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(size) - size
        which = words.indices.to_numpy()
        sizes = size[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        picked = np.repeat(first[which] - ends[:-1], sizes) + np.arange(ends[-1])
        flat = np.frombuffer(b"".join(ids), np.uint32)[picked]
        bounds = ends[split.offsets.to_numpy()] * 4
        found = pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)]).cast(pa.binary())
        if not any(whole):
            return found
        own = (self.tokenizer.encode(text.decode(), add_special_tokens=False).ids for text, w in zip(texts, whole) if w)
        return pc.replace_with_mask(found, pa.array(whole), pa.array([array("I", ids).tobytes() for ids in own], pa.binary()))


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Replace ``text`` by ``out``: the text's ids as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of a ``tokenizers`` file that the driver can
    read.  NULL and empty texts have no ids.  Other columns are kept."""
    ship_package(docs.sparkSession)
    content = Path(vocabulary).read_text()
    names = [c for c in docs.columns if c not in (text, out)]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(out, T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(content)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [x or b"" for x in part.column(len(names)).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], encoder.encode(texts)], [*names, out])

    return docs.select(*(f"`{c}`" for c in names), f"`{text}`").mapInArrow(encode, schema)
