"""Byte-level encoding against the tokenizer library, and back to the same text.  All texts are made up for the test."""

import random
from base64 import b64decode

import numpy as np
import pytest
import tiktoken

from marquee.llm import byte_tokens

ODD = ["", "it's we'll 'sing' ''s  ends  ", "\n\n a\t b  'll", "été 漢字 \U0001F600‍ 12½!?", "a" * 5000, " " * 5000 + "x",
       "don't\x00stop <|endoftext|>", "x'"]


@pytest.fixture(scope="module")
def library():
    ranks = dict(map(bytes.split, open(byte_tokens.vocabulary_file(), "rb")))
    ranks = {b64decode(token): int(rank) for token, rank in ranks.items()}
    return tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return byte_tokens.ByteEncoder(open(byte_tokens.vocabulary_file(), "rb").read(), byte_tokens.character_classes())


@pytest.mark.parametrize("stretch", [64, 1 << 21])
def test_same_ids_as_the_library(library, encoder, stretch, monkeypatch):
    monkeypatch.setattr(byte_tokens, "STRETCH", stretch)
    rng = random.Random(5)
    signs = "''   \n\t 　stmdrevlaBZé漢१12½.!-\U0001F600́\x00\x1c\x85"
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(200))) for _ in range(400)]
    for part in byte_tokens._stretches([len(t.encode()) for t in texts]):
        for text, (ids, ends) in zip(texts[part], encoder.encode([t.encode() for t in texts[part]])):
            assert list(np.frombuffer(ids, np.uint32)) == library.encode_ordinary(text)
            assert encoder.decode(ids, ends) == text.encode()


def test_tables_of_texts(spark, library):
    rows = [(i, t, i) for i, t in enumerate([*ODD, None, ODD[1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ends int")
    path = byte_tokens.vocabulary_file()
    found = byte_tokens.decode_texts(byte_tokens.encode_texts(docs, path), path).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id][1] or ""
        assert list(np.frombuffer(r.ids, np.uint32)) == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    broken = spark.sql("select 1 as doc_id, cast(X'61FF62' as string) as text")
    assert bytes(byte_tokens.decode_texts(byte_tokens.encode_texts(broken, path), path).first().decoded) == "a�b".encode()
    assert byte_tokens.encode_texts(docs.limit(0), path).count() == 0
