"""Byte-pair encoding against the vocabulary's own library, and back to the text."""

import random

import pytest
import tiktoken

from barwright.llm import byte_pairs
from barwright.llm.tokens import PATTERN

RANDOM = random.Random(4)
TEXTS = ["", " ", "\n\n  x \t", "Don't stop: 12345 cats' tails!", "naïve — 中文字符 ½ ٣", "-" * 700, "é" * 400, "a\x00\x1c\x85b <|endoftext|>",
         "".join(RANDOM.choice("etaoins") for _ in range(900)),
         "".join(chr(RANDOM.randrange(32, 0xD7FF)) for _ in range(2_000)),
         " ".join("".join(RANDOM.choice("abcdeg") for _ in range(RANDOM.randrange(1, 30))) for _ in range(500))]


@pytest.mark.parametrize("long_word", [4, 256])
def test_ids_equal_the_library(monkeypatch, long_word):
    monkeypatch.setattr(byte_pairs, "LONG_WORD", long_word)
    encoder = byte_pairs.ByteEncoder(byte_pairs.read_ranks())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for text, ids in zip(TEXTS, encoder.encode(TEXTS), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(50, None, None), (None, "no id", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_documents(documents, byte_pairs.read_ranks())
    back = {r.doc_id: r.text for r in byte_pairs.decode_documents(encoded, byte_pairs.read_ranks()).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert byte_pairs.encode_documents(documents.limit(0), byte_pairs.read_ranks()).count() == 0
    digests = byte_pairs.encoding_digests(documents, byte_pairs.read_ranks()).collect()
    assert {r.doc_id: r.n_tokens for r in digests} == {r.doc_id: len(r.ids) for r in encoded.collect()}
