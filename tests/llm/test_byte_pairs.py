"""Byte-pair encoding: the ids that the tiktoken library gives, and whole texts back from them."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from keyrank.llm.byte_pairs import WORDS, decode_tokens, encode_texts

FOLDER = os.environ["TOKENIZER_DIR"]


def _texts():
    """Made-up texts: words, long words, runs of one sign, and characters of all kinds."""
    rnd = random.Random(4)
    some = [chr(c) for c in range(0x250)] + list("漢字かな한글ไทยעבר़🙂👩‍🚀 　\u0085")
    texts = [None, "", " ", "\n\n  \t x", "it's 12'o'clock <|endoftext|>", "=" * 700, "a" * 90_000, " " * 3000 + "end", "aab" * 500, "word " * 250_000]
    texts += ["".join(rnd.choices(some, k=rnd.randint(1, 200))) for _ in range(400)]
    texts += ["".join(rnd.choices("etaoinshrdlu", k=rnd.choice([9, 70, 900]))) for _ in range(60)]
    return texts


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_tiktoken_and_decode_to_the_text(spark, name):
    path, texts = os.path.join(FOLDER, name), _texts()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    theirs = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    # The repeated id and the missing one each keep their row.
    rows = [(i, text, b"x") for i, text in enumerate(texts)] + [(3, "again", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary")
    got = decode_tokens(encode_texts(docs.repartition(3), path), path).collect()
    want = [(i, np.array(theirs.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows]
    assert sorted(((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in got), key=str) == sorted(want, key=str)
    assert decode_tokens(encode_texts(docs.limit(0), path), path).collect() == []
