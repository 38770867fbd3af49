"""Byte-pair encoding against tiktoken, and the round trip."""

import base64
import os
import random

import numpy as np

from panelcast.llm import byte_pairs

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
_pick = random.Random(2)
TEXTS = [
    "Hello world, it's   a test\n\n of\ttabs ",
    None,
    "",
    "a" * 5001 + "=" * 3000 + " \n" * 700,
    "abcab" * 99 + "".join(_pick.choices("abcdefgh", k=2000)),
    "naïve 北京市海淀区 🙂🙂 данные 12345 <|endoftext|>   \x1c x",
    "".join(_pick.choices("аbçde北京 \n'", k=3000)),
    *(" ".join("".join(_pick.choices("etaoinshr", k=9)) for _ in range(60)) for _ in range(20)),
]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark):
    import tiktoken

    with open(FILE, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, FILE), FILE).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs, FILE), FILE).count() == 0
