"""Token files against whole-text encoding, and their random access."""

import os
import tempfile
import zlib

import numpy as np
import pytest

from panelcast.llm import token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

TEXTS = [
    "Hello world, it's   a test\n\n  of\tspaces \n",
    None,
    "",
    "   ",
    "a\u00a0  b\u2003 c\u3000\u3000d \x1c \x1d x\x1e\x1fy \x85 z",
    "naïve café 北京 🙂🙂 don't 12345 <|endoftext|> !!?? ",
    "word " * 3000,
    "\r\n\r\n\tif x:\r\n\t\treturn '''y'''",
]


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1, 0, 7], list(range(0, 70000, 13)) * 2, [5] * 1025])
def test_single_ids_and_whole_segments_read_back(ids):
    payload = token_files.pack_ids(np.array(ids, dtype=np.uint32))
    assert token_files.unpack_ids(payload).tolist() == ids
    for place in {0, 1, 511, 512, 513, len(ids) // 2, len(ids) - 1} & set(range(len(ids))):
        assert token_files.read_id(payload, place) == ids[place]


def test_files_hold_the_ids_of_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(
        [(100 - 3 * i, text, 1) for i, text in enumerate(TEXTS)] + [(97, None, 2)], "doc_id long, text string, start int"
    )
    path = tempfile.mkdtemp(prefix="panelcast-tokens-") + "/ids"
    token_files.write_token_files(docs, path, FILE)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = sorted([(100 - 3 * i, text or "") for i, text in enumerate(TEXTS)] + [(97, "")])
    start = 0
    for row, (name, text) in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (name, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="panelcast-tokens-") + "/ids"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert token_files.read_token_files(spark, path).count() == 0
