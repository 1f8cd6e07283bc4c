"""Token files against the tokenizer itself; all texts are made up for the test."""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from wagewise.llm import token_files

TEXTS = [
    (5, "Hello, world! It's 'Said', don't. A,b; x\r\n\ty"), (3, None), (3, ""), (None, "first"), (4, "<|ENDOFTEXT|> a<|endoftext|>b"),
    (1, "Σας ΟΔΟΣ, é, É; ÷, 가 ᆨ İI ß  c d"), (2, "ü" * 50_000), (9, "again and again " * 3000), (9, "again"),
]


def test_files_hold_every_document_in_order(spark, scratch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id bigint, text string, tokens string")
    token_files.write_tokens(docs, f"{scratch}/tokens", part_bytes=20_000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    found = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    assert [r["id"] for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: i or 0)
    start, left = 0, [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in TEXTS]
    for r in found:
        left.remove((r["id"], r["tokens"]))
        assert (r["start"], r["n_tokens"]) == (start, len(r["tokens"]))
        assert r["ids_crc32"] == zlib.crc32(array("I", r["tokens"]).tobytes())
        start += r["n_tokens"]
    assert not left

    for part in spark.read.parquet(f"{scratch}/tokens/index").collect():  # as a training job would read them
        ids = np.memmap(f"{scratch}/tokens/{part['name']}.ids", "<u2")
        offsets = np.memmap(f"{scratch}/tokens/{part['name']}.offsets", "<u8")
        here = [r for r in found if part["ids_before"] <= r["start"] < part["ids_before"] + part["ids"]]
        assert [ids[a:b].tolist() for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])] == [r["tokens"] for r in here]


@pytest.mark.parametrize("n_bytes", [1 << 20, 1])
def test_no_documents(spark, scratch, n_bytes):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_tokens(docs, f"{scratch}/tokens", part_bytes=n_bytes)
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
