"""Encoders against the public libraries, on texts made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainrisk.llm.byte_bpe import ByteBpe, decoded_bytes, encode_texts
from chainrisk.llm.chunk_tokenizer import ChunkTokenizer, by_bytes
from chainrisk.llm.token_counts import count_tokens
from chainrisk.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
LIBRARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b's", "'s", "'re", "'r", "'", " 's", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "日本", "1", "23", "!",
         "...", "<|endoftext|>", "\r", "😀", "ll", "ve", "l", "e", "'l", "ab" * 40]


def _texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]


def test_ids_are_those_of_the_rank_file_library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*_texts(5000), "".join(random.Random(1).choices("abcdefgh", k=20_000))]
    bpe = ByteBpe(RANKS)
    ids = bpe.encode(texts)
    assert [i.tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert [bpe.decode(i) for i in ids] == [t.encode() for t in texts]


def test_chunks_give_what_whole_texts_give():
    texts, library, own = _texts(5000), Tokenizer.from_file(LIBRARY_FILE), ChunkTokenizer(LIBRARY_FILE)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in own.encode(texts)] == expected
    assert own.count(texts) == [len(e) for e in expected]


def test_groups_of_texts_are_balanced_and_whole():
    texts = ["x" * 10, None, "y" * 100, "z"]
    assert list(by_bytes(pa.array(texts), 50)) == [["x" * 10, "", "y" * 100], ["z"]]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype("<u4")
    data = pack_ids(ids, bits)
    assert len(data) == -(-1000 * bits // 8)
    assert (unpack_ids(data, bits, 0, 1000) == ids).all() and (unpack_ids(data, bits, 333, 777) == ids[333:777]).all()


ROWS = [(5, "one two", "x"), (1, None, "x"), (None, "no id", "x"), (5, "one two", "x"), (3, "", "x"), (2, "word " * 9000, None)]


def test_tables_with_odd_rows(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, tokens string").withColumn("n_tokens", F.lit("old"))
    encoded = encode_texts(docs, RANKS)
    decoded = encoded.select("text", decoded_bytes(F.col("tokens"), RANKS).alias("back"))
    assert all(bytes(r["back"]) == (r["text"] or "").encode() for r in decoded.collect())
    counts = {(r["doc_id"], r["text"]): r["n_tokens"] for r in count_tokens(docs, LIBRARY_FILE).collect()}
    write_token_files(docs, LIBRARY_FILE, f"{scratch}/files", end_id=2)
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 5, 5]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    assert sorted(r["n_tokens"] - 1 for r in rows) == sorted([*counts.values(), counts[5, "one two"]])
    assert all(zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    empty = docs.limit(0)
    assert encode_texts(empty, RANKS).count() == count_tokens(empty, LIBRARY_FILE).count() == 0
    write_token_files(empty, LIBRARY_FILE, f"{scratch}/none", end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
