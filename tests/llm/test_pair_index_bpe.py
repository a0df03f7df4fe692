"""Pair-index BPE against the public library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainrisk.llm.pair_index_bpe import (
    PairIndexBpe, decoded_text, document_token_digests, encode_documents, ids_digest, load_decoder,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "aaa", "b's", "'s", "'re", "'", " 's", " ", "  ", "\n", "\t", "\x85", "　", " ", "é", "日本",
         "1", "!", "...", "<|endoftext|>", "<|end", "\r", "\U0001f600", "ing", "the", " the", ",", "\x00"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(VOCABULARY)


def _texts() -> list[str]:
    rng = random.Random(5)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(4000)]
    long = "".join(rng.choices("abcdefgh ", k=300_000))
    return [*mixed, "", "a" * 1001, "abab" * 33, " \t\n x", long]


def test_ids_and_decoded_texts_are_those_of_the_library(library):
    texts, own = _texts(), PairIndexBpe(VOCABULARY)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids = own.encode(texts)
    assert [i.tolist() for i in ids] == expected
    decoder = load_decoder(VOCABULARY)
    assert [decoder.decode(i) for i in ids] == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_ids_that_cut_a_character_decode_as_in_the_library(library):
    own, ids = load_decoder(VOCABULARY), library.encode("\U0001f600日", add_special_tokens=False).ids
    for part in (ids[1:], ids[:-1], []):
        assert own.decode(np.array(part, "<u4")) == library.decode(part, skip_special_tokens=False)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        PairIndexBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_odd_rows_are_encoded_alike_and_other_columns_stay(spark, library):
    rows = [(1, None, 7), (2, "", 7), (3, "the same", 7), (3, "the same", 7), (None, "a<|endoftext|>b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    encoded = encode_documents(docs, VOCABULARY)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    found = encoded.select("*", decoded_text(encoded["token_ids"], VOCABULARY), ids_digest(encoded["token_ids"])).collect()
    assert len(found) == 5
    for _, text, ids, decoded, digest in found:
        assert ids == library.encode(text or "", add_special_tokens=False).ids and decoded == (text or "")
        assert digest == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_documents(docs.where("doc_id = 9"), VOCABULARY).count() == 0


def test_digests_of_all_documents(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = document_token_digests(spark, odd).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
