"""Phrase mining against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from chainrisk.llm.phrases import PhraseTrie, collocations, document_collocations


def _plain(rows: list[tuple[str | None, str | None]], top: int = 2000, least: int = 30) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + k]
            for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * of[p[i : i + k]]
        }
        ranked = []
        for p in phrases.keys() - inner:
            score, k = min((2_000_000 * phrases[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -phrases[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def _found(docs, **options) -> list[tuple]:
    return sorted(map(tuple, collocations(docs, **options).collect()))


@pytest.mark.parametrize("most", [1 << 21, 40, 0])
def test_random_texts(spark, most):
    rng = random.Random(4)
    words = ["new", "York", "YORK", "the", "of", "Été", "été", "a b", "x", "city", "in"]
    gaps = [" ", "  ", "\t", ", ", "\n", ". ", " "]
    text = lambda n: "".join(w + g for w, g in zip(rng.choices(words, k=n), rng.choices(gaps, k=n)))
    rows = [(rng.choice(["en", "fr", None]), text(rng.randint(0, 60))) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, " ,, "), ("fr", text(30_000))] + [("en", "once more with the same words")] * 35
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, words int, phrase string").repartition(5)
    for options in ({"least": 30}, {"least": 4, "top": 50}):
        assert _found(docs, most=most, **options) == _plain(rows, options.get("top", 2000), options["least"])


def test_nothing_frequent_gives_no_rows(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert _found(docs) == [] == _found(docs.where("false"))


def test_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, document_collocations(spark, odd).collect())) == _plain(rows)


def test_trie_accepts_its_phrases_alone():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    phrases = {(rng.choice(words[:20]), rng.choice(words)) for _ in range(1500)} | {(w, "w0") for w in words[50:]}
    trie = PhraseTrie([list(p) for p in phrases], 2)
    text = rng.choices([*words, "unknown"], k=20_000)
    known = sorted(set(text))
    codes = pa.array(text).dictionary_encode()
    accepted = trie.accepts(codes.dictionary.cast(pa.large_string()), codes.indices.to_numpy().astype(int))
    assert len(known) == 301
    assert accepted.tolist() == [(a, b) in phrases for a, b in zip(text, text[1:])] + [False]
