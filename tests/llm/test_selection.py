"""Quality rules, classifier, mixing and nearest vectors on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainrisk.llm import nearest as nearest_module
from chainrisk.llm.mixing import fill_targets, measure, mix_documents, plan_mixture, repeating_weights
from chainrisk.llm.nearest import _usable, build_index, nearest
from chainrisk.llm.quality_classifier import score_documents, train_network, training_sample
from chainrisk.llm.quality_rules import judge_documents

PROSE = "The quiet river ran past the old mill while {} people watched from the bridge and talked about rain."


def _prose(n: int, start: int = 0) -> str:
    return "\n".join(PROSE.format(f"{i} or {i + 7}") for i in range(start, start + n))


def test_rules_and_figures(spark):
    menu = " | ".join(f"Item{i}" for i in range(60))
    texts = [_prose(1), "\n".join(f"{i} " + " ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(9)), menu + "\n" + menu,
             None, "", " \n\t ", "a b c a b c a b c", "same same same same\nsame same same same", "word " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("old"))
    got = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        count = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if count[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert [i for i in got if got[i]["kept"]] == [1]
    assert got[1]["clean_text"] == texts[1] and got[2]["clean_text"] == ""


def test_classifier_tells_held_out_texts_apart(spark):
    noise = lambda i: "\n".join(f"BUY{j}!! NOW$$ *{i * j}* ###" for j in range(40))
    texts = [f(i).encode() for i in range(40) for f in (lambda i: _prose(5, i), noise)]
    network = train_network(texts, [1, 0] * 40)
    rows = [(1, _prose(9, 100)), (0, noise(99)), (2, None), (2, ""), (2, "é" * 100_000)]
    scored = score_documents(spark.createDataFrame(rows, "label int, text string").withColumn("score", F.lit("x")), network)
    got = [(r["label"], r["predicted"], r["score"]) for r in scored.collect()]
    assert all(label == 2 or label == predicted for label, predicted, _ in got) and all(0 <= s <= 1 for *_, s in got)
    assert score_documents(spark.createDataFrame([], "text string"), train_network([], [])).count() == 0


def test_labels_without_a_text_take_no_place_in_the_sample(spark):
    docs = spark.createDataFrame([(i, "good" if i % 2 else "bad") for i in range(100, 120)] + [(1, None), (3, "x" * 99)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (101, None)], "doc_id long, quality int")
    texts, found = training_sample(docs, labels, per_label=10, most_bytes=50)
    assert sorted(zip(texts, found)) == [(b"bad", 0)] * 10 + [(b"good", 1)] * 10


def test_excess_goes_to_sources_below_their_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 1000, 2), ("c", 1000, 1)], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in fill_targets(sources, 920, 2).collect()}
    assert got == {"a": 20, "b": 600, "c": 300}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), "abc"[i % 3] if i % 7 else None, "x") for i in range(2000)] + [(None, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    weights = spark.createDataFrame([("a", 5), ("b", 2), ("c", 1), (None, 5)], "source string, weight int")
    plan = {r["source"]: r for r in plan_mixture(measure(docs, 1), weights).collect()}
    assert abs(sum(r["target"] for r in plan.values()) - 1.5 * sum(r["source_size"] for r in plan.values())) < 1e-6
    mixed = mix_documents(docs)
    assert Counter(mixed.collect()) == Counter(mix_documents(docs.repartition(3)).collect())
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
    assert max(Counter(r["doc_id"] for r in mixed.collect()).values()) <= 2
    for source, r in plan.items():
        assert abs(taken[source] - r["target"]) <= 0.03 * r["source_size"]
    assert mix_documents(docs.limit(0)).count() == 0


def test_sources_of_few_documents_come_near_their_targets(spark):
    rows = [(100 * s + i, "w " * 50, f"s{s:02}") for s in range(12) for i in range(20)]
    rows += [(5000 + i, "w " * (900 if i < 3 else 10), "t") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    measured = measure(docs, 17)
    plan = {r["source"]: r for r in plan_mixture(measured, repeating_weights(measured)).collect()}
    assert sum(0.1 < r["part"] < 0.9 for r in plan.values()) > 3
    taken = Counter()
    for r in mix_documents(docs).collect():
        taken[r["source"]] += len(r["text"].split())
    for source, r in plan.items():
        assert abs(taken[source] - r["target"]) <= (450 if source == "t" else 25) + 1e-6


@pytest.mark.parametrize("in_shard", [8192, 400])
def test_nearest_vectors_with_ties_and_odd_rows(spark, monkeypatch, in_shard):
    monkeypatch.setattr(nearest_module, "SHARD", in_shard)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, []), (5100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").where(_usable(F.col("embedding")))
    assert table.count() == 1501
    found: dict[int, list] = {}
    for r in nearest(table.where("vec_id % 100 = 0"), build_index(table, 10), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    hits, wide = 0, vectors.astype(np.float64)
    for query, got in found.items():
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != query)[:10]
        assert got == sorted(got) and len(got) == 10
        hits += len({i for _, i in best} & {i for _, i in got})
        if query in (0, 100):
            assert got == best
    assert len(found) == 15 and hits >= 0.9 * 150
