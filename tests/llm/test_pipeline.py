"""Stages of the corpus pipeline one after the other, on documents made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import drop_near_copies, drop_repeated_lines


def test_copies_leave_no_scraps(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    rows = []
    for n_lines in (2, 3, 6, 11, 12):
        lines = [" ".join(rng.choices(words, k=1200 // n_lines)) for _ in range(n_lines)]
        changed = [lines[0], lines[1] + " changed", *lines[2:]]
        rows += [(100 * n_lines + i, "\n".join(x)) for i, x in enumerate([lines, lines, changed, lines, changed])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(spark, drop_repeated_lines(spark, docs, ""), "").collect()
    assert sorted(map(tuple, kept)) == [row for row in rows if row[0] % 100 == 0]


def test_lines_of_near_copies_are_compared_too(spark):
    rng = random.Random(6)
    text = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(9)]
    added, own = ["a passage of", "two lines"], ["lines of", "another document"]
    rows = [(1, text), (2, [*text, *added, "only", "here"]), (3, [*own, *added]), (4, [*text, *added]), (5, [*own, "and", "more"])]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    cleaned = drop_repeated_lines(spark, docs, "")
    # Document 3 keeps the passage that the near copies have too, as only it stays.
    left = {r["doc_id"]: (r["text"].split("\n"), r["near_copy"]) for r in cleaned.collect()}
    assert left == {1: (text, False), 2: (["only", "here"], True), 3: ([*own, *added], False), 5: (["and", "more"], False)}
    kept = {r["doc_id"]: r["text"].split("\n") for r in drop_near_copies(spark, cleaned, "").collect()}
    assert kept == {1: text, 3: [*own, *added], 5: ["and", "more"]}
