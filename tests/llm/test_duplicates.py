"""Removal of repeats against plain versions of the same definitions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chainrisk.operators.components import connected_components
from chainrisk.llm.line_dedup import cut_lines, line_chunks, remove_repeated_lines
from chainrisk.llm.repeated_strings import Stretches, SuffixOrder, find_repeats
from chainrisk.llm.simhash import drop_near_duplicates, fingerprint, fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, key string, owner string"


def _documents() -> list[tuple]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=5)) for _ in range(400)]
    line = lambda n=9: " ".join(rng.choices(words, k=n))
    passage = "\n".join(line() for _ in range(12))
    rows = [(i, "\n".join([line(), passage if i % 3 == 0 else line(60), line()]), None, "o") for i in range(12)]
    rows += [(20, rows[1][1], "k", None), (21, rows[1][1].replace("a", "b", 1), "k", None), (22, None, None, None), (23, "", None, None)]
    return [*rows, (24, "x" * 300, None, None), (25, "x" * 200, None, None), rows[2], (None, rows[4][1], None, None)]


def _plain_spans(rows: list[tuple], length: int) -> dict:
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    first: dict[bytes, float] = {}
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    for doc_id, data in texts:
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            first[part] = min(first.get(part, float("inf")), order(doc_id))
    found = {}
    for doc_id, data in texts:
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < order(doc_id):
                gone[i + 1 : i + length + 1] = True
        found[doc_id] = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
    return found


def test_spans_are_those_of_all_strings(spark):
    rows = _documents()
    got = {r["doc_id"]: [list(s) for s in r["spans"]] for r in find_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _plain_spans(rows, 50)
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gram_hashes_fill_five_bytes_only():
    data = np.random.default_rng(2).integers(0, 256, 5000).astype(np.uint8)
    found = Stretches(data, np.array([5000]), 50)
    for hashes in (found.after, found.before):
        assert not (hashes & 0xFFFFFF).any() and len(set(hashes.tolist())) == len(hashes)


def test_suffixes_come_out_in_byte_order():
    data = np.random.default_rng(1).integers(0, 3, 500).astype(np.uint8)
    starts = np.arange(450)
    order = SuffixOrder(data, 50)
    got = order.sort(starts, np.array([0, 200]))
    raw = data.tobytes()
    key = lambda i: raw[i : i + 50]
    assert got.tolist() == [*sorted(range(200), key=key), *sorted(range(200, 450), key=key)]
    assert order.common(np.array([0]), np.array([0])).tolist() == [50]


def test_repeated_passage_stays_in_the_first_document_only(spark):
    rows = _documents()
    passage = rows[0][1].split("\n")[3:11]
    got = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0]["text"] == rows[0][1] and got[0]["n_removed_lines"] == 0
    for doc_id in (3, 6, 9):
        lines = (got[doc_id]["text"] or "").split("\n")
        assert sum(line in lines for line in passage) < len(passage) / 2
        assert len(lines) + got[doc_id]["n_removed_lines"] == got[doc_id]["n_lines"]
    assert got[22]["text"] is None and got[23]["text"] == ""
    assert "\n".join(x for chunk in cut_lines(rows[0][1]) for x in chunk) == rows[0][1]


def test_short_passages_go_from_the_middle_of_documents(spark):
    own = lambda doc, part: [f"line {i} of part {part} in document {doc}" for i in range(3)]
    shared = {n: [f"shared line {i} of {n}" for i in range(n)] for n in (1, 2, 3, 4, 5, 6, 12)}
    rows = [(100 * n + doc, "\n".join([*own(n, doc), *lines, *own(-n, doc)])) for n, lines in shared.items() for doc in (1, 2)]
    spaced, run = "\n\none\n \n\ntwo\n\n", "same\nsame\nsame"
    rows += [(1, spaced), (2, spaced), (3, "alone"), (4, "alone\n"), (5, run), (6, run), (7, "x\none\n \n\ntwo\ny"), (8, "x\nalone\ny")]
    got = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n in shared:
        assert got[100 * n + 1]["n_removed_lines"] == 0
        left = [*own(n, 2), *(shared[n] if n == 1 else []), *own(-n, 2)]
        assert got[100 * n + 2]["text"] == "\n".join(left)
    texts = dict(rows)
    assert {i: got[i]["text"] for i in range(1, 9)} == {**{i: texts[i] for i in (1, 3, 5, 8)}, 2: "", 4: "", 6: "", 7: "x\ny"}
    assert all(got[i]["n_removed_lines"] == got[i]["n_lines"] for i in (2, 4, 6))


def _without_repeated_windows(texts: list[str]) -> list[list[str]]:
    """The lines left in texts without blank lines: of two equal neighbours seen before, both go."""
    first, left = {}, []
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i in range(max(1, len(lines) - 1)):
            at = first.setdefault(tuple(lines[i : i + 2]), (doc, i))
            if at[0] < doc or at[1] + 1 < i:
                gone |= {i, i + 1}
        left.append([line for i, line in enumerate(lines) if i not in gone])
    return left


def test_lines_left_are_those_of_a_plain_version(spark):
    rng = random.Random(11)
    texts = ["\n".join(rng.choices("abcdefghijklmnopqrst"[: rng.choice([2, 9, 20])], k=rng.choice([1, 2, 7, 30]))) for _ in range(150)]
    texts += [*texts[:20], "\n".join(texts[20:40]), "z\n" * 40 + "z", "z\n" * 90 + "z"]
    ids = [*range(len(texts) - 30), *[None]]
    texts = [*texts[-len(ids) + 1 :], texts[-1]]  # the last one has no id, and is a copy of one that has
    got = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    for doc_id, lines in zip(ids, _without_repeated_windows(texts)):
        assert got[doc_id]["text"] == "\n".join(lines)
    assert got[None]["text"] == ""


def test_a_filter_on_the_counts_cleans_no_text_twice(spark, capsys):
    docs = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    remove_repeated_lines(docs).where("n_removed_lines < n_lines").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_chunks_are_cut_alike_in_other_surroundings():
    lines = [f"line {i}" for i in range(200)]
    cut = lambda text: {digest for _, n, digest, _ in line_chunks(text)}
    whole, moved = cut("\n".join(lines)), cut("\n".join(["other", *lines[3:], "more"]))
    assert len(whole) > 20 and len(whole - moved) < 6


def test_near_copies_share_the_smallest_id(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r["first"]["doc_id"] for r in near_duplicates(fingerprints(docs)).collect()}
    prints = {row[0]: fingerprint(row[1] or "") & (2**64 - 1) for row in rows}
    reach = {a: {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3} for a in prints}
    for _ in prints:
        reach = {a: set().union(*(reach[b] for b in near)) for a, near in reach.items()}
    assert got == {a: min((b for b in near if b is not None), default=None) for a, near in reach.items()}
    kept = [r["doc_id"] for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted(set(got.values()))


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 50)]])
def test_components_name_the_smallest_node(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {**{i: 0 for i in range(31)}, 40: 40, 50: 40, 60: 40} if len(edges) > 1 else {}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)
