"""Phrases whose words occur together more often than their parts suggest.

A phrase can only be frequent where its shorter phrases are. The frequent phrases
of one length are sent to all tasks as double-array tries; there all positions of
the texts advance through the trie at once, one word a level, and the positions
whose neighbours are accepted too hold the candidates that are one or two words
longer. Each task counts its own, and the counts are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators.rows import first_n_per_key
from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

LEAST_COUNT = 30
LONGEST = 4  # words
GROUP_CHARS = 1 << 22  # texts counted together
TRIE_PHRASES = 1 << 21  # phrases sent to the tasks at most
SLICES = 1 << 10

WORD, GAP, BREAK = range(3)
_KIND = np.full(256, WORD, np.uint8)
_KIND[[0x20, 0x09]] = GAP
_KIND[[*b".,;:!?\n\v\f\r"]] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each position's word, and the number of the piece it stands in."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kind = _KIND[joined]
    inside = kind == WORD
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    ends = np.flatnonzero(inside & np.append(~inside[1:], True)) + 1
    offsets = np.append(0, np.cumsum(ends - starts))
    letters = _LOWER[joined[inside]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    found = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    pieces = np.cumsum(kind == BREAK, dtype=np.int32)[starts]
    return found.dictionary, found.indices.to_numpy().astype(np.int64), pieces


class PhraseTrie:
    """Phrases of one length in two arrays: word ``w`` leads from state ``s`` to ``base[s] + w`` if that one's ``check`` is ``s``.

    Where there are too many phrases, only those of some first words are held,
    chosen by hash; a phrase with another first word may be frequent.
    """

    def __init__(self, phrases: list[list[str]], length: int, slices: int = SLICES):
        self._slices = slices
        self.length = length
        self._words = pa.array(sorted({word for phrase in phrases for word in phrase}), pa.large_string())
        ids = pc.index_in(pa.array([w for p in phrases for w in p], pa.large_string()), self._words)
        ids = np.unique(ids.to_numpy().reshape(-1, self.length).astype(np.int64), axis=0)
        size = 4 * (len(self._words) + len(ids)) + 4
        self._base, self._check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self._check[0] = 0  # the root, which no word leads to
        self._random = np.random.default_rng(0)
        states = np.zeros(len(ids), np.int64)
        for level in range(self.length):
            edges, phrase_edge = np.unique(np.column_stack([states, ids[:, level]]), axis=0, return_inverse=True)
            self._place(edges)
            states = self._base[states] + ids[:, level]

    def _place(self, edges: np.ndarray) -> None:
        """Give each state a base at which the cells of all its words are free, states of many words first."""
        parents, first, counts = np.unique(edges[:, 0], return_index=True, return_counts=True)
        for i in np.argsort(-counts, kind="stable"):
            if counts[i] == 1:
                break
            parent, words = parents[i], edges[first[i] : first[i] + counts[i], 1]
            while True:
                room = len(self._check) - words[-1]
                tries = self._random.integers(1 - words[0], room, 64)
                free = np.flatnonzero((self._check[tries[:, None] + words] < 0).all(axis=1))
                if len(free):
                    break
                self._base = np.append(self._base, np.zeros_like(self._base))
                self._check = np.append(self._check, np.full_like(self._check, -1))
            self._base[parent] = tries[free[0]]
            self._check[tries[free[0]] + words] = parent
        single = first[counts == 1]
        cells = np.flatnonzero(self._check < 0)[: len(single)]
        self._base[edges[single, 0]] = cells - edges[single, 1]
        self._check[cells] = edges[single, 0]

    def accepts(self, words: pa.Array, codes: np.ndarray) -> np.ndarray:
        """For each position, whether the phrase that begins there may be frequent."""
        ids = pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)[codes]
        states = np.zeros(len(codes), np.int64)
        for level in range(self.length):
            at = np.flatnonzero(states >= 0)
            at = at[at < len(codes) - level]
            word = ids[at + level]
            following = self._base[states[at]] + word
            inside = (word >= 0) & (following >= 0) & (following < len(self._check))
            following[~inside] = 0
            reached = inside & (self._check[following] == states[at]) & (following > 0)
            states = np.full(len(codes), -1)
            states[at[reached]] = following[reached]
        accepted = states >= 0
        if self._slices < SLICES:
            held = [slice_of(word) < self._slices for word in words.to_pylist()]
            accepted |= ~np.array(held, bool)[codes]
        return accepted


def slice_of(word: str) -> int:
    """The same slice as ``pmod(xxhash64(word), SLICES)`` in Spark."""
    return xxhash.xxh64_intdigest(word.encode(), seed=42) % SLICES


def count_groups(texts: list[bytes], trie: PhraseTrie | None, longest: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, phrases and counts of the candidates longer than those of ``trie``, up to ``longest`` words."""
    words, codes, pieces = split_words(texts)
    if trie is None:
        yield 1, words, np.bincount(codes, minlength=len(words))
        return
    accepted = trie.accepts(words, codes)
    at, ids = np.arange(len(codes)), codes
    for length in range(2, longest + 1):
        # A phrase of this length begins where all phrases of the trie's length in it are accepted.
        last = at + length - 1
        fits = last < len(codes)
        at, last = at[fits], last[fits]
        fits = (pieces[at] == pieces[last]) & accepted[last - (trie.length - 1)]
        if length == trie.length + 1 or length == 2:
            fits &= accepted[at]
        at, last = at[fits], last[fits]
        if not len(at):
            return
        distinct, states = np.unique(ids[at] * len(words) + codes[last], return_inverse=True)
        if length > trie.length:
            example = np.empty(len(distinct), np.int64)
            example[states] = at
            parts = [words.take(pa.array(codes[example + i])) for i in range(length)]
            yield length, pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), np.bincount(states)
        ids = np.full(len(codes), -1)
        ids[at] = states


def count_phrases(docs: DataFrame, tries: dict[str, PhraseTrie] | None, longest: int) -> DataFrame:
    """``lang, words, phrase, n``: how often each candidate occurs in ``docs`` (``lang``, ``text``)."""
    sent = docs.sparkSession.sparkContext.broadcast(tries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            texts = held.pop(lang)
            sizes.pop(lang)
            trie = None if sent.value is None else sent.value.get(lang)
            if sent.value is not None and trie is None:
                return  # no phrase of this language is frequent
            for length, phrases, counts in count_groups(texts, trie, longest):
                for start in range(0, len(phrases), 100_000):
                    part = phrases.slice(start, 100_000).cast(pa.string())
                    columns = [pa.repeat(lang, len(part)), pa.repeat(pa.scalar(length, pa.int32()), len(part)), part]
                    columns.append(pa.array(counts[start : start + len(part)]))
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])

        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                    held.setdefault(lang, []).append(text)
                    sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                    if sum(sizes.values()) >= GROUP_CHARS:
                        yield from counted(max(sizes, key=sizes.get))
        for lang in list(held):
            yield from counted(lang)

    found = docs.mapInArrow(count, "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def build_tries(frequent: DataFrame, most: int) -> dict[str, PhraseTrie]:
    """One trie a language of the phrases in ``frequent``, of at most about ``most`` phrases in all."""
    total = frequent.count()
    slices = SLICES if total <= most else SLICES * most // total
    words = F.split("phrase", " ")
    held = frequent.where(F.pmod(F.xxhash64(words[0]), F.lit(SLICES)) < slices).select("lang", words.alias("words"))
    table = held.toArrow()
    tries = {}
    for lang, length in frequent.select("lang", "words").distinct().collect():
        phrases = table.filter(pc.equal(table["lang"], lang))["words"].to_pylist()
        tries[lang] = PhraseTrie(phrases, length, slices)
    return tries


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, most: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``lang, words, phrase, n`` of all phrases that occur ``least`` times or more, and ``lang, n``: all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(count_phrases(texts, None, 1), "word-counts")
    found = words.where(F.col("n") >= least)
    everything = found
    for longest in (2, LONGEST):
        counted = count_phrases(texts, build_tries(found, most), longest)
        found = stored(counted.where(F.col("n") >= least), "phrase-counts")
        everything = everything.union(found)
    return everything, words.groupBy("lang").agg(F.sum("n").alias("n"))


def _joined(words: F.Column, start: F.Column, length: F.Column) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, most: int = TRIE_PHRASES) -> DataFrame:
    """The phrases of two to four words that hold together best, ``top`` for each language.

    A phrase is cut in two where that explains it best: ``score`` is two million
    times its count over the counts of the parts, for the cut that makes it least.
    Phrases that occur mostly inside a longer one are left out. Texts without a
    language count as ``und``; NULL and empty texts hold no words. Repeated rows
    count as often as they occur, and other columns are ignored. An empty table
    gives no rows. The result does not depend on ``most``, the phrases sent to the
    tasks at once; beyond it, more candidates are counted.
    """
    frequent, totals = frequent_phrases(docs, least, most)
    words = F.split("phrase", " ")
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*",
        _joined(words, F.lit(1), F.col("k")).alias("left"),
        _joined(words, F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
    )
    counts = frequent.select("lang", "phrase", "n")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("explode(flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> struct(i, m)))))")
    inner = phrases.where("words > 2").select("lang", "a", words.alias("w"), spans.alias("span"))
    inner = inner.select("lang", _joined(F.col("w"), F.col("span.i"), F.col("span.m")).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    part = F.expr("coalesce(cast(longer AS decimal(20, 0)) * 100 >= cast(a AS decimal(20, 0)) * 80, false)")
    whole = scored.join(longer, ["lang", "phrase"], "left").where(~part)
    whole = whole.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))
    best = first_n_per_key(whole, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables, "documents"))
