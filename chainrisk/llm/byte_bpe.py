"""Byte-level BPE encoding and decoding from a rank file.

Texts are split into words by a small automaton instead of a regular expression.
Every character is a function from automaton state to automaton state, and such
functions compose associatively, so numpy scans many stretches of text at once.
Each distinct word is merged once and kept, up to a bound.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from chainrisk.llm.chunk_tokenizer import by_bytes
from chainrisk.sources.tables import read_table

KEPT_WORDS = 400_000  # merged words held by a worker before it starts anew

# Character classes. s, t, m, d, r, v, e and l are letters that can follow an
# apostrophe in 's 't 'm 'd 're 've 'll.
LETTER, SINGLE, R_OR_V, E, L, NUMBER, MARK, APOSTROPHE, SPACE, OTHER_SPACE, END = range(11)
_LETTERS = (LETTER, SINGLE, R_OR_V, E, L)
_WHITE = (SPACE, OTHER_SPACE)

# States: what the current token is. CLOSED: the next character starts a token.
# QUOTE: an apostrophe that started one. CUT_SHORT: 'r, 'v or 'l before its last letter.
CLOSED, IN_LETTERS, IN_NUMBER, IN_MARKS, QUOTE, AFTER_SPACE, IN_SPACE, CUT_SHORT = range(8)


def _step(state: int, now: int, ahead: int) -> tuple[int, bool]:
    """The state after a character of class ``now``, and whether it starts a token."""
    if now == END:
        return CLOSED, True
    if now in _LETTERS:
        if state == CUT_SHORT or state == QUOTE and now == SINGLE:
            return CLOSED, False
        if state == QUOTE and (now, ahead) in ((R_OR_V, E), (L, L)):
            return CUT_SHORT, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_SPACE)
    if now == NUMBER:
        return IN_NUMBER, state not in (IN_NUMBER, AFTER_SPACE)
    if now in (MARK, APOSTROPHE):
        joins = state in (IN_MARKS, QUOTE, AFTER_SPACE)
        return (QUOTE if now == APOSTROPHE and not joins else IN_MARKS), not joins
    # The last white space before a word is left to that word, or stands alone.
    if ahead in _WHITE or ahead == END:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_SPACE if now == SPACE else CLOSED), True


class WordSplitter:
    """Finds where the tokens of the split pattern start, for many texts at once."""

    def __init__(self) -> None:
        kinds = {"L": LETTER, "N": NUMBER}
        classes = [kinds.get(unicodedata.category(chr(i))[0], MARK) for i in range(sys.maxunicode + 1)]
        self._classes = np.array([*classes, END], np.uint8)
        for chars, kind in (
            ("stmd", SINGLE), ("rv", R_OR_V), ("e", E), ("l", L), ("'", APOSTROPHE), (" ", SPACE),
            ("\t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", OTHER_SPACE),
            (map(chr, range(0x2000, 0x200B)), OTHER_SPACE),
        ):
            self._classes[[ord(c) for c in chars]] = kind
        steps = [[_step(s, now, ahead) for s in range(8)] for now in range(11) for ahead in range(11)]
        self._starts = np.array([[start for _, start in row] for row in steps]).ravel()
        # All functions that compositions of single steps can give, numbered.
        numbers = {tuple(range(8)): 0}
        single = [numbers.setdefault(tuple(s for s, _ in row), len(numbers)) for row in steps]
        known = list(numbers)
        for f in known:
            for g in [known[i] for i in set(single)]:
                if (h := tuple(g[s] for s in f)) not in numbers:
                    numbers[h] = len(numbers)
                    known.append(h)
        self._function = np.array(single, np.int32)
        self._apply = np.array(known, np.int32)
        self._n = len(known)
        self._then = np.array([[numbers[tuple(g[s] for s in f)] for g in known] for f in known], np.int32).ravel()

    def starts(self, texts: list[str]) -> tuple[str, np.ndarray]:
        """The texts joined with one character after each, and the token starts in it, those characters included."""
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").copy()
        points[np.cumsum([len(t) + 1 for t in texts]) - 1] = sys.maxunicode + 1
        kinds = self._classes[points]
        symbols = kinds * np.int32(11)
        symbols[:-1] += kinds[1:]
        symbols[-1] += END
        # Each row is a stretch of text; column j of all rows is handled at once.
        width = max(1, int(len(symbols) ** 0.5))
        rows = -(-len(symbols) // width)
        functions = np.zeros(rows * width, np.int32)
        functions[: len(symbols)] = self._function[symbols]
        columns = np.ascontiguousarray(functions.reshape(rows, width).T)
        whole = columns[0]
        for column in columns[1:]:
            whole = self._then[whole * self._n + column]
        state, entry = CLOSED, np.empty(rows, np.int32)
        for i, f in enumerate(whole.tolist()):
            entry[i] = state
            state = self._apply[f, state]
        before = np.empty_like(columns)
        apply = self._apply.ravel()
        for j, column in enumerate(columns):
            before[j] = entry
            entry = apply[column * 8 + entry]
        states = before.T.ravel()[: len(symbols)]
        return joined, np.flatnonzero(self._starts[symbols * 8 + states])


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


class RankDecoder:
    """The bytes that ids stand for; holds nothing that only encoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self._tokens = np.array(tokens, object)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._tokens[ids].tolist())


class ByteBpe(RankDecoder):
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        self._ranks = read_ranks(path)
        super().__init__(self._ranks)
        self._splitter = WordSplitter()
        self._known: dict[str, bytes] = {}
        self._lengths = np.array([len(t) for t in self._tokens], np.int32)

    def merge(self, word: bytes) -> list[int]:
        """Join the neighbouring parts of lowest rank, the leftmost first, until no pair has a rank."""
        ranks = self._ranks
        if word in ranks:
            return [ranks[word]]
        ends = list(range(1, len(word) + 1))  # of the part that starts at each place; 0 once joined to its left
        previous = list(range(-1, len(word) - 1))
        pairs: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if (middle := ends[at]) < len(word) and (rank := ranks.get(word[at : ends[middle]])) is not None:
                heapq.heappush(pairs, (rank, at, ends[middle]))

        for at in range(len(word) - 1):
            offer(at)
        while pairs:
            _, at, end = heapq.heappop(pairs)
            middle = ends[at]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of its parts has been joined to another since
            ends[at], ends[middle] = end, 0
            if end < len(word):
                previous[end] = at
                offer(at)
            if at:
                offer(previous[at])
        ids, at = [], 0
        while at < len(word):
            ids.append(ranks[word[at : ends[at]]])
            at = ends[at]
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        joined, starts = self._splitter.starts(texts)
        at = starts.tolist()
        words = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
        known = self._known
        for word in set(words).difference(known):
            known[word] = np.array(self.merge(word.encode("utf-8", "surrogatepass")), "<i4").tobytes()
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) - 1).tolist()
        found = zip([0, *(e + 1 for e in ends)], ends)  # the character after each text is left out
        return [np.frombuffer(b"".join(map(known.__getitem__, words[a:b])), "<i4") for a, b in found]

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset in the text at which each token ends."""
        return np.cumsum(self._lengths[ids], dtype=np.int32)


@functools.lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """One encoder per worker process, kept between tasks."""
    return ByteBpe(path)


@functools.lru_cache(maxsize=2)
def load_decoder(path: str) -> RankDecoder:
    return RankDecoder(read_ranks(path))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``tokens``: a struct of ``ids`` and ``ends``, the byte offset at which each token ends.

    A NULL or empty text has no tokens. An input column ``tokens`` is replaced;
    repeated rows are encoded alike. Strings of special tokens are ordinary text.
    """
    docs = docs.drop("tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(rank_file)
        for batch in batches:
            at = 0
            # A batch has many more tokens than rows, so it is returned in parts.
            for texts in by_bytes(batch.column("text"), 1 << 19):
                ids = bpe.encode(texts)
                offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
                lists = [
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)))
                    for values in (ids, [bpe.token_ends(x) for x in ids])
                ]
                tokens = pa.StructArray.from_arrays(lists, ["ids", "ends"])
                yield batch.slice(at, len(texts)).append_column("tokens", tokens)
                at += len(texts)

    tokens_type = StructType().add("ids", ArrayType(IntegerType())).add("ends", ArrayType(IntegerType()))
    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("tokens", tokens_type)]))


def decoded_bytes(tokens: Column, rank_file: str) -> Column:
    """The text bytes of a ``tokens`` struct; the last offset must be their number."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array, sizes: pa.Array) -> pa.Array:
        ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        texts = pa.array((load_decoder(rank_file).decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])), pa.binary())
        if not pc.binary_length(texts).equals(sizes):
            raise ValueError("the ids and the token offsets belong to different texts")
        return texts

    # Of the offsets only the last one is sent, as a batch has many more tokens than rows.
    return decode(tokens["ids"], F.coalesce(F.get(tokens["ends"], F.size(tokens["ends"]) - 1), F.lit(0)))


def bytes_digest(data: Column) -> Column:
    """Lower-case hex SHA-256, worked out next to the Python step that makes ``data``, so that only digests leave it."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array((hashlib.sha256(x.as_buffer()).hexdigest() for x in batch), pa.string())

    return digest(data)


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"), ranks)
    ids = F.col("tokens")["ids"]
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        bytes_digest(decoded_bytes(F.col("tokens"), ranks)).alias("decoded_sha256"),
    )
