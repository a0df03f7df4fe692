"""Byte-level BPE that joins pairs everywhere at once, by an index of where each pair occurs.

The distinct words of a group of texts are laid out as one line of symbols. An
index maps every pair that the vocabulary can join to all its positions. Ranks are
taken in ascending order; each joins its pair at all positions still valid, and the
pairs that this makes enter the lists of their own ranks.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from chainrisk.llm.byte_bpe import WordSplitter
from chainrisk.llm.chunk_tokenizer import by_bytes
from chainrisk.llm.word_chunks import split_chunks
from chainrisk.sources.tables import read_table

GROUP_CHARS = 1 << 22  # texts encoded together
KEPT_WORDS = 250_000  # encodings held by a worker before it starts anew


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and that byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenDecoder:
    """The bytes of each token of a byte-level vocabulary."""

    def __init__(self, spec: dict):
        byte_of, vocab, added = byte_characters(), spec["model"]["vocab"], spec.get("added_tokens", [])
        tokens = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in added)]))
        for token, i in vocab.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        for t in added:
            tokens[t["id"]] = t["content"].encode()
        self._tokens = np.array(tokens, object)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self._tokens[ids].tolist()).decode("utf-8", "replace")


def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class PairIndexBpe:
    """Encodes with a ``tokenizers`` file of plain byte-level BPE."""

    def __init__(self, path: str):
        spec = read_vocabulary(path)
        model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        plain = (
            model.get("type", "BPE") == "BPE"
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        )
        if not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        byte_of, vocab = byte_characters(), model["vocab"]
        self._size = 1 + max([*vocab.values(), *(t["id"] for t in added)])
        self._added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile("|".join(map(re.escape, longest_first))) if added else None
        self._of_byte = np.zeros(256, np.int32)
        for c, b in byte_of.items():
            self._of_byte[b] = vocab[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        parts = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self._left, self._right, self._joined = parts.T
        # Joining all occurrences of a rank at once needs every part to have been made by an earlier rank.
        made = {int(j): rank for rank, j in reversed(list(enumerate(self._joined)))}
        if len(made) < len(merges) or any(made.get(int(p), -1) >= rank for rank, row in enumerate(parts) for p in row[:2]):
            raise ValueError(f"{path} lists a merge before its parts")
        codes = self._left * self._size + self._right
        self._rank_order = np.argsort(codes)
        self._codes = codes[self._rank_order]
        self._splitter = WordSplitter()
        self._known: dict[bytes, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for pairs that aren't joined."""
        codes = left * np.int64(self._size) + right
        at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        return np.where(self._codes[at] == codes, self._rank_order[at], -1)

    def join_pairs(self, symbols: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join pairs within words until none is left; the symbols that remain and their first positions."""
        n = len(symbols)
        # One more symbol at the end closes the line; it is also what the first symbol finds before it.
        symbols = np.append(symbols, -1).astype(np.int64)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n] = n
        first = np.zeros(n + 1, bool)
        first[word_starts] = first[n] = True
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """List the pairs that begin at these positions under their ranks."""
            at = at[~first[after[at]]]
            ranks = self._ranks(symbols[at], symbols[after[at]])
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            if len(ranks) > 1:
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, places in zip(ranks[[0, *cuts]].tolist() if len(ranks) else [], np.split(at, cuts)):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(places)

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            left, right = self._left[rank], self._right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            at = at[~first[after[at]]]
            if left == right and len(at) > 1:
                # In a row of equal symbols every second pair is joined, from the left.
                place = np.arange(len(at))
                begins = np.append(True, after[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self._joined[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            inner = at[~first[at]]
            enter(np.concatenate([before[inner], at]))
        left_over = np.flatnonzero(symbols[:n] >= 0)
        return symbols[left_over], left_over

    def _encode_new(self, chunks: list[bytes]) -> list[bytes]:
        """The packed ids of each chunk."""
        if not chunks:
            return []
        texts = [chunk.decode() for chunk in chunks]
        joined, starts = self._splitter.starts(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) > len(joined):  # from places of characters to those of bytes
            starts = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        ids, places = self.join_pairs(self._of_byte[data], starts)
        ends = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1) - 1
        last = np.searchsorted(places, ends)  # the line feed after each chunk is left out
        first = np.append(0, last[:-1] + 1)
        packed = ids.astype("<u4").tobytes()
        return [packed[4 * a : 4 * b] for a, b in zip(first.tolist(), last.tolist())]

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        chunks = split_chunks(texts)
        new = [word for word in chunks.words if word not in self._known]
        self._known.update(zip(new, self._encode_new(new)))
        return chunks.joined(list(map(self._known.__getitem__, chunks.words)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the strings of added tokens become their ids."""
        if not self._added_pattern:
            return self._encode_plain(texts)
        pieces = [self._added_pattern.split(text) for text in texts]
        encoded = iter(self._encode_plain([p for parts in pieces for p in parts]))
        result = []
        for text, parts in zip(texts, pieces):
            ids = [next(encoded)]
            if len(parts) > 1:
                for special in self._added_pattern.findall(text):
                    ids += [np.array([self._added[special]], "<u4"), next(encoded)]
            result.append(np.concatenate(ids) if len(ids) > 1 else ids[0])
        return result


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> PairIndexBpe:
    """One encoder per worker process, kept between tasks."""
    return PairIndexBpe(path)


@functools.lru_cache(maxsize=2)
def load_decoder(path: str) -> TokenDecoder:
    return TokenDecoder(read_vocabulary(path))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, as the ``tokenizers`` library gives them without begin and end tokens.

    A NULL or empty text has no ids; the string of an added token becomes its id.
    An input column ``token_ids`` is replaced; repeated rows are encoded alike, and
    an empty table gives an empty one.
    """
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(tokenizer_file)
        for batch in batches:
            at = 0
            for texts in by_bytes(batch.column("text"), GROUP_CHARS):
                ids = bpe.encode(texts)
                offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).view("<i4")))
                yield batch.slice(at, len(texts)).append_column("token_ids", lists)
                at += len(texts)

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def _id_lists(batch: pa.Array) -> Iterator[np.ndarray]:
    ids, offsets = batch.values.to_numpy().view("<u4"), batch.offsets.to_numpy()
    return (ids[a:b] for a, b in zip(offsets, offsets[1:]))


def decoded_text(token_ids: Column, tokenizer_file: str) -> Column:
    """The text that a list of ids stands for; added tokens give their strings."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(map(load_decoder(tokenizer_file).decode, _id_lists(batch)), pa.string())

    return decode(token_ids)


def ids_digest(token_ids: Column) -> Column:
    """Lower-case hex SHA-256 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in _id_lists(batch)], pa.string())

    return digest(token_ids)


def document_token_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: token count, digest of the ids, and digest of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(read_table(spark, tables, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(decoded_text(F.col("token_ids"), path), 256).alias("decoded_sha256"),
    )
