"""Texts cut into words by steps over whole arrays of bytes.

A chunk is a word with the space before it, the marks after a word, a character of
white space that is no such space, or a run of white space. Byte-level tokenizers never let a token cross
the start of a chunk, so each distinct chunk needs to be encoded only once.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
# An apostrophe is no mark here, as it can begin an ending such as 's.
_MARK = np.array([33 <= i < 127 and not chr(i).isalnum() and i != 39 for i in range(256)])


@dataclass
class Chunks:
    """The chunks of some texts, each distinct one held once."""

    words: list[bytes]
    codes: np.ndarray  # for each chunk, its place in ``words``
    first: np.ndarray  # for each text, where its chunks begin in ``codes``
    last: np.ndarray  # and end

    def sums(self, values: list[int]) -> np.ndarray:
        """For each text, the sum of its chunks' values."""
        totals = np.zeros(len(self.codes) + 1, np.int64)
        np.cumsum(np.array(values, np.int64)[self.codes], out=totals[1:])
        return totals[self.last] - totals[self.first]

    def joined(self, values: list[bytes], dtype: str = "<u4") -> list[np.ndarray]:
        """For each text, the arrays packed in its chunks' values, one after the other."""
        flat = np.frombuffer(b"".join(values), dtype)
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // flat.itemsize
        begins = np.cumsum(lengths) - lengths
        counts = lengths[self.codes]
        ends = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=ends[1:])
        at = np.repeat(begins[self.codes] - ends[:-1], counts)
        at += np.arange(len(at))
        found = flat[at]
        return [found[a:b] for a, b in zip(ends[self.first].tolist(), ends[self.last].tolist())]


def split_chunks(texts: list[str]) -> Chunks:
    """Cut texts into chunks; an empty text has none."""
    encoded = [t.encode() for t in texts]
    # A line feed is put after each text; it is a chunk of its own that belongs to none.
    joined = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1) - 1
    if not len(joined):
        return Chunks([], np.zeros(0, np.int32), ends, ends)
    white = _WHITE[joined]
    starts = np.ones(len(joined), bool)
    # White space begins a chunk at the start of its run and right before a word, a word after other white space than a space.
    starts[1:] = np.where(white[1:], ~white[:-1], white[:-1] & (joined[:-1] != 32))
    starts[:-1] |= white[:-1] & ~white[1:]
    starts[1:] |= _LETTER[joined[:-1]] & _MARK[joined[1:]]
    starts[ends] = True
    starts[ends[:-1] + 1] = True
    for i, text in enumerate(texts):
        if not text.isascii() and _WIDE_SPACE.search(text):
            begin = ends[i] - len(encoded[i])
            lengths = [len(chunk.encode()) for chunk in _CHUNK.findall(text)]
            starts[begin : ends[i]] = False
            starts[begin + np.cumsum([0, *lengths[:-1]])] = True
    at = np.flatnonzero(starts)
    offsets = pa.py_buffer(np.append(at, len(joined)))
    distinct = pa.Array.from_buffers(pa.large_binary(), len(at), [None, offsets, pa.py_buffer(joined)]).dictionary_encode()
    _, offsets, data = distinct.dictionary.buffers()
    at_word, data = np.frombuffer(offsets, np.int64)[: len(distinct.dictionary) + 1].tolist(), data.to_pybytes()
    words = [data[a:b] for a, b in itertools.pairwise(at_word)]
    after = np.searchsorted(at, ends)
    first = np.concatenate([[0], after[:-1] + 1])
    return Chunks(words, distinct.indices.to_numpy(), first, after)
