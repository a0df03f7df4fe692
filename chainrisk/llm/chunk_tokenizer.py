"""A tokenizer file applied to many texts, each distinct word encoded once.

Byte-level BPE never lets a token cross the gap before a word, so a text may be
cut there and its parts encoded apart. Words repeat, so their encodings are kept
between batches, up to a bound, and only new ones go to the library.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from chainrisk.llm.word_chunks import SPACE, Chunks, split_chunks

_CUT = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")

# A word of Latin letters, or ASCII marks; an apostrophe can begin an ending such as 's.
_LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]")
_PLAIN = re.compile(f" ?{_LATIN.pattern}+|[!-&(-/:-@\\[-`{{-~]+")

SECTION_CHARS = 1 << 20  # longer texts are cut into sections
KEPT_CHUNKS = 1_000_000  # encodings held by a worker before it starts anew


class ChunkTokenizer:
    """Encodes texts as the ``tokenizers`` library does with the file at ``path``.

    Files whose splitting isn't plain byte-level BPE, and sections that hold a
    special token's string, go to the library uncut.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker a core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        self._cuts = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(re.search(r"\s", s) for s in self._special)
        )
        self.size = max(self._library.get_vocab(with_added_tokens=True).values()) + 1
        self._model = self._library.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._alphabet = {
            ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x250)) if c == " " or _LATIN.match(c)
        }
        self._ids: dict[bytes, bytes] = {}
        self._counts: dict[bytes, int] = {}

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, chunks: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each chunk and its ids, in any order."""
        # A plain word, or marks alone, are what the split pattern finds: the model takes them as they are.
        plain = list(filter(_PLAIN.fullmatch, chunks))
        tokenize = self._model.tokenize
        for chunk, word in zip(plain, "\n".join(plain).translate(self._alphabet).split("\n")):
            yield chunk, [t.id for t in tokenize(word)]
        rest = list(itertools.filterfalse(_PLAIN.fullmatch, chunks))
        yield from zip(rest, self._whole(rest))

    def _sections(self, text: str) -> Iterator[str]:
        at = 0
        while self._cuts and len(text) - at > SECTION_CHARS and (cut := _CUT.search(text, at + SECTION_CHARS)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def _look_up(self, texts: list[str], known: dict, keep: Callable) -> tuple[Chunks, list]:
        """The chunks of the texts, and what ``keep`` left of each distinct one's ids in ``known``."""
        if len(known) > KEPT_CHUNKS:
            known.clear()
        chunks = split_chunks(texts)
        new = [word.decode() for word in chunks.words if word not in known]
        known.update((chunk.encode(), keep(ids)) for chunk, ids in self._encode_new(new))
        return chunks, list(map(known.__getitem__, chunks.words))

    def _by_section(self, texts: list[str], encode: Callable, whole: Callable) -> Iterator[list]:
        """For each text, the results of its sections: of ``encode`` for all that may be cut, else of ``whole``."""
        sections = [list(self._sections(text)) for text in texts]
        flat = [section for parts in sections for section in parts]
        cut = [self._cuts and not any(s in section for s in self._special) for section in flat]
        found = iter(encode([section for section, c in zip(flat, cut) if c]))
        results = (next(found) if c else whole(self._whole([section])[0]) for section, c in zip(flat, cut))
        for parts in sections:
            yield list(itertools.islice(results, len(parts)))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""

        def counts(sections: list[str]) -> list[int]:
            chunks, lengths = self._look_up(sections, self._counts, len)
            return chunks.sums(lengths).tolist()

        return list(map(sum, self._by_section(texts, counts, len)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""

        def ids(sections: list[str]) -> list[np.ndarray]:
            chunks, packed = self._look_up(sections, self._ids, lambda found: array("I", found).tobytes())
            return chunks.joined(packed)

        parts = self._by_section(texts, ids, lambda found: np.array(found, "<u4"))
        return [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    return ChunkTokenizer(path)


def by_bytes(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive groups of about ``most`` characters; NULL becomes empty text."""
    group: list[str] = []
    size = 0
    for at in range(0, len(texts), 100):
        for text in texts.slice(at, 100).to_pylist():
            group.append(text or "")
            size += len(group[-1])
            if size >= most:
                yield group
                group, size = [], 0
    if group:
        yield group
