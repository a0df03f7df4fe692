"""Near-duplicate documents by SimHash.

A fingerprint has the bits that most of a document's word shingles have in their
hashes. Documents whose fingerprints differ in few bits are near copies. Equal
fingerprints are compared once. The others meet where enough of their bit blocks
agree, and are compared there with their bits stored vertically: one operation
updates the distances of many pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.llm.chunk_tokenizer import by_bytes
from chainrisk.llm.columns import document_columns
from chainrisk.operators.components import connected_components
from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

TILE = 2048  # fingerprints of a large meeting are dealt to tiles of about this size
PLANES_AT_ONCE = 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()  # splits at the six ASCII white spaces, lowers A-Z only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    n, counts = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 20_000), np.uint64)):
        n += len(part)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``key`` (tells rows of equal id apart by their text) and ``fingerprint``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for part in by_bytes(texts) for t in part], pa.int64())

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), simhash("text").alias("fingerprint"))


def near_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group at most ``radius`` bits apart.

    ``prints`` holds the groups one after the other, the largest first. Links that
    join nothing new are left out, so there are fewer than fingerprints.
    """
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1).T
    width = n // 8 + 2
    # Plane b of a shift holds bit b of eight fingerprints in each byte, from that row on.
    planes = np.zeros((8, 64, width), np.uint8)
    for shift in range(8):
        packed = np.packbits(bits[:, shift:], axis=1)
        planes[shift, :, : packed.shape[1]] = packed
    left_in_group = np.repeat(np.cumsum(sizes), sizes) - np.arange(n) - 1
    root = np.arange(n)
    n_counters = max(1, radius.bit_length())
    for step in range(1, int(sizes[0]) if n else 0):
        rows = int(sizes[sizes > step].sum())
        near = np.packbits(left_in_group[:rows] >= step)
        first, at = len(near), step // 8
        other = planes[step % 8][:, at : at + first]
        near = near[: other.shape[1]]
        first = len(near)
        counters = np.zeros((n_counters, first), np.uint8)
        for plane in range(0, 64, PLANES_AT_ONCE):
            for carry in planes[0][plane : plane + PLANES_AT_ONCE, :first] ^ other[plane : plane + PLANES_AT_ONCE]:
                for counter in counters:
                    carry, counter[:] = counter & carry, counter ^ carry
                near &= ~carry  # more than the counters hold
            if not near.any():
                break
        else:
            i = np.flatnonzero(np.unpackbits(near)[:rows])
            i = i[(np.bitwise_count(prints[i] ^ prints[i + step]) <= radius) & (root[i] != root[i + step])]
            for a, b in zip(i.tolist(), (i + step).tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while len(i) and (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def _meetings(radius: int) -> list[int]:
    """Masks over bit blocks: prints within ``radius`` bits agree under at least one of them."""
    edges = [64 * i // (2 * radius) for i in range(2 * radius + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, radius)]


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """``a`` and ``b``: enough links between distinct fingerprints to join all that are near."""
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    met = [
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("shared"))
        for i, m in enumerate(_meetings(radius))
    ]
    meetings = prints.select("fingerprint", F.explode(F.array(*met)).alias("m")).select("fingerprint", "m.*")
    sizes = meetings.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1")
    # Members of a large meeting are dealt to tiles, and every two tiles meet once.
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.hash("fingerprint"), tiles)
    pair = F.explode(F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(t, own).alias("t"), F.greatest(t, own).alias("u"))))
    groups = ["mask", "shared", "t", "u"]
    dealt = meetings.join(sizes, ["mask", "shared"]).withColumn("pair", pair).select("mask", "shared", "pair.*", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)))
            sizes = np.diff(starts, append=len(rows))
            order = np.argsort(-sizes, kind="stable")
            by_size = np.repeat(starts[order] - np.cumsum(sizes[order]) + sizes[order], sizes[order]) + np.arange(len(rows))
            a, b = near_pairs(rows[by_size, 4].astype(np.int64).view(np.uint64), sizes[order], radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([*held, rows])
            if not len(rows):
                continue
            # The last group may go on in the next batch.
            same = (rows[:, :4] == rows[-1, :4]).all(axis=1)
            cut = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
            held = [rows[cut:]]
            if cut:
                yield links(rows[:cut])
        if held:
            yield links(held[0])

    # Partitions by the whole group key keep a group's rows together and in order.
    return dealt.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(compare, "a long, b long")


def near_duplicates(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``first``, the smallest ``doc_id`` and its ``key`` among all that are reached by links.

    ``prints`` comes from :func:`fingerprints`. Texts without words share the
    fingerprint 0 and are linked like any others. A document without ``doc_id``
    comes after those with one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("own")), "fingerprints")
    components = connected_components(_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = placed.groupBy("component").agg(F.min("own").alias("first"))
    return prints.join(placed.join(firsts, "component").select("fingerprint", "first"), "fingerprint")


def _first_keys(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``kept``, the keys of the documents that come first among their near copies."""
    linked = near_duplicates(stored(fingerprints(docs, shingle_words), "simhash"), radius)
    kept = linked.where((F.col("first.key") == F.col("key")) & F.col("first.doc_id").eqNullSafe(F.col("doc_id")))
    return kept.select(F.col("key").alias("kept")).distinct()


def mark_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The columns of ``documents`` with ``near_copy``: whether the document has a near copy with a smaller ``doc_id``.

    NULL and empty texts are one group. Rows equal in id and text are marked alike.
    """
    columns = document_columns(docs)
    keyed = docs.select(*columns, F.xxhash64("doc_id", "text").alias("key"))
    marked = keyed.join(_first_keys(docs, shingle_words, radius), F.col("key") == F.col("kept"), "left")
    return marked.select(*columns, F.col("kept").isNull().alias("near_copy"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``.

    NULL and empty texts are one group. Of rows equal in id and text one stays.
    Columns other than those of ``documents`` are dropped.
    """
    columns = document_columns(docs)
    kept = _first_keys(docs, shingle_words, radius)
    keyed = docs.select(*columns, F.xxhash64("doc_id", "text").alias("key"))
    one = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(kept, F.col("key") == F.col("kept")).withColumn("n", one).where("n = 1").select(columns)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    prints = stored(fingerprints(read_table(spark, tables, "documents")), "simhash")
    as_hex: Column = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(prints).select(
        "doc_id", as_hex.alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )
