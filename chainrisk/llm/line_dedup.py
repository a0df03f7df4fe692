"""Removal of line passages that stand in the corpus more than once.

A rolling hash over the hashes of neighbouring lines cuts every text into chunks of
lines: where a chunk ends depends on its last two lines only, so a passage is cut
alike wherever it stands. Chunks that occur again go whole. What is left is
compared by windows of two lines, which extends each chunk line by line and finds
passages too short to hold one, so every repeated passage of two lines or more goes
up to the last line that it shares. Bytes are compared before anything is removed;
the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.llm.chunk_tokenizer import by_bytes
from chainrisk.llm.columns import document_columns
from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

CHUNK_LINES = 4  # a chunk ends after one line in so many, on average
_BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835
_SIZE = 1 << 128


def _filled(lines: list[str]) -> list[int]:
    """Where the lines that are not blank stand."""
    return [i for i, line in enumerate(lines) if line.strip()]


def cut_lines(text: str) -> list[list[str]]:
    """The lines of a text, each with the blank ones after it; the first also has those before it."""
    lines = text.split("\n")
    starts = [0, *_filled(lines)[1:]]
    return [lines[a:b] for a, b in zip(starts, [*starts[1:], len(lines)])]


def line_chunks(text: str) -> list[tuple[int, int, bytes, list[bytes]]]:
    """The first line, number of lines and hash of every chunk, and the hashes of the two-line windows that begin in it.

    Blank lines do not count, but belong to the hash of what surrounds them. The
    only line of a text is a window of its own.
    """
    lines = text.split("\n")
    filled, sums = _filled(lines), [0]
    for line in lines:
        sums.append((sums[-1] * _BASE + xxhash.xxh3_128_intdigest(line.encode())) % _SIZE)

    def rolled(first: int, last: int) -> int:
        return (sums[last + 1] - sums[first] * pow(_BASE, last + 1 - first, _SIZE)) % _SIZE

    windows = [rolled(a, b) for a, b in zip(filled, filled[1:] or filled)]
    starts = [0, *(i + 2 for i, window in enumerate(windows[:-1]) if window % CHUNK_LINES == 0)]
    return [
        (a, b - a, rolled(filled[a], filled[b - 1]).to_bytes(16), [window.to_bytes(16) for window in windows[a:b]])
        for a, b in zip(starts, [*starts[1:], len(filled)])
        if a < b
    ]


def _chunks(docs: DataFrame) -> DataFrame:
    """A row for every chunk of lines: its document and its ``turn``, ``place``, ``n`` lines, ``digest`` and ``windows``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in by_bytes(batch.column("text")):
                found = [(i, *chunk) for i, text in enumerate(texts, start) for chunk in line_chunks(text)]
                start += len(texts)
                of, *made = zip(*found) if found else [()] * 5
                of = pa.array(of, pa.int32())
                types = [pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary())]
                columns = [*(batch.column(c).take(of) for c in ("turn", "doc_id", "key")), *map(pa.array, made, types)]
                yield pa.RecordBatch.from_arrays(columns, ["turn", "doc_id", "key", "place", "n", "digest", "windows"])

    schema = "turn int, doc_id long, key long, place int, n int, digest binary, windows array<binary>"
    return docs.select("turn", "doc_id", "key", "text").mapInArrow(rows, schema)


def _at() -> Column:
    """Where a passage stands: documents come by ``turn``, then by id."""
    return F.struct("turn", "doc_id", "key", "place")


def _repeated(passages: DataFrame, name: str) -> DataFrame:
    """``digest`` and ``first``, the first place, of passages that stand at several."""
    places = passages.groupBy("digest").agg(F.min(_at()).alias("first"), F.max(_at()).alias("last"))
    # Written, so that a join with it may split the rows of a very frequent passage.
    return stored(places.where("first != last").select("digest", "first"), name)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """All occurrences of repeated chunks, and of repeated windows outside the chunks that are to go."""
    chunks = stored(_chunks(docs), "line-chunks")
    known = _repeated(chunks.where("n > 1"), "repeated-chunks")
    # Windows inside a chunk that goes have an earlier occurrence in its first one. The last one reaches beyond it.
    goes = F.coalesce(_at() > F.col("first"), F.lit(False))
    left = F.when(goes, F.slice("windows", F.col("n"), 1)).otherwise(F.col("windows"))
    windows = chunks.join(known, "digest", "left").select("turn", "doc_id", "key", "place", F.posexplode(left).alias("i", "window"), goes.alias("goes"), "n")
    place = F.col("place") + F.when(F.col("goes"), F.col("n") - 1).otherwise(F.col("i"))
    windows = stored(windows.select("turn", "doc_id", "key", place.alias("place"), F.lit(2).alias("n"), F.col("window").alias("digest")), "line-windows")
    columns = ["turn", "doc_id", "key", "place", "n", "digest", "first"]
    return chunks.join(known, "digest").select(columns).union(windows.join(_repeated(windows, "repeated-windows"), "digest").select(columns))


def _with_places(texts: DataFrame, passages: DataFrame, how: str) -> DataFrame:
    """Add ``found``, the ``place``, ``n`` and ``digest`` of each document's rows in ``passages``."""
    # No more than the lines of a document. Its id is compared apart, so that all joins use one exchange of the texts.
    found = F.collect_set(F.struct("doc_id", "place", "n", "digest")).alias("of_key_found")
    listed = passages.groupBy(F.col("key").alias("of_key")).agg(found)
    own = F.filter("of_key_found", lambda x: x["doc_id"].eqNullSafe(F.col("doc_id")))
    return texts.join(listed, F.col("key") == F.col("of_key"), how).select(*texts.columns, own.alias("found"))


def _differing(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The digests that passages of different bytes share."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in by_bytes(batch.column("text")):
                digests, passages = [], []
                for text, found in zip(group, batch.column("found").slice(start, len(group)).to_pylist()):
                    lines = text.split("\n")
                    filled = _filled(lines)
                    digests += [x["digest"] for x in found]
                    passages += ["\n".join(lines[filled[x["place"]] : filled[x["place"] : x["place"] + x["n"]][-1] + 1]) for x in found]
                start += len(group)
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(passages, pa.string())], ["digest", "passage"])

    compared = _with_places(texts, repeated, "inner").mapInArrow(rows, "digest binary, passage string").groupBy("digest")
    return compared.agg(F.min("passage").alias("low"), F.max("passage").alias("high")).where("low != high").select("digest")


def remove_repeated_lines(docs: DataFrame, last: str | None = None) -> DataFrame:
    """The columns of ``documents`` without repeated passages, with ``n_lines`` and ``n_removed_lines``.

    A passage has two lines or more, or is the only line of its document. The
    occurrence in the smallest ``doc_id`` stays, the first one within it; documents
    without ``doc_id`` come last. Blank lines go with the line before them. A NULL
    text stays NULL and empty texts stay empty, with one line. Rows equal in id and
    text are one document: both keep or lose the same lines. Other columns are
    dropped. Passages of equal digest but different bytes are left alone.

    ``last`` names a boolean column, which is kept: documents for which it is true
    come after all others. It must be the same in rows equal in id and text.
    """
    columns = document_columns(docs) + [last] * bool(last)
    # Documents without id come after those with one.
    turn = F.col("doc_id").isNull().cast("int") + (F.when(F.col(last), 2).otherwise(0) if last else 0)
    keyed = docs.select(*(c for c in columns if c != "n_chars"), F.xxhash64("doc_id", "text").alias("key"), turn.alias("turn"))
    repeated = stored(repeated_passages(keyed), "repeated-lines")
    texts = keyed.repartition("key")
    # In a run of equal lines, the window after the first one shares a line with it and is no repeat.
    after_first = _at() > F.col("first").withField("place", F.col("first.place") + 1)
    removed = repeated.where(after_first).join(_differing(texts, repeated), "digest", "left_anti")

    @F.arrow_udf("struct<text: string, n_lines: int, n_removed_lines: int>")
    def clean(texts: pa.Array, passages: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), passages.to_pylist()):
            n = 0 if text is None else text.count("\n") + 1
            if found:
                gone = {line for x in found for line in range(x["place"], x["place"] + x["n"])}
                left = [x for i, lines in enumerate(cut_lines(text)) if i not in gone for x in lines]
                out.append({"text": "\n".join(left), "n_lines": n, "n_removed_lines": n - len(left)})
            else:
                out.append({"text": text, "n_lines": n, "n_removed_lines": 0})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed_lines", pa.int32())]))

    # Called deterministic, it would run once more for a caller's filter on the counts, in workers of its own.
    cleaned = _with_places(texts, removed, "left").withColumn("clean", clean.asNondeterministic()("text", "found"))
    made = {"text": F.col("clean")["text"], "n_chars": F.length(F.col("clean")["text"]).cast("long")}
    kept = [made.get(c, F.col(c)).alias(c) for c in columns]
    return cleaned.select(*kept, F.col("clean")["n_lines"].alias("n_lines"), F.col("clean")["n_removed_lines"].alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the line passages that an earlier document has."""
    cleaned = remove_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")
