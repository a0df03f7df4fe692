"""Token ids of a corpus in bit-packed files.

Each row of the files is a block of whole documents in corpus order. Its ids are
packed at the fewest bits that hold the vocabulary, so the id at position ``i``
of a block starts at bit ``i * bits``; with ``first_id`` any range of the corpus
is found by block and unpacked without reading what lies before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.llm.chunk_tokenizer import by_bytes, load_tokenizer
from chainrisk.session import run_dir
from chainrisk.sources.tables import read_table

BLOCK_IDS = 1 << 16  # a block closes with the document that reaches this many ids

BLOCK_SCHEMA = (
    "part int, first_id long, bits int, n_ids int, ids binary, doc_ids array<long>, doc_lengths array<int>"
)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive big-endian fields of ``bits`` bits."""
    width = -(-bits // 8)  # bytes that can hold an id
    octets = np.ascontiguousarray(ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - width :])
    if bits == 8 * width:
        return octets.tobytes()
    return np.packbits(np.unpackbits(octets, axis=1)[:, 8 * width - bits :]).tobytes()


def unpack_ids(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a packed block."""
    first, last = start * bits, stop * bits
    part = np.frombuffer(data, np.uint8, (last + 7) // 8 - first // 8, first // 8)
    fields = np.unpackbits(part)[first % 8 : first % 8 + last - first].reshape(-1, bits)
    wide = np.zeros((len(fields), 32), np.uint8)
    wide[:, 32 - bits :] = fields
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every text, append ``end_id``, and write the blocks in ascending ``doc_id`` order.

    A NULL text is an empty one and holds only the end id. Documents without
    ``doc_id`` come first; rows that repeat an id are all written, next to each
    other. Other columns are ignored. An empty table gives files without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        bits = max(tokenizer.size - 1, end_id).bit_length()
        part, first = TaskContext.get().partitionId(), 0
        names, lengths, held, n = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = (part, first, bits, n, pack_ids(np.concatenate(held), bits), names, lengths)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], fields)

        fields = ["part", "first_id", "bits", "n_ids", "ids", "doc_ids", "doc_lengths"]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for group in by_bytes(batch.column("text"), 1 << 22):
                for ids in tokenizer.encode(group):
                    names.append(next(doc_ids))
                    lengths.append(len(ids) + 1)
                    held += [ids, np.array([end_id], "<u4")]
                    n += len(ids) + 1
                    if n >= BLOCK_IDS:
                        yield block()
                        first += n
                        names, lengths, held, n = [], [], [], 0
        if n:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``, ``ids_crc32``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack_ids(b["ids"], b["bits"], 0, b["n_ids"])
                ends = np.cumsum(b["doc_lengths"])
                starts = ends - b["doc_lengths"]
                crc = [zlib.crc32(ids[i:j].tobytes()) for i, j in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["part"]] * len(ends), pa.int32()),
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(b["first_id"] + starts, pa.int64()),
                        pa.array(b["doc_lengths"], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.view("<i4"))),
                        pa.array(crc, pa.int64()),
                    ],
                    ["part", "doc_id", "start_in_part", "n_tokens", "token_ids", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each file part: how many ids the parts before it hold.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    schema = "part int, doc_id long, start_in_part long, n_tokens long, token_ids array<int>, ids_crc32 long"
    return (
        blocks.mapInArrow(documents, schema)
        .join(offsets, "part")
        .select("doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids", "ids_crc32")
    )


def document_token_files(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and say where each document lies in them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), tokenizer, path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
