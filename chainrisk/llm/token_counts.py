"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.llm.chunk_tokenizer import by_bytes, load_tokenizer
from chainrisk.sources.tables import read_table


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the ``tokenizers`` library without added special tokens,
    truncation or padding. A NULL text counts as empty: 0 bytes and 0 tokens.
    Input columns of the three names are replaced; repeated rows count alike.
    Texts cross to Python in Arrow batches, are encoded in groups of about equal
    size, and only their lengths come back.
    """

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            counts = [n for group in by_bytes(batch, 1 << 22) for n in tokenizer.count(group)]
            yield pa.array(counts, pa.int64())

    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": token_count("text"),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
