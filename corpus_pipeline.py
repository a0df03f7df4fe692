"""Cleans, de-duplicates, mixes and encodes ``documents`` in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
and read again as the next stage's ``docs``. All stages but the last return the
columns of ``documents``; the line stage adds ``near_copy`` for the one after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.llm.byte_bpe import encode_texts
from chainrisk.llm.columns import document_columns
from chainrisk.llm.line_dedup import remove_repeated_lines
from chainrisk.llm.mixing import mix_documents
from chainrisk.llm.quality_rules import judge_documents
from chainrisk.llm.simhash import drop_near_duplicates, mark_near_duplicates
from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents, and the failing lines of the others."""
    columns = document_columns(docs)
    kept = judge_documents(docs.select(columns)).where("kept")
    cleaned = kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")})
    return cleaned.select(columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages that an earlier document has, and documents of which nothing is left.

    ``near_copy`` marks near copies by their whole texts, as the few changed lines
    that are left of them no longer resemble the original. They come after all other
    documents, so that no passage is lost from a document that stays because one
    that is to go has it too.
    """
    marked = stored(mark_near_duplicates(docs), "marked-near-copies")
    cleaned = remove_repeated_lines(marked, last="near_copy").where("n_removed_lines < n_lines")
    return cleaned.select(*document_columns(docs), "near_copy")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by their whole texts if marked, and by those they have now."""
    return drop_near_duplicates(docs.where("not near_copy") if "near_copy" in docs.columns else docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte offset at which each token ends."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(docs.select("doc_id", "source", "text"), ranks)
    return encoded.select("doc_id", "source", F.col("tokens.ids").alias("token_ids"), F.col("tokens.ends").alias("token_ends"))


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
