"""A byte-level convolutional network that scores the quality of a text.

Filters slide over overlapping chunks that together cover the whole text. Each
filter keeps its strongest response in a chunk; the chunks' responses are averaged
and combined into one probability. Training and scoring use numpy alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.sources.tables import read_table

CHUNK = 512  # filter positions in a chunk
WIDTH = 5  # bytes under a filter, so chunks overlap by WIDTH - 1 bytes
FILTERS = 16
CHUNKS_AT_ONCE = 256


@dataclass
class Network:
    """``filters[j, byte]`` is what a byte at place ``j`` adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """What every filter gives at every position of the chunks."""
        out = np.take(self.filters[0], chunks[:, :CHUNK], axis=0)
        for j in range(1, WIDTH):
            out += np.take(self.filters[j], chunks[:, j : j + CHUNK], axis=0)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text to be good; an empty text is a chunk of padding."""
        chunks, first = cut_chunks(texts)
        parts = (chunks[i : i + CHUNKS_AT_ONCE] for i in range(0, len(chunks), CHUNKS_AT_ONCE))
        strongest = np.concatenate([self.responses(part).max(axis=1) for part in parts])
        pooled = np.maximum(strongest + self.bias, 0)
        means = np.add.reduceat(pooled, first, axis=0) / np.diff(first, append=len(chunks))[:, None]
        return 1 / (1 + np.exp(-(means @ self.weights + self.offset).astype(np.float64)))


def cut_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts, padded with zero bytes, and the first chunk of each text."""
    counts = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
    first = np.cumsum(counts) - counts
    padded = np.zeros(int(counts.sum()) * CHUNK, np.uint8)
    for text, at in zip(texts, (first * CHUNK).tolist()):
        padded[at : at + len(text)] = np.frombuffer(text, np.uint8)
    rows = padded.reshape(-1, CHUNK)
    overlap = np.zeros((len(rows), WIDTH - 1), np.uint8)
    overlap[:-1] = rows[1:, : WIDTH - 1]
    overlap[first[1:] - 1] = 0  # the next text doesn't belong to the last chunk of this one
    return np.concatenate([rows, overlap], axis=1), first


def train_network(texts: list[bytes], labels: list[int], steps: int = 300, seed: int = 5) -> Network:
    """Fit by gradient descent with momentum and scaled steps (Adam) on small batches.

    Without texts the network is untrained and gives every text about one half.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    params = [net.filters, net.bias, net.weights, net.offset]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    truth, step = np.array(labels, np.float32), 0
    while texts and step < steps:
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            chunks, first = cut_chunks([texts[i] for i in batch])
            counts = np.diff(first, append=len(chunks))
            out = net.responses(chunks)
            best = out.argmax(axis=1)
            strongest = np.take_along_axis(out, best[:, None], axis=1)[:, 0] + net.bias
            pooled = np.maximum(strongest, 0)
            means = np.add.reduceat(pooled, first, axis=0) / counts[:, None]
            error = (1 / (1 + np.exp(-(means @ net.weights + net.offset))) - truth[batch]) / len(batch)
            # Only the strongest position of a filter in a chunk passes the error on.
            back = np.repeat(error / counts, counts)[:, None] * net.weights * (strongest > 0)
            filters = np.zeros_like(net.filters)
            for j in range(WIDTH):
                seen = np.take_along_axis(chunks, best + j, axis=1)
                np.add.at(filters[j], (seen, np.arange(FILTERS)), back)
            step += 1
            for p, m, s, g in zip(params, mean, square, (filters, back.sum(0), means.T @ error, error.sum(keepdims=True))):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def training_sample(
    docs: DataFrame, labels: DataFrame, per_label: int = 800, most_bytes: int = 65_536
) -> tuple[list[bytes], list[int]]:
    """At most ``per_label`` texts of each label, chosen by a hash of their id.

    Rows of ``labels`` without id or label are left out, and so are those without
    a text of at most ``most_bytes``, which bounds what the driver receives.
    """
    short = docs.where(F.octet_length("text") <= most_bytes).select("doc_id", "text")
    known = labels.select("doc_id", F.col("quality").alias("label")).join(short.select("doc_id"), "doc_id", "left_semi")
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for v in (0, 1)]
    rows = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text.encode() for r in rows], [r.label for r in rows]


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted`` (1 from one half on).

    Scores depend on the text alone. A NULL text is scored as an empty one. Input
    columns of the two names are replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary()).fill_null(b"").to_pylist()
            parts = (texts[i : i + 500] for i in range(0, len(texts), 500))
            yield pa.array(np.concatenate([np.empty(0), *(network.score(part) for part in parts)]))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train on labelled documents that aren't held out, then score every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~is_held_out())
    network = train_network(*training_sample(docs, labels))
    return score_documents(docs, network).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
