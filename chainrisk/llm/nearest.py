"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard's hierarchical graph is
built in one task and written as flat arrays. Queries visit every shard, and the
shards' nearest are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.sinks.stored import stored
from chainrisk.sources.tables import read_table

SHARD = 8192  # vectors in a graph
QUERY_BLOCK = 20_000  # queries that one task answers from one graph
LINKS = 16  # of a node in the upper layers; twice as many in the lowest
SLACK = 16  # further links a node may gather before the best are chosen again
BUILD_WIDTH = 80  # candidates kept while building
SEARCH_WIDTH = 120  # candidates kept while searching


class Graph:
    """``layers[k][i]`` are the neighbours of node ``i`` in layer ``k``, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, layers: np.ndarray | None = None, entry: int = 0):
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.layers, self.entry = layers, entry
        if layers is None:
            self._build()

    def _near(self, q: np.ndarray, entries: list[int], width: int, links: np.ndarray) -> list[tuple[float, int]]:
        """The nearest nodes found in a layer, nearest first, by squared distance less the query's square."""
        seen = np.zeros(len(self.vectors), bool)
        seen[entries] = True
        start = zip((self.squares[entries] - 2 * (self.vectors[entries] @ q)).tolist(), entries)
        frontier = list(start)
        heapq.heapify(frontier)
        found = [(-d, i) for d, i in frontier]
        heapq.heapify(found)
        while frontier:
            distance, node = heapq.heappop(frontier)
            if len(found) >= width and distance > -found[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for d, i in zip((self.squares[near] - 2 * (self.vectors[near] @ q)).tolist(), near.tolist()):
                if len(found) < width or d < -found[0][0]:
                    heapq.heappush(frontier, (d, i))
                    heapq.heappush(found, (-d, i))
                    if len(found) > width:
                        heapq.heappop(found)
        return sorted((-d, i) for d, i in found)

    def _choose(self, nodes: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
        """Near nodes that lie in different directions: none is nearer to a chosen one than to the centre."""
        v, s = self.vectors[nodes], self.squares[nodes]
        between = s[:, None] + s[None, :] - 2 * (v @ v.T)
        nearest = np.full(len(nodes), np.inf)
        chosen: list[int] = []
        for k in range(len(nodes)):
            if nearest[k] > distances[k]:
                chosen.append(k)
                if len(chosen) == most:
                    break
                np.minimum(nearest, between[k], out=nearest)
        return nodes[chosen]

    def _build(self) -> None:
        n = len(self.vectors)
        rng = np.random.default_rng(n)
        tops = np.minimum((-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(int), 4)
        self.layers = np.full((int(tops.max()) + 1, n, 2 * LINKS + SLACK), -1, np.int32)
        degrees = np.zeros(self.layers.shape[:2], np.int32)
        self.entry = 0
        for i in range(1, n):
            q, top, entries = self.vectors[i], int(tops[i]), [self.entry]
            for layer in range(int(tops[self.entry]), -1, -1):
                links = self.layers[layer]
                if layer > top:
                    entries = [self._near(q, entries, 1, links)[0][1]]
                    continue
                found = self._near(q, entries, BUILD_WIDTH, links)
                entries = [j for _, j in found]
                most = LINKS if layer else 2 * LINKS
                own = self._choose(np.array(entries), np.array([d for d, _ in found]) + self.squares[i], LINKS)
                links[i, : len(own)] = own
                degrees[layer, i] = len(own)
                for j in own.tolist():
                    if degrees[layer, j] == most + SLACK:
                        near = links[j, : most + SLACK]
                        distances = self.squares[near] + self.squares[j] - 2 * (self.vectors[near] @ self.vectors[j])
                        order = np.argsort(distances)
                        kept = self._choose(near[order], distances[order], most)
                        links[j] = -1
                        links[j, : len(kept)] = kept
                        degrees[layer, j] = len(kept)
                    links[j, degrees[layer, j]] = i
                    degrees[layer, j] += 1
            if top > tops[self.entry]:
                self.entry = i

    def search(self, q: np.ndarray, k: int) -> list[int]:
        """The nodes around ``q``, ``k`` or more where there are so many, about the nearest first."""
        entries = [self.entry]
        for links in self.layers[:0:-1]:
            entries = [self._near(q, entries, 1, links)[0][1]]
        return [i for _, i in self._near(q, entries, max(SEARCH_WIDTH, k), self.layers[0])]


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row for each shard: its graph as flat arrays, and the ids of each node.

    Equal vectors are one node, which holds their ``k + 1`` smallest ids: no more
    can be among the ``k`` nearest of a query. Vectors of different length go to
    different shards.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ids = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    nodes = ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = stored(nodes.withColumn("dims", F.size("embedding")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD))

    def build(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        table = table.sort_by("first")  # the same graph from every attempt
        flat = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float32)
        graph = Graph(flat.reshape(-1, dims))
        return pa.table(
            {
                "dims": pa.array([dims], pa.int32()),
                "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                "entry": pa.array([graph.entry], pa.int32()),
                "n_layers": pa.array([len(graph.layers)], pa.int32()),
                "vectors": pa.array([flat.tobytes()], pa.binary()),
                "links": pa.array([graph.layers.tobytes()], pa.binary()),
                "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            }
        )

    dealt = nodes.withColumns({"first": F.get("ids", F.lit(0)), "shard": F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")})
    schema = "dims int, shard int, entry int, n_layers int, vectors binary, links binary, ids array<array<bigint>>"
    return stored(dealt.groupBy("dims", "shard").applyInArrow(build, schema), "vector-index")


def nearest(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest found.

    Ties go to the smaller id, and a query doesn't find itself. Queries find
    vectors of their own length only; with fewer than ``k``, all of them.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.select(
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("query"),
        F.size("embedding").alias("dims"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    shards = index.select(F.col("dims").alias("of_dims"), F.col("shard").alias("in_shard"))
    asked = asked.join(shards, F.col("dims") == F.col("of_dims"))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, ids, scores = [], [], []
        for shard in right.to_pylist() if len(left) else ():
            vectors = np.frombuffer(shard["vectors"], np.float32).reshape(-1, shard["dims"])
            links = np.frombuffer(shard["links"], np.int32).reshape(shard["n_layers"], len(vectors), -1)
            graph = Graph(vectors, links, shard["entry"])
            for query_id, query in zip(left["query_id"].to_pylist(), left["query"].to_pylist()):
                # One more than asked for: the query may be among them.
                found = graph.search(np.array(query, np.float32), k + 1)
                exact = np.sqrt(((vectors[found].astype(np.float64) - np.array(query, np.float64)) ** 2).sum(axis=1))
                last = np.sort(exact)[: k + 1][-1]
                for node, score in ((node, score) for node, score in zip(found, exact.tolist()) if score <= last):
                    own = [i for i in shard["ids"][node] if i != query_id]
                    query_ids += [query_id] * len(own)
                    ids += own
                    scores += [score] * len(own)
        arrays = (pa.array(query_ids, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64()))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), arrays)))

    groups = asked.groupBy("of_dims", "in_shard", "block").cogroup(graphs.groupBy("dims", "shard", "block"))
    found = groups.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest vectors of each vector whose id is divisible by ``every``.

    Vectors that are NULL, zero or hold NULL or non-finite components, and rows
    without id, take no part. Rows that repeat an id and vector count once.
    """
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).distinct()
    return nearest(usable.where(F.col("vec_id") % every == 0), build_index(usable, k), k)
