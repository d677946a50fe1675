"""Nearest neighbours by inner product, from one hierarchical navigable small-world graph per shard.

Vectors of similar length are dealt into shards of bounded size. Each shard's
graph is kept as flat arrays of neighbour numbers, one for each layer. Every
block of queries searches every shard, and the shards' results are merged.
"""

from __future__ import annotations

import pickle
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

SHARD = 1 << 13  # vectors in a shard
QUERIES = 1 << 12  # queries in a block
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 96, 160
TOGETHER = 256  # searches that advance together
EXPANDED = 4  # nodes that each search expands in a step


class Graph:
    """A layered graph over the distinct vectors of a shard. Layer l holds the first ``len(layers[l])`` of them."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        """Nodes are ordered by their random height, so that each layer is a prefix of the one below."""
        heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / log(DEGREE / 2))
        self.order = np.argsort(-heights, kind="stable")
        flat = (vectors[self.order] / np.abs(vectors).max()).astype(np.float32)  # the order of products stays
        # One more component gives all vectors the same length. Queries have a zero there, so no product changes.
        norms = (flat.astype(np.float64)**2).sum(1)
        self.vectors = np.column_stack([flat, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
        sizes = [int((heights >= level).sum()) for level in range(int(heights.max()) + 1)]
        while len(sizes) > 1 and sizes[-1] < 2 * DEGREE:
            sizes.pop()
        top = min(sizes[-1], TOGETHER)
        self.layers: list[np.ndarray] = []
        links = np.full((top, DEGREE), -1, np.int32)
        alike = self.vectors[:top] @ self.vectors[:top].T
        np.fill_diagonal(alike, -np.inf)
        links[:] = self._chosen(np.argsort(-alike, 1)[:, :2 * DEGREE], -np.sort(-alike, 1)[:, :2 * DEGREE])
        for size in reversed(sizes):
            links = np.concatenate([links, np.full((size - len(links), DEGREE), -1, np.int32)])
            first = len(self.layers[0]) if self.layers else top
            while first < size:
                last = min(size, 2 * first, first + TOGETHER)
                self._insert(links, first, last)
                first = last
            self.layers.insert(0, links)

    def _chosen(self, nodes: np.ndarray, alike: np.ndarray) -> np.ndarray:
        """Of each row's candidates, best first, those not closer to a chosen one than to the row's node; then the next best."""
        valid = np.isfinite(alike) & (nodes >= 0)
        vectors = self.vectors[nodes]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(nodes.shape, bool)
        for k in range(nodes.shape[1]):
            chosen[:, k] = valid[:, k] & ~(chosen[:, :k] & (between[:, k, :k] > alike[:, k, None])).any(1)
        rank = np.where(chosen, 0, np.where(valid, 1, 2))
        best = np.argsort(rank, 1, kind="stable")[:, :DEGREE]
        kept = np.where(np.take_along_axis(valid, best, 1), np.take_along_axis(nodes, best, 1), -1).astype(np.int32)
        return np.pad(kept, ((0, 0), (0, DEGREE - kept.shape[1])), constant_values=-1)

    def _insert(self, links: np.ndarray, first: int, last: int) -> None:
        """Link the nodes from ``first`` to before ``last`` with those before them and with each other."""
        new = np.arange(first, last)
        found, alike = self._search(self.vectors[new], BUILD_BEAM, links[:first])
        each_other = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(each_other, -np.inf)
        found = np.concatenate([found, np.broadcast_to(new, each_other.shape)], 1)
        alike = np.concatenate([alike, each_other], 1)
        best = np.argsort(-alike, 1)[:, :2 * DEGREE]
        links[new] = self._chosen(np.take_along_axis(found, best, 1), np.take_along_axis(alike, best, 1))
        # The way back: each node that was linked to chooses among its neighbours and the new ones.
        ends, starts = links[new].ravel(), np.repeat(new, DEGREE)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.lexsort((-(self.vectors[starts] * self.vectors[ends]).sum(1), ends))
        starts, ends = starts[order], ends[order]
        nodes, at, counts = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(at, counts)
        more = np.full((len(nodes), DEGREE), -1, np.int32)
        row, near = np.repeat(np.arange(len(nodes)), counts), place < DEGREE
        more[row[near], place[near]] = starts[near]
        for some in range(0, len(nodes), TOGETHER):
            own = nodes[some:some + TOGETHER]
            both = np.sort(np.concatenate([links[own], more[some:some + TOGETHER]], 1), 1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            alike = np.where(both >= 0, np.einsum("ijk,ik->ij", self.vectors[both], self.vectors[own]), -np.inf)
            best = np.argsort(-alike, 1)
            links[own] = self._chosen(np.take_along_axis(both, best, 1), np.take_along_axis(alike, best, 1))

    def _search(self, queries: np.ndarray, beam: int, ground: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query up to ``beam`` near nodes of the graph ``ground``, best first; the layers above it lead there."""
        above = [layer for layer in self.layers if len(layer) < len(ground)]
        top = min(len(above[-1]) if above else len(ground), TOGETHER)
        alike = queries @ self.vectors[:top].T
        found = np.argsort(-alike, 1)[:, :beam]
        alike = np.take_along_axis(alike, found, 1)
        for links, width in [*((layer, DEGREE) for layer in reversed(above)), (ground, beam)]:
            found, alike = self._walk(queries, links, found[:, :width], alike[:, :width], width)
        return found, alike

    def _walk(self, queries, links, found, alike, beam):
        """Expand the best nodes not yet expanded until the ``beam`` best are all expanded."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for a missing neighbour
        seen[rows, found] = seen[:, -1] = True
        done = np.zeros(found.shape, bool)
        while True:
            open_rows = np.flatnonzero(~done.all(1))
            if not len(open_rows):
                return found, alike
            r = open_rows[:, None]
            next_at = np.argsort(done[open_rows], 1, kind="stable")[:, :EXPANDED]
            fresh = ~done[r, next_at]
            done[r, next_at] = True
            near = np.where(fresh[:, :, None], links[found[r, next_at]], -1).reshape(len(open_rows), -1)
            near = np.sort(near, 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[r, near]] = -1
            seen[r, near] = True
            new = np.full(near.shape, -np.inf, np.float32)
            i, j = np.nonzero(near >= 0)
            new[i, j] = np.einsum("ij,ij->i", queries[open_rows[i]], self.vectors[near[i, j]])
            if found.shape[1] < beam:  # the beam still grows; empty places count as expanded
                room = ((0, 0), (0, beam - found.shape[1]))
                found, alike = np.pad(found, room), np.pad(alike, room, constant_values=-np.inf)
                done = np.pad(done, room, constant_values=True)
            all_alike = np.concatenate([alike[open_rows], new], 1)
            best = np.argsort(-all_alike, 1, kind="stable")[:, :beam]
            alike[open_rows] = np.take_along_axis(all_alike, best, 1)
            found[open_rows] = np.take_along_axis(np.concatenate([found[open_rows], np.maximum(near, 0)], 1), best, 1)
            done[open_rows] = np.take_along_axis(np.concatenate([done[open_rows], near < 0], 1), best, 1)

    def nearest(self, queries: np.ndarray, beam: int = SEARCH_BEAM) -> np.ndarray:
        """For each query the numbers, in the order the vectors were given, of near vectors; -1 where there are no more."""
        wide = np.column_stack([queries / np.abs(queries).max(1, keepdims=True), np.zeros(len(queries))]).astype(np.float32)
        parts = [self._search(wide[at:at + TOGETHER], beam, self.layers[0]) for at in range(0, len(wide), TOGETHER)]
        return np.concatenate([np.where(np.isfinite(alike), self.order[found], -1) for found, alike in parts])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy())


def _build(table: pa.Table) -> pa.Table:
    """A shard's graph, with the ids of each distinct vector, packed into one row."""
    vectors, ids = _matrix(table["vector"]), table["vec_id"].to_numpy()
    order = np.lexsort((ids, *vectors.T))
    vectors, ids = vectors[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(1)]))
    packed = pickle.dumps((Graph(vectors[starts]), vectors[starts], np.append(starts, len(ids)), ids))
    return pa.table({"shard": table["shard"][:1], "size": table["size"][:1], "graph": pa.array([packed], pa.binary())})


def _pack(table: pa.Table) -> pa.Table:
    packed = pickle.dumps((table["vec_id"].to_numpy(), _matrix(table["vector"])))
    return pa.table({"size": table["size"][:1], "queries": pa.array([packed], pa.binary())})


def _best_in_shard(k: int):
    def search(batches):
        for batch in batches:
            for packed_graph, packed_queries in zip(batch["graph"], batch["queries"]):
                graph, vectors, starts, ids = pickle.loads(packed_graph.as_py())
                own, queries = pickle.loads(packed_queries.as_py())
                for at in range(0, len(own), TOGETHER):
                    some = queries[at:at + TOGETHER]
                    row, place = np.nonzero((found := graph.nearest(some)) >= 0)
                    node = found[row, place]
                    scores = (some[row] * vectors[node]).sum(1)
                    copies = starts[node + 1] - starts[node]
                    offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    vec, query, score = ids[np.repeat(starts[node], copies) + offset], own[at + np.repeat(row, copies)], np.repeat(scores, copies)
                    other = vec != query
                    vec, query, score = vec[other], query[other], score[other]
                    order = np.lexsort((vec, -score, query))
                    query = query[order]
                    first = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
                    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
                    order, query = order[rank < k], query[rank < k]
                    yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vec[order], "score": score[order]})

    return search


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors found nearest to each query: query_id, rank from 1, vec_id and score.

    Both tables have the columns vec_id and embedding. The score is the inner
    product in double precision; ties go to the smaller ``vec_id``. A query
    isn't its own neighbour. Rows without an id, and vectors that are null,
    empty, zero or hold a null or non-finite component, take no part. Only
    vectors of the same length are compared. A repeated id counts once, with its
    largest vector.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                .where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
                .groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("size", F.size("vector")))

    # Of equal vectors only the k + 1 with the smallest ids can be among a query's k nearest.
    same = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = stored(usable(embeddings).withColumn("copy", same).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = stored(usable(queries), "queries")
    # A graph gives all its vectors the length of the longest, which blurs the short ones. So lengths are kept within 2 ** (1/4).
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    length = F.coalesce(F.least(F.greatest(F.floor(F.log2(norm) * 4), F.lit(-4400)), F.lit(4400)), F.lit(-4400)).cast("int")
    sizes = sorted(vectors.groupBy(length.alias("length")).count().collect())  # at most 8801 rows
    counts = [ceil(row["count"] / SHARD) for row in sizes]
    shards, blocks = sum(counts), ceil(asked.count() / QUERIES)
    places = F.create_map(*[F.lit(x) for row, first, n in zip(sizes, np.cumsum([0, *counts]).tolist(), counts)
                            for x in (row.length, first << 32 | n)]) if sizes else F.lit(None).cast("map<int,long>")
    shard = F.shiftright(places[length], 32) + F.pmod(F.xxhash64("vector"), places[length].bitwiseAND(F.lit((1 << 32) - 1)))
    graphs = stored(vectors.withColumn("shard", shard)
                    .groupBy("size", "shard").applyInArrow(_build, "shard long, size int, graph binary"), "graphs")
    packed = stored(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
                    .groupBy("size", "block").applyInArrow(_pack, "size int, queries binary"), "query-blocks")
    each = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, shards) - 1)).cast("array<long>")))
    found = (graphs.join(each, ["size", "shard"]).select("graph", "queries")
             .mapInArrow(_best_in_shard(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
