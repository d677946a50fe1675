"""Hard negatives: for each anchor and one of its nearest rows of the same label, rows of other labels that score almost as high.

Anchors are tied into spanning trees of short edges. For any row, an anchor's
score differs from that of its parent in the tree by at most the length of the
edge times the row's norm. So the scores at one anchor bound those at the next,
and only rows whose bounds reach into a range that the anchor looks for are
scored there.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

TREE = 512  # anchors in a tree
TREE_BYTES = 1 << 25  # of trees that search together
ROWS = 1 << 12  # rows that are compared with a tree at once
LARGEST = (1 << 63) - 1
EXACT = float(1 << 53)  # up to here, products of whole numbers are exact in floating point


def scores(vectors: np.ndarray, norms: np.ndarray, anchor: np.ndarray, norm: float) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits become the largest or smallest number."""
    if not len(vectors) or norms.max() * norm < EXACT:
        return (vectors @ anchor).astype(np.int64)
    products = vectors.astype(np.int64).astype(object) @ anchor.astype(np.int64).astype(object)
    return np.array([min(max(p, -LARGEST), LARGEST) for p in products], np.int64)


class Tree:
    """A minimum spanning tree of anchors, with the ranges of scores that each looks for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, ranges: list[list[dict]]):
        """Nodes are put in order, so that each follows its parent."""
        norms = np.sqrt((vectors**2).sum(1))
        order, parents, near = [0], np.zeros(len(ids), int), self._distances(vectors, norms, 0)
        left = np.ones(len(ids), bool)
        left[0] = False
        for _ in range(len(ids) - 1):
            node = int(np.argmin(np.where(left, near, np.inf)))
            left[node] = False
            order.append(node)
            distances = self._distances(vectors, norms, node)
            closer = left & (distances < near)
            parents[closer], near = node, np.where(closer, distances, near)
        place = np.empty(len(ids), int)
        place[order] = np.arange(len(ids))
        self.ids, self.labels, self.vectors, self.norms = ids[order], labels[order], vectors[order], norms[order]
        self.parents, self.edges = place[parents[order]], near[order]
        self.ranges = [ranges[node] for node in order]

    @staticmethod
    def _distances(vectors: np.ndarray, norms: np.ndarray, node: int) -> np.ndarray:
        """Distances to a node, a little too long, so that rounding never makes a bound too tight."""
        return np.sqrt(((vectors - vectors[node])**2).sum(1)) * (1 + 1e-9) + 1e-9 * (norms + norms[node])


class Search:
    """The ``k`` best rows found so far for each range of each anchor of a tree."""

    def __init__(self, tree: Tree, same_label: bool, k: int):
        self.tree, self.same_label, self.k = tree, same_label, k
        none = np.empty(0, np.int64)
        self.found = [[(none, none)] * len(ranges) for ranges in tree.ranges]
        self.lows = [[r["low"] for r in ranges] for ranges in tree.ranges]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        tree = self.tree
        low, high = np.empty((2, len(tree.ids), len(ids)))
        for node, parent in enumerate(tree.parents):
            if node:
                reach = tree.edges[node] * norms
                low[node], high[node] = low[parent] - reach, high[parent] + reach
            else:
                reach = tree.norms[0] * norms * (1 + 1e-9)
                low[0], high[0] = -reach, reach
            ranges = tree.ranges[node]
            if not ranges:
                continue
            wanted = (high[node] >= min(self.lows[node])) & (low[node] <= max(r["high"] for r in ranges))
            wanted &= ((labels == tree.labels[node]) == self.same_label) & (ids != tree.ids[node])
            rows = np.flatnonzero(wanted)
            exact = scores(vectors[rows], norms[rows], tree.vectors[node], tree.norms[node])
            low[node, rows] = high[node, rows] = exact
            for n, r in enumerate(ranges):
                inside = (exact >= self.lows[node][n]) & (exact <= r["high"])
                if inside.any():
                    self._keep(node, n, exact[inside], ids[rows[inside]])

    def _keep(self, node: int, n: int, exact: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows for a range; once it has ``k``, only rows that score as high as the last are of interest."""
        exact, ids = np.concatenate([self.found[node][n][0], exact]), np.concatenate([self.found[node][n][1], ids])
        best = np.lexsort((ids, -exact))[:self.k]
        self.found[node][n] = exact[best], ids[best]
        if len(best) == self.k:
            self.lows[node][n] = int(exact[best[-1]])

    def results(self) -> pa.RecordBatch:
        ranges = [(anchor, r, *best) for anchor, some, found in zip(self.tree.ids, self.tree.ranges, self.found) for r, best in zip(some, found)]
        sizes = [len(ids) for *_, ids in ranges]
        repeated = {"anchor_id": [anchor for anchor, *_ in ranges], "positive_id": [r["positive_id"] for _, r, *_ in ranges],
                    "positive_score": [r["high"] for _, r, *_ in ranges]}
        none = [np.empty(0, np.int64)]
        return pa.RecordBatch.from_pydict({name: np.repeat(np.array(values, np.int64), sizes) for name, values in repeated.items()} | {
            "vec_id": np.concatenate(none + [ids for *_, ids in ranges]), "score": np.concatenate(none + [exact for *_, exact, _ in ranges])})


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each length of vector, with their vectors as a matrix."""
    lengths = batch["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = batch.take(np.flatnonzero(lengths == length))
        yield rows, rows["vector"].flatten().to_numpy().astype(float).reshape(len(rows), length)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _by_length(batch):
            ids, labels, ranges = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), rows["ranges"].to_pylist()
            for at in range(0, len(ids), TREE):
                some = slice(at, at + TREE)
                tree = Tree(ids[some], labels[some], vectors[some], ranges[some])
                yield pa.RecordBatch.from_pydict({"tree": [pickle.dumps(tree)]})


def _grown(trees, same_label: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(pickle.loads(tree), same_label, k) for tree in trees.value]
        for batch in batches:
            for rows, vectors in _by_length(batch):
                ids, labels, norms = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.sqrt((vectors**2).sum(1))
                for at in range(0, len(ids), ROWS):
                    some = slice(at, at + ROWS)
                    for one in searches:
                        if one.tree.vectors.shape[1] == vectors.shape[1]:
                            one.add(ids[some], labels[some], vectors[some], norms[some])
        for one in searches:
            yield one.results()

    return search


def best_in_ranges(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor and each of its ``ranges`` of scores, the ``k`` best rows with (or without) its label.

    Trees of anchors are sent to the rows in groups of bounded size, so the rows
    are never shuffled. Each task keeps ``k`` rows for each range.
    """
    spark = vectors.sparkSession
    trees = stored(anchors.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
                   .mapInArrow(_plant, "tree binary"), "anchor-trees")
    groups = ceil((trees.agg(F.sum(F.length("tree"))).first()[0] or 0) / TREE_BYTES)
    found = []
    for group in range(max(1, groups)):
        some = trees.where(F.pmod(F.xxhash64("tree"), F.lit(max(1, groups))) == group).collect()  # TREE_BYTES on average
        sent = spark.sparkContext.broadcast([bytes(row.tree) for row in some])
        schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        found.append(stored(vectors.mapInArrow(_grown(sent, same_label, k), schema), "found"))
        sent.destroy()
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score at most as high: one row each.

    Both tables have the columns vec_id, label and embedding. Components are
    multiplied by ``scale`` and rounded down, so scores, the inner products, are
    whole numbers and exact. An anchor's positives are the rows of its own label
    with the highest scores, not itself. Negatives score at least
    ``least_percent`` percent of the positive's score and at most as much as it.
    Ties go to the smaller ``vec_id``.

    Rows without an id, a label or a vector, and those with a null or
    non-finite component, take no part. Only vectors of the same length are
    compared. A repeated id counts once, with its largest label and vector.
    Other columns are ignored. Anchors that aren't among the embeddings are
    allowed.
    """
    def usable(table: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
                .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(value, lambda x: F.floor(x * scale)).alias("vector"))
                .groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))

    vectors, asked = stored(usable(embeddings), "vectors"), stored(usable(anchors), "anchors")
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(-LARGEST).alias("low"), F.lit(LARGEST).alias("high")))
    best = best_in_ranges(vectors, asked.withColumn("ranges", any_score), True, positives)
    low = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    ranges = best.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positive_id"), low.alias("low"), F.col("score").alias("high"))).alias("ranges"))
    with_ranges = asked.join(ranges, asked["vec_id"] == ranges["anchor_id"]).select(*asked.columns, "ranges")
    return best_in_ranges(vectors, with_ranges, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
