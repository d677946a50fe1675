"""Near duplicates by SimHash: fingerprints that differ in few bits are linked, by a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm.common import stored, whole_text
from fleetlens.llm.components import connected_components

SUBTREE = 1 << 13  # fingerprints that a subtree of the trie should have
BLOCK = 1 << 17  # a subtree with more is dealt over several tasks
FRONTIER = 1 << 18  # node pairs looked at together
LEAF_PAIRS = 16  # node pairs with so few pairs of fingerprints are compared outright


def text_fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z is lower-cased, words lie between ASCII white space, and shingles are
    joined by single spaces and hashed with XXH64. A bit is set if it is set in
    over half the hashes. A shorter text is one shingle; one without words has
    the fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[at:at + 255 * 256].view(np.uint8), bitorder="little").reshape(-1, 64)
        for row in range(0, len(bits), 255):  # sums of 255 bits fit a byte
            counts += bits[row:row + 255].sum(0, dtype=np.uint8)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(hashes)).tolist())


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``documents`` plus the column ``fingerprint``, as a signed 64-bit integer. A null text counts as empty."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(text, shingle) for text in texts], np.uint64).view(np.int64))

    return documents.withColumn("fingerprint", fingerprint(whole_text()))


def trie_pairs(left: np.ndarray, right: np.ndarray, most: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted unsigned fingerprints that differ in at most ``most`` bits.

    It walks down both tries at once. A node is a range of a sorted array; a
    pair of nodes carries the number of bits in which their paths may still
    differ, and is dropped when that is exceeded. ``same`` says that both
    arrays are one, of which each pair is then given once.
    """
    if not len(left) or not len(right):
        return
    whole = np.array([[0], [len(left)], [0], [len(right)], [most]], np.int64)
    stack = [(whole, 63)]
    while stack:
        nodes, bit = stack.pop()
        if nodes.shape[1] > FRONTIER:
            stack += [(part, bit) for part in np.array_split(nodes, 2, axis=1)]
            continue
        a0, a1, b0, b1, budget = nodes
        few = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS
        if bit < 0:
            few[:] = True
        if few.any():
            a, wide, b, high = a0[few], (a1 - a0)[few], b0[few], (b1 - b0)[few]
            each = wide * high
            k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            i, j = np.repeat(a, each) + k // np.repeat(high, each), np.repeat(b, each) + k % np.repeat(high, each)
            near = np.bitwise_count(left[i] ^ right[j]) <= most
            if same:
                near &= i < j
            yield i[near], j[near]
            a0, a1, b0, b1, budget = nodes[:, ~few]
        if not len(a0):
            continue
        one = np.uint64(1) << np.uint64(bit)
        path = ~(one | (one - np.uint64(1)))
        am = np.clip(np.searchsorted(left, left[a0] & path | one), a0, a1)
        bm = np.clip(np.searchsorted(right, right[b0] & path | one), b0, b1)
        below = np.concatenate([np.stack(x) for x in (
            (a0, am, b0, bm, budget), (am, a1, bm, b1, budget), (a0, am, bm, b1, budget - 1), (am, a1, b0, bm, budget - 1))], 1)
        kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] >= 0)
        if same:
            kept &= below[0] <= below[2]
        stack.append((below[:, kept], bit - 1))


def _join_roots(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Add links to a forest in which ``parent`` points straight to each tree's smallest node."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def _links(most: int):
    def links(frame: pa.Table) -> pa.Table:
        """A forest over the fingerprints of two subtrees: as many links as keep the close ones together."""
        prints, side = frame["fingerprint"].to_numpy().view(np.uint64), frame["side"].to_numpy()
        left, right = np.sort(prints[side == 0]), np.sort(prints[side == 1])
        same = frame["same"][0].as_py()
        nodes, shift = (left, 0) if same else (np.concatenate([left, right]), len(left))
        parent = np.arange(len(nodes))
        for i, j in trie_pairs(left, left if same else right, most, same):
            _join_roots(parent, i, j + shift)
        hung = np.flatnonzero(parent != np.arange(len(nodes)))
        return pa.table({"a": nodes[hung].view(np.int64), "b": nodes[parent[hung]].view(np.int64)})

    return links


def close_links(prints: DataFrame, n: int, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the ``n`` distinct fingerprints within ``most`` bits of each other.

    Cut into ``most + 1`` parts, two such fingerprints agree in at least one
    part. So each fingerprint goes to one subtree per part, named by that part's
    first bits, and each subtree is joined with itself by one task. How
    often a fingerprint is copied doesn't depend on ``n``, and each task
    returns fewer links than it has fingerprints.
    """
    width = 64 // (most + 1)
    bits = min(width, max(0, ceil(log2(max(1, n) / SUBTREE))))
    names = [F.shiftrightunsigned("fingerprint", 64 - part * width - bits).bitwiseAND(F.lit((1 << bits) - 1))
             for part in range(most + 1)]
    subtree = ["part", "name"]
    named = prints.select("fingerprint", F.posexplode(F.array(*names)).alias(*subtree))
    # Large subtrees are cut into blocks, and each block meets each other block.
    sizes = (named.groupBy(*subtree).count().where(F.col("count") > BLOCK)
             .select(*subtree, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    met = (named.join(sizes, subtree, "left")
           .select("fingerprint", *subtree, F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("own"),
                   F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")))
    pairs = met.select("fingerprint", *subtree, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("other")).alias("same"))
    return pairs.groupBy(*subtree, "low", "high").applyInArrow(_links(most), "a long, b long")


def fingerprint_groups(prints: DataFrame, most: int) -> DataFrame:
    """For each distinct ``fingerprint`` its ``group``: one value for all that are reachable in steps of at most ``most`` bits."""
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    roots = connected_components(close_links(distinct, distinct.count(), most))
    return (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("group")))


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """Per document its ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of its group.

    Texts without words have the fingerprint zero and are linked like any
    others. Repeated rows are kept. A null ``doc_id`` is never the smallest, so
    a group has a null ``component_id`` only if none of its documents has an id.
    """
    rows = stored(with_fingerprints(documents.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "document-fingerprints")
    groups = fingerprint_groups(rows, most)
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(groups, "fingerprint")
    lowest = smallest.groupBy("group").agg(F.min("low").alias("component_id"))
    return (rows.join(smallest.join(lowest, "group").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_each_group(documents: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Exactly one row of a group stays, also among rows that repeat an id. A null
    id comes after all others.
    """
    rows = stored(with_fingerprints(documents.select(F.struct("*").alias("document"), "doc_id", "text"), shingle)
                  .select("document", "fingerprint", F.monotonically_increasing_id().alias("row")), "fingerprinted")
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    best = rows.select("fingerprint", order.alias("order")).groupBy("fingerprint").agg(F.min("order").alias("order"))
    kept = (best.join(fingerprint_groups(rows, most), "fingerprint").groupBy("group").agg(F.min("order").alias("order"))
            .select("order.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
