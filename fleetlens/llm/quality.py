"""A text quality classifier: a generalised additive model with pairwise interactions.

The model is a sum of lookup tables over binned text features: one table for
each feature and one for each chosen pair. Cyclic boosting learns them: every
round fits one shallow tree on each feature in turn and adds it to that
feature's table. Scoring looks up the bins and adds, vectorised over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import whole_text

FEATURES = (
    "log_length", "letters", "digits", "spaces", "sentence_marks", "other_marks", "upper_case", "non_ascii", "newlines",
    "mean_word", "long_words", "distinct_words", "same_as_previous", "top_word", "bare_words", "marked_words",
    "capital_words", "mean_line", "distinct_lines", "closed_lines", "top_character", "entropy")
#: At most this many labelled documents are used for fitting, those with the smallest hashes of their id.
FIT_ROWS = 20_000
#: From this score on, a document counts as good.
KEEP_SCORE = 0.3

_CLASS = np.zeros(256, np.int64)  # 0 letter, 1 digit, 2 space, 3 sentence mark, 4 other mark, 5 upper case, 6 non-ASCII
_CLASS[:128] = [5 if chr(i).isupper() else 0 if chr(i).isalpha() else 1 if chr(i).isdigit() else 2 if chr(i).isspace()
                else 3 if chr(i) in ".,;:?!'\"-()" else 4 for i in range(128)]
_CLASS[128:] = 6


def text_features(text: str) -> list[float]:
    """The values of ``FEATURES``; all are defined for an empty text."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters, digits, spaces, closing, marks, upper, high = np.bincount(_CLASS, counts, 7)
    size, n = max(1, len(data)), max(1, len(words))
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    share = counts[counts > 0] / size
    ends = np.frombuffer(b"".join([word[-1:] for word in words]), np.uint8)
    last = np.bincount(_CLASS[ends], minlength=7)
    return [
        np.log1p(len(data)), (letters + upper + high) / size, digits / size, spaces / size, closing / size, marks / size,
        upper / size, high / size, counts[10] / size, lengths.sum() / n, (lengths > 15).sum() / n, len(seen) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, max(seen.values(), default=0) / n, (last[0] + last[6]) / n, last[4] / n,
        sum(map(bytes.isupper, words)) / n, len(data) / len(lines), len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?")) for line in lines) / len(lines), counts.max() / size,
        float(-(share * np.log2(share)).sum())]


def _tree(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, n_bins: int, leaves: int) -> np.ndarray:
    """A regression tree on one binned feature as a table of leaf values: it splits the best leaf until it has ``leaves``."""
    g = np.concatenate([[0], np.cumsum(np.bincount(bins, gradient, n_bins))])
    h = np.concatenate([[0], np.cumsum(np.bincount(bins, weight, n_bins))])
    gain = lambda g, h: g * g / (h + 1)
    edges = [0, n_bins]
    for _ in range(leaves - 1):
        best = (1e-6, None)
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                cut = np.arange(a + 1, b)
                won = gain(g[cut] - g[a], h[cut] - h[a]) + gain(g[b] - g[cut], h[b] - h[cut]) - gain(g[b] - g[a], h[b] - h[a])
                best = max(best, (float(won.max()), int(cut[won.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    table = np.zeros(n_bins)
    for a, b in zip(edges, edges[1:]):
        table[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and a table per pair over coarser bins."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of features."""
        total = np.full(len(values), self.base)
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, values[:, k], "right")]
        rough = [np.searchsorted(edges, values[:, k], "right") for k, edges in enumerate(self.coarse)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[rough[a] * PAIR_BINS + rough[b]]
        return _sigmoid(total)


BINS, PAIR_BINS = 64, 8


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 10) -> AdditiveModel:
    """Fit the model on rows of features and labels 0 or 1. Without rows every score is 0.5."""
    n, width = len(labels), len(FEATURES)
    values = values.reshape(n, width)
    cuts = lambda k, m: np.unique(np.quantile(values[:, k], np.arange(1, m) / m)) if n else np.array([])
    edges, coarse = [cuts(k, BINS) for k in range(width)], [cuts(k, PAIR_BINS) for k in range(width)]
    binned = [np.searchsorted(e, values[:, k], "right") for k, e in enumerate(edges)]
    rough = [np.searchsorted(e, values[:, k], "right") for k, e in enumerate(coarse)]
    base = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    model = AdditiveModel(edges, coarse, base, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS**2)))
    if not n or labels.min() == labels.max():
        return model
    total = np.full(n, base)

    def step(bins: np.ndarray, n_bins: int, leaves: int) -> np.ndarray:
        p = _sigmoid(total)
        return rate * _tree(bins, labels - p, p * (1 - p), n_bins, leaves)

    for _ in range(rounds):
        for k in range(width):
            change = step(binned[k], BINS, 3)
            model.tables[k] += change
            total += change[binned[k]]
    # The pairs whose joint cells explain most of what the single features leave over.
    p = _sigmoid(total)
    joint = {(a, b): rough[a] * PAIR_BINS + rough[b] for a, b in combinations(range(width), 2)}
    left = {pair: (np.bincount(cells, labels - p, PAIR_BINS**2)**2 / (np.bincount(cells, p * (1 - p), PAIR_BINS**2) + 1)).sum()
            for pair, cells in joint.items()}
    model.pairs = sorted(left, key=left.get, reverse=True)[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS**2))
    for _ in range(rounds // 3):
        for k, (a, b) in enumerate(model.pairs):
            # A tree of two levels: the best cut of one feature, then of the other on each side.
            p = _sigmoid(total)
            change = rate * _pair_tree(joint[a, b], labels - p, p * (1 - p))
            model.pair_tables[k] += change
            total += change[joint[a, b]]
    return model


def _pair_tree(cells: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of four leaves over a grid: cut one axis, then each side along the other axis."""
    grids = [np.bincount(cells, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in (gradient, weight)]
    best, found = -1.0, np.zeros((PAIR_BINS, PAIR_BINS))
    for flip in (False, True):
        g, h = (x.T if flip else x for x in grids)
        for cut in range(1, PAIR_BINS):
            table, won = np.zeros((PAIR_BINS, PAIR_BINS)), 0.0
            for side in (slice(0, cut), slice(cut, PAIR_BINS)):
                gs, hs = np.cumsum(g[side].sum(0)), np.cumsum(h[side].sum(0))
                gain = gs[:-1]**2 / (hs[:-1] + 1) + (gs[-1] - gs[:-1])**2 / (hs[-1] - hs[:-1] + 1)
                at = int(gain.argmax())
                won += gain[at]
                table[side, :at + 1] = gs[at] / (hs[at] + 1)
                table[side, at + 1:] = (gs[-1] - gs[at]) / (hs[-1] - hs[at] + 1)
            if won > best:
                best, found = won, table.T if flip else table
    return found.ravel()


def held_out() -> Column:
    """Whether a document is kept for testing: a fifth of them by the checksum of their id. A null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of labelled documents that aren't held out.

    At most ``fit_rows`` labels are used, the ones with the smallest hashes of
    ``doc_id``, so the fit's memory is bounded. Labels that are null, or whose
    document is missing, are left out; repeated rows count as often as they occur.
    """
    chosen = (labels.where(~held_out() & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_features(text.as_py()) for text in batch["text"]]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"], "features": pa.array(list(values), pa.list_(pa.float64()))})

    rows = (documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("text", "quality").mapInArrow(features, "quality int, features array<double>").toPandas())
    order = sorted(range(len(rows)), key=lambda i: (rows.quality[i], tuple(rows.features[i])))  # the same fit whatever the row order
    values = np.array([rows.features[i] for i in order], float)
    return fit(values, rows.quality.to_numpy(int)[order])


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with a column ``score``: the probability that a text is of good quality.

    Only the text counts. A null text scores like an empty one. A column named
    ``score`` is overwritten, and all others pass through.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_features(text) for text in texts]).reshape(-1, len(FEATURES))))

    return documents.withColumn("score", score(whole_text()))
