"""Benchmark items that leaked into training text, found with BM25 and block-max WAND.

The items form an inverted index. Every passage of every document is a query
against it, and the search returns each item whose score reaches a threshold.
A hit counts as a leak if the passage also holds the item's wording, its
question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, whole_text

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
LEAST_SCORE = 0.6  # of the score that the item's own text gets
LEAST_OVERLAP = 0.8
SHINGLE = 5
POSTINGS_BLOCK = 32
GROUPS = 32  # groups of items with bounds of their own, which rule out most passages before any posting is read
#: Bytes of item text in one index. More items make more indexes, which are searched one after the other.
INDEX_BYTES = 16 << 20
LEAKS = "array<struct<item_id long, score double, overlap double>>"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(sequence: list[str]) -> set[tuple[str, ...]]:
    return {tuple(sequence[i:i + SHINGLE]) for i in range(max(1, len(sequence) - SHINGLE + 1))} if sequence else set()


class ItemIndex:
    """Postings of items by term. Weights are shares of an item's own score, so that 1 is the most any item can get."""

    def __init__(self, items: list[tuple], frequency: dict[str, int], n_items: int, mean_length: float):
        # Items of like length have like weights, which keeps the bounds of a group of neighbours close.
        self.items = sorted((item for item in items if item[1] or item[2]), key=lambda item: len(item[1]) + len(item[2]))
        self.vocabulary: dict[str, int] = {}
        postings: list[list[tuple[int, float]]] = []
        for number, (_, question, answer) in enumerate(self.items):
            text = [*question, *answer]
            counts: dict[str, int] = {}
            for word in text:
                counts[word] = counts.get(word, 0) + 1
            norm = K1 * (1 - B + B * len(text) / mean_length)
            weights = {w: np.log1p((n_items - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c * (K1 + 1) / (c + norm)
                       for w, c in counts.items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                term = self.vocabulary.setdefault(word, len(postings))
                if term == len(postings):
                    postings.append([])
                postings[term].append((number, float(weight / own)))
        self.numbers = [[number for number, _ in p] for p in postings]
        self.weights = [[weight for _, weight in p] for p in postings]
        self.block_most = [[max(w[i:i + POSTINGS_BLOCK]) for i in range(0, len(w), POSTINGS_BLOCK)] for w in self.weights]
        self.most = [max(w) for w in self.weights]
        self.group_most = np.zeros((len(postings), GROUPS), np.float32)
        for term, entries in enumerate(postings):
            for number, weight in entries:
                group = number * GROUPS // len(self.items)
                self.group_most[term, group] = max(self.group_most[term, group], weight)
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=1)

    def search(self, terms: list[int], least: float, first: int = 0, end: int | None = None) -> list[tuple[int, float]]:
        """All items from ``first`` to before ``end``, with their scores, that the terms give at least ``least``: block-max WAND."""
        end = len(self.items) if end is None else end
        found, at = [], {term: bisect_left(self.numbers[term], first) for term in terms}
        at = {term: spot for term, spot in at.items() if spot < len(self.numbers[term]) and self.numbers[term][spot] < end}
        while at:
            order = sorted(at, key=lambda t: self.numbers[t][at[t]])
            bound, pivot = 0.0, None
            for place, term in enumerate(order):
                bound += self.most[term]
                if bound >= least:
                    pivot = self.numbers[term][at[term]]
                    break
            if pivot is None:
                break
            reaching = [t for t in order if self.numbers[t][at[t]] <= pivot]
            spots = {t: bisect_left(self.numbers[t], pivot, at[t]) for t in reaching}
            blocks = {t: spot // POSTINGS_BLOCK for t, spot in spots.items() if spot < len(self.numbers[t])}
            if sum(self.block_most[t][block] for t, block in blocks.items()) >= least:
                score = sum(self.weights[t][spots[t]] for t in blocks if self.numbers[t][spots[t]] == pivot)
                if score >= least:
                    found.append((pivot, score))
                following = pivot + 1
            else:
                # No item can reach the threshold before one of these blocks ends or another term sets in.
                ends = [self.numbers[t][min((block + 1) * POSTINGS_BLOCK, len(self.numbers[t])) - 1] + 1 for t, block in blocks.items()]
                others = [self.numbers[t][at[t]] for t in order[len(reaching):len(reaching) + 1]]
                following = max(pivot + 1, min(ends + others))
            for term in reaching:
                at[term] = bisect_left(self.numbers[term], following, spots[term])
                if at[term] == len(self.numbers[term]) or self.numbers[term][at[term]] >= end:
                    del at[term]
        return found

    def leaks(self, text: str) -> list[dict]:
        """The items that ``text`` contains, each with the best of its passages' scores and overlaps."""
        sequence = words(text)
        terms = np.fromiter(map(self.vocabulary.get, sequence, repeat(-1)), np.int64, len(sequence))
        places = np.flatnonzero(terms >= 0)
        if not len(places):
            return []
        # Passages are twice as long as the longest item and begin every such length, so each item lies whole in one.
        passage = places // self.longest
        keys = np.unique(np.concatenate([passage, np.maximum(passage - 1, 0)]) * len(self.numbers) + np.tile(terms[places], 2))
        passages, inside = np.divmod(keys, len(self.numbers))
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        bounds = np.add.reduceat(self.group_most[inside], starts)
        edge = [-(-group * len(self.items) // GROUPS) for group in range(GROUPS + 1)]
        found: dict[int, dict] = {}
        for row, group in zip(*map(np.ndarray.tolist, np.nonzero(bounds >= LEAST_SCORE - 1e-4))):
            k = int(passages[starts[row]])
            own = sequence[k * self.longest:(k + 2) * self.longest]
            for number, score in self.search(inside[passages == k].tolist(), LEAST_SCORE, edge[group], edge[group + 1]):
                overlap = self.overlap(number, own)
                if overlap >= LEAST_OVERLAP and overlap > found.get(number, {"overlap": 0})["overlap"]:
                    found[number] = {"item_id": self.items[number][0], "score": score, "overlap": overlap}
        return list(found.values())

    def overlap(self, number: int, passage: list[str]) -> float:
        """The share of the item's five-word shingles in the passage, or 0 if words of its question or answer are missing."""
        _, question, answer = self.items[number]
        present = set(passage)
        for part in (question, answer):
            if part and sum(word in present for word in part) < LEAST_OVERLAP * len(part):
                return 0.0
        wanted = shingles([*question, *answer])
        size = min(SHINGLE, len(question) + len(answer))
        there = set(zip(*(passage[i:] for i in range(size))))
        return len(wanted & there) / len(wanted)


def with_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` plus the column ``leaks``: the benchmark items found in each text, with score and overlap.

    ``items`` has the columns item_id, question and answer; either text may be
    null. Case and punctuation don't matter. A hit needs 80 % of the item's
    five-word shingles and of the words of its question and of its answer.
    Items without words are never found; repeated items count once. A null text
    has no leaks. Other columns pass through, but ``leaks`` is overwritten.
    """
    split = F.pandas_udf(lambda texts: texts.map(words), "array<string>")
    listed = stored(items.select(F.col("item_id").cast("long").alias("item_id"), split(whole_text("question")).alias("question"),
                                 split(whole_text("answer")).alias("answer")).distinct(), "benchmark")
    text = F.concat("question", "answer")
    n_items, n_words, n_bytes = listed.agg(F.count("*"), F.sum(F.size(text)), F.sum(F.length(F.array_join(text, " ")))).first()
    frequency = listed.select(F.explode(F.array_distinct(text)).alias("word")).groupBy("word").count()
    n_blocks = ceil((n_bytes or 0) / INDEX_BYTES)
    documents = documents.withColumn("leaks", F.array().cast(LEAKS))
    for number in range(n_blocks):
        block = listed.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(n_blocks)) == number)
        its_words = block.select(F.explode(text).alias("word")).distinct()
        # One block of items, bounded by INDEX_BYTES, goes through the driver at a time.
        index = ItemIndex([tuple(row) for row in block.orderBy("item_id", "question", "answer").collect()],
                          dict(frequency.join(its_words, "word", "left_semi").collect()), n_items, n_words / n_items)
        documents = documents.withColumn("leaks", F.concat("leaks", _search(documents, index)(whole_text())))
    return documents


def _search(documents: DataFrame, index: ItemIndex):
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.leaks)

    return search


def question_and_answer(items: DataFrame) -> DataFrame:
    """Items given as one ``text``: the last quarter of the words is taken for the answer."""
    parts = F.split(F.trim(whole_text()), r"\s+")
    cut = F.ceil(F.size(parts) * 0.75).cast("int")
    return items.select("item_id", F.array_join(F.slice(parts, F.lit(1), cut), " ").alias("question"),
                        F.array_join(F.slice(parts, cut + 1, F.size(parts)), " ").alias("answer"))
