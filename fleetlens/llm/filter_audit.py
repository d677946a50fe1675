"""What each filter of a chain removes, in every order in which the filters could run.

Documents are counted by the set of filters they fail. A set leaves at the
first step whose filter it fails, so all orders that begin alike remove it
alike, and in lexicographic order they stand side by side. Each set therefore
adds its count where such an interval begins and takes it off where it ends; a
running sum over the orders gives the numbers of all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import let, whole_text
from fleetlens.llm.mixing import SPACE

TEXT_FILTERS = "ABCDE"
MEASURES = ("removed", "good_lost", "toxic_lost")


def lexicographic_rank(prefix: tuple[int, ...], n: int) -> int:
    """The place of the first order of ``n`` things that begins with ``prefix``, from its Lehmer code."""
    return sum((thing - sum(before < thing for before in prefix[:at])) * factorial(n - 1 - at) for at, thing in enumerate(prefix))


def removal_intervals(n: int) -> Iterator[tuple[int, int, int, int]]:
    """For each set of failed filters, as a bit mask: step, first order and end of the orders that remove it at that step.

    Documents that fail no filter leave after the last step.
    """
    yield 0, n + 1, 0, factorial(n)
    for step in range(1, n + 1):
        for prefix in permutations(range(n), step):
            passed = sum(1 << f for f in prefix[:-1])
            first = lexicographic_rank(prefix, n)
            for mask in range(1 << n):
                if mask >> prefix[-1] & 1 and not mask & passed:
                    yield mask, step, first, first + factorial(n - step)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """For each part, order of the filters and step: how many documents the step keeps, removes and loses.

    ``counts`` has the columns part, mask (bit k for the k-th of ``filters``,
    named by one letter each), removed (how many documents of the part fail just
    these filters), good_lost and toxic_lost (how many of those are good or
    toxic). ``redundant`` counts those that fail the step's filter but left
    before, ``unique_fails`` those that fail it alone, and ``shapley`` sums what
    the filter removes over all orders. Parts without documents have no rows.
    """
    n, spark = len(filters), counts.sparkSession
    orders = ["".join(order) for order in permutations(filters)]
    intervals = spark.createDataFrame(list(removal_intervals(n)), "mask int, step int, first int, past int")
    ends = F.array(F.struct(F.col("first").alias("rank"), *MEASURES),
                   F.struct(F.col("past").alias("rank"), *[(-F.col(m)).alias(m) for m in MEASURES]))
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(ends)).where(F.col("rank") < len(orders))
    every = (counts.select("part").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n + 1))))
             .withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))))
             .select("*", *[F.lit(0).cast("long").alias(m) for m in MEASURES]))
    along_orders = Window.partitionBy("part", "step").orderBy("rank")
    steps = (changes.unionByName(every).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in MEASURES])
             .select("part", "step", "rank", *[F.sum(m).over(along_orders).alias(m) for m in MEASURES]))
    later = Window.partitionBy("part", "rank").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    named = (steps.withColumn("kept", F.sum("removed").over(later)).where(F.col("step") <= n)
             .withColumn("filter_order", F.get(F.lit(orders), F.col("rank")))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))
    same = Window.partitionBy("part", "filter")
    # A filter that comes first removes all that fail it; one that comes last, those that fail nothing else.
    all_fails = F.max(F.when(F.col("step") == 1, F.col("removed"))).over(same)
    own_fails = F.max(F.when(F.col("step") == n, F.col("removed"))).over(same)
    return named.select("part", "filter_order", "step", "kept", "removed", (all_fails - F.col("removed")).alias("redundant"),
                        own_fails.alias("unique_fails"), "good_lost", "toxic_lost", F.sum("removed").over(same).alias("shapley"))


def _text_mask(text: Column) -> Column:
    """Bits for the filters A to D that the text fails."""
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    few_and_same = let(words, lambda w: let(F.size(w), lambda n: F.when(n < 100, 1).otherwise(0)
                                            + F.when(100 * F.size(F.array_distinct(w)) < 80 * n, 2).otherwise(0)))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (few_and_same + F.when(100 * capitals.cast("long") > 10 * F.length(text), 4).otherwise(0)
            + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0))


def text_filter_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each language fail which of the five text filters, for :func:`audit_orders`.

    A: fewer than 100 words. B: fewer than 80% of the words are distinct. C:
    over 10% of the characters are capital letters A to Z. D: one of ``#$%&*|``
    occurs. E: a document with a smaller ``doc_id`` has the same text. A null
    text is empty, and so is a null language. A null ``doc_id`` comes after all
    others. Repeated rows count one by one, but aren't copies of each other; of
    repeated labels one that says good, or toxic, is enough.
    """
    text = whole_text()
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _text_mask(text).alias("mask"),
                            F.unhex(F.sha2(text, 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(*[F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(c) for c in ("quality", "toxic")])
    sums = [F.sum(m).alias(m) for m in MEASURES]
    alike = (rows.join(known, "doc_id", "left").groupBy("doc_id", "digest", "part", "mask")
             .agg(F.count(F.lit(1)).alias("removed"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good_lost"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic_lost")))
    # Of the documents with one text, only the first passes filter E.
    texts = alike.groupBy("digest", "part", "mask").agg(
        *sums, F.min(F.struct(F.struct(F.col("doc_id").isNull(), "doc_id").alias("id"), *MEASURES)).alias("first"))
    first = F.min("first.id").over(Window.partitionBy("digest"))
    split = texts.withColumn("leads", F.col("first.id") == first).select("part", F.inline(F.array(
        F.struct("mask", *[F.when(F.col("leads"), F.col(f"first.{m}")).otherwise(0).alias(m) for m in MEASURES]),
        F.struct((F.col("mask") + 16).alias("mask"),
                 *[(F.col(m) - F.when(F.col("leads"), F.col(f"first.{m}")).otherwise(0)).alias(m) for m in MEASURES]))))
    return split.groupBy("part", "mask").agg(*sums)
