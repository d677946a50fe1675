"""Mixing of sources to target weights, with a limit on how often any text is repeated.

The words of the mix are shared out like water: each source gets them by its
weight until it is full at the greatest number of repetitions, and what it
can't take goes to the others. A source then gives all its documents as often as
its target allows, and a seeded choice of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, whole_text

MAX_EPOCHS = 3
BUCKET_BITS = 14  # each source's documents fall into 2 ** BUCKET_BITS buckets, in seeded order
SPACE = r"\x20\x09-\x0D"


def word_count(column: str = "text") -> Column:
    """How many words, parted by ASCII white space, the text has; null has none."""
    return F.regexp_count(whole_text(column), F.lit(f"[^{SPACE}]+")).cast("long")


def water_filled(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, weight, source_size) with ``target``: how many words of each source the mix holds.

    The targets add up to the words of all sources. None exceeds ``max_epochs``
    times its source's size; the excess goes to the others by weight. A weight
    that is null, negative or not finite counts as zero. If sources without
    weight keep the rest from fitting, the mix is smaller.
    """
    weight = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double")).otherwise(0.0)
    full = F.col("source_size") * max_epochs
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level = (total or 0) / weights if weights else 0.0  # words for each unit of weight
    clamped = 0
    while True:
        # The level only rises, so a full source stays full and the loop ends.
        is_full = weight * level >= full
        now, taken, open_weight = sources.where(weight > 0).agg(
            F.count_if(is_full), F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, weight))).first()
        if now == clamped or not open_weight:
            return sources.withColumn("target", F.least(weight * level, full.cast("double")))
        level, clamped = (total - taken) / open_weight, now


def mix_sources(documents: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``documents`` with ``source_size``, their source's ``target`` and ``taken``, the words of each that the mix takes.

    ``documents`` has the columns doc_id, source and size (long); ``weights``
    has one row for each source. Every document of a source is taken equally
    often, and some once more, in an order that depends on ``doc_id`` and
    ``seed`` alone. The last of them gives only the words that its source still
    lacks, so a source's words equal its target, rounded.

    A null source is a source, and a null size counts as 0. A source without a
    weight gives nothing. Rows that repeat a ``doc_id`` are taken one by one.
    Other columns pass through, but those of the result's names are overwritten.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    bucket = F.shiftrightunsigned(place, 64 - BUCKET_BITS)
    sized = stored(documents.select(
        F.struct(*[c for c in documents.columns if c not in ("source_size", "target", "taken")]).alias("row"), "source",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"), place.alias("place"), bucket.alias("bucket")), "sizes")
    by_source = F.col("its_source").eqNullSafe(F.col("source"))
    shares = weights.groupBy(F.col("source").alias("its_source")).agg(F.max("weight").alias("weight"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).join(shares, by_source, "left").drop("its_source")
    targets = water_filled(stored(sizes, "source-sizes"), max_epochs)
    times = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))).otherwise(0)
    rest = F.round(F.col("target") - F.col("times") * F.col("source_size")).cast("long")
    planned = targets.withColumn("times", times).withColumn("rest", F.when(F.col("times") < max_epochs, rest).otherwise(0))

    # Where each source's rest runs out: the bucket, and how many words are still missing before it.
    filled = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    buckets = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")).withColumn("filled", filled)
               .withColumnRenamed("source", "its_source"))
    edge = F.max(F.when(F.col("filled") < F.col("rest"), F.struct("bucket", (F.col("rest") - F.col("filled")).alias("missing"))))
    plan = stored(planned.join(buckets, by_source).groupBy("its_source", "source_size", "target", "times").agg(edge.alias("edge")), "mix")

    rows = sized.join(plan, by_source)
    is_edge = F.coalesce(F.col("bucket") == F.col("edge.bucket"), F.lit(False))
    whole = rows.where(~is_edge).withColumn("more", F.when(F.col("bucket") < F.col("edge.bucket"), F.col("size")).otherwise(0))
    before = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("place", "row.doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    last = rows.where(is_edge).withColumn("more", F.greatest(F.least("size", F.col("edge.missing") - before), F.lit(0)))
    return whole.unionByName(last).select("row.*", "source_size", "target", (F.col("times") * F.col("size") + F.col("more")).alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time a document is taken, numbered by ``copy``; the last may hold only its first words.

    ``mixed`` is the result of :func:`mix_sources` for documents with a text, sized by :func:`word_count`.
    """
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    words = F.split("text", f"(?<=[^{SPACE}])(?=[{SPACE}])")  # each with the space before it
    cut = F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")).otherwise(F.col("text"))
    return mixed.where(F.col("taken") > 0).withColumn("copy", F.explode(copies)).withColumn("text", cut)
