"""Removal of repeated passages, found as overlapping windows of three sentences or lines."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import whole_text

WINDOW = 3
BLANK = 0  # stands for the hash of any blank piece
PLACE = ("doc_id", "text_hash", "piece")
#: What parts the pieces of a text: a line break, or the end of a sentence within a line. Java and Python read it alike.
SPACED_BREAK = r"\n|[ \t](?:(?<=[.!?…][ \t])|(?<=[.!?…][\"'”’»)\]][ \t]))[ \t]*+(?=[^ \t\n])"
BREAK = SPACED_BREAK + r"|(?<=[。！？])(?=[^\n。！？”’」』）])"


def _without(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
    """The texts without the pieces that the windows beginning at the given pieces cover, and how many lines lost text."""
    kept, removed = [], []
    for text, starts in zip(texts, windows):
        if starts is None:
            kept.append(None)
            removed.append(0)
            continue
        breaks = [(m.start(), m.end()) for m in re.finditer(BREAK, text)]
        covered = np.zeros(len(breaks) + 1, bool)
        for shift in range(WINDOW):
            covered[np.asarray(starts) + shift] = True
        parts, between, line, changed, begin = [], None, 0, set(), 0
        for gone, (end, following) in zip(covered.tolist(), [*breaks, (len(text), len(text))]):
            if gone:
                changed.add(line)
            else:
                parts += [between or "", text[begin:end]]
                between = None
            parting = text[end:following]
            line += parting == "\n"
            # Where pieces are gone, one break stays between their neighbours: a line break if there was one.
            if parts and (between is None or parting == "\n"):
                between = parting
            begin = following
        kept.append("".join(parts))
        removed.append(len(changed))
    return pd.DataFrame({"text": kept, "n_removed": removed})


def passage_windows(documents: DataFrame) -> DataFrame:
    """Two 64-bit hashes of every three pieces in a row, with their document and first piece. Blank windows are left out."""
    text = whole_text()
    # The longer expression is slower and only needed where one of its marks occurs.
    unspaced = text.contains("。") | text.contains("！") | text.contains("？")
    pieces = F.when(unspaced, F.split(text, BREAK, -1)).otherwise(F.split(text, SPACED_BREAK, -1))
    hashes = F.transform(pieces, lambda piece: F.when(piece.rlike(r"\S"), F.xxhash64(piece)).otherwise(F.lit(BLANK)))
    shifted = [F.slice("hashes", F.lit(k + 1), F.size("hashes") - WINDOW + 1).alias(f"p{k}") for k in range(WINDOW)]
    passage = [F.col(f"w.p{k}") for k in range(WINDOW)]
    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), hashes.alias("hashes"))
            .where(F.size("hashes") >= WINDOW)
            .select("doc_id", "text_hash", F.posexplode(F.arrays_zip(*shifted)).alias("piece", "w"))
            .where((F.greatest(*passage) != BLANK) | (F.least(*passage) != BLANK))
            .select("doc_id", "text_hash", "piece", F.xxhash64(*passage).alias("h1"),
                    F.xxhash64(F.lit("second"), *passage).alias("h2")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the text rid of repeated passages, plus ``n_lines`` before and ``n_removed``.

    Texts are cut into pieces at line breaks and at the ends of sentences. A
    passage is three consecutive pieces, each compared exactly unless blank,
    whatever parts them. It is repeated if the same three pieces start earlier: in a document
    with a smaller ``doc_id``, or further up in the same one. Every piece that a
    repeated passage covers goes, so the first copy of each piece always stays
    somewhere. ``n_removed`` counts the lines that lose all or part of their text.

    Documents of fewer than three pieces keep them all. A null text stays null.
    Rows that share both ``doc_id`` and text are one document and get the same
    result; a null ``doc_id`` comes before all others. Other columns pass
    through, but ``n_lines`` and ``n_removed`` are overwritten.
    """
    windows = passage_windows(documents)
    place = F.struct(*PLACE)
    # Windows of one document have one place, however often its row is repeated.
    first = F.min(place).over(Window.partitionBy("h1", "h2"))
    later = (windows.withColumn("first", first).where(place != F.col("first"))
             .groupBy("doc_id", "text_hash").agg(F.collect_set("piece").alias("repeated"))
             .select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"), "repeated"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    joined = rows.join(later, F.col("own_id").eqNullSafe(F.col("its_id")) & (F.col("own_hash") == F.col("its_hash")), "left")
    without = F.pandas_udf(_without, "struct<text string, n_removed long>")
    cleaned = joined.withColumn("cleaned", without(F.when(F.col("repeated").isNotNull(), F.col("row.text")), "repeated"))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    return cleaned.select(
        *others, F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(F.col("cleaned.text")).alias("text"),
        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
        F.col("cleaned.n_removed").alias("n_removed"))
