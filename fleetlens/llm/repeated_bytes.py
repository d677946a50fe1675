"""Removal of byte strings of 100 bytes or more that occur earlier in a collection.

Among the short strings in each window of 100 bytes, the one with the smallest
hash is its anchor. Equal windows have equal anchors at equal places, so only
windows around repeated anchors need a closer look. Windows in a row that share
an anchor form a run. Runs with equal surroundings are settled by one hash; of
the different surroundings of an anchor, the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, whole_text

LENGTH, ANCHOR = 100, 32
PLACE = ("doc_id", "variant", "start")
RUNS = "anchor long, surroundings long, doc_id long, variant int, start int, last int, at int"
WINDOWS = "anchor long, offset int, hash long, doc_id long, variant int, start int"

_random = np.random.default_rng(1)
_BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
_ODD = _random.integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[10]
    return x ^ (x >> np.uint64(29))


def window_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor and surroundings hashes, first and last window, anchor's place; then all windows' hashes.

    Takes some 60 bytes of memory for each byte of ``data``.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes, size = {1: _BYTES[np.frombuffer(data, np.uint8)]}, 1
    for level in range(6):
        hashes[2 * size] = hashes[size][:-size] * _ODD[level] + hashes[size][size:]
        size *= 2
    n = len(data) - LENGTH + 1
    windows = _mixed(hashes[64][:n] * _ODD[8] + hashes[32][64:64 + n] * _ODD[9] + hashes[4][96:96 + n])
    anchors = _mixed(hashes[32])
    # The low bits give the place, so that the smallest value of a window names the leftmost best anchor.
    places = np.uint64((1 << len(data).bit_length()) - 1)
    lowest, size, width = anchors & ~places | np.arange(len(anchors), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    chosen = np.minimum(lowest[:n], lowest[width - size:width - size + n]) & places
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], n) - 1
    at = chosen[first].astype(np.int64)
    shape = ((at - first) << 8 | last - at + 128).astype(np.uint64)
    surroundings = _mixed(_mixed(windows[first] * _ODD[11] + windows[last]) + shape * _ODD[12])
    return anchors[at], surroundings, first, last, at, windows


def _variant(text: bytes) -> int:
    """Tells texts that share a ``doc_id`` apart."""
    return crc32(text) >> 1


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            columns: list[list] = [[] for _ in range(7)]
            for doc_id, text in zip(batch["doc_id"][at:at + 500].to_pylist(), batch["text"][at:at + 500]):
                data = text.as_py().encode()
                anchors, surroundings, first, last, place, _ = window_runs(data)
                ids = np.full(len(first), doc_id if doc_id is not None else np.iinfo(np.int64).min)
                for column, values in zip(columns, (anchors.view(np.int64), surroundings.view(np.int64), ids,
                                                    np.full(len(first), _variant(data), np.int32), first, last, place)):
                    column.append(values)
            arrays = [np.concatenate(c).astype(np.int64 if k < 3 else np.int32) for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [c.split()[0] for c in RUNS.split(", ")])


def _windows_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window in the listed runs."""
    for batch in batches:
        for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
            data, wanted = text.as_py().encode(), np.unique(runs.values.to_numpy())
            anchors, _, first, last, at, windows = window_runs(data)
            run = np.searchsorted(first, wanted)
            counts = last[run] - wanted + 1
            start = np.arange(counts.sum()) + np.repeat(wanted - np.cumsum(counts) + counts, counts)
            run = np.repeat(run, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[run].view(np.int64)), pa.array((start - at[run]).astype(np.int32)), pa.array(windows[start].view(np.int64)),
                 pa.array(np.full(len(start), doc_id)), pa.array(np.full(len(start), _variant(data), np.int32)), pa.array(start.astype(np.int32))],
                [c.split()[0] for c in WINDOWS.split(", ")])


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, covered in zip(texts, spans):
        whole = text.encode()
        if covered is None:
            rows.append((whole, len(whole), 0, 0))
            continue
        data, both = np.frombuffer(whole, np.uint8), np.asarray(covered)
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, both >> 32, 1)
        np.add.at(change, both & 0xFFFFFFFF, -1)
        gone = np.cumsum(change[:-1]) > 0
        rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, the ``kept`` bytes of its text, n_bytes before, n_removed, and n_spans, the removed stretches.

    A byte goes if a string of 100 bytes that covers it also starts earlier: in
    a document with a smaller ``doc_id``, or further up in the same one. Strings
    are judged on the whole input and never cross documents. Texts are taken as
    UTF-8, so what is left may begin or end within a character. Null texts are
    empty. Rows that share ``doc_id`` and text are one document; a null id comes
    before all others. Other columns are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    runs = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_find_runs, RUNS)
    by_anchor = Window.partitionBy("anchor")
    alike = Window.partitionBy("anchor", "surroundings").orderBy(*PLACE)
    # Runs of one document have one place, however often its row is repeated.
    runs = (runs.withColumn("first", F.first(F.struct(*PLACE)).over(alike))
            .withColumn("several", F.min("surroundings").over(by_anchor) != F.max("surroundings").over(by_anchor))
            .withColumn("repeated", F.struct(*PLACE) != F.col("first"))
            .where("several or repeated"))
    runs = stored(runs.select(*PLACE, "last", "repeated"), "runs", free_shuffles=True)
    keyed = texts.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"),
                         F.shiftright(F.crc32(F.encode("text", "UTF-8")), 1).cast("int").alias("variant"), F.col("doc_id").alias("own_id"), "text")
    document = ["doc_id", "variant"]
    unsettled = runs.where("not repeated").groupBy(*document).agg(F.collect_set("start").alias("runs"))
    windows = keyed.join(unsettled, document).select("doc_id", "text", "runs").mapInArrow(_windows_of_runs, WINDOWS)
    # Dealt out by anchor and stretch, neighbouring windows stay together, which halves the compressed shuffle.
    windows = windows.withColumn("stretch", F.shiftright("offset", 4)).repartition("anchor", "stretch")
    first = F.min(F.struct(*PLACE)).over(Window.partitionBy("anchor", "stretch", "offset", "hash"))
    later = windows.withColumn("first", first).where(F.struct(*PLACE) != F.col("first"))
    span = lambda start, end: (F.shiftleft(start.cast("long"), 32) + end).alias("span")
    spans = (runs.where("repeated").select(*document, span(F.col("start"), F.col("last") + LENGTH))
             .union(later.select(*document, span(F.col("start"), F.col("start") + LENGTH)))
             .groupBy(*document).agg(F.collect_set("span").alias("spans")))
    spans = stored(spans, "spans", free_shuffles=True)
    without = F.pandas_udf(_without, "struct<kept binary, n_bytes long, n_removed long, n_spans long>")
    cleaned = keyed.join(spans, document, "left").select(F.col("own_id").alias("doc_id"), without("text", "spans").alias("cleaned"))
    return cleaned.select("doc_id", "cleaned.*")
