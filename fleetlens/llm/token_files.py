"""Token ids as flat binary files with 64-bit document offsets.

A shard is three files: ``.bin`` holds the ids of its documents back to back
(unsigned 16-bit when the vocabulary fits, else unsigned 32-bit, little-endian),
``.off`` the n + 1 token offsets of its n documents and ``.doc`` their ids, both
signed 64-bit. Shards are ranges of ``doc_id`` in ascending order. The number of
tokens before a shard is the prefix sum over the shards before it.
"""

from __future__ import annotations

import codecs
import string
from collections.abc import Iterator
from functools import cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from fleetlens.llm.common import stored, whole_text

NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the .doc files
MANIFEST = "shard int, path string, width int, n_docs long, n_tokens long"
ROWS = "doc_id long, start long, n_tokens long, ids binary"

# Latin letters never combine with a letter next to them, and each of these has one lower-case letter.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
MARKS = "".join(c for c in string.punctuation if c != "'")  # an apostrophe may begin a word of its own, such as 's
_shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_hidden = count(0x100)
#: How byte-level vocabularies spell the 256 bytes: one printable character each. Only the space stays itself.
BYTE_LETTERS = "".join(chr(b if b in _shown else next(_hidden)) for b in range(256)).replace("\u0120", " ")


class Runs(NamedTuple):
    """Runs of token ids, back to back."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]], dtype: str) -> Runs:
        return cls(np.fromiter(chain.from_iterable(lists), dtype), np.fromiter(map(len, lists), np.int64, len(lists)))

    def __add__(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.ids, other.ids]), np.concatenate([self.counts, other.counts]))

    def take(self, order: np.ndarray) -> Runs:
        """The runs with these numbers, in this order."""
        counts = self.counts[order]
        shifts = (np.cumsum(self.counts) - self.counts)[order] - (np.cumsum(counts) - counts)
        return Runs(self.ids[np.repeat(shifts, counts) + np.arange(counts.sum())], counts)

    def joined(self, sizes: np.ndarray) -> Runs:
        """The same ids in longer runs, made of so many runs each (at least one)."""
        return Runs(self.ids, np.add.reduceat(self.counts, np.cumsum(sizes) - sizes) if len(sizes) else self.counts)


class TextEncoder:
    """Encodes many texts together: if white space only separates, each distinct piece between it once.

    Pieces of Latin letters with punctuation marks behind them go straight to the
    tokenizer's merge model: its normalizing and splitting take longer than the
    merges, and such pieces need neither.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str, end_id: int):
        self.tokenizer, self.dtype, self.end = tokenizer, dtype, Runs.of([[end_id]], dtype)
        self.separate, self.plain = separates(tokenizer), merges_plain_words(tokenizer)
        if self.plain:
            self.merges = Tokenizer(tokenizer.model)
            self.merges.pre_tokenizer = CharDelimiterSplit(" ")
            vocabulary = tokenizer.get_vocab()
            self.closing = np.zeros(max(vocabulary.values()) + 1, bool)  # whether a token ends its word
            self.closing[[i for token, i in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def encode(self, texts: pa.Array) -> Iterator[Runs]:
        """The ids of all texts in order, each text's with the end id behind them."""
        if not self.separate:
            for text in texts:
                yield (self._singly([text.as_py()]) + self.end).joined(np.array([2]))
            return
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        known = self._pieces(pieces.dictionary) + self.end
        numbers, lengths = pieces.indices.to_numpy(), pc.list_value_length(split).to_numpy()
        ends = np.cumsum(lengths)
        for at in range(0, len(texts), 500):
            first, stops = ends[at] - lengths[at], ends[at:at + 500]
            order = np.insert(numbers[first:stops[-1]], stops - first, len(pieces.dictionary))
            yield known.take(order).joined(lengths[at:at + 500] + 1)

    def _pieces(self, pieces: pa.Array) -> Runs:
        if not self.plain:
            return self._singly(pieces.to_pylist())
        heads = pc.utf8_rtrim(pieces, MARKS)
        plain = pc.and_(pc.equal(pc.utf8_ltrim(heads, LETTERS), ""), pc.not_equal(heads, ""))
        words = pc.utf8_lower(heads.filter(plain)).dictionary_encode()
        marks = pc.utf8_ltrim(pieces.filter(plain), LETTERS).dictionary_encode()
        others = self._singly(pieces.filter(pc.invert(plain)).to_pylist())
        known = self._words(words.dictionary.to_pylist()) + self._singly(marks.dictionary.to_pylist()) + others
        # Each piece is a word and its marks, or another piece and nothing.
        plain, n_words, n_marks = plain.to_numpy(zero_copy_only=False), len(words.dictionary), len(marks.dictionary)
        order = np.full((len(pieces), 2), len(known.counts))
        order[plain, 0], order[plain, 1] = words.indices.to_numpy(), marks.indices.to_numpy() + n_words
        order[~plain, 0] = np.arange(len(others.counts)) + n_words + n_marks
        return (known + Runs.of([[]], self.dtype)).take(order.ravel()).joined(np.full(len(pieces), 2))

    def _words(self, words: list[str]) -> Runs:
        parts = [Runs.of([], self.dtype)]
        for at in range(0, len(words), 300):
            some = words[at:at + 300]
            text = codecs.charmap_decode(" ".join(some).encode(), "strict", BYTE_LETTERS)[0]
            ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            counts = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
            # The counts differ only if the vocabulary lacks a letter.
            parts.append(Runs(ids, counts) if len(counts) == len(some) else self._singly(some))
        return Runs(*map(np.concatenate, zip(*parts)))

    def _singly(self, texts: list[str]) -> Runs:
        return Runs.of([self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts], self.dtype)


def separates(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words, so that each word can be encoded by itself."""
    words = ["It's", "a", "Test,", "é1", "b", "."]
    alone = [i for word in words for i in tokenizer.encode(word, add_special_tokens=False).ids]
    return alone == tokenizer.encode(" It's  a\n\tTest, é1\vb\f.\r\n", add_special_tokens=False).ids


def merges_plain_words(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer only lower-cases Latin letters, cuts off the marks behind them and merges the letters' bytes."""
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    lower = pc.utf8_lower(LETTERS).as_py()
    cut = [run for run, _ in tokenizer.pre_tokenizer.pre_tokenize_str(lower + MARKS)]
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return (tokenizer.normalizer.normalize_str(LETTERS + MARKS) == lower + MARKS
            and cut == [codecs.charmap_decode(lower.encode(), "strict", BYTE_LETTERS)[0], MARKS]
            and all(token.rstrip(MARKS).lstrip(LETTERS) for token in added))


@cache
def _encoder(tokenizer_json: str, dtype: str, end_id: int) -> TextEncoder:
    """Once per Python worker."""
    return TextEncoder(Tokenizer.from_str(tokenizer_json), dtype, end_id)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and write the shards; return the manifest, one row per shard.

    A null text counts as empty and gets only the end id. Documents with a null
    ``doc_id`` come first. Repeated ids are kept, ordered by their text. Other
    columns are ignored. An empty table gives an empty manifest.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer_json = tokenizer.to_str()
    dtype = "<u2" if max(tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16 else "<u4"
    width = np.dtype(dtype).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, dtype, end_id)
        task = TaskContext.get()
        # A retried task writes under a new name, and the manifest names the files of the one that succeeded.
        path = f"{folder}/shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, base = fs.FileSystem.from_uri(path)
        counts, ids = [], []
        store.create_dir(base.rpartition("/")[0], recursive=True)
        with store.open_output_stream(f"{base}.bin") as out:
            for batch in batches:
                for part in encoder.encode(batch["text"]):
                    out.write(part.ids.tobytes())
                    counts.append(part.counts)
                ids.append(batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
        if not counts:
            store.delete_file(f"{base}.bin")
            return
        offsets = np.cumsum(np.concatenate([[0], *counts]), dtype="<i8")
        for suffix, values in (("off", offsets), ("doc", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{base}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([task.partitionId()], pa.int32()), "path": [path], "width": pa.array([width], pa.int32()),
            "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]})

    # The hash and the row number spread rows that share one doc_id over several shards.
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
               .withColumn("spread", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("doc_id", "spread", "row").sortWithinPartitions("doc_id", "spread", "row"))
    return stored(ordered.select("doc_id", "text").mapInArrow(write, MANIFEST), "token-manifest")


def _read(path: str, suffix: str, dtype: str) -> np.ndarray:
    store, base = fs.FileSystem.from_uri(f"{path}.{suffix}")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(base, dtype, "r")
    with store.open_input_file(base) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read the shards back: per document its id, its first token's place in the whole sequence, and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers, whatever the files' width.
    """
    shards, start = [], 0
    for row in manifest.orderBy("shard").collect():  # one small row per shard
        shards.append((row.path, row.width, start))
        start += row.n_tokens
    if not shards:
        return spark.createDataFrame([], ROWS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                tokens = _read(shard["path"], "bin", f"<u{shard['width']}")
                offsets, ids = _read(shard["path"], "off", "<i8"), _read(shard["path"], "doc", "<i8")
                for at in range(0, len(ids), 1000):
                    some = offsets[at:at + 1001]
                    part = ids[at:at + 1000]
                    flat = tokens[some[0]:some[-1]].astype("<u4")
                    ends = some - some[0]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(part, pa.int64(), mask=part == NO_ID),
                        "start": pa.array(some[:-1] + shard["start"], pa.int64()),
                        "n_tokens": pa.array(np.diff(some), pa.int64()),
                        "ids": pa.array([flat[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    tasks = spark.sparkContext.parallelize(shards, len(shards))
    return spark.createDataFrame(tasks, "path string, width int, start long").mapInArrow(read, ROWS)
