"""Byte-level BPE in Spark functions: ranked merges are folded over the bytes of distinct words.

Documents are split into words in chunks of bounded size. Each distinct word of
a chunk is encoded once, by a fold that merges its lowest-ranked pair of tokens
step by step, with the ranks in a literal. The documents then look their words'
ids up by number. Nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import let, whole_text
from fleetlens.llm.token_files import Runs

#: Splits a text into words; each is encoded by itself.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if regex.match(r"\s", c))
CHUNK = 30_000_000  # bytes of text whose distinct words are encoded together
CHUNK_TYPE = "words array<string>, documents array<struct<doc_id long, numbers array<int>>>"


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each token of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@cache
def _pair_ranks(path: str) -> tuple[list[int], list[int], int]:
    """The rank of every pair of tokens that make up a token, as flat arrays.

    The cell of a pair is ``offsets[left] ^ right``. It holds the left token that
    it belongs to and, in the low bits, the pair's rank; the third result is how
    many bits each takes. Offsets are drawn at random until all pairs of a left
    token meet free cells.
    """
    ranks = read_ranks(path)
    rows: dict[int, dict[int, int]] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, {})[right] = rank
    size = max(ranks.values()) + 1
    width = size.bit_length()
    n_cells = 1 << (size + 2 * sum(map(len, rows.values()))).bit_length()
    offsets, owners, merged = [0] * size, np.full(n_cells, -1), np.zeros(n_cells, int)
    places = np.random.default_rng(0)
    for left, row in sorted(rows.items(), key=lambda item: (-len(item[1]), item[0])):
        rights = np.array(list(row))
        while True:
            tried = places.integers(0, n_cells, 64)
            fits = (owners[tried[:, None] ^ rights] < 0).all(1)
            if fits.any():
                break
        offsets[left] = int(tried[fits.argmax()])
        owners[offsets[left] ^ rights], merged[offsets[left] ^ rights] = left, list(row.values())
    owners[owners < 0] = (1 << width) - 1  # no token
    return offsets, (owners << width | merged).tolist(), width


def _literal(values: list[int], kind: str = "int") -> Column:
    """A long list as one constant; Spark evaluates the parsing once, when it plans the query."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def merge_fold(path: str, word: Column) -> Column:
    """The token ids of one word: begin with its bytes and merge the leftmost pair of lowest rank until none merges."""
    ranks = read_ranks(path)
    offsets, cells, width = _pair_ranks(path)
    offsets, cells, place = _literal(offsets), _literal(cells, "long"), 63 - 2 * width
    byte_ids = _literal([ranks[bytes([b])] for b in range(256)])
    # In Latin-1 each byte is one character.
    as_bytes = F.transform(F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), ""), lambda c: F.get(byte_ids, F.ascii(c)))

    def merge(ids: Column, _: Column) -> Column:
        def pair(left: Column, at: Column) -> Column:
            """The rank and, in the low bits, the position of a pair: the smallest is the leftmost of lowest rank.

            The high bits are zero only if the cell belongs to the left token.
            """
            cell = F.get(cells, F.get(offsets, left).bitwiseXOR(F.get(ids, at + 1)))
            return F.shiftleft(cell.bitwiseXOR(F.shiftleft(left.cast("long"), width)), place).bitwiseOR(at.cast("long"))

        def joined(best: Column) -> Column:
            token = F.shiftright(best, place).cast("int")
            # Going over all ids costs less than Spark's slice and concat.
            return let(best.bitwiseAND(F.lit((1 << place) - 1)).cast("int"), lambda at: F.array_remove(
                F.transform(ids, lambda i, k: F.when(k == at, token).when(k == at + 1, F.lit(-1)).otherwise(i)), F.lit(-1)))

        # Spark's array_position leaves its loop by an exception, which costs more than all the rest.
        step = let(F.array_min(F.transform(ids, pair)), lambda best: F.when(
            best < 1 << 63 - width, joined(best)).otherwise(F.transform(ids, F.bitwise_not)))
        return F.when(F.get(ids, F.lit(0)) < 0, ids).otherwise(step)  # the ids of a finished word are inverted

    return F.aggregate(F.sequence(F.lit(2), F.greatest(F.octet_length(word), F.lit(2))), as_bytes, merge,
                       lambda ids: F.transform(ids, lambda i: i.bitwiseXOR(F.shiftright(i, 31))))


def number_words(texts: pa.Array, find: Callable[[str], list[str]]) -> tuple[pa.Array, Runs]:
    """The distinct words of some texts, which ``find`` lists for one text, and each text as the numbers of its words.

    Where no white space follows a space, a word begins at the space. Texts are
    cut there, and each distinct piece is split into words once.
    """
    pieces = pc.split_pattern(texts, " ")
    lengths, pieces = pc.list_value_length(pieces).to_numpy(), pieces.flatten()
    firsts = np.cumsum(lengths) - lengths
    heads, pieces = pieces.take(pa.array(firsts)).to_pylist(), pieces.dictionary_encode()
    known, numbers = pieces.dictionary, pieces.indices.to_numpy()
    apart = pc.and_(pc.equal(pc.utf8_ltrim(known, WHITE_SPACE), known), pc.not_equal(known, ""))
    separate = apart.to_numpy(zero_copy_only=False)
    # A text with more white space behind a space stays whole, in the place of its first piece.
    doubtful = ~separate[numbers]
    doubtful[firsts] = False
    whole = np.logical_or.reduceat(doubtful, firsts)
    for k in np.flatnonzero(whole):
        heads[k] = texts[k].as_py()
    order = (np.cumsum(separate, dtype=np.int32) - 1)[numbers]
    order[firsts] = separate.sum() + np.arange(len(texts))
    kept = ~np.repeat(whole, lengths)
    kept[firsts] = True

    together = pa.array(find("".join(" " + piece for piece in known.filter(apart).to_pylist())), pa.string())
    begins = np.flatnonzero(pc.starts_with(together, " ").to_numpy(zero_copy_only=False))
    alone = [pa.array(find(head), pa.string()) for head in heads]
    words = pa.concat_arrays([together, *alone]).dictionary_encode()
    counts = np.concatenate([np.diff(begins, append=len(together)), np.fromiter(map(len, alone), np.int64, len(alone))])
    order, lengths, runs = order[kept], np.where(whole, 1, lengths), Runs(words.indices.to_numpy(), counts)
    ends, parts = np.cumsum(lengths), []
    for at in range(0, len(texts), 500):
        some = lengths[at:at + 500]
        parts.append(runs.take(order[ends[at] - some[0]:ends[at:at + 500][-1]]).joined(some))
    return words.dictionary, Runs(*map(np.concatenate, zip(*parts)))


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where their texts reach the size of a chunk."""
    held, size = [], 0
    for batch in batches:
        start = 0
        for end, n_bytes in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            size += n_bytes + 100
            if size >= CHUNK:
                yield pa.concat_batches([*held, batch.slice(start, end - start)])
                held, size, start = [], 0, end
        held.append(batch.slice(start))
    if size:
        yield pa.concat_batches(held)


def _chunks(pattern: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        for chunk in _in_chunks(batches):
            words, numbers = number_words(chunk["text"], find)
            ends = np.cumsum([0, *numbers.counts], dtype=np.int32)
            rows = pa.StructArray.from_arrays([chunk["doc_id"], pa.ListArray.from_arrays(ends, pa.array(numbers.ids))], ["doc_id", "numbers"])
            yield pa.RecordBatch.from_pydict({"words": pa.ListArray.from_arrays([0, len(words)], words),
                                              "documents": pa.ListArray.from_arrays([0, len(rows)], rows)})

    return pack


def encode(documents: DataFrame, path: str, pattern: str = PATTERN) -> DataFrame:
    """Per row of ``documents`` its ``doc_id`` and ``ids``, the token ids of its text by the rank file at ``path``.

    A null text counts as empty and has no ids. Repeated rows and null ids are
    kept. Other columns are left out. A single word takes time with the square
    of its length.
    """
    chunks = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(_chunks(pattern), CHUNK_TYPE)
    word_ids = F.transform("words", lambda word: merge_fold(path, word))
    encoded = let(word_ids, lambda ids: F.transform("documents", lambda d: F.struct(
        d["doc_id"].alias("doc_id"),
        F.flatten(F.transform(d["numbers"], lambda n: F.get(ids, n))).alias("ids"))))
    return chunks.select(F.inline(encoded))


def decode(ids: Column | str, path: str) -> Column:
    """The bytes that token ids stand for: the pieces of all ids, one after the other."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    pieces = F.split(F.lit(",".join(tokens.get(i, b"").hex() for i in range(max(tokens) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))
