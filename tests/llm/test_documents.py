"""The text operators against plain versions of themselves, on small made-up documents with odd rows among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from fleetlens.llm import byte_pairs, decontamination, line_dedup, personal_data, quality, repeated_bytes, simhash, token_files
from fleetlens.session import scratch_path

SCHEMA = "doc_id long, text string, n_removed int"
_words = random.Random(5)
WORDS = ["".join(_words.choices("aeioustrnl", k=_words.randint(2, 9))) for _ in range(400)]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


COPY = prose(1)
TEXTS = [
    (1, COPY), (2, COPY), (3, COPY + " more"), (4, prose(2) + "\n" + prose(3) + "\n" + prose(4) + "\nend"),
    (5, "start\n" + prose(2) + "\n" + prose(3) + "\n" + prose(4)), (6, None), (7, ""), (7, ""), (8, "Größe  naïve\t\tçà 漢字かな 😀!\n\n x"),
    (None, prose(9)), (9, "na " * 300), (10, " " + prose(8, 5000)), (11, prose(1, 30) + " It's 3,14 " + "ab" * 500), (12, "a\nb\na\nb\na\nb"), (12, "other text")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_text(rows) -> list:
    return sorted(rows, key=repr)


def order(row) -> tuple:
    """Null ids first, then by id."""
    return (row[0] is not None, row[0] or 0)


def test_token_files_hold_every_document_in_order(spark, documents, no_documents):
    path = vocabulary("word_bpe_49k.json")
    manifest = token_files.write_token_files(documents, path, scratch_path(spark, "tokens"), end_id=1)
    rows = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    wanted = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in TEXTS]
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert by_text(found) == by_text(wanted)
    assert [order(r) for r in found] == sorted(order(r) for r in found)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    empty = token_files.write_token_files(no_documents, path, scratch_path(spark, "tokens"), end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_keep_the_tokens_of_control_characters(spark):
    path = vocabulary("word_bpe_49k.json")
    # Made up for the test: every character at which Python splits, between two words.
    texts = [(k, f"ab{c}cd {c} ef") for k, c in enumerate(c for c in map(chr, range(0x3001)) if c.isspace())]
    manifest = token_files.write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), path, scratch_path(spark, "tokens"), end_id=1)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, manifest).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert found == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for k, t in texts}


def test_plain_words_are_encoded_together_and_as_by_the_tokenizer(monkeypatch):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encoder, alone = token_files.TextEncoder(tokenizer, "<u2", 1), []
    singly = encoder._singly
    monkeypatch.setattr(encoder, "_singly", lambda texts: alone.extend(texts) or singly(texts))
    # Made up for the test: parts that the tokenizer cuts, lower-cases or composes in ways of its own.
    parts = [*"aZéß İſΣς漢가ªµ×'<|>.,-12²…\x1c\x85\xa0\n\u0301", "ab", "<|endoftext|>", "'s", " The ", " word "]
    texts = ["", *token_files.LETTERS, *("".join(random.Random(k).choices(parts, k=k % 12)) for k in range(5000))]
    runs = list(encoder.encode(pa.array([*texts, ""])))
    ids, ends = np.concatenate([r.ids for r in runs]), np.cumsum(np.concatenate([r.counts for r in runs]))
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [
        [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in [*texts, ""]]
    alone.clear()
    list(encoder.encode(pa.array([prose(k) + ", Größe!" for k in range(50)])))
    assert sorted(alone) == ["", "!", ","]


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(documents, no_documents):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    rows = byte_pairs.encode(documents, path).select("doc_id", "ids", byte_pairs.decode("ids", path).alias("bytes")).collect()
    wanted = [(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in TEXTS]
    assert by_text((r.doc_id, r.ids, bytes(r.bytes)) for r in rows) == by_text(wanted)
    assert byte_pairs.encode(no_documents, path).count() == 0


def test_words_of_a_repeated_piece_are_found_once():
    # Made up for the test: white space of every kind, at the ends of pieces and inside them.
    parts = ["a", "b1", "'s", "é", "漢", ".", " ", "  ", " x", *byte_pairs.WHITE_SPACE, "\x1c"]
    odd = ["".join(random.Random(k).choices(parts, k=k % 12)) for k in range(3000)]
    find, read = regex.compile(byte_pairs.PATTERN).findall, []
    for texts in (odd, [f"{prose(1)}\n\n{prose(2)}"] * 200):
        read.clear()
        words, numbers = byte_pairs.number_words(pa.array(texts), lambda text: read.append(len(text)) or find(text))
        runs = np.split(np.array(words.to_pylist(), object)[numbers.ids], np.cumsum(numbers.counts)[:-1])
        assert [run.tolist() for run in runs] == [find(text) for text in texts]
    assert sum(read) < 5 * len(texts[0])


def plain_repeats(texts: list[tuple[int, bytes]]) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, data in texts:
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(string)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        rows.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return rows


def test_repeated_bytes_go_except_where_they_start_first(spark, no_documents):
    parts = [prose(k, 25) for k in range(12)]
    mixed = [" ".join(random.Random(k).sample(parts, 4)) for k in range(30)]
    texts = list(enumerate([*mixed, "x" * 350, "xy" * 120, "é" * 90, "", mixed[3], "x" * 99]))
    rows = repeated_bytes.drop_repeated_bytes(spark.createDataFrame([*texts, (99, None)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows) == plain_repeats(
        [(i, t.encode()) for i, t in [*texts, (99, "")]])
    assert repeated_bytes.drop_repeated_bytes(no_documents).count() == 0


def test_repeated_rows_are_one_document_and_keep_their_bytes(spark):
    text, other = prose(50), prose(51)
    again = f"{other} {text} {other}"
    rows = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(
        [(1, text), (1, text), (1, other), (2, again), (2, again), (None, prose(52)), (None, prose(52))], "doc_id long, text string")).collect()
    kept = by_text((r.doc_id, bytes(r.kept).decode(), r.n_spans) for r in rows)
    assert kept == by_text([(1, text, 0), (1, text, 0), (1, other, 0), *[(2, "  ", 3)] * 2, *[(None, prose(52), 0)] * 2])


def test_repeated_lines_keep_their_first_copy(documents, no_documents):
    rows = by_text((r.doc_id, r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(documents).collect())
    changed = {4: (4, TEXTS[3][1], 0), 5: (5, "start", 3)}
    plain = [changed.get(i, (i, t, 0)) for i, t in TEXTS if t != "a\nb\na\nb\na\nb"]
    assert rows == by_text([*plain, (12, "a\nb", 4)])
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_repeated_sentences_go_from_within_lines(spark):
    one, two, three = (prose(k, 12) + end for k, end in ((20, "."), (21, '!"'), (22, "?")))
    texts = [(1, f"Begin. {one} {two}  {three} End.\nlast"), (2, f"Other start.  {one} {two} {three} Other end.\n\nlast "), (3, f"{one}\n{two}\n{three}"),
             (4, f"Own. {one} {two}\n{three} Rest."), (5, f"{one} {two} 3.14 e.g.x"), (6, "一。二！三？四。"), (7, "零。一。二！三？五")]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_removed) for r in rows) == [
        (1, texts[0][1], 2, 0), (2, "Other start.  Other end.\n\nlast ", 3, 1), (3, "", 3, 3),
        (4, "Own.\nRest.", 2, 2), (5, texts[4][1], 1, 0), (6, texts[5][1], 1, 0), (7, "零。五", 1, 1)]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_grouped_and_one_of_each_stays(documents, no_documents):
    rows = simhash.near_duplicate_groups(documents).collect()
    assert by_text((r.doc_id, int(r.fingerprint, 16)) for r in rows) == by_text((i, plain_fingerprint(t)) for i, t in TEXTS)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[2] == 1 and groups[7] == 6 and groups[4] == 4
    kept = simhash.first_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    # Id 12 names two unlike documents; both stay.
    assert len(ids) == len({r.component_id for r in rows}) + 1 and ids.count(12) == 2
    assert 1 in ids and 2 not in ids and ids.count(6) == 1 and 7 not in ids
    assert simhash.near_duplicate_groups(no_documents).count() == simhash.first_of_each_group(no_documents).count() == 0


def test_trie_pairs_equal_all_close_pairs():
    places = np.random.default_rng(3)
    centres = places.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << places.integers(0, 63, (40, 30)).astype(np.uint64)
    prints = np.unique((centres[:, None] ^ flips).ravel())
    found = {(int(a), int(b)) for i, j in simhash.trie_pairs(prints, prints, 2, True) for a, b in zip(i, j)}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert found == {(a, b) for a, b in np.argwhere(near).tolist() if a < b}
    left, right = prints[::2], prints[1::2]
    both = {(int(a), int(b)) for i, j in simhash.trie_pairs(left, right, 2, False) for a, b in zip(i, j)}
    assert both == set(map(tuple, np.argwhere(np.bitwise_count(left[:, None] ^ right) <= 2).tolist()))


def test_leaks_are_found_despite_case_and_punctuation(spark, documents, no_documents):
    items = [(k, prose(100 + k, 30), prose(200 + k, 8)) for k in range(50)]
    leaked = f"{prose(300, 500)} {items[7][1].upper()}! {items[7][2]}. {prose(301, 200)}"
    half = f"{prose(302)} {items[8][1]} {prose(303)}"  # the question without its answer
    texts = spark.createDataFrame([(1, leaked, "kept"), (2, half, None), (3, None, None), (4, prose(304, 900), None)], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*items, items[0], (90, None, ""), (None, "?", None)], "item_id long, question string, answer string")
    found = {r.doc_id: [(leak.item_id, leak.overlap) for leak in r.leaks] for r in decontamination.with_leaks(texts, benchmark).collect()}
    assert found == {1: [(7, 1.0)], 2: [], 3: [], 4: []}
    assert decontamination.with_leaks(no_documents, benchmark).count() == 0
    assert all(r.leaks == [] for r in decontamination.with_leaks(documents, benchmark.limit(0)).collect())


def test_search_returns_all_items_over_the_threshold():
    items = [(k, prose(k, 20).split(), prose(k + 500, 5).split()) for k in range(300)]
    frequency = {word: sum(word in q + a for _, q, a in items) for word in {w for _, q, a in items for w in q + a}}
    index = decontamination.ItemIndex(items, frequency, len(items), 25)
    for seed in range(40):
        terms = sorted({index.vocabulary[w] for w in prose(1000 + seed, 80).split() if w in index.vocabulary})
        scores = [sum(w for t in terms for n, w in zip(index.numbers[t], index.weights[t]) if n == k) for k in range(len(index.items))]
        found = dict(index.search(terms, 0.3))
        assert found == pytest.approx({k: s for k, s in enumerate(scores) if s >= 0.3})


def test_quality_is_learned_and_held_out_rows_are_not_used(spark, no_documents):
    # Made-up junk: words with symbols stuck to them.
    texts = [(i, prose(i, 40 + i % 50) if i % 3 else prose(i, 40 + i % 50).replace(" ", "%%% "), None) for i in range(600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _, _ in texts] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    rows = quality.score_quality(documents, model).select("doc_id", "score", quality.held_out().alias("held_out")).collect()
    held = [r for r in rows if r.held_out]
    assert 60 < len(held) < 180
    assert np.mean([(r.score >= quality.KEEP_SCORE) == (r.doc_id % 3 > 0) for r in held]) > 0.97
    odd = quality.score_quality(spark.createDataFrame([(None, None), (1, ""), (2, "x" * 100_000)], "doc_id long, text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    untaught = quality.fit_quality(no_documents, labels.limit(0))
    assert [r.score for r in quality.score_quality(documents.limit(2), untaught).collect()] == [0.5, 0.5]


#: Made up for the test; no address, card or number belongs to anyone.
PRIVATE = [
    (1, "Grüße an ann@mail.example.org, bob.b@x.y_c@d.e und 10.0.0.1 oder 1.2.3.400"), (2, "card 4111 1111 1111 1111 not 4111 1111 1111 1112"),
    (3, "+1 (555) 123-4567. or +12 3 4"), (4, None), (5, ""), (6, "a@b a@b.c.d@e.f 1.2.3.4.5.6.7.8"), (7, "7" * 40 + "@" + "." * 3000 + "a.b" * 3000)]


def test_personal_data_keeps_exact_matches_and_learns_contexts(spark, no_documents):
    contexts = [(100 + k, f"please write to user{k}@mail.example now") for k in range(12)] + [(200, "please write to agent-778899 now")]
    rows = personal_data.find_personal_data(spark.createDataFrame([*PRIVATE, *contexts], "doc_id long, text string")).select(
        "doc_id", personal_data.described("base").alias("base"), personal_data.described("spans").alias("spans")).collect()
    found = {r.doc_id: r.base for r in rows}
    assert found[1] == "email:9:29,email:31:40,email:40:46,ip:51:59" and found[2] == "card:5:24"
    assert found[3] == "phone:0:17" and found[4] == found[5] == "" and found[6] == "email:4:11,ip:16:23,ip:24:31"
    assert {r.doc_id: r.spans for r in rows}[200] == "email:16:28"
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_learned_contexts_find_each_kind_in_its_own_form(spark):
    # Made up for the test; no address or number belongs to anyone.
    seeds = [(k, f"please e-mail to user{k}@mail.example now, or call me +1 555 010 {1000 + k} today") for k in range(12)]
    texts = {100: "call me 0171 555 1234 today", 101: "call me (0171) 555-1234.", 102: "e-mail to jane.doe@localhost.", 103: "e-mail to jane_doe or jörg-b",
             104: "e-mail to 0171 555 1234", 105: "call me jane_doe", 106: "e-mail to everyone", 107: "e-mail to agent-778899 now", 108: "see 0171 555 1234",
             109: "call me " + "1 " * 5000 + "a-" * 5000}
    found = personal_data.find_personal_data(spark.createDataFrame([*seeds, *texts.items()], "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.described("spans").alias("spans")).collect() if r.doc_id >= 100}
    assert spans == {100: "phone:8:21", 101: "phone:8:23", 102: "email:10:28", 103: "email:10:18", 104: "", 105: "", 106: "",
                     107: "email:10:22", 108: "", 109: ""}
