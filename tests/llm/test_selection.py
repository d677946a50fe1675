"""Mixing, the audit of filter orders and hard negatives against plain versions of themselves, on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from fleetlens.llm import filter_audit, hard_negatives, mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_some = random.Random(11)
# Made up for the test: sources of very different sizes, among them one long text, a null source and one without words.
SIZES = {"a": [5] * 40, "b": [3, 1, 4, 1, 5], "é": [900], "Z": [0, 0], None: [20, 7], "c": [2] * 300}
DOCUMENTS = [(n, source, " ".join(["w"] * size) + " \n", "x") for n, (source, size) in enumerate(
    (source, size) for source, sizes in SIZES.items() for size in sizes)]


def filled(sizes: dict, weights: dict, most: int) -> dict:
    """Hand out all words by weight; clamp what is above and hand the excess out again, until nothing is."""
    targets, open_to, left = {s: 0.0 for s in sizes}, {s for s in sizes if weights[s] > 0}, sum(sizes.values())
    while open_to:
        shares = {s: left * weights[s] / sum(weights[o] for o in open_to) for s in open_to}
        above = {s for s in open_to if shares[s] >= most * sizes[s]}
        targets |= {s: most * sizes[s] for s in above} or shares
        if not above:
            break
        open_to -= above
        left -= sum(targets[s] for s in above)
    return targets


@pytest.mark.parametrize("shares", [(1, 2, 3, 1, 2, 3), (1, 1, 1, 1, 1, 1), (0, 5, 1, 1, 9, 1)])
def test_each_source_gives_its_target(spark, shares):
    weights = dict(zip(SIZES, shares))
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, source string, text string, target string").repartition(3)
    sized = documents.withColumn("size", mixing.word_count())
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mixing.mix_sources(sized, table)
    rows = mixed.collect()
    assert len(rows) == len(DOCUMENTS) and rows == mixing.mix_sources(sized, table).collect()
    sizes = {s: sum(them) for s, them in SIZES.items()}
    wanted, taken = filled(sizes, weights, 3), defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(wanted[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - wanted[s]) < 1 for s in sizes)
    texts = mixing.mixed_texts(mixed).select("doc_id", "text").collect()
    words = Counter()
    for r in texts:
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})
    # Only one document of a source gives a part of its words.
    assert max(Counter(r.source for r in rows if r.taken % max(r.size, 1)).values(), default=0) <= 1


def test_mixing_odd_rows(spark):
    schema = "doc_id long, source string, size long, taken string"
    odd = spark.createDataFrame([(1, "a", 10, "x"), (1, "a", 10, "x"), (None, "a", None, None), (2, "unknown", 5, "")], schema)
    weights = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("gone", 2.0), ("b", None)], "source string, weight double")
    rows = mixing.mix_sources(odd, weights).collect()
    assert sorted((r.source, r.size, r.taken) for r in rows if r.size) == [("a", 10, 10), ("a", 10, 15), ("unknown", 5, 0)]
    assert mixing.mix_sources(odd.limit(0), weights).count() == 0


def plain_audit(rows: list[tuple[str, set, bool, bool]]) -> dict:
    """Run the filters over all documents in every order."""
    results, gone = {}, Counter()
    for order in permutations("ABCDE"):
        left = list(rows)
        for step, name in enumerate(order, 1):
            for part in {p for p, *_ in rows}:
                all_fail = sum(p == part and name in fails for p, fails, *_ in rows)
                out = [r for r in left if r[0] == part and name in r[1]]
                alone = sum(p == part and fails == {name} for p, fails, *_ in rows)
                kept = sum(r[0] == part for r in left) - len(out)
                gone[part, name] += len(out)
                results[part, "".join(order), step] = (kept, len(out), all_fail - len(out), alone, sum(r[2] for r in out), sum(r[3] for r in out))
            left = [r for r in left if name not in r[1]]
    return {key: (*value, gone[key[0], key[1][key[2] - 1]]) for key, value in results.items()}


def test_filter_orders_match_running_them(spark):
    texts = [None, "", " ".join(f"w{n}" for n in range(120)), " ".join(f"W{n}" for n in range(100)), "a b " * 60, "50% off", "TOO LOUD", "\x1c|\x85", " é"]
    rows = [(n // 2 if n % 9 else None, _some.choice(texts), _some.choice(["en", "de", "", None]), "x") for n in range(150)]
    labels = [(n, _some.choice([0, 1, None]), _some.choice([0, 1])) for n in range(0, 60)] + [(None, 1, 1), (3, 1, 0)]
    first, quality, toxic = {}, defaultdict(bool), defaultdict(bool)
    for doc_id, text, *_ in rows:
        key = (doc_id is None, doc_id or 0)
        first[text or ""] = min(first.get(text or "", key), key)
    for doc_id, good, bad in labels:
        quality[doc_id] |= doc_id is not None and good == 1
        toxic[doc_id] |= doc_id is not None and bad == 1
    plain = []
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < (doc_id is None, doc_id or 0)}
        plain.append((lang or "", {f for f, failed in fails.items() if failed}, quality[doc_id], toxic[doc_id]))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string").repartition(3)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.text_filter_counts(documents, known), "ABCDE").collect()
    assert len(found) == 3 * 600 and {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(plain)
    assert filter_audit.audit_orders(filter_audit.text_filter_counts(documents.limit(0), known), "ABCDE").count() == 0


def plain_negatives(rows: dict, anchors: list) -> set:
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, (label, v) in rows.items()}
    found = set()
    for anchor in anchors:
        label, own = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, its) for i, (its, v) in whole.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found |= {(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(close, 1)}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_BYTES", 1 << 12)  # several groups of trees
    places = np.random.default_rng(4)
    centres = places.normal(size=(5, 8))
    rows = {i: (i % 3, centres[i % 5] + places.normal(size=8) / 4) for i in range(600)}
    rows |= {i: (i % 2, centres[0]) for i in range(600, 700)}  # ties
    rows |= {700: (1, centres[1] * 1e4), 701: (2, centres[1] * 1e8), 702: (0, centres[2] * 1e7)}  # very long vectors
    odd = [(None, 1, [1.0] * 8), (800, None, [1.0] * 8), (801, 1, None), (802, 1, [None] + [1.0] * 7), (803, 1, [float("inf")] * 8),
           (804, 1, []), (805, 1, [1.0])]
    data = [(i, label, v.tolist(), 0) for i, (label, v) in rows.items()]
    table = spark.createDataFrame([*data, *data[:20], *[(*r, 0) for r in odd]], "vec_id long, label int, embedding array<double>, rank int")
    found = hard_negatives.hard_negatives(table.repartition(3), table.where("vec_id % 10 = 0 or vec_id > 699"))
    asked = [i for i in rows if i % 10 == 0 or i > 699]
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, asked)
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
