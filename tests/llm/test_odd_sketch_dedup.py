"""Groups of near copies against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from jobstream.llm import odd_sketch_dedup as dedup


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows) -> set:
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    old = group[b]
                    group = {i: group[a] if g == old else g for i, g in group.items()}
                    changed = True
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def edited(words: list[str], edits: int, pick: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_groups_equal_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(dedup, "_TILE_SETS", 8)  # so that groups are split
    pick = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "a b c d"), (6, "a b c d e"), (7, "a  b\nc d")]
    for length in (7, 40, 150, 4000):
        words = [f"w{pick.randrange(10**6)}" for _ in range(length)]
        rows += [(len(rows) + i, edited(words, i % 8, pick)) for i in range(30)]
    found = dedup.similar_documents(make_docs(rows).withColumn("root", F.lit("other")))
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_rows_without_an_id_or_with_the_same_one(make_docs):
    text = "these made up words are here twice"
    rows = dedup.similar_documents(make_docs([(None, text), (4, text), (4, "other words"), (None, "alone")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, False), (0, 4, False), (4, 4, True), (4, 4, True)]
    assert dedup.similar_documents(make_docs([])).count() == 0


def test_sketches_count_differing_samples():
    pick = np.random.default_rng(2)
    common = pick.integers(0, 1 << 63, 4000, np.uint64)
    for differing in (0, 40, 200):  # of 4000 in each set
        a, b = (np.unique(np.concatenate((common[differing:], pick.integers(0, 1 << 63, differing, np.uint64)))) for _ in "ab")
        one, two = dedup.min_hashes(a), dedup.min_hashes(b)
        bits = np.bitwise_count(dedup.odd_sketch(one) ^ dedup.odd_sketch(two)).sum()
        assert 0 <= 2 * (one != two).sum() - bits <= 4
        assert bits <= dedup.sketch_distance(0.85)
