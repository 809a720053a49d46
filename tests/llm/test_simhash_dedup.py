"""SimHash grouping against a pairwise brute force on made-up fingerprints and texts."""

from __future__ import annotations

import random

import xxhash

from jobstream.llm import simhash_dedup as S
from jobstream.llm.components import connected_components


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_fingerprint_follows_the_majority_of_shingle_hashes():
    text = "The Quick\tbrown  fox\njumps ÉTÉ the quick brown"
    words = "the quick brown fox jumps ÉtÉ the quick brown".split()
    shingles = [" ".join(words[i:i + 3]).encode() for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert S.fingerprint(text.encode()) == want
    assert S.fingerprint(b"  \n") == S.fingerprint(None) == 0
    assert S.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_links_connect_the_same_groups_as_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:6]:
        chain = base
        for _ in range(25):  # steps of one or two bits, so that groups are chains and balls
            chain ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(chain)
            prints.add(base ^ (1 << rng.randrange(64)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for bits in (0, 1, 2):
        linked = lambda a, b: bin((a ^ b) & (2 ** 64 - 1)).count("1") <= bits
        want = {n: r for n, r in brute_components(signed, linked).items()}
        for hot in (0, 4, 1000):  # every index entry hot, some hot, none hot
            roots = {r.node: r.root for r in connected_components(S.near_links(table, bits, hot)).collect()}
            assert {n: roots.get(n, n) for n in signed} == want


def test_odd_rows_are_grouped_and_one_row_stays(spark, make_docs):
    long_text = " ".join(f"w{i % 977}" for i in range(30000))
    docs = make_docs([(3, "a b c d e"), (1, "A b c  d e"), (1, "A b c  d e"), (None, "a b c d e"), (5, None), (4, ""),
                      (6, long_text), (7, long_text), (None, "only row without an id")])
    docs = docs.withColumnRenamed("source", "fingerprint")  # a clashing name of another column
    got = {(r.doc_id, r.component_id) for r in S.near_duplicate_groups(docs).collect()}
    assert got == {(3, 1), (1, 1), (None, 1), (5, 4), (4, 4), (6, 6), (7, 6), (None, None)}
    kept = S.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:6]) for r in kept.collect()) == [
        (0, "only r"), (1, "A b c "), (4, ""), (6, "w0 w1 ")]
    assert S.keep_one_per_group(docs.limit(0)).count() == 0
