"""The manifest against a plain-Python tree, on made-up documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from jobstream.llm.merkle_manifest import FIELDS, build_manifest, verify_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [row[name] for name in FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over the digests, and for each of them its siblings before and after, level by level."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place // 8 * 8
            run = level[start:start + 8]
            paths[i].append((run[:place - start], run[place - start + 1:]))
            at[i] = place // 8
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def expected(rows, now: dict) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf(r) for r in groups[g]]) for g in order]
    root, above = climb([t[0] for t in trees])
    found = {}
    for group, (subroot, paths), upper in zip(order, trees, above):
        for row, path in zip(groups[group], paths):
            folded = leaf(now[row["doc_id"]])
            for before, after in path + upper:
                folded = sha("".join(before) + folded + "".join(after))
            siblings = "".join("".join(b + a) for b, a in path + upper)
            found[row["doc_id"]] = (leaf(row), subroot, root, sha(siblings), folded, folded == root)
    return found


def test_proofs_equal_a_plain_tree(make_docs):
    texts = ["", None, "Ünïcode: 12", "same", "same", "x" * 100_000]
    rows = [(i, texts[i % len(texts)], (None, "de", "en", "en", "en")[i % 5]) for i in range(700)] + [(900, "lone", "fr")]
    docs = make_docs(rows)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = {r[0]: tuple(r)[1:] for r in verify_rows(build_manifest(docs), changed).collect()}
    assert found == expected(docs.collect(), {r["doc_id"]: r for r in changed.collect()})


def test_rows_gone_or_repeated(make_docs):
    docs = make_docs([(1, "a"), (2, "b"), (2, "c"), (None, "d")])
    now = make_docs([(2, "b"), (2, "c"), (None, "d"), (5, "new")])
    found = verify_rows(build_manifest(docs.withColumn("tree", F.lit("other"))), now).collect()
    assert {(r["doc_id"], r["verified"], r["folded_root"] is None) for r in found} == {
        (1, False, True), (2, True, False), (None, True, False)} and len(found) == 4


def test_one_row_is_its_own_root_and_no_rows_have_none(make_docs):
    one = make_docs([(1, "a")])
    row = verify_rows(build_manifest(one), one).first()
    assert row["leaf"] == row["root"] == row["folded_root"] and row["proof_sha256"] == sha("")
    none = make_docs([])
    assert build_manifest(none).root is None
    assert verify_rows(build_manifest(none), none).count() == 0
