"""The other corpus operators against brute force, round trips and odd rows.

All texts, credentials, pages and vectors here are made up for the test.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jobstream.llm import class_model, decontamination, host_trust, secret_scan, segmentation, vector_search, web_archive


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def test_benchmark_items_are_found_where_they_stand(spark, make_docs):
    rng = random.Random(2)
    items = [(i, words(rng, n)) for i, n in enumerate((3, 17, 40, 59))] + [(8, None), (9, "")]
    long, near = items[3][1], items[3][1].split()
    near[30] += "x"  # one word of 59 changed: 50 of 60 shingles stay
    docs = make_docs([(1, words(rng, 200) + " " + long.upper() + ". " + words(rng, 50)), (2, " ".join(near)), (3, None), (4, ""),
                      (5, words(rng, 3000)), (6, items[0][1]), (None, items[1][1]), (7, long[:len(long) // 2])])
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 2), r.first_word) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert got == {(1, 3): (1.0, 200), (2, 3): (0.83, 0), (6, 0): (1.0, 0), (None, 1): (1.0, 0)}
    left = decontamination.without_benchmark(docs, bench)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 5, 7}
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_benchmark_items_cut_at_the_edge_of_a_document_are_found(spark, make_docs):
    rng = random.Random(12)
    items = {n: words(rng, n).split() for n in (20, 27, 33, 40, 48, 59)}
    rows, want = [], set()
    for n, item in items.items():
        most = (n - 4) // 5
        for a, b in {(most, 0), (0, most), (1, most - 1), (most // 2, most - most // 2)}:
            part = " ".join(item[a:n - b])
            for text in (part, part + " " + words(rng, 30) if not b else part, words(rng, 30) + " " + part if not a else part):
                rows.append((len(rows), text))
                want.add((len(rows) - 1, n))
                rows.append((len(rows), words(rng, 25)))
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    got = decontamination.benchmark_matches(make_docs(rows).coalesce(1), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_sampled_segmentations_are_distinct_exact_and_follow_their_chances(spark, make_docs):
    model = segmentation.default_model()
    docs = make_docs([(1, "Two  words\nand ñ 🙂 ▁"), (2, None), (3, ""), (None, "x" * 20_000)])
    rows = segmentation.encode_documents(docs, model, samples=3).collect()
    assert all(r.exact for r in rows)
    assert Counter(r.doc_id for r in rows) == {1: 3, 2: 1, 3: 1, None: 3}
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    vocabulary = segmentation.Vocabulary(model, smoothing=0.1)
    every = segmentation.sample_segmentations(vocabulary, ["abc"], [1], 100)[0]
    assert abs(sum(math.exp(p) for _, p, _ in every) - 1) < 1e-9
    first = Counter(tuple(r[0][0]) for r in segmentation.sample_segmentations(vocabulary, ["abc"] * 4000, list(range(4000)), 2))
    for pieces, log_p, _ in every:
        assert abs(first[tuple(pieces)] / 4000 - math.exp(log_p)) < 0.04


def test_language_model_counts_and_probabilities(spark, make_docs):
    rng = random.Random(6)
    docs = make_docs([(i, " ".join(rng.choice(["Red cat", "big dog", "old cow"]) for _ in range(20))) for i in range(60)]
                     + [(100, None), (101, "unseen words"), (101, "unseen words")])
    model = class_model.ClassModel(docs.where("doc_id < 60").select(F.col("text").cast("binary")), classes=3, known_words=5)
    rows = class_model.score_documents(docs, model).collect()
    seen = Counter(w for r in docs.where("doc_id < 60").collect() for w in [*r.text.lower().split(), None])
    total, distinct = seen.total(), len(seen)
    assert (model.total, model.distinct, len(rows)) == (total, distinct, 63)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        want = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(seen[t] > 0 for t in tokens)) and abs(r.base_score - want) < 1e-9
    known = [r for r in rows if r.doc_id < 60]
    assert sum(r.score for r in known) > sum(r.base_score for r in known) * 0.8


def test_secret_spans(spark, make_docs):
    rng = random.Random(7)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=16))
    docs = make_docs([(i, f"é AKIA{key()} and {words(rng, 5)} {'ab' * 10}") for i in range(80)]
                     + [(200, "Token: short, SECRET = 'abcd1234.' " + "0f" * 16), (201, None), (202, "AKIA12 plain")])
    got = {r.doc_id: r for r in secret_scan.scan_documents(docs, secret_scan.learn_formats(docs)).collect()}
    assert (got[200].n_assign, got[200].n_access, got[200].n_hex) == (1, 0, 1)
    assert got[200].spans == "assign:14:33,hex:35:67" and got[3].spans.startswith("access:2:22")
    assert got[201].spans == got[202].spans == ""
    assert secret_scan.learn_formats(docs.limit(0)).score("x" * 20) < 0


def test_formats_are_learnt_from_all_documents_and_not_by_alphabet(spark, make_docs, monkeypatch):
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("abcdefgh01234567", k=24))  # made-up credentials
    docs = make_docs([(i, f"secret={key()}") for i in range(600)])
    monkeypatch.setattr(secret_scan, "FormatModel", lambda credentials, ordinary: credentials)
    learnt = secret_scan.learn_formats(docs, formats=40)["assign"]
    first = Counter(form[0] for form in learnt)
    assert first.total() == 40 and min(first["a"], first["0"]) >= 8
    few = make_docs([(i, f"plain {words(rng, 3)}") for i in range(200)] + [(900, f"secret={key()}")])
    assert len(secret_scan.learn_formats(few, sample_docs=1)["assign"]) == 1


def test_url_rules_and_trust(spark):
    html = '<a href="http://Bad.net/x">'
    rows = [(1, "http://A.example.org/es/1?q", None), (2, "http://a.example.org/fr", html), (3, "http://x.com/de/", html),
            (4, None, None), (5, "nothing", ""), (6, "http://x.com/en", html), (6, "http://x.com/en", html), (7, "http://notorg/", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("a.example.org", "/fr", "org/", "allow"),
                   3: ("x.com", "/de/", "com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("x.com", "/en", None, "block"), 7: ("notorg", "/", None, "allow")}


def test_archives_read_back_through_the_index(spark, tmp_path):
    rows = [(i, f"http://h{i % 7}.org/{i}", f"page {i % 30}\r\n\r\né") for i in range(90)] + [(100, None, None), (None, "x", ""), (101, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = web_archive.write_archives(pages, str(tmp_path / "a"))
    files = web_archive.write_index(captures, str(tmp_path / "i"), files=4, block_lines=5)
    got = {r.page_id: r for r in web_archive.look_up(captures, str(tmp_path / "i"), files, str(tmp_path / "a")).collect()}
    assert len(got) == 93 and all(r.intact for r in got.values())
    assert [(got[i].record_type, got[i].refers_to) for i in (5, 65, 100, None, 101)] == [
        ("revisit", 65), ("response", None), ("revisit", 101), ("revisit", 101), ("response", None)]
    reader = web_archive.IndexReader(str(tmp_path / "i"), files)
    assert [c[2] for c in reader.find(web_archive.url_key("http://h3.org/3"))] == [3]
    assert list(reader.find("no such key")) == []


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(float).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[5][1]) for i in range(30)] + [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in vector_search.top_products(table, F.col("vec_id") % 50 == 0, candidates_at_once=100, queries_at_once=4).collect())
    whole = [(i, np.floor(np.array(v) * 1024)) for i, v in rows[:530]]
    want = []
    for i, q in whole:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in whole if j != i)[:10]
            want += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert got == sorted(want)
