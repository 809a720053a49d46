"""Language identification: held-out accuracy on made-up languages, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobstream.llm import language_id as L


def made_up_text(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))


def test_accuracy_on_rows_the_model_never_saw(spark, make_docs):
    rng = random.Random(1)
    tongues = {"xa": ["ka", "to", "mi", "ra"], "xb": ["ka", "ste", "ung", "ver"], "xc": ["eau", "to", "ille", "ra"]}
    rows = [(i, made_up_text(rng, tongues[lang]), lang) for i, lang in enumerate(rng.choices(list(tongues), k=900))]
    docs = make_docs(rows)
    model = L.train(docs.where("doc_id < 600"), sample_rows=300)
    got = docs.where("doc_id >= 600").select("lang", L.predicted(model, F.col("text")).alias("p")).collect()
    right = [r.lang == r.p.lang for r in got]
    assert sum(right) / len(right) > 0.95
    mean = sum(r.p.score for r in got) / len(got)
    assert abs(mean - sum(right) / len(right)) < 0.05  # the scores are calibrated
    assert 0 < (model.weights == 0).mean() < 1  # and most weights stay at zero


def test_odd_texts(spark, make_docs):
    rows = [(1, "kato mira", "xa"), (2, "verung ste", "xb"), (2, "verung ste", "xb"), (None, "kato", None),
            (3, None, "xa"), (4, "", "xb"), (5, "12 !?", "xa"), (6, "mira " * 500_000, None)]
    docs = make_docs(rows).withColumnRenamed("source", "score")  # a clashing name of another column
    model = L.train(docs)
    got = {r.doc_id: r.p for r in docs.select("doc_id", L.predicted(model, F.col("text")).alias("p")).collect()}
    assert all(got[i] == ("und", 0.0) for i in (3, 4, 5))
    assert got[6].lang == "xa" and got[2].lang == "xb"
    kept = L.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} <= {None, 1, 2, 6}


def test_without_labelled_rows_texts_with_letters_stay(spark, make_docs):
    kept = L.keep_identified(make_docs([(1, "abc", None), (2, "123", None), (3, None, None)]))
    assert [r.doc_id for r in kept.collect()] == [1]
    assert L.keep_identified(make_docs([(1, "abc")]).limit(0)).count() == 0


def test_long_texts_are_counted_whole():
    where, counts = L.ngram_counts("ab " * 10 + "é", 1 << 12)
    assert counts.sum() == (32 + 1) + 32 + 31
    assert len(L.ngram_counts(None, 1 << 12)[0]) == len(L.ngram_counts("1 2", 1 << 12)[0]) == 0
