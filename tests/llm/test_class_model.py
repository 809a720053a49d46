"""Scores of the class model against the same probabilities worked out word by word."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jobstream.llm import class_model


def test_scores_follow_from_classes_and_counts(make_docs):
    rng = random.Random(9)
    names, verbs = ([f"{kind}{i}" for i in range(40)] for kind in ("name", "verb"))
    line = lambda: " ".join(f"{rng.choice(names)} {rng.choice(verbs)}" for _ in range(rng.randint(0, 12)))
    train = [line() for _ in range(150)] + ["seen once only", ""]
    docs = make_docs(list(enumerate(train + ["name1 verb1 never seen", "name2 name3"])))
    model = class_model.ClassModel(docs.where(F.col("doc_id") < len(train)).select(F.col("text").cast("binary")),
                                   classes=2, clustered_words=40)

    words = lambda text: [*text.split(), None]
    seen = Counter(w for text in train for w in words(text))
    hashes = {w: class_model.tokens([w.encode()])[0][0] for w in seen if w}
    vocabulary = {w: int(model.group[np.searchsorted(model.words, h)]) for w, h in hashes.items() if seen[w] > 1}
    assert len(vocabulary) == len(model.words) == 80
    assert len({vocabulary[w] for w in names}) == len({vocabulary[w] for w in verbs}) == 1 != len(set(vocabulary.values()))

    kind = lambda w: "end" if w is None else vocabulary.get(w, "rare")
    follows = Counter()
    for text in train:
        kinds = ["end", *map(kind, words(text))]
        follows.update(zip(kinds, kinds[1:]))
    starts, sizes = Counter(), Counter()
    for (before, _), n in follows.items():
        starts[before] += n
    for w, k in vocabulary.items():
        sizes[k] += seen[w]
    rare = [n for w, n in seen.items() if kind(w) == "rare"]

    def log_p(before, w):
        emitted = (1 if w is None else seen[w] / sizes[kind(w)] if w in vocabulary
                   else (seen[w] + 0.5) / (sum(rare) + 0.5 * (len(rare) + 1)))
        return math.log10((follows[before, kind(w)] + 0.1) / (starts[before] + 0.4) * emitted)

    for row in class_model.score_documents(docs, model).join(docs, "doc_id").collect():
        tokens = words(row.text)
        assert abs(row.score - sum(log_p(b, w) for b, w in zip(["end", *map(kind, tokens)], tokens))) < 1e-9


def test_nothing_to_learn_from(make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    model = class_model.ClassModel(docs.limit(0).select(F.col("text").cast("binary")))
    rows = {r.doc_id: r for r in class_model.score_documents(docs, model).collect()}
    assert (rows[1].n_tokens, rows[1].n_known, rows[2].n_tokens) == (3, 0, 1) and rows[1].score < 0
    assert class_model.score_documents(docs.limit(0), model).count() == 0
