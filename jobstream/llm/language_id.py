"""Language identification of documents with a sparse linear model trained on the corpus.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial logistic
regression is trained on them with the follow-the-regularised-leader rule, whose
elastic-net penalty keeps most weights at zero, and a temperature fitted on rows left
out of the training turns its outputs into calibrated probabilities.

Document frequencies are counted over every training document; the weights are fitted
on a bounded sample with equal shares of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.session import load

UNDETERMINED = "und"
_CHARS_AT_ONCE = 1 << 21


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, buckets: int, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character n-grams of a text, and how often each occurs.

    Letters are lower-cased and every run of other characters is one blank.  A text
    that is null or has no letters gives empty arrays.  Long texts are read in slices
    that overlap by an n-gram, so memory stays bounded and nothing is cut.
    """
    total = np.zeros(buckets, np.int64)
    text = text or ""
    found = False
    for start in range(0, len(text), _CHARS_AT_ONCE):
        part = text[start:start + _CHARS_AT_ONCE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        found = True
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes = np.concatenate(([32], np.where(letter, codes, 32)[keep], [32])).astype(np.uint32)
        gram = np.zeros(len(codes), np.uint32)
        for n in range(longest):
            gram = gram[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
            mixed = gram ^ (gram >> np.uint32(15))
            total += np.bincount((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - buckets.bit_length() + 1),
                                 minlength=buckets)
    where = np.flatnonzero(total) if found else np.empty(0, np.int64)
    return where, total[where]


@dataclass
class LanguageModel:
    """Trained weights; ``predict`` works on one text."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, where: np.ndarray, counts: np.ndarray) -> np.ndarray:
        tfidf = (1 + np.log(counts)) * self.idf[where]
        return tfidf / np.sqrt(np.dot(tfidf, tfidf))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 for a text without letters."""
        where, counts = ngram_counts(text, len(self.idf))
        if not len(where) or not self.languages:
            return UNDETERMINED, 0.0
        p = _softmax(self.vector(where, counts) @ self.weights[where] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame, buckets: int) -> np.ndarray:
    """In how many of all texts (one string column) each n-gram bucket occurs; texts without letters don't count.

    The last entry, at index ``buckets``, is the number of texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                where, _ = ngram_counts(text.as_py(), buckets)
                if len(where):
                    seen[where] += 1
                    seen[buckets] += 1
        where = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(seen[where])], names=["bucket", "docs"])

    counted = texts.mapInArrow(run, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    out = np.zeros(buckets + 1, np.int64)
    for row in counted.collect():
        out[row.bucket] = row.docs
    return out


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_rows: int = 4000, buckets: int = 1 << 15, epochs: int = 2,
          alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> LanguageModel:
    """Fit a model on rows with a text and a non-null language.

    ``sample_rows`` bounds the rows whose weights are fitted, shared equally among the
    languages and picked by a hash, so the same table gives the same model.  A fifth of
    them only set the temperature.  Without labelled rows the model has no languages.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(buckets), np.zeros((buckets, 0)))
    docs = document_frequencies(labelled.select("text"), buckets)
    idf = np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, 0.9 * sample_rows / len(languages) / n))])
    # A second hash orders the picked rows, so that the bound holds even if one id repeats in many rows.
    picked = (labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
              .select("lang", "text", F.xxhash64("id", "text").alias("order")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_counts(t.as_py(), buckets) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([w.astype(np.int32).tobytes() for w, _ in grams]),
                 pa.array([c.astype(np.int32).tobytes() for _, c in grams])], names=["lang", "order", "grams", "counts"])

    rows = (picked.mapInArrow(count, "lang string, order long, grams binary, counts binary")
            .where(F.length("grams") > 0).orderBy("order", "lang").limit(sample_rows).collect())
    model = LanguageModel(languages, idf, np.zeros((buckets, len(languages))))
    data = [(np.frombuffer(r.grams, np.int32), languages.index(r.lang),
             model.vector(np.frombuffer(r.grams, np.int32), np.frombuffer(r.counts, np.int32))) for r in rows]
    fitted = [d for i, d in enumerate(data) if i % 5 or len(data) < 10]
    model.weights = _follow_the_leader(fitted, buckets, len(languages), epochs, alpha, beta, l1, l2)
    held = data[::5]
    if held:
        model.temperature = _temperature(np.array([x @ model.weights[w] for w, _, x in held]),
                                         np.array([y for _, y, _ in held]))
    return model


def _follow_the_leader(data: list, buckets: int, classes: int, epochs: int,
                       alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Multinomial weights by per-coordinate follow-the-regularised-leader steps."""
    z, n = np.zeros((buckets, classes)), np.zeros((buckets, classes))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    for _ in range(epochs):
        for where, label, x in data:
            zs, ns = z[where], n[where]
            w = weights(zs, ns)
            error = _softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            grown = ns + g * g
            z[where] = zs + g - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[where] = grown
    return weights(z, n)


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores with the least log loss, from a fine geometric grid."""
    grid = np.geomspace(0.02, 20, 200)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) with the model's prediction for a text column."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
    return predict(text)


def _held_out(id_col: str) -> Column:
    """A third of the ids, by checksum; rows without an id are never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame, least_score: float = 0.35) -> DataFrame:
    """Keep the documents whose language the model can tell, with all their columns.

    Rejected are texts that are null or have no letters, and those whose likeliest
    language has a calibrated probability under ``least_score``.  Without any labelled
    document there is no model, and every text with letters stays.
    """
    model = train(docs.where(~_held_out("doc_id")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = predicted(model, F.col("text"))
    return docs.where(guess["score"] >= least_score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents that aren't held out."""
    prepare_corpus(spark)
    docs = load(spark, data_dir, "documents")
    held_out = _held_out("doc_id")
    model = train(docs.where(~held_out & F.col("doc_id").isNotNull()))
    guess = docs.select("doc_id", held_out.alias("held_out"), predicted(model, F.col("text")).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
