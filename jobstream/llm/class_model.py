"""A class-based bigram language model that scores documents.

The most frequent words are clustered by exchange: each in turn moves to the class that
raises the likelihood of the corpus most.  Every other word of the vocabulary then joins the
class that fits the words around it best: each of its occurrences votes, and most votes win.
A text's probability is the product of class transitions and of word emissions from their
class.  Words seen once, or too rarely for the vocabulary, say nothing about their company;
they share one class with unseen words, whose emissions follow the words' own counts.

The vocabulary travels to the tasks in a table of fixed size.  Counts of rare words have no
bound, so rare tokens are joined with them in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.llm.words import hash_words, text_slices
from jobstream.session import load, materialize

#: Bytes as they count in words: A-Z in lower case, white space as a blank.
_PLAIN = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256)).lower()
_END = np.uint64(0x656E64206F662074)  # the token that ends every text


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and then its end, and the text that each belongs to."""
    joined = b" ".join(t or b"" for t in texts).translate(_PLAIN)
    words, places = hash_words(joined)
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    owner = np.searchsorted(np.cumsum(sizes), places, side="right")
    out = np.full(len(words) + len(texts), _END, np.uint64)
    out[np.arange(len(words)) + owner] = words
    return out, np.repeat(np.arange(len(texts)), np.bincount(owner, minlength=len(texts)) + 1)


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = batch.column(column).to_pylist()
        for a, b in text_slices(texts):
            yield batch, a, *tokens(texts[a:b])


def _find(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of words in a sorted table, or its length if they aren't there."""
    if not len(table):
        return np.zeros(len(words), np.int64)
    at = np.searchsorted(table, words)
    return np.where(table[np.minimum(at, len(table) - 1)] == words, at, len(table))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over one binary text column; words are 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, _ in _slices(batches, 0):
            word, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])
    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(texts: DataFrame, size: int, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all texts of ``count``, which turns tokens into cells of a table of ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, _, found, _ in _slices(batches, 0):
            total += np.bincount(count(found), minlength=size)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    return _table(texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), size)


def _table(cells: DataFrame, size: int) -> np.ndarray:
    rows, out = cells.toArrow(), np.zeros(size)
    out[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return out


def count_pairs(texts: DataFrame, words: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """How often each of the sorted ``words`` follows another; the last two rows and columns are other words and ends.

    With ``group``, the class of each of these symbols, classes are counted instead.
    """
    group = np.arange(len(words) + 2) if group is None else group
    size = int(group.max()) + 1

    def pairs(found: np.ndarray) -> np.ndarray:
        symbol = group[np.where(found == _END, len(words) + 1, _find(words, found))]
        return np.append(group[-1], symbol[:-1]) * size + symbol

    return _counted(texts, size * size, pairs).reshape(size, size)


def join_classes(texts: DataFrame, words: np.ndarray, clustered: np.ndarray, group: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Class of each of the sorted ``words``: its own if it is ``clustered``, else the one that fits its neighbours best."""
    classes = len(move) - 2
    fits = (move[:, None, :classes] + move.T[None, :, :classes]).argmax(axis=2)  # by the classes before and after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) * classes, np.int32)
        for _, _, found, _ in _slices(batches, 0):
            symbol = np.where(found == _END, len(clustered) + 1, _find(clustered, found))
            kind = np.concatenate((group[-1:], group[symbol], group[-1:]))
            at = _find(words, found)
            other = np.flatnonzero((symbol == len(clustered)) & (at < len(words)))
            cell, n = np.unique(at[other] * classes + fits[kind[other], kind[other + 2]], return_counts=True)
            total[cell] += n.astype(np.int32)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell].astype(np.int64))], names=["cell", "n"])

    votes = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    word = F.floor(F.col("cell") / classes)
    best = votes.groupBy(word.alias("cell")).agg(F.max(F.struct("n", (-F.col("cell")).alias("first"))).alias("best"))
    joined = _table(best.select("cell", F.pmod(-F.col("best.first"), F.lit(classes)).alias("n")), len(words)).astype(np.int64)
    joined[_find(words, clustered)] = group[:-2]
    return joined


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Class of every symbol of a pair table; the last two symbols keep classes of their own."""
    size = len(pairs)
    order = np.argsort(-pairs[:-2].sum(axis=1), kind="stable")
    group = np.empty(size, np.int64)
    group[order] = np.arange(size - 2) % classes
    group[-2:] = classes, classes + 1
    k = classes + 2
    between = np.zeros((k, k))
    np.add.at(between, (group[:, None], group[None, :]), pairs)
    for _ in range(rounds):
        moved = 0
        for w in order:
            own = pairs[w, w]
            after = np.bincount(group, pairs[w], k)
            before = np.bincount(group, pairs[:, w], k)
            old = group[w]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            # Gain in log likelihood of adding the word to each class: transitions less class sizes.
            row, col, diagonal = between + after, between + before[:, None], np.diag(between)
            gain = (_xlogx(row) - _xlogx(between)).sum(axis=1) + (_xlogx(col) - _xlogx(between)).sum(axis=0)
            gain += _xlogx(diagonal + after + before + own) + _xlogx(diagonal)
            gain -= _xlogx(diagonal + after) + _xlogx(diagonal + before)
            starts, ends = between.sum(axis=1), between.sum(axis=0)
            gain -= _xlogx(starts + after.sum() + own) - _xlogx(starts) + _xlogx(ends + before.sum() + own) - _xlogx(ends)
            new = int(np.argmax(gain[:classes]))
            new = old if gain[new] <= gain[old] + 1e-9 else new
            group[w] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            moved += new != old
        if not moved:
            break
    return group


class ClassModel:
    """Counts of the training tokens and the class bigram model over them."""

    def __init__(self, texts: DataFrame, classes: int = 32, clustered_words: int = 1000, known_words: int = 1 << 18):
        """Learn from one binary text column.

        Of the words seen at least twice, the most frequent ``known_words`` are the vocabulary,
        all of which get a class.  The three sizes bound what tasks and driver hold.
        """
        self.counts = materialize(count_words(texts), texts.sparkSession, "word-counts")
        row = self.counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.total, self.distinct = int(row[0]), int(row[1])
        ends = self.counts.where(F.col("word") == int(_END.astype(np.int64))).first()
        top = (self.counts.where((F.col("n") > 1) & (F.col("word") != int(_END.astype(np.int64))))
               .orderBy(F.desc("n"), "word").limit(known_words).toArrow())
        word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        order = np.argsort(word)
        self.words = word[order]
        self.n = np.concatenate((n[order], [0, ends["n"] if ends else 0]))  # then other words and ends
        clustered = np.sort(word[:clustered_words])
        pairs = count_pairs(texts, clustered)
        group = exchange_classes(pairs, classes)
        between = np.zeros((classes + 2, classes + 2))
        np.add.at(between, (group[:, None], group[None, :]), pairs)
        joined = join_classes(texts, self.words, clustered, group, _transitions(between))
        self.group = np.append(joined, [classes, classes + 1])
        self.move = _transitions(count_pairs(texts, self.words, self.group))
        size = np.bincount(joined, self.n[:-2], classes)
        self.emit = np.append(np.log10(self.n[:-2] / size[joined]), [0.0, 0.0])
        self.rare_total = self.total - int(self.n.sum()) + 0.5 * (self.distinct - bool(ends) - len(self.words) + 1)
        self.base_total = self.total + 0.5 * (self.distinct + 1)


def _transitions(between: np.ndarray) -> np.ndarray:
    """Smoothed log10 probabilities of the class that follows each class."""
    return np.log10((between + 0.1) / (between.sum(axis=1, keepdims=True) + 0.1 * len(between)))


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every row.

    ``base_score`` treats tokens as independent.  A null text counts as empty and is
    scored for its end alone; rows that repeat are scored each.
    """
    words, n, group = model.words, model.n, model.group
    move, emit, base_total, rare_total = model.move, model.emit, model.base_total, model.rare_total
    names = ["row", "doc_id", "word", "n", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch, first, found, owner in _slices(batches, 1):
            texts = int(owner[-1]) + 1
            at = np.where(found == _END, len(words) + 1, _find(words, found))
            count, known = n[at], at != len(words)
            kind = group[at]
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            previous = np.append(0, kind[:-1])
            previous[heads] = group[-1]
            log_p = move[previous, kind] + emit[at]
            base = np.where(known, np.log10((count + 0.5) / base_total), 0)
            add = lambda x: pa.array(np.bincount(owner, x, texts))
            null = lambda kind, size: pa.nulls(size, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(texts)), batch.column(0).slice(first, texts), null(pa.int64(), texts),
                 null(pa.int64(), texts), pa.array(np.bincount(owner, minlength=texts)),
                 pa.array(np.bincount(owner[count > 0], minlength=texts)), add(base), add(log_p)], names=names)
            # Tokens that the table lacks, by text and word.
            order = np.flatnonzero(~known)
            order = order[np.lexsort((found[order], owner[order]))]
            word, text = found[order], owner[order]
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(word, prepend=np.uint64(0)) != 0))
            if len(new):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + text[new]), null(pa.int64(), len(new)), pa.array(word[new].view(np.int64)),
                     pa.array(np.diff(np.append(new, len(order)))), *(null(k, len(new)) for k in
                                                                    (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=names)
            row += texts

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = materialize(narrow.mapInArrow(run, "row long, doc_id long, word long, n long, n_tokens long, n_known long, "
                                               "base_score double, score double"), docs.sparkSession, "token-scores")
    rare = parts.where(F.col("word").isNotNull()).select("row", "word", F.col("n").alias("times"))
    count = F.coalesce("n", F.lit(0)) + 0.5
    rare = (rare.join(model.counts, "word", "left")
            .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"),
                    F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
                    (F.col("times") * F.log10(count / base_total)).alias("base_score"),
                    (F.col("times") * F.log10(count / rare_total)).alias("score")))
    every = parts.where(F.col("word").isNull()).select(*rare.columns).unionByName(rare)
    return every.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in rare.columns[2:]]).drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents that aren't held out."""
    prepare_corpus(spark)
    docs = load(spark, data_dir, "documents")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = ClassModel(docs.where(~held_out()).select(F.col("text").cast("binary")))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")
