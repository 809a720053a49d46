"""Benchmark items that leaked into training documents.

Windows as long as the benchmark items slide over every document and get a SimHash of
their words.  Tables of 16-bit blocks find every window within ``MAX_BITS`` of an item's
fingerprint: with four blocks, one of them differs in at most a quarter of the bits.
What they find is verified by the exact similarity of five-word shingles, weighted by how
often each occurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.llm.words import FOLD, hash_words, mix, text_slices
from jobstream.session import load

MAX_BITS = 7
_BLOCK = np.uint64(0xFFFF)


def _shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = mix(out + words[i:len(words) - width + 1 + i])
    return out


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over total weight of two shingle counts."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def _window_prints(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """SimHashes of all windows of each size; sums over 1, 2, 4, ... words are added up to the size."""
    bits = np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = {1: bits if max(sizes, default=0) < 256 else bits.astype(np.uint32)}
    for size in sizes:
        if size > len(words):
            continue
        held, at = None, 0
        for power in (1 << i for i in range(size.bit_length())):
            if power not in sums:
                half = sums[power // 2]
                sums[power] = half[:-(power // 2)] + half[power // 2:]
            if size & power:
                part = sums[power][at:at + len(words) - size + 1]
                held = part if held is None else held + part
                at += power
        yield size, np.packbits((held > size // 2).ravel(), bitorder="little").view(np.uint64)


class ItemIndex:
    """Fingerprints of a bounded block of benchmark items, by window size.

    Window sizes come from a grid with steps of a fifth, so their number grows with the
    logarithm of the longest item.  An item is fingerprinted at places so close that, of
    however many words it may lack at its two ends at the similarity ``least``, one whole
    window is left.
    """

    def __init__(self, items: list[tuple[int | None, bytes]], least: float = 0.8):
        self.items, self.sizes = [], {}
        prints = defaultdict(list)
        grid = sorted({round(1.2 ** i) for i in range(100)})
        for item_id, text in items:
            words, _ = hash_words((text or b"").translate(FOLD))
            if not len(words):
                continue
            lacking = int((1 - least) * max(len(words) - 4, 0) + 1e-9)
            size = max(g for g in grid if g <= max(1, len(words) - lacking - (lacking + 1) // 2))
            found = next(_window_prints(words, [size]))[1]
            for at in {*range(0, len(words) - size, len(words) - lacking - size + 1), len(words) - size}:
                prints[size].append((found[at], len(self.items), at))
            self.items.append((item_id, len(words), Counter(_shingles(words).tolist())))
        flips = [0] + [1 << i for i in range(16)]
        flips += [a | b for a, b in combinations(flips[1:], 2)] if MAX_BITS // 4 > 1 else []
        for size, rows in prints.items():
            fps = np.array([r[0] for r in rows], np.uint64)
            tables = []
            for block in range(4):
                values = ((fps >> np.uint64(16 * block)) & _BLOCK)[:, None] ^ np.array(flips, np.uint64)
                order = np.argsort(values.ravel(), kind="stable")
                ends = np.cumsum(np.bincount(values.ravel().astype(np.int64), minlength=1 << 16))
                counts = np.diff(ends, prepend=0)
                tables.append((ends, counts, counts > 0, order // len(flips)))
            self.sizes[size] = fps, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), tables

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, middle of the window, item) of windows within ``MAX_BITS`` of an item's fingerprint."""
        for size, prints in _window_prints(words, sorted(self.sizes)):
            fps, item, offset, tables = self.sizes[size]
            found = set()
            for block, (ends, counts, used, entry) in enumerate(tables):
                value = prints.view("<u2")[block::4]
                where = np.flatnonzero(used[value])
                count = counts[value[where]]
                first = np.repeat(ends[value[where]] - np.cumsum(count), count)
                print_of = entry[first + np.arange(len(first))]
                window = np.repeat(where, count)
                near = np.flatnonzero(np.bitwise_count(prints[window] ^ fps[print_of]) <= MAX_BITS)
                found.update(zip((window[near] - offset[print_of[near]]).tolist(), (window[near] + size // 2).tolist(), item[print_of[near]].tolist()))
            yield from found

    def search(self, texts: list[bytes | None], least: float) -> list[tuple[int, int | None, float, int, int]]:
        """(text index, item id, similarity, first word, words) of the best window per text and item."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for a, b in text_slices(texts, 1 << 17):
            folded = b" ".join(t or b"" for t in texts[a:b]).translate(FOLD)
            words, places = hash_words(folded)
            if not len(words):
                continue
            sizes = np.fromiter((len(t or b"") + 1 for t in texts[a:b]), np.int64, b - a)
            text_of = np.searchsorted(np.cumsum(sizes), places, side="right") + a
            shingles = _shingles(words)
            seen = set()
            for start, middle, item in self.candidates(words):
                owner = text_of[middle]  # the item may begin before this text or end after it
                if (start, owner, item) in seen:
                    continue
                seen.add((start, owner, item))
                _, length, wanted = self.items[item]
                end = min(start + length, int(np.searchsorted(text_of, owner, side="right")))
                start = max(start, int(np.searchsorted(text_of, owner)))
                window = shingles[start:end - 4] if end - start >= 5 else _shingles(words[start:end])
                score = weighted_similarity(wanted, Counter(window.tolist()))
                first = start - int(np.searchsorted(text_of, owner))
                if score >= least:
                    best[owner, item] = max(best.get((owner, item), (0.0, 0)), (score, -first))
        return [(int(text), self.items[item][0], score, -first, self.items[item][1])
                for (text, item), (score, first) in sorted(best.items())]


def item_indexes(benchmark: DataFrame, least: float = 0.8, items_at_once: int = 2000) -> Iterator[ItemIndex]:
    """Indexes of the benchmark in blocks of about ``items_at_once`` items, which bounds what tasks receive."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where(F.length("text") > 0)
    blocks = -(-items.count() // items_at_once)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex(sorted(((r.item_id, bytes(r.text)) for r in rows), key=repr), least)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, first_word and words.

    One row per document and item, at the best window (the first of equals).  Case,
    punctuation and spacing don't matter.  Items under five words must occur whole; items
    and documents without words match nothing.  Repeated rows are reported again.
    """
    names = ["doc_id", "item_id", "similarity", "first_word", "words"]
    schema = "doc_id long, item_id long, similarity double, first_word long, words long"
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, least_similarity):
        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = index.search(batch.column(1).to_pylist(), least_similarity)
                columns = list(zip(*hits)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()),
                     pa.array(columns[4], pa.int64())], names=names)
        found = found.unionByName(narrow.mapInArrow(run, schema))
    return found


def _clean(index: ItemIndex, text: Column, least: float) -> Column:
    """Whether no item of an index is found in a text column."""
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        out = np.ones(len(texts), bool)
        out[[hit[0] for hit in index.search([t and bytes(t) for t in texts], least)]] = False
        return pd.Series(out)
    return clean(text.cast("binary"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Documents, with all their columns, in which no benchmark item is found."""
    for index in item_indexes(benchmark, least_similarity):
        docs = docs.where(_clean(index, F.col("text"), least_similarity))
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with its place and similarity."""
    prepare_corpus(spark)
    return benchmark_matches(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
