"""Near-duplicate documents by word shingles: MinHash bands, odd sketches and an exact check.

Every distinct set of shingles gets MinHash samples.  Sets that agree in all samples of a
band meet in its bucket.  There they are compared by their odd sketches: bitmaps in which
every sample flips one bit, so that the bits set in the XOR of two sketches count the
samples in which the sets differ, which is precise for similar sets.  Sets that may be
similar form clusters, and within a cluster the full sets decide.

A bucket or cluster of any size is compared in tiles of a few hundred sets, and each
comparison returns one row per set (the group it belongs to), never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.components import connected_components
from jobstream.llm.settings import prepare_corpus
from jobstream.llm.words import hash_words, range_hashes
from jobstream.session import load, materialize

_BANDS, _BAND_SAMPLES = 20, 4  # sets with similarity 0.85 share no bucket once in three million times
_SAMPLES = _BANDS * _BAND_SAMPLES
_SKETCH_BITS = 512
_TILE_SETS, _TILE_SHINGLES = 512, 1 << 20
_AT_ONCE = 1 << 12

#: ASCII letters in lower case and white space as a blank; other bytes stay.
_FOLD = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256)).lower()
_FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, _SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; with fewer words, of the whole sequence."""
    hashes, _ = hash_words((text or b"").translate(_FOLD))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    starts = np.arange(len(hashes) - width + 1)
    return np.unique(range_hashes(hashes, starts, starts + width))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set that isn't empty."""
    least = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _AT_ONCE):
        np.minimum(least, (shingles[i:i + _AT_ONCE] * _FACTORS[:, None]).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which every sample flips the bit it hashes to."""
    mixed = (samples ^ (samples >> np.uint64(31))) * _FACTORS[::-1]
    flips = np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=_SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8))


def sketch_distance(similarity: float) -> int:
    """The XOR bits that sets of at least this similarity stay within, six standard deviations included."""
    differing = _SAMPLES * (1 - similarity)
    return math.ceil(2 * (differing + 6 * math.sqrt(differing * similarity)))


def _join_up(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items, the first item reachable by the links a-b."""
    first = np.arange(size)
    while True:
        nearer = first.copy()
        np.minimum.at(nearer, a, first[b])
        np.minimum.at(nearer, b, first[a])
        nearer = nearer[nearer]
        if np.array_equal(nearer, first):
            return first
        first = nearer


def _by_sketch(sketches: pa.Array, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sketches with at most ``most`` differing bits."""
    bits = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)
    found = []
    for i in range(len(bits) - 1):
        differing = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1, dtype=np.int64)
        found.append(np.stack((np.full(len(hit := np.flatnonzero(differing <= most)), i), hit + i + 1)))
    pairs = np.concatenate(found, axis=1)
    return pairs[0], pairs[1]


def _by_shingles(sets: pa.Array, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union, counted exactly."""
    arrays = [np.frombuffer(s, np.uint64) for s in sets.to_pylist()]
    sizes = np.array([len(a) for a in arrays])
    _, which, times = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1  # only shingles of several sets count
    owner, shared = np.repeat(np.arange(len(arrays)), sizes), times[which] > 1
    owner, column = owner[shared], rank[which[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(arrays), len(arrays)))
    for start in range(0, int(rank[-1]) + 1, _AT_ONCE):
        a, b = np.searchsorted(column, (start, start + _AT_ONCE))
        has = np.zeros((len(arrays), _AT_ONCE), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    near = (100 + percent) * both >= percent * (sizes[:, None] + sizes)
    return np.nonzero(np.triu(near, 1))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by the first column, one table for each of its values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _grouped_links(rows: DataFrame, group: Column, size: Column, compare: Callable, limit: int) -> DataFrame:
    """Compare the sets of each group in tiles; (a, b) links that connect those which ``compare`` pairs.

    ``rows`` has the columns node and value.  Every two of a group's ``size`` tiles meet in
    one task, so a set is sent once per tile, and a task holds two tiles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            if table.num_rows < 2:
                continue
            nodes = table.column(1).to_numpy()
            first = _join_up(len(nodes), *compare(table.column(2).combine_chunks(), limit))
            tied = first != np.arange(len(nodes))
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[first[tied]])], ["a", "b"])

    own = F.pmod(F.xxhash64("node"), size)
    tiled = rows.select(group.alias("group"), "node", "value", own.alias("own"),
                        F.explode(F.sequence(F.lit(0).cast("long"), size - 1)).alias("other"))
    task = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    tiled = tiled.select(task.alias("task"), "node", "value")
    return tiled.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def _fingerprints(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, digest of the set, band keys and odd sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = np.arange(_BANDS, dtype=np.uint64)[:, None]
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if len(shingles):
                    samples = min_hashes(shingles)
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    row = np.concatenate((bands, samples.reshape(_BANDS, _BAND_SAMPLES)), axis=1)
                    ends = np.arange(1, _BANDS + 1) * (_BAND_SAMPLES + 1)
                    keys.append(range_hashes(row.ravel(), ends - _BAND_SAMPLES - 1, ends).view(np.int64).tolist())
                    sketches.append(odd_sketch(samples).tobytes())
                else:
                    digests.append(None), keys.append(None), sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands", "sketch"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                         F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, digest binary, "
                                  "bands array<long>, sketch binary")


def similar_documents(docs: DataFrame, percent: int = 85, words: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by chains of shingle sets at least ``percent`` similar (Jaccard).

    Returns one row per document: doc_id, n_shingles (the size of its set), component_id
    (the smallest doc_id of its group) and kept (whether that is its own).  Documents
    without words, null texts included, have an empty set and are linked with nothing.
    Rows may share an id or lack one; a group in which no row has an id has a null
    component_id, and rows without an id are never kept.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = materialize(_fingerprints(docs, words, id_col, text_col)
                         .withColumn("row", F.monotonically_increasing_id()), spark, "odd-sketches")
    # Copies share one set, which its first row stands for.
    sets = materialize(prints.where("digest IS NOT NULL").groupBy("digest")
                       .agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), spark, "shingle-sets")
    distinct = prints.join(sets.select("node"), F.col("row") == F.col("node"))

    entries = distinct.select("node", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(sizes, "bucket").join(distinct.select("node", F.col("sketch").alias("value")), "node")
    likely = _grouped_links(shared, F.col("bucket"), F.ceil(F.col("n") / _TILE_SETS), _by_sketch,
                            sketch_distance(percent / 100))
    clusters = materialize(connected_components(likely.distinct()), spark, "likely-copies")

    members = clusters.join(distinct.select("node", "doc_id", "text_hash", "n_shingles"), "node")
    tiles = clusters.join(distinct.select("node", "n_shingles"), "node").groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / _TILE_SETS, F.sum("n_shingles") / _TILE_SHINGLES)).alias("tiles"))
    # These grow with the table, so they are joined by sorting at any size, never broadcast.
    members = materialize(members.join(tiles, "root").drop("n_shingles"), spark, "likely-copies").hint("merge").alias("m")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(text_col).cast("binary").alias("text"))
    texts = texts.join(members, F.col("id").eqNullSafe(F.col("m.doc_id")) & (F.col("hash") == F.col("m.text_hash")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values, pa.binary())],
                                             ["root", "tiles", "node", "value"])

    full = texts.select("root", "tiles", "node", "text").mapInArrow(
        full_sets, "root long, tiles long, node long, value binary")
    links = _grouped_links(full, F.col("root"), F.col("tiles"), _by_shingles, percent)
    roots = connected_components(links.distinct())

    grouped = (sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (prints.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    prepare_corpus(spark)
    return similar_documents(load(spark, data_dir, "documents"))
