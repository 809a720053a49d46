"""Near-duplicate documents by SimHash, found through an index of positional bytes.

A document's 64-bit fingerprint is the majority vote over the hashes of its word
shingles.  Two fingerprints within ``max_bits`` differ in at most that many of their
eight bytes, so they agree in the others at the same positions.  The index stores
every distinct fingerprint under groups of byte positions with their values; pairs
that meet there tally the positional bytes they share, and those that reach the
guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.components import connected_components
from jobstream.llm.settings import prepare_corpus
from jobstream.session import load, materialize

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(spans), _HASHES_AT_ONCE):
        part = spans[i:i + _HASHES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(spans), bitorder="little").view(np.uint64)[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint) per row; the fingerprint is a signed long with the same bits.

    A null text counts as empty.  ``text_hash`` tells rows apart that repeat an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                         F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _byte(fp: str, i: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * i).bitwiseAND(F.lit(255))


def near_links(prints: DataFrame, max_bits: int = 2, hot_bucket: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (0 to 2) of each other.

    Index entries with more than ``hot_bucket`` fingerprints, as a large group of near
    copies makes, would meet in too many pairs.  Their fingerprints are linked without
    pairs: each is sent to itself and its 64 one-bit neighbours, and two fingerprints
    differ in at most two bits exactly if they meet at such a point.  At most 65 can.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    spark = prints.sparkSession
    groups = np.array_split(np.arange(8), max_bits + 2)
    keys = []
    for n, pair in enumerate(combinations(range(len(groups)), 2)):
        key = F.lit(n).cast("long")
        for i in np.concatenate([groups[g] for g in pair]):
            key = F.shiftleft(key, 8).bitwiseOR(_byte("fp", int(i)))
        keys.append(key)
    entries = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(entries.join(sizes, "key"), spark, "simhash-index")

    small = shared.where(F.col("size") <= hot_bucket)
    tally = sum((_byte("a", i) == _byte("b", i)).cast("int") for i in range(8))
    pairs = (small.select("key", F.col("fp").alias("a")).join(small.select("key", F.col("fp").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (tally >= 8 - max_bits)
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    points = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(int(np.uint64(1 << i).astype(np.int64))))
                                    for i in range(64)])
    met = (shared.where(F.col("size") > hot_bucket).select("fp").distinct()
           .select("fp", F.explode(points).alias("point"))
           .groupBy("point").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))
    hub = F.array_min("fps") if max_bits == 2 else F.when(F.array_contains("fps", F.col("point")), F.col("point"))
    stars = (met.select(hub.alias("a"), F.explode("fps").alias("b"))
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))
    return pairs.unionByName(stars)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_bits`` differing bits.

    Returns one row per document: doc_id, text_hash, fingerprint (signed long) and
    component_id, the smallest doc_id of the group.  Documents without words have
    fingerprint zero and are linked like any other.  Rows with a null id are grouped
    too; component_id is null only if no row of the group has an id.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprint_documents(docs, shingle_words, id_col, text_col), spark, "fingerprints")
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, with all columns of ``docs``.

    The document with the smallest doc_id stays (rows without an id come last; rows
    that share an id are told apart by their text).  A row repeated in full stays once.
    """
    spark = docs.sparkSession
    rows = materialize(near_duplicate_groups(docs, shingle_words, max_bits), spark, "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    first = F.min(order)
    # A group whose rows all lack an id has no component_id; its fingerprint stands in.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("other")]
    keep = rows.groupBy(*group).agg(first.alias("keep")).select("keep.doc_id", "keep.text_hash")
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    counted = rows.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"))
    counted = materialize(counted.join(keep.withColumn("keep", F.lit(True)), same(counted, keep), "left")
                          .select(counted["doc_id"], counted["text_hash"], "n", "keep"), spark, "near-duplicates")
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    match = lambda k: keyed["doc_id"].eqNullSafe(k["doc_id"]) & (keyed["_text_hash"] == k["text_hash"])
    leave = counted.where(F.col("keep").isNull() | (F.col("n") > 1))
    kept = keyed.join(leave, match(leave), "left_anti")
    again = counted.where(F.col("keep") & (F.col("n") > 1))
    if not again.isEmpty():
        repeated = keyed.join(again, match(again), "left_semi").dropDuplicates(["doc_id", "_text_hash"])
        kept = kept.unionByName(repeated)
    return kept.drop("_text_hash")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the id of its near-duplicate group."""
    prepare_corpus(spark)
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
