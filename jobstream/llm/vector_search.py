"""Exact top-k search by inner product with a table of distances to pivots.

Vectors get one more component that gives all of them the same length, so the largest
inner products are the smallest distances.  For every vector the distances to a set of
pivots are worked out once.  For a query, the largest gap between its own pivot distances
and a candidate's bounds their distance from below; candidates are evaluated in the order
of that bound until none that is left can enter the top k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.session import load, materialize

_INT64 = 2 ** 63 - 1


def exact_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors; beyond 64 bits they stop at the largest long."""
    reach = np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * rows.shape[1]
    if reach < 2 ** 53:
        return (rows @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows]
    return np.array([max(-_INT64 - 1, min(_INT64, x)) for x in exact], np.int64)


class PivotTable:
    """Candidates of one block with their distances to pivots."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, pivots: int = 32):
        self.ids, self.rows = ids, rows
        squares = (rows * rows).sum(axis=1)
        self.radius2 = squares.max(initial=0)
        self.lifted = np.column_stack((rows, np.sqrt(np.maximum(self.radius2 - squares, 0))))
        # Pivots far apart give the strongest bounds: each next one is the candidate farthest from those before.
        nearest, chosen, distances = np.full(len(rows), np.inf), 0, []
        for _ in range(min(pivots, len(rows))):
            distances.append(self._distances(self.lifted[chosen]))
            self_pivot = self.lifted[chosen]
            self.pivots = np.vstack((self.pivots, self_pivot)) if len(distances) > 1 else self_pivot[None]
            nearest = np.minimum(nearest, distances[-1])
            chosen = int(nearest.argmax())
        self.table = np.array(distances)

    def _distances(self, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.lifted - point) ** 2).sum(axis=1))

    def top(self, query_id: int, query: np.ndarray, k: int, step: int = 256) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the k best candidates other than the query, and how many were evaluated."""
        lifted = np.append(query, 0.0)
        own = np.sqrt(((self.pivots - lifted) ** 2).sum(axis=1))
        apart = np.abs(self.table - own[:, None]).max(axis=0)
        # A score is (|q|^2 + r^2 - distance^2) / 2; the margin covers rounding.
        size = float(query @ query) + self.radius2
        most = (size - apart ** 2) / 2 + 1 + size * 1e-9
        order = np.argsort(-most, kind="stable")
        ids, scores, done = np.empty(0, np.int64), np.empty(0, np.int64), 0
        while done < len(order) and (len(ids) < k or most[order[done]] >= scores[-1]):
            part = order[done:done + step]
            done += len(part)
            part = part[self.ids[part] != query_id]
            ids = np.concatenate((ids, self.ids[part]))
            scores = np.concatenate((scores, exact_products(self.rows[part], query)))
            best = np.lexsort((ids, -scores.astype(np.float64) if scores.size and abs(scores).max() < 2 ** 53 else
                               np.argsort(np.argsort(-scores.astype(object), kind="stable"), kind="stable")))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores, done


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding",
                 candidates_at_once: int = 8192, queries_at_once: int = 1024) -> DataFrame:
    """The k highest inner products of each query row with all other rows: query_id, rank, vec_id, score.

    Components x count as floor(scale * x).  Rows whose id or vector is null, or whose
    vector has a null or non-finite component, take no part; only vectors of equal length
    are compared.  Ties go to the smaller id.  A query row repeated in full asks once;
    repeated candidates count once each.
    Queries meet candidates in blocks of bounded size, and each block reports k rows.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
                       .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("query"),
                               F.size(vector_col).alias("length")), spark, "vectors")
    counts = rows.agg(F.count("*"), F.count(F.when(F.col("query"), 1))).first()
    blocks, query_blocks = -(-counts[0] // candidates_at_once) or 1, -(-counts[1] // queries_at_once) or 1
    spot = lambda n, salt: F.pmod(F.xxhash64("id", "vector", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("id", "vector", "length", spot(blocks, 1).alias("block")).select("*", every(query_blocks).alias("part"))
    right = (rows.where("query").select("id", "vector", "length", spot(query_blocks, 2).alias("part")).distinct()
             .select("*", every(blocks).alias("block")))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            table = PivotTable(candidates["id"].to_numpy(), np.stack(candidates["vector"].to_numpy()).astype(np.float64))
            for query_id, query in zip(queries["id"], queries["vector"]):
                ids, scores, _ = table.top(query_id, np.asarray(query, np.float64), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["length", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all other vectors, of every vector whose id is divisible by 100."""
    prepare_corpus(spark)
    return top_products(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
