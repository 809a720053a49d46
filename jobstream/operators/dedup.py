"""Deduplication: first-arrival winners and cross-source soft deletes.

Winners are chosen with an aggregate, ``min(struct(order..., identity))`` per
key, instead of a window: the aggregate combines map-side, so a key that holds
a third of all rows is reduced inside every map task before the shuffle and
never lands whole in one task.  Winners are then matched back on a unique
identity, a join whose keys are spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.functions.text import blank, is_true
from jobstream.operators.classify import source_priority_expr


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str],
                  identity: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending, NULL first), all columns unchanged.

    ``identity`` must be unique per row; it breaks ties and matches winners back.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"_k{i}" for i in range(len(key_cols))]
    ranked_cols = list(dict.fromkeys([*order, *identity]))
    ranked = df.select(*[c.alias(n) for c, n in zip(key_cols, key_names)], *ranked_cols)
    winners = (ranked.groupBy(*key_names)
               .agg(F.min(F.struct(*ranked_cols)).alias("_w"))
               .select(*[F.col(f"_w.{c}").alias(c) for c in identity]))
    return df.join(winners, on=list(identity), how="left_semi").select(*df.columns)


def title_state_key_expr() -> Column:
    """md5 of lower(title) reduced to [a-z0-9 ] (spaces kept, not collapsed) | lower(state)."""
    t = F.regexp_replace(F.lower(blank("title")), "[^a-z0-9 ]", "")
    return F.md5(F.concat(t, F.lit("|"), F.lower(blank("location_state"))))


def title_state_key(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", title_state_key_expr().alias("key"))


def backfill_fingerprint_expr() -> Column:
    """Stored fingerprint, or md5(lower(title)|lower(organization)|lower(state)) without trimming."""
    fp = F.md5(F.concat(F.lower(blank("title")), F.lit("|"), F.lower(blank("organization")), F.lit("|"),
                        F.lower(blank("location_state"))))
    return F.coalesce(F.col("fingerprint"), fp)


def backfill_fingerprints(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("fingerprint", backfill_fingerprint_expr())


def _rank_struct() -> Column:
    """Best source first, then oldest created_at (NULL last), then id."""
    return F.struct(source_priority_expr().alias("p"), F.col("created_at").isNull().alias("n"),
                    F.col("created_at").alias("c"), F.col("id").alias("id"))


def keep_best_per_key(jobs: DataFrame, key: Column, candidate: Column) -> DataFrame:
    """Among candidate rows sharing ``key`` keep the best one; soft-delete the others.

    Returns every input row with ``is_active`` updated and ``changed`` true on
    the rows this call deactivated.
    """
    keyed = jobs.withColumn("_cand", F.coalesce(candidate, F.lit(False)))
    winners = (keyed.filter("_cand")
               .groupBy(key.alias("_key"))
               .agg(F.min(_rank_struct()).alias("_best"))
               .select(F.col("_best.id").alias("_winner_id"), F.lit(True).alias("_won")))
    marked = keyed.join(winners, keyed["id"] == winners["_winner_id"], "left")
    changed = F.col("_cand") & F.col("_won").isNull()
    return (marked.withColumns({
        "changed": changed,
        "is_active": F.when(changed, F.lit(False)).otherwise(F.col("is_active")),
    }).drop("_cand", "_winner_id", "_won"))


def dedup_by_fingerprint(jobs: DataFrame) -> DataFrame:
    fp = F.col("fingerprint")
    return keep_best_per_key(jobs, fp, is_true("is_active") & fp.isNotNull() & (fp != ""))


def dedup_by_title_state(jobs: DataFrame) -> DataFrame:
    return keep_best_per_key(jobs, title_state_key_expr(), is_true("is_active"))


def duplicate_cluster_report(jobs: DataFrame) -> DataFrame:
    """Title-and-state groups of two or more active rows, with the row dedup would keep."""
    active = jobs.filter(is_true("is_active")).withColumn("key", title_state_key_expr())
    groups = (active.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_distinct("organization").alias("organizations"),
        F.min(_rank_struct()).alias("_best"),
    ).filter(F.col("members") >= 2))
    return (groups.select("key", "members", "sources", "organizations", F.col("_best.id").alias("kept_id"))
            .orderBy(F.col("members").desc(), F.col("key")))


# Reference SQL (DuckDB) for the keys and the cross-source dedups, over the tables as views.
TITLE_STATE_KEY_SQL = """
SELECT id, md5(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9 ]', '', 'g') || '|'
               || lower(coalesce(location_state, ''))) AS key
FROM jobs
"""

BACKFILL_FINGERPRINTS_SQL = """
SELECT id, coalesce(fingerprint, md5(lower(coalesce(title, '')) || '|' || lower(coalesce(organization, ''))
                                     || '|' || lower(coalesce(location_state, '')))) AS fingerprint
FROM jobs
"""

_PRIORITY_SQL = """CASE source WHEN 'usajobs' THEN 1 WHEN 'jooble' THEN 2 WHEN 'adzuna' THEN 3
  WHEN 'google_jobs' THEN 4 WHEN 'findwork' THEN 5 WHEN 'jobicy' THEN 6 WHEN 'careerjet' THEN 7 ELSE 99 END"""

DEDUP_BY_TITLE_STATE_SQL = f"""
WITH ranked AS (
  SELECT id, row_number() OVER (
    PARTITION BY md5(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9 ]', '', 'g') || '|'
                     || lower(coalesce(location_state, '')))
    ORDER BY {_PRIORITY_SQL}, created_at ASC NULLS LAST, id) AS rn
  FROM jobs WHERE is_active)
SELECT j.id, CASE WHEN r.rn > 1 THEN false ELSE j.is_active END AS is_active,
       coalesce(r.rn > 1, false) AS changed
FROM jobs j LEFT JOIN ranked r USING (id)
"""

DEDUP_BY_FINGERPRINT_SQL = f"""
WITH ranked AS (
  SELECT id, row_number() OVER (PARTITION BY fingerprint
                                ORDER BY {_PRIORITY_SQL}, created_at ASC NULLS LAST, id) AS rn
  FROM jobs WHERE is_active AND fingerprint IS NOT NULL AND fingerprint <> '')
SELECT j.id, CASE WHEN r.rn > 1 THEN false ELSE j.is_active END AS is_active,
       coalesce(r.rn > 1, false) AS changed
FROM jobs j LEFT JOIN ranked r USING (id)
"""

ATTACH_SOURCE_PRIORITY_SQL = f"SELECT id, source, {_PRIORITY_SQL} AS priority FROM jobs"

DUPLICATE_CLUSTER_REPORT_SQL = f"""
WITH k AS (SELECT *, md5(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9 ]', '', 'g') || '|'
                         || lower(coalesce(location_state, ''))) AS key FROM jobs WHERE is_active)
SELECT key, count(*) AS members, list_sort(list_distinct(list(source))) AS sources,
       count(DISTINCT organization) AS organizations,
       arg_min(id, ({_PRIORITY_SQL}, created_at IS NULL, created_at, id)) AS kept_id
FROM k GROUP BY key HAVING count(*) >= 2
"""
