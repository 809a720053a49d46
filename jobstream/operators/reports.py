"""Quality reports over listings, the run log and subscribers.

All reports are aggregations: partial counts in every task, one small final
merge.  Top-k reports sort only the grouped result, never the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstream.functions import vocab
from jobstream.functions.text import blank, first_chars, is_true, lower_text
from jobstream.operators.classify import (CLASSIFY_JOB_SECTORS_SQL, NORMALIZE_STATE_NAMES_SQL, classify_job_sectors, normalize_state_names,
                                          org_type_expr)
from jobstream.operators.dedup import title_state_key_expr

def _active():
    return is_true("is_active")


def _unknown():
    return F.col("organization_type") == "unknown"


def source_freshness(jobs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per source, over active listings: count, posted in the last ``days`` before as_of, newest
    posting date, and how many carry a closing date.  A stale feed shows few recent postings."""
    now = F.lit(as_of).cast("timestamp")
    posted = F.col("posted_date")
    recent = (posted <= now) & (posted > now - F.expr(f"INTERVAL {int(days)} DAYS"))
    return (jobs.filter(_active()).groupBy("source").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(recent).alias("posted_last_7_days"),
        F.max(posted).alias("newest_posted"),
        F.count_if(F.col("closing_date").isNotNull()).alias("with_closing_date"),
    ).orderBy("source"))


def fingerprint_coverage(jobs: DataFrame) -> DataFrame:
    return jobs.agg(
        F.count_if(F.col("fingerprint").isNotNull()).alias("with_fingerprint"),
        F.count_if(F.col("fingerprint").isNull()).alias("without_fingerprint"),
        F.count(F.lit(1)).alias("total"),
    )


def jobs_by_country(jobs: DataFrame, top: int = 20) -> DataFrame:
    country = F.coalesce(F.upper(F.col("location_country")), F.lit("NULL/EMPTY"))
    return (jobs.filter(_active()).groupBy(country.alias("country")).agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.col("job_count").desc(), F.col("country")).limit(top))


def jobs_by_source(jobs: DataFrame) -> DataFrame:
    return (jobs.filter(_active()).groupBy("source").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.col("job_count").desc(), F.col("source")))


def unknowns_by_source(jobs: DataFrame) -> DataFrame:
    return (jobs.filter(_active() & _unknown()).groupBy("source").agg(F.count(F.lit(1)).alias("unknown_count"))
            .orderBy(F.col("unknown_count").desc(), F.col("source")))


def unknown_share_by_source(jobs: DataFrame) -> DataFrame:
    """Active unknowns per source and their percentage of all active unknowns (one decimal)."""
    counts = jobs.filter(_active() & _unknown()).groupBy("source").agg(F.count(F.lit(1)).alias("unknown_count"))
    # The grouped result has one row per source, so a global window over it is tiny.
    total = F.sum("unknown_count").over(Window.partitionBy())
    pct = F.round(F.col("unknown_count").cast("decimal(20,0)") * F.lit(100) / total, 1).cast("double")
    return (counts.select("source", "unknown_count", pct.alias("pct"))
            .orderBy(F.col("unknown_count").desc(), F.col("source")))


def top_unknown_orgs(jobs: DataFrame, top: int = 40) -> DataFrame:
    org = F.col("organization")
    return (jobs.filter(_active() & _unknown() & org.isNotNull() & (org != ""))
            .groupBy("organization").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("organization")).limit(top))


def top_unknown_orgs_by_source(jobs: DataFrame, top: int = 60) -> DataFrame:
    return (jobs.filter(_active() & _unknown() & F.col("source").isin("jooble", "adzuna"))
            .groupBy("source", "organization").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("source"), F.col("cnt").desc(), F.col("organization").asc_nulls_last()).limit(top))


def sample_unknowns(jobs: DataFrame, source: str, n: int = 20) -> DataFrame:
    return (jobs.filter(_active() & _unknown() & (F.col("source") == source))
            .select("id", "title", "organization", "location_state",
                    first_chars("description", 120).alias("desc_snippet"))
            .orderBy("id").limit(n))


def job_stats(jobs: DataFrame, sync_log: DataFrame, as_of, top_states: int = 15) -> DataFrame:
    """Long (metric, key, value) statistics of the listings table and the last feed run.

    Totals and the three breakdowns come from one scan: a single grouping-sets
    aggregation over (source), (organization_type) and (location_state).
    """
    now = F.lit(as_of).cast("timestamp")
    close = F.col("closing_date")
    totals = jobs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_active()).alias("active"),
        F.count_if(_active() & (close >= now) & (close <= now + F.expr("INTERVAL 7 DAYS"))).alias("soon"),
    )
    totals_long = totals.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("key"), F.col(c).alias("value"))
        for m, c in (("total", "total"), ("active", "active"), ("closing_within_7_days", "soon"))
    ])))
    active = jobs.filter(_active()).select("source", "organization_type", "location_state")
    grouped = (active.groupingSets([["source"], ["organization_type"], ["location_state"]],
                                   "source", "organization_type", "location_state")
               .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("value")))
    # grouping_id bits follow the argument order: source, organization_type, location_state.
    metric = (F.when(F.col("_g") == 3, "by_source").when(F.col("_g") == 5, "by_org_type")
              .otherwise("by_state"))
    key = F.when(F.col("_g") == 3, F.col("source")).when(F.col("_g") == 5, F.col("organization_type")) \
        .otherwise(F.col("location_state"))
    long = grouped.select(metric.alias("metric"), key.alias("key"), "value")
    by_state_rank = F.row_number().over(Window.partitionBy("metric").orderBy(F.col("value").desc(),
                                                                             F.col("key").asc_nulls_first()))
    long = (long.withColumn("_r", by_state_rank)
            .filter((F.col("metric") != "by_state") | (F.col("_r") <= top_states)).drop("_r"))
    last = (sync_log.filter(F.col("completed_at").isNotNull())
            .agg(F.min(F.struct(
                (-F.unix_micros(F.col("completed_at"))).alias("c"), F.col("source").alias("s"),
                F.col("jobs_fetched").alias("f"))).alias("m"))
            .filter(F.col("m").isNotNull())
            .select(F.lit("last_sync").alias("metric"), F.col("m.s").alias("key"), F.col("m.f").alias("value")))
    return totals_long.unionByName(long).unionByName(last)


def subscriber_stats(subscribers: DataFrame) -> DataFrame:
    """Active subscribers: total, and counts per government level, function area and school."""
    active = subscribers.filter(is_true("is_active"))
    total = active.agg(F.count(F.lit(1)).alias("subscribers")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), "subscribers")
    levels = (active.select(F.explode("gov_levels").alias("value")).filter(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("subscribers"))
              .select(F.lit("gov_level").alias("dimension"), "value", "subscribers"))
    areas = (active.select(F.explode("func_areas").alias("value")).filter(F.col("value").isNotNull())
             .groupBy("value").agg(F.count(F.lit(1)).alias("subscribers"))
             .select(F.lit("func_area").alias("dimension"), "value", "subscribers"))
    schools = (active.filter(F.col("school").isNotNull() & (F.col("school") != ""))
               .groupBy(F.col("school").alias("value")).agg(F.count(F.lit(1)).alias("subscribers"))
               .select(F.lit("school").alias("dimension"), "value", "subscribers"))
    return total.unionByName(levels).unionByName(areas).unionByName(schools)


def feed_run_history(sync_log: DataFrame) -> DataFrame:
    """Per source: runs, incomplete and failed runs, fetched volume and the latest completed run.

    The latest run is ``max(struct(completed_at, jobs_fetched))``: greatest
    completion time, ties by greatest fetched count.
    """
    last = F.max(F.struct(F.col("completed_at").alias("c"), F.col("jobs_fetched").alias("f")))
    return (sync_log.groupBy("source").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("completed_at").isNull()).alias("incomplete"),
        F.count_if(F.coalesce(F.size("errors"), F.lit(0)) > 0).alias("failed"),
        F.coalesce(F.sum("jobs_fetched"), F.lit(0)).cast("bigint").alias("fetched"),
        F.max("completed_at").alias("last_completed"),
        last.alias("_last"),
    ).select("source", "runs", "incomplete", "failed", "fetched", "last_completed",
             F.when(F.col("last_completed").isNotNull(), F.col("_last.f")).alias("last_fetched")))


# Reference SQL (DuckDB) for the reports above, over the tables as views.
ORG_TYPE_CENSUS_SQL = """
SELECT count(*) FILTER (WHERE is_active AND organization_type = 'federal') AS active_federal,
       count(*) FILTER (WHERE is_active AND organization_type = 'state') AS active_state,
       count(*) FILTER (WHERE is_active AND organization_type = 'local') AS active_local,
       count(*) FILTER (WHERE is_active AND organization_type = 'nonprofit') AS active_nonprofit,
       count(*) FILTER (WHERE is_active AND organization_type = 'unknown') AS active_unknown,
       count(*) FILTER (WHERE is_active) AS total_active,
       count(*) FILTER (WHERE NOT is_active) AS total_inactive
FROM jobs
"""

FINGERPRINT_COVERAGE_SQL = """
SELECT count(*) FILTER (WHERE fingerprint IS NOT NULL) AS with_fingerprint,
       count(*) FILTER (WHERE fingerprint IS NULL) AS without_fingerprint,
       count(*) AS total
FROM jobs
"""

JOBS_BY_COUNTRY_SQL = """
SELECT coalesce(upper(location_country), 'NULL/EMPTY') AS country, count(*) AS job_count
FROM jobs WHERE is_active
GROUP BY 1 ORDER BY job_count DESC, country LIMIT 20
"""

JOBS_BY_SOURCE_SQL = """
SELECT source, count(*) AS job_count FROM jobs WHERE is_active
GROUP BY source ORDER BY job_count DESC, source
"""

UNKNOWNS_BY_SOURCE_SQL = """
SELECT source, count(*) AS unknown_count FROM jobs
WHERE is_active AND organization_type = 'unknown'
GROUP BY source ORDER BY unknown_count DESC, source
"""

UNKNOWN_SHARE_BY_SOURCE_SQL = """
SELECT source, count(*) AS unknown_count,
       CAST(round(CAST(count(*) AS DECIMAL(20, 0)) * 100 / sum(count(*)) OVER (), 1) AS DOUBLE) AS pct
FROM jobs WHERE is_active AND organization_type = 'unknown'
GROUP BY source ORDER BY unknown_count DESC, source
"""

TOP_UNKNOWN_ORGS_SQL = """
SELECT organization, count(*) AS cnt FROM jobs
WHERE organization_type = 'unknown' AND is_active AND organization IS NOT NULL AND organization <> ''
GROUP BY organization ORDER BY cnt DESC, organization LIMIT 40
"""

TOP_UNKNOWN_ORGS_BY_SOURCE_SQL = """
SELECT source, organization, count(*) AS cnt FROM jobs
WHERE organization_type = 'unknown' AND is_active AND source IN ('jooble', 'adzuna')
GROUP BY source, organization ORDER BY source, cnt DESC, organization NULLS LAST LIMIT 60
"""

SAMPLE_UNKNOWNS_SQL = """
SELECT id, title, organization, location_state, left(description, 120) AS desc_snippet FROM jobs
WHERE organization_type = 'unknown' AND is_active AND source = 'jooble'
ORDER BY id LIMIT 20
"""

SUBSCRIBER_STATS_SQL = """
WITH a AS (SELECT * FROM subscribers WHERE is_active)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS subscribers FROM a
UNION ALL
SELECT 'gov_level', v, count(*) FROM (SELECT unnest(gov_levels) AS v FROM a) WHERE v IS NOT NULL GROUP BY v
UNION ALL
SELECT 'func_area', v, count(*) FROM (SELECT unnest(func_areas) AS v FROM a) WHERE v IS NOT NULL GROUP BY v
UNION ALL
SELECT 'school', school, count(*) FROM a WHERE school IS NOT NULL AND school <> '' GROUP BY school
"""

FEED_RUN_HISTORY_SQL = """
SELECT source, count(*) AS runs,
       count(*) FILTER (WHERE completed_at IS NULL) AS incomplete,
       count(*) FILTER (WHERE coalesce(len(errors), 0) > 0) AS failed,
       CAST(coalesce(sum(jobs_fetched), 0) AS BIGINT) AS fetched,
       max(completed_at) AS last_completed,
       CASE WHEN max(completed_at) IS NULL THEN NULL
            ELSE arg_max(jobs_fetched, (completed_at, coalesce(jobs_fetched, -1))) END AS last_fetched
FROM sync_log GROUP BY source
"""

JOB_STATS_SQL = """
WITH a AS (SELECT * FROM jobs WHERE is_active)
SELECT 'total' AS metric, CAST(NULL AS VARCHAR) AS key, count(*) AS value FROM jobs
UNION ALL SELECT 'active', NULL, count(*) FROM a
UNION ALL SELECT 'closing_within_7_days', NULL, count(*) FROM a
  WHERE closing_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
    AND closing_date <= TIMESTAMPTZ '2024-01-15 00:00:00+00' + INTERVAL 7 DAY
UNION ALL SELECT 'by_source', source, count(*) FROM a GROUP BY source
UNION ALL SELECT 'by_org_type', organization_type, count(*) FROM a GROUP BY organization_type
UNION ALL SELECT 'by_state', k, n FROM (
  SELECT location_state AS k, count(*) AS n FROM a GROUP BY location_state
  ORDER BY n DESC, k ASC NULLS FIRST LIMIT 15)
UNION ALL SELECT 'last_sync', source, jobs_fetched FROM (
  SELECT source, jobs_fetched FROM sync_log WHERE completed_at IS NOT NULL
  ORDER BY completed_at DESC, source LIMIT 1)
"""

SOURCE_FRESHNESS_SQL = """
SELECT source, count(*) AS active,
       count(*) FILTER (WHERE posted_date <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
                          AND posted_date > TIMESTAMPTZ '2024-01-15 00:00:00+00' - INTERVAL 7 DAY)
         AS posted_last_7_days,
       max(posted_date) AS newest_posted,
       count(*) FILTER (WHERE closing_date IS NOT NULL) AS with_closing_date
FROM jobs WHERE is_active GROUP BY source ORDER BY source
"""


# --------------------------------------------------- feeds, pay and rule terms


def feed_contribution(jobs: DataFrame) -> DataFrame:
    """Per source: listings, distinct postings, and how many of these no other source has.

    Listings are one posting if their reduced title and state agree.  A posting's list of
    sources is bounded by the number of sources.
    """
    counted = normalize_state_names(jobs).groupBy("source", title_state_key_expr().alias("posting")).agg(F.count("*").alias("n"))
    per_posting = counted.groupBy("posting").agg(F.collect_list(F.struct("source", "n")).alias("held"))
    return (per_posting.select(F.size("held").alias("sources"), F.inline("held")).groupBy("source")
            .agg(F.sum("n").alias("listings"), F.count("*").alias("postings"), F.count_if(F.col("sources") == 1).alias("exclusive"),
                 F.count_if(F.col("sources") > 1).alias("shared")))


def salary_benchmarks(jobs: DataFrame) -> DataFrame:
    """Quartiles of the pay of active listings by basis, sector and state; exact, without interpolation."""
    usable = lambda c: F.when((F.col(c) > 0) & (F.col(c) < float("inf")) & ~F.isnan(c), F.col(c))
    low, high = usable("salary_min"), usable("salary_max")
    pay = F.coalesce((low + high) / 2, low, high)
    basis = F.lower(blank("salary_basis"))
    rows = normalize_state_names(classify_job_sectors(jobs.where(is_true("is_active")))).select(
        F.when(basis.contains("hour"), "hourly").when(basis.contains("month"), "monthly").otherwise("annual").alias("basis"),
        "sector", F.when(F.col("location_state").isin(list(vocab.STATE_NAMES)), F.col("location_state")).alias("state"), pay.alias("pay"))
    part = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY pay)")
    return rows.where("pay IS NOT NULL").groupBy("basis", "sector", "state").agg(
        F.count("*").alias("listings"), part(0.25).alias("p25"), part(0.5).alias("median"), part(0.75).alias("p75"))


def org_type_term_audit(jobs: DataFrame) -> DataFrame:
    """Per term of the employer classifier: listings it hits, decides alone, or hits only inside longer words.

    Words get a mark on both sides, in the text and in the terms; a term whose marked form
    is missing from the marked text stands only inside longer words.
    """
    word, mark = r"([\p{L}\p{Nd}]+)", "\u0001"
    text = F.translate(lower_text("organization", "title", "description"), mark, " ")
    rows = jobs.select(text.alias("text")).select(
        "text", F.regexp_replace("text", word, f"{mark}$1{mark}").alias("marked"), org_type_expr(F.col("text")).alias("decided"))
    terms = F.inline(F.array(*[F.struct(F.lit(cls).alias("org_type"), F.lit(t).alias("term"))
                               for cls, found in vocab.ORG_TYPE_TERMS.items() for t in dict.fromkeys(found)]))
    terms = jobs.sparkSession.range(1).select(terms)

    def hits(cls: str) -> Column:
        listed = F.array(*[F.struct(F.lit(t).alias("term"), F.regexp_replace(F.lit(t), word, f"{mark}$1{mark}").alias("marked"))
                           for t in dict.fromkeys(vocab.ORG_TYPE_TERMS[cls])])
        return F.filter(listed, lambda t: F.col("text").contains(t["term"])).alias(cls)

    def judged(cls: str) -> Column:
        alone = (F.size(cls) == 1) & (F.col("decided") == cls)
        return F.transform(cls, lambda t: F.struct(
            F.lit(cls).alias("org_type"), t["term"].alias("term"), alone.alias("decisive"),
            (~F.col("marked").contains(t["marked"])).alias("embedded")))

    classes = list(vocab.ORG_TYPE_TERMS)
    found = rows.select("marked", "decided", *map(hits, classes)).select(F.inline(F.concat(*map(judged, classes))))
    counts = found.groupBy("org_type", "term").agg(
        F.count("*").alias("hits"), F.count_if("decisive").alias("decisive"), F.count_if("embedded").alias("embedded"))
    return terms.join(counts, ["org_type", "term"], "left").na.fill(0)


_POSTING_SQL = f"""SELECT j.source, regexp_replace(lower(coalesce(j.title, '')), '[^a-z0-9 ]', '', 'g') || '|' ||
    lower(coalesce(s.location_state, '')) AS posting
  FROM jobs j JOIN ({NORMALIZE_STATE_NAMES_SQL}) s USING (id)"""
FEED_CONTRIBUTION_SQL = f"""
WITH p AS ({_POSTING_SQL}), n AS (SELECT posting, count(DISTINCT source) AS sources FROM p GROUP BY posting)
SELECT source, count(*) AS listings, count(DISTINCT posting) AS postings,
  count(DISTINCT posting) FILTER (WHERE sources = 1) AS exclusive, count(DISTINCT posting) FILTER (WHERE sources > 1) AS shared
FROM p JOIN n USING (posting) GROUP BY source
"""

_CODES = ", ".join(f"'{code}'" for code in vocab.STATE_NAMES)
SALARY_BENCHMARKS_SQL = f"""
WITH j AS (SELECT j.*, c.sector AS sector_after, CASE WHEN s.location_state IN ({_CODES}) THEN s.location_state END AS state,
    CASE WHEN salary_min > 0 AND isfinite(salary_min) THEN salary_min END AS low,
    CASE WHEN salary_max > 0 AND isfinite(salary_max) THEN salary_max END AS high
  FROM jobs j JOIN ({CLASSIFY_JOB_SECTORS_SQL}) c USING (id) JOIN ({NORMALIZE_STATE_NAMES_SQL}) s USING (id) WHERE j.is_active),
p AS (SELECT CASE WHEN lower(salary_basis) LIKE '%hour%' THEN 'hourly' WHEN lower(salary_basis) LIKE '%month%' THEN 'monthly'
    ELSE 'annual' END AS basis, sector_after AS sector, state, coalesce((low + high) / 2, low, high) AS pay FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY basis, sector, state ORDER BY pay) AS n,
    count(*) OVER (PARTITION BY basis, sector, state) AS listings FROM p WHERE pay IS NOT NULL)
SELECT basis, sector, state, any_value(listings) AS listings, min(pay) FILTER (WHERE 4 * n >= listings) AS p25,
  min(pay) FILTER (WHERE 2 * n >= listings) AS median, min(pay) FILTER (WHERE 4 * n >= 3 * listings) AS p75
FROM r GROUP BY basis, sector, state
"""
