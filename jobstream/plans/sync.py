"""The daily sync and the table-wide curation that follows a merge.

``ingest`` turns landed pages into merge batches, one per batch_id (readers, validity,
gate, within-feed dedup, blocklist, key dedup, enrichment).  ``post_sync_curation``
runs the table passes in order and records which rows each pass changed.
``daily_sync`` ties both to the listings table, writes its outputs to a run folder
on shared storage and publishes them together with one commit record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream import session
from jobstream.operators import classify as K
from jobstream.operators import curate as C
from jobstream.operators import dedup as D
from jobstream.operators import ingest as I
from jobstream.operators.merge import fold_batches, sync_log_rows, upsert_jobs
from jobstream.operators.reports import job_stats
from jobstream.plans.runs import RunHistory
from jobstream.schemas import JOBS_COLUMNS
from jobstream.sources import feeds as FE
from jobstream.sources.pages import quarantine_feed_records, rejects_of

DEFAULT_AS_OF = "2024-01-15 00:00:00"


@dataclass
class IngestResult:
    fetched: DataFrame      # postings after the gate and within-feed dedup
    batch: DataFrame        # one enriched row per (batch_id, source, source_id)
    blocked: DataFrame      # blocked rows per source
    rejects: DataFrame      # quarantined pages and items, from the same parse


def select_batches(pages: DataFrame, batches: list[int] | None) -> DataFrame:
    return pages if batches is None else pages.filter(F.col("batch_id").isin(list(batches)))


def ingest(pages: DataFrame, profile: str = "full", stage_dir: str | None = None) -> IngestResult:
    """Landed pages to merge batches, following the profile's steps in order for each batch_id alone.

    With ``stage_dir`` the parsed records (postings and rejects from one parse
    of every body) are written there once and read back, so the dedup joins
    below start from a scan and no body is parsed twice.
    """
    feeds = FE.BASIC_PROFILE_FEEDS if profile == "basic" else FE.FULL_PROFILE_FEEDS
    if stage_dir is not None:
        FE.union_feeds(pages, feeds, profile, with_rejects=True).write.parquet(f"{stage_dir}/records")
        records = pages.sparkSession.read.parquet(f"{stage_dir}/records")
        parsed = records.filter(F.col("_reject").isNull()).drop(*FE.REJECT_COLUMNS)
        rejects = rejects_of(records.withColumnRenamed("source", "feed"))
    else:
        parsed = FE.union_feeds(pages, feeds, profile)
        rejects = quarantine_feed_records(pages, feeds)
    postings = I.filter_valid_postings(parsed)
    if profile == "basic":
        fetched = postings
        batch = I.dedup_batch_keys(fetched, per_batch=True)
        blocked = pages.sparkSession.createDataFrame([], "source string, blocked bigint")
        return IngestResult(fetched, batch, blocked, rejects)
    fetched = I.dedup_within_feed(I.public_sector_gate(postings), per_batch=True)
    kept = I.drop_blocklisted_orgs(fetched)
    batch = K.enrich_jobs(I.dedup_batch_keys(kept, per_batch=True))
    return IngestResult(fetched, batch, I.blocked_counts(fetched), rejects)


POST_SYNC_PASSES = [
    "expire_jobs", "classify_experience_levels", "normalize_employment_types", "normalize_state_names",
    "reclassify_org_types", "classify_job_sectors", "classify_entry_levels", "dedup_by_title_state",
]


def _changed(before: str, after: str):
    return ~F.col(before).eqNullSafe(F.col(after))


def post_sync_curation(jobs: DataFrame, as_of=DEFAULT_AS_OF, profile: str = "full") -> DataFrame:
    """All post-merge passes in order over the whole table.

    Returns the listings columns plus ``_chg_<pass>`` flags marking the rows
    each pass changed.  Only the final dedup shuffles; every other pass is a
    projection fused into one stage.
    """
    df = C.expire_jobs(jobs, as_of).withColumnRenamed("changed", "_chg_expire_jobs")
    steps = [
        ("classify_experience_levels", "experience_level", K.classify_experience_levels),
        ("normalize_employment_types", "employment_type", K.normalize_employment_types),
        ("normalize_state_names", "location_state", K.normalize_state_names),
        ("reclassify_org_types", "organization_type", C.reclassify_org_types),
    ]
    if profile != "basic":
        steps += [
            ("classify_job_sectors", "sector", K.classify_job_sectors),
            ("classify_entry_levels", "is_entry_level", K.classify_entry_levels),
        ]
    for name, column, fn in steps:
        df = fn(df.withColumn("_before", F.col(column)))
        df = df.withColumn(f"_chg_{name}", _changed("_before", column)).drop("_before")
    if profile == "basic":
        df = C.deactivate_missing_country(df).withColumnRenamed("changed", "_chg_deactivate_missing_country")
    else:
        df = D.dedup_by_title_state(df).withColumnRenamed("changed", "_chg_dedup_by_title_state")
    return df


def change_counts(curated: DataFrame, profile: str = "full") -> DataFrame:
    """Per pass: rows changed, or the totals the sector and entry-level passes report."""
    active = F.col("is_active") == F.lit(True)
    if "_chg_dedup_by_title_state" in curated.columns:
        # The totals are as of their own pass; the dedup after it retires more rows.
        active = active | F.col("_chg_dedup_by_title_state")
    names = [c[len("_chg_"):] for c in curated.columns if c.startswith("_chg_")]
    aggs = []
    for n in names:
        if n == "classify_job_sectors":
            aggs.append(F.count_if(active & F.col("sector").isNotNull()).alias(n))
        elif n == "classify_entry_levels":
            aggs.append(F.count_if(active & (F.col("is_entry_level") == F.lit(True))).alias(n))
        else:
            aggs.append(F.count_if(F.col(f"_chg_{n}")).alias(n))
    wide = curated.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("pass"), F.col(n).cast("bigint").alias("value")) for n in names])))


def sync_lifecycle(merged: DataFrame, curated: DataFrame) -> DataFrame:
    """Per source, what one sync run did to the listings.

    ``merged`` is the merge output (merge_status, merge_was_active) and
    ``curated`` the post-merge curation with its pass flags: new and updated
    keys, revived keys (stored inactive, seen again), and rows the run expired
    or removed as cross-source duplicates.
    """
    m = merged.groupBy("source").agg(
        F.count_if(F.col("merge_status") == "new").alias("new"),
        F.count_if(F.col("merge_status") == "updated").alias("updated"),
        F.count_if((F.col("merge_status") == "updated") & (F.col("merge_was_active") == F.lit(False)))
        .alias("revived"))
    dedup_flag = "_chg_dedup_by_title_state"
    c = curated.groupBy("source").agg(
        F.count_if(F.col("_chg_expire_jobs")).alias("expired"),
        (F.count_if(F.col(dedup_flag)) if dedup_flag in curated.columns else F.lit(0).cast("bigint"))
        .alias("deduplicated"))
    return m.join(c, "source", "full").select(
        "source", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                    for x in ("new", "updated", "revived", "expired", "deduplicated")]).orderBy("source")


@dataclass
class SyncResult:
    table: DataFrame
    sync_log: DataFrame
    quarantine: DataFrame
    stats: DataFrame | None
    folder: str


def sync_once(jobs: DataFrame, pages: DataFrame, as_of=DEFAULT_AS_OF, profile: str = "full",
              stage_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """One sync over ``pages``: (merged table with merge_status, sync_log rows, rejects, blocked counts).

    The table is as if the batches had been merged one after the other in batch_id order; the
    log counts each batch as a run of its own.

    With ``stage_dir`` every intermediate that is used twice (postings, the
    merge batch, the merged table, the rejects) is written once and read back,
    so no feed is parsed and no dedup join is run more than once.
    """
    spark = pages.sparkSession
    feeds = FE.BASIC_PROFILE_FEEDS if profile == "basic" else FE.FULL_PROFILE_FEEDS
    result = ingest(pages, profile, stage_dir)

    def stage(df: DataFrame, name: str) -> DataFrame:
        if stage_dir is None:
            return df
        df.write.parquet(f"{stage_dir}/{name}")
        return spark.read.parquet(f"{stage_dir}/{name}")

    batches = stage(result.batch, "batches")
    merged = stage(upsert_jobs(jobs, fold_batches(batches), as_of), "merged")
    rejects = stage(result.rejects, "quarantine")
    added = merged.filter("merge_status = 'new'").select("source", F.col("merge_batch_id").alias("batch_id"))
    log = sync_log_rows(pages, result.fetched, batches, added, rejects, feeds, as_of)
    return merged, log, rejects, result.blocked


def daily_sync(spark: SparkSession, pages: DataFrame, jobs: DataFrame, as_of=DEFAULT_AS_OF,
               batches: list[int] | None = None, profile: str = "full", folder: str | None = None,
               with_stats: bool = True, history: RunHistory | None = None, run_id: str | None = None) -> SyncResult:
    """Run the whole sync and write quarantine, sync_log rows, stats and the new snapshot.

    All tables go to the run's own folder, and none that is being read is touched.  With a
    ``history`` the run is committed there once everything is written: its snapshot becomes
    the current one and its log rows join those of earlier runs.  A ``run_id`` that is
    already committed is not run again; its tables are returned.
    """
    run_folder = folder or session.run_folder(spark, f"daily_sync_{profile}")
    run_id = run_id or run_folder
    done = history.folders().get(run_id) if history else None
    if done is None:
        _write_run(select_batches(pages, batches), jobs, as_of, profile, run_folder, with_stats)
        done = history.commit(run_id, run_folder) if history else run_folder
    table, log, rejects = (spark.read.parquet(f"{done}/{name}") for name in ("snapshot", "sync_log", "quarantine"))
    return SyncResult(table, log, rejects, spark.read.parquet(f"{done}/job_stats") if with_stats else None, done)


def _write_run(pages: DataFrame, jobs: DataFrame, as_of, profile: str, folder: str, with_stats: bool) -> None:
    """Write a run's tables; the merged table is written once, which cuts lineage before the table-wide passes."""
    spark = pages.sparkSession
    merged, log, _, blocked = sync_once(jobs, pages, as_of, profile, stage_dir=folder)
    log.write.parquet(f"{folder}/sync_log")
    blocked.write.parquet(f"{folder}/blocked")
    merged = merged.drop(*[c for c in merged.columns if c.startswith("merge_")])
    post_sync_curation(merged, as_of, profile).select(*JOBS_COLUMNS).write.parquet(f"{folder}/snapshot")
    if with_stats:
        table, log = (spark.read.parquet(f"{folder}/{name}") for name in ("snapshot", "sync_log"))
        job_stats(table, log, as_of).write.parquet(f"{folder}/job_stats")
