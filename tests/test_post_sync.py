"""Post-merge curation equals its passes run one at a time, and its change counts match."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobstream import session
from jobstream.operators import classify as K
from jobstream.operators import curate as C
from jobstream.operators import dedup as D
from jobstream.plans import sync as SY

AS_OF = "2024-01-15 00:00:00"
STEPS = [
    ("expire_jobs", "is_active", lambda df: C.expire_jobs(df, AS_OF).drop("changed")),
    ("classify_experience_levels", "experience_level", K.classify_experience_levels),
    ("normalize_employment_types", "employment_type", K.normalize_employment_types),
    ("normalize_state_names", "location_state", K.normalize_state_names),
    ("reclassify_org_types", "organization_type", C.reclassify_org_types),
    ("classify_job_sectors", "sector", K.classify_job_sectors),
    ("classify_entry_levels", "is_entry_level", K.classify_entry_levels),
    ("dedup_by_title_state", "is_active", lambda df: D.dedup_by_title_state(df).drop("changed")),
]
COLS = ["id", "employment_type", "location_state", "organization_type", "sector", "is_entry_level",
        "experience_level", "is_active"]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_curation_equals_passes_in_turn(spark, request, which):
    jobs = session.load(spark, request.getfixturevalue(which), "jobs")
    expected_counts = {}
    table = jobs
    for name, column, fn in STEPS:
        after = session.materialize(fn(table), spark, "pass_in_turn")
        joined = table.select("id", F.col(column).alias("_b")).join(after.select("id", F.col(column).alias("_a")), "id")
        expected_counts[name] = joined.filter(~F.col("_b").eqNullSafe(F.col("_a"))).count()
        table = after
        active = F.col("is_active") == F.lit(True)
        if name == "classify_job_sectors":  # these two report totals as of their own pass
            expected_counts[name] = table.filter(active & F.col("sector").isNotNull()).count()
        if name == "classify_entry_levels":
            expected_counts[name] = table.filter(active & (F.col("is_entry_level") == F.lit(True))).count()

    curated = session.materialize(SY.post_sync_curation(jobs, AS_OF), spark, "curated")
    got = sorted(tuple(r) for r in curated.select(*COLS).collect())
    want = sorted(tuple(r) for r in table.select(*COLS).collect())
    assert got == want

    counts = {r["pass"]: r["value"] for r in SY.change_counts(curated).collect()}
    for name, value in expected_counts.items():
        assert counts[name] == value, name


def test_sync_quarantine_matches_standalone(spark, data_root, tmp_path):
    import os

    from jobstream.sources import feeds as FE
    from jobstream.sources.pages import quarantine_feed_records
    data_dir = os.path.join(data_root, "sf0.01")
    pages = session.load(spark, data_dir, "feed_pages")
    jobs = session.load(spark, data_dir, "jobs")
    merged, log, rejects, _ = SY.sync_once(jobs, pages, AS_OF, stage_dir=str(tmp_path / "run"))
    cols = ["page_id", "item_pos", "feed", "reason", "batch_id", "raw"]
    got = sorted(tuple(r) for r in rejects.select(*cols).collect())
    want = sorted(tuple(r) for r in quarantine_feed_records(pages, FE.FULL_PROFILE_FEEDS).select(*cols).collect())
    assert got == want
    # A key counts in every batch that shows it, and as new only in the first.
    written = spark.read.parquet(str(tmp_path / "run" / "batches")).count()
    totals = log.agg(F.sum("jobs_new"), F.sum("jobs_updated")).first()
    assert totals[0] == merged.filter("merge_status = 'new'").count()
    assert totals[0] + totals[1] == written


def test_sync_lifecycle_report(spark, data_root, tmp_path):
    import os

    data_dir = os.path.join(data_root, "sf0.01")
    pages = session.load(spark, data_dir, "feed_pages")
    jobs = session.load(spark, data_dir, "jobs")
    merged, log, _, _ = SY.sync_once(jobs, pages, AS_OF, stage_dir=str(tmp_path / "run"))
    curated = session.materialize(
        SY.post_sync_curation(merged.drop(*[c for c in merged.columns if c.startswith("merge_")]), AS_OF),
        spark, "lifecycle")
    report = {r.source: r for r in SY.sync_lifecycle(merged, curated).collect()}
    per_log = {r.source: r.n for r in log.groupBy("source").agg(F.sum("jobs_new").alias("n")).collect()}
    keys = spark.read.parquet(str(tmp_path / "run" / "batches")).select("source", "source_id").distinct()
    stored = keys.join(jobs, ["source", "source_id"], "left_semi").groupBy("source").count()
    stored = {r.source: r["count"] for r in stored.collect()}
    for source, n in per_log.items():
        row = report.get(source)
        assert (row.new if row else 0) == n and (row.updated if row else 0) == stored.get(source, 0)
    stored_inactive = jobs.filter("is_active = false").select("source", "source_id")
    revived = merged.filter(F.col("merge_status") == "updated").join(stored_inactive, ["source", "source_id"])
    assert sum(r.revived for r in report.values()) == revived.count()
    assert sum(r.expired for r in report.values()) == curated.filter("_chg_expire_jobs").count()
