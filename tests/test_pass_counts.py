"""The counts that table passes write beside their result equal a separate count."""

from __future__ import annotations

import glob

import pytest

from jobstream import session
from jobstream.plans import tables as T

COUNTED = {
    "classify_job_sectors": (T.run_classify_job_sectors, "is_active AND new.sector IS NOT NULL"),
    "classify_entry_levels": (T.run_classify_entry_levels, "is_active AND new.is_entry_level"),
    "cleanup_non_us_jobs": (T.run_cleanup_non_us_jobs, "jobs.is_active AND NOT new.is_active"),
    "dedup_by_title_state": (T.run_dedup_by_title_state, "jobs.is_active AND NOT new.is_active"),
}


@pytest.mark.parametrize("name", COUNTED)
def test_count_beside_the_result(spark, sf_small, tmp_path, name, monkeypatch):
    monkeypatch.setattr(session, "run_folder", lambda spark, purpose: str(tmp_path / purpose))
    job, counted = COUNTED[name]
    rows = job(spark, sf_small).alias("new").join(session.load(spark, sf_small, "jobs").alias("jobs"), "id")
    assert glob.glob(str(tmp_path / name / "count" / "*.parquet"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / name / "count")).collect()] == [(name, rows.where(counted).count())]
