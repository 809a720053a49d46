"""Plan checks for properties that matter at scale but not on small tables."""

from __future__ import annotations

import os

import pytest

from jobstream import session
from jobstream.operators import curate as C
from jobstream.operators import digest as G
from jobstream.plans import tables as T
from jobstream.sources import feeds as FE
from jobstream.sources import pages as PG


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pages(spark, sf_small):
    return session.load(spark, sf_small, "feed_pages")


def test_pages_are_scanned_once_for_all_feeds(pages):
    plan = executed(PG.page_texts(pages, FE.ALL_FEEDS))
    assert plan.count("FileScan parquet") == plan.count("feed_pages.parquet") == 1
    # The readers and the quarantine then read their feed's items, not the pages.
    for df in (FE.union_feeds(pages, with_rejects=True), PG.quarantine_feed_records(pages)):
        assert "feed_pages.parquet" not in executed(df) and "item_texts" in executed(df)


def test_items_never_carry_the_page_body(pages):
    lines = optimized(PG.page_records(pages, "usajobs")).split("\n")
    at = next(i for i, line in enumerate(lines) if "Generate posexplode" in line)
    above = "\n".join(lines[:at])
    assert "body#" not in above


def test_segment_top_k_is_limited_before_the_shuffle(spark, sf_small):
    jobs = session.load(spark, sf_small, "jobs")
    top = G.top_per_segment(jobs, "2024-01-15 00:00:00")
    top.collect()
    assert "WindowGroupLimit" in executed(top)


@pytest.mark.parametrize("name", ["run_daily_sync", "run_unknown_cleanup", "run_digest_selections",
                                  "run_subscriber_digests", "run_read_usajobs_feed", "run_board_regex_filter"])
def test_no_python_evaluation(spark, data_root, name):
    df = getattr(T, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = executed(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleanup_plan_stays_small(spark, sf_small):
    jobs = session.load(spark, sf_small, "jobs")
    assert len(optimized(C.unknown_cleanup(jobs))) < 200_000


def test_subscriber_top_lists_are_limited_before_the_shuffle(spark, sf_small):
    df = T.run_subscriber_digests(spark, sf_small)
    df.collect()
    plan = executed(df)
    partial = [line for line in plan.split("\n") if "WindowGroupLimit" in line and "Partial" in line]
    assert len(partial) >= 2


@pytest.mark.parametrize("name,columns", [
    ("run_board_text_search", {"id", "title", "organization", "is_active"}),
    ("run_jobs_by_source", {"source", "is_active"}),
])
def test_filters_and_pruning_reach_the_scan(spark, sf_small, name, columns):
    import re
    plan = executed(getattr(T, name)(spark, sf_small))
    assert "EqualTo(is_active,true)" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert {f.split(":")[0] for f in read.split(",")} == columns
