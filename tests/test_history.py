"""Versions, sightings, retirement and rule terms on small made-up rows."""

from __future__ import annotations

import datetime as dt

from jobstream.operators.curate import deactivate_by_ids
from jobstream.operators.digest import mark_sent
from jobstream.operators.reports import org_type_term_audit


def test_deactivate_by_ids_ignores_repeats_nulls_and_unknown_ids(spark):
    jobs = spark.createDataFrame([("a", True), ("b", None), ("c", False), ("d", None)], "id string, is_active boolean")
    ids = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,), ("z",)], "id string")
    once = deactivate_by_ids(jobs, ids)
    assert {tuple(r) for r in once.select("id", "is_active", "changed").collect()} == {
        ("a", False, True), ("b", False, True), ("c", False, False), ("d", None, False)}
    assert deactivate_by_ids(once.drop("changed"), ids).where("changed").isEmpty()
    assert deactivate_by_ids(jobs, ids.limit(0)).where("changed").isEmpty()


def test_org_type_terms_inside_longer_words(spark):
    jobs = spark.createDataFrame([("a", "Policy specialist", None, None), ("b", "CIA analyst", None, None),
                                  ("c", "specialist, cia", None, None)],
                                 "id string, title string, organization string, description string")
    term = org_type_term_audit(jobs).where("term = 'cia'").first()
    assert (term.org_type, term.hits, term.decisive, term.embedded) == ("federal", 3, 3, 1)


def test_mark_sent_changes_only_the_picks_of_the_issue(spark):
    old, now = dt.datetime(2024, 1, 1), "2024-01-15 00:00:00"
    picks = spark.createDataFrame([("p", True, None, old), ("q", False, None, old)],
                                  "id string, include_in_digest boolean, included boolean, created_at timestamp")
    for name in ("title", "agency_org", "location", "url", "notes", "source_note"):
        picks = picks.selectExpr("*", f"'' AS {name}")
    picks = picks.selectExpr("*", "created_at AS updated_at", "created_at AS digest_week")
    got = {r.id: (r.in_issue, r.included, r.updated_at) for r in mark_sent(picks, now).collect()}
    assert got == {"p": (True, True, dt.datetime(2024, 1, 15)), "q": (False, None, old)}
