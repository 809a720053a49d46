"""Items are parsed one by one: an odd item costs neither its page nor its own other fields.

All pages here are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from jobstream.sources import feeds as FE
from jobstream.sources import pages as PG

PAGES = "page_id long, feed string, batch_id long, fetched_at timestamp, http_status int, body string"


def rss(items: str, tail: str = "") -> str:
    return ('<?xml version="1.0"?><rss version="2.0" xmlns:media="urn:m" xmlns:atom="urn:a" xmlns:job="urn:j"><channel>'
            f"<title>Feed</title>{items}</channel></rss>{tail}")


@pytest.fixture(scope="module")
def pages(spark):
    good = {"id": "7", "title": "Clerk", "company": {"display_name": "County"}, "unknown_field": [1, {"a": 2}]}
    bodies = {
        1: ("adzuna", json.dumps({"results": [good, {"id": "8", "title": "Aide", "company": "text"},
                                              {"id": "9", "location": {"area": "text"}}, "an entry of text", {"title": "no id"}]})),
        2: ("adzuna", '{"results": []} trailing junk'), 3: ("adzuna", "{'results': []}"),
        4: ("adzuna", '{"results": {}}'), 5: ("adzuna", "[1]"), 6: ("adzuna", '{"results": [{"id": "1"}'),
        7: ("usajobs", json.dumps({"SearchResult": {"SearchResultItems": [
            {"MatchedObjectDescriptor": {"PositionID": "P1", "PositionLocation": {"CityName": "x"}, "DepartmentName": "D"}}]}})),
        8: ("idealist", rss("<item><title>Cook | City Kitchen</title><media:title>other</media:title><link>http://a/1</link>"
                            "<atom:link href='b'/><job:location>Austin, TX</job:location></item>")),
        9: ("idealist", rss("", "junk")), 10: ("idealist", rss("")), 11: ("adzuna", '{"results": []}'),
    }
    rows = [(i, feed, 1, None, 200, body) for i, (feed, body) in bodies.items()]
    return spark.createDataFrame(rows, PAGES)


def test_rejects_and_reasons(pages):
    got = {(r.page_id, r.item_pos): (r.reason, r.raw) for r in PG.quarantine_feed_records(pages).collect()}
    reasons = {k: v[0] for k, v in got.items()}
    assert reasons == {(1, 3): "no_key", (1, 4): "no_key", (2, None): "unparseable", (3, None): "unparseable",
                       (4, None): "no_envelope", (5, None): "no_envelope", (6, None): "unparseable", (9, None): "unparseable"}
    assert json.loads(got[1, 4][1]) == {"title": "no id"}


def test_odd_items_keep_their_other_fields_and_full_text(pages):
    rows = {(r.page_id, r.item_pos): r for r in FE.union_feeds(pages).collect()}
    assert set(rows) == {(1, 0), (1, 1), (1, 2), (7, 0), (8, 0)}
    assert (rows[1, 1].title, rows[1, 1].organization) == ("Aide", "")
    assert json.loads(rows[1, 0].raw_data)["unknown_field"] == [1, {"a": 2}]
    assert "DepartmentName" in rows[7, 0].raw_data and rows[7, 0].location_city == ""


def test_elements_of_other_namespaces_do_not_replace_an_items_own(pages):
    row = FE.read_feed(pages, "idealist").first()
    assert (row.title, row.organization, row.application_url) == ("Cook", "City Kitchen", "http://a/1")
    assert (row.location_city, row.location_state) == ("Austin", "TX")


def test_a_time_without_a_date_is_no_date(spark):
    from jobstream.functions.parsing import feed_timestamp
    rows = spark.createDataFrame([("12:30",), ("2024-01-02T03:04:05Z",), ("Wed, 10 Jan 2024 14:00:00 +0000",)], "t string")
    assert [r.d is not None for r in rows.select(feed_timestamp("t").alias("d")).collect()] == [False, True, True]


def test_federal_items_worked_by_hand(spark):
    import datetime as dt
    full = {"PositionID": "A-1", "PositionTitle": "Park Ranger", "OrganizationName": "Forest Office",
            "QualificationSummary": "<p>Likes trees</p>", "PublicationStartDate": "2024-01-02T00:00:00Z",
            "ApplicationCloseDate": "2024-02-01", "ApplyURI": ["http://a/1", "http://a/2"],
            "PositionLocation": [{"CityName": "Boise", "CountrySubDivisionCode": "Idaho"}, {"CityName": "Reno"}],
            "PositionRemuneration": [{"MinimumRange": "50000.5", "MaximumRange": "0", "Description": "PA"}],
            "UserArea": {"Details": {"HiringPath": ["public", "vet"], "LowGrade": "07", "TeleworkEligible": "YES",
                                     "PositionSchedule": [{"Name": "Part-Time"}]}}}
    bare = {"PositionID": "A-2", "OrganizationName": None,
            "UserArea": {"Details": {"HiringPath": "student", "TeleworkEligible": False, "PositionSchedule": ["Internship"]}}}
    body = json.dumps({"SearchResult": {"SearchResultItems": [{"MatchedObjectDescriptor": x} for x in (full, bare)]}})
    page = spark.createDataFrame([(1, "usajobs", 1, None, 200, body), (2, "usajobs", 1, None, 500, body)], PAGES)
    a, b = FE.read_feed(page, "usajobs").orderBy("item_pos").collect()
    assert (a.source_id, a.title, a.organization, a.organization_type) == ("A-1", "Park Ranger", "Forest Office", "federal")
    assert (a.location_city, a.location_state, a.location_country, a.is_remote) == ("Boise", "Idaho", "US", True)
    assert (a.salary_min, a.salary_max, a.salary_basis, a.pay_grade) == (50000.5, None, "PA", "GS-07")
    assert (a.employment_type, a.hiring_path, a.application_url) == ("part_time", ["public", "vet"], "http://a/1")
    assert (a.description.strip(), a.posted_date, a.closing_date) == ("Likes trees", dt.datetime(2024, 1, 2), dt.datetime(2024, 2, 1))
    assert (b.source_id, b.title, b.organization, b.location_city, b.location_state) == ("A-2", "", "", "", "")
    assert (b.salary_min, b.salary_basis, b.pay_grade, b.employment_type) == (None, "Per Year", None, "internship")
    assert (b.hiring_path, b.is_remote, b.application_url, b.posted_date) == (["student"], False, "", None)


def test_small_repairs(spark):
    """A huge salary, a line break after a match, and the order of committed batches."""
    from jobstream.operators import board, digest
    jobs = spark.createDataFrame([("a", 1e20, 1234.9, "analyst\n"), ("b", None, 5.0, "analyst")],
                                 "id string, salary_min double, salary_max double, title string")
    got = [r[0] for r in jobs.select(digest.salary_text()).collect()]
    assert got == [" | $100,000,000,000,000,000,000 - $1,234", ""]
    text = ["organization", "description", "location_city", "location_state"]
    wide = jobs.selectExpr("*", "true AS is_active", *[f"CAST(NULL AS string) AS {c}" for c in text])
    assert [r.id for r in board.board_regex_filter(wide, "analyst$").collect()] == ["b"]
