"""Feed parsing and quarantine, merge semantics, and digest edge cases on rows built here.

All page bodies, listings and picks below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from jobstream.operators import digest as G
from jobstream.sources import feeds as FE
from jobstream.sources.pages import quarantine_feed_records

PAGE_COLS = ("page_id bigint, feed string, batch_id bigint, fetched_at timestamp, query string, page_no int, "
             "http_status int, body string")
T0 = dt.datetime(2024, 1, 2, 6, 0)


def pages(spark, rows):
    return spark.createDataFrame([(pid, feed, b, T0, "q", 1, st, body) for pid, feed, b, st, body in rows],
                                 PAGE_COLS)


def jooble_body(items):
    return json.dumps({"totalCount": len(items), "jobs": items})


# Made-up feed pages: a good page, a truncated one, an error status, a missing envelope, an empty list.
GOOD = jooble_body([
    {"id": 11, "title": "Policy Analyst", "company": "City of Springfield", "location": "Springfield, IL",
     "salary": "$50,000 - $65,000", "snippet": "<p>Join the city government</p>", "type": None,
     "link": "https://jb.example/1", "updated": "2023-12-01T10:00:00.0000000"},
    {"id": None, "title": "Clerk", "company": "Acme", "location": "Remote", "salary": "",
     "snippet": "private", "type": "", "link": "https://jb.example/2"},
    {"id": None, "title": "No identity", "company": "X"},
])


def test_quarantine_reasons(spark):
    df = pages(spark, [
        (1, "jooble", 1, 200, GOOD),
        (2, "jooble", 1, 200, GOOD[:40]),
        (3, "jooble", 1, 429, '{"error": "rate limited"}'),
        (4, "jooble", 1, 200, '{"totalCount": 0}'),
        (5, "jooble", 1, 200, '{"totalCount": 0, "jobs": []}'),
    ])
    got = sorted((r.page_id, r.item_pos, r.reason) for r in quarantine_feed_records(df, ["jooble"]).collect())
    assert got == [(1, 2, "no_key"), (2, None, "unparseable"), (3, None, "http_status"), (4, None, "no_envelope")]
    read = FE.read_feed(df, "jooble").orderBy("item_pos").collect()
    assert [(r.page_id, r.item_pos) for r in read] == [(1, 0), (1, 1)]
    first, second = read
    assert first.source_id == "11" and first.description == "Join the city government"
    assert (first.location_city, first.location_state) == ("Springfield", "IL")
    assert (first.salary_min, first.salary_max, first.salary_basis) == (50000.0, 65000.0, "annual")
    assert first.employment_type == "full_time" and first.organization_type == "local"
    import hashlib
    assert second.source_id == hashlib.md5(b"https://jb.example/2").hexdigest()
    assert second.employment_type == "" and second.is_remote is True


# Made-up RSS document with a namespaced location, entities and CDATA.
RSS = ('<?xml version="1.0" encoding="UTF-8"?><rss version="2.0" xmlns:job_listing="http://ns.example/l">'
       '<channel><title>t</title><item><title>Analyst | Remote | Civic Lab</title><link>https://cb.example/1</link>'
       '<description><![CDATA[<p>Public policy &amp; more</p>]]></description>'
       '<pubDate>Wed, 10 Jan 2024 14:00:00 +0000</pubDate><job_listing:location>Chicago, IL</job_listing:location>'
       '</item><item><title>Intern</title><link>https://cb.example/2</link><description>x</description></item>'
       '</channel></rss>')


def test_rss_reader(spark):
    df = pages(spark, [(9, "idealist", 1, 200, RSS), (10, "idealist", 1, 200, RSS[:90])])
    rows = FE.read_feed(df, "idealist").orderBy("item_pos").collect()
    assert [(r.title, r.organization) for r in rows] == [("Analyst", "Civic Lab"), ("Intern", "")]
    assert rows[0].description == "Public policy &amp; more"
    assert (rows[0].location_city, rows[0].location_state) == ("Chicago", "IL")
    assert rows[0].posted_date == dt.datetime(2024, 1, 10, 14, 0)
    assert rows[1].employment_type == "internship"
    q = quarantine_feed_records(df, ["idealist"]).collect()
    assert [(r.page_id, r.reason) for r in q] == [(10, "unparseable")]


def _picks(spark, rows):
    return spark.createDataFrame(rows, "id string, title string, agency_org string, location string, url string, "
                                       "notes string, source_note string, include_in_digest boolean, "
                                       "created_at timestamp")


def test_fill_digest_template(spark, sf_small):
    from jobstream import session
    from jobstream.operators.render import fill_digest_template
    jobs = session.load(spark, sf_small, "jobs")
    picks = session.load(spark, sf_small, "network_picks")
    subs = session.load(spark, sf_small, "subscribers")
    row = fill_digest_template(jobs, picks, subs, "2024-01-15 00:00:00").collect()
    assert len(row) == 1
    html = row[0].html
    assert "{{" not in html and row[0].week == "January 15, 2024"
    active_subs = subs.filter("is_active = true").count()
    assert f"{active_subs} readers" in html
    top = G.digest_selections(jobs, picks, "2024-01-15 00:00:00")
    first_fed = top.filter("segment = 'federal' AND section = 'top'").orderBy("rank").first()
    if first_fed is not None:
        title = jobs.filter(F.col("id") == first_fed.item_id).first().title
        from html import escape
        assert escape(title or "Untitled", quote=True).replace("&#x27;", "&#39;") in html


def test_basic_profile_differences(spark):
    from jobstream.plans.sync import ingest
    # Made-up pages: a private jooble posting with no public-sector term, and a careerjet posting.
    jooble = jooble_body([{"id": 5, "title": "Barista", "company": "Cafe", "location": "Austin, TX",
                           "salary": "$600 per week", "snippet": "coffee", "link": "https://jb.example/5"}])
    careerjet = json.dumps({"jobs": [{"title": "Clerk", "company": "City of Austin", "locations": "Austin, TX",
                                      "description": "x", "salary": "$20 an hour", "url": "https://cj.example/1",
                                      "date": "Wed, 10 Jan 2024 14:00:00 GMT"}]})
    df = pages(spark, [(1, "jooble", 1, 200, jooble), (2, "careerjet", 1, 200, careerjet)])
    basic = {(r.source, r.source_id): r for r in ingest(df, "basic").batch.collect()}
    full = {(r.source, r.source_id): r for r in ingest(df, "full").batch.collect()}
    assert set(basic) == {("jooble", "5"), ("careerjet", hashlib.md5(b"https://cj.example/1").hexdigest())}
    assert full == {}
    jb = basic[("jooble", "5")]
    assert jb.fingerprint is None and jb.salary_basis == "weekly"
    cj = basic[("careerjet", hashlib.md5(b"https://cj.example/1").hexdigest())]
    assert (cj.salary_min, cj.salary_basis, cj.organization_type) == (20.0, "hourly", "local")
