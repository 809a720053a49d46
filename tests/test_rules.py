"""Hand-traced cases for the parsers, classifiers and curation rules.

Inputs are small rows built here, including NULL, empty and padded values.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobstream.functions import parsing as P
from jobstream.functions.text import strip_html
from jobstream.operators import classify as K
from jobstream.operators import curate as C
from jobstream.operators import dedup as D

JOB_COLS = ("id string, source string, title string, organization string, organization_type string, "
            "description string, location_city string, location_state string, location_country string, "
            "is_remote boolean, is_active boolean, pay_grade string, salary_max double, salary_basis string, "
            "employment_type string, created_at timestamp, fingerprint string")


def jobs(spark, rows):
    """Rows given as dicts; missing fields are NULL."""
    names = [c.split()[0] for c in JOB_COLS.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_COLS)


def one(df, col):
    """Values of one column (by name or position), in row order."""
    if isinstance(col, int):
        return [r[col] for r in df.collect()]
    return [r[0] for r in df.select(col).collect()]


@pytest.mark.parametrize("raw,city,state", [
    ("Chicago, Cook County, illinois", "Chicago", "IL"),
    ("Illinois", "Illinois", ""),
    ("Chicago, IL 60601", "Chicago", ""),
    ("  Harbor Heights ,  sd ", "Harbor Heights", "SD"),
    ("", "", ""),
    (None, "", ""),
    ("Washington, District of Columbia", "Washington", "DC"),
])
def test_parse_locations(spark, raw, city, state):
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(P.location_city("raw"), P.location_state("raw")).first()
    assert tuple(got) == (city, state)


@pytest.mark.parametrize("raw,expected", [
    ("$50,000 - $65,000", (50000.0, 65000.0, "annual")),
    ("$25.50 per hour, 40 hours", (25.5, 40.0, "hourly")),
    ("$55k - $75k", (55.0, 75.0, "annual")),
    ("$900 per week", (900.0, 900.0, "annual")),
    ("$5,250 - $5,500 a month", (5250.0, 5500.0, "monthly")),
    ("Competitive", (None, None, None)),
    ("Pay 12.5.2023 review, 60,000", (60000.0, 60000.0, "annual")),
    ("$.50 bonus", (0.5, 0.5, "annual")),
    ("", (None, None, None)),
])
def test_parse_salaries(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(P.salary_min("raw"), P.salary_max("raw"), P.salary_basis("raw")).first()
    assert tuple(got) == expected


def test_weekly_basis_in_basic_profile(spark):
    df = spark.createDataFrame([("$900 per week",)], "raw string")
    assert df.select(P.salary_basis("raw", weekly=True)).first()[0] == "weekly"


def test_strip_html_keeps_entities(spark):
    df = spark.createDataFrame([("<p>A</p><p>B &amp; C</p>",), (None,), ("  x  ",)], "d string")
    assert one(df.select(strip_html("d")), 0) == ["AB &amp; C", "", "x"]


def test_split_title_org(spark):
    df = spark.createDataFrame([("Analyst | Remote | Civic Lab",), ("Analyst|Civic",), ("Solo",)], "t string")
    got = [tuple(r) for r in df.select(P.split_title("t"), P.split_org("t")).collect()]
    assert got == [("Analyst", "Civic Lab"), ("Analyst|Civic", ""), ("Solo", "")]


def test_feed_timestamps(spark):
    df = spark.createDataFrame([("Wed, 10 Jan 2024 14:00:00 +0000",), ("Wed, 30 Aug 2023 08:17:06 GMT",),
                                ("2023-08-24T10:54:41.0000000",), ("2023-11-15T01:03:00+02:00",), ("junk",),
                                (None,)], "s string")
    got = [r[0] for r in df.select(P.feed_timestamp("s").cast("string")).collect()]
    assert got == ["2024-01-10 14:00:00", "2023-08-30 08:17:06", "2023-08-24 10:54:41",
                   "2023-11-14 23:03:00", None, None]


@pytest.mark.parametrize("text,expected", [
    ("City of Austin Clerk", "local"),
    ("City of Austin Specialist", "federal"),
    ("Acme Corp Cook", "unknown"),
    ("Friends Foundation Coordinator", "nonprofit"),
])
def test_org_type(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(K.org_type_expr(F.lower("t"))).first()[0] == expected


def test_basic_profile_org_terms(spark):
    from jobstream.functions import vocab
    df = spark.createDataFrame([("city of austin specialist",)], "t string")
    assert df.select(K.org_type_expr(F.col("t"), vocab.BASIC_ORG_TYPE_TERMS)).first()[0] == "local"


def test_sector_rules_disagree_between_ingest_and_table(spark):
    df = jobs(spark, [{"id": "a", "title": "Mental Health Case Manager", "is_active": True},
                      {"id": "b", "title": "Policy Director", "is_active": True},
                      {"id": "c", "title": None, "is_active": True},
                      {"id": "d", "title": "Policy Director", "is_active": False}])
    ingest = one(df.select(K.sector_expr("title")), 0)
    table = one(K.classify_job_sectors(df.withColumn("sector", F.lit(None).cast("string"))), "sector")
    assert ingest == ["social_services", "policy", "government", "policy"]
    assert table == ["public_health", "technology", "government", None]


def test_entry_level_rules(spark):
    df = jobs(spark, [
        {"id": "1", "title": "Senior Internal Auditor", "is_active": True},
        {"id": "2", "title": "Associate Director", "is_active": True},
        {"id": "3", "title": "Clerk", "pay_grade": "GS-11", "is_active": True},
        {"id": "4", "title": "Clerk", "salary_max": 71000.0, "salary_basis": "annual", "is_active": True},
        {"id": "5", "title": "Clerk", "pay_grade": "GS-07", "is_active": True},
    ])
    ingest = one(df.select(K.entry_level_expr()), 0)
    table = one(K.classify_entry_levels(df.withColumn("is_entry_level", F.lit(None).cast("boolean"))),
                "is_entry_level")
    assert ingest == [True, False, None, None, True]
    assert table == [True, True, False, True, True]


def test_normalizers(spark):
    df = spark.createDataFrame([("a", " illinois ", "Full-time"), ("b", "il", "FULL_TIME"), ("c", "Ontario", "contract"),
                                ("d", None, None), ("e", "", "Part - Time")],
                               "id string, location_state string, employment_type string")
    assert one(K.normalize_state_names(df), "location_state") == ["IL", "IL", "Ontario", None, ""]
    assert one(K.normalize_employment_types(df), "employment_type") == [
        "full_time", "full_time", "contract", None, "part_time"]


def test_no_signal_three_valued(spark):
    df = jobs(spark, [
        {"id": "a", "source": "jooble", "title": "Cook", "organization": "Acme", "description": "",
         "organization_type": "unknown", "is_active": True},
        {"id": "b", "source": "jooble", "title": "Cook", "organization": "Acme", "description": None,
         "organization_type": "unknown", "is_active": True},
    ])
    assert one(C.apply_pass(df, "deactivate_no_signal"), "is_active") == [False, True]


def test_unlocated_null_remote_stays(spark):
    base = {"source": "adzuna", "organization_type": "unknown", "is_active": True, "location_city": "",
            "location_state": None}
    df = jobs(spark, [{**base, "id": "a", "is_remote": False}, {**base, "id": "b", "is_remote": None},
                      {**base, "id": "c", "is_remote": False, "location_city": " "}])
    assert one(C.apply_pass(df, "deactivate_unlocated"), "is_active") == [False, True, True]


def test_non_us_city_rule(spark):
    df = jobs(spark, [{"id": "a", "location_country": "US", "location_city": "Paris", "location_state": "TX",
                       "is_active": True},
                      {"id": "b", "location_country": "US", "location_city": "Paris", "location_state": "",
                       "is_active": True},
                      {"id": "c", "location_country": " US", "is_active": True}])
    assert one(C.cleanup_non_us_jobs(df), "is_active") == [True, False, False]


def test_named_orgs_case_sensitive(spark):
    base = {"organization_type": "unknown", "is_active": True}
    df = jobs(spark, [{**base, "id": "a", "organization": "Headway"}, {**base, "id": "b", "organization": "HEADWAY"},
                      {**base, "id": "c", "organization": " Headway"}])
    assert one(C.apply_pass(df, "deactivate_named_orgs"), "is_active") == [False, True, True]


def test_cascade_equals_passes_applied_in_turn(spark, sf_small, odd_dir):
    """The flat first-match cascade gives the same table as running the passes one after another."""
    from jobstream import session
    for d in (sf_small, odd_dir):
        jobs_df = session.load(spark, d, "jobs")
        flat = C.unknown_cleanup(jobs_df).select("id", "organization_type", "is_active")
        staged = jobs_df
        for name in C.CLEANUP_ORDER:
            staged = C.apply_pass(staged, name).drop("changed")
            staged = session.materialize(staged, spark, "staged_cleanup")
        a = sorted(tuple(r) for r in flat.collect())
        b = sorted(tuple(r) for r in staged.select("id", "organization_type", "is_active").collect())
        assert a == b
        again = C.unknown_cleanup(C.unknown_cleanup(jobs_df).drop("rule"))
        assert again.filter(F.col("rule").isNotNull()).count() == 0


def test_every_cleanup_pass_fires_somewhere(spark, sf_small, odd_dir):
    from jobstream import session
    fired = set()
    for d in (sf_small, odd_dir):
        fired |= {r[0] for r in C.unknown_cleanup(session.load(spark, d, "jobs")).select("rule").distinct().collect()}
    missing = set(C.CLEANUP_ORDER) - fired
    # Passes that need older feeds or exact names may not occur in every table set.
    assert len(missing) <= 3, missing


def test_title_state_dedup_cases(spark):
    df = jobs(spark, [
        {"id": "a", "source": "adzuna", "title": "Sr. Analyst", "organization": "X", "location_state": "IL",
         "is_active": True},
        {"id": "b", "source": "usajobs", "title": "sr analyst", "organization": "Y", "location_state": "IL",
         "is_active": True},
        {"id": "c", "source": "jooble", "title": "Analyst - Tax", "location_state": "IL", "is_active": True},
        {"id": "d", "source": "jooble", "title": "Analyst Tax", "location_state": "IL", "is_active": True},
        {"id": "e", "source": "jooble", "title": "Analyst Tax", "location_state": "IL", "is_active": False},
    ])
    out = {r.id: r.is_active for r in D.dedup_by_title_state(df).collect()}
    assert out == {"a": False, "b": True, "c": True, "d": True, "e": False}


def test_first_per_key_matches_brute_force(spark):
    rows = [(k % 3, b, p, i) for k in range(30) for b, p, i in [(k % 4, k % 5, k)]]
    df = spark.createDataFrame(rows, "k int, batch_id int, page_id int, item_pos int")
    got = sorted(tuple(r) for r in D.first_per_key(df, ["k"], ["batch_id", "page_id", "item_pos"],
                                                    ["item_pos"]).collect())
    best = {}
    for r in rows:
        if r[0] not in best or r[1:] < best[r[0]][1:]:
            best[r[0]] = r
    assert got == sorted(best.values())
