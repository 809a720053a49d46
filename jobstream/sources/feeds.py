"""Feed readers: accepted items of landed pages mapped to the listings schema.

Each reader is one projection over the exploded items of its feed, built from
the column expressions in :mod:`jobstream.functions`.  Explicit JSON nulls and
missing keys are treated alike.  Besides the listings columns a reader keeps
``page_id``, ``batch_id`` and ``item_pos`` (arrival order) and ``_gate_text``,
the full text the public-sector gate reads before any truncation.

``profile`` selects the full feed rules (default) or the simpler ``basic``
profile: no fingerprints, shorter employer-type lists, a weekly salary basis,
and careerjet salaries and descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.functions import vocab
from jobstream.functions.parsing import (
    feed_timestamp, ingest_fingerprint, location_city, location_state, md5_text, salary_amounts, salary_basis,
    salary_max, salary_min, split_org, split_title, state_from_area,
)
from jobstream.functions.text import blank, first_chars, lower_text, strip_html
from jobstream.operators.classify import org_type_expr
from jobstream.sources.pages import feed_items, page_texts, split_pages

DESCRIPTION_CHARS = 2000
ALL_FEEDS = ["usajobs", "jooble", "adzuna", "google_jobs", "findwork", "careerjet", "jobicy", "idealist"]
FULL_PROFILE_FEEDS = ["usajobs", "jooble", "adzuna", "google_jobs", "findwork", "jobicy", "idealist"]
BASIC_PROFILE_FEEDS = ["usajobs", "jooble", "adzuna", "google_jobs", "careerjet"]

# Columns each reader reports, in order (beyond the bookkeeping columns).
READER_COLUMNS = {
    "usajobs": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type", "description",
                "location_city", "location_state", "location_country", "is_remote", "salary_min", "salary_max",
                "salary_basis", "pay_grade", "employment_type", "hiring_path", "application_url", "posted_date",
                "closing_date", "fingerprint"],
    "jooble": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type", "description",
               "location_city", "location_state", "is_remote", "salary_min", "salary_max", "salary_basis",
               "employment_type", "application_url", "posted_date", "fingerprint"],
    "adzuna": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type", "description",
               "location_city", "location_state", "is_remote", "salary_min", "salary_max", "salary_basis",
               "job_category", "employment_type", "schedule", "application_url", "posted_date", "fingerprint"],
    "google_jobs": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type",
                    "description", "location_city", "location_state", "is_remote", "salary_min", "salary_max",
                    "salary_basis", "employment_type", "fingerprint"],
    "findwork": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type", "description",
                 "location_city", "location_state", "location_country", "is_remote", "employment_type",
                 "application_url", "posted_date", "fingerprint"],
    "careerjet": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type",
                  "description", "location_city", "location_state", "is_remote", "employment_type",
                  "application_url", "posted_date", "fingerprint"],
    "jobicy": ["page_id", "item_pos", "source_id", "title", "organization_type", "description", "is_remote",
               "employment_type", "application_url", "posted_date", "categories", "fingerprint"],
    "idealist": ["page_id", "item_pos", "source_id", "title", "organization", "organization_type", "description",
                 "location_city", "location_state", "is_remote", "employment_type", "application_url",
                 "posted_date", "fingerprint"],
}


def _org_terms(profile: str) -> dict[str, list[str]]:
    return vocab.BASIC_ORG_TYPE_TERMS if profile == "basic" else vocab.ORG_TYPE_TERMS


def _has(text: Column, word: str) -> Column:
    return F.lower(blank(text)).contains(word)


def _flag(c: Column) -> Column:
    """A JSON boolean read as text: true only for 'true'."""
    return F.coalesce(F.lower(c) == "true", F.lit(False))


def _fingerprint(profile: str, title: Column, org: Column, state: Column) -> Column:
    if profile == "basic":
        return F.lit(None).cast("string")
    return ingest_fingerprint(title, org, state)


def _json_list(text: Column) -> Column:
    """A field that is a string or a JSON list of strings, as a list."""
    t = F.trim(text)
    return F.when(t.startswith("["), F.from_json(text, "array<string>")).when(text.isNotNull(), F.array(text))


def _common(source: str) -> list[Column]:
    return [F.lit(source).alias("source"), "page_id", "batch_id", "item_pos", "_reject", "_raw"]


def normalize_usajobs(items: DataFrame, profile: str = "full") -> DataFrame:
    m = F.col("item.MatchedObjectDescriptor")
    d = m["UserArea"]["Details"]
    loc = F.get(m["PositionLocation"], 0)
    rem = F.get(m["PositionRemuneration"], 0)
    title, org = blank(m["PositionTitle"]), blank(m["OrganizationName"])
    state = blank(loc["CountrySubDivisionCode"])
    sched = F.get(d["PositionSchedule"], 0)
    sched_name = F.lower(F.when(F.trim(sched).startswith("{"), blank(F.get_json_object(sched, "$.Name")))
                         .otherwise(sched))
    emp = (F.when(sched_name.contains("part"), "part_time").when(sched_name.contains("intern"), "internship")
           .otherwise("full_time"))
    tw = F.lower(d["TeleworkEligible"])
    items = items.withColumn("_hiring", _json_list(d["HiringPath"]))
    hiring = F.col("_hiring")
    low = d["LowGrade"]
    items = items.withColumn("_desc", strip_html(m["QualificationSummary"]))
    desc = F.col("_desc")
    apply = F.get(_json_list(m["ApplyURI"]), 0)

    def amount(c: Column) -> Column:
        v = c.try_cast("double")
        return F.when(v != 0, v)

    return items.select(
        *_common("usajobs"),
        blank(m["PositionID"]).alias("source_id"), title.alias("title"), org.alias("organization"),
        F.lit("federal").alias("organization_type"), desc.alias("description"), desc.alias("qualifications"),
        blank(loc["CityName"]).alias("location_city"), state.alias("location_state"),
        F.lit("US").alias("location_country"),
        F.coalesce(tw.isin("true", "yes", "1"), F.lit(False)).alias("is_remote"),
        amount(rem["MinimumRange"]).alias("salary_min"), amount(rem["MaximumRange"]).alias("salary_max"),
        F.coalesce(rem["Description"], F.lit("Per Year")).alias("salary_basis"),
        F.when(blank(low) != "", F.concat(F.lit("GS-"), low)).alias("pay_grade"),
        emp.alias("employment_type"), blank(d["PositionOfferingType"]).alias("schedule"),
        F.when(F.size(hiring) > 0, hiring).alias("hiring_path"),
        blank(apply).alias("application_url"),
        feed_timestamp(m["PublicationStartDate"]).alias("posted_date"),
        feed_timestamp(m["ApplicationCloseDate"]).alias("closing_date"),
        _fingerprint(profile, title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, org, desc).alias("_gate_text"),
    )


def normalize_jooble(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    items = items.withColumns({"_state": location_state(blank(it["location"])),
                               "_amounts": salary_amounts(it["salary"])})
    items = items.withColumn("_desc", strip_html(it["snippet"]))
    title, org, loc_raw, link = blank(it["title"]), blank(it["company"]), blank(it["location"]), blank(it["link"])
    desc = F.col("_desc")
    state, amounts = F.col("_state"), F.col("_amounts")
    sid = F.when(blank(it["id"]) != "", it["id"]).otherwise(F.md5(link))
    return items.select(
        *_common("jooble"),
        sid.alias("source_id"), title.alias("title"), org.alias("organization"),
        org_type_expr(lower_text(org, title, desc), _org_terms(profile)).alias("organization_type"),
        desc.alias("description"), location_city(loc_raw).alias("location_city"), state.alias("location_state"),
        F.lit("US").alias("location_country"),
        (_has(title, "remote") | _has(loc_raw, "remote")).alias("is_remote"),
        salary_min(it["salary"], amounts).alias("salary_min"), salary_max(it["salary"], amounts).alias("salary_max"),
        salary_basis(it["salary"], weekly=profile == "basic", amounts=amounts).alias("salary_basis"),
        F.coalesce(it["type"], F.lit("full_time")).alias("employment_type"),
        link.alias("application_url"), feed_timestamp(it["updated"]).alias("posted_date"),
        _fingerprint(profile, title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, org, desc).alias("_gate_text"),
    )


def normalize_adzuna(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    raw_title = blank(it["title"])
    org = blank(it["company"]["display_name"])
    display = blank(it["location"]["display_name"])
    items = items.withColumns({"_desc": strip_html(it["description"]),
                               "_state": state_from_area(location_state(display), it["location"]["area"])})
    desc, state = F.col("_desc"), F.col("_state")
    ct = it["contract_time"]
    emp = (F.when(ct == "part_time", "part_time").when(_has(raw_title, "intern"), "internship")
           .otherwise("full_time"))
    return items.select(
        *_common("adzuna"),
        blank(it["id"]).alias("source_id"), strip_html(raw_title).alias("title"), org.alias("organization"),
        org_type_expr(lower_text(org, raw_title, desc), _org_terms(profile)).alias("organization_type"),
        desc.alias("description"), location_city(display).alias("location_city"), state.alias("location_state"),
        F.lit("US").alias("location_country"),
        (_has(raw_title, "remote") | _has(display, "remote")).alias("is_remote"),
        it["salary_min"].try_cast("double").alias("salary_min"),
        it["salary_max"].try_cast("double").alias("salary_max"),
        F.lit("annual").alias("salary_basis"), blank(it["category"]["label"]).alias("job_category"),
        emp.alias("employment_type"), F.when(it["contract_type"] != "", it["contract_type"]).alias("schedule"),
        blank(it["redirect_url"]).alias("application_url"), feed_timestamp(it["created"]).alias("posted_date"),
        _fingerprint(profile, raw_title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(strip_html(raw_title), org, desc).alias("_gate_text"),
    )


def normalize_google_jobs(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    ext = it["detected_extensions"]
    title, org, loc_raw = blank(it["title"]), blank(it["company_name"]), blank(it["location"])
    desc = blank(it["description"])
    items = items.withColumn("_state", location_state(loc_raw))
    state = F.col("_state")
    smin = ext["salary_min"].try_cast("double")
    emp = (F.when(_has(ext["schedule_type"], "part"), "part_time").when(_has(title, "intern"), "internship")
           .otherwise("full_time"))
    return items.select(
        *_common("google_jobs"),
        md5_text(title, org, loc_raw).alias("source_id"), title.alias("title"), org.alias("organization"),
        org_type_expr(lower_text(org, title, desc), _org_terms(profile)).alias("organization_type"),
        first_chars(desc, DESCRIPTION_CHARS).alias("description"),
        location_city(loc_raw).alias("location_city"), state.alias("location_state"),
        F.lit("US").alias("location_country"), _flag(ext["work_from_home"]).alias("is_remote"),
        smin.alias("salary_min"), ext["salary_max"].try_cast("double").alias("salary_max"),
        F.when(smin.isNotNull() & (smin != 0), F.lit("annual")).alias("salary_basis"),
        emp.alias("employment_type"),
        F.lit(None).cast("string").alias("application_url"), F.lit(None).cast("timestamp").alias("posted_date"),
        _fingerprint(profile, title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, org, desc).alias("_gate_text"),
    )


def normalize_findwork(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    title, org, loc_raw = blank(it["role"]), blank(it["company_name"]), blank(it["location"])
    items = items.withColumns({"_state": location_state(loc_raw), "_full_desc": strip_html(it["text"])})
    full_desc, state = F.col("_full_desc"), F.col("_state")
    emp = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(it["employment_type"], F.lit("full_time"))),
                                            "-", "_"), " ", "_")
    return items.select(
        *_common("findwork"),
        F.concat(F.lit("findwork_"), blank(it["id"])).alias("source_id"), title.alias("title"),
        org.alias("organization"),
        org_type_expr(lower_text(org, title, full_desc), _org_terms(profile)).alias("organization_type"),
        first_chars(full_desc, DESCRIPTION_CHARS).alias("description"),
        location_city(loc_raw).alias("location_city"), state.alias("location_state"),
        F.coalesce(it["country_iso"], F.lit("US")).alias("location_country"),
        _flag(it["remote"]).alias("is_remote"), emp.alias("employment_type"),
        blank(it["url"]).alias("application_url"), feed_timestamp(it["date_posted"]).alias("posted_date"),
        _fingerprint(profile, title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, org, full_desc).alias("_gate_text"),
    )


def normalize_careerjet(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    title, org, loc_raw, url = blank(it["title"]), blank(it["company"]), blank(it["locations"]), blank(it["url"])
    items = items.withColumns({"_state": location_state(loc_raw), "_amounts": salary_amounts(it["salary"]),
                               "_desc": strip_html(it["description"])})
    desc, state, amounts = F.col("_desc"), F.col("_state"), F.col("_amounts")
    if profile == "basic":
        org_type = org_type_expr(lower_text(org, title, desc), _org_terms(profile))
        remote = _has(title, "remote") | _has(loc_raw, "remote")
        sal = [salary_min(it["salary"], amounts), salary_max(it["salary"], amounts),
               salary_basis(it["salary"], weekly=True, amounts=amounts)]
    else:
        org_type = org_type_expr(lower_text(org, title), _org_terms(profile))
        remote = _has(title, "remote")
        sal = [F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(None).cast("string")]
    return items.select(
        *_common("careerjet"),
        F.md5(url).alias("source_id"), title.alias("title"), org.alias("organization"),
        org_type.alias("organization_type"), desc.alias("description"),
        location_city(loc_raw).alias("location_city"), state.alias("location_state"),
        F.lit("US").alias("location_country"), remote.alias("is_remote"),
        sal[0].alias("salary_min"), sal[1].alias("salary_max"), sal[2].alias("salary_basis"),
        F.lit("full_time").alias("employment_type"), url.alias("application_url"),
        feed_timestamp(it["date"]).alias("posted_date"),
        _fingerprint(profile, title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, org, desc).alias("_gate_text"),
    )


def _rss_categories(it: Column) -> Column:
    return F.filter(F.coalesce(it["category"], F.array().cast("array<string>")),
                    lambda c: c.isNotNull() & (c != ""))


def normalize_jobicy(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    title, link = blank(it["title"]), blank(it["link"])
    items = items.withColumn("_full_desc", strip_html(it["description"]))
    full_desc = F.col("_full_desc")
    cats = _rss_categories(it)
    fp = F.md5(F.concat(F.lower(F.trim(title)), F.lit("||")))
    return items.select(
        *_common("jobicy"),
        F.concat(F.lit("jobicy_"), F.md5(link)).alias("source_id"), title.alias("title"),
        F.lit("").alias("organization"),
        org_type_expr(lower_text(title, full_desc), _org_terms(profile)).alias("organization_type"),
        first_chars(full_desc, DESCRIPTION_CHARS).alias("description"),
        F.lit("").alias("location_city"), F.lit("").alias("location_state"), F.lit("US").alias("location_country"),
        F.lit(True).alias("is_remote"), F.lit("full_time").alias("employment_type"),
        link.alias("application_url"), feed_timestamp(it["pubDate"]).alias("posted_date"),
        cats.alias("categories"),
        (F.lit(None).cast("string") if profile == "basic" else fp).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, F.lit(""), full_desc).alias("_gate_text"),
    )


def normalize_idealist(items: DataFrame, profile: str = "full") -> DataFrame:
    it = F.col("item")
    raw_title, link = blank(it["title"]), blank(it["link"])
    title, org = split_title(raw_title), split_org(raw_title)
    loc = it["location"]
    has_loc = loc.isNotNull() & (loc != "")
    items = items.withColumns({"_full_desc": strip_html(it["description"]),
                               "_state": F.when(has_loc, location_state(loc)).otherwise(F.lit(""))})
    full_desc, state = F.col("_full_desc"), F.col("_state")
    return items.select(
        *_common("idealist"),
        F.concat(F.lit("idealist_"), F.md5(link)).alias("source_id"), title.alias("title"),
        org.alias("organization"),
        org_type_expr(lower_text(org, title, full_desc), _org_terms(profile)).alias("organization_type"),
        first_chars(full_desc, DESCRIPTION_CHARS).alias("description"),
        F.when(has_loc, location_city(loc)).otherwise(F.lit("")).alias("location_city"),
        state.alias("location_state"), F.lit("US").alias("location_country"),
        (_has(full_desc, "remote") | _has(title, "remote")).alias("is_remote"),
        F.when(_has(title, "intern"), "internship").otherwise("full_time").alias("employment_type"),
        link.alias("application_url"), feed_timestamp(it["pubDate"]).alias("posted_date"),
        _fingerprint(profile, title, org, state).alias("fingerprint"),
        F.col("_raw").alias("raw_data"),
        lower_text(title, org, full_desc).alias("_gate_text"),
    )


NORMALIZERS = {
    "usajobs": normalize_usajobs, "jooble": normalize_jooble, "adzuna": normalize_adzuna,
    "google_jobs": normalize_google_jobs, "findwork": normalize_findwork, "careerjet": normalize_careerjet,
    "jobicy": normalize_jobicy, "idealist": normalize_idealist,
}


REJECT_COLUMNS = ["_reject", "_raw"]


def feed_records(texts: DataFrame, feed: str, profile: str = "full") -> DataFrame:
    """Normalized postings of one feed together with its rejected pages and items, from item texts."""
    return NORMALIZERS[feed](feed_items(texts, feed), profile)


def read_feed(pages: DataFrame, feed: str, profile: str = "full") -> DataFrame:
    """Normalized postings of one feed: one row per accepted item, with bookkeeping columns."""
    records = feed_records(page_texts(pages, [feed]), feed, profile)
    return records.filter(F.col("_reject").isNull()).drop(*REJECT_COLUMNS)


def read_feed_report(pages: DataFrame, feed: str) -> DataFrame:
    """The reader's published columns only."""
    return read_feed(pages, feed).select(*READER_COLUMNS[feed])


def union_feeds(pages: DataFrame, feeds: list[str] | None = None, profile: str = "full",
                with_rejects: bool = False) -> DataFrame:
    """All normalized postings of the feeds in one frame; a column a feed lacks is NULL.

    With ``with_rejects`` the frame also holds the rejected pages and items
    (``_reject`` set, the posting columns meaningless), so one parse of every
    body serves both the postings and the quarantine table.  The pages are scanned once.
    """
    feeds = feeds or (BASIC_PROFILE_FEEDS if profile == "basic" else FULL_PROFILE_FEEDS)
    texts = split_pages(pages, feeds)
    out = None
    for feed in feeds:
        df = feed_records(texts, feed, profile)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if with_rejects:
        return out
    return out.filter(F.col("_reject").isNull()).drop(*REJECT_COLUMNS)
