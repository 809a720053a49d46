"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result as a DataFrame.  Jobs that produce a table
(a snapshot, a quarantine table, run-log rows) write it to a fresh folder
under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobstream import session
from jobstream.functions.parsing import (
    feed_timestamp, ingest_fingerprint, location_city, location_state, salary_basis, salary_max, salary_min, split_org, split_title,
    state_from_area,
)
from jobstream.functions.text import blank, is_true, strip_html as strip_html_expr
from jobstream.operators import board as B
from jobstream.operators import classify as K
from jobstream.operators import curate as C
from jobstream.operators import dedup as D
from jobstream.operators import digest as G
from jobstream.operators import history as H
from jobstream.operators import ingest as I
from jobstream.operators import render as RD
from jobstream.operators import reports as R
from jobstream.operators.merge import append_sync_log
from jobstream.operators.merge import upsert_jobs as merge_jobs
from jobstream.operators.merge import upsert_network_picks as merge_picks
from jobstream.plans import sync as SY
from jobstream.plans.runs import RunHistory
from jobstream.schemas import conform_schema as conform
from jobstream.sources import feeds as FE
from jobstream.sources.archive import archive_raw_records, feed_schema_drift
from jobstream.sources.pages import accepted_items, quarantine_feed_records as quarantine, split_pages
from jobstream.streaming.incremental import incremental_sync

AS_OF = SY.DEFAULT_AS_OF


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return session.load(spark, data_dir, name)


def _jobs(spark, data_dir):
    return session.spread(_t(spark, data_dir, "jobs"))


def _pages(spark, data_dir):
    return _t(spark, data_dir, "feed_pages")


# ---------------------------------------------------------------- pipelines


def run_daily_sync(spark, data_dir, as_of=AS_OF, batches=None, profile="full", run_id=None):
    """Full daily sync over the landed pages: ingest, merge into the listings, curate; returns the new snapshot.

    The run is recorded in a history under the checkpoint folder, which keeps the run log of all runs.
    """
    history = RunHistory(spark, f"{session.checkpoint_root(spark)}/daily_sync_history/{profile}")
    res = SY.daily_sync(spark, _pages(spark, data_dir), _jobs(spark, data_dir), as_of, batches, profile,
                        history=history, run_id=run_id)
    return res.table.select(
        "id", "source", "source_id", "title", "organization", "organization_type", "location_city",
        "location_state", "location_country", "is_remote", "salary_min", "salary_max", "employment_type",
        "closing_date", "fingerprint", "sector", "is_entry_level", "experience_level", "is_active")


def run_daily_sync_basic(spark, data_dir, as_of=AS_OF):
    """Daily sync with the simpler profile (five feeds, no gate, blocklist, fingerprints or enrichment)."""
    return run_daily_sync(spark, data_dir, as_of, profile="basic")


def run_post_sync_curation(spark, data_dir, as_of=AS_OF):
    """Curated snapshot; the pass change counts are written beside it."""
    folder = session.run_folder(spark, "post_sync_curation")
    SY.post_sync_curation(_jobs(spark, data_dir), as_of).write.parquet(f"{folder}/curated")
    snap = spark.read.parquet(f"{folder}/curated")
    SY.change_counts(snap).write.parquet(f"{folder}/change_counts")
    return snap.select("id", "employment_type", "location_state", "organization_type", "sector",
                       "is_entry_level", "experience_level", "is_active")


def run_change_counts(spark, data_dir, as_of=AS_OF):
    """Rows each post-merge pass changed, with the sector and entry-level totals."""
    return SY.change_counts(SY.post_sync_curation(_jobs(spark, data_dir), as_of))


def run_unknown_cleanup(spark, data_dir):
    """Cleaned snapshot; the organization-type census after the cleanup is written beside it."""
    folder = session.run_folder(spark, "unknown_cleanup")
    C.unknown_cleanup(_jobs(spark, data_dir)).write.parquet(f"{folder}/cleaned")
    cleaned = spark.read.parquet(f"{folder}/cleaned")
    C.org_type_census(cleaned).write.parquet(f"{folder}/census")
    return cleaned.select("id", "organization_type", "is_active", "rule")


def run_cleanup_pass_census(spark, data_dir):
    """Organization-type census of the listings before and after each curation script."""
    return C.cleanup_pass_census(_jobs(spark, data_dir))


# -------------------------------------------------------------- feed readers


def _reader(feed):
    def run(spark, data_dir):
        return FE.read_feed_report(_pages(spark, data_dir), feed)
    run.__name__ = f"run_read_{feed}_feed"
    run.__doc__ = f"Normalized postings of the {feed} feed, one row per accepted item."
    return run


run_read_usajobs_feed = _reader("usajobs")
run_read_jooble_feed = _reader("jooble")
run_read_adzuna_feed = _reader("adzuna")
run_read_google_jobs_feed = _reader("google_jobs")
run_read_findwork_feed = _reader("findwork")
run_read_careerjet_feed = _reader("careerjet")
run_read_jobicy_feed = _reader("jobicy")
run_read_idealist_feed = _reader("idealist")


def run_quarantine_feed_records(spark, data_dir):
    """Rejected pages and items with a reason, written as a quarantine table with their raw text."""
    rejects = session.materialize(quarantine(_pages(spark, data_dir)), spark, "quarantine")
    return rejects.select("page_id", "item_pos", "feed", "reason")


def run_quarantine_report(spark, data_dir):
    """Rejected pages and items counted by feed, batch and reason."""
    rejects = quarantine(_pages(spark, data_dir))
    return (rejects.groupBy("feed", "batch_id", "reason")
            .agg(F.count(F.lit(1)).alias("rejected"), F.count_distinct("page_id").alias("pages")))


def _union(spark, data_dir):
    return FE.union_feeds(_pages(spark, data_dir))


def run_union_feeds(spark, data_dir):
    """Normalized postings of all full-profile feeds in one frame."""
    return _union(spark, data_dir).select("source", "page_id", "item_pos", "source_id", "title", "closing_date",
                                          "categories")


def run_filter_valid_postings(spark, data_dir):
    """Postings that have an identity (and a link or US country where the feed needs one)."""
    return I.filter_valid_postings(_union(spark, data_dir)).select(
        "source", "page_id", "item_pos", "source_id", "location_country")


def _staged_postings(spark, data_dir):
    postings = I.filter_valid_postings(_union(spark, data_dir))
    return session.materialize(postings, spark, "postings")


def run_public_sector_gate(spark, data_dir):
    """Postings left after the public-sector term gate on the aggregator feeds."""
    return I.public_sector_gate(I.filter_valid_postings(_union(spark, data_dir))).select(
        "source", "page_id", "item_pos", "source_id")


def run_dedup_within_feed(spark, data_dir):
    """First-arriving posting per feed-specific identity."""
    return I.dedup_within_feed(I.public_sector_gate(_staged_postings(spark, data_dir))).select(
        "source", "page_id", "item_pos", "source_id")


def run_drop_blocklisted_orgs(spark, data_dir):
    """Postings that pass the blocklist; blocked counts per source are written beside them."""
    fetched = session.materialize(I.dedup_within_feed(I.public_sector_gate(_staged_postings(spark, data_dir))),
                                  spark, "blocklist_input")
    I.blocked_counts(fetched).write.parquet(session.run_folder(spark, "blocked_counts"))
    return I.drop_blocklisted_orgs(fetched).select("source", "page_id", "item_pos", "source_id", "organization")


def run_blocked_postings_report(spark, data_dir):
    """Postings the employer blocklist dropped, per feed and batch, with the names matched."""
    fetched = I.dedup_within_feed(I.public_sector_gate(_staged_postings(spark, data_dir)))
    return I.blocked_postings_report(fetched)


def _batch(spark, data_dir):
    fetched = I.dedup_within_feed(I.public_sector_gate(_staged_postings(spark, data_dir)))
    return I.dedup_batch_keys(I.drop_blocklisted_orgs(fetched))


def run_dedup_batch_keys(spark, data_dir):
    """First surviving posting per (source, source_id) of the batch."""
    return _batch(spark, data_dir).select("source", "source_id", "page_id", "item_pos")


def run_enrich_jobs(spark, data_dir):
    """Sector and entry-level flag set on the batch before it is merged."""
    return K.enrich_jobs(_batch(spark, data_dir)).select("source", "source_id", "sector", "is_entry_level")


def run_upsert_jobs(spark, data_dir, as_of=AS_OF):
    """The listings merged with the enriched batch on (source, source_id)."""
    batch = K.enrich_jobs(_batch(spark, data_dir))
    merged = session.materialize(merge_jobs(_jobs(spark, data_dir), batch, as_of), spark, "upsert_jobs")
    return merged.select("id", "source", "source_id", "title", "organization", "organization_type", "description",
                         "location_state", "salary_max", "sector", "is_entry_level", "is_active", "created_at",
                         "updated_at")


def run_sync_lifecycle_report(spark, data_dir, as_of=AS_OF):
    """Per source, what a sync over all landed batches did: new, updated, revived, expired, deduplicated."""
    folder = session.run_folder(spark, "sync_lifecycle")
    merged, _, _, _ = SY.sync_once(_jobs(spark, data_dir), _pages(spark, data_dir), as_of, stage_dir=folder)
    curated = SY.post_sync_curation(merged.drop(*[c for c in merged.columns if c.startswith("merge_")]), as_of)
    curated.write.parquet(f"{folder}/curated")
    return SY.sync_lifecycle(merged, spark.read.parquet(f"{folder}/curated"))


def run_write_sync_log(spark, data_dir, as_of=AS_OF):
    """Run rows of a sync over all landed batches, appended to a copy of the run log.

    The copy lives in the run folder because the input folder is only read.
    """
    folder = session.run_folder(spark, "sync_log")
    pages = _pages(spark, data_dir)
    _, log, _, _ = SY.sync_once(_jobs(spark, data_dir), pages, as_of, stage_dir=folder)
    log.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    table = f"{folder}/sync_log_table"
    append_sync_log(_t(spark, data_dir, "sync_log"), table)
    append_sync_log(rows, table)
    return rows


def run_upsert_network_picks(spark, data_dir, as_of=AS_OF):
    """New picks snapshot; rejected submissions and their reasons are written beside it."""
    folder = session.run_folder(spark, "network_picks")
    table, rejected = merge_picks(_t(spark, data_dir, "network_picks"), _t(spark, data_dir, "pick_submissions"),
                                  as_of)
    rejected.write.parquet(f"{folder}/rejected_submissions")
    table.write.parquet(f"{folder}/picks")
    table = spark.read.parquet(f"{folder}/picks")
    return table.select("id", "title", "agency_org", "url", "closing_date", "digest_week", "included",
                        "include_in_digest", "updated_at")


def run_conform_schema(spark, data_dir):
    """A listings projection brought back to the full listings schema."""
    jobs = _jobs(spark, data_dir).drop("fingerprint", "sector", "is_entry_level")
    return conform(jobs).select("id", "fingerprint", "sector", "is_entry_level")


# ------------------------------------------------------- item-level parsers

RAW_LOCATION = {
    "jooble": lambda it: it["location"], "google_jobs": lambda it: it["location"],
    "findwork": lambda it: it["location"], "careerjet": lambda it: it["locations"],
    "adzuna": lambda it: it["location"]["display_name"],
}
RAW_DATE = {
    "usajobs": lambda it: it["MatchedObjectDescriptor"]["PublicationStartDate"],
    "jooble": lambda it: it["updated"], "adzuna": lambda it: it["created"],
    "google_jobs": lambda it: F.lit(None).cast("string"), "findwork": lambda it: it["date_posted"],
    "jobicy": lambda it: it["pubDate"], "idealist": lambda it: it["pubDate"],
}


def run_parse_locations(spark, data_dir):
    """City and state code parsed from the free-text location of each item that its reader accepts."""
    texts = split_pages(_pages(spark, data_dir), list(RAW_LOCATION))
    out = None
    for feed, raw_fn in RAW_LOCATION.items():
        raw = blank(raw_fn(F.col("item")))
        state = location_state(raw)
        if feed == "adzuna":
            state = state_from_area(state, F.col("item.location.area"))
        df = accepted_items(texts, feed).where("_reject IS NULL").select(
            "page_id", "item_pos", raw.alias("raw"), location_city(raw).alias("location_city"), state.alias("location_state"))
        out = df if out is None else out.unionByName(df)
    return out


def run_state_from_area(spark, data_dir):
    """State of adzuna items recovered from their area list when the display name has none."""
    raw = blank(F.col("item.location.display_name"))
    return accepted_items(split_pages(_pages(spark, data_dir), ["adzuna"]), "adzuna").select(
        "page_id", "item_pos", state_from_area(location_state(raw), F.col("item.location.area")).alias("location_state"))


def run_parse_salaries(spark, data_dir):
    """Salary range and basis parsed from each jooble item's salary text."""
    raw = blank(F.col("item.salary"))
    return accepted_items(split_pages(_pages(spark, data_dir), ["jooble"]), "jooble").select(
        "page_id", "item_pos", raw.alias("raw"), salary_min(raw).alias("salary_min"),
        salary_max(raw).alias("salary_max"), salary_basis(raw).alias("salary_basis"))


def run_parse_feed_timestamps(spark, data_dir):
    """Posting dates of every item that its reader accepts, parsed from ISO or RFC 822 text into UTC."""
    texts = split_pages(_pages(spark, data_dir), list(RAW_DATE))
    out = None
    for feed, raw_fn in RAW_DATE.items():
        raw = raw_fn(F.col("item"))
        df = accepted_items(texts, feed).where("_reject IS NULL").select(
            F.lit(feed).alias("source"), "page_id", "item_pos", raw.alias("raw"), feed_timestamp(raw).alias("posted_date"))
        out = df if out is None else out.unionByName(df)
    return out


def run_split_title_org(spark, data_dir):
    """Role and organization split from civic-board titles."""
    raw = blank(F.col("item.title"))
    return accepted_items(split_pages(_pages(spark, data_dir), ["idealist"]), "idealist").select(
        "page_id", "item_pos", split_title(raw).alias("title"), split_org(raw).alias("organization"))


def run_derive_employment_type(spark, data_dir):
    """Employment type each feed's reader derives per item."""
    return _union(spark, data_dir).select("source", "page_id", "item_pos", "employment_type")


def run_derive_remote_flag(spark, data_dir):
    """Remote flag each feed's reader derives per item."""
    return _union(spark, data_dir).select("source", "page_id", "item_pos", "is_remote")


# ------------------------------------------------------------ column jobs


def run_strip_html(spark, data_dir):
    """Stored descriptions with markup tags removed and entities kept."""
    return _jobs(spark, data_dir).select("id", strip_html_expr("description").alias("description_clean"))


def run_fingerprint_jobs(spark, data_dir):
    """Ingest fingerprint of every listing from title, organization and state."""
    return _jobs(spark, data_dir).select(
        "id", ingest_fingerprint("title", "organization", "location_state").alias("fp"))


def run_backfill_fingerprints(spark, data_dir):
    """Filled snapshot; fingerprint coverage after the fill is written beside it."""
    folder = session.run_folder(spark, "backfill_fingerprints")
    D.backfill_fingerprints(_jobs(spark, data_dir)).write.parquet(f"{folder}/filled")
    filled = spark.read.parquet(f"{folder}/filled")
    R.fingerprint_coverage(filled).write.parquet(f"{folder}/coverage")
    return filled.select("id", "fingerprint")


def run_title_state_key(spark, data_dir):
    """Cross-source dedup key of every listing from its reduced title and state."""
    return D.title_state_key(_jobs(spark, data_dir))


def run_normalize_state_names(spark, data_dir):
    """Stored states as two-letter codes where they name a state."""
    return K.normalize_state_names(_jobs(spark, data_dir)).select("id", "location_state")


def run_normalize_employment_types(spark, data_dir):
    """Stored employment types folded into the standard values."""
    return K.normalize_employment_types(_jobs(spark, data_dir)).select("id", "employment_type")


def run_infer_org_type(spark, data_dir):
    """Employer type of every listing by the ingest term lists."""
    return K.infer_org_type(_jobs(spark, data_dir))


def run_infer_sector(spark, data_dir):
    """Sector of every listing by the ingest title keywords."""
    return K.infer_sector(_jobs(spark, data_dir))


def run_infer_entry_level(spark, data_dir):
    """Ingest entry-level decision (true, false or unclear) of every listing."""
    return K.infer_entry_level(_jobs(spark, data_dir))


def _counted(spark, df, name, counted, *columns):
    """The result of a table pass, written once; the rows it counts are taken in the same pass and written beside it."""
    seen, folder = Observation(), session.run_folder(spark, name)
    df.observe(seen, F.count_if(counted).alias("rows")).select(*columns).write.parquet(f"{folder}/table")
    count = spark.createDataFrame([(name, seen.get["rows"])], "pass string, value bigint")
    count.write.parquet(f"{folder}/count")
    return spark.read.parquet(f"{folder}/table")


def run_classify_job_sectors(spark, data_dir):
    """Missing sectors of active listings filled by the table-side rules; counts the active ones with a sector."""
    filled = K.classify_job_sectors(_jobs(spark, data_dir))
    return _counted(spark, filled, "classify_job_sectors", is_true("is_active") & F.col("sector").isNotNull(),
                    "id", "sector")


def run_classify_entry_levels(spark, data_dir):
    """Missing entry-level flags of active listings filled, unclear ones as entry level; counts the active entry-level ones."""
    filled = K.classify_entry_levels(_jobs(spark, data_dir))
    return _counted(spark, filled, "classify_entry_levels", is_true("is_active") & is_true("is_entry_level"),
                    "id", "is_entry_level")


def run_classify_experience_levels(spark, data_dir):
    """Experience level of every listing from the ingest entry-level rule."""
    return K.classify_experience_levels(_jobs(spark, data_dir)).select("id", "experience_level")


def run_reclassify_org_types(spark, data_dir):
    """Active unknown employers reclassified by name, description and local-name rescue."""
    return C.reclassify_org_types(_jobs(spark, data_dir)).select("id", "organization_type")


def run_attach_source_priority(spark, data_dir):
    """Cross-source priority of each listing's source."""
    return K.attach_source_priority(_jobs(spark, data_dir)).select("id", "source", "priority")


# ----------------------------------------------------------- single passes


def _pass(name, column):
    def run(spark, data_dir):
        return C.apply_pass(_jobs(spark, data_dir), name).select("id", column, "changed")
    run.__name__ = f"run_{name}"
    run.__doc__ = f"The {name.replace('_', ' ')} pass applied alone to the listings table."
    return run


run_reclassify_by_org_name = _pass("reclassify_by_org_name", "organization_type")
run_reclassify_by_description = _pass("reclassify_by_description", "organization_type")
run_rescue_local_orgs = _pass("rescue_local_orgs", "organization_type")
run_deactivate_private_brands = _pass("deactivate_private_brands", "is_active")
run_deactivate_unlocated = _pass("deactivate_unlocated", "is_active")
run_deactivate_no_signal = _pass("deactivate_no_signal", "is_active")
run_deactivate_named_orgs = _pass("deactivate_named_orgs", "is_active")
run_deactivate_private_patterns = _pass("deactivate_private_patterns", "is_active")
run_deactivate_minor_feeds = _pass("deactivate_minor_feeds", "is_active")
run_deactivate_aggregator_residue = _pass("deactivate_aggregator_residue", "is_active")
run_deactivate_remaining_feeds = _pass("deactivate_remaining_feeds", "is_active")


def run_cleanup_non_us_jobs(spark, data_dir):
    """Active listings outside the US soft-deleted, and counted."""
    return _counted(spark, C.cleanup_non_us_jobs(_jobs(spark, data_dir)), "cleanup_non_us_jobs", F.col("changed"),
                    "id", "is_active", "changed")


def run_deactivate_missing_country(spark, data_dir):
    """Active listings with an empty state and no country soft-deleted."""
    return C.deactivate_missing_country(_jobs(spark, data_dir)).select("id", "is_active", "changed")


def run_expire_jobs(spark, data_dir, as_of=AS_OF):
    """Active listings past their closing date soft-deleted."""
    return C.expire_jobs(_jobs(spark, data_dir), as_of).select("id", "is_active", "changed")


def run_dedup_by_fingerprint(spark, data_dir):
    """Active duplicates sharing a fingerprint soft-deleted, best source kept."""
    return D.dedup_by_fingerprint(_jobs(spark, data_dir)).select("id", "is_active", "changed")


def run_dedup_by_title_state(spark, data_dir):
    """Active duplicates sharing a title-and-state key soft-deleted, best source kept; counts the deleted ones."""
    return _counted(spark, D.dedup_by_title_state(_jobs(spark, data_dir)), "dedup_by_title_state", F.col("changed"),
                    "id", "is_active", "changed")


def run_duplicate_cluster_report(spark, data_dir):
    """Title-and-state duplicate groups with their size, sources and kept listing."""
    return D.duplicate_cluster_report(_jobs(spark, data_dir))


# ------------------------------------------------------------------ reports


def run_org_type_census(spark, data_dir):
    """Active listings per organization type, with totals."""
    return C.org_type_census(_jobs(spark, data_dir))


def run_fingerprint_coverage(spark, data_dir):
    """Listings with and without a fingerprint."""
    return R.fingerprint_coverage(_jobs(spark, data_dir))


def run_jobs_by_country(spark, data_dir):
    """The twenty commonest countries of active listings."""
    return R.jobs_by_country(_jobs(spark, data_dir))


def run_jobs_by_source(spark, data_dir):
    """Active listings per source."""
    return R.jobs_by_source(_jobs(spark, data_dir))


def run_unknowns_by_source(spark, data_dir):
    """Active unknown-type listings per source."""
    return R.unknowns_by_source(_jobs(spark, data_dir))


def run_unknown_share_by_source(spark, data_dir):
    """Active unknown-type listings per source with their percentage."""
    return R.unknown_share_by_source(_jobs(spark, data_dir))


def run_top_unknown_orgs(spark, data_dir):
    """The forty commonest organizations among active unknown-type listings."""
    return R.top_unknown_orgs(_jobs(spark, data_dir))


def run_top_unknown_orgs_by_source(spark, data_dir):
    """Organization counts of active unknown jooble and adzuna listings, first sixty."""
    return R.top_unknown_orgs_by_source(_jobs(spark, data_dir))


def run_sample_unknowns(spark, data_dir, source="jooble"):
    """Twenty active unknown-type listings of one source with a description snippet."""
    return R.sample_unknowns(_jobs(spark, data_dir), source)


def run_job_stats(spark, data_dir, as_of=AS_OF):
    """Listings statistics and the last feed run, as (metric, key, value) rows."""
    return R.job_stats(_jobs(spark, data_dir), _t(spark, data_dir, "sync_log"), as_of)


def run_source_freshness(spark, data_dir, as_of=AS_OF):
    """Per source: active listings, recent postings, newest posting and closing-date coverage."""
    return R.source_freshness(_jobs(spark, data_dir), as_of)


def run_subscriber_stats(spark, data_dir):
    """Active subscribers and their chosen levels, areas and schools."""
    return R.subscriber_stats(_t(spark, data_dir, "subscribers"))


def run_feed_run_history(spark, data_dir):
    """Per feed: runs, failures, fetched volume and the latest completed run."""
    return R.feed_run_history(_t(spark, data_dir, "sync_log"))


# ------------------------------------------------------------------- digest


def run_segment_top_jobs(spark, data_dir, as_of=AS_OF, level=None, area=None, state=None, k=10):
    """Top open listings of one digest segment, latest closing first."""
    return G.segment_top_jobs(_jobs(spark, data_dir), as_of, level, area, state, k)


def run_fellowship_radar(spark, data_dir, as_of=AS_OF):
    """The four soonest-closing open fellowships and internships."""
    return G.fellowship_radar(_jobs(spark, data_dir), as_of).select(
        "rank", "job_id", "title", "organization", "closing_date", "application_url")


def run_latest_network_picks(spark, data_dir):
    """The five newest network picks flagged for the digest."""
    return G.latest_network_picks(_t(spark, data_dir, "network_picks")).select(
        "rank", "pick_id", "title", "agency_org", "created_at")


def run_network_picks_for_week(spark, data_dir, as_of=AS_OF):
    """Network picks filed for the week of as_of, oldest first."""
    return G.network_picks_for_week(_t(spark, data_dir, "network_picks"), as_of)


def run_state_local_quota(spark, data_dir, as_of=AS_OF):
    """Top five state and top five local listings of the state-and-local segment."""
    return G.state_local_quota(_jobs(spark, data_dir), as_of).select("rank", "job_id", "organization_type")


def run_exclude_radar_jobs(spark, data_dir, as_of=AS_OF):
    """Top listings minus those sharing a link with a radar item, ranks kept."""
    jobs = _jobs(spark, data_dir)
    top = G.segment_top_jobs(jobs, as_of, k=10)
    return G.exclude_radar_jobs(top, G.fellowship_radar(jobs, as_of)).select("rank", "job_id", "application_url")


def run_digest_selections(spark, data_dir, as_of=AS_OF):
    """Items of this week's digest per segment and section."""
    return G.digest_selections(_jobs(spark, data_dir), _t(spark, data_dir, "network_picks"), as_of)


def run_format_job_cards(spark, data_dir):
    """Listings formatted as digest cards."""
    return G.format_job_cards(_jobs(spark, data_dir))


def run_format_pick_cards(spark, data_dir):
    """Network picks formatted as digest cards."""
    return G.format_pick_cards(_t(spark, data_dir, "network_picks"))


def run_weekly_digest_text(spark, data_dir, as_of=AS_OF):
    """Plain-text digest body per segment."""
    return RD.render_digest(_jobs(spark, data_dir), _t(spark, data_dir, "network_picks"), as_of, html=False)


def run_weekly_digest_html(spark, data_dir, as_of=AS_OF):
    """HTML digest body per segment, values escaped."""
    return RD.render_digest(_jobs(spark, data_dir), _t(spark, data_dir, "network_picks"), as_of, html=True)


def run_fill_digest_template(spark, data_dir, as_of=AS_OF):
    """The weekly mail template filled with this week's items and counts."""
    return RD.fill_digest_template(_jobs(spark, data_dir), _t(spark, data_dir, "network_picks"),
                                   _t(spark, data_dir, "subscribers"), as_of)


def run_subscriber_digests(spark, data_dir, as_of=AS_OF, k=10):
    """Top listings per active subscriber from their preferences."""
    return RD.subscriber_digests(_t(spark, data_dir, "subscribers"), _jobs(spark, data_dir), as_of, k)


def run_subscriber_digest_text(spark, data_dir, as_of=AS_OF, k=10):
    """Plain-text digest per active subscriber: their top listings plus shared picks and radar."""
    return RD.subscriber_digest_text(_t(spark, data_dir, "subscribers"), _jobs(spark, data_dir),
                                     _t(spark, data_dir, "network_picks"), as_of, k)


# -------------------------------------------------------------------- board


def run_board_text_search(spark, data_dir, q="analyst"):
    """Job-board text search over titles and organizations."""
    return B.board_text_search(_jobs(spark, data_dir), q)


def run_board_facet_filter(spark, data_dir, sector=None, state="IL", org_types=("state", "local"),
                           employment_types=None, remote_only=False):
    """Job-board facet filter (sector, state, organization and employment types, remote)."""
    return B.board_facet_filter(_jobs(spark, data_dir), sector, state, list(org_types) if org_types else None,
                                employment_types, remote_only)


def run_board_career_filter(spark, data_dir, fellowship=False, level="entry"):
    """Job-board fellowship and experience-level filter."""
    return B.board_career_filter(_jobs(spark, data_dir), fellowship, level)


def run_board_closing_soon(spark, data_dir, as_of=AS_OF):
    """Active listings closing within the next seven days."""
    return B.board_closing_soon(_jobs(spark, data_dir), as_of)


def run_board_page(spark, data_dir, sort="salary", page=3):
    """One 25-row page of active listings in a chosen order, with the total."""
    return B.board_page(_jobs(spark, data_dir), sort, page).select("pos", "id", "salary_max", "total")


def run_board_regex_filter(spark, data_dir, pattern=r"(?i)\b(policy|budget) analyst\b"):
    """Regular-expression search over five text columns of active listings."""
    return B.board_regex_filter(_jobs(spark, data_dir), pattern)


# ---------------------------------------------------------------- streaming


def run_incremental_sync(spark, data_dir, as_of=AS_OF):
    """Landed pages processed as a stream, one daily sync per batch; returns the final table."""
    table = incremental_sync(spark, data_dir, _jobs(spark, data_dir), as_of=as_of)
    return table.select("id", "source", "source_id", "organization_type", "sector", "is_entry_level",
                        "is_active", "updated_at")


# --------------------------------------------- retirement, history, publishing


def run_deactivate_by_ids(spark, data_dir, ids):
    """Snapshot with the listings of an id table retired; the number of rows deactivated is written beside it."""
    folder = session.run_folder(spark, "deactivate_by_ids")
    C.deactivate_by_ids(_jobs(spark, data_dir), ids).write.parquet(f"{folder}/listings")
    table = spark.read.parquet(f"{folder}/listings")
    table.agg(F.count_if("changed").alias("deactivated")).write.parquet(f"{folder}/deactivated")
    return table.select("id", "is_active", "changed")


def run_unify_employer_types(spark, data_dir):
    """Unknown listings typed like the other listings of the same employer."""
    return C.unify_employer_types(_jobs(spark, data_dir)).select("id", "organization_type", "changed")


def run_feed_contribution(spark, data_dir):
    """Postings each source has alone or shares with others."""
    return R.feed_contribution(_jobs(spark, data_dir))


def run_salary_benchmarks(spark, data_dir):
    """Pay quartiles of active listings by basis, sector and state."""
    return R.salary_benchmarks(_jobs(spark, data_dir))


def run_org_type_term_audit(spark, data_dir):
    """Hits of every term of the employer classifier."""
    return R.org_type_term_audit(_jobs(spark, data_dir))


def run_late_landing_report(spark, data_dir):
    """Late and repeated pages per feed and batch."""
    return H.late_landing_report(_pages(spark, data_dir))


def run_posting_history(spark, data_dir):
    """Versions of every posting across the landed batches."""
    return H.posting_history(_union(spark, data_dir))


def run_listing_last_seen(spark, data_dir):
    """When each stored listing was last on a landed page of its feed."""
    pages = _pages(spark, data_dir)
    return H.listing_last_seen(_t(spark, data_dir, "jobs"), FE.union_feeds(pages, FE.ALL_FEEDS), pages)


def run_publish_weekly_digest(spark, data_dir, as_of=AS_OF):
    """One digest issue: its bodies are written first, then the picks table with the issue's picks marked as sent."""
    folder = session.run_folder(spark, "digest_issue")
    jobs, picks = _jobs(spark, data_dir), _t(spark, data_dir, "network_picks")
    for name, html in (("text", False), ("html", True)):
        RD.render_digest(jobs, picks, as_of, html).write.parquet(f"{folder}/{name}")
    G.mark_sent(picks, as_of).write.parquet(f"{folder}/network_picks")
    return spark.read.parquet(f"{folder}/network_picks").select("id", "in_issue", "included", "updated_at")


# ------------------------------------------------------ raw records and fields


def run_archive_raw_records(spark, data_dir):
    """Complete raw record of every landed item, to parse postings again after the rules change."""
    session.prepare(spark)
    return archive_raw_records(_pages(spark, data_dir))


def run_feed_schema_drift(spark, data_dir):
    """Every field that the JSON feeds send, with its types and the batches that show it."""
    session.prepare(spark)
    return feed_schema_drift(_pages(spark, data_dir))
