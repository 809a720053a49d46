"""Job-board queries over active listings: search, facets, career filters, paging.

Every filter is a predicate on the scan; paging sorts only through the
requested page (a bounded top-n) and attaches the exact total from a one-row
aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstream.functions import vocab
from jobstream.functions.text import contains_any, is_true

PAGE_SIZE = 25
SORTS = {"posted": ("posted_date", "desc"), "closing": ("closing_date", "asc"), "salary": ("salary_max", "desc")}


def _sort(sort: str):
    column, direction = SORTS[sort]
    c = F.col(column)
    return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last()


def _active():
    return is_true("is_active")


def board_text_search(jobs: DataFrame, q: str) -> DataFrame:
    """Active rows whose title or organization contains ``q`` (case ignored, '%' and '_' literal)."""
    needle = q.lower()
    hit = F.lower(F.col("title")).contains(needle) | F.lower(F.col("organization")).contains(needle)
    return jobs.filter(_active() & hit).select("id", "title", "organization")


def board_facet_filter(jobs: DataFrame, sector: str | None = None, state: str | None = None,
                       org_types: list[str] | None = None, employment_types: list[str] | None = None,
                       remote_only: bool = False) -> DataFrame:
    cond = _active()
    if sector is not None:
        cond = cond & (F.col("sector") == sector)
    if state is not None:
        variants = [state] + ([vocab.STATE_NAMES[state]] if state in vocab.STATE_NAMES else [])
        cond = cond & F.col("location_state").isin(variants)
    if org_types:
        cond = cond & F.col("organization_type").isin(list(org_types))
    if employment_types:
        variants = [v for t in employment_types for v in vocab.EMPLOYMENT_TYPE_VARIANTS.get(t, [t])]
        cond = cond & F.col("employment_type").isin(variants)
    if remote_only:
        cond = cond & is_true("is_remote")
    return jobs.filter(cond).select("id")


def board_career_filter(jobs: DataFrame, fellowship: bool = False, level: str | None = None) -> DataFrame:
    t = F.lower(F.col("title"))
    cond = _active()
    if fellowship:
        cond = cond & contains_any(t, [w.lower() for w in vocab.FELLOWSHIP_TITLE_TERMS])
    if level == "entry":
        cond = cond & (is_true("is_entry_level") | (F.col("employment_type") == "internship")
                       | contains_any(t, vocab.ENTRY_LEVEL_TITLE_TERMS))
    elif level == "senior":
        cond = cond & ((F.col("is_entry_level") == F.lit(False)) | contains_any(t, vocab.SENIOR_TITLE_TERMS))
    return jobs.filter(cond).select("id")


def board_closing_soon(jobs: DataFrame, as_of, days: int = 7) -> DataFrame:
    now = F.lit(as_of).cast("timestamp")
    close = F.col("closing_date")
    return jobs.filter(_active() & (close >= now) & (close <= now + F.expr(f"INTERVAL {int(days)} DAYS"))) \
        .select("id", "closing_date")


def board_page(jobs: DataFrame, sort: str = "posted", page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Rows (page-1)*size+1 .. page*size of the active listings in the chosen order, with the total."""
    order = [_sort(sort), F.col("id").asc()]
    active = jobs.filter(_active())
    start = (page - 1) * size
    rows = active.orderBy(*order).limit(start + size).offset(start)
    rows = rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    total = active.agg(F.count(F.lit(1)).alias("total"))
    return rows.join(F.broadcast(total), how="inner").select("pos", "id", "salary_max", "posted_date",
                                                              "closing_date", "total")


def board_regex_filter(jobs: DataFrame, pattern: str) -> DataFrame:
    """Active listings with a text field that matches; '$' means the very end, not before a last line break."""
    pattern = re.sub(r"(?<!\\)\$", r"\\z", pattern)
    cols = ["title", "organization", "description", "location_city", "location_state"]
    hit = None
    for c in cols:
        t = F.col(c).rlike(pattern)
        hit = t if hit is None else (hit | t)
    return jobs.filter(_active() & hit).select("id")


# Reference SQL (DuckDB) for board queries with their default parameters, over the tables as views.
BOARD_CLOSING_SOON_SQL = """
SELECT id, closing_date FROM jobs
WHERE is_active AND closing_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
  AND closing_date <= TIMESTAMPTZ '2024-01-15 00:00:00+00' + INTERVAL 7 DAY
"""

BOARD_TEXT_SEARCH_SQL = """
SELECT id, title, organization FROM jobs
WHERE is_active AND (contains(lower(title), 'analyst') OR contains(lower(organization), 'analyst'))
"""

BOARD_FACET_FILTER_SQL = """
SELECT id FROM jobs
WHERE is_active AND location_state IN ('IL', 'Illinois') AND organization_type IN ('state', 'local')
"""

BOARD_PAGE_SQL = """
WITH a AS (SELECT * FROM jobs WHERE is_active),
     p AS (SELECT id, salary_max, row_number() OVER (ORDER BY salary_max DESC NULLS LAST, id) AS r FROM a)
SELECT CAST(r - 50 AS INTEGER) AS pos, id, salary_max, (SELECT count(*) FROM a) AS total
FROM p WHERE r BETWEEN 51 AND 75
"""


def _terms_sql(text: str, terms: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, '{t.lower()}')" for t in terms) + ")"


BOARD_CAREER_FILTER_SQL = (
    "SELECT id FROM jobs WHERE is_active AND (is_entry_level OR employment_type = 'internship' OR "
    + _terms_sql("lower(title)", vocab.ENTRY_LEVEL_TITLE_TERMS) + ")")

BOARD_REGEX_FILTER_SQL = r"""
SELECT id FROM jobs
WHERE is_active AND (regexp_matches(title, '(?i)\b(policy|budget) analyst\b')
  OR regexp_matches(organization, '(?i)\b(policy|budget) analyst\b')
  OR regexp_matches(description, '(?i)\b(policy|budget) analyst\b')
  OR regexp_matches(location_city, '(?i)\b(policy|budget) analyst\b')
  OR regexp_matches(location_state, '(?i)\b(policy|budget) analyst\b'))
"""
