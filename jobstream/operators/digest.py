"""Weekly digest: segment selections, cards, rendered bodies and per-subscriber picks.

Per-group top-k uses ``row_number() <= k`` over a partitioned window, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle: each task
forwards at most k rows per group, so even the 'all' segment never moves the
table.  Radar items (at most four) and network picks (at most five) are
bounded by their limits and are the only broadcast sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstream.functions import vocab
from jobstream.functions.text import blank, is_true
from jobstream.operators.classify import display_state

JOB_FIELDS = ["title", "organization", "organization_type", "location_city", "location_state", "is_remote",
              "salary_min", "salary_max", "closing_date", "application_url"]


def top_order() -> list[Column]:
    """Latest closing first (NULL last), then id."""
    return [F.col("closing_date").desc_nulls_last(), F.col("id").asc()]

SEGMENTS = ["federal", "state_local", "all"]


def _ts(as_of) -> Column:
    return F.lit(as_of).cast("timestamp")


def open_in_pilot_area(as_of) -> Column:
    """Active, still open (closing after as_of or never), and in a pilot state or remote."""
    close = F.col("closing_date")
    return (is_true("is_active") & (close.isNull() | (close > _ts(as_of)))
            & (F.col("location_state").isin(vocab.PILOT_STATE_CODES) | is_true("is_remote")))


def area_keyword(area: str) -> str:
    return vocab.AREA_KEYWORDS.get(area, area)


def segment_filter(as_of, level: str | None = None, area: str | None = None, state: str | None = None) -> Column:
    cond = open_in_pilot_area(as_of)
    if level is not None:
        cond = cond & (F.col("organization_type") == level)
    if state is not None:
        cond = cond & (F.col("location_state") == state)
    if area is not None:
        cond = cond & F.lower(F.col("title")).contains(area_keyword(area).lower())
    return cond


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with rank 1..k (a global top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def segment_top_jobs(jobs: DataFrame, as_of, level: str | None = None, area: str | None = None,
                     state: str | None = None, k: int = 10) -> DataFrame:
    """Top open listings of one segment, latest closing first (NULL last), then id."""
    cand = jobs.filter(segment_filter(as_of, level, area, state)).select("id", *JOB_FIELDS)
    return _ranked_top(cand, top_order(), k).select("rank", F.col("id").alias("job_id"), *JOB_FIELDS)


def fellowship_radar(jobs: DataFrame, as_of, k: int = 4) -> DataFrame:
    """Soonest-closing open fellowships and internships within 60 days, in pilot states or remote."""
    t = F.lower(F.col("title"))
    close, now = F.col("closing_date"), _ts(as_of)
    cond = (is_true("is_active") & (t.contains("fellow") | t.contains("internship") | t.contains("intern "))
            & (F.col("location_state").isin(vocab.PILOT_STATE_CODES) | is_true("is_remote"))
            & (close > now) & (close < now + F.expr("INTERVAL 60 DAYS")))
    cand = jobs.filter(cond).select("id", *JOB_FIELDS)
    return _ranked_top(cand, [F.col("closing_date").asc(), F.col("id").asc()], k) \
        .select("rank", F.col("id").alias("job_id"), *JOB_FIELDS)


def latest_network_picks(picks: DataFrame, k: int = 5) -> DataFrame:
    cand = picks.filter(is_true("include_in_digest"))
    top = _ranked_top(cand, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)
    return top.select("rank", F.col("id").alias("pick_id"), "title", "agency_org", "created_at", "location",
                      "url", "notes", "source_note")


def network_picks_for_week(picks: DataFrame, as_of) -> DataFrame:
    """Picks filed under the Monday of as_of's week, oldest first."""
    monday = F.to_date(F.date_trunc("week", _ts(as_of)))
    return (picks.filter(F.col("digest_week") == monday)
            .select(F.col("id").alias("pick_id"), "title", "agency_org", "location", "source_note", "url",
                    "created_at")
            .orderBy(F.col("created_at").asc_nulls_last(), F.col("pick_id")))


def state_local_quota(jobs: DataFrame, as_of, k: int = 5) -> DataFrame:
    """Top k state rows as ranks 1..k, then top k local rows as ranks k+1..2k, no refill."""
    state = segment_top_jobs(jobs, as_of, level="state", k=k)
    local = segment_top_jobs(jobs, as_of, level="local", k=k).withColumn("rank", F.col("rank") + k)
    return state.unionByName(local)


def exclude_radar_jobs(top: DataFrame, radar: DataFrame) -> DataFrame:
    """Top rows whose application_url matches no radar row's (NULL equals NULL); ranks kept."""
    r = F.broadcast(radar.select(F.col("application_url").alias("_radar_url")).distinct())
    return top.join(r, top["application_url"].eqNullSafe(r["_radar_url"]), "left_anti")


def top_per_segment(jobs: DataFrame, as_of, k: int = 10, quota: int = 5) -> DataFrame:
    """Top rows of the three segments from one scan: (segment, rank, id, listing fields).

    Each candidate row is tagged with the segment lists it can enter; the
    per-list ranks come from one partitioned ``row_number`` with a group limit.
    """
    t = F.col("organization_type")
    tags = F.filter(F.array(
        F.when(t == "federal", F.lit("federal")), F.lit("all"),
        F.when(t == "state", F.lit("state")), F.when(t == "local", F.lit("local"))),
        lambda x: x.isNotNull())
    cand = jobs.filter(open_in_pilot_area(as_of)).select("id", *JOB_FIELDS, F.explode(tags).alias("_list"))
    rn = F.row_number().over(Window.partitionBy("_list").orderBy(*top_order()))
    ranked = cand.withColumn("_rn", rn).filter(F.col("_rn") <= k)
    limit = F.when(F.col("_list").isin("state", "local"), F.lit(quota)).otherwise(F.lit(k))
    ranked = ranked.filter(F.col("_rn") <= limit)
    segment = F.when(F.col("_list").isin("state", "local"), F.lit("state_local")).otherwise(F.col("_list"))
    rank = F.when(F.col("_list") == "local", F.col("_rn") + quota).otherwise(F.col("_rn"))
    return ranked.select(segment.alias("segment"), rank.cast("int").alias("rank"), "id", *JOB_FIELDS)


def _per_segment(df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("segment"), "*")


def digest_items(jobs: DataFrame, picks: DataFrame, as_of) -> DataFrame:
    """All digest items with their fields: (segment, section, rank, item_id, ...)."""
    radar = fellowship_radar(jobs, as_of)
    top = exclude_radar_jobs(top_per_segment(jobs, as_of), radar)
    top = top.select("segment", F.lit("top").alias("section"), "rank", F.col("id").alias("item_id"), *JOB_FIELDS)
    rad = _per_segment(radar.select(F.lit("radar").alias("section"), "rank", F.col("job_id").alias("item_id"),
                                    *JOB_FIELDS))
    pk = _per_segment(latest_network_picks(picks).select(
        F.lit("pick").alias("section"), "rank", F.col("pick_id").alias("item_id"), "title",
        F.col("agency_org").alias("organization"), F.col("location").alias("pick_location"),
        F.col("url").alias("pick_url"), "notes", F.col("source_note").alias("contact")))
    return top.unionByName(rad, allowMissingColumns=True).unionByName(pk, allowMissingColumns=True)


def digest_selections(jobs: DataFrame, picks: DataFrame, as_of) -> DataFrame:
    return digest_items(jobs, picks, as_of).select("segment", "section", F.col("rank").cast("int"), "item_id")


def mark_sent(picks: DataFrame, as_of) -> DataFrame:
    """The picks table with ``in_issue``, and the picks of the digest for ``as_of`` marked as sent then."""
    chosen = latest_network_picks(picks).select(F.col("pick_id").alias("_pick"))  # five rows at most
    sent = F.col("_pick").isNotNull()
    return (picks.join(F.broadcast(chosen), F.col("id") == F.col("_pick"), "left")
            .withColumns({"in_issue": sent, "included": F.when(sent, True).otherwise(F.col("included")),
                          "updated_at": F.when(sent, _ts(as_of)).otherwise(F.col("updated_at"))}).drop("_pick"))


# ------------------------------------------------------------------- cards


def salary_text(smin: str = "salary_min", smax: str = "salary_max") -> Column:
    """' | $min - $max' (truncated to whole dollars, comma-grouped) when both are set and non-zero."""
    a, b = F.col(smin), F.col(smax)
    ok = a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0)

    def fmt(c: Column) -> Column:
        return F.concat(F.lit("$"), F.format_number(c - c % 1, 0))  # stays a double, so huge amounts don't overflow

    return F.when(ok, F.concat(F.lit(" | "), fmt(a), F.lit(" - "), fmt(b))).otherwise(F.lit(""))


def location_text(city: str = "location_city", state: str = "location_state") -> Column:
    parts = F.array(F.col(city), display_state(F.col(state)))
    return F.array_join(F.filter(parts, lambda x: x.isNotNull() & (x != "")), ", ")


def closing_text(c: str = "closing_date") -> Column:
    return F.when(F.col(c).isNotNull(), F.concat(F.lit(" | Closes "), F.date_format(F.col(c), "MMM dd"))) \
        .otherwise(F.lit(""))


def job_card_columns() -> list[Column]:
    return [F.coalesce(F.col("title"), F.lit("Untitled")).alias("title"), blank("organization").alias("org"),
            location_text().alias("location"), salary_text().alias("salary"), closing_text().alias("closing"),
            blank("application_url").alias("url")]


def format_job_cards(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", *job_card_columns())


def format_pick_cards(picks: DataFrame) -> DataFrame:
    return picks.select(F.col("id").alias("pick_id"), blank("title").alias("title"), blank("agency_org").alias("org"),
                        blank("location").alias("location"), blank("notes").alias("notes"),
                        blank("source_note").alias("contact"), blank("url").alias("url"))


# Reference SQL (DuckDB) for digest selections with their default parameters, over the tables as views.
SEGMENT_TOP_JOBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY closing_date DESC NULLS LAST, id) AS INTEGER) AS rank, id AS job_id,
       title, organization, organization_type, location_city, location_state, is_remote, salary_min,
       salary_max, closing_date, application_url
FROM jobs
WHERE is_active AND (closing_date IS NULL OR closing_date > TIMESTAMPTZ '2024-01-15 00:00:00+00')
  AND (location_state IN ('IL', 'DC', 'VA', 'MD', 'NY', 'CA') OR is_remote)
ORDER BY closing_date DESC NULLS LAST, id LIMIT 10
"""

FELLOWSHIP_RADAR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY closing_date, id) AS INTEGER) AS rank, id AS job_id, title,
       organization, closing_date, application_url
FROM jobs
WHERE is_active
  AND (title ILIKE '%fellow%' OR title ILIKE '%internship%' OR title ILIKE '%intern %')
  AND (location_state IN ('IL', 'DC', 'VA', 'MD', 'NY', 'CA') OR is_remote)
  AND closing_date > TIMESTAMPTZ '2024-01-15 00:00:00+00'
  AND closing_date < TIMESTAMPTZ '2024-01-15 00:00:00+00' + INTERVAL 60 DAY
ORDER BY closing_date, id LIMIT 4
"""

LATEST_NETWORK_PICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank, id AS pick_id,
       title, agency_org, created_at
FROM network_picks WHERE include_in_digest
ORDER BY created_at DESC NULLS LAST, id LIMIT 5
"""

NETWORK_PICKS_FOR_WEEK_SQL = """
SELECT id AS pick_id, title, agency_org, location, source_note, url, created_at
FROM network_picks WHERE digest_week = DATE '2024-01-15'
ORDER BY created_at ASC NULLS LAST, id
"""

FORMAT_PICK_CARDS_SQL = """
SELECT id AS pick_id, coalesce(title, '') AS title, coalesce(agency_org, '') AS org,
       coalesce(location, '') AS location, coalesce(notes, '') AS notes, coalesce(source_note, '') AS contact,
       coalesce(url, '') AS url
FROM network_picks
"""

_OPEN_SQL = """is_active AND (closing_date IS NULL OR closing_date > TIMESTAMPTZ '2024-01-15 00:00:00+00')
  AND (location_state IN ('IL', 'DC', 'VA', 'MD', 'NY', 'CA') OR is_remote)"""

STATE_LOCAL_QUOTA_SQL = f"""
SELECT CAST(r + CASE WHEN organization_type = 'local' THEN 5 ELSE 0 END AS INTEGER) AS rank, id AS job_id,
       organization_type
FROM (SELECT *, row_number() OVER (PARTITION BY organization_type ORDER BY closing_date DESC NULLS LAST, id) AS r
      FROM jobs WHERE {_OPEN_SQL} AND organization_type IN ('state', 'local'))
WHERE r <= 5
"""

_RADAR_SQL = """SELECT id, application_url, row_number() OVER (ORDER BY closing_date, id) AS r FROM jobs
  WHERE is_active AND (title ILIKE '%fellow%' OR title ILIKE '%internship%' OR title ILIKE '%intern %')
    AND (location_state IN ('IL', 'DC', 'VA', 'MD', 'NY', 'CA') OR is_remote)
    AND closing_date > TIMESTAMPTZ '2024-01-15 00:00:00+00'
    AND closing_date < TIMESTAMPTZ '2024-01-15 00:00:00+00' + INTERVAL 60 DAY
  QUALIFY r <= 4"""

EXCLUDE_RADAR_JOBS_SQL = f"""
WITH radar AS ({_RADAR_SQL}),
top AS (SELECT id, application_url, row_number() OVER (ORDER BY closing_date DESC NULLS LAST, id) AS r
        FROM jobs WHERE {_OPEN_SQL} QUALIFY r <= 10)
SELECT CAST(r AS INTEGER) AS rank, id AS job_id, application_url FROM top t
WHERE NOT EXISTS (SELECT 1 FROM radar x WHERE x.application_url IS NOT DISTINCT FROM t.application_url)
"""

DIGEST_SELECTIONS_SQL = f"""
WITH radar AS ({_RADAR_SQL}),
fed AS (SELECT 'federal' AS segment, id, application_url,
               row_number() OVER (ORDER BY closing_date DESC NULLS LAST, id) AS r
        FROM jobs WHERE {_OPEN_SQL} AND organization_type = 'federal' QUALIFY r <= 10),
alls AS (SELECT 'all' AS segment, id, application_url,
                row_number() OVER (ORDER BY closing_date DESC NULLS LAST, id) AS r
         FROM jobs WHERE {_OPEN_SQL} QUALIFY r <= 10),
sl AS (SELECT 'state_local' AS segment, id, application_url,
              r + CASE WHEN organization_type = 'local' THEN 5 ELSE 0 END AS r
       FROM (SELECT *, row_number() OVER (PARTITION BY organization_type
                                          ORDER BY closing_date DESC NULLS LAST, id) AS r
             FROM jobs WHERE {_OPEN_SQL} AND organization_type IN ('state', 'local')) WHERE r <= 5),
top AS (SELECT * FROM fed UNION ALL SELECT * FROM alls UNION ALL SELECT * FROM sl),
picks AS (SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS r
          FROM network_picks WHERE include_in_digest QUALIFY r <= 5),
segs AS (SELECT unnest(['federal', 'state_local', 'all']) AS segment)
SELECT segment, 'top' AS section, CAST(r AS INTEGER) AS rank, id AS item_id FROM top t
WHERE NOT EXISTS (SELECT 1 FROM radar x WHERE x.application_url IS NOT DISTINCT FROM t.application_url)
UNION ALL SELECT segment, 'radar', CAST(r AS INTEGER), id FROM segs, radar
UNION ALL SELECT segment, 'pick', CAST(r AS INTEGER), id FROM segs, picks
"""

FORMAT_JOB_CARDS_SQL = """
SELECT id, coalesce(title, 'Untitled') AS title, coalesce(organization, '') AS org,
       array_to_string(list_filter([location_city,
           CASE WHEN upper(location_state) IN ('AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID',
             'IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY',
             'NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')
                THEN upper(location_state) ELSE location_state END], lambda x: x IS NOT NULL AND x <> ''), ', ')
         AS location,
       CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min <> 0 AND salary_max <> 0
            THEN ' | $' || format('{:,}', CAST(trunc(salary_min) AS BIGINT)) || ' - $'
                 || format('{:,}', CAST(trunc(salary_max) AS BIGINT))
            ELSE '' END AS salary,
       CASE WHEN closing_date IS NOT NULL THEN ' | Closes ' || strftime(closing_date, '%b %d') ELSE '' END AS closing,
       coalesce(application_url, '') AS url
FROM jobs
"""
