"""Rendered digest bodies, the mail template and per-subscriber picks.

A body is assembled per segment from at most 10 top items, 5 picks and 4
radar items: each item becomes a block of lines, and the blocks are gathered
with an ordered ``collect_list`` per segment (bounded by those limits) and
joined.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstream.functions import vocab
from jobstream.functions.text import blank, is_true
from jobstream.operators import digest as G

SEGMENT_LABELS = {"federal": "Federal jobs", "state_local": "State and local jobs", "all": "Public-service jobs"}
LEVEL_NAMES = {"federal": "Federal government", "state": "State and local government", "local": "State and local government"}
OTHER_LEVEL = "Nonprofits and others"
#: (section, heading, what stands there when the section is empty)
SECTIONS = [("top", "Open positions", "Nothing new fits this week."),
            ("pick", "Tips from colleagues", "No tips came in."),
            ("radar", "Fellowships and internships with a deadline", "None is open right now.")]


def html_escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def _item_blocks(items: DataFrame, html: bool) -> DataFrame:
    """One rendered block per digest item: its title, a line of facts, a note and the link."""
    title, org, place, salary, closing, url = G.job_card_columns()
    tip, top = F.col("section") == "pick", F.col("section") == "top"
    esc = html_escape if html else (lambda c: c)
    bare = lambda c: F.regexp_replace(c, r"^ \| ", "")  # cards part their facts so
    link = esc(F.when(tip, blank("pick_url")).otherwise(url))
    name = esc(F.when(tip, blank("title")).otherwise(title))
    facts = F.array(org, F.when(tip, blank("pick_location")).otherwise(place), F.when(top, bare(salary)), F.when(~tip, bare(closing)),
                    F.when(tip & (blank("contact") != ""), F.concat(F.lit("via "), "contact")))
    line = esc(F.array_join(F.filter(facts, lambda f: f != ""), "; "))
    note = esc(F.when(tip & (blank("notes") != ""), F.col("notes")))
    if html:
        linked = F.when(link != "", F.concat(F.lit('<a href="'), link, F.lit('">'), name, F.lit("</a>"))).otherwise(name)
        block = F.concat(F.lit("<li>"), F.concat_ws("<br>", linked, line, note), F.lit("</li>"))
    else:
        block = F.concat_ws("\n   ", F.concat(F.lit("*  "), name), line, note, F.when(link != "", link))
    level = F.create_map(*[F.lit(x) for pair in LEVEL_NAMES.items() for x in pair])
    group = F.when(top, F.coalesce(F.try_element_at(level, F.col("organization_type")), F.lit(OTHER_LEVEL)))
    return items.select("segment", "section", "rank", group.alias("grp"), block.alias("block"))


def _joined(blocks: Column, html: bool) -> Column:
    text = F.array_join(F.transform(blocks, lambda x: x["block"]), "\n")
    return F.concat(F.lit("<ul>\n"), text, F.lit("\n</ul>")) if html else text


def _section_text(blocks: DataFrame, html: bool) -> DataFrame:
    """Per segment and section the items in order; open positions stand under their level of government."""
    levels = F.array(*[F.lit(x) for x in dict.fromkeys([*LEVEL_NAMES.values(), OTHER_LEVEL])])
    groups = (blocks.groupBy("segment", "section", "grp")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("_b"))
              .withColumn("text", _joined(F.col("_b"), html)))
    heading = F.concat(F.lit("<h3>"), "grp", F.lit("</h3>\n")) if html else F.concat(F.lit("["), "grp", F.lit("]\n"))
    block = F.concat(F.coalesce(heading, F.lit("")), "text")
    return (groups.groupBy("segment", "section")
            .agg(F.array_sort(F.collect_list(F.struct(F.array_position(levels, F.col("grp")).alias("place"), block.alias("block")))).alias("_g"))
            .select("segment", "section", F.array_join(F.transform("_g", lambda x: x["block"]), "\n").alias("text")))


def _body(title: Column, texts: dict[str, Column], as_of, browse_url: str, html: bool = False) -> Column:
    """A digest body from the text of each section (NULL if it is empty)."""
    week = F.date_format(F.lit(as_of).cast("timestamp"), "d MMMM yyyy")
    parts = [F.concat(F.lit("<h1>"), title, F.lit(", "), week, F.lit("</h1>")) if html else F.concat(title, F.lit(", "), week)]
    for section, heading, empty in SECTIONS:
        parts += [F.lit(f"<h2>{heading}</h2>" if html else f"\n{heading}\n{'=' * len(heading)}"),
                  F.coalesce(texts[section], F.lit(f"<p>{empty}</p>" if html else empty))]
    parts.append(F.lit(f'<p><a href="{browse_url}">See every listing</a></p>' if html else f"\nEvery listing: {browse_url}"))
    return F.concat_ws("\n", *parts)


def render_digest(jobs: DataFrame, picks: DataFrame, as_of, html: bool = False,
                  browse_url: str = "https://example.org/jobs") -> DataFrame:
    """One row per segment: (segment, label, body)."""
    items = G.digest_items(jobs, picks, as_of)
    sections = _section_text(_item_blocks(items, html), html)
    segs = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(SEGMENT_LABELS[s]).alias("label"))
                               for s in G.SEGMENTS]))
    base = sections.sparkSession.range(1).select(segs.alias("s")).select("s.*")
    wide = (sections.groupBy("segment")
            .agg(F.map_from_entries(F.collect_list(F.struct("section", "text"))).alias("_t")))
    texts = {section: F.try_element_at("_t", F.lit(section)) for section, _, _ in SECTIONS}
    return base.join(wide, "segment", "left").select(
        "segment", "label", _body(F.col("label"), texts, as_of, browse_url, html).alias("body"))


def subscriber_digest_text(subscribers: DataFrame, jobs: DataFrame, picks: DataFrame, as_of, k: int = 10,
                           browse_url: str = "https://example.org/jobs") -> DataFrame:
    """One plain-text digest per active subscriber: their own top listings, then the shared
    network picks and radar items.

    A subscriber's listings are gathered with an ordered ``collect_list`` bounded by k.  The
    shared sections are rendered once (one row) and attached to every subscriber by a broadcast
    of that single row.  Subscribers with no matching listing get the empty-section message.
    """
    active = subscribers.filter(is_true("is_active")).select(F.col("id").alias("subscriber_id"), "email")
    mine = subscriber_digests(subscribers, jobs, as_of, k, with_fields=True)
    blocks = mine.withColumns({"section": F.lit("top"), "segment": F.col("subscriber_id"),
                               **{c: F.lit(None).cast("string") for c in ("pick_location", "pick_url", "notes",
                                                                          "contact")}})
    blocks = _item_blocks(blocks, html=False)
    own = (blocks.groupBy(F.col("segment").alias("subscriber_id"))
           .agg(F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("_b"))
           .select("subscriber_id", F.array_join(F.transform("_b", lambda x: x["block"]), "\n").alias("top")))
    shared_items = G.digest_items(jobs, picks, as_of).filter(
        (F.col("segment") == "all") & F.col("section").isin("pick", "radar"))
    shared = (_item_blocks(shared_items, html=False).groupBy("section")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("_b"))
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "section", F.array_join(F.transform("_b", lambda x: x["block"]), "\n")))).alias("_t")))
    # A global aggregate: exactly one row, an empty map when there are no picks or radar items.
    frame = active.join(own, "subscriber_id", "left").join(F.broadcast(shared), how="inner")

    texts = {"top": F.col("top"), **{x: F.try_element_at("_t", F.lit(x)) for x in ("pick", "radar")}}
    body = _body(F.lit("Jobs for you"), texts, as_of, browse_url)
    return frame.select("subscriber_id", "email", body.alias("body"))


# ------------------------------------------------------------ mail template

# Our weekly mail layout; {{name}} marks a slot.
DIGEST_TEMPLATE = """<html><body>
<h1>This week in public service — {{week}}</h1>
<p>{{open_jobs}} open listings, {{subscribers}} readers.</p>
<h2>Federal</h2>
<p><a href="{{federal_1_url}}">{{federal_1_title}}</a> — {{federal_1_org}}, {{federal_1_location}}{{federal_1_closing}}</p>
<p><a href="{{federal_2_url}}">{{federal_2_title}}</a> — {{federal_2_org}}, {{federal_2_location}}{{federal_2_closing}}</p>
<h2>State &amp; Local</h2>
<p><a href="{{state_local_1_url}}">{{state_local_1_title}}</a> — {{state_local_1_org}}, {{state_local_1_location}}{{state_local_1_closing}}</p>
<p><a href="{{state_local_2_url}}">{{state_local_2_title}}</a> — {{state_local_2_org}}, {{state_local_2_location}}{{state_local_2_closing}}</p>
<h2>From our network</h2>
<p><a href="{{network_1_url}}">{{network_1_title}}</a> — {{network_1_org}}. {{network_1_notes}}</p>
<p><a href="{{network_2_url}}">{{network_2_title}}</a> — {{network_2_org}}. {{network_2_notes}}</p>
<p><a href="{{network_3_url}}">{{network_3_title}}</a> — {{network_3_org}}. {{network_3_notes}}</p>
<h2>On our radar</h2>
<p><a href="{{radar_1_url}}">{{radar_1_title}}</a> — {{radar_1_org}}{{radar_1_closing}}</p>
<p><a href="{{radar_2_url}}">{{radar_2_title}}</a> — {{radar_2_org}}{{radar_2_closing}}</p>
<p><a href="{{unsubscribe_url}}">Unsubscribe</a></p>
</body></html>"""

_JOB_SLOT_FIELDS = ["title", "org", "location", "closing", "url"]
_PICK_SLOT_FIELDS = ["title", "org", "notes", "url"]
TEMPLATE_SLOTS = (
    ["week", "open_jobs", "subscribers", "unsubscribe_url"]
    + [f"{g}_{i}_{f}" for g, n in (("federal", 2), ("state_local", 2)) for i in range(1, n + 1) for f in _JOB_SLOT_FIELDS]
    + [f"network_{i}_{f}" for i in range(1, 4) for f in _PICK_SLOT_FIELDS]
    + [f"radar_{i}_{f}" for i in range(1, 3) for f in ["title", "org", "closing", "url"]]
)


def fill_digest_template(jobs: DataFrame, picks: DataFrame, subscribers: DataFrame, as_of,
                         unsubscribe_url: str = "https://example.org/unsubscribe",
                         template: str = DIGEST_TEMPLATE) -> DataFrame:
    """One row: the template with two federal, two state or local, three network and two radar items.

    Slot values are gathered as (slot, value) rows from bounded top lists and
    counts, turned into one map, and substituted; empty slots become ''.
    """
    items = G.digest_items(jobs, picks, as_of)
    esc = html_escape
    job_vals = [esc(c) for c in G.job_card_columns()]
    names = ["title", "org", "location", "salary", "closing", "url"]
    jv = dict(zip(names, job_vals))
    top = items.filter((F.col("section") == "top") & F.col("segment").isin("federal", "state_local"))
    top = top.withColumn("_i", F.row_number().over(Window.partitionBy("segment").orderBy("rank")))
    top = top.filter(F.col("_i") <= 2)
    job_slots = top.select(F.explode(F.array(*[
        F.struct(F.concat(F.col("segment"), F.lit("_"), F.col("_i").cast("string"), F.lit(f"_{f}")).alias("k"),
                 jv[f].alias("v")) for f in _JOB_SLOT_FIELDS])).alias("kv")).select("kv.*")
    radar = items.filter((F.col("section") == "radar") & (F.col("segment") == "all") & (F.col("rank") <= 2))
    radar_slots = radar.select(F.explode(F.array(*[
        F.struct(F.concat(F.lit("radar_"), F.col("rank").cast("string"), F.lit(f"_{f}")).alias("k"),
                 jv[f].alias("v")) for f in ["title", "org", "closing", "url"]])).alias("kv")).select("kv.*")
    pk = items.filter((F.col("section") == "pick") & (F.col("segment") == "all") & (F.col("rank") <= 3))
    pv = {"title": esc(blank("title")), "org": esc(blank("organization")), "notes": esc(blank("notes")),
          "url": esc(blank("pick_url"))}
    pick_slots = pk.select(F.explode(F.array(*[
        F.struct(F.concat(F.lit("network_"), F.col("rank").cast("string"), F.lit(f"_{f}")).alias("k"),
                 pv[f].alias("v")) for f in _PICK_SLOT_FIELDS])).alias("kv")).select("kv.*")
    open_jobs = jobs.filter(G.open_in_pilot_area(as_of)).agg(F.count(F.lit(1)).cast("string").alias("v")) \
        .select(F.lit("open_jobs").alias("k"), "v")
    subs = subscribers.filter(is_true("is_active")).agg(F.count(F.lit(1)).cast("string").alias("v")) \
        .select(F.lit("subscribers").alias("k"), "v")
    fixed = jobs.sparkSession.range(1).select(F.explode(F.array(
        F.struct(F.lit("week").alias("k"),
                 F.date_format(F.to_date(F.date_trunc("week", F.lit(as_of).cast("timestamp"))),
                               "MMMM dd, yyyy").alias("v")),
        F.struct(F.lit("unsubscribe_url").alias("k"), F.lit(unsubscribe_url).alias("v")))).alias("kv")).select("kv.*")
    slots = job_slots.unionByName(radar_slots).unionByName(pick_slots).unionByName(open_jobs) \
        .unionByName(subs).unionByName(fixed)
    m = slots.agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("m"))
    body = F.lit(template)
    for slot in TEMPLATE_SLOTS:
        body = F.replace(body, F.lit("{{" + slot + "}}"), F.coalesce(F.try_element_at(F.col("m"), F.lit(slot)),
                                                                      F.lit("")))
    week = F.coalesce(F.try_element_at(F.col("m"), F.lit("week")), F.lit(""))
    return m.select(week.alias("week"), body.alias("html"))


# ------------------------------------------------------- per-subscriber picks


def subscriber_digests(subscribers: DataFrame, jobs: DataFrame, as_of, k: int = 10,
                       with_fields: bool = False) -> DataFrame:
    """Top k listings per active subscriber over all their (level, area) preference pairs.

    The global order is the same for every pair, so a subscriber's top k is the top k of the
    union of each pair's top k.  Every open listing is filed under the pairs it satisfies
    (NULL stands for any level or area), the top k of each pair are kept, and subscribers
    look theirs up by equality.
    """
    active = subscribers.filter(is_true("is_active"))

    def prefs(c: str) -> DataFrame:
        vals = F.array_distinct(F.filter(F.coalesce(F.col(c), F.array()), lambda x: x.isNotNull()))
        any_value = F.array(F.lit(None).cast("string"))
        return active.select(F.col("id").alias("subscriber_id"), F.explode(F.when(F.size(vals) > 0, vals).otherwise(any_value)))

    sub_pairs = (prefs("gov_levels").withColumnRenamed("col", "level")
                 .join(prefs("func_areas").withColumnRenamed("col", "area"), "subscriber_id"))

    # The areas that subscribers choose from, in one value: a listing's areas are found in its own row.
    keywords = F.create_map(*[x for a, kw in vocab.AREA_KEYWORDS.items() for x in (F.lit(a), F.lit(kw))])
    area = F.struct(F.col("col").alias("name"), F.lower(F.coalesce(F.try_element_at(keywords, F.col("col")), F.col("col"))).alias("kw"))
    areas = prefs("func_areas").where("col IS NOT NULL").agg(F.collect_set(area)).scalar()
    fields = [c for c in G.JOB_FIELDS if c != "closing_date"] if with_fields else []
    filed = jobs.filter(G.open_in_pilot_area(as_of)).withColumn("_areas", areas).select(
        "id", "closing_date", F.array_distinct(F.array("organization_type", F.lit(None).cast("string"))).alias("levels"),
        F.filter("_areas", lambda a: F.contains(F.lower(F.col("title")), a["kw"]))["name"].alias("areas"), *fields)
    filed = filed.withColumn("level", F.explode("levels")).withColumn(
        "area", F.explode(F.array_append(F.coalesce("areas", F.array().cast("array<string>")), F.lit(None).cast("string"))))

    def first_k(rows: DataFrame, rank: str, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col("closing_date").desc_nulls_last(), F.col("id"))
        return rows.withColumn(rank, F.row_number().over(order)).filter(F.col(rank) <= k)

    tops = first_k(filed.drop("levels", "areas"), "_rn", "level", "area").drop("_rn").alias("t")
    same = F.col("p.level").eqNullSafe(F.col("t.level")) & F.col("p.area").eqNullSafe(F.col("t.area"))
    found = sub_pairs.alias("p").join(tops, same).select("subscriber_id", "id", "closing_date", *fields).distinct()
    ranked = first_k(found, "rank", "subscriber_id").withColumn("rank", F.col("rank").cast("int"))
    return ranked if with_fields else ranked.select("subscriber_id", "rank", F.col("id").alias("job_id"))


# Reference SQL (DuckDB): every active subscriber checked against every open listing, k = 10.
SUBSCRIBER_DIGESTS_SQL = """
WITH s AS (SELECT id,
             list_distinct(list_filter(coalesce(gov_levels, []), lambda x: x IS NOT NULL)) AS lv,
             list_distinct(list_filter(coalesce(func_areas, []), lambda x: x IS NOT NULL)) AS ar
           FROM subscribers WHERE is_active),
levels AS (SELECT id, unnest(CASE WHEN len(lv) > 0 THEN lv ELSE [NULL] END) AS level FROM s),
areas AS (SELECT id, unnest(CASE WHEN len(ar) > 0 THEN ar ELSE [NULL] END) AS area FROM s),
pairs AS (SELECT l.id, l.level, a.area FROM levels l JOIN areas a USING (id)),
open AS (SELECT * FROM jobs
         WHERE is_active AND (closing_date IS NULL OR closing_date > TIMESTAMPTZ '2024-01-15 00:00:00+00')
           AND (location_state IN ('IL', 'DC', 'VA', 'MD', 'NY', 'CA') OR is_remote)),
hits AS (SELECT DISTINCT p.id AS subscriber_id, j.id AS job_id, j.closing_date
         FROM pairs p JOIN open j
           ON (p.level IS NULL OR j.organization_type = p.level)
          AND (p.area IS NULL OR contains(lower(j.title), lower(CASE p.area WHEN 'comms' THEN 'communications'
                 WHEN 'finance' THEN 'budget' WHEN 'legal' THEN 'attorney' ELSE p.area END))))
SELECT subscriber_id, CAST(rank AS INTEGER) AS rank, job_id FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY closing_date DESC NULLS LAST, job_id) AS rank
  FROM hits) WHERE rank <= 10
"""
