"""Landed feed pages: item texts, item schemas and quarantine.

A landed page is one HTTP response body.  Its item list is taken apart into the items'
own texts first, and each item is then parsed alone against its feed's schema, so an
oddly typed item never costs its page and every item's full text is kept.  Scalars whose
JSON type varies between records are read as strings and decoded afterwards; a nested
field of the wrong type reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobstream.session import materialize

S = T.StringType()


def _struct(*fields: str | tuple[str, T.DataType]) -> T.StructType:
    out = []
    for f in fields:
        name, dtype = (f, S) if isinstance(f, str) else f
        out.append(T.StructField(name, dtype))
    return T.StructType(out)


USAJOBS_ITEM = _struct(("MatchedObjectDescriptor", _struct(
    "PositionID", "PositionTitle", "OrganizationName", "QualificationSummary",
    "PublicationStartDate", "ApplicationCloseDate", "ApplyURI",
    ("PositionLocation", T.ArrayType(_struct("CityName", "CountrySubDivisionCode"))),
    ("PositionRemuneration", T.ArrayType(_struct("MinimumRange", "MaximumRange", "Description"))),
    ("UserArea", _struct(("Details", _struct(
        "HiringPath", ("PositionSchedule", T.ArrayType(S)), "TeleworkEligible", "LowGrade",
        "PositionOfferingType")))),
)))
JOOBLE_ITEM = _struct("id", "title", "company", "location", "salary", "snippet", "type", "link", "updated")
ADZUNA_ITEM = _struct(
    "id", "title", "description", ("company", _struct("display_name")),
    ("location", _struct("display_name", ("area", T.ArrayType(S)))), ("category", _struct("label")),
    "salary_min", "salary_max", "contract_time", "contract_type", "redirect_url", "created",
)
GOOGLE_JOBS_ITEM = _struct(
    "title", "company_name", "location", "description",
    ("detected_extensions", _struct("schedule_type", "work_from_home", "salary_min", "salary_max")),
)
FINDWORK_ITEM = _struct("id", "role", "company_name", "location", "text", "country_iso", "remote",
                        "employment_type", "url", "date_posted")
CAREERJET_ITEM = _struct("title", "company", "locations", "description", "salary", "url", "date")
RSS_ITEM = _struct("title", "link", "description", "pubDate", ("category", T.ArrayType(S)), "location")

JSON_FEEDS = ["usajobs", "jooble", "adzuna", "google_jobs", "findwork", "careerjet"]
RSS_FEEDS = ["jobicy", "idealist"]

# Envelope of each feed: format, the path to the item list, and the item schema.
ENVELOPES: dict[str, tuple[str, list[str], T.StructType]] = {
    "usajobs": ("json", ["SearchResult", "SearchResultItems"], USAJOBS_ITEM),
    "jooble": ("json", ["jobs"], JOOBLE_ITEM),
    "adzuna": ("json", ["results"], ADZUNA_ITEM),
    "google_jobs": ("json", ["jobs_results"], GOOGLE_JOBS_ITEM),
    "findwork": ("json", ["results"], FINDWORK_ITEM),
    "careerjet": ("json", ["jobs"], CAREERJET_ITEM),
    "jobicy": ("xml", ["channel", "item"], RSS_ITEM),
    "idealist": ("xml", ["channel", "item"], RSS_ITEM),
}

_STRICT = {"allowSingleQuotes": "false"}
_ITEMS = "array<string>"


def _json_items(feeds: list[str]) -> tuple[Column, Column]:
    """Whether a body is one valid JSON value, and the texts of its feed's item list (NULL without a list)."""
    # Inside brackets, anything after the first value breaks the syntax or adds an element.
    valid = F.size(F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), _ITEMS, _STRICT)) == 1
    listed = F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.col("feed") == feed, F.get_json_object("body", "$." + ".".join(ENVELOPES[feed][1]))) for feed in feeds])
    return valid, F.when(F.ltrim(listed).startswith("["), F.from_json(listed, _ITEMS))


#: One child element of an item: its name, its attributes and what it holds.
_ELEMENT = r'(?s)<([\w:.-]+)((?:\s+[\w:.-]+="[^"]*")*)\s*>(.*?)</\1>'
_ELEMENTS = "array<struct<name: string, attributes: string, text: string>>"
_KEEP_SPACES = {"ignoreSurroundingSpaces": "false"}


def _escaped_twice(body: Column) -> Column:
    """A document whose texts, once parsed, are still escaped, so that markup in them can't be taken for elements."""
    cdata = "<![CDATA["

    def plain(part: Column, i: Column) -> Column:
        text = F.substring_index(part, "]]>", 1)
        escaped = F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
        closed = F.concat(escaped, F.substring(part, F.length(text) + 4, F.length(part)))
        return F.when(i == 0, part).when(part.contains("]]>"), closed).otherwise(F.concat(F.lit(cdata), part))

    body = F.array_join(F.transform(F.split(body, r"<!\[CDATA\["), plain), "")
    return F.regexp_replace(body, r"&(?=(?:amp|lt|gt|quot|apos|#\d+|#x[0-9A-Fa-f]+);)", "&amp;")


def _elements(item: Column) -> Column:
    """Every child element of an item, in order and repeats included, as JSON text."""
    texts = F.from_xml(F.concat(F.lit("<item>"), F.regexp_replace(item, _ELEMENT, "<f>$3</f>"), F.lit("</item>")),
                       "f array<string>", _KEEP_SPACES)["f"]
    parts = F.arrays_zip(F.regexp_extract_all(item, F.lit(_ELEMENT), F.lit(1)).alias("name"),
                         F.regexp_extract_all(item, F.lit(_ELEMENT), F.lit(2)).alias("attributes"),
                         F.coalesce(texts, F.array().cast("array<string>")).alias("text"))
    return F.to_json(F.transform(parts, lambda p: F.struct(
        p["name"], F.when(p["attributes"] != "", F.trim(p["attributes"])).alias("attributes"), p["text"])))


def _rss_items() -> tuple[Column, Column]:
    """Whether a body is a whole RSS document, and its items as JSON texts (NULL without a channel)."""
    schema = T.StructType([T.StructField("channel", _struct(("item", T.ArrayType(S)))),
                           T.StructField("_corrupt_record", S)])
    doc = F.from_xml(_escaped_twice(F.col("body")), schema,
                     {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"} | _KEEP_SPACES)
    valid = (doc.isNotNull() & doc["_corrupt_record"].isNull()
             & F.col("body").rlike(r"(?s)</rss\s*>\s*(?:<!--.*?-->\s*)*$"))
    items = F.transform(F.coalesce(doc["channel"]["item"], F.array().cast("array<string>")), _elements)
    return valid, F.when(doc["channel"].isNotNull(), items)


def _rss_item(text: Column) -> Column:
    """The fields that the readers use of an RSS item's elements; the last counts where a single one is expected."""
    elements = F.from_json(text, _ELEMENTS)

    def texts(name: str) -> Column:
        # Only the location counts in any namespace; other elements with a prefix are not the item's own.
        own = lambda e: (F.substring_index(e["name"], ":", -1) if name == "location" else e["name"]) == name
        return F.transform(F.filter(elements, own), lambda e: F.trim(e["text"]))

    return F.struct(*[(F.when(F.size(texts(f.name)) > 0, texts(f.name)) if isinstance(f.dataType, T.ArrayType)
                       else F.get(F.reverse(texts(f.name)), F.lit(0))).alias(f.name) for f in RSS_ITEM.fields])


def page_texts(pages: DataFrame, feeds: list[str]) -> DataFrame:
    """Every item text of the feeds' pages from one scan, and one row per rejected page.

    Columns: page_id, feed, batch_id, fetched_at, item_pos (from 0, NULL for a page), reason
    and text (the item, or a rejected page's body).  Reasons: 'http_status' (status other
    than 200), 'unparseable' (the body is not valid for the feed's format), 'no_envelope'
    (the item list is missing).  An empty list is accepted.
    """
    out = None
    for kinds, parsed in ((JSON_FEEDS, _json_items), (RSS_FEEDS, lambda _: _rss_items())):
        chosen = [f for f in feeds if f in kinds]
        if chosen:
            parts = parsed(chosen)
            choice = F.col("feed").isin(chosen)
            outcome = F.when(choice, F.struct(F.coalesce(parts[0], F.lit(False)).alias("valid"), parts[1].alias("items")))
            out = outcome if out is None else F.coalesce(out, outcome)
    # The outcome leaves through a generator, so no later filter is pushed below the parse.
    parsed = pages.where(F.col("feed").isin(feeds)).select(
        "page_id", "feed", "batch_id", "fetched_at", "http_status", "body", F.inline(F.array(out)))
    reason = (F.when(F.coalesce(F.col("http_status"), F.lit(0)) != 200, "http_status").when(~F.col("valid"), "unparseable")
              .when(F.col("items").isNull(), "no_envelope"))
    # A rejected page is one element; so no item row carries its page's body.
    texts = F.when(reason.isNotNull(), F.array("body")).otherwise(F.col("items"))
    slim = parsed.select("page_id", "feed", "batch_id", "fetched_at", reason.alias("reason"), texts.alias("texts"))
    return slim.select("page_id", "feed", "batch_id", "fetched_at", "reason", F.posexplode("texts").alias("pos", "text")).select(
        "page_id", "feed", "batch_id", "fetched_at", F.when(F.col("reason").isNull(), F.col("pos")).alias("item_pos"),
        "reason", "text")


def split_pages(pages: DataFrame, feeds: list[str]) -> DataFrame:
    """The item texts written once, in a folder per feed, for jobs that read several feeds."""
    texts = page_texts(pages, feeds)
    return materialize(texts, pages.sparkSession, "item_texts", partition_by="feed") if len(feeds) > 1 else texts


def item_identity(feed: str) -> Column:
    """The value the feed needs as identity; NULL or '' means the item is rejected."""
    it = F.col("item")

    def nonempty(c: Column) -> Column:
        return F.when(c != "", c)

    if feed == "usajobs":
        return nonempty(it["MatchedObjectDescriptor"]["PositionID"])
    if feed == "jooble":
        return F.coalesce(nonempty(it["id"]), nonempty(it["link"]))
    if feed in ("adzuna", "findwork"):
        return nonempty(it["id"])
    if feed == "careerjet":
        return nonempty(it["url"])
    if feed in RSS_FEEDS:
        return nonempty(it["link"])
    return F.lit("always")


def feed_items(texts: DataFrame, feed: str) -> DataFrame:
    """The rows of :func:`page_texts` of one feed with each item parsed.

    ``_reject`` is the reason of a rejected page or item, or NULL, and ``_raw`` the full text.
    """
    # An entry that is no object has no identity; it reads as an item without fields.
    item = (_rss_item(F.col("text")) if feed in RSS_FEEDS else
            F.coalesce(F.from_json("text", ENVELOPES[feed][2]), F.from_json(F.lit("{}"), ENVELOPES[feed][2])))
    # Through a generator, as above: the readers use many fields of one parse.
    own = texts.where(F.col("feed") == feed).select(
        "page_id", "feed", "batch_id", "fetched_at", "item_pos", "reason", "text",
        F.inline(F.array(F.struct(F.when(F.col("reason").isNull(), item).alias("item")))))
    reject = F.coalesce("reason", F.when(item_identity(feed).isNull(), "no_key"))
    return own.select("page_id", "feed", "batch_id", "fetched_at", "item_pos", "item", reject.alias("_reject"),
                      F.col("text").alias("_raw"))


def page_records(pages: DataFrame, feed: str) -> DataFrame:
    """Every item of every page of ``feed``, and its rejected pages (see :func:`feed_items`)."""
    return feed_items(page_texts(pages, [feed]), feed)


def rejects_of(records: DataFrame) -> DataFrame:
    """The quarantine rows among page records: (page_id, item_pos, feed, reason, batch_id, raw)."""
    return records.filter(F.col("_reject").isNotNull()).select(
        "page_id", F.col("item_pos").cast("int").alias("item_pos"), "feed", F.col("_reject").alias("reason"),
        "batch_id", F.col("_raw").alias("raw"))


def accepted_items(texts: DataFrame, feed: str) -> DataFrame:
    """All items of the accepted pages of ``feed``, with or without identity, from :func:`split_pages`."""
    return feed_items(texts, feed).where(F.col("item_pos").isNotNull())


def quarantine_feed_records(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Rejected pages (item_pos NULL) and items (reason 'no_key'), with the raw text.

    Every page of a listed feed that is not rejected here contributes all its
    other items to the feed's reader.
    """
    feeds = feeds or JSON_FEEDS + RSS_FEEDS
    texts = split_pages(pages, feeds)
    out = None
    for feed in feeds:
        rejects = rejects_of(feed_items(texts, feed))
        out = rejects if out is None else out.unionByName(rejects)
    return out
