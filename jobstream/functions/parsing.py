"""Parsers for free-text feed fields: locations, salaries, dates and ids.

Each parser is a native expression over whole columns, so a table of any size
is parsed in parallel without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstream.functions import vocab
from jobstream.functions.text import blank, col_, strip_ws


def _state_lookup(names: dict[str, str] | None = None) -> Column:
    """Map literal from upper-cased code or full name to the two-letter code."""
    names = names or vocab.STATE_NAMES
    pairs = []
    for code, name in names.items():
        pairs += [F.lit(code), F.lit(code), F.lit(name.upper()), F.lit(code)]
    return F.create_map(*pairs)


def state_code(c: str | Column) -> Column:
    """Two-letter code of a code or a full state name (any case, outer space ignored); else NULL."""
    return F.try_element_at(_state_lookup(), F.upper(strip_ws(c)))


def first_state_in(arr: Column) -> Column:
    """Code of the first element of ``arr`` that names a state; '' when none does."""
    codes = F.transform(arr, lambda x: F.try_element_at(_state_lookup(), F.upper(strip_ws(x))))
    return F.coalesce(F.get(F.filter(codes, lambda x: x.isNotNull()), 0), F.lit(""))


def location_city(raw: str | Column) -> Column:
    """City: the first comma-separated part, stripped ('' for empty or NULL text)."""
    parts = F.split(blank(raw), ",", -1)
    return F.coalesce(strip_ws(F.get(parts, 0)), F.lit(""))


def location_state(raw: str | Column) -> Column:
    """State code from the later comma-separated parts; '' when no part names a state."""
    parts = F.split(blank(raw), ",", -1)
    later = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    return F.when(F.size(parts) > 1, first_state_in(later)).otherwise(F.lit(""))


def state_from_area(display_state: Column, area: Column) -> Column:
    """Keep a found state; otherwise the first state named in ``area[1:]`` (needs two elements)."""
    from_area = F.when(
        F.coalesce(F.size(area), F.lit(0)) >= 2,
        first_state_in(F.slice(area, 2, F.greatest(F.size(area) - 1, F.lit(1)))),
    ).otherwise(F.lit(""))
    return F.when(display_state != "", display_state).otherwise(from_area)


# A number candidate: a maximal run of digits, commas and dots.
_AMOUNT = r"[\d,.]+"


def salary_amounts(raw: str | Column) -> Column:
    """Every number in the text (commas removed); runs that are not numbers are skipped.

    A trailing 'k' is not part of a run, so '$55k' reads as 55.
    """
    found = F.regexp_extract_all(blank(raw), F.lit(_AMOUNT), 0)
    nums = F.transform(found, lambda a: F.regexp_replace(a, ",", "").try_cast("double"))
    return F.filter(nums, lambda x: x.isNotNull())


def salary_min(raw: str | Column, amounts: Column | None = None) -> Column:
    """Least number in the text; ``amounts`` may pass an already extracted number list."""
    return F.array_min(salary_amounts(raw) if amounts is None else amounts)


def salary_max(raw: str | Column, amounts: Column | None = None) -> Column:
    return F.array_max(salary_amounts(raw) if amounts is None else amounts)


def salary_basis(raw: str | Column, weekly: bool = False, amounts: Column | None = None) -> Column:
    """hourly, monthly (weekly when enabled) or annual; NULL when the text has no number."""
    low = F.lower(blank(raw))
    basis = F.when(low.contains("hour"), "hourly").when(low.contains("month"), "monthly")
    if weekly:
        basis = basis.when(low.contains("week"), "weekly")
    basis = basis.otherwise("annual")
    return F.when(F.size(salary_amounts(raw) if amounts is None else amounts) > 0, basis)


def feed_timestamp(raw: str | Column) -> Column:
    """ISO 8601 or RFC 822 text as a UTC timestamp; NULL when it does not parse.

    Zone-less ISO text is read in the session zone, which the library sets to UTC.
    The RFC 822 weekday is ignored.
    """
    s = strip_ws(col_(raw))
    rfc = F.regexp_replace(s, r"^[A-Za-z]{3},\s*", "")
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(s)),  # a time alone would take today's date
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm Z")),
    )


def md5_text(*parts: str | Column, sep: str = "") -> Column:
    """md5 hex of the parts joined by ``sep`` (NULL parts as '')."""
    return F.md5(F.concat_ws(sep, *[blank(p) for p in parts]))


def ingest_fingerprint(title: str | Column, organization: str | Column, state: str | Column) -> Column:
    """md5 of lower(strip(title)) | lower(strip(organization)) | lower(strip(state)), NULL as ''."""
    return F.md5(F.concat_ws("|", *[F.lower(strip_ws(blank(c))) for c in (title, organization, state)]))


def split_title(raw: str | Column) -> Column:
    """Title part of 'Role | ... | Organization'; the raw text when there is no ' | '."""
    r = col_(raw)
    parts = F.split(r, r" \| ", -1)
    return F.when(r.contains(" | "), strip_ws(F.get(parts, 0))).otherwise(r)


def split_org(raw: str | Column) -> Column:
    """Organization part (the last) of 'Role | ... | Organization'; '' when there is no ' | '."""
    r = col_(raw)
    parts = F.split(r, r" \| ", -1)
    return F.when(r.contains(" | "), strip_ws(F.element_at(parts, -1))).otherwise(F.lit(""))
