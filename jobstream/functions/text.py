"""Text expressions: white space, markup, substring and pattern tests.

All helpers return native Spark ``Column`` expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Spark's trim removes only spaces).
_OUTER_WS = r"(?U)^\s+|\s+\z"
_TAG = r"<[^>]+>"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_(c), _OUTER_WS, "")


def is_true(c: str | Column) -> Column:
    """``c = true`` in SQL terms: NULL when ``c`` is NULL, so it never fires a rule."""
    return col_(c) == F.lit(True)


def blank(c: str | Column) -> Column:
    """NULL as ''."""
    return F.coalesce(col_(c), F.lit(""))


def strip_html(c: str | Column) -> Column:
    """Delete every ``<...>`` tag without adding a space, then strip; NULL gives ''.

    Entities such as ``&amp;`` are kept as written.
    """
    return strip_ws(F.regexp_replace(blank(c), _TAG, ""))


def lower_text(*parts: str | Column) -> Column:
    """lower(p1 + ' ' + p2 + ...), NULL parts as ''."""
    return F.lower(F.concat_ws(" ", *[blank(p) for p in parts]))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` holds any term as a plain substring (no word boundaries).

    Long lists are one substring search over an array literal, which keeps the
    generated code (and its compile time) small however long the list is.
    NULL text gives NULL.
    """
    terms = list(terms)
    if not terms:
        return F.lit(False)
    if len(terms) > 4:
        return F.exists(F.array(*[F.lit(t) for t in terms]), _contained_in(text))
    cond = text.contains(terms[0])
    for t in terms[1:]:
        cond = cond | text.contains(t)
    return cond


def _contained_in(text: Column):
    """Predicate ``t -> text contains t`` for a higher-order function."""
    def pred(t: Column) -> Column:
        return text.contains(t)
    return pred


def like_to_regex(pattern: str) -> str:
    """Java regex that a ``find`` matches exactly when SQL ``LIKE pattern`` matches.

    '%' becomes any run of characters (line breaks included), '_' one character,
    and the ends are anchored unless the pattern starts or ends with '%'.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch)
    body = "".join(out)
    while body.startswith(".*"):
        body = body[2:]
    while body.endswith(".*") and not body.endswith("\\.*"):
        body = body[:-2]
    head = "" if pattern.startswith("%") else "^"
    tail = "" if pattern.endswith("%") else "\\z"
    return head + body + tail


def _plain_infix(pattern: str) -> str | None:
    """The literal of a '%literal%' pattern (no other wildcards), else None."""
    if len(pattern) >= 2 and pattern.startswith("%") and pattern.endswith("%"):
        inner = pattern[1:-1]
        if inner and "%" not in inner and "_" not in inner:
            return inner
    return None


def ilike_any(tests: Iterable[tuple[str, str]], lowered: dict[str, str] | None = None) -> Column:
    """OR of ``column ILIKE pattern`` tests with SQL three-valued logic kept.

    Tests on one column are grouped: plain '%literal%' tests become one
    substring search over an array of literals, the others one regular
    expression.  Both read a lower-cased copy of the column (``lowered`` maps
    a column to an already lower-cased one), which keeps generated code small
    for long rule lists and scans long texts without regex backtracking.  A
    NULL column makes its tests NULL, so the disjunction is NULL (not false)
    when nothing else matches.
    """
    literals: dict[str, list[str]] = {}
    regexes: dict[str, list[str]] = {}
    for column, pattern in tests:
        low_pattern = pattern.lower()
        plain = _plain_infix(low_pattern)
        if plain is not None:
            literals.setdefault(column, []).append(plain)
        else:
            regexes.setdefault(column, []).append(like_to_regex(low_pattern))
    cond = None
    for column in dict.fromkeys([*literals, *regexes]):
        low = F.col(lowered[column]) if lowered and column in lowered else F.lower(F.col(column))
        parts = []
        if column in literals:
            lits = F.array(*[F.lit(x) for x in literals[column]])
            parts.append(F.exists(lits, _contained_in(low)))
        if column in regexes:
            parts.append(low.rlike("(?s)(?:" + "|".join(regexes[column]) + ")"))
        for t in parts:
            cond = t if cond is None else (cond | t)
    return cond if cond is not None else F.lit(False)


def sql_regex(pattern: str) -> str:
    """Adapt a POSIX-style pattern to Java regex with the same meaning.

    '.' also matches line breaks and '$' anchors only at the very end, as in
    the database the rules were written for.
    """
    return "(?s)" + re.sub(r"(?<!\\)\$", r"\\z", pattern)


def regex_test(c: str | Column, pattern: str) -> Column:
    return col_(c).rlike(sql_regex(pattern))


def first_chars(c: str | Column, n: int) -> Column:
    """The first ``n`` characters; NULL stays NULL."""
    return F.substring(col_(c), 1, n)
