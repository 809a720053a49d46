"""Rule-based classification of listings: employer type, sector, seniority.

Every classifier is one flat first-match ``CASE WHEN`` built from the rule data
in :mod:`jobstream.functions.vocab` and :mod:`jobstream.functions.curation_rules`,
so a whole table is classified in one projection inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.functions import curation_rules as R
from jobstream.functions import vocab
from jobstream.functions.parsing import state_code
from jobstream.functions.text import blank, contains_any, is_true, lower_text, regex_test

# ---------------------------------------------------------------- ingest rules


def org_type_expr(text: Column, terms: dict[str, list[str]] | None = None,
                  order: list[str] | None = None) -> Column:
    """Employer type of a lower-cased text: first class with a substring hit, else 'unknown'."""
    terms = terms or vocab.ORG_TYPE_TERMS
    order = order or vocab.ORG_TYPE_ORDER
    expr = None
    for cls in order:
        cond = contains_any(text, terms[cls])
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr.otherwise(F.lit("unknown"))


def infer_org_type(jobs: DataFrame) -> DataFrame:
    """id and org_type from organization + ' ' + title + ' ' + description."""
    return jobs.select("id", org_type_expr(lower_text("organization", "title", "description")).alias("org_type"))


def sector_expr(title: str | Column) -> Column:
    """Ingest sector of a title: first keyword list with a hit, else 'government'."""
    t = F.lower(blank(title))
    expr = None
    for sector in vocab.SECTOR_ORDER:
        cond = contains_any(t, vocab.SECTOR_KEYWORDS[sector])
        expr = F.when(cond, F.lit(sector)) if expr is None else expr.when(cond, F.lit(sector))
    return expr.otherwise(F.lit(vocab.DEFAULT_SECTOR))


def infer_sector(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", sector_expr("title").alias("sector"))


def gs_grade(pay_grade: str | Column) -> Column:
    """The number after the first 'GS-' in the pay grade, or NULL."""
    pg = F.col(pay_grade) if isinstance(pay_grade, str) else pay_grade
    return F.regexp_extract(pg, r"GS-(\d+)", 1).try_cast("int")


def entry_level_expr(title: str | Column = "title", pay_grade: str | Column = "pay_grade",
                     salary_max: str | Column = "salary_max",
                     employment_type: str | Column = "employment_type") -> Column:
    """Ingest entry-level rule: true, false, or NULL when unclear."""
    t = F.lower(blank(title))
    smax = F.col(salary_max) if isinstance(salary_max, str) else salary_max
    etype = F.col(employment_type) if isinstance(employment_type, str) else employment_type
    grade = gs_grade(pay_grade)
    salary_known = smax.isNotNull() & (smax != 0)
    return (
        F.when((etype == "internship") | t.contains("intern"), F.lit(True))
        .when(contains_any(t, vocab.SENIOR_TITLE_TERMS), F.lit(False))
        .when(grade <= 9, F.lit(True))
        .when(grade >= 12, F.lit(False))
        .when(contains_any(t, vocab.ENTRY_LEVEL_TITLE_TERMS), F.lit(True))
        .when(salary_known & (smax < 70000), F.lit(True))
        .when(salary_known & (smax > 120000), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def infer_entry_level(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", entry_level_expr().alias("entry"))


def enrich_jobs(postings: DataFrame) -> DataFrame:
    """Set sector when absent and the entry-level flag when the ingest rule is decided."""
    out = postings
    if "sector" not in out.columns:
        out = out.withColumn("sector", F.lit(None).cast("string"))
    if "is_entry_level" not in out.columns:
        out = out.withColumn("is_entry_level", F.lit(None).cast("boolean"))
    for c in ("pay_grade", "salary_max", "employment_type"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double" if c == "salary_max" else "string"))
    return out.withColumns({
        "sector": F.coalesce(F.col("sector"), sector_expr("title")),
        "is_entry_level": F.coalesce(entry_level_expr(), F.col("is_entry_level")),
    })


def classify_experience_levels(jobs: DataFrame) -> DataFrame:
    """experience_level from the ingest rule: entry, senior, or mid when unclear; every row."""
    e = entry_level_expr()
    return jobs.withColumn(
        "experience_level",
        F.when(e.isNull(), F.lit("mid")).when(e, F.lit("entry")).otherwise(F.lit("senior")),
    )


# ------------------------------------------------------------ table-side rules


def table_sector_expr() -> Column:
    """Wider table-side sector rules (regular expressions on lower-cased text)."""
    lt = F.lower(F.col("title"))
    lo = F.lower(F.col("organization"))
    expr = None
    for sector, pattern in R.TABLE_SECTOR_PATTERNS:
        cond = regex_test(lt, pattern)
        if sector == "politics":
            cond = cond | regex_test(lo, R.TABLE_POLITICS_ORG_PATTERN)
        expr = F.when(cond, F.lit(sector)) if expr is None else expr.when(cond, F.lit(sector))
    return expr.otherwise(F.lit(vocab.DEFAULT_SECTOR))


def classify_job_sectors(jobs: DataFrame) -> DataFrame:
    """Fill NULL sectors of active rows; other rows keep theirs."""
    target = is_true("is_active") & F.col("sector").isNull()
    return jobs.withColumn("sector", F.when(target, table_sector_expr()).otherwise(F.col("sector")))


def table_entry_level_expr() -> Column:
    lt = F.lower(F.col("title"))
    pg = F.col("pay_grade")
    smax = F.col("salary_max")
    return (
        F.when((F.col("employment_type") == "internship") | regex_test(lt, R.TABLE_INTERN_PATTERN), F.lit(True))
        .when(regex_test(pg, R.TABLE_ENTRY_GRADE_PATTERN), F.lit(True))
        .when(regex_test(pg, R.TABLE_SENIOR_GRADE_PATTERN), F.lit(False))
        .when(regex_test(lt, R.TABLE_ENTRY_TITLE_PATTERN), F.lit(True))
        .when(regex_test(lt, R.TABLE_SENIOR_TITLE_PATTERN), F.lit(False))
        .when(smax.isNotNull() & (smax < R.TABLE_ENTRY_SALARY_BELOW) & (F.col("salary_basis") == "annual"), F.lit(True))
        .when(smax.isNotNull() & (smax > R.TABLE_SENIOR_SALARY_ABOVE), F.lit(False))
        .otherwise(F.lit(True))
    )


def classify_entry_levels(jobs: DataFrame) -> DataFrame:
    """Fill NULL entry-level flags of active rows; unclear rows default to true."""
    target = is_true("is_active") & F.col("is_entry_level").isNull()
    return jobs.withColumn(
        "is_entry_level", F.when(target, table_entry_level_expr()).otherwise(F.col("is_entry_level"))
    )


# ------------------------------------------------------------- standardizers


def normalized_state_expr(c: str = "location_state") -> Column:
    """Full names to codes, codes upper-cased, anything else kept as stored."""
    return F.coalesce(state_code(c), F.col(c))


def normalize_state_names(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("location_state", normalized_state_expr())


def normalized_employment_expr(c: str = "employment_type") -> Column:
    """Fold variants into full_time, part_time and internship; other values as slugs."""
    v = F.lower(F.col(c))
    v = F.regexp_replace(v, "-", "_")
    v = F.regexp_replace(v, r"(?U)\s+", "_")
    v = F.regexp_replace(v, r"^_+|_+\z", "")
    return (
        F.when(v.contains("part"), F.lit("part_time"))
        .when(v.contains("intern"), F.lit("internship"))
        .when(v.contains("full"), F.lit("full_time"))
        .otherwise(v)
    )


def normalize_employment_types(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("employment_type", normalized_employment_expr())


def source_priority_expr(c: str = "source", priority: dict[str, int] | None = None) -> Column:
    """Cross-source priority of a source name (exact match), 99 for any other source."""
    priority = priority or vocab.SOURCE_PRIORITY
    lookup = F.create_map(*[x for k, v in priority.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.col(c)), F.lit(vocab.DEFAULT_SOURCE_PRIORITY)).cast("int")


def attach_source_priority(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("priority", source_priority_expr())


def display_state(c: str | Column) -> Column:
    """State as shown on digest cards: upper-cased when it is a code, else as stored."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(F.upper(s).isin(list(vocab.STATE_NAMES)), F.upper(s)).otherwise(s)


__all__ = [
    "org_type_expr", "infer_org_type", "sector_expr", "infer_sector", "entry_level_expr",
    "infer_entry_level", "enrich_jobs", "classify_experience_levels", "classify_job_sectors",
    "classify_entry_levels", "normalize_state_names", "normalize_employment_types",
    "source_priority_expr", "attach_source_priority", "display_state",
]


# ------------------------------------------------------ reference SQL (DuckDB)
#
# Generated from the same vocabularies: plain substring and regular-expression
# tests as the database runs them, to check the Spark expressions above.


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _contains_sql(text: str, terms: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, {_q(t)})" for t in terms) + ")"


def _first_match_sql(classes: list[tuple[str, str]], default: str) -> str:
    return "CASE " + " ".join(f"WHEN {cond} THEN {_q(value)}" for value, cond in classes) + f" ELSE {_q(default)} END"


def _re_sql(col: str, pattern: str) -> str:
    return f"regexp_matches({col}, {_q('(?s)' + pattern)})"


_ORG_TEXT = "lower(coalesce(organization, '') || ' ' || coalesce(title, '') || ' ' || coalesce(description, ''))"
_TITLE = "lower(coalesce(title, ''))"

INFER_ORG_TYPE_SQL = ("SELECT id, " + _first_match_sql(
    [(c, _contains_sql(_ORG_TEXT, vocab.ORG_TYPE_TERMS[c])) for c in vocab.ORG_TYPE_ORDER], "unknown")
    + " AS org_type FROM jobs")

INFER_SECTOR_SQL = ("SELECT id, " + _first_match_sql(
    [(c, _contains_sql(_TITLE, vocab.SECTOR_KEYWORDS[c])) for c in vocab.SECTOR_ORDER], vocab.DEFAULT_SECTOR)
    + " AS sector FROM jobs")

_GRADE = r"TRY_CAST(regexp_extract(pay_grade, 'GS-(\d+)', 1) AS INTEGER)"
_ENTRY_CASE = (
    f"CASE WHEN employment_type = 'internship' OR contains({_TITLE}, 'intern') THEN true "
    f"WHEN {_contains_sql(_TITLE, vocab.SENIOR_TITLE_TERMS)} THEN false "
    f"WHEN {_GRADE} <= 9 THEN true WHEN {_GRADE} >= 12 THEN false "
    f"WHEN {_contains_sql(_TITLE, vocab.ENTRY_LEVEL_TITLE_TERMS)} THEN true "
    "WHEN salary_max IS NOT NULL AND salary_max <> 0 AND salary_max < 70000 THEN true "
    "WHEN salary_max IS NOT NULL AND salary_max <> 0 AND salary_max > 120000 THEN false END")

INFER_ENTRY_LEVEL_SQL = f"SELECT id, {_ENTRY_CASE} AS entry FROM jobs"

CLASSIFY_EXPERIENCE_LEVELS_SQL = (
    f"SELECT id, CASE WHEN e IS NULL THEN 'mid' WHEN e THEN 'entry' ELSE 'senior' END AS experience_level "
    f"FROM (SELECT id, {_ENTRY_CASE} AS e FROM jobs)")

_TABLE_SECTOR_CASE = "CASE " + " ".join(
    f"WHEN {_re_sql('lower(title)', p)}"
    + (f" OR {_re_sql('lower(organization)', R.TABLE_POLITICS_ORG_PATTERN)}" if s == "politics" else "")
    + f" THEN {_q(s)}" for s, p in R.TABLE_SECTOR_PATTERNS) + f" ELSE {_q(vocab.DEFAULT_SECTOR)} END"

CLASSIFY_JOB_SECTORS_SQL = (
    f"SELECT id, CASE WHEN is_active AND sector IS NULL THEN {_TABLE_SECTOR_CASE} ELSE sector END AS sector "
    "FROM jobs")

_TABLE_ENTRY_CASE = (
    f"CASE WHEN employment_type = 'internship' OR {_re_sql('lower(title)', R.TABLE_INTERN_PATTERN)} THEN true "
    f"WHEN {_re_sql('pay_grade', R.TABLE_ENTRY_GRADE_PATTERN)} THEN true "
    f"WHEN {_re_sql('pay_grade', R.TABLE_SENIOR_GRADE_PATTERN)} THEN false "
    f"WHEN {_re_sql('lower(title)', R.TABLE_ENTRY_TITLE_PATTERN)} THEN true "
    f"WHEN {_re_sql('lower(title)', R.TABLE_SENIOR_TITLE_PATTERN)} THEN false "
    f"WHEN salary_max IS NOT NULL AND salary_max < {R.TABLE_ENTRY_SALARY_BELOW} AND salary_basis = 'annual' THEN true "
    f"WHEN salary_max IS NOT NULL AND salary_max > {R.TABLE_SENIOR_SALARY_ABOVE} THEN false ELSE true END")

CLASSIFY_ENTRY_LEVELS_SQL = (
    f"SELECT id, CASE WHEN is_active AND is_entry_level IS NULL THEN {_TABLE_ENTRY_CASE} ELSE is_entry_level END "
    "AS is_entry_level FROM jobs")

STRIP_HTML_SQL = (
    r"SELECT id, regexp_replace(regexp_replace(coalesce(description, ''), '<[^>]+>', '', 'g'), "
    r"'^\s+|\s+$', '', 'g') AS description_clean FROM jobs")

NORMALIZE_EMPLOYMENT_TYPES_SQL = r"""
SELECT id, CASE WHEN v IS NULL THEN NULL WHEN contains(v, 'part') THEN 'part_time'
                WHEN contains(v, 'intern') THEN 'internship' WHEN contains(v, 'full') THEN 'full_time' ELSE v END
         AS employment_type
FROM (SELECT id, regexp_replace(regexp_replace(replace(lower(employment_type), '-', '_'), '\s+', '_', 'g'),
                                '^_+|_+$', '', 'g') AS v FROM jobs)
"""

NORMALIZE_STATE_NAMES_SQL = ("SELECT j.id, coalesce(m.code, j.location_state) AS location_state FROM jobs j "
                             "LEFT JOIN (VALUES " + ", ".join(
                                 f"({_q(k)}, {_q(k)}), ({_q(v.upper())}, {_q(k)})"
                                 for k, v in vocab.STATE_NAMES.items())
                             + r") m(name, code) ON upper(regexp_replace(j.location_state, '^\s+|\s+$', '', 'g'))"
                             " = m.name")
