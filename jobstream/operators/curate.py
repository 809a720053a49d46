"""Curation passes over stored listings: reclassify or soft-delete.

Each pass is described once as data (:class:`Pass`): the condition under which
it fires and what it sets.  A single pass can run alone (``apply_pass``), and
any ordered list of passes over the *active unknown* pool collapses into one
first-match ``CASE`` (``cascade``).  The cascade is exact because every pass
needs an active unknown row and takes the row out of that pool, while its other
conditions read only columns no pass changes.

SQL three-valued logic is kept on purpose: a NULL column makes a pattern test
NULL, ``NOT NULL`` stays NULL, and a NULL condition never fires.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.functions import curation_rules as R
from jobstream.functions.text import ilike_any, is_true


@dataclass(frozen=True)
class Pass:
    """One curation pass.

    ``kind`` is 'type' (sets organization_type to ``value``, a Column that is
    NULL when the pass does not apply) or 'deactivate' (sets is_active false
    when ``value`` is true).
    """

    name: str
    kind: str
    value: Column
    pooled: bool = True


# Lower-cased copies of the text columns the patterns read, computed once per row.
LOWERED = {c: f"_lc_{c}" for c in ("title", "organization", "description", "location_city")}


def _ilike(tests: list[tuple[str, str]]) -> Column:
    return ilike_any(tests, LOWERED)


def with_lowered(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns({name: F.lower(F.col(c)) for c, name in LOWERED.items()})


def unknown_pool() -> Column:
    """Active rows whose organization_type is exactly 'unknown'."""
    return (F.col("organization_type") == "unknown") & is_true("is_active")


def _first_class(classes: dict[str, list[tuple[str, str]]]) -> Column:
    expr = None
    for cls, tests in classes.items():
        cond = _ilike(tests)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr


def _source_is(*sources: str) -> Column:
    return F.col("source").isin(list(sources))


def reclassify_by_org_name_pass() -> Pass:
    return Pass("reclassify_by_org_name", "type", _first_class(R.ORG_NAME_PASS))


def deactivate_private_brands_pass() -> Pass:
    brands = _ilike([("organization", f"%{b}%") for b in R.PRIVATE_BRANDS])
    return Pass("deactivate_private_brands", "deactivate", _source_is(*R.PRIVATE_BRAND_SOURCES) & brands)


def reclassify_by_description_pass() -> Pass:
    return Pass("reclassify_by_description", "type", _first_class(R.DESCRIPTION_PASS))


def deactivate_unlocated_pass() -> Pass:
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    cond = (_source_is(*R.UNLOCATED_SOURCES) & empty("location_state") & empty("location_city")
            & (F.col("is_remote") == F.lit(False)))
    return Pass("deactivate_unlocated", "deactivate", cond)


def deactivate_no_signal_pass() -> Pass:
    return Pass("deactivate_no_signal", "deactivate",
                _source_is(*R.NO_SIGNAL_SOURCES) & ~_ilike(R.NO_SIGNAL_KEEP))


def rescue_local_orgs_pass() -> Pass:
    org = F.col("organization")
    exact = org.isin(R.LOCAL_EXACT_NAMES)
    prefix = _ilike([("organization", p) for p in R.LOCAL_NAME_PATTERNS])
    board = _ilike([("organization", R.LOCAL_BOARD_PATTERN)]) & _ilike(R.LOCAL_BOARD_SIGNALS)
    return Pass("rescue_local_orgs", "type", F.when(exact | prefix | board, F.lit("local")))


def deactivate_named_orgs_pass() -> Pass:
    return Pass("deactivate_named_orgs", "deactivate", F.col("organization").isin(R.NAMED_PRIVATE_ORGS))


def deactivate_private_patterns_pass() -> Pass:
    org = F.col("organization")
    security = _ilike([("organization", R.SECURITY_PATTERN)])
    for exc in R.SECURITY_EXCEPTIONS:
        security = security & ~_ilike([("organization", exc)])
    private = _ilike([("organization", p) for p in R.PRIVATE_ORG_PATTERNS]) | security
    return Pass("deactivate_private_patterns", "deactivate",
                private & ~_ilike(R.PRIVATE_PATTERN_PUBLIC_SIGNALS))


def _by_source(keep_lists: list[tuple[list[str], list[tuple[str, str]]]]) -> Column:
    expr = None
    for sources, keep in keep_lists:
        cond = _source_is(*sources)
        expr = F.when(cond, ~_ilike(keep)) if expr is None else expr.when(cond, ~_ilike(keep))
    return expr.otherwise(F.lit(False))


def deactivate_minor_feeds_pass() -> Pass:
    return Pass("deactivate_minor_feeds", "deactivate", _by_source([
        (["arbeitnow"], R.ARBEITNOW_KEEP),
        (R.THEMUSE_REMOTIVE_SOURCES, R.THEMUSE_REMOTIVE_KEEP),
    ]))


def deactivate_aggregator_residue_pass() -> Pass:
    return Pass("deactivate_aggregator_residue", "deactivate", _by_source([
        (["jooble"], R.JOOBLE_RESIDUE_KEEP),
        (["adzuna"], R.ADZUNA_RESIDUE_KEEP),
    ]))


def deactivate_remaining_feeds_pass() -> Pass:
    return Pass("deactivate_remaining_feeds", "deactivate",
                _source_is(*R.REMAINING_FEEDS_SOURCES) & ~_ilike(R.REMAINING_FEEDS_KEEP))


# The eleven unknown-cleanup passes in order, grouped by the script that ran them.
CLEANUP_STAGES: list[list[str]] = [
    ["reclassify_by_org_name", "deactivate_private_brands"],
    ["reclassify_by_description", "deactivate_unlocated"],
    ["deactivate_no_signal"],
    ["rescue_local_orgs", "deactivate_named_orgs", "deactivate_private_patterns", "deactivate_minor_feeds"],
    ["deactivate_aggregator_residue", "deactivate_remaining_feeds"],
]
CLEANUP_ORDER = [name for stage in CLEANUP_STAGES for name in stage]
TYPE_PASSES = {"reclassify_by_org_name", "reclassify_by_description", "rescue_local_orgs"}

PASS_BUILDERS = {
    "reclassify_by_org_name": reclassify_by_org_name_pass,
    "deactivate_private_brands": deactivate_private_brands_pass,
    "reclassify_by_description": reclassify_by_description_pass,
    "deactivate_unlocated": deactivate_unlocated_pass,
    "deactivate_no_signal": deactivate_no_signal_pass,
    "rescue_local_orgs": rescue_local_orgs_pass,
    "deactivate_named_orgs": deactivate_named_orgs_pass,
    "deactivate_private_patterns": deactivate_private_patterns_pass,
    "deactivate_minor_feeds": deactivate_minor_feeds_pass,
    "deactivate_aggregator_residue": deactivate_aggregator_residue_pass,
    "deactivate_remaining_feeds": deactivate_remaining_feeds_pass,
}


def _fires(p: Pass) -> Column:
    cond = p.value.isNotNull() if p.kind == "type" else p.value
    return (unknown_pool() & cond) if p.pooled else cond


def cascade(jobs: DataFrame, names: list[str], rule_col: str = "rule") -> DataFrame:
    """Apply passes in order as one first-match CASE; ``rule_col`` names the pass that fired."""
    passes = [PASS_BUILDERS[n]() for n in names]
    rule = None
    for p in passes:
        cond = _fires(p)
        rule = F.when(cond, F.lit(p.name)) if rule is None else rule.when(cond, F.lit(p.name))
    out = with_lowered(jobs).withColumn(rule_col, rule)
    new_type = None
    deactivating = [p.name for p in passes if p.kind == "deactivate"]
    for p in passes:
        if p.kind == "type":
            hit = F.col(rule_col) == p.name
            new_type = F.when(hit, p.value) if new_type is None else new_type.when(hit, p.value)
    org_type = new_type.otherwise(F.col("organization_type")) if new_type is not None else F.col("organization_type")
    active = F.when(F.col(rule_col).isin(deactivating), F.lit(False)).otherwise(F.col("is_active"))
    return out.withColumns({"organization_type": org_type, "is_active": active}).drop(*LOWERED.values())


def apply_pass(jobs: DataFrame, name: str) -> DataFrame:
    """One pass alone over the table, with ``changed`` marking the rows it set."""
    out = cascade(jobs, [name], rule_col="_rule")
    return out.withColumn("changed", F.col("_rule").isNotNull()).drop("_rule")


def unknown_cleanup(jobs: DataFrame) -> DataFrame:
    """All eleven passes in order; ``rule`` is the pass that changed the row, else NULL."""
    return cascade(jobs, CLEANUP_ORDER, rule_col="rule")


def reclassify_org_types(jobs: DataFrame) -> DataFrame:
    """Organization-name, description and local-name reclassification; nothing is deactivated."""
    return cascade(jobs, ["reclassify_by_org_name", "reclassify_by_description", "rescue_local_orgs"],
                   rule_col="_rule").drop("_rule")


CENSUS_TYPES = ["federal", "state", "local", "nonprofit", "unknown"]


def census_aggs(type_col: Column, active_col: Column, suffix: str = "") -> list[Column]:
    """Exact census counts over the given type and active columns."""
    active = active_col == F.lit(True)
    aggs = [F.count_if(active & (type_col == t)).alias(f"active_{t}{suffix}") for t in CENSUS_TYPES]
    aggs.append(F.count_if(active).alias(f"total_active{suffix}"))
    aggs.append(F.count_if(active_col == F.lit(False)).alias(f"total_inactive{suffix}"))
    return aggs


def org_type_census(jobs: DataFrame) -> DataFrame:
    """One row: active counts per organization type, total active and total inactive."""
    return jobs.agg(*census_aggs(F.col("organization_type"), F.col("is_active")))


def cleanup_pass_census(jobs: DataFrame) -> DataFrame:
    """Census after each cleanup script (stage 0 is the input), from one scan.

    The cascade tags each row with the pass that changed it.  Rows are counted
    by (stage of that pass, type and flag before, type and flag after), a result
    bounded by the vocabulary, not the data; each stage's census is then read
    from that small table: a row shows its new state from its pass's stage on.
    """
    tagged = unknown_cleanup(jobs.withColumns({"_type0": F.col("organization_type"),
                                               "_active0": F.col("is_active")}))
    stage_of = F.create_map(*[x for i, stage in enumerate(CLEANUP_STAGES, start=1)
                              for n in stage for x in (F.lit(n), F.lit(i))])
    groups = (tagged.select(F.try_element_at(stage_of, F.col("rule")).alias("_stage"), "_type0", "_active0",
                            "organization_type", "is_active")
              .groupBy("_stage", "_type0", "_active0", "organization_type", "is_active")
              .agg(F.count(F.lit(1)).alias("_n")))
    stages = F.sequence(F.lit(0), F.lit(len(CLEANUP_STAGES)))
    per_stage = groups.select(F.explode(stages).alias("stage"), "*")
    applied = F.col("_stage").isNotNull() & (F.col("_stage") <= F.col("stage"))
    t = F.when(applied, F.col("organization_type")).otherwise(F.col("_type0"))
    a = F.when(applied, F.col("is_active")).otherwise(F.col("_active0"))
    n = F.col("_n")
    aggs = [F.sum(F.when((a == F.lit(True)) & (t == ty), n).otherwise(0)).cast("bigint").alias(f"active_{ty}")
            for ty in CENSUS_TYPES]
    aggs.append(F.sum(F.when(a == F.lit(True), n).otherwise(0)).cast("bigint").alias("total_active"))
    aggs.append(F.sum(F.when(a == F.lit(False), n).otherwise(0)).cast("bigint").alias("total_inactive"))
    return per_stage.groupBy("stage").agg(*aggs).orderBy("stage")


# ------------------------------------------------------ table-wide soft deletes


def deactivate_where(jobs: DataFrame, cond: Column) -> DataFrame:
    """Set is_active false on active rows where ``cond`` is true; ``changed`` marks them."""
    hit = is_true("is_active") & cond
    hit = F.coalesce(hit, F.lit(False))
    return jobs.withColumns({
        "changed": hit,
        "is_active": F.when(hit, F.lit(False)).otherwise(F.col("is_active")),
    })


def non_us_condition() -> Column:
    country = F.col("location_country")
    foreign_country = country.isNotNull() & (country != "") & ~F.upper(country).isin(R.US_COUNTRY_NAMES)
    foreign_city = (ilike_any([("location_city", f"%{c}%") for c in R.FOREIGN_CITIES])
                    & (F.col("location_state").isNull() | (F.col("location_state") == "")))
    return foreign_country | foreign_city


def cleanup_non_us_jobs(jobs: DataFrame) -> DataFrame:
    return deactivate_where(jobs, non_us_condition())


def deactivate_missing_country(jobs: DataFrame) -> DataFrame:
    return deactivate_where(jobs, (F.col("location_state") == "") & F.col("location_country").isNull())


def expire_jobs(jobs: DataFrame, as_of) -> DataFrame:
    """Deactivate active rows whose closing date is before ``as_of``; NULL never expires."""
    return deactivate_where(jobs, F.col("closing_date") < F.lit(as_of).cast("timestamp"))


# Reference SQL (DuckDB) for the table-wide soft deletes, over the tables as views.
EXPIRE_JOBS_SQL = """
SELECT id, CASE WHEN is_active AND closing_date < TIMESTAMPTZ '2024-01-15 00:00:00+00' THEN false
                ELSE is_active END AS is_active,
       coalesce(is_active AND closing_date < TIMESTAMPTZ '2024-01-15 00:00:00+00', false) AS changed
FROM jobs
"""

DEACTIVATE_MISSING_COUNTRY_SQL = """
SELECT id, CASE WHEN c THEN false ELSE is_active END AS is_active, c AS changed
FROM (SELECT *, coalesce(is_active AND location_state = '' AND location_country IS NULL, false) AS c FROM jobs)
"""

DEACTIVATE_NAMED_ORGS_SQL = """
SELECT id, CASE WHEN c THEN false ELSE is_active END AS is_active, c AS changed
FROM (SELECT *, coalesce(organization_type = 'unknown' AND is_active AND organization IN (
  'TravelNurseSource', 'LocumJobsNetwork', 'LocumJobsOnline', 'CompHealth', 'DocGo', 'Allied Universal',
  'Allied Universal Inc', 'Inter-Con Security', 'EY', 'Fidelity Investments', 'Citigroup', 'SMBC Group',
  'TD Bank', 'Compass Inc', 'ClearanceJobs', 'Clearance Jobs', 'Booz Allen Hamilton',
  'General Dynamics Information Technology', 'Leidos', 'AECOM', 'Serco', 'ProSidian Consulting', 'Genesis10',
  'MedStar Health', 'Optum', 'Adventist HealthCare', 'AMR', 'Equity Lifestyle Properties',
  'InSite Real Estate LLC', 'Headway', 'DiversityJobs', 'DiversityJobs Inc', 'Confidential'), false) AS c
FROM jobs)
"""

DEACTIVATE_UNLOCATED_SQL = """
SELECT id, CASE WHEN c THEN false ELSE is_active END AS is_active, c AS changed
FROM (SELECT *, coalesce(organization_type = 'unknown' AND is_active AND source IN ('jooble', 'adzuna')
                         AND (location_state IS NULL OR location_state = '')
                         AND (location_city IS NULL OR location_city = '') AND is_remote = false, false) AS c
      FROM jobs)
"""

DEACTIVATE_REMAINING_FEEDS_SQL = """
SELECT id, CASE WHEN c THEN false ELSE is_active END AS is_active, c AS changed
FROM (SELECT *, coalesce(organization_type = 'unknown' AND is_active
        AND source IN ('themuse', 'arbeitnow', 'google_jobs')
        AND NOT (description ILIKE '%government%' OR description ILIKE '%public sector%'
                 OR description ILIKE '%nonprofit%' OR description ILIKE '%501(c)%'
                 OR description ILIKE '%federal%' OR description ILIKE '%municipal%'
                 OR organization ILIKE '%government%' OR organization ILIKE '%public%'
                 OR organization ILIKE '%county%' OR organization ILIKE '%city of%'
                 OR organization ILIKE '%nonprofit%'), false) AS c
      FROM jobs)
"""

CLEANUP_NON_US_JOBS_SQL = """
SELECT id, CASE WHEN c THEN false ELSE is_active END AS is_active, c AS changed
FROM (SELECT *, coalesce(is_active AND (
        (location_country IS NOT NULL AND location_country <> ''
         AND upper(location_country) NOT IN ('US', 'USA', 'UNITED STATES', 'UNITED STATES OF AMERICA'))
        OR ((location_city ILIKE '%london%' OR location_city ILIKE '%manchester%'
             OR location_city ILIKE '%birmingham%' OR location_city ILIKE '%edinburgh%'
             OR location_city ILIKE '%glasgow%' OR location_city ILIKE '%toronto%'
             OR location_city ILIKE '%vancouver%' OR location_city ILIKE '%montreal%'
             OR location_city ILIKE '%ottawa%' OR location_city ILIKE '%calgary%'
             OR location_city ILIKE '%sydney%' OR location_city ILIKE '%melbourne%'
             OR location_city ILIKE '%brisbane%' OR location_city ILIKE '%berlin%'
             OR location_city ILIKE '%paris%' OR location_city ILIKE '%amsterdam%'
             OR location_city ILIKE '%dublin%')
            AND (location_state IS NULL OR location_state = ''))), false) AS c
      FROM jobs)
"""


# ------------------------------------------------ reference SQL (DuckDB, staged)
#
# The statements below restate the passes as the database would run them: one
# UPDATE-like step per class or pass, each reading the previous step, with the
# patterns as plain ILIKE tests.  They are generated from the same rule data and
# check the single-CASE form and the regex folding of the patterns.


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _any_sql(tests: list[tuple[str, str]]) -> str:
    return "(" + " OR ".join(f"{c} ILIKE {_q(p)}" for c, p in tests) + ")"


def _in_sql(values: list[str]) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _pass_steps_sql(name: str) -> list[tuple[str, str, str]]:
    """(condition, column, new value) steps of one pass, in the order they run."""
    src = "source"
    if name == "reclassify_by_org_name":
        return [(_any_sql(t), "organization_type", _q(c)) for c, t in R.ORG_NAME_PASS.items()]
    if name == "reclassify_by_description":
        return [(_any_sql(t), "organization_type", _q(c)) for c, t in R.DESCRIPTION_PASS.items()]
    if name == "rescue_local_orgs":
        prefix = _any_sql([("organization", p) for p in R.LOCAL_NAME_PATTERNS])
        board = f"(organization ILIKE {_q(R.LOCAL_BOARD_PATTERN)} AND {_any_sql(R.LOCAL_BOARD_SIGNALS)})"
        return [(f"organization IN {_in_sql(R.LOCAL_EXACT_NAMES)}", "organization_type", "'local'"),
                (prefix, "organization_type", "'local'"), (board, "organization_type", "'local'")]
    off = "false"
    if name == "deactivate_private_brands":
        brands = _any_sql([("organization", f"%{b}%") for b in R.PRIVATE_BRANDS])
        return [(f"({src} IN {_in_sql(R.PRIVATE_BRAND_SOURCES)} AND {brands})", "is_active", off)]
    if name == "deactivate_unlocated":
        return [(f"((location_state IS NULL OR location_state = '') AND (location_city IS NULL OR location_city = '')"
                 f" AND is_remote = false AND {src} IN {_in_sql(R.UNLOCATED_SOURCES)})", "is_active", off)]
    if name == "deactivate_no_signal":
        return [(f"({src} IN {_in_sql(R.NO_SIGNAL_SOURCES)} AND NOT {_any_sql(R.NO_SIGNAL_KEEP)})", "is_active", off)]
    if name == "deactivate_named_orgs":
        return [(f"organization IN {_in_sql(R.NAMED_PRIVATE_ORGS)}", "is_active", off)]
    if name == "deactivate_private_patterns":
        security = (f"(organization ILIKE {_q(R.SECURITY_PATTERN)}"
                    + "".join(f" AND organization NOT ILIKE {_q(e)}" for e in R.SECURITY_EXCEPTIONS) + ")")
        private = "(" + _any_sql([("organization", p) for p in R.PRIVATE_ORG_PATTERNS]) + f" OR {security})"
        return [(f"({private} AND NOT {_any_sql(R.PRIVATE_PATTERN_PUBLIC_SIGNALS)})", "is_active", off)]
    if name == "deactivate_minor_feeds":
        return [(f"({src} = 'arbeitnow' AND NOT {_any_sql(R.ARBEITNOW_KEEP)})", "is_active", off),
                (f"({src} IN {_in_sql(R.THEMUSE_REMOTIVE_SOURCES)} AND NOT {_any_sql(R.THEMUSE_REMOTIVE_KEEP)})",
                 "is_active", off)]
    if name == "deactivate_aggregator_residue":
        return [(f"({src} = 'jooble' AND NOT {_any_sql(R.JOOBLE_RESIDUE_KEEP)})", "is_active", off),
                (f"({src} = 'adzuna' AND NOT {_any_sql(R.ADZUNA_RESIDUE_KEEP)})", "is_active", off)]
    if name == "deactivate_remaining_feeds":
        return [(f"({src} IN {_in_sql(R.REMAINING_FEEDS_SOURCES)} AND NOT {_any_sql(R.REMAINING_FEEDS_KEEP)})",
                 "is_active", off)]
    raise KeyError(name)


_CARRIED = ["id", "source", "title", "organization", "description", "location_city", "location_state", "is_remote"]


def staged_cleanup_sql(names: list[str], census_after: list[int] | None = None) -> str:
    """SQL running the passes as sequential steps over ``jobs``; with ``census_after``, the stage census.

    Each step sets its column where the row is still an active unknown and the
    step's condition is true, and records the pass name the first time a row changes.
    """
    ctes = ["s0 AS (SELECT " + ", ".join(_CARRIED)
            + ", organization_type, is_active, CAST(NULL AS VARCHAR) AS rule FROM jobs)"]
    k = 0
    pass_end = []
    for name in names:
        for cond, column, value in _pass_steps_sql(name):
            fire = f"(organization_type = 'unknown' AND is_active AND {cond})"
            other = "is_active" if column == "organization_type" else "organization_type"
            ctes.append(
                f"s{k + 1} AS (SELECT " + ", ".join(_CARRIED)
                + f", CASE WHEN {fire} THEN {value} ELSE {column} END AS {column}, {other}, "
                + f"CASE WHEN rule IS NULL AND {fire} THEN {_q(name)} ELSE rule END AS rule FROM s{k})")
            k += 1
        pass_end.append(k)
    head = "WITH " + ",\n".join(ctes) + "\n"
    if census_after is None:
        return head + f"SELECT id, organization_type, is_active, rule FROM s{k}"
    parts = []
    for stage, after in enumerate(census_after):
        step = 0 if after == 0 else pass_end[after - 1]
        parts.append(
            f"SELECT {stage} AS stage, "
            + ", ".join(f"count(*) FILTER (WHERE is_active AND organization_type = '{t}') AS active_{t}"
                        for t in CENSUS_TYPES)
            + ", count(*) FILTER (WHERE is_active) AS total_active, "
            + f"count(*) FILTER (WHERE NOT is_active) AS total_inactive FROM s{step}")
    return head + "\nUNION ALL\n".join(parts)


def single_pass_sql(name: str) -> str:
    column = "organization_type" if name in TYPE_PASSES else "is_active"
    staged = staged_cleanup_sql([name])
    return (f"SELECT c.id, c.{column}, c.rule IS NOT NULL AS changed FROM ({staged}) c")


UNKNOWN_CLEANUP_SQL = staged_cleanup_sql(CLEANUP_ORDER)
CLEANUP_PASS_CENSUS_SQL = staged_cleanup_sql(
    CLEANUP_ORDER, census_after=[0] + [sum(len(st) for st in CLEANUP_STAGES[:i + 1]) for i in range(len(CLEANUP_STAGES))])
RECLASSIFY_ORG_TYPES_SQL = (
    "SELECT c.id, c.organization_type FROM ("
    + staged_cleanup_sql(["reclassify_by_org_name", "reclassify_by_description", "rescue_local_orgs"]) + ") c")
RECLASSIFY_BY_ORG_NAME_SQL = single_pass_sql("reclassify_by_org_name")
RECLASSIFY_BY_DESCRIPTION_SQL = single_pass_sql("reclassify_by_description")
RESCUE_LOCAL_ORGS_SQL = single_pass_sql("rescue_local_orgs")
DEACTIVATE_PRIVATE_BRANDS_SQL = single_pass_sql("deactivate_private_brands")
DEACTIVATE_NO_SIGNAL_SQL = single_pass_sql("deactivate_no_signal")
DEACTIVATE_PRIVATE_PATTERNS_SQL = single_pass_sql("deactivate_private_patterns")
DEACTIVATE_MINOR_FEEDS_SQL = single_pass_sql("deactivate_minor_feeds")
DEACTIVATE_AGGREGATOR_RESIDUE_SQL = single_pass_sql("deactivate_aggregator_residue")


# ------------------------------------------------- by id, and by employer


def deactivate_by_ids(jobs: DataFrame, ids: DataFrame) -> DataFrame:
    """Listings with those soft-deleted whose id stands in the only column of ``ids``.

    ``changed`` is true on the rows this call deactivated.  The list may have any size and
    may hold NULLs, repeats and unknown ids.
    """
    listed = ids.toDF("_id").where("_id IS NOT NULL").distinct()
    hit = F.col("_id").isNotNull()
    return (jobs.join(listed, F.col("id") == F.col("_id"), "left")
            .withColumns({"changed": hit & F.coalesce("is_active", F.lit(True)),
                          "is_active": F.when(hit, False).otherwise(F.col("is_active"))}).drop("_id"))


def unify_employer_types(jobs: DataFrame) -> DataFrame:
    """Active unknown listings take the type on which all typed listings of their employer agree.

    Employers are compared without case and spacing.  ``changed`` is true on the rows filled.
    """
    name = F.trim(F.regexp_replace(F.lower("organization"), r"(?U)\s+", " "))
    typed = jobs.where(F.col("organization_type").isin("federal", "state", "local", "nonprofit") & (name != ""))
    agreed = (typed.groupBy(name.alias("_employer")).agg(F.min("organization_type").alias("_type"), F.max("organization_type").alias("_other"))
              .where("_type = _other").drop("_other"))
    target = is_true("is_active") & (F.col("organization_type") == "unknown") & (name != "")
    # Rows that can't change get keys of their own, so they spread over all tasks of the join.
    keyed = jobs.withColumn("_key", F.when(target, name).otherwise(F.concat(F.lit("\n"), "id")))
    changed = F.col("_type").isNotNull()
    return (keyed.join(agreed, F.col("_key") == F.col("_employer"), "left")
            .withColumns({"changed": changed, "organization_type": F.coalesce("_type", "organization_type")})
            .drop("_key", "_employer", "_type"))


UNIFY_EMPLOYER_TYPES_SQL = r"""
WITH j AS (SELECT *, nullif(trim(regexp_replace(lower(organization), '\s+', ' ', 'g')), '') AS employer FROM jobs),
t AS (SELECT employer, min(organization_type) AS type FROM j
      WHERE organization_type IN ('federal', 'state', 'local', 'nonprofit') AND employer IS NOT NULL
      GROUP BY employer HAVING count(DISTINCT organization_type) = 1)
SELECT id, CASE WHEN hit THEN type ELSE organization_type END AS organization_type, hit AS changed
FROM (SELECT j.id, j.organization_type, t.type,
        coalesce(t.type IS NOT NULL AND j.is_active AND j.organization_type = 'unknown', false) AS hit
      FROM j LEFT JOIN t USING (employer))
"""
