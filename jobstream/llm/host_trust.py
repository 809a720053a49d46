"""URL verdicts from host rules and from trust that spreads over links between hosts.

Rules decide the urls they fit.  For the others, two personalised PageRanks run over the
host graph: trust flows from hosts with allowed pages along links, and distrust flows from
hosts with blocked pages against them, since a host that links to bad hosts is suspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.session import load, materialize

#: (verdict, host, path): hold for the host and its subdomains, for paths that start so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)(?:href|src)\s*=\s*[\"']?(?:https?:)?//([^/\"'?#\s>]+)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, in lower case; empty if there is no ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
                        for v, h, p in ordered])


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, links) between different hosts, from a table with host and html.

    Besides the links in the pages, every host is linked both ways with its parent domain,
    which answers for it; so pages without outward links still tie hosts of one domain.
    """
    linked = (pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("dst"))
              .select("src", F.translate("dst", _UPPER, _LOWER).alias("dst")))
    linked = linked.groupBy("src", "dst").agg(F.count("*").alias("links"))
    hosts = linked.select("dst").unionByName(pages.select(F.col("host").alias("dst"))).distinct()
    labels = F.split("dst", r"\.")
    steps = (hosts.where(F.size(labels) > 2).select(labels.alias("labels"), F.explode(F.sequence(F.lit(1), F.size(labels) - 2)).alias("i"))
             .select(F.array_join(F.expr("slice(labels, i, size(labels))"), ".").alias("src"),
                     F.array_join(F.expr("slice(labels, i + 1, size(labels))"), ".").alias("dst")).distinct())
    both = steps.unionByName(steps.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("links", F.lit(1))
    return (linked.unionByName(both).where((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != ""))
            .groupBy("src", "dst").agg(F.sum("links").alias("links")))


def spread_trust(seeds: DataFrame, links: DataFrame, passes: int = 12, damping: float = 0.7) -> DataFrame:
    """(host, trust, distrust) from seeds (host, trust, distrust) over links (src, dst, links).

    Both scores of all hosts sum to one at most; what remains after ``passes`` steps is
    below ``damping ** passes``.  Mass of hosts without links goes back to the seeds.
    """
    spark = seeds.sparkSession
    total = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    share = lambda c, t: (F.col(c) / t if t else F.lit(0.0)).cast("double")
    start = materialize(seeds.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
                        .select("host", share("trust", total[0]).alias("trust"), share("distrust", total[1]).alias("distrust")),
                        spark, "host-trust")
    forward = links.select(F.col("src").alias("host"), F.col("dst").alias("to"), "links", F.lit(True).alias("forward"))
    backward = links.select(F.col("dst").alias("host"), F.col("src").alias("to"), "links", F.lit(False).alias("forward"))
    both = forward.unionByName(backward)
    degree = both.groupBy("host", "forward").agg(F.sum("links").alias("degree"))
    edges = materialize(both.join(degree, ["host", "forward"])
                        .select("host", "to", "forward", (F.col("links") / F.col("degree")).alias("share")), spark, "host-trust")
    scores = start
    for step in range(1, passes + 1):
        moved = (edges.join(scores, "host")
                 .select(F.col("to").alias("host"),
                         F.when(F.col("forward"), F.col("trust") * F.col("share")).otherwise(0.0).alias("trust"),
                         F.when(F.col("forward"), 0.0).otherwise(F.col("distrust") * F.col("share")).alias("distrust")))
        scaled = lambda df, by: df.select("host", (F.col("trust") * by).alias("trust"), (F.col("distrust") * by).alias("distrust"))
        scores = (scaled(moved, damping).unionByName(scaled(start, 1 - damping))
                  .groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
        if step % 3 == 0 or step == passes:
            scores = materialize(scores, spark, "host-trust")
    return scores


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, tolerance: float = 1.0) -> DataFrame:
    """Every page's host, path, rule, verdict, trust and distrust.

    Without a rule, a url is blocked if its host's distrust is over ``tolerance`` times
    its trust.  A url that is null or has no host has no scores and is allowed, as are
    hosts that neither score reaches.
    """
    spark = pages.sparkSession
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    narrow = judged.select("page_id", "host", "path", "rule.rule", "rule.verdict")
    seeds = narrow.where("verdict is not null").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("trust"), F.count_if(F.col("verdict") == "block").alias("distrust"))
    scores = spread_trust(seeds, materialize(host_links(judged), spark, "host-links"))
    doubt = F.coalesce(F.col("distrust") > F.col("trust") * tolerance, F.lit(False))
    return narrow.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(doubt, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    prepare_corpus(spark)
    return judge_urls(load(spark, data_dir, "pages"))
