"""Merkle manifest of a table: digests that prove each row unchanged against one root.

Every row is a leaf.  The leaves of a group (a language, say) form a tree in which up to
eight consecutive nodes share a parent, and the groups' roots form one more tree above
them.  All levels are stored as node rows that name their parent, so a row can later be
checked from its own text and its siblings on the way up, without reading the others.

The check is a recursive query: it starts at the leaves as they are now and joins each
step to the next stored parent, until the root is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.llm.numbering import number_rows
from jobstream.session import materialize, run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_BITS = 3             # eight children a node
_FANOUT = 1 << _BITS
_LANE_BITS = 9        # 512 climbing rows share one copy of a stored node
_ABOVE = 100          # levels from here on belong to the tree above the groups

#: Climbs from each run of eight leaves to the root.  ``folded`` holds the digest that each leaf
#: of the run yields at this level, ``siblings`` the stored digests passed on the way.
CLIMB_SQL = f"""
WITH RECURSIVE climb (tree, run, height, level, folded, siblings) AS (
    SELECT tree, run, height, IF(height > 1, 1, {_ABOVE}), folded, '' FROM {{start}}
    UNION ALL
    SELECT tree, run, height, IF(level + 1 = height, {_ABOVE}, level + 1),
           transform(folded, digest -> sha2(concat(array_join(slice(members, 1, slot), ''), digest,
                                                   array_join(slice(members, slot + 2, {_FANOUT}), '')), 256)),
           concat(siblings, array_join(slice(members, 1, slot), ''), array_join(slice(members, slot + 2, {_FANOUT}), ''))
    FROM (SELECT c.*, p.members,
                 CAST(IF(c.level < {_ABOVE}, shiftright(c.run, {_BITS} * (c.level - 1)),
                         shiftright(c.tree, {_BITS} * (c.level - {_ABOVE}))) & {_FANOUT - 1} AS INT) AS slot
          FROM climb c JOIN {{parents}} p
          ON p.tree = c.tree AND p.level = c.level AND p.lane = shiftright(c.run, least({_BITS} * c.level, {_LANE_BITS})))
)
SELECT tree, run, folded, siblings FROM climb WHERE level = {_ABOVE} + {{top}}
"""


@dataclass(frozen=True)
class Manifest:
    """Stored leaves and nodes of a manifest; ``fields`` are the columns that a leaf covers, in order."""

    leaves: DataFrame   # doc_id, tree, size (leaves in the tree), place (from 0), digest
    trees: DataFrame    # tree (number in group order), size, subroot
    nodes: DataFrame    # tree (-1: above the groups), level, node, parent, members (digests), digest
    root: str | None    # null for an empty table
    fields: tuple[str, ...]
    id_col: str


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of the fields, each written as its UTF-8 byte count, a colon and its value, or ``-`` if null."""
    parts = []
    for name in fields:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _grow(leaves: DataFrame, largest: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build the levels above (tree, size, place, digest), one table each; all nodes, and the top of each tree."""
    spark = leaves.sparkSession
    level = leaves.select("tree", "size", F.col("place").alias("node"), "digest")
    schema = "tree long, level int, node long, parent long, members array<string>, digest string"
    nodes, tops = spark.createDataFrame([], schema), level.where("size = 1").select("tree", "digest")
    height = 0
    while largest > 1:
        height, largest = height + 1, -(-largest // _FANOUT)
        runs = (level.where("size > 1").groupBy("tree", F.shiftright("node", _BITS).alias("up"))
                .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("run"))
                .select("tree", F.ceil(F.col("size") / _FANOUT).alias("size"), F.col("up").alias("node"),
                        F.shiftright("up", _BITS).alias("parent"), F.col("run.digest").alias("members")))
        path = f"{folder}/level-{height}"
        runs.withColumn("digest", F.sha2(F.array_join("members", ""), 256)).write.parquet(path)
        level = spark.read.parquet(path)
        nodes = nodes.unionByName(level.withColumn("level", F.lit(height)).drop("size"))
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest"))
    return nodes, tops


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group_col: str = "lang",
                   id_col: str = "doc_id") -> Manifest:
    """Digest every row and store the tree above; other columns of ``docs`` are ignored.

    Within a group, leaves ascend by id and, where ids repeat, by digest; groups ascend by
    value, null first.  Null ids and null fields are digested like any other value.  An
    empty table has no nodes and no root.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "merkle-manifest")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("grp"), row_digest(fields).alias("digest"))
    rows = materialize(rows, spark, "merkle-leaves")
    groups = materialize(number_rows(rows.groupBy("grp").agg(F.count("*").alias("size")), [], ["grp"], "tree"),
                         spark, "merkle-groups")
    placed = number_rows(rows, ["grp"], ["doc_id", "digest"], "place").alias("p")
    leaves = placed.join(groups.alias("g"), F.col("p.grp").eqNullSafe(F.col("g.grp")))
    leaves.select("p.doc_id", "g.tree", "g.size", "p.place", "p.digest").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    n_trees, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes, tops = _grow(leaves, largest, f"{folder}/groups")
    trees = materialize(groups.join(tops, "tree").select("tree", "size", F.col("digest").alias("subroot")),
                        spark, "merkle-trees")
    above, top = _grow(trees.select(F.lit(-1).cast("long").alias("tree"), F.lit(n_trees).alias("size"),
                                    F.col("tree").alias("place"), F.col("subroot").alias("digest")),
                       n_trees, f"{folder}/above")
    root = top.first()
    return Manifest(leaves, trees, nodes.unionByName(above), root and root["digest"], tuple(fields), id_col)


def _lanes(level: int, first: Column, last: Column) -> Column:
    """The lanes of the runs from ``first`` to ``last`` for a climb at ``level``."""
    bits = min(_BITS * level, _LANE_BITS)
    return F.explode(F.sequence(F.shiftright(first, bits), F.shiftright(last, bits)))


def _parents(manifest: Manifest) -> tuple[DataFrame, int]:
    """(tree, level, lane, members) that a run at ``level`` meets next, and the levels above the groups.

    A node high up is the parent of very many runs.  It is therefore repeated for every 512
    runs below it (its lanes), so no join key is met more often.  That adds one row per
    4,096 leaves and level.
    """
    heights = {r["above"]: r["height"] for r in
               manifest.nodes.groupBy((F.col("tree") < 0).alias("above")).agg(F.max("level").alias("height")).collect()}
    trees = manifest.trees.select("tree", F.shiftright(F.col("size") - 1, _BITS).alias("last_run"))
    parts = []
    for level in range(1, heights.get(False, 0)):
        first = F.shiftleft("node", _BITS * level)
        last = F.least(first + (1 << _BITS * level) - 1, F.col("last_run"))
        parts.append(manifest.nodes.where((F.col("tree") >= 0) & (F.col("level") == level + 1)).join(trees, "tree")
                     .select("tree", F.lit(level).alias("level"), _lanes(level, first, last).alias("lane"), "members"))
    for step in range(heights.get(True, 0)):
        node = manifest.nodes.where((F.col("tree") < 0) & (F.col("level") == step + 1)).select("node", "members")
        parts.append(trees.join(node, F.shiftright("tree", _BITS * (step + 1)) == F.col("node"))
                     .select("tree", F.lit(_ABOVE + step).alias("level"),
                             _lanes(_ABOVE, F.lit(0).cast("long"), F.col("last_run")).alias("lane"), "members"))
    empty = manifest.nodes.sparkSession.createDataFrame([], "tree long, level int, lane long, members array<string>")
    return reduce(DataFrame.unionByName, parts, empty), heights.get(True, 0)


def _current_digests(manifest: Manifest, current: DataFrame) -> DataFrame:
    """The manifest's leaves with ``now``, the digest of the row as it is in ``current`` (null if it is gone)."""
    spark = current.sparkSession
    now = current.select(F.col(manifest.id_col).alias("id"), row_digest(manifest.fields).alias("now"))
    now = materialize(now.distinct(), spark, "merkle-current")
    leaves = manifest.leaves.alias("l")
    # A row counts as intact if its id still has its digest; else the id's least digest stands for it.
    same = now.withColumnRenamed("now", "kept").alias("s")
    other = now.groupBy("id").agg(F.min("now").alias("changed")).alias("o")
    return (leaves.join(same, F.col("l.doc_id").eqNullSafe(F.col("s.id")) & (F.col("l.digest") == F.col("s.kept")), "left")
            .join(other, F.col("l.doc_id").eqNullSafe(F.col("o.id")), "left")
            .select("l.*", F.coalesce("s.kept", "o.changed").alias("now")))


def verify_rows(manifest: Manifest, current: DataFrame) -> DataFrame:
    """Check every row of the manifest against the table as it is now.

    Returns per leaf: doc_id, leaf, subroot and root as stored; proof_sha256, the digest of
    all siblings from the leaf's run up to the root; folded_root, the root that follows from
    the current row and the stored siblings; verified, whether it equals the root.  A row
    that is gone has a null folded_root and isn't verified; rows that were added since are
    no leaves and don't appear.
    """
    spark = current.sparkSession
    size = F.col("size")
    # The octal digits of a tree's last place are the levels above its leaves; a lone leaf has none.
    height = F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, _FANOUT))).otherwise(0)
    runs = (_current_digests(manifest, current)
            .groupBy("tree", F.shiftright("place", _BITS).alias("run"))
            .agg(F.first("size").alias("size"),
                 F.sort_array(F.collect_list(F.struct("place", "doc_id", "digest", "now"))).alias("members"))
            .withColumn("height", height))

    def siblings(i: Column) -> tuple[Column, Column]:
        digests = F.col("members.digest")
        return F.array_join(F.slice(digests, F.lit(1), i), ""), F.array_join(F.slice(digests, i + 2, F.lit(_FANOUT)), "")

    def fold(member: Column, i: Column) -> Column:
        before, after = siblings(i)
        return F.when(F.col("size") == 1, member["now"]).otherwise(F.sha2(F.concat(before, member["now"], after), 256))

    runs = materialize(runs.withColumn("folded", F.transform("members", fold)), spark, "merkle-runs")
    parents, top = _parents(manifest)
    parents = materialize(parents, spark, "merkle-parents")
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # the levels are bounded, the rows grow with the table
    try:
        climbed = materialize(spark.sql(CLIMB_SQL.replace("{top}", str(top)), start=runs, parents=parents),
                              spark, "merkle-climb")
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)

    leaf = F.posexplode("members").alias("i", "member")
    rows = (runs.select("tree", "run", "members").join(climbed, ["tree", "run"])
            .select("tree", "members", "folded", "siblings", leaf))
    before, after = siblings(F.col("i"))
    folded = F.get("folded", F.col("i"))
    return (rows.join(manifest.trees.select("tree", "subroot"), "tree")
            .select(F.col("member.doc_id").alias("doc_id"), F.col("member.digest").alias("leaf"), "subroot",
                    F.lit(manifest.root).alias("root"),
                    F.sha2(F.concat(before, after, "siblings"), 256).alias("proof_sha256"),
                    folded.alias("folded_root"), F.coalesce(folded == F.lit(manifest.root), F.lit(False)).alias("verified")))
