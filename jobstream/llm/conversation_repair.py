"""Repair of damaged conversations with the cheapest edits, however long a conversation is.

A well-formed conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn.  Turns can be kept, deleted, given another role, or inserted.  The least
cost from each turn to the end depends only on the role before it, so it is found backwards
with four numbers a turn.

A conversation of n turns is cut into blocks of about the square root of n.  Only the costs
at the ends of blocks are stored (the checkpoints); those inside a block are computed again
when the edits are chosen, walking forward.  Blocks are worked on independently, and what is
gathered per conversation is one short row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from jobstream.llm.numbering import number_rows
from jobstream.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_START, _SYSTEM, _USER, _ASSISTANT = range(4)            # the role of the last turn so far
_FOLLOWING = (_USER, _USER, _ASSISTANT, _USER)            # the role that may be inserted next
_ROLE_NAMES = ("", "system", "user", "assistant")
_FAR = 1 << 50
_BLANKS = r"\x20\x09-\x0D"
_MATRIX = "array<array<bigint>>"
_EDITS = "edits string, steps array<struct<i: int, inserted: string, role: string, stays: boolean>>"

# A turn's code: s, u, a or o (another role), in capitals if its text breaks off; x must go.


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs per role before, when turns may be inserted first."""
    user = min(costs[_USER], INSERT + costs[_ASSISTANT])
    assistant = min(costs[_ASSISTANT], INSERT + costs[_USER])
    return [min(costs[_START], INSERT + user), min(costs[_SYSTEM], INSERT + user), user, assistant]


END = _with_inserts([0, _FAR, _FAR, 0])


def _keeps(code: str, state: int) -> int | None:
    """The state after keeping a turn, or None where its role doesn't fit."""
    if code in "sS":
        return _SYSTEM if state == _START else None
    wanted = {"u": _USER, "a": _ASSISTANT}.get(code.lower())
    return wanted if wanted == _FOLLOWING[state] else None


def _choices(code: str, state: int, after: list[int]) -> Iterator[tuple[str, int, int]]:
    """(edit, state after it, least cost) for one turn, by the edit's letter."""
    yield "D", state, DELETE + after[state]
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        if (kept := _keeps(code, state)) is not None:
            yield "K", kept, extra + after[kept]
        yield "R", _FOLLOWING[state], REROLE + extra + after[_FOLLOWING[state]]


def costs_before(codes: str, after: list[int]) -> list[list[int]]:
    """Least costs before every turn of a block, by state, and ``after`` itself as the last."""
    costs = [list(after)]
    for code in reversed(codes):
        costs.append(_with_inserts([min(c for _, _, c in _choices(code, s, costs[-1])) for s in range(4)]))
    return costs[::-1]


def walk(codes: str, after: list[int], state: int) -> tuple[list[str], int]:
    """The cheapest edits of a block, the ASCII-least where several cost the same, and the state they lead to.

    One text per turn holds its edits' letters; one more holds the inserts after the last turn,
    which only the end of a conversation (``after`` is END) needs.
    """
    costs, edits = costs_before(codes, after), []
    for i, code in enumerate(codes):
        here = ""
        while True:
            least = costs[i][state]
            choices = [(e, s) for e, s, c in _choices(code, state, costs[i + 1]) if c == least]
            if INSERT + costs[i][_FOLLOWING[state]] == least:
                choices.append(("I", _FOLLOWING[state]))
            edit, state = min(choices)
            here += edit
            if edit != "I":
                break
        edits.append(here)
    tail = ""
    while list(after) == END and after[state]:
        tail, state = tail + "I", _FOLLOWING[state]
    return [*edits, tail], state


def _block_costs(codes: pd.Series) -> pd.Series:
    """Costs through a block, from each state before it to each state after it."""
    ends = [[0 if s == e else _FAR for s in range(4)] for e in range(4)]
    return codes.map(lambda c: [list(row) for row in zip(*(costs_before(c, end)[0] for end in ends))])


def _checkpoints(blocks: pd.Series) -> pd.Series:
    """From a conversation's block costs, the least costs to its end after every block."""
    def backwards(costs):
        after = [END]
        for block in reversed(list(costs)[1:]):
            after.append([min(_FAR, *(int(c) + a for c, a in zip(row, after[-1]))) for row in block])
        return after[::-1]
    return blocks.map(backwards)


def _exits(codes: pd.Series, after: pd.Series) -> pd.Series:
    """The state after a block for each state before it."""
    return pd.Series([[walk(c, [int(x) for x in a], s)[1] for s in range(4)] for c, a in zip(codes, after)], dtype=object)


def _entries(exits: pd.Series) -> pd.Series:
    """The state in which a conversation reaches each of its blocks."""
    def forwards(blocks):
        states = [_START]
        for block in list(blocks)[:-1]:
            states.append(int(block[states[-1]]))
        return states
    return exits.map(forwards)


def _edits(codes: pd.Series, after: pd.Series, entry: pd.Series) -> pd.DataFrame:
    """The edits of a block as letters, and what they leave: inserted lines, and each turn's role if it changes."""
    out = []
    for block, costs, state in zip(codes, after, entry):
        edits, _ = walk(block, [int(c) for c in costs], state)
        steps = []
        for i, here in enumerate(edits):
            lines, role = [], None
            for edit in here:
                if edit == "K":
                    state = _keeps(block[i], state)
                elif edit != "D":
                    state = _FOLLOWING[state]
                    if edit == "I":
                        lines.append(_ROLE_NAMES[state] + ":")
                    else:
                        role = _ROLE_NAMES[state]
            stays = here[-1:] in ("K", "R")
            if lines or stays:
                steps.append({"i": i, "inserted": "\n".join(lines) if lines else None, "role": role, "stays": stays})
        out.append(("".join(edits), steps))
    return pd.DataFrame(out, columns=["edits", "steps"])


def _plan_edits(blocks: DataFrame) -> DataFrame:
    """Add ``after`` (costs to the end) and ``entry`` (state before) to blocks of (conv_id, block, blocks, codes)."""
    def per_conversation(rows: DataFrame, value: str, found: Callable, kind: str, name: str) -> DataFrame:
        rows = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", value))).alias("all"))
                 .select("conv_id", F.pandas_udf(found, kind)(F.col(f"all.{value}")).alias("found")))
        return rows.select("conv_id", F.posexplode("found").alias("block", name))

    end = F.array(*[F.lit(c).cast("long") for c in END])
    short = blocks.where("blocks = 1").withColumns({"after": end, "entry": F.lit(_START)})
    long = blocks.where("blocks > 1")
    after = per_conversation(long.withColumn("costs", F.pandas_udf(_block_costs, _MATRIX)("codes")), "costs",
                             _checkpoints, _MATRIX, "after")
    long = materialize(long.join(after, ["conv_id", "block"]), blocks.sparkSession, "conversation-checkpoints")
    entry = per_conversation(long.withColumn("exits", F.pandas_udf(_exits, "array<int>")("codes", "after")), "exits",
                             _entries, "array<int>", "entry")
    return short.unionByName(long.join(entry, ["conv_id", "block"]))


def _hash_in_order(parts: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's parts, joined by newlines in block order, reading one part at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for key, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(part.as_py())
            yield _pairs(done)
        if digest:
            yield _pairs([(conv, digest.hexdigest())])

    def _pairs(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.select("conv_id", F.col("part").cast("binary")).mapInArrow(run, "conv_id long, repaired_sha256 string")


def _lasts(text: Column) -> Column:
    """The last character of a text that isn't white space; empty if there is none."""
    return F.right(F.regexp_replace(text, f"[{_BLANKS}]+$", ""), F.lit(1))


def repair_conversations(turns: DataFrame, least_block: int = 64) -> DataFrame:
    """Report and repair every conversation of (conv_id, turn, role, text); other columns are ignored.

    Turns are taken by number, null first; turns that share a number by role, then text.  A
    null role or text counts as one space, and a role other than system, user or assistant
    (told by its first letter) can't be kept.  A turn is at fault if it has no text (blank),
    else if its role and text came earlier (duplicate), else if its text doesn't end with
    ``.``, ``!`` or ``?`` (truncated).  Blank and duplicate turns are deleted.

    Returns per conversation: gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbouring turns whose roles don't follow each other), cost, audit (the
    letters of the edits Delete, Insert, Keep and Rerole, in order) and repaired_sha256 (of
    the ``role:text`` lines that result).  Rows without a conv_id belong to no conversation.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumn("digest", F.sha2("text", 256))
    last = _lasts(F.col("text"))
    rows = turns.select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("opening"), "digest",
                        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("truncated"))
    rows = materialize(number_rows(rows, ["conv_id"], ["turn", "role", "opening", "digest"], "place").drop("opening"),
                       spark, "conversation-turns")

    same = ["conv_id", "role", "digest"]
    repeated = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    sizes = rows.groupBy("conv_id").agg(
        F.greatest(F.lit(least_block), F.ceil(F.sqrt(F.count("*")))).alias("width"), F.count("*").alias("n"))
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = (rows.join(repeated, same, "left").join(sizes, "conv_id")
            .withColumn("duplicate", ~F.col("blank") & F.coalesce(F.col("place") > F.col("first"), F.lit(False)))
            .withColumn("truncated", F.col("truncated") & ~F.col("duplicate"))
            .withColumn("code", F.when(F.col("blank") | F.col("duplicate"), "x")
                        .when(F.col("truncated"), F.upper(code)).otherwise(code))
            .withColumns({"block": F.floor(F.col("place") / F.col("width")).cast("int"), "initial": initial,
                          "blocks": F.ceil(F.col("n") / F.col("width")).cast("int"),
                          "i": (F.col("place") % F.col("width")).cast("int")}))
    rows = materialize(rows.select("conv_id", "turn", "role", "digest", "blank", "duplicate", "truncated", "code",
                                   "initial", "block", "blocks", "i"), spark, "conversation-turns")

    number = lambda name: F.sum(F.col(name).cast("long")).alias(name)
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        number("blank"), number("duplicate"), number("truncated"))

    text_of = lambda name: F.array_join(F.col(f"turns.{name}"), "")
    blocks = (rows.groupBy("conv_id", "block", "blocks")
              .agg(F.sort_array(F.collect_list(F.struct("i", "code", "initial"))).alias("turns"))
              .select("conv_id", "block", "blocks", text_of("code").alias("codes"), text_of("initial").alias("initials")))
    blocks = materialize(blocks, spark, "conversation-blocks")
    plan = _plan_edits(blocks).withColumn("plan", F.pandas_udf(_edits, _EDITS)("codes", "after", "entry"))
    plan = materialize(plan.select("conv_id", "block", "codes", "initials", "plan.*"), spark, "conversation-edits")

    # Neighbours across the edge of a block count too.
    before = F.lag(F.right("initials", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("block"))
    roles = F.concat(before, "initials")
    legal = sum(F.regexp_count(roles, F.lit(f"{a}(?={b})")) for a, b in ("su", "ua", "au"))
    truncated_left = F.size(F.filter("steps", lambda s: s["stays"] & F.substring("codes", s["i"] + 1, F.lit(1)).rlike("[SUAO]")))
    letters = lambda letter: F.regexp_count("edits", F.lit(letter))
    cost = (letters("D") * DELETE + letters("I") * INSERT + letters("R") * REROLE + truncated_left * TRUNCATED)
    edits = (plan.select("conv_id", "block", "edits", cost.alias("cost"), (F.length(roles) - 1 - legal).alias("illegal"))
             .groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                     F.sort_array(F.collect_list(F.struct("block", "edits"))).alias("all"))
             .select("conv_id", "illegal", "cost", F.array_join("all.edits", "").alias("audit")))

    steps = plan.select("conv_id", "block", F.explode("steps").alias("step")).select("conv_id", "block", "step.*")
    left = (rows.select("conv_id", "block", "i", F.col("role").alias("old_role"), "digest")
            .join(steps.where("stays"), ["conv_id", "block", "i"]))
    texts = turns.groupBy("conv_id", F.col("role").alias("old_role"), "digest").agg(F.first("text").alias("text"))
    lines = (left.join(texts, ["conv_id", "old_role", "digest"])
             .select("conv_id", "block", "i",
                     F.concat_ws("\n", "inserted", F.concat(F.coalesce("role", "old_role"), F.lit(":"), "text")).alias("line"))
             .unionByName(steps.where("NOT stays").select("conv_id", "block", "i", F.col("inserted").alias("line"))))
    parts = (lines.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("i", "line"))).alias("all"))
             .select("conv_id", "block", F.array_join("all.line", "\n").alias("part")))
    return (faults.join(edits, "conv_id").join(_hash_in_order(parts), "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
