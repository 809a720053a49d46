"""Positions of rows in sorted order, counted without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstream.session import materialize


def number_rows(rows: DataFrame, group: Sequence[str], order: Sequence[str], position: str) -> DataFrame:
    """Add ``position``, each row's place from 0 within its group, ascending by ``order`` with nulls first.

    Rows are sorted across tasks by ranges, so a group of any size is spread over many of
    them; only the number of rows that each task holds of a group is then added up.  Rows
    that are equal in all of these columns take consecutive places in no stated order.
    With no group columns, the whole table is one group.
    """
    spark, keys = rows.sparkSession, [*group, *order]
    ranged = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()))
    ranged = materialize(ranged, spark, "numbered-rows").withColumn("_task", F.shiftright("_at", 33))
    held = ranged.groupBy("_task", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_held"))
    # One row per task and group, of which there are at most as many as tasks and groups together.
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
    ranged, held = ranged.alias("r"), held.alias("h")
    same = F.col("r._task") == F.col("h._task")
    for name in group:
        same &= F.col(f"r.{name}").eqNullSafe(F.col(f"h.{name}"))
    place = F.col("r._at") - F.col("h._first") + F.col("h._before")
    return ranged.join(held, same).select(*[F.col(f"r.{c}") for c in rows.columns], place.alias(position))
