"""Ranking without sending a whole group, or the whole table, to one task.

A plain ``row_number()`` window funnels every row of a group, or with no
grouping every row of the table, through a single task.  Here the rows are
range-partitioned on the full sort key instead, so a large group is spread
over several tasks; each task numbers its own rows in sorted order, and a
small table of per-task counts shifts those numbers into place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.session import ensure_checkpoint_dir


def _sort_key(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_within(df: DataFrame, groups: list[str], order: list[Column | str],
                    name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``groups`` + ``order`` must order rows totally (no two rows tie on all of
    them).  The numbered rows are checkpointed once, so the per-task counts
    and the rows they shift are read from the same stored copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g) for g in groups] + [_sort_key(o) for o in order]
    sorted_rows = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_seq", F.monotonically_increasing_id())
                   .checkpoint())
    task = F.shiftright(F.col("_seq"), 33).alias("_task")
    per_task = (sorted_rows.groupBy(task, *groups)
                .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = sorted_rows.withColumn("_task", F.shiftright(F.col("_seq"), 33)).join(
        offsets.select("_task", *groups, "_first", "_offset"), ["_task", *groups])
    position = F.col("_seq") - F.col("_first") + F.col("_offset") + F.lit(1)
    return joined.withColumn(name, position.cast("long")).drop("_task", "_seq", "_first", "_offset")


def dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add the dense rank of ``value``, highest first; equal values share a rank.

    Distinct values are numbered with :func:`position_within` and joined back.
    The rows are checkpointed first: a mean computed twice may differ in its
    last bit, and would then miss its own rank.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    distinct_values = df.select(value).distinct()
    ranked = position_within(distinct_values, [], [F.col(value).desc()], name)
    return df.join(ranked, value)
