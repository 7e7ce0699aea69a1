"""Key/value text output: ``key<TAB>value`` lines sorted by key, no header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def key_value_lines(result: DataFrame, key: str, value: str) -> DataFrame:
    """One ``value STRING`` line per row, globally sorted by key in byte order.

    The sort range-partitions the rows, so part files in name order, each
    read top to bottom, give the keys in ascending order.  Doubles print as
    Java does (4.0, 1.0E7).
    """
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    return result.select(F.col(key).alias("_key"), line.alias("value")).orderBy("_key").select("value")


def write_key_value_text(result: DataFrame, key: str, value: str, path: str,
                         single_file: bool = False) -> None:
    """Write ``result`` as sorted tab-separated text into a new folder.

    Fails if ``path`` exists.  The output committer writes the ``_SUCCESS``
    marker only after every part file is in place.  ``single_file`` funnels
    the sorted rows through one task, which is only sensible for small results.
    """
    lines = key_value_lines(result, key, value)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def read_key_value_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read written key/value text back as ``position BIGINT, line STRING``.

    ``position`` numbers the lines from 1 in part-file name order, each file
    top to bottom.  Lines keep their order within a file split, so each split
    is numbered on its own and shifted by the sizes of the splits before it;
    only the small per-split table is ordered globally.
    """
    rows = (spark.read.text(path)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_seq")))
    splits = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block",
                            F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_file", "_block").orderBy("_seq")
    numbered = rows.withColumn("_row", F.row_number().over(within))
    return (numbered.join(offsets, ["_file", "_block"])
            .select((F.col("_offset") + F.col("_row")).cast("long").alias("position"), "line"))
