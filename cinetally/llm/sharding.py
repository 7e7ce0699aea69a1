"""Contiguous shards of near-equal bytes, from prefix sums over the whole corpus."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.llm.common import column, packed
from cinetally.sources.tables import read_table

ROW_OVERHEAD = 16
RANGES_PER_PARTITION = 4


def _in_ranges(rows: DataFrame) -> DataFrame:
    """Add ``_range``: ranges of about equal row counts in the order of ``_key``, then ``text_crc32``.

    The bounds are found in one pass over the keys alone.  A key that many
    rows share is a bound several times over; its rows are dealt to as many
    ranges by their checksum.
    """
    ranges = RANGES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    (found,) = rows.agg(F.percentile_approx("_key", shares, 100 * ranges)).first()
    times = Counter(found or [])
    after = {math.nextafter(key, math.inf) for key, n in times.items() if n > 1}
    edges = [-math.inf, *sorted((set(times) | after | {0.0}) - {-math.inf})]
    parts = [max(times[key], 1) for key in edges]
    by_key = Bucketizer(splits=[*edges, math.inf], inputCol="_key", outputCol="_keys")
    by_checksum = Bucketizer(splits=[i + part / n for i, n in enumerate(parts) for part in range(n)] + [math.inf],
                             inputCol="_place", outputCol="_range")
    return by_checksum.transform(by_key.transform(rows).withColumn("_place", F.col("_keys") + F.col("text_crc32") / F.lit(2.0 ** 32)))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every document.

    Documents stand in one global order: by id, then by checksum of the text.
    A document weighs the UTF-8 bytes of its text plus 16.  The order is cut
    into ranges, also among rows that share one id or have none; the totals of the ranges give each range the number of
    bytes before it, and a running sum inside the range gives each document
    its place in the whole.  Cutting that line at equal distances yields
    contiguous shards whose sizes differ by about one document at most.
    ``slot`` counts the documents of a shard from 0 without gaps.

    Rows cross the network once.  Only the totals of the ranges, whose number
    is fixed beforehand, are broadcast.  A null text weighs 16 and has the
    checksum of no bytes; null ids come first; repeated rows each get a slot;
    an empty table gives an empty result.  Columns already named like an
    added one are replaced.
    """
    text = F.coalesce(column(text_col), F.lit(""))
    key = F.coalesce(column(id_col).cast("double"), F.lit(float("-inf")))
    rows = _in_ranges(docs.select(
        packed(docs, "size", "text_crc32", "shard", "slot").alias("row"), column(id_col).alias("_id"), key.alias("_key"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))

    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
               .select("_range", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                       F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                       F.sum("_bytes").over(Window.partitionBy()).alias("_total")))
    inside = Window.partitionBy("_range").orderBy(F.col("_id").asc_nulls_first(), "text_crc32", "size")
    through = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(F.broadcast(offsets), "_range").select(
        "row", "size", "text_crc32", "_total",
        (F.col("_bytes_before") + F.sum("size").over(through)).alias("_end"),
        (F.col("_rows_before") + F.row_number().over(inside)).alias("_row"))
    # A document belongs to the shard that holds its middle byte.
    shard = F.expr(f"((2 * _end - size) * {int(shards)}) div (2 * _total)").cast("int")
    sharded = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    firsts = sharded.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (sharded.join(F.broadcast(firsts), "shard")
            .select("row.*", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in 40 shards of near-equal bytes, as a manifest without the texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
