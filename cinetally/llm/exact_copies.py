"""Exact copies of whole texts, however many there are of one text."""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.common import column, packed, stored
from cinetally.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"


def without_blanks(text: Column) -> Column:
    """``text`` with all ASCII blanks deleted; an empty text for null."""
    return reduce(lambda left, blank: F.replace(left, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(without_blanks(text), 256))


def best_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int | None = None) -> DataFrame:
    """One row per distinct text: its SHA-256 ``digest``, ``keep_id`` and ``group_size``, the number of its copies.

    Copies are combined in three steps, each of which compares the texts in
    full beside their digests.  Every task first combines the copies that it
    reads itself.  What is left of a text is dealt out by a salt, the number of the
    task it comes from, so that a text in every task meets in ``salts``
    places.  The winners of these then meet in one place, ``salts`` rows of a
    text at most.  By default ``salts`` is the square root of the number of
    shuffle partitions, so both steps bring together about as many rows.

    Different texts with equal digests would fail the job.
    """
    spark = docs.sparkSession
    salts = salts or isqrt(int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    doc_id, text = column(id_col), column(text_col)
    order = F.struct((-F.char_length(F.coalesce(text, F.lit("")))).alias("shortness"), doc_id.isNull().alias("unnamed"), doc_id.alias("id"))
    rows = docs.select(_digest(text).alias("digest"), without_blanks(text).alias("content"), order.alias("best"),
                       (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n"))
    whole = salted.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    clash = F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long")
    return (whole.groupBy("digest")
            .agg(F.min("best").alias("best"), F.when(F.count(F.lit(1)) == 1, F.sum("n")).otherwise(clash).alias("group_size"))
            .select("digest", F.col("best.id").alias("keep_id"), "group_size"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document the copy of its text that stays.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal if nothing but ASCII blanks tells them apart.  Of equal
    texts the longest before blanks are deleted stays, of these the one with
    the smallest id.

    A null text counts as an empty one, and all empty texts are equal.  A
    document without id stays only if no copy has an id.  Rows that repeat an
    id and its text are counted one by one and marked alike;
    :func:`drop_copies` leaves one of them.  An empty table gives an empty
    result.
    """
    best = stored(best_copies(docs, id_col, text_col), "best-copies")
    members = docs.select(column(id_col).alias(id_col), _digest(column(text_col)).alias("digest"))
    return members.join(best, "digest").select(
        id_col, "keep_id", "group_size", column(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`mark_copies` keeps, one row for each text, with their columns unchanged."""
    best = stored(best_copies(docs, id_col, text_col), "best-copies").select("digest", F.col("keep_id").alias("_keep"))
    rows = docs.select(packed(docs).alias("row"), column(id_col).alias("_id"), _digest(column(text_col)).alias("digest"),
                       F.char_length(column(text_col)).alias("_length"))
    kept = rows.join(best, (rows["digest"] == best["digest"]) & F.col("_id").eqNullSafe(F.col("_keep")), "left_semi")
    longest = F.max_by("row", F.coalesce("_length", F.lit(0)))
    return kept.groupBy("digest").agg(longest.alias("row")).select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


EXACT_COPIES_SQL = r"""
WITH plain AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents
), best AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size FROM plain
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM best
"""
