"""Loading landing JSON Lines into the document collection, and merging revisions into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.schemas import MOVIE_DOCS
from cinetally.session import new_attempt_dir, newest_committed
from cinetally.sources.movies import parse_movie_lines, read_movies, typed_document_columns
from cinetally.sources.tables import read_table

STATUS = "status"


def split_lines(lines: DataFrame) -> DataFrame:
    """Every landing line once, tagged ``accepted`` (with its parsed document) or ``rejected`` (with its text)."""
    parsed = parse_movie_lines(lines)
    accepted = F.col("accepted")
    movie_id, title, ratings = typed_document_columns()
    return parsed.select(
        "line_id", "file_path", "line_no",
        F.when(~accepted, F.col("value")).alias("value"),
        F.when(accepted, movie_id).alias("movie_id"),
        F.when(accepted, title).alias("title"),
        F.when(accepted, ratings).alias("ratings"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias(STATUS))


def ingest_movie_lines_job(lines: DataFrame, output: str) -> DataFrame:
    """Parse landing lines once and write documents and quarantine in one committed job.

    ``status=accepted`` holds line_id, file_path, line_no and the
    nested document; ``status=rejected`` holds the rejected lines'
    file_path, line_no and text, both inside a folder of this attempt.
    :func:`read_ingested` takes the newest finished attempt, so a rerun takes
    the place of earlier output, and an interrupted run is never read.
    Returns the per-file report read back from what was written.
    """
    split_lines(lines).write.partitionBy(STATUS).parquet(new_attempt_dir(output))
    return per_file_report(read_ingested(lines.sparkSession, output))


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The documents and rejected lines that the last finished ingestion left in ``output``."""
    return spark.read.parquet(newest_committed(spark, output))


def per_file_report(split: DataFrame) -> DataFrame:
    """Per landing file: lines, accepted lines, rejected lines."""
    return split.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col(STATUS) == "accepted").alias("n_accepted"),
        F.count_if(F.col(STATUS) == "rejected").alias("n_rejected"))


def documents_of(split: DataFrame) -> DataFrame:
    return split.where(F.col(STATUS) == "accepted").select("line_id", "file_path", "line_no",
                                                           "movie_id", "title", "ratings")


def quarantine_of(split: DataFrame) -> DataFrame:
    return split.where(F.col(STATUS) == "rejected").select("line_id", "file_path", "line_no", "value")


def upsert_documents(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge parsed revisions into the stored collection by exact movie_id; the largest line_id wins.

    Returns movie_id, title, ratings, source ('stored' or 'line') and the
    winning line_id (null for stored rows).  Revisions are reduced to one
    per id before the merge, so a hot id costs one row per task.
    """
    winner = F.max_by(F.struct("title", "ratings"), "line_id")
    latest = (updates.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
              .agg(winner.alias("_doc"), F.max("line_id").alias("line_id"))
              .select("movie_id", "_doc.title", "_doc.ratings", F.lit("line").alias("source"), "line_id"))
    kept = (stored.join(latest.select("movie_id"), "movie_id", "left_anti")
            .select("movie_id", "title", "ratings", F.lit("stored").alias("source"),
                    F.lit(None).cast("long").alias("line_id")))
    return kept.unionByName(latest)


def upsert_movie_docs_job(spark: SparkSession, stored_path: str, updates: DataFrame, output: str) -> DataFrame:
    """Write the merged collection, tagged as by :func:`upsert_documents`, to ``output`` as the new stored table.

    Applying the same updates to the result again gives the same collection.
    """
    stored = spark.read.schema(MOVIE_DOCS).parquet(stored_path)
    upsert_documents(stored, updates).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def landing_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed landing lines, the revisions to merge into the stored collection."""
    return read_movies(read_table(spark, tables_dir, "movie_lines"))
