"""Jobs over a table folder that write their results, run to completion, and return what they wrote.

Each run writes under a fresh folder below ``spark.checkpoint.dir`` (shared
storage on a cluster) and returns a DataFrame reading the written result.
Streaming jobs are run with the available-now trigger: they process every
file present, commit, and stop; the next run picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import collection, titles, updates
from cinetally.operators import events as event_ops
from cinetally.operators.release import well_rated, write_release
from cinetally.operators.words import word_count as count_words
from cinetally.plans import ingest
from cinetally.session import new_run_dir
from cinetally.sources import sinks
from cinetally.sources.tables import read_table, stream_path
from cinetally.streaming import events as SE
from cinetally.streaming import landing as SL
from cinetally.streaming import text as ST
from cinetally.streaming.keyed_table import read_current


def _events_source(tables_dir: str) -> str:
    return stream_path(f"{tables_dir.rstrip('/')}/rating_events.parquet")


def write_key_value_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the corpus written as sorted ``word<TAB>n`` text, read back with line positions."""
    out = new_run_dir(spark, "word-count-text")
    sinks.write_key_value_text(count_words(read_table(spark, tables_dir, "corpus_lines")), "word", "n", out)
    return sinks.read_key_value_lines(spark, out)


WORD_COUNT_TEXT_LINES_SQL = r"""
SELECT row_number() OVER (ORDER BY word) AS position, word || chr(9) || CAST(n AS VARCHAR) AS line
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
      GROUP BY word)
"""


def ingest_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing lines into documents and quarantine; report per file."""
    out = new_run_dir(spark, "ingest")
    return ingest.ingest_movie_lines_job(read_table(spark, tables_dir, "movie_lines"), out)


def upsert_movie_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored collection with the landing revisions merged in, tagged by where each document came from."""
    return ingest.upsert_movie_docs_job(spark, f"{tables_dir.rstrip('/')}/movie_docs.parquet",
                                        ingest.landing_updates(spark, tables_dir), new_run_dir(spark, "movie-docs"))


def fold_events_into_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored collection brought up to date with the rating feed, and export it as JSON Lines."""
    run = new_run_dir(spark, "folded-docs")
    folded = updates.fold_events(read_table(spark, tables_dir, "movie_docs"), read_table(spark, tables_dir, "rating_events"))
    folded.write.mode("errorifexists").parquet(f"{run}/movie_docs.parquet")
    written = read_table(spark, run, "movie_docs")
    updates.write_json_lines(written, f"{run}/export")
    return written


def movie_doc_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the landing lines changes in the stored collection."""
    merged = upsert_movie_docs(spark, tables_dir)
    return updates.document_changes(read_table(spark, tables_dir, "movie_docs"), merged.where("source = 'line'"))


ERASED_USER = 10


def erase_user(spark: SparkSession, tables_dir: str, user: int = ERASED_USER) -> DataFrame:
    """Write all three tables without one user's ratings, and report what was removed."""
    return write_without_user(spark, tables_dir, new_run_dir(spark, "erased"), user)


def write_without_user(spark: SparkSession, tables_dir: str, output: str, user: int) -> DataFrame:
    """Write the tables of ``tables_dir`` without the user's ratings to the new folder ``output``; returns the counts per table."""
    tables = [read_table(spark, tables_dir, name) for name in ("movie_docs", "movie_lines", "rating_events")]
    movies, lines, events = tables
    updates.erase_from_documents(movies, user).write.mode("errorifexists").parquet(f"{output}/movie_docs.parquet")
    updates.erase_from_lines(lines, user).write.mode("errorifexists").parquet(f"{output}/movie_lines.parquet")
    updates.erase_from_events(events, user).write.mode("errorifexists").parquet(f"{output}/rating_events.parquet")
    return updates.count_users_ratings(*tables, user)


def standardise_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the collection with one common title for titles that differ in form only, for the per-title jobs to read."""
    run = new_run_dir(spark, "standard-titles")
    standard = titles.standardise_titles(read_table(spark, tables_dir, "movie_docs"))
    (standard.select("movie_id", F.col("standard_title").alias("title"), "ratings", F.col("title").alias("stored_title"))
     .write.mode("errorifexists").parquet(f"{run}/movie_docs.parquet"))
    return read_table(spark, run, "movie_docs").select("movie_id", F.col("stored_title").alias("title"), F.col("title").alias("standard_title"))


def publish_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the current ratings of users and movies with at least five, under codes for the users."""
    run = new_run_dir(spark, "release")
    current = event_ops.current_ratings(read_table(spark, tables_dir, "rating_events")).select("movie_id", "userId", "rating")
    return write_release(well_rated(current), f"{run}/ratings", f"{run}-user-codes")


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write quarantined rows as a Parquet table at a new ``path`` and return the written table."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def invalid_rating_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rating entries with an unusable user id or rating, written to a quarantine table."""
    rows = collection.invalid_rating_entries(read_table(spark, tables_dir, "movie_docs"))
    return write_quarantine(rows, new_run_dir(spark, "invalid-entries"))


def orphan_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events naming no stored movie, written to a quarantine table."""
    rows = event_ops.orphan_rating_events(read_table(spark, tables_dir, "rating_events"),
                                          read_table(spark, tables_dir, "movie_docs"))
    return write_quarantine(rows, new_run_dir(spark, "orphan-events"))


def stream_ingest_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-ingest")
    source = stream_path(f"{tables_dir.rstrip('/')}/movie_lines.parquet")
    SL.start_stream_ingest_movie_lines(spark, source, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return ingest.per_file_report(spark.read.parquet(f"{run}/out"))


def dedup_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dedup-events")
    SE.start_dedup_rating_events(spark, _events_source(tables_dir), f"{run}/events",
                                 f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/events").select(
        "event_id", "movie_id", "userId", "rating", "op", "event_time", "ingest_time")


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "current-ratings")
    SE.start_current_ratings(spark, _events_source(tables_dir), f"{run}/current",
                             f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/current", "movie_id string, userId string, rating double, updated_at timestamp")


def streaming_ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ratings-per-user")
    SE.start_streaming_ratings_per_user(spark, _events_source(tables_dir), f"{run}/counts",
                                        f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/counts", "userId string, n long")


def streaming_movie_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "movie-means")
    SE.start_streaming_movie_means(spark, _events_source(tables_dir), f"{run}/out",
                                   f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/out/means", "movie_id string, n_ratings long, avg_rating double")


def stream_high_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "high-rated-titles")
    movies = read_table(spark, tables_dir, "movie_docs")
    SE.start_stream_high_rated_titles(spark, _events_source(tables_dir), movies, f"{run}/out",
                                      f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/out/titles", "title string, avg_rating double, n_ratings long")


def hourly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "hourly-counts")
    SE.start_hourly_rating_counts(spark, _events_source(tables_dir), f"{run}/counts",
                                  f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/counts", "window_start timestamp, movie_id string, n long")


def hourly_counts_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "hourly-on-time")
    SE.start_hourly_counts_on_time(spark, _events_source(tables_dir), f"{run}/counts",
                                   f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/counts").select("window_start", "movie_id", F.col("n").cast("long"))


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "word-count")
    source = stream_path(f"{tables_dir.rstrip('/')}/corpus_lines.parquet")
    ST.start_streaming_word_count(spark, source, f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return read_current(spark, f"{run}/counts", "word string, n long")
