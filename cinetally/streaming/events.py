"""Streaming jobs over rating events arriving as Parquet files.

Re-deliveries are dropped by remembering the ids seen, so every event counts
once however late it arrives.  A feed that bounds its lateness can say so:
ids older than that are then forgotten, and events later than that are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinetally.functions.time import utc_hour
from cinetally.operators.events import deciding_events, high_rated_titles_from_current, movie_means
from cinetally.schemas import RATING_EVENTS
from cinetally.streaming import start_query
from cinetally.streaming.keyed_table import append_changes, changed_keys, read_current

CURRENT_KEYS = ["movie_id", "userId"]
CURRENT_RATINGS = "movie_id string, userId string, rating double, updated_at timestamp"


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating events from the Parquet files under ``source`` (a folder or a glob), as they land."""
    reader = spark.readStream.schema(RATING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def unique_events(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each event once, remembering seen ids for good, or for ``lateness`` of event time if given."""
    if lateness is None:
        return events.dropDuplicates(["event_id"])
    return events.withWatermark("event_time", lateness).dropDuplicates(["event_id", "event_time"])


def start_dedup_rating_events(spark: SparkSession, source: str, output: str, checkpoint: str,
                              lateness: str | None = None, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every new event once to the Parquet events table at ``output``."""
    unique = unique_events(event_stream(spark, source, max_files_per_trigger), lateness)
    writer = unique.writeStream.format("parquet").outputMode("append").option("path", output)
    return start_query(spark, writer, checkpoint, trigger)


def start_current_ratings(spark: SparkSession, source: str, output: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None,
                          on_batch=None) -> StreamingQuery:
    """Keep ``output`` holding each user's current rating of each movie.

    The state keeps, per (movie, user), the deciding event so far (latest
    event time, then event id); a late event can still win.  Each batch
    sets the pairs decided by a 'rate' and deletes those decided by an
    'unrate'.  ``on_batch(changed, batch_id)`` may derive more tables from the
    new state of ``output``; ``changed`` holds the pairs set or deleted.  They
    are read from ``output``, as every use of the batch itself would go
    through its events and the state again.
    """
    decided = deciding_events(event_stream(spark, source, max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rated_at = F.when(F.col("_d.op") == "rate", F.col("_d.event_time"))
        rows = batch.select(*CURRENT_KEYS, "_d.rating", rated_at.alias("updated_at"))
        append_changes(output, batch_id, rows, CURRENT_KEYS, removed=F.col("updated_at").isNull())
        if on_batch is not None:
            on_batch(changed_keys(batch.sparkSession, output, batch_id), batch_id)

    writer = decided.writeStream.outputMode("update").foreachBatch(apply)
    return start_query(spark, writer, checkpoint, trigger)


def start_streaming_movie_means(spark: SparkSession, source: str, output: str, checkpoint: str,
                                trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<output>/means`` holding count and mean of each movie's current ratings.

    Each batch writes the movies that it touched, from ``<output>/current``.
    """
    means_root = f"{output}/means"

    def refresh(changed: DataFrame, batch_id: int) -> None:
        touched = changed.select("movie_id").distinct()
        current = read_current(changed.sparkSession, f"{output}/current", CURRENT_RATINGS)
        # Means come first, so that the join meets one row a movie and not its ratings.
        stats = touched.join(movie_means(current), "movie_id", "left")
        append_changes(means_root, batch_id, stats, ["movie_id"], removed=F.col("n_ratings").isNull())

    return start_current_ratings(spark, source, f"{output}/current", checkpoint, trigger,
                                 max_files_per_trigger, on_batch=refresh)


def start_stream_high_rated_titles(spark: SparkSession, source: str, movies: DataFrame, output: str,
                                   checkpoint: str, min_avg: float = 4.0, trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<output>/titles`` holding titles whose pooled current ratings average at least ``min_avg``.

    Changed (movie, user) pairs are joined with the stored documents to find
    the titles they touch; only those titles are recomputed.
    """
    titles_root = f"{output}/titles"
    titled = movies.where(F.col("title").isNotNull()).select("movie_id", "title")

    def refresh(changed: DataFrame, batch_id: int) -> None:
        touched = changed.select("movie_id").distinct().join(titled, "movie_id").select("title").distinct()
        docs = titled.join(touched, "title", "left_semi")
        current = (read_current(changed.sparkSession, f"{output}/current", CURRENT_RATINGS)
                   .join(docs.select("movie_id"), "movie_id", "left_semi"))
        stats = touched.join(high_rated_titles_from_current(current, docs, min_avg), "title", "left")
        append_changes(titles_root, batch_id, stats, ["title"], removed=F.col("n_ratings").isNull())

    return start_current_ratings(spark, source, f"{output}/current", checkpoint, trigger,
                                 max_files_per_trigger, on_batch=refresh)


def _merge_counts(output: str, keys: list[str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_changes(output, batch_id, batch, keys)
    return apply


def start_streaming_ratings_per_user(spark: SparkSession, source: str, output: str, checkpoint: str,
                                     lateness: str | None = None, trigger: dict | None = None,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``output`` holding the number of distinct 'rate' events per user."""
    events = unique_events(event_stream(spark, source, max_files_per_trigger), lateness)
    counts = events.where(F.col("op") == "rate").groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_merge_counts(output, ["userId"]))
    return start_query(spark, writer, checkpoint, trigger)


def start_hourly_rating_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                               lateness: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``output`` holding distinct 'rate' events per movie and event hour; late events update their window."""
    events = unique_events(event_stream(spark, source, max_files_per_trigger), lateness)
    counts = (events.where(F.col("op") == "rate")
              .groupBy(F.window("event_time", "1 hour"), "movie_id").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"), "movie_id", "n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_merge_counts(output, ["window_start", "movie_id"]))
    return start_query(spark, writer, checkpoint, trigger)


def start_hourly_counts_on_time(spark: SparkSession, source: str, output: str, checkpoint: str,
                                close_after_hours: int = 2, file_delay: str = "3 hours", trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append to ``output`` one count per movie and event hour, once, when the window closes.

    A window [s, s + 1h) closes ``close_after_hours`` after it ends; an event
    counts if it was ingested before that.  On-time events are stamped with
    their window's close and late ones with their arrival, and the watermark
    follows these stamps at a distance of ``file_delay``.  Files may land that
    much out of order; raise it for slower feeds.  An event whose file lands
    after its window was emitted is lost, as each window is emitted once.
    """
    open_hours = 1 + close_after_hours
    closes = utc_hour("event_time") + F.make_dt_interval(hours=F.lit(open_hours))
    # The filter reads the stamp itself, so it stays behind the watermark and late events move the watermark on.
    events = (event_stream(spark, source, max_files_per_trigger)
              .withColumn("clock", F.greatest(closes, "ingest_time"))
              .withWatermark("clock", file_delay)
              .where((F.col("op") == "rate") & (F.col("clock") > F.col("ingest_time")))
              .dropDuplicates(["event_id", "clock"]))
    counts = (events.groupBy("clock", "movie_id").agg(F.count(F.lit(1)).alias("n"))
              .select((F.col("clock") - F.make_dt_interval(hours=F.lit(open_hours))).alias("window_start"), "movie_id", "n"))
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", output)
    return start_query(spark, writer, checkpoint, trigger)
