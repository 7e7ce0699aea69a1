"""What the rating feed says over time: when titles were rated high, and which movie users rate next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.time import utc_day
from cinetally.operators.events import rating_history

TOLERANCE = 1e-9


def high_rated_title_periods(events: DataFrame, movies: DataFrame, min_avg: float = 4.0) -> DataFrame:
    """When each title's current ratings averaged ``min_avg`` or more: title, high_from, high_to (null if they still do), n_ratings at the start.

    Every rating adds to its title's sum and number when it begins to hold
    and takes both back when it ends.  These changes are summed up by title
    and moment, then by title and day.  The days give each moment what came
    before its day, so no task has to go through all of a title's moments.  A
    period begins or ends where the mean before a moment and after it lie on
    different sides of the limit.  NaN and infinite ratings are left out.
    """
    held = rating_history(events).where(~F.isnan("rating") & (F.abs("rating") != float("inf")))
    titled = held.join(movies.where(F.col("title").isNotNull()).select("movie_id", "title"), "movie_id")
    change = lambda at, sign: F.struct(F.col(at).alias("at"), (sign * F.col("rating")).alias("total"), F.lit(sign).alias("n"))
    moments = (titled.select("title", F.inline(F.array(change("valid_from", 1), change("valid_to", -1)))).where(F.col("at").isNotNull())
               .groupBy("title", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).withColumn("day", utc_day("at")))
    earlier_days = Window.partitionBy("title").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before")
    days = (moments.groupBy("title", "day").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .select("title", "day", before("total"), before("n")))

    so_far = Window.partitionBy("title", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = moments.join(days, ["title", "day"]).select(
        "title", "at", "total", "n", (F.sum("total").over(so_far) + F.col("total_before")).alias("total_now"),
        (F.sum("n").over(so_far) + F.col("n_before")).alias("n_now"))

    def is_high(total: Column, n: Column) -> Column:
        return F.when(n > 0, total / n > min_avg - TOLERANCE).otherwise(F.lit(False))

    high = is_high(F.col("total_now"), F.col("n_now"))
    turns = sums.withColumn("high", high).where(
        F.col("high") != is_high(F.col("total_now") - F.col("total"), F.col("n_now") - F.col("n")))
    in_order = Window.partitionBy("title").orderBy("at")
    return turns.withColumn("high_to", F.lead("at").over(in_order)).where("high").select(
        "title", F.col("at").alias("high_from"), "high_to", F.col("n_now").alias("n_ratings"))


def next_rated_movies(events: DataFrame, k: int = 10) -> DataFrame:
    """For every movie the ``k`` movies that most users rated next: movie_id, rank, next_movie_id, n_users.

    A user's path holds each movie once, where they first rated it.  Paths
    are put in order by user and day; the last movie of a day is followed by the
    first one of the user's next day, so long paths are spread over tasks.
    """
    rated = events.where((F.col("op") == "rate") & F.col("rating").isNotNull())
    path = (rated.groupBy("userId", "movie_id").agg(F.min(F.struct("event_time", "event_id")).alias("first"))
            .withColumn("day", utc_day("first.event_time")))
    by_day = Window.partitionBy("userId").orderBy("day")
    days = path.groupBy("userId", "day").agg(F.min_by("movie_id", "first").alias("opens")).select(
        "userId", "day", F.lead("opens").over(by_day).alias("next_day"))
    in_day = Window.partitionBy("userId", "day").orderBy("first")
    steps = (path.withColumn("in_day", F.lead("movie_id").over(in_day)).join(days, ["userId", "day"])
             .select("movie_id", F.coalesce("in_day", "next_day").alias("next_movie_id")).where(F.col("next_movie_id").isNotNull()))
    most_first = Window.partitionBy("movie_id").orderBy(F.desc("n_users"), "next_movie_id")
    return (steps.groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("n_users"))
            .withColumn("rank", F.row_number().over(most_first)).where(F.col("rank") <= k)
            .select("movie_id", "rank", "next_movie_id", "n_users"))


NEXT_RATED_MOVIES_SQL = """
WITH firsts AS (
  SELECT userId, movie_id, min(struct_pack(t := event_time, i := event_id)) AS f
  FROM rating_events WHERE op = 'rate' AND rating IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT movie_id, lead(movie_id) OVER (PARTITION BY userId ORDER BY f) AS next_movie_id FROM firsts
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, next_movie_id) AS rank, next_movie_id, count(*) AS n_users
FROM steps WHERE next_movie_id IS NOT NULL GROUP BY movie_id, next_movie_id QUALIFY rank <= 10
"""
