"""Batch analytics over the rating event stream (``rating_events``).

Re-delivered events are whole-row copies sharing an ``event_id``.  Where a
count must see each event once, events are first de-duplicated by a shuffle
keyed on ``event_id`` (uniform, so immune to hot users or movies) and only then
grouped; where a result is a maximum, copies are harmless and no
de-duplication is needed.  Because copies are equal in every column, filters
apply before the de-duplication and it keeps only the columns a query reads.
Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.time import utc_day, utc_hour, utc_month

MICROS_PER_SECOND = 1_000_000
SESSION_GAP_SECONDS = 30 * 60


EVENT_COLUMNS = ["event_id", "movie_id", "userId", "rating", "op", "event_time", "ingest_time"]


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """Each event once, with ``event_id`` and ``columns`` (default: every event column).

    Copies of an event are equal in every column, so the distinct projected
    rows are exactly one per event.  Grouping on the kept columns is a hash
    aggregation with an empty buffer (a per-event ``first()`` would need a
    sort of the whole stream), each task drops its local copies before the
    shuffle, and filters on those columns are pushed below it to the scan.
    """
    kept = ["event_id", *[c for c in (columns or EVENT_COLUMNS) if c != "event_id"]]
    return events.select(*kept).distinct()


DISTINCT_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) * FROM rating_events
"""


def deciding_events(events: DataFrame) -> DataFrame:
    """Per (movie_id, userId), the latest event by event_time then event_id; 'rate' events without a rating are ignored.

    A maximum over (event_time, event_id, ...) is order-insensitive and
    idempotent, so arrival order and re-deliveries cannot change it, and the
    partial aggregation collapses a hot pair inside each task.
    """
    relevant = events.where(~((F.col("op") == "rate") & F.col("rating").isNull()))
    latest = F.max(F.struct("event_time", "event_id", "op", "rating")).alias("_d")
    return relevant.groupBy("movie_id", "userId").agg(latest)


def current_ratings(events: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the deciding event if it is a 'rate'; none after an 'unrate'."""
    return (deciding_events(events).where(F.col("_d.op") == "rate")
            .select("movie_id", "userId", F.col("_d.rating").alias("rating"),
                    F.col("_d.event_time").alias("updated_at")))


CURRENT_RATINGS_SQL = """
SELECT movie_id, userId, rating, event_time AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, userId ORDER BY event_time DESC, event_id DESC) AS k
  FROM rating_events WHERE NOT (op = 'rate' AND rating IS NULL)
) WHERE k = 1 AND op = 'rate'
"""


def rating_history(events: DataFrame) -> DataFrame:
    """Every rating with the period in which it held: movie_id, userId, rating, valid_from, valid_to (null if it still holds).

    Of the events of one moment the one with the greatest id counts, which
    also drops re-deliveries, and arrival order doesn't matter.  Events that
    leave a rating as it is start no new period.  The periods that still hold
    are the rows of :func:`current_ratings`.  One user's events on one movie
    are put in order by one task, one row per moment.
    """
    relevant = events.where(~((F.col("op") == "rate") & F.col("rating").isNull()))
    state = F.struct("event_id", (F.col("op") == "rate").alias("rated"), F.when(F.col("op") == "rate", F.col("rating")).alias("rating"))
    moments = relevant.groupBy("movie_id", "userId", "event_time").agg(F.max(state).alias("_s")).select(
        "movie_id", "userId", "event_time", F.struct("_s.rated", "_s.rating").alias("_s"))
    in_order = Window.partitionBy("movie_id", "userId").orderBy("event_time")
    changes = moments.withColumn("_before", F.lag("_s").over(in_order)).where(~F.col("_s").eqNullSafe(F.col("_before")))
    return (changes.withColumn("valid_to", F.lead("event_time").over(in_order)).where("_s.rated")
            .select("movie_id", "userId", "_s.rating", F.col("event_time").alias("valid_from"), "valid_to"))


RATING_HISTORY_SQL = """
WITH moments AS (
  SELECT DISTINCT ON (movie_id, userId, event_time) movie_id, userId, event_time, CASE WHEN op = 'rate' THEN rating END AS rating
  FROM rating_events WHERE NOT (op = 'rate' AND rating IS NULL)
  ORDER BY movie_id, userId, event_time, event_id DESC
), changes AS (
  SELECT * FROM moments
  QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY movie_id, userId ORDER BY event_time)
)
SELECT movie_id, userId, rating, event_time AS valid_from, valid_to
FROM (SELECT *, lead(event_time) OVER (PARTITION BY movie_id, userId ORDER BY event_time) AS valid_to FROM changes)
WHERE rating IS NOT NULL
"""


def _rated(events: DataFrame, *columns: str) -> DataFrame:
    """Distinct 'rate' events that carry a rating, with ``columns``."""
    rated = events.where((F.col("op") == "rate") & F.col("rating").isNotNull())
    return distinct_events(rated, *columns)


def movie_daily_ratings(events: DataFrame) -> DataFrame:
    """Per movie and event day: number and mean of distinct 'rate' events with a rating."""
    return (_rated(events, "movie_id", "event_time", "rating")
            .groupBy("movie_id", utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


MOVIE_DAILY_RATINGS_SQL = """
SELECT movie_id, CAST(event_time AS DATE) AS day, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE op = 'rate' AND rating IS NOT NULL GROUP BY 1, 2
"""


def rolling_7day_movie_counts(events: DataFrame) -> DataFrame:
    """Per movie and day with events: that day's count and the count over the seven days ending that day.

    The window runs over one row per (movie, day), so a movie's window holds
    at most one row per calendar day, however many events it has.
    """
    daily = (_rated(events, "movie_id", "event_time")
             .groupBy("movie_id", utc_day("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_day")))
    day_number = F.unix_date("day")
    week = Window.partitionBy("movie_id").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("movie_id", "day", "n_day", F.sum("n_day").over(week).cast("long").alias("n_7d"))


ROLLING_7DAY_MOVIE_COUNTS_SQL = """
WITH d AS (
  SELECT movie_id, CAST(event_time AS DATE) AS day, count(*) AS n_day
  FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
  WHERE op = 'rate' AND rating IS NOT NULL GROUP BY 1, 2
)
SELECT movie_id, day, n_day,
       sum(n_day) OVER (PARTITION BY movie_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS n_7d
FROM d
"""


def user_activity_span(events: DataFrame) -> DataFrame:
    """Per user: first and last event time, distinct events, distinct movies."""
    per_movie = (distinct_events(events, "userId", "movie_id", "event_time").groupBy("userId", "movie_id")
                 .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                      F.count(F.lit(1)).alias("_n")))
    return per_movie.groupBy("userId").agg(
        F.min("_first").alias("first_event_time"), F.max("_last").alias("last_event_time"),
        F.sum("_n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_movies"))


USER_ACTIVITY_SPAN_SQL = """
SELECT userId, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS n_events, count(DISTINCT movie_id) AS n_movies
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events) GROUP BY userId
"""


def late_event_report(events: DataFrame) -> DataFrame:
    """Per arrival day: rows, distinct events, distinct events over an hour late, and the worst delay in whole seconds."""
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    per_event = (events.groupBy(utc_day("ingest_time").alias("day"), "event_id")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.max(delay).alias("_delay")))
    return per_event.groupBy("day").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("_delay") > 3600 * MICROS_PER_SECOND).alias("n_late"),
        F.floor(F.max("_delay") / MICROS_PER_SECOND).cast("long").alias("max_delay_seconds"))


LATE_EVENT_REPORT_SQL = """
SELECT CAST(ingest_time AS DATE) AS day, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) AS n_late,
       max(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000))::BIGINT AS max_delay_seconds
FROM rating_events GROUP BY 1
"""


def user_rating_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per user: a new one starts at the first event and after more than ``gap_seconds`` of silence.

    Events are ordered only within (user, hour) buckets, so a very active
    user is spread over many tasks.  Each bucket is summarised by its first
    and last event time and its last start found inside it; a window over a
    user's bucket summaries (one row per active hour) decides whether a
    bucket opens a session and which start a bucket inherits when it
    continues a session begun earlier.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    # Copies of an event share its user and bucket, so one shuffle on (user, bucket) both meets the
    # copies for de-duplication and places each bucket for the ordering window.  The explicit filter
    # on the never-null keys makes the join's inferred filters redundant, so both uses of these rows
    # plan the same exchange and Spark reuses it: the events are read and shuffled once.
    keyed = (events.where(F.col("userId").isNotNull())
             .select("userId", "event_id", "event_time", utc_hour("event_time").alias("_bucket"))
             .where(F.col("_bucket").isNotNull()))
    ev = (keyed.repartition("userId", "_bucket").distinct()
          .withColumn("_t", F.unix_micros("event_time")))
    in_bucket = Window.partitionBy("userId", "_bucket").orderBy("_t", "event_id")
    ev = ev.withColumn("_prev", F.lag("_t").over(in_bucket))
    inner_start = F.when(F.col("_t") - F.col("_prev") > gap, F.col("_t"))
    buckets = ev.groupBy("userId", "_bucket").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.max(inner_start).alias("_inner"))
    by_bucket = Window.partitionBy("userId").orderBy("_bucket")
    opens = F.coalesce(F.col("_lo") - F.lag("_hi").over(by_bucket) > gap, F.lit(True))
    buckets = buckets.withColumn("_opens", opens)
    last_start = F.coalesce("_inner", F.when(F.col("_opens"), F.col("_lo")))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("userId", "_bucket", "_opens", F.max(last_start).over(earlier).alias("_carry"))
    starts = F.when(F.col("_prev").isNull(), F.when(F.col("_opens"), F.col("_t"))).otherwise(inner_start)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = (ev.join(buckets, ["userId", "_bucket"])
          .withColumn("_session", F.coalesce(F.max(starts).over(running), F.col("_carry"))))
    return (ev.groupBy("userId", "_session")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"))
            .select("userId", "session_start", "session_end", "n_events"))


USER_RATING_SESSIONS_SQL = """
WITH e AS (
  SELECT userId, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
  WINDOW w AS (PARTITION BY userId ORDER BY event_time, event_id)
), k AS (
  SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY event_time, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM e
)
SELECT userId, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events
FROM k GROUP BY userId, sid
"""


def daily_active_raters(events: DataFrame) -> DataFrame:
    """Per event day: distinct users and distinct events."""
    per_user = (distinct_events(events, "event_time", "userId")
                .groupBy(utc_day("event_time").alias("day"), "userId")
                .agg(F.count(F.lit(1)).alias("_n")))
    return per_user.groupBy("day").agg(F.count(F.lit(1)).alias("n_users"),
                                       F.sum("_n").cast("long").alias("n_events"))


DAILY_ACTIVE_RATERS_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT userId) AS n_users, count(*) AS n_events
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events) GROUP BY 1
"""


def orphan_rating_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct events whose movie_id matches no stored document.

    The anti join on movie_id comes first, so only the few orphans are
    de-duplicated; adaptive execution broadcasts the document ids only once
    their measured size is small, and splits a hot movie's partition otherwise.
    """
    return distinct_events(events.join(movies.select("movie_id"), "movie_id", "left_anti"))


ORPHAN_RATING_EVENTS_SQL = """
SELECT event_id, movie_id, userId, rating, op, event_time, ingest_time
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE movie_id NOT IN (SELECT movie_id FROM movie_docs)
"""


def hourly_rating_counts(events: DataFrame) -> DataFrame:
    """Distinct 'rate' events per movie and whole UTC hour of event time, however late they arrived."""
    rate = distinct_events(events.where(F.col("op") == "rate"), "event_time", "movie_id")
    return (rate.groupBy(utc_hour("event_time").alias("window_start"), "movie_id")
            .agg(F.count(F.lit(1)).alias("n")))


HOURLY_RATING_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, movie_id, count(*) AS n
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events) WHERE op = 'rate' GROUP BY 1, 2
"""


def hourly_counts_on_time(events: DataFrame, close_after_hours: int = 2) -> DataFrame:
    """As :func:`hourly_rating_counts`, counting only events that arrived before their window closed."""
    window_start = utc_hour("event_time")
    closes = window_start + F.make_interval(hours=F.lit(1 + close_after_hours))
    on_time = (F.col("op") == "rate") & (F.col("ingest_time") < closes)
    rate = distinct_events(events.where(on_time), "event_time", "movie_id")
    return rate.groupBy(window_start.alias("window_start"), "movie_id").agg(F.count(F.lit(1)).alias("n"))


HOURLY_COUNTS_ON_TIME_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, movie_id, count(*) AS n
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE op = 'rate' AND ingest_time < date_trunc('hour', event_time) + INTERVAL 3 HOUR GROUP BY 1, 2
"""


def ratings_per_user_from_events(events: DataFrame) -> DataFrame:
    """Distinct 'rate' events per user."""
    return (distinct_events(events.where(F.col("op") == "rate"), "userId").groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n")))


STREAMING_RATINGS_PER_USER_SQL = """
SELECT userId, count(DISTINCT event_id) AS n FROM rating_events WHERE op = 'rate' GROUP BY userId
"""


def movie_means(current: DataFrame) -> DataFrame:
    """Per movie: number and mean of current ratings."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


STREAMING_MOVIE_MEANS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id
"""


def high_rated_titles_from_current(current: DataFrame, movies: DataFrame, min_avg: float = 4.0) -> DataFrame:
    """Titles whose pooled current ratings average at least ``min_avg``; movies without a titled document drop out."""
    titled = movies.where(F.col("title").isNotNull()).select("movie_id", "title")
    return (current.join(titled, "movie_id").groupBy("title")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
            .where(F.col("avg_rating") >= F.lit(min_avg)))


STREAM_HIGH_RATED_TITLES_SQL = f"""
SELECT title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ({CURRENT_RATINGS_SQL}) c JOIN movie_docs USING (movie_id)
WHERE title IS NOT NULL GROUP BY title HAVING avg(rating) >= 4.0
"""


LATE_AFTER_SECONDS = 3600


def _titled(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("title").isNotNull()).select("movie_id", "title")


def title_monthly_trend(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title and calendar month of event time: distinct 'rate' events with a rating, and their mean.

    Events are first reduced to one (count, sum) row per (movie, month), so
    the join to titles sees at most six rows a movie for half a year of
    events, and a heavily rated movie is collapsed by partial aggregation
    before any shuffle.  Events of unknown or untitled movies drop out.
    """
    per_movie = (_rated(events, "movie_id", "event_time", "rating")
                 .groupBy("movie_id", utc_month("event_time").alias("month"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    return (per_movie.join(_titled(movies), "movie_id").groupBy("title", "month")
            .agg(F.sum("_n").cast("long").alias("n"), F.sum("_s").alias("_s"))
            .select("title", "month", "n", (F.col("_s") / F.col("n")).alias("avg_rating")))


TITLE_MONTHLY_TREND_SQL = """
SELECT title, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events) JOIN movie_docs USING (movie_id)
WHERE op = 'rate' AND rating IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2
"""


def rating_drift_by_arrival(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival day: count and mean of on-time and of late distinct 'rate' events, and late minus on-time.

    An event is late when it arrived more than ``late_after_seconds`` after
    it happened.  A feed whose late deliveries are biased shows as a steady
    non-zero drift.
    """
    late = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) > late_after_seconds * MICROS_PER_SECOND
    on_time_rating = F.when(~late, F.col("rating"))
    late_rating = F.when(late, F.col("rating"))
    rated = _rated(events, "rating", "event_time", "ingest_time")
    per_day = rated.groupBy(utc_day("ingest_time").alias("day")).agg(
        F.count(on_time_rating).alias("n_on_time"), F.avg(on_time_rating).alias("avg_on_time"),
        F.count(late_rating).alias("n_late"), F.avg(late_rating).alias("avg_late"))
    return per_day.withColumn("drift", F.col("avg_late") - F.col("avg_on_time"))


RATING_DRIFT_BY_ARRIVAL_SQL = """
WITH r AS (
  SELECT *, ingest_time > event_time + INTERVAL 1 HOUR AS late
  FROM (SELECT DISTINCT ON (event_id) * FROM rating_events) WHERE op = 'rate' AND rating IS NOT NULL
)
SELECT CAST(ingest_time AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS n_on_time, avg(rating) FILTER (WHERE NOT late) AS avg_on_time,
       count(*) FILTER (WHERE late) AS n_late, avg(rating) FILTER (WHERE late) AS avg_late,
       avg(rating) FILTER (WHERE late) - avg(rating) FILTER (WHERE NOT late) AS drift
FROM r GROUP BY 1
"""


def user_favourite_titles(events: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best titles by current rating (a title's best over its movies), ties by title.

    The rank filter is planned as a group limit: every task keeps at most
    ``k`` rows of each user before the shuffle on user, so a user who rated
    a large share of all movies sends ``k`` rows a task, not all of them.
    """
    per_title = (current_ratings(events).join(_titled(movies), "movie_id")
                 .groupBy("userId", "title").agg(F.max("rating").alias("rating")))
    order = Window.partitionBy("userId").orderBy(F.col("rating").desc(), F.col("title").asc())
    return (per_title.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("userId", F.col("rank").cast("int").alias("rank"), "title", "rating"))


USER_FAVOURITE_TITLES_SQL = f"""
WITH t AS (
  SELECT userId, title, max(rating) AS rating
  FROM ({CURRENT_RATINGS_SQL}) c JOIN movie_docs USING (movie_id)
  WHERE title IS NOT NULL GROUP BY 1, 2
)
SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY rating DESC, title) AS INTEGER) AS rank,
       title, rating
FROM t QUALIFY rank <= 10
"""


def monthly_user_retention(events: DataFrame) -> DataFrame:
    """Per first-activity month (cohort) and calendar month: users of the cohort active that month.

    Any event counts as activity.  Users are reduced to their distinct active
    months first (re-deliveries share an event time, so they change
    nothing); the cohort is the least of a user's months, a window over at
    most one row per month, so a user with millions of events is a handful
    of rows by then.
    """
    active = (events.where(F.col("userId").isNotNull())
              .select("userId", utc_month("event_time").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("userId")).alias("cohort_month")
    return (active.select(cohort, "month").groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("n_users")))


MONTHLY_USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('month', event_time) AS DATE) AS month FROM rating_events),
c AS (SELECT userId, min(month) AS cohort_month FROM a GROUP BY userId)
SELECT cohort_month, month, count(*) AS n_users FROM a JOIN c USING (userId) GROUP BY 1, 2
"""


def raters_like_user(events: DataFrame, user_id: str = "10", min_shared: int = 3) -> DataFrame:
    """Users sharing at least ``min_shared`` currently rated movies with ``user_id``, and how closely they agree.

    The user's current ratings (at most one row per movie) are joined on
    movie with everyone's current ratings and reduced per other user: the
    number of shared movies and the mean absolute difference of the two
    ratings.  Linear in the ratings; adaptive execution splits the join
    partition of a heavily rated movie.
    """
    current = current_ratings(events).select("movie_id", "userId", "rating")
    theirs = current.where(F.col("userId") == F.lit(user_id)).select(
        "movie_id", F.col("rating").alias("_their_rating"))
    return (current.where(F.col("userId") != F.lit(user_id)).join(theirs, "movie_id")
            .groupBy("userId").agg(F.count(F.lit(1)).alias("n_shared"),
                                   F.avg(F.abs(F.col("rating") - F.col("_their_rating"))).alias("mean_abs_diff"))
            .where(F.col("n_shared") >= min_shared))


RATERS_LIKE_USER_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}), t AS (SELECT movie_id, rating FROM c WHERE userId = '10')
SELECT c.userId, count(*) AS n_shared, avg(abs(c.rating - t.rating)) AS mean_abs_diff
FROM c JOIN t USING (movie_id) WHERE c.userId <> '10' GROUP BY c.userId HAVING count(*) >= 3
"""
