"""Reports over a stored movie collection (``movie_id, title, ratings``).

A *usable* rating is a non-null, non-NaN rating of a non-null entry; values
off the half-star scale are kept.  Whatever can be computed inside one
document (its own mean, its distinct raters, its quality counts) is computed
with array functions in place, so only one row per document, not one row per
entry, reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.ratings import (CANONICAL_ID_PATTERN, HALF_STAR_SCALE, array_mean,
                                         denoted_integer, entry_ratings, is_usable,
                                         whole_part)
from cinetally.operators.documents import flatten_ratings
from cinetally.operators.ranking import dense_rank_desc, position_within
from cinetally.operators.words import top_k

# Shared DuckDB fragment: one row per non-null entry of movie_docs.
ENTRIES_CTE = """
e AS (
  SELECT movie_id, title, pos, r.userId AS userId, r.rating AS rating FROM (
    SELECT movie_id, title, generate_subscripts(ratings, 1) - 1 AS pos, unnest(ratings) AS r FROM movie_docs
  ) WHERE r IS NOT NULL
), u AS (
  SELECT * FROM e WHERE rating IS NOT NULL AND NOT isnan(rating)
)"""


def _doc_usable(movies: DataFrame) -> DataFrame:
    usable = entry_ratings("ratings", nan_counts=False)
    return movies.select("movie_id", "title", "ratings", usable.alias("_usable"))


def _doc_stats(movies: DataFrame) -> DataFrame:
    """Per document: usable count, sum and own mean."""
    u = F.col("_usable")
    return _doc_usable(movies).select(
        "movie_id", "title",
        F.coalesce(F.size(u), F.lit(0)).alias("_n"),
        F.aggregate(u, F.lit(0.0), lambda a, x: a + x).alias("_sum"),
        array_mean(u).alias("_mean"))


def title_stats(movies: DataFrame) -> DataFrame:
    """Per non-null title: n_docs, n_ratings and the pooled mean of usable ratings (null when none)."""
    return (_doc_stats(movies).where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("_n").cast("long").alias("n_ratings"),
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("double")).alias("avg_rating")))


def title_rating_summary(movies: DataFrame, min_avg: float = 4.0) -> DataFrame:
    """One row per title: documents, usable ratings, pooled mean, documents whose own mean passes
    ``min_avg``, and the sum of own means truncated toward zero.  A NaN mean passes no threshold."""
    stats = _doc_stats(movies).where(F.col("title").isNotNull())
    return stats.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("_n").cast("long").alias("n_ratings"),
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("double")).alias("avg_rating"),
        F.count_if((F.col("_mean") >= F.lit(min_avg)) & ~F.isnan("_mean")).alias("n_docs_high"),
        F.coalesce(F.sum(whole_part(F.col("_mean"))), F.lit(0.0)).alias("truncated_sum"))


TITLE_RATING_SUMMARY_SQL = f"""
WITH {ENTRIES_CTE}, d AS (
  SELECT m.movie_id, m.title, count(u.rating) AS n, sum(u.rating) AS s, avg(u.rating) AS mean
  FROM movie_docs m LEFT JOIN u USING (movie_id) GROUP BY m.movie_id, m.title
)
SELECT title, count(*) AS n_docs, sum(n)::BIGINT AS n_ratings,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS avg_rating,
       count(*) FILTER (WHERE mean >= 4.0 AND NOT isnan(mean)) AS n_docs_high,
       coalesce(sum(trunc(mean)) FILTER (WHERE isfinite(mean)), 0.0) AS truncated_sum
FROM d WHERE title IS NOT NULL GROUP BY title
"""


def movie_rating_summary(movies: DataFrame) -> DataFrame:
    """Per document, in place: usable count, mean, min, max, and distinct non-null user ids."""
    u = F.col("_usable")
    users = F.transform(F.filter("ratings", lambda e: e.isNotNull() & e["userId"].isNotNull()),
                        lambda e: e["userId"])
    return _doc_usable(movies).select(
        "movie_id", "title",
        F.coalesce(F.size(u), F.lit(0)).cast("long").alias("n_ratings"),
        array_mean(u).alias("avg_rating"),
        F.array_min(u).alias("min_rating"),
        F.array_max(u).alias("max_rating"),
        F.coalesce(F.size(F.array_distinct(users)), F.lit(0)).cast("long").alias("n_users"))


MOVIE_RATING_SUMMARY_SQL = f"""
WITH {ENTRIES_CTE}
SELECT m.movie_id, m.title, coalesce(a.n, 0) AS n_ratings, a.mean AS avg_rating,
       a.lo AS min_rating, a.hi AS max_rating, coalesce(b.k, 0) AS n_users
FROM movie_docs m
LEFT JOIN (SELECT movie_id, count(*) AS n, avg(rating) AS mean, min(rating) AS lo, max(rating) AS hi
           FROM u GROUP BY movie_id) a USING (movie_id)
LEFT JOIN (SELECT movie_id, count(DISTINCT userId) AS k FROM e GROUP BY movie_id) b USING (movie_id)
"""


def user_rating_summary(movies: DataFrame) -> DataFrame:
    """Per user id text: entries, distinct documents, distinct titles, mean usable rating.

    Entries are counted per document, then per title, then per user, which
    gives the document and title counts without distinct aggregates.  Rows
    are combined before each shuffle, so neither a heavy user nor the many
    untitled documents of one meet uncombined in a task.
    """
    e = flatten_ratings(movies).where(F.col("userId").isNotNull())
    usable = is_usable("rating")
    per_doc = e.groupBy("userId", "title", "movie_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(usable).alias("_nu"),
        F.sum(F.when(usable, F.col("rating"))).alias("_s"))
    per_title = per_doc.groupBy("userId", "title").agg(
        F.sum("_n").alias("_n"), F.sum("_nu").alias("_nu"), F.sum("_s").alias("_s"),
        F.count(F.lit(1)).alias("_docs"))
    return per_title.groupBy("userId").agg(
        F.sum("_n").cast("long").alias("n_entries"),
        F.sum("_docs").cast("long").alias("n_movies"),
        F.count("title").alias("n_titles"),
        F.try_divide(F.sum("_s"), F.sum("_nu").cast("double")).alias("avg_rating"))


USER_RATING_SUMMARY_SQL = f"""
WITH {ENTRIES_CTE}
SELECT userId, count(*) AS n_entries, count(DISTINCT movie_id) AS n_movies, count(DISTINCT title) AS n_titles,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating
FROM e WHERE userId IS NOT NULL GROUP BY userId
"""


def user_title_counts(movies: DataFrame) -> DataFrame:
    """Entries per (user id text, title), for every user at once."""
    return (flatten_ratings(movies).where(F.col("userId").isNotNull() & F.col("title").isNotNull())
            .groupBy("userId", "title").agg(F.count(F.lit(1)).alias("n")))


USER_TITLE_COUNTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT userId, title, count(*) AS n FROM e
WHERE userId IS NOT NULL AND title IS NOT NULL GROUP BY userId, title
"""


def titles_by_user(movies: DataFrame) -> DataFrame:
    """Per user id text, the distinct titles rated, ascending in byte order.

    Pairs are de-duplicated by a shuffle on (user, title) first, so a heavy
    user's list is assembled from distinct titles only.
    """
    pairs = (flatten_ratings(movies).where(F.col("userId").isNotNull() & F.col("title").isNotNull())
             .select("userId", "title").distinct())
    return pairs.groupBy("userId").agg(F.array_sort(F.collect_list("title")).alias("titles"))


TITLES_BY_USER_SQL = f"""
WITH {ENTRIES_CTE}
SELECT userId, list_sort(list(DISTINCT title)) AS titles FROM e
WHERE userId IS NOT NULL AND title IS NOT NULL GROUP BY userId
"""


def raters_per_title(movies: DataFrame) -> DataFrame:
    """Per title with a non-null entry: distinct non-null user ids and all non-null entries."""
    return (flatten_ratings(movies).where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count_distinct("userId").alias("n_raters"), F.count(F.lit(1)).alias("n_entries")))


RATERS_PER_TITLE_SQL = f"""
WITH {ENTRIES_CTE}
SELECT title, count(DISTINCT userId) AS n_raters, count(*) AS n_entries FROM e
WHERE title IS NOT NULL GROUP BY title
"""


def rating_value_histogram(movies: DataFrame) -> DataFrame:
    """Entries per rating value; all NaN ratings form one row and all null ratings another."""
    return flatten_ratings(movies).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_VALUE_HISTOGRAM_SQL = f"""
WITH {ENTRIES_CTE}
SELECT rating, count(*) AS n FROM e GROUP BY rating
"""


def shared_titles(movies: DataFrame) -> DataFrame:
    """Titles held by at least two documents, with the document ids in byte order."""
    return (movies.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("n_docs") >= 2))


SHARED_TITLES_SQL = """
SELECT title, count(*) AS n_docs, list_sort(list(movie_id)) AS movie_ids FROM movie_docs
WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""


def unrated_movies(movies: DataFrame) -> DataFrame:
    """Documents with no usable rating and why: ratings_null, ratings_empty or no_usable_rating."""
    usable = F.size(F.col("_usable"))
    reason = (F.when(F.col("ratings").isNull(), "ratings_null")
              .when(F.size("ratings") == 0, "ratings_empty")
              .when(usable == 0, "no_usable_rating"))
    return (_doc_usable(movies).select("movie_id", "title", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


UNRATED_MOVIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT movie_id, title,
       CASE WHEN ratings IS NULL THEN 'ratings_null' WHEN len(ratings) = 0 THEN 'ratings_empty'
            ELSE 'no_usable_rating' END AS reason
FROM movie_docs WHERE movie_id NOT IN (SELECT movie_id FROM u)
"""


def repeat_ratings(movies: DataFrame) -> DataFrame:
    """(document, user id) pairs with at least two entries, with their least and greatest usable rating."""
    e = flatten_ratings(movies).where(F.col("userId").isNotNull())
    usable_rating = F.when(is_usable("rating"), F.col("rating"))
    return (e.groupBy("movie_id", "userId")
            .agg(F.count(F.lit(1)).alias("n"), F.min(usable_rating).alias("min_rating"),
                 F.max(usable_rating).alias("max_rating"))
            .where(F.col("n") >= 2))


REPEAT_RATINGS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT movie_id, userId, count(*) AS n,
       min(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS min_rating,
       max(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS max_rating
FROM e WHERE userId IS NOT NULL GROUP BY movie_id, userId HAVING count(*) >= 2
"""


def ratings_per_numeric_user(movies: DataFrame) -> DataFrame:
    """Entries per integer that the user id denotes ('10', '010', ' 10', '10.0' are all 10)."""
    value = denoted_integer("userId")
    return (flatten_ratings(movies).select(value.alias("user_value")).where(F.col("user_value").isNotNull())
            .groupBy("user_value").agg(F.count(F.lit(1)).alias("n")))


_DENOTED_SQL = (r"CASE WHEN regexp_full_match(trim(userId, ' '), '[0-9]+(\.0*)?') "
                r"THEN TRY_CAST(regexp_extract(trim(userId, ' '), '^([0-9]+)', 1) AS BIGINT) END")

RATINGS_PER_NUMERIC_USER_SQL = f"""
WITH {ENTRIES_CTE}
SELECT v AS user_value, count(*) AS n FROM (SELECT {_DENOTED_SQL} AS v FROM e)
WHERE v IS NOT NULL GROUP BY v
"""


def user_id_variants(movies: DataFrame) -> DataFrame:
    """Integers written as user ids in at least two distinct texts, with the texts and their entries."""
    value = denoted_integer("userId")
    forms = (flatten_ratings(movies).select(value.alias("user_value"), "userId")
             .where(F.col("user_value").isNotNull())
             .groupBy("user_value", "userId").agg(F.count(F.lit(1)).alias("_n")))
    return (forms.groupBy("user_value")
            .agg(F.array_sort(F.collect_list("userId")).alias("variants"),
                 F.sum("_n").cast("long").alias("n_entries"))
            .where(F.size("variants") >= 2))


USER_ID_VARIANTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT v AS user_value, list_sort(list(DISTINCT userId)) AS variants, count(*) AS n_entries
FROM (SELECT {_DENOTED_SQL} AS v, userId FROM e)
WHERE v IS NOT NULL GROUP BY v HAVING count(DISTINCT userId) >= 2
"""

QUALITY_CHECKS = ["title_null", "ratings_null", "ratings_empty", "entry_null", "user_null",
                  "user_not_canonical", "rating_null", "rating_nan", "rating_off_scale"]


def _entry_check(e: Column, check: str) -> Column:
    uid, rating = e["userId"], e["rating"]
    return {
        "user_null": uid.isNull(),
        "user_not_canonical": uid.isNotNull() & ~uid.rlike(CANONICAL_ID_PATTERN),
        "rating_null": rating.isNull(),
        "rating_nan": rating.isNotNull() & F.isnan(rating),
        "rating_off_scale": rating.isNotNull() & ~F.isnan(rating) & ~rating.isin(HALF_STAR_SCALE),
    }[check]


def rating_data_quality(movies: DataFrame) -> DataFrame:
    """Exactly nine rows (check, n): document-level then entry-level data problems.

    Entry problems are counted inside each document with array functions and
    summed in one global aggregate; nothing is exploded.
    """
    def count_entries(pred):
        return F.coalesce(F.size(F.filter("ratings", pred)), F.lit(0))

    per_doc = {
        "title_null": F.col("title").isNull().cast("int"),
        "ratings_null": F.col("ratings").isNull().cast("int"),
        "ratings_empty": (F.size("ratings") == 0).cast("int"),
        "entry_null": count_entries(lambda e: e.isNull()),
    }
    def failing(check):
        return lambda e: e.isNotNull() & _entry_check(e, check)

    for check in QUALITY_CHECKS[4:]:
        per_doc[check] = count_entries(failing(check))
    totals = movies.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(k) for k, v in per_doc.items()])
    pairs = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (check, n)")


RATING_DATA_QUALITY_SQL = f"""
WITH {ENTRIES_CTE}
SELECT 'title_null' AS "check", count(*) FILTER (WHERE title IS NULL) AS n FROM movie_docs
UNION ALL SELECT 'ratings_null', count(*) FILTER (WHERE ratings IS NULL) FROM movie_docs
UNION ALL SELECT 'ratings_empty', count(*) FILTER (WHERE len(ratings) = 0) FROM movie_docs
UNION ALL SELECT 'entry_null', count(*) FILTER (WHERE r IS NULL) FROM (SELECT unnest(ratings) AS r FROM movie_docs)
UNION ALL SELECT 'user_null', count(*) FILTER (WHERE userId IS NULL) FROM e
UNION ALL SELECT 'user_not_canonical',
  count(*) FILTER (WHERE userId IS NOT NULL AND NOT regexp_full_match(userId, '0|[1-9][0-9]*')) FROM e
UNION ALL SELECT 'rating_null', count(*) FILTER (WHERE rating IS NULL) FROM e
UNION ALL SELECT 'rating_nan', count(*) FILTER (WHERE isnan(rating)) FROM e
UNION ALL SELECT 'rating_off_scale',
  count(*) FILTER (WHERE NOT isnan(rating) AND rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)) FROM e
"""


def invalid_rating_entries(movies: DataFrame) -> DataFrame:
    """Non-null entries failing an entry check, with the first failing check as the reason."""
    e = flatten_ratings(movies)
    entry = F.struct("userId", "rating")
    reason = F.lit(None).cast("string")
    for check in reversed(QUALITY_CHECKS[4:]):
        reason = F.when(_entry_check(entry, check), F.lit(check)).otherwise(reason)
    return (e.select("movie_id", "pos", "userId", "rating", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


INVALID_RATING_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT movie_id, CAST(pos AS INTEGER) AS pos, userId, rating,
  CASE WHEN userId IS NULL THEN 'user_null'
       WHEN NOT regexp_full_match(userId, '0|[1-9][0-9]*') THEN 'user_not_canonical'
       WHEN rating IS NULL THEN 'rating_null'
       WHEN isnan(rating) THEN 'rating_nan'
       WHEN rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) THEN 'rating_off_scale' END AS reason
FROM e WHERE reason IS NOT NULL
"""


def top_rated_titles(movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the highest pooled mean (then more ratings, then title)."""
    stats = title_stats(movies).where(F.col("n_ratings") > 0)
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("title").asc()]
    return top_k(stats, k, order).select("rank", "title", "avg_rating", "n_ratings")


TOP_RATED_TITLES_SQL = f"""
WITH {ENTRIES_CTE}, t AS (
  SELECT title, avg(rating) AS avg_rating, count(*) AS n_ratings FROM u WHERE title IS NOT NULL GROUP BY title
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, title) AS INTEGER) AS rank,
       title, avg_rating, n_ratings
FROM t QUALIFY rank <= 100
"""


def most_rated_titles(movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the most usable ratings, ties by title."""
    stats = title_stats(movies).where(F.col("n_ratings") > 0)
    return top_k(stats, k, [F.col("n_ratings").desc(), F.col("title").asc()]).select("rank", "title", "n_ratings")


MOST_RATED_TITLES_SQL = f"""
WITH {ENTRIES_CTE}, t AS (
  SELECT title, count(*) AS n_ratings FROM u WHERE title IS NOT NULL GROUP BY title
)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, title) AS INTEGER) AS rank, title, n_ratings
FROM t QUALIFY rank <= 100
"""


def top_raters(movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` user id texts with the most non-null entries, ties by id."""
    counts = (flatten_ratings(movies).where(F.col("userId").isNotNull())
              .groupBy("userId").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, k, [F.col("n").desc(), F.col("userId").asc()]).select("rank", "userId", "n")


TOP_RATERS_SQL = f"""
WITH {ENTRIES_CTE}, t AS (SELECT userId, count(*) AS n FROM e WHERE userId IS NOT NULL GROUP BY userId)
SELECT CAST(row_number() OVER (ORDER BY n DESC, userId) AS INTEGER) AS rank, userId, n
FROM t QUALIFY rank <= 100
"""


def title_mean_rank(movies: DataFrame) -> DataFrame:
    """Dense rank of every title with a usable rating by pooled mean, highest first."""
    means = title_stats(movies).where(F.col("n_ratings") > 0).select("title", "avg_rating")
    return dense_rank_desc(means, "avg_rating").select("title", "avg_rating", "rank")


TITLE_MEAN_RANK_SQL = f"""
WITH {ENTRIES_CTE}
SELECT title, avg(rating) AS avg_rating, dense_rank() OVER (ORDER BY avg(rating) DESC) AS rank
FROM u WHERE title IS NOT NULL GROUP BY title
"""


def movie_rank_within_title(movies: DataFrame) -> DataFrame:
    """Position of each titled, rated document among its title's documents by own mean, then id."""
    docs = (_doc_stats(movies).where(F.col("title").isNotNull() & (F.col("_n") > 0))
            .select("movie_id", "title", F.col("_mean").alias("avg_rating")))
    ranked = position_within(docs, ["title"], [F.col("avg_rating").desc(), F.col("movie_id").asc()])
    return ranked.select("movie_id", "title", "avg_rating", F.col("rank").cast("int").alias("rank"))


MOVIE_RANK_WITHIN_TITLE_SQL = f"""
WITH {ENTRIES_CTE}, d AS (
  SELECT movie_id, any_value(title) AS title, avg(rating) AS avg_rating FROM u
  WHERE title IS NOT NULL GROUP BY movie_id
)
SELECT movie_id, title, avg_rating,
       CAST(row_number() OVER (PARTITION BY title ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank
FROM d
"""


def user_rating_bias(movies: DataFrame) -> DataFrame:
    """Per user id text: usable ratings and their mean deviation from each movie's own mean.

    The movie mean is computed inside the document before unnesting, so no
    join back to per-movie means is needed.
    """
    with_mean = _doc_usable(movies).withColumn("_mean", array_mean(F.col("_usable")))
    e = with_mean.select("_mean", F.explode("ratings").alias("_e")).where(
        F.col("_e").isNotNull() & F.col("_e.userId").isNotNull() & is_usable(F.col("_e.rating")))
    return (e.groupBy(F.col("_e.userId").alias("userId"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_e.rating") - F.col("_mean")).alias("bias")))


USER_RATING_BIAS_SQL = f"""
WITH {ENTRIES_CTE}, m AS (SELECT movie_id, avg(rating) AS mean FROM u GROUP BY movie_id)
SELECT userId, count(*) AS n, avg(rating - mean) AS bias
FROM u JOIN m USING (movie_id) WHERE userId IS NOT NULL GROUP BY userId
"""


def sample_ratings(movies: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of rating entries: each kept independently with probability ``fraction``.

    Reproducible for the same input, seed and partitioning.
    """
    return (flatten_ratings(movies).sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("movie_id", "pos", "userId", "rating"))


def approx_distinct_raters_per_title(movies: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per title with a non-null entry, a HyperLogLog estimate of its distinct raters.

    DataSketches HLL keeps an exact list of hashed ids while a title has few
    raters and switches to 2^``lg_config_k`` registers (about 1.6% relative
    error at 12) beyond that.  Sketches merge in the partial aggregation, so a
    popular title costs one small sketch per task instead of its set of raters.
    """
    sketch = F.hll_sketch_agg(F.col("userId"), lg_config_k)
    return (flatten_ratings(movies).where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.hll_sketch_estimate(sketch).alias("n_raters")))


def approx_rating_median_per_title(movies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per title, an approximate median of its usable ratings (rank error about n / accuracy) and the exact count."""
    e = flatten_ratings(movies).where(F.col("title").isNotNull() & is_usable("rating"))
    return e.groupBy("title").agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
                                  F.count(F.lit(1)).alias("n_ratings"))


def title_raters(movies: DataFrame) -> DataFrame:
    """Distinct (title, userId) pairs: a non-null entry with a non-null user id in a titled document."""
    return (flatten_ratings(movies).where(F.col("title").isNotNull() & F.col("userId").isNotNull())
            .select("title", "userId").distinct())


def most_rated_title(pairs: DataFrame) -> str | None:
    """The title with the most distinct raters among (title, userId) ``pairs`` from :func:`title_raters`.

    Ties go to the first title in byte order; None when there is no pair.
    """
    counts = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, 1, [F.col("n").desc(), F.col("title").asc()]).first()
    return None if best is None else best["title"]


def titles_co_rated_with(pairs: DataFrame, title: str, min_users: int = 3) -> DataFrame:
    """Every other title rated by at least ``min_users`` of the users who rated ``title``.

    ``pairs`` are distinct (title, userId) rows from :func:`title_raters`.  The
    raters of ``title`` are semi-joined to all pairs and the survivors counted
    per title: linear in the ratings, with no pairs listed within a user.  A
    heavy user's many titles meet one row of the rater set, and adaptive
    execution splits that user's join partition.
    """
    raters = pairs.where(F.col("title") == F.lit(title)).select("userId")
    return (pairs.where(F.col("title") != F.lit(title)).join(raters, "userId", "left_semi")
            .groupBy("title").agg(F.count(F.lit(1)).alias("n_users"))
            .where(F.col("n_users") >= min_users)
            .select(F.lit(title).alias("focus_title"), "title", "n_users"))


TITLES_CO_RATED_WITH_MOST_RATED_SQL = f"""
WITH {ENTRIES_CTE}, p AS (
  SELECT DISTINCT title, userId FROM e WHERE title IS NOT NULL AND userId IS NOT NULL
), f AS (
  SELECT title FROM p GROUP BY title ORDER BY count(*) DESC, title LIMIT 1
)
SELECT f.title AS focus_title, p.title, count(*) AS n_users
FROM p JOIN p AS q ON p.userId = q.userId JOIN f ON q.title = f.title
WHERE p.title <> f.title GROUP BY 1, 2 HAVING count(*) >= 3
"""


def title_rating_histogram(movies: DataFrame) -> DataFrame:
    """Per title and usable rating value, the number of entries; values off the half-star scale are kept.

    One grouped count with partial aggregation, so a title holding a third
    of all entries sends at most one row per value and task.
    """
    e = flatten_ratings(movies).where(F.col("title").isNotNull() & is_usable("rating"))
    return e.groupBy("title", "rating").agg(F.count(F.lit(1)).alias("n"))


TITLE_RATING_HISTOGRAM_SQL = f"""
WITH {ENTRIES_CTE}
SELECT title, rating, count(*) AS n FROM u WHERE title IS NOT NULL GROUP BY title, rating
"""
