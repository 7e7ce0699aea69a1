"""Per-document views of nested movie documents (``movie_id, title, ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.ratings import document_mean, entry_ratings


def flatten_ratings(movies: DataFrame) -> DataFrame:
    """One row per non-null rating entry: movie_id, pos, title, userId, rating.

    ``pos`` is the entry's 0-based position in its array, null elements
    counted.  A null or empty array gives no row.  The unnest is row-local:
    no shuffle, and a document with thousands of entries stays in one task
    only as long as it takes to emit them.  The outer form plus the non-null
    filter gives the same rows while keeping Spark from re-evaluating the
    array expression in an inferred ``size > 0`` filter.
    """
    return (movies.select("movie_id", "title", F.posexplode_outer("ratings").alias("pos", "_e"))
            .where(F.col("_e").isNotNull())
            .select("movie_id", "pos", "title",
                    F.col("_e.userId").alias("userId"), F.col("_e.rating").alias("rating")))


FLATTEN_RATINGS_SQL = """
SELECT movie_id, CAST(i - 1 AS INTEGER) AS pos, title,
       ratings[i].userId AS userId, ratings[i].rating AS rating
FROM movie_docs, range(1, len(coalesce(ratings, [])) + 1) AS t(i)
WHERE ratings[i] IS NOT NULL
"""


def ratings_per_movie(movies: DataFrame) -> DataFrame:
    """Number of array elements of every document, null elements included; 0 for a null array."""
    return movies.select("movie_id", F.coalesce(F.size("ratings"), F.lit(0)).cast("int").alias("n"))


RATINGS_PER_MOVIE_SQL = """
SELECT movie_id, CAST(coalesce(len(ratings), 0) AS INTEGER) AS n FROM movie_docs
"""


def movie_mean_ratings(movies: DataFrame) -> DataFrame:
    """Each document's own mean over its non-null ratings (NaN counts and propagates)."""
    present = entry_ratings("ratings", nan_counts=True)
    return movies.select("movie_id", "title",
                         F.coalesce(F.size(present), F.lit(0)).cast("long").alias("n_rated"),
                         document_mean("ratings", nan_counts=True).alias("avg_rating"))


MOVIE_MEAN_RATINGS_SQL = """
WITH e AS (
  SELECT movie_id, unnest(ratings) AS r FROM movie_docs
)
SELECT d.movie_id, d.title, coalesce(s.n_rated, 0) AS n_rated, s.avg_rating
FROM movie_docs d LEFT JOIN (
  SELECT movie_id, count(r.rating) AS n_rated,
         CASE WHEN bool_or(isnan(r.rating)) THEN 'NaN'::DOUBLE ELSE avg(r.rating) END AS avg_rating
  FROM e WHERE r IS NOT NULL AND r.rating IS NOT NULL GROUP BY movie_id
) s USING (movie_id)
"""
