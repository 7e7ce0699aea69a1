"""Questions asked of the stored movie collection (table ``movie_docs``: movie_id, title, ratings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import collection as C
from cinetally.operators import documents as D
from cinetally.operators import graph as G
from cinetally.session import ensure_checkpoint_dir
from cinetally.sources.tables import read_table

MIN_AVG = 4.0
TOP_K = 100


def stored_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_docs")


def flatten_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flatten_ratings(stored_movies(spark, tables_dir))


def ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.ratings_per_movie(stored_movies(spark, tables_dir))


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.movie_mean_ratings(stored_movies(spark, tables_dir))


def title_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.title_rating_summary(stored_movies(spark, tables_dir), MIN_AVG)


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.movie_rating_summary(stored_movies(spark, tables_dir))


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_rating_summary(stored_movies(spark, tables_dir))


def user_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_title_counts(stored_movies(spark, tables_dir))


def titles_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.titles_by_user(stored_movies(spark, tables_dir))


def raters_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.raters_per_title(stored_movies(spark, tables_dir))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rating_value_histogram(stored_movies(spark, tables_dir))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.shared_titles(stored_movies(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.unrated_movies(stored_movies(spark, tables_dir))


def repeat_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.repeat_ratings(stored_movies(spark, tables_dir))


def ratings_per_numeric_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ratings_per_numeric_user(stored_movies(spark, tables_dir))


def user_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_id_variants(stored_movies(spark, tables_dir))


def rating_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rating_data_quality(stored_movies(spark, tables_dir))


def invalid_rating_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.invalid_rating_entries(stored_movies(spark, tables_dir))


def top_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top_rated_titles(stored_movies(spark, tables_dir), TOP_K)


def most_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.most_rated_titles(stored_movies(spark, tables_dir), TOP_K)


def top_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.top_raters(stored_movies(spark, tables_dir), TOP_K)


def title_mean_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.title_mean_rank(stored_movies(spark, tables_dir))


def movie_rank_within_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.movie_rank_within_title(stored_movies(spark, tables_dir))


def user_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_rating_bias(stored_movies(spark, tables_dir))


def sample_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sample_ratings(stored_movies(spark, tables_dir), 0.01, 42)


def approx_distinct_raters_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_distinct_raters_per_title(stored_movies(spark, tables_dir))


def approx_rating_median_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_rating_median_per_title(stored_movies(spark, tables_dir))


def rater_movie_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the movie-user rating graph, labelled by their smallest movie_id."""
    return G.connected_components(G.rating_edges(stored_movies(spark, tables_dir)))


CO_RATERS = 3


def titles_co_rated_with_most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles sharing at least three raters with the title that has the most distinct raters."""
    # The rater pairs are unnested and de-duplicated once; finding the title and counting its
    # co-raters both read the checkpointed copy.
    ensure_checkpoint_dir(spark)
    pairs = C.title_raters(stored_movies(spark, tables_dir)).checkpoint()
    focus = C.most_rated_title(pairs)
    if focus is None:
        return spark.createDataFrame([], "focus_title string, title string, n_users bigint")
    return C.titles_co_rated_with(pairs, focus, CO_RATERS)


def title_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.title_rating_histogram(stored_movies(spark, tables_dir))
