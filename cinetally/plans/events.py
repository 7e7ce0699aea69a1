"""Batch questions asked of the rating event stream (table ``rating_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import events as E
from cinetally.operators import graph as G
from cinetally.operators import model as M
from cinetally.operators import timelines as T
from cinetally.session import new_run_dir
from cinetally.sources.tables import read_table


def rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_events")


def movie_daily_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.movie_daily_ratings(rating_events(spark, tables_dir))


def rolling_7day_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rolling_7day_movie_counts(rating_events(spark, tables_dir))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.user_activity_span(rating_events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.late_event_report(rating_events(spark, tables_dir))


def user_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.user_rating_sessions(rating_events(spark, tables_dir))


def daily_active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.daily_active_raters(rating_events(spark, tables_dir))


def orphan_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.orphan_rating_events(rating_events(spark, tables_dir), read_table(spark, tables_dir, "movie_docs"))


TRAIN_BEFORE = "2026-06-01 00:00:00+00:00"


def movie_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of movies on the undirected graph of current (movie, user) ratings."""
    current = E.current_ratings(rating_events(spark, tables_dir)).select("movie_id", "userId")
    return G.pagerank(current)


def rating_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on current ratings updated before June 2026, save the model, and score the later ones with it."""
    current = E.current_ratings(rating_events(spark, tables_dir))
    before = F.col("updated_at") < F.lit(TRAIN_BEFORE).cast("timestamp")
    path = new_run_dir(spark, "rating-model")
    M.fit_and_save(current.where(before), path)
    return M.score_saved(spark, path, current.where(~before))


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for every user, from the model fitted on current ratings updated before June 2026."""
    current = E.current_ratings(rating_events(spark, tables_dir))
    path = new_run_dir(spark, "recommendation-model")
    current.where(F.col("updated_at") < F.lit(TRAIN_BEFORE).cast("timestamp")).write.parquet(f"{path}/ratings")
    train = spark.read.parquet(f"{path}/ratings")
    M.fit_and_save(train, path)
    return M.recommend_saved(spark, path, train)


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rating_history(rating_events(spark, tables_dir))


def high_rated_title_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.high_rated_title_periods(rating_events(spark, tables_dir), read_table(spark, tables_dir, "movie_docs"))


def next_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.next_rated_movies(rating_events(spark, tables_dir))


def title_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.title_monthly_trend(rating_events(spark, tables_dir), read_table(spark, tables_dir, "movie_docs"))


def rating_drift_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rating_drift_by_arrival(rating_events(spark, tables_dir))


def user_favourite_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.user_favourite_titles(rating_events(spark, tables_dir), read_table(spark, tables_dir, "movie_docs"))


def monthly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.monthly_user_retention(rating_events(spark, tables_dir))


USER_ID = "10"


def raters_like_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose current ratings share at least three movies with user 10, and their agreement."""
    return E.raters_like_user(rating_events(spark, tables_dir), USER_ID)
