"""Every query that has a SQL statement of its result is compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cinetally.operators import collection as C
from cinetally.operators import documents as D
from cinetally.operators import timelines as T
from cinetally.operators import words as W
from cinetally.operators import events as E
from cinetally.plans import corpus, documents, events
from tests.helpers import assert_same, duck, rows_of, sql_rows

CASES = [
    (documents.flatten_ratings, D.FLATTEN_RATINGS_SQL),
    (documents.ratings_per_movie, D.RATINGS_PER_MOVIE_SQL),
    (documents.movie_mean_ratings, D.MOVIE_MEAN_RATINGS_SQL),
    (documents.title_rating_summary, C.TITLE_RATING_SUMMARY_SQL),
    (documents.movie_rating_summary, C.MOVIE_RATING_SUMMARY_SQL),
    (documents.user_rating_summary, C.USER_RATING_SUMMARY_SQL),
    (documents.user_title_counts, C.USER_TITLE_COUNTS_SQL),
    (documents.titles_by_user, C.TITLES_BY_USER_SQL),
    (documents.raters_per_title, C.RATERS_PER_TITLE_SQL),
    (documents.rating_value_histogram, C.RATING_VALUE_HISTOGRAM_SQL),
    (documents.title_rating_histogram, C.TITLE_RATING_HISTOGRAM_SQL),
    (documents.shared_titles, C.SHARED_TITLES_SQL),
    (documents.unrated_movies, C.UNRATED_MOVIES_SQL),
    (documents.repeat_ratings, C.REPEAT_RATINGS_SQL),
    (documents.ratings_per_numeric_user, C.RATINGS_PER_NUMERIC_USER_SQL),
    (documents.user_id_variants, C.USER_ID_VARIANTS_SQL),
    (documents.rating_data_quality, C.RATING_DATA_QUALITY_SQL),
    (documents.invalid_rating_entries, C.INVALID_RATING_ENTRIES_SQL),
    (documents.top_rated_titles, C.TOP_RATED_TITLES_SQL),
    (documents.most_rated_titles, C.MOST_RATED_TITLES_SQL),
    (documents.top_raters, C.TOP_RATERS_SQL),
    (documents.title_mean_rank, C.TITLE_MEAN_RANK_SQL),
    (documents.movie_rank_within_title, C.MOVIE_RANK_WITHIN_TITLE_SQL),
    (documents.user_rating_bias, C.USER_RATING_BIAS_SQL),
    (documents.titles_co_rated_with_most_rated, C.TITLES_CO_RATED_WITH_MOST_RATED_SQL),
    (corpus.word_count, W.WORD_COUNT_SQL),
    (corpus.word_count_per_file, W.WORD_COUNT_PER_FILE_SQL),
    (corpus.top_words, W.TOP_WORDS_SQL),
    (corpus.document_frequency, W.DOCUMENT_FREQUENCY_SQL),
    (corpus.tf_idf, W.TF_IDF_SQL),
    (corpus.bigram_counts, W.BIGRAM_COUNTS_SQL),
    (corpus.file_text_stats, W.FILE_TEXT_STATS_SQL),
    (corpus.duplicate_lines, W.DUPLICATE_LINES_SQL),
    (corpus.top_words_per_file, W.TOP_WORDS_PER_FILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    tables = str(data_root / folder)
    assert_same(rows_of(query(spark, tables)), sql_rows(duck(tables), sql))


EVENT_CASES = [
    (events.movie_daily_ratings, E.MOVIE_DAILY_RATINGS_SQL),
    (events.rolling_7day_movie_counts, E.ROLLING_7DAY_MOVIE_COUNTS_SQL),
    (events.user_activity_span, E.USER_ACTIVITY_SPAN_SQL),
    (events.late_event_report, E.LATE_EVENT_REPORT_SQL),
    (events.user_rating_sessions, E.USER_RATING_SESSIONS_SQL),
    (events.daily_active_raters, E.DAILY_ACTIVE_RATERS_SQL),
    (events.orphan_rating_events, E.ORPHAN_RATING_EVENTS_SQL),
    (events.title_monthly_trend, E.TITLE_MONTHLY_TREND_SQL),
    (events.rating_drift_by_arrival, E.RATING_DRIFT_BY_ARRIVAL_SQL),
    (events.user_favourite_titles, E.USER_FAVOURITE_TITLES_SQL),
    (events.monthly_user_retention, E.MONTHLY_USER_RETENTION_SQL),
    (events.raters_like_user, E.RATERS_LIKE_USER_SQL),
    (events.rating_history, E.RATING_HISTORY_SQL),
    (events.next_rated_movies, T.NEXT_RATED_MOVIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", EVENT_CASES, ids=[q.__name__ for q, _ in EVENT_CASES])
def test_event_query_matches_sql(spark, data_root, folder, query, sql):
    tables = str(data_root / folder)
    assert_same(rows_of(query(spark, tables)), sql_rows(duck(tables), sql))
