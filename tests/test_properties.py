"""Laws between the rating questions on generated well-formed documents, and plan shape checks."""

from __future__ import annotations

import json
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cinetally.operators.words import word_count
from cinetally.plans import corpus, documents, events
from cinetally.sources.movies import read_movies

HALF_STARS = [x / 2 for x in range(1, 11)]
# Generated documents are made up for the test: small title and user alphabets force shared keys.
entry = st.fixed_dictionaries({"userId": st.sampled_from([10, "10", 2, 3, 100, 7]),
                               "rating": st.sampled_from(HALF_STARS)})
document = st.fixed_dictionaries({"title": st.sampled_from(["A", "B", "C", "Été", "a"]),
                                  "ratings": st.lists(entry, max_size=6)})
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _movies(spark, docs, partitions=3):
    lines = [(i, json.dumps({"_id": i, **d}, ensure_ascii=False)) for i, d in enumerate(docs)]
    return read_movies(spark.createDataFrame(lines, "line_id long, value string").repartition(partitions))


@SETTINGS
@given(st.lists(st.text(alphabet=" \t\x0c\x0babc\xa0É,.", max_size=20), max_size=8))
def test_word_count_sums_to_token_count(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    expected = sum(len([t for t in re.split(r"[ \t\n\r\f]+", v) if t]) for v in lines)
    assert sum(r.n for r in word_count(df).collect()) == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_one_column_and_shuffles_once(spark, small):
    df = corpus.word_count(spark, small)
    plan = _plan(df)
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


TABLE_QUERIES = [getattr(m, n) for m, names in [
    (documents, ["flatten_ratings", "title_rating_summary", "user_rating_summary", "movie_rank_within_title",
                 "titles_by_user", "rating_data_quality", "approx_distinct_raters_per_title"]),
    (corpus, ["tf_idf", "bigram_counts", "top_words_per_file", "document_frequency"]),
    (events, ["user_rating_sessions", "movie_daily_ratings", "late_event_report"])] for n in names]


@pytest.mark.parametrize("query", TABLE_QUERIES, ids=[q.__name__ for q in TABLE_QUERIES])
def test_no_python_evaluation(spark, small, query):
    plan = _plan(query(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_filters_reach_the_scan(spark, small):
    df = events.rating_events(spark, small).where(F.col("op") == "rate").select("movie_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(op), EqualTo(op,rate)]" in plan


def _final_plan(df) -> str:
    """The adaptive plan after running ``df``, where exchange reuse is visible."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


EVENT_QUERIES = [events.movie_daily_ratings, events.rolling_7day_movie_counts, events.user_activity_span,
                 events.daily_active_raters, events.title_monthly_trend, events.rating_drift_by_arrival,
                 events.orphan_rating_events, events.monthly_user_retention, events.user_rating_sessions]


@pytest.mark.parametrize("query", EVENT_QUERIES, ids=[q.__name__ for q in EVENT_QUERIES])
def test_events_deduplicate_by_hashing_and_read_once(spark, small, query):
    plan = _final_plan(query(spark, small))
    assert "SortAggregate" not in plan
    assert plan.count("rating_events.parquet") == 1


def test_rated_event_filters_reach_the_scan(spark, small):
    plan = _plan(events.movie_daily_ratings(spark, small))
    assert "PushedFilters: [IsNotNull(op), EqualTo(op,rate), IsNotNull(rating)]" in plan


def test_text_statistics_tokenise_once(spark, small):
    plan = _plan(corpus.file_text_stats(spark, small))
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "regexp_extract_all" not in _plan(corpus.tf_idf(spark, small))


def test_user_summary_combines_rows_before_each_shuffle(spark, small):
    plan = _plan(documents.user_rating_summary(spark, small))
    below = [plan.split("\n")[i + 1] for i, line in enumerate(plan.split("\n")) if "Exchange hashpartitioning" in line]
    assert below
    assert all("HashAggregate" in line and "partial_" in line for line in below)



def test_bigrams_need_no_lambda(spark, small):
    plan = _plan(corpus.bigram_counts(spark, small))
    assert "lambdafunction" not in plan and plan.count("Exchange hashpartitioning") == 1
