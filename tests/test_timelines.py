"""Periods of high ratings and released ratings against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cinetally.operators.events import current_ratings, high_rated_titles_from_current, rating_history
from cinetally.operators.release import well_rated
from cinetally.plans import events, runs
from tests.helpers import duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_high_rated_periods_equal_a_replay(spark, data_root, folder):
    tables = str(data_root / folder)
    feed, docs = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("rating_events", "movie_docs"))
    title_of = {r["movie_id"]: r["title"] for r in docs.select("movie_id", "title").collect()}
    changes = defaultdict(lambda: defaultdict(list))
    for r in rating_history(feed).collect():
        if (title := title_of.get(r["movie_id"])) is not None and abs(r["rating"]) < float("inf"):
            changes[title][r["valid_from"]].append((r["rating"], 1))
            if r["valid_to"]:
                changes[title][r["valid_to"]].append((-r["rating"], -1))
    expected = set()
    for title, moments in changes.items():
        total, n, begun = 0.0, 0, None
        for at in sorted(moments):
            total, n = total + sum(x for x, _ in moments[at]), n + sum(x for _, x in moments[at])
            high = n > 0 and total / n > 4 - 1e-9
            if high and not begun:
                begun = at, n
            elif begun and not high:
                expected.add((title, begun[0], at, begun[1]))
                begun = None
        if begun:
            expected.add((title, begun[0], None, begun[1]))
    rows = events.high_rated_title_periods(spark, tables).collect()
    assert len(rows) == len(expected) > 10 and {tuple(r) for r in rows} == expected
    still = high_rated_titles_from_current(current_ratings(feed), docs.where("title IS NOT NULL").select("movie_id", "title"), 4.0)
    assert {r["title"] for r in still.collect()} == {r["title"] for r in rows if r["high_to"] is None}


def test_dropping_goes_on_until_all_have_enough(spark):
    # Users a-d rate the movies 1-4; movie 5 hangs on user e, who hangs on movie 6, which has one rating too few.
    pairs = [(m, u) for m in "1234" for u in "abcd"] + [(m, "e") for m in "56"] + [("5", u) for u in "ab"] + [("6", "f")]
    ratings = spark.createDataFrame([(m, u, 1.0) for m, u in pairs], "movie_id string, userId string, rating double")
    assert Counter((r["movie_id"], r["userId"]) for r in well_rated(ratings, 3).collect()) == Counter(pairs[:16])
    assert well_rated(ratings, 30).count() == 0


def test_published_ratings(spark, medium):
    rows = runs.publish_ratings(spark, medium).collect()
    left = set(duck(medium).execute("""
        SELECT movie_id, userId, rating FROM (SELECT * FROM rating_events WHERE NOT (op = 'rate' AND rating IS NULL)
        QUALIFY row_number() OVER (PARTITION BY movie_id, userId ORDER BY event_time DESC, event_id DESC) = 1) WHERE op = 'rate'""").fetchall())
    while True:
        users, movies = (Counter(r[i] for r in left) for i in (1, 0))
        kept = {r for r in left if users[r[1]] >= 5 and movies[r[0]] >= 5}
        if kept == left:
            break
        left = kept
    assert len(rows) == len(left) > 0 and {tuple(r)[:3] for r in rows} == left
    codes = {(r["userId"], r["user_code"]) for r in rows}
    assert len(codes) == len({u for u, _ in codes}) == len({c for _, c in codes})


def test_history_does_not_depend_on_arrival(spark, small):
    feed = spark.read.parquet(f"{small}/rating_events.parquet")
    assert rows_of(rating_history(feed.orderBy("rating").union(feed.limit(50)))) == rows_of(rating_history(feed))
