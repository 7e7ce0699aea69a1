"""Changes to the stored collection: folded events, change reports, erased users, and recommendations."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from cinetally.operators import updates
from cinetally.operators.events import current_ratings, rating_history
from cinetally.operators.model import first_unrated
from cinetally.plans import events, ingest, runs
from cinetally.schemas import MOVIE_DOCS
from cinetally.session import new_run_dir
from cinetally.sources.movies import read_movies
from tests.helpers import duck, rows_of

NAN = float("nan")
EVENTS = "event_id long, movie_id string, userId string, rating double, op string, event_time timestamp"


def _events(spark, rows):
    """Made-up events (id, movie, user, rating or None for 'unrate', minute)."""
    return spark.createDataFrame([(i, m, u, r, "rate" if r is not None else "unrate", t) for i, m, u, r, t in rows],
                                 "event_id long, movie_id string, userId string, rating double, op string, minute int").selectExpr(
        "event_id", "movie_id", "userId", "rating", "op", "timestamp_seconds(minute * 60) AS event_time")


def _entries(row):
    return None if row["ratings"] is None else [e and (e["userId"], "nan" if e["rating"] is not None and math.isnan(e["rating"]) else e["rating"]) for e in row["ratings"]]


def test_events_replace_the_ratings_of_their_users(spark):
    docs = spark.createDataFrame([
        ("1", "A", [("7", 3.0), None, ("8", 4.0), ("7", 1.0), (None, 2.0), ("9", NAN)]), ("2", "B", None), ("3", None, None),
        ("4", "D", [("7", 5.0)]), ("5", "E", []), ("6", "F", [("7", 2.0)])], MOVIE_DOCS)
    feed = _events(spark, [(1, "1", "7", 4.5, 5), (2, "1", "10", 1.0, 1), (3, "1", "8", None, 3), (4, "1", "8", 2.0, 2), (5, "2", "7", None, 1),
                           (6, "3", "7", 0.5, 1), (7, "4", "7", None, 1), (8, "99", "7", 1.0, 1), (9, "5", "1", None, 9), (1, "1", "7", 4.5, 5)])
    folded = updates.fold_events(docs, feed)
    out = {r["movie_id"]: _entries(r) for r in folded.collect()}
    assert out == {"1": [None, (None, 2.0), ("9", "nan"), ("10", 1.0), ("7", 4.5)], "2": None, "3": [("7", 0.5)], "4": [], "5": [], "6": [("7", 2.0)]}
    assert rows_of(updates.fold_events(folded, feed)) == rows_of(folded)
    assert folded.schema.simpleString() == docs.schema.simpleString()


def test_exported_documents_are_read_back(spark, data_root):
    folded = runs.fold_events_into_docs(spark, str(data_root / "odd"))
    assert rows_of(updates.fold_events(folded, spark.read.parquet(str(data_root / "odd" / "rating_events.parquet")))) == rows_of(folded)
    path = new_run_dir(spark, "export")
    updates.write_json_lines(folded, path)
    back = read_movies(spark.read.text(path), keep=())
    assert rows_of(back) == rows_of(folded.where("ratings IS NOT NULL"))
    with pytest.raises(Exception, match="(?i)exists"):
        updates.write_json_lines(folded, path)


def test_changes_pair_entries_one_to_one(spark):
    before = spark.createDataFrame([("1", "A", [("7", 1.0), None, ("7", NAN)]), ("2", "B", [("7", 1.0)]), ("3", None, None), ("4", "D", [("1", 1.0), ("2", 2.0)]),
                                    ("5", "x", [("1", 1.0)])], MOVIE_DOCS)
    after = spark.createDataFrame([("1", "A", [("7", 1.0), ("7", 1.0), None, None, ("7", NAN), (None, None)]), ("2", "b", [("7", 1.0)]), ("3", None, []),
                                   ("4", "D", [("2", 2.0), ("1", 1.0)]), ("9", None, [("1", 1.0), ("1", 1.0)])], MOVIE_DOCS)
    assert {tuple(r) for r in updates.document_changes(before, after).collect()} == {
        ("1", "changed", "A", "A", 3, 0), ("2", "changed", "B", "b", 0, 0), ("9", "added", None, None, 2, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_the_landing_lines(spark, data_root, folder):
    tables = str(data_root / folder)
    merged = ingest.upsert_documents(spark.read.parquet(f"{tables}/movie_docs.parquet"), ingest.landing_updates(spark, tables))
    new = {r["movie_id"]: r for r in merged.collect()}
    old = {r["movie_id"]: r for r in spark.read.parquet(f"{tables}/movie_docs.parquet").collect()}
    expected = set()
    for movie_id, row in new.items():
        was, now = (Counter(_entries(r) or []) if r else Counter() for r in (old.get(movie_id), row))
        added, removed = (now - was).total(), (was - now).total()
        if movie_id not in old or added or removed or old[movie_id]["title"] != row["title"]:
            known = movie_id in old
            expected.add((movie_id, "changed" if known else "added", old[movie_id]["title"] if known else None, row["title"], added, removed))
    rows = runs.movie_doc_changes(spark, tables).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_entries_are_cut_out_of_a_line():
    line = '{ "a": {"ratings": [1]}, "ratings" : [ {"userId": 10, "x": "]},"} , null,{"userId":"7"}  ,{"userId":"010"} ], "t": "\\"" } tail'
    assert updates.without_entries(line, [False] * 4) == line
    assert updates.without_entries(line, [True, False, False, True]) == '{ "a": {"ratings": [1]}, "ratings" : [ null,{"userId":"7"} ], "t": "\\"" } tail'
    assert updates.without_entries(line, [True] * 4) == '{ "a": {"ratings": [1]}, "ratings" : [], "t": "\\"" } tail'
    assert updates.without_entries('{"ratings":[]}', []) == '{"ratings":[]}'


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nothing_else_is_erased_with_a_user(spark, data_root, folder):
    tables, path = str(data_root / folder), new_run_dir(spark, "erased")
    report = {r["table_name"]: (r["n_removed"], r["n_kept"]) for r in runs.write_without_user(spark, tables, path, 10).collect()}
    again = {r["table_name"]: (r["n_removed"], r["n_kept"]) for r in runs.write_without_user(spark, path, new_run_dir(spark, "twice"), 10).collect()}
    assert all(removed for removed, _ in report.values())
    assert again == {name: (0, kept) for name, (_, kept) in report.items()}

    def users(user_id) -> bool:
        text = (user_id or "").strip(" ").partition(".")
        return text[0].isascii() and text[0].isdigit() and not text[2].strip("0") and int(text[0]) == 10

    before, after = ({r["line_id"]: r["value"] for r in spark.read.parquet(f"{p}/movie_lines.parquet").collect()} for p in (tables, path))
    assert before.keys() == after.keys()
    read = lambda p: {r["line_id"]: (r["movie_id"], r["title"], _entries(r)) for r in read_movies(spark.read.parquet(f"{p}/movie_lines.parquet")).collect()}
    kept = {i: (m, t, [e for e in entries if not (e and users(e[0]))]) for i, (m, t, entries) in read(tables).items()}
    assert read(path) == kept
    changed = [i for i in before if before[i] != after[i]]
    assert changed
    for i in changed:
        old, new = (json.JSONDecoder().raw_decode(v[i].strip())[0] for v in (before, after))
        assert {k: v for k, v in old.items() if k != "ratings"} == {k: v for k, v in new.items() if k != "ratings"}


def test_history_ends_in_the_current_ratings(spark, data_root):
    feed = spark.read.parquet(str(data_root / "sf0.01" / "rating_events.parquet"))
    history = rating_history(feed.orderBy("event_id", ascending=False)).cache()
    assert rows_of(history.where("valid_to IS NULL").select("movie_id", "userId", "rating")) == rows_of(current_ratings(feed).drop("updated_at"))
    assert history.where("valid_to <= valid_from").count() == 0


def test_history_merges_equal_neighbours(spark):
    feed = _events(spark, [(3, "1", "7", 2.0, 3), (1, "1", "7", NAN, 1), (2, "1", "7", NAN, 2), (5, "1", "7", 4.0, 5), (6, "1", "7", None, 5), (4, "1", "7", 2.0, 4),
                           (7, "1", "7", 2.0, 7), (7, "1", "7", 2.0, 7), (8, "2", "7", None, 1)])
    rows = [(r["rating"], r["valid_from"].minute, r["valid_to"] and r["valid_to"].minute) for r in rating_history(feed).orderBy("valid_from").collect()]
    assert str(rows) == "[(nan, 1, 3), (2.0, 3, 5), (2.0, 7, None)]"


def test_free_places_across_blocks(spark):
    rated = {"none of the first": range(5, 2500), "all but two": [p for p in range(2500) if p not in (3, 2400)], "one": [0], "all": range(2500)}
    pairs = spark.createDataFrame([(u, p) for u, places in rated.items() for p in places], "userId string, place long")
    found = {}
    for r in first_unrated(pairs, 2500, 10).collect():
        found.setdefault(r["userId"], {})[r["rank"]] = r["place"]
    expected = {u: [p for p in range(2500) if p not in set(places)][:10] for u, places in rated.items()}
    assert found == {u: dict(enumerate(places, 1)) for u, places in expected.items() if places}


def test_recommendations(spark, medium):
    rows = events.recommend_movies(spark, medium).collect()
    con = duck(medium)
    con.execute("""CREATE TABLE c AS SELECT * FROM (SELECT * FROM rating_events WHERE NOT (op = 'rate' AND rating IS NULL)
                   QUALIFY row_number() OVER (PARTITION BY movie_id, userId ORDER BY event_time DESC, event_id DESC) = 1) WHERE op = 'rate'""")
    train = set(con.execute("SELECT userId, movie_id FROM c WHERE event_time < '2026-06-01'").fetchall())
    means = dict(con.execute("SELECT movie_id, avg(rating) FROM c WHERE event_time >= '2026-06-01' GROUP BY 1").fetchall())
    overall, = con.execute("SELECT avg(rating) FROM c WHERE event_time >= '2026-06-01'").fetchone()
    movies, by_user = {m for _, m in train}, {}
    for r in rows:
        assert r["movie_id"] in movies and (r["userId"], r["movie_id"]) not in train and 0.5 <= r["prediction"] <= 5
        by_user.setdefault(r["userId"], {})[r["rank"]] = (r["movie_id"], r["prediction"])
    assert by_user.keys() == {u for u, _ in train}
    for ranked in by_user.values():
        ordered = [ranked[i] for i in range(1, 11)]
        assert len(ranked) == len({m for m, _ in ordered}) == 10
        assert all(a[1] >= b[1] for a, b in zip(ordered, ordered[1:], strict=False))
    scored = [means[r["movie_id"]] for r in rows if r["movie_id"] in means]
    assert sum(scored) / len(scored) >= overall + 0.3
