"""Queries without a SQL statement, checked against brute force, laws and accuracy bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.operators import collection as C
from cinetally.operators import events as E
from cinetally.operators import graph as G
from cinetally.operators import model as M
from cinetally.operators import words as W
from cinetally.operators.ranking import dense_rank_desc, position_within
from cinetally.plans import corpus, documents, events, ingest
from cinetally.session import fixed_partitions
from cinetally.sources.movies import read_movies, rejected_line_reasons
from cinetally.sources.tables import read_table
from tests.helpers import duck, landing_documents, rows_of, sql_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_connected_components_match_union_find(spark, tables):
    got = {r.movie_id: r.component for r in documents.rater_movie_components(spark, tables).collect()}
    con = duck(tables)
    edges = con.execute("SELECT DISTINCT movie_id, r.userId FROM (SELECT movie_id, unnest(ratings) AS r "
                        "FROM movie_docs) WHERE r IS NOT NULL AND r.userId IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for m, u in edges:
        parent[find(("m", m))] = find(("u", u))
    smallest = {}
    for m, _ in edges:
        root = find(("m", m))
        if root not in smallest or m.encode() < smallest[root].encode():
            smallest[root] = m
    assert got == {m: smallest[find(("m", m))] for m, _ in edges}


def test_components_split_disconnected_groups(spark):
    # Made-up rating documents for the test: two groups joined only inside each group.
    movies = spark.createDataFrame([
        ("b", "B", [("u1", 1.0)]), ("a", "A", [("u1", 2.0), ("u2", None)]), ("c", "C", [("u2", 3.0)]),
        ("z", "Z", [("u9", 1.0)]), ("y", "Y", [("u9", 1.0), None]), ("x", "X", []), ("w", "W", [(None, 1.0)]),
    ], "movie_id string, title string, ratings array<struct<userId:string, rating:double>>")
    got = {r.movie_id: r.component for r in G.connected_components(G.rating_edges(movies)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "y": "y", "z": "y"}


def test_components_search_few_links(spark, monkeypatch):
    """User k rated every movie from the k-th on: 210 pairs of a movie and a user's first one, but two links a movie suffice."""
    edges = spark.createDataFrame([(f"{m:02}", f"u{k}") for m in range(20) for k in range(m + 1)], "movie_id string, userId string")
    searched, search = [], G.smallest_reachable
    monkeypatch.setattr(G, "smallest_reachable", lambda links: searched.append(links.count()) or search(links))
    assert {tuple(r) for r in G.connected_components(edges).collect()} == {(f"{m:02}", "00") for m in range(20)}
    assert searched[0] <= 40


def test_pagerank_needs_few_rounds(spark):
    """On a chain of six movies, where a score depends on all others."""
    chain = [(f"m{n}", f"u{n + k}") for n in range(6) for k in (0, 1)]
    scores = {r.movie_id: r.score for r in G.pagerank(spark.createDataFrame(chain, "movie_id string, userId string"), max_rounds=8).collect()}
    assert len(scores) == 6
    assert all(abs(scores[f"m{n}"] - scores[f"m{5 - n}"]) < 1e-9 for n in range(3))


def test_tables_laid_out_once_stay_in_place(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    with fixed_partitions(spark) as partitions:
        large = spark.range(1000).repartition(partitions, "id").checkpoint()
        joined = large.join(spark.range(500).hint("merge"), "id")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_pagerank_matches_power_iteration(spark, data_root):
    tables = str(data_root / "sf0.001")
    got = {r.movie_id: r.score for r in events.movie_pagerank(spark, tables).collect()}
    con = duck(tables)
    edges = con.execute(f"SELECT movie_id, userId FROM ({E.CURRENT_RATINGS_SQL})").fetchall()
    movies = sorted({m for m, _ in edges})
    users = sorted({u for _, u in edges})
    index = {("m", m): i for i, m in enumerate(movies)} | {("u", u): len(movies) + i for i, u in enumerate(users)}
    n = len(index)
    src = np.array([index[("m", m)] for m, _ in edges])
    dst = np.array([index[("u", u)] for _, u in edges])
    deg = np.bincount(np.concatenate([src, dst]), minlength=n).astype(float)
    s = np.full(n, 1.0 / n)
    for _ in range(5000):
        share = s / deg
        new = np.full(n, 0.15 / n)
        np.add.at(new, src, 0.85 * share[dst])
        np.add.at(new, dst, 0.85 * share[src])
        done = np.abs(new - s).sum() < 1e-15
        s = new
        if done:
            break
    assert set(got) == set(movies)
    assert max(abs(got[m] - s[index[("m", m)]]) / s[index[("m", m)]] for m in movies) < 1e-6


def test_rating_model_beats_the_mean(spark, tables):
    predictions = events.rating_prediction_model(spark, tables)
    current = E.current_ratings(read_table(spark, tables, "rating_events"))
    split = F.col("updated_at") < F.lit(events.TRAIN_BEFORE).cast("timestamp")
    test, train = current.where(~split), current.where(split)
    mean = train.agg(F.avg("rating")).first()[0]
    joined = predictions.join(test, ["movie_id", "userId"])
    assert joined.count() == test.count() == predictions.count()
    stats = joined.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model"),
                       F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean"),
                       F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    assert 0.5 <= stats.lo and stats.hi <= 5.0
    assert stats.model <= 0.9 * stats["mean"]


def test_rating_model_scores_unseen_users_and_movies(spark, tmp_path):
    # Made-up ratings for the test.
    train = spark.createDataFrame([("m1", "u1", 5.0), ("m1", "u2", 4.0), ("m2", "u1", 1.0)],
                                  "movie_id string, userId string, rating double")
    path = str(tmp_path / "model")
    M.fit_and_save(train, path, M.ModelSettings(use_factors=True, rank=2, factor_iters=3))
    rows = spark.createDataFrame([("m1", "u1"), ("m9", "u1"), ("m1", "u9"), ("m9", "u9")],
                                 "movie_id string, userId string")
    got = M.score_saved(spark, path, rows).collect()
    assert len(got) == 4 and all(0.5 <= r.prediction <= 5.0 and math.isfinite(r.prediction) for r in got)


def test_sample_ratings_bounds(spark, tables):
    population = documents.flatten_ratings(spark, tables)
    sample = documents.sample_ratings(spark, tables)
    n = population.count()
    rows = rows_of(sample)
    assert max(rows.values()) == 1
    assert abs(sum(rows.values()) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    keyed = {(r.movie_id, r.pos): (r.userId, r.rating) for r in population.collect()}
    assert all(keyed[(m, p)] == (u, r) or (r != r and keyed[(m, p)][1] != keyed[(m, p)][1])
               for m, p, u, r in [tuple(r) for r in sample.collect()])
    assert rows_of(documents.sample_ratings(spark, tables)) == rows


def test_approx_distinct_raters_within_bounds(spark, tables):
    exact = {r.title: r.n_raters for r in documents.raters_per_title(spark, tables).collect()}
    approx = {r.title: r.n_raters for r in documents.approx_distinct_raters_per_title(spark, tables).collect()}
    assert set(approx) == set(exact)
    for title, n in exact.items():
        bound = 0.05 if n <= 100 else 0.10
        assert abs(approx[title] - n) <= bound * n


def test_approx_median_within_rank_bound(spark, tables):
    pooled = defaultdict(list)
    for r in documents.flatten_ratings(spark, tables).collect():
        if r.title is not None and r.rating is not None and not math.isnan(r.rating):
            pooled[r.title].append(r.rating)
    got = documents.approx_rating_median_per_title(spark, tables).collect()
    assert {r.title for r in got} == set(pooled)
    for r in got:
        values = sorted(pooled[r.title])
        n = len(values)
        assert r.n_ratings == n
        target, slack = math.ceil(n / 2), max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_rating]
        assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_approx_word_statistics(spark, tables):
    counts = {r.word: r.n for r in corpus.word_count(spark, tables).collect()}
    total = sum(counts.values())
    row = corpus.approx_distinct_words(spark, tables).first()
    assert row.n_tokens == total and abs(row.n_words - len(counts)) <= 0.05 * len(counts)
    top = corpus.approx_top_words(spark, tables).collect()
    assert len(top) <= 100
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    reported = {r.word: r.n for r in top}
    assert all(counts[w] <= n <= counts[w] + 0.0001 * total for w, n in reported.items())
    assert all(w in reported for w, n in counts.items() if n > kth + 0.0002 * total)


def test_unfinished_ingestion_is_not_read(spark, tables, tmp_path):
    out = str(tmp_path / "ingest")
    with pytest.raises(FileNotFoundError):
        ingest.read_ingested(spark, out)
    report = rows_of(ingest.ingest_movie_lines_job(read_table(spark, tables, "movie_lines"), out))
    # What a stopped job leaves behind: a later attempt without its success marker.
    (tmp_path / "ingest" / "attempt-99999999999999999999-stopped" / "_temporary").mkdir(parents=True)
    assert rows_of(ingest.per_file_report(ingest.read_ingested(spark, out))) == report


@pytest.mark.parametrize(("line", "reason"), [
    ("42 junk", "not_object"), ('"a" x', "not_object"), ("[1,", "not_json"), (" \t", "blank"), ("{'ratings': []}", "not_json"),
    ('{"ratings":"[]"}', "ratings_not_array"), ('{"ratings":"[1,2]"}', "ratings_not_array"), ('{"title":"x"}', "ratings_missing"),
    ('{"ratings":["{x"]}', "ratings_bad_entry"), ('{"ratings":[null,4]}', "ratings_bad_entry")])
def test_rejection_reasons(spark, line, reason):
    lines = spark.createDataFrame([(1, line)], "line_id long, value string")
    assert [r.reason for r in rejected_line_reasons(lines).collect()] == [reason]


def test_ratings_in_text_are_decimal_numbers(spark):
    texts = {"4.5": 4.5, "1e0": 1.0, "Infinity": float("inf"), "4.5f": None, "3d": None, "0x1p3": None, "x": None}
    entries = ",".join(f'{{"userId":"u","rating":"{t}"}}' for t in texts)
    lines = spark.createDataFrame([(1, f'{{"ratings":[{entries}]}}')], "line_id long, value string")
    assert [e.rating for e in read_movies(lines).first().ratings] == list(texts.values())


def test_upsert_latest_revision_wins_and_is_idempotent(spark, tables, tmp_path):
    merged = {r.movie_id: r for r in ingest.upsert_documents(
        read_table(spark, tables, "movie_docs"), ingest.landing_updates(spark, tables)).collect()}
    con = duck(tables)
    latest = {}
    for line_id, doc in landing_documents(con):
        if doc["movie_id"] is not None and (doc["movie_id"] not in latest or latest[doc["movie_id"]][0] < line_id):
            latest[doc["movie_id"]] = (line_id, doc)
    stored = {m for (m,) in con.execute("SELECT movie_id FROM movie_docs").fetchall()}
    assert set(merged) == stored | set(latest)
    for m, r in merged.items():
        if m in latest:
            assert (r.source, r.line_id, r.title) == ("line", latest[m][0], latest[m][1]["title"])
        else:
            assert (r.source, r.line_id) == ("stored", None)
    first = ingest.upsert_movie_docs_job(spark, f"{tables}/movie_docs.parquet",
                                         ingest.landing_updates(spark, tables), str(tmp_path / "v1"))
    second = ingest.upsert_movie_docs_job(spark, str(tmp_path / "v1"),
                                          ingest.landing_updates(spark, tables), str(tmp_path / "v2"))
    assert rows_of(first) == rows_of(second)


def test_position_within_spreads_a_hot_group(spark):
    # Made-up rows for the test: one group holds most rows, with ties broken by id.
    rows = [("hot", float(i % 7), f"{i:05d}") for i in range(3000)] + [("cold", 1.0, "a"), ("cold", 2.0, "b")]
    df = spark.createDataFrame(rows, "g string, v double, id string").repartition(6)
    got = position_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()]).collect()
    expected = {}
    for g in ("hot", "cold"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert {(r.g, r.id): r.rank for r in got} == expected
    ranks = {r.v: r.rank for r in dense_rank_desc(df, "v").collect()}
    assert ranks == {v: i + 1 for i, v in enumerate(sorted({r[1] for r in rows}, reverse=True))}


def test_tokenize_law(spark, tables):
    from_tokens = rows_of(W.tokenize(read_table(spark, tables, "corpus_lines")).groupBy("word").count())
    assert from_tokens == rows_of(corpus.word_count(spark, tables))


def test_inverted_index_matches_document_frequency(spark, tables):
    df = {r.word: r.n_files for r in corpus.document_frequency(spark, tables).collect()}
    index = {r.word: r.files for r in corpus.inverted_index(spark, tables).collect()}
    assert {w: len(f) for w, f in index.items()} == df
    assert all(f == sorted(f, key=lambda s: s.encode()) for f in index.values())


def _events(spark, rows):
    schema = ("event_id long, movie_id string, userId string, rating double, op string, "
              "event_time timestamp, ingest_time timestamp")
    base = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(i, m, u, r, op, base + dt.timedelta(minutes=t), base + dt.timedelta(minutes=t + late))
         for i, m, u, r, op, t, late in rows], schema)


def test_favourite_titles_edge_cases(spark):
    # Made-up movies and rating events for the test.
    movies = spark.createDataFrame(
        [("1", "Same"), ("2", "Same"), ("3", "Beta"), ("4", "Alpha"), ("5", None), ("6", "Gone")],
        "movie_id string, title string").withColumn("ratings", F.lit(None))
    events = _events(spark, [
        (1, "1", "u", 2.0, "rate", 0, 0), (2, "2", "u", 4.5, "rate", 1, 0),   # best of a title's movies
        (3, "3", "u", 4.0, "rate", 2, 0), (4, "4", "u", 4.0, "rate", 3, 0),   # a tie, broken by title
        (5, "5", "u", 5.0, "rate", 4, 0),                                     # untitled movie drops out
        (6, "6", "u", 5.0, "rate", 5, 0), (7, "6", "u", None, "unrate", 6, 0),  # withdrawn
        (8, "9", "u", 5.0, "rate", 7, 0),                                     # unknown movie
        (9, "3", "v", 1.0, "rate", 8, 0), (9, "3", "v", 1.0, "rate", 8, 0),  # a re-delivery
    ])
    got = [tuple(r) for r in E.user_favourite_titles(events, movies, k=2).orderBy("userId", "rank").collect()]
    assert got == [("u", 1, "Same", 4.5), ("u", 2, "Alpha", 4.0), ("v", 1, "Beta", 1.0)]


def test_rating_drift_and_monthly_trend_edge_cases(spark):
    # Made-up rating events for the test: late means more than an hour after the event.
    movies = spark.createDataFrame([("1", "T"), ("2", "T"), ("3", None)], "movie_id string, title string")
    events = _events(spark, [
        (1, "1", "a", 4.0, "rate", 0, 0), (2, "2", "b", 2.0, "rate", 0, 60),  # exactly an hour: on time
        (3, "1", "c", 1.0, "rate", 0, 61), (3, "1", "c", 1.0, "rate", 0, 61),  # late, delivered twice
        (4, "3", "d", 5.0, "rate", 0, 0), (5, "1", "e", None, "unrate", 0, 120),
    ])
    drift = E.rating_drift_by_arrival(events).collect()
    assert [tuple(r) for r in drift] == [(drift[0].day, 3, 11.0 / 3, 1, 1.0, 1.0 - 11.0 / 3)]
    trend = [tuple(r) for r in E.title_monthly_trend(events, movies).collect()]
    assert [(t, n, a) for t, _, n, a in trend] == [("T", 3, 7.0 / 3)]
    assert str(trend[0][1]) == "2026-03-01"


def test_titles_co_rated_with_edge_cases(spark):
    # Made-up rating documents for the test.
    movies = spark.createDataFrame([
        ("1", "Focus", [("a", 1.0), ("b", None), ("c", 2.0), ("d", 3.0), None, (None, 4.0)]),
        ("2", "Focus", [("e", 1.0), ("a", 5.0)]),
        ("3", "Near", [("a", 1.0), ("a", 1.0), ("b", float("nan")), ("c", 1.0)]),  # a twice counts once
        ("4", "Near", [("e", 2.0)]),
        ("5", "Far", [("a", 1.0), ("b", 1.0), ("010", 1.0), (None, 1.0)]),  # '010' is not 'a'-'e'
        ("6", None, [("c", 1.0), ("d", 1.0), ("e", 1.0)]),                   # untitled
        ("7", "Empty", []), ("8", "Null", None),
    ], "movie_id string, title string, ratings array<struct<userId:string, rating:double>>")
    pairs = C.title_raters(movies)
    assert C.most_rated_title(pairs) == "Focus"
    got = {(r.title, r.n_users) for r in C.titles_co_rated_with(pairs, "Focus", 2).collect()}
    assert got == {("Near", 4), ("Far", 2)}
    assert {r.title for r in C.titles_co_rated_with(pairs, "Focus", 3).collect()} == {"Near"}


def test_monthly_user_retention_edge_cases(spark):
    # Made-up rating events for the test, minutes after 2026-03-01.
    month = 31 * 24 * 60
    events = _events(spark, [
        (1, "1", "a", 4.0, "rate", 0, 0), (1, "1", "a", 4.0, "rate", 0, 0),      # a re-delivery
        (2, "1", "a", None, "unrate", 2 * month, 0),                              # unrate is activity
        (3, "2", "b", 3.0, "rate", month, 5), (4, "3", "b", 3.0, "rate", month + 1, 0),
        (5, "2", "c", 1.0, "rate", -60, 0),                                       # February
    ])
    got = {(str(c), str(m), n) for c, m, n in E.monthly_user_retention(events).collect()}
    assert got == {("2026-03-01", "2026-03-01", 1), ("2026-03-01", "2026-05-01", 1),
                   ("2026-04-01", "2026-04-01", 1), ("2026-02-01", "2026-02-01", 1)}


def test_raters_like_user_edge_cases(spark):
    # Made-up rating events for the test.
    events = _events(spark, [
        (1, "1", "10", 4.0, "rate", 0, 0), (2, "2", "10", 2.0, "rate", 0, 0), (3, "3", "10", 5.0, "rate", 0, 0),
        (4, "4", "10", 1.0, "rate", 0, 0), (5, "4", "10", None, "unrate", 1, 0),  # withdrawn: not shared
        (6, "1", "a", 3.0, "rate", 0, 0), (7, "2", "a", 2.0, "rate", 0, 0), (8, "3", "a", 1.0, "rate", 0, 0),
        (9, "3", "a", 4.0, "rate", 5, 0), (9, "3", "a", 4.0, "rate", 5, 0),      # the later rating wins
        (10, "4", "a", 1.0, "rate", 0, 0),
        (11, "1", "b", 4.0, "rate", 0, 0), (12, "2", "b", 2.0, "rate", 0, 0),     # only two shared
        (13, "1", "010", 4.0, "rate", 0, 0), (14, "2", "010", 2.0, "rate", 0, 0), (15, "3", "010", 5.0, "rate", 0, 0),
    ])
    got = {r.userId: (r.n_shared, r.mean_abs_diff) for r in E.raters_like_user(events, "10", 3).collect()}
    assert got == {"a": (3, 2.0 / 3), "010": (3, 0.0)}  # '010' is another id text, not user 10
