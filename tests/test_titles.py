"""Title mentions and standard titles against plain Python versions."""

from __future__ import annotations

import re
import string
from collections import Counter

import pytest

from cinetally.operators.titles import standardise_titles, title_mentions
from cinetally.plans import corpus, runs
from cinetally.session import new_run_dir
from tests.helpers import duck

TITLES = ["The Rain", "the rain", "Rain", "The  Rain!", "a a", "a a a", "Rain in the City, Again", "--", "", None, "Été", "It's", "missing words", "x - y"]
LINES = ["The Rain, the rain; The Rain The Rain", "a a a a (a) b", "Rain in the City Again", "rain", "x y x - y", "", " ", "It's its it's 'It's'",
         "The\x0bRain The\tRain", "The -- Rain", "Été Été", "missing", "The Rain, the rain; The Rain The Rain"]


def _words(text: str) -> list[str]:
    return [w for t in re.findall(r"[^ \t\n\r\f]+", text) if (w := t.strip(string.punctuation))]


def _mentions(lines: list[tuple], titles: set) -> dict[str, tuple[int, int]]:
    phrases = {t: tuple(_words(t)) for t in titles if t is not None and _words(t)}
    lengths, n, files = {len(p) for p in phrases.values()}, Counter(), {}
    wanted = set(phrases.values())
    for path, text in lines:
        words = _words(text)
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (found := tuple(words[i:i + length])) in wanted:
                    n[found] += 1
                    files.setdefault(found, set()).add(path)
    return {t: (n[p], len(files[p])) for t, p in phrases.items() if n[p]}


def test_mentions_with_overlaps_and_equal_words(spark):
    lines = spark.createDataFrame([(i, f"f{i % 3}", i, t) for i, t in enumerate(LINES)], "line_id long, file_path string, line_no long, value string")
    movies = spark.createDataFrame([(t,) for t in TITLES * 2], "title string")
    out = {r["title"]: (r["n"], r["n_files"]) for r in title_mentions(lines, movies).collect()}
    assert out == _mentions([(f"f{i % 3}", t) for i, t in enumerate(LINES)], set(TITLES))
    assert out["a a"][0] == 4 and out["The Rain"] == out["The  Rain!"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mentions_of_the_stored_titles(spark, data_root, folder):
    tables = str(data_root / folder)
    con = duck(tables)
    expected = _mentions(con.execute("SELECT file_path, value FROM corpus_lines").fetchall(),
                         {t for t, in con.execute("SELECT DISTINCT title FROM movie_docs").fetchall()})
    rows = corpus.title_mentions(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {r["title"]: (r["n"], r["n_files"]) for r in rows} == expected


def test_titles_that_differ_in_form_get_one(spark):
    titles = ["Straße  ", "STRASSE", "straße", "straße", "Café", "Café ", "café", "İo", "", " \t", None, "A\x0bB", "ΟΔΟΣ", "οδος"]
    rows = [(i, t) for i, t in enumerate(titles)]
    out = {r["id"]: r["standard_title"] for r in standardise_titles(spark.createDataFrame(rows, "id int, title string")).collect()}
    assert out == {0: "straße", 1: "STRASSE", 2: "straße", 3: "straße", 4: "Café", 5: "Café", 6: "Café", 7: "İo", 8: "", 9: "",
                   10: None, 11: "A\x0bB", 12: "ΟΔΟΣ", 13: "ΟΔΟΣ" if "ΟΔΟΣ".lower() == "οδος" else "οδος"}


def test_standard_titles_stay_as_they_are(spark, data_root):
    tables = str(data_root / "odd")
    first = runs.standardise_titles(spark, tables)
    path = new_run_dir(spark, "again")
    first.selectExpr("movie_id", "standard_title AS title", "CAST(NULL AS array<struct<userId: string, rating: double>>) AS ratings").write.parquet(f"{path}/movie_docs.parquet")
    again = runs.standardise_titles(spark, path)
    assert again.where("NOT (title <=> standard_title)").count() == 0
    assert first.count() == again.count()
    assert first.where("title IS NOT NULL AND title <> standard_title").count() > 0
