"""Texts worked through in pieces give what they give as a whole."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cinetally.llm import language, word_windows
from cinetally.llm.simhash import fingerprint
from cinetally.llm.substrings import repeated_passages, without_factors


@pytest.fixture
def prose():
    # An invented text with words of very different lengths and runs of blanks.
    rng = random.Random(11)
    return "".join(rng.choice(["Ä", "wörd", "b", "C" * 90, f"n{rng.randrange(50)}"]) + rng.choice([" ", "\n", "  \t", ". "]) for _ in range(900))


def test_fingerprints_do_not_depend_on_the_pieces(prose, monkeypatch):
    texts = [prose, prose[:300], "one", "one two", " \n", "", "x" * 500]
    whole = [fingerprint(t) for t in texts]
    for size in (1, 40, 1000):
        monkeypatch.setattr(word_windows, "CHUNK_BYTES", size)
        assert [fingerprint(t) for t in texts] == whole


def test_every_window_lies_in_one_piece(prose, monkeypatch):
    texts = pa.array(["short", prose, None, "a b c d e", prose + " end"])

    def windows(length: int) -> list[tuple[int, int, int]]:
        found = []
        for row, end, before, words in word_windows.chunks(texts, length - 1):
            for i in range(end - row):
                starts = np.arange(words.first[i], words.first[i + 1] - length + 1)
                found += [(row + i, before + int(s - words.first[i]), int(h)) for s, h in zip(starts, words.runs(starts, starts + length), strict=True)]
        return sorted(found)

    whole = {n: windows(n) for n in (1, 5, 35)}
    for size in (1, 200, 3000):
        monkeypatch.setattr(word_windows, "CHUNK_BYTES", size)
        assert {n: windows(n) for n in whole} == whole


def test_factors_are_taken_out_across_pieces(prose, monkeypatch):
    words, factors = prose.encode().split(), [(0, 40, 0), (30, 50, 9), (200, 300, 5), (len(prose.split()) - 36, 36, 7)]
    gone = {i for start, n, _ in factors for i in range(start, start + n)}
    left = b" ".join(w for i, w in enumerate(words) if i not in gone)
    for size in (1, 150, 10**6):
        monkeypatch.setattr(word_windows, "CHUNK_BYTES", size)
        assert without_factors(prose, factors) == (len(words), len(gone), hashlib.sha256(left).hexdigest())


def test_shares_of_ngrams_do_not_depend_on_the_pieces(prose, monkeypatch):
    slots = np.random.default_rng(2).integers(0, 4, (1, 1 << 12), dtype=np.uint64)
    filters = language.LanguageFilters(("a", "b"), slots)
    texts = pd.Series(["first", prose, "", "x" * 700, prose[:90], "last one"])
    whole = filters.shares(texts)
    for size in (10, 100, 2000):
        monkeypatch.setattr(language, "CHUNK_CHARS", size)
        np.testing.assert_allclose(filters.shares(texts), whole)


def test_passages_of_texts_longer_than_a_piece_equal_brute_force(spark):
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = prose(200_000)
    texts = [prose(90_000) + shared + prose(10), prose(7) + shared[:150_000] + prose(40_000) + shared[170_000:170_050], shared[60_000:60_040]]
    assert len(" ".join(texts[0])) > 2 * word_windows.CHUNK_BYTES
    windows = [[hash(tuple(t[i:i + 35])) for i in range(len(t) - 34)] for t in texts]
    times = Counter(w for held in windows for w in held)
    expected = []
    for t, held in zip(texts, windows, strict=True):
        gone = {i + k for i, w in enumerate(held) if times[w] > 1 for k in range(35)}
        expected.append((len(t), len(gone), hashlib.sha256(" ".join(w for i, w in enumerate(t) if i not in gone).encode()).hexdigest()))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(docs).orderBy("doc_id").collect()] == expected
