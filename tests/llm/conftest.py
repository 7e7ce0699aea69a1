"""Small tables for the corpus operators, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: null, empty, blank, very long, repeated and near-equal texts; null and repeated ids."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, base = prose(60), prose(120)
    texts = [None, "", " \t\n\x0b\f\r ", "one", "two words", prose(5000), shared, shared, base, base,
             base + " more", prose(40) + "\n" + shared + "\n" + prose(30), "na " * 90, "Ünïcode Wörter " + shared.upper()]
    texts += [prose(rng.randrange(1, 90)) for _ in range(30)]
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "b", "a", "ß"][i % 4], None) for i, t in enumerate(texts)]
    rows += [(None, "no id", "en", "a", 1), rows[8], rows[8], (8, "another text under a used id", "en", "b", 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
