"""Exact copies: the copy that stays, group sizes, and results that do not depend on the salt."""

from __future__ import annotations

import hashlib
import re

import duckdb

from cinetally.llm.exact_copies import EXACT_COPIES_SQL, best_copies, drop_copies, exact_copies, mark_copies

DOCS = "doc_id long, text string"
ROWS = [(5, "a b c"), (3, "abc"), (9, "a  b\tc"), (4, "a\x0bb\x0cc\r\n"), (1, "abd"), (2, "ABC"), (7, None), (6, ""), (8, " "),
        (None, "abc"), (None, "lone"), (10, "a bc"), *[(20 + i, "copied text ") for i in range(40)]]


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for plain, group in groups.items():
        keep = min(group)[2]
        out += [(i, keep, len(group), i == keep, hashlib.sha256(plain.encode()).hexdigest()) for _, _, i in group]
    return sorted(out, key=str)


def test_copies_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, DOCS).repartition(6)
    assert sorted(map(tuple, mark_copies(docs).collect()), key=str) == _expected(ROWS)
    every = [sorted(map(tuple, best_copies(docs, salts=n).collect())) for n in (1, 2, 50)]
    assert every[0] == every[1] == every[2]


def test_one_document_of_each_text_is_left(spark):
    rows = [(i, t, "x") for i, t in [*ROWS, *ROWS[:3]]]
    docs = spark.createDataFrame(rows, DOCS + ", digest string")
    left = drop_copies(docs)
    assert left.columns == docs.columns
    kept = {(keep, digest) for _, keep, _, _, digest in _expected(ROWS)}
    assert left.count() == len(kept) and {r["doc_id"] for r in left.collect()} == {k for k, _ in kept}
    assert mark_copies(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0


def test_copies_equal_sql(spark, medium):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{medium}/documents.parquet')")
    assert sorted(map(tuple, exact_copies(spark, medium).collect())) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())
