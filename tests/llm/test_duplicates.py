"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinetally.llm.simhash import close_fingerprints, fingerprint, group_near_duplicates, one_per_group
from cinetally.llm.substrings import parse_factors, repeated_passages


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_bit_majorities_of_shingle_hashes(odd_docs):
    for row in odd_docs.collect():
        assert fingerprint(row.text or "") % 2 ** 64 == slow_fingerprint(row.text)


def test_groups_equal_those_of_all_pairs(odd_docs):
    rows = [(r.doc_id, slow_fingerprint(r.text)) for r in odd_docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for g, (doc_id, _) in zip(group, rows, strict=True):
        first[g] = min(x for x in (first.get(g), doc_id) if x is not None) if (first.get(g), doc_id) != (None, None) else None
    expected = Counter((doc_id, f"{f:016x}", first[g]) for g, (doc_id, f) in zip(group, rows, strict=True))
    found = group_near_duplicates(odd_docs.withColumn("fingerprint", F.lit("clash"))).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_close_fingerprints_finds_every_pattern_of_three_bits(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 3, 7, 1 << 62, 3 << 31, (1 << 5) | (1 << 33) | (1 << 60), 0b1010101, 15 << 20]
    values = [base ^ f for f in flips]
    links = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = {(min(a, b), max(a, b)) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}
    assert {(r.a, r.b) for r in links} == expected
    with pytest.raises(ValueError, match="at most 3"):
        close_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 4)


def test_close_fingerprints_are_not_gathered_on_the_driver(spark, tmp_path):
    spark.range(500).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "fingerprints"))
    links = close_fingerprints(spark.read.parquet(str(tmp_path / "fingerprints")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    groups = group_near_duplicates(odd_docs).select("_group").distinct().count()
    kept = one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == groups
    assert one_per_group(no_docs).count() == 0


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_equal_brute_force(odd_docs, window):
    texts = [(r.doc_id, (r.text or "").encode().split()) for r in odd_docs.collect()]
    windows = lambda words: [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    times = Counter(w for _, words in texts for w in windows(words))
    expected = Counter()
    for doc_id, words in texts:
        gone = {i + k for i, w in enumerate(windows(words)) if times[w] > 1 for k in range(window)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id, len(words), len(gone), hashlib.sha256(left).hexdigest()] += 1
    if window < 8:
        with pytest.raises(ValueError, match="at least"):
            repeated_passages(odd_docs, window)
        return
    found = repeated_passages(odd_docs, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found) == expected


def test_factors_break_where_the_reference_does():
    starts, lengths, sources = np.array([4, 2, 3, 20]), np.array([9, 5, 5, 5]), np.array([70, 50, 51, 71])
    assert parse_factors(starts, lengths, sources, 5) == [(2, 6, 50), (4, 9, 70), (20, 5, 71)]


def test_no_documents_have_no_passages(no_docs):
    assert repeated_passages(no_docs).count() == 0


def test_texts_shorter_than_the_window_lose_nothing(spark):
    # Invented titles, one of them repeated, that only together have as many words as a window.
    titles = ["a title of five words", "another title", "a title of five words"] * 10
    rows = repeated_passages(spark.createDataFrame(list(enumerate(titles)), "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in rows) == [(i, len(t.split()), 0) for i, t in enumerate(titles)]
