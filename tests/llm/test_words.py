"""Spelling variants and collocations against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinetally.llm import collocations
from cinetally.llm.collocations import frequent_phrases, top_phrases
from cinetally.llm.spelling import group_spellings, last_forms

DOCS = "doc_id long, lang string, text string"


def _one_edit(word: str, letters: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def _spellings(texts: list[str | None], min_length: int = 5, min_count: int = 3) -> dict[str, tuple]:
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(ascii_lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= min_length)
    n = {w: c for w, c in n.items() if c >= min_count}
    letters, form, near = set("".join(n)), {}, {}
    for word, count in n.items():
        around = _one_edit(word, letters) & n.keys()
        near[word] = len(around)
        best = min(around, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 2 * count else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), c, near[w], n.get(form[w])) for w, c in n.items()}


def test_spellings_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abcdéß"), rng.integers(4, 11))) for _ in range(60)] + ["aaaaaa", "ababab", "abcdabcd"]
    words = [w for w in base for _ in range(int(rng.integers(1, 30)))]
    for word in base * 6:
        at, kind = int(rng.integers(0, len(word))), rng.integers(0, 3)
        changed = word[:at] + ["", "b", word[at] + "é"][kind] + word[at + 1:]
        words += [changed, changed.upper()] * int(rng.integers(1, 4))
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 40]) for i in range(0, len(words), 40)] + [None, "", "1234 .", "abcde-abcde"]
    out = group_spellings(spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], DOCS)).collect()
    found = {r["word"]: tuple(r)[1:] for r in out}
    assert len(found) == len(out) > 100
    assert found == _spellings(texts)
    assert sum(r["form"] is not None for r in out) > 20


def test_no_words_and_long_chains(spark):
    assert group_spellings(spark.createDataFrame([(1, None, None)], DOCS)).count() == 0
    chain = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(20)], "word string, form string")
    assert {r["root"] for r in last_forms(chain).collect()} == {"w20"}


def _phrases(rows: list[tuple], min_count: int, most: int = 5) -> dict[str, Counter]:
    counts: dict[str, Counter] = {}
    for _, lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[""] += len(words)
            own.update(" ".join(words[i:i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    return {lang: Counter({p: c for p, c in own.items() if c >= min_count}) for lang, own in counts.items()}


def _collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    out = []
    for lang, count in sorted(_phrases(rows, min_count).items()):
        longer, scored = Counter(), []
        for phrase, a in count.items():
            words = phrase.split(" ")
            for n in range(1, len(words)):
                for i in range(len(words) - n + 1):
                    part = " ".join(words[i:i + n])
                    longer[part] = max(longer[part], a)
        for phrase, a in count.items():
            words = phrase.split(" ")
            if len(words) > 1 and longer[phrase] < a:
                cuts = [(1000 * a * count[""] // (l * r), k, l, r) for k in range(1, len(words))
                        for l, r in [(count[" ".join(words[:k])], count[" ".join(words[k:])])]]
                score, _, l, r = min(cuts)
                scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, count[""], -score))
    return out


@pytest.fixture(scope="module")
def chatter():
    """Made-up texts of few different words, so that many phrases repeat."""
    rng = np.random.default_rng(3)
    vocabulary = np.array(["The", "cat", "sat", "on", "mat", "é", "dog x", "ran", "far", "away", "A", "b"])
    weights = 1 / np.arange(1, 13)
    rows = []
    for i in range(300):
        words = rng.choice(vocabulary, int(rng.integers(0, 60)), p=weights / weights.sum())
        marks = rng.choice([" ", "  ", "\t", ". ", ",", "\n", "\x0b", " ? "], len(words), p=[.7, .05, .05, .05, .05, .04, .03, .03])
        rows.append((i, [None, "en", "fr"][i % 3], "".join(w + m for w, m in zip(words, marks, strict=True))))
    return [*rows, (None, "en", None), (7, "de", ""), (8, "en", " . "), *[(9, "en", "one of a kind thing")] * 30]


@pytest.mark.parametrize("share", [0.0, 0.1, 1.0])
def test_phrases_equal_brute_force_whatever_the_sample(spark, chatter, share):
    docs = spark.createDataFrame(chatter, DOCS).repartition(5)
    found = frequent_phrases(docs, 8, sample_share=share).collect()
    counts = {}
    for lang, _, phrase, n in found:
        counts.setdefault(lang, Counter())[phrase] = n
    expected = {lang: c for lang, c in _phrases(chatter, 8).items() if c}
    assert len(found) == sum(map(len, expected.values()))
    assert counts == expected


def test_phrases_around_a_missed_word_are_found_in_one_pass(spark, monkeypatch):
    passes, count = [], collocations._frequent_hashes
    monkeypatch.setattr(collocations, "_frequent_hashes", lambda *given: passes.append(1) or count(*given))
    # Made up for the test: the proposed phrases hold none of the second text's words.
    common = spark.createDataFrame([("en", "a b c d e f g a c e")] * 400, "lang string, text string")
    texts = common.unionByName(spark.createDataFrame([("en", "a p q r s t b")] * 10, common.schema))
    found = lambda proposed: sorted(r.hash & ~collocations.HELD for r in collocations._find_until_closed(texts, 10, proposed, 20).collect())
    step_by_step = found(None)
    proposed = collocations._find_until_closed(common, 10, None, 20)
    passes.clear()
    assert found(proposed) == step_by_step
    assert len(passes) == 2


def test_phrases_around_a_missed_word_need_no_pass_of_their_own(spark, monkeypatch):
    # Made up for the test: the sample holds none of the second text's words.
    common = [(i, "en", "a b c d e f g a c e") for i in range(400)]
    rows = [*common, *[(i, None if i % 2 else "en", "a p q r s t b\n\np q") for i in range(20)], (1, None, None), (2, "en", "")]
    lines = spark.createDataFrame([row[1:] for row in common], "lang string, text string")
    proposed = collocations._find_until_closed(lines, 10, None, 20)
    monkeypatch.setattr(collocations, "_find_until_closed", lambda *given: proposed)
    passes, count = [], collocations._frequent_hashes
    monkeypatch.setattr(collocations, "_frequent_hashes", lambda *given: passes.append(1) or count(*given))
    found = {(r["lang"], r["phrase"]): r["n"] for r in frequent_phrases(spark.createDataFrame(rows, DOCS), 10).collect()}
    assert found == {(lang, phrase): n for lang, counts in _phrases(rows, 10).items() for phrase, n in counts.items()}
    assert len(passes) == 1


def test_collocations_equal_brute_force(spark, chatter):
    docs = spark.createDataFrame(chatter, DOCS)
    assert sorted(map(tuple, top_phrases(docs, 8, 25).collect())) == _collocations(chatter, 8, 25)
    assert top_phrases(docs.limit(0), 8, 25).count() == 0


def test_a_crowded_filter_changes_no_count(spark, chatter):
    docs = spark.createDataFrame(chatter, DOCS)
    few, many = (sorted(map(tuple, frequent_phrases(docs, 8, filter_bits=b).collect())) for b in (6, 20))
    assert few == many


def test_long_texts_are_read_in_windows(chatter):
    """Windows of any size give the same words and pieces, each once."""
    text = " ".join(t for _, _, t in chatter if t).encode() + b" end"
    data, offsets = np.frombuffer(text, dtype=np.uint8), np.array([0, 100, 100, len(text)])
    none = np.zeros(1, dtype=np.uint64)

    def counts(limit: int) -> Counter:
        total = Counter()
        for span in collocations.windows(data, offsets, np.zeros(3, dtype=np.int32), limit):
            for batch in collocations.spell_out(span, pa.array(["en"]), ~none):
                for row in batch.to_pylist():
                    total[row["phrase"]] += row["n"]
        return total

    assert counts(50) == counts(997) == counts(10**6)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 3_000_000_000_017, 9_000_000_000_000_001, 3_000_000_000_019, 7_000_000_000_003
    counts = spark.createDataFrame([("en", 0, "", n), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)],
                                   "lang string, n_words int, phrase string, n long")
    assert collocations.score_phrases(counts).first()["score"] == 1000 * a * n // (l * r)
