"""Decontamination, mixing, sharding, URL rules and quality rules on small tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cinetally.llm import decontamination, quality, sharding, word_windows
from cinetally.llm.decontamination import contamination, without_contaminated
from cinetally.llm.mixing import mix_sources, mixed_documents, source_targets
from cinetally.llm.quality import fit_isolation_forest, judge_quality, text_statistics
from cinetally.llm.sharding import assign_shards
from cinetally.llm.url_filter import judge_urls, page_verdicts


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))


def test_contamination_equals_brute_force(spark, odd_docs):
    long_text = odd_docs.where("doc_id = 5").first().text
    items = [(1, " ".join(long_text.split()[40:70])), (2, "Two, WORDS!"), (3, None), (4, "..."), (10, "na na na na"),
             (None, "one"), (1, odd_docs.where("doc_id = 6").first().text), (7, "nowhere to be found")]
    expected = Counter()
    for row in odd_docs.collect():
        words, hit, found = plain(row.text), set(), set()
        for item_id, text in items:
            item = plain(text)
            n = min(len(item), 13)
            runs = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            starts = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in runs]
            hit |= {i + k for i in starts for k in range(n)}
            found |= {str(item_id)} if starts and item_id is not None else set()
        listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[row.doc_id, len(words), len(hit), len(found), listed, bool(hit) and 20 * len(hit) >= len(words)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(odd_docs.withColumn("gram", F.lit(1)), benchmark).drop("text_md5").collect()
    assert Counter(map(tuple, found)) == expected
    kept = without_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(n for row, n in expected.items() if not row[-1])


def test_a_copied_text_is_found_across_all_its_stretches(spark, monkeypatch):
    # Invented texts: one taken over whole, one in which a single phrase comes again and again.
    monkeypatch.setattr(decontamination, "STRETCH", 7)
    rng = random.Random(8)
    prose = " ".join(f"w{rng.randrange(300)}" for _ in range(900))
    docs = [(1, prose), (2, "start " + prose), (3, "la " * 200), (4, " ".join(prose.split()[100:113])), (5, " ".join(prose.split()[100:112])), (1, prose)]
    benchmark = spark.createDataFrame([(1, prose), (2, prose), (3, "la la la")], "item_id long, text string")
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in found) == [
        (1, 900, 900, 2), (1, 900, 900, 2), (2, 901, 900, 2), (3, 200, 200, 1), (4, 13, 13, 2), (5, 12, 0, 0)]


def test_an_empty_benchmark_contaminates_nothing(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination(odd_docs, nothing).where("n_hit > 0 OR contaminated").count() == 0
    assert contamination(no_docs, nothing).count() == 0


def test_each_source_meets_its_target(odd_docs, no_docs):
    rows = mix_sources(odd_docs.withColumn("taken", F.lit("clash"))).collect()
    by_source = defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode().split())
        assert row.taken == row.copies * row.size <= 2 * row.size
        by_source[row.source].append(row)
    for held in by_source.values():
        largest = max(r.size for r in held)
        assert held[0].source_size == sum(r.size for r in held)
        assert held[0].target <= 2 * held[0].source_size + 1e-6
        assert abs(sum(r.taken for r in held) - held[0].target) <= largest
    total = sum(r.size for r in rows)
    assert abs(sum(held[0].target for held in by_source.values()) - 1.5 * total) < 1e-6 * total
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(odd_docs.withColumn("taken", F.lit("clash"))).collect()))
    assert mixed_documents(odd_docs).count() == sum(r.copies for r in rows)
    assert mix_sources(no_docs).count() == 0


def test_sources_share_the_words_by_weight(spark):
    # Words to hand out are 1.5 times all words; a source that reaches twice its own leaves the rest to the others.
    for sizes in ([("a", 4000), ("b", 3000), ("c", 500), ("d", 900), (None, 2500)], [("B", 10), ("a", 5000), ("é", 5000)], [("a", 7)], [("a", 0), (None, 9)]):
        weights = {source: (5, 2, 1)[i % 3] for i, (source, _) in enumerate(sizes)}
        left, open_sources, expected = 1.5 * sum(n for _, n in sizes), dict(sizes), {}
        while open_sources:
            unit = left / sum(weights[s] for s in open_sources)
            full = [s for s, n in open_sources.items() if unit * weights[s] >= 2 * n]
            for s in full or list(open_sources):
                expected[s] = min(2 * open_sources[s], unit * weights[s])
            if not full:
                break
            left -= sum(2 * open_sources.pop(s) for s in full)
        found = source_targets(spark.createDataFrame(sizes[::-1], "source string, source_size long"))
        targets = {r.source: r.target for r in found.collect()}
        assert targets.keys() == expected.keys()
        assert all(abs(targets[s] - expected[s]) < 1e-6 for s in expected), (targets, expected)


def test_repeated_rows_miss_the_target_by_half_of_them_at_most(spark):
    for copied in range(12):
        rows = [(copied, f"copied text {copied}", "a")] * 300 + [(100 + i, f"text number {i} of many", "a") for i in range(400)]
        mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert abs(sum(r.taken for r in mixed) - mixed[0].target) <= 450


def test_shards_are_contiguous_even_and_gapless(odd_docs, no_docs):
    rows = assign_shards(odd_docs.withColumn("Shard", F.lit("clash")), 4).collect()
    assert len(rows) == odd_docs.count()
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        data = (row.text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    largest = max(r.size for r in rows)
    assert all(abs(size - sum(sizes.values()) / 4) <= largest for size in sizes.values())
    ids = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert ids == sorted(ids)
    assert assign_shards(no_docs, 4).count() == 0


def test_rows_without_an_id_or_under_one_id_spread_over_ranges(spark):
    ids = [None, 7, None, 7, 7] * 200 + list(range(500))
    rows = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    keyed = rows.select(F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_key"), F.crc32("text").alias("text_crc32"))
    assert max(r["count"] for r in sharding._in_ranges(keyed).groupBy("_range").count().collect()) < len(ids) / 10
    placed = assign_shards(rows, 6).collect()
    by_place = sorted(placed, key=lambda r: (r.shard, r.slot))
    order = [(-1 if r.doc_id is None else r.doc_id, r.text_crc32) for r in by_place]
    assert order == sorted(order)
    assert [(r.shard, r.slot) for r in by_place] == [(s, k) for s in range(6) for k in range(sum(r.shard == s for r in placed))]


def test_rules_decide_before_the_trees(spark):
    urls = ["http://a.NET/x", "http://a.example.net/en/1", "http://example.net/de/1", "https://example.com/de/",
            "https://badexample.com/de/", "http://x.org/fr/9?a=b", "http://x.org", "http://net?x/", None, "mailto:x", "http://x.net"]
    rows = {r.url: r for r in judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, host int")).collect()}
    assert {u: rows[u].rule for u in urls} == dict(zip(urls, [
        "net/", "example.net/en/", "net/", "example.com/de/", None, "org/fr/", None, None, None, None, None], strict=True))
    assert (rows["http://a.NET/x"].host, rows["http://a.NET/x"].path, rows["http://a.NET/x"].verdict) == ("a.net", "/x", "block")
    assert (rows[None].host, rows["mailto:x"].path, rows["http://net?x/"].host) == ("", "", "net")
    assert all(r.verdict in ("allow", "block") for r in rows.values())
    unruled = judge_urls(spark.createDataFrame([("http://x.io/",)], "url string"))
    assert [r.verdict for r in unruled.collect()] == ["allow"]


def test_pages_without_a_rule_are_judged_by_their_form(spark):
    # Made-up URLs: evil.com has long ones full of digits, good.com short ones, and other.com has both.
    rng = random.Random(4)
    bad = lambda host: f"http://{host}/{rng.randrange(10**12):012}/{rng.randrange(10**12):012}?a={rng.randrange(999)}&b=1"
    good = lambda host: f"http://{host}/{rng.choice('abcdef') * rng.randrange(3, 9)}/{rng.choice('ghijk') * 4}"
    rows = [(form(host), form is bad) for host, forms in [("evil.com", [bad]), ("good.com", [good]), ("other.com", [bad, good]), ("other.io", [bad, good])]
            for form in forms for _ in range(60)]
    rows += [("http://evil.com/one", None)] * 200
    rules = (("block", "evil.com/"), ("allow", "good.com/"))
    judged = judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), rules, training_rows=100).where("rule IS NULL").collect()
    assert len(judged) == 240
    assert sum((r.verdict == "block") == r.bad for r in judged) >= 0.95 * len(judged)
    assert judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_a_suffix_with_one_verdict_only_is_not_blocked_as_a_whole(spark, medium):
    verdicts = page_verdicts(spark, medium).where("rule IS NULL")
    shares = {r.suffix: r.blocked for r in verdicts.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.avg(
        (F.col("verdict") == "block").cast("int")).alias("blocked")).collect()}
    assert shares["com"] < 0.9, shares


def test_text_statistics_of_made_up_texts():
    assert text_statistics("")[:5] == (0, 0, 0, 0, 0)
    assert text_statistics("é #b\nx\n \nx\nx \n")[:5] == (5, 6, 1, 1, 0)
    assert text_statistics("a b c d e f a b c d e")[:5] == (11, 11, 0, 0, 10)
    assert text_statistics("a a a a a a a")[4] == 7


def test_text_statistics_equal_brute_force(odd_docs, monkeypatch):
    word = r"[^\x20\x09-\x0D]+"
    texts = [r.text or "" for r in odd_docs.collect()] + ["\n\na\n a\na\r\na", "a b c d e " * 2 + "x " + "b c d e x", "x\x85y\u2028z \xa0 #"]
    expected = []
    for text in texts:
        words, lines = re.findall(word, text), [line for line in text.split("\n") if re.search(word, line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        expected.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         len(repeated), len(lines), len(re.findall("[A-Z]", text)), len(re.findall("[.,;:!?]", text))))
    for size in (1, 50, 10**6):
        monkeypatch.setattr(word_windows, "CHUNK_BYTES", size)
        assert [text_statistics(text) for text in texts] == expected


def test_the_forest_learns_from_labels_and_keeps_good_texts(spark, no_docs):
    # Invented prose and, as bad examples, invented strings of symbols.
    good = [(i, " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(30 + i % 20))) for i in range(300)]
    bad = [(1000 + i, " ".join("#$%&|<>*"[(i + k) % 8] * (20 + k % 9) for k in range(40 + i))) for i in range(12)]
    docs = spark.createDataFrame([*good, *bad, (2000, None), (2001, "too short")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad[:6]] + [(5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels, good_kept=0.95).collect()}
    assert sum(kept[i] for i, _ in good) >= 0.95 * len(good)
    assert sum(kept[i] for i, _ in bad) <= 3
    assert not kept[2000] and not kept[2001]
    assert judge_quality(no_docs, labels).count() == 0


def test_texts_full_of_symbols_go_and_prose_of_any_form_stays(spark):
    # Invented prose, some of it in capitals, as lists or full of stops, and invented words with symbols behind them.
    forms = [str, str, str, str, str, str, str.upper, lambda t: t.replace(" ", "\n"), lambda t: t.replace(" ", ". ")]
    rng = random.Random(5)
    prose = lambda i: " ".join(f"word{rng.randrange(500)}" for _ in range(12 + i * i % 200))
    good = [(i, forms[i % 9](prose(i))) for i in range(450)]
    bad = [(1000 + i, " ".join(w + "#$%&"[(i + k) % 4] * (k % 4) for k, w in enumerate(prose(i).split()))) for i in range(50)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in (good + bad)[::2]], "doc_id long, quality int")
    rows = judge_quality(docs, labels).where("NOT base_failed").collect()
    good_kept, bad_kept = ([r.kept for r in rows if (r.doc_id < 1000) == is_good] for is_good in (True, False))
    assert len(good_kept) > 300 and len(bad_kept) > 30
    assert sum(good_kept) >= 0.95 * len(good_kept)
    assert sum(bad_kept) <= 0.05 * len(bad_kept)


def test_copies_count_once_in_the_sample_of_the_forest(spark, monkeypatch):
    # Invented prose: six texts, one of them copied 100 times.
    monkeypatch.setattr(quality, "TREES", 1)
    monkeypatch.setattr(quality, "ROWS_PER_TREE", 6)
    grown = []
    monkeypatch.setattr(quality, "fit_isolation_forest", lambda rows: grown.append(len(rows)) or fit_isolation_forest(rows))
    texts = [" ".join(f"word{k}" for k in range(20 + i)) for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 100)), "doc_id long, text string")
    assert judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).where("kept").count() == 106
    assert grown == [6]
