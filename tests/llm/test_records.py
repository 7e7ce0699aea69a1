"""Exact round trips of the archive and the chat format; held-out accuracy of the language filters."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinetally.llm.chat import OPEN, _Conversation, format_conversations, parse, read_back, render, unescape
from cinetally.llm.language import fit_language_filters, identify_language
from cinetally.llm.warc import archived_pages, read_archive, write_archive
from cinetally.session import new_run_dir


def test_the_archive_returns_every_payload(spark):
    pages = [(1, "http://a/\r\nX: y", "same"), (4, None, "same"), (3, "http://c/", "same"), (5, "http://d/", None),
             (6, "http://e/", "é" * 5000), (None, "http://f/", "same"), (7, "http://g/", "")]
    path = new_run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 4), 3: ("revisit", 4), None: ("revisit", 4), 4: ("response", None), 6: ("response", None),
        5: ("revisit", 7), 7: ("response", None)}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for page_id, _, html in pages:
        row, payload = rows[page_id], (html or "").encode()
        assert bytes(row.payload) == payload
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        length = next(int(line[16:]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length: "))
        assert len(block) == length + 4
        assert base64.b32encode(hashlib.sha1(payload).digest()) in head
    assert "\r\nX: y" not in rows[1].headers


def test_damage_to_the_archive_is_noticed(spark):
    pages = [(1, "http://a/", "one"), (2, "http://b/", "two"), (3, "http://c/", "two")]
    path = new_run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    payloads, records = (spark.read.parquet(f"{path}/{part}") for part in ("payloads", "records"))
    assert read_archive(spark, path).count() == 3
    swapped = F.when(F.col("payload") == F.lit("one").cast("binary"), F.lit("0ne").cast("binary")).otherwise(F.col("payload"))
    damages = {"address": (payloads.withColumn("payload", swapped), records),
               "belong together": (payloads, records.withColumn("headers", F.replace("headers", F.lit("sha1:"), F.lit("sha1:A"))))}
    lost = payloads.where(F.col("payload") != F.lit("one").cast("binary"))
    for message, (some_payloads, some_records) in [*damages.items(), ("belong together", (lost, records))]:
        other = new_run_dir(spark, "damaged-archive")
        some_payloads.write.parquet(f"{other}/payloads")
        some_records.write.parquet(f"{other}/records")
        with pytest.raises(Exception, match=message):
            read_archive(spark, other).collect()


def test_listed_pages_equal_the_stored_ones(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    newest = {payload: page_id for page_id, payload in sorted(pages.items())}
    expected = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if newest[p] == i else ("revisit", newest[p])))
                for i, p in pages.items()}
    assert {tuple(r) for r in archived_pages(spark, small).collect()} == expected


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb\\", ""]),
                          st.text(st.sampled_from(list("<|>[]/\\INSTsturnend \n")), max_size=40) | st.text(max_size=20))))
def test_formatted_turns_read_back_exactly(turns):
    formatted, starts, ends = render(turns)
    assert parse(formatted) == turns
    assert formatted.count(OPEN) == len(turns)
    assert not any(marker in formatted for marker in ("</s>", "[INST]", "[/INST]"))
    learned = [text for role, text in turns if role == "assistant"]
    assert [unescape(formatted[a:b]) for a, b in zip(starts, ends, strict=True)] == learned


def test_events_fold_into_the_final_messages(spark):
    # A made-up log, out of order: a streamed answer, an edited question, a regenerated answer.
    events = [(1, 5, "delta", 1, None, "lo"), (1, 1, "message", 0, "user", "Hi?"), (1, 2, "edit", 0, None, "Hello?"),
              (1, 3, "message", 1, "assistant", "Bad"), (1, 4, "regenerate", 1, None, None), (1, 6, "delta", 1, None, " there"),
              (2, 1, "message", 0, "user", None), (2, 2, "message", 1, "assistant", "A"), (2, 3, "message", 2, "user", "gone"),
              (2, 4, "regenerate", 1, None, None), (2, 5, "delta", 9, None, "nobody"), (None, 1, "message", 0, None, "x")]
    log = spark.createDataFrame(events, "conv_id long, seq long, kind string, message long, role string, text string")
    rows = {r.conv_id: r for r in read_back(format_conversations(log)).collect()}
    turns = {k: [tuple(t) for t in r.turns] for k, r in rows.items()}
    assert turns == {1: [("user", "Hello?"), ("assistant", "lo there")], 2: [("user", ""), ("assistant", "")], None: [("", "x")]}
    assert rows[1].learned == ["lo there"]
    assert format_conversations(log.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, no_docs):
    # Invented words from two sets of syllables.
    rng = random.Random(1)
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["schri", "öm", "gle", "pf"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=3))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    learned = spark.createDataFrame([(text(lang, 50), lang) for lang in syllables for _ in range(40)], "text string, lang string")
    filters = fit_language_filters(learned)
    new = [(text(lang, n), lang) for lang in syllables for n in (1, 3, 400)] + [(None, "und"), ("12 -- 3²", "und"), ("", "und")]
    judged = identify_language(spark.createDataFrame(new, "text string, score string"), filters).collect()
    assert [r.lang_pred for r in judged] == [lang for _, lang in new]
    assert all(0 <= r.score <= 1 for r in judged)
    nothing = fit_language_filters(no_docs.select("text", "lang"))
    assert {r.lang_pred for r in identify_language(learned, nothing).collect()} == {"und"}


def test_copies_of_a_text_do_not_crowd_out_its_language(spark):
    # Invented words of two made-up languages; one text of the first is copied 2,000 times, and the second has only copies.
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    texts = spark.createDataFrame([("aa", text("abcde")) for _ in range(200)], "lang string, text string")
    picked = texts.orderBy(F.pmod(F.xxhash64("text"), F.lit(1_000_000))).first()
    copies = spark.createDataFrame([tuple(picked)] * 2000 + [("vv", text("vwxyz"))] * 2000, texts.schema)
    filters = fit_language_filters(texts.unionByName(copies), docs_per_language=100)
    new = spark.createDataFrame([(text("abcde"),), (text("vwxyz"),)], "text string")
    first, second = sorted(identify_language(new, filters).collect(), key=lambda r: r.text)
    assert (first.lang_pred, second.lang_pred) == ("aa", "vv")
    assert first.score > 0.8


def test_more_languages_than_a_slot_has_bits(spark):
    # Made-up languages, each with ten letters of its own.
    rows = [(f"l{i:03}", "".join(chr(0x4E00 + 10 * i + (k * j) % 10) for k in range(40))) for i in range(130) for j in (1, 3)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    judged = identify_language(labelled, fit_language_filters(labelled)).collect()
    assert len(judged) == 260 and all(r.lang_pred == r.lang for r in judged)


def test_a_long_conversation_folds_in_linear_time(spark):
    # A made-up log in which every answer is regenerated once.
    events = spark.range(60_000).selectExpr("1L AS conv_id", "id AS seq", "CASE id % 3 WHEN 0 THEN 'message' WHEN 1 THEN 'regenerate' ELSE 'delta' END AS kind",
                                            "id DIV 3 AS message", "'assistant' AS role", "string(id) AS text")
    conversation = _Conversation()
    rows = events.collect()
    began = time.process_time()
    for r in rows:
        conversation.apply(r.kind, r.message, r.role, r.text)
    assert time.process_time() - began < 2
    assert conversation.turns() == [("assistant", str(i)) for i in range(2, 60_000, 3)]
    assert format_conversations(events.limit(0)).count() == 0
