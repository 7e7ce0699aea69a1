"""Frequent phrases whose words occur together more often than chance would have it, by Toivonen's sampling method."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.llm.common import column, stored
from cinetally.llm.word_windows import Words, mixed
from cinetally.sources.tables import read_table

MOST_WORDS = 5
SAMPLE_SHARE = 1 / 16
WINDOW_BYTES = 500_000
FILTER_BITS = 27
# A word lies in up to 14 longer phrases of at most 5 words.
PHRASES_AROUND = sum(range(2, MOST_WORDS + 1))
SPACE = pa.scalar(" ", pa.large_string())
# The low bits of a hash: the number of words, and whether the filter of the pass had the phrase.
LOW_BITS = np.uint64(4)
LENGTH, HELD = 7, 8
PHRASE_BASE = np.uint64(0x9E3779B97F4A7C15)

GAP, BREAK = 1, 2
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \t")] = GAP
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Span:
    """Consecutive words: each one's number in ``texts``, the piece of text that it stands in, and its language by number.

    Only phrases that begin within the first ``own`` words belong to this span.
    """

    texts: pa.Array
    word: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    own: int


def windows(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, limit: int = WINDOW_BYTES) -> Iterator[Span]:
    """The words of many texts, ``limit`` bytes at a time however long one text is; the last few words are read again."""
    at, size = int(offsets[0]), limit
    while at < offsets[-1]:
        stop = min(at + size, int(offsets[-1]))
        part, whole = data[at:stop], stop == offsets[-1]
        filled = KINDS[part] == 0
        first_text, last_text = np.searchsorted(offsets, [at, stop - 1], side="right") - 1
        cuts = offsets[first_text + 1:last_text + 1] - at
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[[0, *cuts, len(part)]] = True
        starts = np.flatnonzero(filled & ~(np.concatenate([[False], filled[:-1]]) & ~edge[:-1]))
        ends = np.flatnonzero(filled & ~(np.concatenate([filled[1:], [False]]) & ~edge[1:])) + 1
        if not whole and len(ends) and ends[-1] == len(part):  # it may go on beyond the window
            filled[starts[-1]:] = False
            starts, ends = starts[:-1], ends[:-1]
        own = len(starts) if whole else len(starts) - (MOST_WORDS - 1)
        if not whole and own <= 0:
            size *= 2
            continue
        text = first_text + np.searchsorted(cuts, starts, side="right")
        piece = np.cumsum(KINDS[part] == BREAK)[starts] + text
        lengths = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(LOWER[part[filled]]))
        coded = words.dictionary_encode()
        yield Span(coded.dictionary, _numbers(coded), piece, langs[text], own)
        at, size = int(offsets[-1]) if whole else at + int(starts[own]), limit


def _numbers(coded: pa.DictionaryArray) -> np.ndarray:
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _text_hashes(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return Words(np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8), offsets[:-1], offsets[1:], offsets).hashes


def in_filter(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> LOW_BITS) & np.uint64(64 * len(held) - 1)
    return (held[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


@dataclass
class Phrases:
    """Different phrases of one length: a place where each begins, its hash, whether the filter has it, if it is new, and its number."""

    length: int
    place: np.ndarray
    hashes: np.ndarray
    held: np.ndarray
    new: np.ndarray
    n: np.ndarray


def find_phrases(span: Span, langs: pa.Array, held: np.ndarray, before: np.ndarray | None = None, ahead: bool = False) -> Iterator[Phrases]:
    """The phrases that begin in the span, if the filter ``held`` has both their parts that are a word shorter.

    Those that the filter ``before`` would have let through are not new.  With
    ``ahead`` a part may also be a phrase that ``before`` kept from being counted.
    """
    words = len(span.word)
    word_hashes = _text_hashes(span.texts)
    # By place: the number of the phrase that begins there, and whether each filter has it.
    ids, hashes = span.lang.astype(np.int64), _text_hashes(langs)
    known = was_known = np.ones(words + 1, dtype=bool)
    for length in range(1, min(MOST_WORDS, words) + 1):
        m = words - length + 1
        at = np.flatnonzero(known[:m] & known[1:m + 1] & (span.piece[:m] == span.piece[length - 1:]))
        if not len(at):
            return
        seen = was_known[at] & was_known[at + 1] if before is not None else np.zeros(len(at), dtype=bool)
        coded = pa.array(ids[at] * len(span.texts) + span.word[at + length - 1]).dictionary_encode()
        number = _numbers(coded)
        place = np.empty(len(coded.dictionary), dtype=np.int64)
        place[number] = at
        new = np.empty(len(place), dtype=bool)
        new[number] = ~seen
        hashes = mixed(hashes[ids[place]] * PHRASE_BASE + word_hashes[span.word[place + length - 1]])
        hashes = (hashes >> LOW_BITS << LOW_BITS) | np.uint64(length)
        has = in_filter(held, hashes)
        yield Phrases(length, place, hashes, has, new, np.bincount(number[at < span.own], minlength=len(place)))
        ids = np.zeros(words, dtype=np.int64)
        ids[at] = number
        known = np.zeros(words + 1, dtype=bool)
        known[at] = has[number] | ~seen if ahead else has[number]
        if before is not None:
            was_known = np.zeros(words + 1, dtype=bool)
            was_known[at[seen]] = in_filter(before, hashes)[number[seen]]


def _spans(batch: pa.RecordBatch) -> Iterator[tuple[Span, pa.Array]]:
    """The words of a batch of texts (lang, text), with the languages by number."""
    coded, text = batch.column(0).dictionary_encode(), batch.column(1).cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:text.offset + len(text) + 1]
    for span in windows(np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8), offsets, _numbers(coded)):
        yield span, coded.dictionary


def _frequent_hashes(texts: DataFrame, held: Broadcast, before: Broadcast | None, min_count: int, ahead: bool) -> DataFrame:
    """One pass over all texts: hashes and numbers of the phrases that the filters select, if they occur ``min_count`` times."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span, langs in (found for batch in batches for found in _spans(batch)):
            for phrases in find_phrases(span, langs, held.value, before and before.value, ahead):
                here = phrases.new & (phrases.n > 0)
                marked = phrases.hashes[here] | np.where(phrases.held[here], np.uint64(HELD), np.uint64(0))
                yield pa.record_batch([pa.array(marked.view(np.int64)), pa.array(phrases.n[here])], names=["hash", "n"])

    return texts.mapInArrow(scan, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spell_out(span: Span, langs: pa.Array, held: np.ndarray, before: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The phrases of the span that the filter has, in words, and the number of words of each language as that of the empty phrase.

    With ``before`` also the phrases around those that this filter kept from being counted.
    """
    totals = np.bincount(span.lang[:span.own], minlength=len(langs))
    levels = [(0, langs, pa.array([""] * len(langs), pa.large_string()), totals)]
    for phrases in find_phrases(span, langs, held, before, ahead=before is not None):
        here = phrases.held if before is None else phrases.held | phrases.new
        place, n = phrases.place[here], phrases.n[here]
        words = [span.texts.take(pa.array(span.word[place + i])) for i in range(phrases.length)]
        levels.append((phrases.length, langs.take(pa.array(span.lang[place])), pc.binary_join_element_wise(*words, SPACE), n))
    for length, lang, phrase, n in levels:
        yield pa.record_batch([lang.cast(pa.string()), pa.array(np.full(len(n), length, dtype=np.int32)), phrase.cast(pa.string()),
                               pa.array(n)], names=["lang", "n_words", "phrase", "n"])


def _counted(texts: DataFrame, held: Broadcast, before: Broadcast | None, min_count: int) -> DataFrame:
    """One pass over all texts: the phrases that :func:`spell_out` selects, if they occur ``min_count`` times."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span, langs in (found for batch in batches for found in _spans(batch)):
            yield from spell_out(span, langs, held.value, before and before.value)

    return (texts.mapInArrow(scan, "lang string, n_words int, phrase string, n long").groupBy("lang", "n_words", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _filter_of(phrases: DataFrame, most_bits: int) -> np.ndarray:
    """A bit map with a bit set for the hash of every phrase: 32 to 64 bits a phrase, up to 2**most_bits in all."""
    bits = min(max(6, (32 * phrases.count()).bit_length()), most_bits)
    slot = F.shiftrightunsigned("hash", int(LOW_BITS)).bitwiseAND(F.lit((1 << bits) - 1))
    words = (phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("mask")).toPandas())
    held = np.zeros(1 << (bits - 6), dtype=np.uint64)
    held[words["word"].to_numpy(dtype=np.int64)] = words["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return held


def _find_most(texts: DataFrame, min_count: int, proposed: DataFrame | None, most_bits: int) -> tuple[DataFrame, Broadcast | None]:
    """Hashes of the phrases found ``min_count`` times, but for those around a few that were missed.

    A pass over the texts counts the phrases ``proposed`` and their border,
    the phrases that are new themselves but of which every part has been
    proposed.  If frequent phrases turn up in the border, further passes count
    what these bring within reach, until the border holds none.  Where they
    are rare among all, one pass can count every phrase around them, of any
    length.  That pass is left to the caller, who gets the last filter for it.
    """
    share = texts.sparkSession.sparkContext.broadcast
    now = share(np.zeros(1, dtype=np.uint64) if proposed is None else _filter_of(proposed, most_bits))
    found, before = None, None
    while True:
        counts = stored(_frequent_hashes(texts, now, before, min_count, False), "frequent-phrases")
        found = counts if found is None else found.unionByName(counts)
        missed = (F.col("hash").bitwiseAND(F.lit(HELD)) == 0) & (F.col("hash").bitwiseAND(F.lit(LENGTH)) < MOST_WORDS)
        occurrences, of_missed = counts.agg(F.sum("n"), F.sum(F.when(missed, F.col("n")))).first()
        if before is not None:
            before.destroy()
        if not of_missed:
            now.destroy()
            return found, None
        if PHRASES_AROUND * of_missed <= occurrences:
            return found, now
        before, now = now, share(_filter_of(found, most_bits))


def _find_until_closed(texts: DataFrame, min_count: int, proposed: DataFrame | None, most_bits: int) -> DataFrame:
    """Hashes of all phrases found ``min_count`` times."""
    found, before = _find_most(texts, min_count, proposed, most_bits)
    if before is None:
        return found
    now = texts.sparkSession.sparkContext.broadcast(_filter_of(found, most_bits))
    around = stored(_frequent_hashes(texts, now, before, min_count, True), "frequent-phrases")
    before.destroy()
    now.destroy()
    return found.unionByName(around)


def frequent_phrases(docs: DataFrame, min_count: int, lang_col: str = "lang", text_col: str = "text",
                     sample_share: float = SAMPLE_SHARE, filter_bits: int = FILTER_BITS) -> DataFrame:
    """All phrases of up to 5 words found ``min_count`` times in a language: lang, n_words, phrase, n.

    A sample of the texts, searched in the same way with a lower limit,
    proposes the phrases for the first pass over all texts; a poor sample
    costs further passes.  These passes count phrases by hash, as most are
    rare and would only be moved in vain.  The frequent ones are then counted
    once more by their words, so the counts are exact; the same pass counts
    the phrases around the few that the sample missed.

    Phrases reach the tasks as a bit map of 2**filter_bits bits at most.  A
    bit that is set by chance has phrases counted in vain; none is missed.
    The empty phrase counts the words of a language.
    """
    # No phrase goes beyond a line, so long texts are read line by line.
    lines = F.explode(F.split(column(text_col), "\n")).alias("text")
    texts = docs.select(F.coalesce(column(lang_col).cast("string"), F.lit("und")).alias("lang"), lines)
    sample = stored(texts.sample(sample_share, seed=7), "sampled-texts")
    proposed = _find_until_closed(sample, max(2, int(min_count * sample_share / 2)), None, filter_bits)
    frequent, before = _find_most(texts, min_count, proposed, filter_bits)
    return _counted(texts, texts.sparkSession.sparkContext.broadcast(_filter_of(frequent, filter_bits)), before, min_count)


def score_phrases(counts: DataFrame, contained_percent: int = 100) -> DataFrame:
    """Phrases of two words or more with their weakest cut: lang, phrase, a, l, r, n, score.

    A cut splits a phrase (found a times) in two parts, found l and r times,
    and scores floor(1000 * a * n / (l * r)), where n is the number of words.
    The lowest score counts, at equal scores the earliest cut.  Phrases are
    left out if a longer one around them has ``contained_percent`` of their occurrences.
    """
    words = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))
    part = lambda start, n: F.array_join(F.slice("_words", start, n), " ")

    starts = F.sequence(F.lit(1), F.lit(MOST_WORDS))
    inner = (words.where("n_words > 2").select("lang", "_words", "n_words", "a", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("_n"))
             .select("lang", "_words", "a", "_n", F.explode(F.filter(starts, lambda s: s <= F.col("n_words") - F.col("_n") + 1)).alias("_start"))
             .groupBy("lang", part(F.col("_start"), F.col("_n")).alias("phrase")).agg(F.max("a").alias("_around")))
    whole = (words.join(inner, ["lang", "phrase"], "left")
             .where(F.col("_around").isNull() | (100 * F.col("_around") < contained_percent * F.col("a"))))

    cuts = (whole.select("lang", "phrase", "a", "_words", "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("_first"),
                    part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("_rest")))
    known = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    totals = counts.where("n_words = 0").select("lang", "n")
    score = F.expr("(CAST(1000 * CAST(a AS DECIMAL(18,0)) * CAST(n AS DECIMAL(18,0)) AS DECIMAL(38,0))) div "
                   "(CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    return (cuts.join(known("_first", "l"), ["lang", "_first"]).join(known("_rest", "r"), ["lang", "_rest"]).join(totals, "lang")
            .groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("_cut"))
            .select("lang", "phrase", "_cut.a", "_cut.l", "_cut.r", "_cut.n", "_cut.score"))


def top_phrases(docs: DataFrame, min_count: int = 100, per_lang: int = 2000, lang_col: str = "lang", text_col: str = "text",
                sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """The ``per_lang`` phrases of each language whose words attract each other most, ranked from 1.

    Words are lower-cased (A-Z) and end at spaces and tabs; phrases do not
    reach across line ends and the marks ``.,;:!?``.  See
    :func:`frequent_phrases` for the counts and :func:`score_phrases` for the
    scores.  Equal scores are ranked by count, then phrase.

    A null language is ``und``, null and empty texts have no words, repeated
    rows count again, and an empty table gives an empty result.
    """
    counts = stored(frequent_phrases(docs, min_count, lang_col, text_col, sample_share), "phrases")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(counts).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= per_lang)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return top_phrases(read_table(spark, tables_dir, "documents").select("lang", "text"))
