"""Removing passages that occur more than once in a corpus, by relative Lempel-Ziv parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinetally.llm.common import column, stored
from cinetally.llm.word_windows import chunks, word_lists
from cinetally.sources.tables import read_table

WINDOW = 35
GRAM = 8
MOST_FILTER_BITS = 27


def _bit_map(grams: DataFrame) -> np.ndarray:
    """A bit map in which the bits of all ``grams`` are set.

    It has about 8 bits for each of them and at most 2**27 in all (16 MB), so
    it may be sent to every task.  A bit that is set by chance costs some
    work later on, never a wrong result.
    """
    grams = stored(grams.select("gram"), "grams")
    bits = min(max(16, (8 * grams.count()).bit_length()), MOST_FILTER_BITS)
    slot = F.col("gram").bitwiseAND(F.lit((1 << bits) - 1))
    words = (grams.groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(gram & 63 AS int))")).alias("mask")).toPandas())
    held = np.zeros(1 << (bits - 6), dtype=np.uint64)
    held[words["word"].to_numpy(dtype=np.int64)] = words["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return held


def _in_map(held: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = grams & np.uint64(64 * len(held) - 1)
    return np.flatnonzero((held[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))


def _least_grams(texts: DataFrame, window: int) -> DataFrame:
    """The gram of every block of every text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, words in chunks(batch.column(0), window - 1):
                yield pa.record_batch([pa.array(words.blocks(window, GRAM)[2].view(np.int64))], names=["gram"])

    return texts.mapInArrow(scan, "gram long")


def _blocks(texts: DataFrame, window: int, repeated: Broadcast) -> DataFrame:
    """The blocks of every text (base, text) whose gram stands elsewhere too: gram, base, start, n_words, block."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases = batch.column(0).to_numpy()
            for row, end, before, words in chunks(batch.column(1), window - 1):
                first, last, grams = words.blocks(window, GRAM)
                asked = _in_map(repeated.value, grams)
                first, last = first[asked], last[asked]
                doc = np.searchsorted(words.first, first, side="right") - 1
                yield pa.record_batch(
                    [pa.array(grams[asked].view(np.int64)), pa.array(bases[row:end][doc]), pa.array(before + first - words.first[doc], pa.int32()),
                     pa.array(last - first + window, pa.int32()), pa.array(words.runs(first, last + window).view(np.int64))],
                    names=["gram", "base", "start", "n_words", "block"])

    return texts.mapInArrow(scan, "gram long, base long, start int, n_words int, block long")


def _single_windows(texts: DataFrame, window: int, varied: Broadcast) -> DataFrame:
    """The windows of the blocks whose gram stands in differing blocks, one by one."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases = batch.column(0).to_numpy()
            for row, end, before, words in chunks(batch.column(1), window - 1):
                first, last, grams = words.blocks(window, GRAM)
                asked = _in_map(varied.value, grams)
                sizes = last[asked] - first[asked] + 1
                starts = np.repeat(first[asked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                doc = np.searchsorted(words.first, starts, side="right") - 1
                yield pa.record_batch([pa.array(bases[row:end][doc]), pa.array(before + starts - words.first[doc], pa.int32()),
                                       pa.array(words.runs(starts, starts + window).view(np.int64))], names=["base", "start", "block"])

    return texts.mapInArrow(scan, "base long, start int, block long")


def _elsewhere(placed: DataFrame) -> DataFrame:
    """Of the blocks (base, start, n_words, block) those that stand in two or more places, with the first of these."""
    index = (placed.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("base") + F.col("start")).alias("source"))
             .where("n > 1").drop("n"))
    return placed.join(index, "block").select("base", "start", "n_words", "source")


def parse_factors(starts: np.ndarray, lengths: np.ndarray, sources: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Greedy factors (first word, words, place of the same words elsewhere) from the blocks found in the reference.

    A factor grows for as long as the next block continues both the text and
    the same reference.  Where it doesn't, a new factor begins, so every
    window across the boundary has been looked up too.
    """
    factors: list[list[int]] = []
    for at in np.lexsort((-lengths, starts)):
        start, n, source = int(starts[at]), int(lengths[at]), int(sources[at])
        if factors:
            first, words, there = factors[-1]
            if start + n <= first + words:
                continue
            if start <= first + words - window + 1 and source - there == start - first:
                factors[-1][1] = start + n - first
                continue
        factors.append([start, n, source])
    return [tuple(f) for f in factors]


def without_factors(text: str, factors: list[tuple[int, int, int]]) -> tuple[int, int, str]:
    """The number of words of a text, of those inside ``factors``, and the SHA-256 of the others with one space between."""
    starts = np.array([start for start, _, _ in factors], dtype=np.int64)
    ends = starts + np.array([n for _, n, _ in factors], dtype=np.int64)
    left, between, before, removed = hashlib.sha256(), b"", 0, 0
    for words in word_lists(text):
        here = slice(np.searchsorted(ends, before, side="right"), np.searchsorted(starts, before + len(words)))
        kept = np.ones(len(words), dtype=bool)
        for start, end in zip(starts[here] - before, ends[here] - before, strict=True):
            kept[max(start, 0):end] = False
        before += len(words)
        removed += len(words) - int(kept.sum())
        if kept.any():
            left.update(between + b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]))
            between = b" "
    return before, removed, left.hexdigest()


def repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the passages that also stand elsewhere, and what is left without them.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, with
    one space between) and factors: first word, number of words and source,
    the place where the passage is indexed.  Places count words from a number
    that each text has by its hash, so copies of a text share their places.

    The reference is the whole corpus, cut into blocks where the least
    ``GRAM``-word hash of a ``window``-word window changes, so equal passages
    are cut alike.  Each document is parsed greedily into the longest factors
    made of blocks that stand at another place, of the same document or any
    other.  Where a passage ends inside a block, at a factor's boundary, equal
    grams stand in differing blocks; those are looked up window by window.
    Text whose grams occur once is never looked up.  Blocks are compared by
    64-bit hashes.

    Long texts are worked through in overlapping pieces, whose ends count as
    boundaries too.

    A null text has no words; documents shorter than a window lose nothing;
    rows repeated in the table are copies of each other.
    """
    if window < GRAM:
        raise ValueError(f"a window needs at least {GRAM} words")
    share = docs.sparkSession.sparkContext.broadcast
    text = F.coalesce(column(text_col), F.lit(""))
    texts = docs.select(column(id_col).alias("doc_id"), F.shiftrightunsigned(F.xxhash64(text), 2).alias("base"), text.alias("text"))
    repeated = _least_grams(texts.select("text"), window).groupBy("gram").count().where("count > 1")
    blocks = stored(_blocks(texts.select("base", "text"), window, share(_bit_map(repeated))), "reference-blocks")
    varied = blocks.groupBy("gram").agg(F.min("block").alias("least"), F.max("block").alias("most")).where("least < most")
    windows = _single_windows(texts.select("base", "text"), window, share(_bit_map(varied))).withColumn("n_words", F.lit(window))
    found = (_elsewhere(blocks.drop("gram")).unionByName(_elsewhere(windows))
             .groupBy("base").agg(F.collect_set(F.struct("start", "n_words", "source")).alias("found")))

    @pandas_udf("struct<n_words: long, n_removed: long, kept_sha256: string, "
                "factors: array<struct<start: int, n_words: int, source: long>>>")
    def removed(texts: pd.Series, starts: pd.Series, lengths: pd.Series, sources: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *found in zip(texts, starts, lengths, sources, strict=True):
            factors = [] if found[0] is None else parse_factors(*map(np.asarray, found), window)
            rows.append((*without_factors(text, factors), [{"start": s, "n_words": n, "source": at} for s, n, at in factors]))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "factors"])

    return (texts.join(found, "base", "left")
            .withColumn("_out", removed("text", "found.start", "found.n_words", "found.source")).select("doc_id", "_out.*"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the passages that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
