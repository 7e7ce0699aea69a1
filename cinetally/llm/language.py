"""Language identification by character n-grams looked up in bit-sliced Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinetally.llm.common import column, packed, stored
from cinetally.sources.tables import read_table

DOCS_PER_LANGUAGE = 2000
LEAST_SHARE = 0.02
FILTER_BITS = 20
ORDERS = (2, 3, 4)
CHUNK_CHARS = 500_000


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def ngram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts' words, and the index of the text each is from.

    Words are runs of letters, taken with the boundary before and after them.
    """
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters()[codes].astype(np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    hashes, places = [], []
    value = letters
    inner = np.ones(len(letters), dtype=bool)
    for n in range(2, max(ORDERS) + 1):
        # A boundary may open or close an n-gram, but not stand inside it.
        inner = inner[:-1] & ((letters[n - 2:-1] > 0) if n > 2 else True)
        value = _mixed(value[:-1] * np.uint64(0x100000001B3) + letters[n - 1:])
        if n in ORDERS:
            kept = np.flatnonzero(inner & ((letters[:len(inner)] > 0) | (letters[n - 1:] > 0)))
            hashes.append(value[kept])
            places.append(kept)
    return np.concatenate(hashes), np.searchsorted(ends, np.concatenate(places), side="right").clip(max=len(texts) - 1)


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of a bounded number of characters, with the index of the first.

    A longer text comes in several pieces under the same index, cut before a
    character that is no letter, so that the pieces have the n-grams of the whole.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start > CHUNK_CHARS:
            if held:
                yield first, held
                held, size = [], 0
            end = start + CHUNK_CHARS
            while end < len(text) and text[end].isalpha():
                end += 1
            yield i, [text[start:end]]
            first, start = i, end
        text = text[start:]
        if held and size + len(text) > CHUNK_CHARS:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language: bit l % 64 of the slots in row l // 64 belongs to language l."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def shares(self, texts: pd.Series) -> np.ndarray:
        """Per text and language, the share of the text's n-grams in the filter, less the expected false ones."""
        hits, totals = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        false = np.array([float(((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()) ** 2 for i in range(len(self.languages))])
        room = np.uint64(self.slots.shape[1] - 1)
        for first, chunk in _chunks(texts):
            hashes, owner = ngram_hashes(chunk)
            totals[first:first + len(chunk), 0] += np.bincount(owner, minlength=len(chunk))
            for i in range(len(self.languages)):
                if i % 64 == 0:
                    # An n-gram is in the filters whose bit is set in both slots of its hash.
                    masks = self.slots[i // 64][hashes & room] & self.slots[i // 64][(hashes >> np.uint64(32)) & room]
                hits[first:first + len(chunk), i] += np.bincount(
                    owner, weights=(masks >> np.uint64(i % 64)) & np.uint64(1), minlength=len(chunk))
        return ((hits / np.maximum(totals, 1) - false) / (1 - np.minimum(false, 0.999))).clip(0, 1)


def fit_language_filters(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE,
                         least_share: float = LEAST_SHARE) -> LanguageFilters:
    """Learn the n-grams of each language from labelled texts (text, lang), neither of them null.

    Learns from about ``docs_per_language`` different texts of each language,
    picked by hash, so copies count once.  A filter holds the n-grams that occur in at least
    ``least_share`` of them, so stray foreign words stay out.
    """
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("count")).collect()}
    languages = tuple(sorted(sizes))
    filters = np.zeros((-(-len(languages) // 64), 1 << FILTER_BITS), dtype=np.uint64)
    if not languages:
        return LanguageFilters(languages, filters)
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))) for lang, n in sizes.items()])
    sample = stored(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
                    .select("lang", "text").distinct(), "language-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                before, seen = -1, np.zeros(0, dtype=np.int64)
                for first, chunk in _chunks(texts):
                    hashes, owner = ngram_hashes(chunk)
                    pairs = pd.DataFrame({"gram": hashes.view(np.int64), "owner": owner}).drop_duplicates()
                    if first == before:
                        # A further piece of the same long text, which counts once for each n-gram.
                        pairs = pairs[(pairs["owner"] > 0) | ~pairs["gram"].isin(seen)]
                    else:
                        seen = seen[:0]
                    before, seen = first, np.union1d(seen, pairs.loc[pairs["owner"] == 0, "gram"])
                    grams = pairs["gram"].value_counts()
                    yield pd.DataFrame({"lang": lang, "gram": grams.index, "n": grams.to_numpy()})

    picked = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    least = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(least_share * n)) for lang, n in picked.items()], F.lit(0.0))
    frequent = (sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= least).select("lang", "gram").toPandas())
    for i, lang in enumerate(languages):
        hashes = frequent.loc[frequent["lang"] == lang, "gram"].to_numpy(dtype=np.int64).view(np.uint64)
        for slot in (hashes, hashes >> np.uint64(32)):
            filters[i // 64, np.unique(slot & np.uint64(filters.shape[1] - 1))] |= np.uint64(1 << i % 64)
    return LanguageFilters(languages, filters)


def identify_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    All n-grams of the whole text are looked up; the language whose filter
    holds the largest share of them wins, the first by name of equals, and
    that share is the score.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if no language was learned.  Columns
    already named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @pandas_udf("struct<lang_pred: string, score: double>")
    def best(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        shares = known.shares(texts.fillna(""))
        return pd.DataFrame({"lang_pred": np.array(known.languages, dtype=object)[shares.argmax(axis=1)],
                             "score": shares.max(axis=1)})

    rows = docs.select(packed(docs, "lang_pred", "score").alias("row"), column(text_col).alias("_text"))
    readable: Column = F.coalesce(F.col("_text").rlike(r"\p{L}"), F.lit(False))
    if not filters.languages:
        return rows.select("row.*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return (rows.withColumn("_best", best("_text")).select(
        "row.*", F.when(readable, F.col("_best.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(readable, F.col("_best.score")).otherwise(0.0).alias("score")))


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_filters(docs: DataFrame) -> LanguageFilters:
    """Filters learned from the labelled documents that are not held out."""
    return fit_language_filters(docs.where(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull()
                                           & F.col("text").isNotNull()).select("lang", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    texts = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_language(texts, learned_filters(docs)).drop("text")


def in_known_language(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents written in one of the labelled languages, with their columns unchanged.

    Rejects texts that are null or without letters, and those of which less
    than ``least_score`` of the n-grams belong to the best language.
    """
    rows = docs.select(packed(docs).alias("row"), F.col("text"))
    judged = identify_language(rows, learned_filters(docs))
    return judged.where((F.col("lang_pred") != "und") & (F.col("score") >= least_score)).select("row.*")
