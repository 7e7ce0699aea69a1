"""Spelling variants: rare words one edit away from a much more frequent one."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinetally.llm.common import column, lower_ascii, stored

# Words are runs of Latin letters, so there are at most 116 * 116 different pairs of letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
GRAM = 2
# One edit changes at most GRAM of a word's overlapping grams, so among GRAM + 1 of them one is left as it was.
PREFIX_GRAMS = GRAM + 1
# Where a gram stands in a word of another length, one edit away: (difference in length, difference in place).
SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_length`` letters with their number ``n`` of at least ``min_count``; A-Z count as a-z."""
    runs = docs.select(F.explode(F.regexp_extract_all(column(text_col), F.lit(LETTERS), F.lit(0))).alias("run"))
    spelt = runs.where(F.char_length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return (spelt.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def choose_grams(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Places of a word's rarest grams (its prefix) and, among them, of the two rarest that share no letter (its pivots).

    ``ranks`` gives the rank of the gram at each place, the rarest first.
    """
    last = sorted(ranks)[PREFIX_GRAMS - 1]
    prefix = [at for at, rank in enumerate(ranks) if rank <= last]
    # The best first pivot up to each place, and with it the best pair that ends there.
    best_pair, rarest, waiting = None, None, []
    for at in prefix:
        while waiting and waiting[0] <= at - GRAM:
            first = waiting.pop(0)
            rarest = first if rarest is None or ranks[first] < ranks[rarest] else rarest
        if rarest is not None:
            best_pair = min(best_pair or (float("inf"),), (ranks[rarest] + ranks[at], rarest, at))
        waiting.append(at)
    return prefix, list(best_pair[1:])


def _gram_chooser(ranked: dict[str, int]) -> Callable:
    @pandas_udf("struct<last: int, prefix: array<struct<gram: int, at: int>>, pivots: array<struct<gram: int, at: int>>>")
    def chosen(words: pd.Series) -> pd.DataFrame:
        rows = []
        for word in words:
            ranks = [ranked[word[at:at + GRAM]] for at in range(len(word) - GRAM + 1)]
            prefix, pivots = choose_grams(ranks)
            place = lambda at: {"gram": ranks[at], "at": at}
            rows.append((max(ranks[at] for at in prefix), [*map(place, prefix)], [*map(place, pivots)]))
        return pd.DataFrame(rows, columns=["last", "prefix", "pivots"])

    return chosen


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of words that one inserted, deleted or replaced letter turns into each other.

    Grams are ranked by the number of words they stand in.  If a pair's first
    word has the rarer prefix, one of its two pivots survives the edit and
    lies in the prefix of the other word, at the same place or one beside it.
    So the pivots of all words are looked up in the prefixes of all others by
    gram, place and length, and the pairs found are compared letter by letter.
    Words must be distinct and have four letters or more.
    """
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - (GRAM - 1)), lambda at: F.substring(F.col("word"), at, F.lit(GRAM)))
    counted = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    # As many rows as there are pairs of letters.
    ranked = {gram: rank for rank, (gram, _) in enumerate(sorted(counted.collect(), key=lambda r: (r["count"], r["gram"])))}
    chosen = stored(words.select("word", F.char_length("word").alias("length"), _gram_chooser(ranked)("word").alias("grams")), "word-grams")

    pivots = chosen.select(F.col("word").alias("a"), F.col("grams.last").alias("a_last"), "length", F.inline("grams.pivots"))
    shifts = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(later).alias("later")) for longer, later in SHIFTS])
    sought = (pivots.select("a", "a_last", "length", "gram", "at", F.inline(shifts))
              .select("a", "a_last", "gram", (F.col("length") + F.col("longer")).alias("length"), (F.col("at") + F.col("later")).alias("at")))
    index = chosen.select(F.col("word").alias("b"), F.col("grams.last").alias("b_last"), "length", F.inline("grams.prefix"))
    found = sought.join(index, ["gram", "at", "length"]).where(
        (F.col("a_last") <= F.col("b_last")) & (F.levenshtein("a", "b", 1) == 1))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) from word to word; returns word and ``root``, where its chain ends.

    Chains must not run in circles.  Each round doubles the steps taken, so
    the rounds grow with the logarithm of the longest chain.
    """
    state = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not state.where("moved").isEmpty():
        further = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        state = stored(state.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
    return state.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                    times_as_frequent: int = 2) -> DataFrame:
    """Every word of a corpus with the more frequent word that it seems to be a misspelling of.

    Words are runs of Latin letters with A-Z lower-cased; those shorter than
    ``min_length`` or found less than ``min_count`` times are left out.  The
    ``form`` of a word is the most frequent word one edit away, if that one is at least
    ``times_as_frequent`` times as frequent; ``root`` is what the forms
    lead to in the end, the word itself if it has none.  Also returns the counts ``n``
    and ``form_n``, and ``n_near``, the number of words one edit away.

    Equally frequent forms are taken in code-point order.  Null and empty
    texts have no words, repeated rows count again, and a table without words
    gives an empty result.
    """
    if min_length < GRAM * 2:
        raise ValueError(f"words need at least {GRAM * 2} letters")
    if times_as_frequent < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = stored(count_words(docs, text_col, min_length, min_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    most_frequent = F.min(F.struct((-F.col("n")).alias("rareness"), F.col("b").alias("word")))
    near = (both.join(words.select(F.col("word").alias("b"), "n"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), most_frequent.alias("best")))
    best_n = -F.col("best.rareness")
    enough = best_n >= times_as_frequent * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, best_n).alias("form_n")), "word-forms")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
