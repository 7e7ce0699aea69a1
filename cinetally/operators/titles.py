"""Movie titles as text: finding them in a corpus, and bringing their spellings together."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cinetally.session import ensure_checkpoint_dir

_BLANK = r" \t\n\r\f"
_MARK = r"!-/:-@\[-`{-~"
# A token without the ASCII punctuation at its ends; tokens of punctuation alone don't match.
_BARE_WORD = rf"[{_MARK}]*([^{_BLANK}{_MARK}](?:[^{_BLANK}]*[^{_BLANK}{_MARK}])?)"


def bare_words(text: Column | str) -> Column:
    """The tokens of a text in order, without ASCII punctuation at their ends."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(_BARE_WORD), F.lit(1))


def title_mentions(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """How often the corpus names each title: title, n mentions, n_files with one.

    A mention is a place in a line where all words of the title follow each
    other; words compare exactly, punctuation around them aside.

    Titles are looked up by the word of theirs that is rarest in the corpus,
    so a line meets only titles that it has a telling word of.  What it
    meets is gathered by line, and the line's words are then compared
    around each place.  The titles of one word are counted by file, and one
    with a word that the corpus lacks is not looked up.

    ``line_id`` must tell lines apart.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    titles = (movies.where(F.col("title").isNotNull()).select("title").distinct()
              .select("title", F.array_join(bare_words("title"), " ").alias("phrase")).where("phrase != ''"))
    phrases = titles.select("phrase").distinct().select("phrase", F.split("phrase", " ").alias("words"))
    by_file = (lines.select("file_path", F.explode(bare_words("value")).alias("word"))
               .groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    spread = by_file.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_files"))
    single = phrases.where(F.size("words") == 1).join(spread, F.col("phrase") == F.col("word")).select("phrase", "n", "n_files")

    rarest = (phrases.where(F.size("words") > 1).select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
              .join(spread, "word").groupBy("phrase", "length")
              .agg(F.count(F.lit(1)).alias("known"), F.min(F.struct("n", "offset", "word")).alias("rarest"))
              .where("known = length").select("phrase", "length", "rarest.offset", "rarest.word"))
    met = (lines.select("line_id", F.posexplode(bare_words("value")).alias("at", "word")).join(rarest, "word")
           .where("at >= offset").groupBy("line_id")
           .agg(F.collect_list(F.struct((F.col("at") - F.col("offset") + 1).alias("start"), "length", "phrase")).alias("met")))
    # The words are an element of an array here, so that a line is split once for all its places.
    named = F.transform(F.array(bare_words("value")), lambda words: F.filter(
        "met", lambda m: F.array_join(F.slice(words, m["start"], m["length"]), " ") == m["phrase"]))
    longer = (lines.select("line_id", "file_path", "value").join(met, "line_id")
              .select("file_path", F.explode(F.flatten(named)).alias("m")).groupBy(F.col("m.phrase").alias("phrase"), "file_path")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("phrase").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_files")))
    return titles.join(single.unionByName(longer), "phrase").select("title", "n", "n_files")


def clean_title(title: str) -> str:
    """``title`` in Unicode form NFC with single spaces for white space, and none at its ends."""
    return re.sub(f"[{_BLANK}]+", " ", unicodedata.normalize("NFC", title)).strip(" ")


@pandas_udf(T.StructType([T.StructField("clean", T.StringType()), T.StructField("folded", T.StringType())]))
def _cleaned(titles: pd.Series) -> pd.DataFrame:
    clean = [None if t is None else clean_title(t) for t in titles]
    return pd.DataFrame({"clean": clean, "folded": [None if t is None else t.lower() for t in clean]})


def standardise_titles(movies: DataFrame) -> DataFrame:
    """All columns of the documents and ``standard_title``, the same for titles that differ in case, white space or Unicode form only.

    It is the cleaned form that most documents of such a group have; of
    equally frequent ones the first in byte order.  A null title stays null.
    Only distinct titles are cleaned in Python, as Spark has no Unicode normalisation.
    """
    ensure_checkpoint_dir(movies.sparkSession)
    counted = movies.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    cleaned = counted.select("title", "n", _cleaned("title").alias("c")).select("title", "n", "c.clean", "c.folded").checkpoint()
    forms = cleaned.groupBy("folded", "clean").agg(F.sum("n").alias("n"))
    chosen = forms.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("rareness"), "clean")).alias("best"))
    standard = cleaned.join(chosen, "folded").select("title", F.col("best.clean").alias("standard_title"))
    return movies.join(standard, "title", "left").select(*movies.columns, "standard_title")
