"""Questions asked of the plain-text corpus (table ``corpus_lines``: line_id, file_path, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import words as W
from cinetally.operators.titles import title_mentions as find_title_mentions
from cinetally.sources.tables import read_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_count(corpus(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokenize(corpus(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_count_per_file(corpus(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.top_words(corpus(spark, tables_dir), 100)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.document_frequency(corpus(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.inverted_index(corpus(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tf_idf(corpus(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.bigram_counts(corpus(spark, tables_dir))


def file_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.file_text_stats(corpus(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.duplicate_lines(corpus(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.top_words_per_file(corpus(spark, tables_dir), 10)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_distinct_words(corpus(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.approx_top_words(corpus(spark, tables_dir), 100)


def title_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the corpus names each movie title."""
    return find_title_mentions(corpus(spark, tables_dir), read_table(spark, tables_dir, "movie_docs"))
