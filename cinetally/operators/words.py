"""Word statistics over text lines (``value``, and ``line_id``/``file_path`` where needed).

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed, compared exactly (case, punctuation and
Unicode form kept).  Lines are split in place; every count is a grouped
aggregation with map-side partial aggregation, so a very frequent word or a
very large file is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.text import tokens
from cinetally.session import ensure_checkpoint_dir


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, pos (0-based within its line), word."""
    return lines.select("line_id", F.posexplode(tokens("value")).alias("pos", "word"))


def _words(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, F.explode(tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all lines, repeated lines counting each time."""
    return _words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each token within each file."""
    return _words(lines, "file_path").groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_PER_FILE_SQL = r"""
SELECT file_path, word, count(*) AS n
FROM (SELECT file_path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY file_path, word
"""


def top_k(counts: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``counts`` by ``order``, numbered from 1.

    Each task keeps its own best ``k`` rows and only those are merged, so the
    ranking never holds more than ``k`` rows per task.
    """
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: rank, word, n; ties broken by word in byte order."""
    ranked = top_k(word_count(lines), k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n")


TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
      GROUP BY word)
QUALIFY rank <= 100
"""


def document_frequency(lines: DataFrame) -> DataFrame:
    """For each token, the number of files and of lines that contain it.

    Tokens are de-duplicated inside each line before exploding, then counted
    per (word, file) and rolled up per word, avoiding distinct aggregates.
    """
    per_line = lines.select("file_path", F.explode(F.array_distinct(tokens("value"))).alias("word"))
    per_file = per_line.groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("_lines"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("_lines").cast("long").alias("n_lines"))


DOCUMENT_FREQUENCY_SQL = r"""
SELECT word, count(DISTINCT file_path) AS n_files, count(DISTINCT line_id) AS n_lines
FROM (SELECT file_path, line_id, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def inverted_index(lines: DataFrame) -> DataFrame:
    """For each token, the files containing it, each once, ascending in byte order."""
    pairs = lines.select("file_path", F.explode(F.array_distinct(tokens("value"))).alias("word")).distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("file_path")).alias("files"))


def tf_idf(lines: DataFrame) -> DataFrame:
    """tf = count in file / tokens in file; idf = ln(N / files containing the word); N counts every file.

    The per-file word counts are checkpointed once to the shared checkpoint
    folder, and the file totals, the document frequencies and the result all
    read that copy, so the corpus is tokenised and shuffled once rather than
    once per use.  The two small per-file and per-word tables are joined
    back; adaptive execution broadcasts them once measured small, and a word
    found in every file is one row of the per-word table.  N is a scalar
    subquery over the file names.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    per_file_word = word_count_per_file(lines).checkpoint()
    file_tokens = per_file_word.groupBy("file_path").agg(F.sum("n").alias("_file_tokens"))
    word_files = per_file_word.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_files = lines.select(F.count_distinct("file_path").cast("double")).scalar()
    tf = F.col("n") / F.col("_file_tokens")
    idf = F.log(n_files / F.col("_df"))
    return (per_file_word.join(file_tokens, "file_path").join(word_files, "word")
            .select("file_path", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")))


TF_IDF_SQL = r"""
WITH w AS (
  SELECT file_path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines
), fw AS (
  SELECT file_path, word, count(*) AS n FROM w GROUP BY file_path, word
), ft AS (
  SELECT file_path, sum(n) AS total FROM fw GROUP BY file_path
), wd AS (
  SELECT word, count(*) AS df FROM fw GROUP BY word
), nf AS (
  SELECT count(DISTINCT file_path)::DOUBLE AS n FROM corpus_lines
)
SELECT fw.file_path, fw.word, fw.n / ft.total AS tf, ln(nf.n / wd.df) AS idf,
       (fw.n / ft.total) * ln(nf.n / wd.df) AS tf_idf
FROM fw JOIN ft USING (file_path) JOIN wd USING (word), nf
"""


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens of a line; pairs never span lines.

    Lines with fewer than two tokens yield no pair through the guard inside
    the expression rather than a filter, so each line is tokenised once.  The
    pairs come from zipping the token array with itself shifted by one, a
    plain expression rather than a lambda, so it stays in generated code.
    """
    t = F.col("_t")
    n = F.size(t) - 1
    pairs = F.arrays_zip(F.slice(t, 1, n).alias("first"), F.slice(t, 2, n).alias("second"))
    return (lines.select(tokens("value").alias("_t"))
            .select(F.explode(F.when(F.size(t) >= 2, pairs)).alias("_p"))
            .groupBy(F.col("_p.first").alias("first"), F.col("_p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("n")))


BIGRAM_COUNTS_SQL = r"""
WITH t AS (
  SELECT regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM corpus_lines
)
SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n
FROM t, range(1, len(w)) AS r(i)
GROUP BY 1, 2
"""


def file_text_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, lines without a token, tokens, distinct tokens, and code points of all values.

    One pass: each line is tokenised once and unnested with positions, and
    the line's own figures ride on its first token (or on the single empty
    row a line without tokens yields).  Per-line and per-word sums then come
    from one aggregation on (file, word) and one on file, both partially
    aggregated, with no join.
    """
    rows = lines.select("file_path", F.char_length("value").alias("_chars"),
                        F.posexplode_outer(tokens("value")).alias("_pos", "word"))
    first = F.coalesce(F.col("_pos") == 0, F.lit(True))
    per_word = rows.groupBy("file_path", "word").agg(
        F.count("word").alias("_tokens"),
        F.count_if(first).alias("_lines"),
        F.count_if(F.col("word").isNull()).alias("_blank"),
        F.sum(F.when(first, F.col("_chars"))).alias("_chars"))
    return per_word.groupBy("file_path").agg(
        F.sum("_lines").cast("long").alias("n_lines"),
        F.sum("_blank").cast("long").alias("n_blank_lines"),
        F.sum("_tokens").cast("long").alias("n_tokens"),
        F.count("word").alias("n_words"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("long").alias("n_chars"))


FILE_TEXT_STATS_SQL = r"""
WITH l AS (
  SELECT file_path, value, len(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS ntok FROM corpus_lines
), v AS (
  SELECT file_path, count(DISTINCT word) AS n_words
  FROM (SELECT file_path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
  GROUP BY file_path
)
SELECT l.file_path, count(*) AS n_lines, count(*) FILTER (WHERE ntok = 0) AS n_blank_lines,
       sum(ntok)::BIGINT AS n_tokens, coalesce(any_value(v.n_words), 0) AS n_words,
       sum(length(value))::BIGINT AS n_chars
FROM l LEFT JOIN v USING (file_path)
GROUP BY l.file_path
"""


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts held by at least two lines that carry a token, with their line and file counts."""
    texts = lines.where(F.size(tokens("value")) > 0)
    per_file = texts.groupBy("value", "file_path").agg(F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy("value").agg(F.sum("_n").cast("long").alias("n_lines"),
                                          F.count(F.lit(1)).alias("n_files"))
            .where(F.col("n_lines") >= 2))


DUPLICATE_LINES_SQL = r"""
SELECT value, count(*) AS n_lines, count(DISTINCT file_path) AS n_files
FROM corpus_lines
WHERE len(regexp_extract_all(value, '[^ \t\n\r\f]+')) > 0
GROUP BY value
HAVING count(*) >= 2
"""


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of each file, ties broken by word in byte order.

    The row-number filter lets Spark cut each file's candidates to ``k`` per
    task before the shuffle, so a file with a huge vocabulary is not sorted
    whole in one task.
    """
    order = Window.partitionBy("file_path").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = word_count_per_file(lines).withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= k)
            .select("file_path", F.col("rank").cast("int").alias("rank"), "word", "n"))


TOP_WORDS_PER_FILE_SQL = r"""
SELECT file_path, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT file_path, word, n, row_number() OVER (PARTITION BY file_path ORDER BY n DESC, word) AS rank
  FROM (SELECT file_path, word, count(*) AS n
        FROM (SELECT file_path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
        GROUP BY file_path, word)
) WHERE rank <= 10
"""


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct tokens, and the exact token count."""
    return _words(lines).agg(F.approx_count_distinct("word", rsd).alias("n_words"),
                             F.count(F.lit(1)).alias("n_tokens"))


def approx_top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest tokens with counts; here the counts are exact, the tightest error bound.

    Counting goes through partial aggregation, so each task sends one row per
    distinct word it saw, and only each task's best ``k`` reach the ranking.
    """
    return top_k(word_count(lines), k, [F.col("n").desc(), F.col("word").asc()]).select("word", "n")
