"""Quality rules on the form of a text, and an isolation forest over the same figures."""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from cinetally.llm.common import column, stored
from cinetally.llm.word_windows import word_lists
from cinetally.sources.tables import read_table

REPEAT_WINDOW = 5
TREES = 100
ROWS_PER_TREE = 256
SCORE_BINS = 1000
TREES_TO_CHOOSE = 20
LABELLED_TO_CHOOSE = 2000
HASHES = 1 << 40
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b".,;:!?"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")


def _found_again(hashes: np.ndarray) -> np.ndarray:
    """Each hash as often as it comes after its first time."""
    ordered = np.sort(hashes)
    return ordered[1:][ordered[1:] == ordered[:-1]]


def _repeated_words(windows: np.ndarray) -> int:
    """How many words lie in windows found twice or more, given the hash of the window at every word."""
    twice = _found_again(windows)
    if not len(twice):
        return 0
    starts = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    return int(np.minimum(np.diff(starts, append=starts[-1] + REPEAT_WINDOW), REPEAT_WINDOW).sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The figures of one text that the rules and the forest look at, in the order of ``STATISTICS``.

    A long text is split into words piece by piece.  Of its windows and lines
    only 64-bit hashes are held, so memory stays within a few times its size.
    """
    n_words = word_bytes = 0
    windows, carried = [], []
    for words in word_lists(text):
        n_words += len(words)
        word_bytes += sum(map(len, words))
        words = carried + words
        windows.append(np.fromiter(map(hash, zip(*[words[i:] for i in range(REPEAT_WINDOW)], strict=False)), np.int64))
        carried = words[1 - REPEAT_WINDOW:]
    repeated = _repeated_words(np.concatenate(windows)) if n_words > REPEAT_WINDOW else 0
    data = text.encode("utf-8", "surrogatepass")
    lines = np.fromiter((hash(line.rstrip(b"\n")) for line in BytesIO(data) if not line.isspace()), np.int64)
    count = lambda characters: len(data) - len(data.translate(None, characters))
    return (n_words, len(text) - (len(data) - word_bytes), count(SYMBOLS), len(_found_again(lines)), repeated,
            len(lines), count(UPPER), count(MARKS))


@pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t or "") for t in texts], columns=list(STATISTICS))


def rule_ratios(stats: pd.DataFrame) -> np.ndarray:
    """The statistics as figures that don't depend on the length of a text."""
    words = np.maximum(stats["n_words"].to_numpy(dtype=float), 1)
    lines = np.maximum(stats["n_lines"].to_numpy(dtype=float), 1)
    chars = np.maximum(stats["word_chars"].to_numpy(dtype=float), 1)
    return np.column_stack([
        chars / words, stats["n_symbols"] / words, stats["n_dup_lines"] / lines, stats["n_repeat_words"] / words,
        stats["n_upper"] / chars, stats["n_marks"] / words, np.log1p(words / lines)])


@dataclass(frozen=True)
class IsolationForest:
    """Random trees as arrays: per node the split column (-1 in a leaf), the split value, both children and the depth."""

    column: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray
    depth: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; short paths, which isolate a row quickly, score high."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for tree in range(len(self.column)):
            node = np.zeros(len(rows), dtype=int)
            while (self.column[tree][node] >= 0).any():
                split = self.column[tree][node]
                below = rows[every, np.maximum(split, 0)] < self.value[tree][node]
                node = np.where(split < 0, node, np.where(below, self.left[tree][node], self.right[tree][node]))
            total += self.depth[tree][node]
        return 2.0 ** (-total / len(self.column) / self.usual)


def _usual_path(n: int) -> float:
    """The mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def fit_isolation_forest(rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE,
                         seed: int = 7) -> IsolationForest:
    """Grow each tree on its own random rows by splitting at random until rows stand alone or paths get long."""
    random = np.random.default_rng(seed)
    size = min(rows_per_tree, len(rows))
    deepest = int(np.ceil(np.log2(max(size, 2))))
    shape = (trees, 2 ** (deepest + 1))
    split, value, depth = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    left, right = np.zeros(shape, dtype=int), np.zeros(shape, dtype=int)
    for tree in range(trees):
        free = 1
        open_nodes = [(0, 0, rows[random.choice(len(rows), size, replace=False)])]
        while open_nodes:
            node, level, held = open_nodes.pop()
            low, high = held.min(axis=0), held.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == deepest or not len(varied):
                depth[tree, node] = level + _usual_path(len(held))
                continue
            c = random.choice(varied)
            v = random.uniform(low[c], high[c])
            below = held[:, c] < v
            if not below.any():
                v, below = high[c], held[:, c] < high[c]
            split[tree, node], value[tree, node] = c, v
            left[tree, node], right[tree, node] = free, free + 1
            open_nodes += [(free, level + 1, held[below]), (free + 1, level + 1, held[~below])]
            free += 2
    return IsolationForest(split, value, left, right, depth, max(_usual_path(size), 1.0))


def _distinct_sample(rows: DataFrame, most: int) -> pd.DataFrame:
    """About ``most`` of the distinct rows, picked by hash, or all of them if they are fewer."""
    distinct = rows.distinct()
    share = min(1.0, most / max(distinct.count(), 1))
    return distinct.where(F.pmod(F.xxhash64(*rows.columns), F.lit(HASHES)) < int(share * HASHES)).toPandas()


def telling_ratios(rows: np.ndarray, good: np.ndarray, bad: np.ndarray) -> list[int]:
    """The columns of ``rows`` that let a forest grown on them part good rows from bad ones best.

    Columns are added one by one, as long as that helps: any other only makes
    good texts of unusual form stand apart.  Without good or bad rows these are
    all columns.
    """
    every = list(range(rows.shape[1]))
    if not len(good) or not len(bad):
        return every

    def parted(columns: list[int]) -> float:
        forest = fit_isolation_forest(rows[:, columns], trees=TREES_TO_CHOOSE)
        stay, go = (np.sort(forest.scores(known[:, columns])) for known in (good, bad))
        cuts = np.unique(np.concatenate([stay, go]))
        return (np.searchsorted(stay, cuts) / len(stay) - np.searchsorted(go, cuts) / len(go)).max()

    chosen, best = [], 0.0
    while len(chosen) < len(every):
        reached, column = max((parted([*chosen, c]), -c) for c in every if c not in chosen)
        if reached <= best:
            break
        chosen, best = [*chosen, -column], reached
    return chosen or every


def _threshold(scores: DataFrame, good_kept: float) -> float:
    """The score above which documents go: the cut with the largest sum of the share of good texts that stay and of bad ones that go.

    Only cuts that keep at least ``good_kept`` of the good ones count.
    """
    bins = (scores.groupBy(F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int").alias("bin"))
            .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas())
    good, bad = np.zeros(SCORE_BINS), np.zeros(SCORE_BINS)
    good[bins["bin"]], bad[bins["bin"]] = bins["good"], bins["bad"]
    if not good.sum() or not bad.sum():
        return 1.0
    kept = np.cumsum(good) / good.sum()
    caught = 1 - np.cumsum(bad) / bad.sum()
    best = np.argmax(np.where(kept >= good_kept, kept + caught, -1))
    return float((best + 1) / SCORE_BINS)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  good_kept: float = 0.0) -> DataFrame:
    """Per document its statistics, ``base_failed``, the forest's ``anomaly`` score and ``kept``.

    Two rules come first: a text needs 10 words, and at most a fifth of its
    words may lie in 5-word windows that the text repeats.  Among the others
    an isolation forest finds texts whose figures stand apart.  It is grown on
    about ``TREES`` x ``ROWS_PER_TREE`` different documents at most, picked by
    hash, so copies count once.  It looks at the figures that tell good from bad in the labelled rows (doc_id,
    quality 0 or 1).  The score above which a document goes is calibrated on
    all of these: good ones that go and bad ones that stay count alike, each
    as a share of its kind.  ``good_kept`` sets a share of the good ones that
    has to stay in any case.

    Each text is read once.  A null text has no words and fails.  Without
    good and bad labelled rows the forest rejects nothing.  Repeated ids in
    the labels weigh as often as they occur.
    """
    stats = stored(docs.select(column(id_col).alias(id_col), _statistics(column(text_col)).alias("_s"))
                   .select(id_col, "_s.*")
                   .withColumn("base_failed", (F.col("n_words") < 10)
                               | (F.lit(100) * F.col("n_repeat_words") > F.lit(20) * F.col("n_words"))), "text-statistics")
    passed = stats.where(~F.col("base_failed"))
    rows = rule_ratios(_distinct_sample(passed.select(*STATISTICS), TREES * ROWS_PER_TREE))
    if not len(rows):
        return stats.withColumns({"anomaly": F.lit(0.0), "kept": F.lit(False)})
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_labelled"), "quality")
    judged = stored(passed.join(known, F.col(id_col) == F.col("_labelled")).select(*STATISTICS, "quality"), "labelled-statistics")
    good, bad = (rule_ratios(_distinct_sample(judged.where(F.col("quality") == quality).select(*STATISTICS), LABELLED_TO_CHOOSE))
                 for quality in (1, 0))
    looked_at = telling_ratios(rows, good, bad)
    forest = stats.sparkSession.sparkContext.broadcast(fit_isolation_forest(rows[:, looked_at]))

    @pandas_udf("double")
    def anomaly(figures: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.value.scores(rule_ratios(figures)[:, looked_at]))

    score = anomaly(F.struct(*STATISTICS))
    limit = _threshold(judged.select(score.alias("score"), "quality"), good_kept)
    return stats.withColumn("anomaly", score).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, and the figures behind it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
