"""Finding benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.llm.common import column, lower_ascii, stored
from cinetally.sources.tables import read_table

# Words are runs of ASCII letters and digits and everything beyond ASCII; their case doesn't count.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 6
STRETCH = 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for a null text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(lower_ascii(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _over(values: Column, n: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every ``n`` consecutive values, in about log2(n) passes; the last n - 1 entries are partial."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = _let(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), combine))
        width += step
    return values


def _grams(words: Column, k: int) -> Column:
    """A hash of the ``k`` words from every position."""
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.slice(
        _over(h, k, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(h) - k + 1, F.lit(0))))


def fingerprints(words: Column, lengths: list[int]) -> Column:
    """Winnowed grams of a text: the least hash of every window, enough to meet every shared run of ``lengths`` words.

    A run of L words holds L - k + 1 grams of k words, and whoever holds the
    run keeps the least of them, so two texts that share it share that gram.
    Entry i of the result holds the grams of the windows that begin in the
    i-th stretch of ``STRETCH`` words.
    """
    def least(length: int) -> Column:
        k = min(GRAM, length)
        span = length - k + 1
        return _let(_grams(words, k), lambda g: F.slice(
            _over(g, span, lambda a, b: F.least(a, b)), 1, F.greatest(F.size(g) - span + 1, F.lit(0))))

    def stretch(all_windows: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRETCH)), lambda at: F.array_distinct(
            F.concat(*[F.slice(all_windows[i], at + 1, STRETCH) for i in range(len(lengths))])))

    return _let(F.array(*[least(length) for length in lengths]), stretch)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each run of ``window`` words of each item: item_id, length, words, run, gram, lead.

    An item with fewer words is one run; an item without words has none.
    ``run`` is a digest of the words, the same for all items that hold them.
    ``lead`` is the number of words before the run's least gram.
    """
    items = benchmark.select(column("item_id").alias("item_id"), plain_words(column("text")).alias("_words"))
    length = F.least(F.size("_words"), F.lit(window))
    runs = items.where(F.size("_words") > 0).select("item_id", length.alias("length"), F.explode(_let(
        F.col("_words"), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - length), lambda i: F.slice(w, i + 1, length))))
        .alias("words")).distinct()
    grams = F.coalesce(*[F.when(F.least("length", F.lit(GRAM)) == k, _grams(F.col("words"), k)) for k in range(1, GRAM + 1)])
    marked = runs.withColumn("_grams", grams).withColumn("gram", F.array_min("_grams"))
    return (marked.withColumn("lead", F.array_position("_grams", F.col("gram")).cast("int") - 1).drop("_grams")
            .withColumn("run", F.unhex(F.md5(F.array_join("words", " ").cast("binary")))))


def _surroundings(words: Column, k: int, window: int) -> Column:
    """Every place of a shared gram of ``k`` words, with the words around it.

    Column ``shared`` lists the grams found in each stretch of the text.  A
    gram is sought in its own stretch only, and in the few words after it that
    the last windows reach, so the work grows with the length of the text.
    """
    before = window - 1

    def places(grams: Column, stretch: Column) -> Column:
        first = stretch["stretch"] * STRETCH
        last = F.least(first + STRETCH + window, F.size(grams)) - 1
        return F.filter(F.sequence(first, F.greatest(first, last)), lambda i: F.array_contains(stretch["grams"], F.get(grams, i)))

    return _let(_grams(words, k), lambda g: F.transform(
        F.array_distinct(F.flatten(F.transform("shared", lambda s: places(g, s)))),
        lambda i: F.struct(i.alias("pos"), F.get(g, i).alias("gram"), F.least(i, F.lit(before)).alias("shift"),
                           F.slice(words, F.greatest(i - before, F.lit(0)) + 1, 2 * window).alias("near"))))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW, share: int = 20) -> DataFrame:
    """Per document, how many of its words lie in a passage shared with a benchmark item.

    Returns the id column, text_md5, n_words, n_hit, n_items, items_sha256 and
    contaminated.  A word is hit if it lies in any occurrence of ``window``
    consecutive words of an item.  A document is contaminated if at least one
    in ``share`` of its words is hit.

    Documents and items are winnowed alike, their fingerprints joined, and
    each match extended to the item's run of words around it, compared word by
    word.  Only fingerprints are shuffled for the first join; texts follow
    only for documents with a match.  Texts are identified by their MD5 digest, so copies
    are worked out once and ids may be null or repeated.  A run that many
    items share is matched once; its items are looked up afterwards.

    A null or wordless text has no hits.  An item without words is ignored;
    one without an id marks words but is not counted among the items.  Equal
    item ids count once.  Empty tables give no hits or no rows.
    """
    digest = F.unhex(F.md5(F.coalesce(column(text_col), F.lit("")).cast("binary")))
    items = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    runs = items.select("run", "length", "words", "gram", "lead").dropDuplicates(["run"])
    # At most ``window`` numbers, whatever the size of the benchmark.
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [window]

    scanned = stored(docs.select(column(id_col).alias(id_col), digest.alias("text_md5"), _let(
        plain_words(column(text_col)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                          fingerprints(w, lengths).alias("grams"))).alias("_scan"))
        .select(id_col, "text_md5", "_scan.*"), "document-fingerprints")
    shared = stored(scanned.select("text_md5", F.posexplode("grams").alias("stretch", "_grams"))
                    .select("text_md5", "stretch", F.explode("_grams").alias("gram"))
                    .join(items.select("gram").distinct(), "gram", "left_semi")
                    .groupBy("text_md5", "stretch").agg(F.collect_set("gram").alias("grams"))
                    .groupBy("text_md5").agg(F.collect_list(F.struct("stretch", "grams")).alias("shared")), "shared-fingerprints")

    near = (docs.select(digest.alias("text_md5"), column(text_col).alias("_text"))
            .join(shared.select("text_md5"), "text_md5", "left_semi").dropDuplicates(["text_md5"]).join(shared, "text_md5"))
    keyed = near.select("text_md5", F.inline(_let(plain_words(F.col("_text")), lambda w: F.concat(
        *[_surroundings(w, k, window) for k in sorted({min(GRAM, n) for n in lengths})]))))
    same = ((F.col("shift") >= F.col("lead"))
            & (F.slice("near", F.greatest(F.col("shift") - F.col("lead"), F.lit(0)) + 1, F.col("length")) == F.col("words")))
    hits = stored(keyed.join(runs, "gram").where(same)
                  .select("text_md5", "run", (F.col("pos") - F.col("lead")).alias("start"), "length").distinct(), "benchmark-hits")

    by_start = Window.partitionBy("text_md5").orderBy("start")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    words_hit = (hits.groupBy("text_md5", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
                 .withColumn("_new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0)))))
                 .groupBy("text_md5").agg(F.sum("_new").cast("long").alias("n_hit")))
    items_hit = (hits.select("text_md5", "run").distinct().join(items.select("run", "item_id"), "run")
                 .groupBy("text_md5").agg(F.collect_set(F.col("item_id").cast("string")).alias("_items"))
                 .select("text_md5", F.size("_items").cast("long").alias("n_items"),
                         F.array_join(F.array_sort("_items"), ",").alias("_list")))
    found = words_hit.join(items_hit, "text_md5")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return scanned.drop("grams").join(found, "text_md5", "left").select(
        id_col, "text_md5", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("_list", F.lit("")).cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (F.lit(share) * n_hit >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of which less than a twentieth was copied from the benchmark, with their columns unchanged."""
    texts = docs.select(F.lit(0).alias("doc_id"), column(text_col).alias("text"))
    bad = stored(contamination(texts, benchmark).where("contaminated").select("text_md5").distinct(), "contaminated")
    digest = F.unhex(F.md5(F.coalesce(docs[text_col], F.lit("")).cast("binary")))
    return docs.join(bad, digest == bad["text_md5"], "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document was copied from the benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return contamination(docs, read_table(spark, tables_dir, "benchmark")).drop("text_md5")
