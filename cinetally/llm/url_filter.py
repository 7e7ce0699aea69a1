"""Allowing or blocking pages by their URL: listed rules first, boosted trees on the URL's form for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.common import column, lower_ascii, packed, stored
from cinetally.sources.tables import read_table

# Verdict and rule; a rule is a host, with all its subdomains, and the start of a path.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TRAINING_ROWS = 50_000
# Suffixes with few labelled URLs are drawn to the overall share of blocked ones, as if they had this many more.
PRIOR_URLS = 10
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters",
            "suffix_known", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits as a struct of verdict and rule, or null."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies."""
    length = F.char_length(text).cast("double")
    share = lambda c: (length - F.char_length(F.replace(text, c, F.lit("")))) / length
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the form of each URL, given columns url, host and path without nulls."""
    length = F.greatest(F.char_length("url"), F.lit(1))
    digits = F.char_length("url") - F.char_length(F.translate("url", "0123456789", ""))
    query = F.regexp_extract("url", r"\?([^#]*)", 1)
    return (urls.withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("length", F.char_length("url").cast("double"))
            .withColumn("host_length", F.char_length("host").cast("double"))
            .withColumn("depth", F.size(F.array_remove(F.split("path", "/"), "")).cast("double"))
            .withColumn("labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("digit_ratio", digits / length)
            .withColumn("entropy", F.coalesce(_entropy(F.col("url")), F.lit(0.0)))
            .withColumn("parameters", F.size(F.array_remove(F.split(query, "&"), "")).cast("double")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = SITE_RULES, url_col: str = "url",
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest rule that fits a page decides.  The URLs that rules decide
    are also the labelled examples from which gradient-boosted trees learn to
    judge the others by their form: length, depth, digits, entropy, number of
    parameters, and how often other labelled URLs under the same suffix are
    blocked.  A suffix of which all labelled URLs agree tells nothing about
    its other pages, so it counts as unknown.  Each labelled URL is one
    example however many pages have it.  The trees are fitted on about
    ``training_rows`` examples, half of them of each verdict if there are as many.

    Null URLs and URLs without ``://`` have an empty host and path and are
    judged like any other; if no rule fits any page, or all that fit agree,
    the others get that verdict, ``allow`` by default.  An empty table gives
    an empty result.  Columns already named like an added one are replaced.
    """
    url = F.coalesce(column(url_col), F.lit(""))
    parts = (pages.select(packed(pages, "host", "path", "rule", "verdict").alias("row"), url.alias("url"))
             .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
             .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = F.when(F.col("_rule.verdict") == "block", 1.0).otherwise(0.0)
    labelled = stored(parts.where(F.col("_rule").isNotNull()).select("url", "host", "path", blocked.alias("blocked")).distinct(), "labelled-urls")
    n, n_blocked = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()

    if n_blocked in (0, n):
        guess = F.lit("block" if n and n_blocked == n else "allow")
        return parts.select("row.*", "host", "path", F.col("_rule.rule").alias("rule"),
                            F.coalesce("_rule.verdict", guess).alias("verdict"))

    # URLs are split in halves, and each is described by the labels of the other half, never by its own.
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
    suffixes = stored(labelled.groupBy(F.substring_index("host", ".", -1).alias("_suffix"), (1 - half).alias("_half"))
                      .agg(F.count(F.lit(1)).alias("_n"), F.sum("blocked").alias("_blocked"))
                      .where("_blocked > 0 AND _blocked < _n"), "url-suffixes")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")

    def described(urls: DataFrame) -> DataFrame:
        seen = F.coalesce("_n", F.lit(0))
        return assembler.transform(
            lexical_features(urls).withColumn("_of", half)
            .join(suffixes, (F.col("suffix") == F.col("_suffix")) & (F.col("_of") == F.col("_half")), "left")
            .withColumn("suffix_known", F.log1p(seen))
            .withColumn("suffix_blocked", (F.coalesce("_blocked", F.lit(0.0)) + PRIOR_URLS * n_blocked / n) / (seen + PRIOR_URLS)))

    of_its_kind = F.when(F.col("blocked") == 1.0, F.lit(n_blocked)).otherwise(F.lit(n - n_blocked))
    picked = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < 1_000_000 * (training_rows / 2) / of_its_kind
    examples = stored(described(labelled.where(picked)).select("_features", "blocked"), "url-examples")
    model = GBTClassifier(featuresCol="_features", labelCol="blocked", predictionCol="_prediction",
                          maxIter=10, maxDepth=4, seed=7).fit(examples)
    judged = model.transform(described(parts))
    guess = F.when(F.col("_prediction") == 1.0, "block").otherwise("allow")
    return judged.select("row.*", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", guess).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, going by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
