"""Mixing the sources of a corpus to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.llm.common import WORD, column, packed, stored
from cinetally.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target``, the words to take from each source, to a table of source, source_size.

    The sources in code-point order, null last, weigh ``weights`` in turn and
    split ``share`` times all words in proportion.  A source gives at most
    ``most`` times its own words; what it can't give goes to the others by
    weight.  That is a common level of words per unit of weight, capped per
    source, and the level follows from the order in which the caps are hit.
    """
    everything = Window.partitionBy()
    cap = F.lit(most) * F.col("source_size")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("_cap", cap).withColumn("_level", F.col("_cap") / F.col("_weight"))
               .withColumn("_wanted", F.lit(share) * F.sum("source_size").over(everything)))
    rising = Window.orderBy("_level", "_weight").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.sum("_weight").over(everything) - F.sum("_weight").over(rising)
    filled = weighed.withColumn("_full", F.sum("_cap").over(rising) + F.col("_level") * rest <= F.col("_wanted"))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    given = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0))
    level = (F.col("_wanted") - given) / open_weight
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least(F.col("_cap"), F.col("_weight") * level))
    return filled.withColumn("target", target).drop("_weight", "_cap", "_level", "_wanted", "_full")


def _position(draw: Column, odds: Column) -> Column:
    """The Pareto rank, a random number's odds over the inclusion odds, mapped from (0, inf) to (0, 1)."""
    rank = draw / (F.lit(1.0) - draw) / odds
    return rank / (rank + F.lit(1.0))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every document.

    A source whose target is r times its words takes every document floor(r)
    times for certain.  The remaining words come from one more, sampled copy:
    documents are ranked by their random odds divided by their inclusion odds
    (longer documents, which hold longer contexts, have an inclusion
    probability that grows with the logarithm of their length), and the
    lowest ranks are taken until the source has its words.  ``taken`` comes
    within half a document of the target, or half of the rows equal in id and
    text, which are taken together.

    The order is never sorted as a whole: words are summed per source and
    slice of ranks, and only the slice in which a source's sample ends is
    looked at rank by rank.  The texts themselves stay where they are, unless
    the table of sources is too large to broadcast.  Random numbers are hashes
    of id and text, so reruns agree.

    A null text has no words and is taken floor(r) times; a null source is a
    source of its own; an empty table gives an empty result.  Columns already
    named like an added one are replaced.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(column(id_col), column(text_col)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    size = F.coalesce(F.regexp_count(column(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(packed(docs, "size", "source_size", "target", "copies", "taken").alias("row"),
                       column(source_col).alias("source"), draw.alias("_draw"), size.alias("size"))
    drawn = stored(rows.select("source", "_draw", "size"), "mix-draws")
    weight = F.log2(F.lit(2.0) + F.col("size"))

    per_source = drawn.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.sum(weight * F.col("size")).alias("_weighted"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = (source_targets(per_source, weights, share, most)
            .withColumn("_certain", F.floor(ratio + F.lit(1e-9)).cast("int"))
            .withColumn("_open", F.greatest(F.lit(0.0), F.col("target") - F.col("_certain") * F.col("source_size")))
            .withColumn("_scale", F.coalesce(F.try_divide("_open", "_weighted"), F.lit(0.0))))
    plan = stored(plan, "mix-plan")

    chance = F.greatest(F.lit(1e-9), F.least(F.lit(0.999), F.col("_scale") * weight))
    position = _position(F.col("_draw"), chance / (F.lit(1.0) - chance))
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    def ranked(df: DataFrame, table: DataFrame) -> DataFrame:
        return (df.join(table.withColumnRenamed("source", "_source"), same_source).drop("_source")
                .withColumn("_position", position)
                .withColumn("_slice", F.floor(F.col("_position") * BUCKETS).cast("int")))

    # The slice of ranks in which each source's sample ends, and the words taken before it.
    upto = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (ranked(drawn, plan).groupBy("source", "_slice", "_open").agg(F.sum("size").alias("_words"))
              .withColumn("_through", F.sum("_words").over(upto)))
    last = (slices.where(F.col("_through") > F.col("_open")).groupBy("source")
            .agg(F.min_by(F.struct(F.col("_slice").alias("_last"), (F.col("_through") - F.col("_words")).alias("_before")),
                          "_slice").alias("_end")).select("source", "_end.*"))
    ends = stored(plan.join(last.withColumnRenamed("source", "_source"), same_source, "left").drop("_source"), "mix-ends")

    # Inside that slice, the last rank taken.
    running = Window.partitionBy("source").orderBy("_position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tail = (ranked(drawn, ends).where(F.col("_slice") == F.col("_last"))
            .groupBy("source", "_position", "_before", "_open").agg(F.sum("size").alias("_words"))
            .withColumn("_through", F.col("_before") + F.sum("_words").over(running))
            .where(F.col("_through") - F.col("_words") / 2 <= F.col("_open"))
            .groupBy("source").agg(F.max("_position").alias("_cut")))
    cuts = stored(ends.join(tail.withColumnRenamed("source", "_source"), same_source, "left").drop("_source"), "mix-cuts")

    sampled = (F.col("_open") > 0) & (F.col("_last").isNull() | (F.col("_slice") < F.col("_last"))
                                      | ((F.col("_slice") == F.col("_last")) & (F.col("_position") <= F.col("_cut"))))
    copies = F.col("_certain") + F.when(sampled, 1).otherwise(0)
    return (ranked(rows, cuts).withColumn("copies", copies)
            .select("row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents, each as often as the mix takes it, with their columns unchanged."""
    rows = docs.select(packed(docs).alias("row"), "doc_id", "source", "text")
    copies = F.explode(F.array_repeat("row", F.col("copies")))
    return mix_sources(rows).select(copies.alias("row")).select("row.*")
