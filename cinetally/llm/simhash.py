"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from cinetally.llm.common import column, packed, stored
from cinetally.llm.word_windows import word_lists
from cinetally.operators.graph import smallest_reachable
from cinetally.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles, as a signed number; 0 without words.

    Bits are counted piece by piece, with the last words of a piece carried over to the next.
    """
    ones, total, words = 0, 0, []

    def count(shingles: Iterable[bytes]) -> None:
        nonlocal ones, total
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        ones = ones + np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)

    for piece in word_lists(text, lower=True):
        words += piece
        if len(words) >= shingle:
            count(map(b" ".join, zip(*[words[i:] for i in range(shingle)])))
            words = words[len(words) - shingle + 1:]
    if not total and words:
        count([b" ".join(words)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0]) if total else 0


@pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t or "") for t in texts], dtype="int64")


def _segment_counts(bits: Column) -> Column:
    """The set bits of each of the 32 two-bit segments, a count of 0, 1 or 2 written as 00, 01 or 11."""
    low = F.lit(0x5555555555555555)
    higher = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseOR(higher).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(higher).bitwiseAND(low), 1))


def _grid_cells(counts: Column, half: int) -> tuple[Column, Column]:
    """The cell of a point in the grid over one half of the segments, and the cells one count higher in one segment."""
    own = F.shiftrightunsigned(counts, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
    cell = own.bitwiseOR(F.lit(half << 32))
    raised = []
    for bit in range(0, 32, 2):
        one, two = F.lit(1 << bit), F.lit(3 << bit)
        count = own.bitwiseAND(two)
        raised.append(F.when(count == 0, cell.bitwiseOR(one)).when(count == one, cell.bitwiseOR(two)))
    return cell, F.array_compact(F.array(*raised))


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fingerprint) that differ in at most ``max_bits`` bits, 3 at most.

    Each fingerprint is mapped to a point, the number of set bits in each of
    its segments.  The Manhattan distance of two points never exceeds the
    number of bits in which the fingerprints differ, so over one half of the
    segments close ones are at most 1 apart: they share a cell of the grid
    over that half, or one lies a count higher in one segment.  Pairs that
    meet this way and are close over all segments are compared bit by bit.
    """
    if max_bits > 3:
        raise ValueError("points over two halves find at most 3 differing bits")
    points = distinct.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
    (low, low_raised), (high, high_raised) = (_grid_cells(F.col("counts"), half) for half in (0, 1))
    own = points.select(F.explode(F.array(low, high)).alias("cell"), F.col("fingerprint").alias("a"), F.col("counts").alias("a_counts"))
    reached = points.select(F.explode(F.concat(F.array(low, high), low_raised, high_raised)).alias("cell"),
                            F.col("fingerprint").alias("b"), F.col("counts").alias("b_counts"))
    # The planner estimates this side without the cells it is repeated for, and would send it to every executor through the driver.
    reached = reached.hint("merge")
    near = (F.bit_count(F.col("a_counts").bitwiseXOR(F.col("b_counts"))) <= max_bits)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (own.join(reached, "cell").where((F.col("a") != F.col("b")) & near & close)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest id it is linked with, directly or not.

    Documents are linked if their SimHash fingerprints over 3-word shingles
    differ in at most ``max_bits`` bits.  Only distinct fingerprints are
    compared, so any number of exact copies costs no pairs; near copies meet
    in as many pairs as they have distinct fingerprints within reach.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Shorter texts are one shingle.  A component in which every id is null has
    a null component_id.  Also returns ``text_key``, a digest of id and text.
    """
    text = F.coalesce(column(text_col), F.lit(""))
    marked = stored(docs.select(column(id_col).alias(id_col), document_key(column(id_col), text).alias("text_key"),
                                fingerprints(column(text_col)).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    reachable = smallest_reachable(stored(close_fingerprints(distinct, max_bits), "close-fingerprints"))
    grouped = distinct.join(reachable, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group"))
    firsts = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    components = stored(grouped.join(firsts, "_group").select("fingerprint", "_group", "component_id"), "fingerprint-groups")
    return marked.join(components, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "_group")


def document_key(doc_id: Column, text: Column) -> Column:
    """A digest that tells apart documents of different id or text."""
    return F.unhex(F.md5(F.concat_ws("|", F.coalesce(doc_id.cast("string"), F.lit("")), F.coalesce(text, F.lit(""))).cast("binary")))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of every group of near-duplicates the document with the smallest id, with its columns unchanged."""
    chosen = F.min(F.struct(F.col(id_col).isNull(), id_col, "text_key")).alias("_chosen")
    kept = (group_near_duplicates(docs, id_col, text_col).groupBy("_group").agg(chosen)
            .select(F.col("_chosen.text_key").alias("_kept")))
    rows = docs.select(packed(docs).alias("row"), document_key(column(id_col), column(text_col)).alias("_key"))
    return rows.join(stored(kept, "kept-documents"), F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
