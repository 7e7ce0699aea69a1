"""Plain-text input: one row per line."""

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, a folder (searched recursively) or a glob into ``value STRING`` rows.

    A line feed, a carriage return or the pair ends a line; files are
    decompressed by their extension (``.gz``, ``.bz2``, ...).  Files whose
    names start with ``_`` or ``.`` (such as ``_SUCCESS``) are skipped.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)
