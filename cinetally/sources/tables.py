"""Parquet tables kept side by side in one folder, one ``<name>.parquet`` each."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``, usable as a file-stream source.

    A file stream source treats a non-glob path as its partition base and so
    refuses a single file; a one-character class keeps the match identical
    while letting both a file and a folder be watched.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
