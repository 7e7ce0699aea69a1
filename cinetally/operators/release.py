"""Ratings that may be released: users and movies with enough of them, and codes in place of user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.session import ensure_checkpoint_dir


def well_rated(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The largest part of ``ratings`` (each movie_id and userId together once) in which every user and movie has ``min_ratings`` rows.

    Dropping a user can bring a movie below the limit and the other way
    round, so users and movies with too few rows are dropped until none is
    left.  Each round is checkpointed.  Only those dropped are looked up in
    the remaining rows, so late rounds are cheap joins with small tables.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    left = ratings.checkpoint()
    while True:
        scarce = {key: left.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") < min_ratings).select(key).checkpoint()
                  for key in ("userId", "movie_id")}
        if all(keys.isEmpty() for keys in scarce.values()):
            return left
        for key, keys in scarce.items():
            left = left.join(keys, key, "left_anti")
        left = left.checkpoint()


def write_release(ratings: DataFrame, release: str, mapping: str) -> DataFrame:
    """Write ``ratings`` with a random code for every user to ``release`` and the codes to ``mapping``, both new folders.

    The release holds movie_id, user_code and rating in an order that says
    nothing about the users.  Keep the mapping apart from it: the codes are
    drawn at random, so nothing else leads back to the user ids.  Returns the
    released rows with both.
    """
    spark = ratings.sparkSession
    users = ratings.select("userId").distinct()
    users.select("userId", F.expr("uuid()").alias("user_code")).write.mode("errorifexists").parquet(mapping)
    codes = spark.read.parquet(mapping)
    coded = ratings.join(codes, "userId").select("movie_id", "user_code", "rating")
    coded.repartition("movie_id").sortWithinPartitions("movie_id", "user_code").write.mode("errorifexists").parquet(release)
    return spark.read.parquet(release).join(codes, "user_code").select("movie_id", "userId", "rating", "user_code")
