"""Rating prediction: regularised user and movie biases plus low-rank taste factors.

A prediction is ``mean + movie bias + user bias + factor term``, clipped to
the half-star scale.  Biases are grouped aggregates; the factor term is
Spark ML's alternating least squares fitted on what the biases leave
unexplained.  The factor term is off by default: on held-out ratings of the
event stream it raised the error over biases alone.  Users and movies unseen in training fall back to the parts
that are known, down to the training mean.  The fitted model is saved as a
folder of Parquet tables plus the ALS model, and scoring reads it back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.operators.ranking import position_within

LOWEST, HIGHEST = 0.5, 5.0


@dataclass
class ModelSettings:
    bias_reg: float = 5.0
    rank: int = 8
    factor_reg: float = 0.1
    factor_iters: int = 10
    use_factors: bool = False
    seed: int = 42


def _dense_ids(values: DataFrame, key: str, id_col: str) -> DataFrame:
    """Number the distinct values of ``key`` 1..n (integers for ALS) without collecting them."""
    return (position_within(values.select(key).distinct(), [], [F.col(key)], id_col)
            .select(key, F.col(id_col).cast("int").alias(id_col)))


def fit_and_save(train: DataFrame, path: str, settings: ModelSettings | None = None) -> None:
    """Fit on (movie_id, userId, rating) rows and save the model under ``path``."""
    s = settings or ModelSettings()
    spark = train.sparkSession
    mean = train.agg(F.avg("rating")).first()[0]
    spark.createDataFrame([(float(mean), s.use_factors)], "mean double, factors boolean").write.parquet(f"{path}/mean")
    movie_bias = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + s.bias_reg)).alias("movie_bias"))
    movie_bias.write.parquet(f"{path}/movie_bias")
    movie_bias = spark.read.parquet(f"{path}/movie_bias")
    with_movie = train.join(movie_bias, "movie_id")
    user_bias = with_movie.groupBy("userId").agg(
        (F.sum(F.col("rating") - mean - F.col("movie_bias")) / (F.count(F.lit(1)) + s.bias_reg)).alias("user_bias"))
    user_bias.write.parquet(f"{path}/user_bias")
    if not s.use_factors:
        return
    user_bias = spark.read.parquet(f"{path}/user_bias")
    _dense_ids(train, "userId", "user_int").write.parquet(f"{path}/user_ids")
    _dense_ids(train, "movie_id", "movie_int").write.parquet(f"{path}/movie_ids")
    residual = (with_movie.join(user_bias, "userId")
                .join(spark.read.parquet(f"{path}/user_ids"), "userId")
                .join(spark.read.parquet(f"{path}/movie_ids"), "movie_id")
                .select("user_int", "movie_int",
                        (F.col("rating") - mean - F.col("movie_bias") - F.col("user_bias")).alias("residual")))
    als = ALS(rank=s.rank, regParam=s.factor_reg, maxIter=s.factor_iters, seed=s.seed,
              userCol="user_int", itemCol="movie_int", ratingCol="residual",
              coldStartStrategy="nan", nonnegative=False)
    als.fit(residual).save(f"{path}/factors")


def score_saved(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Predict (movie_id, userId) rows with the model saved under ``path``."""
    mean, has_factors = spark.read.parquet(f"{path}/mean").select("mean", "factors").first()
    scored = (rows.select("movie_id", "userId")
              .join(spark.read.parquet(f"{path}/movie_bias"), "movie_id", "left")
              .join(spark.read.parquet(f"{path}/user_bias"), "userId", "left"))
    factor = F.lit(0.0)
    if has_factors:
        model = ALSModel.load(f"{path}/factors")
        scored = (scored.join(spark.read.parquet(f"{path}/user_ids"), "userId", "left")
                  .join(spark.read.parquet(f"{path}/movie_ids"), "movie_id", "left"))
        known = F.col("user_int").isNotNull() & F.col("movie_int").isNotNull()
        unknown = scored.where(~known).withColumn("prediction", F.lit(None).cast("float"))
        scored = model.transform(scored.where(known)).unionByName(unknown)
        factor = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    raw = F.lit(mean) + F.coalesce("movie_bias", F.lit(0.0)) + F.coalesce("user_bias", F.lit(0.0)) + factor
    clipped = F.least(F.greatest(raw, F.lit(LOWEST)), F.lit(HIGHEST))
    return scored.select("movie_id", "userId", clipped.alias("prediction"))


RANKS_PER_BLOCK = 1000


def first_unrated(rated: DataFrame, n_movies: int, k: int) -> DataFrame:
    """The first ``k`` places of a list of ``n_movies`` that each user has not rated.

    ``rated`` holds userId and place, from 0, each pair once.  Users are not
    paired with all places: those they rated are gathered in blocks of the
    list, and the free ones are read off these and off the first block that a
    user has rated nothing in.  So a user who rated nearly everything is
    spread over many small groups.
    """
    block = F.floor(F.col("place") / RANKS_PER_BLOCK).cast("long")
    begin = F.col("block") * RANKS_PER_BLOCK
    # Among one more place than a user has rated there is a free one, so k more are enough.
    free = lambda n_taken: F.slice(F.array_except(
        F.sequence(begin, F.least(begin + F.least(n_taken + k, F.lit(RANKS_PER_BLOCK)), F.lit(n_movies).cast("long")) - 1), "taken"), 1, k)
    blocks = rated.withColumn("block", block).groupBy("userId", "block").agg(F.collect_list(F.col("place").cast("long")).alias("taken"))
    begun = blocks.select("userId", free(F.size("taken")).alias("free"))
    seen = blocks.groupBy("userId").agg(F.collect_list("block").alias("seen"))
    unseen = F.array_min(F.array_except(F.sequence(F.lit(0).cast("long"), F.size("seen").cast("long")), "seen"))
    fresh = (seen.select("userId", unseen.alias("block"), F.array().cast("array<bigint>").alias("taken"))
             .where(begin < n_movies).select("userId", free(F.lit(0)).alias("free")))
    in_order = Window.partitionBy("userId").orderBy("place")
    return (begun.unionByName(fresh).select("userId", F.explode("free").alias("place"))
            .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k))


def recommend_saved(spark: SparkSession, path: str, rated: DataFrame, k: int = 10) -> DataFrame:
    """For every user the ``k`` movies that the saved model expects to please most among those not rated: userId, rank, movie_id, prediction.

    ``rated`` holds the (movie_id, userId) pairs that the model was fitted on.
    The biases rank movies alike for all users, so one list serves everyone,
    and each user gets its first movies that they haven't rated.
    """
    listed = position_within(spark.read.parquet(f"{path}/movie_bias"), [], [F.desc("movie_bias"), F.col("movie_id")], "place").select(
        "movie_id", (F.col("place") - 1).alias("place"))
    pairs = rated.select("movie_id", "userId").distinct().join(listed, "movie_id").select("userId", "place")
    chosen = first_unrated(pairs, listed.count(), k).join(listed, "place").select("userId", "rank", "movie_id")
    return (chosen.join(score_saved(spark, path, chosen), ["movie_id", "userId"])
            .select("userId", F.col("rank").cast("int").alias("rank"), "movie_id", "prediction"))
