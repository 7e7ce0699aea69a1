"""Graph analytics on the bipartite graph of movies and the users who rated them.

Both algorithms iterate joins and grouped aggregations over an edge table.
Each round's result is checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor be recovered from the last round
instead of from the start.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinetally.operators.documents import flatten_ratings
from cinetally.session import ensure_checkpoint_dir, fixed_partitions

log = logging.getLogger(__name__)


def rating_edges(movies: DataFrame) -> DataFrame:
    """The (movie_id, userId) pairs of non-null entries with a non-null user id; repeats stay, as they connect nothing new."""
    return flatten_ratings(movies).where(F.col("userId").isNotNull()).select("movie_id", "userId")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach, itself included.

    ``links`` has columns a and b of one orderable type; direction, repeats
    and self-links don't matter.  Returns node, component; nodes without any
    link don't appear.

    Every node points to a node no larger than itself.  In each round a node
    and the node it points to take the smallest target that any neighbour's
    target points to, and every pointer is then followed one step further.
    Trees of pointers merge and flatten together, so the rounds grow with the
    logarithm of the longest chain.  Minima are combined before each shuffle,
    which keeps a node with very many links cheap.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    pointers = both.groupBy("a").agg(F.min("b").alias("_b")).select(
        F.col("a").alias("node"), F.least("a", "_b").alias("to"))
    state = _followed(pointers).withColumn("_changed", F.lit(True)).checkpoint()
    while not state.where("_changed").isEmpty():
        offers = (both.join(state.select(F.col("node").alias("b"), F.col("next").alias("_offer")), "b")
                  .groupBy("a").agg(F.min("_offer").alias("_offer")))
        heard = state.drop("_changed").join(offers, F.col("node") == F.col("a"))
        pointers = (heard.select("node", F.least("next", "_offer").alias("to"))
                    .unionByName(heard.select(F.col("to").alias("node"), F.col("_offer").alias("to")))
                    .groupBy("node").agg(F.min("to").alias("to")))
        before = state.select("node", F.col("to").alias("_to"), F.col("next").alias("_next"))
        state = (_followed(pointers).join(before, "node")
                 .select("node", "to", "next", ((F.col("to") < F.col("_to")) | (F.col("next") < F.col("_next"))).alias("_changed"))
                 .checkpoint())
    return state.select("node", F.col("next").alias("component"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Add to every pointer where its target points."""
    targets = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return pointers.join(targets, "to").select("node", "to", "next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every movie with the smallest movie_id (byte order) reachable through shared users.

    All movies of a user are linked to the user's smallest one, which joins
    the same movies as linking them in pairs.  A movie then keeps only its
    smallest link and hands the others on to the movie at its end.  These are
    mostly the same few, so the search goes over little more than one link a
    movie, however many ratings there are.  Returns movie_id, component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first = edges.groupBy("userId").agg(F.min("movie_id").alias("b"))
    links = edges.join(first, "userId").select(F.col("movie_id").alias("a"), "b").repartition("a").distinct().checkpoint()
    smallest = links.groupBy("a").agg(F.min("b").alias("_to"))
    handed_on = links.join(smallest, "a").select(F.col("_to").alias("a"), "b").distinct()
    return smallest_reachable(smallest.toDF("a", "b").unionByName(handed_on)).withColumnRenamed("node", "movie_id")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
             max_rounds: int = 1000, src: str = "movie_id", dst: str = "userId") -> DataFrame:
    """PageRank on an undirected bipartite graph given as distinct (src, dst) edges.

    Nodes are all src and dst values with an edge; a src node and a dst node
    are distinct even when their texts are equal.  Scores are the fixed point
    of s(v) = (1 - damping)/N + damping * sum of s(u)/deg(u) over neighbours
    u, summing to 1.  Returns one row per src node: src, score.

    With the dst scores put into the equations of the src scores, these are a
    linear system that is symmetric once weighted by 1/degree, so the method
    of conjugate gradients solves it in far fewer rounds than repeated
    updates.  It starts from scores in proportion to the degree.

    The edges are laid out once by src and once by dst.  A round then moves
    at most one number per edge to the dst side and one back, but no edges and
    no scores, and is one Spark job: the sums that the next round needs are
    observed while the scores are checkpointed.  Rounds stop when no score
    changes by more than ``tolerance`` of itself.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(src, dst).checkpoint()
    with fixed_partitions(edges.sparkSession) as partitions:
        return _solved(edges, partitions, damping, tolerance, max_rounds, src, dst)


def _solved(edges: DataFrame, partitions: int, damping: float, tolerance: float, max_rounds: int, src: str, dst: str) -> DataFrame:
    by_src = edges.repartition(partitions, src).sortWithinPartitions(src).checkpoint()
    by_dst = by_src.repartition(partitions, dst).sortWithinPartitions(dst).checkpoint()
    dst_deg = by_dst.groupBy(dst).agg(F.count(F.lit(1)).alias("_dst_deg")).checkpoint()
    start = (by_dst.join(dst_deg.hint("merge"), dst).groupBy(src)
             .agg(F.count(F.lit(1)).alias("_deg"), F.sum(1 / F.col("_dst_deg")).alias("_in")).checkpoint())
    n_dst = dst_deg.count()
    n_src, n_edges = start.agg(F.count(F.lit(1)), F.sum("_deg")).first()
    if not n_src:
        return start.select(src, F.lit(0.0).alias("score"))
    teleport = (1.0 - damping) / (n_src + n_dst)
    src_total = teleport * (n_src + damping * n_dst) / (1.0 - damping ** 2)
    deg, score, rest, way, product = (F.col(c) for c in ("_deg", "score", "_rest", "_way", "_product"))
    state = start.withColumn("score", deg * (src_total / n_edges)).withColumn(
        "_rest", teleport * (1 + damping * F.col("_in")) - (1 - damping ** 2) * score)
    state = state.select(src, "_deg", "score", "_rest", rest.alias("_way"))

    for rounds in range(1, max_rounds + 1):
        shares = by_src.join(state.select(src, (way / deg).alias("_share")).hint("merge"), src).groupBy(dst).agg(F.sum("_share").alias("_sum"))
        means = shares.join(dst_deg.hint("merge"), dst).select(dst, (F.col("_sum") / F.col("_dst_deg")).alias("_mean"))
        back = by_dst.join(means.hint("merge"), dst).groupBy(src).agg(F.sum("_mean").alias("_back"))
        seen = Observation()
        state = (state.join(back.hint("merge"), src).select(src, "_deg", "score", "_rest", "_way", (way - damping ** 2 * F.col("_back")).alias("_product"))
                 .observe(seen, F.sum(rest * rest / deg).alias("rest"), F.sum(way * product / deg).alias("way"),
                          F.sum(rest * product / deg).alias("both"), F.sum(product * product / deg).alias("product"),
                          F.max(F.abs(way) / F.greatest(score, F.lit(teleport))).alias("change"))
                 .checkpoint())
        sums = seen.get
        if not sums["way"]:
            break
        length = sums["rest"] / sums["way"]
        left = max(sums["rest"] - 2 * length * sums["both"] + length ** 2 * sums["product"], 0.0)
        new_rest = rest - length * product
        state = state.select(src, "_deg", (score + length * way).alias("score"), new_rest.alias("_rest"),
                             (new_rest + left / sums["rest"] * way).alias("_way"))
        if length * sums["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
    log.info("PageRank converged after %d rounds", rounds)
    return state.select(src, "score")
