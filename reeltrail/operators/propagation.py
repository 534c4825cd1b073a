"""Iterative algorithms on the bipartite user-movie graph: PageRank and rating biases.

The edges, one per user and movie, are partitioned by user and cached once. Each iteration joins
the movie values to the edges, aggregates per user within partitions, and shuffles only partial
sums per movie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from reeltrail.functions.columns import filled, alias_columns, sum_columns
from reeltrail.functions.signals import MAX_RATING, MIN_RATING, valid_rating
from reeltrail.joins import fits_broadcast, lookup_join
from reeltrail.operators.scoring import PAIR_KEYS
from reeltrail.storage import IterationCheckpointer, cached, materialize


def movie_graph_rank(
    fans: DataFrame, num_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank in the undirected fan graph, with ``points`` as edge weights.

    All nodes start with the same rank and update synchronously. A movie's rank depends only on the
    previous user ranks, so one iteration from movies to users and back equals two such updates.
    """
    weight = col("points")

    def build_node_aggregates(rank: Column, contribution_col: str) -> list[Column]:
        """Build a node's degree, rank and contribution to neighbours per unit of edge weight."""
        return alias_columns(
            {"fans": count("*"), "value": rank, contribution_col: rank / F.sum(weight)}
        )

    def compute_rank(contribution_col: str) -> Column:
        return 1 - damping + damping * F.sum(weight * col(contribution_col))

    with _cached_graph(fans) as graph:
        # Ranks scale linearly with the initial value, so start at 1 and normalize afterwards.
        movies = graph.to_movies(None, build_node_aggregates(lit(1.0), "from_movie"))
        for _ in range(num_iterations):
            users = graph.to_users(
                movies, build_node_aggregates(compute_rank("from_movie"), "from_user")
            )
            movies = graph.to_movies(
                users, build_node_aggregates(compute_rank("from_user"), "from_movie")
            )
        num_nodes = graph.edges.select("user_id").distinct().count() + movies.count()
    return movies.select(
        "movie_id", "fans", (col("value") / max(num_nodes, 1)).alias("graph_rank")
    )


def aggregate_pair_ratings(events: DataFrame) -> DataFrame:
    """Return the count (``ratings``) and sum (``stars``) of valid ratings per user and movie."""
    rating_events = events.withColumn("rating", valid_rating()).filter(
        filled(*PAIR_KEYS, "rating")
    )
    return rating_events.groupBy(*PAIR_KEYS).agg(
        count("*").alias("ratings"), F.sum("rating").alias("stars")
    )


def adjusted_movie_ratings(
    events: DataFrame, num_iterations: int = 10, prior_weight: float = 10.0
) -> DataFrame:
    """Return each movie's mean rating and its rating adjusted for user bias and small samples."""
    with _cached_graph(aggregate_pair_ratings(events)) as graph:
        global_mean, movie_biases, _ = _fit_biases(graph, num_iterations, prior_weight)
    return movie_biases.select(
        "movie_id",
        col("movie_ratings").alias("ratings"),
        "mean_rating",
        (global_mean + col("movie_bias")).alias("adjusted_rating"),
    )


def predict_ratings(
    events: DataFrame,
    target_pairs: DataFrame,
    num_iterations: int = 2,
    prior_weight: float = 5.0,
) -> DataFrame:
    """Add a ``predicted_rating`` to each row of ``target_pairs``, fitted on ratings in ``events``.

    The prediction is the global mean plus the movie and user biases, following Koren,
    "Factorization meets the neighborhood" (2008). Unseen users and movies have zero bias.
    """
    with _cached_graph(aggregate_pair_ratings(events)) as graph:
        global_mean, movie_biases, user_biases = _fit_biases(
            graph, num_iterations, prior_weight
        )
        user_biases = materialize(user_biases)
    with_biases = lookup_join(
        target_pairs.join(user_biases, "user_id", "left"),
        movie_biases.select("movie_id", "movie_bias"),
        ["movie_id"],
        "left",
        graph.small,
    )
    prediction = global_mean + col("movie_bias") + col("user_bias")
    clamped = least(greatest(prediction, lit(MIN_RATING)), lit(MAX_RATING))
    return with_biases.fillna(0.0, ["movie_bias", "user_bias"]).select(
        *target_pairs.columns, clamped.alias("predicted_rating")
    )


class _RatingGraph:
    """Cached user-movie edges with the two aggregation steps that make up an iteration."""

    def __init__(self, edges: DataFrame) -> None:
        self.edges = edges
        self.passes = IterationCheckpointer()
        # The movie table has the same rows in every iteration, so check its broadcast size once.
        self.small: bool | None = None

    def to_users(self, movies: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Join the edges with the movie values and aggregate by user."""
        if self.small is None:
            self.small = fits_broadcast(movies)
        joined = lookup_join(self.edges, movies, ["movie_id"], small=self.small)
        return joined.groupBy("user_id").agg(*aggregates)

    def to_movies(
        self, users: DataFrame | None, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Join the edges with the user values, aggregate by movie and checkpoint the result.

        Checkpointing truncates the lineage, so every iteration runs the same short plan and a lost
        executor costs at most one iteration. Each call replaces the previous checkpoint.
        """
        joined = self.edges
        if users is not None:
            # Both sides are already partitioned by user, so this join needs no shuffle.
            joined = joined.join(users.hint("shuffle_hash"), "user_id")
        return self.passes.write(joined.groupBy("movie_id").agg(*aggregates))


@contextmanager
def _cached_graph(edges: DataFrame) -> Iterator[_RatingGraph]:
    with cached(edges.repartition("user_id")) as partitioned:
        yield _RatingGraph(partitioned)


def _fit_biases(
    graph: _RatingGraph, num_iterations: int, prior_weight: float
) -> tuple[float, DataFrame, DataFrame]:
    """Return the global mean rating and the movie and user biases, fitted by alternating updates.

    ``prior_weight`` regularizes each bias by acting as that many additional zero-bias ratings.
    """
    rating_sum, rating_count = graph.edges.agg(
        *sum_columns(["stars", "ratings"])
    ).first()
    global_mean = (
        rating_sum / rating_count if rating_count else (MIN_RATING + MAX_RATING) / 2
    )

    def estimate_bias(other_bias: Column) -> Column:
        residual = col("stars") - col("ratings") * (global_mean + other_bias)
        return F.sum(residual) / (F.sum("ratings") + prior_weight)

    rating_stats = [
        F.sum("ratings").alias("movie_ratings"),
        (F.sum("stars") / F.sum("ratings")).alias("mean_rating"),
    ]
    movie_aggregates = [
        *rating_stats,
        estimate_bias(col("user_bias")).alias("movie_bias"),
    ]
    user_aggregates = [estimate_bias(col("movie_bias")).alias("user_bias")]
    movie_biases = graph.to_movies(
        None, [*rating_stats, estimate_bias(lit(0.0)).alias("movie_bias")]
    )
    for _ in range(num_iterations - 1):
        movie_biases = graph.to_movies(
            graph.to_users(movie_biases, user_aggregates), movie_aggregates
        )
    return global_mean, movie_biases, graph.to_users(movie_biases, user_aggregates)
