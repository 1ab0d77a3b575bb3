"""Connected components of the bipartite user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelrank.functions.ratings import RATING_KEY_COLUMNS
from reelrank.operators.graphs import connected_roots
from reelrank.operators.joins import join_materialized
from reelrank.sources.scratch import materialize


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Label each user and movie with its ``component`` (minimum movie id) and the component size.

    Each user is first contracted into their *anchor*, the smallest movie id they rated. This leaves
    a movie-only graph, so the iterations never rescan the ratings.
    """
    pairs = ratings.select(RATING_KEY_COLUMNS)
    anchor = F.min("movie_id").alias("anchor")
    anchors = materialize(pairs.groupBy("user_id").agg(anchor), "anchors")
    edges = materialize(
        pairs.join(anchors, "user_id")
        .selectExpr("movie_id AS high", "anchor AS low")
        .distinct(),
        "movie-graph",
    )
    roots = connected_roots(edges).withColumnRenamed("node", "anchor")
    users = anchors.selectExpr("'user' AS side", "user_id AS id", "anchor")
    movies = edges.selectExpr(
        "'movie' AS side", "high AS id", "high AS anchor"
    ).distinct()
    members = (
        users.union(movies)
        .join(roots, "anchor", "left")
        .selectExpr("side", "id", "coalesce(root, anchor) AS component")
    )
    sizes = members.groupBy("component").agg(
        expr("count_if(side = 'user') AS component_users"),
        expr("count_if(side = 'movie') AS component_movies"),
    )
    return join_materialized(members, sizes, "component").select(
        "side", "id", *sizes.columns
    )
