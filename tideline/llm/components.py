"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.workspace import Workspace
from tideline.operators.groups import with_group_totals


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "root"), ("root", "node")]
    return edges.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.col(a).alias("hub"), F.col(b).alias("other"))
                    for a, b in directions
                )
            )
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.min("other").alias("least"), F.count("*").alias("neighbours"))
    )
    return node_stats.filter("least < hub AND neighbours > 1").count() == 0


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour (large-star), then its smaller ones (small-star)."""
    adjacency = with_group_totals(
        _symmetrize_edges(edges), ["hub"], F.min("other").alias("least")
    )
    large_star = adjacency.filter("other > hub").select(
        F.col("other").alias("node"), F.least("hub", "least").alias("root")
    )
    with_min_root = with_group_totals(
        large_star.distinct(), ["node"], F.min("root").alias("least")
    )
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of nodes. Large-star and small-star steps alternate (Kiveris et al., 2014),
    so a path converges in a number of iterations logarithmic in its length, and no task has to
    hold all the neighbours of a high-degree node.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    stars = workspace.keep(oriented.filter("node > root").distinct(), "links")
    while not _is_star_forest(stars):
        stars, previous = workspace.keep(_contract_stars(stars), "links"), stars
        workspace.release(previous)
    return stars
