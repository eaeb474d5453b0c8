"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id that has a link with the smallest id it can reach.

    ``links`` has two columns of ids, in either order; repeated links, loops and nulls are
    harmless. Returns ``id`` and ``component``. An empty table gives an empty result.

    Each pass hangs the larger neighbours of every id under its smallest neighbour, then does
    the same with the smaller ones, which ends in one star for each component after a
    number of passes that grows with the logarithm of its size. No pass gathers the
    neighbours of an id in one place, and each is cut off from its history by a checkpoint.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = _ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both, both.where("v > u"))
        small = _hang(large, large)
        edges = small.checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Links from the larger to the smaller id, each once."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each ``v`` of ``moved``, and each ``u``, to the smallest of ``u`` and its neighbours."""
    least = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _ordered(moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.select("u", F.col("m").alias("v"))
    ))


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
