"""Connected components of a graph whose nodes and links stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.storage import stored


def _between(links: DataFrame) -> DataFrame:
    """Each link between different nodes once, in one direction."""
    return stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def rank(node: str, round: int = 0) -> Column:
    """The order in which nodes take in their neighbours; groups whose links all lead to their lowest merge in one round."""
    return F.xxhash64(node, F.lit(round + 1))


def _merged(links: DataFrame, round: int) -> DataFrame:
    """Rows (node, into): each node and the lowest in rank among its neighbours and itself."""
    neighbours = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = neighbours.groupBy("a").agg(F.min(F.struct(rank("b", round).alias("rank"), F.col("b").alias("node"))).alias("near"))
    own = F.struct(rank("a", round).alias("rank"), F.col("a").alias("node"))
    return stored(lowest.select(F.col("a").alias("node"), F.least(own, "near")["node"].alias("into")))


def connected_components(links: DataFrame) -> DataFrame:
    """One row per node of ``links`` (a, b): node and component, the smallest node it is connected with.

    Every round merges each node into a neighbour or keeps it, and goes on with the links
    between different nodes that are left, so dense groups shrink at once.  Neighbours
    are ranked by a hash that changes with the round: whatever a component's shape, a
    fixed share of its nodes is expected to go, and all rounds together read a small
    multiple of the links.
    """
    left, rounds = _between(links), []
    while not left.isEmpty():
        rounds.append(_merged(left, len(rounds)))
        first, second = (rounds[-1].select(F.col("node").alias(end), F.col("into").alias(f"{end}_into")) for end in ("a", "b"))
        left = _between(left.join(first, "a").join(second, "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b")))
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # The last rounds have the fewest nodes, so the way back starts there.
    last = rounds.pop()
    while rounds:
        onward = last.select(F.col("node").alias("into"), F.col("into").alias("last"))
        last = rounds.pop().join(onward, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    last = stored(last)
    smallest = last.groupBy("into").agg(F.min("node").alias("component"))
    return last.join(smallest, "into").select("node", "component")
