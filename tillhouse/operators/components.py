"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. The
    edges between the resulting groups form the next, smaller graph. The graph shrinks by a constant
    factor regardless of topology, so a chain of n nodes takes about log n iterations, and converged
    components drop out. High-degree nodes pass only through partial aggregation and ``lookup``,
    which avoids skew. Each label is an arbitrary but deterministic node of its component.
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(edges)
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = lookup(mapping, labels.toDF("leader", "later"), "leader")
        labels = joined.select("node", coalesce("later", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = lookup(edges, leaders.toDF("a", "leader_a"), "a", "inner")
    edges = lookup(edges, leaders.toDF("b", "leader_b"), "b", "inner")
    endpoints = col("leader_a"), col("leader_b")
    cross_edges = edges.filter(endpoints[0] != endpoints[1])
    return cross_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
