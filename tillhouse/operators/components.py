"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor on average, so even a long chain takes O(log n) iterations, and
the total cost is a small multiple of the first iteration's. Adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, lookup_all, measured
from tillhouse.session import materialize_to_parquet

# A hub takes the smallest hash among its neighbours. Reusing the hash seed merges them all in the next iteration.
STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``one``, ``other``) with its ``component``, identified by a member node.

    Nodes may be of any orderable type. Nodes that have only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    merges: list[Lookup] = []
    while not edges.isEmpty():
        merges += measured(
            [
                Lookup(
                    _find_merge_targets(edges, seed=len(merges) // STEPS_PER_HASH),
                    ["node"],
                )
            ]
        )
        lookups = [
            merges[-1].renamed(endpoint, f"new_{endpoint}")
            for endpoint in ("one", "other")
        ]
        edges = _normalize_edges(
            lookup_all(edges, lookups).selectExpr(
                "new_one AS one", "new_other AS other"
            )
        )
    if not merges:
        return edges.toDF("node", "component")

    labels = merges.pop()
    for merge in reversed(merges):
        joined = lookup_all(
            merge.members, [labels.renamed("component", "final")], "left"
        )
        resolved = materialize_to_parquet(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
        labels = merge._replace(members=resolved)
    return labels.members


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put endpoints in canonical order and deduplicate the edges."""
    endpoints = (
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
    )
    return materialize_to_parquet(
        edges.filter("one != other").select(*endpoints).distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("target"),
        )

    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least(sort_key("one"), sort_key("other")).alias("offer"),
    )
    return materialize_to_parquet(
        candidates.groupBy("node").agg(F.min("offer")["target"].alias("component"))
    )
