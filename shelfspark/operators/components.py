"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfspark.operators.joins import lookup_join
from shelfspark.storage import Scratch, checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` label, given undirected edges ``a, b``.

    The label is one of the component's nodes. Each iteration merges every node into the member of
    its neighborhood with the lowest hash, until no edges remain. This removes a constant fraction
    of the nodes, so even a long chain converges in O(log n) iterations. High-degree nodes are
    pre-aggregated before each shuffle, and each iteration is materialized so that losing an
    executor costs at most one iteration.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        edges = scratch.keep(edges.select("a", "b"), "edges")
        mappings = []
        for step in count():
            mappings.append(
                scratch.keep(_find_min_neighbors(edges, step), f"merges-{step}")
            )
            edges = scratch.keep(_contract_edges(edges, mappings[-1]), f"edges-{step}")
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = lookup_join(
                mapping, labels.toDF("component", "root"), "component"
            ).select("node", coalesce("root", "component").alias("component"))
        return checkpoint_rows(labels)


def _find_min_neighbors(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(step), endpoint).alias("hash"), col(endpoint).alias("id")
        )

    min_endpoint = least(sort_key("a"), sort_key("b"))
    candidates = edges.withColumn("offer", min_endpoint).withColumn(
        "node", explode(array("a", "b"))
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    cross_edges = edges.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
