"""Graph algorithms whose iteration count grows logarithmically with the longest path.

Each iteration is written to a scratch table to truncate lineage and keep size estimates accurate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from siltless.operators.joins import Lookup, lookup_join, estimate_size_bytes
from siltless.runtime.scratch import checkpoint, scratch_tables


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each unique ``node``; return ``node``, ``root`` and ``depth``.

    A node with a null or unknown parent is a root. Nodes on or leading into a cycle get a null
    root and depth. Uses pointer jumping and stops once an iteration resolves no new nodes, since
    the remaining ones can never reach a root.
    """
    parent_lookup = Lookup.of(
        nodes.select("node", lit(1)).toDF("parent", "step"), ["parent"]
    )
    paths = lookup_join(nodes, parent_lookup).select(
        "node",
        nvl2("step", "parent", "node").alias("ancestor"),
        zeroifnull("step").cast("bigint").alias("depth"),
        isnull("step").alias("at_root"),
    )
    at_root = col("at_root")
    with scratch_tables(nodes.sparkSession) as materialize:
        paths = materialize(paths)
        prev_unresolved, num_unresolved = None, paths.where(~at_root).count()
        while num_unresolved not in (0, prev_unresolved):
            paths = materialize(_jump_pointers(paths))
            prev_unresolved, num_unresolved = (
                num_unresolved,
                paths.where(~at_root).count(),
            )
        result_cols = [when(at_root, col(name)) for name in ("ancestor", "depth")]
        return checkpoint(
            paths.select("node", *result_cols).toDF("node", "root", "depth")
        )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with its ancestor's path."""
    ancestor_paths = paths.toDF("via", "next_ancestor", "next_depth", "next_at_root")
    keyed_paths = paths.withColumn("via", when(~col("at_root"), col("ancestor")))
    return lookup_join(
        keyed_paths,
        Lookup(ancestor_paths, ["via"], estimate_size_bytes(paths)),
        sparse=True,
    ).select(
        "node",
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (col("depth") + zeroifnull("next_depth")).alias("depth"),
        coalesce("next_at_root", "at_root").alias("at_root"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to the minimum node of its ``component``.

    The minimum node itself is omitted. Implements the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step grows
    the edge list, so its size is an upper bound for the lookups derived from it in each iteration.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        current_edges = materialize(_canonicalize_edges(edges))
        while not _is_star_forest(current_edges):
            size_bytes = estimate_size_bytes(current_edges)
            current_edges = materialize(
                _small_star(_large_star(current_edges, size_bytes), size_bytes)
            )
        return checkpoint(current_edges.toDF("node", "component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    endpoints = [greatest("a", "b").alias("a"), least("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint: str, size_bytes: int) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of each edge's ``endpoint``."""
    min_neighbours = edges.groupBy("a").agg(F.min("b")).toDF(endpoint, "least")
    return lookup_join(edges, Lookup(min_neighbours, [endpoint], size_bytes))


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "b", size_bytes).select(
        "a", coalesce("least", "b").alias("b")
    )


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    source = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    new_edges = _with_min_neighbour(edges, "a", size_bytes).select(source, "least")
    return new_edges.toDF("a", "b").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, is_greater)")
    violation_flags = endpoints.groupBy("node").agg(
        (F.max("is_greater") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()
