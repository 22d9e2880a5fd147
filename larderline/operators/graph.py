"""Graph traversal to arbitrary depth in O(log depth) iterations.

Each iteration is materialized, and released as soon as no later iteration depends on it.
"""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from larderline.operators.joins import join_lookup
from larderline.storage.scratch import Snapshot, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edges ``(a, b)``.

    A component is labelled with one of its nodes. Each iteration contracts every node into its
    lowest-hash neighbour, which roughly halves even a long chain, until no edges remain.
    Neighbours are only ever aggregated, so nodes may have any degree.
    """
    remaining = _deduplicate_edges(edges)
    labels = remaining.rows.selectExpr("a AS node", "b AS component")
    label_dependencies = []
    for iteration in itertools.count():
        if remaining.count == 0:
            return labels
        mapping = snapshot(_min_hash_neighbours(remaining.rows, iteration))
        previous_edges = remaining
        remaining = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(remaining.rows, "a", mapping), "b", mapping)
        )
        previous_edges.release()
        labels = (
            _relabel_nodes(labels, "component", mapping) if iteration else mapping.rows
        )
        label_dependencies.append(mapping)
        if iteration and not mapping.fits_broadcast:
            label_dependencies = [_snapshot_and_release(labels, *label_dependencies)]
            labels = label_dependencies[0].rows


def sum_subtrees(
    values: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``values`` by ``keys`` over each ``node`` and its descendants, counting each node once.

    ``parents`` has one row per ``node``. A null or unlisted ``parent`` ends a path, and all nodes
    in a cycle are descendants of each other. Each iteration propagates subtotals twice as far as
    the previous one, so no iteration holds more rows than the result.
    """
    links = snapshot(parents.where("parent != node"))
    cycles = snapshot(connected_components(_find_cycle_edges(links)))
    forest = join_lookup(links.rows, cycles, ["node"]).selectExpr(
        "node", "coalesce(component, parent) AS parent"
    )
    sum_exprs = [F.sum(name).alias(name) for name in values.drop("node", *keys).columns]
    totals = snapshot(values)
    for jumps in _iter_pointer_jumps(forest.where("parent != node")):
        propagated = join_lookup(totals.rows, jumps, ["node"], "inner").drop("node")
        combined = totals.rows.unionByName(
            propagated.withColumnRenamed("parent", "node")
        )
        totals = _snapshot_and_release(
            combined.groupBy("node", *keys).agg(*sum_exprs), totals
        )
    links.release()
    # Each cycle's representative node holds the totals for the whole cycle.
    component_totals = totals.rows.withColumnRenamed("node", "component")
    cycle_totals = component_totals.join(cycles.for_join(), "component").drop(
        "component"
    )
    return join_lookup(totals.rows, cycles, ["node"], "left_anti").unionByName(
        cycle_totals
    )


def _iter_pointer_jumps(links: DataFrame) -> Iterator[Snapshot]:
    """Yield each node's ancestor 1, 2, 4, ... levels up as ``parent``, until none remain."""
    jumps = snapshot(links)
    try:
        while jumps.count:
            yield jumps
            next_hops = jumps.select("node AS parent", "parent AS next")
            joined = join_lookup(jumps.rows, next_hops, ["parent"], "inner")
            jumps = _snapshot_and_release(
                joined.selectExpr("node", "next AS parent"), jumps
            )
    finally:
        jumps.release()


def _find_cycle_edges(links: Snapshot) -> DataFrame:
    """Return the edges within cycles. The set of pointer-jump targets converges to cycle nodes."""
    edges = links.rows.selectExpr("node AS a", "parent AS b")
    previous_count = None
    for jumps in _iter_pointer_jumps(links.rows):
        targets = jumps.rows.selectExpr("parent AS a").distinct()
        if (count := targets.count()) == previous_count:
            return join_lookup(edges, snapshot(targets), ["a"], "left_semi")
        previous_count = count
    return edges.limit(0)


def _snapshot_and_release(rows: DataFrame, *dependencies: Snapshot) -> Snapshot:
    """Snapshot ``rows``, then release the snapshots that were only needed to compute them."""
    result = snapshot(rows)
    for dependency in dependencies:
        dependency.release()
    return result


def _deduplicate_edges(edges: DataFrame) -> Snapshot:
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return snapshot(normalized.distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hashed_a, hashed_b = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_a}, {hashed_b}) AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).node AS component"))


def _relabel_nodes(rows: DataFrame, column: str, mapping: Snapshot) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, if it has one."""
    joined = join_lookup(
        rows, mapping.select(f"node AS {column}", "component AS _into"), [column]
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*rows.columns)
