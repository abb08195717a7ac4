"""Graph algorithms over edge lists with the columns ``src`` and ``dst``.

Components, spanning forests and bridges take a number of iterations logarithmic in the size of the
graph, regardless of its diameter. Node ids may be numbers or strings. Every iteration is staged, so
losing an executor only recomputes its share of the current one.

Functions that run in tasks are nested, so they are serialized with the task and executors do not
need this package installed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import broadcast_if_small, lookup, spread, union_all
from milepost.operators.ordering import ChunkedWindow
from milepost.settings import EDGES_PER_BLOCK
from milepost.sources.scratch import counted, measured, pin, release_staged, stage

# The two 64-bit halves of an edge's fingerprint.
_MARKS = ["mark_1", "mark_2"]

# Number of pointers followed per iteration, in addition to the first.
_HOPS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = edges.drop("src", "dst").columns
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, ignoring self-loops.

    Nodes get random priorities, and each merges into the best-ranked node it is connected to within
    any block. Each iteration contracts the graph by a constant factor, until no edges remain. Edges
    are partitioned by a hash of the whole edge, so high-degree nodes do not cause skew.
    """
    mappings = []
    edges, edge_count = counted(_deduplicate_edges(edges), keep=stage)
    while edge_count:
        blocks = _block_count(edges, edge_count)
        mapping = stage(_merge_within_blocks(edges, blocks, draw=len(mappings)))
        mappings.append(mapping)
        if blocks == 1:
            break
        contracted = (
            edges.join(mapping.toDF("src", "new_src"), "src")
            .join(mapping.toDF("dst", "new_dst"), "dst")
            .selectExpr("new_src AS src", "new_dst AS dst")
        )
        previous_edges = edges
        edges, edge_count = counted(_deduplicate_edges(contracted), keep=stage)
        release_staged(previous_edges)

    if not mappings:
        return edges.toDF("node", "component")
    release_staged(edges)
    components = mappings.pop()
    for mapping in reversed(mappings):
        parent_components = components
        joined = lookup(
            mapping, parent_components.toDF("component", "final"), ["component"]
        )
        components = stage(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
        release_staged(parent_components, mapping)
    return components


def spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges of one spanning tree per component, and the root ``node`` of each tree.

    Uses Boruvka's algorithm with random weights. Every node points along its lightest edge, and a
    group forms around each pair that point at each other. Nearly all nodes reach that pair in a few
    hops and merge via their lightest edge; the rest are deferred to the next iteration.
    """
    initial_edges, edge_count = counted(
        _deduplicate_edges(edges).selectExpr(
            "*", "struct(xxhash64(src, dst) AS weight, src, dst) AS edge"
        ),
        keep=stage,
    )
    edges = initial_edges
    merges = [initial_edges.selectExpr("src AS node", "edge").limit(0)]
    while edge_count:
        merges.append(_merge_along_lightest_edges(edges))
        leaders = merges[-1].select("node", "leader")
        previous_edges = edges
        edges, edge_count = counted(
            edges.join(leaders.toDF("src", "one"), "src", "left")
            .join(leaders.toDF("dst", "other"), "dst", "left")
            .selectExpr(
                "coalesce(one, src) AS one", "coalesce(other, dst) AS other", "edge"
            )
            .where("one != other")
            .groupBy(
                F.least("one", "other").alias("src"),
                F.greatest("one", "other").alias("dst"),
            )
            .agg(F.min("edge").alias("edge")),
            keep=stage,
        )
        if previous_edges is not initial_edges:
            release_staged(previous_edges)
    tree = stage(union_all(merges).select("node", "edge.src", "edge.dst"))
    release_staged(initial_edges, edges, *merges)
    nodes = symmetrize_edges(tree.drop("node")).selectExpr("src AS node").distinct()
    return tree.drop("node"), nodes.join(tree, "node", "left_anti")


def find_bridges(edges: DataFrame) -> DataFrame:
    """Find edges whose removal splits their component, with the ``smaller_side`` node count.

    A bridge is in every spanning tree, and is the only edge that leaves the subtree below it.
    Each edge gets a 128-bit fingerprint. XORing those of all edges incident to a subtree's nodes
    cancels the internal edges, so for a bridge only its own remains. The false-positive probability
    is 2**-128 per edge. An Euler tour visits each tree edge twice with the subtree in between, so
    the subtree's totals are the difference of two running totals along the tour.
    """
    xor_exprs = [
        F.bit_xor(hash_col).alias(name)
        for name, hash_col in _edge_fingerprint("src", "dst").items()
    ]
    nodes = symmetrize_edges(_deduplicate_edges(edges)).groupBy("dst").agg(*xor_exprs)
    tour_totals = _accumulate_path_totals(
        _build_euler_tour(*spanning_forest(edges), nodes)
    )
    component_sizes = tour_totals.groupBy("last").agg(F.max("size").alias("whole"))
    bridges = (
        tour_totals.groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(
            F.max("last").alias("last"),
            F.expr("max(size) - min(size) AS side"),
            *(F.bit_xor(name).alias(name) for name in _MARKS),
        )
        .where(F.array(*_MARKS) == F.array(*_edge_fingerprint("src", "dst").values()))
    )
    return lookup(bridges, component_sizes, ["last"], "inner").selectExpr(
        "src", "dst", "least(side, whole - side) AS smaller_side"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank of every ``node`` over directed edges with a ``weight``; ranks sum to 1.

    Rank lost to damping and dangling nodes is redistributed equally across all nodes.
    """
    edges = stage(edges)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup(edges, out_weights, ["src"], "inner").selectExpr(
        "src AS node", "dst", f"{damping}D * weight / total AS share"
    )
    # A zero-weight self-loop keeps each node in the result without another join.
    transitions = pin(
        transitions.union(nodes.selectExpr("node", "node AS dst", "0D AS share"))
    )

    node_count = max(nodes.count(), 1)
    ranks = nodes.select("node", F.lit(1 / node_count).alias("rank"))
    for _ in range(iterations):
        contributions, propagated_rank = measured(
            transitions.join(broadcast_if_small(ranks, node_count), "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.expr("sum(share * rank) AS rank")),
            F.expr("coalesce(sum(rank), 0)"),
        )
        ranks = contributions.withColumn(
            "rank", F.col("rank") + (1 - propagated_rank) / node_count
        )
    return ranks


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return normalized.where("src != dst").distinct()


def _block_count(edges: DataFrame, edge_count: int) -> int:
    return max(1, math.ceil(edge_count / EDGES_PER_BLOCK.get(edges.sparkSession)))


def _node_type(edges: DataFrame) -> str:
    return edges.schema["src"].dataType.simpleString()


def _merge_within_blocks(edges: DataFrame, blocks: int, draw: int) -> DataFrame:
    def union_find(block: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat([block.src, block.dst], ignore_index=True)
        priorities = np.concatenate([block.src_priority, block.dst_priority])
        nodes = pd.DataFrame(
            {"node": endpoints, "priority": priorities}
        ).drop_duplicates()
        nodes = nodes.sort_values(["priority", "node"], ignore_index=True)
        src_idx, dst_idx = pd.Index(nodes.node).get_indexer(endpoints).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src_idx] != root[dst_idx]).any():
            root_pair = root[src_idx], root[dst_idx]
            np.minimum.at(root, np.maximum(*root_pair), np.minimum(*root_pair))
            while (root != root[root]).any():
                root = root[root]
        return nodes.assign(
            component=nodes.node.values[root], priority=nodes.priority.values[root]
        )

    bucketed_edges = edges.selectExpr(
        "*",
        f"xxhash64({draw}, src) AS src_priority",
        f"xxhash64({draw}, dst) AS dst_priority",
        f"pmod(xxhash64(src, dst), {blocks}) AS block",
    )
    node_type = _node_type(edges)
    return (
        spread(bucketed_edges, "block")
        .groupBy("block")
        .applyInPandas(
            union_find, f"node {node_type}, component {node_type}, priority bigint"
        )
        .groupBy("node")
        .agg(F.min_by("component", "priority").alias("component"))
    )


def _merge_along_lightest_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node`` merged in this iteration, its ``leader``, and the ``edge`` used."""
    lightest_edges = stage(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(F.struct("edge", F.col("dst").alias("hop_0"))).alias("way"))
        .select("node", "way.*")
    )
    paths = lightest_edges
    for hop in range(_HOPS):
        next_hops = lightest_edges.select("node", "hop_0").toDF(
            f"hop_{hop}", f"hop_{hop + 1}"
        )
        paths = paths.join(next_hops, f"hop_{hop}")
    merged = stage(
        paths.where(f"hop_{_HOPS} = hop_{_HOPS - 2}")
        .selectExpr("node", f"least(hop_{_HOPS - 1}, hop_{_HOPS}) AS leader", "edge")
        .where("node != leader")
    )
    release_staged(lightest_edges)
    return merged


def _edge_fingerprint(src_col: str, dst_col: str) -> dict[str, Column]:
    endpoints = F.least(src_col, dst_col), F.greatest(src_col, dst_col)
    return {name: F.xxhash64(F.lit(name), *endpoints) for name in _MARKS}


def _build_euler_tour(tree: DataFrame, roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each tree edge in both directions, with the ``next`` arc in its tree's Euler tour.

    The tour leaves a node for the neighbour after the one it came from, and ends at the root.
    The arc from a node's last neighbour holds that node's values: ``size`` 1 and its fingerprint.
    """
    arcs = symmetrize_edges(tree)
    arcs = ChunkedWindow(arcs, ["dst"], ["src"]).following(arcs, onward="src")
    first_neighbours = (
        symmetrize_edges(tree)
        .groupBy("dst")
        .agg(F.min("src").alias("onward"))
        .join(roots.toDF("dst"), "dst", "left_anti")
    )
    last_arcs = arcs.where("onward IS NULL").drop("onward").join(nodes, "dst")
    last_arcs = last_arcs.join(first_neighbours, "dst", "left").selectExpr(
        "*", "1L AS size"
    )
    return union_all([arcs.where("onward IS NOT NULL"), last_arcs]).selectExpr(
        "src",
        "dst",
        "if(onward IS NULL, NULL, struct(dst AS src, onward AS dst)) AS next",
        "dst AS last",
        *(f"coalesce({name}, 0) AS {name}" for name in ["size", *_MARKS]),
    )


def _accumulate_path_totals(tour: DataFrame) -> DataFrame:
    """Accumulate ``size`` and fingerprints from each arc to the ``last`` node by pointer jumping."""
    tour, pending_count = measured(tour, F.count("next"), keep=stage)
    while pending_count:
        successors = tour.selectExpr(
            "struct(src, dst) AS reached", "struct(*) AS ahead"
        )
        updated_tour = previous_tour = tour
        for _ in range(_HOPS):
            # Completed arcs join to themselves to avoid skew from null join keys.
            successor = F.when(F.col("next").isNotNull(), F.col("ahead"))
            updated_tour = (
                updated_tour.withColumn(
                    "reached", F.expr("coalesce(next, struct(src, dst))")
                )
                .join(successors, "reached")
                .withColumn("ahead", successor)
                .selectExpr(
                    "src",
                    "dst",
                    "ahead.next",
                    "coalesce(ahead.last, last) AS last",
                    "size + coalesce(ahead.size, 0) AS size",
                    *(
                        f"{name} ^ coalesce(ahead.{name}, 0) AS {name}"
                        for name in _MARKS
                    ),
                )
            )
        tour, pending_count = measured(updated_tour, F.count("next"), keep=stage)
        release_staged(previous_tour)
    return tour
