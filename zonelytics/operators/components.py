"""Connected components of an undirected graph using randomised contraction (Bogeholz et al., 2020).

Each iteration relabels every node with the minimum-hash node among itself and its neighbours, using a
different hash each time. This shrinks even a long chain by a constant factor per iteration. Neighbours of
high-degree nodes are partially aggregated before the shuffle, so no single task receives them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.operators.joins import SizedDataFrame, measure, relabel
from zonelytics.sources.scratch import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`src`, `dst`) with `group`, the smallest node id in its component.

    To include an isolated node, give it a self-loop.
    """
    *earlier_labels, membership = _contract_graph(measure(_to_undirected(edges)))
    # Compose labels in reverse so each join is only as large as that iteration's graph. Row counts are preserved.
    for labels in reversed(earlier_labels):
        membership = replace(labels, frame=relabel(labels.frame, "group", membership))
    components = materialize(membership.frame) if earlier_labels else membership.frame
    return relabel(
        components,
        "group",
        measure(components.groupBy("group").agg(F.min("node").alias("smallest"))),
    )


def _contract_graph(edges: SizedDataFrame) -> Iterator[SizedDataFrame]:
    """Contract the graph until no edges remain, yielding each iteration's mapping from `node` to `group`."""
    for iteration in count():
        labels = measure(
            _resize_partitions(
                _min_hash_neighbours(_resize_partitions(edges.frame, edges), iteration),
                edges,
            )
        )
        yield labels
        contracted = relabel(
            relabel(_resize_partitions(edges.frame, edges), "src", labels),
            "dst",
            labels,
        )
        edges = measure(
            _resize_partitions(_to_undirected(contracted.filter("src != dst")), edges)
        )
        if not edges.rows:
            return


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _resize_partitions(df: DataFrame, edges: SizedDataFrame) -> DataFrame:
    """Coalesce `df` so that its partition count shrinks with the edge count."""
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            edges.rows // EDGES_PER_TASK,
        )
    )


def _min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, choice)"
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", F.xxhash64("choice", F.lit(iteration))).alias("group")
    )
