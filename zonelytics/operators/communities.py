"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Each sweep uses joins to find the neighbouring community with the highest modularity gain for every node. Only
a hash-selected subset of nodes then moves, since simultaneous moves by neighbours can cancel each other's gain.
Once the remaining gain is small, each community is contracted into a single node and the process repeats.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.operators.graphs import distinct_nodes
from zonelytics.operators.joins import SizedDataFrame, join_lookup, measure, relabel
from zonelytics.sources.scratch import materialize, checkpoint_with_metrics

MOVE_FRACTION = 0.7

# A level ends when the total gain of all candidate moves falls below MIN_GAIN, or after SWEEPS_PER_LEVEL sweeps.
MIN_GAIN = 0.01
SWEEPS_PER_LEVEL = 8


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` of the undirected edges (`src`, `dst`, `weight`) to a community.

    `group` is the community's smallest node id. Weights must be positive integers. The result is deterministic.
    """
    adjacency = _sum_edge_weights(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )
    (total_weight,) = adjacency.agg(F.sum("weight")).first()
    membership = distinct_nodes(adjacency).selectExpr("node", "node AS group")
    for level in count() if total_weight else ():
        if (communities := _move_nodes(adjacency, total_weight, level)) is None:
            break
        membership = relabel(membership, "group", communities)
        adjacency = _sum_edge_weights(
            relabel(relabel(adjacency, "src", communities), "dst", communities)
        )
    return relabel(
        membership,
        "group",
        measure(membership.groupBy("group").agg(F.min("node").alias("smallest"))),
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _move_nodes(
    edges: DataFrame, total_weight: int, level: int
) -> SizedDataFrame | None:
    """Run one level's local moving phase. Return each node's community, or None if no move improves modularity."""
    nodes = measure(
        edges.groupBy("src")
        .agg(F.sum("weight").alias("degree"))
        .selectExpr("*", "src AS group")
    )
    for sweep in count():
        candidate_moves, (total_gain, any_merged) = checkpoint_with_metrics(
            _best_moves(edges, nodes, total_weight),
            "sum(greatest(gain, 0))",
            "bool_or(group_degree > degree)",
        )
        hash_bucket = F.pmod(F.xxhash64("src", F.lit(level), F.lit(sweep)), F.lit(100))
        should_move = (F.col("gain") > 0) & (hash_bucket < 100 * MOVE_FRACTION)
        if total_gain == 0 and not any_merged:
            return None
        if any_merged and (total_gain < MIN_GAIN or sweep >= SWEEPS_PER_LEVEL):
            return SizedDataFrame(
                candidate_moves.select("src", "group"), nodes.rows, nodes.size_bytes
            )
        new_community = (
            F.when(should_move, F.col("wanted"))
            .otherwise(F.col("group"))
            .alias("group")
        )
        nodes = SizedDataFrame(
            candidate_moves.select("src", "degree", new_community),
            nodes.rows,
            nodes.size_bytes,
        )


def _best_moves(
    edges: DataFrame, nodes: SizedDataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current community (`group`), best alternative (`wanted`) and that move's modularity `gain`."""
    degrees = nodes.frame.groupBy(F.col("group").alias("option")).agg(
        F.sum("degree").alias("option_degree")
    )
    # A zero-weight self-loop makes a node's own community a candidate even if it has no neighbour there.
    padded_edges = edges.filter("src != dst").unionByName(
        nodes.frame.selectExpr("src", "src AS dst", "0L AS weight")
    )
    candidates = (
        join_lookup(padded_edges, nodes.renamed("dst", "dst_degree", "option"), ["dst"])
        .groupBy("src", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = join_lookup(
        candidates, SizedDataFrame(degrees, nodes.rows, nodes.size_bytes), ["option"]
    )
    gain_sql = f"2 * (weight - degree / {total_weight} * (option_degree - if(option = group, degree, 0))) / {total_weight}"
    return (
        join_lookup(candidates, nodes, ["src"])
        .selectExpr("*", f"{gain_sql} AS pull")
        .groupBy("src", "degree", "group")
        .agg(
            F.expr("max(struct(pull, option)) FILTER (WHERE option != group) AS best"),
            F.expr(
                "max(struct(pull, option_degree)) FILTER (WHERE option = group) AS own"
            ),
        )
        .selectExpr(
            "*",
            "own.option_degree AS group_degree",
            "best.option AS wanted",
            "best.pull - own.pull AS gain",
        )
        .drop("best", "own")
    )
