"""Ranks and paths over weighted, directed edges given as `src`, `dst` and `weight`, computed with joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.operators.joins import join_lookup, measure
from zonelytics.sources.scratch import materialize, checkpoint_with_metrics

# How many steps of a random walk go into one job, between two checkpoints.
STEPS_PER_JOB = 6

PATHS_PER_TASK = 200_000_000


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Each `node` at either end of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """The weighted PageRank `score` of each `node`. A node without outgoing edges always jumps.

    Jumps go through one extra node, so a step is a single join and sum, with no total to be fetched in between.
    The walk ends when a job's steps change the scores by at most `tolerance` in all.
    """
    ends = edges.selectExpr("stack(2, src, double(weight), dst, 0D) AS (src, weight)")
    nodes = measure(ends.groupBy("src").agg(F.sum("weight").alias("outflow")))
    evenly = 1 / max(nodes.rows, 1)

    def moves(rows: DataFrame, source: str, target: str, chance: str) -> DataFrame:
        ends = f"struct({source} AS id) AS node", f"struct({target} AS id) AS next"
        return rows.selectExpr(*ends, f"{chance} AS chance")

    steps = measure(
        moves(
            join_lookup(edges, nodes, ["src"]),
            "src",
            "dst",
            f"{damping}D * weight / outflow",
        )
        .union(moves(nodes.frame, "src", "NULL", f"if(outflow > 0, 1 - {damping}D, 1)"))
        .union(moves(nodes.frame, "NULL", "src", f"{evenly}D"))
    )
    scores = nodes.frame.selectExpr("struct(src AS id) AS node", f"{evenly}D AS score")
    # Half of the weight waits in the last step of each job, which keeps the walk from swinging back and forth.
    for _ in range(math.ceil(math.log(tolerance, damping))):
        walked = scores
        for _ in range(STEPS_PER_JOB - 1):
            walked = (
                _propagate_scores(join_lookup(walked, steps, ["node"]))
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        halves = join_lookup(walked, steps, ["node"]).selectExpr(
            "explode(array(node, next)) AS next", "score / 2 AS score", "chance"
        )
        compared, (change, total) = checkpoint_with_metrics(
            _propagate_scores(halves)
            .unionByName(scores.toDF("node", "former"), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.sum("score").alias("score"),
                F.zeroifnull(F.sum("former")).alias("former"),
            ),
            "sum(abs(score - former))",
            "sum(if(node.id IS NULL, 0, score))",
        )
        scores = compared.drop("former")
        if (change or 0) <= tolerance:
            break
    real = scores.filter("node.id IS NOT NULL")
    return real.select(
        F.col("node.id").alias("node"), (F.col("score") / total).alias("score")
    )


def _propagate_scores(moving: DataFrame) -> DataFrame:
    return moving.selectExpr("next AS node", "score * chance AS score")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """For each connected pair of different nodes, the least total `weight` and, at that, the fewest `legs`.

    Weights are positive whole numbers. Every step doubles the number of legs within reach: a best path of up
    to 2n legs is a best path of exactly n followed by one of at most n.
    """
    legs = materialize(edges.filter("src != dst"))
    # Two best paths have fewer legs than this, so one number orders paths by weight, then by legs.
    scale = 2 * distinct_nodes(legs).count() + 1
    paths = measure(
        legs.selectExpr("src", "dst", f"bigint(weight) * {scale} + 1 AS cost")
    )
    reach = 1
    while not (longest := paths.frame.filter(f"cost % {scale} = {reach}")).isEmpty():
        tasks = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            paths.rows * scale // PATHS_PER_TASK,
        )
        heads = longest.toDF("src", "via", "first").repartition(tasks, "src")
        doubled = join_lookup(
            heads, paths.renamed("via", "dst", "second"), ["via"]
        ).filter("src != dst")
        candidates = paths.frame.unionByName(
            doubled.selectExpr("src", "dst", "first + second AS cost")
        )
        paths = measure(
            candidates.groupBy("src", "dst").agg(F.min("cost").alias("cost"))
        )
        reach = 2 * reach
    return paths.frame.selectExpr(
        "src", "dst", f"cost DIV {scale} AS weight", f"int(cost % {scale}) AS legs"
    )
