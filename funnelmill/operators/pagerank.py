"""Weighted PageRank, iterated to convergence.

Node IDs are hashes checked for collisions, so edges are never shuffled or stored with node names.
Edges are materialized once, partitioned by target. Each iteration joins the scores to the edges and sums the
contributions to each target map-side, so shuffle volume scales with nodes rather than edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, lit, pmod, xxhash64

from funnelmill.sources.scratch import LoopState, materialize

# Iterations that run as one Spark plan before the scores are materialized and checked for convergence.
ITERATIONS_PER_PASS = 4
MAX_PASSES = 500

# A node's edges are split into shards of about this size to spread high-degree nodes across tasks.
EDGES_PER_SHARD = 100_000

# Scores (two numbers per node) are broadcast for up to this many nodes. Beyond that, the encoded edges are shuffled.
MAX_BROADCAST_NODES = 2_000_000

# Even with a billion nodes, only about one attempt in forty produces a hash collision.
MAX_NODE_ID_ATTEMPTS = 20


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return ``node``, ``in_weight`` and ``score`` for every node in ``edges`` (``source``, ``target``, ``weight``).

    Dangling nodes (no outgoing edges) distribute their score evenly to all nodes. Scores sum to 1, and iteration
    stops when a pass changes them by less than ``tolerance`` in L1 norm. Weights of duplicate edges
    are summed. ``edges`` is read more than once and must be deterministic.
    """
    edges = edges.filter("source IS NOT NULL")
    nodes, seed = _build_nodes(edges, links_per_shard)
    edges = materialize(_encode_edges(edges, nodes, seed))
    # Incoming weight is a good initial estimate, which speeds up convergence.
    state = LoopState(
        nodes.selectExpr(
            "node", "out_weight", "shards", "in_weight + 1D AS score", "0D AS previous"
        )
    )
    for _ in range(MAX_PASSES):
        num_nodes, total_score, dangling_score, delta = state.rows.selectExpr(
            "count(*)",
            "sum(score)",
            "sum(if(shards = 0, score, 0))",
            "sum(abs(score - previous))",
        ).first()
        scores = state.rows.withColumn("score", col("score") / lit(total_score))
        if num_nodes == 0 or delta < tolerance:
            return scores.join(nodes, "node").selectExpr(
                "name AS node", "in_weight", "score"
            )
        # The teleport and dangling-node terms are fixed for a pass; the normalization above corrects the drift.
        base_score = (1 - damping + damping * dangling_score / total_score) / num_nodes
        base_df = scores.withColumns(
            {"previous": col("score"), "score": lit(base_score)}
        )
        for _ in range(ITERATIONS_PER_PASS):
            scores = _propagate_scores(
                scores, edges, base_df, damping, num_nodes <= MAX_BROADCAST_NODES
            )
        state.advance(scores)
    raise RuntimeError(f"PageRank did not converge in {MAX_PASSES} passes.")


def _number(name: str, seed: int) -> Column:
    return xxhash64(lit(seed), name)


def _build_nodes(edges: DataFrame, links_per_shard: int) -> tuple[DataFrame, int]:
    """Return the node table (``name``, hashed ``node`` ID, in/out weights and shard counts) and the hash seed."""
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, true, target, weight, 0L, false) AS (name, got, sent, sends)"
    )
    node_stats = endpoints.groupBy("name").agg(
        F.sum("got").alias("in_weight"),
        F.sum("sent").alias("out_weight"),
        ceil(count_if("sends") / links_per_shard).alias("shards"),
        ceil(count_if(~col("sends")) / links_per_shard).alias("in_shards"),
    )
    for seed in range(MAX_NODE_ID_ATTEMPTS):
        nodes = materialize(node_stats.withColumn("node", _number("name", seed)))
        if nodes.groupBy("node").count().filter("count > 1").isEmpty():
            return nodes, seed
    raise RuntimeError(
        f"The nodes did not get distinct numbers in {MAX_NODE_ID_ATTEMPTS} attempts."
    )


def _encode_edges(edges: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """Encode endpoints as node IDs, merge duplicate edges and partition by target, sharding high-degree nodes."""
    endpoint_ids = [
        _number(endpoint, seed).alias(endpoint) for endpoint in ("source", "target")
    ]
    merged = edges.groupBy(*endpoint_ids).agg(F.sum("weight").alias("weight"))
    for endpoint, shards_col in (("source", "shards"), ("target", "in_shards")):
        # Each hub has more than a full shard of edges, so there are few enough to broadcast.
        hubs = nodes.filter(col(shards_col) > 1).select(
            col("node").alias(endpoint), shards_col
        )
        merged = merged.join(F.broadcast(hubs), endpoint, "left").fillna(
            {shards_col: 1}
        )
    partitioned = merged.repartition("target", pmod(xxhash64("source"), "in_shards"))
    return partitioned.selectExpr(
        "source", "pmod(xxhash64(target), shards) AS shard", "target", "weight"
    )


def _propagate_scores(
    scores: DataFrame,
    edges: DataFrame,
    base_df: DataFrame,
    damping: float,
    broadcast: bool,
) -> DataFrame:
    """Run one PageRank iteration. ``base_df`` supplies the uniform base score and each node's other columns."""
    sources = scores.filter("shards > 0").selectExpr(
        "node AS source", "shards", "score / out_weight AS per_weight"
    )
    if broadcast:
        joined = edges.join(F.broadcast(sources), "source")
    else:
        joined = edges.join(
            sources.selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard"),
            ["source", "shard"],
        )
    contributions = joined.selectExpr(
        "target AS node", f"{damping}D * weight * per_weight AS score"
    )
    passthrough_cols = [
        expr(f"max({name}) AS {name}") for name in ("out_weight", "shards", "previous")
    ]
    combined = base_df.unionByName(contributions, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        F.sum("score").alias("score"), *passthrough_cols
    )
