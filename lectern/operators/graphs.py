"""Connected components and PageRank on undirected graphs.

A graph is a two-column DataFrame with one edge per row. Direction, duplicate edges and self-loops
are ignored. Both algorithms write intermediate state to shared storage, so losing an executor
costs at most a few iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.plans.lineage import materialize
from lectern.plans.settings import create_isolated_session
from lectern.plans.sizes import Measured, materialize_with_stats, choose_num_partitions

MAX_EDGES_PER_CHUNK = 100_000

_HOPS_PER_BROADCAST = 4
_CHECKPOINT_INTERVAL = 6
_MAX_ITERATIONS = 600
_MIN_EDGES_PER_TASK = 50_000
# All iterations shuffle the same amount of data, so they need no AQE and can reuse generated code.
_STABLE_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges as ``high`` and ``low`` endpoints, dropping self-loops."""
    normalized_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return normalized_edges.filter(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    A node's parent is the minimum of itself and its neighbours. Each iteration redirects parent
    edges to the grandparent, and all other edges to the parents of both endpoints, until only
    star graphs remain (based on Liu and Tarjan, 2019). Path lengths halve in every iteration and
    the edge count never grows. Nodes may be of any orderable type, including structs.

    Each iteration is materialized as a table. A checkpoint would propagate the optimizer's size
    estimate, which every self-join multiplies until query planning hangs.
    """
    current_edges = materialize(_deduplicate_edges(edges))
    while (parents := _find_parents(current_edges)).totals["unsettled"]:
        current_edges = materialize(
            _deduplicate_edges(_move_edges_to_parents(current_edges, parents))
        )
    return parents.rows.select("node", F.col("parent").alias("component"))


def _find_parents(edges: DataFrame) -> Measured:
    """Find each node's ``parent`` (itself for a root) and flag nodes not yet in a star graph."""
    node, low = F.col("node"), F.col("low")
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), low)
    is_unconverged = (F.min(low) < node) & (F.count("*") > 1)
    parents = endpoints.groupBy(node).agg(
        F.min(low).alias("parent"), is_unconverged.alias("unsettled")
    )
    return materialize_with_stats(parents, unsettled=F.count_if("unsettled"))


def _move_edges_to_parents(edges: DataFrame, parents: Measured) -> DataFrame:
    def with_parent(df: DataFrame, node_column: str, parent_column: str) -> DataFrame:
        parent_lookup = parents.renamed(node_column, parent_column, "unsettled")
        return lookup_join(df, parent_lookup, [node_column], probe=edges).drop(
            "unsettled"
        )

    # Parent edges are identified on the first hop. Only these edges keep their high endpoint.
    is_parent_edge = F.coalesce("to_parent", F.col("low") == F.col("over_high"))
    updated_edges = edges.withColumn("to_parent", F.lit(None).cast("boolean"))
    for _ in range(_HOPS_PER_BROADCAST if parents.is_small else 1):
        updated_edges = with_parent(
            with_parent(updated_edges, "high", "over_high"), "low", "over_low"
        ).select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("over_high"))
            .alias("high"),
            F.col("over_low").alias("low"),
            is_parent_edge.alias("to_parent"),
        )
    return updated_edges.drop("to_parent")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_piece_links: int = MAX_EDGES_PER_CHUNK,
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``degree`` and PageRank ``score`` (mean 1).

    On an undirected graph the iteration matrix has real eigenvalues in ``[-damping, damping]``, so
    Chebyshev acceleration applies (Golub and Varga, 1961) and needs a third of the iterations.
    Scores are initialized from the node degrees, and have converged when no score's relative
    change in an iteration exceeds ``tolerance``.

    Edges are shuffled once into cached adjacency lists. To limit skew, a high-degree node's list
    is split into chunks of about ``max_piece_links`` edges, which are spread across partitions.
    """
    distinct_edges = materialize_with_stats(_deduplicate_edges(edges))
    nodes = materialize_with_stats(
        distinct_edges.rows.select(F.explode(F.array("high", "low")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("degree"))
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("pieces", F.ceil(F.col("degree") / max_piece_links)),
        pieces=F.max("pieces"),
        degree=F.avg("degree"),
    )
    initial_score = (
        1 - damping + damping * F.col("degree") / F.lit(nodes.totals["degree"])
    )
    initial_state = nodes.rows.select(
        "id",
        "pieces",
        initial_score.alias("score"),
        initial_score.alias("last"),
        F.lit(1.0).alias("weight"),
    )
    partition_keys = ["id"] if nodes.totals["pieces"] == 1 else ["id", "piece"]
    spark = edges.sparkSession
    num_partitions = choose_num_partitions(
        spark, distinct_edges.count, _MIN_EDGES_PER_TASK
    )
    isolated_session = create_isolated_session(
        spark,
        {"spark.sql.shuffle.partitions": str(num_partitions), **_STABLE_PLAN_SETTINGS},
    )
    adjacency_lists = materialize(
        _build_adjacency_lists(distinct_edges.rows, nodes), isolated_session
    ).repartition(num_partitions, *partition_keys)
    try:
        run_step = _make_page_rank_step(
            adjacency_lists.persist(), partition_keys, damping
        )
        scores = materialize(
            _iterate_until_converged(
                materialize(initial_state, isolated_session), run_step, tolerance
            ),
            spark,
        )
    finally:
        adjacency_lists.unpersist()
    return lookup_join(scores, nodes, ["id"]).select("node", "degree", "score")


def _iterate_until_converged(
    state: DataFrame, run_step: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    for _ in range(_MAX_ITERATIONS // _CHECKPOINT_INTERVAL):
        for _ in range(_CHECKPOINT_INTERVAL):
            state = run_step(state)
        snapshot = materialize_with_stats(
            state, change=F.max(F.abs(F.col("last") / F.col("score") - 1))
        )
        state = snapshot.rows
        if (snapshot.totals["change"] or 0) <= tolerance:
            return state
    raise RuntimeError(f"PageRank did not settle within {_MAX_ITERATIONS} steps.")


def _build_adjacency_lists(edges: DataFrame, nodes: Measured) -> DataFrame:
    """Collect ``targets`` per node id and chunk: its neighbours, plus one self-loop per node."""
    node_attributes = nodes.rows.drop("node").columns
    enriched_edges = edges
    for endpoint in ("high", "low"):
        endpoint_lookup = nodes.renamed(
            endpoint, *[f"{endpoint}_{attribute}" for attribute in node_attributes]
        )
        enriched_edges = lookup_join(
            enriched_edges, endpoint_lookup, [endpoint], probe=edges
        )

    def build_directed_edge(src: str, dst: str) -> Column:
        src_attributes = [
            F.col(f"{src}_{attribute}").alias(attribute)
            for attribute in node_attributes
        ]
        return F.struct(*src_attributes, F.col(f"{dst}_id").alias("target"))

    return (
        enriched_edges.select(
            F.inline(
                F.array(
                    build_directed_edge("high", "low"),
                    build_directed_edge("low", "high"),
                )
            )
        )
        .union(nodes.rows.select(*node_attributes, "id"))
        .groupBy("id", "degree", F.pmod(F.xxhash64("target"), "pieces").alias("piece"))
        .agg(F.collect_list("target").alias("targets"))
    )


def _make_page_rank_step(
    adjacency_lists: DataFrame, partition_keys: list[str], damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a step function that computes ``weight * pagerank_update + (1 - weight) * last``.

    Each node sends its own contribution as a message to itself, so a step reads the state only
    once. The Chebyshev weight is a state column, so all steps reuse the same generated code.
    """
    weight, score = F.col("weight"), F.col("score")
    is_self_loop = F.col("target") == F.col("id")
    self_contribution = weight * (1 - damping) + (1 - weight) * F.col("last")
    neighbour_contribution = weight * damping * score / F.col("degree")
    next_weight = 1 / (1 - damping**2 * F.when(weight == 1, 2).otherwise(weight) / 4)
    aggregates = [
        F.sum(
            F.when(is_self_loop, self_contribution).otherwise(neighbour_contribution)
        ).alias("score"),
        F.max(F.when(is_self_loop, score)).alias("last"),
        F.max(F.when(is_self_loop, next_weight)).alias("weight"),
        F.max(F.when(is_self_loop, F.col("pieces"))).alias("pieces"),
    ]
    exploded_chunks = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias(
        "piece"
    )
    exploded_targets = F.explode("targets").alias("target")
    target_id = F.col("target").alias("id")

    def run_step(state: DataFrame) -> DataFrame:
        senders = (
            state.select("*", exploded_chunks) if "piece" in partition_keys else state
        )
        messages = adjacency_lists.join(
            senders.hint("shuffle_hash"), partition_keys
        ).select("*", exploded_targets)
        return messages.groupBy(target_id).agg(*aggregates)

    return run_step
