"""Graph algorithms over an edge list with ``source`` and ``target`` columns.

Each iteration is a join and an aggregation, so a high-degree node is an ordinary hot join key.
Intermediate results are materialized to truncate lineage and limit the cost of a lost executor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starmart.operators.joins import lookup
from starmart.storage.scratch import materialize, materialize_with_count

_POINTER_JUMP_STEPS = 3
_ITERATIONS_PER_PLAN = 5

# SQL literal for the id of PageRank's virtual teleport node.
_TELEPORT_NODE = "''"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, with the smaller node as ``source``."""
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in the next contraction round.

    Each node points to the member of its closed neighbourhood with the lowest hash, then follows
    these pointers for a fixed number of steps.
    """
    neighbourhoods = symmetrize_edges(edges).selectExpr(
        "source AS node", "explode(array(source, target)) AS member"
    )
    min_hash_member = expr(f"min_by(member, xxhash64({seed}, member)) AS component")
    targets = pointers = materialize(
        neighbourhoods.groupBy("node").agg(min_hash_member)
    )
    for _ in range(_POINTER_JUMP_STEPS):
        next_hops = targets.join(
            pointers.toDF("component", "next"), "component", "left"
        )
        targets = next_hops.selectExpr("node", "next AS component")
    return materialize(targets)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the id of one member.

    Uses randomized contraction: nodes are repeatedly merged into random neighbours until no edges
    remain. The graph shrinks by a constant factor each round, so even a long chain
    takes a logarithmic number of rounds (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    mappings = []
    while True:
        mapping = _find_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        contracted_edges = (
            edges.join(mapping.toDF("source", "new_source"), "source")
            .join(mapping.toDF("target", "new_target"), "target")
            .selectExpr("new_source AS source", "new_target AS target")
        )
        edges, edge_count = materialize_with_count(canonicalize_edges(contracted_edges))
        if edge_count == 0:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations.

    Each node distributes its score in proportion to edge ``weight``. Teleport mass, from damping
    and dangling nodes, is distributed uniformly over all nodes, so scores sum to 1.
    Node ids must be non-empty strings.

    A score is the sum of its edge contributions and a uniform teleport term, which is held by a
    virtual node. Each iteration is then one product with a fixed matrix and needs no global
    aggregate, so several iterations run in one query plan and reuse the matrix's shuffles.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    nodes, node_count = materialize_with_count(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (source, weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("total"))
    )
    if node_count == 0:
        return nodes.selectExpr("source AS node", "0D AS score")
    edge_transitions = edges.join(nodes, "source").selectExpr(
        "source", "target", f"{damping}D * weight / total AS share"
    )
    teleport_share = f"IF(total IS NULL, 1, 1 - {damping}D) / {node_count}"
    transitions = edge_transitions.union(
        nodes.selectExpr("source", _TELEPORT_NODE, teleport_share)
    )
    teleport_transitions = transitions.groupBy(expr(_TELEPORT_NODE), "target").sum(
        "share"
    )
    matrix = materialize(transitions.union(teleport_transitions))

    # Initial scores consist only of the teleport term, so the first iteration needs no join.
    teleport_edges = matrix.filter(f"source = {_TELEPORT_NODE}")
    ranks = teleport_edges.selectExpr(
        "target AS source", f"share / {node_count} AS value"
    )
    for iteration in range(2, iterations + 1):
        contributions = lookup(matrix, ranks, "source", "inner").groupBy("target")
        ranks = contributions.agg(expr("sum(share * value)")).toDF("source", "value")
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            ranks = materialize(ranks)
    teleport_score = ranks.filter(f"source = {_TELEPORT_NODE}").first()["value"]
    return nodes.join(ranks, "source", "left").selectExpr(
        "source AS node", f"coalesce(value, 0) + {teleport_score}D AS score"
    )
