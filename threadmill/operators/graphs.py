"""Graph algorithms built on iterative joins. Each pass is materialised to truncate the lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    substr,
    when,
)

from threadmill.operators.joins import (
    HotKeys,
    estimate_broadcast_bytes,
    fits_broadcast,
    lookup,
)
from threadmill.sources.scratch import Frozen, keeping_only_result
from threadmill.sources.settings import session_settings

# A hop needs no shuffle when the pointers are broadcast, so one pass can take several.
_BROADCAST_HOPS = 7

_RANK_STEPS_PER_PASS = 12

# Adaptive query execution and broadcasts would each trigger a job per step. With a static plan, a
# pass runs as one job whose steps all reuse the same shuffle of the edges.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_HUB = "hub"
_NODE_PREFIX = "node:"


def find_roots(parents: DataFrame, parent_bytes: int) -> tuple[DataFrame, int]:
    """Find the root of each ``node`` by following its single ``parent`` pointer.

    Returns a DataFrame of ``node``, ``root`` and ``depth``, and an upper bound on its broadcast
    size, like ``parent_bytes`` for the input. Nodes in or leading into a cycle are dropped.

    Uses pointer jumping: each pass replaces a node's ancestor pointer with that ancestor's own, so
    a chain of length n takes at most log2(n) passes. Each pass resolves at least one node of every
    unresolved chain, so a pass that resolves none means that only cycles remain.
    """
    initial_pointers = parents.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS finished"
    )
    pointers = _jump_pointers(initial_pointers, parent_bytes)
    while pointers.metrics["unfinished"]:
        with pointers as previous:
            pointers = _jump_pointers(previous.rows, previous.metrics["bytes"])
        if pointers.metrics["unfinished"] == previous.metrics["unfinished"]:
            break
    return pointers.rows.filter("finished").drop("finished"), pointers.metrics["bytes"]


def _jump_pointers(pointers: DataFrame, pointer_bytes: int) -> Frozen:
    next_pointers = pointers.selectExpr(
        "node AS root", "struct(root, depth, finished) AS next"
    )
    active = pointers.filter("NOT finished")
    for _ in range(_BROADCAST_HOPS if fits_broadcast(pointer_bytes) else 1):
        active = lookup(
            active, next_pointers, ["root"], "left", pointer_bytes
        ).selectExpr(
            "node",
            "coalesce(next.root, root) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.finished, true) AS finished",
        )
    return Frozen(
        pointers.filter("finished").unionByName(active),
        unfinished=count_if(~col("finished")),
        bytes=estimate_broadcast_bytes("node", "root"),
    )


@keeping_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``a`` and ``b``.

    A component is identified by its smallest node, which is omitted from the output. Each pass
    links every node to its smallest neighbour and contracts the resulting trees to their roots, so
    the node count at least halves every two passes.
    """
    merges, merge_bytes = [], 0
    remaining = _materialize_edges(edges)
    while remaining.count or not merges:
        with remaining as graph:
            parents = graph.rows.groupBy(col("b").alias("node")).agg(
                F.min("a").alias("parent")
            )
            roots, root_bytes = find_roots(parents, graph.metrics["bytes"])
            merges.append(roots.select("node", col("root").alias("parent")))
            merge_bytes += root_bytes
            contracted = graph.rows
            for endpoint in ("a", "b"):
                endpoint_roots = roots.select(col("node").alias(endpoint), "root")
                contracted = lookup(
                    contracted, endpoint_roots, [endpoint], "left", root_bytes
                )
                contracted = contracted.withColumn(
                    endpoint, coalesce("root", endpoint)
                ).drop("root")
            remaining = _materialize_edges(contracted)
    remaining.discard()
    components, _ = find_roots(reduce(DataFrame.unionByName, merges), merge_bytes)
    return components.select("node", col("root").alias("component"))


def _materialize_edges(edges: DataFrame) -> Frozen:
    ordered = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return Frozen(
        ordered.filter("a < b").distinct(), bytes=estimate_broadcast_bytes("a", "b")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the weighted PageRank (``rank``) of each ``node``, normalised to sum to 1.

    Nodes must have their total ``out_weight``, and edges a ``source``, ``target`` and ``weight``.
    Iterates until the L1 change in one step falls below ``tolerance``. Teleportation and the rank
    of dangling nodes go through a virtual hub node that redistributes them uniformly. Each step is
    then a single join and sum with no global aggregate, so several steps fit in one job.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("rank"))
    with (
        Frozen(_build_transitions(nodes, edges, node_count, damping)) as transitions,
        session_settings(nodes.sparkSession, _STATIC_PLAN_CONF),
    ):
        hot_keys = HotKeys.find(transitions.rows, ["node"])

        def compute_contributions(ranks: DataFrame) -> DataFrame:
            joined = hot_keys.join(
                transitions.rows, ranks.select("node", "rank").hint("shuffle_hash")
            )
            return joined.selectExpr("target AS node", "rank * share AS rank")

        def run_pass(ranks: DataFrame) -> Frozen:
            for _ in range(_RANK_STEPS_PER_PASS - 1):
                ranks = (
                    compute_contributions(ranks)
                    .groupBy("node")
                    .agg(F.sum("rank").alias("rank"))
                )
            previous_ranks = ranks.select("node", col("rank").alias("before"))
            last_step = (
                compute_contributions(ranks)
                .unionByName(previous_ranks, allowMissingColumns=True)
                .groupBy("node")
            )
            return Frozen(
                last_step.agg(
                    F.sum("rank").alias("rank"), F.sum("before").alias("before")
                ),
                moved=F.sum(F.abs(col("rank") - col("before"))),
                outside_hub=F.sum(when(col("node") != _HUB, col("rank"))),
            )

        from_hub = transitions.rows.filter(col("node") == _HUB)
        state = run_pass(from_hub.selectExpr("target AS node", "share AS rank"))
        while state.metrics["moved"] > tolerance:
            with state as previous:
                state = run_pass(previous.rows)
    return state.rows.filter(col("node") != _HUB).select(
        substr("node", lit(len(_NODE_PREFIX) + 1)).alias("node"),
        (col("rank") / state.metrics["outside_hub"]).alias("rank"),
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``."""

    def add_prefix(column: str):
        return concat(lit(_NODE_PREFIX), column)

    def make_transition(source, target, probability):
        return struct(
            source.alias("node"), target.alias("target"), probability.alias("share")
        )

    hub, out_weight = lit(_HUB), col("out_weight")
    source_weights = nodes.select(col("node").alias("source"), out_weight)
    along_edge = make_transition(
        add_prefix("source"), add_prefix("target"), damping * col("weight") / out_weight
    )
    to_hub = make_transition(
        add_prefix("node"), hub, when(out_weight > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = make_transition(hub, add_prefix("node"), lit(0.5 / node_count))
    # The hub retains half its rank; otherwise rank could oscillate between it and the other nodes.
    hub_self_loop = make_transition(hub, hub, lit(0.5))
    transitions = (
        lookup(edges, source_weights, ["source"]).select(inline(array(along_edge))),
        nodes.select(inline(array(to_hub, from_hub))),
        nodes.sparkSession.range(1, numPartitions=1).select(
            inline(array(hub_self_loop))
        ),
    )
    return reduce(DataFrame.unionByName, transitions)
