"""Iterative graph algorithms on edge tables. Every iteration ends in a reliable checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.joins import Lookup
from cartatlas.workspace import materialize, materialize_with_metrics

_LINKS_PER_LANE = 200_000
_EDGES_PER_PARTITION = 1_000_000


def _relabel_with_leaders(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without a leader unchanged."""
    joined = leaders.join_to(df.withColumn("_node", F.col(column)), ["_node"], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _choose_leaders(graph: DataFrame, seed: int) -> Lookup:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbours."""
    source_sql, target_sql = (
        f"struct(xxhash64({endpoint}, {seed}) AS draw, {endpoint} AS node)"
        for endpoint in ("source", "target")
    )
    return Lookup(
        graph.groupBy(F.expr("source AS _node")).agg(
            F.expr(f"min(least({source_sql}, {target_sql})).node AS _leader")
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph (`source`, `target`) with an arbitrary member of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Nodes with the same leader are merged, so the graph
    shrinks by a constant factor and even a long chain takes a logarithmic number of iterations. The final labels are
    then propagated back through the merges in reverse order.
    """
    symmetric_edges_sql = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    graph = materialize(edges.selectExpr(symmetric_edges_sql))
    leader_history = []
    while True:
        leaders = _choose_leaders(graph, seed=len(leader_history))
        contracted = _relabel_with_leaders(
            _relabel_with_leaders(graph, "source", leaders), "target", leaders
        )
        graph, metrics = materialize_with_metrics(
            contracted.filter("source != target").distinct(), edge_count=F.count("*")
        )
        if metrics["edge_count"] == 0:
            break
        leader_history.append(leaders)

    for previous_leaders in reversed(leader_history):
        relabeled = _relabel_with_leaders(
            previous_leaders.rows.toDF("node", "component"), "component", leaders
        )
        leaders = Lookup(relabeled.toDF("_node", "_leader"))
    return leaders.rows.toDF("node", "component")


def _index_and_normalize_edges(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Map endpoints to node ids, normalize weights per source into `share` and add a zero-weight self-loop per node.

    The edges of a high-degree source are salted by `lane`. Each edge also carries its target node's attributes.
    """
    outgoing_edges = nodes.join_to(
        edges.withColumnRenamed("source", "node"), ["node"]
    ).selectExpr(
        "node_id AS source_id",
        "pmod(xxhash64(target), lanes) AS lane",
        "weight / out_weight AS share",
        "target AS node",
    )
    self_loops = nodes.rows.selectExpr(
        "*", "node_id AS source_id", "0L AS lane", "0D AS share"
    )
    links = nodes.join_to(outgoing_edges, ["node"]).unionByName(self_loops)
    target_columns = (
        "node_id AS target_id",
        "out_weight = 0 AS target_is_sink",
        "lanes AS target_lanes",
    )
    return links.selectExpr("source_id AS node_id", "lane", "share", *target_columns)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` of a directed graph (`source`, `target`, `weight`). Scores sum to 1.

    A score is stored as the node's own `inflow` plus a base score shared by all nodes. Sinks (nodes without outgoing
    edges) contribute only to the base score, and their total is collected as a metric at each checkpoint. The links
    are partitioned by source once, so iterations move only scores. Scores are shuffled because a broadcast would
    collect all of them on the driver in every iteration.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, weight), struct(target AS node, 0L AS weight)))"
    )
    nodes = Lookup(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"),
            F.expr(f"count_if(weight > 0) DIV {_LINKS_PER_LANE} + 1 AS lanes"),
            F.monotonically_increasing_id().alias("node_id"),
        ),
        node_count=F.count("*"),
        sink_count=F.count_if(F.col("out_weight") == 0),
    ).frugal()
    node_count = max(nodes.measured["node_count"], 1)
    links, metrics = materialize_with_metrics(
        _index_and_normalize_edges(edges, nodes), link_count=F.count("*")
    )
    num_partitions = 2 + metrics["link_count"] // _EDGES_PER_PARTITION
    links = (
        links.repartition(num_partitions, "node_id", "lane")
        .sortWithinPartitions("node_id", "lane")
        .persist()
    )
    # Spark uses a cached DataFrame's partitioning and sort order only after the cache is populated.
    links.count()

    base_score, sink_inflow = 1 / node_count, 0.0
    inflows = Lookup(nodes.rows.selectExpr("node_id", "lanes", "0D AS inflow"))
    for _ in range(iterations):
        scores = inflows.rows.selectExpr(
            "node_id", "explode(sequence(0L, lanes - 1)) AS lane", "inflow"
        )
        next_inflows = (
            links.join(scores.hint("merge"), ["node_id", "lane"])
            .groupBy("target_id", "target_is_sink", "target_lanes")
            .agg(F.sum((F.col("inflow") + base_score) * F.col("share")) * damping)
            .toDF("node_id", "is_sink", "lanes", "inflow")
        )
        base_score = (
            1
            - damping
            + damping * (base_score * nodes.measured["sink_count"] + sink_inflow)
        ) / node_count
        inflows = Lookup(
            next_inflows, sink_inflow=F.expr("sum(if(is_sink, inflow, 0))")
        )
        sink_inflow = inflows.measured["sink_inflow"] or 0.0
    links.unpersist()
    node_inflows = nodes.rows.join(inflows.frugal().hinted(), "node_id")
    return node_inflows.select("node", (F.col("inflow") + base_score).alias("score"))
