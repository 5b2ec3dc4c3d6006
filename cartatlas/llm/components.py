"""Find the connected components of a document graph using only shuffle joins, with no broadcasts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.llm.shards import Shards, get_shard_bytes
from cartatlas.llm.texts import Columns
from cartatlas.workspace import materialize, materialize_with_metrics

_EDGE_BYTES = 32


class DisjointSets:
    """Union-find over the nodes within a single task."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        """Return the representative of the set containing `node`."""
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = self.parents.get(parent, parent)
            node = parent
        return node

    def unite(self, left: int, right: int) -> None:
        """Merge the sets of two nodes."""
        self.parents[self.root(left)] = self.root(right)


def relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `mapping` with its `component`."""
    joined = df.join(mapping.toDF(column, "component"), column, "left")
    return joined.withColumn(column, F.coalesce("component", column)).select(
        *df.columns
    )


def _find_local_components(_: int, links: pa.Table) -> Iterator[Columns]:
    sets = DisjointSets()
    for source, target in zip(
        links["source"].to_pylist(), links["target"].to_pylist(), strict=True
    ):
        sets.unite(source, target)
    yield list(sets.parents), list(map(sets.root, sets.parents))


def connected_components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each `node` in the edge list (`source`, `target`) a `component`, identified by an arbitrary member.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node with the lowest
    hash among itself and its neighbours, which shrinks the graph by a roughly constant factor. This repeats until
    the contracted graph fits in one shard.
    """
    symmetric_edges_expr = "inline(array(struct(source AS node, target AS other), struct(target AS node, source AS other)))"
    node_key, neighbour_key = (
        f"struct(xxhash64({endpoint}, {seed}) AS draw, {endpoint} AS node)"
        for endpoint in ("node", "other")
    )
    links = materialize(links)
    leaders = materialize(
        links.selectExpr(symmetric_edges_expr)
        .groupBy("node")
        .agg(F.expr(f"min(least({node_key}, {neighbour_key})).node AS leader"))
    )
    contracted = (
        relabel_nodes(relabel_nodes(links, "source", leaders), "target", leaders)
        .filter("source != target")
        .distinct()
    )
    contracted, metrics = materialize_with_metrics(
        contracted, size=F.count("*") * _EDGE_BYTES
    )
    if not metrics["size"]:
        return leaders.toDF("node", "component")
    if metrics["size"] > get_shard_bytes(links.sparkSession):
        components = connected_components(contracted, seed + 1)
    else:
        shard = Shards(1, metrics["size"])
        components = shard.run(
            _find_local_components,
            "node long, component long",
            contracted.select("*", shard.column("source")),
        )
    return materialize(
        relabel_nodes(leaders, "leader", components).toDF("node", "component")
    )
