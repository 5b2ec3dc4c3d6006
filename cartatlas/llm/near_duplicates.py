"""Near-duplicate document clustering using MinHash and a multi-index Hamming join.

The clusters are the same as those from comparing all pairs within the signature radius, but a cluster of a million
near-duplicates is never expanded into all of its pairs:

1. Documents with identical shingle sets are deduplicated.
2. Each member of an index bucket is compared with the bucket's most central member, connecting most of each cluster.
3. The Hamming join then compares only the bucket members that are still in different clusters.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.llm import minhash
from cartatlas.llm.components import DisjointSets, connected_components, relabel_nodes
from cartatlas.llm.hamming import MultiIndex
from cartatlas.llm.selection import filter_by_ids
from cartatlas.llm.shards import Shards
from cartatlas.llm.texts import Columns, Texts, select_id_and_text, map_texts
from cartatlas.workspace import materialize, materialize_with_metrics

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
_EDGES_SCHEMA = "source long, target long"
_SHINGLE_BYTES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `similarity`.
    Signatures have `symbols` symbols of `bits` bits each (at most 8). The Hamming radius is chosen so that a pair
    exactly at the threshold is missed with probability `miss_rate`, which drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    symbols: int = 144
    bits: int = 8
    miss_rate: float = 1e-4

    def index(self) -> MultiIndex:
        """Build the multi-index for the Hamming radius implied by these settings."""
        return MultiIndex(
            self.symbols,
            minhash.compute_hamming_radius(
                self.similarity, self.symbols, self.bits, self.miss_rate
            ),
        )

    def sketch(self, texts: Texts) -> Columns:
        """Return the id, shingle count, fingerprint and MinHash signature of each text."""
        shingle_sets = minhash.build_shingle_sets(texts, self.shingle_words)
        signatures = minhash.compute_signatures(shingle_sets, self.symbols, self.bits)
        return (
            texts.ids,
            list(map(len, shingle_sets)),
            list(map(minhash.fingerprint, shingle_sets)),
            list(map(bytes, signatures)),
        )

    def _sets_by_id(self, table: pa.Table) -> dict[int, np.ndarray]:
        texts = Texts.from_arrow(
            table["doc_id"].to_numpy(),
            table["text"].cast(pa.large_binary()).combine_chunks(),
        )
        shingle_sets = [
            shingles
            for chunk in texts.chunks()
            for shingles in minhash.build_shingle_sets(chunk, self.shingle_words)
        ]
        id_set_pairs = zip(texts.ids.tolist(), shingle_sets, strict=True)
        return dict(
            sorted(
                id_set_pairs,
                key=lambda pair: (len(pair[1]), minhash.fingerprint(pair[1])),
            )
        )

    def confirm(self, _: int, table: pa.Table) -> Iterator[Columns]:
        """Verify each document against its candidate `partners`, skipping pairs that are already connected.

        Pairs are processed in id order, so a retried task skips the same ones.
        """
        table = table.sort_by("doc_id")
        numerator, denominator = Fraction(str(self.similarity)).as_integer_ratio()
        shingle_sets = self._sets_by_id(table)
        components = DisjointSets()
        sources = []
        targets = []

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            if denominator * min(len(left), len(right)) < numerator * max(
                len(left), len(right)
            ):
                return False
            overlap = np.count_nonzero(
                left.take(left.searchsorted(right), mode="clip") == right
            )
            return denominator * int(overlap) >= numerator * int(
                len(left) + len(right) - overlap
            )

        for doc_id, candidate_ids in zip(
            table["doc_id"].to_pylist(), table["partners"], strict=True
        ):
            for candidate_id in np.sort(candidate_ids.values).tolist():
                if components.root(doc_id) != components.root(
                    candidate_id
                ) and meets_threshold(shingle_sets[doc_id], shingle_sets[candidate_id]):
                    components.unite(doc_id, candidate_id)
                    sources.append(doc_id)
                    targets.append(candidate_id)
        yield sources, targets


def _verify_candidates(
    shards: Shards, candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges among candidate `partners`. Each text is shuffled once per shard that needs it."""
    return shards.run(config.confirm, _EDGES_SCHEMA, candidates.join(texts, "doc_id"))


def _with_group_aggregate(df: DataFrame, key: str, agg_expr: str) -> DataFrame:
    """Join a per-key aggregate onto each row. Spark can split a skewed join key only if the aggregate is materialized."""
    return df.join(materialize(df.groupBy(key).agg(F.expr(agg_expr))), key)


def _propose_central_candidates(members: DataFrame, shards: Shards) -> DataFrame:
    """Generate candidate pairs between each document and the most central member of each of its buckets."""
    with_centre = _with_group_aggregate(
        members, "bucket", "min(struct(-company, doc_id)).doc_id AS centre"
    )
    pairs = with_centre.filter("doc_id != centre").select("doc_id", "centre").distinct()
    endpoints_expr = "inline(array(struct(doc_id, centre AS partner), struct(centre AS doc_id, bigint(NULL) AS partner)))"
    endpoints = pairs.select("*", shards.column("doc_id")).selectExpr(
        "shard", endpoints_expr
    )
    return endpoints.groupBy("shard", "doc_id").agg(
        F.collect_list("partner").alias("partners")
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame,
    documents: DataFrame,
    set_count: int,
    mean_bytes: float,
    config: SimilarityConfig,
) -> DataFrame:
    """Cluster the `set_count` distinct `shingle_sets`, labelling each `group` with an arbitrary member's id."""
    index = config.index()
    initial_group = {"group": F.col("doc_id")}
    members, metrics = materialize_with_metrics(
        index.members(shingle_sets, set_count), members=F.count("*")
    )
    if not metrics["members"]:
        return shingle_sets.withColumns(initial_group)
    texts, metrics = materialize_with_metrics(
        select_id_and_text(filter_by_ids(documents, members)),
        size=F.sum(F.octet_length("text")),
    )

    shards = Shards.for_size(shingle_sets.sparkSession, metrics["size"])
    initial_components = connected_components(
        _verify_candidates(
            shards, _propose_central_candidates(members, shards), texts, config
        )
    )
    members = relabel_nodes(
        members.select("bucket", "doc_id").withColumns(initial_group),
        "group",
        initial_components,
    )
    remaining_edges = _verify_candidates(
        *index.close_pairs(materialize(members), shingle_sets, mean_bytes),
        texts,
        config
    )
    merged_components = connected_components(
        relabel_nodes(
            relabel_nodes(remaining_edges, "source", initial_components),
            "target",
            initial_components,
        )
    )
    return relabel_nodes(
        relabel_nodes(
            shingle_sets.withColumns(initial_group), "group", initial_components
        ),
        "group",
        merged_components,
    )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and the document with that id is the one kept. Words
    are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size forms a single shingle.

    A null text, or one without words, has no shingles and matches nothing. Texts are never truncated. Rows with the
    same id produce one result, taken from the row with the most shingles. Other columns and rows with a null id are
    ignored, and an empty input produces an empty result.
    """
    largest_sketch = F.max(F.struct("n_shingles", "fingerprint", "signature")).alias(
        "sketch"
    )
    sketches = (
        map_texts(documents, config.sketch, _SKETCHES_SCHEMA)
        .groupBy("doc_id")
        .agg(largest_sketch)
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"))
    shingle_sets = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "signature", "n_shingles"
    )
    shingle_sets, metrics = materialize_with_metrics(
        shingle_sets.agg(F.min("doc_id").alias("doc_id")),
        count=F.count("*"),
        shingles=F.avg("n_shingles"),
    )
    mean_bytes = config.symbols + _SHINGLE_BYTES * (metrics["shingles"] or 0)
    clusters = _cluster_shingle_sets(
        shingle_sets, documents, metrics["count"], mean_bytes, config
    ).select("fingerprint", "doc_id", "group")
    with_min_id = _with_group_aggregate(
        materialize(clusters), "group", "min(doc_id) AS least"
    )
    component_id = F.coalesce("least", "doc_id")
    return sketches.join(
        with_min_id.select("fingerprint", "least"), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )
