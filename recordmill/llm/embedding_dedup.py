"""Near-duplicate detection for embeddings, using one HNSW graph per shard and searching all shard pairs.

Each task searches two shards against each other, increasing the beam width until a recall audit passes.
Candidates are verified by cosine similarity in double precision. Tasks return link counts and a
spanning forest rather than all pairs, and the forests are merged with connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from recordmill.llm.arrays import list_array, lengths_to_offsets, union_components
from recordmill.llm.duplicates import group_exact_duplicates, with_component_ids
from recordmill.llm.hnsw import DEGREE, NO_LINK, Graph, layer_sizes
from recordmill.operators.frames import spread
from recordmill.operators.joins import broadcast_if_small, salted_join
from recordmill.scratch import materialize

MIN_SHARDS = 4
AUDIT_INTERVAL = 50

_AUDIT_PROBES = 400
_INITIAL_BEAM_WIDTH = 32
# Graph search uses single precision, so it accepts candidates up to this far below the threshold.
_ROUNDING_TOLERANCE = 1e-4
_CELLS_PER_BATCH = 1 << 20
_SHARD_PAIR_SCHEMA = (
    "node bigint, other bigint, n_links bigint, beam int, recall double"
)


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    target_recall: float = 0.98,
    shard_values: int = 1 << 21,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept, beam, audit_recall) for each row of (vec_id, embedding).

    Vectors are linked only if their cosine similarity is at least `threshold`. `n_links` counts the
    other rows linked directly, `component_id` is the minimum id in the connected component, and `kept`
    flags the row with that id.

    Each search is audited against brute force, using queries whose id is divisible by `AUDIT_INTERVAL`
    and synthetic probes exactly at the threshold from an indexed vector. The beam widens until it finds
    `target_recall` of their links. A link is lost only if the searches from both endpoints miss it.
    `beam` and `audit_recall` are the maximum beam width and minimum recall of the searches that
    produced a row's links. Each shard holds at most about `shard_values` vector elements.

    Vectors that are null, empty or all zeros, or contain null or non-finite elements, are never linked,
    nor are vectors of different lengths. Identical vectors and duplicate rows are linked to each other.
    `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 <= target_recall <= 1):
        raise ValueError(
            "The threshold must lie between 0 and 1, and so must the target recall"
        )
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    fingerprint = when(is_valid, unhex(sha2(vector.cast("string"), 256)))
    df = materialize(
        embeddings.select(
            "vec_id", vector.alias("vector"), fingerprint.alias("fingerprint")
        )
    )
    groups = group_exact_duplicates(df.dropna(subset="fingerprint"), "vec_id", "vector")

    edges = materialize(
        _search_shard_pairs(build_index(groups, shard_values), threshold, target_recall)
    )
    stats = edges.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("recall").alias("audit_recall"),
    )
    labeled_groups = with_component_ids(
        groups.drop("vector"), edges.select("node", "other")
    ).join(stats, "node", "left")
    joined_df = salted_join(
        df.dropna(subset="fingerprint"),
        materialize(labeled_groups),
        "fingerprint",
        "copies",
        "vec_id",
    )
    return joined_df.unionByName(
        df.filter("fingerprint IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
        "beam",
        "audit_recall",
    )


def build_index(groups: DataFrame, shard_values: int) -> DataFrame:
    """Build one HNSW graph per shard. Return each distinct vector with its `shard`, `position` and per-layer `links`."""
    vectors = groups.withColumn("dimension", F.size("vector"))
    num_shards = ceil(
        count("*") * greatest("dimension", lit(2 * DEGREE)) / shard_values
    )
    shard_counts = vectors.groupBy("dimension").agg(
        greatest(num_shards, lit(MIN_SHARDS)).alias("shards")
    )
    sharded_df = vectors.join(broadcast_if_small(shard_counts), "dimension")
    sharded_df = sharded_df.withColumn(
        "shard", pmod(xxhash64("fingerprint"), col("shards"))
    )

    def build_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("fingerprint")
        layers = Graph.build(_l2_normalize(_to_scaled_matrix(table))).layers
        node_idx = np.concatenate([np.arange(len(links)) for links in layers])
        links = np.vstack(layers)[np.argsort(node_idx, kind="stable")].ravel()
        table = table.append_column(
            "position", pa.array(np.arange(len(table), dtype=np.int32))
        )
        return table.append_column(
            "links",
            list_array(links, lengths_to_offsets(DEGREE * np.bincount(node_idx))),
        )

    schema = (
        f"{', '.join(map(' '.join, sharded_df.dtypes))}, position int, links array<int>"
    )
    return (
        spread(sharded_df, "dimension", "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(build_graph, schema)
    )


def _search_shard_pairs(
    index: DataFrame, threshold: float, target_recall: float
) -> DataFrame:
    """Search every shard pair, including each shard with itself. Return one row per pair and linked node."""
    paired_df = index.withColumn(
        "partner", explode(sequence(lit(0), col("shards") - 1))
    )
    paired_df = paired_df.withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )

    def search_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("position", "ascending")])
        vectors = _to_scaled_matrix(table)
        shard_ids = table["shard"].to_numpy()
        shard_rows = np.split(
            np.arange(len(table)), np.flatnonzero(np.diff(shard_ids)) + 1
        )
        shards = [
            _Shard.load(table[rows[0] : rows[-1] + 1], vectors[rows], rows, threshold)
            for rows in shard_rows
        ]
        clusters = np.concatenate([shard.rows[shard.families] for shard in shards])
        audits = []
        for source, target in zip(shards, reversed(shards)):
            audits.append(
                target.widen_beam(
                    source.graph.vectors[source.audited], threshold, target_recall
                )
            )
            for query_idx, neighbor_idx in target.hits(
                source.graph.vectors, audits[-1][0], threshold
            ):
                clusters = union_components(
                    clusters, source.rows[query_idx], target.rows[neighbor_idx]
                )

        n_links, labels = _verify_links(
            vectors, table["copies"].to_numpy(), shard_ids, clusters, threshold
        )
        nodes = table["node"].to_numpy()
        linked = np.flatnonzero(n_links)
        columns = {
            "node": nodes[linked],
            "other": nodes[labels[linked]],
            "n_links": n_links[linked],
        }
        columns["beam"] = np.full(
            len(linked), max(beam for beam, _ in audits), np.int32
        )
        columns["recall"] = np.full(
            len(linked), min(recall for _, recall in audits), np.float64
        )
        return pa.table(columns)

    pair_keys = ["dimension", "low", "high"]
    projected_df = paired_df.select(
        *pair_keys, "shard", "position", "node", "first_id", "copies", "vector", "links"
    )
    return (
        spread(projected_df, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(search_pair, _SHARD_PAIR_SCHEMA)
    )


@dataclass(frozen=True)
class _Shard:
    """One shard's HNSW graph, with its `rows` in the shard pair's table.

    `families` labels the connected components formed by graph edges that meet the threshold. Finding
    one member finds the whole component, so the beam need not hold an entire cluster of near-duplicates.
    """

    graph: Graph
    rows: np.ndarray
    families: np.ndarray
    audited: np.ndarray

    @classmethod
    def load(
        cls, table: pa.Table, vectors: np.ndarray, rows: np.ndarray, threshold: float
    ) -> _Shard:
        link_lists = table["links"].combine_chunks()
        links = link_lists.flatten().to_numpy().reshape(-1, DEGREE)
        offsets = lengths_to_offsets(link_lists.value_lengths().to_numpy() // DEGREE)
        layers = [
            links[offsets[:size] + layer]
            for layer, size in enumerate(layer_sizes(len(table)))
        ]
        graph = Graph(_l2_normalize(vectors), layers)
        components = np.arange(len(table))
        for neighbors in layers[0].T:
            cosines = np.einsum("ij,ij->i", graph.vectors, graph.vectors[neighbors])
            similar_idx = np.flatnonzero(
                (cosines >= threshold - _ROUNDING_TOLERANCE) & (neighbors != NO_LINK)
            )
            components = union_components(
                components, similar_idx, neighbors[similar_idx]
            )
        return cls(
            graph,
            rows,
            components,
            table["first_id"].fill_null(1).to_numpy() % AUDIT_INTERVAL == 0,
        )

    def hits(
        self, queries: np.ndarray, beam: int, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for search results that meet the threshold."""
        batch_size = max(_CELLS_PER_BATCH // beam, 1)
        for start in range(0, len(queries), batch_size):
            nodes, cosines = self.graph.search(
                queries[start : start + batch_size], beam
            )
            query_idx, col_idx = np.nonzero(cosines >= threshold - _ROUNDING_TOLERANCE)
            yield start + query_idx, nodes[query_idx, col_idx]

    def widen_beam(
        self, queries: np.ndarray, threshold: float, target_recall: float
    ) -> tuple[int, float]:
        """Widen the beam until it reaches `target_recall` or covers the shard, and return (beam width, recall).

        Recall is the fraction of the components found by brute force that the graph search also finds.
        """
        queries, size = np.vstack([queries, self._probes(threshold)]), len(
            self.families
        )
        expected = np.concatenate(
            [
                query_idx * size
                + np.unique(
                    self.families[
                        self.graph.vectors @ query
                        >= threshold - _ROUNDING_TOLERANCE / 2
                    ]
                )
                for query_idx, query in enumerate(queries)
            ]
        )
        beam = _INITIAL_BEAM_WIDTH
        while True:
            found = [
                query_idx * size + self.families[node]
                for query_idx, node in self.hits(queries, beam, threshold)
            ]
            recall = (
                float(np.isin(expected, np.concatenate(found)).mean())
                if expected.size
                else 1.0
            )
            if recall >= target_recall or beam >= size:
                return beam, recall
            beam = min(beam * 3 // 2, size)

    def _probes(self, threshold: float) -> np.ndarray:
        """Generate worst-case queries by randomly rotating indexed vectors to a cosine similarity of `threshold`."""
        rng = np.random.default_rng(0)
        anchors = self.graph.vectors[
            rng.integers(len(self.families), size=_AUDIT_PROBES)
        ]
        noise = rng.standard_normal(anchors.shape)
        orthogonal = _l2_normalize(
            noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
        )
        return _l2_normalize(
            threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal
        )


def _verify_links(
    vectors: np.ndarray,
    copies: np.ndarray,
    shard_ids: np.ndarray,
    clusters: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify links within each candidate cluster by exact cosine similarity.

    Return each row's number of links to the other side of the shard pair, and its component label.
    """
    norms = np.linalg.norm(vectors, axis=1)
    is_self_join = shard_ids[0] == shard_ids[-1]
    n_links = np.zeros(len(vectors), np.int64)
    labels = np.arange(len(vectors))
    clustered = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
    clustered = clustered[np.argsort(clusters[clustered], kind="stable")]
    for members in np.split(
        clustered, np.flatnonzero(np.diff(clusters[clustered])) + 1
    ):
        left, right = (
            np.flatnonzero(shard_ids[members] == shard)
            for shard in (shard_ids[0], shard_ids[-1])
        )
        right_rows = members[right]
        local_labels = np.arange(len(members))
        right_vectors = vectors[right_rows].T
        batch_size = max(_CELLS_PER_BATCH // max(len(right), 1), 1)
        for start in range(0, len(left), batch_size):
            left_rows = members[left[start : start + batch_size]]
            linked = (
                vectors[left_rows]
                @ right_vectors
                / np.outer(norms[left_rows], norms[right_rows])
                >= threshold
            )
            if is_self_join:
                linked &= left_rows[:, None] < right_rows
            n_links[left_rows] += linked @ copies[right_rows]
            n_links[right_rows] += copies[left_rows] @ linked
            row_idx, col_idx = np.nonzero(linked)
            local_labels = union_components(
                local_labels, left[start + row_idx], right[col_idx]
            )
        labels[members] = members[local_labels]
    return n_links, labels


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as matrix rows, each scaled by a power of two to avoid overflow without rounding error."""
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)
