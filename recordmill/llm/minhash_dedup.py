"""Near-duplicate text detection with MinHash LSH banding, using odd sketches to verify the candidates.

1. Each text is sketched once, and texts with the same shingle set are collapsed into one node.
2. Nodes that share a band are candidate pairs, filtered by the Hamming distance of their odd
   sketches. The connected components of the remaining links are called neighborhoods.
3. Within each neighborhood, links are verified against the full shingle sets.

Pairs are generated only inside tasks, which skip already connected pairs and return a spanning
forest. A neighborhood too large for one task is first split by prefix filtering, which separates
texts that share only boilerplate. Any that is still too large, such as a huge cluster of near
duplicates, is partitioned into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from recordmill.llm import sketches
from recordmill.llm.arrays import list_array, union_components
from recordmill.llm.corpus import row_identity
from recordmill.llm.duplicates import (
    group_exact_duplicates,
    component_memberships,
    with_component_ids,
)
from recordmill.llm.sketches import Similarity
from recordmill.llm.texts import apply_text_udf, pieces, sanitize_text
from recordmill.operators.components import connected_components
from recordmill.operators.frames import spread
from recordmill.operators.joins import broadcast_if_small, salted_join
from recordmill.scratch import materialize

BLOCK_DOCUMENTS = 1024

# When sizing blocks, this many shingles count as one extra document, so long documents weigh more.
_SHINGLES_PER_DOCUMENT = 2000
# Approximate number of members of a split neighborhood that are replicated to all its blocks to connect them.
_NUM_ANCHORS = 16
_BLOCK_KEYS = ["neighborhood", "block"]
_LINK_SCHEMA = "node bigint, other bigint"


def near_duplicate_texts(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs`.

    Texts are split on ASCII whitespace and ASCII-lowercased; a text shorter than the shingle size
    forms a single shingle. `component_id` is the minimum id in the connected component, and `kept`
    marks that document. There are no false positives. A pair exactly at the threshold is missed with
    a probability of about 1e-5, which falls steeply above it. No task compares more than about twice
    `block_documents` texts, and the result does not depend on that setting.

    Null and blank texts have no shingles and match nothing. Duplicate rows get the same result. Rows
    with a null id are matched normally, but `component_id` is null only if the component has no
    other id. Other columns are ignored, and empty input returns no rows.
    """
    return _label_duplicates(docs, similarity, block_documents).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_texts` keeps, unchanged and deduplicated by id and text."""
    kept_keys_df = (
        _label_duplicates(docs, similarity, BLOCK_DOCUMENTS)
        .filter("kept")
        .select("identity")
    )
    rows_df = docs.select(
        row_identity().alias("identity"), struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return rows_df.join(kept_keys_df.distinct(), "identity", "left_semi").select(
        "row.*"
    )


def _label_duplicates(
    docs: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    sketched_df = docs.select(
        "doc_id", row_identity().alias("identity"), _sketch(similarity).alias("sketch")
    )
    rows_df = materialize(sketched_df.select("doc_id", "identity", "sketch.*"))
    nodes_df = group_exact_duplicates(
        rows_df.filter("n_shingles > 0"),
        "doc_id",
        "identity",
        "n_shingles",
        "bands",
        "odd",
    )

    neighborhoods_df = component_memberships(
        _find_candidate_links(nodes_df, similarity, block_documents)
    ).toDF("node", "neighborhood")
    weight = ((1 + col("n_shingles") / _SHINGLES_PER_DOCUMENT) / block_documents).alias(
        "weight"
    )
    candidates_df = nodes_df.join(neighborhoods_df, "node").select(
        "identity", "node", "neighborhood", "odd", weight
    )
    texts_df = docs.select(
        row_identity().alias("identity"), sanitize_text().alias("text")
    )
    members_df = materialize(
        texts_df.join(broadcast_if_small(candidates_df), "identity")
        .drop("identity")
        .dropDuplicates(["node"])
    )

    labelled_nodes_df = with_component_ids(
        nodes_df, _find_verified_links(members_df, similarity)
    )
    components_df = materialize(
        labelled_nodes_df.select("fingerprint", "copies", "component_id")
    )
    labelled_df = salted_join(
        rows_df.filter("n_shingles > 0"),
        components_df,
        "fingerprint",
        "copies",
        "doc_id",
    )
    blank_docs_df = rows_df.filter("n_shingles = 0").withColumn(
        "component_id", col("doc_id")
    )
    result_df = labelled_df.unionByName(blank_docs_df, allowMissingColumns=True)
    return result_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _sketch(similarity: Similarity) -> Column:
    num_bands, rows_per_band = similarity.banding

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = sketches.shingle_sets(texts, similarity.shingle_words)
        samples = sketches.minhash_samples(shingle_sets)
        columns = {
            "n_shingles": pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "bands": list_array(
                sketches.band_keys(samples, num_bands, rows_per_band).ravel(),
                num_bands * np.arange(len(shingle_sets) + 1),
            ),
            "odd": pa.array(
                [bitmap.tobytes() for bitmap in sketches.odd_sketches(samples)]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return apply_text_udf(
        sketch_batch,
        "n_shingles bigint, fingerprint binary, bands array<bigint>, odd binary",
        "text",
    )


def _find_candidate_links(
    nodes_df: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    """Return links that connect every candidate pair whose odd sketches are within the Hamming distance threshold.

    A bucket too large for one task is connected as a whole, without that check. This can only merge
    neighborhoods, whose members are compared in blocks later, so no matches are lost.
    """
    shared_buckets_df = materialize(
        _filter_shared_buckets(
            nodes_df.select("node", explode("bands").alias("bucket"))
        )
    )
    is_oversized = col("size") > block_documents
    candidates_df = (
        shared_buckets_df.filter(~is_oversized)
        .select("bucket", "node")
        .join(nodes_df.select("node", "odd"), "node")
    )
    max_odd_bits = similarity.max_odd_bits

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_buckets(batches):
            buckets = table["bucket"].to_numpy()
            bitmaps = sketches.unpack_sketches(table["odd"])
            nodes, node_indices = np.unique(
                table["node"].to_numpy(), return_inverse=True
            )
            bucket_ends = np.searchsorted(buckets, buckets, side="right")
            labels = np.arange(len(nodes))
            left = np.arange(len(buckets))
            offset = 1
            while (left := left[left + offset < bucket_ends[left]]).size:
                unconnected = left[
                    labels[node_indices[left]] != labels[node_indices[left + offset]]
                ]
                matches = unconnected[
                    sketches.hamming_distance(
                        bitmaps[unconnected], bitmaps[unconnected + offset]
                    )
                    <= max_odd_bits
                ]
                labels = union_components(
                    labels, node_indices[matches], node_indices[matches + offset]
                )
                offset = offset + 1
            yield _spanning_forest_batch(nodes, labels)

    verified_df = (
        candidates_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, _LINK_SCHEMA)
    )
    return verified_df.union(
        shared_buckets_df.filter(is_oversized).select("node", "other")
    )


def _filter_shared_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Drop (node, bucket) rows in singleton buckets, and add each bucket's `size` and its minimum node as `other`."""
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("other")
    )
    return salted_join(
        bucketed_df,
        materialize(bucket_stats_df.filter("size > 1")),
        "bucket",
        "size",
        "node",
    )


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk batches that are sorted by bucket so that no bucket spans two output tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield table[:last_bucket_start]
        pending = table[last_bucket_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_verified_links(members_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified links that yield the same components as an all-pairs comparison within each neighborhood."""
    sized_df, any_split = _with_block_counts(members_df)
    if any_split:
        sized_df, any_split = _with_block_counts(
            materialize(
                _regroup_by_prefix_shingles(sized_df, similarity).select(
                    *members_df.columns
                )
            )
        )
    links_df = _link_within_tiles(
        _assign_blocks(sized_df).withColumn("label", col("node")),
        _BLOCK_KEYS,
        similarity,
    )
    if not any_split:
        return links_df
    components_df = connected_components(links_df)
    split_df = (
        sized_df.filter("blocks > 1")
        .join(components_df, "node", "left")
        .withColumn("label", coalesce("component", "node"))
    )
    return components_df.union(_links_across_blocks(materialize(split_df), similarity))


def _with_block_counts(members_df: DataFrame) -> tuple[DataFrame, bool]:
    """Add each neighborhood's number of `blocks` and, if it is split, its `size`. Also return whether any is split."""
    sizes_df = members_df.groupBy("neighborhood").agg(
        count("*").alias("size"), ceil(F.sum("weight")).alias("blocks")
    )
    split_df = broadcast_if_small(sizes_df.filter("blocks > 1"))
    return (
        members_df.join(split_df, "neighborhood", "left").fillna({"blocks": 1}),
        not split_df.isEmpty(),
    )


def _assign_blocks(sized_df: DataFrame) -> DataFrame:
    """Hash each member to one `block` of its neighborhood, and replicate anchors to every block."""
    flagged_df = sized_df.withColumn(
        "is_anchor", pmod(xxhash64("node", "size"), col("size")) < _NUM_ANCHORS
    )
    block_ids = when(col("is_anchor"), _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    return flagged_df.withColumn("block", explode(block_ids))


def _regroup_by_prefix_shingles(
    sized_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Regroup the members of split neighborhoods by `prefix_filter_shingles`, which never separates a matching pair.

    Shingles found in more than one anchor are treated as common. Every block holds the same anchors,
    so all blocks derive the same set of common shingles.
    """

    def explode_prefix_shingles(table: pa.Table) -> pa.Table:
        shingle_sets = _compute_shingle_sets(table, similarity)
        anchor_sets = [
            np.zeros(0, np.uint64),
            *compress(shingle_sets, table["is_anchor"].to_pylist()),
        ]
        shingles, anchor_counts = np.unique(
            np.concatenate(anchor_sets), return_counts=True
        )
        prefixes = [
            sketches.prefix_filter_shingles(
                shingle_set, shingles[anchor_counts > 1], similarity.percent
            )
            for shingle_set in shingle_sets
        ]
        exploded = table.select(["neighborhood", "node"]).take(
            np.repeat(np.arange(len(prefixes)), list(map(len, prefixes)))
        )
        return exploded.append_column(
            "shingle", pa.array(np.concatenate(prefixes).view(np.int64))
        )

    split_df = sized_df.filter("blocks > 1")
    grouped_blocks = spread(
        _assign_blocks(split_df).select(*_BLOCK_KEYS, "node", "is_anchor", "text"),
        *_BLOCK_KEYS,
    ).groupBy(*_BLOCK_KEYS)
    prefixes_df = grouped_blocks.applyInArrow(
        explode_prefix_shingles, "neighborhood bigint, node bigint, shingle bigint"
    )
    shared_buckets_df = _filter_shared_buckets(
        materialize(
            prefixes_df.selectExpr("node", "xxhash64(neighborhood, shingle) AS bucket")
        )
    )
    regrouped_df = component_memberships(
        shared_buckets_df.select("node", "other")
    ).toDF("node", "neighborhood")
    return sized_df.filter("blocks = 1").unionByName(
        split_df.drop("neighborhood").join(regrouped_df, "node")
    )


def _links_across_blocks(members_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the members outside their neighborhood's largest component with the members of every block.

    Pairs within that component are already connected, so the cost for a huge cluster of near
    duplicates is only the number of members outside it times the number of blocks.
    """
    label_weights_df = members_df.groupBy("neighborhood", "size", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_components_df = label_weights_df.groupBy("neighborhood", "size").agg(
        max_by("label", "weight").alias("core"),
        ceil(F.sum("weight") - F.max("weight")).alias("loose_blocks"),
    )
    unresolved_df = salted_join(
        members_df.drop("size"),
        materialize(largest_components_df.filter("loose_blocks > 0")),
        "neighborhood",
        "size",
        "node",
    )
    probes_df = unresolved_df.filter("label != core").select(
        "*",
        _hash_block_id("loose_blocks").alias("loose_block"),
        explode(_all_block_ids("blocks")).alias("block"),
    )
    targets_df = unresolved_df.select(
        "*",
        explode(_all_block_ids("loose_blocks")).alias("loose_block"),
        _hash_block_id("blocks").alias("block"),
    )
    return _link_within_tiles(
        probes_df.union(targets_df),
        ["neighborhood", "loose_block", "block"],
        similarity,
    )


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _link_within_tiles(
    members_df: DataFrame, tile_keys: list[str], similarity: Similarity
) -> DataFrame:
    """Return a spanning forest over the labels of each tile. Members that share a label are already connected."""
    max_odd_bits = similarity.max_odd_bits

    def link_tile(table: pa.Table) -> pa.Table:
        shingle_sets = _compute_shingle_sets(table, similarity)
        bitmaps = sketches.unpack_sketches(table["odd"])
        nodes, node_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
        labels = np.arange(len(nodes))
        for row in range(len(shingle_sets) - 1):
            candidates = (
                row
                + 1
                + np.flatnonzero(
                    labels[node_indices[row + 1 :]] != labels[node_indices[row]]
                )
            )
            candidates = candidates[
                sketches.hamming_distance(bitmaps[row], bitmaps[candidates])
                <= max_odd_bits
            ]
            if candidates.size:
                candidates = candidates[
                    sketches.are_similar(
                        shingle_sets[row],
                        [shingle_sets[i] for i in candidates],
                        similarity.percent,
                    )
                ]
                labels = union_components(
                    labels,
                    np.full(len(candidates), node_indices[row]),
                    node_indices[candidates],
                )
        return pa.Table.from_batches([_spanning_forest_batch(nodes, labels)])

    return (
        spread(members_df.select(*tile_keys, "label", "odd", "text"), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(link_tile, _LINK_SCHEMA)
    )


def _compute_shingle_sets(table: pa.Table, similarity: Similarity) -> list[np.ndarray]:
    texts = table["text"].combine_chunks()
    return [
        shingles
        for chunk in pieces(texts)
        for shingles in sketches.shingle_sets(texts[chunk], similarity.shingle_words)
    ]


def _spanning_forest_batch(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    is_non_root = labels != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]}
    )
