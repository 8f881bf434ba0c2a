"""Test near-duplicate vector detection against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from recordmill.llm.embedding_dedup import near_duplicate_vectors
from recordmill.llm.hnsw import Graph
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import to_sorted_tuples

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("size", [1, 2, 33, 3000])
def test_hnsw_search_has_high_recall_and_is_exact_with_full_beam(size):
    rng = np.random.default_rng(size)
    vectors, query_vectors = (
        unit(rng.standard_normal((count, 32))).astype(np.float32)
        for count in (size, 100)
    )
    graph = Graph.build(vectors)
    nearest = (query_vectors @ vectors.T).argmax(axis=1)
    assert (graph.search(query_vectors, 48)[0][:, 0] == nearest).mean() >= 0.95
    assert (graph.search(query_vectors[:3], size)[0][:, 0] == nearest[:3]).all()
    assert len(graph.layers) == {1: 1, 2: 1, 33: 2, 3000: 3}[size]


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((700, 48)))
    near_threshold = base_vectors[:200] + rng.uniform(
        0.05, 0.09, (200, 1)
    ) * rng.standard_normal((200, 48))
    dense_cluster = base_vectors[-1] + rng.uniform(
        0.01, 0.06, (400, 1)
    ) * rng.standard_normal((400, 48))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                7 * near_threshold,
                dense_cluster,
                np.tile(dense_cluster[0], (50, 1)),
            ]
        )
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    component_ids = brute_force_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )

    result = near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), shard_values=250 * 64
    ).toArrow()
    assert to_sorted_tuples(result, *RESULT_COLUMNS) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    assert min(result["audit_recall"].drop_null().to_pylist()) >= 0.98


def test_beam_width_increases_to_meet_target_recall(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((2000, 256)))
    vectors = np.vstack(
        [
            base_vectors,
            unit(base_vectors + 0.1 * rng.standard_normal(base_vectors.shape)),
        ]
    )
    expected_links = (vectors @ vectors.T >= 0.4).sum() - len(vectors)
    result = near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), threshold=0.4, target_recall=1
    ).toPandas()
    assert result["beam"].max() > 32 and result["audit_recall"].min() == 1
    assert 0.995 * expected_links <= result["n_links"].sum() <= expected_links


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [nan, 1],
        [nan, 1],
        [inf, 0],
        [-inf, 0],
    ]
    valid_rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, 0]),
        (None, [2, 0]),
        (23, [-1, 0]),
    ]
    other_dimension_rows = [(30, [1, 0, 0]), (31, [4]), (32, [5]), (33, [-5])]
    result_df = near_duplicate_vectors(
        embeddings(
            spark, [*enumerate(invalid_vectors), *valid_rows, *other_dimension_rows]
        )
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (None, 4, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 4, 20, True)] * 2,
        (21, 4, 20, False),
        (22, 4, 20, False),
        (23, 0, 23, True),
        (30, 0, 30, True),
        (31, 1, 31, True),
        (32, 1, 31, False),
        (33, 0, 33, True),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()
