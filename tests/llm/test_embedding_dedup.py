from collections import Counter

import numpy as np
import pytest

from fieldtally.llm import reports
from fieldtally.llm.binary_codes import fit_coder, learn_rotation, normalize_vectors
from fieldtally.llm.embedding_dedup import cluster_embeddings
from tests.llm.support import (
    read_sample_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def embeddings(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df)


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Group duplicates by comparing all pairs. Assumes valid vectors whose ids are row indices."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_connected_components(
        ids.tolist(), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def rotate_vectors(
    unit_vectors: np.ndarray, directions: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = normalize_vectors(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("lopsided", [False, True])
def test_recall_just_above_threshold(spark, lopsided):
    rng = np.random.default_rng(0)
    scales, shift = (np.linspace(2, 0.1, 64), 1.5) if lopsided else (1, 0)
    unit_vectors = normalize_vectors(rng.standard_normal((1000, 64)) * scales + shift)
    cosines = rng.uniform(0.925, 0.94, (1000, 1))
    vectors = np.vstack(
        [
            unit_vectors,
            3 * rotate_vectors(unit_vectors, rng.standard_normal((1000, 64)), cosines),
        ]
    )
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    expected = np.array(
        [n_links for _, n_links, *_ in brute_force_duplicate_groups(rows)]
    )
    actual = (
        cluster_embeddings(embeddings(spark, rows))
        .toArrow()
        .sort_by("vec_id")["n_links"]
    )
    assert (actual.to_numpy() <= expected).all()
    assert actual.to_numpy().sum() >= 0.95 * expected.sum()


@pytest.mark.parametrize("tile_rows", [512, 40])
def test_skewed_bucket_counts_each_link_once(spark, tile_rows):
    rng = np.random.default_rng(1)
    dense_cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((150, 64))
    chain = [normalize_vectors(rng.standard_normal((1, 64)))]
    for _ in range(30):
        chain.append(
            rotate_vectors(chain[-1], rng.standard_normal((1, 64)), np.array(0.962))
        )
    vectors = np.vstack(
        [rng.standard_normal((200, 64)), dense_cluster, dense_cluster[[0] * 50], *chain]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = cluster_embeddings(
        embeddings(spark, rows), recall=0.999, tile_rows=tile_rows
    )
    assert collect_row_counts(actual) == Counter(brute_force_duplicate_groups(rows))


def test_handles_edge_case_vectors_labels_and_ids(spark):
    nan = float("nan")
    inf = float("inf")
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [1.0, -inf, 3.0],
    ]
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (200, valid_vector, None),
        (201, valid_vector, None),
        (202, valid_vector, 1),
        (203, [*valid_vector, 0.0], 0),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, valid_vector, 0),
        (1, valid_vector, 0),
        (None, valid_vector, 0),
        (2, [1e300, 2e300, 3e300], 0),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    rows += [(3, [1.0, 1.0], 0), (4, [1e-320, 1e-320], 0)]
    expected += [(3, 1, 3, True), (4, 1, 3, False)]
    assert collect_row_counts(cluster_embeddings(embeddings(spark, rows))) == Counter(
        expected
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample):
    rows = sorted(
        read_sample_rows(sample, "vec_id", "embedding", "label", table="embeddings")
    )
    actual = reports.embedding_near_duplicates(spark, str(sample))
    assert collect_row_counts(actual) == Counter(brute_force_duplicate_groups(rows))


def test_rotation_recovers_hypercube_vertices_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    vertices = rng.choice([-1.0, 1.0], (2000, 3)) + 0.05 * rng.standard_normal(
        (2000, 3)
    )
    points = vertices @ np.linalg.qr(rng.standard_normal((3, 3)))[0]
    assert np.abs(np.abs(points @ learn_rotation(points, rng)) - 1).mean() < 0.1

    vectors = rng.standard_normal((2000, 32)) + 0.7
    coder = fit_coder(vectors, 0.93, tables=32, recall=0.98)
    bit_means = ((normalize_vectors(vectors) - coder.centre) @ coder.planes > 0).mean(
        axis=0
    )
    assert coder.key_bits >= 8 and np.abs(bit_means - 0.5).max() < 0.07
