from __future__ import annotations

import numpy as np
import pytest

from sitecast.llm import bundles, meetings, neighbour_graph
from sitecast.llm.neighbour_graph import NNDescentConfig, find_near_vectors
from tests.compare import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def brute_force_components(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's degree and connected component ID in the exact cosine similarity graph."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, components, len(vectors)).min(axis=1))
        < components
    ).any():
        components = min_labels[min_labels]
    return adjacency.sum(axis=1) - 1, components


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(1500, 32))
    near_threshold = base_vectors[:400] + 0.45 * rng.normal(size=(400, 32))
    tight_cluster = base_vectors[500] + 0.05 * rng.normal(size=(300, 32))
    loose_cluster = base_vectors[501] + 0.3 * rng.normal(size=(150, 32))
    arc = np.outer(np.cos(np.arange(9) / 3), base_vectors[502]) + np.outer(
        np.sin(np.arange(9) / 3), base_vectors[503]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_threshold,
                tight_cluster,
                loose_cluster,
                arc,
                tight_cluster[[0] * 200],
            ]
        )
    )

    result = find_near_vectors(table(spark, list(enumerate(vectors.tolist()))))
    _, n_links, components, _ = np.array(collect_sorted_rows(result, *RESULT_COLUMNS)).T
    expected_links, expected_components = brute_force_components(vectors)
    assert (n_links <= expected_links).all() and (
        expected_components[components] == expected_components
    ).all()
    assert (
        n_links.sum() >= 0.97 * expected_links.sum()
        and n_links[expected_links == 1].mean() >= 0.95
    )
    assert (components == expected_components).mean() >= 0.99


def test_cluster_larger_than_local_join_limit_stays_connected(spark, monkeypatch):
    monkeypatch.setattr(meetings, "MEETING_SIZE", 40)
    vectors = 1 + 0.01 * np.random.default_rng(5).normal(size=(70, 8))
    result = find_near_vectors(
        table(spark, list(enumerate(vectors.tolist())))
    ).toPandas()
    assert (result["component_id"] == 0).all() and result["n_links"].mean() >= 0.97 * 69


@pytest.fixture
def n_listed(monkeypatch) -> list[int]:
    """Record the number of links and spanning forest edges in the neighbour lists after each iteration."""
    original_improve_lists = neighbour_graph._improve_lists
    edge_counts = []

    def improve_lists_spy(*args):
        neighbour_lists = original_improve_lists(*args)
        edge_counts.append(
            neighbour_lists.selectExpr("sum(size(found) + size(roots))").first()[0]
        )
        return neighbour_lists

    monkeypatch.setattr(neighbour_graph, "_improve_lists", improve_lists_spy)
    return edge_counts


def test_loose_cluster_has_exact_link_counts_and_linear_storage(spark, n_listed):
    rng = np.random.default_rng(7)
    peak_edge_counts = []
    for size in (2000, 4000):
        vectors = np.vstack(
            [1 + 0.3 * rng.normal(size=(size, 64)), rng.normal(size=(500, 64))]
        )
        result = find_near_vectors(table(spark, list(enumerate(vectors.tolist()))))
        _, n_links, components, _ = np.array(
            collect_sorted_rows(result, *RESULT_COLUMNS)
        ).T
        expected_links, expected_components = brute_force_components(vectors)
        assert (n_links == expected_links).all() and (
            components == expected_components
        ).all()
        peak_edge_counts.append(max(n_listed))
    assert (
        peak_edge_counts[1] < 2.2 * peak_edge_counts[0]
        and peak_edge_counts[1] < expected_links.sum() / 40
    )


def test_neighbour_list_overflow_preserves_link_counts_and_components(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "CROWD_SIZE", 50)
    monkeypatch.setattr(meetings, "MEETING_SIZE", 120)
    rng = np.random.default_rng(8)
    # A chain of dense clusters spaced up to about the threshold distance apart, with sparse vectors along it.
    angles = np.concatenate(
        [np.repeat([0, 0.3, 0.75, 1.05], 200), np.linspace(-0.9, 1.2, 150)]
    )
    vectors = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((950, 14))]
    ) + rng.normal(0, 0.005, (950, 16))
    vectors = np.vstack([vectors, vectors[[5, 5, 900]]])
    result = find_near_vectors(
        table(spark, list(enumerate(vectors.tolist()))),
        NNDescentConfig(list_size=2, max_list_size=2),
    )
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id") == list(
        zip(range(953), *brute_force_components(vectors))
    )


def test_bundling_dense_clusters_preserves_boundary_links(spark, monkeypatch, n_listed):
    monkeypatch.setattr(bundles, "CROWD_SIZE", 50)
    monkeypatch.setattr(meetings, "MEETING_SIZE", 120)
    rng = np.random.default_rng(6)
    # Two dense clusters about the threshold distance apart, plus a few vectors at increasing distances from the first.
    angles = np.concatenate(
        [np.zeros(600), np.full(300, 0.45), np.linspace(0, -0.9, 30)]
    )
    vectors = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((930, 14))]
    ) + rng.normal(0, 0.012, (930, 16))
    vectors = np.vstack([vectors, vectors[[5, 5, 700, 915]]])

    result = find_near_vectors(table(spark, list(enumerate(vectors.tolist()))))
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id") == list(
        zip(range(934), *brute_force_components(vectors))
    )
    assert max(n_listed) < brute_force_components(vectors)[0].sum() / 50


def test_neighbour_list_capacity_doubles_when_full_up_to_max_size():
    capacities = NNDescentConfig(list_size=8, max_list_size=1500).room_for(
        np.array([0, 7, 8, 15, 16, 1000, 1024])
    )
    assert list(capacities) == [8, 8, 16, 16, 32, 1024, 1500]


def test_raises_when_recall_checks_fail(spark, monkeypatch):
    monkeypatch.setattr(meetings, "MEETING_SIZE", 1e-9)
    with pytest.raises(RuntimeError, match="recall"):
        find_near_vectors(
            table(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.1])]),
            NNDescentConfig(max_audits=1),
        )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1e200, 0.0])] * 2 + [
        (2, [1e-200]),
        (3, [1.0, 0.1, 0.0]),
        (3, [2.0, 9.0]),
        (4, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    vectors = table(
        spark, [(None, [1.0, 0.0]), *valid_rows, *enumerate(invalid_vectors, 5)]
    )
    assert collect_sorted_rows(
        find_near_vectors(add_conflicting_columns(vectors, "id", "n_links", "kept")),
        *RESULT_COLUMNS,
    ) == [
        (None, 0, None, True),
        *[(n, 2, 1, n == 1) for n in (1, 1, 2, 3, 3)],
        *[(n, 0, n, True) for n in range(4, 12)],
    ]
