from __future__ import annotations

import random

import pytest

from sitecast.operators import components
from sitecast.operators.site_groups import group_linked_sites
from sitecast.session import session_setting
from tests.compare import collect_sorted_rows


def union_find(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    parent = {}

    def find_root(node: int) -> int:
        return find_root(parent[node]) if node in parent else node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        if min_root < max_root:
            parent[max_root] = min_root
    return sorted((node, find_root(node)) for node in parent)


@pytest.mark.parametrize("batch_size", [1, 2, 16])
def test_contraction_matches_union_find_regardless_of_batch_size(
    spark, monkeypatch, batch_size
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 0)
    rng = random.Random(batch_size)
    edges = [(rng.randint(-30, 30), rng.randint(-30, 30)) for _ in range(45)]
    edges_df = spark.createDataFrame([*edges, (None, 1)], "one int, other int")
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size)
    ):
        assert collect_sorted_rows(
            components.connected_components(edges_df)
        ) == union_find(edges)


@pytest.mark.parametrize("links_per_task", [0, 10**6])
def test_groups_merge_across_batch_boundaries(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    incident_sites = [(1, 1), (1, 20_000), (2, 2), (2, 20_000), (3, 2)] + [
        (100 + i, 10 + i) for i in range(9_996)
    ]
    groups = group_linked_sites(
        spark.createDataFrame(incident_sites, "incident_id bigint, site bigint")
    )
    assert collect_sorted_rows(groups.filter("group_size > 1"), "site", "group_id") == [
        (1, 1),
        (2, 1),
        (20_000, 1),
    ]
