"""Tests that compare graph algorithms and queries with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from reelstrata.analytics.queries import collaboration_distance, person_influence_rank
from reelstrata.operators import graphs
from reelstrata.operators.components import connected_components
from reelstrata.operators.graphs import bipartite_distances, bipartite_page_rank
from reelstrata.storage.scratch import new_scratch_path
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
    fetch_sql_rows,
    write_exports,
)

CREDITS_SQL = """
    SELECT person_id, trim(id, ' '), bool_or(lower(trim(role, ' ')) = 'director') FROM catalog_credits
    WHERE person_id IS NOT NULL AND id IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("links_at_once", [1, 40, 10_000])
def test_connected_components_are_independent_of_batch_size(spark, links_at_once):
    rng = random.Random(7)
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 140)]
    random_edges = [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    edges = [(f"n{a}", f"n{b}") for a, b in chain + star + random_edges]
    degenerate_edges = [("loop", "loop"), ("n1", None), ("n2", "n1")]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_at_once)}
    ):
        node_labels = collect_rows(
            connected_components(
                make_df(spark, "a string, b string", edges + degenerate_edges), 1
            )
        )
    components = defaultdict(set)
    for node, component in node_labels:
        components[component].add(node)
    graph = brute_force.neighbours(edges)
    assert len(node_labels) == len(graph)
    assert all(
        nodes == set(brute_force.shortest_path_lengths(component, graph))
        for component, nodes in components.items()
    )


@pytest.mark.parametrize("iterations", [1, 6])
def test_page_rank_with_hubs_on_both_sides(spark, iterations):
    rng = random.Random(8)
    edges = {(rng.randrange(60), f"t{rng.randrange(40)}") for _ in range(120)}
    edges |= {(n, "crowd") for n in range(50)} | {(0, f"t{n}") for n in range(30)}
    graph = brute_force.neighbours(edges)
    ranks = brute_force.page_rank(graph, iterations)
    assert_same_rows(
        bipartite_page_rank(
            make_df(spark, "person int, title string", edges),
            iterations,
            0.85,
            neighbours_per_shard=4,
        ),
        [
            (person, len(graph[person]), ranks[person])
            for person in {person for person, _ in edges}
        ],
    )


def test_bipartite_distances_on_long_chain(spark):
    edges = [(n + offset, f"t{n}") for n in range(8) for offset in (0, 1)] + [
        (50, "apart"),
        (51, "apart"),
    ]
    distances_df = bipartite_distances(
        make_df(spark, "person int, title string", edges),
        make_df(spark, "person int", [(1,)]),
    )
    assert_same_rows(distances_df, [(n, abs(n - 1)) for n in range(9)])


def test_bipartite_distances_prunes_visited_edges_and_cleans_up_intermediate_data(
    spark, monkeypatch
):
    edges = [(n, "crowd") for n in range(500)] + [
        (n + offset, f"t{n}") for n in range(499, 502) for offset in (0, 1)
    ]
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    lookup = graphs.lookup
    scanned_row_counts = []

    def lookup_spy(df, lookup_df, on, how):
        scanned_row_counts.extend([df.count()] if how == "left_semi" else [])
        return lookup(df, lookup_df, on, how)

    monkeypatch.setattr(graphs, "lookup", lookup_spy)
    paths_before = set(scratch_dir.iterdir())
    distances_df = bipartite_distances(
        make_df(spark, "person int, title string", edges),
        make_df(spark, "person int", [(0,)]),
    )
    assert dict(collect_rows(distances_df.groupBy("distance").count())) == {
        0: 1,
        1: 499,
        2: 1,
        3: 1,
        4: 1,
    }
    assert max(scanned_row_counts[4:]) < 10
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_person_influence_rank(spark, data_dir):
    edges = [
        (person, title) for person, title, _ in fetch_sql_rows(data_dir, CREDITS_SQL)
    ]
    graph = brute_force.neighbours(edges)
    ranks = brute_force.page_rank(graph, 20)
    expected = [
        (person, len(graph[person]), ranks[person])
        for person in {person for person, _ in edges}
    ]
    assert_same_rows(person_influence_rank(spark, data_dir), expected)


def test_collaboration_distance(spark, data_dir):
    credits = fetch_sql_rows(data_dir, CREDITS_SQL)
    director_counts = Counter(
        person for person, _, is_director in credits if is_director
    )
    source = min(
        director_counts,
        key=lambda person: (-director_counts[person], person),
        default=None,
    )
    hops = brute_force.shortest_path_lengths(
        source, brute_force.neighbours(credit[:2] for credit in credits)
    )
    expected = {
        (person, hops[person] // 2 if person in hops else None)
        for person, _, _ in credits
    }
    assert_same_rows(collaboration_distance(spark, data_dir), expected)


def test_collaboration_distance_is_null_without_directors(spark, tmp_path):
    credits = [{"person_id": person, "id": "tm1", "role": "ACTOR"} for person in (1, 2)]
    distances_df = collaboration_distance(
        spark, write_exports(tmp_path, catalog_credits=credits)
    )
    assert_same_rows(distances_df, [(1, None), (2, None)])
