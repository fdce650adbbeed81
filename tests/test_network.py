import random
from collections import defaultdict

import numpy as np
import pytest

from reelshelf.operators import cast_graph
from reelshelf.operators.components import connected_groups
from reelshelf.plans import network
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import checkpoint, materialize
from tests.catalogs import build_store_tables, sorted_tuples, write_tables
from tests.comparing import run_reference_query
from tests.failures import simulate_executor_loss


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory) -> str:
    """Write a store whose cast graph covers several edge-case topologies.

    It has a hub actor in a third of the titles, a very large cast, a chain attached to the hub,
    an isolated actor, and casts connected only through the Unknown placeholder.
    """
    rng = random.Random(2)
    casts = [["hub", f"a{rng.randrange(40)}"] for _ in range(30)]
    casts += [
        [f"a{n}" for n in range(30, 120)],
        ["hub", "c0"],
        *([f"c{n}", f"c{n + 1}"] for n in range(7)),
    ]
    casts += [["Unknown", f"u{n}", f"v{n}"] for n in range(40)] + [
        ["alone"],
        ["alone"],
        ["Unknown"],
        [],
    ]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        build_store_tables([{"cast_list": cast} for cast in casts]),
    )


@pytest.fixture(params=["small_dir", "shapes_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


class ReferenceCreditNetwork:
    """In-memory reference implementation of the cast graph algorithms."""

    def __init__(self, data_dir: str):
        self.names = {}
        self.titles = defaultdict(list)
        self.casts = defaultdict(list)
        for show_id, actor, name in run_reference_query(data_dir, "known_credits"):
            self.names[actor] = name
            self.titles[actor].append(show_id)
            self.casts[show_id].append(actor)
        self.actors = sorted(self.names)

    def reach(self, source: int) -> dict[int, int]:
        distances, queue = {source: 0}, [source]
        for actor in queue:
            for neighbor in {
                neighbor
                for show_id in self.titles[actor]
                for neighbor in self.casts[show_id]
            } - distances.keys():
                distances[neighbor] = distances[actor] + 1
                queue.append(neighbor)
        return distances

    def distances(self) -> list[tuple]:
        ranked_actors = sorted(
            self.actors, key=lambda actor: (-len(self.titles[actor]), self.names[actor])
        )
        distance_by_actor = self.reach(ranked_actors[0]) if ranked_actors else {}
        return [
            (actor, self.names[actor], distance_by_actor.get(actor))
            for actor in self.actors
        ]

    def influence(self) -> np.ndarray:
        actor_index = {actor: n for n, actor in enumerate(self.actors)}
        transition_matrix = np.zeros((len(self.actors),) * 2)
        for source, show_ids in self.titles.items():
            for show_id in show_ids:
                for target in self.casts[show_id]:
                    transition_matrix[actor_index[target], actor_index[source]] += (
                        1 / len(show_ids) / len(self.casts[show_id])
                    )
        return np.linalg.solve(
            np.eye(len(transition_matrix)) - 0.85 * transition_matrix,
            np.full(len(transition_matrix), 0.15),
        )


def test_components(spark, data_dir):
    reference = ReferenceCreditNetwork(data_dir)
    component_by_actor = {}
    for actor in reference.actors:
        if actor not in component_by_actor:
            members = reference.reach(actor)
            component_by_actor.update(dict.fromkeys(members, (actor, len(members))))
    assert sorted_tuples(network.cast_components(spark, data_dir)) == [
        (a, reference.names[a], *component_by_actor[a]) for a in reference.actors
    ]


def test_long_chains_across_partitions_converge_in_few_iterations(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    materialized_dfs = []

    def record_and_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    components = connected_groups(
        spark.range(6_000).selectExpr("id AS a", "id + 3 AS b"), record_and_materialize
    ).collect()
    assert sorted(node for node, _ in components) == list(range(6_003))
    assert (
        len({root for _, root in components})
        == len({(node % 3, root) for node, root in components})
        == 3
    )
    assert 2 < len(materialized_dfs) < 50


def test_distances(spark, data_dir):
    assert (
        sorted_tuples(network.actor_distances(spark, data_dir))
        == ReferenceCreditNetwork(data_dir).distances()
    )


def test_influence(spark, data_dir):
    reference = ReferenceCreditNetwork(data_dir)
    rows = sorted_tuples(network.actor_influence(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (actor, reference.names[actor], len(reference.titles[actor]))
        for actor in reference.actors
    ]
    assert [row[3] for row in rows] == pytest.approx(
        list(reference.influence()), rel=0.01
    )


def test_distances_are_correct_after_executor_loss(spark, shapes_dir, monkeypatch):
    def checkpoint_with_executor_loss(df):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(cast_graph, "checkpoint", checkpoint_with_executor_loss)
    assert (
        sorted_tuples(network.actor_distances(spark, shapes_dir))
        == ReferenceCreditNetwork(shapes_dir).distances()
    )


def test_skew_handling_does_not_change_results(spark, shapes_dir):
    reference = ReferenceCreditNetwork(shapes_dir)
    store = Store.read(spark, shapes_dir)
    assert (
        sorted_tuples(cast_graph.distances(store, hot_rows=20)) == reference.distances()
    )
    scores = [row[3] for row in sorted_tuples(cast_graph.influence(store, hot_rows=20))]
    assert scores == pytest.approx(list(reference.influence()), rel=0.01)


def test_components_merge_in_one_iteration_only_below_edge_threshold(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def count_materializations() -> int:
        materialized_dfs = []
        edges_df = spark.range(600).selectExpr("id AS a", "id + 3 AS b")
        components = connected_groups(
            edges_df, lambda df: materialized_dfs.append(df) or materialize(df)
        ).collect()
        assert sorted(node for node, _ in components) == list(range(603))
        assert (
            len({root for _, root in components})
            == len({(node % 3, root) for node, root in components})
            == 3
        )
        return len(materialized_dfs)

    assert count_materializations() == 3
    monkeypatch.setattr("reelshelf.operators.components.FEW_TIES", 0)
    assert 3 < count_materializations() < 50
