"""Graph algorithms on the network of actors who share titles.

The graph is bipartite: each edge is a *credit* linking a title to an actor, and values propagate from
actors to titles and back. The row count is therefore linear rather than quadratic in cast size.

Each iteration is checkpointed to shared storage to truncate the lineage and tolerate executor loss.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelshelf.catalog import ACTOR
from reelshelf.functions.formulas import aliased_columns
from reelshelf.operators.combine import union_by_name
from reelshelf.operators.components import connected_groups
from reelshelf.operators.skew import HOT_KEY_THRESHOLD, lookup_join, repeated_join
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import checkpoint, materialize, scratch


def known_credits(store: Store) -> DataFrame:
    """Return ``show_id, actor_id`` links, excluding the placeholder actor, which would connect unrelated casts."""
    return store.links_with_names(ACTOR, "left_semi", known_only=True)


@dataclass(frozen=True)
class _CastGraph:
    """Each actor's degree (``n_titles``), and functions that join per-actor or per-title values to the credits."""

    actors: DataFrame
    from_actors: Callable[[DataFrame], DataFrame]
    from_titles: Callable[[DataFrame], DataFrame]


@contextmanager
def _build_cast_graph(store: Store, hot_rows: int) -> Iterator[_CastGraph]:
    credits_df = known_credits(store)
    with scratch(credits_df.sparkSession) as persist:
        credits_df = persist(credits_df)
        with (
            repeated_join(credits_df, "actor_id", hot_rows) as from_actors,
            repeated_join(credits_df, "show_id", hot_rows) as from_titles,
        ):
            yield _CastGraph(
                credits_df.groupBy("actor_id").agg(
                    *aliased_columns(n_titles="count(*)")
                ),
                from_actors,
                from_titles,
            )


def _with_actor_names(store: Store, metrics_df: DataFrame) -> DataFrame:
    return store.names(ACTOR).join(metrics_df, "actor_id")


def components(store: Store) -> DataFrame:
    """Return each credited actor's ``component_id`` (the component's lowest actor id) and ``component_size``."""
    edges_df = known_credits(store).selectExpr(
        "'t' || show_id AS a", "string(actor_id) AS b"
    )
    with scratch(edges_df.sparkSession) as persist:
        actor_nodes_df = connected_groups(edges_df, persist).filter(
            "node NOT LIKE 't%'"
        )
        members_df = actor_nodes_df.selectExpr("bigint(node) AS actor_id", "root")
        components_df = persist(
            members_df.groupBy("root").agg(
                *aliased_columns(
                    component_id="min(actor_id)", component_size="count(*)"
                )
            )
        )
        actor_components_df = materialize(
            lookup_join(members_df, components_df, "root", size="component_size").drop(
                "root"
            )
        )
    return _with_actor_names(store, actor_components_df)


def _min_distance_per_actor(*distance_dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(distance_dfs)
        .groupBy("actor_id")
        .agg(*aliased_columns(distance="min(distance)"))
    )


def distances(store: Store, hot_rows: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return each credited actor's ``distance`` in shared titles from the most-credited actor, or null if unreachable.

    Uses breadth-first search. Neighbours of the frontier are at most one level back, so only the last
    two levels are needed to exclude visited actors.
    """
    with _build_cast_graph(store, hot_rows) as graph:
        source_actor_df = (
            _with_actor_names(store, graph.actors)
            .orderBy(desc("n_titles"), "actor_name", "actor_id")
            .limit(1)
        )
        levels = [checkpoint(source_actor_df.selectExpr("actor_id", "0 AS distance"))]
        while not levels[-1].isEmpty():
            frontier_titles_df = (
                graph.from_actors(levels[-1]).select("show_id").distinct()
            )
            neighbours_df = graph.from_titles(frontier_titles_df).selectExpr(
                "actor_id", f"{len(levels)} AS distance"
            )
            levels.append(
                checkpoint(
                    _min_distance_per_actor(neighbours_df, *levels[-2:]).filter(
                        f"distance = {len(levels)}"
                    )
                )
            )
    return _with_actor_names(
        store, _min_distance_per_actor(known_credits(store).select("actor_id"), *levels)
    )


def _chebyshev_coefficients(damping: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's weights for the previous update and the residual, for eigenvalues in ``[1 - damping, 1]``."""
    centre, radius = 1 - damping / 2, damping / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield previous_ratio * ratio, 2 * ratio / radius


def influence(
    store: Store,
    damping: float = 0.85,
    tolerance: float = 0.01,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each credited actor's ``n_titles`` and PageRank ``influence``, within a relative error of ``tolerance``.

    Scores are split across an actor's titles and then across each title's cast. This random walk has
    eigenvalues in [0, 1], so Chebyshev acceleration applies and needs a fifth as many passes as power iteration.

    The stopping criterion is a guaranteed error bound: with scores and residuals divided by ``n_titles``,
    no score's error exceeds the largest absolute residual divided by ``1 - damping``.
    """
    if not 0 < damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance must be at least 1e-9."
        )
    teleport_expr = f"{1 - damping}D"
    residual_expr = f"{teleport_expr} + {damping}D * sum(share) - max(score)"
    bound_exprs = (
        f"max(abs(residual) / n_titles) / {teleport_expr}",
        "min(score / n_titles)",
    )
    with _build_cast_graph(store, hot_rows) as graph:
        mean_titles = graph.actors.selectExpr("coalesce(avg(n_titles), 1)").first()[0]
        state_df = graph.actors.selectExpr(
            "*",
            f"{teleport_expr} + {damping / mean_titles}D * n_titles AS score",
            "0D AS stride",
        )
        passthrough_exprs = {
            column: f"max({column})" for column in ("n_titles", "score", "stride")
        }
        for momentum, step_size in _chebyshev_coefficients(damping):
            contributions_df = (
                graph.from_actors(state_df)
                .groupBy("show_id")
                .agg(*aliased_columns(share="avg(score / n_titles)"))
            )
            grouped_by_actor = union_by_name(
                [graph.from_titles(contributions_df).drop("show_id"), state_df]
            ).groupBy("actor_id")
            residuals_df = checkpoint(
                grouped_by_actor.agg(
                    *aliased_columns(**passthrough_exprs, residual=residual_expr)
                )
            )
            error_bound, min_normalized_score = residuals_df.selectExpr(
                *bound_exprs
            ).first()
            # Adding the residual to the result is a free power iteration, which scales the error by the damping factor.
            if error_bound is None or damping * error_bound <= tolerance * (
                min_normalized_score - error_bound
            ):
                break
            update_expr = f"{momentum}D * stride + {step_size}D * residual"
            state_df = residuals_df.selectExpr(
                "actor_id",
                "n_titles",
                f"score + {update_expr} AS score",
                f"{update_expr} AS stride",
            )
    return _with_actor_names(
        store,
        residuals_df.selectExpr(
            "actor_id", "n_titles", "score + residual AS influence"
        ),
    )
