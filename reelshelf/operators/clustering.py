"""Cluster similar titles using spherical k-means on the term vectors of an index.

Centroids span the whole vocabulary, so they are stored as a table with one row per term and joined to title terms.
Weights are summed as fixed-point integers, so cluster assignments do not depend on input partitioning.

Titles are partitioned once and cached. Each iteration shuffles only the occurrences of rare terms and the terms of
titles that change cluster.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from reelshelf.functions.formulas import literal, aliased_columns
from reelshelf.functions.text import LIST_SEPARATOR
from reelshelf.operators.combine import join_summaries
from reelshelf.operators.ranking import top, top_n_per_group
from reelshelf.operators.skew import (
    MAX_HOT_KEYS,
    compute_num_partitions,
    lookup_join,
    lookup_join_parts,
)
from reelshelf.session import freeing_shuffles
from reelshelf.sources.workspace import materialize, scratch

# Fixed-point scale factors for title weights and centroid weights.
_TITLE_GRAIN, _CENTRE_GRAIN = 10**4, 10**12
_TITLES_PER_PARTITION = 200_000


def _entries(titles: DataFrame, *passthrough_columns: str) -> DataFrame:
    exploded_df = titles.selectExpr("*", "posexplode(terms) AS (place, term)")
    return exploded_df.selectExpr(
        *passthrough_columns, "term", f"ceil(weights[place] * {_TITLE_GRAIN}) AS grains"
    )


@contextmanager
def _cache_partitioned(titles: DataFrame, n_partitions: int) -> Iterator[DataFrame]:
    """Repartition titles by ``show_id`` and cache them on disk. Lost partitions are recomputed from the stored rows."""
    cached_df = titles.repartition(n_partitions, "show_id").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _add_up(centroids_df: DataFrame, reassigned_df: DataFrame, k: int) -> DataFrame:
    """Subtract reassigned titles' weights from their ``earlier`` centroid, if any, and add them to the new one."""
    delta_expr = (
        "stack(2, cluster_no, grains, earlier, -grains) AS (cluster_no, grains)"
    )
    deltas_df = (
        _entries(reassigned_df, "cluster_no", "earlier")
        .selectExpr("term", delta_expr)
        .filter("cluster_no IS NOT NULL")
    )
    net_deltas_df = deltas_df.groupBy("term", "cluster_no").agg(
        *aliased_columns(grains="sum(grains)")
    )
    updates_df = net_deltas_df.selectExpr(
        "term", *(f"if(cluster_no = {i}, grains, 0)" for i in range(k)), "0L"
    )
    return (
        centroids_df.union(updates_df)
        .groupBy("term")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in centroids_df.columns[1:]}
            )
        )
    )


def _lengths(centroids_df: DataFrame, k: int) -> list[float]:
    squared_norm_exprs = (
        f"sum(CAST(sum_{i} AS decimal(18)) * CAST(sum_{i} AS decimal(18)))"
        for i in range(k)
    )
    return [
        float(squared_norm or 0) ** 0.5
        for squared_norm in centroids_df.selectExpr(*squared_norm_exprs).first()
    ]


def _assign_nearest_centroid(
    titles: DataFrame, n_partitions: int, centroids_df: DataFrame, norms: list[float]
) -> DataFrame:
    """Return each ``show_id`` with its nearest centroid's ``cluster_no``, or null if no centroid shares a term."""
    max_hot_keys = 8 * MAX_HOT_KEYS // (8 + len(norms))
    common_terms_df, *rare_term_dfs = lookup_join_parts(
        _entries(titles, "show_id"), centroids_df, "term", "n_titles", max_hot_keys
    )
    scales = [_CENTRE_GRAIN / max(norm, 1) for norm in norms]

    def compute_dot_products(joined_df: DataFrame, prefix: str) -> DataFrame:
        dot_product_exprs = {
            f"{prefix}_{i}": f"sum(grains * bigint(sum_{i} * {scale}D))"
            for i, scale in enumerate(scales)
        }
        return joined_df.groupBy("show_id").agg(*aliased_columns(**dot_product_exprs))

    scores_df = compute_dot_products(common_terms_df, "common")
    cosine_exprs = [f"common_{i}" for i in range(len(scales))]
    if rare_term_dfs:
        rare_scores_df = compute_dot_products(
            rare_term_dfs[0].repartition(n_partitions, "show_id"), "rare"
        )
        scores_df = scores_df.join(
            rare_scores_df.hint("shuffle_hash"), "show_id", "full"
        )
        cosine_exprs = [
            f"coalesce(common_{i}, 0) + coalesce(rare_{i}, 0)"
            for i in range(len(scales))
        ]
    nearest_expr = "if(array_max(cosines) > 0, int(array_position(cosines, array_max(cosines))) - 1, NULL)"
    cosines_df = scores_df.select(
        "show_id", *aliased_columns(cosines=f"array({', '.join(cosine_exprs)})")
    )
    return cosines_df.select("show_id", *aliased_columns(cluster_no=nearest_expr))


def assign_clusters(
    vectors: DataFrame, k: int = 20, max_steps: int = 20, min_gain: float = 0.01
) -> DataFrame:
    """Return each title's ``show_id, terms, weights`` with a ``cluster_no`` in ``[0, k)``.

    Each centroid is initialized to one of the highest-weighted terms. Iteration stops after ``max_steps``, or once
    the relative increase in the sum of centroid norms is at most ``min_gain``. Titles still unassigned at that
    point are assigned by hashing their most common term.
    """
    spark = vectors.sparkSession
    vectors_df = vectors.select("show_id", "terms", "weights")
    n_partitions = compute_num_partitions(spark, vectors.count(), _TITLES_PER_PARTITION)

    def copartition(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, "show_id").hint("shuffle_hash")

    with _cache_partitioned(vectors_df, n_partitions) as titles, scratch(
        spark
    ) as persist, freeing_shuffles(spark):
        aggregations = aliased_columns(
            mass=f"sum(grains * grains div {_TITLE_GRAIN})", n_titles="count(*)"
        )
        term_stats_df = persist(_entries(titles).groupBy("term").agg(*aggregations))
        seed_terms_df = top(term_stats_df, [desc("mass"), "term"], k).select(
            "term", "rank"
        )
        seed_cols = aliased_columns(
            **{f"sum_{i}": f"bigint(rank <=> {i + 1})" for i in range(k)}
        )
        centroids_df = persist(
            term_stats_df.join(broadcast(seed_terms_df), "term", "left").select(
                "term", *seed_cols, "n_titles"
            )
        )
        norms = [1.0] * k
        assignments_df = persist(
            _assign_nearest_centroid(titles, n_partitions, centroids_df, norms)
        )
        transitions_df = assignments_df.selectExpr("*", "int(NULL) AS earlier")
        centroids_df = centroids_df.withColumns(
            {f"sum_{i}": expr("0L") for i in range(k)}
        )
        for _ in range(max_steps):
            reassigned_df = titles.join(
                copartition(transitions_df.filter("NOT cluster_no <=> earlier")),
                "show_id",
            )
            centroids_df = persist(_add_up(centroids_df, reassigned_df, k))
            previous_norm_sum, norms = sum(norms), _lengths(centroids_df, k)
            previous_assignments_df, assignments_df = assignments_df, persist(
                _assign_nearest_centroid(titles, n_partitions, centroids_df, norms)
            )
            transitions_df = assignments_df.join(
                previous_assignments_df.toDF("show_id", "earlier"), "show_id"
            )
            if sum(norms) <= previous_norm_sum * (1 + min_gain):
                break
        fallback_expr = f"coalesce(cluster_no, pmod(hash(element_at(terms, -1)), {k}))"
        return materialize(
            titles.join(copartition(assignments_df), "show_id").withColumn(
                "cluster_no", expr(fallback_expr)
            )
        )


def describe_clusters(members_df: DataFrame, n_terms: int = 5) -> DataFrame:
    """Return each title's cosine ``similarity`` to its cluster's full centroid, and that centroid's ``top_terms``."""
    exploded_df = members_df.selectExpr("*", "posexplode(terms) AS (place, term)")
    join_key_expr = "cluster_no || ' ' || term AS cell"
    term_weights_df = exploded_df.selectExpr(
        "show_id", "cluster_no", "term", join_key_expr, "weights[place] AS weight"
    )
    centroids_df = materialize(
        term_weights_df.groupBy("cluster_no", "term").agg(
            *aliased_columns(sum="sum(weight)", n_titles="count(*)")
        )
    )
    top_terms_expr = f"array_join(sort_array(collect_list(struct(rank, term))).term, {literal(LIST_SEPARATOR)})"
    top_terms_df = top_n_per_group(
        centroids_df, ["cluster_no"], [expr("round(sum, 6)").desc(), "term"], n_terms
    )
    cluster_summary_df = join_summaries(
        centroids_df.groupBy("cluster_no").agg(
            *aliased_columns(length="sqrt(sum(sum * sum))")
        ),
        top_terms_df.groupBy("cluster_no").agg(
            *aliased_columns(top_terms=top_terms_expr)
        ),
        by=["cluster_no"],
    )
    return (
        lookup_join(
            term_weights_df,
            centroids_df.selectExpr(join_key_expr, "sum", "n_titles"),
            "cell",
            size="n_titles",
        )
        .groupBy("show_id", "cluster_no")
        .agg(*aliased_columns(product="sum(weight * sum)"))
        .join(broadcast(cluster_summary_df), "cluster_no")
        .selectExpr(
            "show_id", "cluster_no", "product / length AS similarity", "top_terms"
        )
    )
