"""Find connected components of similar texts without enumerating the pairs within a component.

1. Deduplicate identical items into nodes.
2. Group nodes that share a bucket and have matching sketches into *candidate clusters*. No text is shuffled for this.
3. Fetch each candidate's text once, and use the exact test to split the clusters into their true components.

Steps 2 and 3 both connect the members of a group of unbounded size. A large group is hash-partitioned into cells,
and a few *anchors* are replicated to every cell. Near duplicates match an anchor there, so they all get the same label
in linear time. *Outliers*, which end up with another label, are then compared with all other members, tile by tile.
If there are many outliers, an exact filter first prunes the members that cannot have any further edge.
Any other pair is skipped only if it is already connected, so the result does not depend on the partitioning.

Chance bucket collisions per item increase with corpus size, and each one needs a copy of the item's sketch. Buckets
and tiles are therefore processed in waves, sized by the number of items rather than the number of copies.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, monotonically_increasing_id

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import packed
from reelshelf.llm.arrays import Batches, is_run_start, unpack_matrix, rebatch_by_group
from reelshelf.llm.frames import (
    prefiltered_join,
    join_lookup_table,
    get_shuffle_partitions,
    with_leader_by_key,
)
from reelshelf.operators.components import connected_groups
from reelshelf.operators.waves import count_waves, run_in_waves, wave_id_expr
from reelshelf.sources.workspace import PersistFn, scratch

CELL_ROWS = 512
CELL_BYTES = 2 << 20
# When members need only a few comparisons each, fill cells to this fraction of capacity to keep tasks balanced.
_SMALL_CELL_FRACTION = 1 / 8
_N_ANCHORS = 8
# Rows per wave, as a fraction of the item count.
_WAVE_FRACTION = 1 / 2
# Pairs more than _NEAR_GAP rows apart rarely need testing, so they are buffered until there are _PAIRS_PER_TEST.
_NEAR_GAP, _PAIRS_PER_TEST = 2, 128
_MEMBER_DTYPE = np.dtype([("key", "i8"), ("node", "i8")])

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchCriteria:
    """Three tests, in order of increasing cost, that decide whether two items match."""

    n_buckets: int
    # Maps a batch of items to a matrix of 64-bit bucket hashes, one row per item. 0 means no bucket.
    buckets: Callable[[pa.RecordBatch], np.ndarray]
    # Maps two sketch matrices to a mask of the row pairs that are candidates for the exact test.
    sketches_agree: PairPredicate
    # Maps a text column to a predicate that runs the exact test on the pairs given by two index arrays.
    exact_test: Callable[[pa.Array], PairPredicate]
    # Maps members (``key, label, root, text``) to the labels of those that may match a member with a different root.
    hopeful: Callable[[DataFrame, PersistFn], DataFrame] | None = None


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``a``, ``b`` pair. ``root`` maps each index to the smallest index in its set."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _label_cell_components(likeness: MatchCriteria, batches: Batches) -> Batches:
    """Add a ``root`` column with the first label that each member is connected to within its cell.

    Pairs 1, 2, ... rows apart are tested in turn, vectorized across cells, until a cell is a single component.
    Pairs with the same ``side`` are skipped because they are compared elsewhere.
    """
    for batch in rebatch_by_group(batches, ["key", "cell"]):
        key, cell, label, side = (
            batch[name].to_numpy() for name in ("key", "cell", "label", "side")
        )
        sketches = unpack_matrix(batch["sketch"])
        exact_test = (
            likeness.exact_test(batch["text"]) if "text" in batch.schema.names else None
        )
        active = np.arange(batch.num_rows)
        cell_start = np.maximum.accumulate(active * is_run_start(key, cell))
        cell_end = np.searchsorted(cell_start, cell_start, "right")
        root = np.maximum.accumulate(active * is_run_start(key, cell, label))
        pending = np.zeros((2, 0), int)
        for gap in count(1):
            active = active[active + gap < cell_end[active]]
            if not len(active) and not pending.size:
                break
            a = active[
                (root[active] != root[active + gap])
                & (side[active] != side[active + gap])
            ]
            a = a[likeness.sketches_agree(sketches[a], sketches[a + gap])]
            pending = np.hstack([pending, [a, a + gap]])
            if len(active) and gap > _NEAR_GAP and pending.shape[1] < _PAIRS_PER_TEST:
                continue
            (a, b), pending = (
                pending[:, exact_test(*pending)]
                if exact_test and pending.size
                else pending
            ), pending[:, :0]
            if len(a):
                root = _union_sets(root, a, b)
                active = active[
                    np.bincount(cell_start, root != cell_start)[cell_start[active]] > 0
                ]
        yield batch.append_column("root", pa.array(label[root]))


def _label_components(
    members: DataFrame, order: list, likeness: MatchCriteria
) -> DataFrame:
    """Label the components within each cell. A group's cells go to consecutive partitions to avoid skew."""
    n_partitions = get_shuffle_partitions(members)
    partition_id = expr(
        f"int(pmod(hash(key, cell div {1 << 32}) + cell % {1 << 32}, {n_partitions}))"
    )
    sorted_members = members.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("key", "cell", *order)
    schema = members.withColumn("root", col("label")).schema.toNullable()
    return sorted_members.mapInArrow(partial(_label_cell_components, likeness), schema)


def _to_edges(labelled: DataFrame) -> DataFrame:
    return labelled.filter("label != root").selectExpr("label AS a", "root AS b")


def _find_split_buckets(labelled: DataFrame, weight: str) -> DataFrame:
    """Find large groups with outliers, their dominant (``usual``) labels, and part counts for outliers and the rest.

    An anchor may be a root in one cell and link to another anchor in the next. Their two labels are then merged.
    """
    anchor_roots = (
        labelled.filter("anchor")
        .groupBy("key", "label")
        .agg(F.min("root"))
        .toDF("key", "root", "followed")
    )
    label_stats = (
        labelled.filter("is_home")
        .groupBy("key", "root")
        .agg(*aliased_columns(weight=f"sum({weight})", size="count(*)"))
    )
    merged = label_stats.join(anchor_roots, ["key", "root"], "left").groupBy(
        "key", coalesce("followed", "root")
    )
    merged = merged.agg(
        *aliased_columns(
            roots="collect_list(root)", weight="sum(weight)", size="sum(size)"
        )
    )
    split_aggs = aliased_columns(
        usual="max_by(roots, weight)",
        n_stray_parts="greatest(ceil(sum(weight) - max(weight)), 1)",
        n_usual_parts=f"ceil(max(weight) / least(greatest(sum(weight) - max(weight), {_SMALL_CELL_FRACTION}), 1))",
        size="sum(size)",
        n_labels="count(*)",
    )
    return merged.groupBy("key").agg(*split_aggs).filter("n_labels > 1")


def _build_outlier_edges(
    members: DataFrame,
    split_buckets: DataFrame,
    payload_cols: list[str],
    likeness: MatchCriteria,
    keep: PersistFn,
) -> DataFrame:
    """Compare each outlier in ``split_buckets`` with the rest of its group, and persist the edges between labels."""
    label_hash = "xxhash64(label)"
    is_dominant = "array_contains(usual, root)"
    part_expr = f"if({is_dominant}, n_stray_parts + pmod({label_hash}, n_usual_parts), pmod({label_hash}, n_stray_parts))"
    other_parts_expr = (
        f"sequence(0L, n_stray_parts + if({is_dominant}, 0, n_usual_parts) - 1)"
    )
    split_members = join_lookup_table(members, split_buckets, "key").filter(
        "usual IS NOT NULL"
    )
    tiles = split_members.selectExpr(
        "*", f"{part_expr} AS part", f"explode({other_parts_expr}) AS other"
    ).select(
        "key",
        *aliased_columns(
            side="if(part = other, cell, part)",
            cell="shiftleft(least(part, other), 32) + greatest(part, other)",
            label="root",
        ),
        *payload_cols,
    )
    totals = split_buckets.selectExpr(
        "coalesce(sum(size * n_stray_parts), 0)", "coalesce(sum(size), 0)"
    )
    n_copies, n_members = totals.first()
    # Double the counts because a tile has two sides, and the outlier side can be as large as the other.
    n_waves = count_waves(2 * n_copies, 2 * n_members)

    def build_wave_edges(wave: int, _: PersistFn) -> DataFrame:
        wave_tiles = tiles.filter(f"{wave_id_expr('key, cell', n_waves)} = {wave}")
        return _to_edges(_label_components(wave_tiles, ["label"], likeness)).distinct()

    return run_in_waves(members.sparkSession, n_waves, build_wave_edges, keep)


def _links_within(
    members: DataFrame, likeness: MatchCriteria, keep: PersistFn
) -> DataFrame:
    """Return edges ``a, b`` among each ``key``'s persisted ``members``, with the same components as all matching pairs."""
    payload_cols = [name for name in ("sketch", "text") if name in members.columns]
    bytes_expr = " + ".join(f"octet_length({name})" for name in payload_cols)
    weight = f"least(1D, greatest(1D / {CELL_ROWS}, ({bytes_expr}) / {CELL_BYTES}))"
    group_sizes = (
        members.groupBy("key")
        .agg(*aliased_columns(weight=f"sum({weight})", size="count(*)"))
        .filter("weight > 1")
    )
    n_anchors_expr = f"least({_N_ANCHORS}, size / weight)"
    plan_cols = aliased_columns(
        n_anchors=n_anchors_expr,
        n_cells=f"ceil(least(weight / {_SMALL_CELL_FRACTION}, size / {n_anchors_expr}))",
    )
    large_groups = keep(group_sizes.select("key", "size", *plan_cols))
    is_anchor = "coalesce(pmod(xxhash64(node, key), size) < n_anchors, false)"
    assignment_cols = aliased_columns(
        label="node",
        side="node",
        home="pmod(xxhash64(key, node), n_cells)",
        anchor=is_anchor,
    )
    cell_expr = (
        "explode(if(anchor, sequence(0L, n_cells - 1), array(coalesce(home, 0))))"
    )
    assigned = (
        join_lookup_table(members, large_groups, "key")
        .select("key", "n_cells", *assignment_cols, *payload_cols)
        .withColumn("cell", expr(cell_expr))
    )
    cell_components = _label_components(
        assigned, [desc("anchor"), "label"], likeness
    ).select("*", *aliased_columns(is_home="cell <=> home"))
    # Only members of large groups can be compared again, so only they retain their payload, in their home cell.
    home_payload_cols = aliased_columns(
        **{name: f"if(is_home, {name}, NULL)" for name in payload_cols}
    )
    linked_or_home = cell_components.filter("label != root OR is_home")
    labelled = keep(
        linked_or_home.select(
            "key", "cell", "label", "root", "anchor", "is_home", *home_payload_cols
        )
    )
    if (
        large_groups.isEmpty()
        or (split_buckets := keep(_find_split_buckets(labelled, weight))).isEmpty()
    ):
        return _to_edges(labelled)
    candidates = labelled
    outlier_heavy_groups = split_buckets.filter("n_stray_parts > 1").select(
        "key", "size"
    )
    if (
        likeness.hopeful
        and "text" in payload_cols
        and not outlier_heavy_groups.isEmpty()
    ):
        members_to_filter = (
            join_lookup_table(labelled.filter("is_home"), outlier_heavy_groups, "key")
            .filter("size IS NOT NULL")
            .drop("size")
        )
        pruned_labels = keep(
            members_to_filter.select("label").join(
                likeness.hopeful(members_to_filter, keep), "label", "left_anti"
            )
        )
        candidates = labelled.join(pruned_labels, "label", "left_anti")
        split_buckets = keep(_find_split_buckets(candidates, weight))
    return _to_edges(labelled).union(
        _build_outlier_edges(
            candidates.filter("is_home"), split_buckets, payload_cols, likeness, keep
        )
    )


def deduplicate_to_nodes(items: DataFrame, keep: PersistFn) -> DataFrame:
    """Deduplicate the persisted ``items`` by ``digest``, and persist one ``node`` per digest with its minimum ``place``.

    Items with a null digest are excluded and never match anything. ``sketch`` is a fixed-length binary column,
    as is ``buckets`` if the match criteria require it.
    """
    fingerprint_aggs = {
        name: f"first({name})"
        for name in ("sketch", "buckets")
        if name in items.columns
    }
    node_aggs = aliased_columns(
        place="min(place)", n_items="count(*)", **fingerprint_aggs
    )
    n_items = items.count()
    n_waves = count_waves(n_items, _WAVE_FRACTION * n_items)

    def build_wave_nodes(wave: int, _: PersistFn) -> DataFrame:
        wave_items = items.filter(
            f"digest IS NOT NULL AND {wave_id_expr('digest', n_waves)} = {wave}"
        )
        return (
            wave_items.groupBy("digest")
            .agg(*node_aggs)
            .withColumn("node", monotonically_increasing_id() * n_waves + wave)
        )

    return run_in_waves(items.sparkSession, n_waves, build_wave_nodes, keep)


def _build_bucket_edges(
    nodes: DataFrame, likeness: MatchCriteria, keep: PersistFn
) -> DataFrame:
    """Persist edges that connect ``nodes`` that share a bucket and have matching sketches."""
    spark, n_nodes = nodes.sparkSession, nodes.count()

    def build_memberships(batch: pa.RecordBatch) -> np.ndarray:
        keys = likeness.buckets(batch).ravel()
        node_ids = np.repeat(batch["node"].to_numpy(), likeness.n_buckets)
        return packed.records(
            _MEMBER_DTYPE, key=keys[keys != 0], node=node_ids[keys != 0]
        )

    fingerprints = nodes.drop("digest", "place", "n_items")
    n_records = n_nodes * likeness.n_buckets
    with scratch(spark) as keep_temp:
        # Near duplicates share most buckets. Buckets with identical members yield the same edges, so deduplicate them.
        collisions = keep_temp(
            packed.find_duplicate_key_records(
                fingerprints, build_memberships, _MEMBER_DTYPE, n_records, member="node"
            ).distinct()
        )
        n_waves = count_waves(collisions.count(), _WAVE_FRACTION * n_nodes)

        def build_wave_edges(wave: int, keep_in_wave: PersistFn) -> DataFrame:
            wave_members = collisions.filter(f"{wave_id_expr('key', n_waves)} = {wave}")
            return _links_within(
                keep_in_wave(wave_members.join(nodes.select("node", "sketch"), "node")),
                likeness,
                keep_in_wave,
            )

        return run_in_waves(spark, n_waves, build_wave_edges, keep)


def with_component_leader(
    items: DataFrame,
    nodes: DataFrame,
    likeness: MatchCriteria,
    with_texts: Callable[[DataFrame], DataFrame],
    keep: PersistFn,
) -> DataFrame:
    """Add ``leader``, the minimum ``place`` in each connected component, to the persisted ``items`` (``place, digest``).

    ``nodes`` is the output of ``deduplicate_to_nodes``. ``with_texts`` adds each ``place``'s ``text`` to a persisted table.
    """
    candidate_clusters = connected_groups(
        _build_bucket_edges(nodes, likeness, keep), keep
    ).withColumnRenamed("root", "key")

    candidates = keep(
        prefiltered_join(nodes.drop("buckets"), candidate_clusters, ["node"])
    )
    candidates_with_text = keep(
        with_texts(candidates.select("key", "node", "sketch", "place")).dropDuplicates(
            ["node"]
        )
    )
    components = connected_groups(
        _links_within(candidates_with_text, likeness, keep), keep
    )

    near_duplicates = with_leader_by_key(
        candidates.join(components, "node"), "root", keep
    ).select("digest", "leader", "n_items")
    exact_duplicates = (
        nodes.filter("n_items > 1")
        .join(components, "node", "left_anti")
        .select("digest", "place", "n_items")
    )
    leaders = keep(
        near_duplicates.union(exact_duplicates).withColumnRenamed("n_items", "size")
    )
    return (
        join_lookup_table(items, leaders, "digest")
        .withColumn("leader", coalesce("leader", "place"))
        .drop("size")
    )
