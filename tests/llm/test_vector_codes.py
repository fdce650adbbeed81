import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from reelshelf.llm import jobs
from reelshelf.llm.gnat import Gnat
from reelshelf.llm.vector_codes import Codebooks
from reelshelf.sources.versions import Versions
from tests.catalogs import create_df, sorted_tuples
from tests.llm import corpora

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(spark, rows: list[tuple]):
    return create_df(spark, VECTORS_SCHEMA, rows).repartition(3)


def brute_force_nearest(centroids: np.ndarray, points: np.ndarray) -> tuple[list, list]:
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return (
        squared_distances.argmin(axis=1).tolist(),
        squared_distances.min(axis=1).tolist(),
    )


def reference_codes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected rows of ``jobs.vector_codes`` by comparing every subvector with every centroid."""
    rows = sorted(
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    )
    subvectors = np.array(
        [[math.floor(4096 * x) for x in vector] for _, vector, _ in rows]
    ).reshape(len(rows), 8, -1)
    codes, errors, components = [""] * len(rows), np.zeros(len(rows), int), []
    for points in subvectors.swapaxes(0, 1):
        centroids = points[:16].copy()
        for _ in range(6):
            nearest = np.array(brute_force_nearest(centroids, points)[0])
            for centroid_id in set(nearest):
                centroids[centroid_id] = (
                    points[nearest == centroid_id].sum(axis=0)
                    // (nearest == centroid_id).sum()
                )
        nearest, squared_distances = brute_force_nearest(centroids, points)
        codes, errors = [
            f"{code}{centroid_id:02x}" for code, centroid_id in zip(codes, nearest)
        ], errors + squared_distances
        components += centroids.ravel().tolist()
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    return [
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    ]


@pytest.mark.parametrize("degree", [2, 4, 7])
@pytest.mark.parametrize(
    ("n_entries", "width", "n_values"),
    [(1, 3, 9), (16, 8, 999), (60, 1, 70), (256, 2, 7)],
)
def test_gnat_matches_brute_force_with_many_ties(degree, n_entries, width, n_values):
    rng = np.random.default_rng(degree)
    centroids = 2 * rng.integers(n_values, size=(n_entries, width))
    points = rng.integers(2 * n_values, size=(999, width))
    result = Gnat(centroids, degree).nearest(points)
    assert (result.entries.tolist(), result.squares.tolist()) == brute_force_nearest(
        centroids, points
    )


@pytest.mark.parametrize("seed", range(10))
def test_collinear_ties_are_unaffected_by_sqrt_rounding(seed):
    rng = np.random.default_rng(seed)
    direction = rng.integers(1 << 21, size=3)
    centroids = 2 * rng.permutation(100)[:, None] * direction
    points = np.arange(-9, 209)[:, None] * direction
    result = Gnat(centroids).nearest(points)
    assert (result.entries.tolist(), result.squares.tolist()) == brute_force_nearest(
        centroids, points
    )


def test_distinguishes_squared_distances_that_are_equal_as_floats():
    large_coord = 1 << 30
    assert Gnat(
        np.array([[large_coord, 1], [large_coord, 0], [-large_coord, 0]])
    ).nearest(np.zeros((1, 2), int)).entries.tolist() == [1]


def test_gnat_prunes_subtrees():
    centroids, points = np.random.default_rng(1).integers(9_999, size=(2, 256, 2))
    assert Gnat(centroids).nearest(points).n_measured < len(centroids) * len(points) / 6


def test_codes_match_reference_on_sample_vectors(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sorted_tuples(jobs.vector_codes(spark, small_dir)) == reference_codes(
        list(map(tuple, rows))
    )


@pytest.mark.parametrize("n_vectors", [3, 200])
def test_handles_invalid_vectors_duplicates_and_null_labels(
    spark, tmp_path, at_either_size, n_vectors
):
    rng = random.Random(2)
    pool = [[rng.randrange(-9, 9) / 8192 for _ in range(16)] for _ in range(40)]
    rows = [
        (9 + n, rng.choice([pool[0], rng.choice(pool)]), rng.choice([None, *range(7)]))
        for n in range(n_vectors)
    ]
    rows += [
        (n, [invalid_value] + [0.5] * 15, 1)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [(5, None, 1), (6, [], 1), rows[0]]
    data_dir = corpora.write_tables(
        tmp_path,
        embeddings=corpora.with_conflicting_columns(
            vectors(spark, rows), "code", "error"
        ),
    )
    assert sorted_tuples(jobs.vector_codes(spark, data_dir)) == reference_codes(rows)


def test_codes_decode_to_centroids_and_extra_columns_are_preserved(spark):
    rows = [
        (None, [1.0, 2.0], 0),
        (2, [-0.25, 2.0], 0),
        (3, [1.0, 8.0], 0),
        (4, [1.0] * 4, 0),
        (5, None, 0),
    ]
    input_df = corpora.with_conflicting_columns(
        vectors(spark, rows), "code", "error", "decoded", "cell"
    )
    codebooks = Codebooks.fit(input_df, n_parts=2, n_entries=2)
    result = codebooks.decode(codebooks.encode(input_df))
    corpora.assert_columns_preserved(result, input_df, "code", "error", "decoded")
    assert sorted_tuples(result, "vec_id", "code", "error", "decoded") == [
        (None, b"\1\0", 0, [1.0, 2.0]),
        (2, b"\0\0", 0, [-0.25, 2.0]),
        (3, b"\1\1", 0, [1.0, 8.0]),
        (4, None, None, None),
        (5, None, None, None),
    ]
    assert (
        sorted_tuples(
            codebooks.decode(create_df(spark, "code binary", [(b"\0\2",), (b"\0",)])),
            "decoded",
        )
        == [(None,)] * 2
    )


def test_published_codebooks_decode_existing_codes_and_encode_new_vectors(
    spark, tmp_path_factory
):
    def write_input_dir(*rows: tuple) -> str:
        return corpora.write_tables(
            tmp_path_factory.mktemp("vectors"), embeddings=vectors(spark, list(rows))
        )

    out_dir = str(tmp_path_factory.mktemp("codes"))
    new_data_dir = write_input_dir((3, [0.75, 8.0], 0), (4, None, 0))
    with pytest.raises(FileNotFoundError, match="No codebooks"):
        jobs.compress_vectors(spark, new_data_dir, codebooks_dir=out_dir)
    codes_df = jobs.compress_vectors(
        spark,
        write_input_dir((1, [1.0, 2.0], 0), (2, [-0.25, 8.0], 0)),
        out_dir,
        n_parts=2,
    )
    saved_codebooks = Codebooks.load(Versions(spark, out_dir).current())
    assert sorted_tuples(saved_codebooks.decode(codes_df), "vec_id", "decoded") == [
        (1, [1.0, 2.0]),
        (2, [-0.25, 8.0]),
    ]
    new_codes_df = jobs.compress_vectors(spark, new_data_dir, codebooks_dir=out_dir)
    assert sorted_tuples(new_codes_df) == [(3, 0, b"\0\1", 1024**2), (4, 0, None, None)]

    assert jobs.compress_vectors(spark, write_input_dir(), out_dir).isEmpty()
    assert (
        sorted_tuples(
            jobs.compress_vectors(spark, new_data_dir, codebooks_dir=out_dir), "code"
        )
        == [(None,)] * 2
    )


def test_rejects_components_too_large_for_exact_distances(spark):
    input_df = vectors(spark, [(1, [0.0] * 8, 0), (2, [1e6] * 8, 0)])
    with pytest.raises(PythonException, match="smaller scale"):
        Codebooks.fit(input_df, n_entries=1)
    assert (
        Codebooks.fit(input_df, n_entries=1, n_rounds=1, scale=1)
        .entries.ravel()
        .tolist()
        == [500_000] * 8
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    assert jobs.vector_codes(
        spark, corpora.write_tables(tmp_path, embeddings=vectors(spark, rows))
    ).isEmpty()
