from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from reelshelf.operators import profiling, quality, sketches
from reelshelf.plans import analytics, statistics
from reelshelf.plans import profiling as profiling_jobs
from reelshelf.plans import quality as quality_jobs
from reelshelf.sources.versions import Versions
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import connect, run_reference_query


def test_publish_profile_handles_arbitrary_schema(spark, tmp_path):
    rows = [
        ("x" * 41, float("nan"), None),
        ("x" * 42, 1.5, None),
        ("", None, None),
        ("x" * 41, 1.5, None),
    ]
    df = create_df(
        spark, "`odd.name` string, `it's` double, `a``b` int", rows
    ).coalesce(1)
    target = Versions(spark, str(tmp_path))
    profile = profiling_jobs.publish_profile(df, target)
    truncated = "x" * 39 + "…"
    assert sorted_tuples(
        profile, "column_name", "n_nulls", "n_unique", "missing_rank", "sample_values"
    ) == [
        ("a`b", 4, 0, 1, "(all missing)"),
        ("it's", 2, 1, 2, "1.5"),
        ("odd.name", 0, 3, None, f"{truncated} · {truncated} · "),
    ]
    assert sorted_tuples(target.current().read("overview")) == [(4, 3, 0, None)]
    assert target.current().read("list_columns").isEmpty()


def test_profile_raw_catalog_publishes_all_tables(spark, awkward_dir, tmp_path):
    profiling_jobs.profile_raw_catalog(spark, awkward_dir, str(tmp_path))
    published = Versions(spark, str(tmp_path)).current()
    reference_queries = {
        "missing_values": "missing_report",
        "overview": "profile_overview",
        "list_columns": "multi_value_breakdown",
    }
    for table, query_name in reference_queries.items():
        assert sorted_tuples(published.read(table)) == sorted(
            run_reference_query(awkward_dir, query_name)
        )
    tags = [
        row
        for row in run_reference_query(awkward_dir, "top_values")
        if row[0] in ("country", "listed_in")
    ]
    assert sorted_tuples(published.read("top_countries_and_genres")) == sorted(tags)


def test_duplicate_counts_treat_nulls_as_equal(spark):
    df = create_df(
        spark,
        "show_id string, b int",
        [(None, 1), (None, 1), ("a", None), ("a", None), ("a ", None)],
    )
    assert sorted_tuples(profiling.overview(df)) == [(5, 2, 2, 2)]


def test_quality_score_excludes_inapplicable_dimensions(spark):
    (score,) = quality.assess_quality(
        create_df(spark, "a int, b int", [(1, 1), (1, 1), (2, None), (3, None)])
    ).collect()
    assert (
        score.completeness,
        score.uniqueness,
        score.validity,
        score.consistency,
    ) == (75.0, 75.0, None, None)
    assert (score.score, score.grade) == (75.0, "C")


def test_validity_and_consistency(spark):
    rows = [
        ("Movie", "Minutes", "74 min"),
        ("TV Show", "Seasons", None),
        (None, "Seasons", "PG"),
    ]
    (score,) = quality.assess_quality(
        create_df(spark, "type string, duration_unit string, rating string", rows)
    ).collect()
    assert (score.validity, score.consistency, score.score) == (66.67, 66.67, 77.78)


def test_completeness_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "if(id < 1, 1, NULL) AS down", "if(id < 3, 1, NULL) AS up"
    )
    assert sorted_tuples(quality.Measures.of(df).completeness()) == [
        ("down", 0.12),
        ("up", 0.38),
    ]


def test_grade_thresholds_are_inclusive(spark):
    grades = {
        97: "A+",
        96.99: "A",
        93: "A",
        90: "A-",
        85: "B",
        75: "C",
        65: "D",
        64.99: "F",
    }
    assert list(
        spark.sql("SELECT " + ", ".join(quality.grade(str(s)) for s in grades)).first()
    ) == list(grades.values())


def test_quality_report_publishes_comparison_and_completeness(
    spark, awkward_dir, tmp_path
):
    quality_jobs.quality_report(spark, awkward_dir, str(tmp_path))
    published = Versions(spark, str(tmp_path)).current()
    assert sorted_tuples(published.read("comparison")) == sorted(
        run_reference_query(awkward_dir, "quality_compare")
    )
    assert sorted_tuples(published.read("completeness")) == sorted(
        run_reference_query(awkward_dir, "completeness_by_column")
    )


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    values = defaultdict(list)
    for grain, query_name in (("cell", "raw_cells"), ("item", "raw_items")):
        for *_, column, value in run_reference_query(data_dir, query_name):
            values[column, grain].append(value)
    estimates = profiling_jobs.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 16
    for column, grain, n_values, estimate in estimates:
        assert n_values == len(values[column, grain])
        assert_close_count(estimate, len(set(values[column, grain])))


def assert_heavy_hitters(actual: list, occurrences: list[tuple[str, str]]) -> None:
    counts = Counter(occurrences)
    totals = Counter(column for column, _ in occurrences)
    assert {key for key, n in counts.items() if n >= 0.002 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for column, name, estimate, total in actual:
        assert total == totals[column]
        assert (
            counts[column, name]
            >= 0.001 * total
            >= abs(estimate - counts[column, name])
        )


def test_approx_frequent_names_finds_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(
        profiling_jobs.approx_frequent_names(spark, data_dir).collect(),
        run_reference_query(data_dir, "raw_items"),
    )


def test_finds_heavy_hitters_when_sketch_overflows(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 10 = 0, 'star ' || int(sqrt(id / 20)), string(id)) AS director"
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(df).collect(),
        [("director", name) for (name,) in df.collect()],
    )


def test_approx_actor_reach_is_within_tolerance(spark, data_dir):
    years = dict(
        connect(data_dir).execute("SELECT show_id, year_added FROM titles").fetchall()
    )
    credits = [
        (years[show_id], actor)
        for show_id, actor, _ in run_reference_query(data_dir, "known_credits")
        if years.get(show_id)
    ]
    estimates = analytics.approx_actor_reach(spark, data_dir).collect()
    assert {row.year_added: row.n_credits for row in estimates} == Counter(
        year for year, _ in credits
    )
    for row in estimates:
        assert_close_count(
            row.approx_actors,
            len({actor for year, actor in credits if year == row.year_added}),
        )
        assert_close_count(
            row.approx_actors_to_date,
            len({actor for year, actor in credits if year <= row.year_added}),
        )


def test_approx_runtime_quartiles_are_within_tolerance(spark, data_dir):
    runtime_by_show = {
        show_id: runtime
        for show_id, _, runtime in run_reference_query(data_dir, "runtimes")
    }
    genres = defaultdict(list)
    groups = defaultdict(list)
    for show_id, genre in run_reference_query(data_dir, "genre_tags"):
        genres[show_id].append(genre)
    for show_id, country in run_reference_query(data_dir, "country_tags"):
        for genre in genres[show_id] if show_id in runtime_by_show else ():
            groups[country, genre].append(runtime_by_show[show_id])
    estimates = statistics.approx_runtime_quartiles(spark, data_dir).collect()
    assert {row[:2]: row.n_movies for row in estimates} == {
        group: len(runtimes) for group, runtimes in groups.items()
    }
    for country, genre, n, *quartiles in estimates:
        runtimes = sorted(groups[country, genre])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in runtimes
            assert (
                bisect_left(runtimes, value) / n <= quantile + 0.01
                and bisect_right(runtimes, value) / n >= quantile - 0.01
            )
