import pytest

from reelshelf.operators import explore, insights, kpis, statistics
from reelshelf.plans import analytics, reports, scorecard
from reelshelf.plans import explore as explore_jobs
from reelshelf.plans import statistics as statistics_jobs
from reelshelf.sources.versions import Versions
from tests.catalogs import create_df, build_store, sorted_tuples
from tests.comparing import assert_same_rows, run_reference_query, read_exported_rows


@pytest.mark.parametrize(
    ("additions", "expected"),
    [
        (
            {2015: 99, 2016: 100, 2017: 500, 2018: 400, 2019: 7},
            (2018, 400, -20.0, 2016, 100.0),
        ),
        ({2016: 100, 2018: 400, 2019: 7}, (2018, 400, 0.0, 2016, 100.0)),
        ({2016: 100, 2018: 7}, (2017, 0, -100.0, 2016, -100.0)),
        ({2018: 100, 2019: 7}, (2018, 100, 0.0, 2018, 0.0)),
        ({2018: 5, 2019: 100}, (2018, 5, 0.0, 2019, None)),
        ({2019: 99}, (2018, 0, 0.0, None, None)),
        ({}, (None,) * 5),
    ],
)
def test_compute_growth_uses_calendar_years(spark, additions, expected):
    yearly_df = create_df(
        spark, "year_added int, titles_added long", list(additions.items())
    )
    assert tuple(kpis.compute_growth(yearly_df).first()) == pytest.approx(expected)


def test_effective_genre_count_equals_genre_count_for_uniform_distribution(spark):
    titles = [
        {"genres": ["A", "B"], "countries": ["United States", "Norland"]},
        {"genres": ["C", "Unknown"], "countries": ["Norland"]},
        {"countries": ["Unknown"]},
    ]
    assert tuple(
        kpis.compute_diversity(build_store(spark, titles)).first()
    ) == pytest.approx((3, 2, 4.0, 25.0, 50.0))


def test_display_text(spark):
    cases = {
        ("12345L", "count"): "12,345",
        ("1234.25D", "percent"): "1234.2%",
        ("-6.75D", "percent"): "-6.8%",
        ("98.5D", "minutes"): "98 min",
        ("0D", "years"): "0.0 yrs",
        ("2.335D", "factor"): "2.34×",
        ("17.26D", "index"): "17.3",
        ("double(NULL)", "percent"): None,
    }
    assert list(
        spark.sql(
            "SELECT " + ", ".join(kpis.display_text(*case) for case in cases)
        ).first()
    ) == list(cases.values())


def test_scorecard_layout(spark, small_dir):
    kpi_rows = scorecard.kpi_scorecard(spark, small_dir).orderBy("kpi_no").collect()
    category_sizes = {
        "Scale & Composition": 3,
        "Growth": 3,
        "Freshness & Age": 3,
        "Diversity & Reach": 5,
        "Format": 2,
    }
    assert [row.category for row in kpi_rows] == [
        category for category, n in category_sizes.items() for _ in range(n)
    ]
    assert [row.kpi_no for row in kpi_rows if row.is_headline] == [1, 2, 3, 6, 7, 14]
    assert [row.kpi_no for row in kpi_rows if row.is_tile] == [
        1,
        2,
        3,
        6,
        7,
        12,
        14,
        15,
    ]
    assert all(
        (row.kpi_value is None) == (row.display_text is None) for row in kpi_rows
    )


def test_kpi_tiles_include_context_and_key_insights_include_evidence(
    spark, awkward_dir
):
    tiles = {
        tile.kpi_key: tile
        for tile in scorecard.kpi_headline(spark, awkward_dir).collect()
    }
    assert (
        set(tiles) == set(kpis.TILE_KPIS)
        and tiles["additions_cagr"].context == "2019 to 2021"
    )
    expected = sorted(
        (rank, key)
        for key, *_, rank, _ in run_reference_query(awkward_dir, "insight_scores")
    )[:3]
    insights_df = scorecard.key_insights(spark, awkward_dir, n=3).filter(
        "evidence IS NOT NULL"
    )
    assert sorted_tuples(insights_df, "rank", "insight_key") == expected


def test_importance_is_clamped_and_rounds_half_to_even(spark):
    scores = {"-5D": 0, "150D": 100, "42.5D": 42, "43.5D": 44, "42.6D": 43}
    assert list(
        spark.sql("SELECT " + ", ".join(map(insights.importance, scores))).first()
    ) == list(scores.values())


def test_insights_reflect_data_and_omit_undefined_metrics(spark):
    store = build_store(spark, [{"type": "TV Show"}] * 3 + [{"type": "Movie"}])
    insights_by_key = {
        row.insight_key: row for row in insights.generate_insights(store).collect()
    }
    assert set(insights_by_key) == {"composition", "international", "tv_brevity"}
    assert insights_by_key["composition"].verdict == "low"
    assert (
        insights_by_key["composition"].sentence
        == "Movies make up 25.0% of all titles, so series set the tone."
    )


def test_ranked_insights_publishes_key_insights_and_by_category_tables(
    spark, awkward_dir, tmp_path
):
    scorecard.ranked_insights(spark, awkward_dir, str(tmp_path))
    published = Versions(spark, str(tmp_path)).current()
    assert sorted_tuples(published.read("key_insights"), "rank") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    ranked = sorted_tuples(
        published.read("by_category"), "rank", "category", "category_no"
    )
    categories_by_rank = list(dict.fromkeys(category for _, category, _ in ranked))
    assert len(ranked) == 11 and all(
        categories_by_rank[category_no - 1] == category
        for _, category, category_no in ranked
    )


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("int", [0, 1, 2, 3], [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 2)]),
        (
            "double",
            [0.5, 0.6, 2.0, None],
            [(1, 0.5, 1.0, 2), (2, 1.0, 1.5, 0), (3, 1.5, 2.0, 1)],
        ),
        ("int", [7, 7], [(1, 7.0, 7.0, 2)]),
        ("int", [None], []),
    ],
)
def test_histogram(spark, kind, values, expected):
    assert (
        sorted_tuples(
            statistics.compute_histogram(
                create_df(spark, f"x {kind}", [(v,) for v in values]), "x", 3
            )
        )
        == expected
    )


def test_runtime_equal_to_iqr_bound_is_not_an_outlier(spark):
    titles = [
        {"duration_unit": "Minutes", "duration_value": n}
        for n in (59, 60, 90, 100, 100, 100, 110, 140, 141)
    ]
    outliers_df = statistics.runtime_outliers(build_store(spark, titles).titles)
    assert sorted_tuples(outliers_df, "lower_bound", "upper_bound", "n_outliers") == [
        (60.0, 140.0, 2)
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 4, 5), (2, 2, 5), (3, None, 5)])
    matrix = sorted_tuples(
        statistics.correlation_matrix(df, {"a": "a", "b": "b", "c": "c"})
    )
    assert matrix[:3] == [("a", "a", 3, 1.0), ("a", "b", 2, -1.0), ("a", "c", 3, None)]


def test_filter_titles_applies_all_filters(spark):
    titles = [
        {
            "release_year": 2000,
            "rating": "R",
            "genres": ["Sagas", "Capers"],
            "countries": ["Norland"],
        },
        {"release_year": 2010, "type": "TV Show", "genres": ["Long Sagas"]},
        {"release_year": 2020, "rating": "PG", "genres": ["sagas"]},
    ]
    browsable_df = explore.get_browsable_titles(build_store(spark, titles))
    cases = [
        ({"type_filter": "All"}, "s1 s2 s3"),
        ({"year_from": 2000, "year_to": 2010}, "s1 s2"),
        ({"genre_names": ["Sagas"]}, "s1"),
        ({"type_filter": "Movie", "ratings": ["PG", "NR"]}, "s3"),
        ({"country_names": ["Norland"], "year_from": 2001}, ""),
    ]
    for filters, expected in cases:
        assert [
            show_id
            for (show_id,) in sorted_tuples(
                explore.filter_titles(browsable_df, **filters), "show_id"
            )
        ] == expected.split()


def test_each_list_is_exported_in_title_order(spark, settings, awkward_dir, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    list_rows = sorted_tuples(
        explore_jobs.explore_export(spark, awkward_dir, str(tmp_path)),
        "request_id",
        "list_no",
        "show_id",
    )
    for request_id in {row[0] for row in list_rows}:
        exported = read_exported_rows(tmp_path, f"lists.csv/request_id={request_id}")
        assert [row["show_id"] for row in exported] == [
            show_id
            for row_request_id, _, show_id in list_rows
            if row_request_id == request_id
        ]


def test_analytics_library_publishes_all_queries_and_reruns_selected_query(
    spark, awkward_dir, small_dir, tmp_path
):
    def read_published(key: str) -> list[tuple]:
        return sorted_tuples(Versions(spark, str(tmp_path / key)).current().read(key))

    manifest = sorted_tuples(
        analytics.run_analytics_library(spark, awkward_dir, str(tmp_path)),
        "query_no",
        "query_key",
        "n_rows",
    )
    assert [row[:2] for row in manifest] == list(enumerate(analytics.QUERY_LIBRARY, 1))
    assert (
        analytics.run_analytics_library(
            spark, small_dir, str(tmp_path), keys=["top_genres"]
        )
        .first()
        .query_no
        == 7
    )
    for _, key, n_rows in manifest:
        assert n_rows == len(run_reference_query(awkward_dir, key))
        assert_same_rows(
            read_published(key),
            run_reference_query(small_dir if key == "top_genres" else awkward_dir, key),
        )


def test_unknown_query_key_raises_key_error(spark, small_dir):
    with pytest.raises(KeyError, match="No such query: top_writers"):
        analytics.run_analytics_library(spark, small_dir, keys=["top_writers"])


def test_eda_report_publishes_all_tables(spark, awkward_dir, tmp_path):
    statistics_jobs.eda_report(spark, awkward_dir, str(tmp_path))
    tables = {path.stem for path in tmp_path.glob("*/*.parquet")} - {"headline"}
    assert len(tables) == 10
    for table in tables:
        assert_same_rows(
            sorted_tuples(Versions(spark, str(tmp_path)).current().read(table)),
            run_reference_query(awkward_dir, table),
        )


def test_all_reports_are_published_together(spark, small_dir, tmp_path):
    manifest = dict(reports.publish_reports(spark, small_dir, str(tmp_path)).collect())
    assert len(manifest) == 9 and all(manifest.values())
    folders = [
        *manifest.keys() - {"run_analytics_library"},
        *(f"run_analytics_library/{key}" for key in analytics.QUERY_LIBRARY),
    ]
    assert all(Versions(spark, str(tmp_path / folder)).current() for folder in folders)
