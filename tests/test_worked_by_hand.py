"""Check jobs against hand-computed results for a synthetic eight-title catalog and a few narrower test cases."""

import math
from datetime import date

import pytest

from reelshelf.plans import analytics, explore, scorecard, warehouse
from tests.catalogs import build_store_tables, sorted_tuples, write_tables
from tests.comparing import assert_same_rows

SCALAR_FIELDS = ("type", "release_year", "date_added", "rating", "duration_value")
LIST_FIELDS = ("genres", "countries", "directors", "cast_list")
# No titles were added in 2019.
TITLES = [
    (
        "Movie",
        2017,
        date(2018, 11, 5),
        "PG",
        90,
        "Capers Sagas",
        "Norland Östmark",
        "Ida",
        "Al Bo",
    ),
    (
        "Movie",
        2019,
        date(2018, 11, 30),
        "PG",
        101,
        "Capers",
        "Norland",
        "Ida",
        "Al Ida",
    ),
    ("Movie", 2017, date(2020, 1, 1), "R", None, "Sagas", "Norland", "Ida", "Unknown"),
    (
        "TV Show",
        2016,
        date(2020, 1, 31),
        None,
        2,
        "Unknown",
        "Östmark",
        "Unknown",
        "Al Bo",
    ),
    (
        "TV Show",
        2010,
        date(2020, 12, 1),
        "NR",
        1,
        "Capers",
        "Unknown",
        "Unknown",
        "Al Bo",
    ),
    ("Movie", 2010, date(2021, 1, 1), "pg", 80, "Capers", "Unknown", "Ida", "Ida al"),
    ("Movie", 1999, None, "PG", 70, "", "Zembla", "Jo", "Unknown"),
    ("Movie", 2020, date(2021, 1, 9), "R", 60, "Capers Unknown", "", "Jo", "Unknown"),
]
REQUESTS = [
    {"year_from": 2016, "year_to": 2017, "type_filter": "All", "ratings": []},
    {
        "genre_names": ["Capers", "Sagas", None],
        "country_names": ["Norland", "Unknown"],
        "ratings": ["PG", "NR"],
    },
    {"type_filter": "movie"},
]


@pytest.fixture(scope="module")
def catalog(tmp_path_factory) -> str:
    titles = []
    for row in TITLES:
        title = dict(zip(SCALAR_FIELDS, row)) | dict(
            zip(LIST_FIELDS, map(str.split, row[len(SCALAR_FIELDS) :]))
        )
        title["year_added"] = title["date_added"] and title["date_added"].year
        titles.append(
            title
            | {"duration_unit": "Minutes" if title["type"] == "Movie" else "Seasons"}
        )
    # Add orphaned bridge rows: a ninth title is missing from the titles table, and s1 references a nonexistent genre.
    tables = build_store_tables(
        [*titles, dict(zip(LIST_FIELDS, (["Sagas"], ["Zembla"], ["Ida"], ["Bo"])))]
    )
    tables["titles"].pop()
    tables["title_genres"].append({"show_id": "s1", "genre_id": 999})
    tables["saved_requests"] = [
        {"request_id": n, "page": "explore", **filters}
        for n, filters in enumerate(REQUESTS, 1)
    ]
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


EXPECTED_RESULTS = {
    analytics.content_type_split: [("Movie", 6, 75.0), ("TV Show", 2, 25.0)],
    analytics.rating_distribution: [
        ("PG", 3, 42.86),
        ("R", 2, 28.57),
        ("NR", 1, 14.29),
        ("pg", 1, 14.29),
    ],
    analytics.content_by_decade: [(1990, 1, 0, 1), (2010, 4, 2, 6), (2020, 1, 0, 1)],
    analytics.catalog_growth_by_year: [(2018, 2, 2), (2020, 3, 5), (2021, 2, 7)],
    # The lags (year_added - release_year) are 1, -1, 3, 4, 10, 11 and 1.
    analytics.content_freshness: [
        ("0-1 yr (new release)", 1, 3, 42.86),
        ("2-3 yrs", 2, 1, 14.29),
        ("4-10 yrs", 3, 2, 28.57),
        ("10+ yrs (catalog / classic)", 4, 1, 14.29),
    ],
    # The median release year falls between 2016 and 2017.
    scorecard.kpi_freshness: [(300 / 7, 3.0, 2021, 4.5)],
    analytics.top_countries: [(1, "Norland", 3), (2, "Zembla", 2), (3, "Östmark", 2)],
    analytics.top_genres: [(1, "Capers", 5), (2, "Sagas", 3), (3, "Unknown", 2)],
    analytics.top_directors: [(1, "Ida", 5), (2, "Jo", 2)],
    analytics.top_actors: [(1, "Al", 4), (2, "Bo", 4), (3, "Ida", 2), (4, "al", 1)],
    analytics.genre_leaders_by_country: [
        *[(1, "Norland", "Capers", 2), (2, "Norland", "Sagas", 2)],
        *[
            (3, "Östmark", "Capers", 1),
            (4, "Östmark", "Sagas", 1),
            (5, "Östmark", "Unknown", 1),
        ],
        (6, "Zembla", "Sagas", 1),
    ],
    analytics.genre_trends: [
        *[
            ("Capers", 2018, 2, 2, 100.0, 0.0),
            ("Sagas", 2018, 1, 1, 50.0, 0.0),
            ("Unknown", 2018, 0, 0, 0.0, 0.0),
        ],
        *[
            (genre, 2020, 1, cumulative, 100 / 3, 0.0)
            for genre, cumulative in (("Capers", 3), ("Sagas", 2), ("Unknown", 1))
        ],
        *[
            ("Capers", 2021, 2, 5, 100.0, 100.0),
            ("Sagas", 2021, 0, 2, 0.0, -100.0),
            ("Unknown", 2021, 1, 2, 50.0, 0.0),
        ],
    ],
    analytics.top_actors_by_country: [
        *[("Norland", 1, "Al", 2), ("Norland", 2, "Bo", 1), ("Norland", 3, "Ida", 1)],
        *[("Östmark", 1, "Al", 2), ("Östmark", 2, "Bo", 2)],
        ("Zembla", 1, "Bo", 1),
    ],
    analytics.director_actor_pairs: [
        ("Ida", "Al", 2, 2017, 2019, 50.0),
        ("Ida", "Ida", 2, 2010, 2019, 50.0),
    ],
    scorecard.kpis_by_country: [
        ("Norland", 3, 100.0, 200 / 3, 1.0, 95.5, 2.0),
        ("Östmark", 2, 50.0, 50.0, 2.5, 90.0, 3.0),
        ("Zembla", 1, 100.0, None, None, 70.0, None),
    ],
    # Request 1 matches s1, s3 and s4; request 2 matches s1, s2 and s5; request 3 matches no titles.
    explore.facet_counts: [
        *[
            (1, "type", "Movie", 2),
            (1, "type", "TV Show", 1),
            (1, "rating", "PG", 1),
            (1, "rating", "R", 1),
        ],
        *[
            (1, "year_type", "2018 Movie", 1),
            (1, "year_type", "2020 Movie", 1),
            (1, "year_type", "2020 TV Show", 1),
        ],
        *[
            (2, "type", "Movie", 2),
            (2, "type", "TV Show", 1),
            (2, "rating", "PG", 2),
            (2, "rating", "NR", 1),
        ],
        *[(2, "year_type", "2018 Movie", 2), (2, "year_type", "2020 TV Show", 1)],
    ],
    explore.facet_top_tags: [
        *[
            (1, "genre", 1, "Sagas", 2),
            (1, "genre", 2, "Capers", 1),
            (1, "genre", 3, "Unknown", 1),
        ],
        *[(1, "country", 1, "Norland", 2), (1, "country", 2, "Östmark", 2)],
        *[(2, "genre", 1, "Capers", 3), (2, "genre", 2, "Sagas", 1)],
        *[(2, "country", 1, "Norland", 2), (2, "country", 2, "Östmark", 1)],
    ],
    explore.facet_options: [
        *[("year_min", 1, "1999"), ("year_max", 1, "2020")],
        *[
            ("rating", 1, "NR"),
            ("rating", 2, "PG"),
            ("rating", 3, "R"),
            ("rating", 4, "pg"),
        ],
        *[("genre", 1, "Capers"), ("genre", 2, "Sagas"), ("genre", 3, "Unknown")],
        *[
            ("country", 1, "Norland"),
            ("country", 2, "Zembla"),
            ("country", 3, "Östmark"),
        ],
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, catalog, job):
    assert_same_rows(sorted_tuples(job(spark, catalog)), EXPECTED_RESULTS[job])


@pytest.mark.parametrize(
    ("job", "n"),
    [
        (analytics.top_actors, 1),
        (analytics.top_countries, 2),
        (analytics.genre_leaders_by_country, 3),
    ],
)
def test_top_n_breaks_ties_by_code_point_order(spark, catalog, job, n):
    assert sorted_tuples(job(spark, catalog, n=n)) == EXPECTED_RESULTS[job][:n]


def test_facet_cube_counts_distinct_titles_in_rollups(spark, catalog):
    cube = {
        row[:5]: row[5] for row in sorted_tuples(explore.facet_cube(spark, catalog))
    }
    assert cube[15, "All", "All", "All", "All"] == 8
    assert [
        cube[13, "All", "All", genre, "All"] for genre in ("Capers", "Sagas", "Unknown")
    ] == [5, 2, 3]
    assert [
        cube[14, "All", "All", "All", country]
        for country in ("Norland", "Zembla", "Unknown")
    ] == [3, 1, 3]
    assert (
        cube[3, "TV Show", "NR", "All", "All"]
        == cube[0, "Movie", "PG", "Capers", "Norland"]
        == 2
    )


def test_monthly_additions_zero_fills_gaps_and_uses_rolling_12_month_window(
    spark, catalog
):
    series = {
        row[:2]: row[2:]
        for row in sorted_tuples(analytics.monthly_additions(spark, catalog))
    }
    months = [(2018, 11), (2019, 10), (2019, 11), (2020, 12), (2021, 1)]
    assert [series["Movie", date(*month, 1)] for month in months] == [
        (2, 2, 2),
        (0, 2, 2),
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 5),
    ]
    assert len(series) == 2 * 27 and series["TV Show", date(2018, 11, 1)] == (0, 0, 0)


def test_rounds_half_away_from_zero(spark, tmp_path):
    runtimes_by_year = {1999: [90] * 15 + [91] * 5 + [None, None], 2000: [50] * 9}
    movies = [
        {"release_year": year, "duration_value": minutes, "duration_unit": "Minutes"}
        for year, runtimes in runtimes_by_year.items()
        for minutes in runtimes
    ]
    data_dir = write_tables(
        tmp_path, build_store_tables([*movies, {"type": "TV Show"}])
    )
    assert sorted_tuples(analytics.content_type_split(spark, data_dir)) == [
        ("Movie", 31, 96.88),
        ("TV Show", 1, 3.13),
    ]
    assert sorted_tuples(analytics.avg_movie_runtime_by_decade(spark, data_dir)) == [
        (1990, 22, 90.3)
    ]


def test_detects_duplicate_titles_and_name_variants(spark, tmp_path):
    titles = [{"title": "?"}] * 8 + [
        {"title": "Up & Away", "cast_list": ["Al Bo", "Jo"], "directors": ["AL BO"]}
    ]
    titles += [
        {"title": "up-away", "cast_list": ["al-bo"]},
        {"title": "UP AWAY", "type": "TV Show"},
    ]
    data_dir = write_tables(
        tmp_path,
        build_store_tables([*titles, {"title": "Úp Away", "cast_list": ["al-bo"]}]),
    )
    duplicates = sorted_tuples(
        warehouse.duplicate_titles(spark, data_dir),
        "show_id",
        "first_show_id",
        "group_size",
    )
    assert duplicates == [("s10", "s9", 2), ("s9", "s9", 2)]
    variants = sorted_tuples(
        warehouse.name_variants(spark, data_dir), "dimension", "name", "usual_name"
    )
    assert variants == [("actors", "Al Bo", "al-bo"), ("actors", "al-bo", "al-bo")]
