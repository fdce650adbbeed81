import logging
import sys
from datetime import date

import pytest

from reelshelf.catalog import CLEAN_SCHEMA, INGEST_SCHEMA
from reelshelf.functions.text import WHITE_SPACE
from reelshelf.operators import cleaning, validation
from reelshelf.plans import ingest
from reelshelf.sources.versions import Versions
from tests.catalogs import create_df, make_raw_row, sorted_tuples


def apply_step_to_cases(
    spark, step, column: str, cases: dict, *output_columns: str
) -> dict:
    """Run ``step`` with the keys of ``cases`` as the values of ``column`` and map each input to its output."""
    result_df = step(
        create_df(spark, f"n int, {column} string", list(enumerate(cases)))
    ).select("n", *(output_columns or [column]))
    return {
        list(cases)[n]: tuple(values) if output_columns else values[0]
        for n, *values in result_df.collect()
    }


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    assert WHITE_SPACE == "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )


def test_strip_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}a  b{WHITE_SPACE}": "a  b",
        WHITE_SPACE: None,
        "": None,
        None: None,
        "à": "à",
    }
    assert (
        apply_step_to_cases(spark, cleaning.strip_whitespace, "title", cases) == cases
    )


def test_normalize_lists_preserves_order_and_duplicates(spark):
    cases = {
        ", Norland": "Norland",
        "B,\xa0 , A,B": "B, A, B",
        "Two  Words ,x": "Two  Words, x",
        ", ,": None,
        None: None,
    }
    assert (
        apply_step_to_cases(spark, cleaning.normalize_lists, "country", cases) == cases
    )


def test_split_duration(spark):
    cases = {
        "90 min": (90, "Minutes"),
        "1 Season": (1, "Seasons"),
        "about 3\xa0SEASONS (cut)": (3, "Seasons"),
        "1.5 Seasons": (5, "Seasons"),
        "2h 10min": (2, None),
        "90 minutes": (90, None),
        "99999999999 min": (None, "Minutes"),
        "٩٠ min": (None, None),
        "95": (None, None),
        None: (None, None),
    }
    assert (
        apply_step_to_cases(
            spark,
            cleaning.split_duration,
            "duration",
            cases,
            "duration_value",
            "duration_unit",
        )
        == cases
    )


def test_parse_date_added(spark):
    unparseable = [
        "February 29, 2021",
        "Sep 5, 2021",
        "May 5, 21",
        "May 5 2021",
        "May 5, 2021 10:30",
        "May 5, 0000",
        None,
    ]
    cases = {
        "September 25, 2021": (date(2021, 9, 25), 2021, 9),
        "jULY  04,   2021": (date(2021, 7, 4), 2021, 7),
        "February 29, 2020": (date(2020, 2, 29), 2020, 2),
        **dict.fromkeys(unparseable, (None, None, None)),
    }
    output_columns = ("date_added", "year_added", "month_added")
    assert (
        apply_step_to_cases(
            spark, cleaning.parse_date_added, "date_added", cases, *output_columns
        )
        == cases
    )


def test_duration_in_rating_column_overwrites_existing_duration(spark):
    df = create_df(
        spark,
        "rating string, duration string",
        [("74 MIN", "90 min"), ("74min", None), ("74 mins", None), (None, "x")],
    )
    repaired_df = cleaning.fill_rating(cleaning.repair_leaked_duration(df))
    assert sorted_tuples(repaired_df) == [
        ("74 mins", None),
        ("NR", "74 MIN"),
        ("NR", "74min"),
        ("NR", "x"),
    ]


def test_remove_duplicates_keeps_entire_first_row_per_id(spark):
    rows = [
        (7, "a", "late"),
        (2, "a", None),
        (3, "A", "other case"),
        (9, None, "late"),
        (4, None, "early"),
    ]
    deduplicated_df = cleaning.remove_duplicates(
        create_df(spark, "row_no long, show_id string, title string", rows)
    )
    assert sorted_tuples(deduplicated_df) == [
        (2, "a", None),
        (3, "A", "other case"),
        (4, None, "early"),
    ]


def test_remove_duplicates_without_id_column_drops_only_exact_duplicates(spark):
    df = create_df(
        spark,
        "row_no long, a string, b string",
        [(3, "x", None), (1, "x", None), (2, "x", "y")],
    )
    assert sorted_tuples(cleaning.remove_duplicates(df)) == [
        (1, "x", None),
        (2, "x", "y"),
    ]
    assert sorted_tuples(cleaning.remove_duplicates(df.drop("row_no"))) == [
        ("x", None),
        ("x", "y"),
    ]


def test_missing_lists_are_filled_except_genres(spark):
    row = make_raw_row(
        1,
        "s1",
        director=None,
        cast_list=" , ",
        country=", Norland, Sudia",
        listed_in="",
    )
    cleaned_df = cleaning.clean_rows(create_df(spark, INGEST_SCHEMA, [row]))
    columns = ("director", "cast_list", "primary_country", "listed_in", "primary_genre")
    assert sorted_tuples(cleaned_df, *columns) == [
        ("Unknown", "Unknown", "Norland", None, "Unknown")
    ]


@pytest.fixture
def damaged(spark):
    rows = [
        make_raw_row(1, "s1", type="Film", title=" "),
        make_raw_row(2, "s1"),
        make_raw_row(3, "s2", date_added="soon", release_year=None),
        make_raw_row(4, None, duration="0 min"),
        make_raw_row(5, "s3", rating="74 min"),
    ]
    return create_df(spark, INGEST_SCHEMA, rows)


def test_publish_clean_quarantines_invalid_rows_and_logs_warnings(
    spark, damaged, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        version = ingest.publish_clean(damaged, Versions(spark, str(tmp_path)))
    published_df = ingest.read_clean_catalog(version)
    assert published_df.schema == CLEAN_SCHEMA
    assert sorted_tuples(published_df, "show_id", "duration_value") == [
        ("s2", 90),
        ("s3", 74),
    ]
    assert sorted_tuples(version.read("quarantine"), "row_no", "reasons") == [
        (1, ["type_invalid", "title_missing"]),
        (4, ["id_missing", "duration_invalid"]),
    ]
    summary_df = version.read("summary")
    assert sorted_tuples(
        summary_df, "rows_in", "repeats_removed", "rows_quarantined", "rows_out"
    ) == [(5, 1, 2, 2)]
    assert (
        "date_added_mostly_parsed" in caplog.text
        and "release_year_in_range" in caplog.text
    )


def test_require_valid_reports_all_critical_failures(damaged):
    with pytest.raises(validation.InvalidCatalogError) as exc_info:
        validation.require_valid(cleaning.clean_rows(damaged, keep_repeats=True))
    assert exc_info.value.failures == {
        "show_id_unique": 2,
        "type_values_valid": 1,
        "duration_value_positive": 1,
        "no_nulls_in_key_columns": 2,
    }


def test_validate_catalog_as_quality_gate_raises_on_invalid_data(
    spark, awkward_dir, empty_dir
):
    assert (
        ingest.validate_catalog(spark, empty_dir, gate=True).filter("passed").count()
        == 7
    )
    with pytest.raises(
        validation.InvalidCatalogError, match="show_id_unique .* type_values_valid"
    ):
        ingest.validate_catalog(spark, awkward_dir, gate=True)


def test_violations_are_counted_for_every_rule(damaged):
    violations_df = validation.find_load_violations(
        cleaning.clean_rows(damaged.filter("row_no < 4"), keep_repeats=True)
    )
    assert dict(validation.violations_per_rule(violations_df).collect()) == {
        "id_missing": 0,
        "id_repeated": 1,
        "type_invalid": 1,
        "title_missing": 1,
        "duration_invalid": 0,
        "release_year_missing": 1,
    }
