"""Tests for reading and writing CSV. All garbled text and malformed records here are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reelshelf.catalog import RAW_SCHEMA, RECORD_SCHEMA
from reelshelf.plans import ingest, warehouse
from reelshelf.sources import csv_delivery
from reelshelf.sources.csv_tables import read_csv, write_csv
from reelshelf.sources.versions import Versions
from tests.catalogs import csv_record, create_df, sorted_tuples

HEADER = ",".join(RAW_SCHEMA.names).replace("cast_list", "cast")
CSV_FUZZ_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "#",
    "a",
    "é",
    "🎬",
    "None",
    "\0",
    "\ufeff",
    "\uffff",
]


def random_field(rng: random.Random) -> str:
    return "".join(rng.choices(CSV_FUZZ_FRAGMENTS, k=rng.randrange(6)))


def random_rows(n: int) -> list[list]:
    rng = random.Random(5)
    return [
        [
            rng.randrange(3000) if name == "release_year" else random_field(rng)
            for name in RAW_SCHEMA.names
        ]
        for _ in range(n)
    ]


def as_parsed(fields: list) -> tuple:
    return tuple(
        None if field in csv_delivery.NULL_TOKENS else field for field in fields
    )


def parse(spark, texts: list[str]):
    return csv_delivery.parse_records(
        create_df(
            spark, RECORD_SCHEMA, [(n, "f.csv", text) for n, text in enumerate(texts)]
        )
    )


def test_parse_records_recovers_original_fields(spark):
    rows = random_rows(3_000)
    accepted_df = csv_delivery.get_accepted_rows(
        parse(spark, list(map(csv_record, rows)))
    ).drop("file_name")
    assert sorted_tuples(accepted_df) == [
        (n, *as_parsed(row)) for n, row in enumerate(rows)
    ]


def test_records_are_validated_independently(spark):
    cases = {
        HEADER: ("skipped", None),
        "": ("skipped", None),
        's1,"never closed': ("rejected", "broken_quoting"),
        's1,"closed"early': ("rejected", "broken_quoting"),
        "s1,bare\nbreak": ("rejected", "broken_quoting"),
        "s1" + "," * 12: ("rejected", "too_many_fields"),
        "s1,,,,,,,2147483648": ("rejected", "bad_release_year"),
        "s1,,,,,,,2019.5": ("rejected", "bad_release_year"),
        "s1,,,,,,,NA": ("accepted", None),
        's1,Movie,The 12" Single': ("accepted", None),
        "," * 11: ("accepted", None),
    }
    parsed_df = parse(spark, list(cases))
    assert [
        row[1:] for row in sorted_tuples(parsed_df, "record_no", "outcome", "reason")
    ] == list(cases.values())
    rejected_texts = {
        text
        for (text,) in sorted_tuples(
            csv_delivery.get_rejected_records(parsed_df), "record_text"
        )
    }
    assert rejected_texts == {
        text for text, (outcome, _) in cases.items() if outcome == "rejected"
    }


@pytest.mark.parametrize("block_bytes", [64, 1_000, 10**8])
def test_parsed_rows_are_independent_of_input_split_size(
    spark, settings, tmp_path, block_bytes
):
    rows = random_rows(90)
    rows[7][11] = 'a long, ""quoted"",\n' * 30
    for name, file_rows, line_end in (
        ("a.csv", rows[:50], "\n"),
        ("b.csv", rows[50:80], "\r\n"),
        ("c.csv.gz", rows[80:], "\n"),
    ):
        content = (
            line_end.join([HEADER, *map(csv_record, file_rows)]) + line_end
        ).encode("utf-8-sig")
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    actual = sorted_tuples(ingest.read_catalog_csv(spark, "", source=str(tmp_path)))
    assert [row[2:] for row in actual] == list(map(as_parsed, rows))
    assert [row[:2] for row in actual[49:51]] == [(51, "a.csv"), (53, "b.csv")]


def test_quote_in_unquoted_field_does_not_start_multiline_record(spark, tmp_path):
    text = 's1,Movie,12" Single\ns2,Movie,"two\nlines",6" x\n\ns3,Movie,End'
    (tmp_path / "a.csv").write_text(text)
    records = [
        text
        for _, _, text in sorted_tuples(
            csv_delivery.read_records(spark, str(tmp_path / "a.csv"))
        )
    ]
    assert [next(csv.reader([record])) for record in records] == list(
        csv.reader(io.StringIO(text))
    )


def write_with_stray_quote(directory, last_description: str) -> None:
    """Write 100 records that are all valid except the second, which has an unclosed quote."""
    titles = {1: '"Never closed'}
    records = [
        f"s{n},Movie,{titles.get(n, n)},A,B,C,,2020,PG,90 min,Sagas,Plot {n}"
        for n in range(100)
    ]
    (directory / "a.csv").write_text(
        "\n".join([HEADER, *records]).removesuffix("Plot 99") + last_description
    )


@pytest.mark.parametrize("block_bytes", [150, 2_000, 10**8])
@pytest.mark.parametrize("last", ["No quote", '"Three\n""long""\nlines"\n'])
def test_unclosed_quote_rejects_only_its_own_record(
    spark, settings, tmp_path, block_bytes, last
):
    write_with_stray_quote(tmp_path, last)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    parsed = sorted(
        csv_delivery.parse_records(
            csv_delivery.read_records(spark, str(tmp_path))
        ).collect()
    )
    assert [row.outcome for row in parsed] == ["skipped", "accepted", "rejected"] + [
        "accepted"
    ] * 98
    assert (
        "\n" not in parsed[2].record_text
        and parsed[-1].description == next(csv.reader([last]))[0]
    )


def test_bootstrap_drops_only_record_with_unclosed_quote(spark, tmp_path):
    write_with_stray_quote(tmp_path, "End")
    assert warehouse.bootstrap_from_csv(spark, "", source=str(tmp_path)).count() == 99


def write_with_two_stray_quotes(
    path, opened: int, closed: int, line_end: str = "\n"
) -> list[list[str]]:
    """Write 100 records where field ``opened`` of the 2nd starts with a quote and ``closed`` of the 61st ends in one."""
    records = [
        f"{path.stem}-{n},Movie,T{n},A,B,C,,2020,PG,90 min,Sagas,Plot {n}".split(",")
        for n in range(100)
    ]
    records[1][opened], records[60][closed] = '"Never closed', 'The 12"'
    path.write_text(line_end.join([HEADER, *map(",".join, records)]), newline="")
    return records


@pytest.mark.parametrize("block_bytes", [150, 2_000, 10**8])
def test_records_between_two_stray_quotes_are_parsed_separately(
    spark, settings, tmp_path, block_bytes
):
    cases = [
        (11, 2, "\n"),
        (11, 10, "\r\n"),
        (4, 3, "\n"),
        (2, 2, "\r\n"),
        (2, 11, "\n"),
        (11, 11, "\r\n"),
    ]
    records_per_file = [
        write_with_two_stray_quotes(tmp_path / f"{n}.csv", *case)
        for n, case in enumerate(cases)
    ]
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    parsed = sorted(
        csv_delivery.parse_records(
            csv_delivery.read_records(spark, str(tmp_path))
        ).collect()
    )
    assert [row.outcome for row in parsed] == (
        ["skipped", "accepted", "rejected"] + ["accepted"] * 98
    ) * len(cases)
    accepted = [
        (row.show_id, row.title, row.description)
        for row in parsed
        if row.outcome == "accepted"
    ]
    assert accepted == [
        (record[0], record[2], record[11])
        for first, _, *rest in records_per_file
        for record in (first, *rest)
    ]


def test_multiline_description_is_split_only_by_complete_title_record(spark, tmp_path):
    common_fields = "Movie,T,A,B,C,,2020,PG,90 min,Sagas"
    records = [
        f's1,{common_fields},"Never, ever closed',
        f"s2,{common_fields},Plot",
        f's3,{common_fields},The 12"',
        f's4,{common_fields},"Listed as\ns9,Movie,T"',
        f's5,{common_fields},"Figures:\n1,2,3,4,5,6,7,8,9,10,11,12"',
        f's6,{common_fields},"It quotes\ns9,{common_fields},Plot\nin full"',
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert [
        text
        for _, _, text in sorted_tuples(csv_delivery.read_records(spark, str(tmp_path)))
    ] == records


def test_bootstrap_loads_records_between_two_stray_quotes(spark, tmp_path):
    write_with_two_stray_quotes(tmp_path / "a.csv", opened=11, closed=2)
    titles = sorted_tuples(
        warehouse.bootstrap_from_csv(spark, "", source=str(tmp_path)), "title"
    )
    assert len(titles) == 99 and ('The 12"',) in titles


@pytest.mark.parametrize("block_bytes", [9, 10**8])
def test_field_count_includes_all_lines_of_multiline_record(
    spark, settings, tmp_path, block_bytes
):
    within_limit, too_many_fields = (
        ",".join(['"a,\n,b"'] * n_fields) for n_fields in (12, 13)
    )
    with_embedded_records = csv_record(
        [
            *"s1,Movie,T,A,B,C,,2020,PG,90 min,Sagas".split(","),
            "\n".join([",,,,,,,1999,,,,x"] * 3),
        ]
    )
    (tmp_path / "a.csv").write_text(
        f"{within_limit}\n{with_embedded_records}\n{too_many_fields}"
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [
        text
        for _, _, text in sorted_tuples(csv_delivery.read_records(spark, str(tmp_path)))
    ]
    assert (
        records[:3] == [within_limit, with_embedded_records, '"a,']
        and "\n".join(records[2:]) == too_many_fields
    )


@pytest.mark.parametrize("block_bytes", [16, 10**8])
def test_quote_closed_beyond_max_record_bytes_is_treated_as_unclosed(
    spark, settings, tmp_path, block_bytes
):
    within_limit, too_long = (
        's1,"a\n' + "123456789\n" * 4 + suffix for suffix in ('"', 'b"')
    )
    (tmp_path / "a.csv").write_text(f"{within_limit}\n{too_long}\n")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [
        text
        for _, _, text in sorted_tuples(
            csv_delivery.read_records(spark, str(tmp_path), max_record_bytes=42)
        )
    ]
    assert records == [within_limit, *too_long.split("\n")]


def test_outcome_counts_reconcile_with_input_count(spark, awkward_dir, tmp_path):
    accepted_df = ingest.read_catalog_csv(spark, awkward_dir, str(tmp_path))
    records_df = Versions(spark, str(tmp_path)).current().read("records")
    outcome_counts = dict(records_df.groupBy("outcome").count().collect())
    assert outcome_counts == {
        "accepted": accepted_df.count(),
        "rejected": 5,
        "skipped": 3,
    }
    assert (
        sum(outcome_counts.values())
        == spark.read.parquet(f"{awkward_dir}/csv_records.parquet").count()
    )


def test_missing_delivery_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No delivery at .*nowhere"):
        ingest.read_catalog_csv(spark, str(tmp_path / "nowhere"))


def assert_round_trip(spark, directory, rows: list[tuple]) -> None:
    df = create_df(spark, "a string, n int, b string", rows)
    write_csv(df, str(directory / "table.csv"))
    assert sorted_tuples(
        read_csv(spark, str(directory / "table.csv"), df.schema)
    ) == sorted_tuples(df)


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rng = random.Random(9)
    assert_round_trip(
        spark,
        tmp_path,
        [
            (random_field(rng), n, rng.choice([None, random_field(rng)]))
            for n in range(5_000)
        ],
    )


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text(), st.integers(-9, 9), st.none() | st.text()), min_size=30
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    assert_round_trip(spark, tmp_path_factory.mktemp("csv"), rows)
