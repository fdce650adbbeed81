import random
from datetime import UTC, datetime, timedelta
from itertools import groupby, zip_longest

import pytest
from pyspark.sql.functions import spark_partition_id, unix_seconds

from reelshelf.catalog import TITLE_SCHEMA
from reelshelf.operators import history, ledger
from reelshelf.operators.ledger import Ledger
from reelshelf.plans.versioning import title_history
from reelshelf.sources import retention
from reelshelf.sources.versions import Versions
from tests.catalogs import (
    create_df,
    make_raw_row,
    build_store_tables,
    sorted_tuples,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_query
from tests.failures import simulate_executor_loss

START = datetime(2025, 9, 1, tzinfo=UTC)


def reference_versions(states: list[dict]) -> list[tuple]:
    """Compute the expected ``(show_id, version_no, source_row_no, valid_to in epoch seconds, is_current)`` rows."""
    rows = []
    sorted_states = sorted(
        states,
        key=lambda state: (
            state["show_id"],
            state["sent_at"] or START,
            state["source_row_no"],
        ),
    )
    for show_id, title_states in groupby(sorted_states, lambda state: state["show_id"]):
        version_starts = [
            next(run) for _, run in groupby(title_states, lambda state: state["rating"])
        ]
        for version_no, (state, next_state) in enumerate(
            zip_longest(version_starts, version_starts[1:]), 1
        ):
            valid_to = (
                next_state
                and next_state["sent_at"]
                and int(next_state["sent_at"].timestamp())
            )
            rows.append(
                (
                    show_id,
                    version_no,
                    state["source_row_no"],
                    valid_to,
                    next_state is None,
                )
            )
    return rows


@pytest.mark.parametrize("odds_of_change", [0.5, 0.004, 0])
def test_skewed_title_is_split_across_partitions_and_matches_reference(
    spark, settings, odds_of_change
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    states = [
        {
            "show_id": (
                "hot"
                if row_no % 3 == 0
                else rng.choice(["warm", f"s{rng.randrange(99)}", f"s{row_no}"])
            ),
            "rating": (
                rng.choice(["R", "PG"]) if rng.random() < odds_of_change else None
            ),
            "sent_at": rng.choice([None, START + timedelta(hours=rng.randint(1, 5))]),
            "source_row_no": row_no,
        }
        for row_no in range(1_800)
    ]
    versions_df = history.build_title_versions(
        create_df(spark, history.STATE_SCHEMA, states).repartition(5), hot_rows=100
    )
    simulate_executor_loss(spark)
    actual_df = versions_df.select(
        "show_id", "version_no", "source_row_no", unix_seconds("valid_to"), "is_current"
    )
    assert sorted_tuples(actual_df) == reference_versions(states)
    if odds_of_change == 0.5:
        hot_key_df = versions_df.withColumn("task", spark_partition_id()).filter(
            "show_id = 'hot'"
        )
        assert len(set(sorted_tuples(hot_key_df, "task"))) > 2


def test_title_history_builds_scd2_versions_and_point_in_time_snapshots(
    spark, tmp_path
):
    days = [START + timedelta(days=n) for n in range(4)]
    updates = [
        (days[3], "R"),
        (days[1], "R"),
        (days[2], "R"),
        (days[2], "G"),
        (days[2], "PG"),
        (None, "TV-MA"),
    ]
    delivery = [
        make_raw_row(n, "s1", title="Heist", sent_at=ts, rating=rating)
        for n, (ts, rating) in enumerate(updates, 1)
    ]
    delivery += [
        make_raw_row(7, "s1", sent_at=days[3], release_year=None),
        make_raw_row(8, "s3", sent_at=days[2]),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            **build_store_tables([{"rating": "NR"}, {"rating": "UR"}]),
            "raw_titles": delivery,
        },
    )
    versions_df = title_history(spark, data_dir, str(tmp_path / "out"))
    validity_df = versions_df.selectExpr(
        "show_id",
        "version_no",
        "rating",
        "day(valid_from)",
        "day(valid_to)",
        "is_current",
    )
    assert sorted_tuples(validity_df) == [
        ("s1", 1, "NR", None, None, False),
        ("s1", 2, "TV-MA", None, 2, False),
        ("s1", 3, "R", 2, 3, False),
        ("s1", 4, "G", 3, 3, False),
        ("s1", 5, "PG", 3, 4, False),
        ("s1", 6, "R", 4, None, True),
        ("s2", 1, "UR", None, None, True),
        ("s3", 1, "PG", 3, None, True),
    ]
    ratings = [
        [
            rating
            for _, rating in sorted_tuples(
                history.snapshot_as_of(versions_df, ts), "show_id", "rating"
            )
        ]
        for ts in days
    ]
    assert ratings == [
        ["TV-MA", "UR"],
        ["R", "UR"],
        ["PG", "UR", "PG"],
        ["R", "UR", "PG"],
    ]
    rejected_df = Versions(spark, str(tmp_path / "out")).current().read("rejected")
    assert sorted_tuples(rejected_df, "source_row_no", "reasons") == [
        (7, ["release_year_missing"])
    ]


def test_current_versions_match_streaming_upsert_result(spark, awkward_dir):
    current_rows = sorted_tuples(
        title_history(spark, awkward_dir).filter("is_current"), *TITLE_SCHEMA.names
    )
    assert_same_rows(
        current_rows,
        [row[:-1] for row in run_reference_query(awkward_dir, "stream_upsert_titles")],
    )


def test_late_arriving_rows_recompute_version_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_SEGMENTS", 3)
    ledger_versions = Versions(spark, str(tmp_path))

    def create_states_df(show_id: str, ratings_by_day: dict[int, str]):
        rows = [
            {
                "source_row_no": day,
                "sent_at": START + timedelta(day),
                "rating": ratings_by_day[day],
            }
            for day in ratings_by_day
        ]
        return create_df(
            spark, history.STATE_SCHEMA, [row | {"show_id": show_id} for row in rows]
        )

    with ledger_versions.new() as version:
        Ledger.start(
            history.build_title_versions(create_states_df("other", {0: "G"})), version
        )
    for updates, start_days in (
        ({2: "R", 5: "R"}, [2]),
        ({4: "PG"}, [2, 4, 5]),
        ({3: "PG"}, [2, 3, 5]),
    ):
        previous_ledger = Ledger.open(ledger_versions.current())
        with ledger_versions.new() as version:
            updated_ledger = history.extend(
                previous_ledger, create_states_df("s1", updates), version, hot_rows=3
            )
        retention.expire(ledger_versions, n_kept=1)
        actual = sorted_tuples(
            updated_ledger.rows().filter("version_no > 0"),
            "show_id",
            "version_no",
            "source_row_no",
            "is_current",
        )
        expected_s1 = [
            ("s1", version_no, day, day == start_days[-1])
            for version_no, day in enumerate(start_days, 1)
        ]
        assert actual == [("other", 1, 0, True), *expected_s1]
        assert (
            len(updated_ledger.layers) == 1
            or version.read("segment").filter("show_id = 'other'").isEmpty()
        )
