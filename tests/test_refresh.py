"""Test that incrementally refreshed indexes and reports match a full rebuild from the merged store."""

import random
from pathlib import Path

import pytest

from reelshelf.operators import ledger
from reelshelf.operators.ledger import Ledger
from reelshelf.plans import scorecard, search, warehouse
from reelshelf.sources import retention
from reelshelf.sources.versions import Versions
from reelshelf.sources.workspace import materialize
from tests import catalogs
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import physical_plan


def write_input_dir(tmp_path: Path, name: str, **tables: list[dict]) -> str:
    (tmp_path / name).mkdir()
    return catalogs.write_tables(tmp_path / name, tables)


@pytest.fixture(scope="module")
def twice_merged(spark, awkward_dir, tmp_path_factory) -> tuple[str, str]:
    """Return two directories: one with only the second delivery, and one with the store after merging both."""
    root = tmp_path_factory.mktemp("merged")
    input_tables = catalogs.generate_edge_case_tables(seed=2)
    data_dir = awkward_dir
    for step in ("once", "twice"):
        warehouse.merge_delivery(spark, data_dir, str(root / "store"))
        merged = Versions(spark, str(root / "store")).current()
        tables = {
            name: [row.asDict() for row in merged.read(name).collect()]
            for name in catalogs.STORE_SCHEMAS
        }
        data_dir = write_input_dir(root, step, **input_tables | tables)
    return (
        write_input_dir(root, "delivery", raw_titles=input_tables["raw_titles"]),
        data_dir,
    )


def test_ledger_keeps_latest_rows_per_title_across_compaction_and_expiry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_SEGMENTS", 3)
    rng = random.Random(1)
    versions = Versions(spark, str(tmp_path))

    def generate_titles() -> dict[str, set]:
        return {
            f"s{rng.randrange(25)}": set(
                rng.sample([None, "a", "b"], rng.randint(1, 2))
            )
            for _ in range(12)
        }

    def to_df(titles: dict[str, set]):
        return create_df(
            spark,
            "show_id string, term string",
            [(key, term) for key in titles for term in titles[key]],
        )

    expected = generate_titles()
    with versions.new() as version:
        Ledger.start(to_df(expected), version, n_buckets=8)
    for n_segments in (2, 3, 1, 2):
        current_ledger, incoming = Ledger.open(versions.current()), generate_titles()
        revision = current_ledger.compare(to_df(incoming), materialize)
        changed = {
            key: terms for key, terms in incoming.items() if terms != expected.get(key)
        }
        assert (revision.n_changed, revision.n_new) == (
            len(changed),
            len(incoming.keys() - expected.keys()),
        )
        assert sorted_tuples(revision.rows) == sorted_tuples(to_df(changed))
        with versions.new() as version:
            updated_ledger = current_ledger.apply(revision, version)
        retention.expire(versions, n_kept=1)
        expected |= incoming
        assert sorted_tuples(updated_ledger.rows()) == sorted_tuples(to_df(expected))
        assert len(list(tmp_path.glob("*/segment.parquet"))) == n_segments
        assert "Bucketed: true" in physical_plan(
            updated_ledger.rows(to_df(incoming).hint("merge"))
        )
