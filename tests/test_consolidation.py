from reelshelf.catalog import ATTRIBUTES, STORE_SCHEMAS
from reelshelf.plans.warehouse import consolidate_store
from reelshelf.sources.versions import Versions
from tests.catalogs import build_store_tables, sorted_tuples, write_tables
from tests.comparing import run_reference_query
from tests.failures import stopping_at


def test_consolidation_merges_duplicate_titles_and_names(spark, tmp_path):
    titles = [
        {
            "show_id": "s10",
            "title": "the heist",
            "rating": "R",
            "directors": ["ines valk"],
            "cast_list": ["Unknown"],
        },
        {
            "show_id": "s9",
            "title": "The Heist!",
            "directors": ["Unknown"],
            "cast_list": ["Unknown"],
        },
        {
            "show_id": "s11",
            "title": "THE HEIST",
            "directors": ["Ines Valk"],
            "genres": ["Capers"],
        },
        {
            "show_id": "s12",
            "title": "The Heist",
            "release_year": 1990,
            "directors": ["Ines Valk", "Unknown"],
        },
    ]
    tables = build_store_tables(titles)
    # A link with no matching name row is remapped to the surviving title, but does not displace the placeholder.
    tables["title_cast"].append({"show_id": "s10", "actor_id": 404})
    result_df = consolidate_store(
        spark, write_tables(tmp_path, tables), str(tmp_path / "out")
    )
    assert sorted_tuples(
        result_df, "show_id", "rating", "genres", "directors", "cast_list", "n_copies"
    ) == [
        ("s12", None, "", "Ines Valk, Unknown", "", 1),
        ("s9", None, "Capers", "Ines Valk", "Unknown", 3),
    ]
    version = Versions(spark, str(tmp_path / "out")).current()
    assert sorted_tuples(version.read("replaced_titles")) == [
        ("s10", "s9"),
        ("s11", "s9"),
    ]
    assert sorted_tuples(version.read("replaced_names")) == [("directors", 10, 30)]
    assert sorted_tuples(version.read("directors")) == [
        (20, "Unknown"),
        (30, "Ines Valk"),
    ]
    assert sorted_tuples(version.read("title_cast")) == [("s9", 10), ("s9", 404)]


def test_consolidation_remaps_all_links_and_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path
):
    versions = Versions(spark, str(tmp_path))
    with stopping_at("replaced_names"):
        consolidate_store(spark, awkward_dir, versions.path)
    assert not list(tmp_path.iterdir())

    result_df = consolidate_store(spark, awkward_dir, versions.path)
    assert (
        sum(n for (n,) in sorted_tuples(result_df, "n_copies"))
        == spark.read.parquet(f"{awkward_dir}/titles.parquet").count()
    )
    first = versions.current()
    links = sorted(
        (a.name_table, *link)
        for a in ATTRIBUTES
        for link in sorted_tuples(first.read(a.link_table))
    )
    assert links == sorted(
        row[:3] for row in run_reference_query(awkward_dir, "consolidated_links")
    )

    assert set(
        sorted_tuples(consolidate_store(spark, first.path, versions.path), "n_copies")
    ) == {(1,)}
    second = versions.current()
    assert second != first and all(
        sorted_tuples(second.read(name)) == sorted_tuples(first.read(name))
        for name in STORE_SCHEMAS
    )
    assert (
        second.read("replaced_titles").isEmpty()
        and second.read("replaced_names").isEmpty()
    )
