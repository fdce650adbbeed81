import pytest

from reelshelf import cli
from reelshelf.sources.versions import Versions
from tests.comparing import run_reference_query, read_exported_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_accepts_parameters_as_options_and_saves_csv(spark, small_dir, tmp_path):
    cli.main(
        [
            "top_genres",
            small_dir,
            "--n",
            "3",
            "--save",
            str(tmp_path / "saved" / "top.csv"),
        ]
    )
    expected = [
        name for _, name, _ in sorted(run_reference_query(small_dir, "top_genres"))[:3]
    ]
    assert [
        row["genre_name"] for row in read_exported_rows(tmp_path, "top.csv")
    ] == expected


def test_job_publishes_and_prints_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "run_analytics_library",
            small_dir,
            "--keys",
            "top_actors",
            "top_genres",
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert "Who has the most acting credits?" in capsys.readouterr().out
    assert Versions(spark, str(tmp_path / "top_actors")).current().has("top_actors")
