"""Check that every job with a SQL definition matches that query on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelshelf.cli import discover_jobs
from reelshelf.definitions import list_statement_names, build_sql_query
from reelshelf.plans import scorecard
from reelshelf.sources.tables import TableFolder
from tests.comparing import assert_matches_sql, connect, physical_plan

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_statement_names()
}
TABLES = ("small_dir", "awkward_dir", "empty_dir")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df) -> None:
    plan = physical_plan(df)
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan]


def check(spark, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, connect(data_dir), build_sql_query(name))


@pytest.fixture(scope="module")
def checks(spark, request):
    """Yield a future per selected check. Jobs mostly wait on tables this small, so they run concurrently."""
    original_write = TableFolder.write

    def write_if_scalable(folder, table, df, *args, **kwargs):
        assert_scalable(df)
        return original_write(folder, table, df, *args, **kwargs)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in TABLES}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(TableFolder, "write", write_if_scalable)
        cases = [(params["tables"], params["name"]) for params in selected_params]
        yield {
            (dataset, name): pool.submit(check, spark, data_dirs[dataset], name)
            for dataset, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLES)
def test_scorecard_and_insight_metrics_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scorecard_df = scorecard.kpi_scorecard(spark, data_dir)
    insights_df = scorecard.ranked_insights(spark, data_dir)
    assert_matches_sql(
        scorecard_df.select("kpi_key", "kpi_value"),
        connect(data_dir),
        build_sql_query("scorecard_values"),
    )
    assert_matches_sql(
        insights_df.drop("sentence"),
        connect(data_dir),
        build_sql_query("insight_scores"),
    )
    assert all(insight.sentence for insight in insights_df.collect())
