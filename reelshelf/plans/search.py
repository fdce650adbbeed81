"""Jobs that build and query the search index.

Query jobs take ``index_dir``, the ``out_dir`` of an earlier ``search_index`` run. If it is omitted
or contains no index yet, they build one first.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators import search
from reelshelf.operators.indexes import DEFAULT_RESULTS, InvertedIndex
from reelshelf.operators.tfidf import STOP_WORDS, postings
from reelshelf.sources.csv_tables import write_csv
from reelshelf.sources.store import Store
from reelshelf.sources.tables import create_single_request, read_requests
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.sources.workspace import leaves_only_its_result, temporary_tables


def open_index(store: Store, index_versions: Versions) -> InvertedIndex:
    """Load the current index from ``index_versions``, or build and save one if none exists."""
    if current_version := index_versions.current():
        return InvertedIndex.load(current_version)
    with index_versions.new() as version:
        return search.fit(store, version)


def _index(spark: SparkSession, data_dir: str, index_dir: str | None) -> InvertedIndex:
    return open_index(
        Store.read(spark, data_dir), resolve_output(spark, index_dir, "search-index")
    )


def search_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Build and save an inverted index of the unigrams and bigrams in each title's text and metadata."""
    with resolve_output(spark, out_dir, "search-index").new() as version:
        index = search.fit(
            Store.read(spark, data_dir),
            version,
            replace(search.ANALYZER, stop_words=stop_words),
        )
    return index.weights.drop("type")


def search_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the most relevant titles for each free-text search request, and export the results as CSV."""
    with resolve_output(spark, out_dir, "search").new() as version, temporary_tables(
        spark
    ):
        hits_df = search.best_hits(
            _index(spark, data_dir, index_dir), read_requests(spark, data_dir, "search")
        )
        results_df = version.write(
            "results", search.describe(Store.read(spark, data_dir), hits_df)
        )
        write_csv(
            results_df.orderBy("request_id", "rank"), f"{version.path}/results.csv"
        )
    return results_df


@leaves_only_its_result
def _run_search(
    spark: SparkSession, data_dir: str, request: DataFrame, index_dir: str | None
) -> DataFrame:
    return search.describe(
        Store.read(spark, data_dir),
        search.best_hits(_index(spark, data_dir, index_dir), request),
    )


def search_for(
    spark: SparkSession,
    data_dir: str,
    text: str,
    n: int = DEFAULT_RESULTS,
    type_filter: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the most relevant titles for a single query."""
    request_df = create_single_request(
        spark, query_text=text, top_n=n, type_filter=type_filter
    )
    return (
        _run_search(spark, data_dir, request_df, index_dir)
        .drop("request_id")
        .orderBy("rank")
    )


@leaves_only_its_result
def search_facets(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute type, rating and genre facets over all hits of each search, for filtering the results."""
    store = Store.read(spark, data_dir)
    requests_df = read_requests(spark, data_dir, "search")
    index = _index(spark, data_dir, index_dir) if index_dir else None
    return search.facets(store, search.all_hits(store, requests_df, index))


def vectorize_query(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the in-vocabulary terms of each search request and their weights, to explain its results."""
    queries_df = read_requests(spark, data_dir, "search").selectExpr(
        "request_id", "query_text AS text"
    )
    if index_dir:
        vocabulary = _index(spark, data_dir, index_dir).vocabulary
    else:
        with resolve_output(spark, None, "vocabulary").new() as version:
            vocabulary = search.fit_vocabulary(Store.read(spark, data_dir), version)
    return postings(vocabulary.vectorize(queries_df))
