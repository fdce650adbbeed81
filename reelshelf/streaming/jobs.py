"""Jobs that replay a stored table through a streaming sink until it has caught up, and return the sink's result.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and picks up files added to the source table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelshelf.catalog import (
    INGEST_SCHEMA,
    GENRE,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    TITLE_SCHEMA,
)
from reelshelf.operators import quality, trends
from reelshelf.plans.search import open_index
from reelshelf.session import create_isolated_session
from reelshelf.sources.store import Store
from reelshelf.sources.tables import TableFolder, read_titles
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.streaming import feeds
from reelshelf.streaming.replay import DEFAULT_N_BATCHES, replay_as_stream

_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 2}


def _open(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    out_dir: str | None,
    batches: int,
) -> tuple[DataFrame, Versions]:
    target = resolve_output(spark, out_dir, "stream")
    return (
        replay_as_stream(
            TableFolder(spark, data_dir), table, schema, target.child("_input"), batches
        ),
        target,
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Ingest a stream of CSV records, appending typed rows and rejected records, and return per-file counts."""
    records, target = _open(
        spark, data_dir, "csv_records", RECORD_SCHEMA, out_dir, batches
    )
    sink = feeds.CsvIngestSink(target)
    sink.start(records).awaitTermination()
    return sink.read()


def stream_clean_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Maintain a clean, deduplicated catalog from a stream of raw rows."""
    raw_titles, target = _open(
        spark, data_dir, "raw_titles", INGEST_SCHEMA, out_dir, batches
    )
    sink = feeds.CleanCatalogSink(target)
    sink.start(raw_titles).awaitTermination()
    return sink.read()


def stream_upsert_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Upsert a stream of new titles and corrections into the stored titles, keeping the most recently sent version."""
    raw_titles, target = _open(
        spark, data_dir, "raw_titles", INGEST_SCHEMA, out_dir, batches
    )
    sink = feeds.TitleUpsertSink(target)
    sink.start(read_titles(spark, data_dir), raw_titles).awaitTermination()
    return sink.read()


def stream_title_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Maintain each title's versions and their validity periods from a stream, including late-arriving rows."""
    raw_titles, target = _open(
        spark, data_dir, "raw_titles", INGEST_SCHEMA, out_dir, batches
    )
    sink = feeds.TitleHistorySink(target)
    sink.start(read_titles(spark, data_dir), raw_titles).awaitTermination()
    return sink.read()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Compute data quality metrics for incoming rows by the day they were sent, including late-arriving rows."""
    session = create_isolated_session(spark, _SMALL_STATE_SETTINGS)
    raw_titles, target = _open(
        session, data_dir, "raw_titles", INGEST_SCHEMA, out_dir, batches
    )
    sink = feeds.RunningTotalsSink(target, quality.compute_daily_quality(raw_titles))
    sink.start().awaitTermination()
    return sink.read()


def stream_genre_additions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Maintain running counts of additions by genre and year from a stream of titles."""
    titles, target = _open(
        create_isolated_session(spark, _SMALL_STATE_SETTINGS),
        data_dir,
        "titles",
        TITLE_SCHEMA,
        out_dir,
        batches,
    )
    # Cache the tags sorted by the join key, so each micro-batch shuffles only its own titles.
    tags = (
        Store.read(spark, data_dir)
        .tags(GENRE)
        .sortWithinPartitions("show_id")
        .persist()
    )
    try:
        tags.count()
        sink = feeds.RunningTotalsSink(
            target, trends.count_genre_additions(titles, tags)
        )
        sink.start().awaitTermination()
    finally:
        tags.unpersist()
    return sink.read()


def stream_search_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_N_BATCHES,
) -> DataFrame:
    """Serve a stream of search requests from an index that is built once, before the query first starts."""
    requests, target = _open(
        spark, data_dir, "saved_requests", REQUEST_SCHEMA, out_dir, batches
    )
    store = Store.read(spark, data_dir)
    sink = feeds.SearchResultsSink(target)
    sink.start(
        open_index(store, target.child("_index")), store.titles, requests
    ).awaitTermination()
    return sink.read()
