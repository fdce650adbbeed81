"""Jobs over a folder of corpus tables: documents, pages, benchmark, labels, conversations and embeddings."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import (
    backtracking_bpe,
    bpe,
    conversations,
    decontamination,
    fuzzy_lines,
    html_text,
    near_duplicates,
    passages,
    quality,
    warc,
)
from reelshelf.llm.frames import prefiltered_join, join_lookup_table
from reelshelf.llm.language_model import NgramModel
from reelshelf.llm.vector_codes import Codebooks
from reelshelf.llm.workers import prepare_executors
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.sources.workspace import materialize, scratch, temporary_tables

# Deterministic 10% holdout split, based only on a hash of the document id.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 10 = 0"


def read_text_table(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns (default: all). Small tables are repartitioned, as text processing costs more than I/O."""
    prepare_executors(spark)
    df = TableFolder(spark, folder).read(table).select(*columns or "*")
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents", "doc_id", "text")


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.LikelihoodRatio:
    """Fit a likelihood-ratio model of the documents labelled high quality and not toxic against all of ``docs``."""
    positive_ids = (
        TableFolder(spark, data_dir)
        .read("labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )
    return quality.LikelihoodRatio.fit(
        prefiltered_join(docs, positive_ids, ["doc_id"], "left_semi"), docs
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the pages as WARC files with deduplicated payloads, then read the records back and return them."""
    with resolve_output(spark, out_dir, "archives").new() as version, temporary_tables(
        spark
    ):
        archive_dir = f"{version.path}/archives"
        warc.write_archives(
            read_text_table(spark, data_dir, "pages", "page_id", "url", "html"),
            archive_dir,
        )
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).drop(
        "record_id", "url"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving the layout of blocks, lists and tables."""
    return html_text.extract_text(
        read_text_table(spark, data_dir, "pages", "page_id", "url", "html")
    ).drop("html")


def quality_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = quality.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute quality metrics per document and flag those that pass both the heuristic rules and the quality model."""
    docs = _read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(
        docs, fit_quality_model(spark, docs, data_dir), threshold
    )
    return evaluated.selectExpr("* EXCEPT (text, score)", "score")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return fuzzy_lines.remove_duplicate_lines(_read_documents(spark, data_dir))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that duplicate an earlier one from each document, and list their source documents."""
    docs = _read_documents(spark, data_dir)
    deduplicated = passages.remove_passages(
        docs, passages.find_duplicate_passages(docs)
    )
    return deduplicated.select("doc_id", "n_removed_words", "source_ids", "text")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return near_duplicates.label_near_duplicates(
        _read_documents(spark, data_dir), near_duplicates.MinHash(shingle_words)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap a benchmark passage and the benchmark items they match."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), TableFolder(spark, data_dir).read("benchmark")
    )
    summary_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        contaminated="n_hit > 0",
    )
    return contamination.select("doc_id", "n_words", "n_hit", *summary_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model. Training excludes the holdout set and documents with a null id."""
    docs = _read_documents(spark, data_dir).select(
        "*", *aliased_columns(held_out=HOLDOUT_CONDITION)
    )
    with scratch(spark) as keep:
        model = NgramModel(docs.filter("NOT held_out"), keep=keep)
        scored = model.score(docs).withColumn(
            "train_tokens", lit(model.n_tokens).cast("long")
        )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir),
        bpe.ByteBpe(bpe.read_ranks(rank_file)),
        round_trip=True,
    )
    digest_cols = aliased_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return encoded.select("doc_id", *digest_cols)


def tokenizer_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Round-trip each document through a tokenizer loaded from JSON and return digests of the ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    tokenizer = backtracking_bpe.BacktrackingBpe.read(tokenizer_file)
    digest_cols = aliased_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return backtracking_bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id", *digest_cols
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-cost edits that make each conversation alternate between user and assistant."""
    prepare_executors(spark)
    return conversations.repair_conversations(
        TableFolder(spark, data_dir).read("conversations")
    ).edits()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding and return its code, its error, its label's total error and a codebook digest."""
    prepare_executors(spark)
    vectors = (
        TableFolder(spark, data_dir)
        .read("embeddings")
        .select("vec_id", "embedding", "label")
    )
    codebooks = Codebooks.fit(vectors)
    # Wrap the label in a struct to make the join null-safe.
    encoded = (
        codebooks.encode(vectors)
        .filter("code IS NOT NULL")
        .withColumn("label", struct("label"))
    )
    encoded = materialize(encoded.drop("embedding"))
    label_stats = materialize(
        encoded.groupBy("label").agg(
            *aliased_columns(label_error="try_sum(error)", size="count(*)")
        )
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return join_lookup_table(encoded, label_stats, "label").select(
        "vec_id",
        *aliased_columns(code="lower(hex(code))"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def compress_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codebooks_dir: str | None = None,
    n_parts: int = 8,
    n_entries: int = 16,
) -> DataFrame:
    """Publish a quantized code for each embedding (null if invalid), along with the codebooks needed to decode it.

    Pass an earlier run's output folder as ``codebooks_dir`` to skip fitting and keep old and new codes compatible.
    """
    prepare_executors(spark)
    vectors = TableFolder(spark, data_dir).read("embeddings")
    if codebooks_dir is None:
        codebooks = Codebooks.fit(vectors, n_parts, n_entries)
    else:
        codebooks = Codebooks.load(
            Versions(spark, codebooks_dir).current()
            or TableFolder(spark, codebooks_dir)
        )
    with resolve_output(spark, out_dir, "codes").new() as version:
        codebooks.save(version)
        return version.write("codes", codebooks.encode(vectors).drop("embedding"))
