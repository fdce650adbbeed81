"""Detect benchmark contamination: passages from test questions and answers that appear in a corpus.

All word n-grams (windows) of the benchmark go into one Aho-Corasick automaton, which scans each normalised text
once. Both sides are encoded with one to four bytes per word, with the shortest codes for the most frequent words. This
makes the automaton several times smaller than a character-level one, and aligns every match with word boundaries.
"""

import math
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_list_array,
    to_struct_array,
)
from reelshelf.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    with_computed_columns,
    join_documents,
    with_document_key,
    apply_preserving_columns,
    compute_sum,
)
from reelshelf.llm.words import ALPHANUMERIC, TokenizedTexts
from reelshelf.operators.combine import union_by_name
from reelshelf.sources.workspace import materialize, scratch

WINDOW_WORDS = 10
# An automaton uses about 250 times as much memory as the benchmark text it indexes.
AUTOMATON_TEXT_BYTES = 1 << 20

_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"


class WindowAutomaton:
    """Matches any ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        self._vocabulary = (
            pc.value_counts(words.spellings())
            .sort("descending", by="counts")
            .field("values")
        )
        encoded, code_offsets = self._spell(words)
        items_by_window: dict[tuple[str, int], set[int]] = {}
        for item, (first_word, n_words) in enumerate(
            zip(words.offsets.tolist(), words.counts.tolist())
        ):
            width = min(n_words, window_words)
            for start in range(
                first_word, first_word + n_words - width + 1 if n_words else first_word
            ):
                items_by_window.setdefault(
                    (encoded[code_offsets[start] : code_offsets[start + width]], width),
                    set(),
                ).add(item)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, (window, _) in enumerate(items_by_window):
            self._automaton.add_word(window, window_id)
        self._automaton.make_automaton()
        self._widths = np.array([width for _, width in items_by_window], np.int64)
        self._holders = item_ids.take(
            np.array(
                [item for items in items_by_window.values() for item in items], np.int64
            )
        )
        self._holder_offsets = lengths_to_offsets(
            np.array([len(items) for items in items_by_window.values()], np.int64)
        )

    def _spell(self, words: TokenizedTexts) -> tuple[str, np.ndarray]:
        """Return the concatenated word codes and their offsets.

        A code is the word's frequency rank encoded as UTF-8. Out-of-vocabulary words have rank 0.
        """
        ranks = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
            + 1
        ).astype("<u4")
        codes = (
            ranks.tobytes()
            .decode("utf-32-le", "surrogatepass")
            .encode("utf-8", "surrogatepass")
        )
        return codes.decode("latin-1"), lengths_to_offsets(
            1 + np.searchsorted([0x80, 0x800, 0x10000], ranks, "right")
        )

    def scan(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the start and end word offsets of all matches, and a ``text, item_id`` table of the matched items."""
        encoded, code_offsets = self._spell(words)
        matches = self._automaton.iter(encoded) if len(self._widths) else ()
        last_positions, window_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        ends = np.searchsorted(code_offsets, last_positions, "right")
        starts = ends - self._widths[window_ids]
        text_idx = np.searchsorted(words.offsets, ends) - 1
        is_within_text = starts >= words.offsets[text_idx]
        text_idx, window_ids = np.divmod(
            np.unique(text_idx[is_within_text] << 32 | window_ids[is_within_text]),
            1 << 32,
        )
        n_items = np.diff(self._holder_offsets)[window_ids]
        items = self._holders.take(
            concat_ranges(self._holder_offsets[window_ids], n_items)
        )
        return (
            starts[is_within_text],
            ends[is_within_text],
            pa.table({"text": np.repeat(text_idx, n_items), "item_id": items}),
        )


def _merge_matches(
    automaton: Broadcast, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> dict:
    """Scan ``texts`` and merge the new matches with the existing ``spans`` and ``item_ids``."""
    words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
    row_indices = np.arange(len(texts) + 1)
    starts, ends, items = automaton.value.scan(words)

    existing_spans = spans.flatten()
    base_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts = np.append(
        starts, existing_spans.field("first_word").to_numpy() + base_offsets
    )
    starts, ends = merge_spans(
        starts,
        np.append(ends, existing_spans.field("end_word").to_numpy() + base_offsets),
    )
    text_idx = np.searchsorted(words.offsets, ends) - 1
    merged_spans = to_struct_array(
        first_word=starts - words.offsets[text_idx],
        end_word=ends - words.offsets[text_idx],
        start=words.characters_before(text_idx, words.starts[starts]),
        end=words.characters_before(text_idx, words.ends[ends - 1]),
    )
    span_offsets = np.searchsorted(text_idx, row_indices)

    existing_items = pa.table(
        [pc.list_parent_indices(item_ids), item_ids.flatten()], schema=items.schema
    )
    items = pa.concat_tables([items, existing_items]).drop_null()
    items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
    return {
        "n_words": words.counts,
        "n_hit": row_sums(ends - starts, span_offsets),
        "spans": to_list_array(merged_spans, span_offsets),
        "item_ids": to_list_array(
            items["item_id"].combine_chunks(),
            np.searchsorted(items["text"].to_numpy(), row_indices),
        ),
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate ``docs`` (``doc_id, text``) with all n-gram matches against ``benchmark`` (``item_id, text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. An item may have several rows,
    such as a question and its answer. The new columns replace existing ones of the same name; others pass through.

    - ``n_words`` and ``n_hit``: the number of words in the full text, and how many of them are inside a match.
    - ``spans``: matches with overlaps merged, as the word range ``[first_word, end_word)`` and the character range
      ``[start, end)`` in the original text. All offsets are zero-based.
    - ``item_ids``: sorted and distinct. An item with a null id produces hits but is not listed.

    A null text has no words, in either table. Rows are scanned independently, so ids and duplicates do not matter.
    A benchmark larger than ``automaton_bytes`` is sharded across several automata, with the same result. Each shard
    scans the texts once and persists only its hits.
    """
    items_df = benchmark.selectExpr("item_id", "string(text) AS text").distinct()
    n_shards = max(
        math.ceil(compute_sum(items_df, "octet_length(text)") / automaton_bytes), 1
    )
    item_ids_type = f"array<{items_df.schema['item_id'].dataType.simpleString()}>"

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items_df.filter(
            f"text != '' AND pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        ).toArrow()
        automaton = WindowAutomaton(
            *(column.combine_chunks() for column in shard_items.columns), window_words
        )
        add_hits = partial(
            _merge_matches, docs.sparkSession.sparkContext.broadcast(automaton)
        )
        output_ddl = (
            f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids {item_ids_type}"
        )
        scanned_df = with_computed_columns(
            df, ["text", "spans", "item_ids"], add_hits, output_ddl
        )
        return scanned_df.withColumn("item_ids", array_distinct("item_ids"))

    empty_hits = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast(item_ids_type),
    }
    if n_shards == 1:
        return scan_shard(docs.withColumns(empty_hits), 0)
    keyed_df = with_document_key(docs).withColumns(empty_hits)
    with scratch(docs.sparkSession) as persist:
        hits_df = union_by_name(
            persist(
                scan_shard(keyed_df, shard)
                .filter("n_hit > 0")
                .select(*DOCUMENT_KEY_COLUMNS, *empty_hits)
            )
            for shard in range(1, n_shards)
        )
        agg_columns = aliased_columns(
            **{name: f"flatten(collect_set({name}))" for name in empty_hits}
        )
        doc_hits_df = materialize(
            hits_df.groupBy(DOCUMENT_KEY_COLUMNS).agg(*agg_columns)
        )
    joined_df = join_documents(docs, doc_hits_df, weight="size(spans) + size(item_ids)")
    return scan_shard(
        joined_df.withColumns(
            {name: coalesce(name, empty) for name, empty in empty_hits.items()}
        ),
        0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no matches, with their original columns."""
    return apply_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, window_words).filter("n_hit = 0"),
    )
