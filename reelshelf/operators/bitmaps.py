"""Evaluate filter sets against a bitmap index on executors, one chunk of consecutively numbered titles at a time.

This module is pickled by value with each task, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# A facet with a single value that matches every title.
ALL_TITLES_FACET = "any"


class _BitmapChunk:
    """One row of a filter index, with entries sorted by facet. Bit ``i`` represents title ``first_no + i``."""

    def __init__(self, first_no: int, entries: pa.StructArray):
        self.first_no = first_no
        self.facets = entries.field("facet")
        self.values = entries.field("facet_value")
        self.bits = np.frombuffer(
            b"".join(entries.field("bitmap").to_pylist()), "<u8"
        ).reshape(len(entries), -1)
        self.rows: dict[str, dict[str, int]] = {}
        for row, (facet, value) in enumerate(
            zip(self.facets.to_pylist(), self.values.to_pylist())
        ):
            self.rows.setdefault(facet, {})[value] = row

    def filters(self, request: dict) -> dict[str, np.ndarray]:
        """Return a bitmap of the matching titles for each facet that the request filters on."""
        selections = {
            ALL_TITLES_FACET: [""],
            **{facet: values for facet, values in request["chosen"].items() if values},
        }
        min_year, max_year = request["year_from"], request["year_to"]
        if (min_year, max_year) != (None, None):
            min_year, max_year = -inf if min_year is None else min_year, (
                inf if max_year is None else max_year
            )
            selections["release_year"] = [
                year
                for year in self.rows.get("release_year", ())
                if min_year <= int(year) <= max_year
            ]
        return {
            facet: self._having(self.rows.get(facet, {}), values)
            for facet, values in selections.items()
        }

    def _having(self, row_by_value: dict[str, int], values: list[str]) -> np.ndarray:
        return np.bitwise_or.reduce(
            self.bits[
                [row_by_value[value] for value in values if value in row_by_value]
            ]
        )


def _intersect_filters(
    filters: dict[str, np.ndarray], exclude_facet: str | None = None
) -> np.ndarray:
    return np.bitwise_and.reduce(
        [bitmap for facet, bitmap in filters.items() if facet != exclude_facet]
    )


def _iter_chunks(batches: Batches) -> Iterator[_BitmapChunk]:
    for batch in batches:
        for first_no, entries in zip(batch["first_no"].to_pylist(), batch["entries"]):
            yield _BitmapChunk(first_no, entries.values)


def count_values(
    facets: list[str], own_filter: bool, requests: Broadcast, batches: Batches
) -> Batches:
    """Yield the match count and first matching title number per chunk, request and value of the ``facets``."""
    for chunk in _iter_chunks(batches):
        rows_by_facet = {
            facet: list(chunk.rows[facet].values())
            for facet in facets
            if facet in chunk.rows
        }
        for request in requests.value:
            filters = chunk.filters(request)
            matches = np.zeros_like(chunk.bits)
            for facet, rows in rows_by_facet.items():
                facet_slice = slice(rows[0], rows[-1] + 1)
                np.bitwise_and(
                    chunk.bits[facet_slice],
                    _intersect_filters(filters, None if own_filter else facet),
                    out=matches[facet_slice],
                )
            counts = np.bitwise_count(matches).sum(axis=1, dtype=np.int64)
            matched_rows = np.flatnonzero(counts)
            first_word_indices = (matches != 0).argmax(axis=1)[matched_rows]
            first_words = matches[matched_rows, first_word_indices]
            yield pa.record_batch(
                {
                    "request_id": np.full(len(matched_rows), request["request_id"]),
                    "facet": chunk.facets.take(matched_rows),
                    "facet_value": chunk.values.take(matched_rows),
                    "n_titles": counts[matched_rows],
                    "first_no": chunk.first_no
                    + 64 * first_word_indices
                    + np.bitwise_count(~first_words & (first_words - 1)),
                }
            )


def list_titles(requests: Broadcast, batches: Batches) -> Batches:
    """Yield the ``browse_no`` of every title that matches each request."""
    for chunk in _iter_chunks(batches):
        for request in requests.value:
            bits = np.unpackbits(
                _intersect_filters(chunk.filters(request)).view(np.uint8),
                bitorder="little",
            )
            title_numbers = chunk.first_no + np.flatnonzero(bits)
            yield pa.record_batch(
                {
                    "request_id": np.full(len(title_numbers), request["request_id"]),
                    "browse_no": title_numbers,
                }
            )
