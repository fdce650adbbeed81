"""Test that recommendations and searches skip most of the index while still returning exact results."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from reelshelf.operators import kernels
from tests.catalogs import sorted_tuples

QUERIES_SCHEMA = "request_id long, top_n int, text string, wanted_type string"
WORDS = [f"w{n:04d}" for n in range(4_000)]
WORD_WEIGHTS = [1 / n for n in range(1, len(WORDS) + 1)]


def to_record_batch(matrix: np.ndarray, first_id: int) -> pa.RecordBatch:
    """Convert dense vectors, with terms ordered from rarest to most common, to the sparse index format."""
    return pa.record_batch(
        {
            "show_id": [f"s{first_id + n:06d}" for n in range(len(matrix))],
            "type": ["Movie"] * len(matrix),
            "terms": [list(map(str, np.flatnonzero(row))) for row in matrix],
            "weights": [row[row > 0] for row in matrix],
        }
    )


def test_scoring_prunes_more_of_later_blocks_and_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(2)
    term_probabilities = 0.9 / np.arange(300, 0, -1)
    blocks = []
    matrix = (rng.random((32_000, 300)) < term_probabilities) * (
        1 - np.log(term_probabilities)
    )
    matrix[:, -1] = 1
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    seeds = to_record_batch(matrix[:30], 0)
    for name, value in {"same_type": False, "top_n": 5, "bar": 0.0}.items():
        seeds = seeds.append_column(name, pa.array([value] * 30))

    class SpyBlock(kernels.Block):
        def __init__(self, *args):
            super().__init__(*args)
            blocks.append(self)

    monkeypatch.setattr(kernels, "Block", SpyBlock)
    batches = (
        to_record_batch(matrix[start : start + 1_000], start)
        for start in range(0, len(matrix), 1_000)
    )
    candidates = pa.Table.from_batches(
        kernels.select_top_candidates(SimpleNamespace(value=seeds), batches)
    ).to_pylist()
    for seed, cosines in enumerate(np.rint(matrix[:30] @ matrix.T * 1e9)):
        seed_candidates = (
            row for row in candidates if int(row["seed_show_id"][1:]) == seed
        )
        ranked = [
            n
            for _, n in sorted(
                (-round(row["cosine"] * 1e9), int(row["show_id"][1:]))
                for row in seed_candidates
            )
        ]
        assert (
            ranked[:5]
            == [n for n in np.argsort(-cosines, kind="stable")[:6] if n != seed][:5]
        )
    cumulative_reads = np.cumsum([block.n_entries_read for block in blocks])
    assert (
        cumulative_reads[31] < 0.75 * 8 * cumulative_reads[3]
        and cumulative_reads[31] < 0.3 * 32 * cumulative_reads[0]
    )
