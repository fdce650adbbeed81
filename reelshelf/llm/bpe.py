"""Byte-level BPE tokenization that applies merges in batches over a corpus.

Instead of repeatedly searching each word for its best merge, a task concatenates the distinct words of
roughly a thousand documents. An inverted index maps each merge to the positions of the token pairs
it applies to. Merges are applied in rank order, each at all of its positions at once, and only the two
neighbours of a new token are looked up and reindexed. No text is shuffled.
"""

import base64
import heapq
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from reelshelf.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    to_binary_array,
    to_list_array,
)
from reelshelf.llm.frames import with_computed_columns

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's pre-tokenization pattern: a contraction, or a run of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 2 << 20

# Sentinel ranks: the token starting at this position has no merge, or no token starts at this position.
_NO_MERGE, _INSIDE = -1, -2


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file of ``<token in base64> <rank>`` lines. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class _MergePairTable:
    """Lookup table from each token to the tokens it merges with on one side, and the rank of each merge."""

    def __init__(
        self, tokens: np.ndarray, partners: np.ndarray, ranks: np.ndarray, n_ids: int
    ):
        order = np.argsort(tokens)
        self._partners = partners[order]
        self._ranks = ranks[order]
        self._offsets = np.searchsorted(tokens[order], np.arange(n_ids + 1))

    def ranks(
        self, token: int, neighbours: np.ndarray, rank_buffer: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of ``token`` with each neighbour.

        ``rank_buffer`` must hold ``_NO_MERGE`` for every id, and is reset before returning.
        """
        token_slice = slice(self._offsets[token], self._offsets[token + 1])
        rank_buffer[self._partners[token_slice]] = self._ranks[token_slice]
        merge_ranks = rank_buffer[neighbours]
        rank_buffer[self._partners[token_slice]] = _NO_MERGE
        return merge_ranks


class _MergeIndex:
    """Inverted index from merge rank to positions. An entry is stale once ``pending`` holds another rank there."""

    def __init__(self, pending: np.ndarray):
        self.pending = pending
        self._positions: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        positions = np.flatnonzero(pending >= 0)
        self.file(positions, pending[positions])

    def __bool__(self) -> bool:
        return bool(self._queue)

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.pending[positions] = ranks
        entries = (ranks.astype(np.int64) << 32 | positions)[ranks >= 0]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts = np.flatnonzero(is_run_start(ranks))
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._queue, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest merge rank, with the sorted positions where it still applies."""
        rank = heapq.heappop(self._queue)
        positions = np.sort(np.concatenate(self._positions.pop(rank))).astype(np.int64)
        return rank, positions[self.pending[positions] == rank]


def _select_non_overlapping(positions: np.ndarray, length: int) -> np.ndarray:
    """Keep every other position in each chain of overlapping pairs (as in ``aaaa``), starting with the first."""
    if not (positions[1:] - positions[:-1] < length).any():
        return positions
    positions = positions[is_run_start(positions)]
    indices = np.arange(len(positions))
    chain_starts = np.maximum.accumulate(
        indices * (np.diff(positions, prepend=-length) >= length)
    )
    return positions[(indices - chain_starts) % 2 == 0]


class ByteBpe:
    """A trained BPE vocabulary. A token's id is its rank, and any two tokens that concatenate to it merge into it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary has no token for the byte {missing[0]}.")
        self.pattern = pattern
        # Reserve an extra id as a one-byte word separator that never merges.
        self._gap = max(ranks.values()) + 1
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_id.get(rank) for rank in range(self._gap)], pa.binary()
        )
        self._lengths = np.append(
            pc.binary_length(self._tokens).fill_null(0).to_numpy(), 1
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pairs = np.array(
            [ranks.get(pair.to_bytes(2), _NO_MERGE) for pair in range(1 << 16)],
            np.int32,
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[a], ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._before, self._after = _MergePairTable(
            right, left, merged, self._gap
        ), _MergePairTable(left, right, merged, self._gap)

    def _replay(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the flattened token ids with per-word offsets.

        During merging, a token's id is stored at both its first and its last byte.
        """
        data, offsets = flatten_to_bytes(words)
        initial_ranks = self._byte_pairs[
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        ]
        initial_ranks[offsets[1:] - 1] = _NO_MERGE
        tokens = np.insert(self._byte_ids[data], offsets, self._gap)
        pending = np.insert(initial_ranks, offsets, _INSIDE)
        separators = offsets + np.arange(len(offsets))

        # Words that are already in the vocabulary need no merges.
        word_ids = (
            pc.index_in(words.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(word_ids >= 0)
        pending[concat_ranges(separators[in_vocab] + 1, np.diff(offsets)[in_vocab])] = (
            _INSIDE
        )
        tokens[separators[in_vocab] + 1], pending[separators[in_vocab] + 1] = (
            word_ids[in_vocab],
            _NO_MERGE,
        )

        index = _MergeIndex(pending)
        rank_buffer = np.full(self._gap + 1, _NO_MERGE, np.int32)
        while index:
            rank, positions = index.pop()
            if not len(positions):
                continue
            length = self._lengths[rank]
            positions = _select_non_overlapping(positions, length)
            pending[positions + self._lengths[tokens[positions]]] = _INSIDE
            tokens[positions] = tokens[positions + (length - 1)] = rank
            left = tokens[positions - 1]
            right = tokens[positions + length]
            ranks = [
                self._before.ranks(rank, left, rank_buffer),
                self._after.ranks(rank, right, rank_buffer),
            ]
            index.file(
                np.concatenate([positions - self._lengths[left], positions]),
                np.concatenate(ranks),
            )

        pending[separators] = _INSIDE
        starts = np.flatnonzero(pending != _INSIDE)
        return tokens[starts], np.searchsorted(starts, separators)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split_words = regex.compile(self.pattern).findall
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        words_per_text = [pa.array(split_words(text), pa.string()) for text in decoded]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        ids, offsets = self._replay(words.dictionary)
        word_indices = words.indices.to_numpy()
        lengths = np.diff(offsets)[word_indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(np.array([len(text) for text in words_per_text]))
        ]
        return to_list_array(
            ids[concat_ranges(offsets[word_indices], lengths)], text_offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an out-of-vocabulary id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self._tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self._gap)))
        data, byte_offsets = flatten_to_bytes(tokens)
        n_unknown = np.diff(
            np.searchsorted(pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets)
        )
        return pc.if_else(
            n_unknown == 0, to_binary_array(data, byte_offsets[offsets]), None
        )


def encode(docs: DataFrame, vocabulary: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``. With ``round_trip``, also add the ``decoded`` bytes.

    Null text is treated as empty and yields no ids. Special tokens are encoded as ordinary text. Each row is encoded
    independently. Existing columns with the output names are replaced, and all others pass through.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> dict:
        ids = broadcast_vocab.value.encode(texts)
        return (
            {"token_ids": ids, "decoded": broadcast_vocab.value.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    output_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_computed_columns(docs, ["text"], encode_batch, output_ddl, REPLAY_BYTES)


def decode(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null list, and null if any id is unknown."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        ["token_ids"],
        lambda ids: {"decoded": broadcast_vocab.value.decode(ids)},
        "decoded binary",
    )
