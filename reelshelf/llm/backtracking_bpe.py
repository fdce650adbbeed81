"""Exact BPE in linear time, by backtracking over longest token matches instead of merging.

Two tokens are *compatible* if BPE encodes their concatenated bytes as those same two tokens. A token sequence is the
BPE encoding of its bytes if and only if all adjacent pairs are compatible (van Antwerpen and Neubeck 2024). The encoder
takes the longest token at the current position, tries shorter ones until one is compatible with the previous token,
and backtracks if none is. Each prefix has a unique encoding, so no position is reached twice.
"""

import json
import os
import re
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelshelf.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from reelshelf.llm.frames import with_computed_columns
from reelshelf.llm.pretokenizer import split_words

TOKENIZER_FILE = "byte_bpe_50k.json"

# Limits of the per-worker LRU caches, which persist across blocks: token pairs, words and bytes per cached word.
TABLE_PAIRS = 1 << 18
CACHED_WORDS, CACHED_WORD_BYTES = 1 << 19, 64

# Tokenizer files map these bytes to the same code points, and the remaining bytes to code points from U+0100 in order.
_PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

_NO_TOKEN = -1


class MergeTree:
    """The merge rank and the left and right children of every token that BPE can produce."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ids]:
            raise ValueError(f"The vocabulary has no token for the byte {missing[0]}.")
        self.origins = {
            ids[bytes([byte])]: (-1, _NO_TOKEN, _NO_TOKEN) for byte in range(256)
        }
        self._ranks: dict[tuple[int, int], int] = {}
        merge_inputs = set()
        for rank, (left_bytes, right_bytes) in enumerate(merges):
            left = ids[left_bytes]
            right = ids[right_bytes]
            merged = ids[left_bytes + right_bytes]
            # A merge is unreachable if an earlier merge combines its two sides differently.
            if (
                left in self.origins
                and right in self.origins
                and self.are_compatible(left, right)
            ):
                if merged in merge_inputs:
                    raise ValueError(
                        f"The token {left_bytes + right_bytes!r} is merged further before it is made."
                    )
                self.origins[merged], self._ranks[left, right] = (
                    rank,
                    left,
                    right,
                ), rank
            merge_inputs.update((left, right))

    def are_compatible(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, and check that no merge across it takes priority."""
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank == right_rank == -1:
                return True
            # When the same merge applies at two positions, the leftmost is applied first.
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            else:
                right, rank_limit = right_prefix, right_rank + 1
        return False


class BacktrackingBpe:
    """A byte-level BPE tokenizer built from token ids, merges in rank order and ``added`` tokens that are never split."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added: Mapping[str, int],
    ):
        self._tree = MergeTree(ids, merges)
        self._added = {text.encode(): token for text, token in added.items()}
        longest_first = (
            "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )
        self._added_pattern = re.compile(f"({longest_first})")

        # Offset table: token ``i`` is ``_bytes[_offsets[i]:_offsets[i + 1]]``. An extra entry represents unknown ids.
        bytes_by_id = {
            token: token_bytes
            for token_bytes, token in (*ids.items(), *self._added.items())
        }
        self._bytes, self._offsets = flatten_to_bytes(
            pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary())
        )
        self._lengths = np.diff(self._offsets).tolist()

        # In reversed input a match ends where its token starts, so one scan finds the tokens starting at each byte.
        reachable = {
            token_bytes: token
            for token_bytes, token in ids.items()
            if token in self._tree.origins
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = {}
        for token_bytes, token in reachable.items():
            self._automaton.add_word(token_bytes[::-1].decode("latin-1"), token)
            prefixes = (
                token_bytes[:length] for length in reversed(range(len(token_bytes)))
            )
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
        self._automaton.make_automaton()

    @classmethod
    def read(cls, path: str | None = None) -> "BacktrackingBpe":
        """Load a Hugging Face ``tokenizers`` JSON file, by default ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        Truncation, padding and the post-processor are ignored. Any other step that would change the ids is rejected.
        """
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_bytes()
        )
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or any(
                [
                    config["normalizer"],
                    pre_tokenizer["add_prefix_space"],
                    *map(model.get, unsupported_options),
                ]
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                "Only plain byte-level BPE is supported: no normaliser, word marks or added spaces."
            )

        def token_to_bytes(token: str) -> bytes:
            return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")

        added_ids = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ids = {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        return cls(
            ids,
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            added_ids,
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_compatible", "_known_word")
        }

    @cached_property
    def _compatible(self):
        """Memoised pair-compatibility check. A full table would have billions of entries, so it is computed lazily."""
        return lru_cache(TABLE_PAIRS)(self._tree.are_compatible)

    @cached_property
    def _known_word(self):
        return lru_cache(CACHED_WORDS)(self._packed_ids)

    def _longest_matches(self, word: bytes) -> list[int]:
        """Return the longest token starting at each byte, followed by a ``_NO_TOKEN`` sentinel."""
        longest = [_NO_TOKEN] * (len(word) + 1)
        lengths = self._lengths
        for end, token in self._automaton.iter(word[::-1].decode("latin-1")):
            if lengths[token] > lengths[longest[-2 - end]]:
                longest[-2 - end] = token
        return longest

    def encode_word(self, word: bytes) -> list[int]:
        """Encode one word to the same token ids that applying all BPE merges would produce."""
        longest = self._longest_matches(word)
        lengths = self._lengths
        next_shorter = self._shorter
        tokens, position, token = [], 0, longest[0]
        while position < len(word):
            if token == _NO_TOKEN:
                position -= lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif tokens and not self._compatible(tokens[-1], token):
                token = next_shorter[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest[position]
        return tokens

    def _packed_ids(self, word: bytes) -> bytes:
        return array(
            "i", [self._added[word]] if word in self._added else self.encode_word(word)
        ).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to a list of token ids."""
        decoded_texts = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        # The odd-indexed segments of each text are added tokens.
        segments_by_text = [self._added_pattern.split(text) for text in decoded_texts]
        segment_counts = np.array([len(segments) for segments in segments_by_text])
        flat_segments = pa.array(
            [segment for segments in segments_by_text for segment in segments],
            pa.large_string(),
        )
        words, offsets = split_words(
            flat_segments, is_whole=concat_ranges(0, segment_counts) % 2 == 1
        )

        words = words.dictionary_encode()
        encode_cached = self._known_word
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            (
                encode_cached(word)
                if len(word) <= CACHED_WORD_BYTES
                else self._packed_ids(word)
            )
            for word in unique_words
        ]
        ids, byte_offsets = flatten_to_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            byte_offsets[offsets[lengths_to_offsets(segment_counts)]] // 4,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._lengths) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, byte_offsets = flatten_to_bytes(
            to_binary_array(self._bytes, self._offsets).take(ids)
        )
        text_bytes = to_binary_array(
            data,
            byte_offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )


def encode(
    docs_df: DataFrame, tokenizer: BacktrackingBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` into a ``token_ids`` column. With ``round_trip``, also add the ``decoded`` text.

    Null text is treated as empty and produces no ids, and invalid UTF-8 is read as U+FFFD. Added tokens, such as
    ``<|endoftext|>``, map to their own ids. Runtime is linear in text length, regardless of word length. Rows are
    encoded independently, so duplicate rows get the same ids. Existing columns with the output names are replaced, and
    all other columns pass through.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> dict:
        ids = tokenizer_bc.value.encode(texts)
        return (
            {"token_ids": ids, "decoded": tokenizer_bc.value.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    return with_computed_columns(
        docs_df,
        ["text"],
        encode_batch,
        "token_ids array<int>" + ", decoded string" * round_trip,
    )


def decode(df: DataFrame, tokenizer: BacktrackingBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null lists become empty strings, and null ids are skipped."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        ["token_ids"],
        lambda ids: {"decoded": tokenizer_bc.value.decode(ids)},
        "decoded string",
    )
