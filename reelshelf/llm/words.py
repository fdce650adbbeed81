"""Tokenize a batch of texts into words and hash them, without creating a Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelshelf.llm.arrays import (
    flatten_to_bytes,
    interleave,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary_array,
)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a translation table mapping each byte to the 1-based index of its first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Byte class tables that define word characters. All non-ASCII characters are treated as letters.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
ALPHANUMERIC_OR_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_STRIDE = np.uint64(0xD1342543DE82EF95)


def combine_hashes(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Compute a sequence's hash from the hashes of its prefix and its last item."""
    return prefix_hash * _STRIDE + item_hash


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of bytes with the same nonzero class. Null texts have no words.

    ``data`` holds the concatenated texts, each starting at its entry in ``text_offsets`` and followed by a newline.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's range of words. ``fold_case``
    lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, class_table: bytes = NON_SPACE, fold_case: bool = False
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.text_offsets = flatten_to_bytes(terminated_texts)
        self.data = data.tobytes().lower() if fold_case else data.tobytes()
        byte_classes = np.frombuffer(b"\0" + self.data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        start_indices = np.flatnonzero(byte_classes[1:][boundaries] > 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                uint64_view[positions] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )

        hashes = combine_hashes(
            lengths.view(np.uint64), hash_chunks(self.starts, lengths)
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = splitmix64(
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            + chunk_offsets.view(np.uint64)
        )
        hashes[long_words] += row_sums(
            tail_hashes, lengths_to_offsets(n_tail_chunks), np.uint64
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(interleave(self.starts, self.ends), len(self.data))
        return to_binary_array(np.frombuffer(self.data, np.uint8), boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def shingles(
        self, width: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order, and the per-text offsets into them."""
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], width - 1), 0)
        n_windows = len(padded) - width + 1
        hashes = padded[:n_windows]
        for shift in range(1, width):
            hashes = combine_hashes(hashes, padded[shift : shift + n_windows])
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(whole_if_shorter))
        )
        padded_starts = self.offsets[:-1] + (width - 1) * np.arange(len(counts))
        return splitmix64(
            hashes[concat_ranges(padded_starts, counts)]
        ), lengths_to_offsets(counts)

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the class 1 bytes in each text. ``class_table`` must map the newline byte to 0."""
        return row_sums(
            np.frombuffer(self.data.translate(class_table), np.uint8), self.text_offsets
        )

    def characters_before(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to character offsets within the corresponding texts."""
        continuation_positions = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_starts = self.text_offsets[text_indices]
        return (
            positions
            - text_starts
            - np.searchsorted(continuation_positions, positions)
            + np.searchsorted(continuation_positions, text_starts)
        )
