"""Vectorized pre-tokenization for byte-level BPE: split texts into words without creating a Python object per word.

Word boundaries match ``bpe.SPLIT_PATTERN`` and are derived from the classes of adjacent characters.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from reelshelf.llm.arrays import flatten_to_bytes, concat_ranges, to_binary_array

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Letters and numbers assigned after Unicode 16, which the tokenizers library does not classify as such.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for bounds in (hex_range.split("-") for hex_range in _NEWER_UNICODE_RANGES.split()):
        char_classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _OTHER
    return char_classes


def _mark_word_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over ``code_points``, plus one trailing entry. Words never cross text boundaries."""
    char_classes = _build_char_class_table()[code_points]
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. A plain space becomes the word's prefix.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_whitespace], is_word_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != ord(" "),
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_word_start[positions + 1], is_word_start[positions + len(contraction)] = (
            False,
            True,
        )
    return is_word_start


def split_words(texts: pa.Array, is_whole: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 ``texts`` into words, leaving texts flagged by ``is_whole`` unsplit.

    Returns the words as bytes and each text's offset into them.
    """
    data, byte_offsets = flatten_to_bytes(texts)
    char_starts = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    text_offsets = np.searchsorted(char_starts, byte_offsets)
    is_text_start = np.zeros(len(char_starts), bool)
    is_text_start[text_offsets] = True
    is_word_start = _mark_word_starts(
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"), is_text_start
    )
    is_word_start[
        concat_ranges(
            text_offsets[:-1][is_whole] + 1, np.diff(text_offsets)[is_whole] - 1
        )
    ] = False
    word_starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, char_starts[word_starts]), np.searchsorted(
        word_starts, text_offsets
    )
