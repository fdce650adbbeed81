"""Column expressions for trimming text, parsing comma-separated lists and tokenising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    encode,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
    zip_with,
)

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
LIST_SEPARATOR = ", "

_LIST_ITEM_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_list_items(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty items, preserving order and duplicates."""
    return regexp_extract_all(text, lit(_LIST_ITEM_PATTERN), 0)


def first_item(text: Column | str) -> Column:
    """Return the first item of a comma-separated list, or null if the list is empty."""
    return null_if_empty(regexp_extract(text, _LIST_ITEM_PATTERN, 0))


def join_items(items: Column | str) -> Column:
    """Join an array of strings into a comma-separated list."""
    return array_join(items, LIST_SEPARATOR)


def words(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, excluding ``stop_words``."""
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def append_bigrams(tokens: Column | str) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return concat(tokens, array_compact(bigrams))


def compact_shuffle_key(text: Column | str) -> Column:
    """Return the UTF-8 bytes of text under 64 bytes, or else its SHA-256 digest, to avoid shuffling long strings."""
    return when(octet_length(text) < 64, encode(text, "utf-8")).otherwise(
        unhex(sha2(text, 256))
    )
