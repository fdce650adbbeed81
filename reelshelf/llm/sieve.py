"""A Bloom filter of ids, stored as a bounded-size table, for dropping non-matching rows before a shuffle.

Each id sets a few bits in a single 64-bit word, so probing the filter is a broadcast join on the word index.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from reelshelf.functions.formulas import aliased_columns

# About 50 MB as a broadcast table.
MAX_WORDS = 1 << 20
# The false positive rate is about 1% at the usual number of ids per word, and about 15% at the maximum.
_USUAL_IDS_PER_WORD, _MOST_IDS_PER_WORD = 4, 16
_BITS_PER_ID = 3


def fits_in_filter(n_ids: int) -> bool:
    """Return whether a Bloom filter holding ``n_ids`` ids still rejects most other ids."""
    return n_ids <= _MOST_IDS_PER_WORD * MAX_WORDS


class IdBloomFilter:
    """A Bloom filter over the roughly ``n_ids`` values of ``column`` in a persisted table.

    Ids are hashed as strings, regardless of their type.
    """

    def __init__(self, table: DataFrame, column: str, n_ids: int):
        self._n_words = min(n_ids // _USUAL_IDS_PER_WORD + 1, MAX_WORDS)
        word_index, bitmask = self._probe(column)
        self.words = table.groupBy(*aliased_columns(word_no=word_index)).agg(
            *aliased_columns(bits=f"bit_or({bitmask})")
        )

    def _probe(self, id_expr: str) -> tuple[str, str]:
        """Return SQL expressions for an id's word index and its bitmask within that word."""
        hash_expr = f"xxhash64(string({id_expr}))"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(_BITS_PER_ID)
        )
        return (
            f"shiftrightunsigned({hash_expr}, {6 * _BITS_PER_ID}) % {self._n_words}",
            " | ".join(bit_exprs),
        )

    def _join(self, rows: DataFrame, id_expr: str, how: str) -> DataFrame:
        word_index, bitmask = map(expr, self._probe(id_expr))
        index_col, bits_col = (
            f"{name}_{uuid.uuid4().hex}" for name in self.words.columns
        )
        might_contain = (word_index == col(index_col)) & (
            col(bits_col).bitwiseAND(bitmask) == bitmask
        )
        return rows.join(
            broadcast(self.words.toDF(index_col, bits_col)), might_contain, how
        )

    def passed(self, rows: DataFrame, id_expr: str) -> DataFrame:
        """Return all rows whose id is in the table, plus any false positives."""
        return self._join(rows, id_expr, "left_semi")

    def stopped(self, rows: DataFrame, id_expr: str) -> DataFrame:
        """Return the rows the filter rejects: the complement of ``passed``."""
        return self._join(rows, id_expr, "left_anti")
