"""Compressing vectors to one byte per part, by product quantisation (Jégou, Douze and Schmid 2011).

Components are made integers first, so that sums, distances and ties do not depend on how rows are dealt to tasks.
Each part has its own codebook, fitted to all vectors by k-means. A task finds nearest entries through a tree over
the codebook (``gnat.py``) and sends on only its sums per entry, so nothing that is shuffled or reaches the driver
grows with the table.
"""

from dataclasses import dataclass
from functools import cached_property
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, mode, size

from reelshelf.llm.arrays import (
    Batches,
    split_batches,
    flatten_to_bytes,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from reelshelf.llm.frames import with_computed_columns
from reelshelf.llm.gnat import Gnat
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.workspace import scratch

# NaN sorts above infinity.
_IS_FINITE_EXPR = "forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE)"


def _scatter_with_nulls(values: pa.Array, given: np.ndarray) -> pa.Array:
    """The ``values`` in the rows that are ``given``, and null in the others."""
    return values.take(pa.array(np.cumsum(given) - 1, mask=~given))


def _to_fixed_point(
    vectors: pa.Array, n_components: int, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have so many components, all finite, and the matrix of those as ``floor(scale * x)``."""
    usable = pc.list_value_length(vectors).fill_null(-1).to_numpy() == n_components
    components = (
        vectors.filter(usable)
        .flatten()
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
    )
    matrix = components.reshape(usable.sum(), n_components)
    finite = np.isfinite(matrix).all(axis=1)
    usable[usable] = finite
    limit = (isqrt(((1 << 63) - 1) // n_components) // 2 - 1) / scale
    if (np.abs(matrix[finite]) > limit).any():
        raise ValueError(
            f"Distances would overflow with components beyond {limit:.0f}. Choose a smaller scale."
        )
    return usable, np.floor(matrix[finite] * scale).astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """``entries`` holds integers by part, entry and position within the part. They are ``scale`` times too large."""

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_parts: int = 8,
        n_entries: int = 16,
        n_rounds: int = 6,
        scale: int = 4096,
    ) -> "Codebooks":
        """Fit to all usable ``vectors`` (``vec_id, embedding``), starting from those of the least ids.

        A vector is usable if no component is null, NaN or infinite and it has the usual length: the most common one
        that ``n_parts`` divides. Each round moves every entry to the floor of the mean of its parts; one that has none
        stays. Repeated rows each count, a null id ranks last, and equal ids go by their vectors. With fewer vectors
        than ``n_entries`` there are fewer entries, and with none there are none. Other columns are ignored.
        """
        if n_parts < 1 or not 1 <= n_entries <= 256:
            raise ValueError(
                "There must be a part, and an entry's index must fit one byte."
            )
        finite = vectors.select("vec_id", "embedding").filter(_IS_FINITE_EXPR)
        with scratch(vectors.sparkSession) as keep:
            finite = keep(
                finite.filter(
                    f"size(embedding) > 0 AND size(embedding) % {n_parts} = 0"
                )
            )
            usual = finite.agg(mode(size("embedding"), deterministic=True)).first()[0]
            if usual is None:
                return cls(np.zeros((n_parts, 0, 1), np.int64), scale)
            firsts = finite.filter(f"size(embedding) = {usual}").orderBy(
                asc_nulls_last("vec_id"), "embedding"
            )
            _, seeds = _to_fixed_point(
                pa.array(row.embedding for row in firsts.take(n_entries)), usual, scale
            )
            codebooks = cls(
                seeds.reshape(len(seeds), n_parts, -1).swapaxes(0, 1).copy(), scale
            )
            for _ in range(n_rounds):
                codebooks = codebooks._moved_to_means(finite.select("embedding"))
        return codebooks

    def save(self, folder: TableFolder) -> None:
        """Keep the codebooks beside their codes, which cannot be decoded without them."""
        facts = {
            "shape": self.entries.shape,
            "scale": self.scale,
            "components": self.entries.ravel().tolist(),
        }
        folder.write_note("codebooks", facts)

    @classmethod
    def load(cls, folder: TableFolder) -> "Codebooks":
        """The codebooks that were saved in ``folder``."""
        if (facts := folder.read_note("codebooks")) is None:
            raise FileNotFoundError(f"No codebooks were saved in {folder.path}.")
        return cls(
            np.array(facts["components"], np.int64).reshape(facts["shape"]),
            facts["scale"],
        )

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(codebook) for codebook in self.entries]

    def _assign(self, vectors: pa.Array) -> tuple[np.ndarray, ...]:
        """Which vectors are usable, and by such a vector and part: its integers, nearest entry and squared distance."""
        n_parts, _, width = self.entries.shape
        usable, matrix = _to_fixed_point(vectors, n_parts * width, self.scale)
        parts = matrix.reshape(len(matrix), n_parts, width)
        found = [
            tree.nearest(parts[:, part].copy()) for part, tree in enumerate(self._trees)
        ]
        entries, squares = zip(
            *((nearest.entries, nearest.squares) for nearest in found)
        )
        return usable, parts, np.stack(entries, axis=1), np.stack(squares, axis=1)

    def _add_up(self, batches: Batches) -> Batches:
        """For each ``cell`` of ``entries``, the ``total`` and the number of a task's components that belong to it."""
        totals = np.zeros_like(self.entries)
        counts = np.zeros_like(self.entries)
        for block in split_batches(batches):
            _, parts, entries, _ = self._assign(block["embedding"])
            cells = (
                np.arange(totals.size)
                .reshape(totals.shape)[np.arange(len(totals)), entries]
                .ravel()
            )
            np.add.at(totals.ravel(), cells, parts.ravel())
            np.add.at(counts.ravel(), cells, 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": used, "total": totals.ravel()[used], "n": counts.ravel()[used]}
        )

    def _moved_to_means(self, vectors: DataFrame) -> "Codebooks":
        per_task = vectors.mapInArrow(self._add_up, "cell long, total long, n long")
        sums = per_task.groupBy("cell").agg(
            F.sum(col("total").cast("decimal(28, 0)")), F.sum("n")
        )
        entries = self.entries.copy()
        for cell, total, n in sums.collect():
            entries.flat[cell] = int(total) // n
        return Codebooks(entries, self.scale)

    def _encode(self, vectors: pa.Array) -> dict:
        if not self.entries.size:
            return {
                "code": pa.nulls(len(vectors), pa.binary()),
                "error": pa.nulls(len(vectors), pa.int64()),
            }
        usable, _, entries, squares = self._assign(vectors)
        codes = to_binary_array(
            entries.astype(np.uint8).ravel(),
            np.arange(len(entries) + 1) * len(self.entries),
        )
        return {
            "code": _scatter_with_nulls(codes, usable),
            "error": _scatter_with_nulls(pa.array(squares.sum(axis=1)), usable),
        }

    def _decode(self, codes: pa.Array) -> dict:
        n_parts, n_entries, width = self.entries.shape
        known = pc.binary_length(codes).fill_null(0).to_numpy() == n_parts
        entries = flatten_to_bytes(codes.filter(known))[0].reshape(-1, n_parts)
        known[known] = in_range = (entries < n_entries).all(axis=1)
        components = self.entries[np.arange(n_parts), entries[in_range]] / self.scale
        vectors = to_list_array(
            components.ravel(),
            lengths_to_offsets(np.full(len(components), n_parts * width)),
        )
        return {"decoded": _scatter_with_nulls(vectors, known)}

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each ``embedding``'s ``code``, the index of each part's nearest entry as a byte, and its ``error``.

        The error is the sum of the squared distances, and ties go to the lower index. Both are null for a vector that
        is not usable. Columns of these names are replaced, and all others pass through.
        """
        return with_computed_columns(
            vectors, ["embedding"], self._encode, "code binary, error long"
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add the vector that each ``code`` is ``decoded`` to; null if the code is null or not of these codebooks."""
        return with_computed_columns(
            rows, ["code"], self._decode, "decoded array<double>"
        )
