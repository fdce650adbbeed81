"""Shuffle and group large numbers of small records by a hashed key.

Each text yields many records, and as individual Spark rows they would cost more than the text itself. Instead,
each task packs the records for a shard into one binary value, Spark shuffles those values, and the receiving
task sorts its shard with NumPy. The shard count scales with the record count. Each buffer of records sends a
key to its shard only once, however often the key occurs, so hot keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelshelf.llm.arrays import Batches, split_batches, splitmix64, is_run_start, scale
from reelshelf.llm.frames import get_shuffle_partitions

SHARD_BYTES = 32 << 20
_PACK_BYTES = 16 << 20
_COUNT_DTYPE = np.dtype([("key", "i8"), ("count", "u4")])

RecordProducer = Callable[[pa.RecordBatch], np.ndarray]


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with one record per element of the ``key`` field."""
    result = np.empty(len(fields["key"]), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def compute_num_shards(rows: DataFrame, n_records: float, dtype: np.dtype) -> int:
    """Return a shard count large enough to keep each shard within ``SHARD_BYTES``."""
    return max(
        get_shuffle_partitions(rows),
        math.ceil(n_records * dtype.itemsize / SHARD_BYTES),
    )


def _buffer_records(batches: Batches, producer: RecordProducer) -> Iterator[np.ndarray]:
    buffer, n_bytes = [], 0
    for batch in split_batches(batches):
        buffer.append(producer(batch))
        n_bytes += buffer[-1].nbytes
        if n_bytes >= _PACK_BYTES:
            combined = np.concatenate(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if n_bytes:
        yield np.concatenate(buffer)


def shuffle_records(
    rows: DataFrame,
    producer: RecordProducer,
    partitioner: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    reducer: Callable[[np.ndarray], dict],
    dtype: np.dtype,
    n_shards: int,
    schema,
) -> DataFrame:
    """Map buffered ``producer`` output to records and shard ids with ``partitioner``; run ``reducer`` per shard."""

    def partition_and_pack(batches: Batches) -> Batches:
        for buffer in _buffer_records(batches, producer):
            map_output, shard_ids = partitioner(buffer)
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            run_starts = np.flatnonzero(is_run_start(shard_ids[order]))
            # Transpose the bytes (all first bytes, then all second bytes, ...) so small and sorted numbers compress well.
            byte_matrix = (
                map_output.view(np.uint8)
                .reshape(len(map_output), -1)
                .take(order, axis=0)
            )
            payloads = [
                part.T.copy().tobytes()
                for part in np.split(byte_matrix, run_starts[1:])
            ]
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[run_starts]].astype(np.int32),
                    "pack": payloads,
                }
            )

    def unpack_and_reduce(batches: Batches) -> Batches:
        payloads = (
            np.frombuffer(payload.as_buffer(), np.uint8)
            for batch in batches
            for payload in batch["pack"]
        )
        parts = [payload.reshape(dtype.itemsize, -1).T.ravel() for payload in payloads]
        if parts:
            shard = np.concatenate(parts).view(dtype)
            parts.clear()
            yield pa.record_batch(reducer(shard))

    packed_df = rows.mapInArrow(partition_and_pack, "shard int, pack binary")
    return packed_df.repartitionById(n_shards, "shard").mapInArrow(
        unpack_and_reduce, schema
    )


def count_keys(
    rows: DataFrame,
    producer: RecordProducer,
    n_keys: float,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Count each 64-bit key emitted by ``producer`` and return the ``key, count`` rows that satisfy ``predicate``."""
    n_shards = compute_num_shards(rows, n_keys, _COUNT_DTYPE)

    def count_and_partition(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(keys, return_counts=True)
        return records(_COUNT_DTYPE, key=keys, count=counts), scale(keys, n_shards)

    def sum_counts(shard: np.ndarray) -> dict:
        shard = shard.take(np.argsort(shard["key"], kind="stable"))
        run_starts = np.flatnonzero(is_run_start(shard["key"]))
        keys = shard["key"][run_starts]
        counts = np.add.reduceat(shard["count"], run_starts, dtype=np.int64)
        mask = predicate(keys, counts)
        return {"key": keys[mask], "count": counts[mask]}

    return shuffle_records(
        rows,
        producer,
        count_and_partition,
        sum_counts,
        _COUNT_DTYPE,
        n_shards,
        "key long, count long",
    )


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort by the keys' high bits. Storing the index in the low bits allows a much faster sort."""
    index_mask = (1 << len(keys).bit_length()) - 1
    return np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask


def _mark_key_runs(
    record_array: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records in ``order``, with masks for starting a run of equal keys and for being in a run of 2+."""
    record_array = record_array.take(order)
    is_first = is_run_start(record_array["key"])
    return record_array, is_first, ~(is_first & np.roll(is_first, -1))


def _rekey_by_members(sorted_records: np.ndarray, member: str) -> np.ndarray:
    """Return a hash of each record's run of ``member`` values, or its original key if that key may span shards."""
    is_first = is_run_start(sorted_records["key"])
    run_starts = np.flatnonzero(is_first)
    run_ids = np.cumsum(is_first) - 1
    hashes = np.add.reduceat(splitmix64(sorted_records[member]), run_starts).view(
        np.int64
    )
    return np.where(
        np.logical_or.reduceat(sorted_records["shared"], run_starts)[run_ids],
        sorted_records["key"],
        hashes[run_ids],
    )


def find_duplicate_key_records(
    rows: DataFrame,
    producer: RecordProducer,
    dtype: np.dtype,
    n_records: float,
    member: str | None = None,
) -> DataFrame:
    """Return a DataFrame of the records emitted by ``producer`` whose 64-bit ``key`` occurs more than once.

    Keys whose records have the same values in the ``member`` field are usually merged under one new key.
    ``rows`` must be materialized or sorted so that a retried task sends each record to the same shard.
    """
    flagged_dtype = np.dtype([*dtype.descr, ("shared", "?")])
    n_shards = compute_num_shards(rows, n_records, flagged_dtype)

    def flag_and_partition(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A key repeated in the buffer is a known duplicate: send one record to its shard and the rest round-robin.
        buffer, is_first, is_duplicate = _mark_key_runs(
            buffer, _approximate_argsort(buffer["key"])
        )
        shard_ids = np.where(
            is_first, scale(buffer["key"], n_shards), np.arange(len(buffer)) % n_shards
        )
        return (
            records(
                flagged_dtype,
                **{name: buffer[name] for name in dtype.names},
                shared=is_duplicate
            ),
            shard_ids,
        )

    def select_duplicates(shard: np.ndarray) -> dict:
        # Prefilter on keys XOR-folded to 32 bits: they sort much faster and leave few false positives to check exactly.
        keys = shard["key"].copy()
        folded_keys = (keys ^ keys >> 32).astype(np.int32)
        sorted_keys = np.sort(folded_keys)
        is_candidate = pc.is_in(
            folded_keys, pa.array(sorted_keys[~is_run_start(sorted_keys)])
        ).to_numpy(zero_copy_only=False)
        shard = shard.compress(is_candidate | shard["shared"])
        shard, _, is_duplicate = _mark_key_runs(
            shard, np.argsort(shard["key"], kind="stable")
        )
        shard = shard.compress(is_duplicate | shard["shared"])
        if member:
            shard["key"] = _rekey_by_members(shard, member)
        return {name: shard[name].copy() for name in dtype.names}

    schema = from_arrow_schema(
        pa.schema([(name, pa.from_numpy_dtype(dtype[name])) for name in dtype.names])
    )
    return shuffle_records(
        rows,
        producer,
        flag_and_partition,
        select_duplicates,
        flagged_dtype,
        n_shards,
        schema,
    )
