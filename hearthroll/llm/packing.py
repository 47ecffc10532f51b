"""Pack many small records into one binary row per chunk and bucket, so Spark sorts only a few rows in a shuffle.

A hot key sends only one record per chunk to its bucket. The receiving task reduces records incrementally as its buffer
fills, so memory use scales with the number of distinct keys in a bucket rather than with corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthroll.llm.arrays import (
    Batches,
    binary_array,
    byte_view,
    is_run_start,
    run_bounds,
)

PACKED_SCHEMA = "bucket long, records binary"
BUFFER_BYTES = 16 << 20

# Splits records into (finalized, pending), where pending records may still be affected by later input.
Reducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_SCHEMA` row per non-empty bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]],
            "records": binary_array(records.take(order), bounds),
        }
    )


def partition_by_bucket(packed: DataFrame) -> DataFrame:
    """Repartition and sort by bucket so that each bucket's rows are contiguous, as `unpack` requires."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")


def unpack(batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each bucket id with an iterator over the byte blocks of its records."""

    def iter_blocks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            (data, offsets), bucket_ids = (
                byte_view(batch["records"]),
                batch["bucket"].to_numpy(),
            )
            for start, end in pairwise(run_bounds(bucket_ids)):
                yield int(bucket_ids[start]), data[offsets[start] : offsets[end]]

    return (
        (bucket_id, map(itemgetter(1), group))
        for bucket_id, group in groupby(iter_blocks(), itemgetter(0))
    )


def reduce_bucket(
    blocks: Iterable[np.ndarray],
    dtype: np.dtype,
    reducer: Reducer,
    with_rest: bool = True,
    limit: int = BUFFER_BYTES,
) -> Iterator[np.ndarray]:
    """Reduce one bucket incrementally, yielding finalized records and then, if ``with_rest``, any still pending."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        if buffered_bytes > limit:
            finalized, pending = reducer(np.concatenate(buffer).view(dtype))
            yield finalized
            buffer = [pending.view(np.uint8)]
            buffered_bytes = pending.nbytes
            limit = max(limit, 2 * pending.nbytes)
        buffer.append(block)
        buffered_bytes += len(block)
    finalized, pending = reducer(np.concatenate(buffer).view(dtype))
    yield np.concatenate([finalized, pending]) if with_rest else finalized


def pack_by_hash(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack a chunk's records for `find_shared_records`, bucketed by their unsigned 64-bit hashes.

    Each record has a ``tag`` (its hash, or the hash's low bits), an ``owner`` and a positive ``weight``. Records
    already known to be shared within the chunk get a negative bucket id and bypass the reducer.
    """
    order = np.argsort(hashes)
    records = records.take(order)
    hashes = hashes[order]
    shared, is_pending = _take_shared(records, hashes)
    yield pack(shared, np.repeat(shared["owner"][:1] | (-1 << 63), len(shared)))
    yield pack(
        records.compress(is_pending),
        ((hashes[is_pending] >> 32) * np.uint64(buckets) >> 32).astype(np.int64),
    )


def find_shared_records(
    batches: Batches, dtype: np.dtype, limit: int = BUFFER_BYTES
) -> Iterator[np.ndarray]:
    """Yield the records from `pack_by_hash` whose bucket and tag also occur with a different owner."""

    def split_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        records = records.take(np.argsort(records["tag"].copy()))
        shared, is_pending = _take_shared(records, records["tag"])
        return shared, records.compress(is_pending)

    for bucket_id, blocks in unpack(batches):
        if bucket_id < 0:
            yield from (block.view(dtype) for block in blocks)
        else:
            yield from reduce_bucket(
                blocks, dtype, split_shared, with_rest=False, limit=limit
            )


def _take_shared(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the newly detected shared records and a mask of pending records. The input must be sorted by key.

    The weights of shared records are zeroed in place. The first record of each shared key stays pending as a marker,
    so that later records with that key are also detected as shared.
    """
    is_key_start = is_run_start(keys)
    is_emitted = records["weight"] == 0
    key_starts = np.flatnonzero(is_key_start)
    implies_shared = is_emitted | (is_run_start(records["owner"]) & ~is_key_start)
    is_shared = np.repeat(
        np.logical_or.reduceat(implies_shared, key_starts),
        np.diff(key_starts, append=len(keys)),
    )
    shared = records.compress(is_shared & ~is_emitted)
    records["weight"][is_shared] = 0
    return shared, is_key_start | ~is_shared
