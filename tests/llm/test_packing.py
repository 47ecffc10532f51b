from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthroll.llm.arrays import splitmix64
from hearthroll.llm.packing import pack_by_hash, reduce_bucket, find_shared_records

ENTRY_DTYPE = np.dtype([("tag", "<u8"), ("owner", "<i8"), ("weight", "<i4")])
ENTRIES = st.tuples(
    st.sampled_from(splitmix64(np.arange(9, dtype=np.uint64)).tolist()),
    st.integers(-1, 1),
    st.just(7),
)


def simulate_shuffle(chunks: list[list[tuple]], buckets: int) -> list[pa.RecordBatch]:
    arrays = [np.array(chunk, ENTRY_DTYPE) for chunk in chunks]
    packed_batches = [
        batch
        for records in arrays
        for batch in pack_by_hash(records, records["tag"], buckets)
    ]
    return pa.Table.from_batches(packed_batches).sort_by("bucket").to_batches(1)


@settings(deadline=None)
@given(
    st.lists(st.lists(ENTRIES, max_size=6), min_size=1, max_size=8),
    st.integers(1, 4),
    st.sampled_from([1, 9999]),
)
def test_finds_records_whose_tag_has_multiple_owners(chunks, buckets, limit):
    entries = sum(chunks, [])
    expected = [
        entry
        for entry in entries
        if any(tag == entry[0] and owner != entry[1] for tag, owner, _ in entries)
    ]
    actual = find_shared_records(simulate_shuffle(chunks, buckets), ENTRY_DTYPE, limit)
    assert Counter(
        entry for records in actual for entry in records.tolist()
    ) == Counter(expected)


def test_hot_key_is_reduced_in_bounded_batches():
    batch_sizes = []

    def reduce_batch(records):
        batch_sizes.append(records.nbytes)
        return records[1:], records[:1]

    buffers = (
        np.array([(5, owner, 1)], ENTRY_DTYPE).view(np.uint8) for owner in range(5000)
    )
    assert sorted(
        np.concatenate(
            list(reduce_bucket(buffers, ENTRY_DTYPE, reduce_batch, limit=1000))
        )["owner"]
    ) == list(range(5000))
    assert max(batch_sizes) <= 1000 + ENTRY_DTYPE.itemsize
