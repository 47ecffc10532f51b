"""NumPy and Arrow helpers for processing bounded-size batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2 << 20


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, *columns: str
) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row where any key differs from the previous row."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last item, is at most ``limit``."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    )


def chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about ``limit`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by an integer key so that no key spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def drop_duplicate_rows(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Deduplicate rows on the given integer columns, keeping the first occurrence."""
    keys = [batch[column].fill_null(0).to_numpy() for column in columns]
    order = np.lexsort(keys)
    first_indices = order[is_run_start(*(key[order] for key in keys))]
    return (
        batch
        if len(first_indices) == len(batch)
        else batch.take(np.sort(first_indices))
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array whose element i is the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(data.view(np.uint8))],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncating or zero-padding each to ``dimension``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == dimension).all():
        return values.reshape(len(lengths), dimension)
    matrix = np.zeros((len(lengths), dimension))
    columns = concat_ranges(0, lengths)
    matrix[
        parent_indices(lengths)[columns < dimension], columns[columns < dimension]
    ] = values[columns < dimension]
    return matrix


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-dependent hash of each sliding window of ``width`` 64-bit hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + n_windows]
    return splitmix64(combined)


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a signed, order-dependent hash of each ``hashes[start:end]`` range, independent of its position."""
    base = 0x9E3779B97F4A7C15
    powers, inverses = (
        np.full(len(hashes), factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def build_spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the edges ``(nodes[left], nodes[right])`` to a forest with the same connected components.

    Uses union-find and returns at most one edge ``(a, b)`` per node.
    """
    root = np.arange(len(nodes))
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[root[non_roots]]})
