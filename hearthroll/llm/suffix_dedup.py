"""Exact substring deduplication across documents, using longest previous factor (LPF) arrays.

A global suffix array would be many times the size of the corpus. Instead, each suffix gets an *anchor* (a minimizer):
the minimum hash of the k-grams in its first ``min_length`` bytes. Suffixes that share that prefix have the same anchor,
so the array can be partitioned by anchor. Consecutive suffixes usually share one and are shuffled as a *segment*.

1. Shuffle only the anchors to find candidate spans, whose anchors also occur in another document.
2. Split those spans into segments and range-partition and sort them by anchor. This spreads hot anchors across tasks.
3. Suffix-sort each chunk. The previous and next suffixes with a smaller id determine each suffix's LPF, and an LPF of
   ``min_length`` marks a duplicate of an earlier document's text.
4. Anchors at chunk boundaries may continue in other chunks, so compare their unmatched suffixes in a second pass.

Hashes are used only for routing; bytes are always compared before removal. Null text is treated as empty. Repeats
within a document or between rows with the same id are kept. Rows with a null id are neither modified nor matched
against. Duplicate rows get the same result, and empty input produces empty output.
Each text is processed in full by a single task, using memory proportional to its length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, union_all
from hearthroll.llm.arrays import (
    Batches,
    binary_array,
    byte_view,
    chunks,
    columns_to_numpy,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
    splitmix64,
    sliding_min,
    drop_duplicate_rows,
    rebatch_by_key,
)
from hearthroll.llm.frames import (
    DOC_KEY_COLUMNS,
    bucket_count,
    distilled,
    sort_for_determinism,
    texts_of,
)
from hearthroll.llm.packing import (
    PACKED_SCHEMA,
    partition_by_bucket,
    pack_by_hash,
    find_shared_records,
)
from hearthroll.llm.spans import remove_spans, merge_spans
from hearthroll.scale.scratch import materialize

SUFFIXES_PER_SEGMENT = 255
HASH_BATCH_SIZE = 1 << 15
TEXT_BYTES_PER_BUCKET = 4 << 20
CHUNK_BYTES = 1 << 19

# Shuffle record for a segment in step 1: truncated anchor, ``doc_key``, start offset and suffix count.
_OCCURRENCE_DTYPE = np.dtype(
    [("tag", "<u4"), ("owner", "<i8"), ("start", "<i4"), ("weight", "u1")]
)
# A byte range in a document. Null ``bytes`` marks it for removal; otherwise its suffixes still need to be checked.
_BYTE_RANGE_SCHEMA = (
    "doc_id long, doc_key long, start int, end int, anchor long, bytes binary"
)


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Matches are evaluated against the original input, before any removal. The output is that of `remove_spans`; pass
    it to `to_cleaned_documents` to get the cleaned corpus.
    """
    return remove_spans(docs, repeated_spans(docs, min_length))


@distilled
def repeated_spans(
    docs: DataFrame, min_length: int = 50, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the merged byte ``spans`` to remove per affected document. ``piece_bytes`` does not change the result."""
    if min_length < 1:
        raise ValueError("A repeated string needs at least one byte")
    texts = texts_of(docs).filter("doc_id IS NOT NULL")
    candidate_spans = materialize(_find_candidate_spans(texts, min_length), "stretches")
    candidates = texts.join(candidate_spans, "doc_key").selectExpr(
        *DOC_KEY_COLUMNS, "binary(text) AS bytes", "spans"
    )
    slice_expr = "span -> struct(span.start, substring(bytes, span.start + 1, span.end - span.start) AS text)"
    valid_spans_expr = "filter(spans, span -> span.start < length(bytes))"
    candidates = candidates.selectExpr(
        *DOC_KEY_COLUMNS, f"inline(transform({valid_spans_expr}, {slice_expr}))"
    )
    segments = materialize(
        candidates.mapInArrow(
            partial(_split_into_segments, depth=min_length), _BYTE_RANGE_SCHEMA
        ),
        "segments",
    )

    sorted_segments = segments.filter("bytes IS NOT NULL").repartitionByRange(
        "anchor", "doc_key", "start"
    )
    sorted_segments = sorted_segments.sortWithinPartitions("anchor")
    find_repeats_fn = partial(
        _find_repeats_in_chunks, depth=min_length, piece_bytes=piece_bytes
    )
    first_pass = materialize(
        sorted_segments.mapInArrow(find_repeats_fn, _BYTE_RANGE_SCHEMA), "judged"
    )
    unmatched = with_columns(
        first_pass.filter("bytes IS NOT NULL"), anchor="xxhash64(bytes)"
    )
    unmatched = unmatched.repartition("anchor").sortWithinPartitions("anchor")
    second_pass = unmatched.mapInArrow(
        partial(_find_repeats_across_chunks, depth=min_length), _BYTE_RANGE_SCHEMA
    )
    return merge_spans(
        union_all(segments, first_pass, second_pass).filter("bytes IS NULL")
    )


def longest_previous_factors(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each row of bytes shares with a row at a smaller position.

    In suffix array order, the common prefix length never increases with distance. The best match is therefore the
    nearest row on either side with a smaller position (Crochemore and Ilie, "Computing Longest Previous Factor in
    linear time and applications", 2008).
    """
    num_suffixes, depth = suffixes.shape
    suffix_array = np.argsort(np.ascontiguousarray(suffixes).view(f"S{depth}").ravel())
    factors = np.zeros(num_suffixes, np.int64)
    for order in (suffix_array, suffix_array[::-1]):
        nearest = _previous_smaller_indices(positions[order])
        later = order[nearest >= 0]
        earlier = order[nearest[nearest >= 0]]
        mismatches = suffixes[later] != suffixes[earlier]
        prefix_lengths = mismatches.argmax(axis=1)
        prefix_lengths[~mismatches[np.arange(len(prefix_lengths)), prefix_lengths]] = (
            depth
        )
        factors[later] = np.maximum(factors[later], prefix_lengths)
    return factors


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or a negative number if none exists."""
    minima = [np.unique(values, return_inverse=True)[1].astype(np.int32)]
    while (step := 1 << (len(minima) - 1)) < len(values):
        minima.append(
            np.append(
                minima[-1][:step], np.minimum(minima[-1][step:], minima[-1][:-step])
            )
        )
    nearest = np.arange(len(values)) - 1
    for level in reversed(range(len(minima))):
        nearest -= (minima[level].take(nearest, mode="clip") >= minima[0]) * (
            1 << level
        )
    return nearest


def _compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the anchor of every suffix of ``data`` that is at least ``depth`` bytes long."""
    word_size = next(size for size in (8, 4, 2, 1) if size <= max(depth // 2, 1))
    num_words = max(depth // 2 // word_size, 1)
    word_values = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    hashes = np.ones(len(data) - word_size * num_words + 1, np.uint64)
    for offset in range(0, word_size * num_words, word_size):
        hashes += word_values[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return sliding_min(hashes, depth - word_size * num_words + 1)


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, offset in ``data``, suffix count and anchor of each segment."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - depth + 1, 0)] = True
    for begin in range(0, len(data) - depth + 1, HASH_BATCH_SIZE):
        block = _compute_anchors(
            data[begin : begin + HASH_BATCH_SIZE + depth - 1], depth
        )
        run_starts = np.flatnonzero(
            np.append(True, block[1:] != block[:-1])
            | is_boundary[begin : begin + len(block)]
        )
        starts.append(begin + run_starts)
        anchors.append(block[run_starts])
    starts = np.concatenate(starts)
    anchors = splitmix64(np.concatenate(anchors))
    text_idx = parent_indices(np.diff(np.searchsorted(starts, offsets)))
    ends = np.where(
        starts + depth <= offsets[text_idx + 1],
        np.append(starts[1:], len(data) - depth + 1),
        starts,
    )

    segments_per_run = -((starts - ends) // SUFFIXES_PER_SEGMENT)
    run_idx = parent_indices(segments_per_run)
    starts = starts[run_idx] + concat_ranges(0, segments_per_run) * SUFFIXES_PER_SEGMENT
    return (
        text_idx[run_idx],
        starts,
        np.minimum(ends[run_idx] - starts, SUFFIXES_PER_SEGMENT),
        anchors[run_idx],
    )


def _find_candidate_spans(texts: DataFrame, depth: int) -> DataFrame:
    """Return, per ``doc_key``, the spans covering all suffixes whose anchor also occurs in another document."""
    buckets = bucket_count(texts, TEXT_BYTES_PER_BUCKET)
    bucketed = sort_for_determinism(texts).mapInArrow(
        partial(_bucket_occurrences, depth=depth, buckets=buckets), PACKED_SCHEMA
    )
    shared_spans = partition_by_bucket(bucketed).mapInArrow(
        partial(_find_shared_occurrences, depth=depth),
        "doc_key long, start int, end int",
    )
    return merge_spans(shared_spans, ["doc_key"])


def _bucket_occurrences(
    batches: Batches, depth: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=TEXT_BYTES_PER_BUCKET):
        chunk = drop_duplicate_rows(chunk, *DOC_KEY_COLUMNS)
        data, offsets = byte_view(chunk["text"])
        text_idx, starts, suffix_counts, anchors = _find_segments(data, offsets, depth)
        keys = chunk["doc_key"].to_numpy()
        occurrences = np.rec.fromarrays(
            [anchors, keys[text_idx], starts - offsets[text_idx], suffix_counts],
            dtype=_OCCURRENCE_DTYPE,
        )
        yield from pack_by_hash(occurrences, anchors, buckets)


def _find_shared_occurrences(batches: Batches, depth: int) -> Iterator[pa.RecordBatch]:
    for records in find_shared_records(batches, _OCCURRENCE_DTYPE):
        keys = records["owner"].copy()
        starts = records["start"].copy()
        yield pa.record_batch(
            {
                "doc_key": keys,
                "start": starts,
                "end": starts + records["weight"] + (depth - 1),
            }
        )


def _build_byte_ranges(
    rows: pa.RecordBatch,
    offset: np.ndarray,
    length: np.ndarray | int,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build one byte range per row, beginning ``offset`` bytes after the row's ``start``."""
    start = rows["start"].to_numpy() + offset
    content = pa.nulls(len(rows), pa.binary()) if content is None else content
    anchor = (
        rows["anchor"] if content.null_count == 0 else pa.nulls(len(rows), pa.int64())
    )
    bounds = {"start": start.astype(np.int32), "end": (start + length).astype(np.int32)}
    return pa.record_batch(
        {
            **{name: rows[name] for name in DOC_KEY_COLUMNS},
            **bounds,
            "anchor": anchor,
            "bytes": content,
        }
    )


def _split_into_segments(batches: Batches, depth: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=1 << 19):
        chunk = drop_duplicate_rows(chunk, *DOC_KEY_COLUMNS, "start")
        data, offsets = byte_view(chunk["text"])
        segment_columns = _find_segments(data, offsets, depth)
        for begin in range(0, len(segment_columns[0]), 1 << 16):
            text_idx, starts, suffix_counts, anchors = (
                column[begin : begin + (1 << 16)] for column in segment_columns
            )
            lengths = suffix_counts + depth - 1
            rows = (
                chunk.drop_columns("text")
                .take(text_idx)
                .append_column("anchor", pa.array(anchors.view(np.int64)))
            )
            content = binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            yield from _split_duplicate_segments(
                _build_byte_ranges(rows, starts - offsets[text_idx], lengths, content)
            )


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return removal ranges for segments that duplicate one in an earlier document, and the remaining segments.

    Every suffix of a duplicate segment has a full-length LPF, so the segment can skip the shuffle and sort.
    """
    doc_ids, starts, ends = columns_to_numpy(segments, "doc_id", "start", "end")
    content_codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_codes]
    return _build_byte_ranges(
        segments.filter(is_duplicate), 0, (ends - starts)[is_duplicate]
    ), segments.filter(~is_duplicate)


def _find_repeated_suffixes(
    segments: pa.RecordBatch, depth: int, boundary_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield removal ranges for suffixes with a full-length LPF, then the unmatched suffixes of ``boundary_anchors``."""
    data, offsets = byte_view(segments["bytes"])
    doc_ids, anchors = columns_to_numpy(segments, "doc_id", "anchor")
    is_boundary = np.isin(anchors, boundary_anchors)
    group_sizes = np.diff(run_bounds(anchors))
    suffix_counts = np.where(
        is_boundary | np.repeat(group_sizes > 1, group_sizes),
        np.diff(offsets) - depth + 1,
        0,
    )
    segment_idx = parent_indices(suffix_counts)
    suffix_offsets = concat_ranges(0, suffix_counts)
    suffixes = sliding_window_view(data, depth)[offsets[segment_idx] + suffix_offsets]
    is_duplicate = longest_previous_factors(suffixes, doc_ids[segment_idx]) >= depth

    metadata = segments.drop_columns("bytes")
    bounds = run_bounds(segment_idx, is_duplicate)
    run_starts, lengths = (
        values[is_duplicate[bounds[:-1]]]
        for values in (bounds[:-1], np.diff(bounds) + depth - 1)
    )
    yield _build_byte_ranges(
        metadata.take(segment_idx[run_starts]), suffix_offsets[run_starts], lengths
    )
    unmatched = np.flatnonzero(is_boundary[segment_idx] & ~is_duplicate)
    content = binary_array(
        suffixes[unmatched].ravel(), np.arange(len(unmatched) + 1) * depth
    )
    yield _build_byte_ranges(
        metadata.take(segment_idx[unmatched]), suffix_offsets[unmatched], depth, content
    )


def _find_repeats_in_chunks(
    batches: Batches, depth: int, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "bytes", piece_bytes):
        duplicates, segments = _split_duplicate_segments(
            drop_duplicate_rows(chunk, *DOC_KEY_COLUMNS, "start", "end")
        )
        yield duplicates
        yield from _find_repeated_suffixes(
            segments, depth, chunk["anchor"].to_numpy()[[0, -1]]
        )


def _find_repeats_across_chunks(
    batches: Batches, depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        yield from _find_repeated_suffixes(batch, depth, np.empty(0, np.int64))
