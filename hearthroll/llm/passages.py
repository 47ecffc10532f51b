"""Passage-level matching for paragraph deduplication: finds duplicate passages embedded within a line.

Shuffling a hash of every word window would move several times the corpus size. Instead, winnowing (Schleimer et al.,
2003) selects a content-defined *core* covering two thirds of each window, which adjacent windows usually share. A
core's *context* is the span of all words that a window containing it can cover.

If both core and context repeat, the whole context is a duplicate. A core that occurs in different contexts is a partial
match (``is_frayed``): a passage ends, or was edited, nearby. Individual windows are compared only around partial
matches, so duplicate passages are removed up to their exact word boundaries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthroll.llm.arrays import (
    Batches,
    chunks,
    list_array,
    columns_to_numpy,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    range_hashes,
    concat_ranges,
    splitmix64,
    sliding_min,
    drop_duplicate_rows,
)
from hearthroll.llm.frames import DOC_KEY_COLUMNS, bucket_count
from hearthroll.llm.packing import (
    PACKED_SCHEMA,
    partition_by_bucket,
    reduce_bucket,
    pack,
    unpack,
)
from hearthroll.llm.words import Words

WINDOW_BYTES_PER_BUCKET = 1 << 20

_SPAN_FIELDS = [("doc_id", "<i8"), ("doc_key", "<i8"), ("start", "<i4"), ("end", "<i4")]
_FLAG_FIELDS = [("is_copy", "?"), ("is_frayed", "?")]
_MARKED_SCHEMA = """doc_id long, doc_key long, start int, end int, is_copy boolean, is_frayed boolean, bands array<long>,
    is_passage long"""


def winnow(
    words: Words, shingles: np.ndarray, shingle_words: int, width: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core and context word spans, each as [starts, ends]. A core starts at a minimum-hash shingle."""
    word_to_text = words.text_numbers()
    if not width or not shingle_words <= width <= len(word_to_text):
        return tuple(np.empty((2, 2, 0), np.int64))
    core_len = max(2 * width // 3, shingle_words)
    n_windows = len(word_to_text) - width + 1
    hash_and_index = shingles.view(np.int64) >> 32 << 32 | np.arange(len(shingles))
    minima = sliding_min(hash_and_index, width - core_len + 1)
    starts = (
        minima[:n_windows][word_to_text[:n_windows] == word_to_text[-n_windows:]]
        & 0xFFFFFFFF
    )
    starts = starts[is_run_start(starts)]
    text_idx = word_to_text[starts]
    contexts = np.clip(
        [starts + core_len - width, starts + width],
        words.bounds[text_idx],
        words.bounds[text_idx + 1],
    )
    return np.array([starts, starts + core_len]), contexts


def build_occurrences(
    documents: pa.RecordBatch,
    spans: np.ndarray,
    digest: np.ndarray,
    checksum: np.ndarray,
    n_bands: int = 0,
) -> np.ndarray:
    """Build one record per byte span, with its core hash (``digest``), full hash (``check``) and zeroed bands."""
    occurrences = np.zeros(len(documents), _occurrence_dtype(n_bands))
    for name, values in zip(
        occurrences.dtype.names,
        [*columns_to_numpy(documents, *DOC_KEY_COLUMNS), *spans, digest, checksum],
    ):
        occurrences[name] = values
    return occurrences


def pack_occurrences(occurrences: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Flag duplicates within one chunk and pack its occurrences into `PACKED_SCHEMA` rows.

    One occurrence per digest is the chunk's representative. The others have their digest salted to spread hot keys.
    """
    occurrences, n_bands = _mark_occurrences(occurrences), occurrences["bands"].shape[1]
    occurrences["digest"] += ~is_run_start(occurrences["digest"]) * (
        occurrences["doc_key"] + occurrences["start"]
    )
    return pack(occurrences, n_bands << 32 | occurrences["digest"] % buckets)


def mark_duplicates(packed_df: DataFrame) -> DataFrame:
    """Flag duplicates across chunks, returning the occurrences with ``is_copy``, ``is_frayed`` or ``bands`` set."""
    return partition_by_bucket(packed_df).mapInArrow(_mark_buckets, _MARKED_SCHEMA)


def find_repeated_windows(segments: DataFrame, width: int) -> DataFrame:
    """Return spans of repeated word windows, except first occurrences, in ``text`` segments at offset ``start``."""
    extract_windows = partial(
        _extract_windows,
        width=width,
        buckets=bucket_count(segments, WINDOW_BYTES_PER_BUCKET),
    )
    return mark_duplicates(segments.mapInArrow(extract_windows, PACKED_SCHEMA)).filter(
        "is_copy"
    )


def _occurrence_dtype(n_bands: int) -> np.dtype:
    return np.dtype(
        [
            *_SPAN_FIELDS,
            ("digest", "<i8"),
            ("check", "<i8"),
            *_FLAG_FIELDS,
            ("bands", "<i8", (n_bands,)),
        ]
    )


def _mark_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Return distinct occurrences, sorted by digest and flagged. Copies have ``is_frayed`` and ``bands`` cleared."""
    keys = ["digest", "check", *DOC_KEY_COLUMNS, "start"]
    occurrences = occurrences.take(
        np.lexsort([occurrences[key] for key in reversed(keys)])
    )
    is_new_digest = is_run_start(occurrences["digest"])
    is_first = is_run_start(occurrences["digest"], occurrences["check"])
    group_ids = np.cumsum(is_new_digest)
    has_variants = (
        np.bincount(group_ids, occurrences["is_frayed"] | (is_first & ~is_new_digest))
        > 0
    )
    occurrences["is_copy"] |= ~is_first
    occurrences["is_frayed"] = has_variants[group_ids] & ~occurrences["is_copy"]
    occurrences["bands"][occurrences["is_copy"]] = 0
    return occurrences.compress(is_run_start(*(occurrences[key] for key in keys)))


def _mark_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    def mark_and_split(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        occurrences = _mark_occurrences(occurrences)
        is_representative = is_run_start(occurrences["digest"])
        return occurrences.compress(~is_representative), occurrences.compress(
            is_representative
        )

    for bucket, payloads in unpack(batches):
        n_bands = bucket >> 32
        for marked in reduce_bucket(
            payloads, _occurrence_dtype(n_bands), mark_and_split
        ):
            marked = marked.compress(
                marked["is_copy"] | marked["is_frayed"] | (n_bands > 0)
            )
            bands = list_array(
                marked["bands"][~marked["is_copy"]].ravel(),
                lengths_to_offsets(~marked["is_copy"] * n_bands),
            )
            extra_cols = {
                "bands": bands,
                "is_passage": np.full(len(marked), int(n_bands == 0)),
            }
            yield pa.record_batch(
                {name: marked[name].copy() for name, _ in _SPAN_FIELDS + _FLAG_FIELDS}
                | extra_cols
            )


def _extract_windows(
    batches: Batches, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=WINDOW_BYTES_PER_BUCKET):
        chunk = drop_duplicate_rows(chunk, *DOC_KEY_COLUMNS, "start")
        words = Words.of(chunk["text"])
        hashes, counts = words.hashes(), np.maximum(words.counts - width + 1, 0)
        text_idx, starts = parent_indices(counts), concat_ranges(
            words.bounds[:-1], counts
        )
        offsets = chunk["start"].to_numpy() - words.text_starts[:-1]
        spans = (
            np.array([words.starts[starts], words.ends[starts + width - 1]])
            + offsets[text_idx]
        )
        digest, checksum = (
            range_hashes(values, starts, starts + width)
            for values in (hashes, splitmix64(hashes))
        )
        yield pack_occurrences(
            build_occurrences(
                chunk.select(DOC_KEY_COLUMNS).take(text_idx), spans, digest, checksum
            ),
            buckets,
        )
