"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document. Each segment covers a few megabytes of text and has one posting list per term, so
posting lists stay short even for the most frequent words and segments can be searched independently.

Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased. Documents and benchmark items that are null
or contain no words never match. Every input row gets a result, including duplicates and rows with a null id. Duplicate
item ids count once. Items with a null id still produce matches but are omitted from ``item_ids``. An empty benchmark
flags no documents, and an empty corpus returns no rows. A document is never split across segments, so a segment's
memory use grows with document length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from hearthroll.functions.sql import with_columns, aggregate_by, union_all
from hearthroll.llm.arrays import (
    Batches,
    binary_array,
    byte_view,
    chunks,
    list_array,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    range_hashes,
    concat_ranges,
    run_bounds,
)
from hearthroll.llm.frames import (
    DOC_KEY_COLUMNS,
    distilled,
    texts_of,
    exclude_documents,
)
from hearthroll.llm.spans import total_span_length, merge_spans
from hearthroll.llm.words import SPLIT_AT_PUNCTUATION, Words
from hearthroll.scale.joins import estimated_bytes, lookup_join, null_safe_join
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize

SEGMENT_BYTES = 6 << 20
INDEX_BYTES_PER_SHARD = 32 << 20
BLOCK_BYTES = 2 << 20
CANDIDATE_BATCH_SIZE = 1 << 19

_DOC_KEY_FIELDS = [("doc_id", pa.int64()), ("doc_key", pa.int64())]
_DOCUMENTS_TYPE = pa.list_(pa.struct([*_DOC_KEY_FIELDS, ("n_words", pa.int64())]))
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "positions": pa.binary(),
        "documents": _DOCUMENTS_TYPE,
    }
)
MATCH_SCHEMA = pa.schema(
    [
        *_DOC_KEY_FIELDS,
        ("window_id", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("is_exact", pa.bool_()),
    ]
)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build and materialize a positional inverted index of the corpus. The result can be saved and reused.

    Each row holds the ``positions`` of a ``term`` in a ``segment`` as packed 32-bit word offsets. Each segment also has
    one row with a null term that lists its ``documents``. Building the index does not require a shuffle.
    """
    build_postings = partial(_build_postings, segment_bytes=segment_bytes)
    return materialize(
        texts_of(docs).mapInArrow(build_postings, from_arrow_schema(INDEX_SCHEMA)),
        "postings",
    )


def extract_benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return ``item_id`` (as a string) and ``window_id`` for each window of each item. Identical windows share an id."""

    def extract_window_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            item_idx, _, window_ids = _extract_windows(
                Words.of(chunk["text"], SPLIT_AT_PUNCTUATION), window
            )
            yield pa.record_batch(
                {"item_id": chunk["item_id"].take(item_idx), "window_id": window_ids}
            )

    return _select_benchmark_items(benchmark).mapInArrow(
        extract_window_ids, "item_id string, window_id long"
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per occurrence of ``window`` consecutive words from a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is a single window. Each
    output row has the document key, the ``window_id`` (mapped to items by `extract_benchmark_windows`), and the
    ``start`` and ``end`` word offsets. ``slop`` allows up to that many extra words between the words of a window. These
    proximity matches use the earliest possible end, and ``is_exact`` distinguishes them from exact matches.

    The materialized index is read and shuffled once, regardless of benchmark size. Each task holds one shard of
    segments in memory and streams the whole benchmark against it in blocks of about ``block_bytes``.
    """
    if window < 1 or slop < 0:
        raise ValueError("A window needs a word, and the slop cannot be negative")
    texts = _select_benchmark_items(benchmark).select("text")
    terms = materialize(
        texts.mapInArrow(_list_terms, "term binary").distinct(), "terms"
    )
    n_shards = max(
        estimated_bytes(index) // INDEX_BYTES_PER_SHARD, task_count(index.sparkSession)
    )
    postings = with_columns(
        null_safe_join(index, terms, ["term"], "left_semi"),
        shard=f"pmod(hash(segment), {n_shards})",
    )
    blocks = texts.mapInArrow(
        partial(_pack_blocks, block_bytes=block_bytes), "texts array<string>"
    )
    combined = union_all(
        postings, with_columns(blocks, shard=f"explode(sequence(0, {n_shards - 1}))")
    )
    combined = combined.repartitionById(n_shards, "shard").sortWithinPartitions(
        asc_nulls_last("segment")
    )
    matches = combined.mapInArrow(
        partial(_search_shard, width=window, slop=slop), from_arrow_schema(MATCH_SCHEMA)
    )
    return materialize(matches.distinct(), "matches")


@distilled
def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return each row's ``n_words``, matched word ``spans``, matched word count ``n_hit``, and sorted ``item_ids``."""
    index = build_index(docs)
    matches = find_matches(index, benchmark, window, slop)
    matched_items = _collect_matched_items(
        matches, extract_benchmark_windows(benchmark, window)
    )
    hits = null_safe_join(merge_spans(matches), matched_items, DOC_KEY_COLUMNS, "left")
    docs_with_hits = null_safe_join(
        index.selectExpr("inline(documents)"), hits, DOC_KEY_COLUMNS, "left"
    )
    fill_null_exprs = {
        column: f"coalesce({column}, array())" for column in ("spans", "item_ids")
    }
    return with_columns(
        docs_with_hits, n_hit=total_span_length("spans"), **fill_null_exprs
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, leaving the remaining rows unchanged."""
    return exclude_documents(
        docs, contamination(docs, benchmark, window, slop).where("n_hit > 0")
    )


def _build_postings(batches: Batches, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for segment_id, chunk in enumerate(
        chunks(batches, limit=segment_bytes), TaskContext.get().partitionId() << 32
    ):
        words = Words.of(chunk["text"], SPLIT_AT_PUNCTUATION)
        term_ids, terms = words.encode()
        positions = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype("<i4")
        postings = binary_array(
            positions, lengths_to_offsets(np.bincount(term_ids, minlength=len(terms)))
        )
        documents = (
            chunk.select(DOC_KEY_COLUMNS)
            .append_column("n_words", pa.array(words.counts))
            .to_struct_array()
        )
        doc_list = list_array(documents, np.array([0, len(chunk)])).cast(
            _DOCUMENTS_TYPE
        )
        yield pa.record_batch([[segment_id], [None], [None], doc_list], INDEX_SCHEMA)
        yield pa.record_batch(
            [
                np.full(len(terms), segment_id),
                terms,
                postings,
                pa.nulls(len(terms), _DOCUMENTS_TYPE),
            ],
            INDEX_SCHEMA,
        )


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect each document's ``item_ids``. Identical item lists, e.g. from a shared prompt, are joined only once."""
    matched_windows = windows.join(
        matches.select("window_id").distinct(), "window_id", "left_semi"
    )
    item_lists = aggregate_by(
        matched_windows, ["window_id"], item_ids="sort_array(collect_set(item_id))"
    )
    item_lists = materialize(
        with_columns(item_lists, list_id="xxhash64(item_ids)"), "item_lists"
    )
    doc_list_ids = lookup_join(
        matches, item_lists.drop("item_ids"), ["window_id"], ["doc_key"]
    ).select(*DOC_KEY_COLUMNS, "list_id")
    distinct_lists = item_lists.drop("window_id").dropDuplicates(["list_id"])
    doc_items = lookup_join(
        doc_list_ids.distinct(), distinct_lists, ["list_id"], ["doc_key"]
    )
    doc_items = doc_items.selectExpr(*DOC_KEY_COLUMNS, "explode(item_ids) AS item_id")
    return aggregate_by(
        doc_items, DOC_KEY_COLUMNS, item_ids="sort_array(collect_set(item_id))"
    )


def _list_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the query terms, plus the null term that selects each segment's document list."""
    for chunk in chunks(batches):
        _, terms = Words.of(chunk["text"], SPLIT_AT_PUNCTUATION).encode()
        yield pa.record_batch(
            {"term": pa.concat_arrays([terms, pa.nulls(1, pa.binary())])}
        )


def _pack_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=block_bytes):
        yield pa.record_batch(
            {"texts": list_array(chunk["text"], np.array([0, len(chunk)]))}
        )


def _extract_windows(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start word offset and id of every sliding window."""
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    item_idx = parent_indices(window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    return (
        item_idx,
        starts,
        range_hashes(
            words.hashes(),
            starts,
            np.minimum(starts + width, words.bounds[item_idx + 1]),
        ),
    )


@dataclass(frozen=True)
class _Windows:
    """A block's deduplicated windows. Rows of ``words`` index into ``terms``, right-padded with -1 for short items."""

    terms: pa.Array
    words: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "_Windows":
        words = Words.of(texts, SPLIT_AT_PUNCTUATION)
        (term_ids, terms), (item_idx, starts, window_ids) = (
            words.encode(),
            _extract_windows(words, width),
        )
        window_ids, unique_idx = np.unique(window_ids, return_index=True)
        positions = starts[unique_idx, None] + np.arange(width)
        item_ends = words.bounds[item_idx[unique_idx, None] + 1]
        return cls(
            terms,
            np.where(positions < item_ends, term_ids.take(positions, mode="clip"), -1),
            window_ids,
        )


def _search_shard(batches: Batches, width: int, slop: int) -> Iterator[pa.RecordBatch]:
    """Search one index shard. Expects the postings first, sorted by segment, followed by the benchmark blocks."""
    segments = defaultdict(list)
    for batch in batches:
        postings = batch[: batch["texts"].null_count]
        for start, end in pairwise(run_bounds(postings["segment"].to_numpy())):
            segments[postings["segment"][start].as_py()].append(postings[start:end])
        for texts in batch["texts"].drop_null():
            windows = _Windows.of(texts.values, width)
            for segment_batches in segments.values():
                yield from _search_segment(
                    pa.Table.from_batches(segment_batches), windows, slop
                )


def _search_segment(
    segment: pa.Table, windows: _Windows, slop: int
) -> Iterator[pa.RecordBatch]:
    documents = pa.RecordBatch.from_struct_array(
        pc.list_flatten(segment["documents"]).combine_chunks()
    )
    doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())
    term_ids = pc.index_in(segment["term"], windows.terms)
    data, offsets = byte_view(
        segment["positions"].filter(term_ids.is_valid()).combine_chunks()
    )
    term_ids = term_ids.drop_null().to_numpy().astype(np.int64)
    postings = np.sort(
        np.repeat(term_ids << 32, np.diff(offsets) // 4) | data.view("<i4")
    )

    for window_idx, start, end in _intersect_postings(
        postings, windows.words, len(windows.terms), slop
    ):
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        is_exact = end - start == (windows.words[window_idx] >= 0).sum(axis=1)
        span_bounds = [
            (position - doc_offsets[doc_idx]).astype(np.int32)
            for position in (start, end)
        ]
        key_columns = [
            *documents.select(DOC_KEY_COLUMNS).take(doc_idx).columns,
            windows.ids[window_idx],
        ]
        yield pa.record_batch(
            [*key_columns, *span_bounds, is_exact], MATCH_SCHEMA
        ).filter(end <= doc_offsets[doc_idx + 1])


def _intersect_postings(
    postings: np.ndarray, words: np.ndarray, n_terms: int, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window index, start and end of every match in sorted postings packed as ``term << 32 | position``.

    Candidate starts are the positions of a window's rarest term minus its offset in the window. The other terms are
    checked in ascending frequency order, keeping candidates where the term is at its offset or at most ``slop`` later.
    """
    postings = np.append(postings, np.iinfo(np.int64).max)
    list_starts = np.searchsorted(postings, np.arange(n_terms + 1) << 32)
    term_freqs = np.append(np.diff(list_starts), len(postings)).astype(np.int32)[words]
    candidate_windows = np.flatnonzero(term_freqs.min(axis=1) > 0)
    words = words[candidate_windows].astype(np.int64)
    term_freqs = term_freqs[candidate_windows]
    freq_order = np.argsort(term_freqs, axis=1)
    anchor_counts = term_freqs.min(axis=1)

    def distance_to_next(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the distance in words to the term's next occurrence, capped at ``slop + 1``, or 0 for padding."""
        search_keys = (np.maximum(term, 0) << 32) + position
        return np.where(
            term < 0,
            0,
            np.minimum(
                postings[np.searchsorted(postings, search_keys)] - search_keys, slop + 1
            ),
        )

    for batch in slices_by_weight(anchor_counts * (slop + 1), CANDIDATE_BATCH_SIZE):
        rows = np.arange(batch.start, batch.stop)
        anchors = (
            postings[
                concat_ranges(
                    list_starts[words[rows, freq_order[rows, 0]]], anchor_counts[batch]
                )
            ]
            & 0xFFFFFFFF
        )
        window_idx = np.repeat(rows, anchor_counts[batch])
        start = np.maximum(
            (anchors - freq_order[window_idx, 0])[:, None] - np.arange(slop + 1), 0
        )
        window_idx, start = np.divmod(
            np.unique(window_idx[:, None] << 32 | start), 1 << 32
        )
        for rank in [*range(1, words.shape[1]), 0]:
            offset = freq_order[window_idx, rank]
            within_slop = (
                distance_to_next(words[window_idx, offset], start + offset) <= slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]

        end = start.copy()
        n_skipped = np.zeros_like(start)
        for term in words[window_idx].T:
            gap = distance_to_next(term, end)
            end = end + gap + (term >= 0)
            n_skipped = n_skipped + gap
        is_match = (n_skipped <= slop) & (
            distance_to_next(words[window_idx, 0], start) == 0
        )
        yield candidate_windows[window_idx[is_match]], start[is_match], end[is_match]
