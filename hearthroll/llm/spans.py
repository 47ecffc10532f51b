"""Utilities for merging half-open ``[start, end)`` spans and removing them from documents."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, length, when

from hearthroll.functions.sql import with_columns
from hearthroll.llm.arrays import (
    Batches,
    list_array,
    columns_to_numpy,
    is_run_start,
    run_bounds,
)
from hearthroll.llm.frames import DOC_KEY_COLUMNS, join_findings

SPANS_TYPE = "array<struct<start: int, end: int>>"


def total_span_length(spans_expr: str) -> str:
    """Return a SQL expression for the total length of an array of disjoint spans. A null array gives 0."""
    return f"coalesce(aggregate({spans_expr}, 0L, (total, span) -> total + span.end - span.start), 0L)"


def merge_spans(
    spans: DataFrame, by: Sequence[str] = tuple(DOC_KEY_COLUMNS)
) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document with a sorted ``spans`` array.

    Rows are merged incrementally, so a task retains at most one document's disjoint spans between batches.
    """
    grouped = (
        spans.select(*by, "start", "end")
        .repartition("doc_key")
        .sortWithinPartitions("doc_key")
    )
    schema = ", ".join([*(f"{column} long" for column in by), f"spans {SPANS_TYPE}"])
    return grouped.mapInArrow(partial(_merge_grouped_spans, by=list(by)), schema)


def _merge_intervals(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each merged interval's first span index and end offset, in sorted order. ``doc_idx`` is zero-based."""
    doc_offset = (doc_idx + 1) << 32
    order = np.argsort(starts + doc_offset)
    running_max_end = np.maximum.accumulate((ends + doc_offset)[order])
    first_idx = np.flatnonzero(
        (starts + doc_offset)[order] > np.append(0, running_max_end)[:-1]
    )
    return order[first_idx], np.maximum.reduceat(ends[order], first_idx)


def _merge_grouped_spans(batches: Batches, by: list[str]) -> Iterator[pa.RecordBatch]:
    def get_keys(rows: pa.RecordBatch) -> list[np.ndarray]:
        return [rows[column].fill_null(0).to_numpy() for column in by]

    def merge_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.take(np.lexsort(get_keys(rows)))
        first_idx, ends = _merge_intervals(
            np.cumsum(is_run_start(*get_keys(rows))) - 1,
            *columns_to_numpy(rows, "start", "end"),
        )
        return (
            rows.drop_columns("end")
            .take(first_idx)
            .append_column(rows.field("end"), ends)
        )

    def collect_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        bounds = run_bounds(*get_keys(rows))
        span_lists = list_array(
            pa.StructArray.from_arrays([rows["start"], rows["end"]], ["start", "end"]),
            bounds,
        )
        return rows.select(by).take(bounds[:-1]).append_column("spans", span_lists)

    pending = []
    for batch in filter(len, batches):
        rows = merge_batch(pa.concat_batches([*pending, batch]))
        last_group_start = run_bounds(rows["doc_key"].to_numpy())[-2]
        pending = [rows[last_group_start:]]
        yield collect_spans(rows[:last_group_start])
    yield from map(collect_spans, pending)


def remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove merged byte spans from documents, returning one row per input row.

    The output columns are ``doc`` (the input row), ``doc_id``, ``spans`` (the removed spans), ``n_bytes``,
    ``n_removed``, ``kept`` (the remaining bytes) and ``kept_text`` (the remaining text, excluding partially removed
    characters), followed by any extra columns of ``removals``.
    """
    docs_with_spans = with_columns(
        join_findings(docs, removals),
        bytes="binary(coalesce(string(doc.text), ''))",
        spans=f"coalesce(spans, CAST(array() AS {SPANS_TYPE}))",
    )
    gaps_expr = """transform(sequence(0, size(spans)), i -> named_struct(
        'start', coalesce(get(spans, i - 1).end, 0), 'end', coalesce(get(spans, i).start, length(bytes))))"""

    def concat_gaps(start: str, end: str) -> str:
        return f"array_join(transform({gaps_expr}, gap -> string(substring(bytes, {start} + 1, {end} - {start}))), '')"

    def align_to_char_boundary(offset: str, step: int) -> str:
        positions = [f"{offset} + {step * distance}" for distance in range(4)]
        branches = (
            f"WHEN substring(bytes, {pos} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {pos}"
            for pos in positions
        )
        return f"(CASE {' '.join(branches)} ELSE {offset} END)"

    return docs_with_spans.selectExpr(
        "doc",
        "doc_id",
        "spans",
        "bigint(length(bytes)) AS n_bytes",
        f"{total_span_length('spans')} AS n_removed",
        f"binary({concat_gaps('gap.start', 'gap.end')}) AS kept",
        f"{concat_gaps(align_to_char_boundary('gap.start', 1), align_to_char_boundary('gap.end', -1))} AS kept_text",
        *removals.drop(*DOC_KEY_COLUMNS, "spans").columns,
    )


def to_cleaned_documents(removal_results: DataFrame) -> DataFrame:
    """Convert `remove_spans` output back to the input schema, updating ``text`` and, if present, ``n_chars``.

    Rows with nothing removed are unchanged, even if their text is null or empty. Other rows are dropped if their
    remaining text is empty or only whitespace.
    """
    updated_doc = col("doc").withField("text", col("kept_text"))
    doc_schema = removal_results.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", length("kept_text").cast(doc_schema["n_chars"].dataType)
        )
    retained = when(col("n_removed") == 0, array("doc")).when(
        col("kept_text").rlike(r"\S"), array(updated_doc)
    )
    return removal_results.select(inline(retained))
