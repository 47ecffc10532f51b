import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthroll.llm.spans import to_cleaned_documents
from hearthroll.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    repeated_spans,
)
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by indexing every substring of the given length."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    result = []
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\x01" * length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def make_overlapping_documents() -> list[tuple]:
    passage = make_random_text(0, 40)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = [
        (
            offset,
            f"{make_random_text(offset, offset % 7)} {passage[offset:]} {make_random_text(-offset, 9)}",
        )
        for offset in range(10, 200)
    ]
    return rows + [
        (1, letters[:50]),
        (2, f"<{letters[:49]}>"),
        (3, f"<{letters[:50]}>{letters[:50]}{letters[:50]}"),
        (4, "0123456789" * 3),
        (5, "0123456789" * 3),
        (6, "0123456789" * 30),
        (7, "x" * 60 + "\x00" * 70),
        (950, "\x00" * 55 + make_random_text(905, 30_000)[1000:150_000]),
    ]


@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 200]), min_size=4, max_size=4),
            st.integers(-3, 9),
        )
    )
)
def test_longest_previous_factors_match_brute_force(entries):
    suffixes = np.array([suffix for suffix, _ in entries], np.uint8).reshape(-1, 4)
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_position in entries
                if other_position < position
            ),
            default=0,
        )
        for suffix, position in entries
    ]
    assert (
        longest_previous_factors(
            suffixes, np.array([position for _, position in entries])
        ).tolist()
        == expected
    )


def test_remove_repeated_bytes_matches_reference(spark):
    rows = make_overlapping_documents() + make_edge_case_documents()
    deduped_df = remove_repeated_bytes(make_documents_df(spark, rows))
    expected = [
        (*row, sum(end - start for start, end in row[1]))
        for row in reference_substring_dedup(rows, 50)
    ]
    assert collect_multiset(
        deduped_df, "doc_id", "spans", "kept", "n_removed"
    ) == Counter(expected)


@pytest.mark.parametrize("length", [1, 9, 35])
def test_finds_all_matches_when_anchors_span_multiple_chunks(spark, set_conf, length):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(i % 70, make_random_text(i, i % 40, vocabulary=2)) for i in range(80)]
    spans_df = repeated_spans(make_documents_df(spark, rows), length, piece_bytes=300)
    assert collect_multiset(spans_df, "doc_id", "spans") == Counter(
        row[:2] for row in reference_substring_dedup(rows, length) if row[1]
    )


def test_cleaned_documents_contain_no_partial_utf8_characters(spark):
    passage = make_random_text(1, 30)
    rows = [
        (1, f"é{passage}😀"),
        (2, f"aɩ{passage}😁z"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    cleaned_df = to_cleaned_documents(remove_repeated_bytes(docs_df))
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(*rows[0], -1), (2, "az", 2), (4, None, -1), (5, " ", -1)]
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).count() == 0
