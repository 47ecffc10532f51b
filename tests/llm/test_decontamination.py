from collections import Counter

import pytest

from hearthroll.llm.decontamination import (
    extract_benchmark_windows,
    build_index,
    contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    split_on_whitespace_and_punctuation,
    make_random_text,
)

QUESTION = "Which of the following best explains why the sky looks blue at noon, but red at dusk?"
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Choose one. {QUESTION}"),
    (2, "Short, ITEM"),
    (3, None),
    (4, " ?! "),
    (None, make_random_text(909, 70)),
    (5, make_random_text(907, 70)[100:300]),
]


def make_benchmark_df(spark, items):
    return (
        spark.createDataFrame(items, "item_id long, text string")
        .coalesce(1)
        .selectExpr("*", "0 AS size")
    )


def find_window_matches(
    text: str | None, items: list[tuple], width: int, slop: int = 0
) -> list[tuple]:
    """Return (item_id, start, end, is_exact) for every occurrence of each item's distinct windows in the text."""
    words = split_on_whitespace_and_punctuation(text)
    matches = set()
    for item_id, item_text in items:
        terms = split_on_whitespace_and_punctuation(item_text)
        for offset in range(max(len(terms) - width + 1, bool(terms))):
            window = terms[offset : offset + width]
            for start in (i for i, word in enumerate(words) if word == window[0]):
                candidates = iter(
                    enumerate(words[start : start + len(window) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in candidates if word == term), None)
                    for term in window
                ]
                if None not in ends:
                    matches.add(
                        (
                            item_id and str(item_id),
                            start,
                            ends[-1],
                            ends[-1] - start == len(window),
                            *window,
                        )
                    )
    return [match[:4] for match in matches]


def test_contamination_matches_brute_force_scan(spark):
    rows = make_edge_case_documents() + [
        (
            1,
            f"{make_random_text(1, 20)} {QUESTION.upper()}\n{make_random_text(2, 20)} short-item",
        ),
        (2, "which of the following best"),
        (3, "explains why the sky looks blue at noon"),
        (4, "short"),
        (5, "item"),
    ]
    expected = []
    for doc_id, text in rows:
        matches = find_window_matches(text, ITEMS, 10)
        matched_positions = {
            i for _, start, end, _ in matches for i in range(start, end)
        }
        expected.append(
            (
                doc_id,
                len(split_on_whitespace_and_punctuation(text)),
                len(matched_positions),
                tuple(sorted({match[0] for match in matches} - {None})),
            )
        )
    docs = make_documents_df(spark, rows, partitions=1)
    benchmark_df = make_benchmark_df(spark, ITEMS)
    assert collect_multiset(
        contamination(docs, benchmark_df), "doc_id", "n_words", "n_hit", "item_ids"
    ) == Counter(expected)
    assert (1, 59, 19, ("10", "2", "9")) in expected

    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row, report in zip(rows, expected) if not report[2]
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_frequent_word_matches_are_independent_of_segments_and_blocks(spark, slop):
    rows = [(i, make_random_text(i, i % 40, vocabulary=3)) for i in range(60)]
    items = [(i, make_random_text(100 + i, i, vocabulary=3)) for i in range(1, 9)] + [
        (9, "?" * 90),
        (10, "!"),
    ]
    index = build_index(make_documents_df(spark, rows), segment_bytes=300)
    matches_df = find_matches(
        index, make_benchmark_df(spark, items), window=5, slop=slop, block_bytes=90
    )
    expected = Counter(
        (doc_id, *match)
        for doc_id, text in rows
        for match in find_window_matches(text, items, 5, slop)
    )
    item_matches_df = matches_df.join(
        extract_benchmark_windows(make_benchmark_df(spark, items), window=5).distinct(),
        "window_id",
    )
    assert (
        collect_multiset(
            item_matches_df, "doc_id", "item_id", "start", "end", "is_exact"
        )
        == expected
    )


def test_index_is_scanned_once_regardless_of_block_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(i, make_random_text(i, 10)) for i in range(200)]
    index = build_index(make_documents_df(spark, items[::10]))
    matches_df = find_matches(
        index.mapInArrow(count_rows, index.schema),
        make_benchmark_df(spark, items),
        block_bytes=100,
    )
    assert matches_df.count() == 20 and rows_read.value == index.count()


def test_window_shared_by_many_items_matches_once_per_occurrence(spark):
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{QUESTION} {i}") for i in range(10_000)]
    )
    docs = make_documents_df(spark, [(1, f"{QUESTION} or " * 50), (2, "Clean")])
    assert (
        find_matches(build_index(docs), benchmark_df, block_bytes=100_000).count()
        == 50 * 8
    )
    assert collect_multiset(
        contamination(docs, benchmark_df), "n_hit", "size(item_ids)"
    ) == {(50 * 17, 10_000): 1, (0, 0): 1}


def test_empty_tables(spark):
    assert (
        contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )
    assert collect_multiset(
        contamination(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, ITEMS)
        ),
        "n_words",
    ) == {(0,): 1}
    assert collect_multiset(
        contamination(
            make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == {(0,): 1}
