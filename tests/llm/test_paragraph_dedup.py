import random
import re
from collections import Counter
from itertools import permutations

import pytest

from hearthroll.llm import paragraph_dedup
from hearthroll.llm.paragraph_dedup import (
    ParagraphDedupConfig,
    remove_repeated_paragraphs,
)
from hearthroll.llm.prefix_filter import find_candidate_nodes
from tests.llm.corpus import (
    collect_multiset,
    components,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    split_on_whitespace,
)


def reference_paragraph_dedup(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    lines = [
        (doc_id, line)
        for doc_id, text in sorted(rows)
        for line in text.splitlines(keepends=True)
    ]
    shingles = [
        set(zip(*(split_on_whitespace(line)[shift:] for shift in range(5))))
        for _, line in lines
    ]

    def are_similar(i: int, j: int) -> bool:
        return (
            5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]) > 0
        )

    labels = components(len(lines), are_similar)
    deduped_lines = [
        line for i, line in enumerate(lines) if labels.index(labels[i]) == i
    ]
    return [
        (
            doc_id,
            "".join(
                line for line_doc_id, line in deduped_lines if line_doc_id == doc_id
            ),
        )
        for doc_id, _ in rows
    ]


def make_edited_paragraphs() -> list[tuple[int, str]]:
    """Generate documents containing near-duplicate paragraphs.

    Includes edits above and below the similarity threshold, a chain of overlapping
    sliding windows, boilerplate, and lines too short to form a shingle.
    """
    rng = random.Random(5)
    rows = []
    source_words = make_random_text(-1, 400).split()
    for i in range(70):
        words = make_random_text(-2, 70).split()
        for _ in range(i % 3 + 1):
            words[rng.randrange(70)] = f"edit{rng.randrange(2)}"
        window_text = " ".join(source_words[4 * i : 4 * i + 40])
        lines = [
            make_random_text(i + 10, 30),
            " ".join(words),
            "Read more",
            window_text,
            "Sign up for our NEWSLETTER today",
        ]
        rows.append(((i * 11) % 70, "\n".join(rng.sample(lines, 5)) + "\n"))
    return rows


@pytest.mark.parametrize("tile_size", [1024, 6])
def test_paragraph_dedup_matches_brute_force(spark, tile_size):
    rows = make_edited_paragraphs()
    deduped_df = remove_repeated_paragraphs(
        make_documents_df(spark, rows),
        ParagraphDedupConfig(passage_words=None, tile_size=tile_size),
    )
    assert collect_multiset(deduped_df, "doc_id", "kept_text") == Counter(
        reference_paragraph_dedup(rows)
    )


def test_verification_cost_is_linear_for_templated_lines(spark, monkeypatch):
    n_verified = spark.sparkContext.accumulator(0)
    original_verify = paragraph_dedup._verify

    def count_and_verify(batches, rules):
        return original_verify(
            (n_verified.add(len(batch)) or batch for batch in batches), rules
        )

    # Every pair of lines has Jaccard similarity 0.75, except the first and last,
    # which also share the first four words after the template.
    rows = [
        (
            i,
            f"{make_random_text(-1, 34)} {make_random_text(i + 2, 5, vocabulary=10**9)}",
        )
        for i in range(3000)
    ]
    rows.append((3000, rows[0][1] + "x"))
    monkeypatch.setattr(paragraph_dedup, "_verify", count_and_verify)
    config = ParagraphDedupConfig(passage_words=None, tile_size=32)
    deduped_df = remove_repeated_paragraphs(make_documents_df(spark, rows), config)
    assert collect_multiset(
        deduped_df.filter("n_removed > 0"), "doc_id", "kept_text", "findings.method"
    ) == {(3000, "", ("paragraph",)): 1}
    assert len(rows) < n_verified.value < config.banding()[0] * len(rows)


def test_prefix_filter_retains_both_nodes_of_every_similar_pair(spark):
    rng = random.Random(8)
    sets = [
        {
            *rng.sample(range(10), rng.randint(8, 10)),
            *rng.sample(range(10, 900), rng.randrange(6)),
        }
        for _ in range(150)
    ]
    rows = [
        (node, node // 2, len(members), member)
        for node, members in enumerate(sets)
        for member in members
    ]
    candidates = dict(
        find_candidate_nodes(
            spark.createDataFrame(rows, "node long, root long, size long, member long"),
            0.8,
        ).collect()
    )
    for (left_node, left_set), (right_node, right_set) in permutations(
        enumerate(sets), 2
    ):
        if left_node // 2 != right_node // 2 and 5 * len(
            left_set & right_set
        ) >= 4 * len(left_set | right_set):
            assert candidates[left_node] or len(left_set) > len(right_set)
    assert len(candidates) < 0.8 * len(sets) and not all(candidates.values())


def test_removes_duplicate_passages_within_lines_and_preserves_edge_case_rows(spark):
    passage = make_random_text(0, 50)
    passage_rows = [
        (i, f"{make_random_text(i, 100 + i)} {passage} {make_random_text(i + 50, 90)}")
        for i in range(1, 20)
    ]
    deduped_rows = remove_repeated_paragraphs(
        make_documents_df(spark, passage_rows + make_edge_case_documents())
    ).collect()
    for row in deduped_rows:
        if row.doc_id in range(2, 20):
            [(start, end)] = row.spans
            removed = row.doc.text.encode()[start:end].decode()
            assert removed == passage and row.findings == [(start, end, "passage")]
        else:
            assert row.kept_text == (
                "" if row.doc_id == 2**63 - 1 else row.doc.text or ""
            )
    assert len(deduped_rows) == len(passage_rows + make_edge_case_documents())


def reference_window_dedup(
    rows: list[tuple[int, str]], width: int
) -> list[tuple[int, str]]:
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(set(rows)):
        words, removed_positions = list(re.finditer(r"\S+", text)), set()
        for window in zip(*(words[shift:] for shift in range(width))):
            ngram = tuple(word[0] for word in window)
            if ngram in seen:
                removed_positions.update(range(window[0].start(), window[-1].end()))
            seen.add(ngram)
        deduped_texts[doc_id] = "".join(
            char for i, char in enumerate(text) if i not in removed_positions
        )
    return [(doc_id, deduped_texts[doc_id]) for doc_id, _ in rows]


@pytest.mark.parametrize(("width", "partitions"), [(50, 1), (50, 8), (12, 3)])
def test_passage_dedup_matches_brute_force(spark, width, partitions):
    rng = random.Random(width)
    source_words = make_random_text(-3, 4 * width).split()
    rows = []
    for i in range(60):
        # Embed overlapping excerpts, both shorter and longer than the window, in lines
        # too dissimilar to be near-duplicates.
        excerpts = [
            (
                rng.randrange(2 * width),
                rng.choice([width - 1, width, width + 1, 2 * width]),
            )
            for _ in "ab"
        ]
        parts = [
            " ".join(source_words[start : start + length]) for start, length in excerpts
        ]
        parts += [
            make_random_text(i, 12 * width),
            " ".join(["tick", "tock"] * rng.randrange(1, width)),
        ]
        rows.append(((i * 7) % 60, " ".join(rng.sample(parts, 4))))
    rows += rows[:5]
    deduped_df = remove_repeated_paragraphs(
        make_documents_df(spark, rows, partitions),
        ParagraphDedupConfig(passage_words=width),
    )
    assert collect_multiset(deduped_df, "doc_id", "kept_text") == Counter(
        reference_window_dedup(rows, width)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_banding_meets_target_recall_at_threshold(threshold):
    bands, rows = ParagraphDedupConfig(threshold=threshold).banding()
    assert bands * rows <= 72 and 1 - (1 - threshold**rows) ** bands >= 0.9999


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_from_corpus_without_paragraphs(spark, rows):
    assert collect_multiset(
        remove_repeated_paragraphs(make_documents_df(spark, rows)), "n_removed"
    ) == Counter([(0,)] * len(rows))
