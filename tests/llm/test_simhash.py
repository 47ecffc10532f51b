import random
from collections import Counter

import pytest
import xxhash

from hearthroll.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpus import (
    collect_multiset,
    components,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    split_on_whitespace,
)


def reference_simhash(text: str | None, width: int) -> int:
    words = split_on_whitespace(text)
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(
    rows: list[tuple], width: int, distance: int
) -> list[tuple]:
    fingerprints = [reference_simhash(text, width) for _, text in rows]
    labels = components(
        len(rows),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance,
    )
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (
            doc_id,
            f"{fingerprint:X}",
            min(ids_by_label[label], default=None),
            labels.count(label),
        )
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]


def make_near_duplicates() -> list[tuple]:
    """Generate a chain of cumulative edits, independent edits of one base text, and unrelated documents."""
    rng = random.Random(1)
    chain_words = make_random_text(1, 300).split()
    rows = []
    for i in range(240):
        words = (
            chain_words
            if i < 80
            else make_random_text(2 if i < 200 else i, 200).split()
        )
        words[rng.randrange(len(words))] = f"edit{i}"
        rows.append(((i * 7) % 240, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    ("width", "distance", "cell_size"), [(3, 3, 1024), (3, 3, 40), (2, 5, 1024)]
)
def test_simhash_groups_match_brute_force(spark, width, distance, cell_size):
    rows = make_near_duplicates() + make_edge_case_documents()
    groups_df = simhash_groups(
        make_documents_df(spark, rows), width, distance, cell_size
    )
    expected = reference_simhash_groups(rows, width, distance)
    assert collect_multiset(
        groups_df, "doc_id", "hex(fingerprint)", "component_id", "group_size"
    ) == Counter(expected)
    assert max(size for *_, size in expected) > 40


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents() + [(None, make_random_text(909, 70))]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 7, 9, 11, 13)]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
