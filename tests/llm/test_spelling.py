import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthroll.llm.arrays import lengths_to_offsets
from hearthroll.llm.reduced_words import ReducedWords
from hearthroll.llm.spelling import (
    group_spellings,
    extract_words,
    find_similar_word_pairs,
)
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
)

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        left != right
        and len(longer) - len(shorter) < 2
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_spelling_groups(counts: dict[str, int]) -> Counter:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in most_frequent.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def make_reduced_words(words: list[tuple[int, ...]]) -> ReducedWords:
    symbols = np.array([symbol for word in words for symbol in word], np.uint8)
    return ReducedWords(
        symbols, lengths_to_offsets([len(word) for word in words]), alphabet=3
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=7).map(tuple),
        min_size=1,
        max_size=4,
    )
)
def test_neighbourhood_contains_each_word_within_one_edit_exactly_once(words):
    word_indices, keys = map(
        np.concatenate, zip(*make_reduced_words(words).neighbourhoods())
    )
    for i, word in enumerate(words):
        edits = product(range(len(word) + 1), [(), (0,), (1,), (2,)], [0, 1])
        neighbours = list(
            {
                word[:pos] + inserted + word[pos + n_deleted :]
                for pos, inserted, n_deleted in edits
            }
        )
        assert sorted(keys[word_indices == i]) == sorted(
            make_reduced_words(neighbours).keys()
        )


@pytest.mark.parametrize(
    ("alphabet", "crowd", "broadcast"), [(4, 16, "10m"), (2, 3, "-1")]
)
def test_similar_pairs_match_brute_force_with_skewed_keys(
    spark, set_conf, alphabet, crowd, broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {"".join(rng.choices("abéß日😀", k=rng.randint(1, 5))) for _ in range(1200)}
    # Create a hot key: a third of the vocabulary maps to the same reduced word.
    symbols = ReducedWords.of(pa.array([letters]), alphabet).symbols
    colliding_letters = [
        letter
        for letter, symbol in zip(letters, symbols)
        if symbol == np.bincount(symbols).argmax()
    ]
    words |= {"".join(rng.choices(colliding_letters[:5], k=4)) for _ in range(700)}
    rows = [(word,) for word in [*words, *[min(words), "", None] * 20]]
    pairs_df = find_similar_word_pairs(
        spark.createDataFrame(rows, "word string"), alphabet, crowd
    )
    assert collect_multiset(pairs_df, "word", "other") == Counter(
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    )


def test_group_spellings_handles_ties_thresholds_and_long_chains(spark):
    counts = {"abcdefg" + "x" * step: 2 * 10**step for step in range(6)}
    counts |= {
        "tiedword": 2,
        "tiedwordé": 20,
        "tiedwordz": 20,
        "notquite": 3,
        "notquiet": 900,
        "notquote": 29,
    }
    ignored = {"tiedwordy": 1, "abcdef": 500, None: 5, "": 5}
    counts_df = spark.createDataFrame(
        [*counts.items(), *ignored.items()], "word string, n int"
    )
    occurrences_df = counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "0 AS form", "0 AS key"
    )
    groups_df = group_spellings(occurrences_df)
    assert (
        collect_multiset(groups_df, *COLUMNS) == reference_spelling_groups(counts)
        and tuple(groups_df.columns) == COLUMNS
    )
    assert {row.word: row.root for row in groups_df.filter("n < 4").collect()} == {
        "abcdefg": "abcdefgxxxxx",
        "tiedword": "tiedwordz",
        "notquite": "notquite",
    }


def test_handles_edge_case_documents_and_very_long_words(spark):
    rows = (
        make_edge_case_documents() * 2
        + [(1, "x" * 19_999 + "1ÉCOLIERS écoliers_Écoliers,a×b÷cdefg ĀBCDEFG")] * 2
    )
    words = (
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]{7,}", text or "")
    )
    counts = Counter(word.encode().lower().decode() for word in words)
    assert counts.keys() == {
        "x" * 20_000,
        "x" * 19_999,
        "Écoliers",
        "écoliers",
        "a×b÷cdefg",
    }
    assert collect_multiset(
        group_spellings(extract_words(make_documents_df(spark, rows))), *COLUMNS
    ) == reference_spelling_groups(counts)


def test_long_words_are_paired_regardless_of_edit_position(spark):
    rng, words = random.Random(2), set()
    for length in (15, 16, 17, 31, 32, 33, 63, 64, 65, 128, 300):
        for letters in ("ab", "éß", "a😀"):
            word = "".join(rng.choices(letters, k=length))
            edits = product(
                [0, 1, length // 2, length - 1, length],
                ["", *letters, letters],
                [0, 1, 2],
            )
            words |= {
                word[:pos] + inserted + word[pos + n_deleted :]
                for pos, inserted, n_deleted in edits
            }
    pairs_df = find_similar_word_pairs(
        spark.createDataFrame([(word,) for word in words], "word string"),
        alphabet=2,
        crowd=200,
    )
    assert collect_multiset(pairs_df, "word", "other") == Counter(
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    )


def test_500k_letter_words_are_verified_in_subquadratic_time(spark):
    genome = "".join(random.Random(4).choices("acgt", k=500_000))
    words = [genome, genome[:300_000] + genome[300_001:], genome[:-1] + "é"]
    pairs_df = find_similar_word_pairs(
        spark.createDataFrame([(word,) for word in words], "word string")
    )
    assert {frozenset(map(words.index, pair)) for pair in pairs_df.collect()} == {
        frozenset({0, 1}),
        frozenset({0, 2}),
    }


def test_empty_input_returns_no_words(spark):
    assert group_spellings(extract_words(make_documents_df(spark, []))).collect() == []
