import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthroll.llm.prefix_bpe import PrefixCounter
from hearthroll.llm.token_counts import count_tokens, truncate_to_budget
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aeénrstlvAÉİΣß019.,!'<|> \t\r\n\x00\x1c\x85\xa0\u2003\u0301\u0323\u0338\u200d\u1100\u1161\u11a8日😀",
    *[
        "'re",
        "'ll",
        " the",
        "ing",
        "aaaa",
        "====",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
COMBINING_MARKS = "\u0301\u0300\u0323\u0338\u0344\u0345\u093c\u094d\u0e48\u0e38\u064e\u0651\u0cc2\ufe0f"


def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def loaded(name: str) -> tuple[PrefixCounter, Tokenizer]:
    return PrefixCounter(definition(name)), Tokenizer.from_str(definition(name))


def reference_token_count(name: str, text: str | None) -> int:
    return len(loaded(name)[1].encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=25)
)
def test_prefix_counts_match_reference(name, text):
    [prefix_counts] = loaded(name)[0].tables([text])
    assert prefix_counts.tolist() == [
        reference_token_count(name, text[:end]) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "unit", ["e\u0301", "\u0301\u0323", "'re", " ", "\xa0", "日本語", "<|endoftext|>"]
)
def test_total_count_matches_reference_for_very_long_words(name, unit):
    text = f"E{unit * 10_000}x"
    [prefix_counts] = loaded(name)[0].tables([text])
    assert (len(prefix_counts), prefix_counts[-1]) == (
        len(text) + 1,
        reference_token_count(name, text),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "unit", ["e\u0301", "E\u0323\u0302n", "\u0301\u0316\u0300", "\u1100\u1161\u11a8"]
)
def test_prefix_counts_match_reference_for_long_accented_words(name, unit):
    text = f"so E{unit * 400}!'s"
    [prefix_counts] = loaded(name)[0].tables([text])
    assert prefix_counts.tolist() == [
        reference_token_count(name, text[:end]) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([*FRAGMENTS, *COMBINING_MARKS * 3]), max_size=3),
            st.integers(1, 9),
        ),
        max_size=5,
    )
)
def test_prefix_counts_match_reference_for_repetitive_text(name, runs):
    text = "".join("".join(unit) * repeats for unit, repeats in runs)
    [prefix_counts] = loaded(name)[0].tables([text])
    assert prefix_counts.tolist() == [
        reference_token_count(name, text[:end]) for end in range(len(text) + 1)
    ]


def test_count_tokens_counts_full_text_of_each_row(spark):
    rows = make_edge_case_documents()
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            reference_token_count(TOKENIZER_FILES[0], text),
        )
        for doc_id, text in rows
    ]
    assert collect_multiset(
        count_tokens(make_documents_df(spark, rows), TOKENIZER_FILES[0]),
        "doc_id",
        "n_bytes",
        "n_tokens",
    ) == Counter(expected)
    assert count_tokens(make_documents_df(spark, []), TOKENIZER_FILES[0]).count() == 0


def test_invalid_utf8_is_counted_as_replacement_character(spark):
    # The invalid byte is synthetic test data.
    docs_df = spark.sql("SELECT 1L AS doc_id, concat('a', string(X'FF'), 'b') AS text")
    assert count_tokens(docs_df, TOKENIZER_FILES[0]).first()[1:3] == (
        3,
        reference_token_count(TOKENIZER_FILES[0], "a\ufffdb"),
    )


def test_truncation_keeps_longest_prefix_within_budget(spark):
    texts = [
        "",
        "An unbelievably long international negotiation",
        "We're café-goers 😀😀",
        "short",
    ]
    counts_df = count_tokens(
        make_documents_df(spark, list(enumerate(texts)), 1),
        TOKENIZER_FILES[0],
        budget=4,
        keep_table=True,
    )

    def find_longest_prefix(text: str, budget: int) -> str:
        return max(
            text[:end]
            for end in range(len(text) + 1)
            if reference_token_count(TOKENIZER_FILES[0], text[:end]) <= budget
        )

    assert collect_multiset(counts_df, "left(text, fit_chars)") == Counter(
        (find_longest_prefix(text, 4),) for text in texts
    )
    for budget in (0, 2):
        expected = [
            (
                find_longest_prefix(text, budget),
                reference_token_count(
                    TOKENIZER_FILES[0], find_longest_prefix(text, budget)
                ),
            )
            for text in texts
        ]
        assert collect_multiset(
            truncate_to_budget(counts_df, budget), "text", "n_tokens"
        ) == Counter(expected)


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(definition(TOKENIZER_FILES[1]))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="unsupported"):
        PrefixCounter.check(json.dumps(spec))
