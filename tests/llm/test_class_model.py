import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthroll.llm.class_model import ClassModel, fit_class_model, score_documents
from hearthroll.llm.exchange import (
    Clustering,
    find_best_classes,
    hash_suffixes,
    log_likelihood,
)
from hearthroll.llm.word_blocks import store_blocks
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    split_on_whitespace,
)

PARTS_OF_SPEECH = [
    [f"{prefix}{i}" for i in range(size)]
    for prefix, size in (("the", 3), ("noun", 300), ("verb", 300))
]
END_TOKEN = b""


def make_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    return [
        (doc_id, make_sentences(doc_id, 100)) for doc_id in range(60)
    ] + make_edge_case_documents()


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(make_documents_df(spark, training), n_classes=8, min_count=5)


def make_classifier(model: ClassModel):
    word_classes = dict(model.vocabulary.select("word", "class").collect())

    def classify(words: list[bytes]) -> list[int]:
        suffix_classes = model.ending_classes[
            hash_suffixes(pa.array(words, pa.binary()))
        ].tolist()
        return list(map(word_classes.get, words, suffix_classes))

    return classify


def count_class_bigrams(tokens: list[int], classes: np.ndarray) -> np.ndarray:
    matrix = np.zeros((6, 6))
    np.add.at(matrix, (np.roll(classes[tokens], 1), classes[tokens]), 1)
    return matrix


def assert_best_move(
    tokens: list[int], classes: np.ndarray, word: int, chosen_class: int
) -> None:
    candidates = (
        np.where(np.arange(len(classes)) == word, target, classes)
        for target in range(1, 5)
    )
    likelihoods = [
        log_likelihood(count_class_bigrams(tokens, candidate))
        for candidate in candidates
    ]
    assert likelihoods[chosen_class - 1] == pytest.approx(max(likelihoods), abs=1e-9)


def make_random_corpus(seed: int) -> tuple[list[int], np.ndarray]:
    """Generate tokens and class assignments for a 12-word vocabulary. Token 0 is the boundary; class 5 means unassigned."""
    rng = np.random.default_rng(seed)
    return [*rng.zipf(1.3, 200) % 13, *range(13), 0], np.append(
        0, rng.integers(1, 6, 12)
    )


@pytest.mark.parametrize("seed", range(20))
def test_find_best_classes_matches_brute_force(seed):
    (tokens, classes), context_counts = make_random_corpus(seed), np.zeros((13, 13))
    for left, right in zip(np.roll(tokens, 1), tokens):
        context_counts[right, 12 if left == right else classes[left]] += 1
        context_counts[left, 6 + classes[right]] += left != right
    for word, chosen_class in enumerate(
        find_best_classes(
            count_class_bigrams(tokens, classes), classes[1:], context_counts[1:]
        ),
        1,
    ):
        assert_best_move(tokens, classes, word, chosen_class)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_distributed_exchange_assigns_best_class_to_each_word(
    spark, set_conf, broadcast_bytes
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    tokens, classes = make_random_corpus(0)
    texts = "".join(f"w{token} " if token else "|" for token in tokens).split("|")[:-1]
    table = pa.table(
        {"word": [b"w%d" % word for word in range(1, 13)], "value": classes[1:]}
    )
    blocks = store_blocks(
        make_documents_df(spark, list(enumerate(texts))).select("doc_id", "text")
    )
    likelihood, moves_df = Clustering(
        blocks, spark.createDataFrame(table), 5, 1, broadcast_bytes
    ).exchange()
    moves = moves_df.collect()
    assert len(moves) == 12 and likelihood == pytest.approx(
        log_likelihood(count_class_bigrams(tokens, classes))
    )
    for word, chosen_class in moves:
        assert_best_move(tokens, classes, int(word[1:]), chosen_class)


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    phrase = "concat('the n', id, 'ing is we v', id, 'ing it ')"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"repeat({phrase}, 20) AS text"
    )
    words = fit_class_model(docs, n_classes=8, passes=2).vocabulary.filter(
        "endswith(string(word), 'ing')"
    )
    [(_, noun_class), (_, verb_class)] = (
        words.selectExpr("left(word, 1)", "class").distinct().collect()
    )
    assert noun_class != verb_class


def test_clustering_separates_parts_of_speech(model):
    classify = make_classifier(model)
    class_sets = [
        set(classify([word.encode() for word in words])) for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(
        set.union(*class_sets)
    ) and 0 not in set.union(*class_sets)


@pytest.mark.parametrize("broadcast_bytes", [5, 10_000_000])
def test_scores_match_reference_implementation(spark, training, model, broadcast_bytes):
    classify = make_classifier(model)

    def tokenize(text: str | None) -> list[tuple[bytes, tuple[int, ...]]]:
        classes = [0, 0, *classify(split_on_whitespace(text)), 0]
        return list(
            zip(
                [*split_on_whitespace(text), END_TOKEN],
                zip(classes, classes[1:], classes[2:]),
            )
        )

    train_tokens = [token for _, text in training for token in tokenize(text)]
    counts = Counter(word for word, _ in train_tokens)
    ngram_counts = Counter(
        ngram[start:] for _, ngram in train_tokens for start in range(3)
    )
    class_sizes = Counter(
        [
            *{word: ngram[-1] for word, ngram in train_tokens}.values(),
            *model.ending_classes.tolist(),
        ]
    )
    class_mass = {
        class_id: ngram_counts[class_id,] + class_sizes[class_id] / 2
        for class_id in class_sizes
    }

    def estimate_prob(ngram: tuple[int, ...]) -> float:
        if len(ngram) == 1:
            return class_mass[ngram[0]] / sum(class_mass.values())
        successor_counts = [
            ngram_counts[*ngram[:-1], class_id] for class_id in range(8)
        ]
        n_successors = max(np.count_nonzero(successor_counts), 1)
        return (ngram_counts[ngram] + n_successors * estimate_prob(ngram[1:])) / (
            sum(successor_counts) + n_successors
        )

    def compute_expected_scores(text: str | None) -> tuple:
        tokens = tokenize(text)
        base_score = sum(
            math.log10(
                (counts[word] + 0.5) / (len(train_tokens) + (len(counts) + 1) / 2)
            )
            for word, _ in tokens
        )
        score = sum(
            math.log10(
                estimate_prob(ngram) * (counts[word] + 0.5) / class_mass[ngram[-1]]
            )
            for word, ngram in tokens
        )
        return len(tokens), sum(word in counts for word, _ in tokens), base_score, score

    rows = make_edge_case_documents() + [
        (1, make_sentences(-1, 20).upper()),
        (2, "never seen words"),
    ]
    scored = (
        score_documents(make_documents_df(spark, rows), model, broadcast_bytes)
        .drop("perplexity")
        .collect()
    )
    expected = sorted(
        (str(doc_id), *compute_expected_scores(text)) for doc_id, text in rows
    )
    assert sorted((str(row[0]), *row[1:]) for row in scored) == [
        pytest.approx(row) for row in expected
    ]
    assert np.allclose((10**model.log_transitions).sum(axis=-1), 1)


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    text = make_sentences(1000, 200)
    rows = [(1, text), (2, " ".join(reversed(text.split())))]
    original_doc, reversed_doc = sorted(
        score_documents(make_documents_df(spark, rows), model).collect()
    )
    assert original_doc.score > original_doc.base_score + 0.4 * original_doc.n_tokens
    assert reversed_doc.perplexity > 10 * original_doc.perplexity


def test_empty_tables(spark):
    untrained = fit_class_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), untrained).count() == 0
    [row] = score_documents(
        make_documents_df(spark, [(1, "two words")]), untrained
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -math.inf < row.score < 0
