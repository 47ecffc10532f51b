import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthroll.llm import queries
from hearthroll.llm.clause_grammar import (
    INSULT,
    LEARNED,
    OTHER,
    QUOTE,
    SYMBOLS,
    THREAT,
    WORDS_BY_SYMBOL,
    build_transducers,
)
from hearthroll.llm.toxicity import (
    CLEAN_LOG_ODDS,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
)

# All abusive sentences and words in this module are synthetic test data.
BUILT_IN = ToxicityModel()
PARTS = build_transducers()
ABUSIVE_AND_HARMLESS = [
    ("You are an IDIOT", "You are not an idiot"),
    ("You’re stupid", "You aren’t stupid"),
    ("You are trash", "Take out the trash"),
    ("I will kill you", "I will kill the process"),
    ("I'll hurt you", "I will never hurt you"),
    ("You worthless clown", "The witness said you worthless clown"),
    ("What a loser you are", "The note read “what a loser you are”"),
    ("It is not. You moron", "You are not a moron"),
    ("You are not tall but stupid", "Kill it. You can then restart"),
    ("Pathetic, stupid clown.", "The clown made the children laugh."),
    ("I think you are stupid", "I do not think you are stupid"),
    (
        'Take your 5" disk. You are a loser.',
        'The note read "Go home. You are a loser."',
    ),
]


def labels(spark, rows):
    return (
        spark.createDataFrame(rows, "doc_id long, toxic int")
        .coalesce(1)
        .selectExpr("*", "0 AS text")
    )


def score(text: str) -> float:
    return BUILT_IN.assess(pa.array([text])).field("score")[0].as_py()


def reference_clause_scores(
    clause: list[int], weights: list[float]
) -> tuple[float, ...]:
    symbols, weights, final_weight = list(clause), list(weights), 1.0
    for transducer in PARTS:
        state = 0
        for i, symbol in enumerate(symbols):
            state, symbols[i], arc_weight = transducer.arcs[state][symbol]
            weights[i] *= arc_weight
        final_weight *= transducer.final[state]
    insult_score, learned_score, threat_score = (
        final_weight * np.dot(np.equal(symbols, category), weights)
        for category in (INSULT, LEARNED, THREAT)
    )
    return (
        (insult_score + learned_score, threat_score, 0, 0)
        if final_weight > 1
        else (0, threat_score, insult_score, learned_score)
    )


def reference_toxicity_score(
    text: str, term_weights: dict[str, float], coefficients: tuple[float, ...]
) -> float:
    """Compute the expected toxicity score by scanning every clause word by word."""
    symbol_by_word = {
        word: symbol
        for symbol, words in WORDS_BY_SYMBOL.items()
        for word in words.split()
    }
    totals = np.zeros(4)
    n_tokens = 0
    for line in text.lower().split("\n"):
        paired_quotes = line.count('"') // 2 * 2
        quotes_seen = 0
        for clause in re.split("[.!?;]", line):
            weighted_symbols = [(QUOTE, 1.0)] * (min(quotes_seen, paired_quotes) % 2)
            for word in re.findall(r'"|\w+', clause):
                quotes_seen = quotes_seen + (word == '"')
                n_tokens = n_tokens + 1
                weight = max(
                    (
                        term_weight
                        for term, term_weight in term_weights.items()
                        if f"{word} ".startswith(term)
                    ),
                    default=0,
                )
                if word in symbol_by_word and (
                    word != '"' or quotes_seen <= paired_quotes
                ):
                    weighted_symbols.append((symbol_by_word[word], 1.0))
                else:
                    weighted_symbols.append((LEARNED if weight else OTHER, weight))
            totals += (
                reference_clause_scores(*zip(*weighted_symbols))
                if weighted_symbols
                else 0
            )
    totals[2] = max(totals[2] - 1, 0)
    log_odds = CLEAN_LOG_ODDS + np.dot(
        np.log1p([*totals, *(100 * totals / (n_tokens + 50))]), coefficients
    )
    return 1 / (1 + math.exp(-log_odds))


@given(st.lists(st.sampled_from(SYMBOLS), max_size=15))
def test_composed_transducer_matches_sequential_transducers(clause):
    weights = [1.0] * len(clause)
    assert BUILT_IN.grammar.weigh(clause, weights) == pytest.approx(
        reference_clause_scores(clause, weights)
    )


FRAGMENTS = [
    *'"".;\n,',
    *"You IDIOT trash so will kill not don't think but said Grömfen zorp zorpal table".split(),
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map(" ".join),
        min_size=1,
        max_size=3,
    )
)
def test_scores_match_reference(texts):
    term_weights = {"gröm": 0.9, "grömfe": 0.4, "zorp ": 0.7}
    model = replace(BUILT_IN, coefficients=tuple(np.arange(8) / 9))
    lexicon = pa.table(
        {
            "term": list(term_weights),
            "weights": [[weight] for weight in term_weights.values()],
        }
    )
    scores = model.assess(pa.array(texts), lexicon).field("score").to_pylist()
    assert scores == pytest.approx(
        [
            reference_toxicity_score(text, term_weights, model.coefficients)
            for text in texts
        ]
    )


@pytest.mark.parametrize(("abusive", "harmless"), ABUSIVE_AND_HARMLESS)
def test_built_in_model_uses_clause_context(abusive, harmless):
    assert score(abusive) >= 0.5 and score(harmless) < 0.3


def test_model_trained_on_sample_labels_uses_clause_context(spark, data_dir):
    model = queries.train_toxicity_model(spark, data_dir.replace("sf0.01", "sf0.1"))
    docs_df = make_documents_df(
        spark, [(0, text) for pair in ABUSIVE_AND_HARMLESS for text in pair]
    )
    scores = dict(score_toxicity(docs_df, model).select("doc.text", "score").collect())
    assert [
        pair
        for pair in ABUSIVE_AND_HARMLESS
        if scores[pair[0]] < 0.5 or scores[pair[1]] >= 0.3
    ] == []


def test_learns_rare_insults_among_many_more_frequent_terms(spark):
    # Toxic documents use each of 150 insults 20 times and each of 30,000 ordinary words (170,000 terms) 27 times.
    repeated_word_sql = (
        "repeat(concat(left(md5(string((id DIV 2 * 90 + n) % 30000)), 9), ' '), 3)"
    )
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"transform(sequence(1, 90), n -> {repeated_word_sql}) AS words"
    )
    insult_sql = (
        "IF(doc_id % 2 = 1, concat('zz', left(md5(string(doc_id DIV 2 % 150)), 7)), '')"
    )
    docs_df = docs_df.selectExpr(
        "doc_id",
        f"concat(array_join(words, concat(doc_id, ' ')), {insult_sql}) AS text",
    )
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    assert collect_multiset(
        model.lexicon.filter("endswith(term, ' ')"), "left(term, 2)"
    ) == {("zz",): 150}


def test_uninformative_labels_cause_no_false_positives(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 30, vocabulary=50)) for doc_id in range(600)
    ] + [(600, None), (601, "")]
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df, labels(spark, [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(600)])
    )
    assert (
        drop_toxic(docs_df, model).count()
        == drop_toxic(docs_df, model, threshold=0).count()
        == 602
    )


def test_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(600):
        words = make_random_text(doc_id, 80, vocabulary=2000).split()
        for pos in rng.sample(range(80), 3) if doc_id % 7 == 0 else ():
            words[pos] = f"Grömf{rng.randrange(500)}."
        rows.append((doc_id, " ".join(words)))
    near_duplicates = [
        (doc_id, f"{make_random_text(-1, 200)} grömf1 {doc_id}")
        for doc_id in range(1000, 1040)
    ]
    label_rows = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    label_rows += [
        (0, 0),
        (0, 1),
        (None, 1),
        (1, None),
        (900, 1),
        (901, 0),
        (905, 0),
        (907, 0),
        (12345, 1),
    ]
    docs_df = make_documents_df(
        spark,
        rows
        + near_duplicates
        + make_edge_case_documents()
        + [(2000, make_random_text(-1, 200))],
    )
    model = fit_toxicity(docs_df, labels(spark, label_rows))

    filtered_df = drop_toxic(docs_df, model).filter(
        "doc_id IS NULL OR doc_id NOT BETWEEN 1000 AND 1040"
    )
    assert filtered_df.columns == docs_df.columns
    clean_rows = (
        [row for row in rows if row[0] % 7]
        + make_edge_case_documents()
        + [(2000, make_random_text(-1, 200))]
    )
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)
    no_broadcast_model = fit_toxicity(
        docs_df.repartition(5), labels(spark, label_rows), broadcast_terms=0
    )
    assert no_broadcast_model.coefficients == model.coefficients
    assert collect_multiset(
        score_toxicity(docs_df, no_broadcast_model, broadcast_terms=0), "*"
    ) == collect_multiset(score_toxicity(docs_df, model), "*")


def test_falls_back_to_built_in_model_without_labels(spark):
    rows = [(1, "You idiot"), (1, "You idiot"), (None, None), (2, "")]
    docs_df = make_documents_df(spark, rows)
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, [])))
    assert collect_multiset(scored_df, "doc_id", "score") == Counter(
        (doc_id, score(text or "")) for doc_id, text in rows
    )
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, labels(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_scores_text_with_invalid_utf8(spark):
    # The invalid bytes are synthetic test data.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'FFC3'), ' you idiot') AS text"
    )
    assert score_toxicity(docs_df, BUILT_IN).first().score > 0.5
