"""Toxicity scoring based on the clauses matched by a finite-state grammar.

The grammar is fixed. Labelled documents extend its lexicon with insulting words and word stems, in any language, and
calibrate the weight of each abuse category: targeted insults, threats, and untargeted built-in and learned insults.
Most built-in words also have a harmless meaning, so a single isolated match is not evidence of toxicity. A score
depends only on the text.

A text with no matched clause, such as a null or empty one, gets the same low score regardless of the labels. Each input
row produces one output row, regardless of its id. Each text is processed in full by one task, using memory proportional
to its length. Null labels and labels without an id are ignored, and an id with conflicting labels is treated as toxic.
Without labels, the built-in English lexicon and calibration apply. Empty input produces empty output.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, struct, xxhash64

from hearthroll.functions.sql import with_columns, literal, over, aggregate_by
from hearthroll.llm.arrays import Batches, chunks, columns_to_numpy, rolling_hash
from hearthroll.llm.clause_grammar import AbuseScores, Transducer, clause_grammar
from hearthroll.llm.clauses import LEXICON_SCHEMA, count_term_frequencies, score_texts
from hearthroll.llm.frames import (
    VALID_TEXT,
    distilled,
    broadcast_model,
    repartition_small_input,
    texts_of,
)
from hearthroll.llm.words import Words
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

# Cap on a term's frequency within one example, since further occurrences add little information.
MIN_INFORMATIVE_REPEATS = 3
NUM_FOLDS = 5
# Assumed fraction of an insult's occurrences that are in toxic examples, and the prior odds against a term being one.
INSULT_SHARE, TERMS_PER_INSULT = 0.95, 30_000
MIN_TERM_WEIGHT = 0.1
# The intercept (log odds of a text without abuse), and the prior coefficients for each category's amount and density.
CLEAN_LOG_ODDS = -3.5
PRIOR_COEFFICIENTS = (2.0,) * len(AbuseScores._fields) + (1.0,) * len(
    AbuseScores._fields
)
MAX_BROADCAST_TERMS = 200_000

_ASSESSMENT_SCHEMA = ", ".join(
    [
        "score double",
        *(f"{category} double" for category in AbuseScores._fields),
        "n_clauses long, n_words long",
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar, the logistic calibration coefficients, and an optional materialized ``lexicon`` of learned terms."""

    grammar: Transducer = field(default_factory=clause_grammar)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    lexicon: DataFrame | None = None

    def assess(
        self,
        texts: pa.Array,
        terms: pa.Table | None = None,
        versions: np.ndarray | int = 0,
    ) -> pa.StructArray:
        """Return each text's ``score`` from 0 to 1 and its `score_texts` metrics, given the relevant lexicon terms."""
        terms = LEXICON_SCHEMA.empty_table() if terms is None else terms
        metrics = score_texts(
            texts, self.grammar, terms, np.broadcast_to(versions, len(texts))
        )
        score = _sigmoid(
            CLEAN_LOG_ODDS
            + (_extract_features(metrics) * self.coefficients).sum(axis=1)
        )
        return pa.StructArray.from_arrays(
            [score, *metrics.values()], ["score", *metrics]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> ToxicityModel:
    """Fit a model on the documents of at most ``max_examples`` ids that ``labels`` marks as ``toxic`` 1 or 0.

    Near-duplicates count as one example. Every term in the toxic examples that the built-in lexicon misses is scored
    against the clean examples, however rare it is. Calibration uses out-of-fold term weights to avoid label leakage.
    """
    model = ToxicityModel()
    examples = _examples(docs, labels, model, max_examples)
    lexicon = _learn_terms(examples)
    out_of_fold_model = replace(
        model, lexicon=lexicon.selectExpr("term", "blind AS weights")
    )
    scored_examples = _with_assessment(
        examples, VALID_TEXT, "fold", out_of_fold_model, broadcast_terms
    ).select("toxic", "assessment.*")
    group_columns = ["toxic", *AbuseScores._fields, "n_words"]
    samples = aggregate_by(
        scored_examples.filter("n_clauses > 0"), group_columns, n="count(*)"
    ).orderBy(xxhash64(*group_columns))
    coefficients = _fit_calibration(
        dict(
            zip(
                samples.columns,
                columns_to_numpy(
                    samples.limit(max_examples).toArrow(), *samples.columns
                ),
            )
        )
    )
    learned_lexicon = lexicon.filter("weight > 0").selectExpr(
        "term", "array(weight) AS weights"
    )
    return replace(model, coefficients=coefficients, lexicon=learned_lexicon)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, broadcast_terms: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """Return each input row as ``doc``, with its ``doc_id``, ``score`` from 0 to 1, category scores and ``n_clauses``.

    A lexicon of up to ``broadcast_terms`` terms is broadcast. A larger one is joined, with the same result.
    """
    nested_docs = repartition_small_input(docs).select(struct("*").alias("doc"))
    scored_docs = _with_assessment(
        nested_docs, "make_valid_utf8(string(doc.text))", "0L", model, broadcast_terms
    )
    return scored_docs.select("doc", "doc.doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the input rows, unchanged, that score below the threshold or have no matched clause."""
    return (
        score_toxicity(docs, model)
        .filter(f"score < {literal(float(threshold))} OR n_clauses = 0")
        .select("doc.*")
    )


def _with_assessment(
    df: DataFrame,
    text_expr: str,
    version_expr: str,
    model: ToxicityModel,
    broadcast_terms: int,
) -> DataFrame:
    """Add an ``assessment`` column that scores ``text_expr`` with the lexicon weights selected by ``version_expr``."""
    terms, entry_columns = LEXICON_SCHEMA.empty_table(), []
    if model.lexicon is not None and model.lexicon.count() > broadcast_terms:
        df, entry_columns = _with_lexicon_entries(df, text_expr, model.lexicon), [
            "entries"
        ]
    elif model.lexicon is not None:
        terms = model.lexicon.toArrow().combine_chunks()
    model_broadcast = broadcast_model(
        df.sparkSession, (replace(model, lexicon=None), terms)
    )

    @arrow_udf(_ASSESSMENT_SCHEMA)
    def assess(*columns: pa.Array) -> pa.Array:
        (scorer, broadcast_lexicon), assessments = model_broadcast.value, []
        for chunk in chunks(
            [pa.record_batch(list(columns), ["text", "version", *entry_columns])]
        ):
            chunk_lexicon = (
                pa.Table.from_struct_array(chunk["entries"].flatten())
                if entry_columns
                else broadcast_lexicon
            )
            assessments.append(
                scorer.assess(chunk["text"], chunk_lexicon, chunk["version"].to_numpy())
            )
        return pa.concat_arrays(assessments)

    # Mark the UDF nondeterministic so that it runs once per row even if its result is filtered on later.
    return df.withColumn(
        "assessment",
        assess.asNondeterministic()(
            expr(text_expr), expr(version_expr), *entry_columns
        ),
    )


def _with_lexicon_entries(
    df: DataFrame, text_expr: str, lexicon: DataFrame
) -> DataFrame:
    """Add an ``entries`` column with the lexicon entries whose terms occur in each row's text."""

    def extract_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            row_indices, term_indices, _, terms = count_term_frequencies(chunk["text"])
            yield pa.record_batch(
                {
                    "row_no": chunk["row_no"].take(row_indices),
                    "term": terms.take(term_indices),
                }
            )

    df = materialize(
        with_columns(df, row_no="monotonically_increasing_id()"), "numbered"
    )
    row_terms = df.selectExpr("row_no", f"{text_expr} AS text").mapInArrow(
        extract_terms, "row_no long, term string"
    )
    matched_terms = lookup_join(row_terms, lexicon, ["term"], ["row_no"]).filter(
        "weights IS NOT NULL"
    )
    return df.join(
        aggregate_by(
            matched_terms, ["row_no"], entries="collect_list(struct(term, weights))"
        ),
        "row_no",
        "left",
    )


@distilled
def _examples(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, max_examples: int
) -> DataFrame:
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).dropna()
    sampled_labels = (
        aggregate_by(valid_labels, ["doc_id"], toxic="int(max(toxic) > 0)")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    schema = "text string, toxic int, family long, is_missed boolean"
    labelled_texts = with_columns(
        texts_of(docs).join(broadcast(sampled_labels), "doc_id"), text=VALID_TEXT
    )
    examples = labelled_texts.mapInArrow(
        partial(_extract_example_metadata, model=model), schema
    )
    ranked = with_columns(
        examples,
        n=f"row_number() {over(['family', 'toxic'], 'text')}",
        fold=f"pmod(family, {NUM_FOLDS})",
    )
    return ranked.filter("n = 1")


def _extract_example_metadata(
    batches: Batches, model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    """Compute ``is_missed`` and ``family``, a MinHash of five-word shingles that near-duplicates usually share."""
    for chunk in chunks(batches):
        words, assessments = Words.of(chunk["text"]), model.assess(chunk["text"])
        hashes_by_text = np.split(words.hashes(), words.bounds[1:-1])
        min_hashes = [
            (
                rolling_hash(hashes, min(len(hashes), 5)).view(np.int64).min()
                if len(hashes)
                else 0
            )
            for hashes in hashes_by_text
        ]
        is_missed = (
            sum(
                assessments.field(category).to_numpy()
                for category in AbuseScores._fields
            )
            < 1
        )
        columns = {"family": np.array(min_hashes, np.int64), "is_missed": is_missed}
        yield pa.record_batch(
            {"text": chunk["text"], "toxic": chunk["toxic"], **columns}
        )


@distilled
def _learn_terms(examples: DataFrame) -> DataFrame:
    """Return each likely insult's ``term``, its ``weight``, and its out-of-fold weights as ``blind``."""
    count_exprs = {
        f"uses_{cell}": f"sum(IF(cell = {cell}, n, 0))" for cell in range(2 * NUM_FOLDS)
    }
    partial_counts = examples.filter("toxic = 0 OR is_missed").mapInArrow(
        _count_terms, "term string, cell long, n long"
    )
    occurs_in_toxic = f"{' + '.join(list(count_exprs)[1::2])} > 0"
    counts = materialize(
        aggregate_by(partial_counts, ["term"], **count_exprs).filter(
            f"term IS NULL OR {occurs_in_toxic}"
        ),
        "terms",
    )
    totals = counts.filter("term IS NULL").first() or dict.fromkeys(count_exprs, 0)

    def build_weight_expr(held_out_fold: int | None) -> str:
        """Build SQL for the posterior probability that a term is an insult, assuming others follow the base rate."""
        clean_columns, toxic_columns = (
            [
                f"uses_{2 * fold + label}"
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            ]
            for label in (0, 1)
        )
        base_rate = (sum(totals[column] for column in toxic_columns) + 1) / (
            sum(totals[column] for column in clean_columns + toxic_columns) + 2
        )
        base_rate = min(base_rate, INSULT_SHARE)
        neg_log_odds = f"""{literal(math.log(TERMS_PER_INSULT))}
            - ({' + '.join(toxic_columns)}) * {literal(math.log(INSULT_SHARE / base_rate))}
            - ({' + '.join(clean_columns)}) * {literal(math.log((1 - INSULT_SHARE) / (1 - base_rate)))}"""
        return f"IF({neg_log_odds} < {literal(math.log(1 / MIN_TERM_WEIGHT - 1))}, 1 / (1 + exp({neg_log_odds})), 0D)"

    out_of_fold_expr = f"array({', '.join(map(build_weight_expr, range(NUM_FOLDS)))})"
    term_weights = counts.filter("term IS NOT NULL").selectExpr(
        "term", f"{build_weight_expr(None)} AS weight", f"{out_of_fold_expr} AS blind"
    )
    return term_weights.filter("weight + array_max(blind) > 0")


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count each term's occurrences per ``cell`` (``2 * fold + label``). A null term holds the total over all terms."""
    for chunk in chunks(batches, limit=4 << 20):
        text_indices, term_indices, frequencies, terms = count_term_frequencies(
            chunk["text"]
        )
        fold, toxic = columns_to_numpy(chunk, "fold", "toxic")
        flat_indices = term_indices * 2 * NUM_FOLDS + (2 * fold + toxic)[text_indices]
        counts = np.bincount(
            flat_indices,
            np.minimum(frequencies, MIN_INFORMATIVE_REPEATS),
            (len(terms) + 1) * 2 * NUM_FOLDS,
        )
        counts = counts.reshape(-1, 2 * NUM_FOLDS).astype(np.int64)
        counts[-1] = counts.sum(axis=0)
        term_indices, cell_indices = np.nonzero(counts)
        term_values = pa.concat_arrays([terms, pa.nulls(1, pa.string())]).take(
            term_indices
        )
        yield pa.record_batch(
            {
                "term": term_values,
                "cell": cell_indices,
                "n": counts[term_indices, cell_indices],
            }
        )


def _extract_features(metrics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the log-scaled amount and density of each abuse category, ignoring the first isolated built-in word."""
    amounts = np.column_stack(
        [
            np.maximum(metrics[category] - (category == "lone"), 0)
            for category in AbuseScores._fields
        ]
    )
    return np.log1p(
        np.hstack([amounts, 100 * amounts / (metrics["n_words"][:, None] + 50)])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_calibration(samples: Mapping[str, np.ndarray]) -> tuple[float, ...]:
    """Fit a logistic regression by coordinate descent, regularized towards `PRIOR_COEFFICIENTS`.

    Coefficients are constrained to be non-negative, so more abuse never lowers the score.
    """
    features = _extract_features(samples)
    coefficients = np.array(PRIOR_COEFFICIENTS)
    sample_weights = samples["n"]
    for index in [*range(len(PRIOR_COEFFICIENTS))] * 200:
        probabilities = _sigmoid(CLEAN_LOG_ODDS + features @ coefficients)
        feature = features[:, index]
        gradient = (sample_weights * (samples["toxic"] - probabilities)) @ feature - (
            coefficients[index] - PRIOR_COEFFICIENTS[index]
        )
        step = gradient / (
            (sample_weights * probabilities * (1 - probabilities)) @ feature**2 + 1
        )
        coefficients[index] = max(coefficients[index] + np.clip(step, -1, 1), 0)
    return tuple(coefficients.tolist())
