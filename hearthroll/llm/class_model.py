"""A class-based n-gram language model (Brown et al., 1992): P(word | past) = P(class | past classes) P(word | class).

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each word's count and class are
stored in a distributed table, so the number of clustered words is unbounded. Out-of-vocabulary words fall back to the
class of their suffix.

A null or empty text yields only the end token. Each text is processed in full by one task, using memory proportional
to its length. Training does not deduplicate rows. Scoring returns one row per input row, regardless of its id. A model
fitted on an empty corpus still produces finite scores, and scoring an empty DataFrame returns no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from hearthroll.functions.sql import aggregate_by
from hearthroll.llm.arrays import Batches, columns_to_numpy, parent_indices
from hearthroll.llm.exchange import (
    Clustering,
    hash_suffixes,
    log_likelihood,
    ngram_indices,
    seed_classes,
)
from hearthroll.llm.frames import (
    COMPRESSION,
    distilled,
    lean_disk,
    broadcast_model,
    texts_of,
)
from hearthroll.llm.word_blocks import (
    MISSING_VALUE,
    MAX_BROADCAST_BYTES,
    read_blocks,
    read_blocks_with_lookup,
    store_blocks,
)
from hearthroll.scale.scratch import materialize, create_temp_folder

PSEUDO_COUNT = 0.5
# Limits on the number and byte length of the words that seed the clustering, to bound driver memory.
SEED_WORDS, SEED_BYTES = 500, 1000
MAX_TRANSITIONS = 1 << 24


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based model. Only ``vocabulary`` (``word``, count ``n``, ``class``) grows with the corpus.

    ``log_transitions[..., a, b]`` is log10 P(b | ..., a) for classes. A word's emission probability is its count
    plus `PSEUDO_COUNT`, divided by the ``class_mass`` of its class, which reserves mass for one unseen word per suffix.
    """

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    ending_classes: np.ndarray
    class_mass: np.ndarray
    log_transitions: np.ndarray


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    order: int = 3,
    min_count: int = 20,
    passes: int = 3,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> ClassModel:
    """Fit the model on all tokens in the documents using exchange clustering.

    Words with at least ``min_count`` occurrences are clustered individually. Rarer words would overfit their few
    contexts, so they are grouped by suffix and reassigned together; ``min_count=1`` clusters every word individually.
    Lookup tables of up to ``broadcast_bytes`` are broadcast. Larger ones are joined, with the same result.
    """
    if (
        min(n_classes - 1, order, passes) < 1
        or n_classes ** max(order, 2) > MAX_TRANSITIONS
    ):
        raise ValueError(
            "A model needs two classes and a pass, and its transitions must fit in memory"
        )
    spark = docs.sparkSession
    path = f"{create_temp_folder(spark, 'vocabulary')}/rows"
    with lean_disk(spark):
        blocks_df = store_blocks(texts_of(docs))
        counts_df = _count_words(blocks_df)
        frequent_words_df = counts_df.filter(f"n >= {min_count}")
        clustering, ngram_counts = _cluster_words(
            blocks_df,
            frequent_words_df,
            n_classes,
            max(order, 2),
            passes,
            broadcast_bytes,
        )
        fill_classes = partial(
            _with_suffix_classes, ending_classes=clustering.ending_classes
        )
        word_classes_df = counts_df.join(clustering.table, "word", "left").mapInArrow(
            fill_classes, "word binary, n long, class long"
        )
        word_classes_df.write.parquet(path, compression=COMPRESSION)
    vocabulary_df = spark.read.schema(word_classes_df.schema).parquet(path)

    words_per_class = np.bincount(
        *columns_to_numpy(
            aggregate_by(vocabulary_df, ["class"], n="count(*)").toArrow(), "class", "n"
        ),
        n_classes,
    )
    tokens_per_class = ngram_counts.reshape(-1, n_classes).sum(axis=0)
    mass = tokens_per_class + PSEUDO_COUNT * (
        words_per_class
        + np.bincount([0, *clustering.ending_classes], minlength=n_classes)
    )
    with np.errstate(divide="ignore"):
        log_transitions = np.log10(
            _witten_bell(
                ngram_counts if order > 1 else tokens_per_class, mass / mass.sum()
            )
        )
    corpus_stats = (
        int(tokens_per_class[0]),
        int(tokens_per_class.sum()),
        int(words_per_class.sum() + (tokens_per_class[0] > 0)),
    )
    return ClassModel(
        vocabulary_df, *corpus_stats, clustering.ending_classes, mass, log_transitions
    )


@distilled
def score_documents(
    docs: DataFrame, model: ClassModel, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute each document's log10 probability ``score``, ``perplexity``, ``n_tokens`` and in-vocabulary ``n_known``.

    ``base_score`` is a baseline: the log10 probability under a unigram model with the same pseudo-count.
    """
    n_classes = len(model.class_mass)
    n_texts = model.n_texts
    lookup_df = model.vocabulary.selectExpr("word", f"n * {n_classes} + class AS value")
    blocks_df, decode_blocks = read_blocks_with_lookup(
        store_blocks(texts_of(docs)), lookup_df, broadcast_bytes
    )
    log_mass = np.log10(np.maximum(model.class_mass, PSEUDO_COUNT))
    log_unigram_mass = math.log10(
        model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1)
    )
    broadcast_params = broadcast_model(
        docs.sparkSession, (model.ending_classes, model.log_transitions - log_mass)
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        ending_classes, log_class_factors = broadcast_params.value
        for block in decode_blocks(batches):
            packed_values = np.where(
                block.values == MISSING_VALUE,
                ending_classes[hash_suffixes(block.words)],
                block.values,
            )
            counts, classes = np.divmod(packed_values, n_classes)
            ngram_idx = ngram_indices(
                block.sequence(classes, 0), n_classes, log_class_factors.ndim
            )
            n_tokens = block.lengths + 1
            counts = block.sequence(counts, n_texts)
            sum_by_doc = partial(np.bincount, parent_indices(n_tokens))
            log_count_sums = sum_by_doc(np.log10(counts + PSEUDO_COUNT))
            log_probs = log_count_sums + sum_by_doc(log_class_factors.take(ngram_idx))
            doc_stats = {
                "doc_id": block.doc_ids,
                "n_tokens": n_tokens,
                "n_known": sum_by_doc(counts > 0).astype(np.int64),
            }
            scores = {
                "base_score": log_count_sums - n_tokens * log_unigram_mass,
                "score": log_probs,
            }
            yield pa.record_batch(
                {**doc_stats, **scores, "perplexity": 10 ** (-log_probs / n_tokens)}
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return blocks_df.mapInArrow(score_batches, schema)


def _count_words(blocks_df: DataFrame) -> DataFrame:
    decode_blocks = read_blocks(blocks_df).blocks

    def count_block_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"word": block.words, "n": np.bincount(block.slots)})
            for block in decode_blocks(batches)
        )

    return materialize(
        aggregate_by(
            blocks_df.mapInArrow(count_block_words, "word binary, n long"),
            ["word"],
            n="sum(n)",
        ),
        "counts",
    )


def _cluster_words(
    blocks_df: DataFrame,
    words_df: DataFrame,
    n_classes: int,
    order: int,
    passes: int,
    broadcast_bytes: int,
) -> tuple[Clustering, np.ndarray]:
    """Return the word clustering and its n-gram counts. A parallel pass is kept only if it improves the likelihood."""
    top_words_df = (
        words_df.filter(f"length(word) <= {SEED_BYTES}")
        .orderBy(desc("n"), "word")
        .limit(SEED_WORDS)
    )
    seeds_df = seed_classes(
        blocks_df, top_words_df.toArrow()["word"].combine_chunks(), n_classes
    )
    seeded_df = words_df.join(broadcast(seeds_df), "word", "left").selectExpr(
        "word", f"coalesce(value, {n_classes}) AS value"
    )
    _, assignments_df = Clustering(
        blocks_df, seeded_df, n_classes, n_classes, broadcast_bytes
    ).exchange()
    best_clustering, best_likelihood = None, -np.inf
    for passes_left in reversed(range(passes)):
        clustering = Clustering(
            blocks_df, assignments_df, n_classes, 1, broadcast_bytes
        )
        if passes_left:
            likelihood, assignments_df = clustering.exchange()
        else:
            ngram_counts = clustering.count_ngrams(order)
            likelihood = log_likelihood(
                ngram_counts.reshape(-1, n_classes, n_classes).sum(axis=0)
            )
        if likelihood <= best_likelihood:
            return best_clustering, best_clustering.count_ngrams(order)
        best_clustering = clustering
        best_likelihood = likelihood
    return best_clustering, ngram_counts


def _with_suffix_classes(
    batches: Batches, ending_classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes = batch["value"].fill_null(
            pa.array(ending_classes[hash_suffixes(batch["word"])])
        )
        yield pa.record_batch(
            {"word": batch["word"], "n": batch["n"], "class": classes}
        )


def _witten_bell(counts: np.ndarray, unigram_probs: np.ndarray) -> np.ndarray:
    """Estimate P(class | history) with Witten-Bell smoothing.

    The more distinct classes follow a history, the more weight goes to the lower-order model.
    """
    if counts.ndim == 1:
        return unigram_probs
    n_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_successors * _witten_bell(counts.sum(axis=0), unigram_probs)) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )
