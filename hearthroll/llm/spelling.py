"""Group the spelling variants in a corpus under their canonical forms.

Two words are similar if their Levenshtein distance, measured in code points, is 1. Candidates are generated using a
reduced alphabet (Boytsov, "Indexing methods for approximate dictionary searching", 2011). Letters are hashed to a few
symbols, which keeps the full one-edit neighbourhood of a reduced word small. Reduction never increases edit distance,
so joining the neighbourhoods to the reduced vocabulary has no false negatives. Candidates are then verified against
the original strings.

Null and empty texts produce no words, and null or empty words are ignored. Every row is counted, including duplicates
and rows with a null id, and no other column is read. Texts and words are never truncated, and cost is linear in their
length. Ties are broken by ascending code point order. Empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from hearthroll.functions.sql import (
    with_columns,
    literal,
    over,
    aggregate_by,
    union_all,
)
from hearthroll.llm.arrays import Batches, chunks
from hearthroll.llm.frames import distilled, repartition_small_input
from hearthroll.llm.reduced_words import ReducedWords
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize

LATIN_LETTERS = "A-Za-zÀ-ÿ"
ALPHABET, CROWD = 4, 16

_ASCII_LOWER = """IF(length(word) = octet_length(word), lower(word),
    translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""

# Spark's levenshtein takes quadratic time even with a threshold. For long words, binary search for the common prefix
# instead, skip the edit that must follow it, and check that the remaining suffixes match.
_IS_LONG = "octet_length(word) > 64"
_NEAR_BY_PREFIX = """filter(others, other -> word != other AND aggregate(
    transform(sequence(30, 0), power -> shiftleft(1, power)), 0,
    (same, step) -> same + IF(
        step <= length(word) - same AND substring(word, same + 1, step) = substring(other, same + 1, step), step, 0),
    same -> substring(word, same + IF(length(word) < length(other), 1, 2))
        = substring(other, same + IF(length(other) < length(word), 1, 2))))"""


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, with A-Z lowercased."""
    words_expr = f"regexp_extract_all(string(text), {literal(f'[{letters}]{{{max(min_length, 1)},}}')}, 0)"
    return with_columns(
        repartition_small_input(docs).selectExpr(
            "doc_id", f"explode({words_expr}) AS word"
        ),
        word=_ASCII_LOWER,
    )


@distilled
def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Aggregate word occurrences into one row per distinct ``word`` that meets ``min_length`` and ``min_count``.

    ``n`` is the word's frequency and ``n_near`` is its number of similar words. ``form`` and ``form_n`` are the most
    frequent similar word and its frequency, or null unless that word is at least ``dominance`` times as frequent.
    ``root`` identifies the word's group and is found by following ``form`` transitively.
    """
    if dominance <= 1:
        raise ValueError("A form must be more common than its variants")
    valid_words = occurrences.selectExpr("make_valid_utf8(word) AS word").filter(
        f"length(word) >= {max(min_length, 1)}"
    )
    vocabulary = materialize(
        aggregate_by(valid_words, ["word"], n="count(*)").filter(f"n >= {min_count}"),
        "vocabulary",
    )
    pairs = _find_pairs_iteratively(vocabulary.select("word"), ALPHABET, CROWD)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    candidate_forms = symmetric_pairs.join(vocabulary.toDF("other", "other_n"), "other")
    match_stats = aggregate_by(
        candidate_forms,
        ["word"],
        n_near="count(*)",
        best="min(struct(-other_n AS rarity, other))",
    )
    words = with_columns(
        vocabulary.join(match_stats, "word", "left"),
        best=f"IF(-best.rarity >= {dominance} * n, best, NULL)",
    )
    words = materialize(
        with_columns(words, form="best.other", form_n="-best.rarity").drop("best"),
        "forms",
    )
    with_roots = with_columns(
        words.join(_resolve_roots(words), "word", "left"), root="coalesce(root, word)"
    )
    return with_roots.selectExpr(
        "word", "form", "root", "n", "coalesce(n_near, 0) AS n_near", "form_n"
    )


def find_similar_word_pairs(
    words: DataFrame, alphabet: int = ALPHABET, crowd: int = CROWD
) -> DataFrame:
    """Return the distinct pairs of ``word`` values at edit distance 1, ordered so that ``word`` < ``other``.

    Words are bucketed by reduced word, and a bucket with more than ``crowd`` words is oversized. Comparisons within or
    between oversized buckets are deferred to another pass with twice the alphabet size. No pair is missed, and each
    word is compared with at most ``crowd`` candidates per neighbour, regardless of vocabulary size.
    """
    if alphabet < 2 or crowd < 1:
        raise ValueError(
            "The alphabet needs two symbols, and a reduced word room for one word"
        )
    distinct_words = (
        words.selectExpr("make_valid_utf8(word) AS word")
        .filter("word != ''")
        .distinct()
    )
    return _find_pairs_iteratively(distinct_words, alphabet, crowd)


def _find_pairs_iteratively(words: DataFrame, alphabet: int, crowd: int) -> DataFrame:
    pairs_per_pass = []
    while True:
        keyed_words = words.mapInArrow(
            partial(_reduce_words, alphabet=alphabet),
            "word string, reduced binary, key long",
        )
        keyed_words = materialize(keyed_words, "reduced")
        buckets = materialize(_group_by_reduced_word(keyed_words, crowd), "buckets")
        pairs_per_pass.append(_find_verified_pairs(keyed_words, buckets, alphabet))
        if buckets.filter("is_crowded").isEmpty():
            return union_all(*pairs_per_pass).distinct()
        oversized_buckets = buckets.filter("is_crowded").select("reduced", "is_crowded")
        words = (
            lookup_join(keyed_words, oversized_buckets, ["reduced"], ["word"])
            .filter("is_crowded")
            .select("word")
        )
        alphabet *= 2


def _group_by_reduced_word(keyed_words: DataFrame, crowd: int) -> DataFrame:
    """Collect up to ``crowd + 1`` ``words`` per reduced word, just enough to detect an oversized bucket."""
    capped_words = with_columns(
        keyed_words, place=f"row_number() {over(['key', 'reduced'], 'word')}"
    ).filter(f"place <= {crowd + 1}")
    return aggregate_by(
        capped_words,
        ["key", "reduced"],
        words="collect_list(word)",
        is_crowded=f"count(*) > {crowd}",
    )


def _find_verified_pairs(
    keyed_words: DataFrame, buckets: DataFrame, alphabet: int
) -> DataFrame:
    """Return similar pairs where at least one word's bucket is not oversized. That bucket supplies the candidates."""
    # Repartition explicitly: each row is a few bytes but expands to about a hundred neighbours, so Spark would
    # otherwise assign too many rows to one task.
    sources = buckets.select("reduced").repartition(
        task_count(buckets.sparkSession), "reduced"
    )
    neighbours = sources.mapInArrow(
        partial(_find_neighbours, alphabet=alphabet), "source long, key long"
    )
    edges = neighbours.join(
        buckets.select("key", "is_crowded").hint("shuffle_hash"), "key"
    ).selectExpr(
        "IF(is_crowded, source, key) AS key", "IF(is_crowded, key, source) AS taker"
    )
    edge_words = edges.join(
        buckets.filter("NOT is_crowded").select("key", "words").hint("shuffle_hash"),
        "key",
    )
    candidates = aggregate_by(
        edge_words, ["taker"], others="flatten(collect_list(words))"
    ).withColumnRenamed("taker", "key")
    return _filter_similar_candidates(
        lookup_join(keyed_words, candidates, ["key"], ["word"])
    )


def _filter_similar_candidates(candidates: DataFrame) -> DataFrame:
    """Pair each ``word`` with the candidates in ``others`` that are at edit distance 1.

    A single edit leaves one half of a word unchanged, which rules out most candidates cheaply. Long words are verified
    before the explode so that the loop over the remaining candidates stays in whole-stage codegen.
    """
    with_halves = candidates.selectExpr(
        "word",
        "left(word, length(word) DIV 2) AS head",
        "substring(word, length(word) DIV 2 + 1) AS tail",
        f"IF({_IS_LONG}, {_NEAR_BY_PREFIX}, others) AS others",
    )
    pairs = with_columns(with_halves, other="explode(others)").filter(
        "startswith(other, head) OR endswith(other, tail)"
    )
    verified = pairs.filter(f"{_IS_LONG} OR levenshtein(word, other, 1) = 1")
    return verified.selectExpr(
        "least(word, other) AS word", "greatest(word, other) AS other"
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping, doubling the hop count on each pass."""
    roots = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = materialize(
            lookup_join(roots, roots.toDF("root", "further"), ["root"], ["word"]),
            "roots",
        )
        roots = next_hops.selectExpr("word", "coalesce(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots


def _reduce_words(batches: Batches, alphabet: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "word"):
        reduced = ReducedWords.of(chunk["word"], alphabet)
        yield pa.record_batch(
            {"word": chunk["word"], "reduced": reduced.pack(), "key": reduced.keys()}
        )


def _find_neighbours(batches: Batches, alphabet: int) -> Iterator[pa.RecordBatch]:
    """Yield edges from reduced words to their neighbours. Edges are symmetric, so only the larger key emits them."""
    for chunk in chunks(batches, "reduced"):
        reduced = ReducedWords.unpack(chunk["reduced"], alphabet)
        keys = reduced.keys()
        for word_idx, neighbour_keys in reduced.neighbourhoods():
            should_emit = neighbour_keys <= keys[word_idx]
            yield pa.record_batch(
                {
                    "source": keys[word_idx[should_emit]],
                    "key": neighbour_keys[should_emit],
                }
            )
