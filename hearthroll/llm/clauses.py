"""Executor-side clause segmentation and grammar-based scoring of potentially abusive clauses.

A clause ends at a sentence boundary, semicolon or newline. Quotation marks are paired within a line and may span
clauses. An unmatched one, such as an inch mark, does not open a quotation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthroll.llm.arrays import to_matrix, run_bounds
from hearthroll.llm.clause_grammar import (
    INSULT,
    LEARNED,
    OTHER,
    QUOTE,
    VIOLENCE,
    WORDS_BY_SYMBOL,
    AbuseScores,
    Transducer,
)
from hearthroll.llm.words import SPLIT_AT_PUNCTUATION, Words

# Terms are prefixes of these lengths, taken from a word plus a trailing space, so the longest match whole words.
TERM_LENGTHS = (4, 5, 6, 7, 8, 40)
# A lexicon may hold several versions of its weights, and each text is scored with one of them.
LEXICON_SCHEMA = pa.schema({"term": pa.string(), "weights": pa.list_(pa.float64())})

_CLAUSE_END, _LINE_END = "\x01", "\x02"
_TOKENIZER_TABLE = bytes(
    byte if byte in b'"\x01\x02' else mapped
    for byte, mapped in enumerate(SPLIT_AT_PUNCTUATION)
)
_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_SYMBOL.items() for word in words.split()
}
_SYMBOL_BY_WORD |= {_CLAUSE_END: OTHER, _LINE_END: OTHER}


def score_texts(
    texts: pa.Array, grammar: Transducer, lexicon: pa.Table, versions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's `AbuseScores` summed over clauses, its abusive clause count ``n_clauses``, and ``n_words``."""
    words, token_ids, vocabulary = _tokenize(texts)
    built_in_idx = (
        pc.index_in(vocabulary, pa.array(list(_SYMBOL_BY_WORD)))
        .fill_null(-1)
        .to_numpy()[:, None]
    )
    learned_weights = _lookup_learned_weights(
        vocabulary, lexicon, versions.max(initial=0) + 1
    )
    symbols = np.where(
        built_in_idx >= 0,
        np.array(list(_SYMBOL_BY_WORD.values()))[built_in_idx],
        np.where(learned_weights > 0, LEARNED, OTHER),
    )
    weights = np.where(built_in_idx >= 0, 1.0, learned_weights)

    clause_ends, line_ends, quotes = (
        np.flatnonzero(token_ids == pc.index(vocabulary, marker).as_py())
        for marker in (_CLAUSE_END, _LINE_END, '"')
    )
    line_bounds = np.sort(np.append(words.bounds, line_ends))
    quote_offsets = run_bounds(np.searchsorted(line_bounds, quotes, "right"))
    unmatched_idx = quote_offsets[1:][np.diff(quote_offsets) % 2 == 1] - 1
    is_unmatched_quote = np.isin(np.arange(len(token_ids)), quotes[unmatched_idx])
    quotes = np.delete(quotes, unmatched_idx)

    clause_bounds = np.sort(np.append(line_bounds, clause_ends))
    triggers = np.flatnonzero(
        np.isin(symbols, (INSULT, LEARNED, VIOLENCE)).any(axis=1)[token_ids]
    )
    clause_idx = np.unique(np.searchsorted(clause_bounds, triggers, "right") - 1)
    text_idx = np.searchsorted(words.bounds, clause_bounds[clause_idx], "right") - 1
    scores = np.zeros((len(clause_idx), len(AbuseScores._fields)))
    for clause_scores, start, end, version in zip(
        scores,
        clause_bounds[clause_idx],
        clause_bounds[clause_idx + 1],
        versions[text_idx],
    ):
        clause_tokens = token_ids[start:end]
        open_quotes = np.searchsorted(quotes, start) % 2
        clause_symbols = np.where(
            is_unmatched_quote[start:end], OTHER, symbols[clause_tokens, version]
        )
        clause_scores[:] = grammar.weigh(
            [QUOTE] * open_quotes + clause_symbols.tolist(),
            [1] * open_quotes + [*weights[clause_tokens, version]],
        )

    totals = {
        field: np.bincount(text_idx, values, len(texts)).astype(float)
        for field, values in zip(AbuseScores._fields, scores.T)
    }
    n_delimiters = sum(
        np.diff(np.searchsorted(positions, words.bounds))
        for positions in (clause_ends, line_ends)
    )
    return totals | {
        "n_clauses": np.bincount(text_idx[scores.any(axis=1)], minlength=len(texts)),
        "n_words": words.counts - n_delimiters,
    }


def count_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return sparse term frequencies as (text indices, term indices, counts, term dictionary)."""
    words, token_ids, vocabulary = _tokenize(texts)
    terms = _extract_terms(vocabulary).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(len(TERM_LENGTHS), -1)
    is_new_prefix = np.diff(term_ids, axis=0, prepend=-1) != 0
    packed_pairs = np.sort(
        (words.text_numbers() << 32 | term_ids.take(token_ids, axis=1))[
            is_new_prefix.take(token_ids, axis=1)
        ]
    )
    bounds = run_bounds(packed_pairs)
    return (
        *np.divmod(packed_pairs[bounds[:-1]], 1 << 32),
        np.diff(bounds),
        terms.dictionary,
    )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the tokens (including quotation marks and clause delimiters), their ids, and the lowercase vocabulary."""
    texts = pc.replace_substring_regex(texts, '["“”„«»]', ' " ')
    texts = pc.replace_substring_regex(texts, "[.!?;…。！？]+", f" {_CLAUSE_END} ")
    texts = pc.replace_substring(texts, "\n", f" {_LINE_END} ")
    texts = pc.replace_substring_regex(
        texts, "[\u00a0-¿\u2000-\u206f\u3000-\u303f]+", " "
    )
    words = Words.of(texts, _TOKENIZER_TABLE)
    token_ids, vocabulary = words.encode()
    return words, token_ids, pc.utf8_lower(vocabulary.cast(pa.string()))


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the prefix terms of all words, concatenated in `TERM_LENGTHS` order."""
    padded_words = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, length) for length in TERM_LENGTHS]
    )


def _lookup_learned_weights(
    words: pa.Array, lexicon: pa.Table, n_versions: int
) -> np.ndarray:
    """Return each word's maximum term weight for each lexicon version."""
    if not len(lexicon):
        return np.zeros((len(words), n_versions))
    lexicon_idx = (
        pc.index_in(_extract_terms(words), lexicon["term"])
        .fill_null(-1)
        .to_numpy()
        .reshape(len(TERM_LENGTHS), -1)
    )
    return np.vstack([to_matrix(lexicon["weights"], n_versions), np.zeros(n_versions)])[
        lexicon_idx
    ].max(axis=0)
