"""Task-local helpers for reduced-alphabet words and their neighbourhoods within edit distance 1.

Each reduced word is keyed by a polynomial hash. A neighbour's key is derived from the word's prefix hashes in constant
time, so a neighbourhood takes space linear in the word length rather than quadratic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthroll.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))


class ReducedWords:
    """A batch of words stored as a flat array of ``symbols`` in ``[0, alphabet)``. Word i starts at ``offsets[i]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, alphabet: int):
        self.symbols = symbols
        self.offsets = offsets
        self.alphabet = alphabet
        self._places = concat_ranges(0, np.diff(offsets))
        self._powers = np.full(self._places.max(initial=0) + 2, _HASH_BASE).cumprod()
        self._digits = symbols.astype(np.uint64) + 1
        self._totals = np.append(
            np.uint64(0), np.cumsum(self._digits * self._powers[self._places])
        )

    @classmethod
    def of(cls, words: pa.Array, alphabet: int) -> "ReducedWords":
        """Reduce words by hashing each code point to a symbol. Each alphabet size uses an independent hash."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(False)).encode("utf-32-le"), np.uint32
        )
        symbols = splitmix64(code_points + np.uint64(alphabet << 32)) % alphabet
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        return cls(symbols.astype(np.min_scalar_type(alphabet)), offsets, alphabet)

    @classmethod
    def unpack(cls, packed: pa.Array, alphabet: int) -> "ReducedWords":
        """Deserialize the output of `pack`."""
        (data, offsets), dtype = byte_view(packed), np.min_scalar_type(alphabet)
        return cls(data.view(dtype), offsets // dtype.itemsize, alphabet)

    def pack(self) -> pa.Array:
        """Serialize to a binary array with one value per word."""
        return binary_array(self.symbols, self.offsets)

    def keys(self) -> np.ndarray:
        """Return the hash key of each word."""
        return np.diff(self._totals[self.offsets]).view(np.int64)

    def neighbourhoods(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, keys) for each word and every single deletion, substitution or insertion applied to it.

        Deleting or inserting anywhere in a run of equal symbols gives the same word, so only the run's start is used.
        """
        lengths = np.diff(self.offsets)
        word_hashes = self.keys().view(np.uint64)
        word_idx = parent_indices(lengths)
        power = self._powers[self._places]
        is_last = self._places == lengths[word_idx] - 1
        prefix = self._totals[:-1] - self._totals[self.offsets[word_idx]]
        suffix = self._totals[self.offsets[word_idx + 1]] - self._totals[1:]
        prev_digits = np.where(self._places > 0, np.roll(self._digits, 1), 0)

        def select(mask: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return word_idx[mask], keys[mask].view(np.int64)

        yield np.arange(len(word_hashes)), word_hashes.view(np.int64)
        yield select(self._digits != prev_digits, prefix + suffix * _HASH_BASE_INVERSE)
        for digit in np.arange(1, self.alphabet + 1, dtype=np.uint64):
            yield select(self._digits != digit, prefix + digit * power + suffix)
            yield select(
                prev_digits != digit,
                prefix + digit * power + (word_hashes[word_idx] - prefix) * _HASH_BASE,
            )
            yield select(
                is_last & (self._digits != digit),
                word_hashes[word_idx] + digit * power * _HASH_BASE,
            )
