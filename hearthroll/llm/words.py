"""Tokenize a chunk of texts into words within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hearthroll.llm.arrays import binary_array, lengths_to_offsets, parent_indices

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map separators to spaces. Non-ASCII characters always count as letters.
SPLIT_AT_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The words of several texts, indexed consecutively. Text i spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = SPLIT_AT_SPACE) -> "Words":
        """Tokenize texts using a byte translation table. A null text has no words."""
        encoded_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        data = np.frombuffer(
            b" ".join([b"", *encoded_texts, b""]).translate(table), np.uint8
        )
        is_word_byte = data != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        return cls(data, edges, text_starts, np.searchsorted(edges, text_starts) // 2)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each word in ``data``."""
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each word in ``data``."""
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the vocabulary of distinct words as bytes."""
        words_and_gaps = binary_array(self.data, np.append(self.edges, len(self.data)))
        encoded = words_and_gaps.take(
            np.arange(0, len(self.edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        codes, vocabulary = self.encode()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[codes]

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, and each word's offset in the result."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )
