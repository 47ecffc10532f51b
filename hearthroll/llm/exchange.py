"""Exchange clustering: reassign each word to the class that maximizes the likelihood of a class bigram model.

The most frequent words are reassigned sequentially (Martin, Liermann and Ney, 1998), because each move significantly
changes the counts. All words are then reassigned in parallel passes against corpus-wide class counts (Uszkoreit and
Brants, 2008). Assignments are stored in a distributed table of ``word`` and ``value``, so vocabulary size is unbounded.

Out-of-vocabulary words fall back to a suffix bucket, which is clustered like a word. Class 0 is reserved for the text
boundary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthroll.llm.arrays import (
    Batches,
    binary_array,
    byte_view,
    is_run_start,
    slices_by_weight,
    run_bounds,
)
from hearthroll.llm.frames import sum_partition_counts
from hearthroll.llm.word_blocks import MISSING_VALUE, Block, read_blocks_with_lookup
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize

SUFFIX_BUCKETS = 2039
SEED_SWEEPS = 4
MAX_BATCH_ELEMENTS = 1 << 20

# A word's profile holds its predecessor class counts, then its successor class counts, then its self-loop count (how
# often it follows itself). Nonzero counts are packed as ``count << _CELL_BITS | cell``.
_CELL_BITS = 14
_PROFILE_SCHEMA = "word binary, value long, profile binary"


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last three bytes of each word into one of `SUFFIX_BUCKETS` buckets."""
    data, offsets = byte_view(words)
    return (
        data[np.maximum(offsets[1:, None] - [1, 2, 3], offsets[:-1, None])]
        @ [1 << 8, 1 << 16, 1 << 24]
        % SUFFIX_BUCKETS
    )


class Clustering:
    """A word-to-class assignment over the training corpus. Class ``n_classes`` means unassigned.

    Attributes:
        table: The class of each word. Suffix buckets are keyed by a tab plus the bucket number, as no word has a tab.
        ending_classes: The class of each suffix bucket, or ``default`` for buckets missing from the table.
    """

    def __init__(
        self,
        blocks: DataFrame,
        table: DataFrame,
        n_classes: int,
        default: int,
        broadcast_bytes: int,
    ):
        self.table = materialize(table, "classes")
        self.ending_classes = np.full(SUFFIX_BUCKETS, default)
        for suffix_row in self.table.filter("startswith(word, X'09')").collect():
            self.ending_classes[int(suffix_row.word)] = suffix_row.value
        self._n_classes, self._reading = n_classes, read_blocks_with_lookup(
            blocks, self.table, broadcast_bytes
        )

    def count_ngrams(self, order: int) -> np.ndarray:
        """Count class n-grams of the given order. Every word must be assigned to a class."""
        (blocks_df, read_blocks), suffix_classes, n_classes = (
            self._reading,
            self.ending_classes,
            self._n_classes,
        )

        def count_partition(batches: Batches) -> Iterator[np.ndarray]:
            for block in read_blocks(batches):
                classes = np.where(
                    block.values == MISSING_VALUE,
                    suffix_classes[hash_suffixes(block.words)],
                    block.values,
                )
                yield np.bincount(
                    ngram_indices(block.sequence(classes, 0), n_classes, order),
                    minlength=n_classes**order,
                )

        return sum_partition_counts(
            blocks_df, count_partition, n_classes**order
        ).reshape([n_classes] * order)

    def exchange(self) -> tuple[float, DataFrame]:
        """Return the current `log_likelihood` and a new table with every word reassigned to its best class."""
        (blocks_df, read_blocks), suffix_classes, size = (
            self._reading,
            self.ending_classes,
            self._n_classes + 1,
        )
        partials = blocks_df.mapInArrow(
            lambda batches: (
                _build_profiles(block, suffix_classes, size)
                for block in read_blocks(batches)
            ),
            _PROFILE_SCHEMA,
        )
        shuffled = partials.repartition(
            max(task_count(blocks_df.sparkSession), len(blocks_df.inputFiles())), "word"
        )
        merged = shuffled.sortWithinPartitions("word").mapInArrow(
            partial(_merge_profiles, size=size), _PROFILE_SCHEMA
        )
        profiles = materialize(merged, "profiles")
        matrix = sum_partition_counts(
            profiles, partial(_count_class_bigrams, size=size), size * size
        ).reshape(size, size)
        movable = profiles.filter("word != X''").repartition(
            task_count(blocks_df.sparkSession), "word"
        )
        return log_likelihood(matrix), movable.mapInArrow(
            partial(_propose_moves, matrix=matrix), "word binary, value long"
        )


def seed_classes(blocks: DataFrame, words: pa.Array, n_classes: int) -> DataFrame:
    """Cluster a small set of ``words`` sequentially, most frequent first, using only the bigrams among them."""
    spark, size = blocks.sparkSession, len(words) + 1
    blocks_df, read_blocks = read_blocks_with_lookup(
        blocks,
        spark.createDataFrame(pa.table({"word": words, "value": np.arange(1, size)})),
    )

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        for block in read_blocks(batches):
            yield np.bincount(
                ngram_indices(
                    block.sequence(block.values % (size + 1), 0), size + 1, 2
                ),
                minlength=n_cells,
            )

    n_cells = (size + 1) ** 2
    bigrams = sum_partition_counts(blocks_df, count_partition, n_cells).reshape(
        size + 1, -1
    )[:-1, :-1]
    classes = np.append(0, 1 + np.arange(len(words)) % (n_classes - 1))
    membership = np.eye(n_classes + 1)[classes]
    off_diag = bigrams - np.diag(bigrams.diagonal())
    matrix = membership.T @ bigrams @ membership
    for word_idx in [*range(1, size)] * SEED_SWEEPS:
        incoming, outgoing = (
            np.bincount(classes, counts, len(matrix))
            for counts in (off_diag[:, word_idx], off_diag[word_idx])
        )
        [best_class] = find_best_classes(
            matrix,
            classes[[word_idx]],
            np.hstack([incoming, outgoing, bigrams[word_idx, word_idx]])[None],
        )
        for class_id, sign in ((classes[word_idx], -1), (best_class, 1)):
            matrix[:, class_id] += sign * incoming
            matrix[class_id] += sign * outgoing
            matrix[class_id, class_id] += sign * bigrams[word_idx, word_idx]
        classes[word_idx] = best_class
    return spark.createDataFrame(pa.table({"word": words, "value": classes[1:]}))


def find_best_classes(
    matrix: np.ndarray, current_classes: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Return the class that maximizes `log_likelihood` for each word, holding all other assignments fixed.

    The first class (text boundary) and the last class (unassigned) are never selected.
    """
    incoming, outgoing, self_loops = np.split(profiles, [len(matrix), -1], axis=1)
    is_current = np.eye(len(matrix))[current_classes]
    diag = matrix.diagonal() - is_current * (incoming + outgoing + self_loops)
    gain = (
        _xlogx(diag + incoming + outgoing + self_loops)
        - _xlogx(diag + incoming)
        - _xlogx(diag + outgoing)
        + _xlogx(diag)
    )
    for counts, context, opposite_context in (
        (matrix, incoming, outgoing),
        (matrix.T, outgoing, incoming),
    ):
        word_idx, context_class = np.nonzero(context)
        delta = context[word_idx, context_class, None]
        is_same_class = context_class == current_classes[word_idx]
        base_counts = counts[context_class] - is_current[word_idx] * delta
        base_counts[is_same_class] -= (opposite_context + is_current * self_loops)[
            word_idx[is_same_class]
        ]
        run_starts = run_bounds(word_idx)[:-1]
        gain[word_idx[run_starts]] += np.add.reduceat(
            _xlogx(base_counts + delta) - _xlogx(base_counts), run_starts
        )
        word_counts = context.sum(axis=1, keepdims=True) + self_loops
        class_totals = counts.sum(axis=0) - is_current * word_counts
        gain -= _xlogx(class_totals + word_counts) - _xlogx(class_totals)
    return 1 + gain[:, 1:-1].argmax(axis=1)


def log_likelihood(matrix: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood from the class bigram counts."""
    return (
        _xlogx(matrix).sum()
        - _xlogx(matrix.sum(axis=0)).sum()
        - _xlogx(matrix.sum(axis=1)).sum()
    )


def ngram_indices(classes: np.ndarray, n_classes: int, order: int) -> np.ndarray:
    """Return the flat index of each token's class n-gram, left-padding each text with the boundary class."""
    indices = classes.astype(np.int32)
    prev_classes = classes.astype(np.int32)
    in_text = True
    for lag in range(1, order):
        prev_classes = np.roll(prev_classes, 1)
        in_text = in_text & (prev_classes != 0)
        indices += prev_classes * in_text * n_classes**lag
    return indices


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _build_profiles(
    block: Block, ending_classes: np.ndarray, size: int
) -> pa.RecordBatch:
    """Build one block's profiles for words, suffix buckets and the text boundary (keyed by the empty word)."""
    vocab = pa.concat_arrays(
        [
            block.words,
            pa.array([*(b"\t%d" % bucket for bucket in range(SUFFIX_BUCKETS)), b""]),
        ]
    )
    classes = np.concatenate([block.values, ending_classes, [0]])
    word_idx = np.arange(len(block.words))
    vocab_idx = np.where(
        block.values == MISSING_VALUE,
        len(word_idx) + hash_suffixes(block.words),
        word_idx,
    )
    tokens = block.sequence(vocab_idx, len(vocab) - 1)
    prev_tokens = np.roll(tokens, 1)
    not_self_loop = prev_tokens != tokens
    context_keys = [
        tokens << _CELL_BITS | np.where(not_self_loop, classes[prev_tokens], 2 * size),
        (prev_tokens << _CELL_BITS | size + classes[tokens])[not_self_loop],
    ]
    keys, counts = np.unique(np.concatenate(context_keys), return_counts=True)
    return _pack_profiles(
        pa.record_batch({"word": vocab, "value": classes}),
        *np.divmod(keys, 1 << _CELL_BITS),
        counts
    )


def _pack_profiles(
    words: pa.RecordBatch, word_idx: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    bounds = run_bounds(word_idx)
    packed = binary_array(counts.astype(np.int64) << _CELL_BITS | cells, bounds)
    return (
        words.select(["word", "value"])
        .take(word_idx[bounds[:-1]])
        .append_column("profile", packed)
    )


def _sum_profiles_by_word(
    batch: pa.RecordBatch, size: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the first row and the summed profile for each word. Rows for the same word must be contiguous."""
    word_idx = batch["word"].dictionary_encode().indices.to_numpy().astype(np.int64)
    width = 2 * size + 1
    data, offsets = byte_view(batch["profile"])
    packed = data.view(np.int64)
    cells = np.repeat(word_idx * width, np.diff(offsets) // 8) + (
        packed & (1 << _CELL_BITS) - 1
    )
    totals = np.bincount(cells, packed >> _CELL_BITS, (word_idx[-1] + 1) * width)
    return batch.filter(is_run_start(word_idx)), totals.reshape(-1, width)


def _split_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    max_rows = max(MAX_BATCH_ELEMENTS // size, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _merge_profiles(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Merge profiles incrementally, so memory per word stays constant regardless of how many blocks contain it."""
    carryover = []
    for batch in _split_batches(batches, size):
        words, totals = _sum_profiles_by_word(
            pa.concat_batches([*carryover, batch]), size
        )
        packed = _pack_profiles(words, *np.nonzero(totals), totals[totals > 0])
        carryover = [packed[-1:]]
        yield packed[:-1]
    yield from carryover


def _count_class_bigrams(batches: Batches, size: int) -> Iterator[np.ndarray]:
    for batch in _split_batches(batches, size):
        membership = np.eye(size)[batch["value"].to_numpy()]
        profiles = _sum_profiles_by_word(batch, size)[1]
        yield (
            membership.T @ profiles[:, size:-1]
            + np.diag(membership.T @ profiles[:, -1])
        ).ravel()


def _propose_moves(batches: Batches, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, len(matrix)):
        current_classes, profiles = (
            batch["value"].to_numpy(),
            _sum_profiles_by_word(batch, len(matrix))[1],
        )
        row_slices = slices_by_weight(
            np.count_nonzero(profiles, axis=1) * len(matrix), MAX_BATCH_ELEMENTS // 8
        )
        best_classes = np.concatenate(
            [
                find_best_classes(matrix, current_classes[rows], profiles[rows])
                for rows in row_slices
            ]
        )
        yield pa.record_batch({"word": batch["word"], "value": best_classes})
