"""Join a tokenized corpus to a word lookup table of any size.

The corpus is materialized once, in dictionary-encoded blocks. Each block holds its distinct words and, for each token,
an index (slot) into them. A small lookup table is broadcast. A larger one is hash-partitioned together with the blocks'
distinct words, and the matched values are shuffled back to their blocks. Each block looks up a word only once, however
often it occurs, so frequent words do not become hot keys.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, union_all
from hearthroll.llm.arrays import (
    Batches,
    binary_array,
    byte_view,
    chunks,
    list_array,
    run_bounds,
    rebatch_by_key,
)
from hearthroll.llm.compression import compress_ints, decompress_ints
from hearthroll.llm.frames import broadcast_model
from hearthroll.llm.words import SPACE, Words
from hearthroll.scale.joins import estimated_bytes
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize

BLOCK_BYTES = 8 << 20
MAX_BROADCAST_BYTES = 8 << 20
STORED_BYTES_PER_SHARD = 16 << 20
MISSING_VALUE = -1

_SHARDED_WORDS_SCHEMA = "shard int, block long, words binary, numbers binary"


class Block(NamedTuple):
    """Dictionary-encoded texts. ``lengths`` are word counts; ``slots`` index ``words`` and their lookup ``values``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    slots: np.ndarray
    words: pa.Array
    values: np.ndarray

    def sequence(self, values_by_slot: np.ndarray, end_marker: int) -> np.ndarray:
        """Expand one value per distinct word into one per token, inserting ``end_marker`` after each text."""
        return np.insert(
            values_by_slot[self.slots], np.cumsum(self.lengths), end_marker
        )


class BlockReader(NamedTuple):
    """A DataFrame to map over, and the function that decodes one of its partitions into blocks."""

    rows: DataFrame
    blocks: Callable[[Batches], Iterator[Block]]


def store_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize each ``text`` and materialize the words in blocks, along with their ``doc_id``."""

    def encode_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=BLOCK_BYTES):
            words = Words.of(chunk["text"])
            chunk_bounds = np.array([0, len(chunk)])
            slots, vocabulary = words.encode()
            columns = {
                "doc_ids": list_array(chunk["doc_id"], chunk_bounds),
                "lengths": list_array(words.counts, chunk_bounds),
            }
            yield pa.record_batch(
                {
                    **columns,
                    "slots": [compress_ints(slots)],
                    "words": _join_words(vocabulary, [0, -1]),
                }
            )

    blocks = texts.mapInArrow(
        encode_blocks,
        "doc_ids array<long>, lengths array<long>, slots binary, words binary",
    )
    return materialize(
        with_columns(blocks, block="monotonically_increasing_id()"), "blocks"
    )


def read_blocks(blocks: DataFrame) -> BlockReader:
    """Read blocks without a lookup table: all values are `MISSING_VALUE`."""
    return BlockReader(
        blocks,
        lambda batches: (
            _unpack_block(batch, row_index)
            for batch in batches
            for row_index in range(len(batch))
        ),
    )


def read_blocks_with_lookup(
    blocks: DataFrame, table: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> BlockReader:
    """Read blocks with the long ``value`` of each ``word`` looked up in a materialized table.

    The broadcast and shuffle plans give the same result.
    """
    spark = blocks.sparkSession
    unpack_blocks = read_blocks(blocks).blocks
    table_bytes = table.selectExpr("sum(length(word) + 12)").first()[0] or 0
    if table_bytes <= broadcast_bytes:
        table_broadcast = broadcast_model(
            spark, table.select("word", "value").toArrow().combine_chunks()
        )
        return BlockReader(
            blocks,
            lambda batches: map(
                partial(_with_broadcast_values, table=table_broadcast),
                unpack_blocks(batches),
            ),
        )

    shards = max(
        (estimated_bytes(blocks) + table_bytes) // STORED_BYTES_PER_SHARD,
        task_count(spark),
    )

    def shard_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(row_index, 1)
            for batch in batches
            for row_index in range(len(batch))
        ):
            words = _split_words(row["words"])
            yield _shard_words(
                words,
                np.arange(len(words), dtype=np.int32),
                row["block"][0].as_py(),
                shards,
            )

    def shard_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _shard_words(
                batch["word"], batch["value"].to_numpy(), MISSING_VALUE, shards
            )
            for batch in batches
        )

    sharded_words = (
        blocks.select("block", "words")
        .mapInArrow(shard_requests, _SHARDED_WORDS_SCHEMA)
        .union(table.mapInArrow(shard_entries, _SHARDED_WORDS_SCHEMA))
    )
    lookup_results = sharded_words.repartitionById(shards, "shard").mapInArrow(
        _resolve_lookup_requests, "block long, asked binary, found binary"
    )
    return BlockReader(
        union_all(blocks, lookup_results)
        .repartition(shards, "block")
        .sortWithinPartitions("block"),
        _with_lookup_results,
    )


def _join_words(words: pa.Array, bounds: np.ndarray | list[int]) -> pa.Array:
    """Concatenate the words between consecutive bounds into one value, with a space after each word."""
    data, offsets = byte_view(pc.binary_join_element_wise(words, b"", b" "))
    return binary_array(data, offsets[bounds])


def _split_words(joined_words: pa.Array) -> pa.Array:
    data = byte_view(joined_words)[0]
    ends = np.flatnonzero(data == SPACE)
    return binary_array(data[data != SPACE], np.append(0, ends - np.arange(len(ends))))


def _unpack_block(batch: pa.RecordBatch, row_index: int) -> Block:
    lengths = batch["lengths"][row_index].values.to_numpy()
    words = _split_words(batch["words"].slice(row_index, 1))
    slots = decompress_ints(batch["slots"][row_index].as_buffer(), lengths.sum())
    return Block(
        batch["doc_ids"][row_index].values,
        lengths,
        slots,
        words,
        np.full(len(words), MISSING_VALUE),
    )


def _lookup_values(words: pa.Array, keys: pa.Array, values: np.ndarray) -> np.ndarray:
    return np.append(values, MISSING_VALUE)[
        pc.index_in(words, keys).fill_null(-1).to_numpy()
    ]


def _with_broadcast_values(block: Block, table: Broadcast) -> Block:
    return block._replace(
        values=_lookup_values(
            block.words, table.value["word"], table.value["value"].to_numpy()
        )
    )


def _shard_words(
    words: pa.Array, payloads: np.ndarray, block: int, shards: int
) -> pa.RecordBatch:
    """Hash-partition the words and their payloads, returning one row per non-empty shard."""
    shard_ids = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64)
        % shards
    )
    order = np.argsort(shard_ids, kind="stable")
    bounds = run_bounds(shard_ids[order])
    columns = {
        "words": _join_words(words.take(order), bounds),
        "numbers": binary_array(payloads[order], bounds),
    }
    distinct_shard_ids = shard_ids[order[bounds[:-1]]].astype(np.int32)
    return pa.record_batch(
        {
            "shard": distinct_shard_ids,
            "block": np.full(len(distinct_shard_ids), block),
            **columns,
        }
    )


def _resolve_lookup_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        rows = pa.concat_batches(batches)
        is_request = rows["block"].to_numpy() != MISSING_VALUE
        requests = rows.filter(is_request)
        entries = rows.filter(~is_request)
        values = byte_view(entries["numbers"])[0].view(np.int64)
        results = _lookup_values(
            _split_words(requests["words"]), _split_words(entries["words"]), values
        )
        packed_results = binary_array(results, byte_view(requests["numbers"])[1] // 4)
        yield pa.record_batch(
            {
                "block": requests["block"],
                "asked": requests["numbers"],
                "found": packed_results,
            }
        )


def _with_lookup_results(batches: Batches) -> Iterator[Block]:
    for batch in rebatch_by_key(batches, "block"):
        for start, end in pairwise(run_bounds(batch["block"].to_numpy())):
            rows = batch[start:end]
            block = _unpack_block(
                rows, pc.index(rows["slots"].is_valid(), True).as_py()
            )
            block.values[byte_view(rows["asked"])[0].view(np.int32)] = byte_view(
                rows["found"]
            )[0].view(np.int64)
            yield block
