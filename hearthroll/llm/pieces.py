"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

No piece in the model crosses a whitespace marker, so a marked word has the same token ids in any context. Texts are
split into such chunks, one block of documents at a time. Each block emits lookup requests for its distinct chunks. The
requests are hash-partitioned, so every distinct chunk in the corpus is segmented once, and the ids are joined back to
the chunk positions. Chunks are deduplicated per block and requests are streamed, so frequent words do not become hot
keys and each shard of the table stores only its distinct chunks.

The ids match those of the ``sentencepiece`` library with sampling disabled. Null text is treated as empty and has no
pieces, and invalid UTF-8 is read as the replacement character. Each input row produces one output row, even if it is a
duplicate or has a null id. Other columns are not read, and empty input produces empty output. Each text is encoded in a
single block regardless of length, which takes about twenty times its size in memory.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from hearthroll.functions.sql import with_columns, union_all
from hearthroll.llm.arrays import (
    Batches,
    binary_array,
    byte_view,
    chunks,
    list_array,
    lengths_to_offsets,
    slices_by_weight,
    run_bounds,
)
from hearthroll.llm.compression import compress_ints, decompress_ints
from hearthroll.llm.frames import (
    VALID_TEXT,
    sort_for_determinism,
    broadcast_model,
    texts_of,
)
from hearthroll.scale.parallel import task_count

MARKER = "▁"
BLOCK_BYTES = 12 << 20
TEXT_BYTES_PER_SHARD = 32 << 20
CHUNK_BATCH_SIZE = 1 << 17
REQUEST_BYTES = 4 << 20

# Serialized normalizer specs that override the model's own when appended to its proto. Both disable character mapping
# and preserve whitespace. The first prepends a marker to the text; the second does not.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x01\x20\x00"
_NO_PREFIX_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Chunk terminator: this byte never occurs in valid UTF-8.
_CHUNK_END = b"\xff"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, plus a copy for segmenting chunks that are already normalised and marked."""

    processor: SentencePieceProcessor
    segmenter: SentencePieceProcessor
    is_verbatim: bool
    splits_lines: bool

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load a ``.model`` file on the submitting machine. Relative paths are resolved against ``$TOKENIZER_DIR``."""
        proto = Path(os.environ.get("TOKENIZER_DIR", ""), model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        segmenter, verbatim = (
            SentencePieceProcessor(model_proto=proto + spec)
            for spec in (_NO_PREFIX_NORMALIZER_SPEC, _IDENTITY_NORMALIZER_SPEC)
        )
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if any(MARKER in piece.lstrip(MARKER) or " " in piece for piece in pieces):
            raise ValueError(
                f"{model_file} has pieces that cross white space, so its words cannot be encoded singly"
            )
        splits_lines = "<0x0A>" in pieces and not any("\n" in piece for piece in pieces)
        return cls(
            processor,
            segmenter,
            processor.serialized_model_proto() == verbatim.serialized_model_proto(),
            splits_lines,
        )

    @property
    def end_of_ids(self) -> np.integer:
        """A sentinel outside the vocabulary, in the smallest dtype that also fits every token id."""
        return np.min_scalar_type(self.processor.vocab_size()).type(
            self.processor.vocab_size()
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks. Return them in order, with markers replaced by spaces, and the count per text.

        A chunk starts with a run of markers. A newline is a separate chunk if no piece contains one.
        """
        normalize = (
            (lambda text: text and b" " + text)
            if self.is_verbatim
            else self.processor.normalize
        )
        normalized = map(normalize, texts.cast(pa.large_binary()).to_numpy(False))
        data, starts = byte_view(
            pc.replace_substring(pa.array(normalized, pa.large_binary()), MARKER, " ")
        )
        is_marker = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_boundary[starts] = True
        if self.splits_lines:
            newlines = np.flatnonzero(data == ord("\n"))
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        offsets = np.flatnonzero(is_boundary)
        return binary_array(data, offsets), np.diff(np.searchsorted(offsets, starts))

    def texts_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, returning null if the list is null or contains an invalid id."""

        def decode_ids(ids: np.ndarray | None) -> str | None:
            is_valid = (
                ids is not None
                and ((ids >= 0) & (ids < self.processor.vocab_size())).all()
            )
            return self.processor.decode(ids.astype(np.int32)) if is_valid else None

        return pa.array(
            map(decode_ids, id_lists.to_numpy(zero_copy_only=False)), pa.string()
        )


def encode(
    docs: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, optionally with BOS and EOS ids.

    The input is scanned three times so that chunk indices are shuffled instead of full texts. Pass a materialized
    table: it is an error for the input to change between scans.
    """
    return _encode_documents(
        docs,
        model,
        add_bos,
        add_eos,
        lambda _, id_lists: {"ids": id_lists},
        "ids array<int>",
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, which is null if ``ids`` is null or contains an invalid id."""
    model_bc = broadcast_model(encoded.sparkSession, model)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return model_bc.value.texts_of(id_lists)

    return encoded.withColumn("text", decode_udf("ids"))


def round_trip(
    docs: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = False
) -> DataFrame:
    """Run `encode` and `decode` in one step, to inspect what a model would be trained on.

    Each row has its ``doc_id``, its ``packed_ids`` as little-endian uint32 (the format that training data loaders
    read), and the decoded ``text``.
    """

    def pack_and_decode(
        piece_model: PieceModel, id_lists: pa.Array
    ) -> dict[str, pa.Array]:
        packed = binary_array(
            id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()
        )
        return {"packed_ids": packed, "text": piece_model.texts_of(id_lists)}

    return _encode_documents(
        docs, model, add_bos, add_eos, pack_and_decode, "packed_ids binary, text string"
    )


def _encode_documents(
    docs: DataFrame,
    model: PieceModel,
    add_bos: bool,
    add_eos: bool,
    build_columns: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Encode each row, returning its ``doc_id`` and the columns from ``build_columns(model, id_lists)``."""
    bos_ids = [model.processor.bos_id()] * add_bos
    eos_ids = [model.processor.eos_id()] * add_eos
    if -1 in bos_ids + eos_ids:
        raise ValueError("The model has no begin or end id")
    spark, texts = docs.sparkSession, texts_of(docs)
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    shards = max(total_bytes // TEXT_BYTES_PER_SHARD, task_count(spark))
    model_bc = broadcast_model(spark, model)

    rows = with_columns(
        sort_for_determinism(texts), text=VALID_TEXT, part="spark_partition_id()"
    )
    build_requests, pack_positions = (
        partial(fn, model=model_bc, shards=shards)
        for fn in (_build_requests, _pack_positions)
    )
    requests = rows.mapInArrow(
        build_requests, "block binary, shard int, chunks binary"
    ).repartitionById(shards, "shard")
    responses = requests.mapInArrow(
        partial(_segment_distinct_chunks, model=model_bc),
        "block binary, shard int, ids binary",
    )
    positions = rows.mapInArrow(
        pack_positions,
        "block binary, doc_ids array<long>, counts array<long>, slots binary",
    )

    def reassemble_block(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, id_lists in _reassemble_documents(
            pa.Table.from_batches(block), model_bc.value.end_of_ids, bos_ids, eos_ids
        ):
            yield pa.record_batch(
                {"doc_id": doc_ids, **build_columns(model_bc.value, id_lists)}
            )

    # Giving the positions their own shuffle gets them planned at the same time as the requests, so both scans use the
    # same file splits even if executors are added or removed while the job runs.
    grouped = union_all(
        *(df.repartition(shards, "block") for df in (positions, responses))
    ).groupBy("block")
    return grouped.applyInArrow(reassemble_block, f"doc_id long, {schema}")


class _Block(NamedTuple):
    """Dictionary-encoded documents: ``slots`` has one index per position into ``distinct`` chunks, sorted by shard."""

    key: bytes
    doc_ids: pa.Array
    counts: np.ndarray
    slots: np.ndarray
    distinct: pa.Array
    shards: np.ndarray


def _build_blocks(batches: Batches, model: PieceModel, shards: int) -> Iterator[_Block]:
    for block_idx, rows in enumerate(chunks(batches, limit=BLOCK_BYTES)):
        text_chunks, counts = model.cut(rows["text"])
        encoded = text_chunks.dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        shard_ids = (hashes % shards).astype(np.int32)
        order = np.argsort(shard_ids, kind="stable")
        key = xxhash.xxh3_128_digest(
            hashes.tobytes(), seed=rows["part"][0].as_py() << 32 | block_idx
        )
        slots = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        yield _Block(
            key,
            rows["doc_id"],
            counts,
            slots,
            encoded.dictionary.take(order),
            shard_ids[order],
        )


def _build_requests(
    batches: Batches, model: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in _build_blocks(batches, model.value, shards):
        data, offsets = byte_view(
            pc.binary_join_element_wise(block.distinct, b"", _CHUNK_END)
        )
        bounds = run_bounds(block.shards)
        keys = pa.repeat(block.key, len(bounds) - 1)
        packed = binary_array(data, offsets[bounds])
        yield pa.record_batch(
            {"block": keys, "shard": block.shards[bounds[:-1]], "chunks": packed}
        )


def _pack_positions(
    batches: Batches, model: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in _build_blocks(batches, model.value, shards):
        slots = compress_ints(block.slots)
        doc_ids, counts = (
            list_array(values, np.array([0, len(values)]))
            for values in (block.doc_ids, block.counts)
        )
        yield pa.record_batch(
            {
                "block": [block.key],
                "doc_ids": doc_ids,
                "counts": counts,
                "slots": [slots],
            }
        )


def _segment_distinct_chunks(
    batches: Batches, model: Broadcast, limit: int = REQUEST_BYTES
) -> Iterator[pa.RecordBatch]:
    """Build one shard of the lookup table incrementally, yielding each request's token ids in chunk order."""
    segmenter = model.value.segmenter
    sentinel = model.value.end_of_ids
    seen = table = pa.array([], pa.binary())
    for requests in _coalesce_requests(batches, limit):
        data, request_starts = byte_view(requests["chunks"])
        chunk_starts = np.append(0, np.flatnonzero(data == ord(_CHUNK_END)) + 1)
        # Dictionary encoding preserves first-seen order, so seen chunks keep their indices and new ones are appended.
        encoded = pa.concat_arrays(
            [seen, binary_array(data, chunk_starts)]
        ).dictionary_encode()
        new_chunks, indices, seen = (
            encoded.dictionary[len(seen) :],
            encoded.indices[len(seen) :],
            encoded.dictionary,
        )
        segmented = (
            segmenter.encode(chunk[:-1]) + [sentinel]
            for chunk in new_chunks.to_numpy(False)
        )
        ids = np.fromiter(chain.from_iterable(segmented), sentinel.dtype)
        table = pa.concat_arrays(
            [
                table,
                binary_array(ids, np.append(0, np.flatnonzero(ids == sentinel) + 1)),
            ]
        )
        data, offsets = byte_view(table.take(indices))
        responses = binary_array(
            data, offsets[np.searchsorted(chunk_starts, request_starts)]
        )
        yield requests.drop_columns("chunks").append_column("ids", responses)


def _coalesce_requests(requests: Batches, limit: int) -> Iterator[pa.RecordBatch]:
    """Coalesce requests into batches of about ``limit`` bytes, since each batch costs a pass over the lookup table."""
    buffer, buffered_bytes = [], 0
    for batch in chunks(requests, "chunks", limit):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _reassemble_documents(
    rows: pa.Table, sentinel: np.integer, bos_ids: list[int], eos_ids: list[int]
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield batches of document ids and token ids for one block, from its positions row and lookup responses."""
    block = rows.filter(rows["shard"].is_null())
    responses = rows.filter(rows["shard"].is_valid()).sort_by("shard")
    doc_ids = pc.list_flatten(block["doc_ids"]).combine_chunks()
    counts = pc.list_flatten(block["counts"]).to_numpy()
    if len(block) != 1 or counts.any() != bool(len(responses)):
        raise ValueError(
            "The documents changed while they were encoded; store them first"
        )

    # Append BOS and EOS as two extra lookup table entries, and insert their indices around each document's slots.
    response_ids = byte_view(responses["ids"].combine_chunks())[0].view(sentinel.dtype)
    ids = np.concatenate(
        [response_ids, [*bos_ids, sentinel, *eos_ids, sentinel]], dtype=np.int32
    )
    ends = np.flatnonzero(ids == sentinel)
    table = binary_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    )
    slots = decompress_ints(block["slots"][0].as_buffer(), counts.sum())
    slots = np.insert(
        slots,
        lengths_to_offsets(counts).repeat(2)[1:-1],
        np.tile([len(table) - 2, len(table) - 1], len(counts)),
    )

    starts = lengths_to_offsets(counts + 2)
    for doc_slice in slices_by_weight(counts + 2, CHUNK_BATCH_SIZE):
        bounds = starts[doc_slice.start : doc_slice.stop + 1]
        data, offsets = byte_view(table.take(slots[bounds[0] : bounds[-1]]))
        yield doc_ids[doc_slice], list_array(
            data.view(np.int32), offsets[bounds - bounds[0]] // 4
        )
