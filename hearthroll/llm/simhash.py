"""Near-duplicate document detection using SimHash and a pivot table of Hamming distances.

Text is tokenized on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle forms a single shingle. A
text that is null or has no words gets fingerprint 0 and is matched like any other. Tied bit votes resolve to 0. Every
input row produces an output row, including duplicates. Null ids sort last, so ``component_id`` is null only if all ids
in the group are null. Empty input produces empty output. Each text is processed in full by a single task, using memory
proportional to its length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, over, aggregate_by, union_all
from hearthroll.llm.arrays import (
    Batches,
    chunks,
    columns_to_numpy,
    is_run_start,
    parent_indices,
    concat_ranges,
    splitmix64,
    build_spanning_edges,
    rebatch_by_key,
)
from hearthroll.llm.frames import (
    DOC_KEY_COLUMNS,
    distilled,
    texts_of,
    join_findings,
    exclude_documents,
)
from hearthroll.llm.words import Words
from hearthroll.scale.components import label_components
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

HASH_SEED = 42
PIVOTS = splitmix64(np.arange(1, 33, dtype=np.uint64))


@distilled
def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 1024,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest document id in its near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. ``group_size`` is the
    group's row count, and ``is_first`` flags its representative document. ``cell_size`` limits the number of
    fingerprints compared in one cell and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "Shingles need a word, and the distance must be from 0 to 63 bits"
        )
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed_docs = materialize(
        texts_of(docs).mapInArrow(
            fingerprint_fn, "doc_id long, doc_key long, fingerprint long"
        ),
        "prints",
    )
    first_doc_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, doc_key))"
    fingerprints = materialize(
        aggregate_by(
            hashed_docs, ["fingerprint"], first=first_doc_expr, copies="count(*)"
        ),
        "prints",
    )

    edges = _find_near_duplicate_edges(
        fingerprints.select("fingerprint"),
        max_distance,
        max(cell_size, 2**max_distance),
    )
    components = label_components(fingerprints.selectExpr("fingerprint AS node"), edges)
    roots = components.selectExpr("node AS fingerprint", "root")
    with_roots = materialize(fingerprints.join(roots, "fingerprint"), "roots")
    groups = aggregate_by(
        with_roots, ["root"], first="min(first)", group_size="sum(copies)"
    ).filter("group_size > 1")
    groups = materialize(groups, "groups")
    group_lookup = lookup_join(
        with_roots.select("fingerprint", "root"), groups, ["root"], ["fingerprint"]
    )
    group_lookup = materialize(group_lookup.filter("group_size > 1"), "groups")
    return lookup_join(
        hashed_docs, group_lookup, ["fingerprint"], ["doc_key"]
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "first IS NULL OR (first.doc_id <=> doc_id AND first.doc_key = doc_key) AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the input row with the smallest id in each group, unchanged. Ties are broken by row hash."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    representatives = aggregate_by(
        groups.filter("is_first AND group_size > 1"), DOC_KEY_COLUMNS, copies="count(*)"
    )
    duplicate_keys = materialize(representatives.filter("copies > 1"), "repeated")
    unique_docs = exclude_documents(
        docs, union_all(groups.filter("NOT is_first"), duplicate_keys)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    row_number_expr = f"row_number() {over(DOC_KEY_COLUMNS, 'xxhash64(string(doc))')}"
    return unique_docs.union(
        with_columns(
            join_findings(docs, duplicate_keys, "left_semi"), n=row_number_expr
        )
        .filter("n = 1")
        .select("doc.*")
    )


def _compute_fingerprints(
    batches: Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    for chunk in chunks(batches, limit=1 << 19):
        words = Words.of(chunk["text"])
        normalized, offsets = words.single_spaced()
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        doc_idx, first_word = parent_indices(shingle_counts), concat_ranges(
            words.bounds[:-1], shingle_counts
        )
        ends = (
            offsets[np.minimum(first_word + shingle_words, words.bounds[doc_idx + 1])]
            - 1
        )
        shingles = (
            normalized[start:end]
            for start, end in zip(offsets[first_word].data, ends.data)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(first_word),
        )

        histograms = (
            np.bincount(doc_idx * 256 + byte, minlength=256 * len(chunk))
            for byte in hashes[:, None].view("u1").T
        )
        votes = np.hstack(
            [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
        )
        fingerprints = (
            np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )
        yield chunk.select(DOC_KEY_COLUMNS).append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return edges that connect all distinct fingerprints within ``max_distance`` of each other.

    All fingerprints start in one cell. An oversized cell is split by assigning its varying bits round-robin to
    ``max_distance + 1`` bands, giving one cell per band and value. Near duplicates match on at least one band, so they
    still share a cell. This repeats until no cell is oversized, which also splits large near-duplicate clusters.
    """
    num_bands = max_distance + 1
    varying_mask_expr = "bit_or(fingerprint) ^ bit_and(fingerprint)"
    varying_bits_expr = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    masks_expr = f"""transform(sequence(0, {max_distance}), part -> aggregate(
        filter({varying_bits_expr}, (bit, i) -> i % {num_bands} = part), ~varying, (mask, bit) -> mask | shiftleft(1L, bit)))"""
    members = fingerprints.selectExpr("fingerprint", "0L AS mask")
    leaf_cells = []
    while True:
        members = with_columns(members, shared="fingerprint & mask")
        cell_stats = aggregate_by(
            members, ["mask", "shared"], n="count(*)", varying=varying_mask_expr
        ).filter(f"n > {cell_size}")
        oversized_cells = materialize(
            cell_stats.selectExpr("mask", "shared", f"{masks_expr} AS masks"), "cells"
        )
        if oversized_cells.isEmpty():
            break
        with_masks = lookup_join(
            members, oversized_cells, ["mask", "shared"], ["fingerprint"]
        )
        leaf_cells.append(with_masks.filter("masks IS NULL"))
        members = materialize(
            with_masks.selectExpr("fingerprint", "explode(masks) AS mask").distinct(),
            "cells",
        )
    assignments = union_all(members, *leaf_cells).selectExpr(
        "xxhash64(mask, shared) AS cell", "fingerprint"
    )
    search_fn = partial(_search_cells, max_distance=max_distance)
    return (
        assignments.repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(search_fn, "a long, b long")
    )


def _search_cells(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges within each cell, pruning candidate pairs with the triangle inequality.

    The difference between two fingerprints' distances to a pivot is a lower bound on their own distance. Sorting by
    the first pivot limits each row's candidates to a window. The other pivots prune nearly all of those pairs, and
    the exact Hamming distance is computed only for the rest.
    """
    for batch in rebatch_by_key(batches, "cell"):
        cells, fingerprints = columns_to_numpy(batch, "cell", "fingerprint")
        pivot_distances = np.bitwise_count(
            PIVOTS[:, None] ^ fingerprints.view(np.uint64)
        ).astype(np.int8)
        sort_key = np.cumsum(is_run_start(cells)) * 256 + pivot_distances[0]
        order = np.argsort(sort_key)
        sort_key = sort_key[order]
        fingerprints = fingerprints[order]
        pivot_distances = pivot_distances[1:].take(order, axis=1)

        active_idx, pairs = np.arange(len(sort_key)), []
        for gap in count(1):
            active_idx = active_idx[active_idx + gap < len(sort_key)]
            candidates = active_idx = active_idx[
                sort_key[active_idx + gap] - sort_key[active_idx] <= max_distance
            ]
            for distances in pivot_distances:
                candidates = candidates[
                    np.abs(distances[candidates] - distances[candidates + gap])
                    <= max_distance
                ]
                if not len(candidates):
                    break
            hamming_distances = np.bitwise_count(
                (fingerprints[candidates] ^ fingerprints[candidates + gap]).view(
                    np.uint64
                )
            )
            pairs.append(
                candidates[hamming_distances <= max_distance] + np.array([[0], [gap]])
            )
            if not len(active_idx):
                break
        yield build_spanning_edges(fingerprints, *np.hstack(pairs))
