"""Exact and near-duplicate paragraph removal using MinHash LSH.

A paragraph is a line with at least one word shingle. Paragraphs that collide in an LSH band are verified by exact
Jaccard similarity, similar pairs become edges, and only the earliest paragraph in each connected component is kept.
This would miss text pasted into the middle of a line, so any window of ``passage_words`` consecutive words that also
starts at an earlier position is removed too, wherever it occurs.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Occurrences are ordered by id, then by text hash to break
ties, then by position in the text, so duplicates within a document are also removed. Null text is treated as empty.
Rows with a null id are left unchanged and cause no removals elsewhere. Duplicate rows get the same result, and empty
input produces no rows. Each text is read in full by one task, using memory linear in its length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, aggregate_by, union_all
from hearthroll.llm.arrays import (
    Batches,
    byte_view,
    chunks,
    columns_to_numpy,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    range_hashes,
    concat_ranges,
    run_bounds,
    splitmix64,
    rolling_hash,
    build_spanning_edges,
    drop_duplicate_rows,
    rebatch_by_key,
)
from hearthroll.llm.frames import (
    DOC_KEY_COLUMNS,
    bucket_count,
    distilled,
    sort_for_determinism,
    texts_of,
)
from hearthroll.llm.packing import PACKED_SCHEMA
from hearthroll.llm.passages import (
    pack_occurrences,
    mark_duplicates,
    find_repeated_windows,
    build_occurrences,
    winnow,
)
from hearthroll.llm.prefix_filter import find_candidate_nodes
from hearthroll.llm.spans import remove_spans, merge_spans
from hearthroll.llm.words import Words
from hearthroll.scale.components import label_components
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

TEXT_BYTES_PER_BUCKET = 8 << 20

_POSITION_STRUCT = "struct(doc_id, doc_key, start)"


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Deduplication settings. ``recall`` is the minimum collision probability for a pair exactly at the threshold.

    About ``tile_size`` paragraphs of up to a kilobyte are verified together; this setting does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 72
    passage_words: int | None = 50
    tile_size: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that reaches ``recall`` within ``max_hashes``."""
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall must lie between 0 and 1")
        for rows in range(self.max_hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError("This recall needs more hashes")


def remove_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence of each.

    Returns the output of `remove_spans`; pass it to `to_cleaned_documents` to get the corpus. It also includes the
    ``findings`` from `repeated_paragraphs`, which are null for documents with nothing removed.
    """
    return remove_spans(docs, repeated_paragraphs(docs, rules))


@distilled
def repeated_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return the merged byte ``spans`` to remove from each affected document, and the underlying ``findings``.

    A finding is a span with its detection ``method``, 'paragraph' or 'passage'. The two methods' findings may overlap.
    """
    texts_df = texts_of(docs).filter("doc_id IS NOT NULL")
    extract = partial(
        _extract_occurrences,
        rules=rules,
        banding=rules.banding(),
        buckets=bucket_count(texts_df, TEXT_BYTES_PER_BUCKET),
    )
    occurrences_df = mark_duplicates(
        sort_for_determinism(texts_df).mapInArrow(extract, PACKED_SCHEMA)
    )
    occurrences_df = materialize(
        with_columns(occurrences_df, node="monotonically_increasing_id()"), "paragraphs"
    )

    paragraphs_df = occurrences_df.filter("NOT is_copy AND size(bands) > 0")
    members_df = _find_band_collisions(paragraphs_df)
    colliding_df = occurrences_df.drop("bands").join(
        members_df.select("node"), "node", "left_semi"
    )
    partial_matches_df = merge_spans(occurrences_df.filter("is_frayed")).selectExpr(
        *DOC_KEY_COLUMNS, "inline(spans)"
    )
    span_texts_df = _with_text(union_all(colliding_df, partial_matches_df), texts_df)

    candidates_df = span_texts_df.filter("node IS NOT NULL")
    clustered_df = candidates_df.drop("text").join(
        _find_components(members_df, candidates_df.select("node", "text"), rules),
        "node",
    )
    clustered_df = materialize(clustered_df.filter("size > 1"), "linked")
    with_first_position_df = lookup_join(
        clustered_df,
        aggregate_by(clustered_df, ["root"], first=f"min({_POSITION_STRUCT})"),
        ["root"],
        ["node"],
    )
    duplicate_dfs = [
        occurrences_df.filter("is_copy"),
        with_columns(
            with_first_position_df.filter(f"{_POSITION_STRUCT} != first"),
            is_passage="0L",
        ),
    ]
    if rules.passage_words:
        duplicate_dfs.append(
            find_repeated_windows(
                span_texts_df.filter("node IS NULL"), rules.passage_words
            )
        )
    spans_df = merge_spans(union_all(*duplicate_dfs), [*DOC_KEY_COLUMNS, "is_passage"])
    spans_df = spans_df.selectExpr(
        *DOC_KEY_COLUMNS,
        "IF(is_passage = 1, 'passage', 'paragraph') AS method",
        "inline(spans)",
    )
    spans_df = materialize(spans_df, "findings")
    findings_df = aggregate_by(
        spans_df,
        DOC_KEY_COLUMNS,
        findings="sort_array(collect_list(struct(start, end, method)))",
    )
    return merge_spans(spans_df).join(findings_df, DOC_KEY_COLUMNS)


def _extract_occurrences(
    batches: Batches,
    rules: ParagraphDedupConfig,
    banding: tuple[int, int],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield packed paragraph occurrences, with their band hashes, and packed passage occurrences.

    For a paragraph, both the core span and the context span are the paragraph itself.
    """
    for chunk in chunks(batches):
        chunk = drop_duplicate_rows(chunk, *DOC_KEY_COLUMNS)
        words = Words.of(chunk["text"])
        word_hashes = words.hashes()
        shingles = rolling_hash(word_hashes, rules.shingle_words)
        line_spans = _find_line_spans(chunk["text"], words, rules)
        core_spans, context_spans = winnow(
            words, shingles, rules.shingle_words, rules.passage_words
        )
        starts, ends = np.hstack([line_spans, context_spans])
        doc_idx, is_paragraph = (
            np.searchsorted(words.bounds, starts, "right") - 1,
            np.arange(len(starts)) < line_spans.shape[1],
        )

        core_hashes, context_hashes = range_hashes(
            word_hashes, *np.hstack([line_spans, core_spans])
        ), range_hashes(splitmix64(word_hashes), starts, ends)
        next_word_starts = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_starts[doc_idx + 1] - 1,
        )
        byte_spans = [
            words.starts[starts],
            np.where(is_paragraph, next_word_starts, words.ends[ends - 1]),
        ] - words.text_starts[doc_idx]
        paragraphs, passages = (
            build_occurrences(
                chunk.select(DOC_KEY_COLUMNS).take(doc_idx[mask]),
                byte_spans[:, mask],
                core_hashes[mask],
                context_hashes[mask],
                n_bands,
            )
            for mask, n_bands in ((is_paragraph, banding[0]), (~is_paragraph, 0))
        )
        paragraphs["bands"] = _compute_band_hashes(
            shingles,
            line_spans[0],
            line_spans[1] - line_spans[0] - rules.shingle_words + 1,
            *banding,
        )
        yield pack_occurrences(paragraphs, buckets)
        yield pack_occurrences(passages, buckets)


def _find_line_spans(
    texts: pa.Array, words: Words, rules: ParagraphDedupConfig
) -> np.ndarray:
    """Return a (2, n) array of start and end word offsets for the lines with at least one shingle."""
    data, offsets = byte_view(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    bounds = np.union1d(
        words.bounds,
        np.searchsorted(
            words.starts, newlines + np.searchsorted(offsets, newlines, "right")
        ),
    )
    return np.array([bounds[:-1], bounds[1:]])[
        :, np.diff(bounds) >= rules.shingle_words
    ]


def _compute_band_hashes(
    shingles: np.ndarray, first: np.ndarray, counts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Hash each band of each paragraph's MinHash signature, returning one row per paragraph."""
    values = shingles[concat_ranges(first, counts)].astype(np.uint32)
    starts = lengths_to_offsets(counts)[:-1]
    seeds = (
        splitmix64(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(bands, rows, 2)
    )
    hashes = np.empty((len(first), bands), np.uint64)
    permuted = np.empty_like(values)
    for band in range(bands):
        band_hash = np.full(len(first), band << 32, np.uint64)
        for xor_mask, multiplier in seeds[band]:
            np.multiply(
                np.bitwise_xor(values, xor_mask, out=permuted),
                multiplier | 1,
                out=permuted,
            )
            band_hash = splitmix64(band_hash + np.minimum.reduceat(permuted, starts))
        hashes[:, band] = band_hash
    return hashes.view(np.int64)


def _find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the members of each non-singleton ``band`` bucket, deduplicating buckets with identical members.

    Nearly all buckets are singletons. One range-partitioned sort filters them out and also spreads skewed buckets.
    """
    bands_df = paragraphs.selectExpr(
        "node", "1 + (end - start) DIV 1024 AS load", "explode(bands) AS band"
    )
    bands_df = materialize(
        bands_df.orderBy("band", "node").mapInArrow(_drop_singletons, bands_df.schema),
        "bands",
    )
    bucket_aggs = {
        "n": "count(*)",
        "one": "min(node)",
        "all": "bit_xor(xxhash64(node))",
        "total": "sum(load)",
    }
    buckets_df = aggregate_by(
        aggregate_by(bands_df, ["band"], **bucket_aggs).filter("n > 1"),
        ["one", "all", "total"],
        band="min(band)",
    )
    members_df = lookup_join(
        bands_df,
        materialize(buckets_df.select("band", "total"), "buckets"),
        ["band"],
        ["node"],
    )
    return materialize(members_df.filter("total IS NOT NULL"), "members")


def _drop_singletons(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Keep sorted rows that share a band with an adjacent row, plus boundary rows that may match in another batch."""
    for batch in filter(len, batches):
        same_band = np.pad(
            np.diff(batch["band"].to_numpy()) == 0, 1, constant_values=True
        )
        yield batch.filter(same_band[:-1] | same_band[1:])


def _with_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    doc_spans_df = aggregate_by(
        spans, DOC_KEY_COLUMNS, spans="collect_list(struct(node, start, end))"
    )
    extract_expr = "s -> struct(s.node, s.start, s.end, substring(bytes, s.start + 1, s.end - s.start) AS text)"
    joined_df = texts.join(
        materialize(doc_spans_df, "wanted"), DOC_KEY_COLUMNS
    ).selectExpr(*DOC_KEY_COLUMNS, "binary(text) AS bytes", "spans")
    return materialize(
        joined_df.selectExpr(
            *DOC_KEY_COLUMNS, f"inline(transform(spans, {extract_expr}))"
        ),
        "pieces",
    )


def _find_components(
    members: DataFrame, candidates: DataFrame, rules: ParagraphDedupConfig
) -> DataFrame:
    """Return the connected components formed by colliding pairs that meet the similarity threshold.

    Oversized buckets are hash-partitioned into tiles that each include the bucket's most representative member, which
    connects a cluster of near-duplicates in linear time. If a bucket is still disconnected, an exact prefix filter
    prunes the members that cannot gain another edge, and only the remainder is compared across tile pairs.
    """

    def find_edges(cells: DataFrame) -> DataFrame:
        cell_texts_df = (
            cells.select("cell", "node")
            .join(candidates, "node")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        return materialize(
            cell_texts_df.mapInArrow(partial(_verify, rules=rules), "a long, b long"),
            "links",
        )

    def count_tiles(load_col: str) -> str:
        return f"ceil({load_col} / {rules.tile_size})"

    nodes_df = candidates.select("node")
    oversized_df = members.filter(f"total > {rules.tile_size}")
    cells_df = with_columns(
        members,
        cell=f"xxhash64(band, pmod(xxhash64(node, band), {count_tiles('total')}))",
    )
    if oversized_df.isEmpty():
        return label_components(nodes_df, find_edges(cells_df))

    scored_df = oversized_df.join(
        aggregate_by(oversized_df, ["node"], company="sum(total)"), "node"
    )
    representatives_df = aggregate_by(
        scored_df, ["band", "total"], node="max_by(node, struct(company, node))"
    )
    all_cells = f"transform(sequence(0, {count_tiles('total')} - 1), tile -> xxhash64(band, tile))"
    representatives_df = with_columns(representatives_df, cell=f"explode({all_cells})")
    edges_df = find_edges(union_all(cells_df, representatives_df))
    components_df = materialize(label_components(nodes_df, edges_df), "components")

    labelled_df = materialize(
        oversized_df.join(components_df.drop("size"), "node"), "members"
    )
    disconnected_df = aggregate_by(
        labelled_df, ["band"], is_mixed="min(root) != max(root)"
    ).filter("is_mixed")
    disconnected_df = materialize(disconnected_df, "unsettled")
    if disconnected_df.isEmpty():
        return components_df
    labelled_df = lookup_join(labelled_df, disconnected_df, ["band"], ["node"]).filter(
        "is_mixed"
    )
    texts_df = labelled_df.select("node", "root").distinct().join(candidates, "node")
    shingles_df = texts_df.mapInArrow(
        partial(_build_shingle_sets, rules=rules),
        "node long, root long, size long, member long",
    )
    filtered_df = materialize(
        labelled_df.join(
            find_candidate_nodes(materialize(shingles_df, "shingles"), rules.threshold),
            "node",
        ),
        "members",
    )
    if filtered_df.isEmpty():
        return components_df
    return label_components(
        nodes_df, edges_df.union(find_edges(_pair_tiles(filtered_df, rules.tile_size)))
    )


def _pair_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each member to every ``cell`` (tile pair) where it must be compared with others in its bucket.

    Any missing edge has an endpoint outside the bucket's largest component, and an endpoint that can be the smaller of
    a pair. The rarer of these two groups is active: its tiles are paired with all tiles, so passive tiles need not be
    compared with each other.
    """
    component_loads_df = aggregate_by(
        members,
        ["band", "root"],
        load="sum(load)",
        smaller="sum(IF(can_be_smaller, load, 0))",
    )
    load_aggs = {
        "total": "sum(load)",
        "outside": "sum(load) - max(load)",
        "smaller": "sum(smaller)",
    }
    plans_df = aggregate_by(
        component_loads_df,
        ["band"],
        core="max_by(root, struct(load, root))",
        **load_aggs,
    ).selectExpr(
        "band",
        "IF(outside <= smaller, core, NULL) AS core",
        f"ceil(least(outside, smaller) / {tile_size}) AS active",
        f"ceil((total - least(outside, smaller)) / {tile_size}) AS passive",
    )
    joined_df = lookup_join(
        members, materialize(plans_df.filter("active > 0"), "plans"), ["band"], ["node"]
    )
    tiled_df = with_columns(
        joined_df.filter("active > 0"),
        is_active="coalesce(root != core, can_be_smaller)",
    )
    tiled_df = with_columns(
        tiled_df,
        tile="IF(is_active, pmod(xxhash64(node), active), active + pmod(xxhash64(node), passive))",
    )
    paired_df = with_columns(
        tiled_df,
        other="explode(sequence(0, IF(is_active, active + passive, active) - 1))",
    )
    return with_columns(
        paired_df, cell="xxhash64(band, least(tile, other), greatest(tile, other))"
    )


def _hash_shingles(
    texts: pa.Array, rules: ParagraphDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all paragraphs and the shingle count per paragraph."""
    words = Words.of(texts)
    counts = words.counts - rules.shingle_words + 1
    return (
        rolling_hash(words.hashes(), rules.shingle_words)[
            concat_ranges(words.bounds[:-1], counts)
        ],
        counts,
    )


def _build_shingle_sets(
    batches: Batches, rules: ParagraphDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        shingles, counts = _hash_shingles(chunk["text"], rules)
        row_idx = parent_indices(counts)
        shingles = shingles[np.lexsort([shingles, row_idx])].view(np.int64)
        is_first = is_run_start(row_idx, shingles)
        row_idx, (nodes, roots) = row_idx[is_first], columns_to_numpy(
            chunk, "node", "root"
        )
        columns = {
            "node": nodes[row_idx],
            "root": roots[row_idx],
            "size": np.bincount(row_idx)[row_idx],
        }
        yield pa.record_batch({**columns, "member": shingles[is_first]})


def _verify(batches: Batches, rules: ParagraphDedupConfig) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(chunks(batches), "cell"):
        (shingles, counts), (cells, nodes) = _hash_shingles(
            batch["text"], rules
        ), columns_to_numpy(batch, "cell", "node")
        offsets, edges = lengths_to_offsets(counts), []
        for start, end in pairwise(run_bounds(cells)):
            is_similar = (
                _jaccard(shingles[offsets[start] : offsets[end]], counts[start:end])
                >= rules.threshold
            )
            edges.append(
                build_spanning_edges(
                    nodes[start:end], *np.nonzero(np.triu(is_similar, 1))
                )
            )
        yield pa.concat_batches(edges)


def _jaccard(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of a cell's shingle sets using blocked incidence matrix products."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_idx = parent_indices(counts)[order]
    is_first = is_run_start(shingles, row_idx)
    row_idx = row_idx[is_first]
    shingle_freqs = np.diff(run_bounds(shingles[is_first]))
    set_sizes = np.bincount(row_idx)
    intersections = np.zeros((len(counts), len(counts)))
    row_idx = row_idx[np.repeat(shingle_freqs > 1, shingle_freqs)]
    col_idx = parent_indices(shingle_freqs[shingle_freqs > 1])
    for start, end in pairwise(run_bounds(col_idx // 2048)):
        block = np.zeros((len(counts), col_idx[end - 1] % 2048 + 1), np.float32)
        block[row_idx[start:end], col_idx[start:end] % 2048] = 1
        intersections += block @ block.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
