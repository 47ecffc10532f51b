"""Approximate nearest neighbour search by inner product over balanced posting lists (Chen et al., "SPANN", 2021).

The index has two levels of centroids. The top level is fitted on a sample and partitions the vectors into regions, each
hash-partitioned into shards that fit in one task. Each shard fits its own posting lists, so list size is independent of
table size. A vector is assigned to its nearest list and replicated to others that are almost as close. At both levels,
a query traverses a centroid graph and selects the centroids within a distance ratio of the nearest one. The ratios are
tuned against an exact search on a sample of the queries.

Input tables have an integer ``vec_id`` and an array ``embedding``. Rows are ignored if the id is null, or if the vector
is null, all zeros, or contains a null or non-finite value. Short vectors are zero-padded. Duplicate rows count once;
different vectors with the same id are distinct rows. Ties go to the smaller id. Empty input produces no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame

from hearthroll.functions.sql import (
    with_columns,
    literal,
    over,
    aggregate_by,
    union_all,
)
from hearthroll.llm.arrays import (
    Batches,
    list_array,
    to_matrix,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from hearthroll.llm.centroids import (
    CentroidGraph,
    transform_queries,
    paired_distances,
    transform_vectors,
    find_nearest_centroids,
)
from hearthroll.llm.frames import broadcast_model
from hearthroll.llm.posting_lists import PostingLists
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

QUERY_BATCH_SIZE = 512
ELEMENTS_PER_SHARD = 1 << 20
SAMPLES_PER_REGION = 16

_CANDIDATE_SCHEMA = "query_no long, vec_id long, vector_key long, score double"
_PROBE_SCHEMA = (
    "shard int, query_no long, vector array<double>, needed long, closest double"
)
_CENTROIDS, _ROWS, _VISITS = range(3)


class Regions(NamedTuple):
    """Top-level index, bounded by the sample size. Region i covers shards ``shards[i]`` up to ``shards[i + 1]``."""

    graph: CentroidGraph
    sizes: np.ndarray
    shards: np.ndarray

    @property
    def dimension(self) -> int:
        """The maximum number of components in any indexed vector."""
        return self.graph.centroids.shape[1] - 1


@dataclass(frozen=True)
class VectorIndex:
    """The regions, plus materialized tables of each row's ``shard`` and ``lists`` and each shard's list ``centroids``."""

    regions: Regions
    rows: DataFrame
    centroids: DataFrame
    replicas: int


def build_index(
    embeddings: DataFrame,
    list_size: int = 32,
    replicas: int = 4,
    boundary: float = 1.02,
    sample_size: int = 65_536,
    shard_size: int | None = None,
) -> VectorIndex:
    """Fit regions on up to ``sample_size`` distinct vectors and assign rows to posting lists of about ``list_size``.

    Each vector is assigned to up to ``replicas`` lists within ``boundary`` times the distance to its nearest list.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    row_count, dimension, max_norm = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)", f"max({norm_expr})"
    ).first()
    shard_size = shard_size or max(ELEMENTS_PER_SHARD // max(dimension, 64), list_size)
    n_regions = max(
        min(2 * row_count // shard_size, sample_size // SAMPLES_PER_REGION), 1
    )
    sample = to_matrix(
        _sample_vectors(valid_df, row_count, min(sample_size, 1000 * n_regions))[
            "vector"
        ],
        dimension,
    )
    region_graph = CentroidGraph.fit(
        (
            transform_vectors(sample, max_norm)
            if len(sample)
            else transform_queries(np.ones((1, dimension)))
        ),
        n_regions,
    )
    broadcast_centroids = broadcast_model(
        embeddings.sparkSession, region_graph.centroids
    )

    def assign_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_ids = find_nearest_centroids(
                transform_vectors(to_matrix(batch["vector"], dimension), max_norm),
                broadcast_centroids.value,
            ).ravel()
            yield batch.append_column("region", pa.array(region_ids))

    def build_posting_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("vector_key", "ascending"), ("vec_id", "ascending")])
        points = transform_vectors(to_matrix(shard["vector"], dimension), max_norm)
        distinct_points = points[run_bounds(shard["vector_key"].to_numpy())[:-1]]
        list_graph = CentroidGraph.fit(
            distinct_points, len(distinct_points) // list_size
        )
        list_ids, counts = list_graph.post(points, replicas, boundary)
        centroids_column = pa.array(
            [list_graph.centroids.tobytes()] + [None] * (len(shard) - 1)
        )
        postings = shard.append_column(
            "lists", list_array(list_ids, lengths_to_offsets(counts))
        )
        return postings.append_column("centroids", centroids_column)

    schema = "vec_id long, vector array<double>, vector_key long, region long"
    assigned_df = materialize(
        valid_df.distinct().mapInArrow(assign_regions, schema), "regions"
    )
    region_counts = aggregate_by(assigned_df, ["region"], n="count(*)").toArrow()
    region_sizes = np.bincount(
        *columns_to_numpy(region_counts, "region", "n"),
        minlength=len(region_graph.centroids),
    ).astype(np.int64)
    regions = Regions(
        region_graph, region_sizes, lengths_to_offsets(-(-region_sizes // shard_size))
    )
    shard_start, shard_end = (
        f"{literal(regions.shards.tolist())}[int(region) + {offset}]"
        for offset in (0, 1)
    )
    sharded_df = with_columns(
        assigned_df,
        shard=f"int({shard_start} + pmod(xxhash64(vec_id, vector_key), {shard_end} - {shard_start}))",
    )
    schema += ", shard int, lists array<long>, centroids binary"
    index_df = materialize(
        _repartition_by_shard(sharded_df, regions)
        .groupBy("shard")
        .applyInArrow(build_posting_lists, schema),
        "index",
    )
    centroids_df = index_df.filter("centroids IS NOT NULL").select("shard", "centroids")
    return VectorIndex(regions, index_df.drop("centroids"), centroids_df, replicas)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tuning_queries: int = 200,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    Self-matches are excluded. The search uses the smallest distance ratios that reach ``recall`` on a sample of
    ``tuning_queries`` queries. The number of vectors scored against the queries is added to the ``scored`` accumulator.
    """
    valid_queries_df = _filter_valid_embeddings(queries).distinct()
    # Search duplicate queries only once. Among duplicate vectors, only the smallest ids can appear in a result.
    distinct_queries_df = materialize(
        with_columns(
            valid_queries_df.drop("vec_id").distinct(),
            query_no="monotonically_increasing_id()",
        ),
        "queries",
    )
    ranked_df = with_columns(
        index.rows, copy_no=f"row_number() {over(['vector_key', 'vector'], 'vec_id')}"
    )
    postings_df = materialize(
        ranked_df.filter(f"copy_no <= {k + 1}").drop("copy_no"), "postings"
    )

    route = partial(
        _route_queries, regions=broadcast_model(postings_df.sparkSession, index.regions)
    )
    nearest_region_probes_df = with_columns(
        distinct_queries_df, closest="double('inf')"
    ).mapInArrow(partial(route, ratio=0, needed=1), _PROBE_SCHEMA)
    min_distances_df = _probe_shards(
        index,
        postings_df.limit(0),
        nearest_region_probes_df,
        _nearest_list_distance,
        "query_no long, closest double",
    )
    min_distances_df = aggregate_by(
        min_distances_df, ["query_no"], closest="min(closest)"
    )
    distinct_queries_df = materialize(
        distinct_queries_df.join(min_distances_df, "query_no"), "queries"
    )
    sample = _sample_vectors(
        distinct_queries_df, distinct_queries_df.count(), tuning_queries
    )
    region_ratio, list_ratio = _tune_ratios(index, postings_df, sample, k + 1, recall)

    probes_df = distinct_queries_df.mapInArrow(
        partial(route, ratio=region_ratio, needed=k + 1), _PROBE_SCHEMA
    )
    scan = partial(
        _scan_lists, ratio=list_ratio, k=k + 1, replicas=index.replicas, scored=scored
    )
    top_k_df = _select_top_k(
        _probe_shards(index, postings_df, probes_df, scan, _CANDIDATE_SCHEMA), k + 1
    )

    sorted_hits = "array_sort(collect_set(struct(-score AS cost, vec_id, vector_key)))"
    results_df = distinct_queries_df.join(
        aggregate_by(top_k_df, ["query_no"], answer=sorted_hits), "query_no"
    )
    joined_df = lookup_join(
        valid_queries_df,
        materialize(results_df, "answers"),
        ["vector_key", "vector"],
        ["vec_id"],
    )
    non_self_hits = f"slice(filter(answer, hit -> hit.vec_id != vec_id OR hit.vector_key != vector_key), 1, {k})"
    hits_df = joined_df.selectExpr(
        "vec_id AS query_id", f"posexplode({non_self_hits}) AS (place, hit)"
    )
    return hits_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return with_columns(valid_df, vector_key="xxhash64(vector)")


def _sample_vectors(rows: DataFrame, row_count: int, size: int) -> pa.Table:
    """Return a deterministic sample of at most ``size`` distinct vectors from ``row_count`` rows."""
    fraction = min(1.0, (1.2 * size + 100) / max(row_count, 1))
    sampled_df = (
        rows.filter(f"pmod(vector_key, {2**40}) < {int(fraction * 2**40)}")
        .drop("vec_id")
        .distinct()
    )
    return sampled_df.toArrow().sort_by("vector_key").slice(0, size)


def _repartition_by_shard(rows: DataFrame, regions: Regions) -> DataFrame:
    return rows.repartitionById(max(int(regions.shards[-1]), 1), "shard")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top k rows per query. Spark applies the limit within each task before the shuffle."""
    ranked_df = with_columns(
        candidates,
        place=f"row_number() {over(['query_no'], 'score DESC, vec_id, vector_key')}",
    )
    return ranked_df.filter(f"place <= {k}")


def _tune_ratios(
    index: VectorIndex, rows: DataFrame, sample: pa.Table, k: int, recall: float
) -> tuple[float, float]:
    """Find the sample's exact neighbours in one scan and return the region and list ratios that reach ``recall``.

    A quarter of the allowed misses is budgeted to region pruning and the rest to posting list pruning.
    """
    dimension = index.regions.dimension
    region_centroids = index.regions.graph.centroids
    queries = to_matrix(sample["vector"], dimension)
    points = transform_queries(queries)

    def search_exact(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offsets = np.arange(len(batch) + 1)
            blocked_rows = batch.select(["vec_id", "vector"]).append_column(
                "lists", list_array(offsets // 256, offsets)
            )
            posting_lists = PostingLists(blocked_rows, dimension, 1)
            query_idx, row_idx, scores = posting_lists.best(
                queries, np.ones((len(queries), len(posting_lists.sizes)), bool), k
            )
            yield batch.take(row_idx).append_column(
                "query_no", pa.array(query_idx)
            ).append_column("score", pa.array(scores))

    def compute_list_distances(
        graph: CentroidGraph, _: None, visits: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for hits in visits:
            list_ids = hits["lists"].flatten().to_numpy()
            counts = pc.list_value_length(hits["lists"]).to_numpy()
            distances = paired_distances(
                points[np.repeat(hits["query_no"].to_numpy(), counts)],
                graph.centroids[list_ids],
            )
            min_distances = np.minimum.reduceat(
                distances, lengths_to_offsets(counts)[:-1]
            )
            yield hits.select(["query_no", "region"]).append_column(
                "distance", pa.array(min_distances)
            )

    ground_truth = _select_top_k(
        rows.mapInArrow(
            search_exact,
            with_columns(rows, query_no="0L", score="0D").schema.toNullable(),
        ),
        k,
    )
    ground_truth = ground_truth.select("shard", "query_no", "region", "lists")
    ground_truth = _probe_shards(
        index,
        rows.limit(0),
        ground_truth,
        compute_list_distances,
        "query_no long, region long, distance float",
    ).toArrow()
    if not len(ground_truth):
        return np.inf, np.inf
    query_idx, region_ids, list_distances = columns_to_numpy(
        ground_truth, "query_no", "region", "distance"
    )
    nearest_region_distances = paired_distances(
        points,
        region_centroids[find_nearest_centroids(points, region_centroids).ravel()],
    )
    hit_region_ratios = (
        paired_distances(points[query_idx], region_centroids[region_ids])
        / nearest_region_distances[query_idx]
    )
    region_ratio = np.quantile(hit_region_ratios, 1 - (1 - recall) / 4, method="higher")
    hit_list_ratios = np.where(
        hit_region_ratios <= region_ratio,
        list_distances / sample["closest"].to_numpy()[query_idx],
        np.inf,
    )
    return (
        float(region_ratio) * 1.0001,
        float(np.quantile(hit_list_ratios, recall, method="higher")) * 1.0001,
    )


def _slices(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _route_queries(
    batches: Batches, regions: Broadcast, ratio: float, needed: int
) -> Iterator[pa.RecordBatch]:
    """Yield a probe for each shard in a query's selected regions, with the rows still ``needed`` after closer regions."""
    graph, region_sizes, shard_offsets = regions.value
    for batch in _slices(batches, QUERY_BATCH_SIZE):
        points = transform_queries(to_matrix(batch["vector"], regions.value.dimension))
        distances = graph.select(
            points,
            ratio,
            region_sizes,
            np.full(len(batch), needed),
            np.full(len(batch), np.inf),
        )
        query_idx, region_ids = np.nonzero(np.isfinite(distances))
        region_ids = region_ids[
            np.lexsort([distances[query_idx, region_ids], query_idx])
        ]
        cumulative_rows = lengths_to_offsets(region_sizes[region_ids])[:-1]
        remaining = np.maximum(
            needed
            - (
                cumulative_rows - cumulative_rows[np.searchsorted(query_idx, query_idx)]
            ),
            0,
        )
        shard_counts = np.diff(shard_offsets)[region_ids]
        probes = batch.take(np.repeat(query_idx, shard_counts))
        columns = [
            concat_ranges(shard_offsets[region_ids], shard_counts).astype(np.int32),
            probes["query_no"],
            probes["vector"],
        ]
        names = ["shard", "query_no", "vector", "needed", "closest"]
        yield pa.record_batch(
            [*columns, np.repeat(remaining, shard_counts), probes["closest"]], names
        )


def _probe_shards(
    index: VectorIndex,
    rows: DataFrame,
    visits: DataFrame,
    probe_fn: Callable,
    schema: str,
) -> DataFrame:
    """Load one shard's centroid graph and rows at a time, and stream its probes (``visits``) through ``probe_fn``."""

    def probe_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        runs = (
            (
                batch["shard"][start].as_py(),
                batch["kind"][start].as_py(),
                batch[start:end],
            )
            for batch in _slices(batches, QUERY_BATCH_SIZE)
            for start, end in pairwise(
                run_bounds(*columns_to_numpy(batch, "shard", "kind"))
            )
        )
        loaded_shard = None
        for (shard, kind), group in groupby(runs, itemgetter(0, 1)):
            group_batches = map(itemgetter(2), group)
            if kind == _CENTROIDS:
                centroids = np.frombuffer(
                    next(group_batches)["centroids"][0].as_py(), np.float32
                )
                loaded_shard = shard
                graph = CentroidGraph.of(centroids.reshape(-1, dimension + 1))
                shard_rows = None
            elif kind == _ROWS:
                shard_rows = pa.concat_batches(list(group_batches))
            elif shard == loaded_shard:
                yield from probe_fn(graph, shard_rows, group_batches)

    dimension = index.regions.dimension
    dfs_by_kind = {_CENTROIDS: index.centroids, _ROWS: rows, _VISITS: visits}
    combined_df = union_all(
        *(with_columns(df, kind=str(kind)) for kind, df in dfs_by_kind.items())
    )
    return (
        _repartition_by_shard(combined_df, index.regions)
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(probe_partition, schema)
    )


def _nearest_list_distance(
    graph: CentroidGraph, _: None, visits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's distance to the nearest list in its own region, the baseline for the ratio in all shards."""
    for batch in visits:
        points = transform_queries(
            to_matrix(batch["vector"], graph.centroids.shape[1] - 1)
        )
        unit_sizes = np.ones(len(graph.centroids))
        distances = graph.select(
            points, 1, unit_sizes, *columns_to_numpy(batch, "needed", "closest")
        )
        yield pa.record_batch(
            {
                "query_no": batch["query_no"],
                "closest": distances.min(axis=1).astype(float),
            }
        )


def _scan_lists(
    graph: CentroidGraph,
    rows: pa.RecordBatch | None,
    visits: Iterator[pa.RecordBatch],
    ratio: float,
    k: int,
    replicas: int,
    scored: Accumulator | None,
) -> Iterator[pa.RecordBatch]:
    if rows is None:
        return
    dimension = graph.centroids.shape[1] - 1
    posting_lists = PostingLists(rows, dimension, len(graph.centroids))
    for batch in visits:
        queries, (needed, min_distances) = to_matrix(
            batch["vector"], dimension
        ), columns_to_numpy(batch, "needed", "closest")
        probe_mask = np.isfinite(
            graph.select(
                transform_queries(queries),
                ratio,
                posting_lists.sizes,
                needed * replicas,
                min_distances,
            )
        )
        if scored is not None:
            scored.add(int(probe_mask.sum(axis=0) @ posting_lists.sizes))
        query_idx, row_idx, scores = posting_lists.best(queries, probe_mask, k)
        columns = [
            batch["query_no"].take(query_idx),
            *rows.select(["vec_id", "vector_key"]).take(row_idx).columns,
            scores,
        ]
        yield pa.record_batch(columns, ["query_no", "vec_id", "vector_key", "score"])
