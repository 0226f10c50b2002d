"""Exact top-k inner product search using a pivot-distance index.

Based on Jagadish et al., "iDistance" (2005). Vectors are mapped onto the unit sphere by adding a coordinate,
so that a higher inner product corresponds to a shorter distance. Each vector is keyed by its nearest pivot
and its distance to that pivot, and the keys are range-partitioned into shards. By the triangle inequality,
a vector at distance ``r`` from a pivot is at least ``|d - r|`` from a query at distance ``d`` from that pivot.

A query first searches its home shard, the one containing its own key. Those results set a search radius,
and shards outside it are pruned. Within a shard, annuli are scanned nearest first, up to the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemill.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
)
from casemill.workspace import stage

# Pivot distances (at most 2) are bucketed into this many rings. A cell is a (pivot, ring) pair.
N_RINGS = 256
VECTORS_PER_ANNULUS = 512
VALUES_PER_SHARD = 1 << 20
QUERY_BATCH_SIZE = 1024

# Tolerance for floating-point error in distances, which are used only for pruning.
_EPSILON = 1e-6
_MIN_SCORE = np.iinfo(np.int64).min
_KMEANS_ITERATIONS = 5
_MATCH_SCHEMA = "query_id long, id long, score long"


@dataclass(frozen=True)
class KeySpace:
    """Pivots on the unit sphere, and the maximum norm used to scale vectors onto it."""

    pivots: np.ndarray
    largest_norm: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a matrix, zero-padding or truncating each row to the index dimension."""
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        matrix = np.zeros(
            (
                len(vectors),
                max(self.pivots.shape[1] - 1, np.diff(offsets).max(initial=0)),
            ),
            np.int64,
        )
        matrix[offsets_to_segment_ids(offsets), offsets_to_positions(offsets)] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : self.pivots.shape[1] - 1]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return _cosine_to_distance(self.lift(vectors) @ self.pivots.T)

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        return _cosine_to_distance(
            queries / _norms(queries)[:, None] @ self.pivots[:, :-1].T
        )

    def radius(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return, per query, the search radius containing every vector that scores at least ``min_scores``."""
        cosines = min_scores / (_norms(queries) * self.largest_norm)
        return np.where(
            queries.any(axis=1), _cosine_to_distance(cosines) + _EPSILON, np.inf
        )


@dataclass(frozen=True)
class PivotIndex:
    """Indexed ``(shard, id, vector)`` rows plus small metadata, bounded by the number of cells (pivots x rings)."""

    rows: DataFrame
    space: KeySpace
    cell_starts: np.ndarray
    shard_size: int


def build_index(
    vectors_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    max_pivots: int = 256,
    pivot_sample_size: int = 4096,
    shard_values: int = VALUES_PER_SHARD,
) -> PivotIndex:
    """Build an index over integer vectors. Only pivot selection uses a sample, of ``pivot_sample_size`` rows.

    Rows are dropped if the id, the vector or any component is null, or if the norm is 2^31 or more, since
    scores could then overflow. Shorter vectors are zero-padded. Each id should identify one vector;
    duplicate rows count once. Identical vectors are spread across shards by id hash to avoid skew.
    """
    spark = vectors_df.sparkSession
    valid_df = _filter_valid_vectors(vectors_df, id_column, vector_column)
    n_rows, dimension, max_norm = valid_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max("norm")
    ).first()
    space = KeySpace(np.eye(1, (dimension or 0) + 1), max_norm or 1.0)
    if n_rows:
        sample = (
            valid_df.orderBy(F.xxhash64("id"))
            .limit(pivot_sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        n_pivots = min(max_pivots, n_rows // VECTORS_PER_ANNULUS + 8)
        space = KeySpace(
            _choose_pivots(space.lift(space.matrix(sample)), n_pivots),
            space.largest_norm,
        )

    @F.arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_cells(space.distances(space.matrix(vectors))))

    keyed_df = stage(
        valid_df.select("id", "vector", assign_cell("vector").alias("cell"))
    )
    counts = keyed_df.groupBy("cell").count().toArrow()
    cells = counts["cell"].to_numpy()
    cell_sizes = counts["count"].to_numpy()
    cell_starts = lengths_to_offsets(
        np.bincount(cells, cell_sizes, len(space.pivots) * N_RINGS).astype(np.int64)
    )
    cell_lookup_df = spark.createDataFrame(
        pa.table({"cell": cells, "first": cell_starts[cells], "size": cell_sizes})
    )
    shard_size = max(shard_values // space.pivots.shape[1], 1)
    shard = F.floor((F.col("first") + F.pmod(F.xxhash64("id"), "size")) / shard_size)
    sharded_df = keyed_df.join(F.broadcast(cell_lookup_df), "cell").select(
        shard.alias("shard"), "id", "vector"
    )
    return PivotIndex(sharded_df, space, cell_starts, shard_size)


def search(
    index: PivotIndex,
    queries_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` matches per query with the highest inner product, as ``(query_id, rank, id, score)``.

    Ties are broken by the smaller id. Queries are validated like indexed rows and deduplicated by id.
    They are shuffled to their shards, never broadcast. Other columns are ignored.
    """
    queries_df = (
        _filter_valid_vectors(queries_df, id_column, vector_column)
        .dropDuplicates(["id"])
        .select("id", "vector")
    )
    home_matches_df = stage(
        _search_shards(
            index,
            queries_df.withColumn("floor", F.lit(_MIN_SCORE)),
            k,
            skip_own_id,
            home=True,
        )
    )
    kth_score = F.when(F.count("*") >= k, F.min("score"))
    min_scores_df = home_matches_df.groupBy(F.col("query_id").alias("id")).agg(
        kth_score.alias("floor")
    )
    bounded_df = queries_df.join(min_scores_df, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_MIN_SCORE))
    )
    matches_df = home_matches_df.union(
        _search_shards(index, bounded_df, k, skip_own_id, home=False)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def route(index: PivotIndex, queries_df: DataFrame, home: bool) -> DataFrame:
    """Add ``shard`` to ``(id, vector, floor)`` queries: the home shard, or every other one that could score ``floor``."""
    space = index.space
    cell_starts = index.cell_starts
    shard_size = index.shard_size
    nonempty_cells = np.flatnonzero(np.diff(cell_starts))
    pivot_ids = nonempty_cells // N_RINGS
    inner_radii = nonempty_cells % N_RINGS * 2 / N_RINGS
    first_shards = cell_starts[nonempty_cells] // shard_size
    last_shards = (cell_starts[nonempty_cells + 1] - 1) // shard_size

    def find_shards_in_radius(distances: np.ndarray, radius: float) -> np.ndarray:
        in_radius = (
            _lower_bounds(
                distances[None], pivot_ids, inner_radii, inner_radii + 2 / N_RINGS
            )[0]
            <= radius
        )
        offsets = lengths_to_offsets(
            last_shards[in_radius] - first_shards[in_radius] + 1
        )
        return first_shards[in_radius][
            offsets_to_segment_ids(offsets)
        ] + offsets_to_positions(offsets)

    @F.arrow_udf("array<long>")
    def assign_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, min_scores in batches:
            for start in range(0, len(vectors), 64):
                matrix = space.matrix(vectors.slice(start, 64))
                distances = space.query_distances(matrix)
                shards = (
                    np.minimum(
                        cell_starts[_assign_cells(distances), None], cell_starts[-1] - 1
                    )
                    // shard_size
                )
                if not home:
                    radii = space.radius(matrix, min_scores.slice(start, 64).to_numpy())
                    shards = map(
                        np.setdiff1d,
                        map(find_shards_in_radius, distances, radii),
                        shards,
                    )
                yield pa.array(list(shards), pa.list_(pa.int64()))

    return queries_df.withColumn("shard", F.explode(assign_shards("vector", "floor")))


class Shard:
    """The vectors of one shard, sorted by key and partitioned into annuli."""

    def __init__(self, space: KeySpace, ids: np.ndarray, vectors: np.ndarray):
        self._space = space
        self._ids, unique_indices = np.unique(ids, return_index=True)
        self._vectors = vectors[unique_indices]
        distances = space.distances(self._vectors)
        pivot_ids = distances.argmin(axis=1)
        radii = distances.min(axis=1)
        order = np.lexsort((radii, pivot_ids))
        starts = np.flatnonzero(
            offsets_to_positions(lengths_to_offsets(np.bincount(pivot_ids)))
            % VECTORS_PER_ANNULUS
            == 0
        )
        self._annuli = [np.sort(rows) for rows in np.split(order, starts[1:])]
        self._pivots = pivot_ids[order[starts]]
        self._inner = radii[order[starts]]
        self._outer = np.maximum.reduceat(radii[order], starts)
        self.n_scored = 0

    def top(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each query's top ``k`` matches that meet its minimum score, as (query index, id, score) rows.

        Annuli are scanned in rounds: the nearest one, then the next 2, 4, 8 and so on. Minimum scores are
        tightened after each round, and a query stops once its next annulus is outside its search radius.
        """
        bounds = _lower_bounds(
            self._space.query_distances(queries), self._pivots, self._inner, self._outer
        )
        scan_rounds = np.log2(bounds.argsort(axis=1).argsort(axis=1) + 1).astype(int)
        top_k = np.empty((0, 3), np.int64)
        min_scores = min_scores.copy()
        for scan_round in range(scan_rounds.max() + 1):
            should_scan = (scan_rounds == scan_round) & (
                bounds <= self._space.radius(queries, min_scores)[:, None]
            )
            if not should_scan.any():
                break
            candidates = [top_k]
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                query_indices = np.flatnonzero(should_scan[:, annulus])
                candidates.append(
                    self._score(
                        self._annuli[annulus], queries, query_indices, min_scores, k + 1
                    )
                )
            top_k = np.vstack(candidates)
            if exclude_ids is not None:
                top_k = top_k[top_k[:, 1] != exclude_ids[top_k[:, 0]]]
            top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
            ranks = offsets_to_positions(lengths_to_offsets(np.bincount(top_k[:, 0])))
            min_scores[top_k[ranks == k - 1, 0]] = top_k[ranks == k - 1, 2]
            top_k = top_k[ranks < k]
        return top_k

    def _score(
        self,
        rows: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        min_scores: np.ndarray,
        limit: int,
    ):
        # float64 multiplication is much faster, and is exact as long as every sum stays below 2^53.
        dtype = (
            np.float64
            if _norms(queries[query_indices]).max() * self._space.largest_norm < 2**52
            else np.int64
        )
        scores = (
            queries[query_indices].astype(dtype) @ self._vectors[rows].astype(dtype).T
        ).astype(np.int64)
        self.n_scored += scores.size
        hits = scores >= min_scores[query_indices, None]
        over_limit = np.flatnonzero(hits.sum(axis=1) > limit)
        hits[
            over_limit[:, None],
            np.argsort(-scores[over_limit], axis=1, kind="stable")[:, limit:],
        ] = False
        hit_rows, hit_cols = np.nonzero(hits)
        return np.column_stack(
            [
                query_indices[hit_rows],
                self._ids[rows[hit_cols]],
                scores[hit_rows, hit_cols],
            ]
        )


def _search_shards(
    index: PivotIndex, queries_df: DataFrame, k: int, skip_own_id: bool, home: bool
) -> DataFrame:
    """Search the routed shards. Each task loads one at a time and streams its queries; indexed rows have a null ``floor``."""
    space = index.space

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id = None
        index_chunks = []
        shard = None
        for batch in _split_batches_by_shard(batches):
            if batch["shard"][0] != current_shard_id:
                current_shard_id = batch["shard"][0]
                index_chunks = []
                shard = None
            ids = batch["id"].to_numpy()
            vectors = space.matrix(batch["vector"])
            if batch["floor"].null_count:
                index_chunks.append((ids, vectors))
            elif index_chunks:
                shard = shard or Shard(space, *map(np.concatenate, zip(*index_chunks)))
                top_k = shard.top(
                    vectors, batch["floor"].to_numpy(), k, ids if skip_own_id else None
                )
                yield pa.record_batch(
                    {
                        "query_id": ids[top_k[:, 0]],
                        "id": top_k[:, 1],
                        "score": top_k[:, 2],
                    }
                )

    combined_df = index.rows.unionByName(
        route(index, queries_df, home), allowMissingColumns=True
    )
    n_shards = int(index.cell_starts[-1]) // index.shard_size + 1
    return (
        combined_df.repartition(n_shards, "shard")
        .sortWithinPartitions("shard", "floor")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices that each belong to one shard and contain only indexed rows or only queries."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["floor"].is_valid().to_numpy(
            zero_copy_only=False
        )
        boundaries = np.union1d(
            np.flatnonzero(np.diff(group_keys)) + 1,
            [*range(0, len(batch), QUERY_BATCH_SIZE), len(batch)],
        )
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)


def _filter_valid_vectors(
    vectors_df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors_df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return df.withColumn("norm", norm).filter(
        F.col("id").isNotNull() & (F.col("norm") < 2**31)
    )


def _choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    pivots = points[:n_pivots].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (points @ pivots.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots, where=norms > _EPSILON)
    return pivots


def _lower_bounds(
    distances: np.ndarray,
    pivot_ids: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
) -> np.ndarray:
    """Return, per query and annulus, a lower bound on the distance to any vector in the annulus.

    The third bound holds because a vector is no farther from its own pivot than from the query's nearest pivot.
    """
    pivot_dist = distances[:, pivot_ids]
    return np.maximum(
        np.maximum(inner_radii - pivot_dist, pivot_dist - outer_radii),
        (pivot_dist - distances.min(axis=1, keepdims=True)) / 2,
    )


def _assign_cells(distances: np.ndarray) -> np.ndarray:
    return distances.argmin(axis=1) * N_RINGS + np.minimum(
        distances.min(axis=1) * N_RINGS // 2, N_RINGS - 1
    ).astype(np.int64)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(2 - 2 * cosines, 0, 4))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of integer vectors, using 1 for the zero vector."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)
