"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast; every vector is then assigned to a leaf.
Queries visit leaves in best-bin-first order. The number of visits is calibrated: a sample of the
queries is answered by brute force, and the number is raised until they reach the target recall.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.kmeans_tree import KMeansTree
from pricewright.llm.tasks import WorkerCachedValue, materialise
from pricewright.operators.common.arrays import (
    Batches,
    load_array,
    save_array,
    to_matrix,
)
from pricewright.settings import SEED
from pricewright.sources import storage
from pricewright.sources.outputs import get_current_path, publish_version

log = logging.getLogger(__name__)

SAMPLE_SIZE = 50_000
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95
TILE_ROWS = 20_000

_BRANCHING_FACTOR = 16
_MIN_SAMPLES_PER_LEAF = 8
_DISTANCE_BATCH_SIZE = 2**21
_ROUNDING_TOLERANCE = 1e-12
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"


class Calibration(NamedTuple):
    """A number of leaf visits and its measured recall against brute-force search."""

    visits: int
    recall: float


def _clean_vectors(df: DataFrame) -> DataFrame:
    """Drop null ids and non-finite or zero vectors, then deduplicate by id."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    grouped = df.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return grouped.agg(F.min(vector).alias("vector"))


def _to_float64_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return to_matrix(vectors, dim).astype(np.float64)


def _sample_rows(df: DataFrame, size: int) -> pa.Table:
    """Sample at most ``size`` materialised rows by id hash, pre-filtering to keep the sort small."""
    id_hash = F.pmod(F.xxhash64("vec_id", F.lit(SEED)), 2**62)
    candidates = df.filter(id_hash < (1.2 * size + 100) / max(df.count(), 1) * 2**62)
    return candidates.orderBy(id_hash, "vec_id").limit(size).toArrow()


def _brute_force_knn(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return each query's k nearest candidates.

    Candidates are shortlisted using dot products, then reranked by exact distance.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    query_vectors = _to_float64_matrix(queries["vector"], dim)
    vectors = _to_float64_matrix(candidates["vector"], dim)
    squared_norms = np.vecdot(vectors, vectors)

    def iter_neighbours() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        yield np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        batch_size = _DISTANCE_BATCH_SIZE // (len(ids) + 1) + 1
        kth = min(k, len(ids) - 1)
        for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
            batch = query_vectors[start : start + batch_size]
            approx_scores = squared_norms - 2 * batch @ vectors.T
            tolerance = _ROUNDING_TOLERANCE * (
                squared_norms.max() + np.vecdot(batch, batch)
            )
            is_shortlisted = (
                approx_scores
                <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[
                    :, None
                ]
            )
            for query_id, query, mask in zip(query_ids[start:], batch, is_shortlisted):
                shortlist = np.flatnonzero(mask & (ids != query_id))
                scores = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
                top_k = np.lexsort((ids[shortlist], scores))[:k]
                yield np.full(len(top_k), query_id), shortlist[top_k], scores[top_k]

    result_query_ids, neighbour_idx, scores = map(
        np.concatenate, zip(*iter_neighbours())
    )
    leaves = candidates["leaf"].take(neighbour_idx)
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": ids[neighbour_idx],
            "leaf": leaves,
            "score": scores,
        }
    )


def _top_k_per_query(neighbours: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return neighbours.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and a materialised table of vec_id, vector and leaf."""

    tree: KMeansTree
    rows: DataFrame

    @classmethod
    def build(cls, embeddings: DataFrame, sample_size: int = SAMPLE_SIZE) -> Self:
        """Index rows of vec_id and embedding, fitting the tree on at most ``sample_size`` of them.

        The target leaf size is about twice the square root of the row count, as far as the sample
        size allows. Rows are dropped if their id is null, or their vector is null, empty, zero,
        contains non-finite values, or is not of the most common dimension. Duplicate ids are
        deduplicated by keeping the minimum vector. Other columns are ignored.
        """
        cleaned = materialise(_clean_vectors(embeddings))
        dim_counts = cleaned.rows.groupBy(F.size("vector").alias("width")).count()
        dim, n_rows = dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (
            0,
            0,
        )
        vectors = cleaned.rows.filter(F.size("vector") == dim)
        sample = _to_float64_matrix(_sample_rows(vectors, sample_size)["vector"], dim)
        leaf_size = max(
            _MIN_SAMPLES_PER_LEAF, 2 * len(sample) / math.sqrt(max(n_rows, 1))
        )
        tree = KMeansTree.fit(sample, _BRANCHING_FACTOR, leaf_size, SEED)
        broadcast_tree = WorkerCachedValue(embeddings.sparkSession, tree)

        @F.arrow_udf("int")
        def assign_leaf(column: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tree.get().leaves_of(_to_float64_matrix(column, dim))
            )

        indexed = materialise(vectors.withColumn("leaf", assign_leaf("vector")))
        cleaned.discard()
        return cls(tree, indexed.rows)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the index as a new version, which replaces the previous one only when complete."""
        children = [
            (child_range.start, child_range.stop) for child_range in self.tree.children
        ]
        metadata = {"shape": self.tree.centres.shape, "children": children}

        def write(path: str) -> None:
            self.rows.write.parquet(f"{path}/rows")
            save_array(spark, self.tree.centres, f"{path}/centres")
            storage.write_json(spark, f"{path}/contents.json", metadata)

        publish_version(spark, folder, write)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest complete version written by ``save``."""
        path = get_current_path(spark, folder)
        metadata = storage.read_json(spark, f"{path}/contents.json")
        centres = load_array(spark, f"{path}/centres", metadata["shape"], np.float64)
        tree = KMeansTree(centres, [range(*bounds) for bounds in metadata["children"]])
        return cls(tree, spark.read.parquet(f"{path}/rows"))

    @property
    def _width(self) -> int:
        return self.tree.centres.shape[1]

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(F.size("vector") == self._width)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Find the fewest leaf visits that reach the target recall on up to ``sample_size`` queries."""
        sample = _sample_rows(materialise(self._queries(queries)).rows, sample_size)
        dim = self._width

        def search_partition(batches: Batches) -> Batches:
            for batch in batches:
                yield from _brute_force_knn(
                    sample, pa.table(batch), dim, k
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(search_partition, _NEIGHBOUR_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        expected_leaves = [
            true_leaves[query_ids == query_id].tolist()
            for query_id in sample["vec_id"].to_numpy()
        ]
        traversals = map(self.tree.best_bins, _to_float64_matrix(sample["vector"], dim))
        hits = visits = 0
        for leaves in zip(*traversals):
            hits += sum(
                expected.count(leaf) for expected, leaf in zip(expected_leaves, leaves)
            )
            visits += 1
            if hits >= target_recall * len(ground_truth):
                break
        log.info(
            "%d of %d leaves find %d of %d",
            visits,
            self.tree.n_leaves,
            hits,
            len(ground_truth),
        )
        return Calibration(visits, hits / len(ground_truth))

    def search(
        self, queries: DataFrame, k: int, visits: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Find each query's k nearest neighbours within its first ``visits`` leaves.

        Returns query_id, rank (1-based), vec_id and score. Queries are rows of vec_id and embedding,
        cleaned as in ``build``, and never match their own id. A query visits more leaves if the
        first ones have too few rows. The score is the exact distance, with ties broken by the
        smaller vec_id. To handle skew, a large leaf is split into tiles of about ``tile_rows``
        vectors and as many queries, all of which are searched.
        """
        rows_per_leaf = Counter(dict(self.rows.groupBy("leaf").count().collect()))
        broadcast_index = WorkerCachedValue(
            queries.sparkSession, (self.tree, rows_per_leaf)
        )
        dim = self._width

        def select_leaves(query: np.ndarray) -> list[int]:
            (tree, leaf_sizes), leaves, n_candidates = broadcast_index.get(), [], 0
            for leaf in tree.best_bins(query):
                leaves.append(leaf)
                n_candidates += leaf_sizes[leaf]
                if len(leaves) >= visits and n_candidates > k:
                    break
            return leaves

        @F.arrow_udf("array<int>")
        def select_leaves_udf(column: pa.Array) -> pa.Array:
            return pa.array(
                map(select_leaves, _to_float64_matrix(column, dim)),
                pa.list_(pa.int32()),
            )

        routed = materialise(
            self._queries(queries).withColumn("leaves", select_leaves_udf("vector"))
        ).rows
        leaf_queries = routed.select(
            "vec_id", "vector", F.explode("leaves").alias("leaf")
        )

        def count_parts(df: DataFrame, part_col: str) -> DataFrame:
            return df.groupBy("leaf").agg(
                F.ceil(F.count("*") / tile_rows).alias(f"{part_col}s")
            )

        # Small enough to broadcast: one row per leaf, and fewer leaves than sampled vectors.
        part_counts = materialise(
            count_parts(leaf_queries, "query_part").join(
                count_parts(self.rows, "row_part"), "leaf"
            )
        ).rows

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            return df.join(F.broadcast(part_counts), "leaf").select(
                *df.columns,
                F.pmod(F.xxhash64("vec_id"), f"{salt_col}s").alias(salt_col),
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                    replica_col
                ),
            )

        tile_keys = ["leaf", "query_part", "row_part"]
        neighbours = (
            assign_tiles(leaf_queries, "query_part", "row_part")
            .groupBy(tile_keys)
            .cogroup(
                assign_tiles(self.rows, "row_part", "query_part").groupBy(tile_keys)
            )
            .applyInArrow(
                lambda tile_queries, candidates: _brute_force_knn(
                    tile_queries, candidates, dim, k
                ),
                _NEIGHBOUR_SCHEMA,
            )
        )
        return _top_k_per_query(neighbours, k).select(
            "query_id", "rank", "vec_id", "score"
        )
