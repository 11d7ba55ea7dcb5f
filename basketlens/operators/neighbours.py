"""Approximate nearest neighbours by cosine similarity, using an inverted-file (IVF) index.

Sparse profiles are DataFrames of ``key``, ``features`` (64-bit IDs, ascending) and ``weights``.
Candidates are clustered into cells. Each query probes its highest-scoring cells first, and then
only the remaining cells whose similarity bound exceeds its lowest top-k similarity so far.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    xxhash64,
)

from basketlens.frames import create_empty_df
from basketlens.operators.clustering import fit_clusters
from basketlens.operators.joins import splittable_join
from basketlens.schemas import DOUBLE, INT, TEXT, build_schema
from basketlens.session import get_default_task_count
from basketlens.sources.storage import materialize

# Profiles are hashed into this many dimensions for cell selection. Collisions loosen the bounds,
# so consecutive feature IDs work best.
HASHED_FEATURE_DIM = 512

# There are about sqrt(n) cells for n candidates; a billion candidates need 130 MB of statistics.
MAX_INDEX_BYTES = 1 << 30

INITIAL_CANDIDATES_PER_NEIGHBOUR = 4
TILE_ROWS = 2_048

# Dense intermediate results are computed this many rows at a time, regardless of batch or tile size.
SLICE_ROWS = 256

MATCHES_SCHEMA = build_schema(key=TEXT, neighbour=TEXT, similarity=DOUBLE)
NEIGHBOURS_SCHEMA = build_schema(key=TEXT, rank=INT, neighbour=TEXT, similarity=DOUBLE)


def find_nearest_neighbours(
    seekers: DataFrame,
    candidates: DataFrame,
    count: int,
    caution: float = 2.5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``count`` candidates for each query profile in ``seekers``.

    The result has the columns ``key``, ``rank``, ``neighbour`` and ``similarity``. Similarities are
    exact, but the search is approximate: a cell's bound is its mean cosine similarity to the query
    plus ``caution`` standard deviations. Raising it improves recall but costs more comparisons.
    """
    # Identical candidates tie for every query, so at most ``count`` of them are needed.
    row_number = F.row_number().over(
        Window.partitionBy("features", "weights").orderBy("key")
    )
    pruned = candidates.withColumn("copy_no", row_number).where(col("copy_no") <= count)
    candidates = materialize(pruned.drop("copy_no"), "candidates")
    candidate_count = candidates.count()
    if not candidate_count:
        return create_empty_df(seekers.sparkSession, NEIGHBOURS_SCHEMA)

    indexed_candidates, compute_bounds, cell_sizes = _build_index(
        candidates, math.isqrt(candidate_count) + 1, caution
    )

    def build_initial_mask(bounds: np.ndarray) -> np.ndarray:
        """Mark the highest-bound cells until they cover a small multiple of ``count`` candidates."""
        target_count = INITIAL_CANDIDATES_PER_NEIGHBOUR * count
        top_cells = np.argpartition(
            -bounds, min(target_count, len(cell_sizes)) - 1, axis=1
        )[:, :target_count]
        row_indices = np.arange(len(bounds))[:, None]
        top_cells = top_cells[
            row_indices, np.argsort(-bounds[row_indices, top_cells], axis=1)
        ]
        mask = np.zeros(bounds.shape, bool)
        mask[row_indices, top_cells] = (
            cell_sizes[top_cells].cumsum(axis=1) - cell_sizes[top_cells] < target_count
        )
        return mask

    @pandas_udf("array<int>")
    def select_initial_cells(features: pd.Series, weights: pd.Series) -> pd.Series:
        return _select_cells(
            lambda chunk: build_initial_mask(
                compute_bounds(features[chunk], weights[chunk])
            ),
            features,
        )

    @pandas_udf("array<int>")
    def select_cells_above_threshold(
        features: pd.Series, weights: pd.Series, min_similarity: pd.Series
    ) -> pd.Series:
        thresholds = min_similarity.to_numpy()[:, None]
        return _select_cells(
            lambda chunk: compute_bounds(features[chunk], weights[chunk])
            > thresholds[chunk],
            features,
        )

    def probe_cells(queries: DataFrame) -> DataFrame:
        probes = queries.select(
            "key", "features", "weights", explode("cells").alias("cell")
        )
        return _compare_in_tiles(probes, indexed_candidates, count, tile_rows)

    first_pass_queries = materialize(
        seekers.withColumn("cells", select_initial_cells("features", "weights")),
        "seekers",
    )
    first_pass_matches = materialize(
        _select_top_k(probe_cells(first_pass_queries), count).drop("rank"),
        "first-neighbours",
    )
    query_thresholds = first_pass_matches.groupBy("key").agg(
        F.min("similarity").alias("to_beat")
    )
    remaining_cells = array_except(
        select_cells_above_threshold("features", "weights", "to_beat"), "cells"
    )
    second_pass_queries = materialize(
        first_pass_queries.join(query_thresholds, "key").withColumn(
            "cells", remaining_cells
        ),
        "seekers",
    )
    return _select_top_k(
        first_pass_matches.unionByName(probe_cells(second_pass_queries)), count
    ).select(*NEIGHBOURS_SCHEMA.names)


def _build_index(
    candidates: DataFrame, cell_count: int, caution: float
) -> tuple[DataFrame, Callable[[pd.Series, pd.Series], np.ndarray], np.ndarray]:
    """Return the candidates with their ``cell``, a similarity bound function and the cell sizes."""
    moments = np.zeros((2, cell_count, HASHED_FEATURE_DIM), np.float32)
    if moments.nbytes > MAX_INDEX_BYTES:
        raise ValueError(
            f"the statistics of {cell_count} cells are too large to broadcast"
        )

    @pandas_udf("array<double>")
    def hash_profiles(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        for features, weights in batches:
            for chunk in _iter_slices(len(features)):
                yield pd.Series(list(_hash_features(features[chunk], weights[chunk])))

    # Materialize first: clustering reads its input twice concurrently, which would otherwise need
    # two Python workers per task.
    points = candidates.withColumn(
        "point", array_to_vector(hash_profiles("features", "weights"))
    )
    points = materialize(points, "folded-candidates")
    kmeans_params = {"initMode": "random", "maxIter": 5, "distanceMeasure": "cosine"}
    model = fit_clusters(
        points, cell_count, featuresCol="point", predictionCol="cell", **kmeans_params
    )
    indexed_candidates = materialize(model.transform(points), "placed-candidates")
    summary = Summarizer.metrics("mean", "variance", "count").summary(col("point"))
    cell_sizes = np.zeros(cell_count, np.int64)
    for cell, (mean, variance, size) in (
        indexed_candidates.groupBy("cell").agg(summary).collect()
    ):
        moments[:, cell], cell_sizes[cell] = (mean.toArray(), variance.toArray()), size
    broadcast_moments = candidates.sparkSession.sparkContext.broadcast(moments)

    def compute_bounds(features: pd.Series, weights: pd.Series) -> np.ndarray:
        profiles, (means, variances) = (
            _hash_features(features, weights),
            broadcast_moments.value,
        )
        bounds = profiles @ means.T + caution * np.sqrt(
            profiles**2 @ variances.T + 1e-12
        )
        return np.where(cell_sizes > 0, bounds, -np.inf)

    return indexed_candidates.drop("point"), compute_bounds, cell_sizes


def _iter_slices(row_count: int) -> Iterator[slice]:
    return (
        slice(start, start + SLICE_ROWS) for start in range(0, row_count, SLICE_ROWS)
    )


def _select_cells(
    build_mask: Callable[[slice], np.ndarray], rows: pd.Series
) -> pd.Series:
    """Return each row's selected cell IDs, calling ``build_mask`` on one slice of rows at a time."""
    cell_ids = []
    for mask in map(build_mask, _iter_slices(len(rows))):
        cell_ids += np.split(
            mask.nonzero()[1].astype(np.int32), mask.sum(axis=1).cumsum()[:-1]
        )
    return pd.Series(cell_ids)


def _compare_in_tiles(
    probes: DataFrame, indexed_candidates: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Compare queries with candidates per cell, splitting large cells into tiles of bounded size."""

    def count_partitions(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / tile_rows).alias(output_column)
        )

    partition_counts = count_partitions(probes, "seeker_part").join(
        count_partitions(indexed_candidates, "candidate_part"), "cell"
    )
    tile_keys = ["cell", "seeker_part", "candidate_part"]

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        return (
            splittable_join(df, partition_counts, "cell", how="inner")
            .withColumn(salt_column, pmod(xxhash64("key"), col(salt_column)))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
            .repartition(get_default_task_count(df.sparkSession), *tile_keys)
        )

    return (
        assign_tiles(probes, "seeker_part", "candidate_part")
        .groupBy(*tile_keys)
        .cogroup(
            assign_tiles(indexed_candidates, "candidate_part", "seeker_part").groupBy(
                *tile_keys
            )
        )
        .applyInPandas(
            lambda left, right: _find_top_matches(left, right, count), MATCHES_SCHEMA
        )
    )


def _select_top_k(matches: DataFrame, count: int) -> DataFrame:
    similarity_window = Window.partitionBy("key").orderBy(
        desc("similarity"), "neighbour"
    )
    ranked = matches.withColumn("rank", F.row_number().over(similarity_window))
    return ranked.where(col("rank") <= count)


def _to_normalized_coo(
    features: pd.Series, weights: pd.Series
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays of row indices, feature IDs and weights, with each row L2-normalized."""
    row_indices = np.repeat(np.arange(len(features)), features.map(len))
    values = np.concatenate(weights.to_list()).astype(float)
    norms = np.sqrt(np.bincount(row_indices, values**2))
    return row_indices, np.concatenate(features.to_list()), values / norms[row_indices]


def _hash_features(features: pd.Series, weights: pd.Series) -> np.ndarray:
    row_indices, feature_ids, values = _to_normalized_coo(features, weights)
    hashed = np.zeros((len(features), HASHED_FEATURE_DIM))
    np.add.at(hashed, (row_indices, np.mod(feature_ids, HASHED_FEATURE_DIM)), values)
    return hashed


def _find_top_matches(
    seekers: pd.DataFrame, candidates: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return each query's top ``count`` candidates by exact cosine similarity on shared features."""
    if seekers.empty or candidates.empty:
        return pd.DataFrame(columns=MATCHES_SCHEMA.names)
    coo_matrices = [
        _to_normalized_coo(pdf["features"], pdf["weights"])
        for pdf in (seekers, candidates)
    ]
    shared_features = np.intersect1d(coo_matrices[0][1], coo_matrices[1][1])

    def to_dense(
        row_indices: np.ndarray, feature_ids: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        dense = np.zeros((row_indices[-1] + 1, len(shared_features)))
        is_shared = np.isin(feature_ids, shared_features)
        dense[
            row_indices[is_shared],
            np.searchsorted(shared_features, feature_ids[is_shared]),
        ] = values[is_shared]
        return dense

    query_matrix = to_dense(*coo_matrices[0])
    candidate_matrix = to_dense(*coo_matrices[1]).T
    k = min(count, len(candidates))
    top_indices = np.empty((len(seekers), k), int)
    top_similarities = np.empty((len(seekers), k))
    for chunk in _iter_slices(len(seekers)):
        similarity = query_matrix[chunk] @ candidate_matrix
        top_indices[chunk] = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        top_similarities[chunk] = np.take_along_axis(
            similarity, top_indices[chunk], axis=1
        )
    return pd.DataFrame(
        {
            "key": seekers["key"].to_numpy().repeat(k),
            "neighbour": candidates["key"].to_numpy()[top_indices.ravel()],
            "similarity": top_similarities.ravel().clip(max=1),
        }
    )
