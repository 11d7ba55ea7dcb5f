"""Tests for Python worker memory usage in the nearest-neighbour search."""

import tracemalloc

import numpy as np
import pandas as pd

from basketlens.operators.neighbours import TILE_ROWS, _find_top_matches


def test_full_tile_search_does_not_materialize_entire_similarity_matrix():
    weights = np.random.default_rng(1).integers(1, 100, (TILE_ROWS, 12))
    tile = pd.DataFrame(
        {
            "key": range(TILE_ROWS),
            "features": [np.arange(12)] * TILE_ROWS,
            "weights": list(weights),
        }
    )
    tracemalloc.start()
    try:
        matches = _find_top_matches(tile, tile, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    similarities = matches["similarity"].to_numpy()
    np.testing.assert_allclose(
        similarities, cosines[matches["key"], matches["neighbour"]]
    )
    np.testing.assert_allclose(
        np.sort(similarities.reshape(-1, 3)), np.sort(cosines)[:, -3:]
    )
    assert peak_bytes < cosines.nbytes
