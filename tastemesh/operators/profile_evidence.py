"""Compute personal-profile evidence for a block of users; see ``profiles.predict_by_profile``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tastemesh.functions.arrays import (
    chunk_by_group,
    runs,
    expand_ranges,
    weighted_means,
)
from tastemesh.functions.numeric import EPSILON
from tastemesh.operators.ratings import RATING_KEYS

# Partial aggregates over each entry's neighbours: (entry index, weighted mean rating, similarity sum, neighbour count).
_EvidenceSums = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def profile_evidence(
    profiles: pa.Table, features: Sequence[str], min_alignment: float
) -> pa.Table:
    """Return at most two evidence rows per rating. ``profiles`` must hold complete user baskets and a column per feature."""
    profiles = profiles.sort_by("user_id")
    users, recipes, ratings = (
        profiles[name].to_numpy() for name in (*RATING_KEYS, "rating")
    )
    unit_vectors = np.array(
        [ratings, *(profiles[name].to_numpy() for name in features)]
    )
    unit_vectors /= np.sqrt(np.einsum("ij,ij->j", unit_vectors, unit_vectors))
    is_aligned = (unit_vectors.min(0) >= 0) & (unit_vectors[1] >= min_alignment)
    sums = _compute_pooled_sums(
        users, ratings, unit_vectors, is_aligned
    ), *_compute_pairwise_sums(users, recipes, ratings, unit_vectors, is_aligned)
    indices, means, similarities, counts = map(np.concatenate, zip(*sums))
    target_columns = {
        "user_id": users[indices],
        "recipe_id": recipes[indices],
        "truth": ratings[indices],
    }
    return pa.table(
        target_columns | {"rating": means, "similarity": similarities, "n": counts}
    )


def _compute_pooled_sums(
    users: np.ndarray,
    ratings: np.ndarray,
    unit_vectors: np.ndarray,
    is_aligned: np.ndarray,
) -> _EvidenceSums:
    """Aggregate evidence among each user's aligned entries using leave-one-out vector sums."""
    _, sizes = runs(users[is_aligned])
    indices = np.flatnonzero(is_aligned)[np.repeat(sizes > 1, sizes)]
    (starts, sizes), ratings = runs(users[indices]), ratings[indices]

    def reduce_per_user(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reduction.reduceat(values, starts), sizes)

    def dot_with_others(factor: np.ndarray | float) -> np.ndarray:
        components = (component[indices] for component in unit_vectors)
        return sum(
            component
            * (reduce_per_user(np.add, component * factor) - component * factor)
            for component in components
        )

    similarities = dot_with_others(1.0)
    means = np.clip(
        dot_with_others(ratings) / similarities,
        reduce_per_user(np.minimum, ratings),
        reduce_per_user(np.maximum, ratings),
    )
    return indices, means, similarities, np.repeat(sizes - 1, sizes)


def _compute_pairwise_sums(
    users: np.ndarray,
    recipes: np.ndarray,
    ratings: np.ndarray,
    unit_vectors: np.ndarray,
    is_aligned: np.ndarray,
) -> Iterator[_EvidenceSums]:
    """Aggregate evidence from each user's pairs of entries in which at least one is unaligned."""
    unaligned = np.flatnonzero(~is_aligned)
    for targets, candidates in (
        (np.flatnonzero(is_aligned), unaligned),
        (unaligned, np.arange(len(users))),
    ):
        range_starts, range_stops = (
            np.searchsorted(users[candidates], users[targets], side)
            for side in ("left", "right")
        )
        for chunk in chunk_by_group(targets, range_stops - range_starts):
            target_indices, candidate_indices = expand_ranges(
                range_starts[chunk], range_stops[chunk]
            )
            own = targets[chunk][target_indices]
            other = candidates[candidate_indices]
            weights = np.einsum(
                "ij,ij->j", unit_vectors[:, own], unit_vectors[:, other]
            )
            is_neighbour = (weights > EPSILON) & (
                is_aligned[own] | is_aligned[other] | (recipes[own] != recipes[other])
            )
            own = own[is_neighbour]
            other = other[is_neighbour]
            weights = weights[is_neighbour]
            starts, sizes = runs(own)
            yield own[starts], weighted_means(
                starts, weights, ratings[other]
            ), np.add.reduceat(weights, starts), sizes
