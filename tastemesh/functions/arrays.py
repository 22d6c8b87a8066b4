"""Grouping and ranking of numpy arrays inside a task."""

import numpy as np

from tastemesh.functions.numeric import EPSILON

# Terms that a task forms in one go, which bounds its memory.
MAX_TERMS_PER_CHUNK = 1 << 16


def expand_ranges(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number in some ranges, the index of its range and the number."""
    owners = np.repeat(np.arange(len(first)), stop - first)
    return owners, np.arange(len(owners)) + (stop - np.cumsum(stop - first))[owners]


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would be in a sorted array, and whether it is there."""
    places = np.searchsorted(ordered, values)
    return places, (
        ordered.take(places, mode="clip") == values
        if len(ordered)
        else np.zeros(len(values), bool)
    )


def runs(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    return starts, np.diff(starts, append=len(groups))


def chunk_by_group(groups: np.ndarray, n_terms: np.ndarray) -> list[np.ndarray]:
    """The indexes of an array, in portions of about ``TERMS_AT_ONCE`` terms that keep each run of ``groups`` whole."""
    starts, _ = runs(groups)
    terms_before = (np.cumsum(n_terms) - n_terms)[starts]
    return np.split(
        np.arange(len(groups)), starts[runs(terms_before // MAX_TERMS_PER_CHUNK)[0][1:]]
    )


def top_k_per_group(
    groups: np.ndarray, keys: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of each group's ``k`` highest keys, and their places from 1. Ties go to the lower index."""
    order = np.lexsort((-keys, groups))
    places = np.arange(1, len(order) + 1) - np.repeat(*runs(groups[order]))
    return order[places <= k], places[places <= k].astype(np.int32)


def weighted_means(
    starts: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The weighted mean of each run; NaN where the weights cancel out. Equal values give exactly that value."""
    totals = np.add.reduceat(weights, starts)
    top = np.maximum.reduceat(values, starts)
    totals = np.where(np.abs(totals) < EPSILON, np.nan, totals)
    all_equal = (np.minimum.reduceat(values, starts) == top) & ~np.isnan(totals)
    return np.where(all_equal, top, np.add.reduceat(weights * values, starts) / totals)
