"""Brute-force reference implementations in plain Python, independent of SQL and the library under test."""

import re
from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations

import numpy as np

from tests.support import DenseMatrix


def is_valid_rating(user, recipe, rating):
    return None not in (user, recipe, rating) and 0 <= rating < float("inf")


def get_latest_ratings(events):
    """Return the latest valid (user, recipe, rating) per key, oldest first. Events start with a sequence number."""
    latest = {}
    for _, user, recipe, rating, *_ in sorted(events, key=lambda row: row[0]):
        if is_valid_rating(user, recipe, rating):
            latest.pop((user, recipe), None)
            latest[user, recipe] = rating
    return [(*key, rating) for key, rating in latest.items()]


def parse_valid_lines(lines, *id_indices):
    """Yield (line, *ids, rating) for each line whose rating and requested ID fields are well formed."""
    for line in lines:
        fields = line[2].split(",") + [""] * 6
        ids = [
            int(fields[index])
            for index in id_indices
            if re.fullmatch("[0-9]+", fields[index]) and int(fields[index]) < 2**63
        ]
        if len(ids) == len(id_indices) and re.fullmatch(
            r"[0-9]+(\.[0-9]+)?", fields[3]
        ):
            yield line, *ids, float(fields[3])


def top_n_by_score(scores, n=None):
    """Return the top ``n`` (key, score) pairs, comparing scores at nine decimals and breaking ties by ascending key."""
    return sorted(scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))[:n]


def compute_error_metrics(pairs):
    """Return the count, RMSE and MAE of (prediction, truth) pairs, skipping those without a prediction."""
    errors = np.array(
        [
            abs(prediction - truth)
            for prediction, truth in pairs
            if prediction is not None
        ]
    )
    errors[errors < 1e-6] = 0
    return (
        (len(errors), float(np.sqrt(np.mean(errors**2))), float(errors.mean()))
        if len(errors)
        else (0, None, None)
    )


def cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1))


def compute_signature(labelled_values):
    """Return the sign of a vector's projection for each of 20 hyperplanes."""

    def get_plane_sign(label, plane):
        return (
            1
            if md5(f"{label}:{plane}:42".encode()).hexdigest()[0] in "01234567"
            else -1
        )

    projections = [
        sum(get_plane_sign(label, plane) * value for label, value in labelled_values)
        for plane in range(20)
    ]
    return tuple(
        0 if abs(projection) <= 1e-9 else int(np.sign(projection))
        for projection in projections
    )


def count_shared_bands(a, b, n_bands):
    band_width = 20 // n_bands
    return sum(
        a[start : start + band_width] == b[start : start + band_width]
        for start in range(0, 20, band_width)
    )


class ReferenceModel:
    """Item-based collaborative filtering on dense vectors. ``extra`` returns features to append to a recipe's vector."""

    def __init__(
        self,
        rows,
        centred=True,
        damping=0.0,
        extra=lambda recipe: [],
        weigh=lambda similarity: similarity,
    ):
        matrix = DenseMatrix(rows)
        self.baskets = defaultdict(dict)
        for user, recipe, rating in rows:
            self.baskets[user][recipe] = rating
        self.users = matrix.users
        self.recipes = matrix.recipes
        self.rows = rows
        self.vectors = {}
        for recipe, values, is_rated in zip(
            matrix.recipes, matrix.values.T, matrix.rated.T
        ):
            if centred:
                values = np.where(
                    is_rated & (np.ptp(values[is_rated]) > 0),
                    values - values[is_rated].mean(),
                    0,
                )
            self.vectors[recipe] = np.append(values, extra(recipe))
        self._norms = {
            recipe: np.linalg.norm(vector) for recipe, vector in self.vectors.items()
        }
        self._damping, self._weigh = damping, weigh

    def similarity(self, a, b):
        if a not in self.vectors:
            return 0.0
        denominator = self._norms[a] * self._norms[b] + self._damping
        return self._weigh(
            float(self.vectors[a] @ self.vectors[b] / (denominator or 1))
        )

    def signatures(self):
        return {
            recipe: compute_signature(
                [entry for entry in zip(self.users, vector) if entry[1]]
            )
            for recipe, vector in self.vectors.items()
        }

    def nearest(self, recipe, candidates, k=None):
        weights = {
            other: self.similarity(recipe, other)
            for other in candidates
            if other != recipe
        }
        return top_n_by_score(
            {other: weight for other, weight in weights.items() if weight > 1e-9}, k
        )

    def predict(self, user, recipe, k=None, allowed=lambda a, b: True):
        basket = self.baskets.get(user, {})
        return weighted_mean_rating(
            self.nearest(
                recipe, [other for other in basket if allowed(recipe, other)], k
            ),
            basket,
        )

    def predict_unrated(self, user, k=None):
        unrated = (
            recipe
            for recipe in self.recipes
            if recipe not in self.baskets.get(user, {})
        )
        return {
            recipe: prediction
            for recipe in unrated
            if (prediction := self.predict(user, recipe, k)) is not None
        }

    def listing(self, user, neighbour_lists):
        """Map each unrated neighbour of the user's rated recipes to its (rated recipe, similarity) pairs."""
        candidates = defaultdict(list)
        for rated_recipe in self.baskets[user]:
            for recipe, similarity in neighbour_lists[rated_recipe]:
                if recipe not in self.baskets[user]:
                    candidates[recipe].append((rated_recipe, similarity))
        return candidates

    def co_rated(self):
        return {
            pair
            for basket in self.baskets.values()
            for pair in combinations(sorted(basket), 2)
        }

    def popularity(self):
        return Counter(recipe for _, recipe, _ in self.rows)


def weighted_mean_rating(neighbours, basket):
    if not neighbours:
        return None
    return sum(weight * basket[recipe] for recipe, weight in neighbours) / sum(
        weight for _, weight in neighbours
    )
