"""Graph algorithms on recipes: connected components, PageRank and random walks."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from tastemesh.functions.numeric import at_least
from tastemesh.functions.vectors import divide_or_zero, vector_sum
from tastemesh.operators.dominant_user import find_dominant_user
from tastemesh.operators.joins import RepeatedLookup, skew_aware_join
from tastemesh.operators.linear_systems import solve_conjugate_gradient
from tastemesh.operators.ordering import build_dense_index
from tastemesh.operators.ratings import (
    RATING_KEYS,
    filter_ratings_by_users,
    with_recipe_columns,
    with_user_columns,
)
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    canonical_pair,
    symmetrise_pairs,
    drop_zero_entries,
    compute_positive_pairs,
)
from tastemesh.operators.strong_pairs import find_pairs_above_threshold
from tastemesh.operators.symmetric_matrix import SymmetricMatrix
from tastemesh.operators.user_blocks import UserBlocks
from tastemesh.storage.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_large,
    release,
)

RESTART_PROBABILITY = 0.15

# Number of walks per batch (the ``team`` column). Each node stores a batch as one array.
WALKS_PER_TEAM = 32


def connected_components(pairs: DataFrame) -> DataFrame:
    """Assign each recipe in ``pairs`` a ``label`` that identifies its connected component.

    Uses randomised contraction: each iteration merges every node into its first neighbour in a new pseudo-random
    order. This removes a constant fraction of the nodes, so even a long path needs only a logarithmic number of
    iterations (Bögeholz, Brand and Todor, 2020), and high-degree nodes only ever go through an aggregation.
    """
    labels, stale_dfs = None, []
    for iteration in count():
        pairs, metrics = materialise_with_metrics(
            pairs.select(*PAIR_KEYS), rows=F.count("*")
        )
        release(*stale_dfs)
        if labels is not None and not metrics["rows"]:
            release(pairs)
            return labels
        candidates = symmetrise_pairs(pairs).select(
            "recipe_id", explode(array("recipe_id", "neighbour_id")).alias("label")
        )
        min_hash_label = min_by("label", xxhash64(lit(iteration), "label"))
        label_mapping = materialise(
            candidates.groupBy("recipe_id").agg(min_hash_label.alias("label"))
        )
        if labels is None:
            stale_dfs, labels = [pairs], label_mapping
        else:
            stale_dfs = [pairs, labels, label_mapping]
            labels = materialise(_relabel(labels, "label", label_mapping))
        pairs = _relabel(
            _relabel(pairs, "recipe_a", label_mapping), "recipe_b", label_mapping
        )
        pairs = (
            pairs.filter(col("recipe_a") != col("recipe_b"))
            .select(*canonical_pair(*PAIR_KEYS))
            .distinct()
        )


def _relabel(rows: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with the id of the node it was merged into."""
    joined = skew_aware_join(
        rows, label_mapping.toDF(column, "merged"), [column], rows.columns, "left"
    )
    return joined.withColumn(column, coalesce("merged", column)).select(*rows.columns)


def cluster_recipes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Cluster recipes connected by uncentred similarities of at least ``threshold``, keyed by their lowest id."""
    dominant_user = find_dominant_user(drop_zero_entries(vectors))
    if dominant_user:
        # Any two recipes linked only through this user are also linked to the recipe with the highest ``lead``.
        hub_recipe = materialise(
            dominant_user.basket.orderBy(desc("lead"), "recipe_id").limit(1)
        )
        pairs = dominant_user.listed_pairs(hub_recipe).filter(
            at_least("similarity", threshold)
        )
    else:
        pairs = find_pairs_above_threshold(vectors, threshold)
    recipes = (
        vectors.select("recipe_id")
        .distinct()
        .join(connected_components(pairs), "recipe_id", "left")
    )
    recipes = materialise(recipes.withColumn("label", coalesce("label", "recipe_id")))
    clusters = recipes.groupBy("label").agg(
        F.min("recipe_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return skew_aware_join(recipes, clusters, ["label"], ["recipe_id"]).drop("label")


def compute_pagerank(vectors: DataFrame, relative_error: float = 1e-7) -> DataFrame:
    """Compute PageRank over the positive similarities, scaled to a mean ``score`` of 1.

    The graph is undirected, so the linear system is symmetric in score divided by weighted degree.
    The conjugate gradient method solves it in about a quarter of the steps that power iteration needs.
    """
    dominant_user = find_dominant_user(drop_zero_entries(vectors))
    if dominant_user:
        canonical_corrections = dominant_user.corrections().filter(
            col("recipe_id") < col("neighbour_id")
        )
        pairs = materialise(canonical_corrections.toDF(*PAIR_KEYS, "n", "weight"))
        ones = dominant_user.basket.select("recipe_id", lit(1.0).alias("value"))
        edges = symmetrise_pairs(pairs).unionByName(
            dominant_user.pooled_sums(ones), allowMissingColumns=True
        )
    else:
        pairs = materialise(
            compute_positive_pairs(vectors).withColumnRenamed("similarity", "weight")
        )
        edges = symmetrise_pairs(pairs).withColumn("n", lit(1))
    nodes = edges.groupBy(col("recipe_id").alias("node")).agg(
        F.sum("n").alias("n_links"),
        F.sum("weight").alias("diagonal"),
        lit(RESTART_PROBABILITY).alias("target"),
    )
    nodes = materialise(nodes.filter(col("n_links") > 0))
    weights = SymmetricMatrix(pairs, nodes)

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        damped = vector.select(
            "node", ((1 - RESTART_PROBABILITY) * col("value")).alias("value")
        )
        product = weights.times(damped)
        if dominant_user:
            dominant_sums = dominant_user.pooled_sums(damped.toDF("recipe_id", "value"))
            product = product.union(dominant_sums.select("recipe_id", "weighted"))
        return product

    solution = solve_conjugate_gradient(
        nodes, multiply_off_diagonal, RESTART_PROBABILITY * relative_error
    )
    score = col("solution") * col("diagonal")
    return nodes.join(solution, "node").select(
        col("node").alias("recipe_id"), "n_links", score.alias("score")
    )


def random_walk_with_restart(
    ratings: DataFrame, users: DataFrame, n_steps: int
) -> DataFrame:
    """Return as ``score`` the exact probability that a user's walk is at each recipe on its last step.

    A step goes from a user to a recipe they rated. The walk then restarts at its source user with
    probability ``RESTART_PROBABILITY``, or else continues to one of the recipe's raters. Both
    transitions are weighted by rating.
    """
    positive_ratings = materialise_large(
        ratings.filter(col("rating") > 0).select(*RATING_KEYS, "rating")
    )
    source_users = materialise(build_dense_index(users, ["user_id"], "walk"))
    n_walks = max(source_users.count(), 1)
    width = min(WALKS_PER_TEAM, n_walks)
    source_users = source_users.selectExpr(
        "user_id", f"walk div {width} AS team", f"int(walk % {width}) AS lane"
    )
    one_hot = transform(
        sequence(lit(0), lit(width - 1)), lambda i: (i == col("lane")).cast("double")
    )
    initial_mass = source_users.select("user_id", "team", one_hot.alias("mass"))
    blocks = UserBlocks.of(
        positive_ratings.withColumnRenamed("rating", "weight"), width
    )
    if blocks:
        recipe_mass = _walk_in_blocks(
            blocks, positive_ratings, initial_mass, width, -(-n_walks // width), n_steps
        )
    else:
        recipe_mass = _walk_by_join(positive_ratings, initial_mass, width, n_steps)

    scores = recipe_mass.select(
        "recipe_id", "team", posexplode("mass").alias("lane", "score")
    )
    return skew_aware_join(
        scores.filter(col("score") > 0), source_users, ["team", "lane"], ["recipe_id"]
    ).select(*RATING_KEYS, "score")


def _walk_in_blocks(
    blocks: UserBlocks,
    positive_ratings: DataFrame,
    initial_mass: DataFrame,
    width: int,
    n_batches: int,
    n_steps: int,
) -> DataFrame:
    """Propagate probability directly from recipe to recipe, one batch at a time. A restart repeats the first step."""
    source_ratings = filter_ratings_by_users(positive_ratings, initial_mass)
    source_users = materialise(
        initial_mass.join(
            source_ratings.groupBy("user_id").agg(F.sum("rating").alias("given")),
            "user_id",
        )
    )
    first_step_sum = vector_sum("mass", width, col("rating") / col("given")).alias(
        "mass"
    )
    first_step_mass = materialise(
        with_user_columns(source_ratings, source_users)
        .groupBy("recipe_id", "team")
        .agg(first_step_sum)
    )
    recipe_totals = materialise(
        positive_ratings.groupBy("recipe_id").agg(F.sum("rating").alias("received"))
    )
    normalised_mass = divide_or_zero("mass", "received", width).alias("vector")
    incoming_mass = vector_sum("mass", width, col("share")).alias("mass")

    def walk_batch(batch_id: int) -> DataFrame:
        recipe_mass = first_step_mass.filter(col("team") == batch_id).drop("team")
        propagated = None
        restarts = recipe_mass.withColumn("share", lit(RESTART_PROBABILITY))
        for _ in range(n_steps - 1):
            outgoing = recipe_mass.join(recipe_totals, "recipe_id").select(
                "recipe_id", normalised_mass
            )
            previous = propagated
            propagated = materialise(blocks.pass_on(outgoing))
            release(previous)
            continuing = propagated.select(
                "recipe_id", "vector", lit(1 - RESTART_PROBABILITY)
            )
            recipe_mass = (
                restarts.union(continuing).groupBy("recipe_id").agg(incoming_mass)
            )
        return recipe_mass.withColumn("team", lit(batch_id))

    recipe_mass = reduce(DataFrame.union, map(walk_batch, range(n_batches)))
    blocks.release()
    return recipe_mass


def _walk_by_join(
    positive_ratings: DataFrame, initial_mass: DataFrame, width: int, n_steps: int
) -> DataFrame:
    edges = _build_transition_edges(positive_ratings)
    restarts = initial_mass.withColumn("share", lit(RESTART_PROBABILITY))
    incoming_mass = vector_sum("mass", width, col("share")).alias("mass")
    with (
        RepeatedLookup(
            edges.select(*RATING_KEYS, col("to_recipe").alias("share")),
            "user_id",
            "recipe_id",
        ) as user_to_recipe,
        RepeatedLookup(
            edges.select(*RATING_KEYS, col("to_user").alias("share")),
            "recipe_id",
            "user_id",
        ) as recipe_to_user,
    ):
        user_mass, recipe_mass = initial_mass, None
        for _ in range(n_steps):
            previous, recipe_mass = recipe_mass, materialise(
                user_to_recipe.join(user_mass)
                .groupBy("recipe_id", "team")
                .agg(incoming_mass)
            )
            release(previous)
            user_mass = (
                recipe_to_user.join(recipe_mass).drop("recipe_id").unionByName(restarts)
            )
            user_mass = user_mass.groupBy("user_id", "team").agg(incoming_mass)
    return recipe_mass


def _build_transition_edges(positive_ratings: DataFrame) -> DataFrame:
    """Return one edge per positive rating, with the transition probabilities ``to_recipe`` and ``to_user``."""
    user_totals = materialise_large(
        positive_ratings.groupBy("user_id").agg(F.sum("rating").alias("given"))
    )
    recipe_totals = materialise_large(
        positive_ratings.groupBy("recipe_id").agg(F.sum("rating").alias("received"))
    )
    return materialise(
        with_recipe_columns(
            with_user_columns(positive_ratings, user_totals), recipe_totals
        ).select(
            *RATING_KEYS,
            (col("rating") / col("given")).alias("to_recipe"),
            ((1 - RESTART_PROBABILITY) * col("rating") / col("received")).alias(
                "to_user"
            ),
        )
    )
