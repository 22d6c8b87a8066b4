"""Predict known ratings within user blocks, avoiding a further shuffle by user and recipe."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.functions.arrays import weighted_means
from tastemesh.functions.numeric import snap_to_zero
from tastemesh.operators.parcels import apply_to_packed_blocks, pack_by_block
from tastemesh.operators.prediction import with_absolute_error
from tastemesh.operators.ratings import RATING_KEYS
from tastemesh.operators.tiles import hash_part_id

# Number of ratings per block, as a multiple of the rows per task.
BLOCK_SCALE = 2

_PREDICTION_SCHEMA = "user_id BIGINT, recipe_id BIGINT, n_neighbours BIGINT, prediction DOUBLE, truth DOUBLE"


def predict_in_blocks(
    df: DataFrame,
    n_blocks: int,
    build_evidence: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Compute ``predict_known_ratings`` per block, for evidence with a count column ``n``.

    ``df`` holds the evidence, unless ``build_evidence`` is given to derive it from each block's rows.
    Each user's predictions are co-located in the output.
    """
    packed = pack_by_block(df, hash_part_id(n_blocks, "user_id"))
    predictions = apply_to_packed_blocks(
        packed,
        n_blocks,
        lambda block: _aggregate_evidence(
            build_evidence(block) if build_evidence else block
        ),
        _PREDICTION_SCHEMA,
    )
    return with_absolute_error(
        predictions.withColumn("prediction", snap_to_zero("prediction"))
    )


def _aggregate_evidence(evidence: pa.Table) -> pa.Table:
    order = np.lexsort([evidence[name].to_numpy() for name in reversed(RATING_KEYS)])
    columns = {name: evidence[name].to_numpy()[order] for name in evidence.column_names}
    users, recipes = (columns[name] for name in RATING_KEYS)
    group_starts = np.flatnonzero(
        np.append(True, (users[1:] != users[:-1]) | (recipes[1:] != recipes[:-1]))[
            : len(users)
        ]
    )
    means = weighted_means(group_starts, columns["similarity"], columns["rating"])
    return pa.table(
        {
            "user_id": users[group_starts],
            "recipe_id": recipes[group_starts],
            "n_neighbours": np.add.reduceat(columns["n"], group_starts),
            "prediction": pa.array(means, from_pandas=True),
            "truth": np.maximum.reduceat(columns["truth"], group_starts),
        }
    )
