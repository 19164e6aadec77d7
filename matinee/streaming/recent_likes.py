"""Track each user's latest likes in Spark's state store, so a micro-batch's cost depends only on the users in it.

Each like is a row of ``_FIELDS``. Its ``likes`` count includes any older likes that were pruned and rolled up into it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matinee.operators.sequences import timed_likes

MAX_RECENT_LIKES = 5

# Up to 64 users with adjacent IDs share a state key to amortize the overhead of each pandas call.
_BLOCK_BITS = 6
_FIELDS = ["user_id", "ts", "movie_id", "likes"]
_STATE_SCHEMA = "likes array<long>"
_OUTPUT_SCHEMA = (
    "user_id long, liked_count long, last_ts long, recent_movies array<long>"
)


def track_recent_likes(ratings_df: DataFrame) -> DataFrame:
    """Return a stream of ``(user_id, liked_count, last_ts, recent_movies)``, one row per user updated in each batch.

    Likes are pre-aggregated before the shuffle, so each task emits only a few rows even for a hot key.
    """
    likes_df = (
        timed_likes(ratings_df)
        .withColumn("likes", lit(1).cast("long"))
        .select(*_FIELDS)
    )
    preaggregated_df = likes_df.mapInArrow(
        _keep_latest_likes_per_batch, likes_df.schema
    )
    grouped_by_block = preaggregated_df.withColumn(
        "block", shiftright("user_id", _BLOCK_BITS)
    ).groupBy("block")
    return grouped_by_block.applyInPandasWithState(
        _update_block_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _keep_latest_likes(likes: np.ndarray) -> np.ndarray:
    """Return each user's latest ``MAX_RECENT_LIKES`` likes, newest first."""
    sorted_likes = likes[np.lexsort(likes.T[::-1])[::-1]]
    user_ids = sorted_likes[:, 0]
    latest_indices = np.flatnonzero(
        (user_ids != np.roll(user_ids, MAX_RECENT_LIKES))
        | (np.arange(len(user_ids)) < MAX_RECENT_LIKES)
    )
    return np.column_stack(
        [
            sorted_likes[latest_indices, :-1],
            np.add.reduceat(sorted_likes[:, -1], latest_indices),
        ]
    )


def _keep_latest_likes_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(_keep_latest_likes(np.column_stack(batch.columns)).T), _FIELDS
        )


def _update_block_state(
    block: tuple[int], parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    likes = np.array(state.getOption or [], np.int64).reshape(-1, len(_FIELDS))
    updated_user_ids = set()
    for pdf in parts:
        likes = _keep_latest_likes(np.concatenate([likes, pdf[_FIELDS].to_numpy()]))
        updated_user_ids.update(pdf["user_id"])
    state.update((likes.ravel().tolist(),))
    output_rows = []
    for user_id, user_likes in itertools.groupby(likes.tolist(), lambda like: like[0]):
        if user_id in updated_user_ids:
            _, timestamps, movie_ids, counts = zip(*user_likes, strict=True)
            output_rows.append((user_id, sum(counts), timestamps[0], list(movie_ids)))
    yield pd.DataFrame(
        output_rows, columns=["user_id", "liked_count", "last_ts", "recent_movies"]
    )
