"""Join and explode operators that handle data skew.

Spark's AQE skew join optimization only splits a join that reads two plain shuffles. It does not apply when one
side is an aggregate on the join key, which is the common case here, so hot keys are salted explicitly.
"""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from matinee.session import (
    get_hot_key_threshold,
    estimate_partition_count,
    get_shuffle_partitions,
)
from matinee.workspace import materialize

PART = "_part"

# A key is hot if it fills at least 1/4 of an average partition. Each salt bucket holds about 1/16 of a partition.
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 16
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Detect hot keys from a sample and return a map from ``xxhash64(*keys)`` to estimated fraction of rows.

    Returns at most four keys per shuffle partition, regardless of input size. The estimate only affects
    partitioning, so sampling error cannot change query results.
    """
    spark = rows.sparkSession
    min_rows = get_hot_key_threshold(spark)
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    sample_rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_keys = (
        rows.select(*keys)
        .sample(fraction=sample_rate, seed=0)
        .rollup(xxhash64(*keys).alias("key"))
        .count()
        .filter(col("count") >= min_rows * sample_rate)
        .orderBy(desc("count"), "key")
        .limit(max_hot_keys + 1)
    )
    counts = {row["key"]: row["count"] for row in top_keys.toArrow().to_pylist()}
    sample_size = counts.pop(None, 0)
    return {
        key: count / sample_size
        for key, count in counts.items()
        if count * max_hot_keys >= sample_size
    }


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= get_broadcast_threshold(rows.sparkSession)


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, unless already broadcastable, so that ``join_dimension`` gets accurate size statistics.

    Spark assumes that an aggregate is about as large as its input. Materializing it gives its actual size, which
    avoids shuffling the fact table when the aggregate is small enough to broadcast.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    counted: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with unique keys, using a broadcast join if it fits or else a salted join.

    ``keys_like`` is a table with the same hot keys as ``facts`` that is cheaper to scan. ``counted`` names a
    dimension column holding the fact row count per key, which avoids that scan. ``partitions`` sets the number
    of partitions for the salted join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        joined = facts.join(broadcast(dimension), keys, how)
    elif counted:
        joined = salted_join(
            facts,
            dimension,
            keys,
            _hot_keys_from_counts(dimension, keys, counted),
            how,
            partitions,
        )
    else:
        hot_keys = estimate_hot_keys(facts if keys_like is None else keys_like, keys)
        joined = salted_join(facts, dimension, keys, hot_keys, how, partitions)
    return joined.select(*dict.fromkeys(facts.columns + joined.columns))


def join_dimension_and_repartition(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str,
    *,
    by: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Apply ``join_dimension`` and partition the result on the ``by`` columns, bounding the rows per task.

    ``like`` is a table that is cheap to scan, with about the same row count as ``facts`` and the same hot keys.
    """
    partitions = estimate_partition_count(facts.sparkSession, like.count())
    if fits_broadcast(dimension):
        return join_dimension(facts.repartition(partitions, *by), dimension, on, how)
    return join_dimension(
        facts, dimension, on, how, keys_like=like, partitions=partitions
    ).repartition(partitions, *by)


def with_part(rows: DataFrame, key: str) -> DataFrame:
    """Add the salt column ``PART``, which splits each hot key into many groups and is null for all other keys."""
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), lit(num_salts))
    return rows.withColumn(
        PART, when(xxhash64(key).isin(list(estimate_hot_keys(rows, [key]))), salt)
    )


@contextlib.contextmanager
def stream_lookup(
    stream: DataFrame, dimension: DataFrame, key: str, keys_like: DataFrame
) -> Iterator[DataFrame]:
    """Yield a stream-static inner join. ``keys_like`` is a static sample of the stream, used to detect hot keys.

    A large dimension is partitioned, sorted and cached once, so that each micro-batch shuffles only its own rows.
    Run the streaming query inside the ``with`` block, as the dimension is unpersisted on exit.
    """
    if fits_broadcast(dimension):
        yield stream.join(broadcast(dimension), key)
        return
    salted_stream, salted_dim, keys = _add_salt(
        stream, dimension, [key], estimate_hot_keys(keys_like, [key])
    )
    cached_dim = (
        salted_dim.repartition(get_shuffle_partitions(stream.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        cached_dim.count()
        yield salted_stream.join(cached_dim, keys).drop("_salt")
    finally:
        cached_dim.unpersist()


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, float],
    how: str,
    partitions: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting ``hot_keys`` to distribute their fact rows across tasks.

    Dimension rows are replicated only for hot keys, in proportion to each key's fraction of the fact rows.
    """
    salted_facts, salted_dim, salted_keys = _add_salt(facts, dimension, keys, hot_keys)
    if partitions:
        salted_facts, salted_dim = (
            df.repartition(partitions, *salted_keys)
            for df in (salted_facts, salted_dim)
        )
    return salted_facts.join(salted_dim, salted_keys, how).drop("_salt")


def _hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], counted: str
) -> dict[int, float]:
    spark = counts.sparkSession
    share = col(counted) / counts.agg(F.sum(counted)).scalar()
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    is_hot = (share * max_hot_keys >= 1) & (
        col(counted) >= get_hot_key_threshold(spark)
    )
    return dict(counts.filter(is_hot).select(xxhash64(*keys), share).collect())


def _add_salt(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, float],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the facts, dimension and join keys, adding ``_salt`` to each if there are any hot keys."""
    if not hot_keys:
        return facts, dimension, list(keys)

    spark = facts.sparkSession
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    salts_per_key = spark.createDataFrame(
        pa.table(
            {
                "_hot": list(hot_keys),
                "_salts": [
                    math.ceil(share * total_salts) for share in hot_keys.values()
                ],
            }
        )
    )
    key_hash = xxhash64(
        *[col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    salt_count = coalesce("_salts", lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(broadcast(salts_per_key), key_hash == col("_hot"), "left")
        return joined.select(*rows.columns, salt.alias("_salt"))

    # Include the partition id in the hash so that duplicate rows can get different salts.
    salted_facts = with_salt(
        facts, pmod(xxhash64(spark_partition_id(), *facts.columns), salt_count)
    )
    salted_dim = with_salt(dimension, explode(sequence(lit(0), salt_count - 1)))
    return salted_facts, salted_dim, [*keys, "_salt"]


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row over the integers from ``start`` to ``end`` inclusive, splitting long ranges across tasks."""
    spark = rows.sparkSession
    chunk_size = greatest(lit(get_hot_key_threshold(spark)), ceil(sqrt(end - start)))
    chunks = rows.withColumn("_run", explode(sequence(start, end, chunk_size)))
    chunk_end = least(col("_run") + chunk_size - 1, end)
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    repartitioned = chunks.repartition(get_shuffle_partitions(spark), *chunks.columns)
    return repartitioned.withColumn(
        output_col, explode(sequence("_run", chunk_end))
    ).drop("_run")
