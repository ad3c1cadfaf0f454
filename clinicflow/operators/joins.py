"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. These joins salt hot keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clinicflow.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
# A key is hot at this fraction of the average task's rows, if sampled often enough to rule out noise.
_HOT_KEY_TASK_FRACTION = 0.25
_MIN_SAMPLE_COUNT = 5
# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 1_024
_MAX_IN_LIST_KEYS = 1_000


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hashes of the hot keys found by sampling. They affect load balancing, not results."""
    sample = df.select(xxhash64(*on).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    top_keys = (
        sample.rollup("key").count().orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1)
    )
    key_counts = dict(top_keys.collect())
    samples_per_task = key_counts.pop(None, 0) / get_shuffle_partitions(df.sparkSession)
    threshold = max(_MIN_SAMPLE_COUNT, _HOT_KEY_TASK_FRACTION * samples_per_task)
    return [key for key, count in key_counts.items() if count >= threshold]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Join by salting the `find_hot_keys` keys in ``df`` and replicating them in ``lookup_df``."""
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    num_salts = min(_MAX_SALTS, 4 * get_shuffle_partitions(df.sparkSession))
    salts_per_key = when(xxhash64(*on).isin(*hot_keys), num_salts).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), salts_per_key))
    # Cast the join keys to the same types so that both sides produce the same hashes.
    aligned = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in on}
    )
    replicated = aligned.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table if it is small enough; otherwise hot keys are salted by the
    ``spread_by`` columns. ``like`` is a cheaper DataFrame than ``df`` to sample for hot keys.
    """
    hot_keys = (
        []
        if can_broadcast(lookup_df)
        else find_hot_keys(df if like is None else like, on)
    )
    return salted_join(df, lookup_df, on, spread_by, how, hot_keys)


def build_pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate matching at least the rows whose ``column`` value appears in ``batch``.

    Apply it before joining a small batch to a large history table. Parquet evaluates it against
    statistics, so only the relevant pages are read if the table is sorted by the column or was
    appended in that order.
    """
    key = col(column)
    values = [
        value for (value,) in batch.select(key).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(values) > _MAX_IN_LIST_KEYS:
        return key.between(*batch.agg(F.min(key), F.max(key)).first()) | key.isNull()
    in_filter = key.isin([value for value in values if value is not None])
    return in_filter | key.isNull() if None in values else in_filter


def join_one_to_many(
    parents: DataFrame, children: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``parents`` to ``children``, handling skew in the number of children per parent."""
    children = children.dropna(subset=list(on)).withColumn("_is_child", lit(True))
    hot_keys = [] if can_broadcast(children) else find_hot_keys(children, on)
    joined = salted_join(children, parents, on, spread_by, "right", hot_keys)
    # A parent with a hot key always has children, so drop its unmatched salted replicas.
    return joined.filter(col("_is_child") | ~xxhash64(*on).isin(hot_keys)).drop(
        "_is_child"
    )
