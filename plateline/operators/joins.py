"""Joins against a side whose size is checked before it is broadcast.

A roster, a request list or a micro-batch's keys are usually small, but
nothing bounds them in general. ``bounded`` counts the candidate side once;
only a side under ``max_rows`` is broadcast. ``dimension_join`` adds the way
beyond that bound: a shuffle join in which keys holding a large share of the
fact rows are salted, so one hot id does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows a broadcast side may hold.
DEFAULT_BROADCAST_ROWS = 2_000_000

# A key is hot when it holds more than this share of the fact rows; at most
# 1 / HOT_SHARE keys can qualify, so the hot-key list has a proven bound.
HOT_SHARE = 0.001
SALT_BUCKETS = 64


# Bytes the values of a broadcast side may take, whatever its width.
DEFAULT_BROADCAST_BYTES = 256 << 20


def bounded(side: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``side`` marked for broadcast if it has at most ``max_rows`` rows.

    The count is an action on the small side only. ``max_rows=None`` skips the
    check and leaves the choice to the planner and adaptive execution.
    """
    if max_rows is None:
        return side
    return F.broadcast(side) if fits_broadcast(side, max_rows) else side


def fits_broadcast(side: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``side`` has at most ``max_rows`` rows and ``DEFAULT_BROADCAST_BYTES`` of values.

    Both are summed in every task first, so no rows travel for the check.
    """
    if max_rows is None:
        return False
    size = F.lit(16 + 8 * len(side.columns)).cast("long")
    for field in side.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    rows, total = side.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= DEFAULT_BROADCAST_BYTES


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding more than ``share`` of the fact rows (at most ``1 / share`` of them).

    Counted with a map-side partial aggregate, so the hot key itself is summed
    in every task before the shuffle.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = fact.count()
    if total == 0:
        return []
    return [r[key] for r in counts.where(F.col("n") > F.lit(total * share)).select(key).collect()]


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``fact`` to a dimension on the column ``key`` present in both.

    A dimension within ``max_broadcast_rows`` is broadcast. A larger one is
    joined by shuffle; fact rows of hot keys are spread over ``salt_buckets``
    buckets by a hash of the whole row (deterministic, so a retried task
    sends each row where it went before), and only the hot keys' dimension
    rows are copied once per bucket. Every bucket of a hot key finds every
    matching dimension row, so inner and left joins keep their results.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), key, how)
    hot = hot_keys(fact, key)
    if not hot:
        return fact.join(dim, key, how)
    is_hot: Column = F.col(key).isin(hot)
    salted_fact = fact.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    salted_dim = dim.withColumn(
        "_salt",
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
