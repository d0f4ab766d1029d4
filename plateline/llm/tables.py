"""Tables that a job writes on its way, and joins whose small side is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateline.workspace import run_folder

BROADCAST_BYTES = 64 << 20


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a fresh folder of the shared checkpoint directory and read them back.

    This cuts the lineage: a lost executor costs no recomputation of what stands before it.
    """
    path = run_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small(side: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table marked for broadcast if its values take at most ``max_bytes``, else unchanged."""
    row = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in side.schema), F.lit(24).cast("long"))
    size = side.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(side) if size <= max_bytes else side


def _bytes(value: Column, kind: T.DataType) -> Column:
    """About the memory that a value takes, with all that is nested in it."""
    inside = F.lit(0).cast("long")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        inside = F.octet_length(value).cast("long")
    elif isinstance(kind, T.StructType):
        inside = sum((_bytes(value[f.name], f.dataType) for f in kind), inside)
    elif isinstance(kind, T.ArrayType):
        inside = F.aggregate(value, inside, lambda total, x: total + _bytes(x, kind.elementType))
    elif isinstance(kind, T.MapType):
        keys, values = T.ArrayType(kind.keyType), T.ArrayType(kind.valueType)
        inside = _bytes(F.map_keys(value), keys) + _bytes(F.map_values(value), values)
    return F.coalesce(inside, F.lit(0)) + 8
