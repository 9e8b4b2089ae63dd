"""Joins whose small side is measured before it is sent to every executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 64 << 20
#: What a row of a broadcast frame takes besides its columns, about.
ROW_BYTES = 40


def _column_bytes(field: T.StructField) -> Column:
    """About how many bytes a row's value takes."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 8


def sized(small: DataFrame) -> DataFrame:
    """The frame, marked for broadcast if it takes at most BROADCAST_BYTES, long texts and lists included.

    It is measured first, so it should be stored or cheap. A larger one stays as it is, and Spark shuffles both sides.
    """
    size = small.agg(F.sum(sum((_column_bytes(f) for f in small.schema.fields), F.lit(ROW_BYTES)))).first()[0] or 0
    return F.broadcast(small) if size <= BROADCAST_BYTES else small
