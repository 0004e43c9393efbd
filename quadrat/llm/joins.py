"""Joins that broadcast a side only after looking at its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType


def table_bytes(table: DataFrame) -> int:
    """About how much memory the rows of a written table take."""
    size = F.lit(16 + 16 * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, ArrayType):
            size = size + 64 * F.coalesce(F.size(field.name), F.lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
    return table.agg(F.sum(size)).first()[0] or 0


def join_sized(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               broadcast_bytes: int = 48 << 20) -> DataFrame:
    """Join with a written table, broadcast if it takes at most ``broadcast_bytes``, else left to the planner."""
    return large.join(F.broadcast(small) if table_bytes(small) <= broadcast_bytes else small, on, how)
