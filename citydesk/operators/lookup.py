"""Size-aware joins between fact tables and lookup tables that are usually small but unbounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Fixed hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 48, 8


def _field_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        return _FIELD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return _FIELD_BYTES + sum(
            _field_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _field_bytes(F.map_keys(value), keys_type) + _field_bytes(
            F.map_values(value), values_type
        )
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, item: acc + _field_bytes(item, kind.elementType),
        )
        return _FIELD_BYTES + F.coalesce(element_bytes, F.lit(0))
    return _FIELD_BYTES


def size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate estimating the memory ``table`` needs in a hash join. Fixed-width columns are not read."""
    row_bytes = _ROW_BYTES + sum(
        _field_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    return F.coalesce(F.sum(F.lit(row_bytes)), F.lit(0))


def is_broadcastable(n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast limit."""
    return n_bytes <= BROADCAST_LIMIT_BYTES


def max_broadcast_rows(n_fields: int) -> int:
    """Return how many rows of ``n_fields`` fixed-width fields fit within the broadcast limit."""
    return BROADCAST_LIMIT_BYTES // (_ROW_BYTES + n_fields * _FIELD_BYTES)


def broadcast_if_small(table: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a size-based join hint to ``table``, computing :func:`size_in_bytes` unless ``n_bytes`` is given.

    A small table is broadcast, which avoids shuffling the other side and is unaffected by key skew. A large table
    uses a sort-merge join, where adaptive query execution splits skewed partitions across tasks.
    """
    if n_bytes is None:
        n_bytes = table.agg(size_in_bytes(table)).first()[0]
    return F.broadcast(table) if is_broadcastable(n_bytes) else table.hint("merge")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str] | Column,
    n_bytes: int | None = None,
) -> DataFrame:
    """Left join ``rows`` to the lookup ``table``, broadcasting it if it is small enough."""
    return rows.join(broadcast_if_small(table, n_bytes), on, "left")
