"""Expressions that estimate in-memory row size, used to check a table's size before broadcasting it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskloom.functions.numeric import quoted

FIXED_WIDTH_BYTES = 8
# Overhead per row, string or collection: offsets, lengths and null bitmaps.
HEADER_BYTES = 16


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes, including the contents of its strings, arrays and maps."""
    return F.expr(_struct_size_sql("", schema))


def _struct_size_sql(prefix: str, schema: StructType) -> str:
    field_sizes = [
        _value_size_sql(prefix + quoted(field.name), field.dataType) for field in schema
    ]
    return " + ".join([f"{HEADER_BYTES}L", *field_sizes])


def _value_size_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            content_size = f"octet_length({expr})"
        case ArrayType():
            content_size = f"aggregate({expr}, 0L, (total, item) -> total + {_value_size_sql('item', data_type.elementType)})"
        case MapType():
            keys_size = _value_size_sql(
                f"map_keys({expr})", ArrayType(data_type.keyType)
            )
            values_size = _value_size_sql(
                f"map_values({expr})", ArrayType(data_type.valueType)
            )
            content_size = f"{keys_size} + {values_size}"
        case StructType():
            content_size = _struct_size_sql(f"{expr}.", data_type)
        case _:
            return str(FIXED_WIDTH_BYTES)
    return f"{HEADER_BYTES} + coalesce({content_size}, 0)"
