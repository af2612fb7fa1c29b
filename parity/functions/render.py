"""Render values of any type as text for long-form evidence tables.

Long-form evidence puts values of many columns into one text column.  The rendering
must be fixed, unambiguous and identical for both sides: text stays verbatim; nested
values become JSON (so a null element is not confused with the string "null");
timestamps carry their UTC offset; binaries become hexadecimal; numbers and dates use
Spark's canonical text.  A null value stays null.
"""

from __future__ import annotations

from pyspark.sql import types as T

from parity.functions.predicates import is_text, sql_string


def render_text_sql(x: str, t: T.DataType) -> str:
    """SQL text rendering the value ``x`` of type ``t`` as text, as ``render_text`` does."""
    if is_text(t):
        return f"CAST({x} AS STRING)"
    if isinstance(t, (T.ArrayType, T.StructType, T.MapType)):
        return f"to_json({x})"
    if isinstance(t, T.TimestampType):
        return f"date_format({x}, {sql_string(TIMESTAMP_PATTERN)})"
    if isinstance(t, T.TimestampNTZType):
        return f"date_format({x}, {sql_string(TIMESTAMP_NTZ_PATTERN)})"
    if isinstance(t, T.BinaryType):
        return f"hex({x})"
    return f"CAST({x} AS STRING)"


TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

