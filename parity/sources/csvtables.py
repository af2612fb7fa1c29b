"""Tables as CSV text that can be read back without loss.

A null is an empty field, an empty text one with quotes. Lists and structs are JSON
without blanks between elements, every field included. Timestamps keep microseconds
and their offset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.predicates import sql_ident

TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
OPTIONS = {
    "header": "true", "quote": '"', "escape": "\\", "lineSep": "\n", "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **TIMESTAMPS,
}


def _nested(t: T.DataType) -> bool:
    return isinstance(t, (T.ArrayType, T.StructType, T.MapType))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` into the new folder ``path``."""
    flat = [F.to_json(F.col(sql_ident(f.name)), {"ignoreNullFields": "false", **TIMESTAMPS}).alias(f.name) if _nested(f.dataType) else F.col(sql_ident(f.name))
            for f in df.schema.fields]
    df.select(*flat).write.mode("errorifexists").options(**OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table with its lists and structs still as JSON text."""
    flat = T.StructType([T.StructField(f.name, T.StringType() if _nested(f.dataType) else f.dataType) for f in schema.fields])
    # An empty field is read as nullValue, which must be a text that no field holds.
    reading = {"nullValue": uuid.uuid4().hex, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(flat).options(**OPTIONS | reading).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table with its own column types."""
    text = read_csv_text(spark, path, schema)
    return text.select(*[F.from_json(F.col(sql_ident(f.name)), f.dataType, TIMESTAMPS).alias(f.name) if _nested(f.dataType) else F.col(sql_ident(f.name))
                         for f in schema.fields])


def list_characters(text: DataFrame, schema: T.StructType) -> DataFrame:
    """One row: ``row_count`` and ``list_characters``, the length of all lists of a table from ``read_csv_text``."""
    lists = [f"coalesce(length({sql_ident(f.name)}), 0)" for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    return text.selectExpr("count(*) AS row_count", f"cast(coalesce(sum({' + '.join(lists) or '0'}), 0) AS bigint) AS list_characters")
