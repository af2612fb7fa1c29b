"""Work out, from the two schemas alone, which columns are keys, compared, excluded
or present on one side only.

This runs on the driver over ``StructType`` metadata; no data is read.  Column names
match exactly and case-sensitively, whatever ``spark.sql.caseSensitive`` says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parity.functions.predicates import types_compatible


class ComparisonError(ValueError):
    """The two sources cannot be compared as asked."""


def _index(schema: T.StructType, side: str) -> dict[str, int]:
    names = [f.name for f in schema.fields]
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise ComparisonError(f"the {side} side has the column {n!r} twice")
        seen[n] = i
    return seen


@dataclass(frozen=True)
class ColumnPlan:
    """Positions and types of the columns that take part in a comparison."""

    key: tuple[str, ...]
    left_schema: T.StructType
    right_schema: T.StructType
    compared: tuple[str, ...]
    left_index: dict
    right_index: dict

    def left_type(self, name: str) -> T.DataType:
        return self.left_schema.fields[self.left_index[name]].dataType

    def right_type(self, name: str) -> T.DataType:
        return self.right_schema.fields[self.right_index[name]].dataType


def plan_columns(
    left_schema: T.StructType,
    right_schema: T.StructType,
    key,
    exclude=(), check_types=True) -> ColumnPlan:
    """Check the key and list the compared columns in left-side order.

    A compared column exists on both sides under the exact same name and is neither a
    key column nor excluded.  Excluded names that are no column are ignored, as are
    columns present on one side only.  Mixed types that cannot be compared raise an
    error that names the column.
    """
    key = tuple(key or ())
    if not key:
        raise ComparisonError("no columns to match rows by; name them, or declare a primary key on the source table")
    if len(set(key)) != len(key):
        raise ComparisonError(f"the key {list(key)} names a column twice")
    li = _index(left_schema, "left")
    ri = _index(right_schema, "right")
    missing = [k for k in key if k not in li or k not in ri]
    if missing:
        raise ComparisonError(f"every key column must exist on both sides; missing: {missing}")
    for k in key:
        lt, rt = left_schema.fields[li[k]].dataType, right_schema.fields[ri[k]].dataType
        if not types_compatible(lt, rt):
            raise ComparisonError(
                f"key column {k!r} has types {lt.simpleString()} and {rt.simpleString()}, which cannot be matched"
            )
    excluded = set(exclude or ())
    compared = []
    for f in left_schema.fields:
        n = f.name
        if n in ri and n not in key and n not in excluded:
            rt = right_schema.fields[ri[n]].dataType
            if check_types and not types_compatible(f.dataType, rt):
                raise ComparisonError(
                    f"column {n!r} has types {f.dataType.simpleString()} and {rt.simpleString()}, "
                    "which cannot be compared; exclude it or cast one side"
                )
            compared.append(n)
    return ColumnPlan(key, left_schema, right_schema, tuple(compared), li, ri)


def comparable_columns(spark: SparkSession, left: DataFrame, right: DataFrame, key, exclude=()) -> DataFrame:
    """The compared columns as rows ``(ordinal, column)``, ordinal 1-based in left order."""
    plan = plan_columns(left.schema, right.schema, key, exclude, check_types=False)
    schema = T.StructType([T.StructField("ordinal", T.IntegerType(), False), T.StructField("column", T.StringType(), False)])
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(plan.compared)], schema)


def schema_alignment(spark: SparkSession, left: DataFrame, right: DataFrame, key, exclude=()) -> DataFrame:
    """Classify every column of either side as key, excluded, compared or one-sided.

    Columns ``column, left_type, right_type, role, compatible``.  Types are Spark SQL
    type names; ``compatible`` is null unless the column exists on both sides.
    """
    plan = plan_columns(left.schema, right.schema, key, exclude, check_types=False)
    excluded = set(exclude or ())
    rows = []
    names = [f.name for f in left.schema.fields] + [f.name for f in right.schema.fields if f.name not in plan.left_index]
    for n in names:
        lt = plan.left_type(n) if n in plan.left_index else None
        rt = plan.right_type(n) if n in plan.right_index else None
        if n in plan.key:
            role = "key"
        elif lt is not None and rt is not None:
            role = "excluded" if n in excluded else "compared"
        elif lt is not None:
            role = "left_only_column"
        else:
            role = "right_only_column"
        compatible = types_compatible(lt, rt) if lt is not None and rt is not None else None
        rows.append((n, lt.simpleString() if lt else None, rt.simpleString() if rt else None, role, compatible))
    schema = T.StructType(
        [
            T.StructField("column", T.StringType(), False),
            T.StructField("left_type", T.StringType(), True),
            T.StructField("right_type", T.StringType(), True),
            T.StructField("role", T.StringType(), False),
            T.StructField("compatible", T.BooleanType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)
