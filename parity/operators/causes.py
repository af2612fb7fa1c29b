"""Say why matched rows differ, cell by cell, to tell which rule or repair a column calls for."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.predicates import differs_sql, fold_case_sql, is_numeric, is_text, numeric_within_tolerance_sql, sql_string, trim_blanks_sql
from parity.operators.compare import Comparison
from parity.spec import Rules


def cause_sql(a: str, b: str, ta: T.DataType, tb: T.DataType, tolerance: Decimal) -> str:
    """The first cause that applies to two raw values; null where they are equal."""
    cases = [(f"NOT {differs_sql(a, b, ta, tb, Rules(trim_strings=False))}", "null")]
    if is_text(ta) and is_text(tb):
        cases.append((f"({a} IS NULL AND {b} = '') OR ({b} IS NULL AND {a} = '')", "'empty_text'"))
    cases.append((f"{a} IS NULL OR {b} IS NULL", "'missing_value'"))
    if is_text(ta) and is_text(tb):
        x, y = trim_blanks_sql(a), trim_blanks_sql(b)
        cases += [(f"{x} = {y}", "'blanks'"), (f"{fold_case_sql(x)} = {fold_case_sql(y)}", "'case'")]
    elif is_numeric(ta) and is_numeric(tb):
        cases.append((f"NOT {numeric_within_tolerance_sql(a, b, ta, tb, tolerance)}", "'rounding'"))
    elif isinstance(ta, T.ArrayType) and isinstance(tb, T.ArrayType) and not isinstance(ta.elementType, T.MapType):
        cases.append((f"array_sort({a}) <=> array_sort({b})", "'list_order'"))
    return "CASE " + " ".join(f"WHEN {when} THEN {then}" for when, then in cases) + " ELSE 'other_value' END"


def difference_causes(comparison: Comparison, tolerance: Decimal | str = "0.0001") -> DataFrame:
    """``column, cause, cell_count`` over all matched rows, for each cause that occurs.

    Causes, first match wins: ``empty_text`` (null against an empty text),
    ``missing_value``, ``blanks``, ``case``, ``rounding`` (numbers at most ``tolerance``
    apart), ``list_order`` (same elements, each equally often) and ``other_value``. The
    comparison's own rules don't matter here: raw values are explained.
    """
    plan = comparison.plan
    cells = ", ".join(
        f"named_struct('column', {sql_string(c)}, 'cause', "
        f"{cause_sql(comparison._l(c), comparison._r(c), plan.left_type(c), plan.right_type(c), Decimal(tolerance))})"
        for c in comparison.columns
    )
    if not cells:
        return comparison.spark.createDataFrame([], "column string, cause string, cell_count bigint")
    found = comparison._matched().select(F.explode(F.expr(f"filter(array({cells}), x -> x.cause IS NOT NULL)")).alias("cell"))
    return found.groupBy("cell.column", "cell.cause").agg(F.count("*").alias("cell_count"))
