"""Compare two tables that have no usable key, by how often each whole row occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.predicates import fold_case_sql, is_text, sql_ident, trim_blanks_sql, types_compatible
from parity.operators.schema import ComparisonError
from parity.spec import Rules


def row_contents(left: DataFrame, right: DataFrame, rules: Rules | None = None, exclude=()) -> tuple[DataFrame, DataFrame]:
    """Both sides with their shared columns, in left order, normalised by the rules.

    Text is trimmed and case-folded as the rules say; nested values stay as they are. A
    tolerance makes no groups of equal rows, so rules with one are refused.
    """
    rules = rules or Rules()
    if rules.numeric_tolerance is not None:
        raise ComparisonError("rows without a key cannot be compared within a tolerance; round the columns first")
    names = [c for c in left.columns if c in right.columns and c not in exclude]
    if not names:
        raise ComparisonError("the sources share no column to compare")
    for c in names:
        if not types_compatible(left.schema[c].dataType, right.schema[c].dataType):
            raise ComparisonError(f"column {c!r} has types that cannot be compared; exclude it or cast one side")

    def normalised(df: DataFrame) -> DataFrame:
        out = []
        for c in names:
            x = sql_ident(c)
            if is_text(df.schema[c].dataType):
                x = trim_blanks_sql(x) if rules.trim_strings else x
                x = x if rules.case_sensitive else fold_case_sql(x)
            out.append(f"{x} AS {sql_ident(c)}")
        return df.selectExpr(*out)

    return normalised(left), normalised(right)


def content_differences(left: DataFrame, right: DataFrame, rules: Rules | None = None, exclude=()) -> DataFrame:
    """Every row content that the sides hold unequally often, with ``left_count, right_count``.

    Null equals null and NaN equals NaN; structs are equal field by field. Repeated rows
    are counted before they are shuffled, so one that fills much of a table does no harm.
    """
    a, b = row_contents(left, right, rules, exclude)
    clash = {"left_count", "right_count"} & set(a.columns)
    if clash:
        raise ComparisonError(f"column(s) {sorted(clash)} clash with output columns")
    both = a.withColumns({"left_count": F.lit(1), "right_count": F.lit(0)}).unionByName(b.withColumns({"left_count": F.lit(0), "right_count": F.lit(1)}))
    counted = both.groupBy(*[sql_ident(c) for c in a.columns]).agg(
        F.sum("left_count").alias("left_count"), F.sum("right_count").alias("right_count")
    )
    return counted.where("left_count <> right_count")
