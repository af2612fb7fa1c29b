"""Column expressions that decide whether a left and a right value differ.

Every builder returns a boolean ``Column`` that is true when the two values
differ and is never null.  They are plain Spark expressions, so they stay inside
whole-stage code generation and are evaluated on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.spec import Rules

# Blank characters that the trim rule removes from both ends of text, in code-point
# order: space, no-break space, Ogham space mark, en quad, em quad, en space, em space,
# three-per-em, four-per-em and six-per-em spaces, figure space, punctuation space,
# thin space, hair space, narrow no-break space, medium mathematical space and
# ideographic space.  Tabs and line breaks are not blanks here.
BLANKS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Case folding maps these two letters to a single lower-case letter each, unlike the
# JVM's default: capital I with dot above becomes plain i, and capital sigma always
# becomes the medial small sigma.
CASE_FOLD_FROM = "\u0130\u03a3"
CASE_FOLD_TO = "i\u03c3"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def is_numeric(t: T.DataType) -> bool:
    return isinstance(t, INTEGRAL_TYPES + FLOATING_TYPES + (T.DecimalType,))


def is_text(t: T.DataType) -> bool:
    return isinstance(t, (T.StringType, T.VarcharType, T.CharType))


def types_compatible(a: T.DataType, b: T.DataType) -> bool:
    """True when two columns may be compared: equal types, two numbers, or two date-times."""
    if a.simpleString() == b.simpleString():
        return True
    if is_numeric(a) and is_numeric(b):
        return True
    if isinstance(a, DATETIME_TYPES) and isinstance(b, DATETIME_TYPES):
        return True
    if is_text(a) and is_text(b):
        return True
    return False


def sql_ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_blanks_sql(x: str) -> str:
    return f"btrim({x}, {sql_string(BLANKS)})"


def fold_case_sql(x: str) -> str:
    return f"lower(translate({x}, {sql_string(CASE_FOLD_FROM)}, {sql_string(CASE_FOLD_TO)}))"


def trim_blanks(c: Column) -> Column:
    """Strip the blank characters of ``BLANKS`` from both ends of a string."""
    return F.btrim(c, F.lit(BLANKS))


def fold_case(c: Column) -> Column:
    """Lower-case a string with full Unicode case mapping and the two fixed exceptions."""
    return F.lower(F.translate(c, CASE_FOLD_FROM, CASE_FOLD_TO))


def _decimal_digits(t: T.DataType) -> tuple[int, int]:
    """(integer digits, scale) needed to hold every value of a numeric type exactly."""
    if isinstance(t, T.DecimalType):
        return t.precision - t.scale, t.scale
    if isinstance(t, T.ByteType):
        return 3, 0
    if isinstance(t, T.ShortType):
        return 5, 0
    if isinstance(t, T.IntegerType):
        return 10, 0
    return 19, 0


def _not_equal_unless_close(x: str, y: str, diff: str, tolerance: str) -> str:
    return f"(NOT (({x} <=> {y}) OR coalesce(abs({diff}) <= {tolerance}, false)))"


def numeric_within_tolerance_sql(a: str, b: str, ta: T.DataType, tb: T.DataType, tolerance: Decimal) -> str:
    """Numbers differ unless both are null, or both are non-null and equal or at most
    ``tolerance`` apart (boundary included).

    Floating-point values are compared in double arithmetic.  Integers and decimals are
    compared exactly in decimal arithmetic, widened first so the subtraction cannot
    overflow or lose scale.
    """
    if isinstance(ta, FLOATING_TYPES) or isinstance(tb, FLOATING_TYPES):
        x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
        return _not_equal_unless_close(x, y, f"{x} - {y}", f"CAST({sql_string(repr(float(tolerance)))} AS DOUBLE)")
    ia, sa = _decimal_digits(ta)
    ib, sb = _decimal_digits(tb)
    scale = max(sa, sb)
    int_digits = max(ia, ib)
    literal = f"{format(tolerance, 'f')}BD"
    if int_digits + scale <= 37:
        # Both fit a decimal whose difference still fits 38 digits at the same scale.
        dt = f"DECIMAL({int_digits + scale}, {scale})"
        x, y = f"CAST({a} AS {dt})", f"CAST({b} AS {dt})"
        return _not_equal_unless_close(x, y, f"{x} - {y}", literal)
    # Very wide decimals: subtract at precision 37 when the values allow it, else fall
    # back to a subtraction that yields null instead of failing on overflow.
    dt = f"DECIMAL(37, {min(scale, 37)})"
    # Each difference meets the tolerance on its own: one common type would round both.
    close = (f"coalesce(abs(try_cast({a} AS {dt}) - try_cast({b} AS {dt})) <= {literal}, "
             f"abs(try_subtract({a}, {b})) <= {literal}, false)")
    return f"(NOT (({a} <=> {b}) OR {close}))"


def differs_sql(a: str, b: str, ta: T.DataType, tb: T.DataType, rules: Rules) -> str:
    """SQL text of the test for one column pair, picked by type, with the rules applied.

    Numbers use the tolerance when one is set; text is trimmed and case-folded as the
    rules say; maps compare as sorted entry lists; everything else (dates, booleans,
    binaries, arrays in element order, structs field by field) uses exact null-safe
    equality.  The result is true when the values differ and is never null.
    """
    tolerance = rules.tolerance_decimal
    if is_numeric(ta) and is_numeric(tb):
        if tolerance is not None:
            return numeric_within_tolerance_sql(a, b, ta, tb, tolerance)
        if ta.simpleString() != tb.simpleString() and (isinstance(ta, FLOATING_TYPES) or isinstance(tb, FLOATING_TYPES)):
            a, b = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
        return f"(NOT ({a} <=> {b}))"
    if is_text(ta) and is_text(tb):
        if rules.trim_strings:
            a, b = trim_blanks_sql(a), trim_blanks_sql(b)
        if not rules.case_sensitive:
            a, b = fold_case_sql(a), fold_case_sql(b)
        return f"(NOT ({a} <=> {b}))"
    if isinstance(ta, T.MapType) and isinstance(tb, T.MapType):
        return f"(NOT (array_sort(map_entries({a})) <=> array_sort(map_entries({b}))))"
    return f"(NOT ({a} <=> {b}))"


def column_differs(a: str, b: str, ta: T.DataType, tb: T.DataType, rules: Rules) -> Column:
    """Boolean column: the columns named ``a`` and ``b`` differ under ``rules`` (never null)."""
    return F.expr(differs_sql(sql_ident(a), sql_ident(b), ta, tb, rules))


def any_true_sql(flags: list[str]) -> str:
    """SQL text: true when any of the boolean expressions is true; false for none."""
    if not flags:
        return "false"
    if len(flags) == 1:
        return flags[0]
    return f"array_contains(array({', '.join(flags)}), true)"


def any_true(flags: list[Column]) -> Column:
    """True when any flag is true; false for an empty list. Flags must never be null."""
    if not flags:
        return F.lit(False)
    if len(flags) == 1:
        return flags[0]
    return F.array_contains(F.array(*flags), True)
