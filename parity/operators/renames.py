"""Find columns that hold the same data under different names."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.predicates import sql_ident
from parity.operators.keys import assert_unique_keys

PARTNERS_SCHEMA = "left_column string, right_column string, equal_values bigint, compared_values bigint"


def _comparable(t: T.DataType) -> bool:
    if isinstance(t, T.StructType):
        return all(_comparable(f.dataType) for f in t.fields)
    return _comparable(t.elementType) if isinstance(t, T.ArrayType) else not isinstance(t, (T.MapType, T.VariantType))


def column_partners(left: DataFrame, right: DataFrame, key, least_equal: Fraction | str = "1/2") -> DataFrame:
    """``left_column, right_column, equal_values, compared_values`` for every column but the key.

    Rows are matched by ``key``. Two columns of one type are partners when at least
    ``least_equal`` of the values that either holds are equal, and this share is greater
    than that of any other two columns with one of them. Columns without a partner have
    a row of their own. Names play no part. Only two counts for each two columns of one
    type reach the driver.
    """
    key, least = list(key), Fraction(least_equal)
    assert_unique_keys(left, right, key)
    ours, theirs = ([f for f in df.schema.fields if f.name not in key] for df in (left, right))
    a = left.select(*[F.col(sql_ident(k)).alias(f"_lk{i}") for i, k in enumerate(key)], *[F.col(sql_ident(f.name)).alias(f"_l{i}") for i, f in enumerate(ours)])
    b = right.select(*[F.col(sql_ident(k)).alias(f"_rk{i}") for i, k in enumerate(key)], *[F.col(sql_ident(f.name)).alias(f"_r{i}") for i, f in enumerate(theirs)])
    pairs = [(i, j) for i, f in enumerate(ours) for j, g in enumerate(theirs)
             if f.dataType.simpleString() == g.dataType.simpleString() and _comparable(f.dataType)]
    counts = [F.expr(f"count_if({test})") for i, j in pairs for test in (f"_l{i} = _r{j}", f"_l{i} IS NOT NULL OR _r{j} IS NOT NULL")]
    row = a.join(b, F.expr(" AND ".join(f"_lk{i} <=> _rk{i}" for i in range(len(key))))).agg(F.count("*"), *counts).first()
    found = {pair: (row[1 + 2 * n], row[2 + 2 * n]) for n, pair in enumerate(pairs)}
    share = {pair: Fraction(equal, compared) for pair, (equal, compared) in found.items() if compared}

    def best(pair) -> bool:
        return share[pair] >= least and all(share[pair] > s for other, s in share.items() if other != pair and (other[0] == pair[0] or other[1] == pair[1]))

    chosen = [pair for pair in share if best(pair)]
    rows = [(ours[i].name, theirs[j].name, *found[i, j]) for i, j in chosen]
    rows += [(f.name, None, None, None) for i, f in enumerate(ours) if i not in {p[0] for p in chosen}]
    rows += [(None, g.name, None, None) for j, g in enumerate(theirs) if j not in {p[1] for p in chosen}]
    return left.sparkSession.createDataFrame(rows, PARTNERS_SCHEMA)
