"""Key checks and declared-key discovery.

* ``duplicate_keys`` finds keys that occur more than once on a side; a comparison is
  refused when any exists, because a repeated key cannot be aligned to one partner.
* ``declared_keys`` reads the primary keys that source databases declare, from their
  constraint catalogs, for all tables at once.
* ``resolve_keys`` decides the key of every comparison of a registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.predicates import sql_ident
from parity.operators.schema import ComparisonError


class DuplicateKeyError(ComparisonError):
    """A key occurs more than once on one side of a comparison."""

    def __init__(self, side: str, key):
        self.side = side
        super().__init__(f"several rows of the {side} side share one value of {list(key)}; remove the repeats or add a column to the key")


def duplicate_keys(left: DataFrame, right: DataFrame, key) -> DataFrame:
    """Keys that occur on more than one row of a side: ``side, <key>, row_count``.

    Null key parts group together, so two rows with the same nulls are a duplicate.
    Only key columns are read and shuffled, and the count is combined map-side, so one
    heavily repeated key does not load a single task.
    """
    key = list(key)
    inner = [f"_k{i}" for i in range(len(key))]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("side"), *[F.col(sql_ident(k)).alias(i) for k, i in zip(key, inner)])

    both = side(left, "left").unionByName(side(right, "right"))
    dups = both.groupBy("side", *inner).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    return dups.select("side", *[F.col(i).alias(k) for i, k in zip(inner, key)], "row_count")


def assert_unique_keys(left: DataFrame, right: DataFrame, key) -> None:
    """Raise ``DuplicateKeyError`` for the left side first, then the right, if any key repeats."""
    found = duplicate_keys(left, right, key).agg(
        F.max(F.col("side") == "left").alias("left"), F.max(F.col("side") == "right").alias("right")
    ).first()
    for s in ("left", "right"):
        if found[s]:
            raise DuplicateKeyError(s, key)


def single_side_duplicates(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values that occur on more than one row of one table, with ``row_count``."""
    inner = [f"_k{i}" for i in range(len(key_cols))]
    keyed = df.select(*[F.col(sql_ident(k)).alias(i) for k, i in zip(key_cols, inner)])
    dups = keyed.groupBy(*inner).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    return dups.select(*[F.col(i).alias(k) for i, k in zip(inner, key_cols)], "row_count")


def _ordered_names(entries: Column) -> Column:
    """Column names of an array of (no_position, position, column_name) structs, in
    position order with unknown positions last, ties by name."""
    return F.transform(F.array_sort(entries), lambda s: s["column_name"])


def declared_keys(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Declared primary keys: ``connection_id, owner, table_name, constraint_name, key_columns``.

    Primary keys are constraints of type ``P`` whatever their status.  Repeated catalog
    rows count once.  Columns are ordered by their position in the constraint and keep
    their stored spelling.  A table with no primary key gives no row.
    """
    pk = (
        catalog.where(F.col("constraint_type") == "P")
        .select("connection_id", "owner", "constraint_name", "table_name")
        .dropDuplicates()
    )
    cols = columns.select("connection_id", "owner", "constraint_name", "column_name", "position").dropDuplicates(
        ["connection_id", "owner", "constraint_name", "column_name"]
    )
    keyed = pk.join(cols, ["connection_id", "owner", "constraint_name"], "inner")
    return keyed.groupBy("connection_id", "owner", "table_name", "constraint_name").agg(
        _ordered_names(
            F.collect_list(F.struct(F.col("position").isNull().alias("no_position"), "position", "column_name"))
        ).alias("key_columns")
    )


def key_outcome(configured: Column, left_key: Column, right_key: Column) -> tuple[Column, Column]:
    """(outcome, key) of a comparison from its configured key and both sides' declared keys.

    A non-empty configured key wins.  Otherwise the left side must declare a key and the
    right side the same columns in the same order.
    """
    has_config = configured.isNotNull() & (F.size(configured) > 0)
    outcome = (
        F.when(has_config, F.lit("configured"))
        .when(left_key.isNull(), F.lit("missing"))
        .when(right_key.isNull() | ~left_key.eqNullSafe(right_key), F.lit("mismatch"))
        .otherwise(F.lit("discovered"))
    )
    key = F.when(has_config, configured).when(outcome == "discovered", left_key)
    return outcome, key


def resolve_keys(definitions: DataFrame, catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """``name, outcome, key`` for every definition row.

    Each side's declared key is looked up on that side's connection, with schema and
    table upper-cased.  Outcomes: ``configured``, ``discovered``, ``missing`` (the left
    side declares no key) or ``mismatch`` (the right side declares none or another one).
    """
    dk = declared_keys(catalog, columns).select("connection_id", "owner", "table_name", "key_columns")
    lk = dk.select(
        F.col("connection_id").alias("_lc"), F.col("owner").alias("_lo"), F.col("table_name").alias("_lt"),
        F.col("key_columns").alias("left_key"),
    )
    rk = dk.select(
        F.col("connection_id").alias("_rc"), F.col("owner").alias("_ro"), F.col("table_name").alias("_rt"),
        F.col("key_columns").alias("right_key"),
    )
    d = definitions.select(
        "name", "primary_key", "left_connection", "left_schema", "left_table",
        "right_connection", "right_schema", "right_table",
    )
    joined = d.join(
        lk,
        (d.left_connection == lk._lc) & (F.upper(d.left_schema) == lk._lo) & (F.upper(d.left_table) == lk._lt),
        "left",
    ).join(
        rk,
        (d.right_connection == rk._rc) & (F.upper(d.right_schema) == rk._ro) & (F.upper(d.right_table) == rk._rt),
        "left",
    )
    outcome, key = key_outcome(F.col("primary_key"), F.col("left_key"), F.col("right_key"))
    return joined.select("name", outcome.alias("outcome"), key.alias("key"))


def audit_declared_keys(catalog: DataFrame, columns: DataFrame, left_connection: str, right_connection: str) -> DataFrame:
    """Compare declared primary keys between two connections' catalogs.

    One row per ``(owner, table_name)`` with any constraint on either connection:
    ``owner, table_name, left_key, right_key, outcome``.
    """
    tables = (
        catalog.where(F.col("connection_id").isin(left_connection, right_connection))
        .select("owner", "table_name")
        .dropDuplicates()
    )
    dk = declared_keys(catalog, columns)
    lk = dk.where(F.col("connection_id") == left_connection).select("owner", "table_name", F.col("key_columns").alias("left_key"))
    rk = dk.where(F.col("connection_id") == right_connection).select("owner", "table_name", F.col("key_columns").alias("right_key"))
    joined = tables.join(lk, ["owner", "table_name"], "left").join(rk, ["owner", "table_name"], "left")
    outcome, _ = key_outcome(F.lit(None).cast("array<string>"), F.col("left_key"), F.col("right_key"))
    return joined.select("owner", "table_name", "left_key", "right_key", outcome.alias("outcome"))
