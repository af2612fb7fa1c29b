"""Keep the row statuses of every run of a comparison, and compare one run with another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.functions.predicates import sql_ident
from parity.operators.compare import STATUSES, Comparison
from parity.sources import storage
from parity.spec import Rules, check_name


def record_statuses(comparison: Comparison, history: str, run_id: str) -> DataFrame:
    """Write ``<key>, status`` of every row under ``history`` and return the written table.

    A run recorded again replaces its earlier record for readers.
    """
    version = storage.new_version(f"{history.rstrip('/')}/{check_name(run_id, 'run id')}")
    comparison.row_status().write.parquet(f"{version}/statuses")
    storage.mark_complete(comparison.spark, version)
    return recorded_statuses(comparison.spark, history, run_id)


def recorded_statuses(spark: SparkSession, history: str, run_id: str) -> DataFrame:
    version = storage.latest_complete(spark, f"{history.rstrip('/')}/{check_name(run_id, 'run id')}")
    if version is None:
        raise LookupError(f"no statuses are recorded for run {run_id!r}")
    return spark.read.parquet(f"{version}/statuses")


def _same_key(key, a: str, b: str):
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{sql_ident(k)}").eqNullSafe(F.col(f"{b}.{sql_ident(k)}")) for k in key])


def _rows_of(rows: DataFrame, keys: DataFrame, key, how: str) -> DataFrame:
    return rows.alias("_a").join(keys.alias("_b"), _same_key(key, "_a", "_b"), how)


def update_statuses(left: DataFrame, right: DataFrame, key, changed: DataFrame, history: str, earlier: str, later: str,
                    exclude=(), rules: Rules | None = None) -> tuple[DataFrame, DataFrame]:
    """Record run ``later`` from the statuses of run ``earlier`` and the rows changed since.

    ``changed`` holds the keys of rows added or updated on either side. Deleted rows are
    found by their keys alone: the earlier status tells which sides held them. Only
    changed keys are compared again; all others keep their status. Returns the new
    statuses and the distinct changed keys.
    """
    spark, key = left.sparkSession, list(key)
    stored = recorded_statuses(spark, history, earlier)
    gone = [_rows_of(stored.where(F.col("status") != absent), side.select(*map(sql_ident, key)), key, "left_anti").select(*map(sql_ident, key))
            for side, absent in ((left, "right_only"), (right, "left_only"))]
    version = storage.new_version(f"{history.rstrip('/')}/{check_name(later, 'run id')}")
    reduce(DataFrame.unionByName, gone, changed.select(*map(sql_ident, key))).distinct().write.parquet(f"{version}/changed")
    keys = spark.read.parquet(f"{version}/changed")
    again = Comparison(*[_rows_of(side, keys, key, "left_semi") for side in (left, right)], key, exclude=exclude, rules=rules or Rules())
    _rows_of(stored, keys, key, "left_anti").unionByName(again.row_status()).write.parquet(f"{version}/statuses")
    storage.mark_complete(spark, version)
    return recorded_statuses(spark, history, later), keys


def count_statuses(statuses: DataFrame) -> DataFrame:
    """One row: ``matching, different, left_only, right_only, left_total, right_total``."""
    counts = statuses.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return counts.selectExpr("*", "matching + different + left_only AS left_total", "matching + different + right_only AS right_total")


def exceptions_between(spark: SparkSession, history: str, earlier: str, later: str) -> DataFrame:
    """Every key that is an exception (not ``matching``) in at least one of two recorded runs.

    ``<key>, earlier_status, later_status, change``: ``new``, ``persisting`` or
    ``resolved``. A status is null where that run saw the key on neither side.
    """
    before, after = (recorded_statuses(spark, history, run) for run in (earlier, later))
    key = [c for c in after.columns if c != "status"]
    a = before.toDF(*[f"_a{c}" for c in before.columns])
    same = reduce(lambda x, y: x & y, [F.col(sql_ident(f"_a{k}")).eqNullSafe(F.col(sql_ident(k))) for k in key])
    # A status is never null in its run, so it tells which side a joined row comes from.
    joined = a.join(after, same, "full_outer").select(
        *[F.when(F.col("status").isNotNull(), F.col(sql_ident(k))).otherwise(F.col(sql_ident(f"_a{k}"))).alias(k) for k in key],
        F.col("_astatus").alias("earlier_status"), F.col("status").alias("later_status"))
    was, is_ = (f"coalesce({c}_status <> 'matching', false)" for c in ("earlier", "later"))
    return joined.where(f"{was} or {is_}").withColumn(
        "change", F.expr(f"case when {was} and {is_} then 'persisting' when {is_} then 'new' else 'resolved' end"))
