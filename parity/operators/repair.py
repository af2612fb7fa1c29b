"""Corrections that make a replica agree with its system of record, and their proof."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.predicates import sql_ident, sql_string
from parity.operators.compare import Comparison
from parity.operators.schema import ComparisonError


class RepairFailed(RuntimeError):
    """The repaired replica still differs from the system of record."""


def _shared(comparison: Comparison) -> list[str]:
    """Columns of both sides that are no key, in left order; excluded ones are repaired too."""
    return [c for c in comparison.left.columns if c in comparison.plan.right_index and c not in comparison.key and c not in comparison.join_columns]


def corrections(comparison: Comparison) -> DataFrame:
    """One row for each key that is not matching: ``<key>, action, changed_columns, <shared columns>``.

    ``action`` is ``insert``, ``update`` or ``delete``; ``changed_columns`` names what
    differs, for updates only. The shared columns hold the left row's own values, or null
    for a row to delete.
    """
    shared = _shared(comparison)
    clash = {"action", "changed_columns"} & {*comparison.key, *shared}
    if clash:
        raise ComparisonError(f"column(s) {sorted(clash)} clash with output columns")
    names = ", ".join(["cast(null as string)"] + [f"if(_d{i}, {sql_string(c)}, null)" for i, c in enumerate(comparison.columns)])
    return comparison.aligned().where("_status <> 'matching'").selectExpr(
        *[f"_k{i} as {sql_ident(k)}" for i, k in enumerate(comparison.key)],
        "case _status when 'left_only' then 'insert' when 'different' then 'update' else 'delete' end as action",
        f"if(_status = 'different', filter(array({names}), x -> x is not null), null) as changed_columns",
        *[f"{comparison._l(c)} as {sql_ident(c)}" for c in shared],
    )


def apply_corrections(replica: DataFrame, changes: DataFrame, key) -> DataFrame:
    """``replica`` with deleted rows removed, new ones added and shared columns of updated ones overwritten.

    Columns that only the replica has keep their values and are null in new rows.
    """
    key = tuple(key)
    given = [c for c in changes.columns if c not in ("action", "changed_columns")]
    new = changes.select(F.col("action").alias("_action"), *[F.col(sql_ident(c)).alias(f"_n{i}") for i, c in enumerate(given)])
    old = replica.toDF(*[f"_o{i}" for i in range(len(replica.columns))])
    place = {c: f"_o{i}" for i, c in enumerate(replica.columns)}
    same = reduce(lambda a, b: a & b, [F.col(place[k]).eqNullSafe(F.col(f"_n{given.index(k)}")) for k in key])
    joined = old.join(new, same, "full_outer").where("_action is null or _action <> 'delete'")
    return joined.select(*[
        (F.when(F.col("_action").isNull(), F.col(place[f.name])).otherwise(F.col(f"_n{given.index(f.name)}").cast(f.dataType))
         if f.name in given else F.col(place[f.name])).alias(f.name)
        for f in replica.schema.fields
    ])


def repair(comparison: Comparison, path: str) -> DataFrame:
    """Write the corrections to ``path``, prove them, and return the written table.

    The right side is corrected from the written table and compared with the left one
    again, under the same rules; ``RepairFailed`` is raised unless they match. Both
    sources stay as they are.
    """
    changes = corrections(comparison)
    changes.write.parquet(path)
    written = comparison.spark.read.schema(changes.schema).parquet(path)
    repaired = apply_corrections(comparison.right, written, comparison.key)
    excluded = [c for c in _shared(comparison) if c not in comparison.columns]
    left = Comparison(comparison.left, repaired, comparison.key, exclude=excluded, rules=comparison.rules).summary()
    if left.verdict != "MATCH":
        raise RepairFailed(f"after repair {left.different} rows differ, {left.left_only} are missing and {left.right_only} are left over")
    return written
