"""Align two tables on a key and label every key and every differing cell.

``Comparison`` is the heart of the library.  It joins the two sides once, null-safely
on the whole key, and derives everything from that alignment:

* the status of every key (``row_status``) and their counts (``status_counts``),
* the number of matched keys that differ per compared column (``changed_column_counts``),
* whole rows present on one side only (``left_only_rows``, ``right_only_rows``),
* the differing values of one column or of all columns (``column_differences``,
  ``all_column_differences``),
* coverage figures and the verdict (``coverage_metrics``, ``verdict``).

Columns are renamed by position on the way in and restored on the way out, so odd
names (dots, backticks, names differing only in case) and names that clash with the
columns this module adds are harmless.  Every method returns a lazy ``DataFrame``;
status counts and column counts come from a single aggregation over the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.predicates import any_true_sql, column_differs, differs_sql, sql_ident, sql_string
from parity.functions.render import render_text_sql
from parity.operators.keys import assert_unique_keys
from parity.operators.schema import ColumnPlan, ComparisonError, plan_columns
from parity.spec import Rules

STATUSES = ("matching", "different", "left_only", "right_only")

COLUMN_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("difference_count", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class Summary:
    """Complete counts of one comparison, as plain numbers on the driver."""

    matching: int
    different: int
    left_only: int
    right_only: int
    changed_columns: dict

    @property
    def left_total(self) -> int:
        return self.matching + self.different + self.left_only

    @property
    def right_total(self) -> int:
        return self.matching + self.different + self.right_only

    @property
    def matched_keys(self) -> int:
        return self.matching + self.different

    @property
    def exact_match_rate(self) -> float:
        keys = self.matched_keys + self.left_only + self.right_only
        return 1.0 if keys == 0 else self.matching / keys

    @property
    def verdict(self) -> str:
        return "MATCH" if self.different == 0 and self.left_only == 0 and self.right_only == 0 else "DIFFERENCES FOUND"


def metrics_columns(matching: Column, different: Column, left_only: Column, right_only: Column) -> list[Column]:
    """Coverage figures and verdict from the four status counts, in report order."""
    matched = matching + different
    keys = matched + left_only + right_only
    rate = F.coalesce(F.try_divide(matching.cast("double"), keys.cast("double")), F.lit(1.0))
    verdict = F.when((different == 0) & (left_only == 0) & (right_only == 0), F.lit("MATCH")).otherwise(
        F.lit("DIFFERENCES FOUND")
    )
    return [
        (matched + left_only).alias("left_total"),
        (matched + right_only).alias("right_total"),
        matched.alias("matched_keys"),
        matching.alias("exact_matches"),
        different.alias("changed_rows"),
        left_only.alias("left_only"),
        right_only.alias("right_only"),
        rate.alias("exact_match_rate"),
        verdict.alias("verdict"),
    ]


class Comparison:
    """A keyed comparison of two DataFrames under a set of rules.

    ``key`` is the ordered list of key columns, present on both sides.  ``exclude`` names
    columns left out of the comparison (unknown names are ignored).  Keys match
    null-safely and exactly: rules never touch keys.  When ``check_unique`` is true (the
    default) a repeated key on either side raises ``DuplicateKeyError`` at construction,
    checking the left side first.  ``join_columns`` names columns present on both sides
    whose plain equality stands for null-safe key equality (the surrogate columns of
    co-located snapshots); they are then used for the join and the duplicate check, and
    are neither compared nor returned.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key,
        *,
        exclude=(),
        rules: Rules | None = None,
        check_unique: bool = True,
        join_columns=(),
    ):
        self.rules = rules or Rules()
        self.join_columns = tuple(join_columns or ())
        missing = [c for c in self.join_columns if c not in left.columns or c not in right.columns]
        if missing:
            raise ComparisonError(f"join columns {missing} must exist on both sides")
        self.plan: ColumnPlan = plan_columns(left.schema, right.schema, key, tuple(exclude or ()) + self.join_columns)
        self.left = left
        self.right = right
        self.spark = left.sparkSession
        if check_unique:
            assert_unique_keys(left, right, self.join_columns or self.plan.key)
        self._lnames = [f"_l{i}" for i in range(len(left.columns))]
        self._rnames = [f"_r{i}" for i in range(len(right.columns))]
        self._aligned: DataFrame | None = None
        # Built once per comparison: wide tables need hundreds of expressions, and each
        # expression costs driver round trips to build.
        self._lazy_aligned: DataFrame | None = None
        self._lazy_matched: DataFrame | None = None
        self._lazy_counts: DataFrame | None = None

    # ----------------------------------------------------------------- metadata
    @property
    def key(self) -> tuple[str, ...]:
        return self.plan.key

    @property
    def columns(self) -> tuple[str, ...]:
        """Compared columns in left-side order."""
        return self.plan.compared

    def ordinal(self, column: str) -> int:
        return self.columns.index(column) + 1

    def _check_compared(self, column: str) -> int:
        if column not in self.columns:
            raise KeyError(f"column {column!r} is not compared (it is a key, excluded, unshared or unknown)")
        return self.columns.index(column)

    # -------------------------------------------------------- internal naming
    def _l(self, name: str) -> str:
        return self._lnames[self.plan.left_index[name]]

    def _r(self, name: str) -> str:
        return self._rnames[self.plan.right_index[name]]

    def _left_side(self) -> DataFrame:
        return self.left.toDF(*self._lnames)

    def _right_side(self) -> DataFrame:
        return self.right.toDF(*self._rnames)

    def _join_on(self) -> tuple[str, ...]:
        """The columns the join condition reads: the join columns if given, else the key."""
        return self.join_columns or self.key

    def _key_condition(self) -> Column:
        if self.join_columns:
            # Surrogate columns whose plain equality is null-safe key equality; on
            # co-located snapshots this join needs no shuffle.
            conds = [F.col(self._l(c)) == F.col(self._r(c)) for c in self.join_columns]
            cond = conds[0]
            for c in conds[1:]:
                cond = cond & c
            return cond
        conds = []
        for k in self.key:
            lf = self.plan.left_schema.fields[self.plan.left_index[k]]
            rf = self.plan.right_schema.fields[self.plan.right_index[k]]
            a, b = F.col(self._l(k)), F.col(self._r(k))
            # Plain equality when neither side can hold a null; null-safe otherwise.
            conds.append(a == b if not (lf.nullable or rf.nullable) else a.eqNullSafe(b))
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        return cond

    def _flag_sql(self, column: str, rules: Rules | None = None) -> str:
        return differs_sql(
            self._l(column), self._r(column), self.plan.left_type(column), self.plan.right_type(column),
            rules or self.rules,
        )

    def _flag(self, column: str, rules: Rules | None = None) -> Column:
        return column_differs(
            self._l(column), self._r(column), self.plan.left_type(column), self.plan.right_type(column),
            rules or self.rules,
        )

    def _joined(self, how: str) -> DataFrame:
        left = self._left_side().withColumn("_lp", F.lit(True))
        right = self._right_side().withColumn("_rp", F.lit(True))
        return left.join(right, self._key_condition(), how)

    # ---------------------------------------------------------------- alignment
    def aligned(self) -> DataFrame:
        """The full outer alignment in internal column names.

        Columns: ``_k<i>`` (coalesced key parts), ``_lp``/``_rp`` (presence, never null),
        ``_d<j>`` (compared column j differs on a matched key, never null), ``_status``,
        and every left (``_l<i>``) and right (``_r<i>``) column.
        """
        if self._aligned is not None:
            return self._aligned
        if self._lazy_aligned is not None:
            return self._lazy_aligned
        j = self._joined("full_outer")
        # One select of SQL expressions: wide tables need hundreds of them.
        both = "(coalesce(_lp, false) AND coalesce(_rp, false))"
        flags = [f"({both} AND {self._flag_sql(c)}) AS _d{i}" for i, c in enumerate(self.columns)]
        keys = [f"coalesce({self._l(k)}, {self._r(k)}) AS _k{i}" for i, k in enumerate(self.key)]
        staged = j.selectExpr(
            *keys, "coalesce(_lp, false) AS _lp", "coalesce(_rp, false) AS _rp", *flags, *self._lnames, *self._rnames
        )
        status = (
            "CASE WHEN NOT _lp THEN 'right_only' WHEN NOT _rp THEN 'left_only' "
            f"WHEN {any_true_sql([f'_d{i}' for i in range(len(self.columns))])} THEN 'different' "
            "ELSE 'matching' END AS _status"
        )
        self._lazy_aligned = staged.selectExpr("*", status)
        return self._lazy_aligned

    def materialize(self, path: str) -> "Comparison":
        """Write the alignment to ``path`` (Parquet) and serve every later output from it.

        The join then runs once however many outputs are derived, and all of them see
        the same rows even if the sources change.  The table is partitioned by status,
        so evidence of one kind reads only its own folder.  Returns ``self``.
        """
        aligned = self.aligned()
        # Partitioned by status: one-sided and changed rows are then read from their own
        # folders (partition pruning), never from the bulk of matching rows.
        aligned.write.mode("errorifexists").partitionBy("_status").parquet(path)
        schema = T.StructType([f for f in aligned.schema.fields if f.name != "_status"] + [aligned.schema["_status"]])
        self._aligned = self.spark.read.schema(schema).parquet(path)
        self._lazy_matched = self._lazy_counts = None
        return self

    def checkpointed(self) -> "Comparison":
        """Like ``materialize`` but into the session's reliable checkpoint folder."""
        self._aligned = self.aligned().checkpoint(eager=True)
        self._lazy_matched = self._lazy_counts = None
        return self

    def evidence_rows(self) -> dict:
        """Aligned-row filters of the evidence tables, by kind.

        ``left_only`` and ``right_only``, and ``column:<name>`` for each compared column;
        each filter names the status, so a materialised alignment prunes to its folder.
        """
        status = F.col("_status")
        preds = {"left_only": status == "left_only", "right_only": status == "right_only"}
        for i, c in enumerate(self.columns):
            preds[f"column:{c}"] = (status == "different") & F.col(f"_d{i}")
        return preds

    def _key_out(self) -> list[Column]:
        return [F.col(f"_k{i}").alias(k) for i, k in enumerate(self.key)]

    def _guard_names(self, extra) -> None:
        clash = set(self.key) & set(extra)
        if clash:
            raise ComparisonError(f"key column(s) {sorted(clash)} clash with output columns {list(extra)}")

    # ------------------------------------------------------------ row outputs
    def row_status(self) -> DataFrame:
        """``<key>, status`` for every key on either side."""
        self._guard_names(["status"])
        return self.aligned().select(*self._key_out(), F.col("_status").alias("status"))

    def align(self) -> DataFrame:
        """``<key>, in_left, in_right`` for every key on either side."""
        self._guard_names(["in_left", "in_right"])
        return self.aligned().select(*self._key_out(), F.col("_lp").alias("in_left"), F.col("_rp").alias("in_right"))

    def _restore_left(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(i).alias(n) for i, n in zip(self._lnames, self.left.columns) if n not in self.join_columns]
        )

    def _restore_right(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(i).alias(n) for i, n in zip(self._rnames, self.right.columns) if n not in self.join_columns]
        )

    def left_only_rows(self) -> DataFrame:
        """Whole left rows, every column in left order, whose key is absent on the right."""
        if self._aligned is not None:
            return self._restore_left(self._aligned.where(F.col("_status") == "left_only"))
        keys = self._right_side().select(*[self._r(k) for k in self._join_on()])
        return self._restore_left(self._left_side().join(keys, self._key_condition(), "left_anti"))

    def right_only_rows(self) -> DataFrame:
        """Whole right rows, every column in right order, whose key is absent on the left."""
        if self._aligned is not None:
            return self._restore_right(self._aligned.where(F.col("_status") == "right_only"))
        keys = self._left_side().select(*[self._l(k) for k in self._join_on()])
        return self._restore_right(self._right_side().join(keys, self._key_condition(), "left_anti"))

    def _matched(self) -> DataFrame:
        """Matched keys only: the aligned rows present on both sides, or an inner join."""
        if self._aligned is not None:
            return self._aligned.where(F.col("_status").isin("matching", "different"))
        if self._lazy_matched is not None:
            return self._lazy_matched
        j = self._joined("inner")
        self._lazy_matched = j.selectExpr(
            *[f"{self._l(k)} AS _k{i}" for i, k in enumerate(self.key)],
            *[f"{self._flag_sql(c)} AS _d{i}" for i, c in enumerate(self.columns)],
            *self._lnames,
            *self._rnames,
        )
        return self._lazy_matched

    def column_differences(self, column: str) -> DataFrame:
        """``<key>, left_value, right_value`` of matched keys whose ``column`` differs.

        Values are raw (not trimmed or case-folded) and keep their types.
        """
        i = self._check_compared(column)
        self._guard_names(["left_value", "right_value"])
        if self._aligned is not None:
            rows = self._aligned.where(self.evidence_rows()[f"column:{column}"])
        else:
            rows = self._matched().where(F.col(f"_d{i}"))
        return rows.select(
            *self._key_out(),
            F.col(self._l(column)).alias("left_value"),
            F.col(self._r(column)).alias("right_value"),
        )

    def all_column_differences(self) -> DataFrame:
        """Every differing cell as ``<key>, column, left_value, right_value`` (values as text)."""
        self._guard_names(["column", "left_value", "right_value"])
        out_schema = [*self._key_out()]
        if not self.columns:
            return self._matched().where(F.lit(False)).select(
                *out_schema,
                F.lit(None).cast("string").alias("column"),
                F.lit(None).cast("string").alias("left_value"),
                F.lit(None).cast("string").alias("right_value"),
            )
        cells = F.expr(
            "filter(array("
            + ", ".join(
                f"named_struct('d', _d{i}, 'column', {sql_string(c)}, "
                f"'left_value', {render_text_sql(self._l(c), self.plan.left_type(c))}, "
                f"'right_value', {render_text_sql(self._r(c), self.plan.right_type(c))})"
                for i, c in enumerate(self.columns)
            )
            + "), s -> s.d)"
        )
        m = self._matched().where(F.expr(any_true_sql([f"_d{i}" for i in range(len(self.columns))])))
        exploded = m.select(*out_schema, F.explode(cells).alias("_cell"))
        return exploded.select(
            *[F.col(sql_ident(k)) for k in self.key],
            F.col("_cell.column").alias("column"),
            F.col("_cell.left_value").alias("left_value"),
            F.col("_cell.right_value").alias("right_value"),
        )

    def changed_columns_of_rows(self) -> DataFrame:
        """``<key>, changed_columns, any_changed`` for every matched key, names in left order."""
        self._guard_names(["changed_columns", "any_changed"])
        if self.columns:
            names = ", ".join(f"CASE WHEN _d{i} THEN {sql_string(c)} END" for i, c in enumerate(self.columns))
            changed = F.expr(f"filter(array({names}), x -> x IS NOT NULL)")
        else:
            changed = F.array().cast("array<string>")
        return self._matched().select(*self._key_out(), changed.alias("changed_columns")).withColumn(
            "any_changed", F.size("changed_columns") > 0
        )

    def flags(self, columns=None, rules: Rules | None = None) -> DataFrame:
        """``<key>, <column>_differs...`` for every matched key, under ``rules`` if given."""
        cols = list(columns) if columns is not None else list(self.columns)
        for c in cols:
            self._check_compared(c)
        j = self._joined("inner")
        return j.selectExpr(
            *[f"{self._l(k)} AS {sql_ident(k)}" for k in self.key],
            *[f"{self._flag_sql(c, rules)} AS {sql_ident(c + '_differs')}" for c in cols],
        )

    # ------------------------------------------------------------ aggregations
    def tally(self) -> DataFrame:
        """Every count of the comparison as rows ``item, n``.

        Each aligned row contributes its status (items -1 matching, -2 different,
        -3 left_only, -4 right_only) and the index of every compared column that differs
        on it (items 0, 1, ...).  A group-by over that small item space, combined
        map-side, gives all counts in one job; the plan does not grow with the number
        of compared columns.
        """
        if self._lazy_counts is not None:
            return self._lazy_counts
        a = self.aligned()
        status_item = (
            "CASE _status WHEN 'matching' THEN -1 WHEN 'different' THEN -2 WHEN 'left_only' THEN -3 ELSE -4 END"
        )
        if self.columns:
            changed = ", ".join(f"CASE WHEN _d{i} THEN {i} END" for i in range(len(self.columns)))
            items = F.expr(f"concat(array({status_item}), filter(array({changed}), x -> x IS NOT NULL))")
        else:
            items = F.expr(f"array({status_item})")
        self._lazy_counts = a.select(F.explode(items).alias("item")).groupBy("item").agg(
            F.count(F.lit(1)).alias("n")
        )
        return self._lazy_counts

    def _status_row(self) -> DataFrame:
        t = self.tally()

        def total(item: int) -> Column:
            return F.coalesce(F.sum(F.when(F.col("item") == item, F.col("n"))), F.lit(0)).cast("bigint")

        return t.agg(*[total(-(i + 1)).alias(s) for i, s in enumerate(STATUSES)])

    def status_counts(self) -> DataFrame:
        """One row: ``matching, different, left_only, right_only, left_total, right_total``."""
        m, d, lo, ro = (F.col(s) for s in STATUSES)
        return self._status_row().select(
            m.alias("matching"), d.alias("different"), lo.alias("left_only"), ro.alias("right_only"),
            (m + d + lo).alias("left_total"), (m + d + ro).alias("right_total"),
        )

    def changed_column_counts(self) -> DataFrame:
        """``column, ordinal, difference_count`` for compared columns with a difference."""
        if not self.columns:
            return self.spark.createDataFrame([], COLUMN_COUNTS_SCHEMA)
        names = F.array(*[F.lit(c) for c in self.columns])
        return self.tally().where(F.col("item") >= 0).select(
            F.element_at(names, F.col("item") + 1).alias("column"),
            (F.col("item") + 1).cast("int").alias("ordinal"),
            F.col("n").alias("difference_count"),
        )

    def coverage_metrics(self) -> DataFrame:
        """One row of coverage figures and the verdict."""
        return self._status_row().select(*metrics_columns(*(F.col(s) for s in STATUSES)))

    def summary(self) -> Summary:
        """Run the one aggregation and return all counts on the driver (one row per count)."""
        counts = {r["item"]: r["n"] for r in self.tally().collect()}
        changed = {c: counts[i] for i, c in enumerate(self.columns) if counts.get(i)}
        return Summary(*(counts.get(-(i + 1), 0) for i in range(4)), changed)
