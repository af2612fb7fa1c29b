"""Exact, distributed row caps for evidence tables.

``df.limit(n)`` funnels up to ``n`` rows of every partition through a single task.  Here
the rows of a capped table are counted per file instead (one small row per file reaches
the driver); whole files are kept up to the cap, and only the file at the boundary is
limited.  The kept rows are an arbitrary but exact ``min(n, total)`` subset of the table.

Files do not change with the number of executors, so counting and filtering agree however
the scan is split.  Rows that come from no file count as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_counts(rows: DataFrame) -> list:
    """``[(file, count), ...]`` of ``rows``, sorted by file, files without rows left out."""
    counted = rows.groupBy(F.input_file_name().alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    return sorted((r["_p"], r["_n"]) for r in counted)


def cut_for(per_file: list, n: int):
    """The ``(last_file, rows_in_last)`` cut keeping ``n`` rows, or None when all fit."""
    if n < 0:
        raise ValueError("a row cap cannot be negative")
    if sum(c for _, c in per_file) <= n:
        return None
    remaining = n
    last_file, last_rows = "", 0
    for file, count in per_file:
        if remaining <= 0:
            break
        last_file, last_rows = file, min(count, remaining)
        remaining -= last_rows
    return last_file, last_rows


def apply_cut(rows: DataFrame, cut) -> DataFrame:
    """``rows`` limited by a cut from ``cut_for`` (all of them when the cut is None)."""
    if cut is None:
        return rows
    last_file, last_rows = cut
    file = F.input_file_name()
    return rows.where(file < last_file).unionAll(rows.where(file == last_file).limit(last_rows))


def cap_rows(rows: DataFrame, n: int, total: int | None = None) -> tuple[DataFrame, int]:
    """Return ``(capped, full_count)``: at most ``n`` rows of ``rows`` and its full row count.

    When ``total`` is known and within the cap, no counting pass is run.
    """
    if total is not None and total <= n:
        return rows, total
    per_file = file_counts(rows)
    return apply_cut(rows, cut_for(per_file, n)), sum(c for _, c in per_file)
