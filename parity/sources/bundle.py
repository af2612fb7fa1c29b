"""Write a comparison's evidence as a bundle of tables.

A bundle holds ``summary`` (one row), ``changed_columns`` (per-column difference
counts, never capped), ``left_only`` and ``right_only`` (whole one-sided rows) and one
``column_differences/<ordinal>`` table per changed column (key, left and right value,
typed as stored).  Every table is written, empty ones included.  Evidence tables can
be capped to ``limit`` rows each; the cap is exact and distributed (see
``parity.operators.limits``).  ``manifest`` lists every table with its row count and
folder and is written after the data; a ``_COMPLETE`` marker comes last.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.operators.compare import Comparison, Summary
from parity.operators.limits import cap_rows
from parity.sources import storage
from parity.sources.csvtables import write_csv

# Tables of a bundle written at the same time.
WRITE_CONCURRENCY = 4

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("column", T.StringType(), True),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        # The table's schema as JSON: text formats do not keep column types.
        T.StructField("columns", T.StringType(), True),
    ]
)


@dataclass
class Bundle:
    location: str
    manifest: DataFrame

    def tables(self) -> DataFrame:
        """``kind, column, row_count`` of every written table."""
        return self.manifest.select("kind", "column", "row_count")


def _save(df: DataFrame, fmt: str, path: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("errorifexists").format(fmt).save(path)


def write_bundle(
    spark: SparkSession,
    comparison: Comparison,
    summary: Summary,
    summary_row: DataFrame,
    location: str,
    *,
    limit: int | None = None,
    fmt: str = "parquet",
    extra_files: dict | None = None,
) -> Bundle:
    """Write the evidence of ``comparison`` into the empty folder ``location``.

    ``comparison`` should be materialised (``Comparison.materialize``) so every table is
    a scan of the written alignment rather than a new join.  ``summary`` carries the full
    counts; ``limit`` caps each evidence table separately, never the counts.
    ``extra_files`` (name to text) are written just before the completion marker.
    """
    a = comparison.aligned()
    entries = []
    writes = []

    def put(df: DataFrame, kind: str, column, folder: str, rows: int):
        writes.append((df, f"{location}/{folder}"))
        entries.append((kind, column, int(rows), folder, df.schema.json()))

    put(summary_row.coalesce(1), "summary", None, "summary", 1)
    # The per-column counts are already known from the summary: one small row per column.
    rows = [(c, comparison.ordinal(c), n) for c, n in summary.changed_columns.items()]
    counts_df = spark.createDataFrame(rows, "column string, ordinal int, difference_count bigint").coalesce(1)
    put(counts_df, "changed_columns", None, "changed_columns", len(rows))

    preds = comparison.evidence_rows()
    sizes = {"left_only": summary.left_only, "right_only": summary.right_only}
    sizes.update({f"column:{c}": n for c, n in summary.changed_columns.items()})

    def rows_of(kind: str) -> tuple[DataFrame, int]:
        # A capped table is counted per partition over exactly the rows it writes.
        rows = a.where(preds[kind])
        if limit is None:
            return rows, sizes[kind]
        capped, _ = cap_rows(rows, limit, sizes[kind])
        return capped, min(sizes[kind], limit)

    rows, n = rows_of("left_only")
    put(comparison._restore_left(rows), "left_only", None, "left_only", n)
    rows, n = rows_of("right_only")
    put(comparison._restore_right(rows), "right_only", None, "right_only", n)
    for c in summary.changed_columns:
        i = comparison.columns.index(c)
        rows, n = rows_of(f"column:{c}")
        put(
            rows.select(
                *comparison._key_out(),
                F.col(comparison._l(c)).alias("left_value"),
                F.col(comparison._r(c)).alias("right_value"),
            ),
            "column_differences", c, f"column_differences/{i + 1:04d}", n,
        )

    # Each table is its own small job over the written alignment; run several at once so
    # the cluster is not idle between them.
    with ThreadPoolExecutor(max_workers=min(WRITE_CONCURRENCY, len(writes))) as pool:
        for f in [pool.submit(_save, df, fmt, path) for df, path in writes]:
            f.result()
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{location}/manifest")
    for file_name, text in (extra_files or {}).items():
        storage.write_text(spark, f"{location}/{file_name}", text)
    storage.mark_complete(spark, location)
    return Bundle(location, spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest"))


def export_evidence(spark: SparkSession, comparison: Comparison, summary: Summary, location: str, fmt: str = "parquet") -> DataFrame:
    """Write every evidence table in full (no cap), each to its own folder.

    Returns ``kind, column, row_count`` per exported table.
    """
    bundle = write_bundle(
        spark, comparison, summary,
        spark.createDataFrame([(summary.matching, summary.different, summary.left_only, summary.right_only)],
                              "matching bigint, different bigint, left_only bigint, right_only bigint"),
        location, limit=None, fmt=fmt,
    )
    return bundle.tables().where(F.col("kind").isin("left_only", "right_only", "column_differences"))
