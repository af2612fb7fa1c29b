"""Registry-driven runs over the lake folder: named comparisons, bundles and exports.

The comparisons read their definitions from ``compare_registry`` and their sources
from the lake folder (connection ``lake``).  Runs write under the session's shared
work folder (``spark.checkpoint.dir``) unless an output root is given, each under a
fresh run id, and return their summary or outcome rows.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.operators.limits import cap_rows
from parity.plans import ledger
from parity.plans.jobs import reconcile_live, reconcile_many, reconcile_run
from parity.plans.lake import lake_sources, read_table
from parity.sources import storage
from parity.sources.bundle import export_evidence
from parity.sources.csvtables import list_characters, read_csv_text
from parity.sources.registry import distinct_definitions
from parity.spec import Definition, SourceRef


def fresh_run_id() -> str:
    return f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def default_output_root(spark: SparkSession) -> str:
    return f"{storage.work_root(spark)}/parity-runs"


def registry_definition(spark: SparkSession, root: str, name: str) -> Definition:
    """The definition registered under ``name`` (exactly one distinct row is expected)."""
    rows = distinct_definitions(read_table(spark, root, "compare_registry")).where(F.col("name") == name).collect()
    if not rows:
        raise KeyError(f"no comparison named {name!r} in the registry")
    if len(rows) > 1:
        raise ValueError(f"comparison {name!r} is defined more than once with different content")
    return Definition.from_row(rows[0])


def run_named(spark: SparkSession, root: str, name: str, *, output_root: str | None = None, run_id: str | None = None,
              fmt: str = "parquet"):
    """Run the registered comparison ``name`` over the lake folder and return its ``RunResult``."""
    definition = registry_definition(spark, root, name)
    return reconcile_run(
        spark, definition, lake_sources(root), output_root or default_output_root(spark), run_id or fresh_run_id(),
        catalog=read_table(spark, root, "constraint_catalog"), columns=read_table(spark, root, "constraint_columns"), fmt=fmt,
    )


def reconcile_ledger_daily(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of the ledger_daily run (key entry_id, updated_at excluded, default rules)."""
    return run_named(spark, root, "ledger_daily").summary


def reconcile_ledger_relaxed(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of ledger_relaxed: loose text, tolerance 0.0001, evidence capped at 25 rows."""
    return run_named(spark, root, "ledger_relaxed").summary


def reconcile_ledger_strict(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of ledger_strict: no trimming, no tolerance, no exclusions."""
    return run_named(spark, root, "ledger_strict").summary


def reconcile_positions_eod(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of positions_eod: composite null-safe key, tolerance 0.01."""
    return run_named(spark, root, "positions_eod").summary


def reconcile_discovered_key(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of ledger_discovered, whose key is read from the declared primary keys."""
    return run_named(spark, root, "ledger_discovered").summary


def reconcile_registry(spark: SparkSession, root: str, *, output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Outcome row of every registry name, compared or failed with its reason."""
    return reconcile_many(
        spark, read_table(spark, root, "compare_registry"), lake_sources(root),
        output_root or default_output_root(spark), run_id or fresh_run_id(),
        catalog=read_table(spark, root, "constraint_catalog"), columns=read_table(spark, root, "constraint_columns"),
    )


def evidence_bundle_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger_relaxed bundle under a fresh run and list ``kind, column, row_count``."""
    return run_named(spark, root, "ledger_relaxed").tables


def reconcile_ledger_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger_daily bundle as CSV and list ``kind, column, row_count, list_characters`` as found in the files."""
    location = run_named(spark, root, "ledger_daily", fmt="csv").location
    out = None
    for table in spark.read.parquet(f"{location}/manifest").collect():
        schema = T.StructType.fromJson(json.loads(table["columns"]))
        found = list_characters(read_csv_text(spark, f"{location}/{table['folder']}", schema), schema)
        found = found.select(F.lit(table["kind"]).alias("kind"), F.lit(table["column"]).cast("string").alias("column"), "row_count", "list_characters")
        out = found if out is None else out.unionByName(found)
    return out


def evidence_full_export(spark: SparkSession, root: str) -> DataFrame:
    """Export all ledger_daily evidence uncapped, each table in its own folder; list row counts."""
    comparison = ledger.daily(spark, root)
    work = storage.scratch(spark, "export")
    comparison.materialize(f"{work}/aligned")
    return export_evidence(spark, comparison, comparison.summary(), f"{work}/evidence")


def capped_evidence(spark: SparkSession, root: str, limit: int = 25) -> DataFrame:
    """Keys kept in each ledger_relaxed evidence table under a cap: ``evidence, column, entry_id``.

    Every evidence table (left only, right only, and the differences of each changed
    column) keeps exactly ``min(limit, full size)`` of its rows; counts stay complete.
    """
    comparison = ledger.relaxed(spark, root)
    comparison.materialize(f"{storage.scratch(spark, 'capped')}/aligned")
    counts = comparison.summary()
    a = comparison.aligned()
    preds = comparison.evidence_rows()
    kinds = ["left_only", "right_only"] + [f"column:{c}" for c in counts.changed_columns]
    out = None
    for kind in kinds:
        evidence, column = ("column", kind.split(":", 1)[1]) if kind.startswith("column:") else (kind, None)
        capped, _ = cap_rows(a.where(preds[kind]), limit)
        rows = capped.select(
            F.lit(evidence).alias("evidence"), F.lit(column).cast("string").alias("column"), F.col("_k0").alias("entry_id")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def source_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the registered source GL.ledger_left on connection lake, in full, with its own schema."""
    return lake_sources(root).read(spark, SourceRef("lake", "GL", "ledger_left"), "entry_id")


def live_source_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of ledger_daily computed in one pass over unstaged sources."""
    definition = registry_definition(spark, root, "ledger_daily")
    summary, _ = reconcile_live(spark, definition, lake_sources(root))
    return summary
