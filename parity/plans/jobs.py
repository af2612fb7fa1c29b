"""End-to-end reconciliation jobs.

``reconcile_run`` runs one named comparison: it resolves the key (configured, or
discovered from both sources' declared primary keys), stages both sources as fixed
snapshots, rejects duplicate keys (left side first), compares, writes the evidence
bundle under ``<output>/<name>/<run_id>/`` and returns the summary row.

``reconcile_many`` runs every definition of a registry, records each failure with its
reason instead of stopping, and returns one outcome row per name.  With the same run
id it resumes an interrupted run: names whose bundle is complete are read back, not
recomputed, and partial bundles are superseded by a fresh attempt.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.operators.compare import Comparison, Summary
from parity.operators.keys import DuplicateKeyError, declared_keys, resolve_keys
from parity.sources import storage
from parity.sources.bundle import write_bundle
from parity.sources.registry import REGISTRY_COLUMNS, distinct_definitions, valid_definitions, validate_registry
from parity.sources.scan import SourceCatalog, SourceUnavailable
from parity.sources.stage import SnapshotCache, stage_clustered, stage_snapshot, surrogate_key_columns
from parity.spec import Definition, check_name

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("left_source", T.StringType(), False),
        T.StructField("left_connection", T.StringType(), False),
        T.StructField("right_source", T.StringType(), False),
        T.StructField("right_connection", T.StringType(), False),
        T.StructField("primary_key", T.StringType(), False),
        *[T.StructField(n, T.LongType(), False) for n in (
            "left_total", "right_total", "matched_keys", "exact_matches", "changed_rows", "left_only", "right_only")],
        T.StructField("exact_match_rate", T.DoubleType(), False),
        T.StructField("verdict", T.StringType(), False),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("primary_key", T.StringType(), True),
        *[T.StructField(n, T.LongType(), True) for n in (
            "left_total", "right_total", "matched_keys", "exact_matches", "changed_rows", "left_only", "right_only")],
        T.StructField("exact_match_rate", T.DoubleType(), True),
        T.StructField("verdict", T.StringType(), True),
    ]
)


class KeyResolutionError(ValueError):
    def __init__(self, outcome: str, message: str):
        self.outcome = outcome
        super().__init__(message)


@dataclass
class RunResult:
    """The summary row of a run and where its evidence bundle was written."""

    summary: DataFrame
    location: str
    tables: DataFrame
    counts: Summary
    key: tuple


def _lookup_declared(spark, catalog: DataFrame, columns: DataFrame, connection: str, schema: str, table: str):
    rows = (
        declared_keys(catalog, columns)
        .where((F.col("connection_id") == connection) & (F.col("owner") == schema.upper()) & (F.col("table_name") == table.upper()))
        .select("key_columns")
        .limit(2)
        .collect()
    )
    return tuple(rows[0]["key_columns"]) if rows else None


def resolve_key(spark: SparkSession, definition: Definition, catalog: DataFrame | None, columns: DataFrame | None):
    """``(outcome, key)`` of one definition; raises ``KeyResolutionError`` for missing or mismatch."""
    if definition.primary_key:
        return "configured", definition.primary_key
    if catalog is None or columns is None:
        raise KeyResolutionError("missing", f"{definition.name}: no key configured and no constraint catalog given")
    lk = _lookup_declared(spark, catalog, columns, definition.left.connection, definition.left.schema, definition.left.table)
    if lk is None:
        raise KeyResolutionError("missing", f"{definition.name}: the left source declares no primary key")
    rk = _lookup_declared(spark, catalog, columns, definition.right.connection, definition.right.schema, definition.right.table)
    if rk != lk:
        raise KeyResolutionError("mismatch", f"{definition.name}: the sources declare different primary keys {lk} and {rk}")
    return "discovered", lk


def summary_values(definition: Definition, key, s: Summary) -> tuple:
    return (
        definition.name, definition.description, definition.left.qualified, definition.left.connection,
        definition.right.qualified, definition.right.connection, ", ".join(key),
        s.left_total, s.right_total, s.matched_keys, s.matching, s.different, s.left_only, s.right_only,
        float(s.exact_match_rate), s.verdict,
    )


def reconcile_run(
    spark: SparkSession,
    definition: Definition,
    sources: SourceCatalog,
    output_root: str,
    run_id: str,
    *,
    catalog: DataFrame | None = None,
    columns: DataFrame | None = None,
    fmt: str = "parquet",
    stage: bool = True,
    buckets: int | None = None,
    snapshots: SnapshotCache | None = None,
) -> RunResult:
    """Run one comparison end to end and write its bundle; see the module docstring.

    A rerun with the same ``run_id`` writes a new attempt that replaces the earlier
    bundle for readers (``latest_bundle``).  Differences are a successful outcome; only
    errors raise.  ``stage=False`` skips the snapshot copies for sources that cannot
    change during the run (immutable files); the alignment is still written once.

    Snapshots are staged co-located: bucketed into ``buckets`` buckets (default: the
    session's shuffle partitions) by surrogate key columns, so the duplicate check and
    the join read them without a shuffle.  ``buckets=0`` stages plain copies.  With
    ``snapshots``, sources already staged in the same run are reused.
    """
    check_name(run_id, "run id")
    _, key = resolve_key(spark, definition, catalog, columns)
    run_dir = f"{output_root.rstrip('/')}/{definition.name}/{run_id}"
    attempt = storage.new_version(run_dir)
    work = storage.scratch(spark, f"run/{definition.name}/{run_id}")

    left_src = sources.read(spark, definition.left, key[0])
    right_src = sources.read(spark, definition.right, key[0])
    tables: list[str] = []
    join_columns: tuple = ()
    try:
        left = right = None
        if stage and buckets != 0 and _same_key_types(left_src, right_src, key):
            n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            with ThreadPoolExecutor(max_workers=2) as pool:
                if snapshots is not None:
                    lf = pool.submit(snapshots.get, definition.left, left_src, key, n)
                    rf = pool.submit(snapshots.get, definition.right, right_src, key, n)
                else:
                    lf = pool.submit(stage_clustered, spark, left_src, f"{work}/staged/left", key, n)
                    rf = pool.submit(stage_clustered, spark, right_src, f"{work}/staged/right", key, n)
                staged = [lf.result(), rf.result()]
            if snapshots is None:
                tables = [t for _, t in (x for x in staged if x is not None)]
            if all(x is not None for x in staged):
                (left, _), (right, _) = staged
                join_columns = tuple(c for c in left.columns if c.startswith("__bk") or c.startswith("__bn"))
        if left is None and stage:
            with ThreadPoolExecutor(max_workers=2) as pool:
                lf = pool.submit(stage_snapshot, spark, [left_src], f"{work}/staged/left")
                rf = pool.submit(stage_snapshot, spark, [right_src], f"{work}/staged/right")
                left, right = lf.result(), rf.result()
        elif left is None:
            left, right = left_src, right_src

        comparison = Comparison(
            left, right, key, exclude=definition.exclude_columns, rules=definition.rules, join_columns=join_columns
        )
        comparison.materialize(f"{work}/aligned")
        counts = comparison.summary()
        summary_row = spark.createDataFrame([summary_values(definition, key, counts)], SUMMARY_SCHEMA)
        outcome = json.dumps(list(_outcome_row(definition.name, key=key, s=counts)))
        bundle = write_bundle(
            spark, comparison, counts, summary_row, attempt, limit=definition.detail_row_limit, fmt=fmt,
            extra_files={OUTCOME_FILE: outcome},
        )
        summary = (
            spark.read.schema(SUMMARY_SCHEMA).format(fmt).load(f"{attempt}/summary") if fmt == "parquet" else summary_row
        )
        return RunResult(summary, attempt, bundle.tables(), counts, tuple(key))
    finally:
        for t in tables:
            # External tables: dropping the catalog entry keeps the snapshot files.
            spark.sql(f"DROP TABLE IF EXISTS {t}")


def _same_key_types(left: DataFrame, right: DataFrame, key) -> bool:
    try:
        return all(left.schema[k].dataType == right.schema[k].dataType for k in key)
    except KeyError:
        return False


def latest_bundle(spark: SparkSession, output_root: str, name: str, run_id: str) -> str | None:
    """Folder of the newest complete bundle of a run, or None."""
    return storage.latest_complete(spark, f"{output_root.rstrip('/')}/{name}/{run_id}")


def _outcome_row(name, error=None, key=None, s: Summary | None = None) -> tuple:
    if s is None:
        return (name, "failed" if error else "compared", error, ", ".join(key) if key else None, *([None] * 9))
    return (
        name, "compared", None, ", ".join(key),
        s.left_total, s.right_total, s.matched_keys, s.matching, s.different, s.left_only, s.right_only,
        float(s.exact_match_rate), s.verdict,
    )


# The outcome row of a name, stored in its bundle so a resumed run can report the name
# without recomputing it.
OUTCOME_FILE = "outcome.json"


def _outcome_file(location: str) -> str:
    return f"{location}/{OUTCOME_FILE}"


def reconcile_many(
    spark: SparkSession,
    registry: DataFrame,
    sources: SourceCatalog,
    output_root: str,
    run_id: str,
    *,
    catalog: DataFrame | None = None,
    columns: DataFrame | None = None,
    names=None,
    max_concurrent: int = 4,
) -> DataFrame:
    """Run every named comparison of ``registry`` (or only ``names``); one outcome row per name.

    ``error`` is the first that applies: ``conflicting_definition``, ``invalid_definition``,
    ``key_missing``, ``key_mismatch``, ``source_unavailable``, ``duplicate_key``; other
    failures are recorded as ``run_error``.  A name whose bundle under this run id is
    already complete is read back instead of recomputed.
    """
    check_name(run_id, "run id")
    validation = {r["name"]: list(r["reasons"]) for r in validate_registry(registry).collect()}
    defs = {r["name"]: r for r in distinct_definitions(registry).collect()}
    # Keys of every valid definition, resolved in one job against the constraint catalog.
    resolved = {}
    if catalog is not None and columns is not None:
        resolved = {r["name"]: (r["outcome"], r["key"]) for r in resolve_keys(valid_definitions(registry), catalog, columns).collect()}
    wanted = sorted(validation) if names is None else list(names)
    # One listing tells which names have left anything to resume from.
    started = set(storage.list_dirs(spark, output_root.rstrip("/")))
    out: list = []
    pending = []  # (position in out, definition) of comparisons still to run
    for name in wanted:
        reasons = validation.get(name)
        if reasons is None:
            raise KeyError(f"no comparison named {name!r} in the registry")
        if "conflicting_definition" in reasons:
            out.append(_outcome_row(name, "conflicting_definition"))
            continue
        if reasons:
            out.append(_outcome_row(name, "invalid_definition"))
            continue
        try:
            definition = Definition.from_row(defs[name])
        except ValueError:  # one definition must not stop the others
            out.append(_outcome_row(name, "invalid_definition"))
            continue
        run_dir = f"{output_root.rstrip('/')}/{name}/{run_id}"
        done = storage.latest_complete(spark, run_dir) if name in started else None
        if done is not None:
            saved = storage.read_text(spark, _outcome_file(done))
            if saved is not None:
                out.append(tuple(json.loads(saved)))
                continue
        if not definition.primary_key:
            outcome, key = resolved.get(name, ("missing", None))
            if outcome in ("missing", "mismatch"):
                out.append(_outcome_row(name, f"key_{outcome}"))
                continue
            definition = definition.with_key(key)
        if not (sources.has(definition.left.connection) and sources.has(definition.right.connection)):
            out.append(_outcome_row(name, "source_unavailable", definition.primary_key))
            continue
        pending.append((len(out), definition))
        out.append(None)
    # Comparisons are independent Spark jobs; run a few at once so small ones overlap.
    # Sources compared by several definitions are staged once for the whole run.
    snapshots = SnapshotCache(spark, storage.scratch(spark, f"snapshots/{run_id}"))
    try:
        with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
            futures = [
                (i, pool.submit(_run_one, spark, d, sources, output_root, run_id, catalog, columns, snapshots))
                for i, d in pending
            ]
            for i, f in futures:
                out[i] = f.result()
    finally:
        snapshots.drop()
    return spark.createDataFrame(out, OUTCOME_SCHEMA)


def _run_one(spark, definition, sources, output_root, run_id, catalog, columns, snapshots=None) -> tuple:
    name = definition.name
    try:
        _, key = resolve_key(spark, definition, catalog, columns)
    except KeyResolutionError as e:
        return _outcome_row(name, f"key_{e.outcome}")
    try:
        result = reconcile_run(
            spark, definition, sources, output_root, run_id, catalog=catalog, columns=columns, snapshots=snapshots
        )
    except DuplicateKeyError:
        row = _outcome_row(name, "duplicate_key", key)
        _record_failure(spark, output_root, name, run_id, row)
        return row
    except SourceUnavailable:
        return _outcome_row(name, "source_unavailable", key)
    except Exception as e:  # a failure of one comparison must not stop the others
        return _outcome_row(name, f"run_error: {type(e).__name__}", key)
    return _outcome_row(name, key=result.key, s=result.counts)


def _record_failure(spark, output_root, name, run_id, row) -> None:
    attempt = storage.new_version(f"{output_root.rstrip('/')}/{name}/{run_id}")
    storage.write_text(spark, _outcome_file(attempt), json.dumps(list(row)))
    storage.mark_complete(spark, attempt)


__all__ = [
    "KeyResolutionError", "OUTCOME_SCHEMA", "REGISTRY_COLUMNS", "RunResult", "SUMMARY_SCHEMA",
    "latest_bundle", "reconcile_many", "reconcile_run", "resolve_key",
]


def _collapse_by_key(df: DataFrame, key) -> tuple[DataFrame, tuple]:
    """One row per key value: the row (any one, when repeated) and ``_rows``, how many there were.

    The count is combined map-side, so a key repeated on a large share of the rows is
    reduced to one row per task before the shuffle and never multiplies in a join.  The
    rows are grouped by the surrogate key columns when the key types allow, and those are
    returned as join columns: the join then reuses the grouping's partitioning.
    """
    surrogates = surrogate_key_columns(df, key)
    if surrogates is not None:
        df = df.select("*", *surrogates)
    names = list(df.columns)
    inner = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*inner)
    group = (
        [inner[names.index(n)] for n in names if n.startswith("__bk") or n.startswith("__bn")]
        if surrogates is not None
        else [inner[names.index(k)] for k in key]
    )
    collapsed = renamed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*[c for c in inner if c not in group])).alias("_row")
    )
    ordered = [F.col(c) if c in group else F.col(f"_row.{c}") for c in inner]
    join_columns = tuple(n for n in names if n.startswith("__bk") or n.startswith("__bn")) if surrogates is not None else ()
    return collapsed.select(*[c.alias(n) for c, n in zip(ordered, names)], "_rows"), join_columns


def reconcile_live(
    spark: SparkSession,
    definition: Definition,
    sources: SourceCatalog,
    *,
    catalog: DataFrame | None = None,
    columns: DataFrame | None = None,
) -> tuple[DataFrame, Comparison]:
    """Compare two sources that may change while they are read, without staging them first.

    Each source is read exactly once.  Both sides are collapsed to one row per key (with
    the number of rows the key had), aligned, and the alignment is checkpointed to the
    shared work folder.  The duplicate-key check, the counts and any evidence all come
    from that one checkpoint, so they agree with each other even if the sources moved on
    meanwhile, and a heavily repeated key is caught without ever being joined.  Returns
    the summary row and the checkpointed comparison.
    """
    _, key = resolve_key(spark, definition, catalog, columns)
    left, ljoin = _collapse_by_key(sources.read(spark, definition.left), key)
    right, rjoin = _collapse_by_key(sources.read(spark, definition.right), key)
    same_types = _same_key_types(left, right, key)
    comparison = Comparison(
        left, right, key, exclude=tuple(definition.exclude_columns) + ("_rows",) + ljoin + rjoin,
        rules=definition.rules, check_unique=False, join_columns=ljoin if ljoin == rjoin and same_types else (),
    )
    comparison.checkpointed()
    a = comparison.aligned()
    dup = a.agg(
        F.max(comparison._l("_rows")).alias("l"), F.max(comparison._r("_rows")).alias("r")
    ).first()
    if (dup["l"] or 0) > 1:
        raise DuplicateKeyError("left", key)
    if (dup["r"] or 0) > 1:
        raise DuplicateKeyError("right", key)
    counts = comparison.summary()
    return spark.createDataFrame([summary_values(definition, key, counts)], SUMMARY_SCHEMA), comparison
