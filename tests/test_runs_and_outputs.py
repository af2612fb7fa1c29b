"""Evidence caps, staging, bundles and end-to-end runs on small lakes built by the tests."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parity.operators.compare import Comparison
from parity.operators.limits import cap_rows
from parity.plans.jobs import KeyResolutionError, latest_bundle, reconcile_many, reconcile_run
from parity.sources import storage
from parity.sources.registry import REGISTRY_COLUMNS
from parity.sources.scan import LakeConnection, SourceCatalog
from parity.sources.stage import NoBatchesError, read_snapshot, stage_snapshot
from parity.spec import Definition, Rules, SourceRef
from tests.test_keys_and_registry import CATALOG, COLUMNS, REGISTRY


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_cap_rows_keeps_exactly_n_genuine_rows(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") * 2)
    for n in (0, 1, 25, 143, 999, 1000, 5000):
        capped, total = cap_rows(df, n)
        rows = capped.collect()
        assert total == 1000
        assert len(rows) == min(n, 1000)
        assert len({r["id"] for r in rows}) == len(rows)
        assert all(r["v"] == 2 * r["id"] for r in rows)


def test_stage_snapshot_replaces_and_needs_a_batch(spark):
    loc = os.path.join(fresh_dir(), "snap")
    schema = "id bigint, name string, tags array<string>"
    b1 = spark.createDataFrame([(1, "a", ["x"]), (2, " b ", None)], schema)
    b2 = spark.createDataFrame([(3, "", [])], schema)
    got = stage_snapshot(spark, [b1, b2], loc)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", ["x"]), (2, " b ", None), (3, "", [])]
    stage_snapshot(spark, [b2], loc)
    assert [tuple(r) for r in read_snapshot(spark, loc).collect()] == [(3, "", [])]
    empty = stage_snapshot(spark, [b1.limit(0)], os.path.join(fresh_dir(), "empty"))
    assert empty.count() == 0 and empty.schema.simpleString() == b1.schema.simpleString()
    with pytest.raises(NoBatchesError):
        stage_snapshot(spark, [], loc)


def _write_lake(spark, root, left_rows, right_rows, schema):
    spark.createDataFrame(left_rows, schema).write.parquet(os.path.join(root, "t_left.parquet"))
    spark.createDataFrame(right_rows, schema).write.parquet(os.path.join(root, "t_right.parquet"))


SCHEMA = "ID bigint, NAME string, AMT decimal(10,2)"
LEFT = [(i, f"n{i}", i * 1.0) for i in range(1, 41)]
RIGHT = [(i, f"n{i}" if i % 5 else f"N{i}", i * 1.0 + (0.5 if i % 7 == 0 else 0)) for i in range(5, 46)]


def _definition(name="t", key=("ID",), limit=3, rules=None):
    return Definition(name, SourceRef("lake", "S", "T_LEFT"), SourceRef("lake", "S", "t_right"),
                      primary_key=key, rules=rules or Rules(), detail_row_limit=limit)


def _as_decimal_rows(rows):
    from decimal import Decimal
    return [(a, b, Decimal(str(c))) for a, b, c in rows]


def test_reconcile_run_writes_a_bundle_that_reads_back(spark):
    lake, out = fresh_dir(), fresh_dir()
    _write_lake(spark, lake, _as_decimal_rows(LEFT), _as_decimal_rows(RIGHT), SCHEMA)
    result = reconcile_run(spark, _definition(), SourceCatalog({"lake": LakeConnection(lake)}), out, "r1")
    s = result.summary.first()
    assert (s["exact_matches"], s["changed_rows"], s["left_only"], s["right_only"]) == (24, 12, 4, 5)
    assert s["primary_key"] == "ID" and s["left_source"] == "S.T_LEFT" and s["verdict"] == "DIFFERENCES FOUND"
    tables = {(r["kind"], r["column"]): r["row_count"] for r in result.tables.collect()}
    assert tables == {("summary", None): 1, ("changed_columns", None): 2, ("left_only", None): 3,
                      ("right_only", None): 3, ("column_differences", "NAME"): 3, ("column_differences", "AMT"): 3}
    manifest = spark.read.parquet(f"{result.location}/manifest").collect()
    full = Comparison(spark.read.parquet(f"{lake}/t_left.parquet"), spark.read.parquet(f"{lake}/t_right.parquet"), ["ID"])
    for m in manifest:
        written = spark.read.parquet(f"{result.location}/{m['folder']}")
        assert written.count() == m["row_count"]
        if m["kind"] == "left_only":
            assert {r["ID"] for r in written.collect()} <= {r["ID"] for r in full.left_only_rows().collect()}
        if m["kind"] == "column_differences":
            assert written.schema["left_value"].dataType == full.left.schema[m["column"]].dataType
    assert latest_bundle(spark, out, "t", "r1") == result.location
    # A rerun under the same run id replaces the bundle for readers.
    again = reconcile_run(spark, _definition(limit=100), SourceCatalog({"lake": LakeConnection(lake)}), out, "r1")
    assert latest_bundle(spark, out, "t", "r1") == again.location != result.location
    assert {r["kind"]: r["row_count"] for r in again.tables.collect()}["left_only"] == 4


def test_reconcile_run_rejects_duplicates_and_bad_run_ids(spark):
    from parity.operators.keys import DuplicateKeyError

    lake, out = fresh_dir(), fresh_dir()
    _write_lake(spark, lake, [(1, "a", None), (1, "b", None)], [(1, "a", None)], SCHEMA)
    with pytest.raises(DuplicateKeyError, match="left"):
        reconcile_run(spark, _definition(), SourceCatalog({"lake": LakeConnection(lake)}), out, "r1")
    with pytest.raises(ValueError):
        reconcile_run(spark, _definition(), SourceCatalog({"lake": LakeConnection(lake)}), out, "..")
    with pytest.raises(KeyResolutionError):
        reconcile_run(spark, _definition(key=()), SourceCatalog({"lake": LakeConnection(lake)}), out, "r2")


def _registry(spark, rows):
    out = []
    for name, conn, key, extra in rows:
        row = {c: None for c in REGISTRY_COLUMNS}
        row.update(name=name, left_connection=conn, left_schema="S", left_table="T_LEFT",
                   right_connection=conn, right_schema="S", right_table="T_RIGHT", primary_key=key)
        row.update(extra)
        out.append(tuple(row[c] for c in REGISTRY_COLUMNS))
    return spark.createDataFrame(out, REGISTRY)


def test_reconcile_many_outcomes_and_resume(spark):
    lake, out = fresh_dir(), fresh_dir()
    _write_lake(spark, lake, _as_decimal_rows(LEFT), _as_decimal_rows(RIGHT), SCHEMA)
    registry = _registry(spark, [
        ("good", "lake", ["ID"], {}),
        ("loose", "lake", ["ID"], {"case_sensitive": False, "numeric_tolerance": 1.0}),
        ("discover", "lake", None, {}),
        ("remote", "elsewhere", ["ID"], {}),
        ("bad name", "lake", ["ID"], {}),
        ("dup", "lake", ["NAME"], {}),
        ("twice", "lake", ["ID"], {"description": "a"}),
        ("twice", "lake", ["ID"], {"description": "b"}),
    ])
    catalog = spark.createDataFrame([("lake", "S", "PK_L", "P", "T_LEFT", "ENABLED")], CATALOG)
    columns = spark.createDataFrame([("lake", "S", "PK_L", "T_LEFT", "ID", 1)], COLUMNS)
    sources = SourceCatalog({"lake": LakeConnection(lake)})
    rows = reconcile_many(spark, registry, sources, out, "run1", catalog=catalog, columns=columns).collect()
    got = {r["name"]: (r["outcome"], r["error"]) for r in rows}
    assert got == {
        "good": ("compared", None), "loose": ("compared", None), "discover": ("failed", "key_mismatch"),
        "remote": ("failed", "source_unavailable"), "bad name": ("failed", "invalid_definition"),
        "dup": ("compared", None), "twice": ("failed", "conflicting_definition"),
    }
    by = {r["name"]: r for r in rows}
    assert (by["good"]["changed_rows"], by["loose"]["changed_rows"]) == (12, 0)
    assert by["remote"]["left_total"] is None

    # Resume: a partial bundle for "good" under a new run id is replaced, completed names are reused.
    partial = storage.new_version(f"{out}/good/run2")
    spark.range(3).write.parquet(f"{partial}/left_only")
    first = reconcile_many(spark, registry, sources, out, "run2", catalog=catalog, columns=columns, names=["loose"])
    loose_bundle = latest_bundle(spark, out, "loose", "run2")
    resumed = reconcile_many(spark, registry, sources, out, "run2", catalog=catalog, columns=columns).collect()
    assert latest_bundle(spark, out, "loose", "run2") == loose_bundle
    assert len(storage.list_dirs(spark, f"{out}/loose/run2")) == 1
    assert {r["name"]: tuple(r) for r in resumed} == {r["name"]: tuple(r) for r in rows}
    assert first.count() == 1
    assert json.loads(storage.read_text(spark, f"{loose_bundle}/outcome.json"))[1] == "compared"


def test_csv_bundle_renders_nested_values_as_json(spark):
    lake, out = fresh_dir(), fresh_dir()
    schema = "ID bigint, TAGS array<string>"
    _write_lake(spark, lake, [(1, ["a", "b"]), (2, None)], [(1, ["b", "a"]), (3, ["c"])], schema)
    d = Definition("csvrun", SourceRef("lake", "S", "t_left"), SourceRef("lake", "S", "t_right"), primary_key=("ID",))
    result = reconcile_run(spark, d, SourceCatalog({"lake": LakeConnection(lake)}), out, "r1", fmt="csv")
    diffs = spark.read.option("header", "true").csv(f"{result.location}/column_differences/0001").collect()
    assert [(r["ID"], r["left_value"], r["right_value"]) for r in diffs] == [("1", '["a","b"]', '["b","a"]')]
    assert result.summary.first()["changed_rows"] == 1


def test_live_reconcile_is_single_pass_and_rejects_hot_duplicates(spark):
    from parity.operators.keys import DuplicateKeyError
    from parity.plans.jobs import reconcile_live

    lake = fresh_dir()
    _write_lake(spark, lake, _as_decimal_rows(LEFT), _as_decimal_rows(RIGHT), SCHEMA)
    summary, comparison = reconcile_live(spark, _definition(), SourceCatalog({"lake": LakeConnection(lake)}))
    s = summary.first()
    assert (s["exact_matches"], s["changed_rows"], s["left_only"], s["right_only"]) == (24, 12, 4, 5)
    assert {r["ID"] for r in comparison.left_only_rows().collect()} == {1, 2, 3, 4}
    assert "_rows" not in comparison.columns
    # Made-up hot key: one key on most rows of both sides.
    hot = fresh_dir()
    rows = [(7, f"n{i}", None) for i in range(300)] + [(i, "x", None) for i in range(8, 20)]
    _write_lake(spark, hot, rows, rows, SCHEMA)
    with pytest.raises(DuplicateKeyError, match="left"):
        reconcile_live(spark, _definition(), SourceCatalog({"lake": LakeConnection(hot)}))


def test_reconcile_many_reports_duplicate_keys(spark):
    lake, out = fresh_dir(), fresh_dir()
    rows = [(1, "a", None), (2, "a", None), (3, "b", None)]
    _write_lake(spark, lake, rows, rows, SCHEMA)
    registry = _registry(spark, [("by_name", "lake", ["NAME"], {}), ("by_id", "lake", ["ID"], {})])
    got = {r["name"]: (r["outcome"], r["error"], r["primary_key"], r["left_total"])
           for r in reconcile_many(spark, registry, SourceCatalog({"lake": LakeConnection(lake)}), out, "r1").collect()}
    assert got == {"by_name": ("failed", "duplicate_key", "NAME", None), "by_id": ("compared", None, "ID", 3)}


def test_co_located_comparison_equals_plain_one(spark):
    from parity.operators.keys import DuplicateKeyError
    from parity.sources.stage import stage_clustered

    schema = "B string, I bigint, D date, V double"
    import datetime as dt

    day = dt.date(2026, 3, 1)
    left_rows = [(None, 1, day, 1.0), ("x", 1, day, 2.0), ("x", 2, None, 3.0), ("", 3, day, 4.0)]
    right_rows = [(None, 1, day, 1.5), ("x", 1, day, 2.0), ("X", 2, None, 3.0), (None, 3, day, 4.0)]
    left = spark.createDataFrame(left_rows, schema)
    right = spark.createDataFrame(right_rows, schema)
    key = ["B", "I", "D"]
    ls, lt = stage_clustered(spark, left, os.path.join(fresh_dir(), "l"), key, 4)
    rs, rt = stage_clustered(spark, right, os.path.join(fresh_dir(), "r"), key, 4)
    join_columns = [c for c in ls.columns if c.startswith("__b")]
    co = Comparison(ls, rs, key, join_columns=join_columns)
    plain = Comparison(left, right, key)
    assert sorted(map(tuple, co.row_status().collect()), key=repr) == sorted(map(tuple, plain.row_status().collect()), key=repr)
    assert co.left_only_rows().columns == left.columns
    plan = co.aligned()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    dup, dt_ = stage_clustered(spark, left.unionByName(left.limit(1)), os.path.join(fresh_dir(), "d"), key, 4)
    with pytest.raises(DuplicateKeyError):
        Comparison(dup, rs, key, join_columns=join_columns)
    for t in (lt, rt, dt_):
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def test_snapshot_cache_stages_each_source_once(spark):
    from parity.sources.stage import SnapshotCache

    lake = fresh_dir()
    _write_lake(spark, lake, _as_decimal_rows(LEFT), _as_decimal_rows(RIGHT), SCHEMA)
    sources = SourceCatalog({"lake": LakeConnection(lake)})
    cache = SnapshotCache(spark, os.path.join(fresh_dir(), "snaps"))
    out = fresh_dir()
    try:
        a = reconcile_run(spark, _definition("a"), sources, out, "r1", snapshots=cache)
        b = reconcile_run(spark, _definition("b", rules=Rules(case_sensitive=False)), sources, out, "r1", snapshots=cache)
        assert len(cache.tables) == 2
        assert a.counts.left_only == b.counts.left_only == 4 and b.counts.different < a.counts.different
    finally:
        cache.drop()


def test_staging_paths_agree(spark):
    lake = fresh_dir()
    _write_lake(spark, lake, _as_decimal_rows(LEFT), _as_decimal_rows(RIGHT), SCHEMA)
    sources = SourceCatalog({"lake": LakeConnection(lake)})
    results = [
        reconcile_run(spark, _definition(), sources, fresh_dir(), "r1"),
        reconcile_run(spark, _definition(), sources, fresh_dir(), "r1", buckets=0),
        reconcile_run(spark, _definition(), sources, fresh_dir(), "r1", stage=False),
    ]
    rows = [tuple(r.summary.first()) for r in results]
    assert rows[0] == rows[1] == rows[2]
    tables = [sorted((t["kind"], t["column"], t["row_count"]) for t in r.tables.collect()) for r in results]
    assert tables[0] == tables[1] == tables[2]
    left_only = spark.read.parquet(f"{results[0].location}/left_only")
    assert left_only.columns == ["ID", "NAME", "AMT"]


def test_json_bundle_keeps_nested_values_and_caps(spark):
    lake = fresh_dir()
    schema = "ID bigint, TAGS array<string>"
    left = [(i, ["a", str(i)]) for i in range(10)]
    right = [(i, [str(i), "a"]) for i in range(10)]
    _write_lake(spark, lake, left, right, schema)
    d = Definition("jsonrun", SourceRef("lake", "S", "t_left"), SourceRef("lake", "S", "t_right"),
                   primary_key=("ID",), detail_row_limit=4)
    result = reconcile_run(spark, d, SourceCatalog({"lake": LakeConnection(lake)}), fresh_dir(), "r1", fmt="json")
    diffs = spark.read.json(f"{result.location}/column_differences/0001").collect()
    assert len(diffs) == 4 and all(r["left_value"] == ["a", str(r["ID"])] for r in diffs)
    assert result.summary.first()["changed_rows"] == 10


def test_names_without_a_source_are_not_looked_up_one_by_one(spark, monkeypatch):
    row = dict.fromkeys(REGISTRY_COLUMNS) | {"left_connection": "away", "left_schema": "S", "left_table": "a", "right_connection": "away", "right_schema": "S", "right_table": "b", "primary_key": ["ID"]}
    registry = spark.createDataFrame([tuple((row | {"name": f"n{i}"})[c] for c in REGISTRY_COLUMNS) for i in range(50)], REGISTRY)
    looked, latest = [], storage.latest_complete
    monkeypatch.setattr(storage, "latest_complete", lambda spark, base: looked.append(base) or latest(spark, base))
    rows = reconcile_many(spark, registry, SourceCatalog({}), fresh_dir(), "r1").collect()
    assert {(r["name"], r["error"], r["primary_key"]) for r in rows} == {(f"n{i}", "source_unavailable", "ID") for i in range(50)}
    assert not looked
