"""Declared-key discovery, key resolution and registry validation on small built tables."""

import pytest

from parity.operators.keys import audit_declared_keys, declared_keys, resolve_keys
from parity.sources.registry import REGISTRY_COLUMNS, quarantine, validate_registry
from parity.spec import Definition, Rules, SourceRef, check_name

CATALOG = "connection_id string, owner string, constraint_name string, constraint_type string, table_name string, status string"
COLUMNS = "connection_id string, owner string, constraint_name string, table_name string, column_name string, position int"
REGISTRY = (
    "name string, description string, left_connection string, left_schema string, left_table string, "
    "right_connection string, right_schema string, right_table string, primary_key array<string>, "
    "exclude_columns array<string>, trim_strings boolean, case_sensitive boolean, numeric_tolerance double, "
    "detail_row_limit bigint"
)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        # connection, owner, constraint, type, table, status
        ("db_l", "S", "PK_T1", "P", "T1", "ENABLED"),
        ("db_r", "S", "PK_T1", "P", "T1", "DISABLED"),
        ("db_l", "S", "PK_T2", "P", "T2", "ENABLED"),
        ("db_r", "S", "PK_T2", "P", "T2", "ENABLED"),
        ("db_l", "S", "PK_T3", "P", "T3", "ENABLED"),
        ("db_r", "S", "PK_T3", "P", "T3", "ENABLED"),
        ("db_l", "S", "PK_T4", "P", "T4", "ENABLED"),
        ("db_r", "S", "UQ_T5", "U", "T5", "ENABLED"),
        ("db_r", "S", "PK_T5", "P", "T5", "ENABLED"),
        ("db_l", "S", "CK_T6", "C", "T6", "ENABLED"),
        ("db_l", "OTHER", "PK_T1", "P", "X1", "ENABLED"),
        ("db_l", "S", "PK_T1", "P", "T1", "ENABLED"),  # repeated dump row
    ]
    cols = [
        ("db_l", "S", "PK_T1", "T1", "ID", 1), ("db_r", "S", "PK_T1", "T1", "ID", 1),
        ("db_l", "S", "PK_T2", "T2", "A", 2), ("db_l", "S", "PK_T2", "T2", "Z", 1),
        ("db_r", "S", "PK_T2", "T2", "Z", 1), ("db_r", "S", "PK_T2", "T2", "A", 2),
        ("db_l", "S", "PK_T3", "T3", "Z", 1), ("db_l", "S", "PK_T3", "T3", "A", 2),
        ("db_r", "S", "PK_T3", "T3", "A", 1), ("db_r", "S", "PK_T3", "T3", "Z", 2),
        ("db_l", "S", "PK_T4", "T4", "ID", 1), ("db_r", "S", "UQ_T5", "T5", "ID", 1),
        ("db_r", "S", "PK_T5", "T5", "ID", 1), ("db_l", "S", "CK_T6", "T6", "V", None),
        ("db_l", "OTHER", "PK_T1", "X1", "K", 1), ("db_l", "S", "PK_T1", "T1", "ID", 1),
    ]
    return spark.createDataFrame(rows, CATALOG), spark.createDataFrame(cols, COLUMNS)


def reg_row(name, left_table, right_table, key=None, **kw):
    row = {c: None for c in REGISTRY_COLUMNS}
    row.update(name=name, left_connection="db_l", left_schema="s", left_table=left_table,
               right_connection="db_r", right_schema="S", right_table=right_table, primary_key=key)
    row.update(kw)
    return tuple(row[c] for c in REGISTRY_COLUMNS)


def test_declared_keys_in_position_order(spark, catalog):
    got = {(r["connection_id"], r["owner"], r["table_name"]): list(r["key_columns"]) for r in declared_keys(*catalog).collect()}
    assert got[("db_l", "S", "T2")] == ["Z", "A"]
    assert got[("db_r", "S", "T3")] == ["A", "Z"]
    assert got[("db_l", "S", "T1")] == ["ID"]
    assert got[("db_l", "OTHER", "X1")] == ["K"]
    assert ("db_l", "S", "T6") not in got and ("db_r", "S", "T5") in got


def test_key_resolution_outcomes(spark, catalog):
    defs = spark.createDataFrame([
        reg_row("configured", "t9", "t9", ["CODE"]),
        reg_row("single", "t1", "T1"),
        reg_row("composite", "t2", "T2", []),
        reg_row("order", "t3", "T3"),
        reg_row("right_none", "t4", "T4"),
        reg_row("left_none", "t5", "T5"),
    ], REGISTRY)
    got = {r["name"]: (r["outcome"], list(r["key"]) if r["key"] is not None else None)
           for r in resolve_keys(defs, *catalog).collect()}
    assert got == {
        "configured": ("configured", ["CODE"]),
        "single": ("discovered", ["ID"]),
        "composite": ("discovered", ["Z", "A"]),
        "order": ("mismatch", None),
        "right_none": ("mismatch", None),
        "left_none": ("missing", None),
    }


def test_catalog_audit_between_connections(spark, catalog):
    got = {r["table_name"]: r["outcome"] for r in audit_declared_keys(*catalog, "db_l", "db_r").where("owner = 'S'").collect()}
    assert got == {"T1": "discovered", "T2": "discovered", "T3": "mismatch", "T4": "mismatch", "T5": "missing", "T6": "missing"}


def test_registry_validation_reasons(spark):
    rows = [
        reg_row("ok", "a", "b"),
        reg_row("ok", "a", "b"),  # exact repeat counts once
        reg_row("../escape", "a", "b"),
        reg_row("has space", "a", "b"),
        reg_row(".", "a", "b"),
        reg_row("blank_src", " ", "b"),
        reg_row("blank_key", "a", "b", ["ID", " "]),
        reg_row("blank_excl", "a", "b", exclude_columns=[None]),
        reg_row("nan_tol", "a", "b", numeric_tolerance=float("nan")),
        reg_row("neg_tol", "a", "b", numeric_tolerance=-0.5),
        reg_row("inf_tol", "a", "b", numeric_tolerance=float("inf")),
        reg_row("zero_limit", "a", "b", detail_row_limit=0),
        reg_row("twice", "a", "b", description="one"),
        reg_row("twice", "a", "b", description="two"),
        reg_row("empty_key_ok", "a", "b", []),
    ]
    registry = spark.createDataFrame(rows, REGISTRY)
    got = {r["name"]: (r["valid"], list(r["reasons"])) for r in validate_registry(registry).collect()}
    assert got == {
        "ok": (True, []),
        "../escape": (False, ["bad_name"]),
        "has space": (False, ["bad_name"]),
        ".": (False, ["bad_name"]),
        "blank_src": (False, ["blank_source"]),
        "blank_key": (False, ["blank_key_column"]),
        "blank_excl": (False, ["blank_exclude_column"]),
        "nan_tol": (False, ["bad_tolerance"]),
        "neg_tol": (False, ["bad_tolerance"]),
        "inf_tol": (False, ["bad_tolerance"]),
        "zero_limit": (False, ["bad_row_limit"]),
        "twice": (False, ["conflicting_definition"]),
        "empty_key_ok": (True, []),
    }
    assert {r["name"] for r in quarantine(registry).collect()} == set(got) - {"ok", "empty_key_ok"}


def test_definition_checks():
    src = SourceRef("c", "s", "t")
    with pytest.raises(ValueError):
        Definition("../x", src, src)
    with pytest.raises(ValueError):
        Definition("x", src, src, detail_row_limit=0)
    with pytest.raises(ValueError):
        Rules(numeric_tolerance=float("nan"))
    with pytest.raises(ValueError):
        Rules(numeric_tolerance=-1)
    with pytest.raises(ValueError):
        SourceRef("c", " ", "t")
    with pytest.raises(TypeError):
        Definition("x", src, src, primary_key="ID")
    with pytest.raises(ValueError):
        check_name("..", "run id")
    assert Definition("x", src, src).rules == Rules()
