"""Ledger reports against their reference SQL, run by DuckDB over the same tables."""

import pytest

from parity.plans import ledger
from tests.rows import assert_same_rows, duck_rows, spark_rows

LEDGER_TABLES = ("ledger_left", "ledger_right")

CASES = [
    (ledger.status_counts, ledger.STATUS_COUNTS_SQL),
    (ledger.changed_column_counts, ledger.CHANGED_COLUMN_COUNTS_SQL),
    (ledger.row_status, ledger.ROW_STATUS_SQL),
    (ledger.status_by_account, ledger.STATUS_BY_ACCOUNT_SQL),
    (ledger.status_by_posting_day, ledger.STATUS_BY_POSTING_DAY_SQL),
    (ledger.changed_column_patterns, ledger.CHANGED_COLUMN_PATTERNS_SQL),
    (ledger.rule_set_sweep, ledger.RULE_SET_SWEEP_SQL),
    (ledger.comparison_verdict, ledger.COMPARISON_VERDICT_SQL),
    (ledger.left_only_rows, ledger.LEFT_ONLY_ROWS_SQL),
    (ledger.right_only_rows, ledger.RIGHT_ONLY_ROWS_SQL),
    (ledger.column_differences, ledger.COLUMN_DIFFERENCES_SQL),
    (ledger.diff_null_safe, ledger.DIFF_NULL_SAFE_SQL),
    (ledger.diff_trimmed, ledger.DIFF_TRIMMED_SQL),
    (ledger.diff_case_insensitive, ledger.DIFF_CASE_INSENSITIVE_SQL),
    (ledger.diff_numeric_tolerance, ledger.DIFF_NUMERIC_TOLERANCE_SQL),
    (ledger.diff_any_column, ledger.DIFF_ANY_COLUMN_SQL),
    (ledger.comparable_columns, ledger.COMPARABLE_COLUMNS_SQL),
    (ledger.amount_drift_by_account, ledger.AMOUNT_DRIFT_BY_ACCOUNT_SQL),
    (ledger.missing_value_by_posting_day, ledger.MISSING_VALUE_BY_POSTING_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    import os

    root = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(sql, root, LEDGER_TABLES))


def test_bundle_row_counts_match_reference_sql(spark, sf001):
    from parity.plans import runs

    for query, sql in [
        (runs.evidence_bundle_write, ledger.EVIDENCE_BUNDLE_WRITE_SQL),
        (runs.evidence_full_export, ledger.EVIDENCE_FULL_EXPORT_SQL),
    ]:
        assert_same_rows(spark_rows(query(spark, sf001)), duck_rows(sql, sf001, LEDGER_TABLES + ("compare_registry",)))


def test_schema_alignment_roles_and_types(spark, sf001):
    rows = {r["column"]: (r["left_type"], r["right_type"], r["role"], r["compatible"])
            for r in ledger.schema_alignment(spark, sf001).collect()}
    assert rows["entry_id"] == ("bigint", "bigint", "key", True)
    assert rows["updated_at"] == ("timestamp", "timestamp", "excluded", True)
    assert rows["legacy_gl_code"] == ("string", None, "left_only_column", None)
    assert rows["replica_loaded_at"] == (None, "timestamp", "right_only_column", None)
    assert rows["amount"] == ("decimal(18,2)", "decimal(18,2)", "compared", True)
    assert rows["tags"][2] == "compared" and rows["tags"][0] == "array<string>"
    assert sum(1 for v in rows.values() if v[2] == "compared") == len(ledger.LEDGER_COMPARED)


def test_capped_evidence_keeps_exactly_the_cap_of_genuine_rows(spark, sf001):
    from parity.plans import runs

    kept = runs.capped_evidence(spark, sf001).collect()
    c = ledger.relaxed(spark, sf001)
    full = {
        ("left_only", None): {r["entry_id"] for r in c.left_only_rows().collect()},
        ("right_only", None): {r["entry_id"] for r in c.right_only_rows().collect()},
    }
    for col in c.summary().changed_columns:
        full[("column", col)] = {r["entry_id"] for r in c.column_differences(col).collect()}
    by_table = {}
    for r in kept:
        by_table.setdefault((r["evidence"], r["column"]), []).append(r["entry_id"])
    assert set(by_table) <= set(full)
    for table, members in full.items():
        got = by_table.get(table, [])
        assert len(got) == len(set(got)) == min(25, len(members))
        assert set(got) <= members
