"""Paired changes without a key, renamed columns, hotspots, updated histories and CSV tables, on hand-made rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parity.operators.compare import Comparison
from parity.operators.hotspots import entries_in, exception_hotspots
from parity.operators.keys import DuplicateKeyError
from parity.operators.pairing import content_changes
from parity.operators.renames import column_partners
from parity.plans import history, ledger, runs
from parity.sources.csvtables import list_characters, read_csv, read_csv_text, write_csv
from tests.rows import assert_same_rows, duck_rows, spark_rows


def test_only_single_best_partners_are_pairs(spark):
    kind = "a int, b int, c string, d string"
    left = [(1, 1, "x", "p"), (1, 1, "x", "p"), (2, 2, None, "p"), (3, 3, "y", "p"), (4, 4, "z", "p"), (9, 9, "same", "p")]
    right = [(1, 1, "x ", "q"), (2, 2, "n", "p"), (2, 2, "m", "p"), (3, 3, "w", "q"), (4, 5, "z", "p"), (4, 6, "v", "p"), (9, 9, "same", "p")]
    swap = {"left_only": "right_only", "right_only": "left_only", "different": "different"}

    def found(a, b):
        rows = content_changes(spark.createDataFrame(a, kind), spark.createDataFrame(b, kind)).collect()
        return {(r["status"], r["left_row"] and tuple(r["left_row"]), r["right_row"] and tuple(r["right_row"]),
                 r["changed_columns"] and tuple(r["changed_columns"]), r["left_count"], r["right_count"]) for r in rows}

    once = found(left, right)
    assert once == {
        ("different", (1, 1, "x", "p"), (1, 1, "x", "q"), ("d",), 2, 1),
        ("different", (3, 3, "y", "p"), (3, 3, "w", "q"), ("c", "d"), 1, 1),
        # One column changed is nearer than two.
        ("different", (4, 4, "z", "p"), (4, 5, "z", "p"), ("b",), 1, 1),
        # Two equally near partners leave all three alone.
        ("left_only", (2, 2, None, "p"), None, None, 1, 0), ("right_only", None, (2, 2, "n", "p"), None, 0, 1),
        ("right_only", None, (2, 2, "m", "p"), None, 0, 1), ("right_only", None, (4, 6, "v", "p"), None, 0, 1),
    }
    assert found(right, left) == {(swap[s], r, l, c, m, n) for s, l, r, c, n, m in once}
    assert found(left, left) == set()


def test_columns_are_found_under_other_names(spark):
    left = spark.createDataFrame([(1, "a", 1.0, "k", [1]), (2, "b", float("nan"), "k", None), (3, None, 3.0, "k", [2, None]), (4, "only left", 4.0, "k", [])],
                                 "id int, name string, rate double, fixed string, l array<int>")
    right = spark.createDataFrame([(1, "a", 1.0, "k", [1], "k"), (2, "b", float("nan"), "k", None, "k"), (3, None, 9.0, "k", [2, None], "k")],
                                  "id int, rate string, u double, v string, w array<int>, x string")
    rows = {tuple(r) for r in column_partners(left, right, ["id"]).collect()}
    # "v" and "x" hold the same data, so neither is the only partner of "fixed".
    assert rows == {("name", "rate", 2, 2), ("rate", "u", 2, 3), ("l", "w", 2, 2), ("fixed", None, None, None), (None, "v", None, None), (None, "x", None, None)}
    assert {(b, a, n, m) for a, b, n, m in map(tuple, column_partners(right, left, ["id"]).collect())} == rows
    assert {tuple(r) for r in column_partners(left.limit(0), left, ["id"]).collect()} == {(c, None, None, None) for c in left.columns[1:]} | {(None, c, None, None) for c in left.columns[1:]}
    with pytest.raises(DuplicateKeyError):
        column_partners(left.union(left), right, ["id"])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_hotspots_match_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(ledger.exception_hotspots(spark, root)), duck_rows(ledger.EXCEPTION_HOTSPOTS_SQL, root, ("ledger_left", "ledger_right")))


def test_hotspots_of_made_up_groups(spark):
    # Group (x, null) fails always, (x, 1) never, all others in one of ten entries.
    rows = [(i, "x", None, 1) for i in range(4)] + [(10 + i, "x", 1, 0) for i in range(4)] + [(100 + i, "y", i % 2, int(i % 10 == 0)) for i in range(40)]
    left = spark.createDataFrame([(i, a, b, 0) for i, a, b, _ in rows], "id int, a string, b int, v int")
    right = spark.createDataFrame(rows, "id int, a string, b int, v int")
    found = exception_hotspots(Comparison(left, right, ["id"]), {"a": F.col("a"), "b": F.col("b")}, least=4)
    # All: 8 of 48. "x": 4 of 8. Null: 4 of 4, which "x" with null does not exceed.
    assert {(tuple(r["attributes"]), r["a"], r["b"], r["entries"], r["exceptions"]) for r in found.collect()} == {(("a",), "x", None, 8, 4), (("b",), None, None, 4, 4)}


def test_entries_are_counted_only_in_groups_with_enough_exceptions(spark):
    entries = spark.range(200).selectExpr("id % 2 AS _v0", "id AS _v1", "if(id < 4, null, 'x') AS _v2")
    found = spark.createDataFrame([((0, None, None, None),), ((1, 1, None, None),), ((4, None, None, None),), ((5, 1, None, None),)],
                                  "group struct<attributes:int,_v0:bigint,_v1:bigint,_v2:string>")
    sets = entries_in(entries, found, 3)
    assert {r["_set"]: r["count"] for r in sets.groupBy("_set").count().collect()} == {0: 200, 1: 100, 4: 4, 5: 2}


def test_updated_history_equals_a_full_comparison(spark):
    kind, folder = "id int, v string", tempfile.mkdtemp(prefix="run-")
    sides = lambda *rows: [spark.createDataFrame(r, kind) for r in rows]
    history.record_statuses(Comparison(*sides([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "n")], [(1, "a"), (2, "x"), (3, "c"), (5, "e"), (None, "n")]), ["id"]), folder, "one")
    # Since then: 2 mended, 3 deleted on the left, 5 deleted on the right, the null key changed, 6 added.
    left, right = sides([(1, "a"), (2, "b"), (4, "d"), (None, "n"), (6, "f")], [(1, "a"), (2, "b"), (3, "c"), (None, "m")])
    changed = spark.createDataFrame([(2,), (2,), (None,), (6,)], "id int")
    statuses, keys = history.update_statuses(left, right, ["id"], changed, folder, "one", "two")
    assert spark_rows(statuses) == spark_rows(Comparison(left, right, ["id"]).row_status())
    assert {r["id"] for r in keys.collect()} == {2, 3, 5, 6, None} and keys.count() == 5
    assert tuple(history.count_statuses(statuses).first()) == (2, 1, 2, 1, 5, 4)
    again, none = history.update_statuses(left, right, ["id"], changed.limit(0), folder, "two", "three")
    assert spark_rows(again) == spark_rows(statuses) and none.isEmpty()


def test_csv_tables_are_read_back_without_loss(spark):
    kind = "id int, t string, l array<string>, s struct<a:string,b:double>, x double, d decimal(20,4), at timestamp, day date"
    at = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    texts = [None, "", " a\t", "two\nlines", "\r\n", "\r", 'say "so"', "back\\slash", '\\"', ",", "é\u2028", "null", '""', "#x"]
    lists = [None, [], [None], ["fx", "auto"], ['"', "\\", "\n", "é/"]]
    rows = [(i, t, lists[i % len(lists)], (None, 1.5) if i % 2 else None, float("nan") if i == 3 else 0.1, Decimal("1.5000"), at, at.date()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, kind)
    folder = tempfile.mkdtemp(prefix="run-")
    write_csv(df, f"{folder}/full")
    assert spark_rows(read_csv(spark, f"{folder}/full", df.schema)) == spark_rows(df)
    text = read_csv_text(spark, f"{folder}/full", df.schema)
    assert {r["id"]: r["l"] for r in text.where("id < 5").collect()} == {0: None, 1: "[]", 2: "[null]", 3: '["fx","auto"]', 4: '["\\"","\\\\","\\n","é/"]'}
    assert tuple(list_characters(text.where("id < 5"), df.schema).first()) == (5, 2 + 6 + 13 + 21)
    write_csv(df.limit(0), f"{folder}/empty")
    assert read_csv(spark, f"{folder}/empty", df.schema).isEmpty()
    assert spark.read.text(f"{folder}/empty").first()[0] == ",".join(df.columns)


def test_csv_bundle_has_the_rows_of_the_full_export(spark, sf001):
    listed = {(r["kind"], r["column"]): r["row_count"] for r in runs.reconcile_ledger_daily_csv(spark, sf001).collect()}
    full = {(r["kind"], r["column"]): r["row_count"] for r in runs.evidence_full_export(spark, sf001).collect()}
    assert full.items() <= listed.items() and listed.keys() - full.keys() == {("summary", None), ("changed_columns", None)}
