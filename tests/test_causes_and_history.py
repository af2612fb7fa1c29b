"""Causes of differences, exceptions between runs and proposed definitions, on hand-made rows."""

import os
import tempfile

import pytest

from parity.operators.causes import difference_causes
from parity.operators.compare import Comparison
from parity.plans import catalog, history, ledger
from parity.plans.lake import read_table
from parity.sources.registry import validate_registry
from tests.rows import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_causes_match_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(ledger.difference_causes(spark, root)), duck_rows(ledger.DIFFERENCE_CAUSES_SQL, root, ("ledger_left", "ledger_right")))


def test_first_cause_wins(spark):
    kind = "id int, t string, x double, l array<string>"
    left = [(1, None, 1.0, ["a", "b", "a"]), (2, "", None, ["a"]), (3, " a", float("nan"), []), (4, "B ", 1.0, ["a", "a", "b"]), (5, "c", 1.0, None), (6, None, 0.0, None), (7, "only left", 9.0, None)]
    right = [(1, "", 1.00005, ["b", "a", "a"]), (2, "x", 1.0, ["a"]), (3, "a", float("nan"), None), (4, "b", 1.1, ["a", "b", "b"]), (5, "d", 1.0, None), (6, "z", -0.0, None)]
    compare = lambda a, b: {tuple(r) for r in difference_causes(Comparison(spark.createDataFrame(a, kind), spark.createDataFrame(b, kind), ["id"])).collect()}
    expected = {("t", "empty_text", 1), ("t", "missing_value", 1), ("t", "blanks", 1), ("t", "case", 1), ("t", "other_value", 2), ("x", "rounding", 1),
                ("x", "missing_value", 1), ("x", "other_value", 1), ("l", "list_order", 1), ("l", "missing_value", 1), ("l", "other_value", 1)}
    assert compare(left, right) == compare(right, left) == expected
    assert compare(left, left) == set()


def test_exceptions_between_runs(spark):
    def run(name, left, right):
        sides = [spark.createDataFrame(rows, "id int, v string") for rows in (left, right)]
        history.record_statuses(Comparison(*sides, ["id"]), folder, name)

    folder = tempfile.mkdtemp(prefix="run-")
    run("one", [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "n")], [(1, "a"), (2, "x"), (3, "x"), (None, "m")])
    run("two", [(1, "z"), (2, "b"), (3, "c"), (None, "n"), (6, "f"), (7, "g")], [(1, "a"), (2, "b"), (None, "m"), (7, "g")])
    found = {tuple(r) for r in history.exceptions_between(spark, folder, "one", "two").collect()}
    assert found == {(1, "matching", "different", "new"), (2, "different", "matching", "resolved"), (3, "different", "left_only", "persisting"),
                     (4, "left_only", None, "resolved"), (None, "different", "different", "persisting"), (6, None, "left_only", "new")}
    assert {r["change"] for r in history.exceptions_between(spark, folder, "two", "two").collect()} == {"persisting"}
    with pytest.raises(LookupError):
        history.exceptions_between(spark, folder, "none", "two")


def test_proposals_complete_the_registry(spark, sf001):
    registry, *keys = (read_table(spark, sf001, t) for t in ("compare_registry", "constraint_catalog", "constraint_columns"))
    proposed = catalog.registry_proposals(spark, sf001)
    rows = proposed.collect()
    audit = {(r["owner"], r["table_name"]): r["left_key"] for r in catalog.catalog_key_audit(spark, sf001).where("outcome = 'discovered'").collect()}
    assert rows and all(audit[r["left_schema"], r["left_table"]] == r["primary_key"] for r in rows)
    assert len({r["name"] for r in rows}) == len({(r["left_schema"], r["left_table"]) for r in rows}) == len(rows) < len(audit)
    more = registry.unionByName(proposed, allowMissingColumns=True)
    assert validate_registry(more).join(proposed, "name").where("not valid").isEmpty()
    assert catalog.propose_definitions(more, *keys, "core_prod", "core_uat").isEmpty()
