"""The comparison on small tables built here: statuses, rules, keys and edge cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parity.operators.compare import Comparison
from parity.operators.keys import DuplicateKeyError
from parity.operators.schema import ComparisonError
from parity.spec import Rules

ID_NAME = "ID bigint, NAME string"


def counts(c):
    r = c.status_counts().first()
    return (r["matching"], r["different"], r["left_only"], r["right_only"])


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_stock_counts_get_one_status_for_each_shelf_and_item(spark):
    schema = "shelf string, item int, pieces int, note string"
    first = df(spark, [("A", 1, 5, None), ("A", 2, None, "damp"), ("B", 1, 7, "new"), ("B", 3, 0, ""), ("C", 9, 1, None)], schema)
    second = df(spark, [("D", 8, 1, None), ("B", 3, 0, ""), ("A", 1, 5, None), ("B", 1, 7, None), ("A", 2, 0, "damp"), ("D", 9, 1, None)], schema)
    c = Comparison(first, second, ["shelf", "item"])
    assert counts(c) == (2, 2, 1, 2)
    assert {(r["shelf"], r["item"]): r["status"] for r in c.row_status().collect()} == {
        ("A", 1): "matching", ("B", 3): "matching", ("A", 2): "different", ("B", 1): "different",
        ("C", 9): "left_only", ("D", 8): "right_only", ("D", 9): "right_only"}
    assert [tuple(r) for r in c.column_differences("pieces").collect()] == [("A", 2, None, 0)]
    assert [tuple(r) for r in c.column_differences("note").collect()] == [("B", 1, "new", None)]
    assert [r["shelf"] for r in c.left_only_rows().collect()] == ["C"]
    assert sorted(r["item"] for r in c.right_only_rows().collect()) == [8, 9]


def test_duplicate_left_key_raises_before_right(spark):
    left = df(spark, [(1, "a"), (1, "b")], ID_NAME)
    right = df(spark, [(2, "a"), (2, "b")], ID_NAME)
    with pytest.raises(DuplicateKeyError, match="left"):
        Comparison(left, right, ["ID"])
    with pytest.raises(DuplicateKeyError, match="right"):
        Comparison(right.limit(0), right, ["ID"])


def test_two_null_keys_on_one_side_are_duplicates(spark):
    left = df(spark, [(None, "a"), (None, "b")], ID_NAME)
    with pytest.raises(DuplicateKeyError):
        Comparison(left, left.limit(0), ["ID"])


def test_each_rule_forgives_its_own_kind_of_change(spark):
    schema = "plot int, tree string, height double"
    left = df(spark, [(1, " oak", 3.0), (2, "ELM", 4.5), (3, "fir", 8.0), (4, "yew", 1.0)], schema)
    right = df(spark, [(1, "oak  ", 3.0), (2, "elm", 4.5), (3, "fir", 8.25), (4, "yew", 1.75)], schema)
    for rules, wanted in [(Rules(), (1, 3, 0, 0)), (Rules(case_sensitive=False), (2, 2, 0, 0)),
                          (Rules(numeric_tolerance=0.5), (2, 2, 0, 0)), (Rules(case_sensitive=False, numeric_tolerance=0.5), (3, 1, 0, 0))]:
        assert counts(Comparison(left, right, ["plot"], rules=rules)) == wanted


def test_empty_tables_match_with_rate_one(spark):
    empty = df(spark, [], ID_NAME)
    c = Comparison(empty, empty, ["ID"])
    m = c.coverage_metrics().first()
    assert m["left_total"] == 0 and m["verdict"] == "MATCH" and m["exact_match_rate"] == 1.0


def test_half_matching_report(spark):
    left = df(spark, [(1, "same"), (2, "left")], ID_NAME)
    right = df(spark, [(1, "same"), (2, "right")], ID_NAME)
    m = Comparison(left, right, ["ID"]).coverage_metrics().first()
    assert m["verdict"] == "DIFFERENCES FOUND" and m["matched_keys"] == 2 and m["exact_match_rate"] == 0.5


def test_metrics_count_rows_once_and_columns_each(spark):
    schema = "tram int, line string, depot string"
    left = df(spark, [(n, "north", "east") for n in range(1, 7)], schema)
    right = df(spark, [(3, "north", "east"), (4, "south", "east"), (5, "south", "west"), (6, "north", None), (7, "north", "east")], schema)
    c = Comparison(left, right, ["tram"])
    m = c.coverage_metrics().first()
    assert (m["left_total"], m["right_total"], m["matched_keys"]) == (6, 5, 4)
    assert m["exact_match_rate"] == pytest.approx(1 / 7, abs=1e-4)
    assert {r["column"]: r["difference_count"] for r in c.changed_column_counts().collect()} == {"line": 2, "depot": 2}


def test_trim_strips_unicode_blanks_but_not_tabs(spark):
    # Made-up values: blanks of several kinds around a word, and a trailing tab.
    left = df(spark, [(1, "x"), (2, "x"), (3, "x"), (4, None), (5, "")], ID_NAME)
    right = df(spark, [(1, " x　"), (2, "x\t"), (3, " x "), (4, "   "), (5, "   ")], ID_NAME)
    flags = {r["ID"]: r["NAME_differs"] for r in Comparison(left, right, ["ID"]).flags(["NAME"]).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: True, 5: False}


def test_case_folding_maps_dotted_capital_i_and_sigma(spark):
    left = df(spark, [(1, "İSTANBUL"), (2, "ΟΔΟΣ"), (3, "Straße")], ID_NAME)
    right = df(spark, [(1, "istanbul"), (2, "οδοσ"), (3, "STRASSE")], ID_NAME)
    flags = {r["ID"]: r["NAME_differs"] for r in
             Comparison(left, right, ["ID"], rules=Rules(case_sensitive=False)).flags(["NAME"]).collect()}
    assert flags == {1: False, 2: False, 3: True}


def test_rules_never_touch_keys(spark):
    schema = "K string, V string"
    left = df(spark, [("A", "v")], schema)
    right = df(spark, [("a ", "v")], schema)
    c = Comparison(left, right, ["K"], rules=Rules(case_sensitive=False))
    assert counts(c) == (0, 0, 1, 1)


def test_tolerance_boundary_is_inclusive_and_exact_for_decimals(spark):
    schema = "ID bigint, AMT decimal(18,2), N bigint"
    left = df(spark, [(1, Decimal("10.00"), 5), (2, Decimal("10.00"), 5), (3, None, None), (4, Decimal("1"), None)], schema)
    right = df(spark, [(1, Decimal("10.01"), 5), (2, Decimal("10.02"), 5), (3, None, None), (4, None, 6)], schema)
    flags = {r["ID"]: (r["AMT_differs"], r["N_differs"]) for r in
             Comparison(left, right, ["ID"], rules=Rules(numeric_tolerance=0.01)).flags().collect()}
    assert flags == {1: (False, False), 2: (True, False), 3: (False, False), 4: (True, True)}


def test_tolerance_does_not_overflow_on_distant_longs(spark):
    schema = "ID bigint, N bigint"
    big = 9_223_372_036_854_775_807
    left = df(spark, [(1, big), (2, -big)], schema)
    right = df(spark, [(1, -big), (2, -big)], schema)
    flags = {r["ID"]: r["N_differs"] for r in
             Comparison(left, right, ["ID"], rules=Rules(numeric_tolerance=1)).flags().collect()}
    assert flags == {1: True, 2: False}


def test_equal_special_floats_never_differ(spark):
    schema = "ID bigint, X double"
    vals = [(1, float("nan")), (2, float("inf")), (3, float("-inf"))]
    c = Comparison(df(spark, vals, schema), df(spark, vals, schema), ["ID"], rules=Rules(numeric_tolerance=0.5))
    assert counts(c) == (3, 0, 0, 0)


def test_empty_string_differs_from_null_even_trimmed(spark):
    left = df(spark, [(1, "  ")], ID_NAME)
    right = df(spark, [(1, None)], ID_NAME)
    assert counts(Comparison(left, right, ["ID"])) == (0, 1, 0, 0)


def test_unshared_and_unknown_excluded_columns_are_ignored(spark):
    left = df(spark, [(1, "a", 1)], "ID bigint, NAME string, ONLY_L int")
    right = df(spark, [(1, "a", "x")], "ID bigint, NAME string, ONLY_R string")
    c = Comparison(left, right, ["ID"], exclude=["nope"])
    assert c.columns == ("NAME",)
    assert counts(c) == (1, 0, 0, 0)


def test_column_names_match_case_sensitively(spark):
    left = df(spark, [(1, "a")], "ID bigint, name string")
    right = df(spark, [(1, "b")], "ID bigint, NAME string")
    c = Comparison(left, right, ["ID"])
    assert c.columns == ()
    assert counts(c) == (1, 0, 0, 0)


def test_no_compared_columns_means_matching(spark):
    left = df(spark, [(1, "a")], ID_NAME)
    c = Comparison(left, left, ["ID"], exclude=["NAME"])
    assert counts(c) == (1, 0, 0, 0)
    assert c.changed_column_counts().count() == 0
    assert c.all_column_differences().count() == 0


def test_composite_key_with_nulls(spark):
    schema = "A string, B int, V double"
    left = df(spark, [(None, 1, 1.0), ("x", None, 2.0), ("x", 2, 3.0)], schema)
    right = df(spark, [(None, 1, 1.0), ("x", None, 2.5), ("X", 2, 3.0)], schema)
    c = Comparison(left, right, ["A", "B"])
    assert counts(c) == (1, 1, 1, 1)
    align = {(r["A"], r["B"]): (r["in_left"], r["in_right"]) for r in c.align().collect()}
    assert align == {(None, 1): (True, True), ("x", None): (True, True), ("x", 2): (True, False), ("X", 2): (False, True)}


def test_nested_struct_array_and_map_columns(spark):
    schema = "ID bigint, S struct<a:string,b:string>, T array<string>, M map<string,int>"
    left = df(spark, [(1, (None, "x"), ["a", "b"], {"k": 1, "j": 2}), (2, ("p", None), ["a", "b"], {"k": 1})], schema)
    right = df(spark, [(1, (None, "x"), ["a", "b"], {"j": 2, "k": 1}), (2, ("p", "q"), ["b", "a"], {"k": 2})], schema)
    flags = {r["ID"]: (r["S_differs"], r["T_differs"], r["M_differs"]) for r in Comparison(left, right, ["ID"]).flags().collect()}
    assert flags == {1: (False, False, False), 2: (True, True, True)}


def test_mixed_types_are_rejected_by_name(spark):
    left = df(spark, [(1, "1")], "ID bigint, V string")
    right = df(spark, [(1, 1)], "ID bigint, V int")
    with pytest.raises(ComparisonError, match="'V'"):
        Comparison(left, right, ["ID"])


def test_numbers_of_different_types_compare(spark):
    left = df(spark, [(1, 5), (2, 7)], "ID int, V int")
    right = df(spark, [(1, Decimal("5.00")), (2, Decimal("7.50"))], "ID bigint, V decimal(10,2)")
    assert counts(Comparison(left, right, ["ID"])) == (1, 1, 0, 0)


def test_key_must_exist_on_both_sides(spark):
    left = df(spark, [(1, "a")], ID_NAME)
    right = df(spark, [("a",)], "NAME string")
    with pytest.raises(ComparisonError, match="missing"):
        Comparison(left, right, ["ID"])
    with pytest.raises(ComparisonError):
        Comparison(left, left, [])


def test_odd_column_names_survive(spark):
    left = df(spark, [(1, "a", "z")], "`a.b` bigint, `status` string, `we``ird` string")
    right = df(spark, [(1, "b", "z")], "`a.b` bigint, `status` string, `we``ird` string")
    c = Comparison(left, right, ["a.b"])
    assert counts(c) == (0, 1, 0, 0)
    assert [tuple(r) for r in c.column_differences("status").collect()] == [(1, "a", "b")]


def test_column_differences_rejects_uncompared_columns(spark):
    left = df(spark, [(1, "a", 2)], "ID bigint, NAME string, X int")
    c = Comparison(left, left, ["ID"], exclude=["X"])
    for col in ("ID", "X", "nope"):
        with pytest.raises(KeyError, match=col):
            c.column_differences(col)


def test_all_column_differences_render_values_as_text(spark):
    schema = "ID bigint, D date, T array<string>, X double"
    left = df(spark, [(1, None, ["a", None], 1.5)], schema)
    right = df(spark, [(1, None, ["a", "null"], 2.5)], schema).withColumn("D", F.lit("2026-01-02").cast("date"))
    rows = {r["column"]: (r["left_value"], r["right_value"]) for r in Comparison(left, right, ["ID"]).all_column_differences().collect()}
    assert rows == {"D": (None, "2026-01-02"), "T": ('["a",null]', '["a","null"]'), "X": ("1.5", "2.5")}


def test_long_form_differences_with_backticks_in_key_names(spark):
    left = df(spark, [(1, "a")], "`we``ird` bigint, V string")
    right = df(spark, [(1, "b")], "`we``ird` bigint, V string")
    rows = [tuple(r) for r in Comparison(left, right, ["we`ird"]).all_column_differences().collect()]
    assert rows == [(1, "V", "a", "b")]
