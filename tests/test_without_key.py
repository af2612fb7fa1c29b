"""Comparing tables without a key, searching for keys, repairing a replica and reporting overdue entries."""

import itertools
import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from parity.operators.compare import Comparison
from parity.operators.contents import content_differences
from parity.operators.repair import RepairFailed, apply_corrections, corrections, repair
from parity.operators.schema import ComparisonError
from parity.spec import Rules
from parity.streaming import overdue


def test_row_contents_are_counted(spark):
    kind = "name string, x double, s struct<a:string>, {} int"
    nan, word = float("nan"), ("b",)
    left = spark.createDataFrame([("a", nan, None, 1)] * 3 + [("", 0.0, word, 1), (None, 0.0, word, 1), ("c　", 1.0, (" ",), 1)], kind.format("only_left"))
    right = spark.createDataFrame([(" a", nan, None, 1)] * 2 + [("", -0.0, word, 1)] * 2 + [("c", 1.0, ("",), 1)], kind.format("only_right"))
    expected = {("a", None, 3, 2), ("", "b", 1, 2), (None, "b", 1, 0), ("c", " ", 1, 0), ("c", "", 0, 1)}
    found = {(r["name"], r["s"] and r["s"]["a"], r["left_count"], r["right_count"]) for r in content_differences(left, right).collect()}
    assert found == expected
    assert content_differences(left, left).isEmpty() and content_differences(left.where("false"), right.where("false")).isEmpty()
    exact = content_differences(left, right, Rules(trim_strings=False), exclude=["s", "x"])
    assert {tuple(r) for r in exact.collect()} == {("a", 3, 0), (" a", 0, 2), ("", 1, 2), (None, 1, 0), ("c　", 1, 0), ("c", 0, 1)}
    with pytest.raises(ComparisonError):
        content_differences(left, right, Rules(numeric_tolerance=0.1))
    with pytest.raises(ComparisonError):
        content_differences(left.select("only_left"), right)


def plain_keys(tables, width):
    unique = [c for n in range(1, width + 1) for c in itertools.combinations(range(width), n)
              if all(len({tuple(r[i] for i in c) for r in t}) == len(t) for t in tables)]
    smallest = [c for c in unique if not any(set(o) < set(c) for o in unique)]
    return {c: len(set.intersection(*({tuple(r[i] for i in c) for r in t} for t in tables))) for c in smallest}


def test_repaired_replica_matches(spark):
    left = spark.createDataFrame([(1, None, "a ", 1), (2, "k", "b", 1), (None, "k", "c", 1), (4, "k", None, 1)], "i int, k string, v string, at int")
    right = spark.createDataFrame([("a", 1, None, 2, "r1"), ("x", 2, "k", 2, "r2"), ("d", 9, "k", 2, "r9"), ("y", None, "k", 2, "rn")],
                                  "v string, i long, k string, at int, own string")
    comparison = Comparison(left, right, ["i", "k"], exclude=["at"])
    changes = repair(comparison, os.path.join(tempfile.mkdtemp(prefix="run-"), "changes"))
    assert {(r["i"], r["k"], r["action"], tuple(r["changed_columns"] or ()), r["v"], r["at"]) for r in changes.collect()} == {
        (2, "k", "update", ("v",), "b", 1), (None, "k", "update", ("v",), "c", 1), (4, "k", "insert", (), None, 1), (9, "k", "delete", (), None, None)}
    repaired = apply_corrections(right, changes, ["i", "k"])
    assert repaired.schema == right.schema
    assert {tuple(r) for r in repaired.collect()} == {("a", 1, None, 2, "r1"), ("b", 2, "k", 1, "r2"), ("c", None, "k", 1, "rn"), (None, 4, "k", 1, None)}
    assert corrections(Comparison(left, repaired, ["i", "k"], exclude=["at"])).isEmpty()


def test_repair_that_cannot_hold_a_value_fails(spark):
    left = spark.createDataFrame([(1, 1.5)], "i int, v double")
    right = spark.createDataFrame([(1, 1)], "i int, v int")
    with pytest.raises(RepairFailed):
        repair(Comparison(left, right, ["i"]), os.path.join(tempfile.mkdtemp(prefix="run-"), "changes"))


def test_overdue_entries_of_two_streams(spark):
    start, hour = datetime(2026, 1, 1), timedelta(hours=1)
    entries = [(i, start + i * hour, f"e{i}") for i in range(60)]
    # Load delays in hours: before posting, in time, exactly a day, later and never.
    delays = {i: [-30, 0, 24, 24.001, 50, None][i % 6] for i in range(60)}
    loads = sorted([(i, start + (i + d) * hour) for i, d in delays.items() if d is not None] + [(99, start + 3 * hour)], key=lambda r: r[1])
    last = loads[-1][1]
    expected = {i for i, at, _ in entries if last > at + 24 * hour and (delays[i] is None or delays[i] > 24)}
    for cuts in ((1, 4), (4, 1), (3, 3)):
        work = tempfile.mkdtemp(prefix="run-")
        sides = []
        for name, rows, schema, parts in (("entries", entries, "id long, posted timestamp, note string", cuts[0]), ("loads", loads, "id long, loaded timestamp", cuts[1])):
            for k in range(parts):
                spark.createDataFrame(rows[k * len(rows) // parts : (k + 1) * len(rows) // parts], schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
            sides.append((name, schema))

        def run(trigger):
            streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/{name}") for name, schema in sides]
            return overdue.stream_overdue_entries(spark, *streams, "id", "posted", "loaded", checkpoint=f"{work}/ck", output=f"{work}/out", trigger=trigger)

        if cuts == (3, 3):
            query = run({"processingTime": "0 seconds"})
            while query.lastProgress is None:
                query.awaitTermination(0.2)
            query.stop()
        run({"availableNow": True}).awaitTermination()
        found = [r["id"] for r in overdue.overdue_entries(spark, f"{work}/out", "id long, posted timestamp, note string").collect()]
        assert sorted(found) == sorted(expected), cuts
