"""Source readers: a database read in parallel key ranges over JDBC, and the lake."""

import datetime
import os
import tempfile
import uuid
from decimal import Decimal

import pytest

from parity.sources.scan import JdbcConnection, LakeConnection, SourceCatalog, SourceUnavailable, quote_identifier
from parity.spec import SourceRef

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def derby_url():
    # An in-memory database inside the test's own JVM; no server is started.
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_range_scan_reads_every_row_once(spark):
    url = derby_url()
    rows = [(i, f"n{i}", None if i % 3 else " x ", "") for i in range(1, 201)] + [(500, "far", "Ünïcode", "  ")]
    df = spark.createDataFrame(rows, "ID bigint, NAME string, MEMO string, BLANK string")
    df.write.format("jdbc").options(url=url, dbtable='"S"."T"', driver=DERBY_DRIVER).save()
    conn = JdbcConnection({"url": url, "driver": DERBY_DRIVER}, num_partitions=4)
    got = conn.read(spark, SourceRef("db", "S", "T"), "ID")
    assert got.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)
    assert got.columns == ["ID", "NAME", "MEMO", "BLANK"]


def test_jdbc_parts_by_any_column_hold_each_row_once(spark):
    url = derby_url()
    day = datetime.date(2026, 1, 1)
    rows = [(Decimal(i % 40) + Decimal("0.5") if i % 7 else None, day + datetime.timedelta(i % 9) if i % 5 else None, datetime.datetime(2026, 1, 1 + i % 20, 3),
             [None, "", "it's", f"code-{i % 13}", "é"][i % 5], "same") for i in range(120)] * 2
    df = spark.createDataFrame(rows, "D decimal(12,2), DAY date, AT timestamp, CODE string, SAME string")
    df.write.format("jdbc").options(url=url, dbtable='"S"."P"', driver=DERBY_DRIVER).save()
    for column, parts in (("D", 4), ("DAY", 4), ("AT", 4), ("CODE", 4), (None, 4), ("SAME", 1)):
        got = JdbcConnection({"url": url, "driver": DERBY_DRIVER}, num_partitions=4).read(spark, SourceRef("db", "S", "P"), column)
        assert got.rdd.getNumPartitions() == parts, column
        assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect())), column


def test_jdbc_parts_see_one_moment(spark):
    url = derby_url()
    target = {"url": url, "dbtable": '"S"."M"', "driver": DERBY_DRIVER}
    spark.createDataFrame([(i, 1) for i in range(50)], "ID int, VERSION int").write.format("jdbc").options(**target).save()
    # The table keeps versions of its rows, which stand in for a database's own snapshots.
    conn = JdbcConnection({"url": url, "driver": DERBY_DRIVER}, num_partitions=4, moment='SELECT MAX("VERSION") AS m FROM "S"."M"',
                          as_of='(SELECT * FROM {table} WHERE "VERSION" <= {moment}) t')
    got = conn.read(spark, SourceRef("db", "S", "M"))
    spark.createDataFrame([(i, 2) for i in range(50)], "ID int, VERSION int").write.format("jdbc").options(**target).mode("append").save()
    assert got.rdd.getNumPartitions() == 4 and sorted(r["ID"] for r in got.collect()) == list(range(50))
    assert conn.read(spark, SourceRef("db", "S", "M")).count() == 100


def test_jdbc_empty_table_keeps_its_columns(spark):
    url = derby_url()
    df = spark.createDataFrame([], "ID bigint, NAME string")
    df.write.format("jdbc").options(url=url, dbtable='"S"."E"', driver=DERBY_DRIVER).save()
    got = JdbcConnection({"url": url, "driver": DERBY_DRIVER}).read(spark, SourceRef("db", "S", "E"), "ID")
    assert got.count() == 0 and got.columns == ["ID", "NAME"]


def test_lake_reads_lower_case_files_and_unknown_connections_fail(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1, "a")], "ID bigint, NAME string").write.parquet(os.path.join(root, "ledger_left.parquet"))
    catalog = SourceCatalog({"lake": LakeConnection(root)})
    assert catalog.read(spark, SourceRef("lake", "GL", "LEDGER_LEFT")).count() == 1
    with pytest.raises(SourceUnavailable):
        catalog.read(spark, SourceRef("core_prod", "GL", "LEDGER_LEFT"))


def test_identifiers_are_quoted():
    assert quote_identifier('we"ird') == '"we""ird"'


def test_source_table_scan_keeps_rows_and_schema(spark, sf001):
    from parity.plans.runs import source_table_scan

    got = source_table_scan(spark, sf001)
    src = spark.read.parquet(f"{sf001}/ledger_left.parquet")
    assert got.schema == src.schema
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
