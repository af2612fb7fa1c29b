"""Streaming reconciliation against a fixed left side, with a restart in between."""

import os
import tempfile

from parity.operators.compare import Comparison
from parity.streaming import incremental

SCHEMA = "ID bigint, NAME string"


def _replica_files(spark, rows, files):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "replica")
    df = spark.createDataFrame(rows, SCHEMA)
    for i in range(files):
        df.where(f"coalesce(ID % {files}, 0) = {i}").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _run_twice(spark, start):
    q = start({"processingTime": "0 seconds"}, 1)
    while q.lastProgress is None or q.lastProgress.get("batchId", 0) < 1:
        q.awaitTermination(0.2)
        assert q.exception() is None
    q.stop()
    q = start({"availableNow": True}, 2)
    q.awaitTermination()


def test_stream_counts_equal_batch_counts_after_restart(spark):
    left_rows = [(i, f"n{i}") for i in range(60)] + [(None, "null key")]
    right_rows = [(i, f"n{i}" if i % 4 else f"N{i} ") for i in range(10, 75)] + [(None, "null key")]
    left = spark.createDataFrame(left_rows, SCHEMA)
    folder = _replica_files(spark, right_rows, 5)
    work = tempfile.mkdtemp(prefix="run-")

    def start(trigger, files):
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files).parquet(folder)
        return incremental.stream_status_counts(spark, left, stream, ["ID"], checkpoint=f"{work}/ck",
                                                output=f"{work}/out", trigger=trigger)

    _run_twice(spark, start)
    got = incremental.latest_counts(spark, f"{work}/out").first()
    want = Comparison(left, spark.createDataFrame(right_rows, SCHEMA), ["ID"]).status_counts().first()
    assert tuple(got) == tuple(want)


def test_stream_right_only_rows_emitted_once(spark):
    left = spark.createDataFrame([(i, "x") for i in range(30)], SCHEMA)
    right_rows = [(i, "y") for i in range(20, 50)] + [(None, "no key")]
    folder = _replica_files(spark, right_rows, 4)
    work = tempfile.mkdtemp(prefix="run-")

    def start(trigger, files):
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files).parquet(folder)
        return incremental.stream_right_only_rows(spark, left, stream, ["ID"], checkpoint=f"{work}/ck",
                                                  output=f"{work}/rows", trigger=trigger)

    _run_twice(spark, start)
    emitted = incremental.emitted_rows(spark, f"{work}/rows", spark.createDataFrame([], SCHEMA).schema).collect()
    got = sorted((r["ID"] if r["ID"] is not None else -1) for r in emitted)
    assert got == [-1] + list(range(30, 50))


def test_broadcast_size_check_measures_variable_width_keys(spark):
    keys = spark.createDataFrame([("abc", 1), (None, 2), ("", 3)], "B string, I bigint")
    # Per row: text bytes of each key part plus 8 bytes of overhead per part.
    assert incremental._key_bytes(keys, 3) == (3 + 8) + (1 + 8) + (0 + 8) + (1 + 8) + (0 + 8) + (1 + 8)
    fixed = spark.createDataFrame([(1,), (2,)], "I bigint")
    assert incremental._key_bytes(fixed, 2) == 2 * (8 + 8)
