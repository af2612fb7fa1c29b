"""Reconcile a replica that arrives as a stream against a fixed system of record.

Replica rows arrive in micro-batches.  Each batch is joined (null-safe on the key) to the
fixed left table, so every arriving row is labelled at once: ``matching``/``different``
when its key is on the left, ``right_only`` otherwise.  The batch's keys are broadcast
(behind a size check), so the large fixed side is scanned but never shuffled per batch.

* ``stream_status_counts`` keeps running status counts: each batch's counts are added to
  the previous totals and written, after every batch, to a new epoch folder of an output
  table.  Left keys not seen yet count as ``left_only``.
* ``stream_right_only_rows`` writes replica rows that have no left counterpart, batch by
  batch, to epoch folders of an output table as they arrive.

Both keep their progress in a checkpoint folder and write each batch's output once, to
its own folder with a completion marker: a restarted query resumes after the last
committed batch, and a replayed batch is skipped, so no row is counted or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parity.functions.predicates import any_true
from parity.operators.compare import Comparison
from parity.operators.keys import DuplicateKeyError, single_side_duplicates
from parity.sources import storage
from parity.spec import Rules

EPOCH_PREFIX = "epoch="


# The keys of a micro-batch are broadcast to the fixed side when their estimated size is
# at most this many bytes; larger batches fall back to a shuffle join.
BROADCAST_KEY_BYTES = 64 * 1024 * 1024


def _check_left(left: DataFrame, key) -> None:
    if single_side_duplicates(left, list(key)).limit(1).count():
        raise DuplicateKeyError("left", key)


_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def _key_bytes(keys: DataFrame, rows: int) -> int:
    """Size of a batch's key columns: exact for fixed-width types, else measured."""
    widths = [_FIXED_WIDTH.get(type(f.dataType)) for f in keys.schema.fields]
    if all(w is not None for w in widths):
        return rows * (sum(widths) + 8 * len(widths))
    measured = keys.agg(
        F.sum(sum((F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)) + 8 for f in keys.schema.fields),
                  F.lit(0))).alias("b")
    ).first()["b"]
    return int(measured or 0)


def _left_rows_of_batch(c: Comparison, rows: int) -> DataFrame:
    """Left rows whose key occurs in the micro-batch (internal column names).

    Only the batch's key columns are broadcast, behind a size estimate from the key
    types, so the fixed side is scanned once per batch and never shuffled.
    """
    on = c._join_on()
    keys = c._right_side().select(*[c._r(k) for k in on])
    if _key_bytes(keys, rows) <= BROADCAST_KEY_BYTES:
        keys = F.broadcast(keys)
    return c._left_side().join(keys, c._key_condition(), "left_semi")


def _batch_counts(left: DataFrame, batch: DataFrame, key, exclude, rules: Rules) -> tuple[int, int, int]:
    """(matching, different, right_only) of one micro-batch of replica rows against ``left``."""
    rows = batch.count()
    if rows == 0:
        return 0, 0, 0
    c = Comparison(left, batch, key, exclude=exclude, rules=rules, check_unique=False)
    # Both sides of this join are batch-sized.
    matched = _left_rows_of_batch(c, rows).join(c._right_side(), c._key_condition(), "inner")
    diff = any_true([c._flag(col) for col in c.columns])
    r = matched.agg(F.count(F.lit(1)).alias("m"), F.count_if(diff).alias("d")).first()
    return r["m"] - r["d"], r["d"], rows - r["m"]


def _epoch_base(output: str, epoch_id: int) -> str:
    return f"{output.rstrip('/')}/{EPOCH_PREFIX}{epoch_id:012d}"


def stream_status_counts(
    spark: SparkSession,
    left: DataFrame,
    right_stream: DataFrame,
    key,
    *,
    checkpoint: str,
    output: str,
    exclude=(),
    rules: Rules | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the running status-count query; the latest counts land under ``output``.

    Every micro-batch is compared with the fixed left side on its own (the batch's keys
    are broadcast when small, so the left side is never shuffled), and its counts are added
    to the totals of the previous batch, which are stored per batch under ``output``.
    A replayed batch finds its folder complete and is skipped, so nothing is counted
    twice.  ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what
    is available now, then stop).
    """
    rules = rules or Rules()
    key = tuple(key)
    _check_left(left, key)
    left_total = left.count()

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        base = _epoch_base(output, epoch_id)
        if storage.latest_complete(spark, base) is not None:
            return  # this batch was already counted before a restart
        prev = (0, 0, 0)
        if epoch_id > 0:
            before = latest_counts(spark, output).first()
            prev = (before["matching"], before["different"], before["right_only"])
        m, d, ro = (a + b for a, b in zip(prev, _batch_counts(left, batch, key, exclude, rules)))
        version = storage.new_version(base)
        spark.createDataFrame(
            [(m, d, left_total - m - d, ro, left_total, m + d + ro)],
            "matching bigint, different bigint, left_only bigint, right_only bigint, left_total bigint, right_total bigint",
        ).coalesce(1).write.parquet(f"{version}/data")
        storage.mark_complete(spark, version)

    writer = right_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_epoch)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts written after the newest committed batch of ``stream_status_counts``.

    Before any batch, there is no replica row yet: all left keys are ``left_only``.
    """
    epochs = [d for d in storage.list_dirs(spark, output) if d.startswith(EPOCH_PREFIX)]
    for name in reversed(epochs):
        version = storage.latest_complete(spark, f"{output.rstrip('/')}/{name}")
        if version is not None:
            return spark.read.parquet(f"{version}/data")
    raise FileNotFoundError(f"no committed counts under {output}")


def _batch_right_only(left: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Rows of one micro-batch whose key is absent from ``left``, with the batch's columns."""
    rows = batch.count()
    c = Comparison(left, batch, key, check_unique=False)
    found = _left_rows_of_batch(c, rows).select(*[c._l(k) for k in c._join_on()])
    return c._restore_right(c._right_side().join(found, c._key_condition(), "left_anti"))


def stream_right_only_rows(
    spark: SparkSession,
    left: DataFrame,
    right_stream: DataFrame,
    key,
    *,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append arriving replica rows whose key is absent on the left to ``output``.

    Each micro-batch writes its rows to its own epoch folder with a completion marker;
    a replayed batch finds its folder complete and is skipped, so a restart emits no row
    twice and misses none.  Read the result with ``emitted_rows``.
    """
    key = tuple(key)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        base = _epoch_base(output, epoch_id)
        if storage.latest_complete(spark, base) is not None:
            return
        version = storage.new_version(base)
        _batch_right_only(left, batch, key).write.parquet(f"{version}/data")
        storage.mark_complete(spark, version)

    writer = right_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_epoch)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def emitted_rows(spark: SparkSession, output: str, schema) -> DataFrame:
    """Every row written by ``stream_right_only_rows``, once: the complete version of each batch."""
    folders = []
    for name in storage.list_dirs(spark, output):
        if name.startswith(EPOCH_PREFIX):
            version = storage.latest_complete(spark, f"{output.rstrip('/')}/{name}")
            if version is not None:
                folders.append(f"{version}/data")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
