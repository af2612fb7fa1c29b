"""Stage a source, delivered as batches, into one fixed snapshot.

Sources that change while they are read (live databases) give every Spark action a
different answer.  Staging writes the rows once, to a fresh version folder, and all
later passes read that snapshot.  Staging again under the same location writes a new
version that replaces the earlier one for readers; nothing is appended to, and
nothing is deleted.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.predicates import sql_ident
from parity.sources import storage

# Batches per write job: a union of this many batches is written at once, which keeps
# plans small while avoiding one job per tiny batch.
BATCHES_PER_WRITE = 32


class NoBatchesError(ValueError):
    """A delivery carried no batch at all, not even an empty one."""


def stage_snapshot(spark: SparkSession, batches: Iterable[DataFrame], location: str) -> DataFrame:
    """Write ``batches`` as one snapshot under ``location`` and return it read back.

    Every batch must have the columns of the first, in any order; the first batch fixes
    the column order and types.  An empty batch is fine and keeps the columns; no batch
    at all is an error.
    """
    it = iter(batches)
    try:
        first = next(it)
    except StopIteration:
        raise NoBatchesError("no batch was delivered; an empty source must still deliver one empty batch") from None
    schema = first.schema
    version = storage.new_version(location)
    data = f"{version}/data"
    pending = [first]
    written = False

    def flush(group):
        nonlocal written
        df = group[0]
        for b in group[1:]:
            df = df.unionByName(b)
        df.select(*[F.col(sql_ident(c)) for c in schema.names]).write.mode("append").parquet(data)
        written = True

    for batch in it:
        pending.append(batch)
        if len(pending) >= BATCHES_PER_WRITE:
            flush(pending)
            pending = []
    if pending or not written:
        flush(pending or [first.limit(0)])
    storage.mark_complete(spark, version)
    return spark.read.schema(schema).parquet(data)


def read_snapshot(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """The newest complete snapshot under ``location``."""
    version = storage.latest_complete(spark, location)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {location}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{version}/data")


def surrogate_key_columns(df: DataFrame, key) -> list | None:
    """Non-null columns whose plain equality is null-safe equality of ``key``.

    Each key part ``k`` gives ``coalesce(k, default)`` and ``k IS NULL``; together they
    identify the value, null included.  None when a key type has no default here.
    """
    cols = []
    for i, k in enumerate(key):
        t = df.schema[k].dataType
        if isinstance(t, T.StringType):
            default = F.lit("")
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)):
            default = F.lit(0).cast(t)
        elif isinstance(t, T.BooleanType):
            default = F.lit(False)
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            default = F.lit(0).cast("timestamp").cast(t)
        else:
            return None
        c = F.col(sql_ident(k))
        cols += [F.coalesce(c, default).alias(f"__bk{i}"), c.isNull().alias(f"__bn{i}")]
    return cols


def stage_clustered(spark: SparkSession, df: DataFrame, location: str, key, buckets: int) -> tuple[DataFrame, str] | None:
    """Stage ``df`` as a snapshot bucketed by the surrogate key columns of ``key``.

    Two snapshots staged with the same key types and bucket count are co-located: the
    duplicate check and the join on the surrogate columns need no shuffle.  The snapshot
    is registered as an external catalog table; returns the snapshot read back and the
    table name (dropping the table later keeps the files).  None when the key types are
    not supported, so the caller can stage plainly.
    """
    surrogates = surrogate_key_columns(df, key)
    if surrogates is None:
        return None
    names = [f"__bk{i // 2}" if i % 2 == 0 else f"__bn{i // 2}" for i in range(len(surrogates))]
    table = f"parity_snapshot_{uuid.uuid4().hex}"
    version = storage.new_version(location)
    staged = df.select("*", *surrogates)
    (
        staged.repartition(buckets, *names)
        .write.bucketBy(buckets, *names)
        .sortBy(*names)
        .option("path", f"{version}/data")
        .saveAsTable(table)
    )
    storage.mark_complete(spark, version)
    return spark.table(table), table


class SnapshotCache:
    """Co-located snapshots shared by the comparisons of one run.

    Several definitions often compare the same source tables under other rules; each
    source is then staged once per run (per key and bucket count) and every comparison
    of the run sees the same rows.  Safe to use from several threads: a snapshot being
    staged by one comparison is awaited by the others.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._lock = threading.Lock()
        self._staged: dict = {}
        self.tables: list[str] = []

    def get(self, source, df: DataFrame, key, buckets: int):
        """``(snapshot, table)`` of ``source`` staged by ``key``, or None if the key types are not supported."""
        k = (source.connection, source.schema.upper(), source.table.upper(), tuple(key), buckets)
        with self._lock:
            future = self._staged.get(k)
            owner = future is None
            if owner:
                future = Future()
                self._staged[k] = future
        if owner:
            try:
                folder = f"{self.location}/{len(self._staged):04d}-{source.connection}-{source.table.lower()}"
                result = stage_clustered(self.spark, df, folder, key, buckets)
            except BaseException as e:
                future.set_exception(e)
                raise
            if result is not None:
                with self._lock:
                    self.tables.append(result[1])
            future.set_result(result)
        return future.result()

    def drop(self) -> None:
        """Drop the catalog entries of the shared snapshots (their files stay)."""
        for t in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {t}")
