"""Report entries that do not reach a replica in time, while both sides arrive as streams.

The latest load seen is the clock. An entry waits until a load in time arrives or the
clock passes its deadline; then it leaves the state, reported or not. Loads that come
before their entry wait for it. Each micro-batch joins only what is waiting with what has
arrived, and writes the reported and the waiting rows to its own folder with a completion
marker, so a restart repeats no report and misses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parity.functions.predicates import sql_ident
from parity.sources import storage
from parity.streaming.incremental import EPOCH_PREFIX


def _epochs(spark: SparkSession, output: str) -> list[str]:
    """Folders of all committed batches, in order."""
    names = [d for d in storage.list_dirs(spark, output) if d.startswith(EPOCH_PREFIX)]
    return [f for f in (storage.latest_complete(spark, f"{output.rstrip('/')}/{n}") for n in names) if f is not None]


def stream_overdue_entries(
    spark: SparkSession, entries: DataFrame, loads: DataFrame, key: str, posted: str, loaded: str, *,
    checkpoint: str, output: str, within: str = "24 hours", disorder: str = "0 seconds", trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that reports entries without a load at most ``within`` after they were posted.

    ``entries`` and ``loads`` are streams; ``key`` is unique among the entries and names
    the column that both share. Loads must arrive in the order of ``loaded``, give or take
    ``disorder``, by which reports then wait. Entries may come in any order. Read the
    reports with ``overdue_entries``.
    """
    own = [f.name for f in entries.schema.fields]
    arrived = entries.select(F.struct(*[F.col(sql_ident(c)) for c in own]).alias("entry"), F.col(sql_ident(key)).alias("id"), F.col(sql_ident(posted)).alias("posted"),
                             F.lit(None).cast("timestamp").alias("loaded"))
    both = arrived.unionByName(loads.select(F.col(sql_ident(key)).alias("id"), F.col(sql_ident(loaded)).alias("loaded")), allowMissingColumns=True)

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        base = f"{output.rstrip('/')}/{EPOCH_PREFIX}{epoch:012d}"
        if storage.latest_complete(spark, base) is not None:
            return
        before = _epochs(spark, output)[-1:]
        clock = int(storage.read_text(spark, f"{before[0]}/{storage.COMPLETE_MARKER}")) if before else 0
        clock = max(clock, batch.agg(F.max(F.unix_micros("loaded"))).first()[0] or 0)
        waiting = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{before[0]}/waiting")) if before else batch
        first = waiting.where("entry is null").groupBy("id").agg(F.min("loaded").alias("loaded"))
        met = waiting.where("entry is not null").drop("loaded").join(first, "id", "full_outer")
        due = f"unix_micros(posted + interval {within} + interval {disorder}) < {clock}"
        # An entry with a load in time is done; what is left serves both outputs.
        state = met.where(f"not coalesce(entry is not null and loaded <= posted + interval {within}, false)").withColumn(
            "overdue", F.expr(f"coalesce(entry is not null and {due}, false)")).persist()
        version = storage.new_version(base)
        state.where("overdue").select("entry.*").write.parquet(f"{version}/reported")
        state.where("not overdue").select(*batch.columns).write.parquet(f"{version}/waiting")
        state.unpersist()
        storage.mark_complete(spark, version, str(clock))

    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_epoch).trigger(**(trigger or {"availableNow": True})).start()


def overdue_entries(spark: SparkSession, output: str, schema) -> DataFrame:
    """Every entry reported so far, once, with its own columns."""
    folders = [f"{f}/reported" for f in _epochs(spark, output)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
