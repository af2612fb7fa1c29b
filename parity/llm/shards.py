"""Searching rows that are spread over tasks, each of which reads all queries once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F


def search_shards(rows: DataFrame, queries: DataFrame, shards: int, load: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``load(rows of a shard)(batch of queries)`` returns, for every shard and every query.

    ``rows`` carry the number of their shard in ``shard``; one task holds one shard. The
    queries are copied to each shard and pass through it batch by batch, so a task's memory
    depends on the size of a shard and not on their number. The columns of ``rows`` and
    ``queries`` have different names.
    """
    row_names, query_names = [c for c in rows.columns if c != "shard"], queries.columns
    spread = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("_query", F.lit(True))
    both = rows.withColumn("_query", F.lit(False)).unionByName(spread, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, search = [], None
        for batch in batches:
            asked = batch["_query"]
            if search is None:
                held.append(batch.filter(pc.invert(asked)).select(row_names))
            batch = batch.filter(asked).select(query_names)
            if batch.num_rows:
                if search is None:
                    search, held = load(pa.Table.from_batches(held)), []
                yield search(batch)

    return both.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("_query").mapInArrow(run, schema)
