"""Exact search for the largest inner products, with whole numbers.

A shard keeps its vectors by dimension. Products grow block by block of dimensions; after
each block, only candidates whose remaining dimensions could still lift them to the
``k``-th best score go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from parity.llm.shards import search_shards

BLOCK = 8
QUERY_ROWS = 64


class Columns:
    """Vectors of one length, by dimension; dimensions that carry most come first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Sums of doubles are exact while no product of two lengths reaches 2**53.
        self.kind = np.float64 if np.square(vectors, dtype=float).sum(axis=1).max(initial=0) < 2.0**52 else np.int64
        self.ids = ids
        self.order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0), kind="stable")
        self.values = np.ascontiguousarray(vectors.T[self.order], dtype=self.kind)
        self.left = self._left(self.values)

    @staticmethod
    def _left(values: np.ndarray) -> np.ndarray:
        """Length of each vector's part behind 0, 1, 2... blocks."""
        blocks = range(0, len(values), BLOCK)
        squares = np.array([np.square(values[b : b + BLOCK], dtype=float).sum(axis=0) for b in blocks]).reshape(len(blocks), values.shape[1])
        sums = np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, values.shape[1]))])
        return np.sqrt(sums) * (1 + 1e-9)

    def best(self, own: np.ndarray, queries: np.ndarray, k: int):
        """For each query the ``k`` largest products with other ids, ties to smaller ids: (row, id, score)."""
        kind = self.kind if np.square(queries, dtype=float).sum(axis=1).max(initial=0) < 2.0**52 else np.int64
        values, asked = self.values.astype(kind, copy=False), queries.T[self.order].astype(kind)
        left = self._left(asked)
        sums = asked[:BLOCK].T @ values[:BLOCK]
        for row, query in enumerate(asked.T):
            alive = np.flatnonzero(self.ids != own[row])
            total = sums[row, alive]
            if len(alive) > k:
                # Whole products of the most promising give a score that k candidates reach.
                some = np.argpartition(-total, k - 1)[:k]
                floor = (total[some] + query[BLOCK:] @ values[BLOCK:, alive[some]]).min()
            else:
                floor = -np.inf
            for block in range(1, len(left) - 1):
                going = np.flatnonzero(total + left[block, row] * self.left[block, alive] >= floor)
                alive, at = alive[going], slice(block * BLOCK, (block + 1) * BLOCK)
                total = total[going] + query[at] @ values[at, alive]
            first = np.lexsort((self.ids[alive], -total))[:k]
            yield np.full(len(first), row), self.ids[alive[first]], total[first].astype(np.int64)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 65_536, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products, ties to the smaller id.

    ``vector`` is an array of whole numbers; their products must fit 64 bits. Vectors that
    are null or hold a null, and rows without an id, take no part. Of rows that share an id
    the smallest vector counts. A query meets every other id whose vector has its length.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = df.selectExpr(f"cast(`{vec_id}` as long) as id", f"cast(`{vector}` as array<long>) as v")
        return whole.where("id is not null and v is not null and forall(v, x -> x is not null)").groupBy("id").agg(F.min("v").alias("v"))

    rows = usable(vectors)
    shards = max(1, -(-vectors.count() // shard_rows))
    kinds = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def matrix(lists: pa.ListArray, length: int) -> np.ndarray:
        return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), length)

    def by_length(table: pa.Table | pa.RecordBatch, ids: str, lists: str):
        for batch in table.to_batches() if isinstance(table, pa.Table) else [table]:
            sizes = batch[lists].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                yield int(size), some[ids].to_numpy(), matrix(some[lists], int(size))

    def load(table: pa.Table):
        parts: dict = {}
        for size, ids, values in by_length(table, "id", "v"):
            parts.setdefault(size, []).append((ids, values))
        columns = {size: Columns(*(np.concatenate(x) for x in zip(*found))) for size, found in parts.items()}

        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = [(np.empty(0, np.int64),) * 3]
            for size, ids, values in by_length(batch, "query_id", "q"):
                for start in range(0, len(ids) if size in columns else 0, QUERY_ROWS):
                    own = ids[start : start + QUERY_ROWS]
                    out += [(own[row], found, score) for row, found, score in columns[size].best(own, values[start : start + QUERY_ROWS], k)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], schema=kinds)

        return search

    dealt = rows.withColumn("shard", F.expr(f"cast(pmod(xxhash64(id), {shards}) as int)"))
    found = search_shards(dealt, usable(queries).toDF("query_id", "q"), shards, load, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").selectExpr("query_id", "rank", "id as vec_id", "score")
