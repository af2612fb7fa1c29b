"""Ranking documents by the terms that they share with each of many queries.

Documents are indexed in shards. A term's list of documents is cut into blocks that are
packed by their widest value; beside each block stand its highest term count and its
shortest document, which bound every score inside. A query reads the lists that can bring
a new document into its best ones whole, and of the others only blocks that matter.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parity.llm.shards import search_shards
from parity.sources.storage import scratch

BLOCK = 128
# Letters, digits and all non-ASCII characters form terms; only A-Z are lower-cased.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
INDEX = ("docs array<long>, lengths array<int>, terms array<string>, counts array<int>, places array<long>, "
         "sizes array<int>, widths array<int>, firsts array<int>, most array<int>, shortest array<int>, packed binary")


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLDED).split()


def _pack(docs: list[int], lengths: list[int], tokens: list[np.ndarray], terms: list[bytes]) -> dict:
    """One shard's index. ``tokens`` holds each document's terms by their place in ``terms``."""
    sizes = np.array(lengths, dtype=np.int64)
    keys, tf = np.unique(np.concatenate(tokens).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), sizes), return_counts=True)
    term, doc = np.divmod(keys, len(docs))
    counts = np.bincount(term, minlength=len(terms))
    inside = np.arange(len(term)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.flatnonzero(inside % BLOCK == 0)
    size = np.diff(np.append(first, len(term)))
    # A block holds the steps from document to document and the term's counts.
    pairs = np.column_stack([np.diff(doc, prepend=0), tf]).astype(np.uint32)
    pairs[first, 0] = 0
    widest = np.maximum.reduceat(pairs.max(axis=1), first)
    width = np.select([widest < 2**8, widest < 2**16], [1, 2], 4)
    step = np.repeat(2 * width, size)
    place = np.cumsum(step) - step
    packed = np.zeros(step.sum(), dtype=np.uint8)
    for w in (1, 2, 4):
        some = step == 2 * w
        packed[place[some][:, None] + np.arange(2 * w)] = pairs[some].astype(f"<u{w}").view(np.uint8).reshape(-1, 2 * w)
    return {"docs": docs, "lengths": lengths, "terms": [t.decode() for t in terms], "counts": counts, "places": place[first], "sizes": size, "widths": width, "firsts": doc[first],
            "most": np.maximum.reduceat(tf, first), "shortest": np.minimum.reduceat(sizes[doc], first), "packed": packed.tobytes()}


def build_index(docs: DataFrame, shard_terms: int = 4_000_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """An index of all whole texts, one row for each shard of about ``shard_terms`` terms.

    Texts are read once and never moved. Those without a term are left out.
    """
    def build(batches):
        docs, lengths, tokens, total = [], [], [], 0
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__

        def shard():
            row = _pack(docs, lengths, tokens, list(numbers))
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                for number, one in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    found = terms_of(one)
                    if found:
                        docs.append(number)
                        lengths.append(len(found))
                        tokens.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                        total += len(found)
                    if total >= shard_terms:
                        yield shard()
                        docs, lengths, tokens, total = [], [], [], 0
                        numbers.clear()
        if docs:
            yield shard()

    schema = to_arrow_schema(StructType.fromDDL(INDEX))
    return docs.selectExpr(f"cast(`{doc_id}` as long)", f"`{text}`").mapInArrow(build, INDEX)


class Shard:
    """One shard's lists, ready for queries against a corpus of ``documents`` texts with ``tokens`` terms."""

    def __init__(self, row: dict, documents: int, tokens: int) -> None:
        self.docs, self.places, self.sizes, self.widths, self.firsts = (row[c] for c in ("docs", "places", "sizes", "widths", "firsts"))
        self.terms, self.packed = row["terms"], row["packed"]
        self.length = 10 + 90 * row["lengths"].astype(np.int64) * documents // tokens
        shortest = 10 + 90 * row["shortest"].astype(np.int64) * documents // tokens
        self.bound = self.gain(row["most"].astype(np.int64), shortest)
        blocks = -(-row["counts"] // BLOCK)
        self.ends = np.cumsum(blocks)
        self.begins = self.ends - blocks
        self.top = np.maximum.reduceat(self.bound, self.begins)

    @staticmethod
    def gain(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight; grows with its count, falls with the text's length."""
        return 1_000_000_000 * tf // (1000 * tf + 8 * length)

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and what the term adds to each, for each unit of weight."""
        pairs = np.frombuffer(self.packed, f"<u{self.widths[block]}", 2 * self.sizes[block], self.places[block]).reshape(-1, 2)
        docs = self.firsts[block] + np.cumsum(pairs[:, 0], dtype=np.int64)
        return docs, self.gain(pairs[:, 1].astype(np.int64), self.length[docs])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with a score above 0, ties to smaller ids."""
        bounds = weights * self.top[terms]
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        scores, floor = np.zeros(len(self.docs), dtype=np.int64), 1
        for at, one in enumerate(order):
            begin, end, weight = self.begins[terms[one]], self.ends[terms[one]], weights[one]
            if rest[at] >= floor:  # these lists together can still bring in a new document
                wanted = range(begin, end)
            else:
                # Others only add to documents that can still get there, where a block's bound allows it.
                open_ = np.flatnonzero(scores + rest[at] >= floor)
                block = np.searchsorted(self.firsts[begin:end], open_, "right") - 1
                inside = block >= 0
                open_, block = open_[inside], block[inside] + begin
                wanted = np.unique(block[scores[open_] + weight * self.bound[block] + rest[at + 1] >= floor])
            for block in wanted:
                docs, gain = self.read(block)
                scores[docs] += weight * gain
            if len(scores) > k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= floor)
        found = found[np.lexsort((self.docs[found], -scores[found]))[:k]]
        return self.docs[found], scores[found]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, shard_terms: int = 4_000_000, doc_id: str = "doc_id",
                   text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query id, rank, doc_id, score``: the ``k`` documents that score highest for each query, ties to the smaller id.

    Each of a query's different terms adds its weight, which falls with the number of
    documents that hold it, times a share that grows with its count in the document and
    falls with the document's length. All figures are whole numbers; a term's weight is
    the rounded-down logarithm times 1000. Documents without a common term are not ranked.
    Null texts have no terms. Queries that share an id count as one with all their terms;
    rows of ``docs`` that share an id are ranked on their own.
    """
    spark = docs.sparkSession
    path = scratch(spark, "lexical")
    # A shard is one long row. Each gets a file of its own, so that tasks write and read them one by one.
    numbered = build_index(docs, shard_terms, doc_id, text).withColumn("number", F.monotonically_increasing_id())
    numbered.write.option("maxRecordsPerFile", 1).parquet(path)
    index = spark.read.schema(numbered.schema).parquet(path)
    documents, tokens = index.selectExpr("sum(size(docs))", "sum(aggregate(lengths, 0L, (a, x) -> a + x))").first()

    def split(batches):
        for batch in batches:
            found = [[t.decode() for t in set(terms_of(x))] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["query", "terms"])

    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    kind = asked.schema["query"].dataType.simpleString()
    asked = asked.mapInArrow(split, f"query {kind}, terms array<string>").select("query", F.explode("terms").alias("term")).distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).selectExpr("t.terms as term", "t.counts as n")
    held = held.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.expr(f"cast(floor(1000 * ln((2D * {documents or 0} + 2) / (2D * n + 1))) as long)")
    weighed = asked.join(held, "term").select("query", F.struct("term", weight.alias("weight")).alias("t")).groupBy("query").agg(F.collect_list("t").alias("parts"))
    found_schema = f"query {kind}, doc_id long, score long"
    arrow = to_arrow_schema(StructType.fromDDL(found_schema))

    def load(table: pa.Table):
        def parts_of(row: dict) -> dict:
            return {c: x.as_py() if c == "packed" else x.values if c == "terms" else x.values.to_numpy() for c, x in row.items()}

        held = [Shard(parts_of({c: table[c][i] for c in table.column_names}), documents, tokens) for i in range(table.num_rows)]

        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            parts, ends = batch["parts"].flatten(), np.cumsum(np.append(0, batch["parts"].value_lengths().to_numpy()))
            terms, weights = parts.field("term"), parts.field("weight").to_numpy()
            rows = [(np.empty(0, np.int64),) * 3]
            for shard in held:
                numbers = pc.fill_null(pc.index_in(terms, value_set=shard.terms), -1).to_numpy()
                for row, (begin, end) in enumerate(zip(ends, ends[1:])):
                    known = numbers[begin:end] >= 0
                    found, scores = shard.best(numbers[begin:end][known], weights[begin:end][known], k)
                    rows.append((np.full(len(found), row), found, scores))
            which, found, scores = (np.concatenate(x) for x in zip(*rows))
            return pa.RecordBatch.from_arrays([batch["query"].take(pa.array(which)), pa.array(found), pa.array(scores)], schema=arrow)

        return search

    # Numbers without gaps: each task searches exactly one shard.
    places = [(r["number"], place) for place, r in enumerate(index.select("number").collect())]
    dealt = index.join(F.broadcast(spark.createDataFrame(places, "number long, shard int")), "number").drop("number")
    found = search_shards(dealt, weighed, max(1, len(places)), load, found_schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select(F.col("query").alias(query_id), "rank", "doc_id", "score")
