"""Exact similarity join of texts on their word shingles, with the classes that links form.

Rare shingles come first in every set, so two similar sets share one of their first few
(prefixes). Each list of sets behind such a shingle measures its sets against one of them,
its hub. What is linked with the hub takes over its class. How two sets differ from one
hub tells exactly how they differ from each other, so the other links around it follow
from these differences, without looking at whole sets again. Sets that share a list but
no hub are compared with each other; sizes, positions in the lists and short signatures
rule out most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from parity.llm.shingles import shingle_set
from parity.sources.storage import scratch

COUNTERS = 1 << 20
PARTS = 64
ID_CLASSES = 1 << 22
SIGN_WORDS = 8
NEAR = 2


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each of ``COUNTERS`` hash classes occur, over all texts."""
    def count(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for text in batch.column(0).slice(start, 256).to_pylist():
                    np.add.at(total, (shingle_set(text, width) % np.uint64(COUNTERS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.astype(np.uint32).tobytes() for x in np.split(total, PARTS)])], ["part", "counts"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTERS // PARTS, dtype=np.uint64)
        for counts in frame["counts"]:
            total += np.frombuffer(counts, dtype=np.uint32)
        return pd.DataFrame({"part": frame["part"][:1], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    kind = "part int, counts binary"
    rows = texts.mapInArrow(count, kind).groupBy("part").applyInPandas(add, kind).orderBy("part").collect()
    return np.concatenate([np.frombuffer(r["counts"], dtype=np.uint32) for r in rows]) if rows else np.zeros(COUNTERS, np.uint32)


def _signs(shingles: np.ndarray, count: int = SIGN_WORDS) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``64 * count`` bits.

    Each shingle in only one of two sets changes one bit at most, so more unlike bits
    than a link allows rule it out.
    """
    return np.packbits(np.bincount(shingles.astype(np.int64) & (64 * count - 1), minlength=64 * count) & 1).view(np.int64)


def _stars(batches):
    """The links (a, b) of one task as stars: each id with the smallest one that they connect it with."""
    batches = list(batches)
    if not sum(batch.num_rows for batch in batches):
        return
    links = pa.Table.from_batches(batches)
    ids, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    one, other = np.split(ends, 2)
    root = np.arange(len(ids))
    while (differ := root[one] != root[other]).any():
        one, other = one[differ], other[differ]
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other]))
        while not np.array_equal(farther := root[root], root):
            root = farther
    leaves = np.flatnonzero(root != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[leaves]), pa.array(ids[root[leaves]])], ["a", "b"])


def _written(rows: DataFrame) -> DataFrame:
    """The rows, read from a table in the shared work folder."""
    path = scratch(rows.sparkSession, "similar")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected(links: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """``id, class`` of every id in the links (a, b): the smallest id that it is connected with.

    Tasks first shorten the ways between ids within about ``task_links`` links each; the
    rounds that follow join what different tasks have found.
    """
    links = links.select("a", "b").where("a <> b").checkpoint()
    tasks = max(1, -(-links.count() // task_links))
    links = links.repartition(tasks, "a", "b").mapInArrow(_stars, "a long, b long")
    both = links.unionByName(links.selectExpr("b as a", "a as b")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("class")).withColumnRenamed("a", "id").checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("class").alias("other")).withColumnRenamed("a", "id")
        # Following the class's own class halves the way that is left.
        jump = labels.selectExpr("id as class", "class as farther")
        moved = (labels.join(near, "id").join(jump, "class", "left")
                 .select("id", F.col("class").alias("was"), F.least("class", "other", "farther").alias("class")).checkpoint())
        labels = moved.select("id", "class")
        if moved.where("was <> class").isEmpty():
            return labels


def link_similar(docs: DataFrame, percent: int = 85, width: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Two documents are linked when their common shingles make up at least ``percent`` per
    cent of all they hold. ``component_id`` is the smallest id reachable by links. A null
    text, or one without words, has no shingles and no links. Ids should be unique: of
    different texts that share one, links are searched for only one, the others keep
    those of equal sets.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs.select("text"), width))

    def prefixes(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                sizes, marks, firsts, signs, wide = [], [], [], [], []
                for one in some.column(1).to_pylist():
                    hashes = shingle_set(one, width)
                    n = len(hashes)
                    sizes.append(n)
                    marks.append(hashes.sum(dtype=np.uint64).astype(np.int64))
                    signs.append(_signs(hashes))
                    # Two to four bits for each shingle, in a power of two, so that sizes fold onto each other.
                    wide.append(_signs(hashes, max(1, 1 << (n // 32).bit_length())))
                    order = np.lexsort((hashes, shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]))
                    firsts.append(hashes[order[: n - -(-percent * n // 100) + 1 if n else 0]].astype(np.int64))
                kind = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.array(signs, kind), pa.array(wide, kind), pa.array(firsts, kind)],
                                                 ["doc_id", "n", "mark", "signs", "wide", "firsts"])

    sets = _written(docs.mapInArrow(prefixes, "doc_id long, n long, mark long, signs array<long>, wide array<long>, firsts array<long>"))
    # Documents with one and the same set are linked; the smallest id stands for them.
    same = sets.where("n > 0").groupBy("n", "mark").agg(F.min("doc_id").alias("id"))
    # They are chosen before their shingles are moved, so these move only once.
    chosen = same.groupBy("id").agg(F.min(F.struct("n", "mark")).alias("of")).selectExpr("id as doc_id", "of.n as n", "of.mark as mark")
    heads = sets.select("doc_id", "n", "mark", "firsts").join(chosen, ["doc_id", "n", "mark"]).dropDuplicates(["doc_id", "n", "mark"])
    lists = heads.selectExpr("doc_id as id", "posexplode(firsts) as (at, shingle)")
    lists = _written(lists.withColumn("many", F.count("*").over(Window.partitionBy("shingle"))).where("many > 1").select("shingle", "id", "at"))
    signs = sets.select(F.col("doc_id").alias("id"), "n", "signs", "wide")

    def fits(a: str, b: str) -> str:
        least = f"{percent} * ({a}.n + {b}.n)"
        return f"100 * {a}.n >= {percent} * {b}.n and 100 * {b}.n >= {percent} * {a}.n and {100 + percent} * (1 + least({a}.n - {a}.at - 1, {b}.n - {b}.at - 1) + least({a}.at, {b}.at)) >= {least}"

    def close(unlike: str, a: str = "p", b: str = "q", times: int = 1) -> str:
        """Whether two sets differ in so few shingles that they are linked (or in ``times`` as many)."""
        return f"{100 + percent} * ({unlike}) <= {times * (100 - percent)} * ({a}.n + {b}.n)"

    bits = " + ".join(f"bit_count(p.signs[{k}] ^ q.signs[{k}])" for k in range(SIGN_WORDS))

    # Of sizes this close, one is at most folded once to meet the other.
    folded = "if(size({0}.wide) > size({1}.wide), transform(slice({0}.wide, 1, size({1}.wide)), (x, k) -> x ^ {0}.wide[k + size({1}.wide)]), {0}.wide)"
    # Sets of sizes too far apart for that have no such count, which rules nothing out.
    all_bits = f"coalesce(aggregate(zip_with({folded.format('p', 'q')}, {folded.format('q', 'p')}, (x, y) -> bit_count(x ^ y)), 0, (a, x) -> a + x), 0)"

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with the shingles that only one of them has, and whether they are linked."""
        # A table of id classes finds the documents in pairs without moving texts.
        listed = np.zeros(ID_CLASSES, dtype=bool)
        listed[pairs.selectExpr(f"explode(array(pmod(a, {ID_CLASSES}), pmod(b, {ID_CLASSES}))) as c").distinct().toPandas()["c"].to_numpy(dtype=int)] = True
        wanted = docs.sparkSession.sparkContext.broadcast(listed)

        def whole(batches):
            for batch in batches:
                batch = batch.filter(pa.array(wanted.value[batch.column(0).to_numpy(zero_copy_only=False) % ID_CLASSES]))
                for start in range(0, batch.num_rows, 256):
                    some = batch.slice(start, 256)
                    found = [shingle_set(x, width).astype(np.int64) for x in some.column(1).to_pylist()]
                    yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

        full = _written(docs.where("doc_id is not null").mapInArrow(whole, "id long, shingles array<long>"))
        met = pairs.join(full.selectExpr("id as b", "shingles as y"), "b").join(full.selectExpr("id as a", "shingles as x"), "a")
        apart = met.selectExpr("a", "b", "concat(array_except(x, y), array_except(y, x)) as apart", "size(x) + size(y) as s")
        return apart.selectExpr("a", "b", "apart", f"{100 + percent} * size(apart) <= {100 - percent} * s as linked")

    # A set whose shared shingles begin early has few of its own: it stands in the middle of
    # its copies. Each list measures its sets against the one of them that comes first so.
    own = lists.groupBy("id").agg(F.min("at").alias("own"))
    ranked = lists.select("shingle", "id").join(own, "id").repartition("shingle")
    hubs = ranked.groupBy("shingle").agg(F.min(F.struct("own", "id")).alias("hub")).selectExpr("shingle", "hub.id as hub")
    placed = _written(ranked.join(hubs, "shingle").select("shingle", "id", "hub"))
    near = placed.where("id <> hub").selectExpr("hub as a", "id as b").distinct()
    near = near.join(signs.alias("p"), F.expr("a = p.id")).join(signs.alias("q"), F.expr("b = q.id"))
    near = near.where(close("abs(p.n - q.n)", times=NEAR)).where(close(bits, times=NEAR)).where(close(all_bits, times=NEAR)).select("a", "b")
    measured = _written(compared(_written(near)))
    links = measured.where("linked").select("a", "b")
    classes = connected(links)

    # How two sets differ from one hub tells how they differ from each other, so among the
    # sets around a hub only those that are not linked with it are left to compare.
    around = measured.selectExpr("a as hub", "b as id", "apart").unionByName(measured.selectExpr("a as hub", "a as id", "cast(array() as array<long>) as apart").distinct())
    around = (around.join(signs.drop("wide"), "id").join(classes, "id", "left").join(classes.selectExpr("id as hub", "class as hub_class"), "hub", "left")
              .withColumns({"class": F.coalesce("class", "id"), "hub_class": F.coalesce("hub_class", "hub")}))
    exact = close("size(p.apart) + size(q.apart) - 2 * size(array_intersect(p.apart, q.apart))")
    within = (around.where("class <> hub_class").alias("p").join(around.alias("q"), F.expr(f"p.hub = q.hub and p.class <> q.class and {close(bits)} and {exact}"))
              .selectExpr("p.id as a", "q.id as b"))

    # Sets without a common hub meet by their list. Lists that lie around their hub whole are done.
    far = placed.where("id <> hub").join(measured.selectExpr("a as hub", "b as id"), ["hub", "id"], "left_anti").select("shingle").distinct()
    known = around.groupBy("id").agg(F.collect_set("hub").alias("hubs"))
    classed = (lists.join(far, "shingle", "left_semi").join(classes, "id", "left").join(known, "id", "left").join(signs.select("id", "n", "signs"), "id")
               .select("shingle", "id", "n", "at", "signs", F.coalesce("class", "id").alias("class"), F.coalesce("hubs", F.array().cast("array<long>")).alias("hubs")).repartition("shingle"))
    others = (classed.alias("p").join(classed.alias("q"), F.expr(f"p.shingle = q.shingle and p.class < q.class and {fits('p', 'q')} and {close(bits)} and not arrays_overlap(p.hubs, q.hubs)"))
              .selectExpr("p.id as a", "q.id as b").distinct())
    # Short signatures say little about long texts; the long ones spare most pairs a look at whole sets.
    others = _written(others).join(signs.alias("p"), F.expr("a = p.id")).join(signs.alias("q"), F.expr("b = q.id")).where(close(all_bits)).select("a", "b").distinct()
    final = connected(links.unionByName(within).unionByName(compared(_written(others)).where("linked").select("a", "b")))
    heads_of = same.join(final, "id", "left").select("n", "mark", F.coalesce("class", "id").alias("component_id"))
    return sets.join(heads_of, ["n", "mark"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
