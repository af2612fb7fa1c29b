"""Periodic runs, exact search and lexical ranking against plain computations, and on odd rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parity.llm import exact_search, lexical, queries, repeats


def plain_runs(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 12)):
            n, kinds = rng.choice([0, 1, 5, 24, 60, 200]), rng.choice([1, 2, 3, 50])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n > 24 and rng.random() < 0.7:
                a = rng.randrange(n)
                p = rng.randint(1, max(1, (n - a) // 3))
                words = [x if i < a else words[a + (i - a) % p] for i, x in enumerate(words)]
            texts.append(np.array(words, dtype=np.int64))
        least = rng.choice([24, 6, 3])
        for words, found in zip(texts, repeats.runs_of(texts, least)):
            assert sorted(map(tuple, found.tolist())) == plain_runs(words.tolist(), least)


def test_run_digests_and_collapsed_texts(spark):
    once, song = " ".join(f"w{k}" for k in range(30)), "la le lu "
    texts = [None, "", " \n", once, f"start\n{song * 9}la end", "x " * 40, song * 7]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in repeats.find_runs(docs).collect()}
    assert [rows[i]["collapsed"] for i in range(7)] == ["", "", "", once, "start la le lu end", "x", " ".join((song * 7).split())]
    assert [[tuple(x) for x in rows[i]["runs"]] for i in range(3, 7)] == [[], [(1, 28, 3)], [(0, 40, 1)], []]
    digest = {r["doc_id"]: r for r in queries.periodic_runs(docs).selectExpr("*", "sha2('1,28,3\\n', 256) as one", "sha2('', 256) as none").collect()}
    assert digest[4]["runs_sha256"] == digest[4]["one"] and tuple(digest[4])[1:6] == (1, 1, 28, 3, 9333)
    assert digest[0]["runs_sha256"] == digest[0]["collapsed_sha256"] == digest[0]["none"] and digest[0]["start"] is None
    assert repeats.find_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("scale", [1, 2**24])
def test_largest_products_match_all_pairs(spark, scale):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 20)) * 9).astype(int) * scale
    vectors[600:] = vectors[:100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (900, None), (901, [None] * 20), (902, []), (903, [1, 2]), (904, [3, 4]), rows[5], (905, [0] * 20)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(3)
    found = collections.defaultdict(list)
    for r in exact_search.largest_products(df, df.where("vec_id % 7 = 0 or vec_id > 899"), k=6, shard_rows=300).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    everyone = rows + [(905, [0] * 20)]
    for own in [*range(0, 700, 7), 905]:
        query = dict(everyone)[own]
        scores = [(-int(np.dot(query, v)), i) for i, v in everyone if i != own]
        assert found.pop(own) == [(i, -s) for s, i in sorted(scores)[:6]]
    assert found == {903: [(904, 11)], 904: [(903, 11)]}
    assert exact_search.largest_products(df.where("false"), df.where("false")).count() == 0


def plain_ranks(texts, items, k=10):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in found]

    held = [(i, collections.Counter(terms(t))) for i, t in texts]
    held = [(i, c) for i, c in held if c]
    total = sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_ranked_documents_match_all_scores(spark):
    rng = random.Random(4)
    kinds = [f"t{int(k ** 2.5)}" for k in range(30)] + ["É", "ß", "K"]
    texts = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(kinds, range(33, 0, -1), k=rng.randint(1, 60)))) for i in range(900)]
    texts += [(1000, None), (1001, ""), (1002, "--- \x00 ~"), (1003, texts[3][1]), (1004, "T1 " * 70_000)]
    items = [(k, " ".join(rng.choices(kinds, k=rng.randint(1, 12)))) for k in range(40)] + [(50, None), (51, "unheard"), (52, "é É"), (0, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("rank", F.lit("kept")).repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    expected = plain_ranks(texts, items[:-1])
    for shard_terms in (700, 10**6):
        assert {tuple(r) for r in lexical.rank_documents(docs, asked, shard_terms=shard_terms).collect()} == expected
    assert lexical.rank_documents(docs.where("false"), asked).count() == 0
    assert lexical.rank_documents(docs, asked.where("false")).count() == 0


def test_each_task_searches_one_shard(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i} common") for i in range(40)], "doc_id long, text string").coalesce(1)
    asked = spark.createDataFrame([(1, "common word7")], "item_id long, text string")
    seen, search = [], lexical.search_shards
    monkeypatch.setattr(lexical, "search_shards", lambda rows, queries, shards, *rest: seen.append((rows, shards)) or search(rows, queries, shards, *rest))
    ranked = lexical.rank_documents(docs, asked, shard_terms=4).orderBy("rank").collect()
    rows, shards = seen[0]
    assert sorted(r["shard"] for r in rows.select("shard").collect()) == list(range(shards)) == list(range(20))
    assert [r["doc_id"] for r in ranked] == [7, 0, 1, 2, 3, 4, 5, 6, 8, 9]
