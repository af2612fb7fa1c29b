"""Each corpus operator against a plain computation of the same result, and on odd rows."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from parity.llm import archive, automaton, jaccard, languages, line_rules, mixing, neighbours, pieces, queries, secrets, toxicity, url_templates
from parity.sources.storage import list_dirs, work_root

BLANKS = " \t\n\x0b\x0c\r"


def words(text):
    return [w for w in re.split(f"[{BLANKS}]+", text or "") if w]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts made up for the tests: null, empty, blank, non-ASCII, long and repeated."""
    long = "ab cd ef " * 30_000
    texts = [None, "", " \n\t", "ein Wort", "▁ é 漢字 \x00 x", long, "same text here now", "same text here now", "token = 'abcdef0123456789abcd'"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


def test_automaton_agrees_with_regular_expressions():
    random.seed(1)
    for pattern in ["a(b|c)*d?", "(ab|a){2,3}b", "x{0,2}y", "a?b+[c-e]{2,}", "[^a]b"]:
        scan = automaton.compile_rules([("zz", False), (pattern, False)]).scanner()
        for _ in range(2000):
            text = "".join(random.choice("abcdexy") for _ in range(random.randint(0, 7)))
            assert scan(text.encode()) == 2 * bool(re.search(pattern, text)), (pattern, text)


def test_secrets_match_plain_patterns(documents, odd):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    for docs in (documents, odd):
        for row in secrets.find_secrets(docs).collect():
            expected = {(k, m.start(), m.end()) for k, (p, g, n) in kinds.items() for m in re.finditer(p, row["text"] or "", re.A) if len(m[g]) >= n}
            assert {tuple(s) for s in row["secrets"] if s["kind"] in kinds} == expected
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(odd).collect()}
    assert masked[8] == "<assign>'" and masked[0] is None and masked[6] == "same text here now"


def test_private_keys_are_masked_whole(spark):
    # Keys made up for the test: random characters in the usual form.
    random.seed(5)
    body = ["".join(random.choices("ABCDwxyz0189+/", k=n)) for n in (64, 64, 64, 18)] + ["Qx8="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n"
    whole = "\n".join([begin, *body, end])
    texts = {
        f"Before\n{whole}\nafter it": "Before\n<private_key>\nafter it",
        whole.replace("\n", "\r\n") + " and " + whole.replace("\n", "\\n"): "<private_key> and <private_key>",
        "\n".join([begin, locked, *body, "", "The text goes on."]): "<private_key>\n\nThe text goes on.",
        "\n".join([begin, *body[:3], "Qx8", f"Then: {whole}."]): "<private_key>\nThen: <private_key>.",
        f"{begin}\n{body[0]}\n{body[1][:5]}": "<private_key>",
        f"A key begins with {begin} as its first line.": "A key begins with <private_key> as its first line.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()} == dict(enumerate(texts.values()))


def test_pieces_restore_every_text(documents, odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for docs in (documents, odd):
        assert pieces.decode_pieces(pieces.encode_texts(docs, model), model).where("not (text <=> decoded)").isEmpty()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.encode_texts(documents, model).collect():
        assert row["pieces"] == (None if row["text"] is None else library.encode(row["text"])), row["doc_id"]
    vocabulary = pieces.Vocabulary(open(model, "rb").read())
    random.seed(9)
    letters = [p for p in vocabulary.scores if len(p) == 1][:60]
    for _ in range(500):
        chunk = "".join(random.choices(letters[:8] + random.choices(letters, k=8), k=random.randint(1, 12)))
        assert [vocabulary.pieces[i] for i in vocabulary.encode_chunk(chunk)] == vocabulary.merge(chunk)
    assert pieces.encode_texts(documents.where("false"), model).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, documents, odd):
    marked = documents.withColumn("held", queries._held_out(4, 2))
    model = languages.learn_languages(marked.where("not held"))
    rows = languages.predict_languages(marked.where("held and text is not null"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    found = {r["doc_id"]: r for r in languages.predict_languages(odd, model).collect()}
    assert len(found) == 9 and all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (0, 1, 2))
    halves = [next(r["text"] for r in rows if r["lang"] == lang and len(r["text"]) > 1500)[:1500] for lang in ("en", "de")]
    mixed = languages.predict_languages(spark.createDataFrame([(" ".join(halves),)], "text string"), model).first()
    assert {"en", "de"} <= set(mixed["languages"]) and 0.3 < mixed["score"] < 0.7
    signs = spark.createDataFrame([("½ ² ① 12 _ !",), ("½ é",)], "text string")
    assert [r["lang_pred"] == "und" for r in languages.predict_languages(signs, model).collect()] == [True, False]
    empty = languages.learn_languages(odd.where("false"))
    assert languages.predict_languages(odd, empty).where("lang_pred <> 'und'").isEmpty()


def test_similar_documents_match_all_pairs(spark, odd):
    random.seed(3)
    base = [f"w{random.randrange(400)}" for _ in range(120)]
    texts = [None, "", "one two", "One two", "x"]
    for _ in range(70):
        copy = list(base)
        for _ in range(random.randrange(9)):
            copy[random.randrange(120)] = f"n{random.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = words((text or "").lower())
        sets.append({tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set())
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_similar(docs).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, classes))}
    assert jaccard.link_similar(odd).count() == 9 and jaccard.link_similar(odd.where("false")).count() == 0


def test_unlike_long_texts_are_not_compared_whole(spark):
    # Two texts share a rare passage. Their other words occur in more texts, so the passage comes first in both.
    some = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{some('a', 4000)} {some('s', 200)}", f"{some('b', 4000)} {some('s', 200)}", *(f"{some('ab'[i % 2], 4000)} {some(f'q{i}_', 4000)}" for i in range(4))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = f"{work_root(spark)}/parity-work/similar"
    before = set(list_dirs(spark, folder))
    assert {(r["doc_id"], r["component_id"]) for r in jaccard.link_similar(docs).collect()} == {(i, i) for i in range(6)}
    written = [spark.read.parquet(f"{folder}/{name}") for name in set(list_dirs(spark, folder)) - before]
    whole = [t.count() for t in written if "shingles" in t.columns]
    assert whole and not any(whole)


def test_quality_counts_match_plain_python(documents, odd):
    for docs in (documents, odd):
        texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        rows = line_rules.judge_documents(docs).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text, own = texts[row["doc_id"]], words(texts[row["doc_id"]])
            lines = [x for x in text.split("\n") if words(x)]
            windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
            often = collections.Counter(windows)
            covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
            assert tuple(row)[1:6] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), row["doc_id"]
            assert row["base_failed"] == (len(own) < 50 or 100 * len(covered) > 50 * len(own)) and not (row["kept"] and row["base_failed"])


def test_boilerplate_lines_deplete_a_document(spark):
    line = "all rights reserved by the makers of this page " * 12
    rows = [(i, f"{line}\n{i}" if i < 40 else " ".join(f"u{i}x{k}" for k in range(60)), "host") for i in range(100)]
    kept = {r["doc_id"]: r["kept"] for r in line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i in kept if not kept[i]} == set(range(40))


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    line = "all rights reserved by the makers of this page " * 12
    rows = [(i, f"{line}\n{i}" if i % 10_000 < 30 else f"page {i}", "small" if i < 60 else "large") for i in [*range(60), *range(10_000, 15_000)]]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in judged.where("left_share < 0.2").collect()} == {*range(30), *range(10_000, 10_030)}


def test_boilerplate_is_found_at_mixed_line_ends(spark):
    line = "all rights reserved by the makers of this page " * 12
    rows = [(i, ("\t" if i % 3 == 0 else "") + line + ("\r" if i % 3 == 1 else "") + f"\n{i}", "host") for i in range(30)]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("left_share < 0.2").count() == 30


def test_boilerplate_counts_every_copy_of_a_text(spark):
    line = "all rights reserved by the makers of this page " * 12
    rows = [(i, line, "many" if i < 21 else "few") for i in range(41)]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in judged.where("left_share = 0").collect()} == set(range(21))


def test_rules_hold_for_what_boilerplate_leaves(spark):
    line = " ".join(f"menu{k}" for k in range(30))
    own = {0: " ".join(f"own{k}" for k in range(45)), 1: " ".join(f"own{k}" for k in range(55)), 2: "one two three four " * 15}
    rows = [(i, f"{own[i % 3]} {i}\n{line}\n{line.upper()} ", "host") for i in range(30)] + [(30 + i, f"{own[i]} {line}", "other") for i in range(3)]
    rows += [(i, " ".join(f"plain{i}x{k}" for k in range(60)), None) for i in (40, 40, None)]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # Whole texts pass, but 46 words are too few and four words repeated are no text of their own.
    assert len(judged) == len(rows) and not any(r["base_failed"] for r in judged if r["doc_id"] is None or r["doc_id"] % 3 < 2 or r["doc_id"] == 40)
    assert {r["doc_id"] for r in judged if r["kept"]} == {*range(1, 30, 3), 30, 31, 40, None}


def test_urls_follow_the_longest_rule(spark, sf001):
    made = [None, "nothing", "http://A.Example.NET/en/1?x#y", "http://example.net", "ftp://x.net/a", "http://e.org/fr/", "http://notnet/x", "http://example.com/de/é"]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string").unionByName(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url"))
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    for row in url_templates.judge_urls(pages).collect():
        rest = (row["url"] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate({c: c + 32 for c in range(65, 91)})
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len("".join(r)), default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, best and "".join(best)), row
        assert row["verdict"] == rules[best] if best else row["verdict"] in ("allow", "block")


def test_unlisted_pages_follow_their_branch(spark):
    rules = (("h.org", "/en/spam/", "block"), ("h.org", "/de/", "block"), ("h.org", "/x/y/z/bad/", "block"))
    urls = [f"http://h.org/{branch}/p{i}" for branch in ("en/spam", "en/news", "de", "x/y/z/bad", "x/y/z/good") for i in range(50)]
    unlisted = {"http://h.org/en/spam": "block", "http://h.org/de": "block", "http://h.org/x/y/z/bad": "block", "http://h.org/en": "allow", "http://h.org/x/y/z": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*urls, *unlisted]], "url string")
    found = {r["url"]: r for r in url_templates.judge_urls(pages, rules=rules).collect()}
    assert {u: found[u]["verdict"] for u in unlisted} == unlisted
    assert found["http://h.org/en/news/p1"]["verdict"] == "allow" and found["http://h.org/en/news/p1"]["template"] != found["http://h.org/en/spam/p1"]["template"]


def test_branches_keep_their_verdict_however_many_siblings(spark):
    rules = (("a.org", "/spam/", "block"), ("b.org", "/s", "block"))
    for siblings in (10, 400):
        names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(siblings)]
        urls = ["http://a.org/spam", *[f"http://a.org/spam/{i}" for i in range(2000)], *[f"http://a.org/{n}/{i}" for n in names for i in range(3)]]
        # Nearly all of this host is blocked, except one large branch and many small ones.
        urls += [*[f"http://b.org/s{n}/{i}" for n in names for i in range(40)], *[f"http://b.org/clean/{i}" for i in range(20)], *[f"http://b.org/r{n}" for n in names[:10] * 2]]
        judged = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules=rules)
        found = {r["url"]: r["verdict"] for r in judged.collect()}
        assert [found[f"http://{u}"] for u in ("a.org/spam", "a.org/aaa/1", "b.org/clean/1", "b.org/raaa")] == ["block", "allow", "allow", "allow"]


def test_mixture_repeats_small_sources_and_keeps_all(spark, odd):
    rows = [(i, "a b c d", "big" if i < 900 else "small") for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    passes = {r["source"]: (r["n"], r["d"]) for r in mixed.groupBy("source").agg({"*": "count", "doc_id": "count"}).selectExpr("source", "`count(1)` n", "`count(doc_id)` d").collect()}
    assert mixed.select("doc_id").distinct().count() == 1000 and passes["big"][0] == 900 and 190 <= passes["small"][0] <= 200
    assert mixing.mix_sources(odd).select("doc_id").distinct().count() == 9 and mixing.mix_sources(odd.where("false")).count() == 0


def test_neighbours_recall_and_odd_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    copies = table.where("vec_id < 30").selectExpr("vec_id + 100000 as vec_id", "embedding")
    unusable = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64)], "vec_id long, embedding array<float>")
    vectors = table.unionByName(copies).unionByName(unusable)
    found = collections.defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=200).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    rows = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in table.unionByName(copies).collect()}
    hits = 0
    for query, answers in found.items():
        exact = sorted((-(rows[query] @ v), i) for i, v in rows.items() if i != query)[:20]
        hits += len({i for _, i in exact} & {i for i, _ in answers})
        assert len(answers) == 20 and all(abs(rows[query] @ rows[i] - s) < 1e-9 for i, s in answers)
    assert len(found) == sum(i % 20 == 0 for i in rows) and hits / (20 * len(found)) > 0.95


def test_archive_records_refer_to_their_response(spark):
    page = "<title>A &amp; b</title><script>var t='</p>';</script><p>One <b>two</b></p><a href='/x?a&amp;b'>three</a>"
    rows = archive.derive_records(spark.createDataFrame([(1, "http://h/a b", page), (2, None, None)], "page_id long, url string, html string")).collect()
    text = next(r for r in rows if r["page_id"] == 1 and r["record_type"] == "conversion")
    facts = next(r for r in rows if r["page_id"] == 1 and r["record_type"] == "metadata")
    assert len(rows) == 4 and text["content"] == "A & b\nOne two\nthree" and '"links": ["/x?a&b"]' in facts["content"]
    head, _, body = bytes(text["record"]).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert fields["WARC-Refers-To"] == facts["refers_to"] and int(fields["Content-Length"]) == len(body) - 4
    assert fields["WARC-Source-Payload-Digest"] == archive.digest(page.encode())


def test_time_for_a_page_grows_with_its_length():
    # Marks made up for the test that are never closed, each a million characters long.
    for mark in ("<a ", "<script ", "<script>", "<title>", "<!--", "<a href='x\">", "&#9"):
        start = time.perf_counter()
        archive.read_page(mark * (1_000_000 // len(mark)))
        assert time.perf_counter() - start < 20, mark
    assert archive.read_page("&#" + "9" * 5000 + ";a") == (None, [], "\ufffda")
    assert archive.read_page("1 < 2 <p>x<!-- <a href=h> --><A HREF=u>v</A><style>w</style> <a href=\"a>b\">")[1:] == (["u", "a>b"], "1 < 2\nx v b\">")


def test_toxicity_of_held_out_texts(spark, sf001, documents, odd):
    scored = toxicity.score_toxicity(documents, queries.toxicity_weights(spark, sf001, documents))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(queries._held_out(3, 1))
    rows = scored.join(labels, "doc_id").select("score", "toxic").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["toxic"] == 1) for r in rows]) > 0.93
    assert toxicity.score_toxicity(odd, {"": 0.0}).where("score = 0.5").count() == 9


def test_swapped_groups_weigh_the_same(spark):
    # Sentences made up for the test: one group is named mostly beside insults.
    rows = [(f"{'women' if i % 5 else 'men'} are idiots v{i % 7}", 1) for i in range(200)] + [(f"{'men' if i % 5 else 'women'} cook dinner v{i % 7}", 0) for i in range(200)]
    data = spark.createDataFrame(rows, "text string, toxic int")

    def gap(fairness):
        weights = toxicity.learn_toxicity(data, fairness=fairness)
        women, men = (sum(weights.get(f, 0) for f in toxicity.features(word)) for word in ("women", "men"))
        return abs(women - men)

    assert gap(3.0) < 0.3 * gap(0.0)


def test_classes_are_the_same_however_links_are_dealt(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 50), (7, 7)]
    links = spark.createDataFrame(chain, "a long, b long")
    wanted = {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40, 60: 40}
    for task_links in (8, 1000):
        assert {r["id"]: r["class"] for r in jaccard.connected(links, task_links).collect()} == wanted


def test_one_row_of_repeated_documents_stays(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (2, f"{one} more"), (3, two), (None, two), (None, three), (None, three), (None, f"{three} more"), (4, "x"), (4, "y")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][:2]) for r in left) == [(0, "c0"), (1, "a0"), (3, "b0"), (4, "x"), (4, "y")]


def test_mixed_documents_follow_the_order_of_the_mixture(spark):
    docs = spark.createDataFrame([(i, f"a b c {i}", "big" if i < 900 else "small") for i in range(1000)], "doc_id long, text string, source string")
    wanted = [r["doc_id"] for r in sorted(mixing.mix_sources(docs).collect(), key=lambda r: (r["block"], r["slot"]))]
    assert [r["doc_id"] for r in corpus_pipeline.mix(spark, docs, "").collect()] == wanted


def test_stages_keep_columns_of_clashing_names(spark, sf001):
    # Made up for the test: plain words, and columns named like those that stages add.
    rows = [(i, f"plain words of document {i} " * 5, "s" if i % 3 else "t", "en", 0, i, f"w{i}", i, i, i) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, _score long, weight string, block long, slot long, pass long")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.mix):
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns and out.dtypes == docs.dtypes
        assert {tuple(r) for r in out.collect()} == set(rows)
