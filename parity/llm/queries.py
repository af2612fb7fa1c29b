"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity.llm import archive, exact_search, jaccard, languages, lexical, line_rules, mixing, neighbours, pieces, repeats, secrets, toxicity, url_templates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept from training, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL."""
    return url_templates.judge_urls(_table(spark, folder, "pages")).drop("url", "html")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether decoding them gives its text again."""
    encoded = pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), piece_model())
    decoded = pieces.decode_pieces(encoded, piece_model())
    return decoded.selectExpr("doc_id", "pieces", "greatest(size(pieces), 0) as n_pieces", "text <=> decoded as restored")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each basic kind of secret, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    basic = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long) as n_{k}" for k in ("assign", "access", "hex")]
    return found.selectExpr("doc_id", *counts, f"sha2({joined.format(basic)}, 256) as base_sha256", f"{joined.format('secrets')} as spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4, 2))
    model = languages.learn_languages(docs.where("not held_out"))
    return languages.predict_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "languages")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Where each pass of each document stands in a mixture whose sources repeat at most twice as often as the largest."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return jaccard.link_similar(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and a verdict for every document."""
    return line_rules.judge_documents(_table(spark, folder, "documents"))


def derived_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and text records for every page."""
    return archive.derive_records(_table(spark, folder, "pages"))


def toxicity_weights(spark: SparkSession, folder: str, docs: DataFrame) -> dict[str, float]:
    """Weights learned from labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~_held_out(3, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    # About 20,000 labels at most go to all tasks, so the texts need no shuffle.
    share = min(1.0, 20_000 / max(1, labels.count()))
    some = F.broadcast(labels.where(f"pmod(xxhash64(doc_id), 1000000) < {share * 1e6:.0f}"))
    return toxicity.learn_toxicity(docs.select("doc_id", "text").join(some, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_weights(spark, folder, docs))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", F.expr("if(score >= 0.7, 1, 0)").alias("predicted"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's run of most periods, and digests of all runs and of the text without its repeats.

    Ties go to the run that starts first, then to the shorter period. Quotients of word
    counts below 2**26 are exact enough as doubles to tell any two different ones apart.
    """
    found = repeats.find_runs(docs.select("doc_id", "text")).withColumn(
        "top", F.expr("array_min(transform(runs, r -> struct(-r.length / r.period as periods, r.start, r.period, r.length)))"))
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.selectExpr(
        "doc_id", "cast(size(runs) as long) as n_runs", "top.start", "top.length", "top.period", "1000 * top.length div top.period as exponent_milli",
        f"sha2({listed}, 256) as runs_sha256", "sha2(collapsed, 256) as collapsed_sha256")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest whole-number inner products of every hundredth vector."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = _table(spark, folder, "embeddings").where(finite).selectExpr("vec_id", "transform(embedding, x -> floor(1024D * double(x))) as vector")
    return exact_search.largest_products(vectors, vectors.where("vec_id % 100 = 0"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for every benchmark item."""
    return lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
