"""From raw documents to encoded training text, in stages that are written and read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity.llm import jaccard, mixing, pieces, queries, secrets, toxicity
from parity.sources.storage import scratch


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with as many signs behind it as keep it apart from the columns of ``docs``."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic. Null and empty texts are scored as texts without words."""
    weights = queries.toxicity_weights(spark, sf_dir, spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"))
    score = _free(docs, "_score")
    return toxicity.score_toxicity(docs, weights, to=score).where(F.col(score) < 0.7).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates (five words, similarity 0.8), that with the smallest id.

    A row that occurs again stays once. Documents without an id yield to those with one.
    Null texts and texts without words are copies of nothing and stay.
    """
    # Rows without an id get a key of their own, above the ids.
    own = F.xxhash64(*docs.columns).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    keyed = docs.withColumn("_key", F.coalesce("doc_id", own))
    classes = jaccard.link_similar(keyed, percent=80, width=5, doc_id="_key")
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and lengths counted anew. Null and empty texts stay as they are."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the mixture's order.

    Null and empty texts pass as often as the others of their source.
    """
    own = {c: _free(docs, c) for c in ("n_tokens", "pass", "weight", "block", "slot") if c in docs.columns}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(own)).orderBy("block", "slot")
    return mixed.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces: null for a null text, none for an empty one."""
    return pieces.encode_texts(docs, queries.piece_model()).select("doc_id", "source", "lang", "pieces")


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("secrets", mask_credentials), ("mixture", mix), ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{scratch(spark, 'corpus')}-{uuid.uuid4().hex[:8]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
