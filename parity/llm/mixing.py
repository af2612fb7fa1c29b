"""Mixing the documents of several sources to target weights.

A source's weight is its share of tokens raised to an exponent. The exponent is bisected
until no source repeats more often than allowed; each source then passes through the
mixture as often as its weight asks for, spread evenly over equal blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SECTIONS = 15
BROADCAST_SOURCES = 100_000


def count_words(text: str) -> F.Column:
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), ""))


def find_exponent(shares: DataFrame, repetition_limit: float | None = 2.0, target_entropy: float | None = None, rounds: int = 5) -> float:
    """The largest bend of the natural shares (exponent 1) towards equal ones (0) that the target allows.

    Each round evaluates several exponents in one aggregation over all sources and keeps
    the section that holds the answer. An entropy target, in nats, takes precedence.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * k / (SECTIONS + 1) for k in range(1, SECTIONS + 1)]
        if target_entropy is None:
            # Repeats against the source that repeats least (the largest).
            sums = [F.expr(f"max(pow(share, {e - 1}D)) / min(pow(share, {e - 1}D)) <= {repetition_limit}D") for e in tried]
        else:
            sums = [F.expr(f"log(sum(pow(share, {e}D))) - {e}D * sum(pow(share, {e}D) * log(share)) / sum(pow(share, {e}D)) <= {target_entropy}D") for e in tried]
        fits = [bool(x) for x in shares.where("share > 0").agg(*[s.alias(f"e{k}") for k, s in enumerate(sums)]).first()]
        first = next((k for k, fit in enumerate(fits) if fit), len(tried))
        low, high = ([low, *tried][first], [*tried, high][first])
    return high


def mix_sources(docs: DataFrame, repetition_limit: float = 2.0, target_entropy: float | None = None, blocks: int = 64,
                seed: int = 7, text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` repeated to the mixture's weights, with ``n_tokens``, ``pass``, ``weight``, ``block`` and ``slot``.

    The budget lets the source that repeats least pass once, so no document is lost. Of a
    source's last, partial pass the documents that come first in a seeded order take part.
    Rows without a source form one of their own; columns of the added names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_tokens", "pass", "weight", "block", "slot")]
    counted = docs.select(*own, count_words(text).cast("long").alias("n_tokens"), F.coalesce(F.col(source), F.lit("\0")).alias("_source"))
    totals = counted.groupBy("_source").agg(F.sum("n_tokens").alias("_tokens")).checkpoint()
    everything = totals.agg(F.sum("_tokens")).first()[0] or 0
    shares = totals.withColumn("share", F.col("_tokens") / F.lit(float(max(1, everything))))
    exponent = find_exponent(shares, repetition_limit, target_entropy)
    weighed = shares.where("share > 0").agg(F.expr(f"sum(pow(share, {exponent}D))"), F.expr(f"min(pow(share, {exponent - 1}D))")).first()
    total, least = (weighed[0] or 1.0), (weighed[1] or 1.0)
    plan = shares.select("_source", F.expr(f"if(share > 0, pow(share, {exponent}D) / {total}D, 0D)").alias("weight"),
                         F.expr(f"if(share > 0, pow(share, {exponent - 1}D) / {least}D, 1D)").alias("_repeats"))
    if totals.count() <= BROADCAST_SOURCES:  # the texts then stay where they are
        plan = F.broadcast(plan)
    # A document's even, seeded place in its source tells its blocks and whether the partial pass has it.
    place = F.expr(f"pmod(xxhash64(`{own[0]}`, `{text}`, {seed}), 1048576) / 1048576D")
    placed = counted.join(plan, "_source").withColumn("_place", place)
    passes = placed.withColumn("pass", F.explode(F.expr("sequence(0, greatest(0, cast(ceil(round(_repeats - _place, 9)) as int) - 1))")))
    return passes.select(
        *own, "n_tokens", "pass", "weight",
        F.expr(f"cast(least({blocks - 1}, floor((pass + _place) / _repeats * {blocks})) as int)").alias("block"),
        F.expr(f"xxhash64(_place, `{own[0]}`, pass, {seed})").alias("slot"))
