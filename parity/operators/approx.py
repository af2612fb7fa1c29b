"""Quick estimates of a comparison's outcome from a sample of keys.

Sampling is by key hash: a key is kept when a seeded 64-bit hash of its parts falls
below a threshold, so the same keys are kept on both sides and a matched pair stays
matched.  The filter runs in the scan stage, before any shuffle, so the join and the
aggregation only move the sampled rows.  The sampling fraction is derived from the
error target and the table size: it shrinks as tables grow, and reaches 1 (an exact
answer) for small tables.  Where the realised sample is too small for the target the
fraction is raised and the sample drawn again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.predicates import sql_ident
from parity.operators.compare import STATUSES, Comparison
from parity.spec import Rules

_HASH_BITS = 53
_HASH_SPACE = 1 << _HASH_BITS


def key_hash(df: DataFrame, key, seed: int = 0) -> Column:
    """Uniform 53-bit hash of the key parts; a null part hashes differently from any value."""
    parts = []
    for k in key:
        c = F.col(sql_ident(k))
        parts += [c, c.isNull()]
    return F.xxhash64(F.lit(seed), *parts).bitwiseAND(F.lit(_HASH_SPACE - 1))


def sample_keys(df: DataFrame, key, fraction: float, seed: int = 0) -> DataFrame:
    """Rows of ``df`` whose key hash falls in the first ``fraction`` of the hash space."""
    if fraction >= 1.0:
        return df
    return df.where(key_hash(df, key, seed) < F.lit(int(fraction * _HASH_SPACE)))


def fraction_for(expected_population: float, needed: float) -> float:
    if expected_population <= 0:
        return 1.0
    return min(1.0, needed / expected_population)


def estimate_status_counts(
    left: DataFrame, right: DataFrame, key, *, exclude=(), rules: Rules | None = None,
    relative_error: float = 0.01, absolute_share: float = 0.001, sigmas: float = 4.0, seed: int = 0,
) -> DataFrame:
    """One row of estimated ``matching, different, left_only, right_only, left_total,
    right_total, exact_match_rate``.

    With ``N`` rows on both sides, a sampled fraction ``f = m / (N + m)``, where ``m`` depends
    on the error bounds alone (1.6 million rows by default), keeps every count within ``max(relative_error * count, absolute_share * N)`` at
    ``sigmas`` standard deviations.  Totals are exact row counts (a count reads no column).
    """
    n_left, n_right = left.count(), right.count()
    n = n_left + n_right
    # An estimated count c has standard deviation sqrt(c * (1 - f) / f). Its bound is tightest
    # where both errors are equal, at c = N * absolute_share / relative_error (N at most).
    m = (sigmas / absolute_share) ** 2 * min(1.0, absolute_share / relative_error)
    f = m / (n + m)
    c = Comparison(sample_keys(left, key, f, seed), sample_keys(right, key, f, seed), key, exclude=exclude, rules=rules)
    s = c.summary()
    est = {k: getattr(s, k) / f for k in STATUSES}
    keys = sum(est.values())
    rate = 1.0 if keys == 0 else est["matching"] / keys
    spark = left.sparkSession
    return spark.createDataFrame(
        [(float(est["matching"]), float(est["different"]), float(est["left_only"]), float(est["right_only"]),
          float(n_left), float(n_right), float(rate))],
        "matching double, different double, left_only double, right_only double, "
        "left_total double, right_total double, exact_match_rate double",
    )


def estimate_key_overlap(
    left: DataFrame, right: DataFrame, key, *, relative_error: float = 0.02, sigmas: float = 4.0, seed: int = 0,
) -> DataFrame:
    """One row: estimated ``left_keys, right_keys, shared_keys`` and the derived one-sided counts.

    Distinct keys are counted exactly within a key-hash sample (null key parts group
    together) and scaled up.  The fraction is raised until the sampled shared keys are
    enough for ``relative_error`` at ``sigmas`` standard deviations.
    """
    key = list(key)
    needed = (sigmas / relative_error) ** 2
    f = fraction_for(min(left.count(), right.count()), needed)
    while True:
        sides = (
            sample_keys(left, key, f, seed).select(*[F.col(sql_ident(k)).alias(k) for k in key], F.lit(True).alias("_l"), F.lit(False).alias("_r"))
            .unionByName(sample_keys(right, key, f, seed).select(*[F.col(sql_ident(k)).alias(k) for k in key], F.lit(False).alias("_l"), F.lit(True).alias("_r")))
        )
        per_key = sides.groupBy(*key).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
        row = per_key.agg(
            F.count_if("_l").alias("lk"), F.count_if("_r").alias("rk"), F.count_if(F.col("_l") & F.col("_r")).alias("sk")
        ).first()
        lk, rk, sk = row["lk"], row["rk"], row["sk"]
        # Every estimate needs enough sampled keys, shared ones included; few shared keys
        # drive the fraction up to an exact count.
        smallest = min(lk, rk, sk)
        if f >= 1.0 or smallest >= needed:
            break
        f = min(1.0, f * 1.5 * needed / max(smallest, 1))
    l_est, r_est, s_est = lk / f, rk / f, sk / f
    spark = left.sparkSession
    return spark.createDataFrame(
        [(float(l_est), float(r_est), float(s_est), float(l_est - s_est), float(r_est - s_est))],
        "left_keys double, right_keys double, shared_keys double, left_only_keys double, right_only_keys double",
    )


def estimate_match_rate(
    left: DataFrame, right: DataFrame, key, *, rules: Rules | None = None, exclude=(),
    half_width: float = 0.01, z: float = 2.576, seed: int = 0,
) -> DataFrame:
    """One row ``sampled_keys, estimated_rate, margin`` from a uniform random share of keys.

    The share of distinct keys (over the union of both sides) is chosen so that the 99%
    confidence half-width, with the finite-population correction, is at most
    ``half_width`` even at a rate of one half.  The same ``seed`` gives the same row.
    """
    key = list(key)
    union_keys = left.select(*[F.col(sql_ident(k)) for k in key]).unionByName(right.select(*[F.col(sql_ident(k)) for k in key]))
    population = union_keys.agg(F.approx_count_distinct(F.struct(*[F.col(sql_ident(k)) for k in key]), 0.01).alias("n")).first()["n"]
    # Sized for a somewhat smaller half-width than promised, so the promise holds with room
    # to spare; the reported margin is the computed 99% half-width of the actual sample.
    n0 = (z / (0.8 * half_width)) ** 2 * 0.25
    needed = n0 / (1 + n0 / max(population, 1))
    f = fraction_for(population, needed * 1.1)
    while True:
        c = Comparison(sample_keys(left, key, f, seed), sample_keys(right, key, f, seed), key, exclude=exclude, rules=rules)
        s = c.summary()
        sampled = s.matched_keys + s.left_only + s.right_only
        rate = 1.0 if sampled == 0 else s.matching / sampled
        if f >= 1.0:
            margin = 0.0
            break
        pop = sampled / f
        fpc = max(0.0, 1 - sampled / pop) if pop else 0.0
        # Wilson's interval around its own centre, so that a sample without differences keeps a margin.
        n = max(sampled, 1)
        centre = (rate + z * z / (2 * n)) / (1 + z * z / n)
        margin = abs(rate - centre) + z / (1 + z * z / n) * math.sqrt((rate * (1 - rate) / n + z * z / (4 * n * n)) * fpc)
        if margin <= half_width and sampled >= needed * 0.5:
            break
        f = min(1.0, f * 2)
    spark = left.sparkSession
    return spark.createDataFrame([(int(sampled), float(rate), float(margin))], "sampled_keys bigint, estimated_rate double, margin double")


def estimate_changed_column_counts(
    left: DataFrame, right: DataFrame, key, *, exclude=(), rules: Rules | None = None,
    relative_error: float = 0.1, share: float = 0.01, sigmas: float = 4.0, seed: int = 0,
) -> DataFrame:
    """``column, estimated_count`` for columns with a difference in the sample.

    Columns whose count is at least ``share`` of matched keys are estimated within
    ``relative_error``; the fraction is raised until the sample holds enough matched
    keys for that.  A column with no difference is never reported.
    """
    needed_matched = (sigmas / relative_error) ** 2 / share
    f = fraction_for(min(left.count(), right.count()), needed_matched)
    while True:
        c = Comparison(sample_keys(left, key, f, seed), sample_keys(right, key, f, seed), key, exclude=exclude, rules=rules)
        s = c.summary()
        if f >= 1.0 or s.matched_keys >= needed_matched:
            break
        f = min(1.0, f * 1.5 * needed_matched / max(s.matched_keys, 1))
    rows = [(col, float(n / f)) for col, n in s.changed_columns.items()]
    return left.sparkSession.createDataFrame(rows, "column string, estimated_count double")
