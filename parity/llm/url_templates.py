"""Judging URLs by listed rules and, where none fits, by templates of their host's paths.

The paths of a host form a tree of segments, in which numbers and long codes are
wildcards. Branches with too few pages to judge are taken together with their small
siblings. A branch whose share of blocked pages does not differ from its parent's is
merged into it. A page belongs to the deepest branch that is left, its template, which is
rejected when blocked pages, smoothed, make up nearly all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Host suffix, path prefix, verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.expr(f"if(instr(`{url}`, '://') > 0, substring(`{url}`, instr(`{url}`, '://') + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
    })


def _listed(rules) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for suffix, prefix, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((F.col("host") == suffix) | F.col("host").endswith("." + suffix)) & F.col("path").startswith(prefix)
        found = F.when(fits, F.struct(F.lit(suffix + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, least_share: float = 0.9, prior_pages: float = 5.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``template``.

    Pages that a rule blocks are the labelled evidence; all others count for their
    template. In a template ``*`` stands for segments that vary, ``+`` for branches too
    small to judge alone, and the last ``*`` for all that follows. Columns of these names
    are replaced.
    """
    # With fewer pages than this, not even a wholly blocked branch reaches the share.
    enough = prior_pages * (least_share - 0.5) / max(1e-9, 1 - least_share) - 1e-6
    parts = with_parts(pages.drop("host", "path", "rule", "verdict", "template"), url).withColumn("_listed", _listed(rules))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    general = F.transform(segments, lambda s: F.when(s.rlike(r"^(?=.*\d)[\w.%-]*$") | (F.length(s) > 40), F.lit("*")).otherwise(s))
    parts = parts.withColumn("_segments", general).withColumn("_leaf", F.xxhash64(F.size("_segments"), "_segments"))
    paths = parts.groupBy("host", "_leaf").agg(
        F.first("_segments").alias("_segments"), F.count("*").alias("n"), F.count(F.when(F.col("_listed.verdict") == "block", 1)).alias("bad"))
    # Every path's nodes, from the host (depth 0) to the path itself.
    node = "xxhash64({0}, slice(_segments, 1, {0}))"
    nodes = paths.select("host", "_leaf", "n", "bad", F.size("_segments").alias("length"), F.expr(
        f"inline(transform(sequence(0, size(_segments)), d -> struct(d as depth, {node.format('d')} as node, if(d > 0, {node.format('(d - 1)')}, null) as parent)))"))
    sums = nodes.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("parent").alias("parent"))
    # A small node's pages count for its parent's group of small branches.
    large = F.col("n") >= enough
    kept = (sums.where(large | F.col("parent").isNotNull())
            .select("host", F.when(large, F.col("node")).otherwise(F.col("parent")).alias("node"),
                    *[F.when(large if own else ~large, F.col(c)).otherwise(0).alias(f"{'own' if own else 'small'}_{c}") for own in (True, False) for c in ("n", "bad")])
            .groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("own_n", "own_bad", "small_n", "small_bad")]).where("own_n > 0"))
    chains = (nodes.select("host", "_leaf", "length", "depth", "node").join(kept, ["host", "node"]).groupBy("host", "_leaf", "length")
              .agg(F.array_sort(F.collect_list(F.struct("depth", F.col("own_n").alias("n"), F.col("own_bad").alias("bad"), "small_n", "small_bad"))).alias("chain")))
    # From the host downwards, a branch that differs from what its parent belongs to stands for itself.
    step = "struct({0}.depth + {1} as depth, {0}.{2}n as n, {0}.{2}bad as bad, {3} as small)"
    last = "element_at(chain, -1)"
    steps = f"""concat(transform(chain, x -> {step.format('x', 0, '', 'false')}),
        if({last}.depth < length and {last}.small_n >= {enough}D, array({step.format(last, 1, 'small_', 'true')}), array()))"""
    differs = "abs(x.bad - x.n * (a.bad / a.n)) >= 2 * sqrt(x.n * (a.bad / a.n) * (1 - a.bad / a.n) + 0.25D)"
    judged = chains.withColumn("steps", F.expr(steps)).select(
        "host", "_leaf", F.expr(f"aggregate(steps, steps[0], (a, x) -> if({differs}, x, a))").alias("_found"))
    rejected = (F.col("_found.bad") + prior_pages * 0.5) / (F.col("_found.n") + prior_pages) >= least_share
    verdict = F.coalesce("_listed.verdict", F.when(rejected, F.lit("block")).otherwise(F.lit("allow")))
    template = F.expr("""concat('/', concat_ws('/', slice(_segments, 1, coalesce(_found.depth - int(_found.small), 0)),
        if(_found.small, '+', null), '*'))""")
    return (parts.join(judged, ["host", "_leaf"], "left")
            .withColumns({"rule": F.col("_listed.rule"), "verdict": verdict, "template": template})
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "template")], "host", "path", "rule", "verdict", "template"))
