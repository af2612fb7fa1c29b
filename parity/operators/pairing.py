"""Pair the unmatched rows of two tables without a key: which row became which."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.functions.predicates import sql_ident, sql_string
from parity.operators.contents import content_differences
from parity.spec import Rules


def content_changes(left: DataFrame, right: DataFrame, most_changed: int = 2, rules: Rules | None = None, exclude=()) -> DataFrame:
    """Every row content that one side holds more often, paired with what it became on the other.

    Two contents are a pair when they disagree in at most ``most_changed`` columns, and in
    fewer than either does with any other content in excess opposite. One row for each pair
    (``different``) and each content left over (``left_only``, ``right_only``):
    ``status, left_row, right_row, changed_columns, left_count, right_count``.

    Contents that disagree in exactly ``n`` columns and no fewer share the values of one set
    of the others. Counting each such set's members on both sides tells how many partners a
    content has, so pairs are found without comparing rows with each other, however many
    share those values. The number of sets grows with the columns to the power of ``most_changed``.
    """
    found = content_differences(left, right, rules, exclude)
    names = found.columns[:-2]
    cells = ", ".join(f"{sql_string(c)}, {sql_ident(c)}" for c in names)
    excess = found.selectExpr(
        f"named_struct({cells}) AS content", "left_count > right_count AS in_left", "abs(left_count - right_count) AS more",
    ).withColumn("id", F.monotonically_increasing_id()).checkpoint()

    sets = [gone for n in range(1, min(most_changed, len(names) - 1) + 1) for gone in combinations(range(len(names)), n)]
    kinds = ", ".join(f"named_struct('n', {len(gone)}, 'gone', array({', '.join(map(str, gone))}))" for gone in sets)
    shared = ", ".join(f"{sql_string(c)}, if(array_contains(kind.gone, {i}), null, content.{sql_ident(c)})" for i, c in enumerate(names))
    keyed = excess.withColumn("kind", F.explode(F.expr(f"array({kinds})") if sets else F.expr("cast(array() AS array<struct<n:int,gone:array<int>>>)"))).selectExpr(
        "id", "in_left", "kind.n AS n", f"struct(kind.gone, named_struct({shared}) AS kept) AS same")
    # Sets held on both sides only; the smallest id is the partner where there is just one.
    met = keyed.groupBy("same").agg(
        F.count_if("in_left").alias("lefts"), F.count_if(~F.col("in_left")).alias("rights"),
        F.min(F.expr("if(in_left, id, null)")).alias("left_id"), F.min(F.expr("if(in_left, null, id)")).alias("right_id"),
    ).where("lefts > 0 AND rights > 0")
    nearest = (
        keyed.join(met, "same").groupBy("id", "in_left", "n")
        .agg(F.sum(F.expr("if(in_left, rights, lefts)")).alias("partners"), F.min(F.expr("if(in_left, right_id, left_id)")).alias("partner"))
        .groupBy("id", "in_left").agg(F.min(F.struct("n", "partners", "partner")).alias("best")).where("best.partners = 1")
    )
    choice = nearest.where("in_left").selectExpr("id AS left_id", "best.partner AS right_id")
    answer = nearest.where("NOT in_left").selectExpr("best.partner AS left_id", "id AS right_id")
    pairs = choice.join(answer, ["left_id", "right_id"])

    lefts = excess.where("in_left").selectExpr("id AS left_id", "content AS left_row", "more AS left_count")
    rights = excess.where("NOT in_left").selectExpr("id AS right_id", "content AS right_row", "more AS right_count")
    changed = ", ".join(f"if(left_row.{sql_ident(c)} <=> right_row.{sql_ident(c)}, null, {sql_string(c)})" for c in names)
    return lefts.join(pairs, "left_id", "left").join(rights, "right_id", "full_outer").selectExpr(
        "CASE WHEN right_row IS NULL THEN 'left_only' WHEN left_row IS NULL THEN 'right_only' ELSE 'different' END AS status",
        "left_row", "right_row",
        f"if(left_row IS NULL OR right_row IS NULL, null, array_compact(array({changed}))) AS changed_columns",
        "coalesce(left_count, 0L) AS left_count", "coalesce(right_count, 0L) AS right_count")
