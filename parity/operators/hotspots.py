"""Find the combinations of attribute values in which a comparison's exceptions concentrate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.functions.predicates import sql_ident, sql_string
from parity.operators.compare import Comparison

WORDS = 1 << 20


def _group(count: int, of: str, of_set: str) -> str:
    """The identity of a group: its set of attributes, and their values."""
    values = ", ".join(f"'_v{i}', if({of_set} & {1 << i} = 0, null, {of}_v{i})" for i in range(count))
    return f"named_struct('attributes', {of_set}, {values})"


def entries_in(entries: DataFrame, found: DataFrame, count: int) -> DataFrame:
    """The entries, once for each set of their ``count`` attributes (``_set``) that gives one of the groups found.

    Every wider group of a group found must be found, too. One bit stands for the hash of
    each, in a table of bounded size that all tasks can hold, so a few other groups may
    pass by chance, each with all its entries.
    """
    bit = "cast(shiftrightunsigned(_hash, 58) AS int)"
    table = found.selectExpr("xxhash64(group) AS _hash").groupBy(F.expr(f"_hash & {WORDS - 1}").alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")).checkpoint()
    sets = entries.withColumn("_set", F.lit(0))
    for i in range(count):
        sets = sets.withColumn("_set", F.explode(F.expr(f"array(_set, _set | {1 << i})"))).withColumn("_hash", F.expr(f"xxhash64({_group(count, '', '_set')})"))
        sets = sets.join(F.broadcast(table), F.expr(f"_hash & {WORDS - 1} = _word")).where(f"getbit(_bits, {bit}) = 1").drop("_hash", "_word", "_bits")
    return sets


def exception_hotspots(comparison: Comparison, attributes: dict[str, Column], least: int = 30, times: int = 2) -> DataFrame:
    """``attributes, <each attribute>, entries, exceptions`` of every hotspot.

    ``attributes`` maps names to expressions over the compared columns, which are taken
    from the left row, or from the right one where there is no left one. A group is all
    entries with the same values in a set of attributes. It is a hotspot when it has at
    least ``least`` exceptions (entries that do not match) and its share of exceptions is
    at least ``times`` that of all entries and of every group given by only some of its values.

    The exceptions are counted first, as there are far fewer of them than entries. All
    entries are then counted only in groups with enough exceptions, so most entries take
    part in few groups.
    """
    names = list(attributes)
    a = comparison.aligned()
    both = [c for c in comparison.plan.left_index if c in comparison.plan.right_index and c not in comparison.key]
    row = a.select(
        (F.col("_status") != "matching").alias("_exception"),
        *[F.when(F.col("_lp"), F.col(comparison._l(c))).otherwise(F.col(comparison._r(c))).alias(c) for c in both])
    entries = row.select("_exception", *[value.alias(f"_v{i}") for i, value in enumerate(attributes.values())]).checkpoint()

    failed = entries.where("_exception")
    marked = failed.withColumn("_often", F.lit(0))
    for i in range(len(names)):
        often = failed.groupBy(F.col(f"_v{i}").alias("_value")).count().where(f"count >= {least}").select("_value", F.lit(1 << i).alias("_bit"))
        marked = marked.join(often, F.expr(f"_v{i} <=> _value"), "left").withColumn("_often", F.expr("_often + coalesce(_bit, 0)")).drop("_value", "_bit")

    sets = marked.withColumn("_set", F.explode(F.expr(f"filter(sequence(0, {(1 << len(names)) - 1}), s -> s & _often = s)")))
    found = sets.groupBy(F.expr(_group(len(names), "", "_set")).alias("group")).count().where(f"count >= {least} OR group.attributes = 0")
    sets = entries_in(entries, found, len(names))
    groups = (
        sets.groupBy(F.expr(_group(len(names), "", "_set")).alias("group")).agg(F.count("*").alias("entries"), F.count_if("_exception").alias("exceptions"))
        .where(f"exceptions >= {least} OR group.attributes = 0").checkpoint()
    )
    wider = groups.selectExpr("group AS part", "entries AS part_entries", "exceptions AS part_exceptions")
    # Whole numbers: shares are compared without rounding.
    dense = "cast(exceptions AS decimal(18, 0)) * cast(part_entries AS decimal(18, 0)) >= {} * (cast(part_exceptions AS decimal(18, 0)) * cast(entries AS decimal(18, 0)))".format(times)
    # Few groups exceed all entries; only these are compared with their parts.
    above = groups.where("group.attributes > 0").join(F.broadcast(wider.where("part.attributes = 0").drop("part")), F.expr(dense)).select(*groups.columns)
    parts = above.withColumn(
        "_part", F.explode(F.expr("filter(sequence(0, group.attributes - 1), s -> s & group.attributes = s)"))).withColumn("part", F.expr(_group(len(names), "group.", "_part")))
    hot = parts.join(wider, "part").groupBy("group", "entries", "exceptions").agg(F.expr(f"bool_and({dense})").alias("hot")).where("hot")
    listed = ", ".join(f"if(group.attributes & {1 << i} = 0, null, {sql_string(c)})" for i, c in enumerate(names))
    return hot.selectExpr(f"array_compact(array({listed})) AS attributes", *[f"group._v{i} AS {sql_ident(c)}" for i, c in enumerate(names)], "entries", "exceptions")
