"""The registry of named comparisons, as a table with one row per loaded definition.

``validate_registry`` checks every definition against the definition rules in one
Spark job and reports, per distinct name, whether it is valid and why not.  Identical
repeated rows count once; a name whose rows differ is a conflicting definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.spec import NAME_PATTERN

REGISTRY_COLUMNS = (
    "name", "description", "left_connection", "left_schema", "left_table",
    "right_connection", "right_schema", "right_table", "primary_key", "exclude_columns",
    "trim_strings", "case_sensitive", "numeric_tolerance", "detail_row_limit",
)

SOURCE_FIELDS = ("left_connection", "left_schema", "left_table", "right_connection", "right_schema", "right_table")

# Reason codes, reported in sorted order.
REASONS = (
    "bad_name", "bad_row_limit", "bad_tolerance", "blank_exclude_column",
    "blank_key_column", "blank_source", "conflicting_definition",
)

# Empty, or only white space (including Unicode space separators).
_BLANK = r"^[\s\p{Z}]*$"


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(_BLANK)


def _has_blank_entry(arr: Column) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x.isNull() | x.rlike(_BLANK)), F.lit(False))


def row_reasons() -> Column:
    """Array of reason codes that apply to one registry row (conflicts excluded)."""
    name = F.col("name")
    bad_name = name.isNull() | ~name.rlike(rf"\A(?:{NAME_PATTERN})\z") | name.isin(".", "..")
    blank_source = F.lit(False)
    for f in SOURCE_FIELDS:
        blank_source = blank_source | _blank(F.col(f))
    tol = F.col("numeric_tolerance")
    bad_tol = tol.isNotNull() & (F.isnan(tol) | (F.abs(tol) == F.lit(float("inf"))) | (tol < 0))
    bad_limit = F.col("detail_row_limit").isNotNull() & (F.col("detail_row_limit") < 1)
    checks = [
        ("bad_name", bad_name),
        ("blank_source", blank_source),
        ("blank_key_column", _has_blank_entry(F.col("primary_key"))),
        ("blank_exclude_column", _has_blank_entry(F.col("exclude_columns"))),
        ("bad_tolerance", bad_tol),
        ("bad_row_limit", bad_limit),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())


def distinct_definitions(registry: DataFrame) -> DataFrame:
    """Registry rows with exact repeats removed."""
    return registry.select(*REGISTRY_COLUMNS).dropDuplicates()


def validate_registry(registry: DataFrame) -> DataFrame:
    """``name, valid, reasons`` per distinct name; ``reasons`` sorted, empty when valid.

    Every step combines map-side: distinct rows are counted per name, and reasons are
    de-duplicated per name before they are gathered (at most one of each code), so a
    name repeated on a large share of the rows never gathers its rows in one task.
    """
    rows = distinct_definitions(registry)
    versions = rows.groupBy("name").agg(F.count(F.lit(1)).alias("_versions"))
    reasons = (
        rows.select("name", F.explode(row_reasons()).alias("_reason"))
        .dropDuplicates()
        .groupBy("name")
        .agg(F.collect_set("_reason").alias("_reasons"))
    )
    per_name = versions.join(reasons, "name", "left")
    found = F.coalesce(F.col("_reasons"), F.array().cast("array<string>"))
    all_reasons = F.array_sort(
        F.when(F.col("_versions") > 1, F.array_union(found, F.array(F.lit("conflicting_definition")))).otherwise(found)
    )
    return per_name.select("name", (F.size(all_reasons) == 0).alias("valid"), all_reasons.alias("reasons"))


def valid_definitions(registry: DataFrame) -> DataFrame:
    """The single definition row of every valid name."""
    v = validate_registry(registry).where("valid").select("name")
    return distinct_definitions(registry).join(v, "name", "left_semi")


def quarantine(registry: DataFrame) -> DataFrame:
    """Rows of invalid names, with their reasons, ready to be written aside."""
    v = validate_registry(registry).where(~F.col("valid")).select("name", "reasons")
    return distinct_definitions(registry).join(v, "name", "inner")
