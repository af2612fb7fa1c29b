"""Reading the tables of a Parquet lake folder, and the comparisons defined over them.

The general-ledger extracts (``ledger_left``, the system of record, and
``ledger_right``, its replica) and the end-of-day positions (``position_left`` and
``position_right``) are compared under the definitions below, which mirror the
registry entries of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parity.sources.scan import LakeConnection, SourceCatalog
from parity.spec import Rules

LAKE_CONNECTION = "lake"

LEDGER_KEY = ("entry_id",)
LEDGER_EXCLUDE = ("updated_at",)
# ledger_daily: trim on, case-sensitive, no tolerance.
LEDGER_DAILY_RULES = Rules()
# ledger_relaxed: trimmed, case-insensitive text and an absolute tolerance of 0.0001.
LEDGER_RELAXED_RULES = Rules(trim_strings=True, case_sensitive=False, numeric_tolerance=0.0001)
# ledger_strict: no trimming, case-sensitive, no tolerance, no exclusions.
LEDGER_STRICT_RULES = Rules(trim_strings=False)

POSITION_KEY = ("book_code", "instrument_id", "as_of_date")
# positions_eod: trim on, case-sensitive, absolute tolerance 0.01 on numbers.
POSITION_RULES = Rules(trim_strings=True, case_sensitive=True, numeric_tolerance=0.01)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lake_sources(root: str) -> SourceCatalog:
    """Source catalog with the lake folder as connection ``lake``."""
    return SourceCatalog({LAKE_CONNECTION: LakeConnection(root)})


def ledger_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "ledger_left"), read_table(spark, root, "ledger_right")


def position_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "position_left"), read_table(spark, root, "position_right")
