"""Reports over the constraint catalogs and the comparison registry.

``constraint_catalog`` and ``constraint_columns`` are dumps of the source databases'
constraint metadata, one per connection; ``compare_registry`` holds the named
comparison definitions as loaded.  These reports find the declared primary keys,
audit them between connections, resolve the key of every definition and validate
the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators.keys import audit_declared_keys, declared_keys, resolve_keys, single_side_duplicates
from parity.plans.lake import read_table
from parity.sources.registry import quarantine, valid_definitions, validate_registry
from parity.sources.storage import new_version, scratch

LEFT_CATALOG_CONNECTION = "core_prod"
RIGHT_CATALOG_CONNECTION = "core_uat"


def _catalog(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "constraint_catalog"), read_table(spark, root, "constraint_columns")


# ---------------------------------------------------------------- reference SQL
DECLARED_KEY_DISCOVERY_SQL = """
WITH pk AS (SELECT DISTINCT connection_id, owner, constraint_name, table_name FROM constraint_catalog WHERE constraint_type = 'P'),
cols AS (SELECT connection_id, owner, constraint_name, column_name, min(position) AS position
         FROM constraint_columns GROUP BY ALL)
SELECT pk.connection_id, pk.owner, pk.table_name, pk.constraint_name,
  list(cols.column_name ORDER BY cols.position, cols.column_name) AS key_columns
FROM pk JOIN cols USING (connection_id, owner, constraint_name)
GROUP BY ALL"""

CATALOG_KEY_AUDIT_SQL = f"""
WITH dk AS ({DECLARED_KEY_DISCOVERY_SQL}),
t AS (SELECT DISTINCT owner, table_name FROM constraint_catalog WHERE connection_id IN ('core_prod', 'core_uat')),
x AS (SELECT t.owner, t.table_name, l.key_columns AS left_key, r.key_columns AS right_key
      FROM t LEFT JOIN dk l ON l.connection_id = 'core_prod' AND l.owner = t.owner AND l.table_name = t.table_name
             LEFT JOIN dk r ON r.connection_id = 'core_uat' AND r.owner = t.owner AND r.table_name = t.table_name)
SELECT owner, table_name, left_key, right_key,
  CASE WHEN left_key IS NULL THEN 'missing'
       WHEN right_key IS NULL OR left_key IS DISTINCT FROM right_key THEN 'mismatch'
       ELSE 'discovered' END AS outcome
FROM x"""

_SQL_BLANK = "regexp_full_match(coalesce({x}, ''), '\\s*')"

REGISTRY_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM compare_registry),
r AS (SELECT name, list_filter([
    CASE WHEN NOT regexp_full_match(name, '[A-Za-z0-9_.-]+') OR name IN ('.', '..') THEN 'bad_name' END,
    CASE WHEN {" OR ".join(_SQL_BLANK.format(x=c) for c in ("left_connection", "left_schema", "left_table", "right_connection", "right_schema", "right_table"))}
         THEN 'blank_source' END,
    CASE WHEN coalesce(list_bool_or(list_transform(primary_key, lambda x: x IS NULL OR {_SQL_BLANK.format(x="x")})), false)
         THEN 'blank_key_column' END,
    CASE WHEN coalesce(list_bool_or(list_transform(exclude_columns, lambda x: x IS NULL OR {_SQL_BLANK.format(x="x")})), false)
         THEN 'blank_exclude_column' END,
    CASE WHEN isnan(numeric_tolerance) OR isinf(numeric_tolerance) OR numeric_tolerance < 0 THEN 'bad_tolerance' END,
    CASE WHEN detail_row_limit < 1 THEN 'bad_row_limit' END], lambda x: x IS NOT NULL) AS reasons FROM d),
g AS (SELECT name, count(*) AS versions, flatten(list(reasons)) AS reasons FROM r GROUP BY name),
v AS (SELECT name, list_sort(list_distinct(CASE WHEN versions > 1 THEN list_append(reasons, 'conflicting_definition')
                                          ELSE reasons END)) AS reasons FROM g)
SELECT name, len(reasons) = 0 AS valid, reasons FROM v"""

KEY_RESOLUTION_SQL = f"""
WITH val AS ({REGISTRY_VALIDATION_SQL}),
d AS (SELECT DISTINCT r.* FROM compare_registry r JOIN val USING (name) WHERE val.valid),
dk AS ({DECLARED_KEY_DISCOVERY_SQL}),
x AS (SELECT d.name, d.primary_key, l.key_columns AS left_key, rk.key_columns AS right_key FROM d
  LEFT JOIN dk l ON l.connection_id = d.left_connection AND l.owner = upper(d.left_schema) AND l.table_name = upper(d.left_table)
  LEFT JOIN dk rk ON rk.connection_id = d.right_connection AND rk.owner = upper(d.right_schema) AND rk.table_name = upper(d.right_table))
SELECT name,
  CASE WHEN len(coalesce(primary_key, [])) > 0 THEN 'configured' WHEN left_key IS NULL THEN 'missing'
       WHEN right_key IS NULL OR left_key IS DISTINCT FROM right_key THEN 'mismatch' ELSE 'discovered' END AS outcome,
  CASE WHEN len(coalesce(primary_key, [])) > 0 THEN primary_key
       WHEN left_key IS NOT NULL AND right_key IS NOT NULL AND left_key IS NOT DISTINCT FROM right_key THEN left_key END AS key
FROM x"""

DUPLICATE_KEY_CHECK_CATALOG_SQL = """
SELECT connection_id, owner, constraint_name, CAST(count(*) AS BIGINT) AS row_count
FROM constraint_catalog GROUP BY ALL HAVING count(*) > 1"""


# ---------------------------------------------------------------- reports
def declared_key_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Declared primary key of every table in the catalogs, columns in constraint order."""
    return declared_keys(*_catalog(spark, root))


def catalog_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys of every table compared between the core_prod and core_uat catalogs."""
    return audit_declared_keys(*_catalog(spark, root), LEFT_CATALOG_CONNECTION, RIGHT_CATALOG_CONNECTION)


def duplicate_key_check_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Constraint identities ``(connection_id, owner, constraint_name)`` found on several catalog rows."""
    catalog, _ = _catalog(spark, root)
    return single_side_duplicates(catalog, ["connection_id", "owner", "constraint_name"])


def registry_validation(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """``name, valid, reasons`` for every distinct registry name.

    Invalid definitions are also written, with their reasons, to a fresh folder under
    ``quarantine_root`` (by default under the session's shared work folder).
    """
    registry = read_table(spark, root, "compare_registry")
    target = new_version(quarantine_root or scratch(spark, "quarantine"))
    quarantine(registry).write.mode("errorifexists").parquet(target)
    return validate_registry(registry)


def key_resolution(spark: SparkSession, root: str) -> DataFrame:
    """``name, outcome, key`` for every valid registry definition."""
    registry = read_table(spark, root, "compare_registry")
    return resolve_keys(valid_definitions(registry), *_catalog(spark, root))


def propose_definitions(registry: DataFrame, catalog: DataFrame, columns: DataFrame, left: str, right: str) -> DataFrame:
    """A definition for every table that both connections declare with one key and none compares yet.

    Only valid definitions count, with the two connections in this order and the table on
    both sides, in any case. Names are built from owner and table, with a digest that
    keeps them unique; added to the registry, the proposals leave nothing to propose.
    """
    ready = audit_declared_keys(catalog, columns, left, right).where("outcome = 'discovered'")
    covered = valid_definitions(registry).where((F.col("left_connection") == left) & (F.col("right_connection") == right)).selectExpr(
        "upper(left_schema) as _owner", "upper(left_table) as _table", "upper(right_schema) as _owner2", "upper(right_table) as _table2"
    ).where("_owner = _owner2 and _table = _table2").select("_owner", "_table").distinct()
    open_ = ready.join(covered, F.expr("upper(owner) = _owner and upper(table_name) = _table"), "left_anti")
    plain, full = "regexp_replace(lower(concat_ws('.', owner, table_name)), '[^a-z0-9_.-]', '_')", "sha2(concat_ws('\\n', owner, table_name), 256)"
    named = open_.selectExpr("*", f"concat({plain}, '-', left({full}, 12)) as _short", f"concat({plain}, '-', {full}) as _long")
    taken = registry.select(F.col("name").alias("_short"), F.lit(True).alias("_taken")).distinct()
    return named.join(taken, "_short", "left").select(
        F.expr("if(_taken, _long, _short)").alias("name"), F.lit(left).alias("left_connection"), F.col("owner").alias("left_schema"), F.col("table_name").alias("left_table"),
        F.lit(right).alias("right_connection"), F.col("owner").alias("right_schema"), F.col("table_name").alias("right_table"), F.col("left_key").alias("primary_key"))


def registry_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Definitions that the registry lacks for tables declared alike in core_prod and core_uat."""
    return propose_definitions(read_table(spark, root, "compare_registry"), *_catalog(spark, root), LEFT_CATALOG_CONNECTION, RIGHT_CATALOG_CONNECTION)
