"""Position and catalog reports against their reference SQL, run by DuckDB."""

import pytest

from parity.plans import catalog
from tests.rows import assert_same_rows, duck_rows, spark_rows

POSITION_TABLES = ("position_left", "position_right")
CATALOG_TABLES = ("constraint_catalog", "constraint_columns", "compare_registry")

CASES = [
    (catalog.declared_key_discovery, catalog.DECLARED_KEY_DISCOVERY_SQL, CATALOG_TABLES),
    (catalog.catalog_key_audit, catalog.CATALOG_KEY_AUDIT_SQL, CATALOG_TABLES),
    (catalog.duplicate_key_check_catalog, catalog.DUPLICATE_KEY_CHECK_CATALOG_SQL, CATALOG_TABLES),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[q.__name__ for q, _, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql, tables):
    assert_same_rows(spark_rows(query(spark, sf001)), duck_rows(sql, sf001, tables))


REGISTRY_CASES = [
    (catalog.registry_validation, catalog.REGISTRY_VALIDATION_SQL),
    (catalog.key_resolution, catalog.KEY_RESOLUTION_SQL),
]


@pytest.mark.parametrize("query,sql", REGISTRY_CASES, ids=[q.__name__ for q, _ in REGISTRY_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registry_reports_match_reference_sql(spark, data_dir, folder, query, sql):
    import os

    root = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(sql, root, CATALOG_TABLES))
