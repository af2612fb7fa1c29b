"""Results that must hold however files are split, rows are renumbered and types differ."""

from decimal import Decimal

from parity.operators.compare import Comparison
from parity.operators.limits import apply_cut, cut_for, file_counts
from parity.operators.schema import schema_alignment
from parity.sources.registry import row_reasons
from parity.spec import Rules


def test_cap_holds_when_the_files_are_split_anew(spark, tmp_path):
    spark.range(30_000).repartition(3).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    cut = cut_for(file_counts(rows), 17_000)
    spark.conf.set("spark.sql.files.minPartitionNum", "40")
    try:
        assert apply_cut(spark.read.parquet(str(tmp_path / "rows")), cut).distinct().count() == 17_000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_wide_decimals_differ_in_their_last_places(spark):
    left, right = (spark.createDataFrame([(1, Decimal(x))], "id int, v decimal(38,10)") for x in ("1.0000000001", "1.0000000002"))
    assert Comparison(left, right, ["id"], rules=Rules(numeric_tolerance=0)).status_counts().first()["different"] == 1


def test_incompatible_columns_are_reported(spark):
    left, right = spark.createDataFrame([(1, "a")], "id int, v string"), spark.createDataFrame([(1, 2)], "id int, v int")
    found = {r["column"]: r["compatible"] for r in schema_alignment(spark, left, right, ["id"]).collect()}
    assert found == {"id": True, "v": False}


def test_names_with_a_final_line_break_are_invalid(spark):
    fields = ", ".join(f"'x' as {side}_{part}" for side in ("left", "right") for part in ("connection", "schema", "table"))
    rows = spark.sql(f"select explode(array('good', 'good\\n')) as name, {fields}, array('id') as primary_key, "
                     "array('') as exclude_columns, 0D as numeric_tolerance, 1L as detail_row_limit")
    found = {r["name"]: list(r["reasons"]) for r in rows.select("name", row_reasons().alias("reasons")).collect()}
    assert "bad_name" in found["good\n"] and "bad_name" not in found["good"]
