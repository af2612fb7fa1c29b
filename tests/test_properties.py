"""Laws of the comparison, checked on random small tables, and the shape of its plans."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parity.operators.compare import Comparison
from parity.spec import Rules

SCHEMA = "ID bigint, NAME string, AMT double"

names = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "a\t", "b", "", "  ", "İx", "ix"]))
amounts = st.one_of(st.none(), st.sampled_from([0.0, 0.005, 1.0, 1.004, 1.02, -3.5]))
tables = st.dictionaries(st.one_of(st.none(), st.integers(0, 12)), st.tuples(names, amounts), max_size=10)

RULES = [
    Rules(trim_strings=False),
    Rules(),
    Rules(case_sensitive=False),
    Rules(case_sensitive=False, numeric_tolerance=0.01),
]


def frame(spark, table):
    return spark.createDataFrame([(k, n, a) for k, (n, a) in table.items()], SCHEMA)


def counts(c):
    r = c.status_counts().first()
    return r["matching"], r["different"], r["left_only"], r["right_only"], r["left_total"], r["right_total"]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=tables, right=tables)
def test_laws(spark, left, right):
    lf, rf = frame(spark, left), frame(spark, right)
    c = Comparison(lf, rf, ["ID"])
    m, d, lo, ro, lt, rt = counts(c)
    # Totals equal the input row counts.
    assert (lt, rt) == (len(left), len(right))
    # Swapping sides swaps the one-sided counts.
    assert counts(Comparison(rf, lf, ["ID"]))[:4] == (m, d, ro, lo)
    # A table matches itself.
    assert counts(Comparison(lf, lf, ["ID"]))[:4] == (len(left), 0, 0, 0)
    # Loosening a rule never adds differences.
    diffs = [counts(Comparison(lf, rf, ["ID"], rules=r))[1] for r in RULES]
    assert diffs == sorted(diffs, reverse=True)
    # Long-form differences agree with the per-column counts.
    long = {r["column"]: r["count"] for r in c.all_column_differences().groupBy("column").count().collect()}
    assert long == {r["column"]: r["difference_count"] for r in c.changed_column_counts().collect()}
    # Repartitioning the inputs changes nothing.
    assert counts(Comparison(lf.repartition(3), rf.repartition(5), ["ID"])) == (m, d, lo, ro, lt, rt)


def test_summary_plan_has_one_join_and_no_python(spark):
    left = spark.range(100).select(F.col("id").alias("ID"), F.lit("x").alias("NAME"), F.lit(1.0).alias("AMT"))
    c = Comparison(left, left, ["ID"], check_unique=False)
    plan = c.status_counts()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    from parity.plans import ledger

    c = ledger.daily(spark, sf001)
    plan = c.status_counts()._jdf.queryExecution().executedPlan().toString()
    assert "updated_at" not in plan and "legacy_gl_code" not in plan and "replica_loaded_at" not in plan
