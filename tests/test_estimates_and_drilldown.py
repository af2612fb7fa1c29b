"""Range-summary drill-down and sample estimates against exact answers."""

from parity.operators import approx
from parity.operators.compare import Comparison
from parity.plans import ledger
from tests.rows import duck_rows, spark_rows


def test_drilldown_finds_exactly_the_disagreeing_entries(spark, sf001):
    got = ledger.bucket_checksum_drilldown(spark, sf001)
    rounds = {r["rounds"] for r in got.select("rounds").distinct().collect()}
    assert len(rounds) == 1 and rounds.pop() >= 1
    expected = duck_rows(ledger.BUCKET_CHECKSUM_DRILLDOWN_SQL, sf001, ("ledger_left", "ledger_right"))
    assert spark_rows(got.select("entry_id", "status")) == expected


def test_estimates_are_exact_on_small_tables(spark, sf001):
    exact = ledger.status_counts(spark, sf001).first()
    est = ledger.approx_status_counts(spark, sf001).first()
    for k in ("matching", "different", "left_only", "right_only", "left_total", "right_total"):
        assert abs(est[k] - exact[k]) <= max(0.01 * exact[k], 0.001 * (exact["left_total"] + exact["right_total"]))
    overlap = ledger.approx_key_overlap(spark, sf001).first()
    assert abs(overlap["shared_keys"] - (exact["matching"] + exact["different"])) <= 0.02 * overlap["shared_keys"]
    cols = {r["column"]: r["estimated_count"] for r in ledger.approx_changed_column_counts(spark, sf001).collect()}
    truth = {r["column"]: r["difference_count"] for r in ledger.changed_column_counts(spark, sf001).collect()}
    assert set(cols) == set(truth) and all(abs(cols[c] - truth[c]) <= 0.1 * truth[c] for c in truth)


def test_sampled_estimates_stay_within_bounds(spark):
    # Made-up replica: every 10th key changed, every 50th missing on the right.
    n = 60_000
    left = spark.range(n).selectExpr("id AS K", "CAST(id % 97 AS string) AS V")
    right = spark.range(n).where("id % 50 <> 7").selectExpr("id AS K", "CASE WHEN id % 10 = 3 THEN 'x' ELSE CAST(id % 97 AS string) END AS V")
    exact = Comparison(left, right, ["K"]).status_counts().first()
    est = approx.estimate_status_counts(left, right, ["K"], absolute_share=0.02, sigmas=3.0).first()
    for k in ("matching", "different", "left_only", "right_only"):
        assert abs(est[k] - exact[k]) <= max(0.01 * exact[k], 0.02 * 2 * n)
    rate = approx.estimate_match_rate(left, right, ["K"], half_width=0.05, seed=3).first()
    truth = exact["matching"] / (exact["matching"] + exact["different"] + exact["left_only"] + exact["right_only"])
    assert rate["sampled_keys"] < n and rate["margin"] <= 0.05
    assert abs(rate["estimated_rate"] - truth) <= 0.05
    again = approx.estimate_match_rate(left, right, ["K"], half_width=0.05, seed=3).first()
    assert tuple(again) == tuple(rate)
from hypothesis import strategies as st

_values = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "A"]))
_tables = st.dictionaries(st.one_of(st.none(), st.integers(0, 40)), st.tuples(_values, _values), max_size=25)


def test_key_overlap_with_few_shared_keys_is_exact(spark):
    left = spark.range(0, 200_000).selectExpr("id AS K")
    right = spark.range(199_990, 400_000).selectExpr("id AS K")
    row = approx.estimate_key_overlap(left, right, ["K"]).first()
    assert row["shared_keys"] == 10.0
    assert abs(row["left_keys"] - 200_000) <= 0.02 * 200_000
