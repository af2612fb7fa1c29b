"""Reports of the general-ledger reconciliation (``ledger_left`` against ``ledger_right``).

Each public function takes a session and the lake folder and returns a lazy
``DataFrame``.  The ``*_SQL`` constants state the same results in plain SQL over the
two tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.operators import approx, breakdowns, hotspots
from parity.operators.drilldown import drilldown
from parity.operators.breakdowns import utc_date
from parity.operators.causes import difference_causes as causes_of
from parity.operators.compare import Comparison, metrics_columns
from parity.operators.repair import repair
from parity.operators.schema import comparable_columns as comparable_columns_of
from parity.operators.schema import schema_alignment as schema_alignment_of
from parity.plans.lake import (
    LEDGER_DAILY_RULES,
    LEDGER_EXCLUDE,
    LEDGER_KEY,
    LEDGER_RELAXED_RULES,
    ledger_sides,
)
from parity.sources import storage
from parity.spec import Rules


def daily(spark: SparkSession, root: str) -> Comparison:
    """The ledger_daily comparison: key entry_id, updated_at excluded, default rules."""
    left, right = ledger_sides(spark, root)
    return Comparison(left, right, LEDGER_KEY, exclude=LEDGER_EXCLUDE, rules=LEDGER_DAILY_RULES)


def relaxed(spark: SparkSession, root: str) -> Comparison:
    """The ledger_relaxed comparison: trimmed, case-insensitive text, tolerance 0.0001."""
    left, right = ledger_sides(spark, root)
    return Comparison(left, right, LEDGER_KEY, exclude=LEDGER_EXCLUDE, rules=LEDGER_RELAXED_RULES)


# ---------------------------------------------------------------- reference SQL
# Blank characters removed by the trim rule (see parity.functions.predicates.BLANKS),
# as DuckDB code points.
SQL_BLANKS = (
    "chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || "
    "chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8239) || chr(8287) || chr(12288)"
)


def _sql_trim(x: str) -> str:
    return f"trim({x}, {SQL_BLANKS})"


def _sql_fold(x: str) -> str:
    return f"lower({x})"


LEDGER_TEXT = ("branch_code", "currency", "status", "memo", "counterparty")
LEDGER_NUMERIC = ("account_id", "amount", "fx_rate")
LEDGER_COMPARED = ("account_id", "branch_code", "currency", "amount", "fx_rate", "posted_at", "value_date",
                   "status", "memo", "counterparty", "tags")


def _sql_differs(col: str, trim: bool, case_sensitive: bool, tolerance: str | None) -> str:
    l, r = f"l.{col}", f"r.{col}"
    if col in LEDGER_NUMERIC and tolerance is not None:
        return f"(NOT ({l} IS NOT DISTINCT FROM {r} OR COALESCE(abs({l} - {r}) <= {tolerance}, FALSE)))"
    if col in LEDGER_TEXT:
        if trim:
            l, r = _sql_trim(l), _sql_trim(r)
        if not case_sensitive:
            l, r = _sql_fold(l), _sql_fold(r)
    return f"({l} IS DISTINCT FROM {r})"


def _sql_aligned(trim=True, case_sensitive=True, tolerance=None, compared=LEDGER_COMPARED) -> str:
    flags = ",\n".join(
        f"  (l._lp IS NOT NULL AND r._rp IS NOT NULL AND {_sql_differs(c, trim, case_sensitive, tolerance)}) AS d_{c}"
        for c in compared
    )
    any_diff = " OR ".join(f"d_{c}" for c in compared)
    return f"""
WITH j AS (
SELECT COALESCE(l.entry_id, r.entry_id) AS entry_id,
  l._lp IS NOT NULL AS in_l, r._rp IS NOT NULL AS in_r,
  l.account_id AS l_account_id, r.account_id AS r_account_id,
  l.posted_at AS l_posted_at, r.posted_at AS r_posted_at,
{flags}
FROM (SELECT *, TRUE AS _lp FROM ledger_left) l
FULL OUTER JOIN (SELECT *, TRUE AS _rp FROM ledger_right) r ON l.entry_id IS NOT DISTINCT FROM r.entry_id
), s AS (
SELECT *, CASE WHEN NOT in_l THEN 'right_only' WHEN NOT in_r THEN 'left_only'
  WHEN {any_diff} THEN 'different' ELSE 'matching' END AS status
FROM j
)"""


LEDGER_DAILY_ALIGNED_SQL = _sql_aligned()

ROW_STATUS_SQL = LEDGER_DAILY_ALIGNED_SQL + "\nSELECT entry_id, status FROM s"

STATUS_COUNTS_SQL = LEDGER_DAILY_ALIGNED_SQL + """
SELECT CAST(count(*) FILTER (WHERE status = 'matching') AS BIGINT) AS matching,
  CAST(count(*) FILTER (WHERE status = 'different') AS BIGINT) AS different,
  CAST(count(*) FILTER (WHERE status = 'left_only') AS BIGINT) AS left_only,
  CAST(count(*) FILTER (WHERE status = 'right_only') AS BIGINT) AS right_only,
  CAST(count(*) FILTER (WHERE status <> 'right_only') AS BIGINT) AS left_total,
  CAST(count(*) FILTER (WHERE status <> 'left_only') AS BIGINT) AS right_total
FROM s"""

CHANGED_COLUMN_COUNTS_SQL = LEDGER_DAILY_ALIGNED_SQL + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {i + 1} AS ordinal, CAST(count(*) FILTER (WHERE d_{c}) AS BIGINT) AS difference_count FROM s"
    for i, c in enumerate(LEDGER_COMPARED)
) + "\n) WHERE difference_count > 0"

STATUS_BY_ACCOUNT_SQL = LEDGER_DAILY_ALIGNED_SQL + """
SELECT CASE WHEN in_l THEN l_account_id ELSE r_account_id END AS account_id,
  CAST(count(*) FILTER (WHERE status = 'matching') AS BIGINT) AS matching,
  CAST(count(*) FILTER (WHERE status = 'different') AS BIGINT) AS different,
  CAST(count(*) FILTER (WHERE status = 'left_only') AS BIGINT) AS left_only,
  CAST(count(*) FILTER (WHERE status = 'right_only') AS BIGINT) AS right_only
FROM s GROUP BY 1"""

STATUS_BY_POSTING_DAY_SQL = LEDGER_DAILY_ALIGNED_SQL + """
SELECT CAST(to_timestamp(floor(epoch_us(CASE WHEN in_l THEN l_posted_at ELSE r_posted_at END) / 86400000000) * 86400) AS DATE) AS posting_day,
  CAST(count(*) FILTER (WHERE status = 'matching') AS BIGINT) AS matching,
  CAST(count(*) FILTER (WHERE status = 'different') AS BIGINT) AS different,
  CAST(count(*) FILTER (WHERE status = 'left_only') AS BIGINT) AS left_only,
  CAST(count(*) FILTER (WHERE status = 'right_only') AS BIGINT) AS right_only
FROM s GROUP BY 1"""

CHANGED_COLUMN_PATTERNS_SQL = LEDGER_DAILY_ALIGNED_SQL + """
SELECT changed_columns, CAST(count(*) AS BIGINT) AS entry_count FROM (
  SELECT list_filter([""" + ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in LEDGER_COMPARED) + """], lambda x: x IS NOT NULL) AS changed_columns
  FROM s WHERE status = 'different') GROUP BY 1"""

RULE_SET_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({_sql_aligned(trim, cs, tol)}
SELECT '{name}' AS rule_set,
  CAST(count(*) FILTER (WHERE status = 'matching') AS BIGINT) AS matching,
  CAST(count(*) FILTER (WHERE status = 'different') AS BIGINT) AS different,
  CAST(count(*) FILTER (WHERE status = 'left_only') AS BIGINT) AS left_only,
  CAST(count(*) FILTER (WHERE status = 'right_only') AS BIGINT) AS right_only
FROM s)"""
    for name, trim, cs, tol in (
        ("strict", False, True, None), ("default", True, True, None),
        ("nocase", True, False, None), ("all", True, False, "0.0001"),
    )
)

COMPARISON_VERDICT_SQL = LEDGER_DAILY_ALIGNED_SQL + """
SELECT 'ledger_daily' AS comparison,
  CASE WHEN count(*) FILTER (WHERE status <> 'matching') = 0 THEN 'MATCH' ELSE 'DIFFERENCES FOUND' END AS verdict FROM s
UNION ALL SELECT 'ledger_left_self', 'MATCH'"""

LEFT_ONLY_ROWS_SQL = """
SELECT l.* FROM ledger_left l
WHERE NOT EXISTS (SELECT 1 FROM ledger_right r WHERE r.entry_id IS NOT DISTINCT FROM l.entry_id)"""

RIGHT_ONLY_ROWS_SQL = """
SELECT r.* FROM ledger_right r
WHERE NOT EXISTS (SELECT 1 FROM ledger_left l WHERE l.entry_id IS NOT DISTINCT FROM r.entry_id)"""

COLUMN_DIFFERENCES_SQL = f"""
SELECT l.entry_id, l.memo AS left_value, r.memo AS right_value
FROM ledger_left l JOIN ledger_right r ON l.entry_id IS NOT DISTINCT FROM r.entry_id
WHERE {_sql_trim('l.memo')} IS DISTINCT FROM {_sql_trim('r.memo')}"""

DIFF_NULL_SAFE_SQL = """
SELECT l.entry_id, l.counterparty IS DISTINCT FROM r.counterparty AS differs
FROM ledger_left l JOIN ledger_right r ON l.entry_id IS NOT DISTINCT FROM r.entry_id"""

DIFF_TRIMMED_SQL = f"""
SELECT l.entry_id, {_sql_trim('l.memo')} IS DISTINCT FROM {_sql_trim('r.memo')} AS differs
FROM ledger_left l JOIN ledger_right r ON l.entry_id IS NOT DISTINCT FROM r.entry_id"""

DIFF_CASE_INSENSITIVE_SQL = f"""
SELECT l.entry_id, lower({_sql_trim('l.memo')}) IS DISTINCT FROM lower({_sql_trim('r.memo')}) AS differs
FROM ledger_left l JOIN ledger_right r ON l.entry_id IS NOT DISTINCT FROM r.entry_id"""

DIFF_NUMERIC_TOLERANCE_SQL = """
SELECT l.entry_id,
  NOT (l.fx_rate IS NOT DISTINCT FROM r.fx_rate OR COALESCE(abs(l.fx_rate - r.fx_rate) <= 0.0001, FALSE)) AS fx_rate_differs,
  NOT (l.amount IS NOT DISTINCT FROM r.amount OR COALESCE(abs(l.amount - r.amount) <= 0.0001, FALSE)) AS amount_differs
FROM ledger_left l JOIN ledger_right r ON l.entry_id IS NOT DISTINCT FROM r.entry_id"""

DIFF_ANY_COLUMN_SQL = _sql_aligned(True, False, "0.0001") + """
SELECT entry_id, list_filter([""" + ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in LEDGER_COMPARED) + """], lambda x: x IS NOT NULL) AS changed_columns,
  status = 'different' AS any_changed
FROM s WHERE in_l AND in_r"""

COMPARABLE_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}')" for i, c in enumerate(LEDGER_COMPARED)
) + ") AS t(ordinal, \"column\")"


# ---------------------------------------------------------------- reports
def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keys per status under ledger_daily, with totals per side (one row)."""
    return daily(spark, root).status_counts()


def changed_column_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched entries whose value differs, per compared column; zero counts left out."""
    return daily(spark, root).changed_column_counts()


def row_status(spark: SparkSession, root: str) -> DataFrame:
    """``entry_id, status`` of every entry on either side under ledger_daily."""
    return daily(spark, root).row_status()


def left_only_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole left rows, all columns, whose entry_id is absent on the right."""
    return daily(spark, root).left_only_rows()


def right_only_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole right rows (late postings and the like) whose entry_id is absent on the left."""
    return daily(spark, root).right_only_rows()


def column_differences(spark: SparkSession, root: str, column: str = "memo") -> DataFrame:
    """``entry_id, left_value, right_value`` of matched entries whose ``column`` differs."""
    return daily(spark, root).column_differences(column)


def all_column_differences(spark: SparkSession, root: str) -> DataFrame:
    """Every differing cell under ledger_daily as ``entry_id, column, left_value, right_value``."""
    return daily(spark, root).all_column_differences()


def comparable_columns(spark: SparkSession, root: str) -> DataFrame:
    """``ordinal, column`` of the columns ledger_daily compares, in left-side order."""
    left, right = ledger_sides(spark, root)
    return comparable_columns_of(spark, left, right, LEDGER_KEY, LEDGER_EXCLUDE)


def schema_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Role and both types of every column of either ledger side."""
    left, right = ledger_sides(spark, root)
    return schema_alignment_of(spark, left, right, LEDGER_KEY, LEDGER_EXCLUDE)


def comparison_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of ledger_daily and of ledger_left against itself."""
    left, _ = ledger_sides(spark, root)
    self_cmp = Comparison(left, left, LEDGER_KEY)
    rows = [
        daily(spark, root).coverage_metrics().select(F.lit("ledger_daily").alias("comparison"), "verdict"),
        self_cmp.coverage_metrics().select(F.lit("ledger_left_self").alias("comparison"), "verdict"),
    ]
    return rows[0].unionByName(rows[1])


def compare_with_empty(spark: SparkSession, cases: dict) -> DataFrame:
    """Status counts, match rate and verdict for named ``(left, right)`` pairs under ledger_daily.

    ``cases`` maps a case name to its two DataFrames; either may have zero rows.
    """
    out = None
    for case, (left, right) in cases.items():
        c = Comparison(left, right, LEDGER_KEY, exclude=LEDGER_EXCLUDE, rules=LEDGER_DAILY_RULES)
        counts = c._status_row()
        m = metrics_columns(*(F.col(s) for s in ("matching", "different", "left_only", "right_only")))
        row = counts.select(
            F.lit(case).alias("case"), "matching", "different", "left_only", "right_only",
            m[7], m[8],
        )
        out = row if out is None else out.unionByName(row)
    return out


def rule_set_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Status counts under the strict, default, nocase and all rule sets, from one join."""
    left, right = ledger_sides(spark, root)
    rule_sets = {
        "strict": Rules(trim_strings=False),
        "default": Rules(),
        "nocase": Rules(case_sensitive=False),
        "all": Rules(case_sensitive=False, numeric_tolerance=0.0001),
    }
    return breakdowns.rule_set_sweep(left, right, LEDGER_KEY, rule_sets, exclude=LEDGER_EXCLUDE)


def status_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per ledger account (left account when present on the left)."""
    return breakdowns.status_by(daily(spark, root), "account_id")


def status_by_posting_day(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per UTC posting day (left posted_at when present on the left)."""
    return breakdowns.status_by(daily(spark, root), "posted_at", output="posting_day", transform=breakdowns.utc_date)


def changed_column_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Different entries grouped by the exact list of columns that changed."""
    return breakdowns.changed_column_patterns(daily(spark, root))


def diff_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """``entry_id, differs``: counterparty under exact null-safe comparison, matched entries."""
    left, right = ledger_sides(spark, root)
    c = Comparison(left, right, LEDGER_KEY, rules=Rules(trim_strings=False))
    return c.flags(["counterparty"]).withColumnRenamed("counterparty_differs", "differs")


def diff_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """``entry_id, differs``: memo after trimming blanks, case-sensitive, matched entries."""
    left, right = ledger_sides(spark, root)
    c = Comparison(left, right, LEDGER_KEY, rules=Rules(trim_strings=True))
    return c.flags(["memo"]).withColumnRenamed("memo_differs", "differs")


def diff_case_insensitive(spark: SparkSession, root: str) -> DataFrame:
    """``entry_id, differs``: memo after trimming and case folding, matched entries."""
    left, right = ledger_sides(spark, root)
    c = Comparison(left, right, LEDGER_KEY, rules=Rules(trim_strings=True, case_sensitive=False))
    return c.flags(["memo"]).withColumnRenamed("memo_differs", "differs")


def diff_numeric_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """``entry_id, fx_rate_differs, amount_differs`` under an absolute tolerance of 0.0001."""
    left, right = ledger_sides(spark, root)
    c = Comparison(left, right, LEDGER_KEY, rules=Rules(numeric_tolerance=0.0001))
    return c.flags(["fx_rate", "amount"])


def diff_any_column(spark: SparkSession, root: str) -> DataFrame:
    """``entry_id, changed_columns, any_changed`` of matched entries under ledger_relaxed."""
    return relaxed(spark, root).changed_columns_of_rows()




def bucket_checksum_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Entries not exactly equal on both sides, located by narrowing key ranges: ``entry_id, status, rounds``."""
    left, right = ledger_sides(spark, root)
    return drilldown(left, right, LEDGER_KEY, exclude=LEDGER_EXCLUDE)


def approx_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated ledger_daily status counts and match rate from a key-hash sample."""
    left, right = ledger_sides(spark, root)
    return approx.estimate_status_counts(left, right, LEDGER_KEY, exclude=LEDGER_EXCLUDE, rules=LEDGER_DAILY_RULES)


def approx_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per ledger side and shared between them."""
    left, right = ledger_sides(spark, root)
    return approx.estimate_key_overlap(left, right, LEDGER_KEY)


def approx_changed_column_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated per-column difference counts of ledger_daily."""
    left, right = ledger_sides(spark, root)
    return approx.estimate_changed_column_counts(left, right, LEDGER_KEY, exclude=LEDGER_EXCLUDE, rules=LEDGER_DAILY_RULES)


# Entries not exactly equal under exact rules (no trimming, all shared columns but updated_at).
BUCKET_CHECKSUM_DRILLDOWN_SQL = _sql_aligned(trim=False) + """
SELECT entry_id, status FROM s WHERE status <> 'matching'"""


def summary_sql(aligned: str, name: str, key: str) -> str:
    """SQL of a run's summary row from an aligned status table ``s`` and the registry entry."""
    return aligned + f"""
, c AS (SELECT count(*) FILTER (WHERE status = 'matching') AS m, count(*) FILTER (WHERE status = 'different') AS d,
  count(*) FILTER (WHERE status = 'left_only') AS lo, count(*) FILTER (WHERE status = 'right_only') AS ro FROM s),
reg AS (SELECT DISTINCT name, description, left_schema, left_table, left_connection, right_schema, right_table,
  right_connection FROM compare_registry WHERE name = '{name}')
SELECT reg.name, reg.description, reg.left_schema || '.' || reg.left_table AS left_source, reg.left_connection,
  reg.right_schema || '.' || reg.right_table AS right_source, reg.right_connection, '{key}' AS primary_key,
  CAST(m + d + lo AS BIGINT) AS left_total, CAST(m + d + ro AS BIGINT) AS right_total,
  CAST(m + d AS BIGINT) AS matched_keys, CAST(m AS BIGINT) AS exact_matches, CAST(d AS BIGINT) AS changed_rows,
  CAST(lo AS BIGINT) AS left_only, CAST(ro AS BIGINT) AS right_only,
  CASE WHEN m + d + lo + ro = 0 THEN 1.0 ELSE m / (m + d + lo + ro) END AS exact_match_rate,
  CASE WHEN d + lo + ro = 0 THEN 'MATCH' ELSE 'DIFFERENCES FOUND' END AS verdict
FROM c, reg"""


RECONCILE_LEDGER_DAILY_SQL = summary_sql(LEDGER_DAILY_ALIGNED_SQL, "ledger_daily", "entry_id")
RECONCILE_LEDGER_RELAXED_SQL = summary_sql(_sql_aligned(True, False, "0.0001"), "ledger_relaxed", "entry_id")
RECONCILE_LEDGER_STRICT_SQL = summary_sql(
    _sql_aligned(False, True, None, LEDGER_COMPARED + ("updated_at",)), "ledger_strict", "entry_id"
)
RECONCILE_DISCOVERED_KEY_SQL = summary_sql(LEDGER_DAILY_ALIGNED_SQL, "ledger_discovered", "entry_id")
LIVE_SOURCE_RECONCILE_SQL = RECONCILE_LEDGER_DAILY_SQL


def _evidence_counts_sql(aligned: str, cap: int | None, with_summary: bool) -> str:
    """SQL of the row count of every evidence table written for a comparison."""
    def capped(expr: str) -> str:
        return f"least({expr}, {cap})" if cap is not None else expr

    per_column = "\nUNION ALL\n".join(
        f"SELECT 'column_differences' AS kind, '{c}' AS \"column\", count(*) FILTER (WHERE d_{c}) AS n FROM s"
        for c in LEDGER_COMPARED
    )
    head = ""
    if with_summary:
        head = f"""SELECT 'summary' AS kind, NULL AS "column", CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'changed_columns', NULL, CAST(count(*) AS BIGINT) FROM cols WHERE n > 0
UNION ALL """
    return aligned + f""", cols AS (
{per_column}
)
{head}SELECT 'left_only' AS kind, NULL AS "column",
  CAST({capped("count(*) FILTER (WHERE status = 'left_only')")} AS BIGINT) AS row_count FROM s
UNION ALL SELECT 'right_only', NULL, CAST({capped("count(*) FILTER (WHERE status = 'right_only')")} AS BIGINT) FROM s
UNION ALL SELECT kind, "column", CAST({capped("n")} AS BIGINT) FROM cols WHERE n > 0"""


EVIDENCE_BUNDLE_WRITE_SQL = _evidence_counts_sql(_sql_aligned(True, False, "0.0001"), 25, True)
EVIDENCE_FULL_EXPORT_SQL = _evidence_counts_sql(LEDGER_DAILY_ALIGNED_SQL, None, False)


def amount_drift_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger account, how much money the replica is off on entries whose amount differs."""
    return breakdowns.value_drift_by(daily(spark, root), "amount", "account_id")


AMOUNT_DRIFT_BY_ACCOUNT_SQL = """
SELECT l.account_id, CAST(count(*) AS BIGINT) AS changed_entries, sum(l.amount) AS left_sum, sum(r.amount) AS right_sum,
  sum(r.amount - l.amount) AS net_difference, max(abs(r.amount - l.amount)) AS max_abs_difference
FROM ledger_left l JOIN ledger_right r ON l.entry_id IS NOT DISTINCT FROM r.entry_id
WHERE l.amount IS DISTINCT FROM r.amount
GROUP BY l.account_id"""


def missing_value_by_posting_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC posting day, how many entries and how much amount exist on one side only."""
    return breakdowns.one_sided_totals_by(
        daily(spark, root), "amount", "posted_at", output="posting_day", transform=breakdowns.utc_date
    )


MISSING_VALUE_BY_POSTING_DAY_SQL = """
WITH lo AS (SELECT l.* FROM ledger_left l WHERE NOT EXISTS (SELECT 1 FROM ledger_right r WHERE r.entry_id IS NOT DISTINCT FROM l.entry_id)),
ro AS (SELECT r.* FROM ledger_right r WHERE NOT EXISTS (SELECT 1 FROM ledger_left l WHERE l.entry_id IS NOT DISTINCT FROM r.entry_id)),
u AS (SELECT posted_at, amount, TRUE AS is_left FROM lo UNION ALL SELECT posted_at, amount, FALSE FROM ro)
SELECT CAST(to_timestamp(floor(epoch_us(posted_at) / 86400000000) * 86400) AS DATE) AS posting_day,
  CAST(count(*) FILTER (WHERE is_left) AS BIGINT) AS left_only_entries,
  sum(amount) FILTER (WHERE is_left) AS left_only_sum,
  CAST(count(*) FILTER (WHERE NOT is_left) AS BIGINT) AS right_only_entries,
  sum(amount) FILTER (WHERE NOT is_left) AS right_only_sum
FROM u GROUP BY 1"""


def replica_repair(spark: SparkSession, root: str) -> DataFrame:
    """The corrections that make the ledger replica match, proved by comparing the repaired replica again."""
    return repair(daily(spark, root), f"{storage.scratch(spark, 'repair')}/corrections")


REPLICA_REPAIR_SQL = LEDGER_DAILY_ALIGNED_SQL + f"""
SELECT s.entry_id, CASE s.status WHEN 'left_only' THEN 'insert' WHEN 'different' THEN 'update' ELSE 'delete' END AS action,
  CASE WHEN s.status = 'different' THEN list_filter([{", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in LEDGER_COMPARED)}], lambda x: x IS NOT NULL) END AS changed_columns,
  l.account_id, l.branch_code, l.currency, l.amount, l.fx_rate, l.posted_at, l.value_date, l.status, l.memo, l.counterparty, l.tags, l.updated_at
FROM s LEFT JOIN ledger_left l ON l.entry_id IS NOT DISTINCT FROM s.entry_id AND s.in_l WHERE s.status <> 'matching'"""


def difference_causes(spark: SparkSession, root: str) -> DataFrame:
    """How many differing ledger cells of each column have which cause."""
    return causes_of(daily(spark, root))


def _sql_cause(c: str) -> str:
    l, r = f"l.{c}", f"r.{c}"
    cases = [f"WHEN {l} IS NOT DISTINCT FROM {r} THEN NULL"]
    if c in LEDGER_TEXT:
        cases.append(f"WHEN ({l} IS NULL AND {r} = '') OR ({r} IS NULL AND {l} = '') THEN 'empty_text'")
    cases.append(f"WHEN {l} IS NULL OR {r} IS NULL THEN 'missing_value'")
    if c in LEDGER_TEXT:
        cases += [f"WHEN {_sql_trim(l)} = {_sql_trim(r)} THEN 'blanks'", f"WHEN {_sql_fold(_sql_trim(l))} = {_sql_fold(_sql_trim(r))} THEN 'case'"]
    if c in LEDGER_NUMERIC:
        cases.append(f"WHEN abs({l} - {r}) <= 0.0001 THEN 'rounding'")
    if c == "tags":
        cases.append(f"WHEN list_sort({l}) = list_sort({r}) THEN 'list_order'")
    return f"SELECT '{c}' AS \"column\", CASE {' '.join(cases)} ELSE 'other_value' END AS cause FROM ledger_left l JOIN ledger_right r USING (entry_id)"


DIFFERENCE_CAUSES_SQL = 'SELECT "column", cause, count(*) AS cell_count FROM (' + "\nUNION ALL\n".join(map(_sql_cause, LEDGER_COMPARED)) + """
) WHERE cause IS NOT NULL GROUP BY ALL"""


HOTSPOT_ATTRIBUTES = ("account_id", "branch_code", "currency", "status", "counterparty", "posting_day")


def exception_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of account, branch, currency, status, counterparty and posting day with at least twice the share of exceptions."""
    days = {c: utc_date(F.col("posted_at")) if c == "posting_day" else F.col(c) for c in HOTSPOT_ATTRIBUTES}
    return hotspots.exception_hotspots(daily(spark, root), days)


_HOT = ", ".join(HOTSPOT_ATTRIBUTES)
_HOT_NAMES = ", ".join(f"CASE WHEN NOT g.set & {32 >> i} > 0 THEN '{c}' END" for i, c in enumerate(HOTSPOT_ATTRIBUTES))
_HOT_WITHIN = " AND ".join(f"(p.set & {32 >> i} > 0 OR p.{c} IS NOT DISTINCT FROM g.{c})" for i, c in enumerate(HOTSPOT_ATTRIBUTES))

# Every set of attributes is counted; a bit of "set" stands for an attribute outside it.
EXCEPTION_HOTSPOTS_SQL = f"""
WITH known AS (SELECT * FROM ledger_left UNION ALL BY NAME
  SELECT * FROM ledger_right r WHERE NOT EXISTS (SELECT 1 FROM ledger_left l WHERE l.entry_id = r.entry_id)),
entry AS (SELECT k.*, CAST(k.posted_at AT TIME ZONE 'UTC' AS DATE) AS posting_day, s.status <> 'matching' AS exception
  FROM known k JOIN ({ROW_STATUS_SQL}) s ON s.entry_id = k.entry_id),
groups AS (SELECT {_HOT}, grouping_id({_HOT}) AS set, count(*) AS entries, count(*) FILTER (WHERE exception) AS exceptions
  FROM entry GROUP BY CUBE ({_HOT})),
often AS (SELECT * FROM groups WHERE exceptions >= 30 OR set = 63)
SELECT list_filter([{_HOT_NAMES}], lambda x: x IS NOT NULL) AS attributes, {_HOT}, entries, exceptions
FROM often g WHERE set < 63 AND NOT EXISTS (
  SELECT 1 FROM often p WHERE p.set <> g.set AND p.set | g.set = p.set AND {_HOT_WITHIN}
    AND g.exceptions * p.entries < 2 * p.exceptions * g.entries)"""
