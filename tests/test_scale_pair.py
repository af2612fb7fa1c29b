"""Two million rows a side with one change, one left-only and one right-only key."""

import time

from pyspark.sql import functions as F

from parity.operators.compare import Comparison


def test_two_million_row_pair_is_exact(spark):
    n = 2_000_000
    left = spark.range(0, n).select(F.col("id").alias("ID"), (F.col("id") % 1000).alias("VALUE"))
    right = spark.range(1, n + 1).select(
        F.col("id").alias("ID"),
        (F.col("id") % 1000 + F.when(F.col("id") == 1_000_000, 1).otherwise(0)).alias("VALUE"),
    )
    t = time.perf_counter()
    c = Comparison(left, right, ["ID"])
    s = c.summary()
    elapsed = time.perf_counter() - t
    assert (s.matching, s.different, s.left_only, s.right_only) == (1_999_998, 1, 1, 1)
    assert s.changed_columns == {"VALUE": 1}
    assert elapsed < 120
