"""Operators over DataFrames: schema alignment, key checks, the comparison, caps, breakdowns,
estimates and range-summary drill-down."""
