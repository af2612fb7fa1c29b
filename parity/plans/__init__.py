"""Jobs and reports: end-to-end reconciliation runs and the report queries over a folder of tables."""
