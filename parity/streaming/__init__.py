"""Reconciliation of a replica that arrives as a stream against a fixed system of record."""
