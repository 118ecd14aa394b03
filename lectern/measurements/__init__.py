"""Totals, square roots and percentiles of numeric measurements."""
