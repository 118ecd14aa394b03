"""Joins and activity reports for site visits and user accounts."""
