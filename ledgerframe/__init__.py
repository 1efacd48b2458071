"""Loan schedules, expense shares, cascading deletes and constraint checks on Apache Spark."""

__version__ = "0.1.0"
