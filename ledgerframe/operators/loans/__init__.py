"""Repayment schedules and portfolio metrics computed from loan contracts."""
