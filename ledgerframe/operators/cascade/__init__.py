"""Soft delete, purge and restore, within one table and across foreign keys."""
