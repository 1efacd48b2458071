"""Validation of database rows against declared key, foreign key and check constraints."""
