"""Tests for ledgerframe."""
