"""Metadata queries on the constraint catalog, across all owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.jobs import constraints as jobs
from ledgerframe.operators.catalog import dependencies
from ledgerframe.operators.catalog.definitions import Catalog
from ledgerframe.plans.estate import RELOADED_TABLES, create_empty_store
from ledgerframe.sources.store import open_database


def fk_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one table dependency edge per enabled foreign key."""
    return dependencies.fk_edges(Catalog.of(open_database(spark, data_dir)))


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that a cascade from each table would traverse."""
    closure_df = dependencies.dependency_closure(fk_edges(spark, data_dir))
    return closure_df.drop("child_cols", "parent_cols")


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and key columns at each cascade level for every root table."""
    return dependencies.dependency_levels(
        dependencies.dependency_closure(fk_edges(spark, data_dir))
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that form circular references."""
    return dependencies.dependency_cycles(fk_edges(spark, data_dir))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table a load wave based on topological order."""
    return dependencies.table_load_order(Catalog.of(open_database(spark, data_dir)))


def disable_all_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disable constraints in all schemas for a bulk load and report their old and new statuses."""
    return jobs.disable_all(create_empty_store(spark, data_dir))


def disable_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraints disabled for the regular reload, across all owners."""
    return jobs.disable_tables(create_empty_store(spark, data_dir), RELOADED_TABLES)
