"""Quarantine invalid rows until every constraint is satisfied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from ledgerframe.operators.cascade.descent import (
    INHERITED,
    OWN,
    THROUGH,
    LabelPropagation,
)
from ledgerframe.operators.catalog.key_values import KeyValueEncoder, quoted
from ledgerframe.operators.catalog.schema import Schema
from ledgerframe.operators.graph import SHORTEST_PATH
from ledgerframe.operators.integrity.violations import (
    failed_checks,
    offending_values,
    runnable_conditions,
)
from ledgerframe.operators.slices import SLICE, SkewAwarePartitioning
from ledgerframe.session import map_concurrently
from ledgerframe.sources.database import Tables
from ledgerframe.sources.scratch import StagingArea, materialize
from ledgerframe.sources.sieve import BloomFilter, apply_lookups

ROUND_NO = "round_no"
VIOLATED_CONSTRAINTS = "broken_constraints"

_FACTS = "_facts"


def assign_quarantine_rounds(
    tables: Tables, schema: Schema, staging: StagingArea
) -> dict[str, DataFrame]:
    """Return the distinct rows of each constrained table, with their quarantine ``round_no``.

    Round 1 quarantines all rows that violate a constraint, including every row with a duplicate
    key. Each later round quarantines the rows orphaned by the previous one. Valid rows get null.
    ``broken_constraints`` lists the constraints a row violates in its round.

    The tables are validated only once: a row's round is one more than its distance from the
    nearest invalid ancestor. This is computed on a projection of the key columns and check
    results. Full rows are shuffled once, for deduplication, and then joined with the projections
    of the quarantined rows.
    """
    conditions = runnable_conditions(tables, schema.checks)
    key_constraints = [*schema.keys, *schema.foreign_keys]
    table_names = sorted(
        {*conditions, *(constraint.table for constraint in key_constraints)}
    )
    column_sets = [*key_constraints, *(key.parent for key in schema.foreign_keys)]

    def build_projection(name: str) -> list[Column]:
        key_cols = {
            column
            for item in column_sets
            if item.table == name
            for column in item.columns
        }
        checks = enumerate(conditions.get(name, {}).values())
        check_results = (
            condition.alias(f"_holds_{index}") for index, condition in checks
        )
        return [*(col(quoted(column)) for column in sorted(key_cols)), *check_results]

    def deduplicate(name: str) -> DataFrame:
        columns = list(map(quoted, tables[name].columns))
        partitioned = SkewAwarePartitioning(tables[name], columns[:1]).cut(
            tables[name], *columns
        )
        return staging.keep(partitioned.distinct().drop(SLICE))

    required_tables = {*table_names, *(item.table for item in column_sets)}
    deduplicated = map_concurrently(staging.spark, deduplicate, table_names)
    projections = {
        name: deduplicated.get(name, tables[name]).select(build_projection(name))
        for name in required_tables
    }
    encoder = KeyValueEncoder(projections, schema.foreign_keys, schema.keys)
    violations = offending_values(projections, schema.keys, schema.foreign_keys)
    invalid_keys = materialize(
        violations.drop("table_name", "key_text", "problem", "row_count")
    )

    def flag_direct_violations(name: str) -> DataFrame:
        lookups = []
        checks = enumerate(conditions.get(name, {}))
        check_results = {check: col(f"_holds_{index}") for index, check in checks}
        for index, constraint in enumerate(
            item for item in key_constraints if item.table == name
        ):
            constraint_keys = invalid_keys.part(
                col("constraint_name") == constraint.name
            )
            lookups.append(
                encoder.lookup(
                    constraint, constraint_keys, "constraint_name", f"_breaks_{index}"
                )
            )
            check_results[constraint.name] = col(f"_breaks_{index}").isNull()
        joined = apply_lookups(projections[name], lookups)
        flagged = joined.select(
            *map(quoted, projections[name].columns),
            failed_checks(check_results).alias(VIOLATED_CONSTRAINTS),
        )
        return staging.keep(
            flagged.withColumn(OWN, when(col(VIOLATED_CONSTRAINTS).isNotNull(), 1))
        )

    flagged = map_concurrently(staging.spark, flag_direct_violations, table_names)
    propagation = LabelPropagation(
        projections | flagged, schema.foreign_keys, SHORTEST_PATH
    )

    def add_round_number(name: str) -> DataFrame:
        rounds = propagation.labelled(name).select(
            struct(*map(quoted, projections[name].columns)).alias(_FACTS),
            coalesce(OWN, INHERITED).alias(ROUND_NO),
            coalesce(VIOLATED_CONSTRAINTS, THROUGH).alias(VIOLATED_CONSTRAINTS),
        )
        quarantined = materialize(rounds.dropna(subset=ROUND_NO).distinct())
        join_key = struct(build_projection(name))

        def join_quarantined(df: DataFrame) -> DataFrame:
            return df.join(
                quarantined.for_join(), join_key == col(_FACTS), "left"
            ).drop(_FACTS)

        return apply_lookups(
            deduplicated[name],
            [(BloomFilter(quarantined, [_FACTS], [join_key]), join_quarantined)],
        )

    return map_concurrently(staging.spark, add_round_number, table_names)
