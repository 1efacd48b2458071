"""Keyed updates: SQL's ``MERGE ... WHEN MATCHED THEN UPDATE`` for immutable tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerframe.sources.scratch import materialize


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row, making the update ambiguous."""


def merge_update(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Update target rows that match a source row and satisfy ``where``; never insert or delete.

    Expressions reference ``target.<column>`` and ``source.<column>`` and are evaluated against
    pre-update values. Null keys never match. Assigning to a new name adds a column that is null
    for rows that are not updated. ``flag`` names an optional boolean column marking updated rows.

    Raises:
        AmbiguousMergeError: if a target row matches more than one source row.
    """
    on = list(on)
    changes = materialize(source.dropna(subset=on).withColumn("_matched", lit(True)))
    _raise_on_ambiguous_matches(target, changes.frame, on)

    join_condition = [col(f"target.{name}") == col(f"source.{name}") for name in on]
    joined = target.alias("target").join(
        changes.for_join().alias("source"), join_condition, "left"
    )
    update_condition = lit(True) if where is None else where
    is_updated = coalesce(col("source._matched") & update_condition, lit(False))

    columns = {name: col(f"target.{name}") for name in target.columns}
    for name, value in assignments.items():
        columns[name] = when(is_updated, value).otherwise(columns.get(name))
    if flag:
        columns[flag] = is_updated
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _raise_on_ambiguous_matches(
    target: DataFrame, source: DataFrame, on: list[str]
) -> None:
    duplicate_keys = materialize(
        source.groupBy(*on).count().where("count > 1").select(*on)
    )
    if not duplicate_keys.rows:
        return
    ambiguous_key = (
        target.select(*on).join(duplicate_keys.for_join(), on, "left_semi").first()
    )
    if ambiguous_key is not None:
        raise AmbiguousMergeError(
            f"several source rows match the key {ambiguous_key.asDict()}"
        )
