"""Cascading soft delete, purge and restore.

A run is identified only by its audit user. Every run with a seed row also cascades from rows that
the same user previously marked as deleted or restored, and a purge removes those marked rows too.
Use a unique user tag per run to isolate runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from ledgerframe.functions.audit import DELETED, LIVE, AuditContext
from ledgerframe.operators.cascade.descent import (
    INHERITED,
    OWN,
    THROUGH,
    LabelPropagation,
    LinkCache,
    reachable_foreign_keys,
    foreign_keys_within,
)
from ledgerframe.operators.cascade.marking import (
    Seed,
    flag_seeds,
    filter_seed_rows,
    expand_seed,
)
from ledgerframe.operators.catalog.key_values import KEY_NO, KeyValueEncoder, quoted
from ledgerframe.operators.catalog.schema import ForeignKey, Key
from ledgerframe.session import map_concurrently, run_concurrently
from ledgerframe.sources.database import Tables, select_tables
from ledgerframe.sources.scratch import SizedCheckpoint, materialize
from ledgerframe.sources.sieve import BloomFilter, apply_lookups

# True if the row is newly marked as deleted, purged or restored.
AFFECTED = "_affected"
# True if the row is affected, or was already marked and only has its timestamp updated.
CHANGED = "_changed"
FLAGS = (AFFECTED, CHANGED, THROUGH)

# Purge checkpoints: the values identifying the seed rows, and the key values of all purged rows.
MARKED_SEEDS = "purge_marked_seeds"
MARKED_KEYS = "purge_marked_keys"

_SEED = "_seed"


class UnauditedTableError(ValueError):
    """Raised when a cascade would need to mark rows in a table without audit columns."""


@dataclass(frozen=True)
class CascadeResult:
    """The result of a cascade from ``root`` along the foreign keys in ``depths``.

    ``flagged`` holds every row of every reachable table with its updated audit values and the
    ``FLAGS``. It is empty if there are no seed rows, as the cascade is then a no-op. A purge with
    seeds also has ``marks``, which let :func:`flag_purged` find its rows without another traversal.
    """

    root: str
    audit: AuditContext
    depths: Mapping[ForeignKey, int]
    flagged: Mapping[str, DataFrame]
    removes: bool = False
    swept: Sequence[str] = ()
    marks: Mapping[str, SizedCheckpoint] = field(default_factory=dict)

    @property
    def table_names(self) -> list[str]:
        """The names of the tables reachable by the cascade, starting with the root."""
        return reachable_table_names(self.depths, self.root, *self.swept)

    def changed_tables(self) -> dict[str, DataFrame]:
        """Return the reachable tables with the cascade applied."""
        is_retained = ~col(AFFECTED) if self.removes else lit(True)
        return {
            name: df.where(is_retained).drop(*FLAGS)
            for name, df in self.flagged.items()
        }


def cascade_soft_delete(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    seed: Seed,
    audit: AuditContext,
    propagate_existing_marks: bool = True,
    links: LinkCache | None = None,
) -> CascadeResult:
    """Soft-delete the live seed rows of ``root`` and every descendant of a marked row.

    Descendants get new audit values even if they are already deleted. The cascade stops at tables
    without audit columns. If ``propagate_existing_marks`` is false, it starts from the seeds only.
    Successive deletes from the same root can share the ``links`` cache.
    """
    depths = reachable_audited_foreign_keys(tables, foreign_keys, root, audit)
    is_marked = audit.is_marked()
    should_propagate = is_marked if propagate_existing_marks else lit(False)
    reachable_tables = select_tables(tables, reachable_table_names(depths, root))
    seeded_tables = _prepare_seeded_tables(
        reachable_tables, root, seed, audit, audit.is_live(), should_propagate
    )
    propagation = LabelPropagation(seeded_tables, list(depths), links=links)
    is_up_to_date = is_marked & col(audit.time_col).eqNullSafe(audit.time())
    flagged = _mark_seeds_and_descendants(
        seeded_tables, propagation, audit, affected=~is_marked, changed=~is_up_to_date
    )
    return CascadeResult(root, audit, depths, flagged)


def cascade_purge(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    seed: Seed,
    audit: AuditContext,
    swept: Sequence[str] = (),
) -> CascadeResult:
    """Hard-delete the live seed rows of ``root``, all marked rows, and the descendants of both.

    The tables that depend on the root and those listed in ``swept`` are scanned for marked rows.

    Raises:
        UnauditedTableError: before any work, if a reachable foreign key links two unaudited tables.
    """
    _require_audited(tables, root, audit)
    depths = reachable_foreign_keys(foreign_keys, *swept) | reachable_foreign_keys(
        foreign_keys, root
    )
    for key in depths:
        if not audit.covers(tables[key.table]) and not audit.covers(
            tables[key.parent.table]
        ):
            raise UnauditedTableError(
                f"{key.name} links two tables without audit columns"
            )
    reachable_tables = select_tables(
        tables, reachable_table_names(depths, root, *swept)
    )
    seeded_tables = _prepare_seeded_tables(
        reachable_tables, root, seed, audit, audit.is_live(), audit.is_marked()
    )
    if not seeded_tables:
        return CascadeResult(root, audit, depths, {}, removes=True, swept=swept)

    # A predicate cannot be persisted, so the rows it matches are identified by all their columns.
    seed_cols = map(
        quoted, (seed if isinstance(seed, DataFrame) else tables[root]).columns
    )
    seeds = (
        seeded_tables[root]
        .where(_SEED)
        .select(struct(*seed_cols).alias(_SEED))
        .distinct()
    )
    propagation, marks = run_concurrently(
        seeds.sparkSession,
        lambda: LabelPropagation(seeded_tables, list(depths)),
        lambda: {MARKED_SEEDS: materialize(seeds)},
    )
    flagged = _mark_seeds_and_descendants(
        seeded_tables, propagation, audit, affected=lit(True), changed=lit(True)
    )
    if depths:
        marks[MARKED_KEYS] = _encode_and_union(
            propagation.reached(), KeyValueEncoder(tables, list(depths))
        )
    return CascadeResult(
        root, audit, depths, flagged, removes=True, swept=swept, marks=marks
    )


def flag_purged(tables: Tables, purge: CascadeResult) -> CascadeResult:
    """Return a copy of ``purge`` with its flags recomputed from its checkpointed ``marks``."""
    encoder = KeyValueEncoder(tables, list(purge.depths))
    audit = purge.audit
    purged_keys = {
        key: purge.marks[MARKED_KEYS].part(col(KEY_NO) == index)
        for index, key in enumerate(encoder.keys)
    }

    def flag_table(name: str) -> DataFrame:
        df, lookups, matched_fks = tables[name], [], []
        is_purged = audit.is_marked() if audit.covers(df) else lit(False)
        if name == purge.root:
            seeds = purge.marks[MARKED_SEEDS].for_join()
            join_key = struct(*map(quoted, seeds.schema[_SEED].dataType.names))
            bloom_filter = BloomFilter(purge.marks[MARKED_SEEDS], [_SEED], [join_key])
            lookups.append(
                (
                    bloom_filter,
                    lambda candidates: candidates.join(
                        seeds, join_key == col(_SEED), "left"
                    ),
                )
            )
            is_purged |= audit.is_live() & col(_SEED).isNotNull()
        for index, key in enumerate(key for key in purge.depths if key.table == name):
            lookups.append(
                encoder.lookup(
                    key, purged_keys[key.parent], AFFECTED, f"_parent_{index}"
                )
            )
            matched_fks.append(when(col(f"_parent_{index}"), key.name))
            is_purged |= col(f"_parent_{index}").isNotNull()
        fk_names = array_compact(array(*matched_fks).cast("array<string>"))
        flags = (
            value.alias(flag)
            for value, flag in zip((is_purged, is_purged, fk_names), FLAGS)
        )
        return apply_lookups(df, lookups).select(*map(quoted, df.columns), *flags)

    return replace(
        purge,
        flagged=_build_table_plans(
            select_tables(tables, purge.table_names), flag_table
        ),
    )


def cascade_restore(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    seed: Seed,
    audit: AuditContext,
    match_on: str | None = None,
) -> CascadeResult:
    """Restore the deleted seed rows of ``root`` and, recursively, deleted children of restored rows.

    This is not the exact inverse of a delete: a child is restored regardless of who deleted it,
    even if another parent remains deleted. Seeds get the run's timestamp and restored children a
    null one. With ``match_on``, the seeds are all rows that share that column's value with a row
    matched by ``seed``.
    """
    depths = reachable_audited_foreign_keys(tables, foreign_keys, root, audit)
    is_deleted = audit.is_deleted()
    seed = expand_seed(tables[root], seed, match_on)
    reachable_tables = select_tables(tables, reachable_table_names(depths, root))
    seeded_tables = _prepare_seeded_tables(
        reachable_tables, root, seed, audit, is_deleted, audit.is_restored()
    )
    propagation = LabelPropagation(seeded_tables, list(depths), passable=is_deleted)

    should_restore = is_deleted & (col(_SEED) | col(INHERITED).isNotNull())
    timestamp = when(col(_SEED), audit.time())

    def flag_table(name: str) -> DataFrame:
        df = propagation.labelled(name).withColumns(
            {AFFECTED: should_restore, CHANGED: should_restore}
        )
        return audit.stamp(df, col(AFFECTED), LIVE, timestamp).drop(
            _SEED, OWN, INHERITED
        )

    return CascadeResult(
        root, audit, depths, _build_table_plans(seeded_tables, flag_table)
    )


def reachable_audited_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey], root: str, audit: AuditContext
) -> dict[ForeignKey, int]:
    """Return the foreign keys reachable from ``root`` through audited tables, with their depths."""
    _require_audited(tables, root, audit)
    audited_tables = {
        root,
        *(key.table for key in foreign_keys if audit.covers(tables[key.table])),
    }
    return reachable_foreign_keys(
        foreign_keys_within(foreign_keys, audited_tables), root
    )


def reachable_table_names(foreign_keys: Iterable[ForeignKey], *roots: str) -> list[str]:
    """Return the roots followed by the child tables of ``foreign_keys``, without duplicates."""
    return list(dict.fromkeys([*roots, *(key.table for key in foreign_keys)]))


def _require_audited(tables: Tables, root: str, audit: AuditContext) -> None:
    if not audit.covers(tables[root]):
        raise UnauditedTableError(
            f"the root table {root} lacks the columns {audit.columns}"
        )


def _encode_and_union(
    values_by_key: Mapping[Key, SizedCheckpoint], encoder: KeyValueEncoder
) -> SizedCheckpoint:
    encoded = (
        replace(
            checkpoint,
            frame=checkpoint.frame.select(
                *encoder.encode(key), lit(True).alias(AFFECTED)
            ),
        )
        for key, checkpoint in values_by_key.items()
    )
    return reduce(SizedCheckpoint.union, encoded)


def _mark_seeds_and_descendants(
    seeded_tables: Tables,
    propagation: LabelPropagation,
    audit: AuditContext,
    affected: Column,
    changed: Column,
) -> dict[str, DataFrame]:
    """Mark the seeds and all descendants of source rows as deleted.

    ``affected`` and ``changed`` are evaluated before the audit columns are updated.
    """
    should_mark = col(_SEED) | col(INHERITED).isNotNull()
    is_affected = (should_mark | col(OWN).isNotNull()) & affected
    flags = {AFFECTED: is_affected, CHANGED: is_affected | (should_mark & changed)}

    def flag_table(name: str) -> DataFrame:
        df = propagation.labelled(name).withColumns(flags)
        if audit.covers(df):
            df = audit.stamp(df, should_mark, DELETED)
        return df.drop(_SEED, OWN, INHERITED)

    return _build_table_plans(seeded_tables, flag_table)


def _build_table_plans(
    tables: Tables, build_plan: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Build the tables' plans concurrently, as Spark reanalyses a plan on every transformation."""
    if not tables:
        return {}
    return map_concurrently(
        next(iter(tables.values())).sparkSession, build_plan, tables
    )


def _prepare_seeded_tables(
    reachable_tables: Tables,
    root: str,
    seed: Seed,
    audit: AuditContext,
    is_eligible: Column,
    should_propagate: Column,
) -> dict[str, DataFrame]:
    """Return the tables with seed rows flagged and propagation sources labelled in ``OWN``.

    The result is empty if ``seed`` matches no eligible row.
    """
    seeded_root = _with_seed_flag(reachable_tables[root], seed, is_eligible)
    if seeded_root is None:
        return {}
    seeded_tables = {}
    for name, df in reachable_tables.items():
        is_source = col(_SEED) | should_propagate if audit.covers(df) else lit(False)
        df = seeded_root if name == root else df.withColumn(_SEED, lit(False))
        seeded_tables[name] = df.withColumn(OWN, when(is_source, True))
    return seeded_tables


def _with_seed_flag(df: DataFrame, seed: Seed, is_eligible: Column) -> DataFrame | None:
    """Flag the seed rows, or return ``None`` if there are none. A seed DataFrame is read once."""
    seed_rows = filter_seed_rows(df.where(is_eligible), seed)
    if not isinstance(seed, DataFrame):
        return None if seed_rows.isEmpty() else flag_seeds(df, seed, is_eligible, _SEED)
    seed_keys = materialize(
        seed_rows.select(*seed.columns, lit(True).alias(_SEED)).distinct()
    )
    if not seed_keys.rows:
        return None
    bloom_filter = BloomFilter(seed_keys, seed.columns, seed.columns)
    seeds = seed_keys.for_join()
    joined = apply_lookups(
        df,
        [
            (
                bloom_filter,
                lambda candidates: candidates.join(seeds, seed.columns, "left"),
            )
        ],
    )
    return flag_seeds(joined.select(*df.columns, _SEED), col(_SEED), is_eligible, _SEED)
