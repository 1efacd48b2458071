"""Dry-run previews of cascading deletes and restores."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
)

from ledgerframe.functions.audit import AuditContext
from ledgerframe.functions.money import integer_divide
from ledgerframe.operators.cascade.cascades import (
    AFFECTED,
    CascadeResult,
    reachable_audited_foreign_keys,
    cascade_restore,
    cascade_soft_delete,
    reachable_table_names,
)
from ledgerframe.operators.cascade.descent import (
    INHERITED,
    OWN,
    LabelPropagation,
    reachable_foreign_keys,
)
from ledgerframe.operators.cascade.marking import Seed, flag_seeds, filter_seed_rows
from ledgerframe.operators.cascade.report import union_rows_with_ids
from ledgerframe.operators.catalog.key_values import KeyValueEncoder, quoted
from ledgerframe.operators.catalog.schema import ForeignKey
from ledgerframe.operators.graph import LABEL, SHORTEST_PATH
from ledgerframe.operators.keyed import (
    flag_matches,
    add_row_numbers,
    summarize,
    union_all,
)
from ledgerframe.session import map_concurrently
from ledgerframe.sources.database import Tables, create_literal_table
from ledgerframe.sources.scratch import SizedCheckpoint, materialize

_ORIGIN = "_origin"


def compute_delete_impact(
    tables: Tables, foreign_keys: Sequence[ForeignKey], root: str, seed: Seed
) -> DataFrame:
    """Return the ``row_count`` and maximum ``depth`` of dependent rows per seed row and table.

    The seed row itself is counted at depth 0. Audit columns are ignored. A row reachable through
    multiple paths is counted once, at the depth of the shortest path.

    Rows are pre-aggregated by parent key value before being joined to the seeds. Only rows that
    have children or are reachable through multiple foreign keys are processed once per ancestor seed.
    """
    reachable_fks = list(reachable_foreign_keys(foreign_keys, root))
    id_col = tables[root].columns[0]
    root_df = flag_seeds(tables[root], seed, lit(True), OWN)
    root_df = root_df.withColumns({OWN: when(col(OWN), 0), _ORIGIN: col(id_col)})
    candidate_parents = {
        key.table: _get_candidate_parents(tables, reachable_fks, key.table)
        for key in reachable_fks
    }
    reached_by_key = LabelPropagation(
        candidate_parents | {root: root_df},
        reachable_fks,
        SHORTEST_PATH,
        apart=[_ORIGIN],
    ).reached()

    def count_rows(table: str) -> DataFrame:
        paths = [
            (key.columns, reached_by_key[key.parent], 1)
            for key in reachable_fks
            if key.table == table
        ]
        if table == root:
            seeds_df = root_df.dropna(subset=OWN).select(
                id_col, _ORIGIN, col(OWN).alias(LABEL)
            )
            paths.append(((id_col,), materialize(seeds_df.distinct()), 0))
        return _count_reachable_rows(tables[table], paths).withColumn(
            "table_name", lit(table)
        )

    spark = tables[root].sparkSession
    table_names = reachable_table_names(reachable_fks, root)
    return (
        union_all(map_concurrently(spark, count_rows, table_names).values())
        .groupBy(col(_ORIGIN).alias(id_col), "table_name")
        .agg(F.sum("count").alias("row_count"), F.max(LABEL).alias("depth"))
    )


def find_purge_orphans(
    tables: Tables, foreign_keys: Sequence[ForeignKey], purge: CascadeResult
) -> DataFrame:
    """Return the rows that a purge would orphan because their foreign key is disabled."""
    tables_after = ChainMap(purge.changed_tables(), tables)

    def find_orphans(key: ForeignKey) -> DataFrame:
        parent_df = purge.flagged[key.parent.table]
        key_status_df = summarize(
            parent_df, key.parent.columns, bool_and(AFFECTED).alias("_gone")
        )
        return _filter_referencing_rows(
            tables_after[key.table], key, key_status_df.where("_gone")
        )

    skipped_fks = [key for key in foreign_keys if key not in purge.depths]
    affected_fks = [key for key in skipped_fks if key.parent.table in purge.flagged]
    return _union_child_rows(
        tables[purge.root].sparkSession,
        {key: find_orphans(key) for key in affected_fks},
    )


def find_restore_conflicts(
    tables: Tables, foreign_keys: Sequence[ForeignKey], restore: CascadeResult
) -> DataFrame:
    """Return the rows that would be restored while one of their parents remains deleted."""
    tables_after = ChainMap(restore.changed_tables(), tables)
    audit = restore.audit

    def find_conflicts(key: ForeignKey) -> DataFrame:
        deleted_parents_df = tables_after[key.parent.table].where(audit.is_deleted())
        restored_df = restore.flagged[key.table].where(AFFECTED)
        return _filter_referencing_rows(
            restored_df, key, summarize(deleted_parents_df, key.parent.columns)
        )

    affected_fks = [key for key in foreign_keys if key.table in restore.flagged]
    audited_fks = [
        key for key in affected_fks if audit.covers(tables[key.parent.table])
    ]
    return _union_child_rows(
        tables[restore.root].sparkSession,
        {key: find_conflicts(key) for key in audited_fks},
    )


def plan_delete_batches(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    seed: Seed,
    audit: AuditContext,
    batch_sizes: Sequence[int],
) -> DataFrame:
    """Count the rows each batch would soft-delete if live seed rows were batched in ID order.

    A single traversal covers all batches and batch sizes by labelling each row with the lowest
    rank of any seed that reaches it. Descendants of rows already marked as deleted are assigned
    to the first batch.
    """
    reachable_fks = list(
        reachable_audited_foreign_keys(tables, foreign_keys, root, audit)
    )
    id_col = tables[root].columns[0]
    seed_ids_df = (
        filter_seed_rows(tables[root].where(audit.is_live()), seed)
        .select(id_col)
        .distinct()
    )
    ranked_seeds_df = add_row_numbers(materialize(seed_ids_df).frame, [id_col], "_rank")
    first_rank = lit(None if ranked_seeds_df.isEmpty() else 1).cast("bigint")

    already_marked_rank = when(audit.is_marked(), first_rank)
    initial_tables = {
        key.table: tables[key.table].withColumn(OWN, already_marked_rank)
        for key in reachable_fks
    }
    ranked_root_df = tables[root].join(ranked_seeds_df, id_col, "left")
    initial_tables[root] = ranked_root_df.withColumn(
        OWN, coalesce(already_marked_rank, "_rank")
    )
    propagation = LabelPropagation(initial_tables, reachable_fks)

    rank = least(OWN, INHERITED).alias("rank")
    unmarked_by_table = {
        name: propagation.labelled(name).where(~audit.is_marked())
        for name in initial_tables
    }
    batch_no = integer_divide(col("rank") - 1, col("batch_size")) + 1
    return (
        union_rows_with_ids(unmarked_by_table, rank)
        .where("rank IS NOT NULL")
        .withColumn("batch_size", explode(lit(list(batch_sizes))))
        .groupBy("batch_size", batch_no.alias("batch_no"), "table_name")
        .agg(count("*").alias("newly_marked"))
    )


def find_delete_restore_drift(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    seed: Seed,
    audit: AuditContext,
) -> DataFrame:
    """Return rows whose deleted flag differs after soft-deleting and restoring the same seeds."""
    reachable_fks = list(
        reachable_audited_foreign_keys(tables, foreign_keys, root, audit)
    )
    snapshot_cols = {
        "deleted_before": col(audit.flag_col),
        "deleted_by_before": col(audit.user_col),
    }

    def prune_and_snapshot(name: str, rows: DataFrame) -> DataFrame:
        constraints = [
            constraint
            for key in reachable_fks
            for constraint in (key, key.parent)
            if constraint.table == name
        ]
        required_cols = {tables[name].columns[0], "_undone", *audit.columns}
        required_cols.update(
            column for constraint in constraints for column in constraint.columns
        )
        return rows.select(
            [column for column in rows.columns if column in required_cols]
        ).withColumns(snapshot_cols)

    input_tables = {key.table: tables[key.table] for key in reachable_fks}
    input_tables[root] = flag_seeds(tables[root], seed, audit.is_live(), "_undone")
    state = {name: prune_and_snapshot(name, df) for name, df in input_tables.items()}
    tables_after_delete = cascade_soft_delete(
        state, reachable_fks, root, col("_undone"), audit
    ).changed_tables()
    spark = tables[root].sparkSession
    state.update(
        map_concurrently(
            spark,
            lambda name: materialize(tables_after_delete[name]).frame,
            tables_after_delete,
        )
    )
    state.update(
        cascade_restore(
            state, reachable_fks, root, col("_undone"), audit
        ).changed_tables()
    )
    comparison_df = union_rows_with_ids(
        state, *snapshot_cols, col(audit.flag_col).alias("deleted_after")
    )
    return comparison_df.where("NOT deleted_after <=> deleted_before")


def _filter_referencing_rows(
    rows: DataFrame, key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Return the ``rows`` that reference one of the distinct keys in ``parents``."""
    parent_keys_df = parents.select(*key.parent.columns).toDF(*key.columns)
    return rows.join(parent_keys_df, list(key.columns), "left_semi").select(
        rows.columns
    )


def _union_child_rows(
    spark: SparkSession, children_by_fk: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    """Union each foreign key's child rows as ``table_name``, ``row_id``, ``constraint_name``."""
    empty_df = create_literal_table(
        spark, [], "table_name string, row_id bigint, constraint_name string"
    )
    child_dfs = (
        union_rows_with_ids({key.table: df}, lit(key.name).alias("constraint_name"))
        for key, df in children_by_fk.items()
    )
    return union_all(child_dfs) if children_by_fk else empty_df


def _get_candidate_parents(
    tables: Tables, reachable_fks: Sequence[ForeignKey], table_name: str
) -> DataFrame:
    """Return the rows to traverse: those with children, or all rows of a leaf or cyclic table."""
    downstream_fks = reachable_foreign_keys(reachable_fks, table_name)
    if not downstream_fks or any(key.table == table_name for key in downstream_fks):
        return tables[table_name]

    def filter_referenced_rows(key: ForeignKey) -> DataFrame:
        encoder = KeyValueEncoder(tables, [key])
        referenced_keys_df = summarize(
            tables[key.table].select(encoder.encode(key)), encoder.columns
        )
        join_condition = struct(encoder.encode(key.parent)) == struct(encoder.columns)
        return tables[table_name].join(referenced_keys_df, join_condition, "left_semi")

    return union_all(
        filter_referenced_rows(key)
        for key in downstream_fks
        if key.parent.table == table_name
    )


def _count_reachable_rows(
    rows: DataFrame, paths: Sequence[tuple[Sequence[str], SizedCheckpoint, int]]
) -> DataFrame:
    """Return the ``count`` and minimum ``LABEL`` of each group of rows reachable from each origin.

    Each path is a tuple of (join columns in ``rows``, reached key values, path length).
    """
    parents_by_path = {}
    for index, (columns, reached_keys, path_length) in enumerate(paths):
        path_col, key_schema = (
            f"_way_{index}",
            reached_keys.frame.schema[: len(columns)],
        )
        parent_key = struct(*map(quoted, key_schema.names)).alias(path_col)
        parents_by_path[path_col] = reached_keys.for_join().select(
            parent_key, _ORIGIN, (col(LABEL) + path_length).alias(LABEL)
        )
        child_key = struct(*map(quoted, columns)).cast(key_schema.toNullable())
        rows = rows.withColumn(path_col, child_key)
        if len(paths) > 1:
            # Nullify unreachable key values so that most rows aggregate into a few large groups.
            rows = flag_matches(rows, reached_keys.frame.select(parent_key), "_hit")
            rows = rows.withColumn(path_col, when(col("_hit"), col(path_col))).drop(
                "_hit"
            )
    group_counts_df = materialize(
        rows.dropna("all", subset=list(parents_by_path))
        .groupBy(*parents_by_path)
        .count()
    ).frame
    matched_df = union_all(
        group_counts_df.join(parent_df, path_col)
        for path_col, parent_df in parents_by_path.items()
    )
    if len(parents_by_path) > 1:
        matched_df = matched_df.groupBy(_ORIGIN, "count", *parents_by_path).agg(
            F.min(LABEL).alias(LABEL)
        )
    return matched_df.select(_ORIGIN, "count", LABEL)
