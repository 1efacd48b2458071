"""DuckDB SQL reference implementations of the queries in :mod:`ledgerframe.plans.cascades`.

The five related tables are modelled as a graph: each row is a ``node``, and each foreign key
reference is an edge in ``links``. A *state* is a relation with the audit columns of every node.
"""

from ledgerframe.plans.catalog_sql import CATALOG_CTES
from ledgerframe.plans.integrity_sql import ESTATE

AUDITED = "table_name IN ('listings', 'assets', 'expenses')"
MARKED = "coalesce(deleted = 1 AND deleted_by = 'ops_batch', false)"
_NOW = "TIMESTAMP '2025-01-01 00:00:00'"

_ID_COLUMNS = {
    "listings": "listing_id",
    "assets": "asset_id",
    "expenses": "expense_id",
    "expense_shares": "expense_id",
    "recharges": "recharge_id",
}
# Constraint name, child table, parent table and join condition.
_FOREIGN_KEYS = [
    ("assets_parent_fk", "assets", "assets", "c.parent_asset_id = p.asset_id"),
    ("assets_listing_fk", "assets", "listings", "c.main_listing_id = p.listing_id"),
    ("listings_asset_fk", "listings", "assets", "c.asset_no = p.asset_no"),
    ("expenses_listing_fk", "expenses", "listings", "c.listing_id = p.listing_id"),
    (
        "expenses_corrects_fk",
        "expenses",
        "expenses",
        "c.corrects_expense_id = p.expense_id",
    ),
    (
        "expense_shares_expense_fk",
        "expense_shares",
        "expenses",
        "c.expense_id = p.expense_id",
    ),
    ("expense_shares_asset_fk", "expense_shares", "assets", "c.asset_id = p.asset_id"),
    (
        "recharges_share_fk",
        "recharges",
        "expense_shares",
        "c.expense_id = p.expense_id AND c.asset_id = p.asset_id",
    ),
]


def node(table: str, alias: str) -> str:
    """Build the SQL for a row's node ID. Shares with the same expense and asset get the same ID."""
    suffix = f" || ':' || {alias}.asset_id" if table == "expense_shares" else ""
    return f"'{table}:' || {alias}.{_ID_COLUMNS[table]}{suffix}"


def _select_rows_sql(table: str) -> str:
    audit_cols = (
        "NULL, NULL, NULL"
        if table == "expense_shares"
        else "deleted, deleted_by, deleted_at"
    )
    return f"""SELECT {node(table, "t")} AS node, '{table}' AS table_name, {_ID_COLUMNS[table]} AS row_id,
                      {audit_cols} FROM {table} t"""


def _links(name: str, child: str, parent: str, join_condition: str) -> str:
    return f"""
        SELECT DISTINCT '{name}' AS constraint_name, {node(parent, "p")} AS parent,
               {node(child, "c")} AS child, {"expense_shares" not in (child, parent)} AS audited
        FROM {child} c JOIN {parent} p ON {join_condition}"""


ROW_CTES = f"""{CATALOG_CTES},
    given AS ({" UNION ALL ".join(map(_select_rows_sql, _ID_COLUMNS))}),
    table_names AS (SELECT unnest({list(_ID_COLUMNS)}) AS table_name),
    own_edges AS (FROM edges WHERE owner_name = 'estate'),
    links AS MATERIALIZED (
        FROM ({" UNION ALL ".join(_links(*fk) for fk in _FOREIGN_KEYS)})
        SEMI JOIN own_edges USING (constraint_name)),
    deletes AS (
        SELECT DISTINCT *, 'listings:' || listing_id AS node FROM work_requests
        WHERE request_type = 'DELETE' AND listing_id IN (SELECT listing_id FROM listings)),
    restores AS (
        SELECT DISTINCT request.*, {node("assets", "sibling")} AS node
        FROM work_requests request
        JOIN assets named USING (asset_no)
        JOIN assets sibling USING (property_id)
        WHERE request_type = 'RESTORE')"""


def _cascade_delete_ctes(
    name: str, state: str, physical_flag: str, edge_filter: str
) -> str:
    """Build the ``<name>_seeds`` and ``<name>_marked`` CTEs for a cascading delete on ``state``."""
    return f"""
        {name}_seeds AS (
            SELECT node, row_id FROM {state}
            WHERE deleted = 0 AND node IN (SELECT node FROM deletes WHERE physical = '{physical_flag}')),
        {name}_marked(node) AS (
            SELECT node FROM {state}
            WHERE node IN (SELECT node FROM {name}_seeds) OR {MARKED} AND EXISTS (FROM {name}_seeds)
            UNION
            SELECT child FROM {name}_marked JOIN links ON parent = node
            WHERE {edge_filter} AND child IN (SELECT node FROM {state}))"""


def soft_delete_ctes(state: str = "given") -> str:
    """Build the CTEs that apply the requested soft deletes to ``state``, producing ``soft``."""
    return f"""{_cascade_delete_ctes("soft", state, "NO", "audited")},
        soft AS MATERIALIZED (
            SELECT node, table_name, row_id, if(hit, 1, deleted) AS deleted,
                   if(hit, 'ops_batch', deleted_by) AS deleted_by,
                   if(hit, {_NOW}, deleted_at) AS deleted_at
            FROM (SELECT *, node IN (
                      SELECT node FROM soft_seeds
                      UNION SELECT child FROM soft_marked JOIN links ON parent = node WHERE audited
                  ) AS hit FROM {state}))"""


def purged(state: str = "given") -> str:
    """Build the CTEs that apply the requested hard deletes to ``state``, producing ``purged``."""
    return f"""{_cascade_delete_ctes("purge", state, "SI", "true")},
        purged AS MATERIALIZED (FROM {state} ANTI JOIN purge_marked USING (node))"""


def _restore_ctes(state: str = "given", target_nodes: str = "restores") -> str:
    return f"""
        restorable AS MATERIALIZED (SELECT node FROM {state} WHERE deleted = 1),
        restore_seeds AS (FROM restorable SEMI JOIN {target_nodes} USING (node)),
        reviving(node) AS (
            SELECT node FROM {state}
            WHERE node IN (FROM restore_seeds)
               OR deleted = 0 AND deleted_by = 'ops_batch' AND EXISTS (FROM restore_seeds)
            UNION
            SELECT child FROM reviving JOIN links ON parent = node
            WHERE audited AND child IN (FROM restorable)),
        restored AS MATERIALIZED (
            SELECT node, table_name, row_id, if(hit, 0, deleted) AS deleted,
                   if(hit, 'ops_batch', deleted_by) AS deleted_by,
                   if(hit, if(node IN (FROM restore_seeds), {_NOW}, NULL), deleted_at) AS deleted_at
            FROM (SELECT *, deleted = 1 AND node IN (FROM reviving) AS hit FROM {state}))"""


def _walk(start_nodes: str, edge_filter: str) -> str:
    """Build the ``walk`` CTE: the shortest distance from each start node to each reachable node."""
    return f"""
        walk(origin, node, steps) USING KEY (origin, node) AS (
            SELECT DISTINCT node, node, 0 FROM {start_nodes}
            UNION ALL
            SELECT DISTINCT walk.origin, child, walk.steps + 1
            FROM walk JOIN links ON parent = walk.node AND {edge_filter}
            ANTI JOIN recurring.walk known ON known.origin = walk.origin AND known.node = child)"""


def _update_audit_columns_sql(
    source_sql: str, id_col: str, deleted_flag: int, match_col: str
) -> str:
    return f"""
        SELECT {id_col}, if({match_col}, {deleted_flag}, deleted) AS deleted,
               if({match_col}, 'ops_batch', deleted_by) AS deleted_by,
               if({match_col}, {_NOW}, deleted_at) AS deleted_at, coalesce({match_col}, false) AS {match_col}
        FROM ({source_sql})"""


MARK_DELETED = _update_audit_columns_sql(
    """SELECT *, deleted = 0 AND listing_id IN (
           SELECT listing_id FROM work_requests
           WHERE request_type = 'DELETE' AND physical IN ('SI', 'NO')) AS changed FROM listings""",
    "listing_id",
    1,
    "changed",
)

RESTORE_ROWS = _update_audit_columns_sql(
    """SELECT *, deleted = 1 AND property_id IN (
           SELECT property_id FROM assets JOIN work_requests USING (asset_no)
           WHERE request_type = 'RESTORE') AS changed FROM assets""",
    "asset_id",
    0,
    "changed",
)

MARK_ORPHANS = _update_audit_columns_sql(
    """SELECT *, expense_id IS NOT NULL AND asset_id IS NOT NULL AND NOT EXISTS (
           FROM expense_shares s WHERE s.expense_id = r.expense_id AND s.asset_id = r.asset_id
       ) AS orphan FROM recharges r""",
    "recharge_id",
    1,
    "orphan",
)

DELETE_UNAUDITED_CHILDREN = f"""
    SELECT * FROM expense_shares
    WHERE expense_id NOT IN (SELECT expense_id FROM expenses WHERE {MARKED})
      AND asset_id NOT IN (SELECT asset_id FROM assets WHERE {MARKED})"""

NULLIFY_MARKED_KEYS = f"""
    SELECT asset_id, if({MARKED}, NULL, parent_asset_id) AS parent_asset_id,
           if({MARKED}, NULL, main_listing_id) AS main_listing_id, deleted, deleted_by, deleted_at,
           if({MARKED}, list_count([parent_asset_id, main_listing_id]), 0)::INT AS cleared
    FROM assets"""

CASCADE_SOFT_DELETE = f"""{ROW_CTES}, {soft_delete_ctes()}
    SELECT * EXCLUDE (node) FROM soft WHERE {AUDITED}"""

CASCADE_RESTORE = f"""{ROW_CTES}, {_restore_ctes()}
    SELECT * EXCLUDE (node) FROM restored WHERE {AUDITED}"""

CASCADE_PURGE = f"""{ROW_CTES}, {purged()}
    SELECT table_name, row_id, string_split(node, ':')[3]::BIGINT AS share_asset_id FROM purged"""


def _is_purged_sql(table: str, alias: str) -> str:
    return (
        f"({node(table, alias)} IN (FROM purge_marked))"
        if table in _ID_COLUMNS
        else "false"
    )


def _count_purged_children_sql(name: str) -> str:
    child, (parent, join_condition) = ESTATE.tables()[name], ESTATE.references(name)
    return f"""
        SELECT '{name}' AS constraint_name, count(*) FILTER (gone) AS removed_rows,
               count(*) FILTER (NOT gone) AS stranded_rows
        FROM (SELECT {_is_purged_sql(child, "c")} AS gone FROM {child} c
              SEMI JOIN (FROM {parent} p WHERE {_is_purged_sql(parent, "p")}) p ON {join_condition})"""


_REMAINING_ROWS_CTES = ", ".join(
    f"left_{table} AS (FROM {table} t WHERE NOT {_is_purged_sql(table, 't')})"
    for table in _ID_COLUMNS
)

PURGE_AND_AUDIT = f"""{ROW_CTES}, {purged()}, {_REMAINING_ROWS_CTES}
    SELECT constraint_name, earlier.table_name, removed_rows, stranded_rows,
           earlier.violations AS orphans_before, later.violations AS orphans_after,
           later.verdict AS verdict_after
    FROM ({" UNION ALL ".join(map(_count_purged_children_sql, ESTATE.foreign_keys))})
    JOIN ({ESTATE.verdicts()}) earlier USING (constraint_name)
    JOIN (WITH {", ".join(f"{table} AS (FROM left_{table})" for table in _ID_COLUMNS)}
          FROM ({ESTATE.verdicts()})) later USING (constraint_name)"""

EXPIRE_DELETED_ROWS = f"""{ROW_CTES},
    expired AS (SELECT node FROM given WHERE deleted = 1 AND deleted_at < TIMESTAMP '2024-01-01'),
    needed(node) AS (
        SELECT node FROM given ANTI JOIN expired USING (node) WHERE table_name <> 'expense_shares'
        UNION SELECT parent FROM needed JOIN links ON child = node),
    dropped AS (FROM expired EXCEPT FROM needed)
    SELECT table_name, row_id, string_split(node, ':')[3]::BIGINT AS share_asset_id,
           if(node IN (FROM needed), 'HELD', 'REMOVED') AS outcome
    FROM given
    WHERE node IN (FROM expired UNION SELECT child FROM dropped JOIN links ON parent = node)"""

RESUME_PURGE = f"""{ROW_CTES}, {purged()}
    SELECT table_name, count(node) AS rows_left,
           coalesce(sum(row_id), 0)::DECIMAL(38,0) AS id_total,
           count(*) FILTER ({MARKED}) AS marked_left
    FROM table_names LEFT JOIN purged USING (table_name) GROUP BY table_name"""

CASCADE_REPORT = f"""{ROW_CTES}, {soft_delete_ctes()}, {purged()}, {_restore_ctes()},
    affected AS (
        SELECT 'SOFT' AS run_name, node FROM soft
        WHERE {MARKED} AND node IN (SELECT node FROM given WHERE NOT {MARKED})
        UNION SELECT 'PURGE', node FROM purge_marked
        UNION SELECT 'RESTORE', node FROM restored WHERE deleted = 0 AND node IN (FROM restorable)),
    lines AS (
        SELECT table_name, 'TABLE' AS counted_by FROM table_names
        UNION ALL
        SELECT replace(child_table, 'estate.', ''), constraint_name FROM own_edges
        WHERE parent_table IN (SELECT 'estate.' || table_name FROM table_names)),
    counted AS (
        SELECT unnest(['SOFT', 'PURGE', 'RESTORE']) AS run_name, *, 0 AS n FROM lines
        UNION ALL
        SELECT run_name, table_name, 'TABLE', 1 FROM affected JOIN given USING (node)
        UNION ALL
        SELECT run_name, table_name, constraint_name, 1
        FROM (SELECT DISTINCT run_name, constraint_name, child
              FROM affected JOIN links ON parent = node)
        JOIN given ON node = child)
    SELECT run_name, table_name, counted_by, sum(n)::BIGINT AS row_count
    FROM counted GROUP BY ALL"""


def _stage_report_sql(stage_no: int, state_before: str, state_after: str) -> str:
    return f"""
        SELECT {stage_no} AS stage_no, table_name, 0 AS total, 0 AS flagged, 0 AS changed
        FROM table_names
        UNION ALL SELECT {stage_no}, table_name, 1, if(deleted = 1, 1, 0), 0 FROM {state_after}
        UNION ALL SELECT {stage_no}, table_name, 0, 0, 1
                  FROM (FROM {state_before} EXCEPT ALL FROM {state_after})"""


MAINTENANCE_RUN = f"""{ROW_CTES}, {_restore_ctes()},
    {purged("restored")}, {soft_delete_ctes("purged")},
    repaired AS (
        SELECT expense_id FROM expense_shares s JOIN expenses e USING (expense_id)
        WHERE {node("expense_shares", "s")} IN (SELECT node FROM soft)
          AND {node("expenses", "e")} IN (SELECT node FROM soft)
          AND expense_no IN (SELECT expense_no FROM work_requests WHERE request_type = 'REPAIR')
        GROUP BY expense_id HAVING sum(share_pct) <> 100)
    SELECT stage_no, table_name, sum(total)::BIGINT AS total_rows,
           sum(flagged)::BIGINT AS deleted_rows, sum(changed)::BIGINT AS changed_rows
    FROM ({_stage_report_sql(1, "given", "restored")} UNION ALL {_stage_report_sql(2, "restored", "purged")}
          UNION ALL {_stage_report_sql(3, "purged", "soft")} UNION ALL {_stage_report_sql(4, "soft", "soft")}
          UNION ALL SELECT 4, 'expense_shares', 0, 0, 1 FROM repaired)
    GROUP BY ALL"""

TRIAGE_WORK_REQUESTS = """
    WITH named AS (
        SELECT request_id, deleted = 0 AS has_work
        FROM (SELECT DISTINCT * FROM work_requests WHERE request_type = 'DELETE')
        JOIN listings USING (listing_id)
        UNION ALL
        SELECT request_id, property_id IN (SELECT property_id FROM assets WHERE deleted = 1)
        FROM (SELECT DISTINCT * FROM work_requests WHERE request_type = 'RESTORE')
        JOIN assets USING (asset_no)
        UNION ALL
        SELECT request_id, expense_id IN (
            SELECT expense_id FROM expense_shares GROUP BY 1 HAVING sum(share_pct) <> 100)
        FROM (SELECT DISTINCT * FROM work_requests WHERE request_type = 'REPAIR')
        JOIN expenses USING (expense_no))
    SELECT request_id,
           CASE WHEN coalesce(request_type, '') NOT IN ('DELETE', 'RESTORE', 'REPAIR')
                THEN 'BAD_TYPE'
                WHEN request_type = 'DELETE' AND coalesce(physical, '') NOT IN ('SI', 'NO')
                THEN 'BAD_MODE'
                WHEN count(named.request_id) = 0 THEN 'NO_TARGET'
                WHEN bool_or(has_work) THEN 'READY' ELSE 'NO_EFFECT' END AS verdict,
           count(named.request_id) AS targets
    FROM (SELECT DISTINCT * FROM work_requests) LEFT JOIN named USING (request_id)
    GROUP BY request_id, request_type, physical"""

REPLAY_REQUEST_LOG = f"""{ROW_CTES},
    orders AS (FROM deletes WHERE physical = 'NO' UNION ALL FROM restores),
    {_walk("orders", "audited")}
    SELECT table_name, row_id, request_id, if(request_type = 'DELETE', 1, 0) AS deleted,
           requested_by, requested_at
    FROM orders JOIN walk ON origin = orders.node JOIN given ON given.node = walk.node
    QUALIFY row_number() OVER (
        PARTITION BY walk.node ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1"""

DELETE_IMPACT = f"""{ROW_CTES}, {_walk("deletes", "true")}
    SELECT split_part(origin, ':', 2)::BIGINT AS listing_id,
           count(*) FILTER (table_name = 'listings') AS listing_rows,
           count(*) FILTER (table_name = 'assets') AS asset_rows,
           count(*) FILTER (table_name = 'expenses') AS expense_rows,
           count(*) FILTER (table_name = 'expense_shares') AS share_rows,
           count(*) FILTER (table_name = 'recharges') AS recharge_rows, max(steps) AS depth
    FROM walk JOIN given USING (node) GROUP BY origin"""

DELETE_BATCH_PLAN = f"""{ROW_CTES}, {soft_delete_ctes()},
    starts AS (
        SELECT node, row_number() OVER (ORDER BY row_id) AS place FROM soft_seeds
        UNION ALL SELECT node, 1 FROM given WHERE {MARKED} AND EXISTS (FROM soft_seeds)),
    {_walk("starts", "audited")},
    first_place AS (
        SELECT walk.node, min(place) AS place
        FROM starts JOIN walk ON origin = starts.node GROUP BY 1)
    SELECT batch_size, (place - 1) // batch_size + 1 AS batch_no, table_name,
           count(*) AS newly_marked
    FROM (SELECT *, unnest([10, 100, 1000]) AS batch_size FROM first_place) JOIN given USING (node)
    WHERE NOT {MARKED} GROUP BY ALL"""

DELETE_RESTORE_DRIFT = f"""{ROW_CTES}, {soft_delete_ctes()}, {_restore_ctes("soft", "soft_seeds")}
    SELECT table_name, row_id, given.deleted AS deleted_before,
           given.deleted_by AS deleted_by_before, restored.deleted AS deleted_after
    FROM (FROM given WHERE {AUDITED}) given JOIN restored USING (table_name, row_id)
    WHERE given.deleted IS DISTINCT FROM restored.deleted"""

INCOMPLETE_CASCADES = f"""{ROW_CTES}, {_walk("given WHERE deleted = 1", "audited")}
    SELECT live.table_name, live.row_id, steps AS distance, ancestor.table_name AS ancestor_table,
           ancestor.row_id AS ancestor_id
    FROM walk
    JOIN given live ON live.node = walk.node AND live.deleted = 0
    JOIN given ancestor ON ancestor.node = origin
    QUALIFY row_number() OVER (
        PARTITION BY walk.node ORDER BY steps, ancestor_table, ancestor_id) = 1"""

PURGE_BLOCKERS = f"""{ROW_CTES}
    SELECT marked.table_name, marked.row_id, constraint_name, count(*) AS blocking_rows
    FROM (FROM given WHERE {MARKED}) marked
    JOIN links ON parent = marked.node
    JOIN (FROM given WHERE NOT {MARKED} AND table_name <> 'recharges') other ON other.node = child
    GROUP BY ALL"""

PURGE_LOOSE_ENDS = f"""{ROW_CTES}, {purged()}
    SELECT 'loans' AS table_name, loan_id AS row_id, 'loans_asset_fk' AS constraint_name
    FROM loans WHERE 'assets:' || asset_id IN (FROM purge_marked)
    UNION ALL
    SELECT 'recharges', recharge_id, 'recharges_asset_fk' FROM recharges
    WHERE 'assets:' || asset_id IN (FROM purge_marked)
      AND 'recharges:' || recharge_id NOT IN (FROM purge_marked)"""

RESTORE_CONFLICTS = f"""{ROW_CTES}, {_restore_ctes()}
    SELECT DISTINCT table_name, row_id, constraint_name
    FROM restored JOIN links ON child = node
    WHERE deleted = 0 AND node IN (FROM restorable)
      AND parent IN (SELECT node FROM restored WHERE deleted = 1)"""
