"""DuckDB SQL reference queries for :mod:`ledgerframe.plans.shares`."""

from ledgerframe.plans.cascades_sql import ROW_CTES, node, purged

_IS_REPAIR_REQUESTED = """coalesce(
    expense_no IN (SELECT expense_no FROM work_requests WHERE request_type = 'REPAIR'), false)"""


def _rank_shares_sql(shares_relation: str) -> str:
    """Return SQL that adds a per-expense residual column and flags the share to adjust by it."""
    return f"""
        SELECT *, coalesce(share_pct, 0)::DECIMAL(9,4) AS old_pct,
               (100 - sum(share_pct) OVER (PARTITION BY expense_id))::DECIMAL(20,4) AS residual,
               (old_pct + residual)::DECIMAL(20,4) AS new_pct,
               coalesce(residual <> 0, false) AND row_number() OVER (
                   PARTITION BY expense_id
                   ORDER BY old_pct, asset_id, row_version NULLS FIRST, share_pct NULLS FIRST
               ) = 1 AS takes_residual
        FROM {shares_relation}"""


SHARE_RESIDUALS = """
    SELECT expense_id, count(*) AS share_rows, count(*) - count(share_pct) AS null_shares,
           (100 - sum(share_pct))::DECIMAL(20,4) AS residual
    FROM expense_shares GROUP BY expense_id"""

SMALLEST_SHARES = """
    SELECT expense_id, expense_no, min(asset_id) AS asset_id, smallest_pct, count(*) AS tied_rows
    FROM (SELECT *, coalesce(share_pct, 0)::DECIMAL(9,4) AS smallest_pct FROM expense_shares
          QUALIFY rank() OVER (PARTITION BY expense_id ORDER BY smallest_pct) = 1)
    JOIN expenses USING (expense_id)
    GROUP BY expense_id, expense_no, smallest_pct"""

SHARE_REPAIR_PREVIEW = f"""
    SELECT expense_id, asset_id, residual, old_pct, new_pct,
           new_pct < 0 OR new_pct > 100 AS out_of_range, {_IS_REPAIR_REQUESTED} AS requested
    FROM ({_rank_shares_sql("expense_shares")}) JOIN expenses USING (expense_id) WHERE takes_residual"""

REBALANCE_SHARES = f"""
    SELECT expense_id, asset_id, if(changed, new_pct, share_pct) AS share_pct,
           row_version + changed::INT AS row_version, changed
    FROM (SELECT *, takes_residual AND expense_id IN (
              SELECT expense_id FROM expenses WHERE {_IS_REPAIR_REQUESTED}) AS changed
          FROM ({_rank_shares_sql("expense_shares")}))"""

REBALANCE_AFTER_PURGE = f"""{ROW_CTES}, {purged()},
    fates AS (
        SELECT *, {node("expense_shares", "s")} IN (FROM purge_marked) AS lost
        FROM expense_shares s)
    SELECT expense_id, lost_rows, asset_id, old_pct, new_pct
    FROM ({_rank_shares_sql("fates WHERE NOT lost")})
    JOIN (SELECT expense_id, count(*) AS lost_rows
          FROM fates WHERE lost GROUP BY 1) USING (expense_id)
    WHERE takes_residual AND 'expenses:' || expense_id IN (SELECT node FROM purged)"""

ALLOCATE_EXPENSES = """
    SELECT expense_id, asset_id, pct AS share_pct, (part + extra)::DECIMAL(28,2) AS allocated,
           extra::DECIMAL(28,2) AS adjustment
    FROM (
        SELECT *, round(amount * pct * 0.01, 2) AS part,
               if(row_number() OVER (PARTITION BY expense_id ORDER BY pct, asset_id) = 1,
                  amount - sum(part) OVER (PARTITION BY expense_id), 0) AS extra
        FROM (SELECT expense_id, asset_id, coalesce(sum(share_pct), 0)::DECIMAL(20,4) AS pct
              FROM expense_shares GROUP BY ALL)
        JOIN expenses USING (expense_id)
        WHERE deleted = 0 AND amount IS NOT NULL
          AND expense_id IN (SELECT expense_id FROM expense_shares WHERE share_pct IS NOT NULL))"""

# Pair each asset with itself and all of its ancestors, stopping when a cycle is detected.
_ANCESTORS_CTE = """
    WITH RECURSIVE ancestors(asset_id, ancestor_id, next_id, path) AS (
        SELECT asset_id, asset_id, parent_asset_id, [asset_id] FROM assets
        UNION ALL
        SELECT ancestors.asset_id, next_id, parent_asset_id, list_append(path, next_id)
        FROM ancestors JOIN assets ON assets.asset_id = next_id
        WHERE NOT list_contains(path, next_id))"""

ASSET_COST_ROLLUP = f"""{_ANCESTORS_CTE},
    costs AS (SELECT asset_id, sum(allocated) AS cost FROM ({ALLOCATE_EXPENSES}) GROUP BY 1)
    SELECT ancestor_id AS asset_id,
           coalesce(sum(cost) FILTER (len(path) = 1), 0)::DECIMAL(28,2) AS own_cost,
           count(*) AS family_size, coalesce(sum(cost), 0)::DECIMAL(28,2) AS total_cost
    FROM ancestors LEFT JOIN costs USING (asset_id) GROUP BY ancestor_id"""

ASSET_HIERARCHY = f"""{_ANCESTORS_CTE}
    SELECT asset_id, if(rejoins IS NULL, ancestor_id, list_min(path[rejoins:])) AS root_asset_id,
           (coalesce(rejoins, len(path)) - 1)::INT AS depth,
           CASE WHEN next_id IS NULL THEN 'TOP' WHEN rejoins IS NULL THEN 'DANGLING'
                ELSE 'CYCLE' END AS ending
    FROM (SELECT *, list_position(path, next_id) AS rejoins FROM ancestors
          QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY len(path) DESC) = 1)"""
