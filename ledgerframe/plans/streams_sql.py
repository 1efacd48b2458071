"""DuckDB SQL batch queries equivalent to the final results of :mod:`ledgerframe.plans.streams`."""

from ledgerframe.plans.cascades_sql import AUDITED, MARKED, ROW_CTES, soft_delete_ctes
from ledgerframe.plans.loans_sql import (
    LOAN_CTES,
    dated_schedule_sql,
    cents_to_decimal_sql,
)

STREAM_LOAN_INTAKE = f"{LOAN_CTES} SELECT * FROM contracts"

STREAM_PLAN_CASH_FLOW = f"""{LOAN_CTES}
    SELECT date_trunc('month', effective_date)::DATE AS cash_month, count(*) AS instalments,
           {cents_to_decimal_sql("sum(payment)", 28)} AS payment, {cents_to_decimal_sql("sum(interest)", 28)} AS interest
    FROM ({dated_schedule_sql("contracts")}) GROUP BY 1"""

STREAM_REPRICING = f"""{LOAN_CTES}
    SELECT change_id, review.loan_id,
           CASE WHEN usable.loan_id IS NULL THEN 'NO_LOAN'
                WHEN review.annual_rate_pct IS NULL OR review.annual_rate_pct < 0 THEN 'BAD_RATE'
                WHEN quotes.loan_id IS NULL THEN 'BAD_INSTALMENT' ELSE 'QUOTED' END AS verdict,
           quotes.principal AS balance, old_payment, new_payment
    FROM (SELECT DISTINCT * FROM rate_changes) review
    LEFT JOIN usable ON usable.loan_id = review.loan_id
    LEFT JOIN quotes USING (change_id)"""

STREAM_SHARE_RESIDUALS = """
    SELECT expense_id, count(*) AS asset_count, (100 - sum(share_pct))::DECIMAL(20,4) AS residual
    FROM (FROM expense_shares QUALIFY row_number() OVER (
              PARTITION BY expense_id, asset_id
              ORDER BY row_version DESC NULLS LAST, updated_at DESC NULLS LAST,
                       share_pct DESC NULLS LAST) = 1)
    GROUP BY expense_id HAVING residual <> 0"""

STREAM_REFERENCE_CHECK = """
    SELECT *, verdict IN ('ORPHAN', 'PARENT_DELETED') AS quarantined
    FROM (
        SELECT recharge_id, amount,
               CASE WHEN expense_id IS NULL OR asset_id IS NULL THEN 'UNCHECKED'
                    WHEN NOT EXISTS (FROM expense_shares s
                                     WHERE s.expense_id = r.expense_id AND s.asset_id = r.asset_id)
                    THEN 'ORPHAN'
                    WHEN expense_id IN (SELECT expense_id FROM expenses WHERE deleted = 1)
                      OR asset_id IN (SELECT asset_id FROM assets WHERE deleted = 1)
                    THEN 'PARENT_DELETED' ELSE 'OK' END AS verdict
        FROM recharges r)"""

STREAM_SOFT_DELETE = f"""{ROW_CTES}, {soft_delete_ctes()}
    SELECT table_name, row_id, deleted_at FROM soft WHERE {AUDITED} AND {MARKED}"""

STREAM_REQUEST_ACTIVITY = """
    SELECT requested_at::DATE AS request_day,
           CASE WHEN request_type = 'DELETE' AND physical = 'NO' THEN 'SOFT'
                WHEN request_type = 'DELETE' AND physical = 'SI' THEN 'PURGE'
                WHEN request_type IN ('RESTORE', 'REPAIR') THEN request_type
                ELSE 'INVALID' END AS request_kind,
           count(*) AS requests,
           count(*) FILTER (received_at > requested_at + INTERVAL 24 HOUR) AS late_requests,
           count(DISTINCT requested_by) AS requesters
    FROM (SELECT DISTINCT * FROM work_requests WHERE requested_at IS NOT NULL) GROUP BY 1, 2"""

STREAM_UNDONE_DELETES = """
    SELECT DISTINCT removal.request_id AS delete_id, undo.request_id AS restore_id,
           listings.asset_no, removal.physical,
           (epoch_us(undo.requested_at) - epoch_us(removal.requested_at)) // 1000000
           AS seconds_between
    FROM work_requests removal
    JOIN listings USING (listing_id)
    JOIN work_requests undo ON undo.asset_no = listings.asset_no
    WHERE removal.request_type = 'DELETE' AND undo.request_type = 'RESTORE'
      AND undo.requested_at > removal.requested_at
      AND undo.requested_at <= removal.requested_at + INTERVAL 168 HOUR"""
