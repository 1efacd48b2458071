"""DuckDB SQL reference implementations of the queries in :mod:`ledgerframe.plans.integrity`.

Static SQL cannot resolve columns and conditions from a catalog table, so they are hard-coded
here. Only constraint types and statuses are read from the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from ledgerframe.plans.catalog_sql import FK_EDGES
from ledgerframe.plans.loans_sql import PARSE_LOANS, TERMS


@dataclass(frozen=True)
class StaticSchema:
    """Constraint definitions keyed by name. Primary keys are identified by the ``_pk`` suffix.

    Attributes:
        keys: Table and columns of each primary or unique key.
        foreign_keys: Table, columns and referenced key name of each foreign key.
        checks: Table and condition of each check constraint.
    """

    keys: dict[str, tuple[str, list[str]]]
    foreign_keys: dict[str, tuple[str, list[str], str]]
    checks: dict[str, tuple[str, str]]

    def tables(self) -> dict[str, str]:
        """Map each constraint name to its table."""
        return {
            name: spec[0]
            for name, spec in (self.keys | self.foreign_keys | self.checks).items()
        }

    def references(self, name: str) -> tuple[str, str]:
        """Return a foreign key's parent table and join condition (child ``c``, parent ``p``)."""
        _, child_columns, referenced_key = self.foreign_keys[name]
        parent, parent_columns = self.keys[referenced_key]
        column_pairs = zip(child_columns, parent_columns, strict=True)
        return parent, " AND ".join(
            f"c.{child_col} = p.{parent_col}" for child_col, parent_col in column_pairs
        )

    def offenders(self, name: str) -> str:
        """Build a query for the rows that violate a constraint."""
        table = self.tables()[name]
        if name in self.checks:
            return f"FROM {table} WHERE NOT ({self.checks[name][1]})"
        if name in self.foreign_keys:
            parent, join_condition = self.references(name)
            return f"""FROM {table} c WHERE NOT ({_has_null_sql(self.foreign_keys[name][1])})
                       AND NOT EXISTS (FROM {parent} p WHERE {join_condition})"""
        columns = self.keys[name][1]
        is_duplicate = f"count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"
        if name.endswith("_pk"):
            return f"FROM {table} QUALIFY {is_duplicate} OR {_has_null_sql(columns)}"
        return f"FROM {table} WHERE coalesce({', '.join(columns)}) IS NOT NULL QUALIFY {is_duplicate}"

    def verdicts(self) -> str:
        """Build a query for each constraint's name, table, ``verdict`` and ``violations``."""
        referenced_keys = {name: spec[2] for name, spec in self.foreign_keys.items()}
        violation_counts_sql = " UNION ALL ".join(
            f"""SELECT '{name}' AS constraint_name, '{table}' AS table_name, count(*) AS violations,
                       '{referenced_keys.get(name, "")}' AS referenced FROM ({self.offenders(name)})"""
            for name, table in self.tables().items()
        )
        return f"""
            WITH counts AS MATERIALIZED ({violation_counts_sql})
            SELECT own.constraint_name, own.table_name,
                   CASE WHEN parent.violations > 0 THEN 'BLOCKED'
                        WHEN own.violations > 0 THEN 'VIOLATED' ELSE 'VALID' END AS verdict,
                   own.violations
            FROM counts own LEFT JOIN counts parent ON parent.constraint_name = own.referenced"""


def _has_null_sql(columns: list[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


def _format_key_sql(columns: list[str]) -> str:
    return " || '|' || ".join(
        f"coalesce({column}::VARCHAR, 'NULL')" for column in columns
    )


ESTATE = StaticSchema(
    keys={
        "assets_pk": ("assets", ["asset_id"]),
        "assets_no_uk": ("assets", ["asset_no"]),
        "listings_pk": ("listings", ["listing_id"]),
        "expenses_pk": ("expenses", ["expense_id"]),
        "expenses_no_uk": ("expenses", ["expense_no"]),
        "expense_shares_pk": ("expense_shares", ["expense_id", "asset_id"]),
        "recharges_pk": ("recharges", ["recharge_id"]),
        "loans_pk": ("loans", ["loan_id"]),
        "rate_changes_pk": ("rate_changes", ["loan_id", "instalment_no"]),
        "rate_changes_id_uk": ("rate_changes", ["change_id"]),
    },
    foreign_keys={
        "assets_parent_fk": ("assets", ["parent_asset_id"], "assets_pk"),
        "assets_listing_fk": ("assets", ["main_listing_id"], "listings_pk"),
        "listings_asset_fk": ("listings", ["asset_no"], "assets_no_uk"),
        "expenses_listing_fk": ("expenses", ["listing_id"], "listings_pk"),
        "expenses_corrects_fk": ("expenses", ["corrects_expense_id"], "expenses_pk"),
        "expense_shares_expense_fk": ("expense_shares", ["expense_id"], "expenses_pk"),
        "expense_shares_asset_fk": ("expense_shares", ["asset_id"], "assets_pk"),
        "recharges_share_fk": (
            "recharges",
            ["expense_id", "asset_id"],
            "expense_shares_pk",
        ),
        "recharges_asset_fk": ("recharges", ["asset_id"], "assets_pk"),
        "loans_asset_fk": ("loans", ["asset_id"], "assets_pk"),
        "rate_changes_loan_fk": ("rate_changes", ["loan_id"], "loans_pk"),
    },
    checks={
        "assets_area_ck": ("assets", "area_m2 > 0"),
        "assets_flag_ck": ("assets", "deleted IN (0, 1)"),
        "listings_price_ck": ("listings", "asking_price > 0"),
        "listings_stamp_ck": ("listings", "deleted = 0 OR deleted_at IS NOT NULL"),
        "expenses_kind_nn": ("expenses", "expense_kind IS NOT NULL"),
        "expenses_total_nn": ("expenses", "amount IS NOT NULL"),
        "expense_shares_pct_ck": ("expense_shares", "share_pct BETWEEN 0 AND 100"),
        "expense_shares_version_ck": ("expense_shares", "row_version >= 0"),
        "recharges_amount_ck": ("recharges", "amount <> 0"),
        "loans_first_no_ck": ("loans", "first_no BETWEEN 1 AND term"),
        "loans_principal_ck": ("loans", "principal >= 0"),
        "loans_start_nn": ("loans", "start_date IS NOT NULL"),
        "rate_changes_rate_ck": ("rate_changes", "annual_rate_pct >= 0"),
    },
)

_VALIDATION_CTE = f"""
    WITH judged AS MATERIALIZED (
        FROM (FROM constraint_defs WHERE owner_name = 'estate')
        JOIN ({ESTATE.verdicts()}) USING (constraint_name, table_name))"""

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, {_format_key_sql(columns)} AS key_text,
               '{table}' AS table_name,
               if({name.endswith("_pk")} AND ({_has_null_sql(columns)}), 'NULL_KEY', 'DUPLICATE')
               AS problem, count(*) AS row_count
        FROM ({ESTATE.offenders(name)}) GROUP BY ALL"""
    for name, (table, columns) in ESTATE.keys.items()
)

FK_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, {_format_key_sql(columns)} AS key_text,
               '{table}' AS table_name,
               count(*) AS orphan_rows
        FROM ({ESTATE.offenders(name)}) GROUP BY ALL"""
    for name, (table, columns, _) in ESTATE.foreign_keys.items()
)

CHECK_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, '{table}' AS table_name, #1 AS row_id
        FROM ({ESTATE.offenders(name)})""" for name, (table, _) in ESTATE.checks.items()
)

VALIDATE_CONSTRAINTS = f"""{_VALIDATION_CTE}
    SELECT constraint_name, table_name, constraint_type, verdict, violations FROM judged"""

VALIDATE_TABLES = f"""{_VALIDATION_CTE},
    scoped AS (
        SELECT *, CASE WHEN table_name = 'expenses' AND constraint_type IN ('P', 'R') THEN 'OWN'
                       WHEN r_constraint_name = 'expenses_pk' THEN 'INCOMING'
                       WHEN status = 'DISABLED' THEN 'SWEEP' END AS direct
        FROM judged)
    SELECT constraint_name, table_name, coalesce(direct, 'REFERENCED') AS reason,
           verdict, violations,
           if(direct IS NULL, status, if(verdict = 'VALID', 'ENABLED', 'DISABLED')) AS new_status
    FROM scoped
    WHERE direct IS NOT NULL
       OR constraint_name IN (SELECT r_constraint_name FROM scoped WHERE direct IS NOT NULL)"""

ENABLE_ALL_CONSTRAINTS = f"""{_VALIDATION_CTE},
    steps AS (
        SELECT *,
               row_number() OVER (ORDER BY constraint_type = 'R', constraint_name)::INT AS step_no
        FROM judged WHERE status = 'DISABLED')
    SELECT constraint_name, table_name, step_no,
           CASE WHEN step_no > stop THEN 'NOT_TRIED' WHEN step_no = stop THEN 'FAILED'
                ELSE 'ENABLED' END AS outcome,
           if(step_no > stop, NULL, violations) AS violations
    FROM (SELECT *, min(step_no) FILTER (verdict <> 'VALID') OVER () AS stop FROM steps)"""

RELOAD_LOANS_CHECKED = f"""{_VALIDATION_CTE},
    reloaded AS (FROM loans UNION ALL SELECT loan_id, {TERMS}, NULL FROM ({PARSE_LOANS}))
    SELECT constraint_name,
           judged.verdict AS verdict_before, judged.violations AS violations_before,
           later.verdict AS verdict_after, later.violations AS violations_after
    FROM judged
    JOIN (WITH loans AS (FROM reloaded) FROM ({ESTATE.verdicts()})) later USING (constraint_name)
    WHERE judged.table_name = 'loans' OR r_constraint_name = 'loans_pk'"""

_TABLES = sorted(set(ESTATE.tables().values()))
_NUMBERED_ROWS_CTES = ", ".join(f"""distinct_{table} AS MATERIALIZED (
            SELECT *, '{table}:' || row_number() OVER () AS node
            FROM (SELECT DISTINCT * FROM {table}))""" for table in _TABLES)
_ROW_EDGES = " UNION ALL ".join(
    "SELECT p.node AS parent, c.node AS child FROM {} c JOIN {} p ON {}".format(
        table, *ESTATE.references(name)
    )
    for name, (table, _, _) in ESTATE.foreign_keys.items()
)
_VIOLATING_ROWS = " UNION ".join(
    f"SELECT node FROM ({ESTATE.offenders(name)})" for name in ESTATE.tables()
)

_QUARANTINE_CTES = f"""
    WITH {_NUMBERED_ROWS_CTES}, quarantine AS MATERIALIZED (
        WITH RECURSIVE {", ".join(f"{table} AS (FROM distinct_{table})" for table in _TABLES)},
        links AS MATERIALIZED ({_ROW_EDGES}),
        gone(node, round_no) USING KEY (node) AS (
            SELECT node, 1 FROM ({_VIOLATING_ROWS})
            UNION ALL
            SELECT DISTINCT child, gone.round_no + 1
            FROM gone JOIN links ON parent = gone.node
            ANTI JOIN recurring.gone earlier ON earlier.node = child)
        FROM gone)"""

QUARANTINE_VIOLATIONS = f"""{_QUARANTINE_CTES}
    SELECT split_part(node, ':', 1) AS table_name, round_no, count(*) AS quarantined
    FROM quarantine GROUP BY ALL"""


def _cleanup_stage_report_sql(stage_no: int, status_expr: str, prefix: str) -> str:
    """Build a stage report on tables ``<prefix>_*``, with estate statuses set to ``status_expr``."""
    return f"""(
        WITH {", ".join(f"{table} AS (FROM {prefix}_{table})" for table in _TABLES)},
        constraint_defs AS (
            SELECT * REPLACE (if(owner_name = 'estate' AND table_name NOT LIKE 'BIN%',
                                 {status_expr}, status) AS status)
            FROM given_constraint_defs)
        SELECT {stage_no} AS stage_no, owner_name,
               count(*) FILTER (status = 'ENABLED') AS enabled_constraints,
               count(*) FILTER (status = 'DISABLED') AS disabled_constraints,
               count(child_table) AS edges,
               if(owner_name = 'estate',
                  {" + ".join(f"(SELECT count(*) FROM {table})" for table in _TABLES)},
                  NULL) AS table_rows,
               if(owner_name = 'estate', (SELECT sum(violations) FROM ({ESTATE.verdicts()})),
                  NULL)::BIGINT AS violations
        FROM constraint_defs LEFT JOIN ({FK_EDGES}) USING (owner_name, constraint_name)
        GROUP BY owner_name)"""


_CLEANUP_STATE_CTES = ", ".join(
    f"""given_{table} AS (FROM {table}),
        kept_{table} AS (FROM distinct_{table} ANTI JOIN quarantine USING (node))"""
    for table in _TABLES
)

SCHEMA_CLEANUP_RUN = f"""{_QUARANTINE_CTES}, {_CLEANUP_STATE_CTES},
    given_constraint_defs AS (FROM constraint_defs)
    {_cleanup_stage_report_sql(0, "status", "given")} UNION ALL {_cleanup_stage_report_sql(1, "'DISABLED'", "given")}
    UNION ALL {_cleanup_stage_report_sql(2, "'DISABLED'", "kept")}
    UNION ALL {_cleanup_stage_report_sql(3, "'ENABLED'", "kept")}"""
