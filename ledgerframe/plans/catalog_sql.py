"""DuckDB SQL reference implementations of the queries in :mod:`ledgerframe.plans.catalog`."""

CATALOG_CTES = """
    WITH RECURSIVE
    described AS (
        SELECT defs.*, owner_name || '.' || table_name AS qualified, cols
        FROM constraint_defs defs
        JOIN (SELECT owner_name, constraint_name,
                     list(column_name ORDER BY column_position NULLS LAST, column_name) AS cols
              FROM constraint_columns GROUP BY ALL) USING (owner_name, constraint_name)),
    edges AS (
        SELECT child.owner_name, child.constraint_name, child.qualified AS child_table,
               child.cols AS child_cols, parent.qualified AS parent_table,
               parent.cols AS parent_cols
        FROM described child
        JOIN described parent ON parent.owner_name = child.r_owner_name
                             AND parent.constraint_name = child.r_constraint_name
        WHERE child.constraint_type = 'R' AND child.status = 'ENABLED'
          AND parent.constraint_type IN ('P', 'U'))"""

_REACHABILITY_CTES = f"""{CATALOG_CTES},
    reach(root_table, reached, steps) USING KEY (root_table, reached) AS (
        SELECT DISTINCT owner_name || '.' || table_name, owner_name || '.' || table_name, 0
        FROM constraint_defs
        UNION ALL
        SELECT DISTINCT reach.root_table, child_table, reach.steps + 1
        FROM reach JOIN edges ON parent_table = reach.reached
        ANTI JOIN recurring.reach known
          ON known.root_table = reach.root_table AND known.reached = child_table),
    closure AS (
        SELECT root_table, edges.*, steps + 1 AS depth
        FROM reach JOIN edges ON parent_table = reached),
    circles AS (
        SELECT there.root_table AS member, min(there.reached) AS group_name,
               count(*)::INT AS group_size
        FROM reach there
        JOIN reach back ON back.root_table = there.reached AND back.reached = there.root_table
        GROUP BY 1)"""

FK_EDGES = f"{CATALOG_CTES} SELECT * FROM edges"

DEPENDENCY_CLOSURE = (
    f"{_REACHABILITY_CTES} SELECT * EXCLUDE (child_cols, parent_cols) FROM closure"
)

DEPENDENCY_LEVELS = f"""{_REACHABILITY_CTES}
    SELECT root_table, parent_table AS table_name, array_to_string(parent_cols, ',') AS key_cols,
           2 * depth - 2 AS level_no
    FROM closure
    UNION
    SELECT root_table, child_table, array_to_string(child_cols, ','), 2 * depth - 1 FROM closure"""

DEPENDENCY_CYCLES = f"""{_REACHABILITY_CTES}
    SELECT owner_name, constraint_name, child_table, parent_table,
           child.group_name, child.group_size
    FROM edges
    JOIN circles child ON child.member = child_table
    JOIN circles parent ON parent.member = parent_table AND parent.group_name = child.group_name"""

TABLE_LOAD_ORDER = f"""{_REACHABILITY_CTES},
    between_groups AS (
        SELECT parent.group_name AS above, child.group_name AS below
        FROM edges
        JOIN circles child ON child.member = child_table
        JOIN circles parent ON parent.member = parent_table
        WHERE above <> below),
    waves(group_name, wave) AS (
        SELECT group_name, 0 FROM circles
        UNION
        SELECT below, wave + 1 FROM waves JOIN between_groups ON above = group_name)
    SELECT member AS table_name, max(wave) AS wave, group_size
    FROM circles JOIN waves USING (group_name) GROUP BY member, group_size"""

DISABLE_ALL_CONSTRAINTS = """
    SELECT owner_name, constraint_name, table_name, status AS old_status,
           if(switched, 'DISABLED', status) AS new_status,
           if(switched, if(constraint_type = 'R', 1, 2), NULL) AS phase
    FROM (SELECT *, status = 'ENABLED' AND NOT starts_with(table_name, 'BIN') AS switched
          FROM constraint_defs)"""

DISABLE_TABLE_CONSTRAINTS = """
    WITH enabled AS (FROM constraint_defs WHERE status = 'ENABLED')
    SELECT own.owner_name, own.constraint_name, own.table_name,
           CASE WHEN own.table_name = 'expenses' AND own.constraint_type = 'R' THEN 'FOREIGN_KEY'
                WHEN own.table_name = 'expenses' AND own.constraint_type = 'P' THEN 'PRIMARY_KEY'
                WHEN own.constraint_type = 'R' AND target.table_name = 'expenses'
                     AND target.constraint_type = 'P' THEN 'CASCADE' END AS cause
    FROM enabled own
    LEFT JOIN enabled target ON target.owner_name = own.r_owner_name
                            AND target.constraint_name = own.r_constraint_name
    WHERE cause IS NOT NULL"""
