"""Declared schemas of the servicing database. Unlisted tables use the schema in their files."""

AUDIT_COLUMNS = "deleted int, deleted_by string, deleted_at timestamp_ntz"

# Shares are entered in the narrow type, but a repair can produce much larger values. They are
# therefore read and stored in the wide type, which can read files written with either type.
ENTERED_SHARE = "decimal(9,4)"
STORED_SHARE = "decimal(18,4)"

SCHEMAS = {
    "loans": """
        loan_id bigint, plan_type string, start_date date, term int, payments_per_year int,
        principal decimal(16,2), annual_rate_pct decimal(9,6), first_no int, asset_id bigint""",
    "loan_intake": """
        intake_id bigint, loan_id bigint, plan_type string, start_date string, term string,
        payments_per_year string, principal string, annual_rate_pct string, first_no string,
        remark string, sent_at timestamp_ntz, received_at timestamp_ntz""",
    "rate_changes": """
        change_id bigint, loan_id bigint, instalment_no int, annual_rate_pct decimal(9,6),
        agreed_at timestamp_ntz, received_at timestamp_ntz""",
    "holidays": "holiday_id bigint, cal_year int, cal_month int, day_start int, day_end int",
    "assets": f"""
        asset_id bigint, asset_no bigint, property_id bigint, parent_asset_id bigint,
        main_listing_id bigint, asset_kind string, area_m2 decimal(12,2), {AUDIT_COLUMNS}""",
    "listings": f"""
        listing_id bigint, asset_no bigint, channel string, asking_price decimal(16,2),
        listed_on date, blurb string, {AUDIT_COLUMNS}""",
    "expenses": f"""
        expense_id bigint, expense_no bigint, listing_id bigint, corrects_expense_id bigint,
        expense_kind string, issued_on date, amount decimal(16,2), {AUDIT_COLUMNS}""",
    "expense_shares": f"""
        expense_id bigint, asset_id bigint, share_pct {STORED_SHARE}, row_version int,
        updated_at timestamp_ntz""",
    "recharges": f"""
        recharge_id bigint, expense_id bigint, asset_id bigint, amount decimal(16,2),
        billed_at timestamp_ntz, {AUDIT_COLUMNS}""",
    "work_requests": """
        request_id bigint, request_type string, physical string, listing_id bigint,
        asset_no bigint, expense_no bigint, requested_by string, requested_at timestamp_ntz,
        received_at timestamp_ntz""",
    "constraint_defs": """
        owner_name string, constraint_name string, table_name string, constraint_type string,
        status string, r_owner_name string, r_constraint_name string, check_condition string""",
    "constraint_columns": """
        owner_name string, constraint_name string, column_name string, column_position int""",
}

AUDITED_TABLES = tuple(
    name for name, schema_ddl in SCHEMAS.items() if AUDIT_COLUMNS in schema_ddl
)
