"""DuckDB SQL reference queries for :mod:`ledgerframe.plans.loans`."""

TERMS = "plan_type, start_date, term, payments_per_year, principal, annual_rate_pct, first_no"
AMOUNTS = (
    "payment",
    "interest",
    "principal_paid",
    "opening_balance",
    "closing_balance",
)

_VERDICT = """
    CASE WHEN plan_type IS NULL OR start_date IS NULL OR term IS NULL OR payments_per_year IS NULL
              OR principal IS NULL OR annual_rate_pct IS NULL OR first_no IS NULL THEN 'MISSING'
         WHEN plan_type NOT IN ('FRENCH', 'GERMAN') THEN 'PLAN_TYPE'
         WHEN payments_per_year < 1 THEN 'FREQUENCY'
         WHEN principal < 0 OR annual_rate_pct < 0 OR principal >= 1000000000000 THEN 'AMOUNT'
         WHEN NOT (1 <= first_no AND first_no <= term AND term <= 9999) THEN 'NUMBERING'
         ELSE 'OK' END"""

# The periodic rate is the fraction RATE / DIVISOR.
RATE = "(annual_rate_pct::DECIMAL(18,6) * 1000000)::HUGEINT"
DIVISOR = "(payments_per_year::HUGEINT * 100000000)"
_CENTS = "(principal::DECIMAL(20,2) * 100)::HUGEINT"
_INSTALMENT_COUNT = "(term - first_no + 1)"
_PERIODIC_RATE = f"({RATE}::DOUBLE / {DIVISOR}::DOUBLE)"
_IS_ANNUITY = "plan_type = 'FRENCH' AND annual_rate_pct > 0"


def cents_to_decimal_sql(cents: str, precision: int = 16) -> str:
    """Return SQL that converts integer cents to a decimal amount."""
    return f"(({cents})::DECIMAL(30,0) * 0.01)::DECIMAL({precision},2)"


def round_fraction_sql(numerator: str, denominator: str) -> str:
    """Return SQL that rounds an exact fraction half away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))"


def _round_double_sql(cents: str) -> str:
    return f"floor(({cents}) * (1 + 2e-15) + 0.5)::HUGEINT"


def _discount_sql(periods: str) -> str:
    """Return SQL for ``1 - (1 + i) ** -periods``.

    Uses hyperbolic functions to avoid precision loss at small rates.
    """
    tanh_expr = f"tanh(({periods}) * atanh({_PERIODIC_RATE} / (2 + {_PERIODIC_RATE})))"
    return f"(2 * {tanh_expr} / (1 + {tanh_expr}))"


def _annuity_balance_sql(remaining_periods: str) -> str:
    return f"{_CENTS}::DOUBLE * ({_discount_sql(remaining_periods)} / {_discount_sql(_INSTALMENT_COUNT)})"


def _balance_sql(remaining_periods: str) -> str:
    straight_line_balance = round_fraction_sql(
        f"{_CENTS} * ({remaining_periods})", _INSTALMENT_COUNT
    )
    return f"if({_IS_ANNUITY}, {_round_double_sql(_annuity_balance_sql(remaining_periods))}, {straight_line_balance})"


def price_instalments_sql(instalments_query: str) -> str:
    """Return SQL that adds the five ``AMOUNTS`` columns, in cents, to each instalment.

    The rows of ``instalments_query`` must include the loan terms.
    """
    remaining_periods = "term - instalment_no + 1"
    level_payment = _round_double_sql(
        f"{_CENTS}::DOUBLE * {_PERIODIC_RATE} / {_discount_sql(_INSTALMENT_COUNT)}"
    )
    return f"""
        SELECT *,
               if({_IS_ANNUITY}, {_round_double_sql(f"{_annuity_balance_sql(remaining_periods)} * {_PERIODIC_RATE}")},
                  {round_fraction_sql(f"{_CENTS} * ({remaining_periods}) * {RATE}", f"{_INSTALMENT_COUNT} * {DIVISOR}")}) AS interest,
               if({_IS_ANNUITY}, {level_payment}, {round_fraction_sql(_CENTS, _INSTALMENT_COUNT)} + interest) AS payment,
               payment - interest AS principal_paid,
               {_balance_sql(remaining_periods)} AS opening_balance,
               {_balance_sql("term - instalment_no")} AS closing_balance
        FROM ({instalments_query})"""


def _add_months_sql(start_date: str, months: str) -> str:
    shifted_date = f"({start_date} + to_months(({months})::INT))::DATE"
    return f"if({start_date} = last_day({start_date}), last_day({shifted_date}), {shifted_date})"


def _expand_instalments_sql(loans_relation: str) -> str:
    return f"""
        SELECT *, {_add_months_sql("start_date", "instalment_no")} AS due_date
        FROM (SELECT *, unnest(range(first_no, term + 1))::INT AS instalment_no FROM {loans_relation})"""


def _collection_dates_sql(instalments_query: str) -> str:
    return f"""
        SELECT due.*,
               CASE WHEN strftime(due_date, '%m-%d') = '08-15' THEN if(isodow(due_date) = 6, 1, 2)
                    WHEN isodow(due_date) = 7 THEN if(monday.day IS NULL, 4, 3)
                    ELSE if(same.day IS NULL, 6, 5) END AS rule_no,
               [due_date + 2, due_date + 1, monday.range_end + 1, due_date + 1,
                same.range_end + 1, due_date][rule_no] AS effective_date
        FROM ({instalments_query}) due
        LEFT JOIN covered monday ON monday.day = due_date + 1
        LEFT JOIN covered same ON same.day = due_date"""


def dated_schedule_sql(loans_relation: str) -> str:
    """Return SQL for all instalments of the given loans.

    Each row includes the amounts in cents, the due date and the collection date.
    """
    return _collection_dates_sql(
        price_instalments_sql(_expand_instalments_sql(loans_relation))
    )


def _parse_number_sql(field_name: str, pattern: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(replace(text.{field_name}, ',', '.') AS {sql_type})"
    return f"if(regexp_full_match(text.{field_name}, '{pattern}'), {cast_expr}, NULL) AS {field_name}"


_TEXT_FIELDS = TERMS.split(", ")
_DECIMAL_AMOUNTS = ", ".join(
    f"{cents_to_decimal_sql(name)} AS {name}" for name in AMOUNTS
)

# CTEs shared by most queries below. DuckDB evaluates only the ones a query references.
LOAN_CTES = f"""
    WITH RECURSIVE
    distinct_loans AS (SELECT DISTINCT * FROM loans WHERE loan_id IS NOT NULL),
    screened AS (
        SELECT *, if(count(*) OVER (PARTITION BY loan_id) > 1, 'CONFLICT', {_VERDICT}) AS verdict
        FROM distinct_loans),
    usable AS (SELECT * EXCLUDE (verdict) FROM screened WHERE verdict = 'OK'),
    ranges AS (
        SELECT TRY(make_date(cal_year, cal_month, day_start)) AS range_start,
               TRY(make_date(cal_year, cal_month, day_end)) AS range_end
        FROM holidays WHERE cal_month <> 8),
    covered AS (
        SELECT range_start + n::INT AS day, max(range_end) AS range_end
        FROM (SELECT *, unnest(range(range_end - range_start + 1)) AS n FROM ranges) GROUP BY 1),
    trimmed AS (
        SELECT DISTINCT intake_id, loan_id, sent_at,
               {{{", ".join(f"{name}: nullif(trim({name}, ' '), '')" for name in _TEXT_FIELDS)}}}
               AS text
        FROM loan_intake),
    typed AS (
        SELECT *, text.plan_type AS plan_type, string_split(text.start_date, '/') AS part,
               TRY_CAST(part[3] AS INT) AS written_year,
               written_year + if(len(part[3]) = 4, 0, if(written_year < 50, 2000, 1900)) AS year,
               if(regexp_full_match(text.start_date, '[0-9][0-9]?/[0-9][0-9]?/([0-9][0-9]){{1,2}}')
                  AND year > 0,
                  TRY(make_date(year, part[2]::INT, part[1]::INT)), NULL) AS start_date,
               {_parse_number_sql("term", "-?[0-9]+", "INT")},
               {_parse_number_sql("payments_per_year", "-?[0-9]+", "INT")},
               {_parse_number_sql("principal", "-?[0-9]+(,[0-9]+)?", "DECIMAL(16,2)")},
               {_parse_number_sql("annual_rate_pct", "-?[0-9]+(,[0-9]+)?", "DECIMAL(9,6)")},
               {_parse_number_sql("first_no", "-?[0-9]+", "INT")}
        FROM trimmed),
    contracts AS (
        SELECT loan_id, intake_id, {TERMS},
               count(*) OVER (PARTITION BY loan_id) AS accepted_messages
        FROM typed WHERE loan_id IS NOT NULL AND {_VERDICT} = 'OK'
        QUALIFY row_number() OVER (
            PARTITION BY loan_id ORDER BY sent_at DESC NULLS LAST, intake_id DESC) = 1),
    merged AS (
        SELECT loan_id, {TERMS}, asset_id, 'UNCHANGED' AS outcome
        FROM usable ANTI JOIN contracts USING (loan_id)
        UNION ALL
        SELECT loan_id, {", ".join(f"sent.{name}" for name in _TEXT_FIELDS)}, asset_id,
               CASE WHEN kept.term IS NULL THEN 'INSERTED'
                    WHEN {" AND ".join(f"sent.{name} = kept.{name}" for name in _TEXT_FIELDS)}
                    THEN 'UNCHANGED' ELSE 'UPDATED' END
        FROM contracts sent LEFT JOIN usable kept USING (loan_id)),
    schedule AS ({price_instalments_sql(_expand_instalments_sql("usable"))}),
    valid_changes AS (
        SELECT DISTINCT loan_id, change_id, instalment_no, agreed_at,
               changes.annual_rate_pct AS new_rate
        FROM rate_changes changes JOIN usable USING (loan_id)
        WHERE changes.annual_rate_pct >= 0 AND instalment_no BETWEEN first_no AND term),
    restarted AS (
        SELECT change_id, agreed_at, loan_id, plan_type, start_date, term, payments_per_year,
               {cents_to_decimal_sql("opening_balance")} AS principal, new_rate AS annual_rate_pct,
               instalment_no AS first_no, instalment_no, {cents_to_decimal_sql("payment")} AS old_payment
        FROM valid_changes JOIN schedule USING (loan_id, instalment_no)),
    quotes AS (SELECT *, {cents_to_decimal_sql("payment")} AS new_payment FROM ({price_instalments_sql("FROM restarted")})),
    repriced AS (
        SELECT loan_id, {TERMS}, old_payment, new_payment FROM quotes
        QUALIFY row_number() OVER (
            PARTITION BY loan_id ORDER BY agreed_at DESC NULLS LAST, change_id DESC) = 1),
    winning_changes AS (
        FROM valid_changes QUALIFY row_number() OVER (
            PARTITION BY loan_id, instalment_no
            ORDER BY agreed_at DESC NULLS LAST, change_id DESC) = 1),
    instalment_rates AS (
        SELECT due.loan_id, due.instalment_no, coalesce(new_rate, annual_rate_pct) AS rate
        FROM ({_expand_instalments_sql("usable")}) due
        ASOF LEFT JOIN winning_changes USING (loan_id, instalment_no)),
    periods AS (
        SELECT loan_id,
               row_number() OVER (
                   PARTITION BY loan_id ORDER BY min(instalment_no))::INT AS period_no,
               min(instalment_no) AS from_no, max(instalment_no) AS to_no, rate AS annual_rate_pct
        FROM (SELECT *, instalment_no - row_number() OVER (
                  PARTITION BY loan_id, rate ORDER BY instalment_no) AS run FROM instalment_rates)
        GROUP BY loan_id, rate, run),
    first_rows AS (
        SELECT loan_id, instalment_no, term, annual_rate_pct, payments_per_year, payment,
               opening_balance, opening_balance * {RATE} AS accrued,
               {round_fraction_sql("accrued", DIVISOR)} AS interest,
               {round_fraction_sql(f"payment * {DIVISOR} - accrued", DIVISOR)} AS principal_paid,
               {round_fraction_sql(f"(opening_balance - payment) * {DIVISOR} + accrued", DIVISOR)}
               AS closing_balance
        FROM schedule WHERE plan_type = 'FRENCH' AND instalment_no = first_no)"""


def _stored_plan_sql(plan_type: str) -> str:
    return f"""{LOAN_CTES}
        SELECT loan_id, instalment_no, {_PERIODIC_RATE} AS periodic_rate, {_DECIMAL_AMOUNTS}, due_date,
               effective_date, term - instalment_no AS remaining, instalment_no - 1 AS previous_no
        FROM ({dated_schedule_sql("contracts")}) WHERE plan_type = '{plan_type}'"""


def _book_schedule_sql(plan_type: str) -> str:
    return f"""{LOAN_CTES}
        SELECT loan_id, instalment_no, {_DECIMAL_AMOUNTS}, due_date, effective_date
        FROM ({dated_schedule_sql("usable")}) WHERE plan_type = '{plan_type}'"""


FRENCH_PLAN_JOB = _stored_plan_sql("FRENCH")

GERMAN_PLAN_JOB = _stored_plan_sql("GERMAN")

FRENCH_SCHEDULE = _book_schedule_sql("FRENCH")

GERMAN_SCHEDULE = _book_schedule_sql("GERMAN")

_PARSE_ERRORS = ", ".join(
    f"if({name} IS NULL AND text.{name} IS NOT NULL, '{name}', NULL)"
    for name in _TEXT_FIELDS
)
PARSE_LOANS = f"""{LOAN_CTES}
    SELECT intake_id, loan_id, {TERMS}, concat_ws(',', {_PARSE_ERRORS}) AS errors FROM typed"""

SCREEN_LOANS = f"""{LOAN_CTES}
    SELECT DISTINCT loan_id, verdict, if(verdict = 'OK', {_INSTALMENT_COUNT}, 0) AS instalments, source_rows
    FROM screened
    JOIN (SELECT loan_id, count(*) AS source_rows FROM loans GROUP BY 1) USING (loan_id)"""

UPSERT_LOANS = f"{LOAN_CTES} SELECT * FROM merged"

MERGE_UPDATE = """
    WITH latest AS (
        SELECT loan_id, annual_rate_pct AS new_rate FROM rate_changes
        QUALIFY row_number() OVER (
            PARTITION BY loan_id ORDER BY agreed_at DESC NULLS LAST, change_id DESC) = 1),
    matched AS (
        SELECT loan_id, principal, annual_rate_pct AS old_rate, new_rate,
               coalesce(new_rate >= 0 AND new_rate <> annual_rate_pct, false) AS updated
        FROM loans LEFT JOIN latest USING (loan_id))
    SELECT loan_id, principal, if(updated, new_rate, old_rate) AS annual_rate_pct,
           if(updated, old_rate, NULL) AS previous_rate_pct, updated
    FROM matched"""

REFRESH_SCHEDULES = f"""{LOAN_CTES}
    SELECT loan_id, count(*) AS instalments, min(effective_date) AS first_effective_date,
           max(effective_date) AS last_effective_date, {cents_to_decimal_sql("sum(payment)", 28)} AS total_payment,
           {cents_to_decimal_sql("sum(interest)", 28)} AS total_interest, outcome <> 'UNCHANGED' AS rebuilt
    FROM ({dated_schedule_sql("merged")}) GROUP BY loan_id, outcome"""

EXPAND_INSTALMENTS = f"""{LOAN_CTES}
    SELECT loan_id, instalment_no, instalment_no - 1 AS previous_no,
           term - instalment_no AS remaining, {_PERIODIC_RATE} AS periodic_rate
    FROM ({_expand_instalments_sql("usable")})"""

DUE_DATES = f"""{LOAN_CTES}
    SELECT loan_id, instalment_no, due_date,
           if(12 % payments_per_year = 0,
              {_add_months_sql("start_date", "instalment_no * 12 // payments_per_year")},
              NULL) AS period_due_date
    FROM ({_expand_instalments_sql("usable")})"""

ROLL_BUSINESS_DATES = f"""{LOAN_CTES}
    SELECT loan_id, instalment_no, due_date, effective_date, rule_no
    FROM ({_collection_dates_sql(_expand_instalments_sql("usable"))})"""

CLOSED_DAY_COLLECTIONS = f"""{LOAN_CTES},
    collections AS ({_collection_dates_sql(_expand_instalments_sql("usable"))}),
    waiting(effective_date, candidate) AS (
        SELECT DISTINCT effective_date, effective_date FROM collections
        UNION ALL
        SELECT effective_date, candidate + 1 FROM waiting
        WHERE isodow(candidate) = 7 OR strftime(candidate, '%m-%d') = '08-15'
           OR candidate IN (SELECT day FROM covered))
    SELECT loan_id, instalment_no, due_date, effective_date, next_open_date
    FROM collections
    JOIN (SELECT effective_date, max(candidate) AS next_open_date FROM waiting GROUP BY 1)
        USING (effective_date)
    WHERE next_open_date > effective_date"""

REPRICE_LOANS = f"{LOAN_CTES} SELECT * FROM repriced"

REBASE_LOANS = f"""{LOAN_CTES},
    rebased AS (
        SELECT loan_id, plan_type, {_add_months_sql("start_date", "first_no - 1")} AS start_date,
               {_INSTALMENT_COUNT} AS term, payments_per_year, principal, annual_rate_pct, 1 AS first_no,
               start_date AS old_start, first_no - 1 AS skipped
        FROM repriced)
    SELECT loan_id, {TERMS},
           count_if(due_date <> {_add_months_sql("old_start", "instalment_no + skipped")})::INT
           AS shifted_dates
    FROM ({_expand_instalments_sql("rebased")}) GROUP BY ALL"""

RATE_PERIODS = f"{LOAN_CTES} SELECT * FROM periods"

VARIABLE_RATE_SCHEDULE = f"""{LOAN_CTES},
    legs AS (
        SELECT loan_id, period_no, plan_type, term, payments_per_year, principal,
               periods.annual_rate_pct, from_no AS first_no, to_no
        FROM periods JOIN usable USING (loan_id) WHERE period_no = 1
        UNION ALL
        SELECT periods.loan_id, periods.period_no, plan_type, term, payments_per_year, owed,
               periods.annual_rate_pct, from_no, periods.to_no
        FROM (SELECT *, {cents_to_decimal_sql(_balance_sql("term - to_no"))} AS owed FROM legs) previous
        JOIN periods
          ON periods.loan_id = previous.loan_id AND periods.period_no = previous.period_no + 1),
    leg_rows AS (SELECT *, unnest(range(first_no, to_no + 1))::INT AS instalment_no FROM legs)
    SELECT loan_id, instalment_no, period_no, annual_rate_pct, {_DECIMAL_AMOUNTS}
    FROM ({price_instalments_sql("FROM leg_rows")})"""

_REVIEWED_INSTALMENTS = f"""
    SELECT *, {_add_months_sql("start_date", "instalment_no - 1")} AS since,
           {_add_months_sql("start_date", "instalment_no")} AS due_date,
           (interest * 100)::HUGEINT * (DATE '2024-12-31' - since) AS interest_days
    FROM ({VARIABLE_RATE_SCHEDULE}) JOIN (SELECT loan_id, start_date FROM usable) USING (loan_id)"""

CLOSE_LOAN_BOOK = f"""{LOAN_CTES}
    SELECT loan_id, instalment_no AS next_no, opening_balance AS balance,
           {cents_to_decimal_sql(round_fraction_sql("interest_days", "(due_date - since)"))} AS accrued_interest,
           (balance + accrued_interest)::DECIMAL(16,2) AS payoff, payment AS next_payment,
           effective_date AS next_collection
    FROM ({_collection_dates_sql(_REVIEWED_INSTALMENTS)})
    WHERE since <= DATE '2024-12-31' AND DATE '2024-12-31' < due_date"""

FIRST_INSTALMENTS = (
    f"{LOAN_CTES} SELECT loan_id, instalment_no, {_DECIMAL_AMOUNTS} FROM first_rows"
)

ROLLED_FORWARD_SCHEDULE = f"""{LOAN_CTES},
    ledger AS (
        SELECT loan_id, instalment_no, term, annual_rate_pct, payments_per_year, payment,
               opening_balance, interest
        FROM first_rows
        UNION ALL
        SELECT loan_id, instalment_no + 1, term, annual_rate_pct, payments_per_year, payment,
               carried, accrued
        FROM (SELECT *, opening_balance - payment + interest AS carried,
                     {round_fraction_sql(f"carried * {RATE}", DIVISOR)} AS accrued FROM ledger)
        WHERE instalment_no < term
          AND greatest(abs(accrued), abs(payment - accrued), abs(carried - payment + accrued))
              < 10000000000000000)
    SELECT loan_id, instalment_no, {_DECIMAL_AMOUNTS}
    FROM (SELECT *, payment - interest AS principal_paid,
                 opening_balance - principal_paid AS closing_balance FROM ledger)"""

MONTHLY_CASH_FLOW = f"""{LOAN_CTES}
    SELECT plan_type, date_trunc('month', effective_date)::DATE AS cash_month,
           count(*) AS instalments, count(DISTINCT loan_id) AS paying_loans,
           {", ".join(f"{cents_to_decimal_sql(f'sum({name})', 28)} AS {name}" for name in AMOUNTS[:3])}
    FROM ({dated_schedule_sql("usable")}) GROUP BY 1, 2"""

YEAR_END_BALANCES = f"""{LOAN_CTES},
    year_ends AS (
        SELECT loan_id, year(start_date)::INT AS vintage, year(due_date)::INT AS balance_year,
               {RATE} AS rate, arg_max(closing_balance, instalment_no) AS owed
        FROM schedule GROUP BY ALL)
    SELECT vintage, balance_year, count(*) FILTER (owed > 0) AS open_loans,
           {cents_to_decimal_sql("sum(owed)", 28)} AS balance,
           sum(owed * rate)::DOUBLE / nullif(sum(owed), 0)::DOUBLE / 1000000 AS average_rate_pct
    FROM year_ends GROUP BY 1, 2"""


def _schedule_as_plan_type_sql(plan_type: str) -> str:
    return price_instalments_sql(
        _expand_instalments_sql(
            f"(SELECT * REPLACE ('{plan_type}' AS plan_type) FROM usable)"
        )
    )


COMPARE_PLAN_TYPES = f"""{LOAN_CTES}
    SELECT loan_id, {cents_to_decimal_sql("sum(french.interest)", 28)} AS french_interest,
           {cents_to_decimal_sql("sum(german.interest)", 28)} AS german_interest,
           {cents_to_decimal_sql("arg_min(french.payment, instalment_no)")} AS french_first_payment,
           {cents_to_decimal_sql("arg_min(german.payment, instalment_no)")} AS german_first_payment,
           min(instalment_no) FILTER (german.payment < french.payment) AS crossover_no
    FROM ({_schedule_as_plan_type_sql("FRENCH")}) french
    JOIN ({_schedule_as_plan_type_sql("GERMAN")}) german USING (loan_id, instalment_no)
    GROUP BY loan_id"""

RECONCILE_SCHEDULES = f"""{LOAN_CTES}
    SELECT loan_id, {cents_to_decimal_sql("sum(principal_paid)", 28)} AS total_principal,
           {cents_to_decimal_sql("sum(interest)", 28)} AS total_interest,
           (total_principal - principal)::DECIMAL(16,2) AS drift,
           count_if(gap <> 0)::INT AS uneven_rows,
           min(instalment_no) FILTER (gap <> 0) AS first_uneven_no
    FROM (SELECT *, opening_balance - principal_paid - closing_balance AS gap FROM schedule)
    GROUP BY loan_id, principal"""

RATE_SHOCK_IMPACT = f"""{LOAN_CTES},
    running AS (
        FROM schedule WHERE due_date >= DATE '2025-01-01'
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY instalment_no) = 1),
    shocked AS (
        SELECT shock_bp, loan_id, plan_type, start_date, term, payments_per_year,
               {cents_to_decimal_sql("opening_balance")} AS principal, instalment_no AS first_no,
               greatest(annual_rate_pct + shock_bp * 0.01, 0) AS annual_rate_pct
        FROM (SELECT *, unnest([-100, 0, 100, 200]) AS shock_bp FROM running))
    SELECT shock_bp, plan_type, count(DISTINCT loan_id) AS running_loans,
           {cents_to_decimal_sql("sum(opening_balance) FILTER (instalment_no = first_no)", 28)} AS balance,
           {cents_to_decimal_sql("sum(payment) FILTER (instalment_no = first_no)", 28)} AS next_payment,
           {cents_to_decimal_sql("sum(interest)", 28)} AS remaining_interest
    FROM ({price_instalments_sql(_expand_instalments_sql("shocked"))}) GROUP BY 1, 2"""
