"""Reference implementation of the accounting rules in DuckDB SQL, used to test the Spark plans.

These statements favour readability over speed: a full join of credits and debits, a
day-by-day recursion for balances, and a subquery wherever a version or a rate is looked up.
Functions return expressions or common table expressions for the other `sql` modules to build on.
`schema` prefixes the names of the tables read and defined, so one statement can query two ledgers.
"""

from tallyhouse.schemas import REPORT, REPORT_MEASURES

LEGS = """legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side,
           debet_account_rk AS counter_account_rk, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, debet_account_rk, 'debet', credit_account_rk, debet_amount FROM ft_posting_f
)"""

LATEST_ACCOUNTS = """latest_accounts AS (
    SELECT DISTINCT ON (account_rk) * FROM md_account_d ORDER BY account_rk, data_actual_date DESC
)"""


def calendar(start_date: str, end_date: str) -> str:
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"calendar AS (SELECT day::DATE AS on_date FROM {series} AS days(day))"


def sign(char_type: str) -> str:
    return f"(CASE {char_type} WHEN 'А' THEN 1 WHEN 'П' THEN -1 END)::DECIMAL(1, 0)"


def rubles(amount: str, rate: str) -> str:
    return f"(({amount})::DECIMAL(23, 8) * coalesce({rate}, 1)::DECIMAL(14, 8))::DECIMAL(23, 8)"


def starting_rate(currency: str, day: str, schema: str = "") -> str:
    return f"""(SELECT r.reduced_cource FROM {schema}md_exchange_rate_d r
        WHERE r.currency_rk = {currency} AND r.data_actual_date = {day})"""


def covering_rate(currency: str, day: str, schema: str = "") -> str:
    return f"""(SELECT arg_max_null(r.reduced_cource, r.data_actual_date)
        FROM {schema}md_exchange_rate_d r WHERE r.currency_rk = {currency}
        AND {day} BETWEEN r.data_actual_date AND r.data_actual_end_date)"""


def covering_account(account: str, day: str, schema: str = "") -> str:
    """Return a subquery for the account version valid on `day`, as a struct."""
    return f"""(SELECT arg_max(v, v.data_actual_date) FROM {schema}md_account_d v
        WHERE v.account_rk = {account}
        AND {day} BETWEEN v.data_actual_date AND v.data_actual_end_date)"""


def nearest_first(start_col: str, day: str) -> str:
    """Return sort keys that prefer the latest start on or before `day`, or else the earliest."""
    return f"CASE WHEN {start_col} <= {day} THEN {start_col} END DESC NULLS LAST, {start_col}"


def turnover(end_date: str | None, rate_lookup=starting_rate, schema: str = "") -> str:
    """Build the `turnover` CTE, with currency, from 2018-01-01 to `end_date` or for all dates."""
    date_filter = (
        f"oper_date BETWEEN '2018-01-01' AND '{end_date}'" if end_date else "true"
    )
    credits, debits = (
        f"""(SELECT oper_date AS on_date, {side}_account_rk AS account_rk,
                    sum({side}_amount)::DECIMAL(23, 8) AS {side}_amount
             FROM {schema}ft_posting_f WHERE {date_filter} GROUP BY ALL)"""
        for side in ("credit", "debet")
    )
    return f"""{schema}sides AS (
        SELECT * FROM {credits} FULL JOIN {debits} USING (on_date, account_rk)),
    {schema}with_currency AS (
        SELECT DISTINCT ON (m.on_date, m.account_rk) m.*, s.currency_rk
        FROM {schema}sides m JOIN {schema}ft_balance_f s USING (account_rk)
        ORDER BY m.on_date, m.account_rk, {nearest_first("s.on_date", "m.on_date")}),
    {schema}turnover AS (
        SELECT on_date, account_rk,
               credit_amount, {rubles("credit_amount", "rate")} AS credit_amount_rub,
               debet_amount, {rubles("debet_amount", "rate")} AS debet_amount_rub, currency_rk
        FROM (SELECT *, {rate_lookup("m.currency_rk", "m.on_date", schema)} AS rate
              FROM {schema}with_currency m))"""


def opening(schema: str = "") -> str:
    """Build the `opening` CTE: each account's snapshot nearest to 2017-12-31, and its rate."""
    return f"""{schema}opening AS (
        SELECT DISTINCT ON (account_rk) account_rk, balance_out,
               {starting_rate("s.currency_rk", "'2017-12-31'", schema)} AS rate
        FROM {schema}ft_balance_f s
        ORDER BY account_rk, {nearest_first("on_date", "'2017-12-31'")})"""


def marts(end_date: str, schema: str = "") -> str:
    """Build `turnover` and `balances` CTEs through `end_date`; balances include rate and version."""
    return f"""{turnover(end_date, schema=schema)}, {opening(schema)},
    {schema}carried AS (
        SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out, NULL::DATE AS version_start
        FROM {schema}opening
        UNION ALL
        SELECT c.on_date + 1, c.account_rk,
               (coalesce(c.balance_out, 0) + {sign("v.char_type")}
                * (coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)))::DECIMAL(23, 8),
               v.data_actual_date
        FROM {schema}carried c
        JOIN {schema}md_account_d v ON v.account_rk = c.account_rk
            AND c.on_date + 1 BETWEEN v.data_actual_date AND v.data_actual_end_date
        LEFT JOIN {schema}turnover t ON t.account_rk = c.account_rk AND t.on_date = c.on_date + 1
        WHERE c.on_date < '{end_date}'
        QUALIFY row_number() OVER (PARTITION BY c.account_rk ORDER BY v.data_actual_date DESC) = 1),
    {schema}balances AS (
        SELECT *, {rubles("balance_out", "rate")} AS balance_out_rub FROM (
            SELECT c.on_date, c.account_rk, c.balance_out, v.account_number, v.char_type,
                   v.currency_rk, coalesce(CASE WHEN c.version_start IS NULL THEN o.rate
                       ELSE {covering_rate("v.currency_rk", "c.on_date", schema)} END, 1) AS rate
            FROM {schema}carried c JOIN {schema}opening o USING (account_rk)
            LEFT JOIN {schema}md_account_d v
                ON v.account_rk = c.account_rk AND v.data_actual_date = c.version_start))"""


def report(*report_dates: str, schema: str = "") -> str:
    """Build the `sheet` (one row per period and account) and `report` CTEs on top of `marts`."""
    currency_filters = {"rub": "is_ruble", "val": "NOT is_ruble", "total": "true"}
    amount_exprs = {
        f"{measure}_{suffix}": f"sum({measure}_rub) FILTER ({predicate})"
        for measure in REPORT_MEASURES
        for suffix, predicate in currency_filters.items()
    }
    columns = ", ".join(
        f"({amount_exprs.get(name, 'NULL').replace('sum(', 'sum(s.')})::DECIMAL(23, 8) AS {name}"
        for name in REPORT.columns[5:]
    )
    return f"""{schema}periods AS (
        SELECT (day - INTERVAL 1 MONTH)::DATE AS from_date, day - 1 AS to_date
        FROM unnest({list(report_dates)}::DATE[]) AS days(day)),
    {schema}period_accounts AS (
        SELECT DISTINCT ON (to_date, account_rk) * FROM {schema}periods, {schema}md_account_d
        ORDER BY to_date, account_rk, {nearest_first("data_actual_date", "to_date")}),
    {schema}period_chart AS (
        SELECT DISTINCT ON (to_date, ledger_account) *
        FROM {schema}periods, {schema}md_ledger_account_s
        ORDER BY to_date, ledger_account, {nearest_first("start_date", "to_date")}),
    {schema}period_ends AS (
        SELECT to_date, i.account_rk, i.balance_out AS balance_in,
               i.balance_out_rub AS balance_in_rub, o.balance_out, o.balance_out_rub
        FROM {schema}periods JOIN {schema}balances i ON i.on_date = from_date - 1
        JOIN {schema}balances o ON o.on_date = to_date AND o.account_rk = i.account_rk),
    {schema}period_turnover AS (
        SELECT to_date, account_rk,
               sum(debet_amount) AS turn_deb, sum(debet_amount_rub) AS turn_deb_rub,
               sum(credit_amount) AS turn_cre, sum(credit_amount_rub) AS turn_cre_rub
        FROM {schema}periods JOIN {schema}turnover ON on_date BETWEEN from_date AND to_date
        GROUP BY ALL),
    {schema}sheet AS (
        SELECT a.from_date, a.to_date, a.account_rk, a.account_number,
               a.account_number[:5] AS ledger_account, a.char_type AS characteristic,
               a.currency_code IN ('810', '643') AS is_ruble,
               c.chapter, c.section_number, c.ledger1_account,
               e.account_rk IS NOT NULL AS has_balances,
               e.* EXCLUDE (to_date, account_rk), t.* EXCLUDE (to_date, account_rk)
        FROM {schema}period_accounts a
        JOIN {schema}period_chart c ON c.to_date = a.to_date AND c.ledger_account >= 0
            AND printf('%05d', c.ledger_account) = a.account_number[:5]
        LEFT JOIN {schema}period_ends e ON (e.to_date, e.account_rk) = (a.to_date, a.account_rk)
        LEFT JOIN {schema}period_turnover t
            ON (t.to_date, t.account_rk) = (a.to_date, a.account_rk)),
    {schema}report AS (
        SELECT from_date, to_date, chapter, ledger_account, characteristic, {columns}
        FROM {schema}sheet s GROUP BY 1, 2, 3, 4, 5)"""


def _ruble_amount_sql(side: str) -> str:
    rate = covering_rate(f"p.{side}.currency_rk", "p.oper_date")
    ruble_amount = rubles(f"{side}_amount", rate)
    return f"CASE WHEN p.{side}.account_rk IS NOT NULL THEN {ruble_amount} END AS {side}_amount_rub"


# Postings with ruble amounts and both sides' account versions, as the structs `credit` and `debet`.
JOURNAL = f"""journal AS (
    SELECT *, {_ruble_amount_sql("credit")}, {_ruble_amount_sql("debet")} FROM (
        SELECT *, {covering_account("q.credit_account_rk", "q.oper_date")} AS credit,
               {covering_account("q.debet_account_rk", "q.oper_date")} AS debet
        FROM ft_posting_f q) p
)"""
