"""DuckDB SQL implementations of the audit checks and screens over a dataset's tables."""

from tallyhouse.plans.sql import (
    JOURNAL,
    LATEST_ACCOUNTS,
    LEGS,
    calendar,
    covering_account,
    marts,
    report,
    sign,
    starting_rate,
    turnover,
)
from tallyhouse.schemas import DETAIL_TABLES, TableSpec
from tallyhouse.sources import extracts
from tallyhouse.sources.sql import DATA_LINES, REJECTS, valid_lines_sql


def _build_rule_check_sql(
    spec: TableSpec, rule: str, columns: str, violations_expr: str
) -> str:
    return f"""SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{columns}' AS "columns",
        count(*) AS rows_checked, {violations_expr} AS violations FROM {spec.name}"""


_EXTRACT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT delivery_no, extract_name, file_no, line_no, {key_id} AS key_id,
        {key_date} AS key_date FROM {valid_lines_sql(extract)}"""
    for extract, key_id, key_date in (
        (extracts.SNAPSHOTS, "account_rk", "on_date"),
        (extracts.ACCOUNTS, "account_rk", "data_actual_date"),
        (extracts.CURRENCIES, "currency_rk", "data_actual_date"),
        (extracts.RATES, "currency_rk", "data_actual_date"),
        (extracts.CHART, "ledger_account", "start_date"),
    )
)

EXTRACT_DUPLICATE_KEYS = f"""WITH {REJECTS}
SELECT delivery_no, extract_name, key_id, key_date, count(*) AS line_count,
       max(file_no) AS last_file_no, last(line_no ORDER BY file_no, line_no) AS last_line_no
FROM ({_EXTRACT_KEYS_SQL}) GROUP BY ALL HAVING line_count > 1"""

EXTRACT_PROFILE = f"""WITH {DATA_LINES},
cells AS (
    SELECT delivery_no, extract_name, unnest(list_distinct(header)) AS column_name,
           fields[list_position(header, column_name)] AS value
    FROM data_lines WHERE len(fields) <= len(header)
      AND extract_name IN ('ft_balance_f', 'ft_posting_f', 'md_account_d'))
SELECT delivery_no, extract_name, column_name, count(*) AS line_count,
       count(*) - count(value) AS empty_count, count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
FROM cells GROUP BY ALL"""

CHECK_UNIQUE_KEY = " UNION ALL ".join(
    _build_rule_check_sql(
        spec, "unique_key", key, f"count(*) - count(DISTINCT ({key}))"
    )
    for spec in DETAIL_TABLES
    if (key := ", ".join(spec.key))
)

CHECK_NOT_NULL = " UNION ALL ".join(
    _build_rule_check_sql(
        spec, "not_null", field.name, f"count(*) - count({field.name})"
    )
    for spec in DETAIL_TABLES
    for field in spec.fields
    if field.required
)

CHECK_DOMAIN = " UNION ALL ".join(
    _build_rule_check_sql(
        spec,
        "domain",
        field.name,
        (
            f"count(*) FILTER (length({field.name}) > {field.max_length})"
            if field.max_length
            else f"count({field.name}) FILTER (try_cast({field.name} AS {field.type}) IS NULL)"
        ),
    )
    for spec in DETAIL_TABLES
    for field in spec.fields
)

VERSION_GAPS_OVERLAPS = """WITH versions(table_name, entity_id, valid_from, valid_to) AS (
    SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
    UNION ALL
    SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL
    SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date
    FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s', ledger_account, start_date, end_date FROM md_ledger_account_s)
SELECT v.*, n.valid_from AS next_from,
       CASE WHEN v.valid_to < v.valid_from THEN 'inverted'
            WHEN v.valid_to IS NULL AND next_from IS NOT NULL THEN 'unclosed'
            WHEN v.valid_to >= next_from THEN 'overlap'
            WHEN v.valid_to + 1 < next_from THEN 'gap' END AS issue
FROM versions v ASOF LEFT JOIN versions n ON n.table_name = v.table_name
    AND n.entity_id = v.entity_id AND v.valid_from < n.valid_from
WHERE issue IS NOT NULL"""

BALANCE_KEY_CONFLICTS = f"""WITH {calendar("2018-01-01", "2018-01-31")}
SELECT on_date, account_rk, count(DISTINCT a.data_actual_date) AS version_count,
       count(*) AS candidate_rows
FROM calendar JOIN md_account_d a ON on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = a.currency_rk
    AND on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
GROUP BY ALL HAVING candidate_rows > 1"""

_ACCOUNT_ISSUE_PREDICATES = {
    "bad_type": "char_type NOT IN ('А', 'П')",
    "bad_number": "NOT regexp_full_match(account_number, '[0-9]{20}')",
    "shared_number": """EXISTS (FROM md_account_d o
        WHERE o.account_number = a.account_number AND o.account_rk <> a.account_rk)""",
    "not_in_chart": """account_number[:5] NOT IN (
        SELECT printf('%05d', ledger_account) FROM md_ledger_account_s
        WHERE ledger_account >= 0)""",
    "unknown_currency": "currency_rk NOT IN (SELECT currency_rk FROM md_currency_d)",
    "code_mismatch": """currency_rk IN (SELECT currency_rk FROM md_currency_d) AND NOT EXISTS (
        FROM md_currency_d c
        WHERE c.currency_rk = a.currency_rk AND c.currency_code = a.currency_code)""",
    "no_snapshot": "account_rk NOT IN (SELECT account_rk FROM ft_balance_f)",
    "snapshot_currency": """EXISTS (FROM ft_balance_f s
        WHERE s.account_rk = a.account_rk AND s.currency_rk <> a.currency_rk)""",
}

ACCOUNT_REFERENCE_CHECK = " UNION ALL ".join(
    f"SELECT account_rk, data_actual_date, '{issue}' AS issue FROM md_account_d a WHERE {predicate}"
    for issue, predicate in _ACCOUNT_ISSUE_PREDICATES.items()
)

DUPLICATE_POSTINGS = """SELECT *, count(*) AS copies,
       sum(credit_amount) - credit_amount AS excess_credit,
       sum(debet_amount) - debet_amount AS excess_debet
FROM ft_posting_f GROUP BY 1, 2, 3, 4, 5 HAVING copies > 1"""

ORPHAN_LEGS = f"""WITH {LEGS},
classified AS (
    SELECT *, CASE
        WHEN account_rk NOT IN (SELECT account_rk FROM ft_balance_f) THEN 'no_snapshot'
        WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'no_account'
        WHEN {covering_account("l.account_rk", "l.oper_date")} IS NULL THEN 'not_in_force'
    END AS reason FROM legs l)
SELECT account_rk, reason, count(*) AS legs, sum(amount) FILTER (side = 'credit') AS credit_amount,
       sum(amount) FILTER (side = 'debet') AS debet_amount,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""

UNBALANCED_POSTINGS = f"""WITH {JOURNAL}
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, CASE
    WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'missing_amount'
    WHEN credit.currency_rk = debet.currency_rk AND credit_amount <> debet_amount
        THEN 'same_currency'
    WHEN credit.currency_rk <> debet.currency_rk AND abs(credit_amount_rub - debet_amount_rub)
        > 1 + 0.01 * greatest(abs(credit_amount_rub), abs(debet_amount_rub)) THEN 'cross_currency'
    END AS reason
FROM journal WHERE reason IS NOT NULL"""

REVERSAL_MATCHING = """WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY credit_account_rk, debet_account_rk, credit_amount,
                                              debet_amount ORDER BY oper_date) AS pair_no
    FROM ft_posting_f WHERE credit_amount > 0 AND debet_amount > 0)
SELECT p.credit_account_rk AS low_account_rk, p.debet_account_rk AS high_account_rk,
       p.credit_amount AS low_amount, p.debet_amount AS high_amount, p.pair_no,
       least(p.oper_date, m.oper_date) AS first_date,
       greatest(p.oper_date, m.oper_date) AS second_date,
       (second_date - first_date)::INT AS days_apart
FROM numbered p JOIN numbered m ON m.pair_no = p.pair_no
    AND m.credit_account_rk = p.debet_account_rk AND m.debet_account_rk = p.credit_account_rk
    AND m.credit_amount = p.debet_amount AND m.debet_amount = p.credit_amount
WHERE p.credit_account_rk < p.debet_account_rk"""

DOUBLE_ENTRY_BY_DAY = f"""WITH {LEGS}, {turnover("2018-01-31")},
{calendar("2018-01-01", "2018-01-31")},
posted AS (
    SELECT on_date, count(side) // 2 AS postings, count(*) FILTER (NOT is_kept) AS dropped_legs,
           count(*) FILTER (is_kept AND amount IS NULL) AS null_legs
    FROM calendar LEFT JOIN (
        SELECT *, account_rk IN (SELECT account_rk FROM ft_balance_f) AS is_kept FROM legs)
        ON oper_date = on_date GROUP BY on_date),
stored AS (
    SELECT on_date, count(account_rk) AS accounts, coalesce(sum(debet_amount_rub), 0) AS debet_rub,
           coalesce(sum(credit_amount_rub), 0) AS credit_rub
    FROM calendar LEFT JOIN turnover USING (on_date) GROUP BY on_date)
SELECT *, debet_rub - credit_rub AS imbalance_rub,
       sum(debet_rub - credit_rub) OVER (ORDER BY on_date) AS cumulative_imbalance_rub
FROM posted JOIN stored USING (on_date)"""

SNAPSHOT_RECONCILIATION = f"""WITH {LEGS},
intervals AS (
    SELECT s.*, p.on_date AS previous_date, p.balance_out AS previous_balance,
           {covering_account("s.account_rk", "s.on_date")} AS version
    FROM ft_balance_f s
    ASOF JOIN ft_balance_f p ON p.account_rk = s.account_rk AND s.on_date > p.on_date),
expected AS (
    SELECT *, coalesce(previous_balance, 0) + {sign("version.char_type")} * (
        SELECT coalesce(sum(if(side = 'debet', amount, -amount)), 0) FROM legs l
        WHERE l.account_rk = i.account_rk AND oper_date > previous_date AND oper_date <= on_date
    ) AS expected_balance FROM intervals i)
SELECT account_rk, on_date, previous_date, expected_balance, balance_out AS reported_balance,
       balance_out - expected_balance AS difference,
       CASE WHEN difference = 0 THEN 'match' WHEN difference <> 0 THEN 'break' ELSE 'unknown' END
           AS status
FROM expected"""

FORM101_RECONCILIATION = f"""WITH RECURSIVE {marts("2018-01-31")}, {report("2018-02-01")},
residuals AS (
    SELECT *, coalesce(balance_out_rub, 0) - coalesce(balance_in_rub, 0) + {sign("characteristic")}
              * (coalesce(turn_cre_rub, 0) - coalesce(turn_deb_rub, 0)) AS residual
    FROM sheet WHERE characteristic IN ('А', 'П'))
SELECT ledger_account, characteristic, sum(if(has_balances, 0, residual)) AS residual_no_balance,
       sum(if(has_balances AND is_ruble, residual, 0)) AS residual_ruble,
       sum(if(has_balances AND NOT is_ruble, residual, 0)) AS residual_foreign,
       sum(residual) AS residual_total, count(*) FILTER (residual <> 0) AS accounts_off
FROM residuals GROUP BY ALL"""

FORM101_CONTINUITY = f"""WITH RECURSIVE {marts("2018-03-31")},
{report("2018-02-01", "2018-03-01", "2018-04-01")},
counted AS (SELECT *, [ledger_account, characteristic] AS line FROM sheet WHERE has_balances),
flows(from_date, line, amount, cause) AS (
    SELECT e.to_date + 1, e.line, e.balance_out_rub,
           CASE WHEN l.line IS NULL THEN 'dropped' WHEN l.line = e.line THEN 'left' ELSE 'out' END
    FROM counted e
    LEFT JOIN counted l ON l.account_rk = e.account_rk AND l.from_date = e.to_date + 1
    UNION ALL
    SELECT l.from_date, l.line, l.balance_in_rub,
           CASE WHEN e.line IS NULL THEN 'entered' WHEN l.line = e.line THEN 'came' ELSE 'in' END
    FROM counted l
    LEFT JOIN counted e ON l.account_rk = e.account_rk AND l.from_date = e.to_date + 1
    UNION ALL
    SELECT to_date + 1, [ledger_account, characteristic], balance_out_total, 'closing' FROM report
    UNION ALL
    SELECT from_date, [ledger_account, characteristic], balance_in_total, 'opening' FROM report)
SELECT from_date, line[1] AS ledger_account, line[2] AS characteristic,
       coalesce(sum(amount) FILTER (cause = 'closing'), 0) AS previous_closing,
       coalesce(sum(amount) FILTER (cause = 'out'), 0) AS moved_out,
       coalesce(sum(amount) FILTER (cause = 'dropped'), 0) AS dropped,
       coalesce(sum(amount) FILTER (cause = 'in'), 0) AS moved_in,
       coalesce(sum(amount) FILTER (cause = 'entered'), 0) AS entered,
       coalesce(sum(amount) FILTER (cause = 'opening'), 0) AS opening
FROM flows WHERE from_date IN ('2018-02-01', '2018-03-01') GROUP BY ALL"""

MISSING_RATE_EXPOSURE = f"""WITH {turnover("2018-01-31")},
unrated AS (
    SELECT on_date, currency_rk, count(*) AS accounts,
           sum(coalesce(credit_amount, 0) + coalesce(debet_amount, 0)) AS gross_amount
    FROM turnover t
    WHERE currency_rk IS NOT NULL AND {starting_rate("t.currency_rk", "t.on_date")} IS NULL
      AND currency_rk NOT IN (
          SELECT currency_rk FROM md_currency_d WHERE currency_code IN ('810', '643'))
    GROUP BY ALL)
SELECT u.*, reduced_cource AS last_rate,
       (gross_amount * (reduced_cource - 1))::DECIMAL(38, 8) AS misstated_rub
FROM unrated u ASOF LEFT JOIN (FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) r
    ON r.currency_rk = u.currency_rk AND u.on_date > r.data_actual_date"""

TURNOVER_SPIKES = f"""WITH {LEGS},
volumes AS (
    SELECT account_rk, oper_date AS on_date, sum(abs(coalesce(amount, 0))) AS volume
    FROM legs GROUP BY ALL),
centred AS (
    SELECT *, quantile_disc(volume, 0.5) OVER (PARTITION BY account_rk) AS median_volume
    FROM volumes)
SELECT *, quantile_disc(abs(volume - median_volume), 0.5) OVER account AS median_deviation,
       count(*) OVER account AS active_days
FROM centred WINDOW account AS (PARTITION BY account_rk)
QUALIFY active_days >= 10 AND median_deviation > 0
    AND volume > median_volume + 20 * median_deviation"""

_PERCENTILE_COLUMNS_SQL = ", ".join(
    f"amounts[ceil({quantile} * legs)::BIGINT] AS {name}"
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99), ("p999", 0.999))
)

AMOUNT_PERCENTILES = f"""WITH {LEGS},
priced AS (
    SELECT *, {covering_account("l.account_rk", "l.oper_date")}.currency_rk AS currency_rk
    FROM legs l WHERE amount IS NOT NULL),
sorted AS (
    SELECT currency_rk, side, count(*) AS legs, list(amount ORDER BY amount) AS amounts
    FROM priced WHERE currency_rk IS NOT NULL GROUP BY ALL)
SELECT currency_rk, side, legs, amounts[1] AS min_amount, {_PERCENTILE_COLUMNS_SQL}, amounts[-1] AS max_amount
FROM sorted"""

FIRST_DIGIT_TEST = f"""WITH {LATEST_ACCOUNTS},
leading_digits AS (
    SELECT account_number[:5] AS ledger_account,
           regexp_extract(debet_amount::VARCHAR, '[1-9]')::INT AS leading_digit
    FROM ft_posting_f JOIN latest_accounts ON account_rk = debet_account_rk
    WHERE debet_amount <> 0),
tallied AS (
    SELECT ledger_account, digit::INT AS digit, count(*) FILTER (leading_digit = digit) AS observed,
           count(*) * log10(1 + 1 / digit) AS expected
    FROM leading_digits, range(1, 10) AS digits(digit)
    GROUP BY ledger_account, digit HAVING count(*) >= 100)
SELECT *, sum((observed - expected) ** 2 / expected) OVER (PARTITION BY ledger_account)
    AS chi_square FROM tallied"""

MONETARY_UNIT_SAMPLE = f"""WITH {JOURNAL},
population AS (
    SELECT row_number() OVER line AS row_no, oper_date, debet_account_rk, credit_account_rk,
           debet_amount_rub, sum(debet_amount_rub) OVER line AS cumulative_rub
    FROM journal WHERE debet_amount_rub > 0
    WINDOW line AS (ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount_rub
                    ROWS UNBOUNDED PRECEDING)),
points AS (
    SELECT unnest(generate_series(2500000, floor(max(cumulative_rub))::BIGINT, 5000000)) AS point
    FROM population)
SELECT p.*, count(*) AS hits
FROM points ASOF JOIN population p ON point::DECIMAL(38, 8) <= cumulative_rub GROUP BY ALL"""
