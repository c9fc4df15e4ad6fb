"""DuckDB reference queries for each stream's expected result after all input is processed."""

from tallyhouse.plans.sql import (
    LATEST_ACCOUNTS,
    LEGS,
    covering_account,
    opening,
    sign,
    turnover,
)
from tallyhouse.sources import extracts
from tallyhouse.sources.sql import REJECTS, valid_lines_sql

STREAM_POSTING_INGEST = f"""WITH {REJECTS}
SELECT delivery_no, file_no, count(oper_date) AS loaded, count(*) - loaded AS quarantined,
       sum(credit_amount) AS credit_total, sum(debet_amount) AS debet_total,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM data_lines LEFT JOIN {valid_lines_sql(extracts.POSTINGS)}
    USING (delivery_no, extract_name, file_no, line_no)
WHERE extract_name = 'ft_posting_f' GROUP BY 1, 2"""

STREAM_SNAPSHOT_UPSERT = f"""WITH {REJECTS}
SELECT on_date, account_rk,
       first(currency_rk ORDER BY delivery_no NULLS FIRST, file_no, line_no) AS currency_rk,
       last(balance_out ORDER BY delivery_no NULLS FIRST, file_no, line_no) AS balance_out
FROM (FROM ft_balance_f UNION ALL BY NAME FROM {valid_lines_sql(extracts.SNAPSHOTS)}) GROUP BY 1, 2"""

STREAM_TURNOVER = f"WITH {turnover(None)} SELECT * EXCLUDE (currency_rk) FROM turnover"

STREAM_LEDGER_WEEKS = f"""WITH {LEGS},
classified AS (SELECT *, {covering_account("l.account_rk", "l.oper_date")} AS version FROM legs l)
SELECT oper_date - days_back::INT AS window_start, window_start + 6 AS window_end,
       version.account_number[:5] AS ledger_account, version.currency_rk AS currency_rk,
       count(*) AS legs, sum(amount) FILTER (side = 'debet') AS debet_amount,
       sum(amount) FILTER (side = 'credit') AS credit_amount
FROM classified, range(7) AS shifts(days_back) WHERE version IS NOT NULL GROUP BY 1, 3, 4"""

STREAM_ACTIVITY_SPELLS = f"""WITH {LEGS},
starts AS (
    SELECT account_rk, oper_date AS first_date FROM legs GROUP BY 1, 2
    QUALIFY coalesce(oper_date - lag(oper_date) OVER (PARTITION BY account_rk ORDER BY oper_date)
                     > 3, true))
SELECT l.account_rk, first_date, max(oper_date) AS last_date, count(*) AS legs,
       coalesce(sum(amount) FILTER (side = 'debet'), 0) AS debet_amount,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount
FROM legs l ASOF JOIN starts s ON s.account_rk = l.account_rk AND oper_date >= first_date
GROUP BY 1, 2"""

STREAM_DISTINCT_POSTINGS = "SELECT DISTINCT * FROM ft_posting_f"

STREAM_REVERSAL_ALERTS = """SELECT DISTINCT p.*, m.oper_date AS reversed_on
FROM ft_posting_f p JOIN ft_posting_f m
    ON m.credit_account_rk = p.debet_account_rk AND m.debet_account_rk = p.credit_account_rk
    AND m.credit_amount = p.debet_amount AND m.debet_amount = p.credit_amount
WHERE p.credit_account_rk <> p.debet_account_rk AND p.credit_amount > 0 AND p.debet_amount > 0
  AND m.oper_date - p.oper_date BETWEEN 1 AND 5"""

STREAM_BALANCES = f"""WITH {LEGS}, {LATEST_ACCOUNTS}, {opening()}
SELECT account_rk, coalesce(balance_out, 0) + {sign("char_type")}
           * coalesce(sum(if(side = 'debet', amount, -amount)), 0) AS current_balance,
       count(side) AS legs, max(oper_date) AS last_posting_date
FROM opening LEFT JOIN latest_accounts USING (account_rk)
LEFT JOIN (FROM legs WHERE oper_date > '2017-12-31') USING (account_rk)
GROUP BY account_rk, balance_out, char_type"""

STREAM_LOG_ERRORS = """SELECT date_trunc('hour', start_time) AS hour_start, table_name,
       count(*) AS runs, count(*) FILTER (status = 'error') AS errors, errors / runs AS error_rate,
       arg_max_null(message, log_id) FILTER (status = 'error') AS last_message
FROM etl_log GROUP BY 1, 2 HAVING errors > 0"""
