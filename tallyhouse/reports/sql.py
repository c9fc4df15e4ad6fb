"""DuckDB SQL queries over a dataset's tables for the reports with deterministic results."""

from tallyhouse.plans.sql import (
    JOURNAL,
    LATEST_ACCOUNTS,
    LEGS,
    calendar,
    covering_account,
    covering_rate,
    marts,
    opening,
    report,
    sign,
    starting_rate,
    turnover,
)

_JANUARY_CTES = f"RECURSIVE {marts('2018-01-31')}, {report('2018-02-01')}"
_QUARTER_CTES = f"RECURSIVE {marts('2018-03-31')}"


def _currency_iso_code_sql(currency_key: str, as_of_date: str) -> str:
    return f"""(SELECT arg_max_null(c.code_iso_char, c.data_actual_date) FROM md_currency_d c
        WHERE c.currency_rk = {currency_key} AND c.data_actual_date <= {as_of_date})"""


def _open_accounts_cte(as_of_date: str) -> str:
    return f"""open_accounts AS (
        SELECT DISTINCT ON (account_rk) * FROM md_account_d
        WHERE '{as_of_date}' BETWEEN data_actual_date AND data_actual_end_date
        ORDER BY account_rk, data_actual_date DESC)"""


def _rounded_mean_sql(column: str) -> str:
    """Build SQL for a mean rounded half away from zero to 8 decimal places, using integer math."""
    scaled_sum = f"(sum({column}) * 100000000)::HUGEINT"
    count = f"nullif(count({column}), 0)"
    rounded = (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count}))"
    )
    return f"(({rounded})::DECIMAL(28, 0) * 0.00000001)::DECIMAL(23, 8)"


ACCOUNTS_IN_FORCE = f"""WITH {_open_accounts_cte("2018-01-31")}
SELECT account_rk, account_number, char_type, currency_rk,
       currency_code IN ('810', '643') AS is_ruble,
       {covering_rate("a.currency_rk", "DATE '2018-01-31'")} AS reduced_cource,
       {_currency_iso_code_sql("a.currency_rk", "'2018-01-31'")} AS code_iso_char,
       (SELECT arg_max_null(ledger_account_name, start_date) FROM md_ledger_account_s
        WHERE start_date <= '2018-01-31' AND ledger_account >= 0
          AND printf('%05d', ledger_account) = a.account_number[:5]) AS ledger_account_name
FROM open_accounts a"""

ACCOUNT_HISTORY_COMPACT = f"""WITH cuts AS (
    SELECT account_rk, data_actual_date AS day FROM md_account_d
    UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d),
described AS (
    SELECT account_rk, day, [v.account_number, v.char_type, v.currency_rk::VARCHAR,
                             v.currency_code] AS description
    FROM (SELECT *, {covering_account("c.account_rk", "c.day")} AS v FROM cuts c)),
changes AS (
    SELECT * FROM described QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY account_rk ORDER BY day))
SELECT account_rk, day AS valid_from,
       lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS valid_to,
       description[1] AS account_number, description[2] AS char_type,
       description[3]::BIGINT AS currency_rk, description[4] AS currency_code
FROM changes QUALIFY account_number IS NOT NULL"""

RATE_CALENDAR = f"""WITH {calendar("2017-12-31", "2018-03-31")},
grid AS (
    FROM (SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_currency_d),
         calendar)
SELECT g.currency_rk, g.on_date, {starting_rate("g.currency_rk", "g.on_date")} AS start_rate,
       {covering_rate("g.currency_rk", "g.on_date")} AS interval_rate,
       k.reduced_cource AS carried_rate, (g.on_date - k.data_actual_date)::INT AS carried_days
FROM grid g ASOF LEFT JOIN (FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL) k
    ON k.currency_rk = g.currency_rk AND g.on_date >= k.data_actual_date"""

TURNOVER_INTERVAL_RATE = f"""WITH {turnover(None, covering_rate)}
SELECT * EXCLUDE (currency_rk) FROM turnover"""

ACCOUNT_TURNOVER_SHEET = f"""WITH {_JANUARY_CTES}
SELECT account_rk, account_number, ledger_account, characteristic, balance_in, balance_in_rub,
       COLUMNS('^turn_')::DECIMAL(23, 8), balance_out, balance_out_rub FROM sheet"""

FORM101_ROLLUP = f"""WITH {_JANUARY_CTES}
SELECT CASE grouping(chapter, section_number, ledger1_account)
           WHEN 0 THEN 'ledger1' WHEN 1 THEN 'section' WHEN 3 THEN 'chapter' ELSE 'total'
       END AS rollup_level,
       characteristic, chapter, section_number, ledger1_account,
       count(DISTINCT ledger_account) AS ledger_accounts,
       sum(balance_in_rub) AS balance_in_total, sum(turn_deb_rub) AS turn_deb_total,
       sum(turn_cre_rub) AS turn_cre_total, sum(balance_out_rub) AS balance_out_total
FROM sheet GROUP BY characteristic, ROLLUP (chapter, section_number, ledger1_account)"""

LEDGER_DAILY_BALANCES = f"""WITH {_JANUARY_CTES},
daily AS (
    SELECT on_date, account_number[:5] AS ledger_account, char_type AS characteristic,
           count(*) AS accounts, sum(balance_out_rub) AS balance_rub,
           sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
    FROM balances LEFT JOIN turnover USING (on_date, account_rk)
    WHERE on_date > '2017-12-31' GROUP BY ALL)
SELECT d.*, d.balance_rub - p.balance_rub AS change_rub FROM daily d LEFT JOIN daily p
    ON p.on_date = d.on_date - 1 AND p.ledger_account = d.ledger_account
    AND p.characteristic = d.characteristic"""

LEDGER_CORRESPONDENCE = f"""WITH {JOURNAL}
SELECT date_trunc('month', oper_date)::DATE AS month_start,
       coalesce(debet.account_number[:5], 'unknown') AS debet_ledger,
       coalesce(credit.account_number[:5], 'unknown') AS credit_ledger, count(*) AS postings,
       sum(debet_amount_rub) AS debet_rub, sum(credit_amount_rub) AS credit_rub
FROM journal GROUP BY ALL"""

AVERAGE_DAILY_BALANCE = f"""WITH {_QUARTER_CTES}
SELECT account_rk, date_trunc('month', on_date)::DATE AS month_start,
       count(balance_out) AS days_counted, {_rounded_mean_sql("balance_out")} AS avg_balance,
       {_rounded_mean_sql("balance_out_rub")} AS avg_balance_rub,
       min(balance_out) AS min_balance, max(balance_out) AS max_balance,
       first(on_date ORDER BY balance_out DESC, on_date) FILTER (balance_out NOTNULL) AS max_date
FROM balances WHERE on_date > '2017-12-31' GROUP BY 1, 2"""

CURRENCY_POSITION = f"""WITH {_JANUARY_CTES},
positions AS (
    SELECT on_date, currency_rk, sum(if(char_type = 'А', balance_out, 0)) AS assets,
           sum(if(char_type = 'П', balance_out, 0)) AS liabilities,
           assets - liabilities AS net_position,
           sum(if(char_type = 'А', balance_out_rub, -balance_out_rub)) AS net_position_rub
    FROM balances WHERE on_date > '2017-12-31' AND balance_out IS NOT NULL GROUP BY 1, 2)
SELECT on_date, currency_rk, {_currency_iso_code_sql("p.currency_rk", "p.on_date")} AS code_iso_char,
       assets, liabilities, net_position, net_position_rub FROM positions p"""

FX_REVALUATION = f"""WITH {_JANUARY_CTES}
SELECT b.account_rk, count(*) FILTER (b.rate <> p.rate) AS rate_changes,
       sum(b.balance_out_rub - p.balance_out_rub) AS change_rub,
       sum((p.balance_out * (b.rate - p.rate)::DECIMAL(15, 8))::DECIMAL(38, 8)) AS revaluation_rub,
       change_rub - revaluation_rub AS movement_rub
FROM balances b JOIN balances p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
WHERE b.balance_out IS NOT NULL AND p.balance_out IS NOT NULL
GROUP BY b.account_rk HAVING rate_changes > 0"""

NEGATIVE_BALANCE_SPELLS = f"""WITH {_QUARTER_CTES},
overdrawn AS (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS run
    FROM (SELECT *, max(on_date) OVER (PARTITION BY account_rk) AS final_date FROM balances)
    WHERE on_date > '2017-12-31' AND balance_out < 0)
SELECT account_rk, min(on_date) AS first_date, max(on_date) AS last_date, count(*) AS day_count,
       min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       max(on_date) = max(final_date) AS is_unresolved
FROM overdrawn GROUP BY account_rk, run"""

BALANCE_CONCENTRATION = f"""WITH {_JANUARY_CTES},
ranked AS (
    SELECT *, row_number() OVER ranking AS rank_no, sum(balance_out_rub) OVER ranking AS held,
           sum(balance_out_rub) OVER (PARTITION BY char_type) AS total
    FROM balances WHERE on_date = '2018-01-31' AND balance_out_rub > 0
    WINDOW ranking AS (PARTITION BY char_type ORDER BY balance_out_rub DESC, account_rk))
SELECT char_type AS characteristic, rank_no, account_rk, balance_out_rub,
       held::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (held - balance_out_rub) * 100 < total * 80 THEN 1
            WHEN (held - balance_out_rub) * 100 < total * 95 THEN 2 ELSE 3 END AS tier
FROM ranked"""

POSTINGS_ENRICHED = f"""WITH {JOURNAL}
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       credit.account_number AS credit_account_number, debet.account_number AS debet_account_number,
       credit_amount_rub, debet_amount_rub FROM journal"""

ACCOUNT_STATEMENT = f"""WITH {LEGS}, {LATEST_ACCOUNTS}, {opening()}
SELECT account_rk, row_number() OVER entries AS entry_no, oper_date, side, counter_account_rk,
       amount, (coalesce(balance_out, 0) + sum({sign("char_type")}
           * coalesce(if(side = 'debet', amount, -amount), 0)) OVER entries) AS running_balance
FROM legs JOIN opening USING (account_rk) LEFT JOIN latest_accounts USING (account_rk)
WHERE oper_date > '2017-12-31'
WINDOW entries AS (PARTITION BY account_rk
    ORDER BY oper_date, side, counter_account_rk, amount NULLS LAST ROWS UNBOUNDED PRECEDING)"""

OPEN_DEBIT_AGING = f"""WITH {LEGS}, {_open_accounts_cte("2018-03-31")},
entries AS (
    SELECT account_rk, oper_date AS day, if(side = 'debet', amount, -amount) AS entry FROM legs
    WHERE oper_date BETWEEN '2018-01-01' AND '2018-03-31'
    UNION ALL SELECT account_rk, on_date, balance_out FROM ft_balance_f
    WHERE on_date = '2017-12-31'),
newest_first AS (
    SELECT *, DATE '2018-03-31' - day AS age,
           least(entry, entry + sum(entry) OVER (PARTITION BY account_rk)
               - sum(greatest(entry, 0)) OVER (
                   PARTITION BY account_rk ORDER BY day DESC ROWS UNBOUNDED PRECEDING)) AS unsettled
    FROM entries SEMI JOIN (FROM open_accounts WHERE char_type = 'А') USING (account_rk))
SELECT account_rk, sum(if(age <= 30, unsettled, 0)) AS open_0_30,
       sum(if(age BETWEEN 31 AND 60, unsettled, 0)) AS open_31_60,
       sum(if(age > 60, unsettled, 0)) AS open_over_60, sum(unsettled) AS open_total,
       min(day) AS oldest_open_date
FROM newest_first WHERE unsettled > 0 GROUP BY account_rk"""

DORMANT_ACCOUNTS = f"""WITH {LEGS}, {_open_accounts_cte("2018-03-31")},
moved AS (
    SELECT account_rk, max(oper_date) AS last_posting_date FROM legs
    WHERE oper_date <= '2018-03-31' GROUP BY account_rk)
SELECT account_rk, account_number, last_posting_date,
       (DATE '2018-03-31' - coalesce(last_posting_date, (SELECT min(v.data_actual_date)
           FROM md_account_d v WHERE v.account_rk = a.account_rk)))::INT AS idle_days,
       (SELECT arg_max_null(balance_out, on_date) FROM ft_balance_f s
        WHERE s.account_rk = a.account_rk AND on_date <= '2018-03-31') AS last_reported_balance
FROM open_accounts a LEFT JOIN moved USING (account_rk)
WHERE coalesce(last_posting_date < '2018-03-02', true)"""

TOP_ACCOUNTS = f"""WITH {turnover(None)}, {LATEST_ACCOUNTS},
monthly AS (
    SELECT date_trunc('month', on_date)::DATE AS month_start, account_number[:5] AS ledger_account,
           account_rk,
           sum(coalesce(credit_amount_rub, 0) + coalesce(debet_amount_rub, 0)) AS turnover_rub
    FROM turnover JOIN latest_accounts USING (account_rk) GROUP BY ALL)
SELECT month_start, ledger_account,
       (row_number() OVER (rivals ORDER BY turnover_rub DESC, account_rk))::INT AS rank_no,
       account_rk, turnover_rub,
       turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER rivals, 0)::DOUBLE AS turnover_share
FROM monthly WINDOW rivals AS (PARTITION BY month_start, ledger_account) QUALIFY rank_no <= 10"""

_ROLLING_STARTS = {
    "7d": "on_date - 6",
    "30d": "on_date - 29",
    "mtd": "date_trunc('month', on_date)",
}
_ROLLING_SUMS = ", ".join(
    f"coalesce(sum(amount) FILTER (side = '{side}' AND oper_date >= {start}), 0) AS {side}_{name}"
    for name, start in _ROLLING_STARTS.items()
    for side in ("debet", "credit")
)

ROLLING_TURNOVER = f"""WITH {LEGS}
SELECT account_rk, on_date, {_ROLLING_SUMS}
FROM (SELECT DISTINCT account_rk, oper_date AS on_date FROM legs) JOIN legs USING (account_rk)
WHERE oper_date BETWEEN on_date - 31 AND on_date GROUP BY 1, 2"""

BILATERAL_NETTING = f"""WITH {LEGS}
SELECT date_trunc('month', oper_date)::DATE AS month_start, account_rk AS low_account_rk,
       counter_account_rk AS high_account_rk, count(*) FILTER (side = 'debet') AS debet_postings,
       count(*) FILTER (side = 'credit') AS credit_postings,
       coalesce(sum(amount) FILTER (side = 'debet'), 0) AS debet_amount,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount,
       debet_amount - credit_amount AS net_amount
FROM legs WHERE account_rk < counter_account_rk
GROUP BY 1, 2, 3 HAVING debet_postings > 0 AND credit_postings > 0"""

APPROX_HEAVY_ROUTES = """SELECT debet_account_rk, credit_account_rk, count(*) AS estimated_postings,
       (sum(count(*)) OVER ())::BIGINT AS total_postings
FROM ft_posting_f GROUP BY 1, 2 QUALIFY estimated_postings * 2000 >= total_postings"""

LOG_NEWEST_FIRST = (
    "SELECT row_number() OVER (ORDER BY log_id DESC) AS row_no, * FROM etl_log"
)

LOG_JOB_STATS = """SELECT start_time::DATE AS run_date, table_name, count(*) AS runs,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'error') AS errors,
       coalesce(sum(records_count) FILTER (status = 'success'), 0)::BIGINT AS records_loaded,
       median(micros) FILTER (micros >= 0) / 1e6 AS median_seconds,
       max(micros) FILTER (micros >= 0) / 1e6 AS max_seconds
FROM (SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros FROM etl_log) GROUP BY 1, 2"""

LOG_OUTAGES = """WITH outcomes AS (
    SELECT *, lead(start_time) OVER history AS next_start, row_number() OVER history
        - row_number() OVER (PARTITION BY table_name, status ORDER BY start_time, log_id) AS run
    FROM etl_log WHERE table_name IS NOT NULL AND status IN ('success', 'error')
    WINDOW history AS (PARTITION BY table_name ORDER BY start_time, log_id))
SELECT table_name, first(log_id ORDER BY start_time, log_id) AS first_log_id,
       min(start_time) AS first_failed_at,
       first(message ORDER BY start_time, log_id) AS first_message, count(*) AS failed_runs,
       last(next_start ORDER BY start_time, log_id) AS recovered_at
FROM outcomes WHERE status = 'error' GROUP BY table_name, run"""
