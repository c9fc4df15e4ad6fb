"""DuckDB SQL for the non-iterative network analyses, run against a dataset's tables."""

from tallyhouse.plans.sql import LEGS

SAME_DAY_ROUND_TRIPS = """WITH flows AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee,
           sum(debet_amount) AS amount
    FROM ft_posting_f WHERE payer <> payee AND debet_amount > 0 GROUP BY ALL)
SELECT a.oper_date, a.payer AS first_account_rk, b.payer AS second_account_rk,
       c.payer AS third_account_rk, a.amount AS first_amount, b.amount AS second_amount,
       c.amount AS third_amount
FROM flows a JOIN flows b ON b.oper_date = a.oper_date AND b.payer = a.payee
JOIN flows c ON c.oper_date = a.oper_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer"""

SIMILAR_ACCOUNTS = f"""WITH {LEGS},
parties AS (
    SELECT account_rk, counter_account_rk, count(*) OVER (PARTITION BY account_rk) AS size
    FROM legs WHERE account_rk <> counter_account_rk GROUP BY 1, 2 QUALIFY size >= 10)
SELECT a.account_rk AS low_account_rk, b.account_rk AS high_account_rk, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM parties a JOIN parties b USING (counter_account_rk) WHERE a.account_rk < b.account_rk
GROUP BY 1, 2, a.size, b.size HAVING 5 * shared >= 3 * (a.size + b.size - shared)"""
