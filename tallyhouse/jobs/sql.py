"""DuckDB reference queries that compute each warehouse job's expected output from a dataset."""

from tallyhouse import schemas
from tallyhouse.plans.sql import calendar, marts, opening, report, rubles, turnover
from tallyhouse.sources import extracts
from tallyhouse.sources.extracts import ALL_EXTRACTS, ExtractSpec
from tallyhouse.sources.sql import REJECTS, RULES, columns_with_flag, valid_lines_sql

# One row per delivery and table: whether the extract is valid, and its status in a full load.
_STEPS = f"""{REJECTS},
checked AS (
    SELECT *, (delivery_no, extract_name) IN (
        SELECT (delivery_no, extract_name) FROM lines
        EXCEPT SELECT (delivery_no, extract_name) FROM rejects) AS is_sound
    FROM (SELECT delivery_no FROM extract_lines UNION SELECT delivery_no FROM refdata_lines),
         (VALUES {", ".join(f"({n}, '{name}')" for n, name in enumerate(RULES))})
             AS kinds(place, extract_name)),
steps AS (
    SELECT *, CASE WHEN place > min(place) FILTER (NOT is_sound) OVER (PARTITION BY delivery_no)
        THEN 'skipped' WHEN is_sound THEN 'success' ELSE 'error' END AS status FROM checked)"""


def _build_accepted_lines_sql(extract: ExtractSpec, step_filter: str) -> str:
    return f"""(FROM {valid_lines_sql(extract)}
        SEMI JOIN (FROM steps WHERE {step_filter}) USING (delivery_no, extract_name))"""


def _build_loaded_table_sql(extract: ExtractSpec, step_filter: str = "is_sound") -> str:
    """Build SQL for a table's rows after loading the extracts whose steps match `step_filter`."""
    spec = extract.table
    key_cols, update_cols = (
        columns_with_flag(flag, spec.name) for flag in ("key", "updated")
    )
    if not key_cols:
        last = f"""(SELECT max(delivery_no) FROM steps
            WHERE extract_name = '{spec.name}' AND {step_filter})"""
        return f"""SELECT {", ".join(spec.columns)} FROM {valid_lines_sql(extract)}
            WHERE delivery_no = {last} UNION ALL SELECT * FROM {spec.name} WHERE {last} IS NULL"""
    order_by = "ORDER BY delivery_no NULLS FIRST, file_no, line_no"
    select_list = ", ".join(
        f"{'last' if name in update_cols else 'first'}(h.{name} {order_by}) AS {name}"
        for name in spec.columns
    )
    return f"""SELECT {select_list}
        FROM (FROM {spec.name} UNION ALL BY NAME FROM {_build_accepted_lines_sql(extract, step_filter)}) h
        GROUP BY {", ".join(f"h.{name}" for name in key_cols)}"""


def _build_new_ledger_sql(
    loaded_extracts: tuple[ExtractSpec, ...], step_filter: str
) -> str:
    """Build `new_`-prefixed CTEs for the six detail tables with `loaded_extracts` applied."""
    ctes = (
        f"new_{e.name} AS ({_build_loaded_table_sql(e, step_filter) if e in loaded_extracts else f'FROM {e.name}'})"
        for e in ALL_EXTRACTS
    )
    return f"{_STEPS}, {', '.join(ctes)}"


def _build_row_counts_sql(extract: ExtractSpec) -> str:
    """Build SQL for a table's row count after each delivery's load step."""
    name = extract.name
    key_cols = ", ".join(columns_with_flag("key", extract.name))
    if key_cols:
        row_count_sql = f"""(SELECT count(DISTINCT ({key_cols})) FROM (
            FROM {name} UNION ALL BY NAME FROM {_build_accepted_lines_sql(extract, "status = 'success'")}) h
            WHERE coalesce(h.delivery_no <= s.delivery_no, true))"""
    else:
        row_count_sql = f"""coalesce((SELECT arg_max(records_count, delivery_no) FROM counted e
            WHERE e.extract_name = '{name}' AND e.delivery_no <= s.delivery_no),
            (SELECT count(*) FROM {name}))"""
    return f"""SELECT delivery_no, extract_name AS table_name, status, records_count,
        {row_count_sql} AS table_rows FROM counted s WHERE extract_name = '{name}'"""


def _build_inserted_batches_sql(extract: ExtractSpec) -> str:
    """Build SQL for insert counts. A new key is inserted by the first delivery with it only once."""
    name = extract.name
    key_cols = ", ".join(columns_with_flag("key", extract.name))
    return f"""(WITH offered AS (
            SELECT delivery_no, {key_cols}, count(*) AS copies FROM {valid_lines_sql(extract)} GROUP BY ALL),
        judged AS (
            SELECT delivery_no, copies, CASE
                WHEN ({key_cols}) IN (SELECT ({key_cols}) FROM {name}) OR delivery_no >
                    min(delivery_no) FILTER (copies = 1) OVER (PARTITION BY {key_cols}) THEN 'stored'
                WHEN copies > 1 THEN 'repeated' ELSE 'new' END AS fate FROM offered
            UNION ALL SELECT delivery_no, 1, 'null' FROM rejects
            WHERE extract_name = '{name}' AND reason = 'missing')
        SELECT delivery_no, '{name}' AS table_name, sum(copies)::BIGINT AS offered_rows,
               sum(if(fate = 'null', copies, 0))::BIGINT AS null_rows,
               sum(if(fate = 'stored', copies, 0))::BIGINT AS stored_key_rows,
               sum(if(fate = 'repeated', copies, 0))::BIGINT AS repeated_key_rows,
               count(*) FILTER (fate = 'new') AS new_rows, (SELECT count(*) FROM {name}) AS given
        FROM judged GROUP BY delivery_no)"""


def _build_mart_summary_sql(stage: str, last: str) -> str:
    sources = {
        "dm_account_turnover_f": "on_date, debet_amount_rub FROM turnover",
        "dm_account_balance_f": "on_date, balance_out_rub FROM balances",
        "dm_f101_round_f": "to_date, balance_out_total FROM report",
    }
    return " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, '{name}' AS table_name, slice_date, count(*) AS row_count,
                   sum(amount)::DECIMAL(38, 8) AS amount_rub
            FROM (SELECT {source_sql}) AS t(slice_date, amount) WHERE slice_date <= '{last}'
            GROUP BY ROLLUP (slice_date) HAVING slice_date IS NOT NULL OR count(*) = 0"""
        for name, source_sql in sources.items()
    )


def _build_csv_field_sql(field: schemas.Field) -> str:
    name = field.name
    if field.type != "string":
        return f"coalesce({name}::VARCHAR, '')"
    return rf"""coalesce(if(regexp_matches({name}, '^$|[;"\r\n]'),
        '"' || replace({name}, '"', '""') || '"', {name}), '')"""


def _build_inventory_row_sql(spec: schemas.TableSpec) -> str:
    source = {"ds": spec.name, "logs": "etl_log", "dm": "etl_log WHERE false"}[
        spec.layer
    ]
    return f"""SELECT '{spec.layer}' AS layer, '{spec.name}' AS table_name,
        {len(spec.fields)} AS column_count, count(*) AS row_count FROM {source}"""


_JANUARY = f"{marts('2018-01-31')}, {report('2018-02-01')}"
_QUARTER = f"""{marts("2018-03-31")},
    {report("2018-02-01", "2018-02-15", "2018-03-01", "2018-04-01")}"""
_NEW_JANUARY = f"{marts('2018-01-31', 'new_')}, {report('2018-02-01', schema='new_')}"
_AFTER_ALL_LOADS = (
    f"""{_build_new_ledger_sql(ALL_EXTRACTS, "status = 'success'")}, {_NEW_JANUARY}"""
)
_AFTER_POSTING_LOAD = (
    f"{_build_new_ledger_sql((extracts.POSTINGS,), 'is_sound')}, {_NEW_JANUARY}"
)
_BALANCE_ROWS = "SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances"

CREATE_LAYERS = " UNION ALL ".join(
    map(_build_inventory_row_sql, schemas.WAREHOUSE_TABLES)
)

LOAD_BALANCES = f"WITH {_STEPS} {_build_loaded_table_sql(extracts.SNAPSHOTS)}"
LOAD_POSTINGS = f"WITH {_STEPS} {_build_loaded_table_sql(extracts.POSTINGS)}"
LOAD_ACCOUNTS = f"WITH {_STEPS} {_build_loaded_table_sql(extracts.ACCOUNTS)}"
LOAD_CURRENCIES = f"WITH {_STEPS} {_build_loaded_table_sql(extracts.CURRENCIES)}"
LOAD_RATES = f"WITH {_STEPS} {_build_loaded_table_sql(extracts.RATES)}"
LOAD_CHART = f"WITH {_STEPS} {_build_loaded_table_sql(extracts.CHART)}"

LOAD_ALL = f"""WITH {_STEPS},
counted AS (
    SELECT delivery_no, extract_name, status,
           CASE WHEN status = 'success' THEN count(line_no) END AS records_count
    FROM steps LEFT JOIN data_lines USING (delivery_no, extract_name) GROUP BY 1, 2, 3)
{" UNION ALL ".join(map(_build_row_counts_sql, ALL_EXTRACTS))}"""

EXTRACT_REJECTS = f"WITH {REJECTS} SELECT * FROM rejects"

_KEYED = [extract for extract in ALL_EXTRACTS if columns_with_flag("key", extract.name)]

CONSTRAINED_INSERT = f"""WITH {REJECTS},
batches AS ({" UNION ALL ".join(map(_build_inserted_batches_sql, _KEYED))}),
grown AS (
    SELECT *, (given + sum(new_rows) OVER (PARTITION BY table_name ORDER BY delivery_no))::BIGINT
        AS table_rows FROM batches)
SELECT * EXCLUDE (new_rows, given, table_rows),
       if(new_rows = offered_rows, 'accepted', 'refused') AS status,
       table_rows - if(new_rows = offered_rows, 0, new_rows) AS rows_after_offer, table_rows
FROM grown"""

TURNOVER_RANGE = (
    f"WITH {turnover('2018-01-31')} SELECT * EXCLUDE (currency_rk) FROM turnover"
)
TURNOVER_DAY = f"{TURNOVER_RANGE} WHERE on_date = '2018-01-09'"

OPENING_BALANCE = f"""WITH {opening()}
SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out,
       {rubles("balance_out", "rate")} AS balance_out_rub FROM opening"""

BALANCE_RANGE = f"WITH RECURSIVE {marts('2018-01-31')} {_BALANCE_ROWS}"
BALANCE_DAY = (
    f"WITH RECURSIVE {marts('2018-01-01')} {_BALANCE_ROWS} WHERE on_date = '2018-01-01'"
)

FORM101 = f"WITH RECURSIVE {_JANUARY} SELECT * FROM report"
FORM101_BACKFILL = f"WITH RECURSIVE {_QUARTER} SELECT * FROM report"

FORM101_EXPORT = f"""WITH RECURSIVE {_QUARTER}
SELECT '{";".join(schemas.REPORT.columns)}' AS record_text, true AS is_header
UNION ALL
SELECT concat_ws(';', {", ".join(map(_build_csv_field_sql, schemas.REPORT.fields))}), false FROM report"""

MONTH_END_CLOSE = f"WITH RECURSIVE {_AFTER_ALL_LOADS} SELECT * FROM new_report"

CLOSED_MONTH_CORRECTION = f"""WITH RECURSIVE {_QUARTER}, {_STEPS},
{", ".join(f"new_{extract.name} AS (FROM {extract.name})" for extract in _KEYED)},
new_ft_posting_f AS (
    FROM ft_posting_f WHERE date_trunc('month', oper_date) <> '2018-01-01'
    UNION ALL
    FROM ({_build_loaded_table_sql(extracts.POSTINGS)}) WHERE date_trunc('month', oper_date) = '2018-01-01'),
{marts("2018-03-31", "new_")}, {report("2018-02-01", "2018-03-01", "2018-04-01", schema="new_")}
SELECT n.*, n IS DISTINCT FROM o AS restated
FROM new_report n JOIN report o USING (to_date, ledger_account, characteristic)"""

MART_RESET = f"""WITH RECURSIVE {_QUARTER}
{_build_mart_summary_sql("filled", "2018-03-31")}
UNION ALL {_build_mart_summary_sql("emptied", "0001-01-01")}
UNION ALL {_build_mart_summary_sql("rebuilt", "2018-01-31")}"""

TURNOVER_RESTATEMENT = f"""WITH RECURSIVE {turnover("2018-01-31")}, {_AFTER_POSTING_LOAD}
SELECT on_date, account_rk,
       CASE WHEN o.on_date IS NULL THEN 'added' WHEN n.on_date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.credit_amount_rub AS old_credit_rub, o.debet_amount_rub AS old_debet_rub,
       n.credit_amount_rub AS new_credit_rub, n.debet_amount_rub AS new_debet_rub
FROM turnover o FULL JOIN new_turnover n USING (on_date, account_rk) WHERE o IS DISTINCT FROM n"""

BALANCE_RESTATEMENT = f"""WITH RECURSIVE {marts("2018-01-31")}, {_AFTER_POSTING_LOAD}
SELECT account_rk, min(on_date) AS first_changed_date, max(on_date) AS last_changed_date,
       count(*) AS days_changed, arg_max_null(o.balance_out, on_date) AS old_balance,
       arg_max_null(n.balance_out, on_date) AS new_balance,
       max(abs(n.balance_out - o.balance_out))::DECIMAL(38, 8) AS largest_change
FROM balances o JOIN new_balances n USING (on_date, account_rk)
WHERE o.balance_out IS DISTINCT FROM n.balance_out GROUP BY account_rk"""

FORM101_RESTATEMENT = f"""WITH RECURSIVE {_JANUARY}, {_AFTER_ALL_LOADS},
figures AS (
    SELECT ledger_account, characteristic, unnest({list(schemas.REPORT_AMOUNTS)}) AS measure,
           unnest([{", ".join(f"o.{name}" for name in schemas.REPORT_AMOUNTS)}]) AS old_value,
           unnest([{", ".join(f"n.{name}" for name in schemas.REPORT_AMOUNTS)}]) AS new_value
    FROM report o FULL JOIN new_report n USING (ledger_account, characteristic))
SELECT *, (coalesce(new_value, 0) - coalesce(old_value, 0))::DECIMAL(38, 8) AS difference
FROM figures WHERE old_value IS DISTINCT FROM new_value"""

_ACCOUNT_VALUES = [
    name for name in schemas.ACCOUNTS.columns if name not in schemas.ACCOUNTS.key
]

ACCOUNT_CHANGE_FEED = f"""WITH {_STEPS},
compared AS (
    SELECT account_rk, data_actual_date, unnest({_ACCOUNT_VALUES}) AS column_name,
           if(o.account_rk IS NULL, 'insert', 'update') AS change,
           unnest([{", ".join(f"o.{name}::VARCHAR" for name in _ACCOUNT_VALUES)}]) AS old_value,
           unnest([{", ".join(f"n.{name}::VARCHAR" for name in _ACCOUNT_VALUES)}]) AS new_value
    FROM ({_build_loaded_table_sql(extracts.ACCOUNTS)}) n
    LEFT JOIN md_account_d o USING (account_rk, data_actual_date))
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value"""

POSTING_REDELIVERY_DIFF = f"""WITH {_STEPS}
SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored_copies,
       count(*) FILTER (NOT is_stored) AS delivered_copies
FROM (SELECT *, true AS is_stored FROM ft_posting_f
      UNION ALL SELECT *, false FROM ({_build_loaded_table_sql(extracts.POSTINGS)}))
WHERE oper_date BETWEEN '2018-01-01' AND '2018-01-31'
GROUP BY ALL HAVING stored_copies <> delivered_copies"""

AUDIT_MART_RUNS = f"""WITH RECURSIVE {_JANUARY}, {calendar("2018-01-01", "2018-01-31")},
slices(table_name, argument_date, records_count, wording) AS (
    SELECT 'dm.dm_account_turnover_f', on_date, count(account_rk), 'filled '
    FROM calendar LEFT JOIN turnover USING (on_date) GROUP BY on_date
    UNION ALL
    SELECT 'dm.dm_account_balance_f', on_date, count(account_rk), 'filled '
    FROM calendar LEFT JOIN balances USING (on_date) GROUP BY on_date
    UNION ALL
    SELECT 'dm.dm_f101_round_f', DATE '2018-02-01', count(*), 'filled the month before '
    FROM report)
SELECT table_name, argument_date, records_count, 'success' AS status, 'sql procedure' AS method,
       wording || argument_date AS message FROM slices"""

AUDIT_FAILURE = f"""WITH {_STEPS}
SELECT 'ds.' || extract_name AS table_name, NULL::BIGINT AS records_count, status,
       'python script' AS method, 'delivery ' || delivery_no || ': ' || if(count(reason) = 0,
           'the extract is absent', count(reason) || ' of ' || count(*)
               || ' lines are bad; see quarantine.rejected_lines') AS message
FROM steps LEFT JOIN data_lines USING (delivery_no, extract_name)
LEFT JOIN rejects USING (delivery_no, extract_name, file_no, line_no)
WHERE status = 'error' GROUP BY delivery_no, extract_name, status"""

LOG_MIGRATE = "SELECT * FROM etl_log UNION ALL SELECT *, NULL, NULL FROM etl_log_old"
