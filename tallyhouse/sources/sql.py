"""Reference implementation of extract parsing in plain DuckDB SQL, used to verify loads in tests.

Unlike the Spark plan, it validates one cell at a time and then pivots the cells back into rows. The
rules are deliberately duplicated here: tests could not catch a mistake in them if they were
imported from the code under test.
"""

from tallyhouse.sources.extracts import ExtractSpec

_FIELD_PATTERN = """("([^"]|"")*"|[^;"][^;]*|)"""
_CP1252_C1_CHARS = [
    bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
]
_ISO_DATE_FORMAT = "%Y-%m-%d"
_DATE_FORMAT_OVERRIDES = {"ft_balance_f": "%d.%m.%Y", "ft_posting_f": "%d-%m-%Y"}

# Column rules per extract: a type or maximum string length, then any of `key`, `required`,
# `updated` (for an existing key) and `repaired` (truncated or nulled instead of being rejected).
RULES = {
    "ft_balance_f": {
        "on_date": "date key required",
        "account_rk": "bigint key required",
        "currency_rk": "bigint",
        "balance_out": "decimal(23,8) updated",
    },
    "ft_posting_f": {
        "oper_date": "date required",
        "credit_account_rk": "bigint required",
        "debet_account_rk": "bigint required",
        "credit_amount": "decimal(23,8)",
        "debet_amount": "decimal(23,8)",
    },
    "md_account_d": {
        "data_actual_date": "date key required",
        "data_actual_end_date": "date required",
        "account_rk": "bigint key required",
        "account_number": "20 required updated",
        "char_type": "1 required updated",
        "currency_rk": "bigint required updated",
        "currency_code": "3 required updated",
    },
    "md_currency_d": {
        "currency_rk": "bigint key required",
        "data_actual_date": "date key required",
        "data_actual_end_date": "date",
        "currency_code": "3 updated repaired",
        "code_iso_char": "3 updated repaired",
    },
    "md_exchange_rate_d": {
        "data_actual_date": "date key required",
        "data_actual_end_date": "date",
        "currency_rk": "bigint key required",
        "reduced_cource": "decimal(14,8) updated",
        "code_iso_num": "3 updated",
    },
    "md_ledger_account_s": {
        "chapter": "1 updated",
        "chapter_name": "16 updated",
        "section_number": "int updated",
        "section_name": "22 updated",
        "subsection_name": "21 updated",
        "ledger1_account": "int updated",
        "ledger1_account_name": "47 updated",
        "ledger_account": "bigint key required",
        "ledger_account_name": "153 updated",
        "characteristic": "1 updated",
        "start_date": "date key required",
        "end_date": "date updated repaired",
    },
}


def columns_with_flag(flag: str, table: str) -> list[str]:
    return [name for name, rule in RULES[table].items() if flag in rule.split()]


def _parse_type_and_length(rule: str) -> tuple[str, str]:
    type_or_length = rule.split()[0]
    return (
        ("string", type_or_length)
        if type_or_length.isdigit()
        else (type_or_length, "NULL")
    )


def _column_rules() -> str:
    rules = (
        f"('{table}', '{name}', '{type_}', {'required' in rule}, {max_length},"
        f" '{_DATE_FORMAT_OVERRIDES.get(table, _ISO_DATE_FORMAT)}', {'repaired' in rule})"
        for table, columns in RULES.items()
        for name, rule in columns.items()
        for type_, max_length in [_parse_type_and_length(rule)]
    )
    return ", ".join(rules)


# `lines`: every line as text. `data_lines`: non-header lines with their fields and file header.
DATA_LINES = f"""lines AS (
    SELECT delivery_no, extract_name, file_no, line_no, line_text AS text FROM extract_lines
    WHERE extract_name IN ('ft_balance_f', 'ft_posting_f', 'md_account_d')
    UNION ALL
    SELECT delivery_no, extract_name, file_no, line_no, try(decode(line_bytes)) FROM refdata_lines
    WHERE extract_name IN ('md_exchange_rate_d', 'md_ledger_account_s')
    UNION ALL
    SELECT delivery_no, extract_name, file_no, line_no, coalesce(array_to_string(
        [if(b BETWEEN 128 AND 159, {_CP1252_C1_CHARS}[b - 127], chr(b))
         FOR b IN [('0x' || h)::INT FOR h IN regexp_extract_all(hex(line_bytes), '..')]], ''), '')
    FROM refdata_lines WHERE extract_name = 'md_currency_d'),
split AS (
    SELECT *, CASE WHEN regexp_full_match(text, '{_FIELD_PATTERN}(;{_FIELD_PATTERN})*') THEN
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(text || ';', '{_FIELD_PATTERN};', 1)] END AS fields
    FROM lines WHERE text IS DISTINCT FROM ''),
data_lines AS (
    SELECT d.*, h.fields AS header FROM split d
    LEFT JOIN (FROM split WHERE line_no = 1) h USING (delivery_no, extract_name, file_no)
    WHERE d.line_no <> 1)"""

# `cells`: one row per data line and loaded column. `rejects`: the lines that fail validation.
REJECTS = f"""{DATA_LINES},
rules(extract_name, name, type, required, max_length, format, exempt) AS (VALUES {_column_rules()}),
cells AS (
    SELECT *, CASE
        WHEN type = 'string' THEN if(exempt, sent[:max_length], sent)
        WHEN type = 'date' THEN CASE WHEN NOT contains(sent, '0000') AND regexp_full_match(sent,
            regexp_replace(replace(replace(format, '.', '[.]'), '%Y', '[0-9]{{4}}'),
                           '%[dm]', '[0-9][0-9]?', 'g'))
            THEN try_strptime(sent, {[_ISO_DATE_FORMAT, *_DATE_FORMAT_OVERRIDES.values()]})::DATE::VARCHAR END
        WHEN NOT regexp_full_match(sent, if(type LIKE '%int', '-?[0-9]+', '-?[0-9]+([.][0-9]+)?'))
            THEN NULL
        WHEN type = 'int' THEN try_cast(sent AS INT)::VARCHAR
        WHEN type = 'bigint' THEN try_cast(sent AS BIGINT)::VARCHAR
        WHEN type = 'decimal(23,8)' THEN try_cast(sent AS DECIMAL(23, 8))::VARCHAR
        ELSE try_cast(sent AS DECIMAL(14, 8))::VARCHAR END AS value
    FROM (SELECT *, fields[list_position(header, upper(name))] AS sent
          FROM data_lines JOIN rules USING (extract_name))),
rejects AS (
    SELECT delivery_no, extract_name, file_no, line_no, CASE
        WHEN bool_or(text IS NULL) THEN 'encoding'
        WHEN bool_or(coalesce(len(fields) > len(header), true)
                     OR list_position(header, upper(name)) IS NULL) THEN 'layout'
        WHEN bool_or(required AND sent IS NULL) THEN 'missing'
        WHEN bool_or(type = 'date' AND NOT exempt AND sent NOTNULL AND value ISNULL) THEN 'date'
        WHEN bool_or(type <> 'date' AND sent NOTNULL AND value ISNULL) THEN 'number'
        WHEN bool_or(length(value) > max_length) THEN 'length' END AS reason
    FROM cells GROUP BY 1, 2, 3, 4 HAVING reason IS NOT NULL)"""


def valid_lines_sql(extract: ExtractSpec) -> str:
    """Build a subquery for one extract type's valid, typed rows. Requires the `REJECTS` CTEs."""
    columns = ", ".join(
        f"(any_value(value) FILTER (name = '{name}'))::{_parse_type_and_length(rule)[0]} AS {name}"
        for name, rule in RULES[extract.name].items()
    )
    return f"""(SELECT delivery_no, extract_name, file_no, line_no, {columns}
        FROM cells ANTI JOIN rejects USING (delivery_no, extract_name, file_no, line_no)
        WHERE extract_name = '{extract.name}' GROUP BY 1, 2, 3, 4)"""
