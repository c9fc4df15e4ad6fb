"""Tests for reading and parsing extracts. The corrupted lines are synthetic test data."""

import gzip
from codecs import BOM_UTF8
from datetime import date
from decimal import Decimal

from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.sources import extracts
from tallyhouse.sources.dataset import BYTE_LINES
from tallyhouse.sources.deliveries import read_deliveries
from tests.support import make_df, jan, settings


def parse_extract_lines(spark, extract, header, lines) -> dict:
    """Map each data line to its parsed values, or to its rejection reason if it is invalid."""
    lines_by_number = {
        line_no: line
        for line_no, line in enumerate([header, *lines], 1)
        if line is not None
    }
    raw_rows = [
        (
            1,
            extract.name,
            1,
            line_no,
            line if isinstance(line, bytes) else line.encode(),
        )
        for line_no, line in lines_by_number.items()
    ]
    parsed_rows = extracts.parse(
        make_df(spark, BYTE_LINES, raw_rows), extract
    ).collect()
    return {
        lines_by_number[row.line_no]: row.reason
        or tuple(row[field.name] for field in extract.fields)
        for row in parsed_rows
    }


def test_parse_returns_values_or_first_validation_error_per_line(spark):
    expected = {
        "5.1.2018;007;;1.5": (jan(5), 7, None, Decimal("1.5")),
        '"05.01.2018";"-1";"";"2";"a;""b"""': (jan(5), -1, None, 2),
        "5.1.2018;1": (jan(5), 1, None, None),
        '5.1.2018;1;1;-0.000000005;say "hi"': (jan(5), 1, 1, Decimal("-0.00000001")),
        "29.2.2016;9223372036854775807": (date(2016, 2, 29), 2**63 - 1, None, None),
        '5.1.2018;1;;;"' + 'x"";' * 50_000 + '"': (jan(5), 1, None, None),
        b"junk;\xff": "encoding",
        b"5.1.2018;1;;;\xed\xa0\x80": "encoding",
        b"5.1.2018;1;;;\xc0\xaf": "encoding",
        "5.1.2018;1;1;1;;": "layout",
        '5.1.2018;"1': "layout",
        '5.1.2018;"1" ;1': "layout",
        '5.1.2018;1;;;"""': "layout",
        "junk": "missing",
        " ": "missing",
        'junk;""': "missing",
        "29.2.2018;x": "date",
        "5.1.18;1": "date",
        "5.1.0000;1": "date",
        "5-1-2018;1": "date",
        "005.1.2018;1": "date",
        "5.1.2018 ;1": "date",
        "5.1.2018;9223372036854775808": "number",
        "5.1.2018;1.0": "number",
        "5.1.2018;+1": "number",
        "5.1.2018;١": "number",
        "5.1.2018;1\n": "number",
        "5.1.2018;1;1;1,5": "number",
        "5.1.2018;1;1;.5": "number",
        "5.1.2018;1;1;5.": "number",
        "5.1.2018;1;1;1e3": "number",
        "5.1.2018;1;1;999999999999999.999999995": "number",
    }
    header = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT;REMARK"
    assert (
        parse_extract_lines(spark, extracts.SNAPSHOTS, header, ["", *expected])
        == expected
    )


def test_columns_resolve_by_name_using_first_of_duplicate_headers(spark):
    header = '"BALANCE_OUT";;ACCOUNT_RK;ON_DATE;ACCOUNT_RK;CURRENCY_RK'
    actual = parse_extract_lines(
        spark, extracts.SNAPSHOTS, header, ["1;x;2;3.1.2018;junk;4"]
    )
    assert list(actual.values()) == [(jan(3), 2, 4, 1)]


def test_missing_or_invalid_header_rejects_each_line(spark):
    valid_header = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"
    for header in (
        None,
        "",
        valid_header.lower(),
        valid_header[:-12],
        f'{valid_header};"',
        valid_header.encode() + b";\xff",
    ):
        actual = parse_extract_lines(spark, extracts.SNAPSHOTS, header, ["5.1.2018;1"])
        assert list(actual.values()) == ["layout"]


def test_currency_extract_decodes_windows_1252_and_truncates_codes(spark):
    header = (
        "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR"
    )
    expected = {
        b"1;2018-1-1;;008;\x98\x80\xe9\x9f": (1, jan(1), None, "008", "˜€é"),
        b"\x812;2018-01-01;;8\x8d400;\x81\x8f\x90\x9d": (2, jan(1), None, "840", None),
    }
    assert parse_extract_lines(spark, extracts.CURRENCIES, header, expected) == expected


def test_chart_extract_checks_character_length_keeps_spaces_and_nulls_invalid_end_date(
    spark,
):
    header = ";".join(field.name.upper() for field in extracts.CHART.fields)
    at_limit, too_long = (
        f"А;{'Я' * n} ;;;;;;30102;;;2018-01-01;junk" for n in (15, 16)
    )
    actual = parse_extract_lines(spark, extracts.CHART, header, [at_limit, too_long])
    assert (actual[at_limit][1], actual[at_limit][-1], actual[too_long]) == (
        "Я" * 15 + " ",
        None,
        "length",
    )


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    first_folder = tmp_path / "monday"
    second_folder = tmp_path / "tuesday"
    (first_folder / "ft_posting_f").mkdir(parents=True)
    second_folder.mkdir()
    lines = [b"" if n == 5 else b"line %d \xff" % n for n in range(1, 2001)]
    (first_folder / "ft_posting_f" / "b.csv").write_bytes(b"\r\n".join(lines))
    (first_folder / "ft_posting_f" / "a.csv").write_bytes(
        BOM_UTF8 + b"\n".join(lines[:900]) + b"\n"
    )
    (second_folder / "md_account_d.csv.gz").write_bytes(
        gzip.compress(b"\n".join(lines[:3]))
    )
    (second_folder / "notes.csv").write_bytes(b"not an extract")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}), ScratchDir(
        spark
    ) as scratch:
        actual = read_deliveries(
            spark, [str(first_folder), str(second_folder)], scratch
        ).collect()
    line_counts = {
        (1, "ft_posting_f", 1): 900,
        (1, "ft_posting_f", 2): 2000,
        (2, "md_account_d", 1): 3,
    }
    assert sorted(map(tuple, actual)) == [
        (*file_key, *line)
        for file_key, count in line_counts.items()
        for line in enumerate(lines[:count], 1)
    ]
