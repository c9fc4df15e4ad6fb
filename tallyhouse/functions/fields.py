"""Spark SQL expressions for decoding lines, splitting them into fields and casting the fields.

Spark's CSV reader is unsuitable here: it reports no line numbers, silently repairs malformed
quoting and invalid bytes, and applies one header to all files. These functions take and return SQL
strings because an extract needs hundreds of expressions, and SQL is sent to the JVM in one call.
The expressions evaluate to null on invalid input instead of raising.
"""

from __future__ import annotations

import re

UTF_8 = "utf-8"
WINDOWS_1252 = "cp1252"
ISO_DATE = "yyyy-M-d"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^;"][^;]*+|'
_DATE_PARTS = {"yyyy": "(?!0000)[0-9]{4}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}


def _build_windows_1252_translation() -> tuple[str, str]:
    """Build the `translate` arguments that convert Latin-1 text to Windows-1252 text.

    The encodings differ only in 0x80 to 0x9F. Bytes undefined in Windows-1252 are sorted last,
    so they have no replacement and `translate` drops them.
    """
    char_map = {
        chr(b): bytes([b]).decode(WINDOWS_1252, "ignore") for b in range(0x80, 0xA0)
    }
    source_chars = sorted(char_map, key=lambda char: not char_map[char])
    return "".join(source_chars), "".join(char_map.values())


def decode_bytes(raw_bytes: str, encoding: str) -> str:
    """Decode a binary expression to a string using `encoding`."""
    if encoding == UTF_8:
        return f"try_validate_utf8(CAST({raw_bytes} AS string))"
    if encoding == WINDOWS_1252:
        latin1_chars, cp1252_chars = _build_windows_1252_translation()
        return f"translate(decode({raw_bytes}, 'ISO-8859-1'), '{latin1_chars}', '{cp1252_chars}')"
    raise ValueError(f"unsupported encoding {encoding!r}")


def split_fields(line: str) -> str:
    """Split a `;`-delimited line into fields, preserving their quotes."""
    terminated_line = f"concat({line}, ';')"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ';')
        WHEN {_matches(terminated_line, f"(?:(?:{_FIELD});)++")}
            THEN regexp_extract_all({terminated_line}, r'({_FIELD});', 1)
    END"""


def unquote_field(field: str) -> str:
    """Unquote a field without trimming whitespace. Empty fields, quoted or not, become null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def cast_field(
    value: str, dtype: str, date_format: str = ISO_DATE, exponents: bool = False
) -> str:
    """Cast a string expression to `dtype`. Decimals round half away from zero."""
    if dtype == "string":
        return value
    if dtype == "date":
        return _parse_date(value, date_format)
    pattern = "-?[0-9]+"
    if dtype.startswith("decimal"):
        pattern += r"(?:\.[0-9]+)?" + ("(?:[eE][-+]?[0-9]{1,3})?" if exponents else "")
    return f"if({_matches(value, pattern)}, try_cast({value} AS {dtype}), NULL)"


def _parse_date(value: str, date_format: str) -> str:
    """Parse a date using the part order and separator of a format such as `d.M.yyyy`.

    Casting the reordered parts, unlike `to_date`, does not depend on the session's parser policy.
    """
    separator = date_format.lstrip("yMd")[0]
    parts = date_format.split(separator)
    pattern = re.escape(separator).join(_DATE_PARTS[part] for part in parts)
    iso_parts = ", ".join(
        f"substring_index(substring_index({value}, '{separator}', {parts.index(part) + 1}),"
        f" '{separator}', -1)"
        for part in _DATE_PARTS
    )
    iso_date = value if date_format == ISO_DATE else f"concat_ws('-', {iso_parts})"
    return f"if({_matches(value, pattern)}, try_cast({iso_date} AS date), NULL)"


def _matches(value: str, pattern: str) -> str:
    return rf"{value} RLIKE r'\A{pattern}\z'"
