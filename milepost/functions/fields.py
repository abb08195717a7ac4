r"""SQL expressions that parse, validate and serialize the pipe-delimited load format.

Each line contains a table's columns in order, delimited by ``|`` with no quoting. ``\N`` represents
null; an empty field does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from milepost.schema import Field

NULL = r"r'\N'"

# Regex that each field type must match, excluding leading and trailing spaces.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "int": "[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "boolean": "(?i:true|false)",
    "date": _DATE,
    "timestamp": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}

# Escape sequences for reserved characters. The backslash comes first to avoid double escaping.
_ESCAPES = {r"'\\'": r"'\\\\'", "'|'": r"'\\|'", r"'\n'": r"'\\n'", r"'\r'": r"'\\r'"}


def split_line(line_col: str) -> str:
    """Return a SQL generator expression that emits one row with the line's fields as an array.

    A plain split expression would be re-evaluated for every field reference in a downstream filter.
    """
    return rf"explode(array(split({line_col}, r'\|', -1)))"


def is_well_formed(fields: Sequence[Field], line_col: str, values_col: str) -> str:
    """Return a SQL predicate that checks a line has these fields and all pass ``field_error_sql``.

    A single regex over the line validates everything except numeric ranges and calendar dates.
    """
    field_patterns = [
        rf"[^|\\]{{0,{f.width}}}+ *+" if f.width else _padded_pattern(f) for f in fields
    ]
    line_pattern = r"\|".join(rf"(?:\\N|{pattern})" for pattern in field_patterns)
    cast_checks = [
        f"({values_col}[{i}] = {NULL} OR try_cast({values_col}[{i}] AS {f.spark_type}) IS NOT NULL)"
        for i, f in enumerate(fields)
        if not f.width and f.kind != "boolean"
    ]
    return rf"if({line_col} RLIKE r'\A{line_pattern}\z', {' AND '.join(cast_checks)}, false)"


def field_error_sql(field: Field, raw: str) -> str:
    """Return SQL that validates ``raw`` against ``field``, giving an error code or null if valid."""
    if field.width:
        checks = f"WHEN length(rtrim({raw})) > {field.width} THEN 'too_long'"
    else:
        # If the regex matches but the cast fails, the date does not exist or the number overflows.
        cast_error = (
            "unparseable" if field.kind in ("date", "timestamp") else "out_of_range"
        )
        checks = (
            rf"WHEN {raw} NOT RLIKE r'\A{_padded_pattern(field)}\z' THEN 'unparseable' "
            f"WHEN try_cast({raw} AS {field.spark_type}) IS NULL THEN '{cast_error}'"
        )
    return (
        f"CASE WHEN {raw} = {NULL} THEN NULL "
        rf"WHEN contains({raw}, '\\') THEN 'bad_escape' {checks} END"
    )


def field_value_sql(field: Field, raw: str) -> str:
    """Return SQL that parses a valid field, right-trimming codes and truncating text to width."""
    if field.kind == "code":
        value_sql = f"rtrim({raw})"
    elif field.kind == "text":
        value_sql = f"substring({raw}, 1, {field.width})"
    else:
        value_sql = f"try_cast({raw} AS {field.spark_type})"
    return f"if({raw} = {NULL}, NULL, {value_sql})"


def field_text(field: Field) -> str:
    """Return SQL that serializes the column in the load format."""
    text_sql = f"string(`{field.name}`)"
    if field.width:
        for character, escape in _ESCAPES.items():
            text_sql = f"replace({text_sql}, {character}, {escape})"
    elif field.kind == "boolean":
        text_sql = f"upper({text_sql})"
    elif field.kind == "timestamp":
        text_sql = f"replace({_pad_to_microseconds(text_sql)}, '.000000', '')"
    return f"coalesce({text_sql}, {NULL})"


def key_text(fields: Sequence[Field]) -> str:
    """Return SQL that serializes typed key columns to a string that uniquely identifies the key."""
    parts = []
    for field in fields:
        text_sql = f"string(`{field.name}`)"
        text_sql = (
            _pad_to_microseconds(text_sql) if field.kind == "timestamp" else text_sql
        )
        parts.append(f"coalesce({text_sql}, {NULL})")
    return f"concat_ws('|', {', '.join(parts)})"


def _padded_pattern(field: Field) -> str:
    return f" *+{TYPE_PATTERNS[field.kind]} *+"


def _pad_to_microseconds(text_sql: str) -> str:
    # Pad the string cast, because ``date_format`` would apply the session time zone.
    return f"overlay(rpad({text_sql}, 26, '0') PLACING '.' FROM 20)"
