"""DuckDB SQL reference queries for ``loading``.

Loads that enforce key constraints have no query here. They are tested against a line-by-line loader.
"""

from milepost.schema import DATABASE_TABLES, Field

CREATE_SCHEMA_TABLES = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS column_position,
    count(*) AS row_count, count(*) - count("{column}") AS null_count
FROM {table.name}"""
    for table in DATABASE_TABLES.values()
    for position, column in enumerate(table.columns, start=1)
)

SPLIT_DUMP_BLOCKS = r"""
WITH marks AS (
    SELECT *, line_text = '\.' AS is_end,
        lag(is_end, 1, true) OVER (PARTITION BY dump_id ORDER BY line_no) AS is_outside
    FROM dump_lines WHERE line_text = '\.' OR lower(line_text[:5]) = 'copy '),
blocks AS (
    SELECT dump_id, line_no AS start_line,
        lower(split_part(ltrim(line_text[5:], ' '), ' ', 1)) AS table_name,
        (SELECT min(line_no) FROM marks e
            WHERE e.dump_id = m.dump_id AND e.line_no > m.line_no AND e.is_end) AS end_line
    FROM marks m WHERE is_outside AND NOT is_end)
SELECT dump_id, start_line, table_name,
    (SELECT count(*) FROM dump_lines d
        WHERE d.dump_id = b.dump_id AND line_no > start_line
            AND (end_line IS NULL OR line_no < end_line)) AS line_count,
    end_line
FROM blocks b
"""


def _format_field_sql(field: Field) -> str:
    column = f'"{field.name}"'
    if field.width:
        expr = rf"replace(replace({column}, '\', '\\'), '|', '\|')"
        expr = rf"replace(replace({expr}, chr(10), '\n'), chr(13), '\r')"
    elif field.kind == "timestamp":
        expr = f"replace(strftime({column}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    else:
        expr = f"upper({column}::VARCHAR)"
    return rf"coalesce({expr}, '\N')"


EXPORT_DELIMITED_TABLES = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name,
    concat_ws('|', {", ".join(map(_format_field_sql, table.fields))}) AS line_text
FROM {table.name}""" for table in DATABASE_TABLES.values())
