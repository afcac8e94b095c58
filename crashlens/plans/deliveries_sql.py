"""DuckDB SQL equivalents of the ``deliveries`` jobs, reading CSV lines from ``export_lines``."""

from crashlens.plans.register_sql import stages


def _split_fields_sql(line: str) -> str:
    return f"""[
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _parse_integer_sql(text: str, data_type: str = "INT") -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {data_type}), NULL)"


_LINES_CTES = f"""
headers AS (
    SELECT file_name, line_text AS header, {_split_fields_sql("line_text")} AS names
    FROM export_lines WHERE line_no = 1
),
lines AS (
    SELECT *, {_split_fields_sql("line_text")} AS fields
    FROM export_lines LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND line_text <> ''
)"""

# CTEs that apply the cleaning stages to the parsed CSV records.
WITH_DELIVERY_STAGES = f"""WITH {_LINES_CTES},
records AS (
    SELECT *, NULL::BIGINT AS collision_id,
        nullif(fields[list_position(names, 'CRASH DATE')], '') AS date_text,
        nullif(fields[list_position(names, 'CRASH TIME')], '') AS time_text,
        nullif(fields[list_position(names, 'BOROUGH')], '') AS borough,
        nullif(fields[list_position(names, 'NUMBER OF PERSONS INJURED')], '') AS injured_text,
        nullif(fields[list_position(names, 'NUMBER OF PERSONS KILLED')], '') AS killed_text,
        nullif(fields[list_position(names, 'CONTRIBUTING FACTOR VEHICLE 1')], '') AS factor,
        nullif(fields[list_position(names, 'VEHICLE TYPE CODE 1')], '') AS vehicle,
        {_parse_integer_sql("injured_text")} AS injured,
        {_parse_integer_sql("killed_text")} AS killed
    FROM lines
), {stages("records")}"""

VALIDATE_COLLISION_CSV = f"""{WITH_DELIVERY_STAGES}
SELECT file_name, line_no, line_text, CASE
    WHEN header IS NULL THEN 'no_header'
    WHEN line_text = header THEN 'repeated_header'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN date_text IS NOT NULL AND crash_date IS NULL THEN 'date'
    WHEN time_text IS NOT NULL AND crash_time IS NULL THEN 'time'
    WHEN injured_text IS NOT NULL AND injured IS NULL THEN 'injured'
    WHEN killed_text IS NOT NULL AND killed IS NULL THEN 'killed' END AS reason
FROM parsed WHERE reason IS NOT NULL"""

INFER_CSV_TYPES = f"""WITH {_LINES_CTES},
cells AS (
    SELECT columns.*, line_no, nullif(fields[position], '') AS text
    FROM (
        SELECT file_name, generate_subscripts(names, 1)::INT AS position,
            unnest(names) AS column_name
        FROM headers WHERE header <> ''
    ) columns
    LEFT JOIN (SELECT * FROM lines WHERE line_text <> header) USING (file_name)
)
SELECT file_name, position, column_name,
    CASE WHEN count(text) = 0 THEN 'string'
         WHEN count(text) = count({_parse_integer_sql("text")}) THEN 'int'
         WHEN count(text) = count({_parse_integer_sql("text", "BIGINT")}) THEN 'bigint'
         WHEN bool_and(regexp_full_match(
             text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(line_no) AS record_count, count(line_no) - count(text) AS null_count
FROM cells GROUP BY file_name, position, column_name"""
