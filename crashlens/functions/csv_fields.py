"""Line-level CSV parsing for files whose columns differ in number and order.

``from_csv`` requires one schema for all rows and cannot distinguish missing from empty fields, so
lines are split into arrays instead. Quotes are escaped by doubling; backslashes are literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.parsing import INT_RANGE, is_decimal, parse_long

# Type widening order: each type can represent all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split ``line`` into raw fields, preserving quotes. ``sep`` must be a single character."""
    escaped_sep = re.escape(sep)
    field_pattern = rf'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(sep)), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, escaped_sep)
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw CSV field; empty fields become null."""
    is_quoted = (
        field.startswith('"') & field.endswith('"') & (F.octet_length(field) > 1)
    )
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def narrowest_type(value: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest compatible type; null for null input."""
    integer_type_index = F.when(parse_long(value).between(*INT_RANGE), 0).when(
        parse_long(value).isNotNull(), 1
    )
    return F.when(is_decimal(value), integer_type_index.otherwise(2)).when(
        value.isNotNull(), 3
    )
