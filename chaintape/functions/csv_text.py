"""Parse individual CSV lines whose column count is only known from the file header.

``from_csv`` is unsuitable: it needs the column count up front and silently repairs truncated lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from chaintape.functions.expressions import sql_string_literal

_FIELD_PATTERN = sql_string_literal(r',((?:[^,"]++|"[^"]*+")*+)')
_QUOTED_FIELD_PATTERN = sql_string_literal(r'^"((?:[^"]++|"")*+)"')


def has_balanced_quotes(line: str) -> Column:
    """Check whether every opening quote is closed."""
    return expr(
        f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 0"""
    )


def parse_fields(line: str) -> Column:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes."""
    return expr(f"""transform(
            regexp_extract_all(concat(',', {line}), {_FIELD_PATTERN}),
            field -> if(
                startswith(field, '"'),
                replace(regexp_replace(field, {_QUOTED_FIELD_PATTERN}, '$1'), '""', '"'),
                field))""")
