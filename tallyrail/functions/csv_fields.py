"""Strict parsing of single-line CSV records.

Spark's CSV parser tolerates malformed quoting, and its casts accept padded or loosely formatted values. The loader
must reject both, so records are split and validated with regular expressions before casting.
"""

from tallyrail.catalog import Field
from tallyrail.functions.expressions import quote

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only formats accepted in the export for each data type.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "decimal(12,2)": r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?",
    "boolean": r"True|False",
    "date": _DATE_PATTERN + r"(?:T00:00:00)?",
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line_pattern = quote(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    raw_fields = (
        f"regexp_extract_all(',' || {line}, {quote(f',({_FIELD_PATTERN})')}, 1)"
    )
    unquoted = """if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {line} RLIKE {line_pattern} THEN transform({raw_fields}, raw -> {unquoted}) END"""


def parse_field(text: str, field: Field) -> str:
    """Parse ``text`` as the field's type. Empty text yields the column default or null; invalid text yields null."""
    value = text
    if field.data_type != "string":
        pattern = quote(rf"\A(?:{TYPE_PATTERNS[field.data_type]})\z")
        value = (
            f"if({text} RLIKE {pattern}, try_cast({text} AS {field.data_type}), NULL)"
        )
    return f"if({text} = '', {field.default_sql or 'NULL'}, {value})"
