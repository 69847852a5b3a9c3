"""SQL expressions for strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and parses `7d` as a number. These
expressions validate lines and values so that invalid ones can be reported.
"""

from __future__ import annotations

from tabfit.functions.sql import text

NULL_VALUES = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def leading_fields(line: str) -> str:
    """Return SQL that splits a line into raw fields, keeping quotes and stopping before the first malformed field."""
    return (
        f"if(contains({line}, '\"'),"
        f" regexp_extract_all(concat({line}, ','), {text(_NEXT_FIELD)}, 1),"
        f" split({line}, ',', -1))"
    )


def is_well_formed(line: str, fields: str) -> str:
    """Return SQL that checks whether `leading_fields` parsed the entire line."""
    return f"(concat_ws(',', {fields}) = {line})"


def unquote_field(field: str) -> str:
    """Return SQL that strips a well-formed field's enclosing quotes and unescapes doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"if(startswith({field}, '\"'), replace({inner}, '\"\"', '\"'), {field})"


def null_if_missing(value: str) -> str:
    """Return SQL that replaces an unquoted value with null if it is one of `NULL_VALUES`."""
    return f"if({value} IN ({', '.join(map(text, NULL_VALUES))}), NULL, {value})"


def parse_double(value: str) -> str:
    """Return SQL that casts a string to double, yielding null unless it is a finite decimal number."""
    parsed = f"try_cast({value} AS DOUBLE)"
    return f"if({value} RLIKE {text(_DECIMAL)} AND abs({parsed}) < double('inf'), {parsed}, NULL)"
