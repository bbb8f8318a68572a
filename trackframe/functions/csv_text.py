"""Strict parsing of CSV records (RFC 4180) and their field values.

Spark's CSV reader repairs malformed quoting, applies one header to all files and parses numbers and dates leniently.
These expressions identify exactly which lines are valid.
"""

from dataclasses import dataclass

# Possessive quantifiers never backtrack, so a free-text field of any length is matched in one pass.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def clean_line(line: str) -> str:
    """Strip leading byte-order marks and trailing carriage returns from a line."""
    return f"trim(TRAILING '\\r' FROM trim(LEADING '\\uFEFF' FROM {line}))"


def split_record(record: str) -> str:
    """Split a record into unquoted fields, with null for empty fields. Return null if the quoting is malformed."""
    fields = f"regexp_extract_all({record} || ',', r'({_FIELD}),')"
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    is_well_formed = rf"{record} || ',' RLIKE r'\A(?:(?:{_FIELD}),)++\z'"
    return (
        f"if({is_well_formed}, transform({fields}, f -> nullif({unquoted}, '')), NULL)"
    )


@dataclass(frozen=True)
class ValueFormat:
    """The SQL type and expected text format of a CSV field."""

    sql_type: str
    pattern: str | None = None
    suffix: str = ""
    null_word: str | None = None

    def parse(self, field: str) -> str:
        """Parse a field as ``sql_type``, returning null if it is empty or invalid."""
        if self.pattern is None:
            return field
        value = f"try_cast({field} || '{self.suffix}' AS {self.sql_type})"
        return rf"if({field} RLIKE r'\A{self.pattern}\z', {value}, NULL)"

    def is_blank(self, field: str) -> str:
        """Check whether a field is null or equals the format's null marker."""
        return (
            f"({field} IS NULL OR {field} = '{self.null_word}')"
            if self.null_word
            else f"{field} IS NULL"
        )


TEXT = ValueFormat("string")
NUMBER = ValueFormat(
    "double", r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?", null_word="NaN"
)
YEAR = ValueFormat("int", r"\d{4}")
DATE = ValueFormat("date", _DATE)
UTC_SECONDS = ValueFormat("timestamp_ltz", f"{_DATE} {_TIME}", suffix="Z")
UTC_MICROS = ValueFormat(
    "timestamp_ltz", rf"{_DATE} {_TIME}(?:\.\d{{1,6}})?", suffix="Z"
)
