"""Column expressions for validating and parsing lines of the daily CSV files.

Fields are comma-separated. Double quotes may only enclose a whole field, and embedded quotes are
doubled. Backslashes are literal, nothing is trimmed, and empty fields are null, quoted or not.

Spark's CSV parser is more permissive: it repairs misplaced quotes, accepts ``1.5d`` as a number
and validates only the columns that a query reads. Lines are therefore validated here with regular
expressions, and only valid lines are passed to the parser.

A ``Dialect`` configures the separator and value formats for sources that use other conventions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_csv,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from meterhouse.schema import SOURCE_COLUMNS, to_ddl

# These options make Spark parse a well-formed line exactly as described above.
# charToEscapeQuoteEscaping would otherwise default to NUL, dropping NULs from quoted fields.
PARSER_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def _unsigned_integer_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter = rf"\d{{1,{len(digits) - 1}}}"
    same_length = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter, *same_length, digits])})"


def _signed_integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return f"{_unsigned_integer_pattern(bound - 1)}|-{_unsigned_integer_pattern(bound)}"


_MONTH_AND_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = rf"(?!0000)\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"

# Regex for the valid values of each non-string type.
TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "int": _signed_integer_pattern(32),
    "bigint": _signed_integer_pattern(64),
    "double": r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?",
    "timestamp_ntz": f"(?:{_DATE})[ T]{_TIME}",
}

# Formats used by other exporters. Timestamps may have a UTC suffix, which needs no conversion.
# Other time zones would shift the value and are rejected.
_LENIENT_TYPE_PATTERNS = {
    **TYPE_PATTERNS,
    "boolean": "(?i:true|false|yes|no|[tfyn10])",
    "timestamp_ntz": rf"{TYPE_PATTERNS['timestamp_ntz']}(?:Z| UTC|\+00(?::?00)?)?",
}


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a file. Every dialect accepts any line ending.

    Attributes:
        lenient: Whether to also accept t/f, 1/0 and yes/no booleans, and UTC-suffixed timestamps.
    """

    separator: str = ","
    has_header: bool = True
    lenient: bool = False

    @property
    def spellings(self) -> Mapping[str, str]:
        return _LENIENT_TYPE_PATTERNS if self.lenient else TYPE_PATTERNS

    @property
    def between(self) -> str:
        """The regex-escaped separator."""
        return re.escape(self.separator)

    @property
    def any_field(self) -> str:
        """The regex for any field. Possessive quantifiers keep matching linear in line length."""
        return f'(?:"(?:[^"]++|"")*+"|[^"{self.between}]*+)'

    def field(self, dtype: str) -> str:
        """Return the regex for a field that is either empty or a valid ``dtype`` value."""
        if dtype == "string":
            return self.any_field
        pattern = self.spellings[dtype]
        return f'(?>(?:{pattern}|"(?:{pattern})?"|)(?![^{self.between}]))'


STANDARD_DIALECT = Dialect()

_ANY_FIELD = STANDARD_DIALECT.any_field
_CSV_LINE_PATTERN = rf"^{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z"


def is_well_formed(line: Column, dialect: Dialect = STANDARD_DIALECT) -> Column:
    """Check whether a line has one field per source column, each empty or valid for its type."""
    pattern = dialect.between.join(map(dialect.field, SOURCE_COLUMNS.values()))
    return line.rlike(rf"^{pattern}\z") & is_valid_utf8(line)


def has_typed_value(line: Column, dialect: Dialect) -> Column:
    """Check whether any field is a number or timestamp, which rules out a header line."""
    pattern = "|".join(
        dialect.spellings[dtype] for dtype in ("double", "timestamp_ntz")
    )
    return line.rlike(
        f'(?<![^{dialect.between}])"?(?:{pattern})"?(?![^{dialect.between}])'
    )


def matches_type_pattern(value: Column, dtype: str) -> Column:
    return value.rlike(rf"^(?:{TYPE_PATTERNS[dtype]})\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, keeping empty strings; null if quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_ANY_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), transform(fields, unquote)
    )


def has_all_fields(line: Column, dialect: Dialect = STANDARD_DIALECT) -> Column:
    """Check whether a line's field count matches the source schema."""
    field = dialect.any_field
    num_separators = len(SOURCE_COLUMNS) - 1
    return line.rlike(rf"^{field}(?:{dialect.between}{field}){{{num_separators}}}\z")


def first_invalid_column(fields: Column) -> Column:
    """Return the name of the first column with an invalid value, given all of a line's fields."""
    return coalesce(
        *(
            when(
                (fields[position] != "")
                & ~matches_type_pattern(fields[position], dtype),
                name,
            )
            for position, (name, dtype) in enumerate(SOURCE_COLUMNS.items())
            if dtype != "string"
        )
    )


def parse(line: Column, dialect: Dialect = STANDARD_DIALECT) -> Column:
    """Parse a well-formed line into a struct of typed source columns.

    The parser supports only the standard formats, so other columns stay strings for later casting.
    """
    columns = {
        name: (
            dtype
            if dialect.spellings.get(dtype) == TYPE_PATTERNS.get(dtype)
            else "string"
        )
        for name, dtype in SOURCE_COLUMNS.items()
    }
    return from_csv(line, to_ddl(columns), {**PARSER_OPTIONS, "sep": dialect.separator})
