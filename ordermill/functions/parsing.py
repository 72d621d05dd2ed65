"""Strict parsing of raw text. Functions take and return SQL expressions so they can be composed.

Spark's CSV reader repairs stray quotes, and its casts accept ``+7``, ``1e3`` or ``2021-3-4``. A
load that reconciles every line must reject these, so formats are validated before casting.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

# Strings that represent null in the input files.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

# Possessive quantifiers never backtrack, so any line is matched in one pass without stack growth.
_IN_QUOTES, _BARE = r'(?:[^"]++|"")*+', r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_IN_QUOTES}"|{_BARE})'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_IN_QUOTES}|{_BARE})"?+,'

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_SCIENTIFIC_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})?\z"

_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DoubleType: _DECIMAL_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
}

# A number with at most this many digits cannot overflow a double.
_DOUBLE_DIGITS = 308


def split_csv_fields(line: str) -> str:
    """Split an RFC 4180 record into fields and strip enclosing quotes; null if malformed."""
    return f"""case when not contains({line}, '"') then split({line}, ',')
                    when {line} rlike r'{_RECORD_PATTERN}'
                    then regexp_extract_all(concat({line}, ','), r'{_FIELD_CONTENT_PATTERN}') end"""


def unescape_field(field: str) -> str:
    """Unescape quotes in a ``split_csv_fields`` field. Numbers and dates have none to unescape."""
    return f"""replace({field}, '""', '"')"""


def is_missing(text: str) -> str:
    null_literals = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"({text} is null or array_contains(array({null_literals}), {text}))"


def try_parse(text: str, dtype: DataType) -> str:
    """Parse text as a number or timestamp; null if it is malformed or out of range."""
    value = f"try_cast({text} as {dtype.simpleString()})"
    is_valid = f"{text} rlike r'{_PATTERNS_BY_TYPE[type(dtype)]}'"
    if isinstance(dtype, DoubleType):
        is_finite = f"octet_length({text}) <= {_DOUBLE_DIGITS} or abs({value}) < double('infinity')"
        is_valid += f" and ({is_finite})"
    return f"if({is_valid}, {value}, null)"


def is_decimal(text: str) -> str:
    """Check for a decimal number of any length, with an optional minus sign and fractional part."""
    return f"({text} rlike r'{_DECIMAL_PATTERN}')"


def is_number(text: str) -> str:
    """Like ``is_decimal``, but also accept scientific notation."""
    return f"({text} rlike r'{_SCIENTIFIC_PATTERN}')"


def fits_exactly(text: str, dtype: DecimalType) -> str:
    """Check whether a decimal string fits ``dtype`` without overflow or rounding."""
    int_digits = dtype.precision - dtype.scale
    pattern = rf"\A-?0*[0-9]{{1,{int_digits}}}(\.[0-9]{{1,{dtype.scale}}}0*)?\z"
    return f"(octet_length({text}) <= {min(int_digits, dtype.scale)} or {text} rlike r'{pattern}')"
