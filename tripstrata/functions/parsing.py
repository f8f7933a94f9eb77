"""Strict string parsing: any value that is not valid for the target type becomes null.

Spark's casts alone are too permissive for raw files: they accept '1.5d', 'NaN' and '2024-1'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    when,
)

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
BIGINT_DIGITS = 19
# Matches a field and its trailing comma: group 1 is a quoted field's content, group 2 any other field.
CSV_FIELD_PATTERN = r'\G(?: *+"((?:[^"]++|"")*+)" *+|((?:"[^"]*+"|[^,"]++)*+)),'


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_clock_time(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss string as `timestamp_ntz`."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number without separators or units."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def parse_bigint(text: Column) -> Column:
    """Parse an integer in decimal or scientific notation: '2', '2.0' and '2e0' give 2, '1.5' gives null."""
    integer_part = substring_index(text, ".", 1)
    integer_text = when(text.rlike(INTEGER_PATTERN), integer_part)
    return integer_text.when(
        text.rlike(NUMBER_PATTERN), _expand_scientific_notation(text)
    ).try_cast("bigint")


def _expand_scientific_notation(number: Column) -> Column:
    """Apply the exponent by shifting the decimal point in the string, avoiding precision loss."""
    mantissa = regexp_extract(number, r"[\d.]+", 0)
    digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    exponent = coalesce(regexp_substr(number, lit("(?<=[eE]).+")), lit("0"))
    decimal_position = length(substring_index(mantissa, ".", 1)) + exponent.try_cast(
        "double"
    )
    n_zeros = decimal_position - length(digits)
    sign = when(number.startswith("-"), "-").otherwise("")
    expanded = concat(sign, digits, repeat(lit("0"), n_zeros.try_cast("int")))
    return when(digits == "", "0").when(n_zeros.between(0, BIGINT_DIGITS), expanded)


def parse(text: Column, data_type: str) -> Column:
    parsers = {
        "timestamp_ntz": parse_clock_time,
        "double": parse_double,
        "bigint": parse_bigint,
    }
    return parsers[data_type](text)


def _count_occurrences(line: Column, ascii_character: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(ascii_character)))


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & (_count_occurrences(line, '"').bitwiseAND(1) == 1)


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line without splitting it. Assumes no unclosed quote."""
    unquoted = when(line.contains('"'), regexp_replace(line, '"[^"]*+"', "")).otherwise(
        line
    )
    return _count_occurrences(unquoted, ",") + 1


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing double quotes."""
    newline_delimited = regexp_replace(
        concat(line, lit(",")), CSV_FIELD_PATTERN, "\n$1$2"
    )
    unescaped = substr(replace(newline_delimited, lit('""'), lit('"')), lit(2))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))
