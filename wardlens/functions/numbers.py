"""Numeric parsing, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, isnotnull, regexp_replace, when

from wardlens.functions.quoting import identifier

# A decimal with optional sign, exponent and surrounding ASCII whitespace. A plain cast would
# also accept "1d", "1f", "NaN" and hex floats, and incurs an exception for every invalid value.
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"


def to_number(column: str) -> Column:
    """Parse a string column as finite doubles; anything else becomes null."""
    col_sql = identifier(column)
    cast_sql = f"try_cast({col_sql} AS DOUBLE)"
    # Strings of up to four characters cannot overflow. Adding zero normalises -0 to 0.
    is_finite = f"octet_length({col_sql}) <= 4 OR abs({cast_sql}) < double('inf')"
    return expr(
        f"CASE WHEN {_matches_number_sql(col_sql, DECIMAL_PATTERN)} AND ({is_finite}) THEN {cast_sql} + 0 END"
    )


def to_long(column: str) -> Column:
    """Parse a string column as 64-bit integers (no decimal point or exponent); null if invalid."""
    col_sql = identifier(column)
    return expr(
        f"CASE WHEN {_matches_number_sql(col_sql, INTEGER_PATTERN)} THEN try_cast({col_sql} AS BIGINT) END"
    )


def round_half_even(expression: str, decimals: int = 3) -> Column:
    """Round a SQL expression half to even (banker's rounding): 0.0625 becomes 0.062.

    The value is first rounded to `decimals + 6` places to remove floating-point error, so a mean
    at a tie rounds the same way regardless of summation order.
    """
    rounded = f"rint(rint(({expression}) * 1e{decimals + 6}) / 1e6) / 1e{decimals} + 0"
    return expr(
        f"CASE WHEN abs({expression}) < 1e15 THEN {rounded} ELSE {expression} END"
    )


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, first removing floating-point error as in `round_half_even`."""
    return F.round(F.round(value, decimals + 6), decimals)


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns and round to three decimals; null if the denominator is zero."""
    return round_half_even(
        f"try_divide({identifier(numerator)}, {identifier(denominator)})"
    )


def format_decimal(value: Column | str) -> Column:
    """Format a double without an exponent or trailing zeros, keeping at least one decimal."""
    formatted = regexp_replace(format_string("%.340f", value), r"(?<=\d)0+\z", "")
    return when(isnotnull(value), formatted)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _matches_number_sql(col_sql: str, pattern: str) -> str:
    # Strings such as "Not Available" sort after all numbers, so they skip the regex.
    return f"{col_sql} < ':' AND {col_sql} RLIKE r'{pattern}'"
