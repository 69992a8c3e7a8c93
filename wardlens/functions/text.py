"""Text cleaning.

Most values are already clean, so a cheap check lets them skip the regex replacements.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    expr,
    lit,
    lower,
    regexp_replace,
    translate,
    upper,
)

from wardlens.functions.quoting import identifier

ID_WIDTH = 6
# The result of zero-padding a whitespace-only ID.
BLANK_ID = "0" * ID_WIDTH
# Placeholder for suppressed values in the source data.
NOT_AVAILABLE = "Not Available"

# Unicode whitespace (including non-breaking spaces) and the four ASCII separator control codes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def strip(column: str) -> Column:
    """Remove all leading and trailing whitespace; `trim` removes only ASCII spaces."""
    col_sql = identifier(column)
    return expr(f"if({_is_trimmed_sql(col_sql)}, {col_sql}, {_trim_sql(col_sql)})")


def title_case(column: str) -> Column:
    """Convert to title case, treating each sequence of letters as a word.

    `initcap` only treats spaces as word boundaries, so a temporary space is added before each word.
    """
    col_sql = identifier(column)
    spaced = rf"regexp_replace({col_sql}, r'\pL+', ' $0')"
    title_cased = rf"regexp_replace(initcap({spaced}), r' (?=\pL)', '')"
    return expr(
        rf"if({col_sql} RLIKE r'[^ \pL]\pL', {title_cased}, initcap({col_sql}))"
    )


def pad_hospital_id(column: str) -> Column:
    """Trim a hospital ID and left-pad it with zeros. Longer IDs are never truncated."""
    col_sql = identifier(column)
    trimmed = _trim_sql(col_sql)
    padded = f"lpad({trimmed}, greatest(length({trimmed}), {ID_WIDTH}), '0')"
    is_normalised = f"length({col_sql}) >= {ID_WIDTH} AND {_is_trimmed_sql(col_sql)}"
    return expr(f"if({is_normalised}, {col_sql}, {padded})")


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains `substring`, ignoring case; false for null."""
    return coalesce(contains(upper(text), lit(substring.upper())), lit(False))


def normalised_name(header_field: Column) -> Column:
    """Normalise a header field to a column name, e.g. ` City/Town` to `city_town`."""
    return translate(lower(regexp_replace(header_field, _TRIM_PATTERN, "")), " /", "__")


def to_lower_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and remove non-alphanumeric characters, preserving accented letters."""
    return regexp_replace(lower(text), r"[^\pL\p{Nd}]+", "")


def _trim_sql(col_sql: str) -> str:
    return f"regexp_replace({col_sql}, r'{_TRIM_PATTERN}', '')"


def _is_trimmed_sql(col_sql: str) -> str:
    last_char = f"substr({col_sql}, -1)"
    return f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_char} >= '!' AND {last_char} < '~'"
