"""Column expressions that parse CSV text into records and fields.

Spark's CSV source applies one header positionally to every file in a scan, and cannot reject one
file while loading the others. Here each file is a row, so it is parsed with its own header while
all files are still read in a single scan.

Records end in LF or CRLF. A field that starts with a quote may contain commas, line breaks and
doubled quotes. All other quotes and all backslashes are literal. Repeated groups use possessive
quantifiers, which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substring,
    transform,
    when,
)

from wardlens.functions.quoting import literal

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?>(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*)'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT}"?|"|\r(?!\n))++'
_CLOSED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_ALL_FIELDS_QUOTED = r'\A"(?>[^"]*)(?:","[^"]*)*+"\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'


def split_records(csv_text: Column | str) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(csv_text, lit(_RECORD), 0)


def ends_inside_quotes(record: Column) -> Column:
    """Check whether a record has an unterminated quoted field, e.g. in a truncated file."""
    return ~record.rlike(_CLOSED_RECORD)


def has_record_wider_than(csv_text: Column | str, max_fields: Column) -> Column:
    """Check whether any record has more than `max_fields` fields, without splitting the text."""
    template = rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,%d}}+\n)*+(?:{_FIELD},){{%d}}+"
    return regexp_like(csv_text, format_string(template, max_fields - 1, max_fields))


def field_count(record: Column) -> Column:
    """Count the fields in a record."""
    return array_size(_split_raw_fields(record))


def split_fields(record: Column) -> Column:
    """Split and unquote a record's fields, with fast paths for unquoted and fully quoted input."""
    inner_text = substring(record, 2, length(record) - 2)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(record.rlike(_ALL_FIELDS_QUOTED), split(inner_text, '","'))
        .otherwise(transform(_split_raw_fields(record), _unquote))
    )


def field_value_sql(fields_sql: str, index_sql: str) -> str:
    """Build SQL for the field at a zero-based index; null if out of range or a null token."""
    value_sql = f"get({fields_sql}, {index_sql})"
    return f"CASE WHEN {value_sql} NOT IN ({', '.join(map(literal, NULL_TOKENS))}) THEN {value_sql} END"


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    trailing_text = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, trailing_text)).otherwise(
        field
    )
