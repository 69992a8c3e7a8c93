"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date; `to_date` would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
