"""Date expressions on local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, weekday, when

from orderlens.functions.columns import ColumnOrName, column

_ORDER_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``. Invalid dates and other formats return null without raising."""
    return when(
        column(text).rlike(_ORDER_DATE_PATTERN), column(text).try_cast("timestamp_ntz")
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(timestamp) >= 5


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete 24-hour periods between two timestamps."""
    return extract(lit("DAY"), column(end) - column(start)).cast("bigint")
