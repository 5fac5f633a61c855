"""Arithmetic on timestamps without a time zone.

Tables store UTC times as ``timestamp_ntz``. Built-ins such as ``date_trunc``, ``date_format``
and ``timestampdiff`` convert them through the session time zone, which shifts timestamps that
fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from tarn.functions.columns import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_MILLISECOND = timedelta(milliseconds=1)
_EPOCH_MILLIS_RANGE = (datetime.min - EPOCH) // _MILLISECOND, (
    datetime.max - EPOCH
) // _MILLISECOND


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_ntz_lit(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def in_time_range(
    timestamp: ColumnOrName, start: datetime | str, end: datetime | str
) -> Column:
    """Return whether the timestamp is in the half-open range ``[start, end)``."""
    return (column(timestamp) >= timestamp_ntz_lit(start)) & (
        column(timestamp) < timestamp_ntz_lit(end)
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact difference in seconds, as a decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def elapsed_millis(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in whole milliseconds, rounded down."""
    return floor(elapsed_seconds(start, end) * 1_000).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return (elapsed_seconds(timestamp_ntz_lit(EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )


def epoch_millis(timestamp: ColumnOrName) -> Column:
    return elapsed_millis(timestamp_ntz_lit(EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_ntz_lit(EPOCH) + expr("INTERVAL '0.000001' SECOND") * column(
        micros
    )


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``.

    Returns null outside the years 1 to 9999, so that an out-of-range value cannot fail a job.
    """
    millis = column(millis)
    return when(millis.between(*_EPOCH_MILLIS_RANGE), from_epoch_micros(millis * 1_000))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round the timestamp down to the start of its epoch-aligned interval."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, lit(to_micros(interval))))


def day_of(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` that watermarks and stream windows need."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    return from_epoch_micros(unix_micros(instant))


def format_seconds(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(column(timestamp).cast("string"), ".", 1)


def format_micros(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    fraction = pmod(epoch_micros(timestamp), lit(1_000_000)).cast("string")
    return concat(format_seconds(timestamp), lit("."), lpad(fraction, 6, "0"))
