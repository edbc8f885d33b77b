"""Date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit, trunc

SECONDS_PER_HOUR = 3600
DAY = 86400


def epoch_to_utc_date(seconds: str = "pollution_dt") -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(try_cast(floor(({seconds}) / {DAY}) AS INT))")


def timestamp_to_utc_date(timestamp: str = "ts") -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_utc_date(f"unix_seconds({timestamp})")


def epoch_to_timestamp(seconds: str = "pollution_dt") -> Column:
    """Convert epoch seconds to a timestamp, or null on overflow."""
    return expr(f"timestamp_micros(try_multiply({seconds}, 1000000))")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR})"
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def minutes_between(start: str, end: str) -> Column:
    """Return the elapsed time between two timestamps, truncated to whole minutes."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) div 60000000")


def format_local_time(timestamp: str, time_zone: str) -> Column:
    """Format `timestamp` as local time in `time_zone`, e.g. `2024-03-31 03:00:07`."""
    utc_ntz = expr(
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz).cast("string")
