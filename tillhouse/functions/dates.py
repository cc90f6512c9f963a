"""Date keys and calendar arithmetic, independent of the session time zone."""

UNKNOWN_DATE_KEY = 0


def date_key(timestamp: str) -> str:
    """Return the date as a yyyyMMdd integer, or ``UNKNOWN_DATE_KEY`` if it is null."""
    return f"coalesce(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}), {UNKNOWN_DATE_KEY})"


def month_key(timestamp: str) -> str:
    """Return the month as a yyyyMM integer, or ``UNKNOWN_DATE_KEY`` if it is null."""
    return f"coalesce(year({timestamp}) * 100 + month({timestamp}), {UNKNOWN_DATE_KEY})"


def date_key_to_month_key(key: str) -> str:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return f"CAST({key} div 100 AS int)"


def days_between(start: str, end: str) -> str:
    """Count the day boundaries crossed, so 23:59 to 00:01 is one day."""
    return f"datediff(CAST({end} AS date), CAST({start} AS date))"


def hours_between(start: str, end: str) -> str:
    """Count the hour boundaries crossed, so 10:59 to 11:01 is one hour."""
    return f"({days_between(start, end)} * 24 + hour({end}) - hour({start}))"


def elapsed_hours(start: str, end: str) -> str:
    """Return the elapsed time in fractional hours."""
    return f"(CAST(CAST({end} - {start} AS decimal(18,6)) AS double) / 3600)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return f"(CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def week_of_year(date: str) -> str:
    """Return the week number. Unlike Spark's ISO weeks, weeks start on Sunday and 1 January is always in week 1."""
    return f"CAST((dayofyear({date}) + dayofweek(trunc({date}, 'year')) - 2) div 7 + 1 AS int)"
