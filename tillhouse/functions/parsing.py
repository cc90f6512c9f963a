"""Safe parsers for extract fields. Empty or malformed values become null.

Spark's casts accept more than the extracts allow (``1e2`` as an amount, ``2018`` as a timestamp, a tab after a number),
so each parser validates the string against a regex before casting.
"""

# Accepted field formats, ignoring leading and trailing spaces.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?"

_TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _when_matches(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'^ *{pattern} *\z' THEN {value} END"


def as_text(field: str) -> str:
    """Return the string unchanged, or null if it is empty."""
    return f"nullif({field}, '')"


def as_id(field: str) -> str:
    """Parse an identifier, removing all double quotes and trimming spaces."""
    return as_text(f"""trim(replace({field}, '"'))""")


def as_id_without_cr(field: str) -> str:
    """Parse an identifier like ``as_id``, also removing all carriage returns."""
    return as_id(rf"replace({field}, '\r')")


def as_int(field: str) -> str:
    """Parse a 32-bit integer."""
    return _when_matches(field, INTEGER_PATTERN, f"try_cast({field} AS int)")


def as_zip(field: str) -> str:
    """Parse a zip code prefix as an integer, ignoring double quotes and leading zeros."""
    return as_int(f"""replace({field}, '"')""")


def as_money(field: str) -> str:
    """Parse an amount, rounded to cents. Its absolute value must be below 100,000,000."""
    return _when_matches(
        field,
        DECIMAL_PATTERN,
        f"CAST(try_cast({field} AS decimal(10,2)) AS decimal(18,2))",
    )


def as_coordinate(field: str) -> str:
    """Parse a coordinate in degrees, rounded to eight decimal places. Its absolute value must be below 100."""
    return _when_matches(
        field, DECIMAL_PATTERN, f"CAST(try_cast({field} AS decimal(10,8)) AS double)"
    )


def as_time(field: str, decimals: int = 3) -> str:
    """Parse a ``timestamp_ntz``, rounding fractional seconds half up to ``decimals`` places.

    Rounding inspects the first truncated digit of the string, so it does not depend on the session time zone.
    """
    max_length = _TIMESTAMP_SECONDS_LENGTH + 1 + decimals
    truncated = f"try_cast(substr(trim({field}), 1, {max_length if decimals else _TIMESTAMP_SECONDS_LENGTH}) AS timestamp_ntz)"
    increment = f"INTERVAL {10 ** (6 - decimals)} MICROSECONDS"
    rounded = f"""
        CASE WHEN octet_length({field}) <= {max_length} THEN try_cast({field} AS timestamp_ntz)
             WHEN substr(trim({field}), {max_length + 1}, 1) >= '5' THEN {truncated} + {increment}
             ELSE {truncated} END"""
    return _when_matches(field, TIMESTAMP_PATTERN, rounded)


def as_unrounded_date(field: str) -> str:
    """Extract the date from a valid timestamp string, without rounding."""
    return _when_matches(
        field, TIMESTAMP_PATTERN, f"CAST(try_cast({field} AS timestamp_ntz) AS date)"
    )


FIELD_PARSERS = {
    "text": as_text,
    "id": as_id,
    "id_without_cr": as_id_without_cr,
    "int": as_int,
    "zip": as_zip,
    "money": as_money,
    "coordinate": as_coordinate,
    "time": as_time,
}
