"""Monetary totals, ratios and distances. Sums stay exact decimals; only the final division uses doubles."""

EARTH_RADIUS_KM = 6371


def money(amount: str) -> str:
    """Cast an amount to the decimal type used for report totals."""
    return f"CAST({amount} AS decimal(20,2))"


def total(amount: str) -> str:
    """Sum an amount and cast the result to the decimal type used for report totals."""
    return money(f"sum({amount})")


def non_negative(amount: str) -> str:
    """Replace a negative amount with null."""
    return f"CASE WHEN {amount} >= 0 THEN {amount} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if ``denominator`` is zero."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def percentage(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null if ``denominator`` is zero."""
    return f"(100 * {safe_divide(numerator, denominator)})"


def mean(value: str) -> str:
    """Compute the mean from an exact sum, so the result does not depend on partitioning."""
    return safe_divide(f"sum({value})", f"count({value})")


def safe_int_divide(dividend: str, divisor: str) -> str:
    """Divide and truncate toward zero, returning null if ``divisor`` is zero."""
    return f"CASE WHEN {divisor} <> 0 THEN CAST({dividend} div {divisor} AS int) END"


def distance_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> str:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    haversine = f"""(
        pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lng} - {from_lng}) / 2), 2))"""
    return f"({2 * EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))))"
