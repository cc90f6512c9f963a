"""String cleaning and normalization."""

# No-break space, tab, carriage return and line feed, as Spark SQL escapes.
INVISIBLE_CHARACTERS = r"\u00a0\t\r\n"


def standardized(text: str) -> str:
    """Trim spaces and lowercase the string, returning null if the result is empty."""
    return f"lower(nullif(trim({text}), ''))"


def sanitize_text(text: str) -> str:
    """Remove invisible characters and trailing spaces, then lowercase. Leading spaces and empty strings are preserved."""
    return f"lower(rtrim(translate({text}, '{INVISIBLE_CHARACTERS}', '')))"


def strip_outer_quotes(text: str) -> str:
    """Strip leading and trailing double quotes."""
    return f"""btrim({text}, '"')"""
