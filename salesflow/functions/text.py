"""String validation and parsing. Arguments and return values are SQL expression strings."""

PLAIN_DECIMAL_PATTERN = r"r'^(-?[0-9]+)(\.[0-9]+)?\z'"
ISO_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"


def is_not_blank(text: str) -> str:
    """Check for a non-whitespace character. Non-breaking spaces count as non-whitespace."""
    return rf"coalesce({text} RLIKE r'\P{{javaWhitespace}}', false)"


def to_number(text: str) -> str:
    """Parse a plain decimal string such as ``-12.5``, returning 0 for any other input."""
    return f"IF({text} RLIKE {PLAIN_DECIMAL_PATTERN}, try_cast({text} AS DOUBLE), 0D)"


def to_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null for any other input."""
    return f"IF({text} RLIKE {ISO_DATE_PATTERN}, try_cast({text} AS DATE), NULL)"
