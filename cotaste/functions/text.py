"""Text expressions. All functions take and return SQL expression strings."""

# Up to 18 digits always fit in a 64-bit integer.
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"


def parse_strict_integer(text: str) -> str:
    """Parse an optional sign followed by ASCII digits as a bigint; return null for any other string."""
    return (
        rf"if({text} RLIKE r'\A{INTEGER_PATTERN}\z', try_cast({text} AS bigint), NULL)"
    )


def parse_strict_decimal(text: str) -> str:
    """Parse like ``parse_strict_integer``, but allow a fractional part and return a double."""
    return (
        rf"if({text} RLIKE r'\A{DECIMAL_PATTERN}\z', try_cast({text} AS double), NULL)"
    )


def words(text: str) -> str:
    """Split a string on spaces. Other whitespace characters are not treated as delimiters."""
    return f"split({text}, ' ')"


def hashtags(text: str) -> str:
    """Extract the words that start with ``#``, unchanged and in order."""
    return f"regexp_extract_all({text}, '#(?<![^ ]#)[^ ]*', 0)"


def utf16_length(text: str) -> str:
    """Return the string length in UTF-16 code units, where characters above U+FFFF count as two."""
    return rf"(length({text}) + regexp_count({text}, r'[\x{{10000}}-\x{{10FFFF}}]'))"


def format_itemset(items: str) -> str:
    """Format an array like ``('10','9')``, with items cast to strings, sorted by code point and not escaped."""
    sorted_items = f"sort_array(CAST({items} AS array<string>))"
    return rf"concat('(\'', array_join({sorted_items}, '\',\''), '\')')"
